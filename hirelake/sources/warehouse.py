"""Parquet tables with atomic multi-table commits through a versioned pointer file.

Overwriting Parquet in place loses data if a job fails midway. Instead, each write goes to a new
folder, and a pointer file (the manifest) is then committed, listing the folders of each table::

    job_postings/write=00000003-5f1c9e2a/posted_month=2026-03-01/part-*.parquet
    _pointer/00000003.json

A job that fails before the commit leaves no visible changes and is safe to rerun.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hirelake.session import run_concurrently
from hirelake.sources.folders import Folder
from hirelake.sources.table_sets import ParquetExports, TableSet
from hirelake.sources.tables import Partitions, Table

_PUBLISH_LOCK = threading.Lock()


@dataclass(frozen=True)
class TableChange:
    """A pending table write. ``rebalance`` is unnecessary if rows are clustered by partition."""

    table: Table
    rows: DataFrame
    rebalance: bool = field(default=True, kw_only=True)


@dataclass(frozen=True)
class Append(TableChange):
    """Append rows to a table."""


@dataclass(frozen=True)
class Replace(TableChange):
    """Overwrite the given partitions with ``rows``, or the whole table if ``partitions=None``."""

    partitions: Partitions | None = None


class Warehouse(TableSet):
    """A snapshot of the tables under ``root``, refreshed by ``reopen`` and ``publish``."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._pointers = Folder(spark, f"{self.root}/_pointer")
        self.reopen()

    @property
    def version(self) -> int:
        return self._pointer["version"]

    def reopen(self) -> None:
        """Refresh the snapshot to include commits from other jobs."""
        self._pointer = self._latest_pointer()

    def mark(self, name: str) -> int | None:
        """Return the last progress marker committed under ``name``."""
        return self._pointer["marks"].get(name)

    def folders(self, table: Table) -> list[str]:
        return self._pointer["folders"].get(table.name, [])

    def holds(self, table: Table) -> bool:
        return table.name in self._pointer["folders"]

    def scan(self, table: Table) -> DataFrame:
        return table.load(self.spark, self.root, self.folders(table))

    def read_written_after(self, table: Table, version: int) -> DataFrame:
        """Read the current rows that were written or rewritten after ``version``."""
        df = table.load(self.spark, self.root, self.folders(table))
        return df.filter(f"write >= '{version + 1:08d}'").selectExpr(*table.columns)

    def publish(
        self, *changes: TableChange, marks: Mapping[str, int] | None = None
    ) -> None:
        """Write the changes concurrently, then commit them atomically along with ``marks``."""
        results = run_concurrently(
            self.spark, [partial(self._write, change) for change in changes]
        )
        with _PUBLISH_LOCK:
            pointer = self._latest_pointer()
            for table, folders in zip((change.table for change in changes), results):
                if pointer["folders"].get(table.name, []) != self.folders(table):
                    raise RuntimeError(
                        f"another job has changed {table.name}; run this one again"
                    )
                pointer["folders"][table.name] = folders
            pointer["marks"].update(marks or {})
            pointer["version"] += 1
            self._pointers.create_text(
                f"{pointer['version']:08d}.json", json.dumps(pointer)
            )
            self._pointer = pointer

    def _write(self, change: TableChange) -> list[str]:
        """Write a change's rows and return the table's resulting list of folders."""
        table = change.table
        retained = self.folders(change.table)
        if isinstance(change, Replace):
            retained = (
                []
                if change.partitions is None
                else table.outside(retained, change.partitions)
            )
        write_dir = (
            f"write={self._latest_pointer()['version'] + 1:08d}-{uuid.uuid4().hex[:8]}"
        )
        return retained + table.save(
            change.rows, self.root, write_dir, retained, change.rebalance
        )

    def _latest_pointer(self) -> dict:
        pointer_files = [
            name for name in self._pointers.names() if name.endswith(".json")
        ]
        if not pointer_files:
            return {"version": 0, "folders": {}, "marks": {}}
        return json.loads(self._pointers.read_text(pointer_files[-1]))


def open_tables(spark: SparkSession, folder: str) -> TableSet:
    """Open ``folder`` as a warehouse, falling back to Parquet exports if it has no commits."""
    warehouse = Warehouse(spark, folder)
    return warehouse if warehouse.version else ParquetExports(spark, folder)

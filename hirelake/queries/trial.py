"""Dry-run support for running a job without modifying its source tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from hirelake.scale.joins import union_all
from hirelake.sources.table_sets import TableSet
from hirelake.sources.tables import Table
from hirelake.sources.warehouse import TableChange, Replace, Warehouse


class DryRunWarehouse(Warehouse):
    """A copy-on-write warehouse that starts empty and uses the ``source`` tables as input.

    Reads return the union of source and local rows until the job overwrites some of a table's
    source rows, at which point the remaining rows are copied. The link to the source is not
    persisted and lasts only for the lifetime of this object.
    """

    def __init__(self, source: TableSet, root: str):
        super().__init__(source.spark, root)
        self._source = source
        self._copied: set[Table] = set()

    def holds(self, table: Table) -> bool:
        return super().holds(table) or self._source.holds(table)

    def scan(self, table: Table) -> DataFrame:
        if not self._is_input(table):
            return super().scan(table)
        local_dfs = [super().scan(table)] if self.folders(table) else []
        return union_all([self._source.scan(table), *local_dfs])

    def read(self, table: Table, since: date | None = None) -> DataFrame:
        if not self._is_input(table):
            return super().read(table, since)
        local_dfs = (
            [super().scan(table).select(table.columns)] if self.folders(table) else []
        )
        return union_all([self._source.read(table, since), *local_dfs])

    def publish(
        self, *changes: TableChange, marks: Mapping[str, int] | None = None
    ) -> None:
        changes = list(map(self._with_rest, changes))
        super().publish(*changes, marks=marks)
        replacements = (change for change in changes if isinstance(change, Replace))
        self._copied.update(
            change.table for change in replacements if change.partitions is None
        )

    def _is_input(self, table: Table) -> bool:
        return table not in self._copied and self._source.holds(table)

    def _with_rest(self, change: TableChange) -> TableChange:
        table = change.table
        is_partition_overwrite = (
            isinstance(change, Replace) and change.partitions is not None
        )
        if not is_partition_overwrite or not self._is_input(table):
            return change
        partition_filter = table.within(change.partitions)
        if self._source.scan(table).filter(partition_filter).isEmpty():
            return change
        unchanged_df = self.scan(table).filter(~partition_filter)
        return Replace(table, union_all(map(table.placed, (unchanged_df, change.rows))))

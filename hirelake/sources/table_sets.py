"""The table read interface used by reports and imports, and its Parquet export implementation."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.sources.folders import Folder
from hirelake.sources.tables import JOB_POSTINGS, JOB_SKILLS, Partitions, Table


class TableSet(ABC):
    """A readable set of tables. Partial reads filter on the partition column to enable pruning."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @abstractmethod
    def holds(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""

    @abstractmethod
    def scan(self, table: Table) -> DataFrame:
        """Return all rows, with the table's declared columns and its partition column."""

    def read(self, table: Table, since: date | None = None) -> DataFrame:
        """Read a table. If ``since`` is set, earlier partitions and undated rows may be skipped."""
        df = self.scan(table)
        if since:
            df = df.filter(F.col(table.partition) >= since)
        return df.selectExpr(*table.columns)

    def read_partitions(self, table: Table, partitions: Partitions) -> DataFrame:
        """Read only the given partitions, including the partition column."""
        df = self.scan(table).filter(table.within(partitions))
        return df.selectExpr(*dict.fromkeys([*table.columns, table.partition]))


class ParquetExports(TableSet):
    """A folder with one ``<table>.parquet`` per table, with no assumed sort order or partitioning."""

    def holds(self, table: Table) -> bool:
        return Folder(self.spark, table.path_in(self.root)).exists()

    def read(self, table: Table, since: date | None = None) -> DataFrame:
        return table.read(self.spark, self.root)

    def scan(self, table: Table) -> DataFrame:
        if table is not JOB_SKILLS:
            return table.placed(self.read(table))
        earliest_month = F.min(table.partition).alias(table.partition)
        return self.read(table).join(
            self.scan(JOB_POSTINGS).groupBy("job_id").agg(earliest_month),
            "job_id",
            "left",
        )

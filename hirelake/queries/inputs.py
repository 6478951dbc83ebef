"""Shared input helpers for the built-in queries."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from hirelake.functions.dates import days_before, instant
from hirelake.plans.snapshots import read_latest
from hirelake.queries.trial import DryRunWarehouse
from hirelake.session import materialize_on_driver, new_scratch_path
from hirelake.sources.tables import (
    CORE_TABLES,
    JOB_POSTINGS,
    JOB_SKILLS,
    LATEST_ROW_TABLES,
    Table,
)
from hirelake.sources.warehouse import Warehouse, open_tables
from hirelake.vocabulary import require_between

# Default reporting time: the last day of Q1 2026.
NOW = datetime(2026, 3, 31, 12, tzinfo=UTC)
AS_OF = NOW.date()

_MAX_WINDOW_DAYS = 36_500


def window_start(window_end: date | datetime, days: int) -> datetime:
    """Validate the length of a lookback window and return its start time."""
    require_between("window", days, 1, _MAX_WINDOW_DAYS)
    return days_before(window_end, days)


def read_tables(
    spark: SparkSession,
    data_dir: str,
    *tables: Table,
    posted_since: datetime | None = None,
    latest: bool = False,
) -> list[DataFrame]:
    """Read tables from a single warehouse version, or from a directory of plain exports.

    For a warehouse, posting and skill partitions for months before ``posted_since`` are pruned.
    With ``latest``, rollups are also limited to each group's latest rows.
    """
    source = open_tables(spark, data_dir)
    first_month = posted_since and instant(posted_since).date().replace(day=1)

    def read_table(table: Table) -> DataFrame:
        if latest and table in LATEST_ROW_TABLES:
            return read_latest(source, table)
        return source.read(
            table, first_month if table in (JOB_POSTINGS, JOB_SKILLS) else None
        )

    return list(map(read_table, tables))


def read(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    posted_since: datetime | None = None,
) -> DataFrame:
    """Read a single table."""
    return read_tables(spark, data_dir, table, posted_since=posted_since)[0]


def found(df: DataFrame, entity_type: str, entity_id: str | None) -> DataFrame:
    """Return ``df``, raising ``LookupError`` if ``entity_id`` is given but blank or has no rows."""
    if entity_id is not None and (
        not entity_id or (df := materialize_on_driver(df)).isEmpty()
    ):
        raise LookupError(f"{entity_type} {entity_id!r} not found")
    return df


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded from ``data_dir``. Writes to it never affect the source."""
    source = open_tables(spark, data_dir)
    if not any(map(source.holds, CORE_TABLES)):
        raise FileNotFoundError(f"{data_dir} holds no tables")
    return DryRunWarehouse(source, new_scratch_path(spark, "warehouse"))

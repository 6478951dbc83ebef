"""Build, audit and repair derived tables.

Loads depend on the register, refreshes on the daily tables, and rankings on the latest-row tables.
Every job in this package keeps them in sync, but external writes can silently leave them stale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.duplicates import build_register_entries
from hirelake.operators.integrity import count_differences
from hirelake.operators.rankings import get_latest_snapshot
from hirelake.plans.daily_counts import (
    DAILY_TABLES,
    rebuild_daily_tables,
    get_days_to_recount,
)
from hirelake.plans.register import POSTING_REGISTER, read_all_postings
from hirelake.scale.joins import union_all
from hirelake.session import materialize_on_driver
from hirelake.sources.tables import JOB_POSTINGS, JOB_SKILLS, LATEST_ROW_TABLES, Table
from hirelake.sources.warehouse import Replace, Warehouse

_HISTORY_TABLES = {latest: rollup for rollup, latest in LATEST_ROW_TABLES.items()}
DERIVED_TABLES = (POSTING_REGISTER, *DAILY_TABLES, *_HISTORY_TABLES)


def add_derived_tables(warehouse: Warehouse) -> None:
    """Build any ``DERIVED_TABLES`` that are missing from the warehouse."""
    _rebuild_tables(
        warehouse, [table for table in DERIVED_TABLES if not warehouse.holds(table)]
    )


def audit_derived_tables(warehouse: Warehouse) -> DataFrame:
    """Compare each derived table with a recomputation from its sources, without writing anything.

    Returns, per ``table_name``, the stored ``row_count`` and the number of ``missing`` and
    ``unexpected`` rows; a row with a wrong value counts as both. Days pending a recount are excluded.
    """
    is_pending_recount = F.col("posted_day").isin(get_days_to_recount(warehouse))

    def audit_table(table: Table) -> DataFrame:
        actual_and_expected = (
            warehouse.read(table),
            _recompute_derived_table(warehouse, table),
        )
        if table in DAILY_TABLES:
            actual_and_expected = (
                df.filter(~is_pending_recount) for df in actual_and_expected
            )
        return count_differences(*actual_and_expected).select(
            F.lit(table.name).alias("table_name"), "*"
        )

    return union_all(map(audit_table, DERIVED_TABLES))


def repair_derived_tables(warehouse: Warehouse) -> DataFrame:
    """Atomically rebuild the tables that are missing or fail the audit, and return the report."""
    report = materialize_on_driver(audit_derived_tables(warehouse))
    mismatched = {
        row.table_name for row in report.collect() if row.missing or row.unexpected
    }
    _rebuild_tables(
        warehouse,
        [t for t in DERIVED_TABLES if t.name in mismatched or not warehouse.holds(t)],
    )
    return report


def _recompute_derived_table(warehouse: Warehouse, table: Table) -> DataFrame:
    if table is POSTING_REGISTER:
        return build_register_entries(read_all_postings(warehouse))
    if table in DAILY_TABLES:
        return DAILY_TABLES[table](
            warehouse.read(JOB_POSTINGS), warehouse.read(JOB_SKILLS)
        )
    return get_latest_snapshot(warehouse.read(_HISTORY_TABLES[table]), table.key)


def _rebuild_tables(warehouse: Warehouse, tables: Sequence[Table]) -> None:
    non_daily_tables = (table for table in tables if table not in DAILY_TABLES)
    changes = [
        Replace(table, _recompute_derived_table(warehouse, table))
        for table in non_daily_tables
    ]
    if len(changes) < len(tables):
        daily_changes = rebuild_daily_tables(
            warehouse.read(JOB_POSTINGS), warehouse.read(JOB_SKILLS)
        )
        changes += (change for change in daily_changes if change.table in tables)
    if changes:
        warehouse.publish(*changes)

"""Write rollup periods and maintain a small companion table with each group's latest rows.

Rankings and profiles read only the companion table, so their cost does not grow with the history.
Both tables are published atomically, so they are always consistent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.rankings import get_latest_snapshot
from hirelake.scale.joins import broadcast_if_small, join_group_aggregates, union_all
from hirelake.session import checkpoint_with_count
from hirelake.sources.table_sets import TableSet
from hirelake.sources.tables import LATEST_ROW_TABLES, Table
from hirelake.sources.warehouse import Replace, Warehouse


def read_latest(tables: TableSet, rollup: Table) -> DataFrame:
    """Read a rollup's latest-rows table, falling back to the full history if it does not exist."""
    latest_table = LATEST_ROW_TABLES[rollup]
    return tables.read(latest_table if tables.holds(latest_table) else rollup)


def rebuild_latest_rows(
    tables: TableSet,
    rollup: Table,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Replace:
    """Return a change that rebuilds the latest rows. ``transform`` may add rows or merge groups."""
    latest_table = LATEST_ROW_TABLES[rollup]
    return Replace(
        latest_table,
        get_latest_snapshot(transform(read_latest(tables, rollup)), latest_table.key),
    )


def replace_periods(
    warehouse: Warehouse, rollup: Table, df: DataFrame, periods: Sequence[date]
) -> list[Replace]:
    """Return the changes that overwrite a rollup's ``periods``, new or existing, with ``df``.

    ``df`` is read several times, so checkpoint it first. The history is read only for groups that
    lose their latest rows; these fall back to an earlier period or are dropped. A history without
    a latest-rows table gets one from ``add_derived_tables``, not from this function.
    """
    history_change = Replace(rollup, df, periods, rebalance=len(periods) > 1)
    latest_table = LATEST_ROW_TABLES[rollup]
    is_replaced = F.col("period").isin(*periods)
    if warehouse.holds(rollup) and not warehouse.holds(latest_table):
        return [history_change]

    candidate_dfs = [df.select(rollup.columns)]
    if warehouse.holds(latest_table):
        join_keys = [*latest_table.key, "period"]
        replaced_keys = (
            warehouse.read(latest_table).filter(is_replaced).select(join_keys)
        )
        removed_keys = join_group_aggregates(
            replaced_keys, df.select(join_keys), join_keys, "left_anti"
        )
        fallback_groups, group_count = checkpoint_with_count(
            removed_keys.drop("period").distinct()
        )
        if group_count:
            history_df = warehouse.read(rollup).filter(
                ~is_replaced & (F.col("period") < max(periods))
            )
            fallback_groups = broadcast_if_small(fallback_groups, group_count)
            candidate_dfs.append(
                join_group_aggregates(
                    history_df, fallback_groups, latest_table.key, "left_semi"
                )
            )

    def union_candidates(latest_df: DataFrame) -> DataFrame:
        return union_all([latest_df.filter(~is_replaced), *candidate_dfs])

    return [history_change, rebuild_latest_rows(warehouse, rollup, union_candidates)]

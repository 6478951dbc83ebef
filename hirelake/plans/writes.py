"""Inserts, upserts and updates on warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.duplicates import SOURCE_KEY, build_register_entries
from hirelake.plans.daily_counts import (
    DAILY_COUNTS,
    ROLLUP_COLUMNS,
    append_to_daily_tables,
    mark_changed_days,
)
from hirelake.plans.register import POSTING_REGISTER
from hirelake.scale import joins
from hirelake.scale.joins import (
    broadcast_if_small,
    join_group_aggregates,
    split_by_bloom_filter,
)
from hirelake.session import checkpoint, checkpoint_with_count
from hirelake.sources.tables import JOB_POSTINGS, JOB_SKILLS, Table
from hirelake.sources.warehouse import Append, TableChange, Replace, Warehouse

# These columns determine a posting's partition and its register entries.
_IMMUTABLE_COLUMNS = {"job_id", *SOURCE_KEY, "content_hash", "posted_at"}


def append_new_rows(
    warehouse: Warehouse, table: Table, df: DataFrame, keys: Sequence[str]
) -> Append:
    """Return a change that inserts only the rows whose key is not already in the table."""
    if not warehouse.holds(table):
        return Append(table, df)
    return Append(table, df.join(warehouse.read(table), list(keys), "left_anti"))


def upsert_rows(
    warehouse: Warehouse, table: Table, df: DataFrame, count: int
) -> Replace:
    """Return a change that upserts ``df``, replacing all stored rows with a matching key.

    ``df`` should be checkpointed, and ``count`` is its row count. For a partitioned table, only
    the partitions that gain or lose a row are rewritten.
    """
    keys_df = broadcast_if_small(df.select(*table.key), count)
    df = table.placed(df)
    existing_df = warehouse.scan(table).drop("write")
    partitions = None
    if table.partition:
        matched_df = join_group_aggregates(existing_df, keys_df, table.key, "left_semi")
        partitions = table.partitions_of(df.unionByName(matched_df))
        existing_df = existing_df.filter(table.within(partitions))
    unchanged_df = join_group_aggregates(existing_df, keys_df, table.key, "left_anti")
    return Replace(table, unchanged_df.unionByName(df), partitions)


def append_postings(
    warehouse: Warehouse, postings: DataFrame, skills: DataFrame
) -> list[TableChange]:
    """Return the changes that append postings and keep the register and daily tables in sync.

    ``skills`` contains the postings' skill tags, each with its posting's ``posted_at``.
    """
    changes: list[TableChange] = []
    if warehouse.holds(POSTING_REGISTER):
        changes.append(Append(POSTING_REGISTER, build_register_entries(postings)))
    if warehouse.holds(DAILY_COUNTS):
        skills = checkpoint(skills)
        changes += append_to_daily_tables(warehouse, postings, skills)
    return [Append(JOB_POSTINGS, postings), Append(JOB_SKILLS, skills), *changes]


def rewrite_postings(
    warehouse: Warehouse,
    affected_df: DataFrame,
    recount_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply ``transform`` to only the month partitions that contain a posting in ``affected_df``.

    ``recount_df`` is the subset of those postings whose changes affect the daily tables. A
    transform that shuffles rows should repartition them by month.
    """
    if months := JOB_POSTINGS.partitions_of(affected_df):
        transformed_df = transform(warehouse.read_partitions(JOB_POSTINGS, months))
        warehouse.publish(
            Replace(JOB_POSTINGS, transformed_df, months, rebalance=False),
            *mark_changed_days(warehouse, recount_df),
        )


def _pack_updates(updates: DataFrame, count: int, columns: Sequence[str]) -> DataFrame:
    return broadcast_if_small(
        updates.select("job_id", F.struct(*columns).alias("_new")), count
    )


def with_new_values(
    postings: DataFrame, updates: DataFrame, count: int, columns: Sequence[str]
) -> DataFrame:
    """Set ``columns`` from ``updates``, keeping the postings partitioned by month.

    ``count`` is the number of updates. If there are too many to broadcast, a Bloom filter limits
    the shuffle to postings that may have an update.
    """
    new_values = F.col("_new")

    def apply_updates(df: DataFrame) -> DataFrame:
        joined_df = df.join(_pack_updates(updates, count, columns), "job_id", "left")
        return joined_df.withColumns(
            {
                name: F.when(new_values.isNotNull(), new_values[name]).otherwise(
                    F.col(name)
                )
                for name in columns
            }
        ).drop("_new")

    if count <= joins.MAX_BROADCAST_ROWS:
        return apply_updates(postings)
    candidates_df, unchanged_df = split_by_bloom_filter(postings, updates, ["job_id"])
    return unchanged_df.unionByName(
        apply_updates(candidates_df).hint("rebalance", JOB_POSTINGS.partition)
    )


def update_postings(
    warehouse: Warehouse, updates: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Update ``columns`` of stored postings from ``updates``, which has one row per ``job_id``.

    Returns the checkpointed updates. Ids, hashes and posting timestamps are immutable.
    """
    if immutable_cols := _IMMUTABLE_COLUMNS.intersection(columns):
        raise ValueError(f"{', '.join(sorted(immutable_cols))} cannot be updated")
    updates, count = checkpoint_with_count(updates)
    rollup_cols_unchanged = F.lit(True)
    for name in set(columns).intersection(ROLLUP_COLUMNS):
        rollup_cols_unchanged &= F.col("_new")[name].eqNullSafe(F.col(name))
    affected_df = warehouse.read(JOB_POSTINGS).join(
        _pack_updates(updates, count, columns), "job_id"
    )
    apply_updates = partial(
        with_new_values, updates=updates, count=count, columns=columns
    )
    rewrite_postings(
        warehouse,
        affected_df,
        affected_df.filter(~rollup_cols_unchanged),
        apply_updates,
    )
    return updates

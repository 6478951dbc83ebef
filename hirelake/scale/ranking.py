"""Top-N, pagination and running totals that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.scale.joins import join_group_aggregates
from hirelake.session import checkpoint
from hirelake.vocabulary import require_between

Ordering = Sequence[Column | str]

# Pages that end within this many rows are computed with a per-task top-N.
SHALLOW_PAGE_ROWS = 10_000
# Spark applies a per-task top-N to each group (window group limit) only up to this many rows.
SHALLOW_GROUP_ROWS = 1_000


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Ordering, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered in a ``rank`` column.

    Spark applies the limit in every task before the shuffle, so even a hot key shuffles few rows.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def with_running_total(
    df: DataFrame, name: str, weight: Column, order: Ordering, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the cumulative sum of ``weight`` within each group, including the current row.

    Rows are range-partitioned into slices of similar size, which are summed in parallel. Only the
    per-slice totals pass through a single task. ``order`` must have no ties within a group.
    """
    sliced_df = _range_partition(df, order, keys)
    slice_keys = [*keys, "_slice"]
    cumulative_weight = F.sum("_weight").over(
        Window.partitionBy(*keys).orderBy("_slice")
    )
    offsets_df = (
        sliced_df.groupBy(slice_keys)
        .agg(F.sum(weight).alias("_weight"))
        .select(*slice_keys, (cumulative_weight - F.col("_weight")).alias("_offset"))
    )
    running_window = (
        Window.partitionBy(slice_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        join_group_aggregates(sliced_df, offsets_df, slice_keys)
        .withColumn(name, F.col("_offset") + F.sum(weight).over(running_window))
        .drop("_slice", "_offset")
    )


def with_lag(
    df: DataFrame, name: str, column: str, order: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Add the previous row's value of the non-null ``column``, or null for a group's first row.

    Like ``with_running_total``, this runs per slice. Only a slice's last value carries to the next.
    """
    sliced_df = _range_partition(df, order, keys)
    slice_keys = [*keys, "_slice"]
    previous_slice_last = F.lag("_last").over(
        Window.partitionBy(*keys).orderBy("_slice")
    )
    carryover_df = (
        sliced_df.groupBy(slice_keys)
        .agg(F.max_by(column, F.struct(*order)).alias("_last"))
        .select(*slice_keys, previous_slice_last.alias("_handed_on"))
        .dropna(subset="_handed_on")
    )
    lag_within_slice = F.lag(column).over(
        Window.partitionBy(slice_keys).orderBy(*order)
    )
    return (
        join_group_aggregates(sliced_df, carryover_df, slice_keys, "left")
        .withColumn(name, F.coalesce(lag_within_slice, "_handed_on"))
        .drop("_slice", "_handed_on")
    )


def _range_partition(df: DataFrame, order: Ordering, keys: Sequence[str]) -> DataFrame:
    # Range bounds are sampled, so checkpoint the slices to keep them stable across both reads.
    return checkpoint(
        df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )


def with_row_number(
    df: DataFrame, name: str, order: Ordering, keys: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive row numbers starting at 1 within each group, for groups of any size."""
    return with_running_total(df, name, F.lit(1), order, keys)


def paginate(
    df: DataFrame, order: Ordering, size: int, offset: int = 0, keys: Sequence[str] = ()
) -> DataFrame:
    """Skip ``offset`` rows per group and return the next ``size``, with their position in ``rank``."""
    page_end = offset + size
    require_between("the end of a page", page_end, 1, 2**31 - 1)
    if page_end > (SHALLOW_GROUP_ROWS if keys else SHALLOW_PAGE_ROWS):
        ranked_df = with_row_number(df, "rank", order, keys)
    elif keys:
        ranked_df = top_n_per_group(df, keys, order, page_end)
    else:
        top_df = df.orderBy(*order).limit(page_end)
        ranked_df = top_df.withColumn(
            "rank", F.row_number().over(Window.orderBy(*order))
        )
    rank = F.col("rank")
    return ranked_df.filter(rank.between(offset + 1, page_end)).withColumn(
        "rank", rank.cast("int")
    )

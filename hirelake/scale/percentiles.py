"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.scale.joins import broadcast_if_small, join_group_aggregates
from hirelake.session import checkpoint_with_count

# Maps each output column name to (numeric input column, integer percent).
PercentileSpecs = Mapping[str, tuple[str, int]]

# Maximum group size for collecting and sorting values directly: under a megabyte per column.
MAX_COLLECTED_ROWS = 100_000
# Log-scale histogram bins per factor of e. A bin's width is about 0.1% of its values, and 64-bit
# values occupy at most 90,000 bins.
_BAND_RESOLUTION = 1024


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    specs: PercentileSpecs,
    extra_aggs: Sequence[Column],
    max_collected_rows: int = MAX_COLLECTED_ROWS,
    copies: str | None = None,
) -> DataFrame:
    """Compute linearly interpolated percentiles and one or more ``extra_aggs`` per group.

    Nulls are ignored. The built-in ``percentile`` holds all distinct values of a group in one
    task's memory, so groups are counted first and only the small ones are collected. Larger groups
    use a histogram with narrow bins. The bin counts identify which bins contain the target ranks,
    and only those bins are sorted, each independently.

    For pre-aggregated input, ``copies`` names the column containing each row's frequency.
    """
    weight = F.col(copies) if copies else F.lit(1)
    small_df, large_df = split_by_group_size(df, keys, max_collected_rows, weight)
    if large_df is None:
        return _percentiles_by_collect(df, keys, specs, extra_aggs, copies)
    large_aggs_df = large_df.groupBy(*keys).agg(*extra_aggs)
    large_results_df = join_group_aggregates(
        large_aggs_df,
        _percentiles_by_histogram(large_df, keys, specs, weight),
        keys,
        "left",
    )
    return _percentiles_by_collect(
        small_df, keys, specs, extra_aggs, copies
    ).unionByName(large_results_df)


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_size: int, weight: Column | int = 1
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups with total weight up to ``max_size`` and larger groups (or None)."""
    group_sizes_df = df.groupBy(*keys).agg(F.sum(F.lit(weight)).alias("_rows"))
    large_keys_df, count = checkpoint_with_count(
        group_sizes_df.filter(F.col("_rows") > max_size).drop("_rows")
    )
    if not count:
        return df, None
    large_keys_df = broadcast_if_small(large_keys_df, count)
    return join_group_aggregates(
        df, large_keys_df, keys, "left_anti"
    ), join_group_aggregates(df, large_keys_df, keys, "left_semi")


def _get_interpolation_ranks(
    count: Column, percent: int
) -> tuple[Column, Column, Column]:
    """Return the zero-based ranks around a percentile and the interpolation weight in hundredths.

    Integer arithmetic avoids rounding error when a percentile is exactly halfway between two values.
    """
    scaled_rank = (count - 1) * percent
    scale = F.lit(100)
    lower_rank = F.call_function("div", scaled_rank, scale)
    upper_rank = F.call_function("div", scaled_rank + 99, scale)
    return lower_rank, upper_rank, scaled_rank % scale


def _interpolate(low: Column, high: Column, weight_pct: Column) -> Column:
    return low + (high - low) * weight_pct / 100


def _percentiles_by_collect(
    df: DataFrame,
    keys: Sequence[str],
    specs: PercentileSpecs,
    extra_aggs: Sequence[Column],
    copies: str | None,
) -> DataFrame:
    def collect_values(value: Column) -> Column:
        if not copies:
            return F.collect_list(value)
        repeated = F.array_repeat(value, F.col(copies).cast("int"))
        return F.flatten(F.collect_list(F.when(value.isNotNull(), repeated)))

    def compute_percentile(column: str, percent: int) -> Column:
        values = F.col(f"_sorted_{column}")
        lower_rank, upper_rank, weight_pct = _get_interpolation_ranks(
            F.size(values), percent
        )
        return _interpolate(
            F.get(values, lower_rank), F.get(values, upper_rank), weight_pct
        )

    sorted_arrays = {
        f"_sorted_{column}": F.sort_array(collect_values(F.col(column).cast("double")))
        for column, _ in specs.values()
    }
    return (
        df.groupBy(*keys)
        .agg(
            *extra_aggs, *(values.alias(name) for name, values in sorted_arrays.items())
        )
        .withColumns({name: compute_percentile(*spec) for name, spec in specs.items()})
        .drop(*sorted_arrays)
    )


def _percentiles_by_histogram(
    df: DataFrame, keys: Sequence[str], specs: PercentileSpecs, weight: Column
) -> DataFrame:
    columns = list(dict.fromkeys(column for column, _ in specs.values()))
    series_keys = [*keys, "_column"]
    bin_keys = [*series_keys, "_band"]
    value = F.col("_value")
    row_count = F.col("_rows")
    end_rank = F.col("_end")

    # Each bin, and later each distinct value, covers the rank range [`_end` - `_rows`, `_end`).
    has_target_rank = F.lit(False)
    percentile_aggs = []
    for name, (column, percent) in specs.items():
        *ranks, weight_pct = _get_interpolation_ranks(F.col("_total"), percent)
        has_lower, has_upper = (
            (F.col("_column") == columns.index(column))
            & rank.between(end_rank - row_count, end_rank - 1)
            for rank in ranks
        )
        has_target_rank = has_target_rank | has_lower | has_upper
        low = F.max(F.when(has_lower, value))
        high = F.max(F.when(has_upper, value))
        percentile_aggs.append(
            _interpolate(low, high, F.max(F.when(has_lower, weight_pct))).alias(name)
        )

    values = F.array(*(F.col(column).cast("double") for column in columns))
    histogram_df = (
        df.select(
            *keys,
            weight.alias("_rows"),
            F.posexplode(values).alias("_column", "_value"),
        )
        .filter(value.isNotNull())
        .groupBy(*series_keys, "_value")
        .agg(F.sum(row_count).alias("_rows"))
        .withColumn(
            "_band", F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BAND_RESOLUTION)
        )
    )
    series_window = Window.partitionBy(series_keys)
    target_bins_df = (
        histogram_df.groupBy(bin_keys)
        .agg(F.sum(row_count).alias("_rows"))
        .withColumn("_end", F.sum(row_count).over(series_window.orderBy("_band")))
        .withColumn("_total", F.sum(row_count).over(series_window))
        .filter(has_target_rank)
        .select(*bin_keys, "_total", (end_rank - row_count).alias("_before_band"))
    )
    bin_running_count = F.sum(row_count).over(
        Window.partitionBy(bin_keys).orderBy(value)
    )
    return (
        join_group_aggregates(histogram_df, target_bins_df, bin_keys)
        .withColumn("_end", F.col("_before_band") + bin_running_count)
        .groupBy(*keys)
        .agg(*percentile_aggs)
    )

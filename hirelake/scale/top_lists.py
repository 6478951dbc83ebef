"""Most frequent names per group, computed for several lookback windows at once."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.scale.percentiles import MAX_COLLECTED_ROWS, split_by_group_size
from hirelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

_SORT_KEYS = [
    ("group", "ascending"),
    ("weight_sum", "descending"),
    ("name", "ascending"),
]


def get_most_frequent_names(
    df: DataFrame,
    key: str,
    limits: Mapping[str, int],
    windows: Sequence[int],
    max_collected_rows: int = MAX_COLLECTED_ROWS,
) -> DataFrame:
    """Return the most frequent names per ``key`` and ``window_days``, breaking ties by name.

    ``limits`` maps each array column to the number of names to keep. A row counts in every window
    at least as long as its ``age``. Keys must be non-null strings; null names are ignored.

    Rows of small groups are shuffled once with their arrays intact. Larger groups are
    pre-aggregated map-side, so only one count per name and window reaches the ranking task.
    """
    windows = sorted(set(windows))
    shortest_window = F.coalesce(
        *(F.when(F.col("age") <= days, days) for days in windows)
    )
    df = df.select(key, shortest_window.alias("age"), *limits)
    small_df, large_df = split_by_group_size(df, [key], max_collected_rows)
    weighted_df = small_df.withColumn("count", F.lit(1).cast("bigint"))
    if large_df is not None:
        weighted_df = weighted_df.unionByName(_count_names(large_df, key, list(limits)))

    def rank_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_groups(batches, key):
            encoded_keys = batch[key].dictionary_encode()
            indexed_batch, num_groups = batch.append_column(
                "_group", encoded_keys.indices
            ), len(encoded_keys.dictionary)
            for days in windows:
                window_batch = indexed_batch.filter(pc.less_equal(batch["age"], days))
                top_names = {
                    column: _top_names_per_group(
                        window_batch, column, num_groups, limit
                    )
                    for column, limit in limits.items()
                }
                window_days = np.full(num_groups, days, np.int32)
                yield pa.record_batch(
                    {
                        key: encoded_keys.dictionary,
                        "window_days": window_days,
                        **top_names,
                    }
                )

    array_fields_ddl = ", ".join(f"{column} array<string>" for column in limits)
    partitioned_df = weighted_df.repartition(key).sortWithinPartitions(key)
    return partitioned_df.mapInArrow(
        rank_names, f"{key} string, window_days int, {array_fields_ddl}"
    )


def _count_names(df: DataFrame, key: str, array_cols: Sequence[str]) -> DataFrame:
    """Return a ``count`` per group, age, array column and name, with the name as a one-element array."""
    singleton_arrays = (
        F.when(F.col("_list") == index, F.array("_name"))
        for index in range(len(array_cols))
    )
    return (
        df.select(
            key, "age", F.posexplode(F.array(*array_cols)).alias("_list", "_names")
        )
        .select(key, "age", "_list", F.explode_outer("_names").alias("_name"))
        .groupBy(key, "age", "_list", "_name")
        .count()
        .select(key, "age", *singleton_arrays, "count")
        .toDF(key, "age", *array_cols, "count")
    )


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches sorted by ``key`` so that no group spans two batches."""
    buffered_batches = []
    for batch in filter(len, batches):
        if last_group_start := pc.index(batch[key], batch[key][-1]).as_py():
            yield _concat_batches([*buffered_batches, batch[:last_group_start]])
            buffered_batches = []
        buffered_batches.append(batch[last_group_start:])
    if buffered_batches:
        yield _concat_batches(buffered_batches)


def _concat_batches(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    (combined_batch,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
    return combined_batch


def _top_names_per_group(
    batch: pa.RecordBatch, column: str, num_groups: int, limit: int
) -> pa.ListArray:
    """Return the ``limit`` most frequent names in an array ``column`` for each ``_group`` index."""
    row_indices = pc.list_parent_indices(batch[column])
    names = batch[column].flatten()
    exploded = {
        "group": batch["_group"].take(row_indices),
        "name": names,
        "weight": batch["count"].take(row_indices),
    }
    grouped = (
        pa.table(exploded).drop_null().group_by(["group", "name"], use_threads=False)
    )
    ranked = grouped.aggregate([("weight", "sum")]).sort_by(_SORT_KEYS)
    group_ids = ranked["group"].to_numpy()
    group_bounds = np.arange(num_groups + 1)
    is_top_n = (
        np.arange(len(group_ids)) - np.searchsorted(group_ids, group_bounds)[group_ids]
        < limit
    )
    top_names = ranked["name"].combine_chunks().filter(is_top_n)
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids[is_top_n], group_bounds), top_names
    )

"""Row key helpers for applying filters computed on narrow tables to the original wide rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.scale.joins import broadcast_if_small
from hirelake.session import checkpoint_with_count


def row_key(*columns: str) -> Column:
    """Return a 128-bit hash of the given columns. Unlike an id, it is never null or ambiguous."""
    hash_inputs = [expr for name in columns for expr in (F.isnull(name), F.col(name))]
    return F.struct(
        F.xxhash64(*hash_inputs).alias("high"),
        F.xxhash64(F.lit(1), *hash_inputs).alias("low"),
    )


def drop_rows_by_key(df: DataFrame, key: Column, excluded_df: DataFrame) -> DataFrame:
    """Drop the rows whose ``key`` matches a ``row_key`` in ``excluded_df``.

    The excluded keys are counted, and broadcast if there are few, to avoid shuffling the wide rows.
    """
    keys_df, num_keys = checkpoint_with_count(excluded_df.select("row_key").distinct())
    return df.join(
        broadcast_if_small(keys_df, num_keys), key == keys_df["row_key"], "left_anti"
    )

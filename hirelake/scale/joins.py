"""Join helpers for large tables with skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# These limits keep a broadcast of narrow rows or 8-byte key hashes to a few tens of megabytes.
MAX_BROADCAST_ROWS = 250_000
MAX_BROADCAST_KEYS = 1_000_000
# These limits on key count and key size keep a pushed-down filter to a few megabytes.
MAX_PUSHDOWN_KEYS = 4_000
MAX_PUSHDOWN_KEY_BYTES = 1_000
# Maximum number of 64-bit words in a Bloom filter. Each key sets four bits in a single word.
FILTER_WORDS = 1 << 19


def broadcast_if_small(narrow: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a DataFrame of a few short columns if ``row_count`` is small enough."""
    return F.broadcast(narrow) if row_count <= MAX_BROADCAST_ROWS else narrow


def join_group_aggregates(
    df: DataFrame, aggregates_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group aggregates to each group's rows, using null-safe equality on ``keys``.

    Adaptive execution splits a skewed partition across tasks only when both sides of a join come
    directly from a shuffle. After ``groupBy(keys)``, a plain join on ``keys`` reuses the
    aggregate's partitioning, so a hot key would stay in one task. A null-safe comparison hashes
    differently, so the small aggregate is reshuffled and the skew join optimization applies.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_condition = [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    return df.join(
        aggregates_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def left_join_salting_nulls(
    df: DataFrame, table: DataFrame, key: str, salt_col: str
) -> DataFrame:
    """Left-join ``table`` on a ``key`` that is null in many rows.

    Null keys never match, but a plain join shuffles them all to one task. Salting them with
    ``salt_col``, a row identifier, spreads them across partitions.
    """
    lookup_df = table.filter(F.isnotnull(key)).withColumnRenamed(key, "_looked_up")
    salted_hash = F.xxhash64(key, F.when(F.isnull(key), F.col(salt_col)))
    join_condition = [
        F.col(key) == F.col("_looked_up"),
        salted_hash == F.xxhash64("_looked_up"),
    ]
    return df.join(lookup_df, join_condition, "left").drop("_looked_up")


def prefilter_by_keys(
    table: DataFrame, keys_df: DataFrame, keys: Sequence[str], key_count: int
) -> DataFrame:
    """Prefilter a large table, without shuffling it, before it is joined to ``keys_df``.

    ``key_count`` is the row count of ``keys_df`` or an upper bound. Up to ``MAX_BROADCAST_KEYS``,
    key hashes are broadcast and rows that cannot match are dropped during the scan. Above that,
    the table is returned unfiltered. In both cases the caller must still perform the exact join.
    """
    if key_count > MAX_BROADCAST_KEYS:
        return table
    hashes_df = F.broadcast(keys_df.select(F.xxhash64(*keys).alias("_wanted")))
    return table.join(hashes_df, F.xxhash64(*keys) == F.col("_wanted"), "left_semi")


def split_by_bloom_filter(
    table: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a table, without shuffling it, into rows that may match ``keys_df`` and rows that cannot.

    The keys are aggregated into a Bloom filter, so the broadcast size is bounded for any number of
    keys. The first DataFrame contains every match plus false positives, whose rate stays low up to
    a few million keys. The caller must still perform the exact join. Key types must be the same on
    both sides.
    """
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("bigint")
    word_index = F.pmod(key_hash, FILTER_WORDS)
    bit_positions = (
        F.pmod(F.shiftright(key_hash, shift), 64).cast("int")
        for shift in range(40, 64, 6)
    )
    bit_flags = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    bitmask = reduce(lambda acc, flag: acc.bitwiseOR(flag), bit_flags)

    bloom_filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    joined_df = table.join(
        F.broadcast(bloom_filter_df), word_index == F.col("_word"), "left"
    )
    may_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return tuple(
        joined_df.filter(condition).drop("_word", "_bits")
        for condition in (may_match, ~may_match)
    )


def apply_bloom_filter(
    table: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the possible matches from ``split_by_bloom_filter``, the only rows a join must shuffle."""
    return split_by_bloom_filter(table, keys_df, keys)[0]


def prefilter_with_pushdown(
    table: DataFrame, keys_df: DataFrame, key: str, key_count: int
) -> DataFrame:
    """Like ``prefilter_by_keys`` for one string ``key``, but avoid a full scan for small key sets.

    Up to ``MAX_PUSHDOWN_KEYS`` short keys are pushed down to the scan as a predicate. Spark then
    opens only their buckets and decodes only the row groups whose Bloom filter matches a key.
    """
    if key_count <= MAX_PUSHDOWN_KEYS:
        # Hex-encoded keys need no escaping, and the whole list is parsed in a single call.
        encoded_key = F.when(F.octet_length(key) <= MAX_PUSHDOWN_KEY_BYTES, F.hex(key))
        hex_keys = {
            hex_key
            for (hex_key,) in keys_df.dropna(subset=key).select(encoded_key).collect()
        }
        if None not in hex_keys:
            literals = ", ".join(
                f"CAST(X'{hex_key}' AS STRING)" for hex_key in sorted(hex_keys)
            )
            return table.filter(f"{key} IN ({literals or 'NULL'})")
    return prefilter_by_keys(table, keys_df, [key], key_count)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

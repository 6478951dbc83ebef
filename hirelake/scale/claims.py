"""Greedy, order-based deduplication on two independent keys."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.scale.components import connected_components
from hirelake.scale.joins import broadcast_if_small, join_group_aggregates, union_all
from hirelake.scale.ranking import with_row_number
from hirelake.session import checkpoint, checkpoint_with_count, new_scratch_path

# Number of rows that one task processes sequentially.
BLOCK_ROWS = 100_000

_KEY_COLUMNS = ("_first_key", "_second_key")
_CANDIDATE_COLUMNS = ("_order", *_KEY_COLUMNS)
# Candidate status: kept, or dropped because its first key, second key or both are already taken.
_WON = b"w"
_FIRST_TAKEN = b"1"
_SECOND_TAKEN = b"2"
_BOTH_TAKEN = b"3"


def deduplicate_by_either_key(
    df: DataFrame,
    order_col: str,
    first_key: str,
    second_key: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep each row that shares neither key with an earlier kept row, ordered by ``order_col``.

    Returns the three named columns of the kept rows. Keys must be non-null strings, and rows with
    the same ``order_col`` value must be exact duplicates.

    A dropped row does not reserve its keys, so deduplicating on one key and then the other would
    drop too many rows. Rows that come first on both keys are kept immediately, and rows that
    conflict with them are dropped. This leaves only chains of rows linked by alternating keys. If
    those exceed one block, separate chains are processed in parallel and long chains block by
    block. No row is resolved twice, and the result is exact for any chain length.
    """
    claims = df.select(order_col, first_key, second_key).toDF(*_CANDIDATE_COLUMNS)
    initial_winners_df, count = checkpoint_with_count(
        _select_first_on_both_keys(claims)
    )
    claims, count = checkpoint_with_count(
        _get_remaining_candidates(claims, initial_winners_df, count)
    )
    winner_dfs = [initial_winners_df]
    if count > block_rows:
        winner_dfs += _resolve_chains_by_block(claims, block_rows)
    elif count:
        winner_dfs.append(_walk(claims.withColumn("_chain", F.lit(0)).coalesce(1)))
    return union_all(
        part_df.select(*_CANDIDATE_COLUMNS) for part_df in winner_dfs
    ).toDF(order_col, first_key, second_key)


def _prefix_key(key_index: int, key: str) -> Column:
    """Prefix a key with its index so that values from the two key columns cannot collide."""
    return F.concat(F.lit(str(key_index)), key)


def _explode_keys(claims: DataFrame) -> DataFrame:
    """Explode each candidate into two ``(_order, _key)`` rows, one per prefixed key."""
    prefixed_keys = F.array(
        *(_prefix_key(key_index, key) for key_index, key in enumerate(_KEY_COLUMNS))
    )
    return claims.select("_order", F.explode(prefixed_keys).alias("_key"))


def _select_first_on_both_keys(claims: DataFrame) -> DataFrame:
    min_order_df = (
        _explode_keys(claims).groupBy("_key").agg(F.min("_order").alias("_order"))
    )
    unprefixed_keys = (
        F.substr(agg_func("_key"), F.lit(2)) for agg_func in (F.min, F.max)
    )
    key_counts_df = (
        min_order_df.groupBy("_order")
        .agg(*unprefixed_keys, F.count("*"))
        .toDF(*_CANDIDATE_COLUMNS, "keys_led")
    )
    return key_counts_df.filter("keys_led = 2").drop("keys_led")


def _drop_conflicting_candidates(
    claims: DataFrame, winners_df: DataFrame, count: int
) -> DataFrame:
    """Drop candidates that share a key with any of the ``count`` rows in ``winners_df``."""
    taken_keys_df = broadcast_if_small(
        _explode_keys(winners_df).drop("_order"), 2 * count
    )
    for key_index, key in enumerate(_KEY_COLUMNS):
        keyed_df = claims.withColumn("_key", _prefix_key(key_index, key))
        claims = join_group_aggregates(keyed_df, taken_keys_df, ["_key"], "left_anti")
    return claims.drop("_key")


def _get_remaining_candidates(
    claims: DataFrame, winners_df: DataFrame, count: int
) -> DataFrame:
    """Return the first non-conflicting candidate per key pair, since later ones can never be kept."""
    eligible_df = _drop_conflicting_candidates(claims, winners_df, count)
    return eligible_df.groupBy(*_KEY_COLUMNS).agg(F.min("_order").alias("_order"))


def _resolve_chains_by_block(claims: DataFrame, block_rows: int) -> Iterator[DataFrame]:
    """Yield the kept rows of every chain's first block, then of every second block, and so on."""
    blocks_df = _assign_blocks(claims, block_rows)
    prior_winners_df = blocks_df.limit(0)
    prior_winner_count = 0
    for block, count in sorted(blocks_df.groupBy("block").count().collect()):
        eligible_df = _drop_conflicting_candidates(
            blocks_df.filter(F.col("block") == block),
            prior_winners_df,
            prior_winner_count,
        )
        winners_df = checkpoint(
            _walk(eligible_df.repartition(math.ceil(count / block_rows), "_chain"))
        )
        yield winners_df
        carryover_df = prior_winners_df.unionByName(winners_df).filter(
            F.col("_last_rival") > block
        )
        prior_winners_df, prior_winner_count = checkpoint_with_count(carryover_df)


def _assign_blocks(claims: DataFrame, block_rows: int) -> DataFrame:
    """Add each candidate's chain, its block in that chain, and the last block sharing one of its keys.

    The result is written partitioned by block, so each iteration reads only its own partition.
    """
    # A hash collision is harmless: it only merges two chains into one.
    key_hashes = [F.xxhash64(F.lit(key), key) for key in _KEY_COLUMNS]
    components_df = connected_components(claims.select(key_hashes).toDF(*_KEY_COLUMNS))
    chains_df = join_group_aggregates(
        claims.withColumn("node", key_hashes[0]), components_df, ["node"], "left"
    ).select(*_CANDIDATE_COLUMNS, F.coalesce("root", "node").alias("_chain"))
    blocks_df = checkpoint(
        with_row_number(chains_df, "block", ["_order"], ["_chain"]).withColumn(
            "block", F.ceil(F.col("block") / block_rows)
        )
    )
    annotated_df = blocks_df
    for key in _KEY_COLUMNS:
        last_blocks_df = blocks_df.groupBy(key).agg(F.max("block").alias(f"_last{key}"))
        annotated_df = join_group_aggregates(annotated_df, last_blocks_df, [key])
    last_conflict_block = F.greatest(*(f"_last{key}" for key in _KEY_COLUMNS)).alias(
        "_last_rival"
    )

    scratch_path = new_scratch_path(claims.sparkSession, "claims")
    output_df = annotated_df.select(*blocks_df.columns, last_conflict_block).hint(
        "rebalance", "block"
    )
    output_df.write.partitionBy("block").parquet(scratch_path)
    return claims.sparkSession.read.parquet(scratch_path)


def _walk(claims: DataFrame) -> DataFrame:
    """Resolve each ``_chain`` sequentially and return its kept rows.

    Each chain must fit in one block and have no unresolved conflicts outside it.

    A fold records one status byte per candidate. A key is taken if the previous candidate with
    that key was kept or found it taken, so each candidate needs to look up only two bytes.
    """
    position = F.row_number().over(Window.partitionBy("_chain").orderBy("_order"))
    previous_positions = (
        F.lag("_turn")
        .over(Window.partitionBy("_chain", key).orderBy("_turn"))
        .alias(key)
        for key in _KEY_COLUMNS
    )

    def append_status(statuses: Column, step: Column) -> Column:
        first_taken, second_taken = (
            F.substr(statuses, step[key], F.lit(1)).isin(
                _WON, taken_status, _BOTH_TAKEN
            )
            for key, taken_status in zip(_KEY_COLUMNS, (_FIRST_TAKEN, _SECOND_TAKEN))
        )
        conflict_status = F.when(first_taken & second_taken, _BOTH_TAKEN).when(
            first_taken, _FIRST_TAKEN
        )
        return F.concat(
            statuses, conflict_status.when(second_taken, _SECOND_TAKEN).otherwise(_WON)
        )

    def filter_winners(statuses: Column) -> Column:
        return F.filter(
            "steps", lambda step: F.substr(statuses, step["_turn"], F.lit(1)) == _WON
        )

    step = F.struct(
        "_turn", *previous_positions, F.struct(*claims.columns).alias("claim")
    )
    return (
        claims.withColumn("_turn", position)
        .select("_chain", step.alias("step"))
        .groupBy("_chain")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .select(
            F.inline(
                F.aggregate("steps", F.lit(b""), append_status, filter_winners)["claim"]
            )
        )
    )

"""Generate similarity join candidates with prefix, length and position filters (Xiao et al., 2008).

The filters have no false negatives. All sets use one global shingle order, rarest first. The
overlap of two sets is bounded by what remains of each from their first common shingle onwards, so
similar sets must share an early shingle. Boilerplate sorts last, and only pairs up sets that
contain little else.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.batches import map_texts, lengths_to_offsets
from hirelake.llm.shingles import shingle_sets
from hirelake.scale.joins import join_group_aggregates
from hirelake.session import checkpoint


def find_cross_cluster_pairs(
    texts_df: DataFrame, shingle_words: int, threshold_pct: int, block_rows: int
) -> DataFrame:
    """Return distinct candidate pairs ``(node, other)`` from ``(node, family, n_shingles, text)``.

    The result includes every pair of nodes from different clusters (``family``) whose Jaccard
    similarity is at least ``threshold_pct`` percent. Nodes that share a shingle are joined in
    blocks of about ``block_rows`` rows; the block size does not affect the result.
    """
    index_df = _build_prefix_index(
        with_shingle_sets(texts_df, shingle_words), threshold_pct
    )
    if index_df.isEmpty():
        return index_df.select("node", F.col("node").alias("other")).limit(0)
    return _generate_candidate_pairs(index_df, block_rows)


def with_shingle_sets(texts_df: DataFrame, shingle_words: int) -> DataFrame:
    """Replace the ``text`` column with a ``set`` column of its hashed shingles."""

    def hash_shingles(batch: pa.Array) -> pa.Array:
        sets = shingle_sets(batch, shingle_words)
        offsets = lengths_to_offsets([len(shingles) for shingles in sets]).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))

    hashed_df = texts_df.withColumn(
        "set", map_texts("text", hash_shingles, "array<long>")
    )
    return checkpoint(hashed_df.drop("text"))


def find_candidate_nodes(sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each ``node`` from ``with_shingle_sets`` that could match one in another ``family``."""
    return _build_prefix_index(sets_df, threshold_pct).select("node").distinct()


def assign_block(count: str) -> Column:
    """Hash ``node`` to a block id. ``count`` names the column with the number of blocks."""
    return F.pmod(F.xxhash64("node"), F.col(count))


def explode_blocks(count: str) -> Column:
    """Return an array of all block ids. ``count`` names the column with the number of blocks."""
    return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)


def _build_prefix_index(sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Index the prefix shingles shared across clusters, keeping nodes that pass the length filter."""
    prefixes_df = checkpoint(_extract_prefixes(sets_df, threshold_pct))
    bounds_df = prefixes_df.groupBy("shingle").agg(
        F.min("n_shingles").alias("smallest"),
        F.max("reach").alias("widest"),
        (F.min("family") < F.max("family")).alias("mixed"),
    )
    return checkpoint(
        join_group_aggregates(prefixes_df, bounds_df.filter("mixed"), ["shingle"])
        .filter("smallest <= reach AND n_shingles <= widest")
        .select(prefixes_df.columns)
    )


def _extract_prefixes(sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each node's prefix: the shingles that could be the first shared with a similar set.

    ``reach`` is the maximum size of a set that could match with that first common shingle.
    """
    node_cols = ("node", "family", "n_shingles")
    shingles_df = sets_df.select(*node_cols, F.explode("set").alias("shingle"))
    shared_df = (
        shingles_df.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    max_match_size = F.expr(
        f"({100 + threshold_pct} * remaining) DIV {threshold_pct} - n_shingles"
    )
    return (
        join_group_aggregates(shingles_df, shared_df, ["shingle"])
        .withColumn("remaining", F.row_number().over(frequency_window).cast("long"))
        .filter(100 * F.col("remaining") >= threshold_pct * F.col("n_shingles"))
        .select("shingle", *node_cols, max_match_size.alias("reach"))
    )


def _generate_candidate_pairs(index_df: DataFrame, block_rows: int) -> DataFrame:
    """Self-join the index on shingle, keeping pairs whose sizes are within each other's ``reach``.

    Each shingle's largest cluster appears only on the left (``host``) side of the join, so its
    near-duplicates are never joined with each other.
    """
    block_plan_df = checkpoint(
        index_df.groupBy("shingle", "family")
        .count()
        .groupBy("shingle")
        .agg(
            F.max_by("family", F.struct("count", "family")).alias("largest"),
            F.ceil(F.sum("count") / block_rows).alias("blocks"),
            F.ceil((F.sum("count") - F.max("count")) / block_rows).alias("visits"),
        )
        .filter("visits > 0")
    )
    planned_df = join_group_aggregates(index_df, block_plan_df, ["shingle"])
    left_df = planned_df.withColumns(
        {"block": assign_block("blocks"), "visit": F.explode(explode_blocks("visits"))}
    )
    right_df = planned_df.filter("family != largest").withColumns(
        {"block": F.explode(explode_blocks("blocks")), "visit": assign_block("visits")}
    )
    return (
        left_df.alias("host")
        .join(right_df.alias("visitor"), ["shingle", "block", "visit"])
        .filter("host.family = host.largest OR host.family < visitor.family")
        .filter("host.n_shingles <= visitor.reach AND visitor.n_shingles <= host.reach")
        .select(
            F.least("host.node", "visitor.node").alias("node"),
            F.greatest("host.node", "visitor.node").alias("other"),
        )
        .distinct()
    )

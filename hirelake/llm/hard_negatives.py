"""Mine hard negatives: rows of another label that score nearly as well as an anchor's positives.

Anchors are partitioned into blocks and candidates into shards, both of bounded size, and each
(block, shard) pair is one unit of work. The first pass cogroups within each label to find the
positives, whose scores define the score windows for negatives. The second pass traverses each
block's spanning tree against each shard and prunes candidates that cannot fall in a window
(``anchor_tree``). Each pair emits only its top-k rows. Nothing is broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hirelake.llm.anchor_tree import (
    cast_for_exact_matmul,
    score_with_pruning,
    minimum_spanning_tree,
)
from hirelake.scale.joins import join_group_aggregates
from hirelake.scale.ranking import top_n_per_group, with_row_number
from hirelake.session import checkpoint, checkpoint_with_count, checkpoint_with_metrics

_POSITIVES_SCHEMA = pa.schema(
    dict.fromkeys(("id", "positive_id", "positive_score"), pa.int64())
)
_TRIPLETS_SCHEMA = pa.schema(
    dict.fromkeys(
        ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"),
        pa.int64(),
    )
)


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings: the number of ``positives`` per anchor and ``negatives`` per positive.

    A negative must score between ``min_percent`` and ``max_percent`` of its positive's score:
    lower is too easy, and higher is likely mislabelled. A block holds ``block_anchors`` anchors and
    a shard about ``shard_components`` vector components; neither setting affects the results. Every
    shard is shuffled once per block and every block once per shard, so blocks and shards should
    have similar row counts.
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    block_anchors: int = 4096
    shard_components: int = 400_000

    def __post_init__(self):
        counts = (
            self.positives,
            self.negatives,
            self.block_anchors,
            self.shard_components,
        )
        if min(counts) < 1 or not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError(
                "counts must be positive, and percents in order from 0 to 100"
            )

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive integer bounds on a negative's score."""
        min_score = -(-self.min_percent * positive_score // 100)
        return min_score, self.max_percent * positive_score // 100


def quantize_labelled_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize ``(vec_id, label, embedding)`` to ``(id, label, vector)`` with ``floor(scale * x)``.

    Rows whose embedding is null or contains a null or non-finite component are dropped.
    """
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(is_finite).select(
        F.col("vec_id").alias("id"), "label", vector.alias("vector")
    )


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` holds ``(id, label, vector)`` with integer components. Scores are inner products,
    exact if they fit in 64 bits. Rows are ranked by descending score, with ties broken by smaller
    id. An anchor's positives are the top-ranked other rows with the same label, and a positive's
    negatives are the top-ranked rows with a different label within its score window. A positive
    that scores below zero has no negatives.

    Rows with a null id, label, vector or component are dropped. Shorter or empty vectors are
    zero-padded. Rows are deduplicated by id, keeping the smallest label and vector. Other columns
    are ignored, and an empty or single-label input gives an empty result.
    """
    non_null_df = vectors.select(
        F.col("id").cast("long").alias("id"),
        F.col("label").cast("string").alias("label"),
        F.col("vector").cast("array<long>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).dropna()
    deduped_df, row_count, dimensions = checkpoint_with_metrics(
        non_null_df.where(F.forall("vector", F.isnotnull))
        .groupBy("id")
        .agg(F.min(F.struct("label", "vector", "is_anchor")).alias("first"))
        .select("id", "first.*"),
        F.count(F.lit(1)),
        F.max(F.size("vector")),
    )
    rows_per_shard = max(config.shard_components // ((dimensions or 0) + 1), 1)
    num_shards = max(math.ceil(row_count / rows_per_shard), 1)
    positives = _find_positives(deduped_df, rows_per_shard, num_shards, config)
    anchors, num_blocks = _build_anchor_trees(
        deduped_df.where("is_anchor").join(positives, "id"), config
    )

    def search_negatives(block: pa.Table, shard: pa.Table) -> list[tuple]:
        anchor_matrix, candidate_matrix = _to_padded_matrices(block, shard)
        ids = shard["id"].to_numpy()
        anchor_rows = block.select(["id", "label", "positives"]).to_pylist()
        labels = shard["label"].combine_chunks().dictionary_encode()
        label_codes = labels.indices.to_numpy()
        label_names = labels.dictionary.to_pylist()
        code_by_label = {name: code for code, name in enumerate(label_names)}
        windows = [
            np.array([config.window(p["score"]) for p in row["positives"]])
            for row in anchor_rows
        ]
        traversal = score_with_pruning(
            anchor_matrix, block["parent"].to_numpy(), windows, candidate_matrix
        )
        results = []
        for anchor_idx, scored_indices, scores in traversal:
            anchor, (min_scores, max_scores) = (
                anchor_rows[anchor_idx],
                windows[anchor_idx].T,
            )
            eligible = np.flatnonzero(
                (scores >= min_scores.min()) & (scores <= max_scores.max())
            )
            eligible = eligible[
                label_codes[scored_indices[eligible]]
                != code_by_label.get(anchor["label"], -1)
            ]
            top_indices = _top_k_per_window(
                eligible, scores, windows[anchor_idx], config.negatives
            )
            results += [
                (
                    anchor["id"],
                    positive["id"],
                    ids[scored_indices[i]],
                    positive["score"],
                    scores[i],
                )
                for positive, indices in zip(anchor["positives"], top_indices)
                for i in indices
            ]
        return results

    triplets = _cogroup_apply(
        anchors.withColumn("shard", _explode_buckets(F.lit(num_shards))),
        deduped_df.withColumns(
            {
                "shard": _hash_bucket(F.lit(num_shards)),
                "block": _explode_buckets(F.lit(num_blocks)),
            }
        ),
        ["block", "shard"],
        num_blocks * num_shards,
        search_negatives,
        _TRIPLETS_SCHEMA,
    )
    pair_keys = ["anchor_id", "positive_id"]
    order_by = [F.desc("negative_score"), "negative_id"]
    top_negatives = top_n_per_group(triplets, pair_keys, order_by, config.negatives)
    return top_negatives.select(*pair_keys, "rank", *_TRIPLETS_SCHEMA.names[2:])


def _find_positives(
    df: DataFrame, rows_per_shard: int, num_shards: int, config: MiningConfig
) -> DataFrame:
    """Return each anchor's ``positives`` as a list of ``(id, score)``, sharding large labels."""
    bucket_counts = df.groupBy("label").agg(
        F.ceil(F.count_if("is_anchor") / config.block_anchors).alias("blocks"),
        F.ceil(F.count("*") / rows_per_shard).alias("shards"),
    )
    joined_df = join_group_aggregates(df, bucket_counts.where("blocks > 0"), ["label"])

    def search_positives(block: pa.Table, shard: pa.Table) -> list[tuple]:
        anchor_matrix, candidate_matrix = cast_for_exact_matmul(
            *_to_padded_matrices(block, shard)
        )
        ids, results = shard["id"].to_numpy(), []
        for anchor_id, anchor_vector in zip(block["id"].to_pylist(), anchor_matrix):
            scores = (candidate_matrix @ anchor_vector).astype(np.int64)
            top_indices = _top_k_indices(
                np.flatnonzero(ids != anchor_id), scores, config.positives
            )
            results += [(anchor_id, ids[i], scores[i]) for i in top_indices]
        return results

    label_blocks = F.col("blocks")
    label_shards = F.col("shards")
    anchors = joined_df.where("is_anchor")
    shard_positives = _cogroup_apply(
        anchors.withColumns(
            {
                "block": _hash_bucket(label_blocks),
                "shard": _explode_buckets(label_shards),
            }
        ),
        joined_df.withColumns(
            {
                "block": _explode_buckets(label_blocks),
                "shard": _hash_bucket(label_shards),
            }
        ),
        ["label", "block", "shard"],
        num_shards,
        search_positives,
        _POSITIVES_SCHEMA,
    )
    top_positives = top_n_per_group(
        shard_positives,
        ["id"],
        [F.desc("positive_score"), "positive_id"],
        config.positives,
    )
    positive = F.struct(
        F.col("positive_id").alias("id"), F.col("positive_score").alias("score")
    )
    return top_positives.groupBy("id").agg(F.collect_list(positive).alias("positives"))


def _build_anchor_trees(
    anchors: DataFrame, config: MiningConfig
) -> tuple[DataFrame, int]:
    """Assign each anchor a ``block`` and the index of its ``parent`` in that block's sorted ids.

    Anchors are ordered by label and component signs, which keeps the spanning tree's edges short.
    Returns the anchors and the number of blocks.
    """

    def add_parent_column(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        return block.append_column(
            "parent", pa.array(minimum_spanning_tree(*_to_padded_matrices(block)))
        )

    anchors, anchor_count = checkpoint_with_count(anchors.drop("is_anchor"))
    signs = F.transform("vector", lambda component: component >= 0)
    numbered_df = with_row_number(
        anchors.withColumn("signs", signs), "place", ["label", "signs", "id"]
    )
    blocked_df = numbered_df.select(
        *anchors.columns,
        F.expr(f"(place - 1) DIV {config.block_anchors}").alias("block"),
    )
    schema = blocked_df.withColumn("parent", F.lit(None).cast("long")).schema
    num_blocks = max(math.ceil(anchor_count / config.block_anchors), 1)
    return (
        checkpoint(blocked_df.groupBy("block").applyInArrow(add_parent_column, schema)),
        num_blocks,
    )


def _cogroup_apply(
    anchors: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    num_groups: int,
    func: Callable[[pa.Table, pa.Table], list[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Cogroup anchors and candidates by ``keys`` and apply ``func``, with both sorted by id."""

    def apply_to_group(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = (
            func(block.sort_by("id"), shard.sort_by("id"))
            if len(block) and len(shard)
            else []
        )
        return pa.table(
            list(np.array(results, np.int64).reshape(-1, len(schema)).T), schema=schema
        )

    # Groups are compute-heavy for their size, so AQE must not coalesce partitions by byte size.
    parallelism = anchors.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(max(num_groups, parallelism), 64 * parallelism)
    # Both sides derive from one DataFrame, so re-alias to avoid ambiguous columns in the cogroup.
    sides = (
        anchors,
        candidates.select([F.col(name).alias(name) for name in candidates.columns]),
    )
    blocks, shards = (
        side.repartition(num_partitions, *keys).groupBy(*keys) for side in sides
    )
    return blocks.cogroup(shards).applyInArrow(
        apply_to_group, from_arrow_schema(schema)
    )


def _hash_bucket(num_buckets: Column) -> Column:
    return F.pmod(F.xxhash64("id"), num_buckets)


def _explode_buckets(num_buckets: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), num_buckets - 1))


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to the rows of a matrix, zero-padded to a common width."""
    lengths = [pc.list_value_length(table["vector"]).to_numpy() for table in tables]
    columns = np.arange(max(row_lengths.max() for row_lengths in lengths))
    matrices = [np.zeros((len(table), len(columns)), np.int64) for table in tables]
    for matrix, table, row_lengths in zip(matrices, tables, lengths):
        matrix[columns < row_lengths[:, None]] = pc.list_flatten(
            table["vector"]
        ).to_numpy()
    return matrices


def _top_k_indices(indices: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Return the ``count`` top-scoring of the ascending ``indices``. Lower indices win ties."""
    if len(indices) > count:
        indices = indices[
            scores[indices] >= np.partition(scores[indices], -count)[-count]
        ]
    return indices[np.argsort(~scores[indices], kind="stable")[:count]]


def _top_k_per_window(
    indices: np.ndarray, scores: np.ndarray, windows: np.ndarray, count: int
) -> list[list[int]]:
    """Return ``_top_k_indices`` for each (min, max) score window, using one shared ranking."""
    min_scores, max_scores = windows.T
    # Of the indices within every window's upper bound, only the top ``count`` can be selected.
    is_below = scores[indices] <= max_scores.min()
    above = indices[~is_below]
    below = indices[is_below]
    ranked = np.concatenate(
        [
            _top_k_indices(above, scores, len(above)),
            _top_k_indices(below, scores, count),
        ]
    )
    sort_keys = ~scores[ranked]
    starts = sort_keys.searchsorted(~max_scores)
    ends = np.minimum(sort_keys.searchsorted(~min_scores, "right"), starts + count)
    return [ranked[start:end].tolist() for start, end in zip(starts, ends)]

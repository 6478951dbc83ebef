"""Near-duplicate removal: generate candidates with an LSH forest, verify on full shingle sets.

1. Documents with identical shingle sets collapse into one node, so copies add no further cost.
2. The forest generates candidate pairs. Pairs with similar signatures are merged into clusters
   (the ``family`` column).
3. Where the forest is too dense to emit every pair, a prefix filter on the full sets generates all
   pairs that could link two clusters, and those with similar signatures merge them.
4. Texts are shuffled only for nodes in dense regions or clusters. Within a cluster, edges are
   verified on the full sets, whether or not that particular pair was a candidate.

A large cluster is split into blocks, and its most representative member, the anchor, is replicated
to each. Members connected to the anchor are in one component and need no further comparison. The
unmatched members (``is_stray``) are compared with every block, so no edge is missed. If they fill
more than one block themselves, the prefix filter first prunes members that cannot match another
component, and the rest are shuffled as their symmetric difference from the anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.batches import SLICE_BYTES, map_texts, release_memory, sanitize_text
from hirelake.llm.lsh_forest import (
    ForestConfig,
    to_digit_matrix,
    find_candidates_and_dense_nodes,
)
from hirelake.llm.prefix_filter import (
    assign_block,
    explode_blocks,
    with_shingle_sets,
    find_candidate_nodes,
    find_cross_cluster_pairs,
)
from hirelake.llm.rows import row_key, drop_rows_by_key
from hirelake.llm.shingles import find_component_roots, shingle_sets, signatures
from hirelake.scale.components import connected_components
from hirelake.scale.joins import broadcast_if_small, join_group_aggregates
from hirelake.session import checkpoint, checkpoint_with_metrics

_ROW_KEY_COLUMNS = ("doc_id", "text")
_EDGES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class NearDedupConfig:
    """Documents match if they share at least ``percent`` of their ``shingle_words``-word shingles.

    A task compares at most about two blocks, each limited to ``block_documents`` documents or
    ``block_shingles`` shingles, whichever is smaller. These two limits do not affect the results.
    """

    shingle_words: int = 5
    percent: int = 80
    forest: ForestConfig = ForestConfig()
    block_documents: int = 1000
    block_shingles: int = 600_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )


def find_near_duplicate_groups(
    docs_df: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row of ``(doc_id, text)``.

    ``component_id`` is the smallest id in a document's connected component, and the document with
    that id is ``kept``. The similarity threshold is inclusive. Texts are never truncated.

    A null or wordless text has no shingles and forms its own group. Each row is grouped by its own
    text, so duplicate rows give identical results. A null id sorts last, and is kept only if its
    group has no other id. Other columns are ignored, and empty input gives an empty result.
    """
    return _assign_components(docs_df, config).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs_df: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep one row per group with all of its columns, even if the smallest id is duplicated."""
    components_df = checkpoint(
        _assign_components(docs_df, config).filter("n_shingles > 0")
    )
    canonical_df = (
        components_df.filter("kept")
        .groupBy("root", "row_key")
        .count()
        .groupBy("root")
        .agg(
            F.min("row_key").alias("winner"),
            F.min_by("count", "row_key").alias("copies"),
        )
    )
    duplicates_df = checkpoint(
        join_group_aggregates(components_df, canonical_df, ["root"]).filter(
            "row_key != winner OR copies > 1"
        )
    )
    key = row_key(*_ROW_KEY_COLUMNS)
    unique_df = drop_rows_by_key(docs_df, key, duplicates_df)
    repeated_keys_df = (
        duplicates_df.filter("row_key = winner").select("winner").distinct()
    )
    if repeated_keys_df.isEmpty():
        return unique_df
    copies_df = docs_df.join(
        repeated_keys_df, key == repeated_keys_df["winner"], "left_semi"
    )
    deduped_df = copies_df.select(
        key.alias("key"), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    return unique_df.union(deduped_df.select("row.*"))


def _assign_components(docs_df: DataFrame, config: NearDedupConfig) -> DataFrame:
    keyed_df = docs_df.select(
        "doc_id", row_key(*_ROW_KEY_COLUMNS).alias("row_key"), "text"
    )
    sketches_df = checkpoint(
        keyed_df.withColumn("sketch", _minhash_sketch(config)).select(
            "doc_id", "row_key", "sketch.*"
        )
    )
    # Ids may be null or duplicated, so nodes get surrogate keys, which the checkpoint keeps stable.
    nodes_df = checkpoint(
        sketches_df.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(*(F.min(name).alias(name) for name in sketches_df.drop("digest").columns))
        .withColumn("node", F.monotonically_increasing_id())
    )
    similar_pairs_df, clusters_df = _cluster_candidates(keyed_df, nodes_df, config)
    members = checkpoint(
        _build_cluster_members(similar_pairs_df, clusters_df, nodes_df, config)
    )
    roots_df = _verify_components(checkpoint(_join_texts(members, keyed_df)), config)

    node_roots_df = nodes_df.join(roots_df, "node", "left").select(
        "digest", "doc_id", F.coalesce("root", "node").alias("root")
    )
    min_ids_df = node_roots_df.groupBy("root").agg(F.min("doc_id").alias("smallest"))
    labels_df = checkpoint(
        join_group_aggregates(node_roots_df.drop("doc_id"), min_ids_df, ["root"])
    )
    component_id = F.coalesce("smallest", "doc_id")
    return join_group_aggregates(sketches_df, labels_df, ["digest"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.equal_null("doc_id", component_id).alias("kept"),
        "row_key",
        "root",
    )


def _minhash_sketch(config: NearDedupConfig) -> Column:
    """Compute the size, 128-bit digest and MinHash signature of each text's shingle set."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, config.shingle_words)
        fields = {
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "signature": [
                row.tobytes() for row in signatures(sets, config.forest.digits)
            ],
        }
        return pa.record_batch(fields).to_struct_array()

    return map_texts(
        "text",
        sketch_batch,
        "struct<n_shingles: long, digest: binary, signature: binary>",
    )


def _join_texts(nodes_df: DataFrame, keyed_df: DataFrame) -> DataFrame:
    return (
        join_group_aggregates(
            keyed_df.drop("doc_id"),
            broadcast_if_small(nodes_df, nodes_df.count()),
            ["row_key"],
        )
        .withColumn("text", sanitize_text("text"))
        .dropDuplicates(["node"])
    )


def _cluster_candidates(
    keyed_df: DataFrame, nodes_df: DataFrame, config: NearDedupConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the pairs of similar nodes, and ``(node, root)`` for the clusters that they form."""
    candidates_df, dense_ids_df = find_candidates_and_dense_nodes(
        nodes_df, config.forest
    )
    similar_pairs_df = checkpoint(
        _filter_by_signature_similarity(candidates_df, nodes_df, config)
    )
    clusters_df = _connected_components(similar_pairs_df.select("node", "other"))
    if dense_ids_df.isEmpty():
        return similar_pairs_df, clusters_df

    dense_nodes_df = checkpoint(
        nodes_df.join(dense_ids_df, "node", "left_semi")
        .join(clusters_df, "node", "left")
        .select(
            "node", "row_key", "n_shingles", F.coalesce("root", "node").alias("family")
        )
    )
    cross_cluster_df = find_cross_cluster_pairs(
        _join_texts(dense_nodes_df, keyed_df),
        config.shingle_words,
        config.percent,
        config.block_documents,
    )
    new_pairs_df = checkpoint(
        _filter_by_signature_similarity(cross_cluster_df, nodes_df, config)
    )
    if new_pairs_df.isEmpty():
        return similar_pairs_df, clusters_df
    return similar_pairs_df.union(new_pairs_df), _connected_components(
        clusters_df.union(new_pairs_df.select("node", "other"))
    )


def _filter_by_signature_similarity(
    pairs_df: DataFrame, nodes_df: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Keep pairs whose ``agreement`` (fraction of equal signature digits) may indicate a match."""
    num_digits = config.forest.digits
    threshold = config.percent / 100
    # By the triangle inequality, two sets that both match a third are at least this similar.
    transitive_bound = 2 * threshold - 1
    sampling_bound = threshold - 6 * math.sqrt(threshold * (1 - threshold) / num_digits)

    @F.arrow_udf("double")
    def estimate_jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            (
                to_digit_matrix(left, num_digits) == to_digit_matrix(right, num_digits)
            ).mean(axis=1)
        )

    signatures_df = nodes_df.select("node", "signature")
    return (
        pairs_df.join(signatures_df, "node")
        .join(signatures_df.toDF("other", "other_signature"), "other")
        .select(
            "node",
            "other",
            estimate_jaccard("signature", "other_signature").alias("agreement"),
        )
        .filter(F.col("agreement") >= min(transitive_bound, sampling_bound))
    )


def _build_cluster_members(
    similar_pairs_df: DataFrame,
    clusters_df: DataFrame,
    nodes_df: DataFrame,
    config: NearDedupConfig,
) -> DataFrame:
    """Return each paired node with its cluster (``family``), cluster anchor and block count."""
    median_similarity_df = (
        similar_pairs_df.select(
            F.explode(F.array("node", "other")).alias("node"), "agreement"
        )
        .groupBy("node")
        .agg(F.median("agreement").alias("typicality"))
    )
    members = checkpoint(
        median_similarity_df.join(clusters_df, "node", "left")
        .join(nodes_df.select("node", "row_key", "n_shingles"), "node")
        .withColumn("family", F.coalesce("root", "node"))
    )
    cluster_stats_df = members.groupBy("family").agg(
        F.max_by("node", F.struct("typicality", "node")).alias("anchor"),
        _required_block_count(config).alias("blocks"),
    )
    return join_group_aggregates(
        members.drop("root", "typicality"), cluster_stats_df, ["family"]
    )


def _verify_components(members: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Return ``(node, root)`` for the connected components of verified edges within clusters."""
    own_block = assign_block("blocks")
    all_blocks = explode_blocks("blocks")
    target_blocks = F.when(F.col("node") == F.col("anchor"), all_blocks).otherwise(
        F.array(own_block)
    )
    roots_df = _connected_components(
        _find_edges(
            members.withColumn("block", F.explode(target_blocks)), ["block"], config
        )
    )

    anchor_roots_df = roots_df.toDF("anchor", "anchor_root")
    node_root = F.coalesce("root", "node")
    multi_block_df = members.filter("blocks > 1").join(roots_df, "node", "left")
    multi_block_df = join_group_aggregates(
        multi_block_df, anchor_roots_df, ["anchor"], "left"
    ).withColumns(
        {
            "root": node_root,
            "is_stray": node_root != F.coalesce("anchor_root", "anchor"),
        }
    )
    unmatched_blocks_df, num_single, num_multi = checkpoint_with_metrics(
        multi_block_df.filter("is_stray")
        .groupBy("family")
        .agg(_required_block_count(config).alias("visits")),
        F.count_if(F.col("visits") == 1),
        F.count_if(F.col("visits") > 1),
    )
    multi_block_df = join_group_aggregates(
        multi_block_df,
        broadcast_if_small(unmatched_blocks_df, num_single + num_multi),
        ["family"],
    )
    edges_df = roots_df
    if num_single:
        edges_df = edges_df.union(
            _find_cross_block_edges(multi_block_df.filter("visits = 1"), config)
        )
    if num_multi:
        edges_df = edges_df.union(
            _find_cross_block_edges(
                _find_merge_candidates(multi_block_df.filter("visits > 1"), config),
                config,
            )
        )
    return _connected_components(edges_df) if num_single + num_multi else roots_df


def _find_merge_candidates(members: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Return the members that may match another component, with recomputed block counts.

    ``difference`` is the symmetric difference between a member's shingle set and its anchor's.
    """
    sets_df = with_shingle_sets(members.drop("blocks", "visits"), config.shingle_words)
    candidate_ids_df = find_candidate_nodes(
        sets_df.withColumn("family", F.col("root")), config.percent
    )
    anchors_df = sets_df.filter("node = anchor").select(
        "family", F.col("set").alias("typical")
    )
    symmetric_diff = F.concat(
        F.array_except("set", "typical"), F.array_except("typical", "set")
    )
    candidates_df = checkpoint(
        join_group_aggregates(
            sets_df.join(candidate_ids_df, "node", "left_semi"), anchors_df, ["family"]
        ).select(
            "family",
            "node",
            "n_shingles",
            "is_stray",
            symmetric_diff.alias("difference"),
        )
    )
    result_df = candidates_df
    for name, df in (
        ("blocks", candidates_df),
        ("visits", candidates_df.filter("is_stray")),
    ):
        block_counts_df = df.groupBy("family").agg(
            _required_block_count(config).alias(name)
        )
        result_df = join_group_aggregates(result_df, block_counts_df, ["family"])
    return result_df


def _find_cross_block_edges(members: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Find edges between each block of unmatched members and every block of their cluster.

    ``visits`` is the number of unmatched blocks, and ``blocks`` the number of cluster blocks.
    """
    probe_df = members.filter("is_stray").withColumns(
        {"block": F.explode(explode_blocks("blocks")), "visit": assign_block("visits")}
    )
    target_df = members.withColumns(
        {"block": assign_block("blocks"), "visit": F.explode(explode_blocks("visits"))}
    )
    return _find_edges(probe_df.unionByName(target_df), ["block", "visit"], config)


def _required_block_count(config: NearDedupConfig) -> Column:
    blocks_by_shingles = F.least(
        F.count("*"), F.ceil(F.sum("n_shingles") / config.block_shingles)
    )
    return F.greatest(blocks_by_shingles, F.ceil(F.count("*") / config.block_documents))


def _find_edges(
    members: DataFrame, keys: list[str], config: NearDedupConfig
) -> DataFrame:
    """Compare members grouped by cluster and ``keys``, and link each to its component's root."""
    content_column = "text" if "text" in members.columns else "difference"

    def find_group_edges(group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        nodes = group["node"].to_numpy()
        if content_column == "text":
            sets = shingle_sets(group["text"].combine_chunks(), config.shingle_words)
        else:
            sets = group["difference"].to_numpy()
        roots = nodes[
            find_component_roots(sets, group["n_shingles"].to_numpy(), config.percent)
        ]
        if group.nbytes > SLICE_BYTES // 4:
            release_memory()
        return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})

    blocks_df = members.select("family", *keys, "node", "n_shingles", content_column)
    return checkpoint(
        blocks_df.groupBy("family", *keys).applyInArrow(
            find_group_edges, "node long, root long"
        )
    )


def _connected_components(edges_df: DataFrame) -> DataFrame:
    """Compute connected components, first contracting bounded edge partitions to save passes."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.array([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        endpoints = np.hstack([np.empty((2, 0), np.int64), *edge_arrays])
        nodes, edges = np.unique(endpoints, return_inverse=True)
        edges = edges.reshape(2, -1)
        roots = np.arange(len(nodes))
        while edges.size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            edges = roots[edges]
            edges = edges[:, edges[0] != edges[1]]
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})

    partitioned_df = edges_df.repartition(edges_df.count() // _EDGES_PER_TASK + 1)
    return connected_components(
        partitioned_df.mapInArrow(contract_partition, "node long, root long")
    )

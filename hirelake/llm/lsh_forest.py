"""Candidate pairs from an LSH forest (Bawa, Condie and Ganesan, 2005), stored as sorted labels.

Each tree labels a set with its own slice of the MinHash signature. Sorting the labels orders the
tree's leaves from left to right, so sets with a long common prefix end up adjacent. Depth is
adaptive: each region uses a prefix just long enough to hold few sets. A passage shared by thousands
of documents therefore deepens its region instead of producing more candidates. Similar sets in such
a dense region may sort far apart, so its nodes are returned for a separate search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hirelake.llm.batches import get_string_buffers
from hirelake.session import checkpoint

_PAIRS_SCHEMA = pa.schema({"node": pa.int64(), "other": pa.int64()})
# A row is a candidate pair, a self-pair marking a dense node, or a leaf near a partition boundary.
_PAIRS_AND_BOUNDARIES_SCHEMA = pa.schema(
    [*_PAIRS_SCHEMA, ("label", pa.binary()), ("seam", pa.int64())]
)


@dataclass(frozen=True)
class ForestConfig:
    """LSH forest parameters. Sets are paired only if their labels share ``min_depth`` digits.

    A pair with similarity s fails this in every tree with probability
    ``(1 - s ** min_depth) ** trees``: by default 2e-8 at 0.85, and 3e-6 at 0.8.
    """

    trees: int = 24
    max_depth: int = 12
    min_depth: int = 4
    region_size: int = 6

    def __post_init__(self):
        if (
            self.trees < 1
            or self.region_size < 2
            or not 1 <= self.min_depth <= self.max_depth
        ):
            raise ValueError(f"cannot grow {self}")

    @property
    def digits(self) -> int:
        return self.trees * self.max_depth


def to_digit_matrix(values: pa.Array, width: int) -> np.ndarray:
    """View a binary column as rows of ``width`` 16-bit digits."""
    return get_string_buffers(values)[0].view(np.uint16).reshape(-1, width)


def find_candidate_pairs(signatures_df: DataFrame, config: ForestConfig) -> DataFrame:
    """Return the distinct candidate pairs ``(node, other)`` among rows of ``(node, signature)``."""
    return find_candidates_and_dense_nodes(signatures_df, config)[0]


def find_candidates_and_dense_nodes(
    signatures_df: DataFrame, config: ForestConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct candidate pairs ``(node, other)``, and each ``node`` in a dense region.

    Two nodes that share ``min_depth`` digits in any tree are a candidate pair, or are both dense.

    A node has at most ``2 * region_size`` candidates per tree. Leaves are range-partitioned, so
    tasks stay balanced even if a third of all sets share one label.
    """
    label_bytes = 2 * config.max_depth
    labels = (
        F.concat(
            F.lit(tree.to_bytes(2)),
            F.substring("signature", tree * label_bytes + 1, label_bytes),
        )
        for tree in range(config.trees)
    )
    leaves_df = signatures_df.select("node", F.explode(F.array(*labels)).alias("label"))

    def scan_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _scan_partition(batches, config, TaskContext.get().partitionId())

    def pair_boundary_leaves(boundary_leaves: pa.Table) -> pa.Table:
        pairs = _pairs(
            boundary_leaves.sort_by([("label", "ascending"), ("node", "ascending")]),
            config,
        )
        if len(boundary_leaves) == 2 * config.region_size:
            return pairs
        # A region may span a very small partition, so no task sees all of it. Mark the nodes dense.
        nodes = np.union1d(pairs["node"].to_numpy(), pairs["other"].to_numpy())
        return pa.concat_tables([pairs, pa.table([nodes, nodes], schema=_PAIRS_SCHEMA)])

    scanned_df = checkpoint(
        leaves_df.repartitionByRange("label", "node")
        .sortWithinPartitions("label", "node")
        .mapInArrow(scan_leaves, from_arrow_schema(_PAIRS_AND_BOUNDARIES_SCHEMA))
    )
    boundary_pairs_df = (
        scanned_df.where("seam IS NOT NULL")
        .groupBy("seam")
        .applyInArrow(pair_boundary_leaves, from_arrow_schema(_PAIRS_SCHEMA))
    )
    local_pairs_df = scanned_df.where("seam IS NULL").select(_PAIRS_SCHEMA.names)
    pairs_df = checkpoint(local_pairs_df.union(boundary_pairs_df).distinct())
    return pairs_df.where("node != other"), pairs_df.where("node = other").select(
        "node"
    )


def _scan_partition(
    batches: Iterator[pa.RecordBatch], config: ForestConfig, partition_id: int
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs within a sorted partition, then the leaves at its two boundaries."""
    head = tail = None
    for batch in batches:
        leaves = (
            pa.table(batch)
            if tail is None
            else pa.concat_tables([tail, pa.table(batch)])
        )
        if head is None or len(head) < config.region_size:
            head = leaves[: config.region_size]
        tail = leaves[-config.region_size :]
        yield from _to_unified_batches(_pairs(leaves, config))
    if head is not None:
        for boundary_id, rows in ((partition_id, head), (partition_id + 1, tail)):
            yield from _to_unified_batches(
                rows.append_column("seam", pa.repeat(boundary_id, len(rows)))
            )


def _to_unified_batches(table: pa.Table) -> list[pa.RecordBatch]:
    tables = [_PAIRS_AND_BOUNDARIES_SCHEMA.empty_table(), table]
    return pa.concat_tables(tables, promote_options="permissive").to_batches()


def _pairs(leaves: pa.Table, config: ForestConfig) -> pa.Table:
    """Pair the sorted leaves in each region, and link adjacent regions under one dense prefix.

    Each leaf in a dense region is also paired with itself.
    """
    nodes = leaves["node"].to_numpy()
    labels = to_digit_matrix(leaves["label"].combine_chunks(), 1 + config.max_depth)

    def common_prefix_length(offset: int) -> np.ndarray:
        """Return the common prefix length of leaves ``offset`` apart, excluding the tree id."""
        return (
            np.logical_and.accumulate(labels[offset:] == labels[:-offset], axis=1).sum(
                axis=1
            )
            - 1
        )

    # A leaf's region is one level below its longest prefix shared by more than region_size leaves.
    depth = np.full(len(nodes), config.min_depth)
    dense_depth = common_prefix_length(config.region_size)
    for shift in range(config.region_size + 1):
        depth_view = depth[shift : shift + len(dense_depth)]
        np.maximum(depth_view, dense_depth + 1, out=depth_view)

    pair_arrays = [np.tile(nodes[depth > config.min_depth], (2, 1))]
    for offset in range(1, config.region_size):
        required_depth = config.min_depth if offset == 1 else depth[:-offset]
        indices = np.flatnonzero(common_prefix_length(offset) >= required_depth)
        pair_arrays.append(np.sort([nodes[indices], nodes[indices + offset]], axis=0))
    return pa.table(list(np.concatenate(pair_arrays, axis=1)), schema=_PAIRS_SCHEMA)

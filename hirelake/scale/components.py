"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.scale.joins import join_group_aggregates
from hirelake.session import checkpoint


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map every node of a two-column edge table to its component's smallest node.

    Returns ``(node, root)`` for all nodes except the roots themselves.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The number of edges never grows, a path converges in a number of
    iterations logarithmic in its length, and the neighbours of a high-degree node are combined only
    through a partially aggregated minimum.
    """
    src_col, dst_col = edges_df.columns
    parents_df = checkpoint(
        edges_df.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )
    while not _has_converged(parents_df):
        parents_df = checkpoint(_small_star(_large_star(parents_df)))
    return parents_df


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed("node", "root")
    return (
        join_group_aggregates(edges_df, min_neighbours_df, ["root"], "left")
        .select("node", F.coalesce("smallest", "root").alias("root"))
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the smallest of them."""
    relinked_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        join_group_aggregates(edges_df, _get_min_neighbours(edges_df), ["node"])
        .select(relinked_node.alias("node"), F.col("smallest").alias("root"))
        .distinct()
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one edge and never appears as a ``root``."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("links")
    )
    return degrees_df.filter("is_leaf = 1 AND links > 1").isEmpty()

"""Exact top-k inner product search using exhaustive term-at-a-time scoring.

Vectors are sparse ``(id, terms, weights)`` rows with integer weights. Queries are hash-partitioned
into blocks and candidates into shards, both of bounded size, and each (block, shard) pair is
processed in one task. The task builds an inverted index of the shard, accumulates each query's
weighted postings into a dense score array, and selects the top k with a partial sort. The per-shard
results are then merged. Nothing is broadcast or collected.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hirelake.scale.ranking import top_n_per_group
from hirelake.session import checkpoint

# Target number of postings per block or shard. Each row counts as one extra posting.
BLOCK_POSTINGS = 500_000
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()}
)


def quantize_embeddings(
    embeddings: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Convert dense vectors to sparse rows with weights ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """

    def is_finite(x: Column) -> Column:
        return F.coalesce(F.abs(x) < math.inf, F.lit(False))

    def to_entry(x: Column, term: Column) -> Column:
        return F.struct(
            term.alias("term"), F.floor(x.cast("double") * scale).alias("weight")
        )

    entries = F.filter(
        F.transform(vector_column, to_entry), lambda entry: entry["weight"] != 0
    )
    return (
        embeddings.where(F.forall(vector_column, is_finite))
        .select(F.col(id_column).alias("id"), entries.alias("entries"))
        .selectExpr("id", "entries.term AS terms", "entries.weight AS weights")
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_postings: int = BLOCK_POSTINGS,
) -> DataFrame:
    """Return ``(query_id, rank, id, score)`` for each query's top ``k`` candidates (all if fewer).

    Ties are broken by the smaller id, and a query never matches its own id. Missing terms have
    weight 0, so rows may differ in length or be empty. Scores are exact if they fit in 64 bits.

    Rows with a null id, terms or weights are dropped, and duplicate rows are removed. Distinct
    candidates with the same id are ranked separately; distinct queries with the same id share one
    result list. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, num_blocks = _assign_shards(queries, "block", block_postings)
    candidates, num_shards = _assign_shards(candidates, "shard", block_postings)

    def replicate(df: DataFrame, shard_column: str, num_copies: int) -> DataFrame:
        replicated = df.withColumn(
            shard_column, F.explode(F.sequence(F.lit(0), F.lit(num_copies - 1)))
        )
        # Each (block, shard) pair is CPU-heavy for its size, so AQE must not coalesce partitions.
        num_tasks = min(
            num_blocks * num_shards, 8 * df.sparkSession.sparkContext.defaultParallelism
        )
        return replicated.repartition(max(num_tasks, num_shards), "block", "shard")

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return _HITS_SCHEMA.empty_table()
        return _Shard(shard).search(block, k)

    hits = (
        replicate(queries, "shard", num_shards)
        .groupBy("block", "shard")
        .cogroup(replicate(candidates, "block", num_blocks).groupBy("block", "shard"))
        .applyInArrow(search_shard, from_arrow_schema(_HITS_SCHEMA))
    )
    top_hits = top_n_per_group(hits, ["query_id"], [F.desc("score"), "id"], k)
    return top_hits.select("query_id", "rank", "id", "score")


def _assign_shards(
    df: DataFrame, shard_column: str, block_postings: int
) -> tuple[DataFrame, int]:
    """Deduplicate rows and hash them into shards of about ``block_postings`` postings each."""
    typed = df.select(
        F.col("id").cast("long").alias("id"),
        F.col("terms").cast("array<long>").alias("terms"),
        F.col("weights").cast("array<long>").alias("weights"),
    )
    deduplicated = checkpoint(typed.distinct()).dropna()
    num_postings = deduplicated.agg(F.sum(F.size("terms") + 1)).first()[0] or 1
    num_shards = math.ceil(num_postings / block_postings)
    shard_id = F.pmod(F.xxhash64("id", "terms", "weights"), F.lit(num_shards)).cast(
        "int"
    )
    return deduplicated.withColumn(shard_column, shard_id), num_shards


class _Shard:
    """Inverted index over one shard of candidates, with rows numbered in id order."""

    def __init__(self, candidates: pa.Table):
        candidates = candidates.sort_by("id")
        self.ids = candidates["id"].to_numpy()
        terms = pc.list_flatten(candidates["terms"]).to_numpy()
        term_order = np.argsort(terms, kind="stable")
        self.terms = terms[term_order]
        self.rows = pc.list_parent_indices(candidates["terms"]).to_numpy()[term_order]
        self.weights = pc.list_flatten(candidates["weights"]).to_numpy()[term_order]
        self.postings: dict[int, tuple[np.ndarray | None, np.ndarray]] = {}

    def search(self, queries: pa.Table, k: int) -> pa.Table:
        hits = []
        for query in queries.select(["id", "terms", "weights"]).to_pylist():
            scores = np.zeros(len(self.ids), np.int64)
            for term, weight in zip(query["terms"], query["weights"], strict=True):
                rows, weights = self._posting(term)
                if rows is None:
                    scores += weight * weights
                else:
                    np.add.at(scores, rows, weight * weights)
            eligible_rows = np.flatnonzero(self.ids != query["id"])
            top_rows = eligible_rows[_top_k_indices(scores[eligible_rows], k)]
            hits.append(
                (
                    np.full(len(top_rows), query["id"]),
                    self.ids[top_rows],
                    scores[top_rows],
                )
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*hits)], schema=_HITS_SCHEMA
        )

    def _posting(self, term: int) -> tuple[np.ndarray | None, np.ndarray]:
        """Return a term's ``(rows, weights)``, or ``(None, dense_weights)`` if most rows have it."""
        if term not in self.postings:
            span = slice(
                self.terms.searchsorted(term), self.terms.searchsorted(term, "right")
            )
            rows = self.rows[span]
            weights = self.weights[span]
            if 2 * len(rows) > len(self.ids):
                dense_weights = np.zeros(len(self.ids), np.int64)
                np.add.at(dense_weights, rows, weights)
                rows, weights = None, dense_weights
            self.postings[term] = rows, weights
        return self.postings[term]


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, unsorted. Ties go to the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    above = np.flatnonzero(scores > threshold)
    return np.append(above, np.flatnonzero(scores == threshold)[: k - len(above)])

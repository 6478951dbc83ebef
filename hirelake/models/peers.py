"""Find companies that hire for a similar mix of skills.

Similarity is the cosine similarity of two companies' posting counts per skill. To avoid an
all-pairs comparison, companies are sorted by a weighted MinHash signature: a random sample of all
their skills in which higher-weight skills tend to come first. Similar companies often have similar
signatures and so fall into the same block of that ordering, where similarities are computed
exactly. No model is fitted. The cost per company is one block per ordering, and the number of
orderings grows logarithmically with the number of companies.

Per-ordering overhead is kept low: companies and skills are encoded as integers, orderings are
sorted without the profile data, and each profile is shuffled only once to each of its blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.postings import is_real
from hirelake.operators.skills import collect_skill_lists
from hirelake.scale.joins import broadcast_if_small, join_group_aggregates
from hirelake.scale.ranking import top_n_per_group, with_row_number
from hirelake.session import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
    register_pickle_by_value,
)
from hirelake.vocabulary import require_between

register_pickle_by_value(__name__)

# Maximum number of companies that one task compares at a time.
COMPANIES_PER_BLOCK = 1_000
# Number of orderings added each time the number of blocks doubles.
ORDERINGS_PER_DOUBLING = 6

# Number of sampled skills in the MinHash signature that companies are sorted by.
_NUM_SAMPLED_SKILLS = 8
_SKILLS_PER_PRODUCT = 4_096
_CANDIDATE_SCHEMA = "company bigint, peer bigint, similarity double"
_INTEGER_TYPE_LIMITS = {
    "tinyint": 2**7,
    "smallint": 2**15,
    "int": 2**31,
    "bigint": 2**63,
}


def build_hiring_profiles(
    postings: DataFrame, skills: DataFrame, min_postings: int = 5
) -> DataFrame:
    """Return sorted ``skills`` and their ``counts`` per company with enough tagged postings."""
    entries = F.sort_array(F.collect_list(F.struct("skill", "count")))
    return (
        postings.filter(is_real() & F.isnotnull("company_id"))
        .join(collect_skill_lists(skills), "job_id")
        .select("company_id", F.posexplode("skills").alias("place", "skill"))
        .groupBy("company_id", "skill")
        .agg(
            F.count("*").alias("count"),
            F.count_if(F.col("place") == 0).alias("postings"),
        )
        .groupBy("company_id")
        .agg(entries.alias("entries"), F.sum("postings").alias("postings"))
        .filter(F.col("postings") >= min_postings)
        .selectExpr("company_id", "entries.skill AS skills", "entries.count AS counts")
    )


def find_company_peers(
    profiles: DataFrame,
    peers: int = 5,
    orders: int | None = None,
    block_companies: int = COMPANIES_PER_BLOCK,
) -> DataFrame:
    """Rank each company's approximate nearest neighbours. More ``orders`` improve recall."""
    require_between("peers", peers, 1, 100)
    require_between("block_companies", block_companies, 2 * peers + 2)
    numbered = with_row_number(checkpoint(profiles), "company", ["company_id"])
    profiles, num_companies = checkpoint_with_count(numbered)
    num_companies = max(num_companies, 1)
    num_blocks = math.ceil(num_companies / block_companies)
    orders = orders or 1 + math.ceil(ORDERINGS_PER_DOUBLING * math.log2(num_blocks))

    candidates = (
        _assign_sort_positions(profiles, orders)
        .select(
            "company",
            F.expr(f"place * {num_blocks} div {num_companies}").alias("block"),
        )
        .join(_compact_profiles(profiles).hint("shuffle_hash"), "company")
        .groupBy("block")
        .applyInArrow(
            lambda block: _find_nearest_in_block(block, peers), _CANDIDATE_SCHEMA
        )
        # Partition by company so that deduplication and ranking share one shuffle.
        .repartition("company")
        .distinct()
    )
    id_lookup = profiles.select("company", "company_id").hint("merge")
    ranked = top_n_per_group(
        candidates, ["company"], [F.desc("similarity"), "peer"], peers
    )
    with_ids = join_group_aggregates(
        ranked.join(id_lookup, "company"), id_lookup.toDF("peer", "peer_id"), ["peer"]
    )
    return with_ids.select("company_id", "rank", "peer_id", "similarity")


def _assign_sort_positions(profiles: DataFrame, orders: int) -> DataFrame:
    """Return each ``company``'s ``place`` per ordering, as one 0-based index over all orderings."""
    # The sort key is unique, and the generated row ids are consecutive within a partition.
    sorted_rows = checkpoint(
        profiles.withColumn("order", F.explode(F.sequence(F.lit(1), F.lit(orders))))
        .select("order", _weighted_minhash(F.col("order")).alias("draw"), "company")
        .orderBy("order", "draw", "company")
        .select("company", F.spark_partition_id(), F.monotonically_increasing_id())
        .toDF("company", "slice", "row")
    )
    # This unpartitioned window runs in a single task, but sees only one count per partition.
    preceding_rows = F.sum("rows").over(Window.orderBy("slice")) - F.col("rows")
    offsets = (
        sorted_rows.groupBy("slice")
        .agg(F.count("*").alias("rows"), F.min("row").alias("first"))
        .select("slice", (preceding_rows - F.col("first")).alias("shift"))
    )
    return sorted_rows.join(F.broadcast(offsets), "slice").selectExpr(
        "company", "row + shift AS place"
    )


def _compact_profiles(profiles: DataFrame) -> DataFrame:
    """Dictionary-encode the skills and downcast integers to the narrowest lossless type."""
    entries = profiles.select("company", F.inline(F.arrays_zip("skills", "counts")))
    vocabulary = checkpoint(
        entries.groupBy("skills").agg(F.max(F.abs("counts")).alias("most"))
    )
    skill_codes, num_skills, max_count = checkpoint_with_metrics(
        with_row_number(vocabulary, "code", ["skills"]), F.count("code"), F.max("most")
    )

    def downcast(name: str, max_value: int) -> Column:
        return F.col(name).cast(
            next(
                dtype
                for dtype, limit in _INTEGER_TYPE_LIMITS.items()
                if max_value < limit
            )
        )

    has_integer_counts = dict(entries.dtypes)["counts"] in _INTEGER_TYPE_LIMITS
    count = (
        downcast("counts", max_count or 0) if has_integer_counts else F.col("counts")
    )
    # Sorting by count creates long runs of equal values, which compress well in a shuffle.
    entry = F.struct(count.alias("count"), downcast("code", num_skills).alias("code"))
    return (
        join_group_aggregates(
            entries, broadcast_if_small(skill_codes, num_skills), ["skills"]
        )
        .groupBy("company")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .selectExpr("company", "entries.code AS skills", "entries.count AS counts")
    )


def _weighted_minhash(seed: Column) -> Column:
    """Return the hashes of skills sampled without replacement, weighted by squared count."""

    def build_sampling_key(skill: Column, count: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, skill), 11) + 1) / 2.0**53
        return F.struct(
            -F.log(uniform) / F.pow(count, 2), F.hash(seed, skill).alias("skill")
        )

    return F.slice(
        F.sort_array(F.zip_with("skills", "counts", build_sampling_key))["skill"],
        1,
        _NUM_SAMPLED_SKILLS,
    )


def _find_nearest_in_block(block: pa.Table, peers: int) -> pa.Table:
    """Find each company's nearest neighbours in the block. Ties go to the lowest company number."""
    block = block.sort_by("company").combine_chunks()
    row_indices = pc.list_parent_indices(block["skills"]).to_numpy()
    skill_indices = (
        pc.list_flatten(block["skills"]).combine_chunks().dictionary_encode().indices
    )
    chunk_ids, col_indices = np.divmod(skill_indices.to_numpy(), _SKILLS_PER_PRODUCT)
    counts = pc.list_flatten(block["counts"]).to_numpy()

    dot_products = np.zeros((len(block), len(block)))
    for chunk_id in np.unique(chunk_ids):
        in_chunk = chunk_ids == chunk_id
        matrix = np.zeros((len(block), col_indices[in_chunk].max() + 1))
        matrix[row_indices[in_chunk], col_indices[in_chunk]] = counts[in_chunk]
        dot_products += matrix @ matrix.T
    similarity = dot_products / np.sqrt(
        np.outer(dot_products.diagonal(), dot_products.diagonal())
    )
    np.fill_diagonal(similarity, -1)

    all_rows = np.arange(len(block))
    num_peers = min(peers, len(block) - 1)
    peer_indices = np.empty((len(block), num_peers), int)
    scores = np.empty((len(block), num_peers))
    for rank in range(num_peers):
        peer_indices[:, rank] = nearest = similarity.argmax(axis=1)
        scores[:, rank] = similarity[all_rows, nearest]
        similarity[all_rows, nearest] = -np.inf
    return pa.table(
        {
            "company": block["company"].take(np.repeat(all_rows, num_peers)),
            "peer": block["company"].take(peer_indices.ravel()),
            "similarity": scores.ravel(),
        }
    )

"""Detect postings whose description is a near-duplicate of an earlier one from the same company.

Similarity is the Jaccard index over three-word shingles. MinHash LSH assigns similar texts to the
same buckets, and every reported pair is verified with the exact similarity. A posting needs only
one earlier match, so a bucket is never expanded into all of its pairs:

1. Each posting is compared with the earliest member of each of its buckets. This resolves exact
   duplicates and minor edits with a few comparisons each, however many of them there are.
2. A posting that is still unmatched is compared with the other earlier members of its buckets
   that share one of its rarest shingles. This is the prefix filter of Xiao et al., "Efficient
   Similarity Joins for Near Duplicate Detection" (2008), which drops no pair above the threshold.
   A bitmap filter prunes most candidates below the threshold, also without false negatives.
   Large candidate sets are processed in batches of increasing size until a match is found.

Most texts are not similar to any other. They are filtered out before each join to avoid shuffling
their shingles.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.basics import with_pushdown_barrier, let
from hirelake.functions.postings import is_real
from hirelake.functions.text import collapse_space
from hirelake.scale.joins import join_group_aggregates, apply_bloom_filter, union_all
from hirelake.scale.partitions import spread
from hirelake.session import checkpoint, register_pickle_by_value
from hirelake.vocabulary import require_between

register_pickle_by_value(__name__)

SHINGLE_WORDS = 3
HASHES_PER_BAND = 6
# LSH false negative rate: the probability that two texts exactly at the threshold share no bucket.
MISS_RATE = 0.002
# Size of the first candidate batch (``wave``), and the growth factor for each subsequent batch.
WAVE_GROWTH_FACTOR = 16

_BITMAP_WORDS = 8
_SEED = 20_260_331
# Keeps floating-point error from making the prefix filter stricter than the threshold.
_EPSILON = 1e-9


def find_near_duplicates(postings: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return ``job_id``, ``company_id``, ``duplicate_of`` and ``similarity`` for each duplicate.

    Exact duplicates are always found, and no pair below the threshold is ever reported.
    """
    require_between("threshold", threshold, 0.5, 0.99)
    texts = _select_comparable_texts(postings)
    later_members = checkpoint(
        _find_shared_buckets(texts, threshold).filter("text > first_text")
    )

    pairs = later_members.select("text", F.col("first_text").alias("earlier"))
    matches = [checkpoint(_find_best_matches(pairs, texts, threshold))]

    index = checkpoint(_build_prefix_index(later_members, matches[0], texts, threshold))
    probes = index.filter("is_seeking")
    for batch in sorted(index.agg(F.collect_set("wave")).first()[0]):
        pairs = _generate_candidate_pairs(
            probes, index.filter(F.col("wave") == batch), threshold
        )
        matches.append(checkpoint(_find_best_matches(pairs, texts, threshold)))
        probes = probes.join(matches[-1], "text", "left_anti")
    return union_all(matches).drop("text")


def _hash_shingles(description: Column | str) -> Column:
    """Return the distinct 64-bit hashes of a text's shingles, or null if it has none."""

    def hash_ngrams(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS)
        hashes = F.transform(
            starts,
            lambda start: F.xxhash64(*(words[start + i] for i in range(SHINGLE_WORDS))),
        )
        return F.when(F.size(words) >= SHINGLE_WORDS, F.array_distinct(hashes))

    return let(F.split(collapse_space(F.lower(description)), " "), hash_ngrams)


def _select_comparable_texts(postings: DataFrame) -> DataFrame:
    """Select comparable postings with a chronological key ``text`` and surrogate key ``number``."""
    texts = (
        spread(postings)
        .filter(is_real())
        .dropna(subset=["company_id", "posted_at", "description_cleaned"])
        .select(
            F.monotonically_increasing_id().alias("number"),
            F.struct("posted_at", "job_id").alias("text"),
            "job_id",
            "company_id",
            _hash_shingles("description_cleaned").alias("shingles"),
        )
    )
    return checkpoint(texts).filter(F.isnotnull("shingles"))


def _band_signatures(shingles: Column | str, num_bands: int) -> Column:
    """Return one signature per LSH band, equal for two texts if all its MinHash values match."""
    rng = np.random.default_rng(_SEED)
    hash_coeffs, band_coeffs = (
        rng.integers(2**64, size=(2, num_bands * HASHES_PER_BAND), dtype="uint64") | 1
    )

    def compute_signatures(shingle_lists: pa.Array) -> pa.Array:
        hashes = shingle_lists.flatten().to_numpy().view(np.uint64)
        offsets = shingle_lists.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        minhashes = np.stack(
            [np.minimum.reduceat(hashes * coeff, starts) for coeff in hash_coeffs],
            axis=1,
        )
        signatures = (
            (minhashes * band_coeffs)
            .reshape(-1, HASHES_PER_BAND)
            .sum(axis=1)
            .view(np.int64)
        )
        signature_offsets = (
            np.arange(len(shingle_lists) + 1, dtype=np.int32) * num_bands
        )
        return pa.ListArray.from_arrays(signature_offsets, signatures)

    return F.arrow_udf(compute_signatures, "array<bigint>")(shingles)


def _find_shared_buckets(texts: DataFrame, threshold: float) -> DataFrame:
    """Return one row per text and non-singleton bucket, with the bucket's ``first_text``."""
    num_bands = math.ceil(
        math.log(MISS_RATE) / math.log(1 - threshold**HASHES_PER_BAND)
    )
    signatures = _band_signatures("shingles", num_bands)
    members = (
        checkpoint(texts.select("number", "company_id", signatures.alias("signatures")))
        .withColumn("signature", F.explode("signatures"))
        .select("number", F.xxhash64("company_id", "signature").alias("bucket"))
    )
    # Most texts are only in singleton buckets, so join the wide ``text`` key after dropping those.
    bucket_sizes = members.groupBy("bucket").count().toDF("bucket", "bucket_size")
    bucket_sizes = checkpoint(bucket_sizes.filter("bucket_size > 1"))
    collisions = checkpoint(
        join_group_aggregates(
            apply_bloom_filter(members, bucket_sizes, ["bucket"]),
            _disable_broadcast(bucket_sizes),
            ["bucket"],
        )
        .join(texts.select("number", "text"), "number")
        .drop("number")
    )
    first_texts = collisions.groupBy("bucket").agg(F.min("text").alias("first_text"))
    return join_group_aggregates(
        collisions, _disable_broadcast(first_texts), ["bucket"]
    )


def _disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, because Spark's size estimates ignore exploded rows."""
    return df.hint("merge")


def _find_best_matches(
    pairs: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Score ``(text, earlier)`` pairs and keep each text's best match that meets the threshold."""
    pairs = checkpoint(pairs.distinct())
    earlier_texts = texts.withColumnsRenamed(
        {"text": "earlier", "job_id": "duplicate_of", "shingles": "earlier_shingles"}
    )
    earlier_texts = apply_bloom_filter(earlier_texts, pairs, ["earlier"])
    intersection_size = F.size(F.array_intersect("shingles", "earlier_shingles"))
    union_size = F.size("shingles") + F.size("earlier_shingles") - F.col("in_common")
    best_match = F.min_by("duplicate_of", F.struct(-F.col("similarity"), "earlier"))
    return (
        pairs.join(
            _disable_broadcast(apply_bloom_filter(texts, pairs, ["text"])), "text"
        )
        .join(_disable_broadcast(earlier_texts), ["earlier", "company_id"])
        .withColumn("in_common", with_pushdown_barrier(intersection_size))
        .withColumn("similarity", F.col("in_common") / union_size)
        .filter(F.col("similarity") >= threshold)
        .groupBy("text", "job_id", "company_id")
        .agg(best_match.alias("duplicate_of"), F.max("similarity").alias("similarity"))
    )


def _select_prefix_shingles(texts: DataFrame, threshold: float) -> DataFrame:
    """Select each text's prefix: just enough of its rarest shingles that similar texts share one.

    ``remaining`` counts the text's shingles from this one onward, ordered rarest first.
    """
    shingles = (
        texts.withColumn("length", F.size("shingles"))
        .withColumn("shingle", F.explode("shingles"))
        .select(
            "number", "length", F.xxhash64("company_id", "shingle").alias("shingle")
        )
    )
    # Shingles unique to one text are the rarest but cannot produce a match, so drop them.
    frequencies = shingles.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("number").orderBy(
        F.desc("count"), F.desc("shingle")
    )
    return (
        join_group_aggregates(shingles, _disable_broadcast(frequencies), ["shingle"])
        .withColumn("remaining", F.row_number().over(frequency_window))
        .filter(F.col("remaining") >= F.col("length") * (threshold - _EPSILON))
        .drop("count")
    )


def _shingle_bitmap() -> Column:
    """Build an XOR bitmap whose Hamming distance is a lower bound on the shingles that differ."""

    def flip_bit(acc: Column, shingle: Column) -> Column:
        bit = F.pmod(shingle, 64).cast("int")
        return acc.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
        )

    def build_word(index: int) -> Column:
        word_shingles = F.filter(
            "shingles", lambda x: F.pmod(F.shiftright(x, 6), _BITMAP_WORDS) == index
        )
        return F.aggregate(word_shingles, F.lit(0).cast("bigint"), flip_bit)

    return F.array(*map(build_word, range(_BITMAP_WORDS)))


def _min_overlap(length_col: str, other_length_col: str, threshold: float) -> Column:
    """Return how many shingles two texts of these lengths must share to meet the threshold."""
    return (F.col(length_col) + F.col(other_length_col)) * (
        threshold / (1 + threshold) - _EPSILON
    )


def _build_prefix_index(
    later_members: DataFrame, matches: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Build an inverted index of the texts that share a bucket and a prefix shingle with others.

    ``is_seeking`` marks the probes: unmatched texts that could still match another in their group.
    ``wave`` is the batch in which an entry is joined to the probes as a candidate.
    """
    # Skip exact duplicates: anything that matches one also matches its original.
    candidates = checkpoint(
        later_members.filter("bucket_size > 2")
        .join(matches.select("text", "similarity"), "text", "left")
        .filter("similarity IS NULL OR similarity < 1")
        .select("text", "bucket", F.isnull("similarity").alias("is_seeking"))
    )
    texts = apply_bloom_filter(texts, candidates, ["text"])
    candidate_texts = checkpoint(texts.join(candidates, "text", "left_semi"))
    bitmaps = candidate_texts.select("number", "text", _shingle_bitmap().alias("bits"))
    entries = checkpoint(
        _select_prefix_shingles(candidate_texts, threshold)
        .join(_disable_broadcast(bitmaps), "number")
        .join(_disable_broadcast(candidates), "text")
    )
    group_stats = (
        entries.groupBy("bucket", "shingle")
        .agg(
            F.count("*").alias("members"),
            F.min("length").alias("shortest"),
            F.bool_or("is_seeking").alias("has_seekers"),
        )
        .filter("members > 1 AND has_seekers")
    )
    can_match = F.col("remaining") >= _min_overlap("length", "shortest", threshold)
    hashed_position = F.col("members") * F.abs(F.xxhash64("text") / 2.0**63)
    return join_group_aggregates(
        entries, _disable_broadcast(group_stats), ["bucket", "shingle"]
    ).select(
        *(name for name in entries.columns if name != "is_seeking"),
        (F.col("is_seeking") & can_match).alias("is_seeking"),
        F.floor(F.log(float(WAVE_GROWTH_FACTOR), hashed_position + 1)).alias("wave"),
    )


def _generate_candidate_pairs(
    probes: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Pair probes with earlier candidates in their groups that can reach the minimum overlap."""
    candidates = candidates.select(
        "bucket", "shingle", "text", "length", "remaining", "bits"
    ).toDF(
        "bucket",
        "shingle",
        "earlier",
        "earlier_length",
        "earlier_remaining",
        "earlier_bits",
    )
    hamming_distances = (
        F.expr(f"bit_count(bits[{n}] ^ earlier_bits[{n}])")
        for n in range(_BITMAP_WORDS)
    )
    bitmap_bound = (
        F.col("length") + F.col("earlier_length") - sum(hamming_distances)
    ) / 2
    max_overlap = F.least("remaining", "earlier_remaining", bitmap_bound)
    required_overlap = _min_overlap("length", "earlier_length", threshold)
    return (
        probes.join(_disable_broadcast(candidates), ["bucket", "shingle"])
        .filter(F.expr("earlier < text") & (max_overlap >= required_overlap))
        .select("text", "earlier")
    )

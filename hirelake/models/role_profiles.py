"""Role profiles: clusters of postings with similar skills, regardless of job title."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.scale.joins import broadcast_if_small, join_group_aggregates
from hirelake.scale.ranking import top_n_per_group
from hirelake.session import checkpoint
from hirelake.vocabulary import require_between

TOP_SKILLS_PER_PROFILE = 10

# Skills are feature-hashed. This many dimensions per skill keeps hash collisions rare.
_DIMENSIONS_PER_SKILL = 64
_MAX_HASHED_DIMENSIONS = 2**18
_SKILL_SETS_PER_TASK = 100_000
_SEED = 12


def assign_profiles(skill_lists: DataFrame, profiles: int = 12) -> DataFrame:
    """Add a ``cluster_id`` to each posting by running k-means on the distinct ``skills`` sets."""
    require_between("profiles", profiles, 2)
    skill_sets = checkpoint(skill_lists.groupBy("skills").count())
    num_skills = skill_sets.select(F.explode("skills")).distinct().count()
    if not num_skills:
        return skill_lists.withColumn("cluster_id", F.lit(0))
    num_features = min(num_skills * _DIMENSIONS_PER_SKILL, _MAX_HASHED_DIMENSIONS)
    vectorizer = HashingTF(
        inputCol="skills", outputCol="features", numFeatures=num_features
    )

    # Initial centroids are sampled per partition, so partitioning must depend only on the data.
    num_partitions = max(4, math.ceil(skill_sets.count() / _SKILL_SETS_PER_TASK))
    partitioned = skill_sets.repartition(num_partitions, "skills").sortWithinPartitions(
        "skills"
    )
    # The block solver fails when there are fewer distinct skill sets than profiles.
    k_means = KMeans(
        k=profiles,
        seed=_SEED,
        weightCol="count",
        predictionCol="cluster_id",
        solver="row",
    )
    model = k_means.fit(vectorizer.transform(partitioned))
    return model.transform(vectorizer.transform(skill_lists)).drop("features")


def count_cluster_skills(assignments: DataFrame) -> DataFrame:
    """Count postings per cluster and skill, and add the cluster size as ``postings``."""
    cluster_sizes = assignments.groupBy("cluster_id").agg(
        F.count("*").alias("postings")
    )
    mentions = assignments.select("cluster_id", F.explode("skills").alias("skill"))
    return (
        mentions.groupBy("cluster_id", "skill")
        .count()
        .join(cluster_sizes, "cluster_id")
    )


def compute_centroid_distances(
    assignments: DataFrame, skill_counts: DataFrame
) -> DataFrame:
    """Compute each posting's ``skill_count`` and ``squared_distance`` to its cluster centroid.

    For a binary vector, this distance is the centroid's squared norm plus ``1 - 2 * mean`` for
    each skill that the posting has, so absent skills never need to be enumerated.
    """
    mean = F.col("count") / F.col("postings")
    squared_norm = F.sum(mean * mean).over(Window.partitionBy("cluster_id"))
    terms = skill_counts.select(
        "cluster_id", "skill", (1 - 2 * mean).alias("own"), squared_norm.alias("shared")
    )
    mentions = assignments.select(
        "job_id", "cluster_id", F.explode("skills").alias("skill")
    )
    return (
        join_group_aggregates(
            mentions,
            broadcast_if_small(terms, skill_counts.count()),
            ["cluster_id", "skill"],
        )
        .groupBy("job_id", "cluster_id")
        .agg(
            F.count("*").alias("skill_count"),
            F.greatest(F.max("shared") + F.sum("own"), F.lit(0.0)).alias(
                "squared_distance"
            ),
        )
    )


def describe_profiles(skill_counts: DataFrame) -> DataFrame:
    """Return each cluster's number of ``postings`` and its most frequent skills."""
    order_by = [F.desc("count"), "skill"]
    top_skills = top_n_per_group(
        skill_counts, ["cluster_id"], order_by, TOP_SKILLS_PER_PROFILE
    )
    return top_skills.groupBy("cluster_id", "postings").agg(
        F.sort_array(F.collect_list(F.struct("rank", "skill")))["skill"].alias(
            "top_skills"
        )
    )

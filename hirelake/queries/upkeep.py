"""Maintenance queries for title families, skill tags, posting expiry and deduplication."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators import classification, titles
from hirelake.plans import maintenance, mergers, reclassify
from hirelake.queries.inputs import NOW, read, read_tables, create_scratch_warehouse
from hirelake.sources.tables import (
    CLASSIFIER_REPLIES,
    COMPANIES,
    COMPANY_SIGNALS,
    JOB_POSTINGS,
    RAW_POSTINGS,
    TITLE_RULES,
)


def select_unclassified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all postings without a role family, latest first, batched for the classifier."""
    return classification.select_unclassified(read(spark, data_dir, JOB_POSTINGS))


def classify_titles(
    spark: SparkSession,
    data_dir: str,
    model: classification.TitleModel,
    now: datetime = NOW,
) -> DataFrame:
    """Send each unclassified title to ``model`` once and return the assigned families."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    replies_df = reclassify.request_labels(warehouse, model, now)
    return classification.relabel_postings(warehouse.read(JOB_POSTINGS), replies_df)


def reclassify_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unclassified postings that the stored replies would assign to each family."""
    labels_df = classification.relabel_postings(
        *read_tables(spark, data_dir, JOB_POSTINGS, CLASSIFIER_REPLIES)
    )
    return classification.count_labels_by_family(labels_df)


def reclassify_titles(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Apply the stored replies and return each unclassified posting's old and new family."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    before_df = classification.unclassified(warehouse.read(JOB_POSTINGS))
    reclassify.reclassify_titles(warehouse, now)
    after_df = warehouse.read(JOB_POSTINGS).select("job_id", "title_family")
    return before_df.select("job_id", F.col("title_family").alias("old_family")).join(
        after_df, "job_id"
    )


def reapply_title_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current title rules to all stored postings and return the changed postings."""
    return maintenance.reapply_title_rules(create_scratch_warehouse(spark, data_dir))


def title_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each title rule matches, takes precedence and contradicts the stored family."""
    return titles.title_rule_usage(
        *read_tables(spark, data_dir, JOB_POSTINGS, TITLE_RULES)
    )


def unclassified_title_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 unigrams and bigrams most characteristic of unclassified titles."""
    return titles.rank_unclassified_phrases(read(spark, data_dir, JOB_POSTINGS))


def retag_stored_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retag all stored descriptions and return the added and removed tags."""
    changes_df = maintenance.retag_postings(create_scratch_warehouse(spark, data_dir))
    return changes_df.select("job_id", "skill_name", "change", "skill_raw")


def expire_stale_postings(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Mark backlog postings as seen, deactivate stale postings and return the changed ones."""
    raw_postings_df = read(spark, data_dir, RAW_POSTINGS)
    return maintenance.expire_stale_postings(
        create_scratch_warehouse(spark, data_dir), raw_postings_df, now
    )


def near_duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and return near-duplicates of earlier postings from the same company."""
    return maintenance.flag_near_duplicates(create_scratch_warehouse(spark, data_dir))


def merge_duplicate_companies(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Merge duplicate companies and return each survivor's merged IDs, names, posting count and signals."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    deleted_df = mergers.merge_duplicate_companies(warehouse, now)
    metric_cols = ("total_postings", "active_postings", "hiring_velocity_score")
    snapshots = F.sort_array(
        F.collect_list(F.struct("period", "window_days", *metric_cols))
    )
    names = F.array_append(
        F.coalesce("company_aliases", F.array()), F.col("company_name")
    )

    survivors_df = warehouse.read(COMPANIES)
    for company_agg_df in (
        deleted_df.groupBy(F.col("survivor_id").alias("company_id")).agg(
            F.sort_array(F.collect_list("company_id")).alias("merged_ids")
        ),
        warehouse.read(JOB_POSTINGS).groupBy("company_id").count(),
        warehouse.read(COMPANY_SIGNALS)
        .groupBy("company_id")
        .agg(snapshots.alias("signals")),
    ):
        survivors_df = survivors_df.join(company_agg_df, "company_id", "left")
    return survivors_df.select(
        "company_id",
        F.coalesce("merged_ids", F.array()).alias("merged_ids"),
        F.sort_array(F.array_distinct(F.array_compact(names))).alias("names"),
        F.zeroifnull("count").alias("postings"),
        F.coalesce("signals", F.array()).alias("signals"),
    )

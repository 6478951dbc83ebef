"""Individual ingestion steps, each run in isolation on the backlog of raw records."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators import demand, duplicates, loading, skills, titles, validation
from hirelake.operators.employers import build_missing_curated_companies
from hirelake.plans import staging
from hirelake.plans.register import open_register
from hirelake.queries.inputs import (
    AS_OF,
    NOW,
    read,
    read_tables,
    create_scratch_warehouse,
)
from hirelake.scale.partitions import spread
from hirelake.sources.tables import (
    COMPANIES,
    CURATED_COMPANIES,
    RAW_POSTINGS,
    SKILL_ALIASES,
    TITLE_RULES,
)


def validate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each record, and return its validation result and corrected values."""
    raw_df = read(spark, data_dir, RAW_POSTINGS)
    validated_df = staging.validate_and_stage_records(
        create_scratch_warehouse(spark, data_dir), raw_df
    ).select(
        "arrival",
        "accepted",
        "errors",
        "location_country",
        "work_modality",
        "employment_type",
        "salary_min",
        "salary_max",
        "salary_currency",
    )
    return validated_df.distinct()


def normalize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's normalized title, title family and seniority."""
    raw_df, rules_df = read_tables(spark, data_dir, RAW_POSTINGS, TITLE_RULES)
    titles_df = raw_df.filter(F.isnotnull("title_raw")).select(
        "arrival", "title_raw", "seniority_level"
    )
    return titles.normalize_titles(titles_df.distinct(), rules_df).select(
        "arrival", "title_normalized", "title_family", "seniority_level"
    )


def _extract_skill_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract skill mentions. Callers deduplicate afterwards to avoid shuffling descriptions."""
    raw_df, aliases_df = read_tables(spark, data_dir, RAW_POSTINGS, SKILL_ALIASES)
    return skills.extract_skill_mentions(spread(raw_df), aliases_df, ["arrival"])


def extract_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skills in each record's description, with the matched text and its position."""
    return _extract_skill_mentions(spark, data_dir).drop("lead_in").distinct()


def label_skill_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each skill mention as required or preferred, with a confidence score."""
    labelled_df = skills.label_requirements(_extract_skill_mentions(spark, data_dir))
    return labelled_df.select(
        "arrival", "skill_name", "is_required", "confidence_score"
    ).distinct()


def resolve_companies(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Match each record to an existing company by domain or name, creating one if none matches."""
    raw_df = read(spark, data_dir, RAW_POSTINGS)
    return staging.register_companies(
        create_scratch_warehouse(spark, data_dir), raw_df, now
    ).select(
        "arrival",
        "matched_by",
        F.when(F.col("matched_by") != "new", F.col("company_id")).alias("stored_id"),
        F.col("stored_name").alias("company_name"),
    )


def fingerprint_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's content hash, excluding records with a null title or a new company."""
    return (
        duplicates.fingerprint_records(
            *read_tables(spark, data_dir, RAW_POSTINGS, COMPANIES)
        )
        .filter("title_raw IS NOT NULL AND matched_by != 'new'")
        .select("arrival", "content_hash")
    )


def flag_known_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match records to existing warehouse postings by source ID or content hash."""
    register_df = open_register(create_scratch_warehouse(spark, data_dir))
    return duplicates.match_existing_records(
        *read_tables(spark, data_dir, RAW_POSTINGS, COMPANIES), register_df
    )


def dedupe_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicates of an earlier retained record in the same batch, by source ID or content."""
    return duplicates.dedupe_batch(read(spark, data_dir, RAW_POSTINGS))


def ingest_stats(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Dry-run the backlog load and return its statistics, per platform and overall."""
    raw_df, companies_df, curated_df, aliases_df = read_tables(
        spark, data_dir, RAW_POSTINGS, COMPANIES, CURATED_COMPANIES, SKILL_ALIASES
    )
    register_df = open_register(create_scratch_warehouse(spark, data_dir))
    companies_df = companies_df.unionByName(
        build_missing_curated_companies(curated_df, companies_df, now)
    )
    validated_df = validation.validate_postings(raw_df)
    batch = duplicates.prepare_load_batch(validated_df, companies_df)
    outcomes_df, count = loading.materialize_outcomes(
        duplicates.assign_load_outcomes(*batch, register_df)
    )
    inserted_df = loading.select_inserted_records(validated_df, outcomes_df, count)
    mentions_df = skills.extract_skill_mentions(
        inserted_df, aliases_df, ["source_platform"]
    )
    return loading.compute_load_stats(outcomes_df, mentions_df, "source_platform").drop(
        "new_companies"
    )


def skill_demand_from_raw(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the top 10 skills per title family over the last 30 days, from raw records."""
    source_dfs = read_tables(spark, data_dir, RAW_POSTINGS, TITLE_RULES, SKILL_ALIASES)
    return demand.skill_demand_from_raw(*source_dfs, as_of)

"""End-to-end loads that write to a scratch warehouse and return the results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.dates import instant
from hirelake.plans import ingest
from hirelake.plans.daily_counts import update_daily_counts
from hirelake.plans.importing import import_warehouse
from hirelake.plans.rollups import refresh_rollups
from hirelake.queries.inputs import NOW, read, create_scratch_warehouse
from hirelake.scale.joins import left_join_salting_nulls
from hirelake.session import new_scratch_path
from hirelake.sources.landing import land_responses, read_responses
from hirelake.sources.tables import (
    COMPANIES,
    COMPANY_SIGNALS,
    FEED_RESPONSES,
    JOB_POSTINGS,
    JOB_SKILLS,
    RAW_POSTINGS,
)
from hirelake.sources.warehouse import Warehouse
from hirelake.streaming import ingest as streaming


def _get_postings_added_since(warehouse: Warehouse, version: int) -> DataFrame:
    """Return the postings written after ``version``, enriched with company name and skills."""
    skills_df = (
        warehouse.read_written_after(JOB_SKILLS, version)
        .groupBy("job_id")
        .agg(
            F.count("*").alias("skills"),
            F.count_if("is_required").alias("required_skills"),
            F.sort_array(F.collect_list("skill_name")).alias("skill_names"),
        )
    )
    added_df = warehouse.read_written_after(JOB_POSTINGS, version).join(
        skills_df, "job_id", "left"
    )
    companies_df = warehouse.read(COMPANIES).select("company_id", "company_name")
    enriched_df = left_join_salting_nulls(
        added_df, companies_df, "company_id", "job_id"
    )
    return enriched_df.fillna(0, ["skills", "required_skills"])


def bootstrap_companies(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Insert missing curated companies and return all companies with an ``is_new`` flag."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    base_version = warehouse.version
    ingest.bootstrap_companies(warehouse, now)
    added_df = warehouse.read_written_after(COMPANIES, base_version).select(
        "company_id", F.lit(1).alias("added")
    )
    return (
        warehouse.read(COMPANIES)
        .join(added_df, "company_id", "left")
        .select(
            F.when(F.isnull("added"), F.col("company_id")).alias("stored_id"),
            "company_name",
            "domain",
            "industry",
            "company_stage",
            "employee_count_range",
            "hq_country",
            F.isnotnull("added").alias("is_new"),
        )
    )


def ingest_postings(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Ingest the backlog of raw records and return the inserted postings."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    base_version = warehouse.version
    ingest.ingest_records(warehouse, read(spark, data_dir, RAW_POSTINGS), now)
    return _get_postings_added_since(warehouse, base_version).select(
        "source_platform",
        "source_id",
        "title_normalized",
        "title_family",
        "seniority_level",
        "company_name",
        "location_city",
        "location_country",
        "work_modality",
        "description_cleaned",
        "salary_min",
        "salary_max",
        "posted_at",
        "skills",
        "required_skills",
    )


def signals_after_load(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Refresh company signals before and after ingesting the backlog, and return the result.

    The second refresh is incremental: it recomputes only companies with new postings.
    ``stored_id`` is null for companies inserted by the load.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    today = instant(now).date()
    existing_ids_df = warehouse.read(COMPANIES).selectExpr(
        "company_id", "company_id AS stored_id"
    )
    update_daily_counts(warehouse)
    refresh_rollups(warehouse, today, now, [COMPANY_SIGNALS])
    ingest.ingest_records(warehouse, read(spark, data_dir, RAW_POSTINGS), now)
    refresh_rollups(warehouse, today, now, [COMPANY_SIGNALS])

    companies_df = warehouse.read(COMPANIES).join(existing_ids_df, "company_id", "left")
    return (
        companies_df.select("company_id", "stored_id", "company_name")
        .join(warehouse.read_partitions(COMPANY_SIGNALS, [today]), "company_id")
        .drop("company_id", "computed_at")
    )


def ingest_all_sources(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Land and ingest all feed responses, refresh both rollups, and return per-board stats."""
    landing_path = new_scratch_path(spark, "landing")
    land_responses(read(spark, data_dir, FEED_RESPONSES), landing_path)
    warehouse = create_scratch_warehouse(spark, data_dir)
    return ingest.ingest_responses(warehouse, read_responses(spark, landing_path), now)


def ingest_single_board(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    board: str = "remoteok",
    min_tags: int = 2,
) -> DataFrame:
    """Ingest one board's items that meet ``min_tags``, refresh rollups, and return new postings."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    base_version = warehouse.version
    responses_df = read_responses(spark, FEED_RESPONSES.path_in(data_dir))
    ingest.ingest_responses(warehouse, responses_df, now, board, min_tags)
    return _get_postings_added_since(warehouse, base_version).select(
        "source_id",
        "title_normalized",
        "title_family",
        "seniority_level",
        "company_name",
        "location_country",
        "salary_min",
        "salary_max",
        "posted_at",
        F.coalesce("skill_names", F.array()).alias("skills"),
    )


def incremental_ingest(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Stream earlier runs, resume from the checkpoint for the latest, and return new postings."""
    landing_path = new_scratch_path(spark, "landing")
    checkpoint_path = new_scratch_path(spark, "stream")
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    import_warehouse(spark, data_dir, warehouse.root)
    warehouse.reopen()
    responses_df = read(spark, data_dir, FEED_RESPONSES)
    is_latest_run = F.col("run_id") == responses_df.agg(F.max("run_id")).first()[0]
    for batch_df in (
        responses_df.filter(~is_latest_run),
        responses_df.filter(is_latest_run),
    ):
        land_responses(batch_df, landing_path)
        query = streaming.incremental_ingest(
            spark, landing_path, warehouse.root, checkpoint_path, lambda: now
        )
        query.awaitTermination()
    return _get_postings_added_since(
        Warehouse(spark, warehouse.root), warehouse.version
    ).select(
        "source_platform",
        "source_id",
        "title_normalized",
        "title_family",
        "company_name",
        "location_country",
        "salary_min",
        "posted_at",
        "skills",
    )

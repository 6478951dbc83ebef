"""Import, audit, archival and revision history queries, each run in its own scratch warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators.duplicates import SOURCE_KEY, match_existing_records
from hirelake.operators.revisions import TRACKED_COLUMNS
from hirelake.plans import archive, derived, importing
from hirelake.plans.register import open_register
from hirelake.plans.revisions import POSTING_REVISIONS, record_revisions
from hirelake.queries.inputs import AS_OF, read, create_scratch_warehouse
from hirelake.scale.joins import union_all
from hirelake.session import new_scratch_path
from hirelake.sources import tables
from hirelake.sources.warehouse import Warehouse

_STORAGE_TIERS = {
    "current": (tables.JOB_POSTINGS, tables.JOB_SKILLS),
    "archive": (tables.ARCHIVED_POSTINGS, tables.ARCHIVED_SKILLS),
}


def import_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the tables and return the stored row count and key checksum per table and month."""
    stats_df = importing.import_warehouse(
        spark, data_dir, new_scratch_path(spark, "warehouse")
    )
    return stats_df.withColumn("key_checksum", F.col("key_checksum").try_cast("bigint"))


def audit_derived_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the register, daily tables and latest rows have drifted from their source tables.

    Derived tables missing from ``data_dir`` are first built in a scratch warehouse and read back.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    derived.add_derived_tables(warehouse)
    return derived.audit_derived_tables(warehouse)


def archive_old_postings(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Archive postings older than the rollup horizon; return each posting's tier and skill count.

    ``blocked_records`` counts the pending raw records that match the posting's register entries
    and would be rejected as duplicates.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    archive.archive_old_postings(warehouse, archive.get_rollup_horizon(as_of))

    def read_tier(tier: str) -> DataFrame:
        postings_df, skills_df = map(warehouse.read, _STORAGE_TIERS[tier])
        skill_counts_df = skills_df.groupBy("job_id").agg(F.count("*").alias("skills"))
        return postings_df.select("job_id", F.lit(tier).alias("place")).join(
            skill_counts_df, "job_id", "left"
        )

    register_df = open_register(warehouse)
    raw_df = read(spark, data_dir, tables.RAW_POSTINGS)
    matches_by_job = match_existing_records(
        raw_df, warehouse.read(tables.COMPANIES), register_df
    ).groupBy("job_id")
    return (
        union_all(map(read_tier, _STORAGE_TIERS))
        .join(register_df.filter(F.isnotnull("source_id")), "job_id")
        .join(
            matches_by_job.agg(F.count("*").alias("blocked_records")), "job_id", "left"
        )
        .select(
            "job_id", "place", *SOURCE_KEY, "content_hash", "skills", "blocked_records"
        )
        .fillna(0, ["skills", "blocked_records"])
    )


def posting_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision of each raw posting, with its validity interval and changed fields."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    record_revisions(warehouse, read(spark, data_dir, tables.RAW_POSTINGS))
    return warehouse.read(POSTING_REVISIONS).drop(*TRACKED_COLUMNS)

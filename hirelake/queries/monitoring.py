"""Health and data quality reports for the sources and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators import integrity, monitoring
from hirelake.queries.inputs import read, read_tables
from hirelake.sources.tables import (
    COUNTRY_HINTS,
    FEED_RESPONSES,
    JOB_POSTINGS,
    JOB_SKILLS,
    RAW_POSTINGS,
    RULE_TABLES,
)
from hirelake.sources.warehouse import open_tables


def board_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, unparseable and empty responses, and items received, per board and day."""
    return monitoring.board_fetch_health(read(spark, data_dir, FEED_RESPONSES))


def feed_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete, invalid and remaining feed items per board."""
    return monitoring.feed_attrition(
        *read_tables(spark, data_dir, FEED_RESPONSES, COUNTRY_HINTS)
    )


def unmatched_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations that match no hint for their board and fall back to the default country."""
    return monitoring.unmatched_locations(
        *read_tables(spark, data_dir, FEED_RESPONSES, COUNTRY_HINTS)
    )


def posting_quality_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored postings with missing, inconsistent or duplicate data, per platform."""
    return monitoring.posting_quality(
        *read_tables(spark, data_dir, JOB_POSTINGS, JOB_SKILLS)
    )


def ingest_lag_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion lag of postings per platform and month."""
    return monitoring.ingest_lag(read(spark, data_dir, JOB_POSTINGS))


def cross_board_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the job overlap for each pair of platforms, and which one delivers first."""
    return monitoring.cross_board_overlap(read(spark, data_dir, RAW_POSTINGS))


def check_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report empty rule tables, duplicate keys, orphans, unknown skills and stale hashes per table.

    A missing rule table is treated as empty.
    """
    source = open_tables(spark, data_dir)
    empty_dfs = {
        table: table.empty(spark) for table in RULE_TABLES if not source.holds(table)
    }
    stored_tables = (
        table for table in integrity.CHECKED_TABLES if table not in empty_dfs
    )
    return integrity.check_tables(
        empty_dfs | {table: source.read(table) for table in stored_tables}
    )

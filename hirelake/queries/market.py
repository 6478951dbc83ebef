"""Market-wide reports. Each covers all scopes unless ``country`` is specified."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators import market, sketches
from hirelake.queries.inputs import NOW, read, read_tables, window_start
from hirelake.sources.tables import COMPANIES, JOB_POSTINGS, JOB_SKILLS


def market_kpis(
    spark: SparkSession, data_dir: str, country: str | None = None
) -> DataFrame:
    """Return market KPIs, globally and per country."""
    return market.market_kpis(
        *read_tables(spark, data_dir, JOB_POSTINGS, JOB_SKILLS), country
    )


def market_breakdowns(
    spark: SparkSession, data_dir: str, country: str | None = None
) -> DataFrame:
    """Return source and modality breakdowns and the top title family, globally and per country."""
    return market.market_breakdowns(read(spark, data_dir, JOB_POSTINGS), country)


def market_overview(
    spark: SparkSession, data_dir: str, country: str | None = None
) -> DataFrame:
    """Return one global summary row and one per country, each with its data sources."""
    return market.market_overview(
        *read_tables(spark, data_dir, JOB_POSTINGS, JOB_SKILLS), country
    )


def job_summary(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    title_family: str | None = None,
    country: str | None = None,
    window: int = 30,
) -> DataFrame:
    """Count recent open postings by modality, seniority, title family and company."""
    since = window_start(now, window)
    source_dfs = read_tables(
        spark, data_dir, JOB_POSTINGS, COMPANIES, posted_since=since
    )
    return market.job_summary(*source_dfs, now, title_family, country, window)


def weekly_history(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    country: str | None = None,
    window: int = 90,
) -> DataFrame:
    """Count recent postings per week, globally and per country."""
    postings_df = read(spark, data_dir, JOB_POSTINGS, window_start(now, window))
    return market.weekly_history(postings_df, now, country, window)


def remote_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly shares of remote and hybrid postings per title family and country."""
    return market.remote_share_by_month(read(spark, data_dir, JOB_POSTINGS))


def approx_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job titles found in at least 0.5% of postings, with approximate counts."""
    return sketches.approx_top_titles(read(spark, data_dir, JOB_POSTINGS))

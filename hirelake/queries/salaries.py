"""Salary reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators import salaries, sketches
from hirelake.plans.rollups import refresh_salary_summaries
from hirelake.queries.inputs import (
    AS_OF,
    NOW,
    read,
    read_tables,
    window_start,
    create_scratch_warehouse,
)
from hirelake.sources.tables import COMPANIES, JOB_POSTINGS, JOB_SKILLS
from hirelake.vocabulary import COMPANY_WINDOWS


def salary_benchmarks(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    title_family: str | None = None,
    seniority: str | None = None,
    country: str | None = None,
    company_stage: str | None = None,
    window: Sequence[int] = COMPANY_WINDOWS,
) -> DataFrame:
    """Return exact salary bands per title family, seniority, country, company stage and window.

    Groups with too few samples are omitted.
    """
    since = window_start(as_of, max(window))
    source_dfs = read_tables(
        spark, data_dir, JOB_POSTINGS, COMPANIES, posted_since=since
    )
    filters = (title_family, seniority, country, company_stage, window)
    return salaries.salary_benchmarks(*source_dfs, as_of, *filters)


def approx_salary_benchmarks(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate salary percentiles per title family, currency and window from daily summaries."""
    summaries_df = refresh_salary_summaries(create_scratch_warehouse(spark, data_dir))
    return sketches.approx_salary_benchmarks(summaries_df, as_of, COMPANY_WINDOWS)


def salary_ladder(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    title_family: str | None = None,
    country: str | None = None,
    window: int = 90,
) -> DataFrame:
    """Return salary progression by seniority for each title family and country."""
    postings_df = read(spark, data_dir, JOB_POSTINGS, window_start(now, window))
    return salaries.salary_ladder(postings_df, now, title_family, country, window)


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find advertised salaries that are outliers relative to comparable postings."""
    return salaries.salary_outliers(read(spark, data_dir, JOB_POSTINGS))


def skill_salary_premium(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, window: int = 365
) -> DataFrame:
    """Return each skill's salary premium or discount relative to comparable postings."""
    since = window_start(as_of, window)
    source_dfs = read_tables(
        spark, data_dir, JOB_POSTINGS, JOB_SKILLS, posted_since=since
    )
    return salaries.skill_salary_premium(*source_dfs, as_of, window)


def pay_growth_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly salary index per country, adjusted for role, seniority and currency mix."""
    return salaries.pay_growth_index(read(spark, data_dir, JOB_POSTINGS))

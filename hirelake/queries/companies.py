"""Reports on employers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from hirelake.functions.dates import instant, months_before
from hirelake.models import peers
from hirelake.operators import directory, employers, signals
from hirelake.operators.directory import HEADLINE_WINDOW_DAYS, TREND_MONTHS, Listing
from hirelake.queries.inputs import AS_OF, NOW, found, read, read_tables, window_start
from hirelake.sources.tables import (
    COMPANIES,
    COMPANY_SIGNALS,
    CURATED_COMPANIES,
    JOB_POSTINGS,
    JOB_SKILLS,
)
from hirelake.vocabulary import COMPANY_WINDOWS, require_one_of

SAVED_DIRECTORY_FILTERS = (Listing(), Listing(industry="software", country="US"))


def company_directory(
    spark: SparkSession,
    data_dir: str,
    listings: Sequence[Listing] = SAVED_DIRECTORY_FILTERS,
    limit: int = 50,
) -> DataFrame:
    """Return the top companies by open postings, with their signals, for each set of filters."""
    source_dfs = read_tables(
        spark, data_dir, COMPANIES, JOB_POSTINGS, COMPANY_SIGNALS, latest=True
    )
    return directory.company_directory(*source_dfs, listings, limit).rows


def company_profiles(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    company_id: str | None = None,
    window: Sequence[int] = COMPANY_WINDOWS,
) -> DataFrame:
    """Return each company's latest hiring signals per window, falling back to a posting count."""
    source_dfs = _read_profile_sources(
        spark, data_dir, window_start(as_of, max(window))
    )
    profiles = directory.company_profiles(*source_dfs, as_of, company_id, window)
    return found(profiles, "company", company_id)


def company_monthly_trend(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    company_id: str | None = None,
) -> DataFrame:
    """Return each company's monthly posting counts for the last six months."""
    postings = read(spark, data_dir, JOB_POSTINGS, months_before(now, TREND_MONTHS))
    return directory.company_monthly_trend(postings, now, company_id)


def company_documents(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    company_id: str | None = None,
    window: int = HEADLINE_WINDOW_DAYS,
) -> DataFrame:
    """Return detail records with signals, salaries and monthly trend for one or all companies."""
    since = min(
        window_start(instant(now).date(), window), months_before(now, TREND_MONTHS)
    )
    source_dfs = _read_profile_sources(spark, data_dir, since)
    documents = directory.company_documents(*source_dfs, now, company_id, window)
    return found(documents, "company", company_id)


def company_lookup(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    name: str | None = None,
    window: int = HEADLINE_WINDOW_DAYS,
) -> DataFrame:
    """Look up a company and its hiring signals by ``name``, defaulting to all curated names."""
    if name:
        search_terms = spark.sql("SELECT 1L, :name", {"name": name})
    else:
        search_terms = read(spark, data_dir, CURATED_COMPANIES).select(
            "list_rank", "company_name"
        )
    source_dfs = _read_profile_sources(spark, data_dir, window_start(now, window))
    search_terms = search_terms.toDF("list_rank", "search_text")
    return directory.company_lookup(search_terms, *source_dfs, now, window)


def _read_profile_sources(
    spark: SparkSession, data_dir: str, since: datetime
) -> list[DataFrame]:
    tables = (COMPANIES, COMPANY_SIGNALS, JOB_POSTINGS)
    return read_tables(spark, data_dir, *tables, posted_since=since, latest=True)


def company_hiring_changes(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, window: int = 30
) -> DataFrame:
    """Return each company's month-over-month change in hiring, ranked within its industry."""
    require_one_of("window", window, COMPANY_WINDOWS)
    tables = (COMPANIES, JOB_POSTINGS, COMPANY_SIGNALS)
    source_dfs = read_tables(
        spark, data_dir, *tables, posted_since=window_start(as_of, window)
    )
    return signals.compute_hiring_changes(*source_dfs, as_of, window)


def company_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of duplicate company records with their combined open postings."""
    return employers.summarize_duplicate_groups(
        *read_tables(spark, data_dir, COMPANIES, JOB_POSTINGS)
    )


def company_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar companies by skills for each company with enough postings."""
    profiles = peers.build_hiring_profiles(
        *read_tables(spark, data_dir, JOB_POSTINGS, JOB_SKILLS)
    )
    return peers.find_company_peers(profiles)

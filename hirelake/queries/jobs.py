"""Queries for saved job searches and posting listings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.basics import typed_literal
from hirelake.functions.dates import instant
from hirelake.functions.postings import is_open
from hirelake.operators import lifecycle, search
from hirelake.operators.search import Cursor, Search
from hirelake.queries.inputs import found, read, read_tables
from hirelake.scale.joins import union_all
from hirelake.sources.tables import COMPANIES, JOB_POSTINGS, JOB_SKILLS

SAVED_SEARCHES = (
    Search(text="engineer", country="US", salary_min=60_000, skills="Quillon"),
    Search(title_family="Software Engineering", modality="remote", seniority="mid"),
    Search(text="route_planners", city="port", posted_after=date(2026, 1, 1)),
)
SAVED_SKILL_LISTS = ("Quillon, TQL", "Brava,BravaScript, Orb8 ,Brava,", "Quillon,tql")
MID_MARCH_CURSOR = Cursor(
    datetime(2026, 3, 15, tzinfo=UTC), "80000000-0000-4000-8000-000000000000"
)


def search_postings(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[Search] = SAVED_SEARCHES,
    sort: str | None = None,
    limit: int = 20,
    offset: int = 0,
    cursor: Cursor | None = None,
) -> DataFrame:
    """Return one page of results and the total match count for each search."""
    source_dfs = _read_search_tables(spark, data_dir, searches)
    return search.search_postings(
        *source_dfs, searches, sort, limit, offset, cursor
    ).rows.select(
        "request",
        "rank",
        "job_id",
        "title_raw",
        "company.company_name",
        "skills",
        "posted_at",
        "total_count",
    )


def result_counts(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[Search] = (
        *SAVED_SEARCHES,
        Search(skills=SAVED_SKILL_LISTS[-1]),
    ),
    limit: int = 20,
    cursor: Cursor = MID_MARCH_CURSOR,
) -> DataFrame:
    """Return each search's total match count and the row count of its page after the cursor.

    Every search gets a row, even if its page is empty or it has no matches.
    """
    source_dfs = _read_search_tables(spark, data_dir, searches)
    page_df, totals = search.search_postings(
        *source_dfs, searches, page_size=limit, cursor=cursor
    )
    totals_df = spark.tvf.posexplode(typed_literal(totals, "array<bigint>"))
    return (
        totals_df.selectExpr("pos + 1 AS request", "col AS total_count")
        .join(page_df.groupBy("request").count(), "request", "left")
        .select("request", F.zeroifnull("count").alias("shown"), "total_count")
    )


def _read_search_tables(
    spark: SparkSession, data_dir: str, searches: Sequence[Search]
) -> list[DataFrame]:
    lower_bounds = [search_filter.posted_after for search_filter in searches]
    since = min(map(instant, lower_bounds), default=None) if all(lower_bounds) else None
    return read_tables(
        spark, data_dir, JOB_POSTINGS, JOB_SKILLS, COMPANIES, posted_since=since
    )


def page_postings(
    spark: SparkSession,
    data_dir: str,
    offset: int = 20,
    limit: int = 20,
    modality: str = "remote",
) -> DataFrame:
    """Return the page at ``offset`` of one modality's open postings, for each sort order."""
    filtered_df = read(spark, data_dir, JOB_POSTINGS).filter(
        Search(modality=modality).condition()
    )
    listing_df = filtered_df.select("job_id", "posted_at", "salary_min")
    return union_all(
        search.paginate_postings(listing_df, sort_order, limit, offset).select(
            F.lit(sort_order).alias("sort_order"), "rank", *listing_df.columns
        )
        for sort_order in search.SORT_ORDERS
    )


def page_after_cursor(
    spark: SparkSession,
    data_dir: str,
    cursor: Cursor = MID_MARCH_CURSOR,
    pages: int = 3,
) -> DataFrame:
    """Return the next pages of open postings after a cursor, sorted newest first."""
    listing_df = (
        read(spark, data_dir, JOB_POSTINGS)
        .filter(is_open())
        .select("job_id", "posted_at")
    )
    return search.paginate_after_cursor(listing_df, cursor, pages=pages).select(
        "page", "rank", *listing_df.columns, "is_cursor"
    )


def postings_with_all_skills(
    spark: SparkSession, data_dir: str, skill_lists: Sequence[str] = SAVED_SKILL_LISTS
) -> DataFrame:
    """Return the open postings that match every skill in a list, with their total skill count."""
    postings_df, skills_df = read_tables(spark, data_dir, JOB_POSTINGS, JOB_SKILLS)
    matches_df = search.matching_postings(
        postings_df,
        skills_df,
        [Search(skills=skill_list) for skill_list in skill_lists],
    )
    return (
        matches_df.join(skills_df, "job_id")
        .groupBy("request", "job_id", "title_raw")
        .agg(F.count("*").alias("skill_count"))
    )


def posting_documents(
    spark: SparkSession, data_dir: str, job_id: str | None = None
) -> DataFrame:
    """Return nested company, location, salary and skill details for one or all postings."""
    source_dfs = read_tables(spark, data_dir, JOB_POSTINGS, COMPANIES, JOB_SKILLS)
    return found(search.posting_documents(*source_dfs, job_id), "posting", job_id)


def repost_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the roles that a company repeatedly reposts."""
    return lifecycle.find_repost_chains(read(spark, data_dir, JOB_POSTINGS))


def posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of postings still open after 7 to 90 days, per title family and country."""
    return lifecycle.posting_lifetimes(read(spark, data_dir, JOB_POSTINGS))

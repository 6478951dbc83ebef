"""Company search, listings and detail records, enriched with the latest hiring signals."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hirelake.functions.basics import typed_literal, let
from hirelake.functions.dates import instant, month_start, months_before
from hirelake.functions.postings import is_open, posted_within
from hirelake.functions.rules import collect_rules
from hirelake.functions.text import matches_search, like_pattern
from hirelake.operators.scopes import is_in_country, where_equal
from hirelake.operators.signals import COMPANY_WINDOW_KEY, TOP_LIST_LIMITS
from hirelake.scale.paging import PagedResult, paginate_with_counts, build_isin_filter
from hirelake.scale.ranking import top_n_per_group
from hirelake.session import materialize_on_driver
from hirelake.vocabulary import (
    COMPANY_WINDOWS,
    DEFAULT_CURRENCY,
    require_between,
    require_one_of,
)

MAX_PAGE_SIZE = 200
HEADLINE_WINDOW_DAYS = 90
TREND_MONTHS = 6
# Maximum number of entries that a lookup returns for each list column.
LOOKUP_LIST_LIMITS = {"top_skills": 8, "top_roles": 5}


@dataclass(frozen=True)
class Listing:
    """Filters for the company directory. Empty values are ignored.

    ``name`` and ``industry`` are case-insensitive substring matches. ``country`` filters on the
    location of the postings, not of the company's headquarters.
    """

    name: str | None = None
    industry: str | None = None
    company_stage: str | None = None
    country: str | None = None

    def admits_company(self) -> Column:
        predicate = (
            F.col("company_stage") == self.company_stage
            if self.company_stage
            else F.lit(True)
        )
        for column, search in (
            ("company_name", self.name),
            ("industry", self.industry),
        ):
            if search:
                predicate &= matches_search(column, search)
        return predicate


def get_latest_signals(signals: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Return the latest snapshot of any age per company and window, with null lists made empty."""
    for window in windows:
        require_one_of("window", window, COMPANY_WINDOWS)
    filtered = signals.filter(F.col("window_days").isin(*windows))
    latest = top_n_per_group(filtered, COMPANY_WINDOW_KEY, [F.desc("period")], 1)
    return _fill_null_lists(latest.drop("rank"))


def _fill_null_lists(signals: DataFrame) -> DataFrame:
    return signals.withColumns(
        {name: F.coalesce(name, F.array()) for name in TOP_LIST_LIMITS}
    )


def company_directory(
    companies: DataFrame,
    postings: DataFrame,
    signals: DataFrame,
    listings: Sequence[Listing] = (Listing(),),
    page_size: int = 50,
) -> PagedResult:
    """List, per ``request``, the companies with the most open postings and their 90-day signals.

    ``total_count`` is the total number of matching companies. A single aggregation over the
    postings covers all listings and totals, and signals are read only for the companies returned.
    """
    require_between("page_size", page_size, 1, MAX_PAGE_SIZE)
    require_between("the number of listings", len(listings), 1)
    country_filters = [is_in_country(listing.country) for listing in listings]
    open_job_counts = (
        postings.filter(is_open() & reduce(or_, country_filters))
        .groupBy("company_id")
        .agg(F.array(*map(F.count_if, country_filters)).alias("counts"))
    )
    company_filters = [listing.admits_company() for listing in listings]
    counts = F.array(
        *(
            F.when(predicate, F.get("counts", i))
            for i, predicate in enumerate(company_filters)
        )
    )
    company_cols = ("company_id", "company_name", "industry")
    matches = (
        companies.filter(reduce(or_, company_filters))
        .join(open_job_counts, "company_id")
        .select(*company_cols, F.posexplode(counts).alias("place", "active_jobs"))
        .filter("active_jobs > 0")
        .selectExpr("place + 1 AS request", *company_cols, "active_jobs")
    )
    order_by = [F.desc("active_jobs"), "company_name", "company_id"]
    page, totals = paginate_with_counts(matches, len(listings), order_by, page_size)
    latest = get_latest_signals(
        signals.filter(build_isin_filter(page, "company_id")), [HEADLINE_WINDOW_DAYS]
    )
    # Safe to broadcast: there is at most one row per company on the page.
    rows = _fill_null_lists(
        page.join(F.broadcast(latest), "company_id", "left")
    ).select(
        "request",
        "rank",
        *company_cols,
        "active_jobs",
        "hiring_velocity_score",
        *TOP_LIST_LIMITS,
        "total_count",
    )
    return PagedResult(rows, totals)


def company_profiles(
    companies: DataFrame,
    signals: DataFrame,
    postings: DataFrame,
    as_of: date,
    company_id: str | None = None,
    windows: Sequence[int] = (HEADLINE_WINDOW_DAYS,),
) -> DataFrame:
    """Return the latest signals per window for one company or for all companies.

    Without a snapshot, ``period`` is null and ``total_postings`` falls back to a count of the
    company's postings in the window, including demo and inactive ones.
    """
    companies, signals, postings = (
        where_equal(df, company_id=company_id) for df in (companies, signals, postings)
    )
    windows = sorted(set(windows))
    latest = get_latest_signals(signals, windows)
    counts = (
        postings.filter(posted_within(max(windows), as_of))
        .groupBy("company_id")
        .agg(
            F.array(
                *(F.count_if(posted_within(days, as_of)) for days in windows)
            ).alias("counts")
        )
    )
    fallback_count = F.get("counts", "place")

    def get_signal(name: str, fallback: Column | float) -> Column:
        return F.when(F.isnotnull("period"), F.col(name)).otherwise(fallback)

    return (
        companies.select("company_id", "company_name")
        .join(counts, "company_id", "left")
        .select("*", F.posexplode(F.lit(windows)).alias("place", "window_days"))
        .join(latest, COMPANY_WINDOW_KEY, "left")
        .select(
            *COMPANY_WINDOW_KEY,
            "company_name",
            "period",
            F.zeroifnull(get_signal("total_postings", fallback_count)).alias(
                "total_postings"
            ),
            F.zeroifnull("active_postings").cast("bigint").alias("active_postings"),
            get_signal("hiring_velocity_score", 0.0).alias("hiring_velocity_score"),
            *(F.coalesce(name, F.array()).alias(name) for name in TOP_LIST_LIMITS),
            "median_salary_min",
            "median_salary_max",
        )
    )


def company_monthly_trend(
    postings: DataFrame,
    now: datetime,
    company_id: str | None = None,
    months: int = TREND_MONTHS,
) -> DataFrame:
    """Count postings of any kind per company and month, from ``months`` months before ``now``."""
    recent = where_equal(postings, company_id=company_id).filter(
        F.isnotnull("company_id")
        & (F.col("posted_at") >= F.lit(months_before(now, months)))
    )
    return recent.groupBy(
        "company_id", month_start("posted_at").alias("month_start")
    ).agg(F.count("*").alias("postings"))


def company_documents(
    companies: DataFrame,
    signals: DataFrame,
    postings: DataFrame,
    now: datetime,
    company_id: str | None = None,
    window: int = HEADLINE_WINDOW_DAYS,
) -> DataFrame:
    """Build the detail record (profile, salary and monthly ``trend``) for one or all companies.

    ``salary_benchmarks`` is null unless a median is non-zero. Medians are pooled across currencies
    and labelled as USD.
    """
    as_of = instant(now).date()
    monthly_counts = F.sort_array(F.collect_list(F.struct("month_start", "postings")))
    trends = company_monthly_trend(postings, now, company_id).groupBy("company_id")
    median_min = F.col("median_salary_min")
    median_max = F.col("median_salary_max")
    has_salary = (median_min != 0) | (median_max != 0)
    currency = F.when(has_salary, DEFAULT_CURRENCY).alias("currency")
    benchmarks = F.struct(
        median_min.alias("median_min"), median_max.alias("median_max"), currency
    )
    return (
        company_profiles(companies, signals, postings, as_of, company_id, [window])
        .join(trends.agg(monthly_counts.alias("trend")), "company_id", "left")
        .select(
            "company_id",
            "company_name",
            "total_postings",
            "active_postings",
            "hiring_velocity_score",
            *TOP_LIST_LIMITS,
            F.when(has_salary, benchmarks).alias("salary_benchmarks"),
            F.coalesce("trend", F.array()).alias("trend"),
        )
    )


def _get_matching_search_ranks(name_col: str, searches: Sequence[Row]) -> Column:
    """Return the ranks of the searches that match the name in ``name_col``.

    As a prefilter, a LIKE pattern is evaluated only if the name contains the pattern's longest
    literal substring.
    """
    patterns = typed_literal(
        [
            {
                "rank": search.list_rank,
                "piece": max(re.split("[%_]", search.search_text.lower()), key=len),
                "pattern": like_pattern(search.search_text.lower()),
            }
            for search in searches
        ],
        "array<struct<rank:bigint,piece:string,pattern:string>>",
    )

    def filter_matches(lower_name: Column) -> Column:
        return F.filter(
            patterns,
            lambda x: lower_name.contains(x["piece"])
            & F.like(lower_name, x["pattern"]),
        )

    return let(F.lower(name_col), filter_matches)["rank"]


def company_lookup(
    searches: DataFrame,
    companies: DataFrame,
    signals: DataFrame,
    postings: DataFrame,
    now: datetime,
    window: int = HEADLINE_WINDOW_DAYS,
) -> DataFrame:
    """Look up one company's signals for each manually curated ``(list_rank, search_text)`` row.

    Searches are case-insensitive substring matches on the name; if several companies match, the
    first by name is used. A company without a snapshot gets only a count of its postings in the
    window. All searches are evaluated in a single scan of the companies.
    """
    search_rows = collect_rules(searches, "list_rank")
    matches = materialize_on_driver(
        companies.withColumn(
            "list_rank",
            F.explode(_get_matching_search_ranks("company_name", search_rows)),
        )
        .groupBy("list_rank")
        .agg(F.min(F.struct("company_name", "company_id")).alias("company"))
        .select("list_rank", "company.*")
    )
    is_matched = build_isin_filter(matches, "company_id")
    signals = signals.filter(is_matched)
    postings = postings.filter(is_matched)
    counts = postings.filter(posted_within(window, now)).groupBy("company_id").count()
    has_signals = F.isnotnull("period")
    results = (
        matches.join(get_latest_signals(signals, [window]), "company_id", "left")
        .join(counts, "company_id", "left")
        .select(
            "list_rank",
            "company_id",
            "company_name",
            F.when(has_signals, F.col("total_postings"))
            .otherwise(F.zeroifnull("count"))
            .alias("total_postings"),
            F.col("active_postings").cast("bigint"),
            F.when(
                has_signals, F.bround(F.zeroifnull("hiring_velocity_score"), 1)
            ).alias("hiring_velocity_score"),
            *(
                F.slice(name, 1, length).alias(name)
                for name, length in LOOKUP_LIST_LIMITS.items()
            ),
        )
    )
    return searches.select("list_rank", "search_text").join(
        results, "list_rank", "left"
    )

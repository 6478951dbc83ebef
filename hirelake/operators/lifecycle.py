"""Posting lifecycle: freshness tracking, repost detection and survival analysis."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import days_before
from hirelake.functions.postings import clean_or_raw_title, is_real
from hirelake.functions.text import null_to_empty
from hirelake.operators.duplicates import SOURCE_KEY
from hirelake.vocabulary import require_between

LIFETIME_DAYS = (7, 14, 30, 60, 90)

_MICROS_PER_HOUR = 3_600_000_000


def compute_freshness_changes(
    postings: DataFrame,
    raw: DataFrame,
    now: datetime,
    stale_after_days: int = 30,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Return the postings whose ``last_seen_at`` or ``is_active`` needs updating after a fetch.

    Any fetched record with a posting's source id marks it as seen, even if the record is invalid.
    A posting is active if it was seen within ``stale_after_days``, and is left unchanged if it was
    never seen. The ``keep`` columns hold the stored values from before the update.
    """
    latest_fetches = raw.groupBy(*SOURCE_KEY).agg(
        F.max("fetched_at").alias("fetched_at")
    )
    last_seen = F.greatest("last_seen_at", "fetched_at")
    is_fresh = _is_fresh(last_seen, now, stale_after_days)
    is_unchanged = last_seen.eqNullSafe(F.col("last_seen_at")) & is_fresh.eqNullSafe(
        F.col("is_active")
    )
    return (
        postings.join(latest_fetches, list(SOURCE_KEY), "left")
        .filter(last_seen.isNotNull() & ~is_unchanged)
        .select(
            "job_id",
            F.col("is_active").alias("was_active"),
            is_fresh.alias("is_active"),
            last_seen.alias("last_seen_at"),
            *keep,
        )
    )


def with_is_active(
    postings: DataFrame, now: datetime, stale_after_days: int = 30
) -> DataFrame:
    """Recompute ``is_active`` for postings with a non-null ``last_seen_at``."""
    is_fresh = _is_fresh(F.col("last_seen_at"), now, stale_after_days)
    return postings.withColumn("is_active", F.coalesce(is_fresh, "is_active"))


def _is_fresh(last_seen: Column, now: datetime, stale_after_days: int) -> Column:
    return last_seen >= F.lit(days_before(now, stale_after_days))


def find_repost_chains(postings: DataFrame, max_gap_hours: int = 720) -> DataFrame:
    """Sessionize each role's postings into chains of two or more with gaps up to ``max_gap_hours``.

    A role is a company, title and city. Postings are pre-aggregated into time buckets as wide as
    the maximum gap, since postings in one bucket always belong to the same chain. The window then
    sorts only one row per bucket, however often a role is reposted.
    """
    require_between("max_gap_hours", max_gap_hours, 1)
    max_gap_micros = max_gap_hours * _MICROS_PER_HOUR
    role_cols = ["company_id", "title", "city"]
    posted_micros = F.unix_micros("posted_at")
    time_buckets = (
        postings.filter(is_real())
        .dropna(subset=["company_id", "posted_at"])
        .groupBy(
            "company_id",
            F.lower(clean_or_raw_title()).alias("title"),
            F.lower(null_to_empty("location_city")).alias("city"),
            (posted_micros - F.pmod(posted_micros, max_gap_micros)).alias("span"),
        )
        .agg(
            F.min(F.struct("posted_at", "job_id")).alias("first"),
            F.max("posted_at").alias("last"),
            F.count("*").alias("postings"),
            F.collect_set("source_platform").alias("platforms"),
        )
    )
    role_window = Window.partitionBy(role_cols).orderBy("span")
    gap_micros = F.unix_micros("first.posted_at") - F.unix_micros(
        F.lag("last").over(role_window)
    )
    return (
        time_buckets.withColumn("breaks_chain", gap_micros > max_gap_micros)
        .withColumn("chain", F.count_if("breaks_chain").over(role_window))
        .groupBy(*role_cols, "chain")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last_posted_at"),
            F.sum("postings").alias("postings"),
            F.array_distinct(F.flatten(F.collect_set("platforms"))).alias("platforms"),
        )
        .filter("postings >= 2")
        .select(
            F.col("first.job_id").alias("first_job_id"),
            *role_cols,
            F.col("first.posted_at").alias("first_posted_at"),
            "last_posted_at",
            "postings",
            F.size("platforms").cast("bigint").alias("platforms"),
        )
    )


def posting_lifetimes(
    postings: DataFrame, ages: Sequence[int] = LIFETIME_DAYS
) -> DataFrame:
    """Compute the Kaplan-Meier share of postings still open per family, country and age in days.

    A posting's age is the whole days from ``posted_at`` to ``last_seen_at``. Inactive postings
    closed at that age, while active ones are right-censored. ``at_risk`` counts the postings that
    reached an age and ``closed`` those that closed by then. Each group collects only one entry per
    day, bounded by the largest value in ``ages``.
    """
    market_cols = ["title_family", "location_country"]
    lifetime_micros = F.unix_micros("last_seen_at") - F.unix_micros("posted_at")
    lifetime_days = F.call_function(
        "div", lifetime_micros, F.lit(24 * _MICROS_PER_HOUR)
    )
    at_risk = F.sum("postings").over(
        Window.partitionBy(market_cols).orderBy(F.desc("age"))
    )
    life_tables = (
        postings.filter(
            is_real() & F.isnotnull("is_active") & F.expr("last_seen_at >= posted_at")
        )
        .groupBy(
            *market_cols, F.least(lifetime_days, F.lit(max(ages) + 1)).alias("age")
        )
        .agg(
            F.count("*").alias("postings"),
            F.count_if(~F.col("is_active")).alias("closed"),
        )
        .withColumn("staying", 1 - F.col("closed") / at_risk)
        .groupBy(market_cols)
        .agg(
            F.collect_list(F.struct("age", "postings", "closed", "staying")).alias(
                "days"
            )
        )
        .withColumn("age_days", F.explode(F.lit(list(ages))))
    )

    def sum_array(counts: Column) -> Column:
        return F.aggregate(
            counts, F.lit(0).cast("bigint"), lambda acc, count: acc + count
        )

    days_up_to_age = F.filter(
        F.sort_array("days"), lambda day: day["age"] <= F.col("age_days")
    )
    days_from_age = F.filter("days", lambda day: day["age"] >= F.col("age_days"))
    open_share = F.aggregate(
        days_up_to_age["staying"], F.lit(1.0), lambda acc, rate: acc * rate
    )
    return life_tables.select(
        *market_cols,
        "age_days",
        sum_array(F.col("days.postings")).alias("postings"),
        sum_array(days_from_age["postings"]).alias("at_risk"),
        sum_array(days_up_to_age["closed"]).alias("closed"),
        open_share.alias("open_share"),
    )

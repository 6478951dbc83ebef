"""Daily snapshots of company hiring signals, and hiring trends over time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import utc_date
from hirelake.functions.postings import is_real, posted_within, covering_windows
from hirelake.functions.ratios import ratio_half_even
from hirelake.operators.skills import select_facts_with_skills
from hirelake.operators.trends import MONTH_AGO
from hirelake.scale.joins import broadcast_if_small, join_group_aggregates
from hirelake.scale.percentiles import exact_percentiles
from hirelake.scale.ranking import top_n_per_group
from hirelake.scale.top_lists import get_most_frequent_names
from hirelake.session import checkpoint, checkpoint_with_count
from hirelake.vocabulary import COMPANY_WINDOWS

# Velocity is postings per day, scaled so that 20 postings in 30 days reach the maximum score.
VELOCITY_PER_DAILY_POSTING = 150
MAX_VELOCITY = 100
PEAK_WINDOW_DAYS = 30
MAX_VELOCITY_POSTINGS = MAX_VELOCITY * PEAK_WINDOW_DAYS // VELOCITY_PER_DAILY_POSTING

# Maximum length of each top-N list in a snapshot.
TOP_LIST_LIMITS = {"top_skills": 10, "top_roles": 5}

COMPANY_WINDOW_KEY = ["company_id", "window_days"]
# Posting columns needed to compute company signals.
HIRING_COLUMNS = (
    "source_platform",
    "company_id",
    "posted_at",
    "is_active",
    "title_family",
    "salary_min",
    "salary_max",
)


def hiring_facts(postings: DataFrame, skills: DataFrame | None = None) -> DataFrame:
    """Build one narrow fact row per real, dated company posting, with its day and sorted ``skills``.

    Medians and top-N lists cannot be rolled up from daily aggregates, so ``company_signals`` needs
    posting-level rows. Omit ``skills`` if the postings already have a ``skills`` column.
    """
    eligible = postings.filter(is_real()).dropna(subset=["company_id", "posted_at"])
    facts = (
        eligible
        if skills is None
        else select_facts_with_skills(eligible, skills, HIRING_COLUMNS)
    )
    return facts.select(
        utc_date("posted_at").alias("posted_day"),
        *HIRING_COLUMNS,
        F.sort_array("skills").alias("skills"),
    )


def hiring_velocity() -> Column:
    """Compute the velocity score from a snapshot's ``total_postings`` and ``window_days``."""
    scaled = F.col("total_postings") * VELOCITY_PER_DAILY_POSTING
    return F.least(
        ratio_half_even(scaled, F.col("window_days"), 1), F.lit(float(MAX_VELOCITY))
    )


def _filter_recent_company_postings(
    postings: DataFrame, as_of: date, windows: Sequence[int]
) -> DataFrame:
    return postings.filter(
        is_real() & F.isnotnull("company_id") & posted_within(max(windows), as_of)
    ).withColumn("age", F.datediff(F.lit(as_of), utc_date("posted_at")))


def build_company_top_lists(
    facts: DataFrame, as_of: date, windows: Sequence[int] = COMPANY_WINDOWS
) -> DataFrame:
    """Return each company's most frequent skills and role families per window, breaking ties by name.

    The data collected per company is bounded, regardless of its posting volume.
    """
    recent = _filter_recent_company_postings(facts, as_of, windows)
    name_arrays = {"top_skills": F.col("skills"), "top_roles": F.array("title_family")}
    return get_most_frequent_names(
        recent.withColumns(name_arrays), "company_id", TOP_LIST_LIMITS, windows
    )


def company_signals(
    companies: DataFrame,
    facts: DataFrame,
    as_of: date,
    windows: Sequence[int] = COMPANY_WINDOWS,
) -> DataFrame:
    """Build a daily snapshot of each company's volume, velocity, median pay, top skills and top roles.

    ``facts`` is the output of ``hiring_facts`` or ``with_skills``. Real postings count whether active
    or not, and medians pool all currencies. Windows in which a company has no postings are omitted.
    """
    windowed_facts = _filter_recent_company_postings(facts, as_of, windows).withColumn(
        "window_days", F.explode(covering_windows(F.col("age"), windows))
    )
    medians = {f"median_{bound}": (bound, 50) for bound in ("salary_min", "salary_max")}
    count_aggs = [
        F.count("*").alias("total_postings"),
        F.count_if("is_active").alias("active_postings"),
    ]
    return (
        exact_percentiles(windowed_facts, COMPANY_WINDOW_KEY, medians, count_aggs)
        .join(
            build_company_top_lists(facts, as_of, windows), COMPANY_WINDOW_KEY, "left"
        )
        .join(companies.select("company_id"), "company_id")
        .select(
            "company_id",
            F.lit(as_of).alias("period"),
            "window_days",
            "total_postings",
            "active_postings",
            hiring_velocity().alias("hiring_velocity_score"),
            *(F.coalesce(name, F.array()).alias(name) for name in TOP_LIST_LIMITS),
            *(F.nullifzero(F.col(name).cast("int")).alias(name) for name in medians),
        )
    )


def update_signals_incrementally(
    previous_signals: DataFrame,
    new_facts: DataFrame,
    companies: DataFrame,
    facts: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compute ``company_signals`` for ``facts`` by updating a previous snapshot.

    ``previous_signals`` must cover all of ``facts`` except ``new_facts``. The facts are scanned
    once, and only companies with new facts are re-aggregated.
    """
    affected_ids = broadcast_if_small(
        *checkpoint_with_count(new_facts.select("company_id").distinct())
    )
    affected_facts = checkpoint(
        join_group_aggregates(facts, affected_ids, ["company_id"], "left_semi")
    )
    updated = company_signals(companies, affected_facts, as_of)
    return updated.union(
        previous_signals.join(affected_ids, "company_id", "left_anti").select(
            updated.columns
        )
    )


def compute_hiring_changes(
    companies: DataFrame,
    postings: DataFrame,
    signals: DataFrame,
    as_of: date,
    window: int = 30,
) -> DataFrame:
    """Compare each company's current posting count with its snapshot from a month ago.

    ``industry_rank`` ranks companies within their industry by that change; ties share a rank.
    It is derived from company counts per change value, so no task sorts a whole industry.
    """
    baseline_candidates = signals.filter(
        (F.col("window_days") == window)
        & F.isnotnull("total_postings")
        & F.col("period").between(*MONTH_AGO.span([as_of]))
    )
    baseline_order = MONTH_AGO.preference(F.datediff(F.lit(as_of), "period"))
    baselines = top_n_per_group(baseline_candidates, ["company_id"], baseline_order, 1)
    current_counts = (
        postings.filter(is_real() & posted_within(window, as_of))
        .groupBy("company_id")
        .count()
    )
    changes = (
        companies.join(baselines, "company_id")
        .join(current_counts, "company_id", "left")
        .select(
            "company_id",
            "industry",
            F.col("period").alias("prior_period"),
            F.col("total_postings").cast("bigint").alias("prior_postings"),
            F.zeroifnull("count").alias("current_postings"),
        )
        .withColumn("change", F.col("current_postings") - F.col("prior_postings"))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("industry").orderBy(F.desc("change"))
    )
    ranks = (
        changes.groupBy("industry", "change")
        .count()
        .select(
            "industry",
            "change",
            (cumulative_count - F.col("count") + 1).alias("industry_rank"),
        )
    )
    return join_group_aggregates(changes, ranks, ["industry", "change"])


def daily_company_postings(postings: DataFrame) -> DataFrame:
    """Count real postings per company and UTC day. Also supports streaming DataFrames."""
    eligible = postings.filter(is_real()).dropna(subset=["company_id", "posted_at"])
    return eligible.groupBy("company_id", utc_date("posted_at").alias("day")).agg(
        F.count("*").alias("postings")
    )


def hiring_peaks(daily_counts: DataFrame, companies: DataFrame) -> DataFrame:
    """Find each company's peak rolling 30-day volume and the first day it reached maximum velocity."""
    rolling_window = (
        Window.partitionBy("company_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-PEAK_WINDOW_DAYS, 0)
    )
    volume, day = F.col("volume"), F.col("day")
    peaks = (
        daily_counts.withColumn("volume", F.sum("postings").over(rolling_window))
        .groupBy("company_id")
        .agg(
            F.max(volume).alias("peak_postings"),
            F.min_by(day, F.struct(-volume, day)).alias("peak_day"),
            F.min(F.when(volume >= MAX_VELOCITY_POSTINGS, day)).alias(
                "top_velocity_day"
            ),
        )
    )
    return companies.select("company_id", "company_name").join(peaks, "company_id")

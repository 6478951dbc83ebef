"""Skill rankings and momentum, computed from the latest skill demand snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.postings import is_open
from hirelake.functions.ratios import percentage, ratio_half_even, ratio_half_up
from hirelake.operators.scopes import filter_by_country, where_equal, with_scope
from hirelake.operators.skills import with_skill_category
from hirelake.scale.ranking import top_n_per_group
from hirelake.vocabulary import SKILL_WINDOWS, require_between, require_one_of

ORDERINGS = ("posting_count", "posting_share", "mom_change")
MAX_RANKING_SIZE = 100
MAX_MOVERS = 20
DEFAULT_CATEGORY = "other"

# Momentum compares the daily rates of two windows, for skills with enough long-window postings.
SHORT_WINDOW, LONG_WINDOW = 7, 30
MIN_MOMENTUM_POSTINGS = 3
RISING_ABOVE, DECLINING_BELOW = 1.1, 0.9
MIN_MOVERS = 3


def get_latest_snapshot(snapshots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep all rows of each group's latest ``period``. Each task shuffles only its latest rows."""
    recency_rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("period")))
    return snapshots.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")


def _sum_latest_postings(trends: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum each skill's posting counts across families in each group's latest snapshot."""
    total = F.zeroifnull(F.sum("posting_count")).alias("posting_count")
    return get_latest_snapshot(
        trends.groupBy(*keys, "period", "skill_name").agg(total), keys
    )


def _filter_by_window(trends: DataFrame, window: int) -> DataFrame:
    require_one_of("window", window, SKILL_WINDOWS)
    return trends.filter(F.col("window_days") == window)


def _period_bounds() -> list:
    return [
        F.date_sub("period", "window_days").alias("period_start"),
        F.col("period").alias("period_end"),
    ]


def _rank_skills_per_family(
    trends: DataFrame,
    title_family: str | None,
    country: str | None,
    window: int,
    limit: int,
    orderings: Sequence[str],
) -> DataFrame:
    for ordering in orderings:
        require_one_of("order_by", ordering, ORDERINGS)
    rows = filter_by_country(_filter_by_window(trends, window), country).filter(
        F.isnotnull("title_family")
    )
    rows = get_latest_snapshot(
        where_equal(rows, title_family=title_family), ["title_family"]
    )
    measures = F.array(
        *(
            F.struct(
                F.lit(name).alias("order_by"),
                F.col(name).cast("double").alias("measure"),
            )
            for name in dict.fromkeys(orderings)
        )
    )
    sort_order = [
        F.desc_nulls_last("measure"),
        "skill_name",
        F.asc_nulls_last("location_country"),
        "trend_id",
    ]
    return top_n_per_group(
        rows.select("*", F.inline(measures)),
        ["title_family", "order_by"],
        sort_order,
        limit,
    )


def family_skill_ranking(
    trends: DataFrame,
    skill_aliases: DataFrame,
    title_family: str | None = None,
    country: str | None = None,
    window: int = 30,
    limit: int = 25,
    order_by: str | Sequence[str] = "posting_share",
) -> DataFrame:
    """Rank the rows of a role family's latest snapshot by one or more of ``ORDERINGS``.

    If no family is given, every family is ranked. Rows are not aggregated, so without a country
    filter a skill appears once per country.
    """
    require_between("limit", limit, 1, MAX_RANKING_SIZE)
    orderings = [order_by] if isinstance(order_by, str) else order_by
    top_skills = _rank_skills_per_family(
        trends, title_family, country, window, limit, orderings
    )
    return with_skill_category(top_skills, skill_aliases).select(
        "title_family",
        "order_by",
        "rank",
        "skill_name",
        "location_country",
        "skill_category",
        F.col("posting_count").cast("bigint"),
        *(
            F.bround(name, 4).alias(name)
            for name in ("posting_share", "mom_change", "yoy_change")
        ),
        *_period_bounds(),
    )


def family_skill_briefing(
    trends: DataFrame,
    skill_aliases: DataFrame,
    title_family: str | None = None,
    country: str | None = None,
    window: int = 30,
    limit: int = 15,
) -> DataFrame:
    """Return a role family's top skills by posting share, with percentages rounded for display."""
    require_between("limit", limit, 1, MAX_RANKING_SIZE)
    top_skills = _rank_skills_per_family(
        trends, title_family, country, window, limit, ["posting_share"]
    )
    return with_skill_category(top_skills, skill_aliases).select(
        "title_family",
        "rank",
        "skill_name",
        "location_country",
        F.coalesce("skill_category", F.lit(DEFAULT_CATEGORY)).alias("skill_category"),
        F.col("posting_count").cast("bigint"),
        F.round(F.bround(F.zeroifnull("posting_share"), 4) * 100, 2).alias(
            "posting_share_pct"
        ),
        F.round(F.bround("mom_change", 3) * 100, 1).alias("mom_change_pct"),
        "period",
    )


def global_skill_ranking(
    trends: DataFrame,
    postings: DataFrame,
    skill_aliases: DataFrame,
    country: str | None = None,
    window: int | None = 30,
    limit: int = 25,
) -> DataFrame:
    """Rank skills across all families in a window's latest snapshot; ``None`` ranks every window.

    The share's denominator is all active postings of any date and country, including demo rows.
    It is comparable across requests, but is not a fraction of the window and may exceed 1.
    """
    require_between("limit", limit, 1, MAX_RANKING_SIZE)
    rows = filter_by_country(
        trends if window is None else _filter_by_window(trends, window), country
    )
    sort_order = [F.desc("posting_count"), "skill_name"]
    top_skills = top_n_per_group(
        _sum_latest_postings(rows, ["window_days"]), ["window_days"], sort_order, limit
    )
    active_count = postings.filter("is_active").agg(F.count("*")).scalar()
    return (
        with_skill_category(top_skills, skill_aliases)
        .withColumn("active", active_count)
        .select(
            "window_days",
            "rank",
            "skill_name",
            "skill_category",
            "posting_count",
            ratio_half_even(F.col("posting_count"), F.col("active"), 4).alias(
                "posting_share"
            ),
            *_period_bounds(),
        )
    )


def country_skill_ranking(
    trends: DataFrame,
    postings: DataFrame,
    skill_aliases: DataFrame,
    country: str | None = None,
    window: int = 30,
    limit: int = 15,
) -> DataFrame:
    """Rank the skills in each scope's latest snapshot, with their percentage of open postings."""
    require_between("limit", limit, 1, MAX_RANKING_SIZE)
    skill_counts = _sum_latest_postings(
        with_scope(_filter_by_window(trends, window), country), ["scope"]
    )
    sort_order = [F.desc("posting_count"), "skill_name"]
    top_skills = top_n_per_group(skill_counts, ["scope"], sort_order, limit)
    open_counts = (
        with_scope(postings.filter(is_open()), country).groupBy("scope").count()
    )
    return (
        with_skill_category(top_skills, skill_aliases)
        .join(open_counts, "scope", "left")
        .select(
            "scope",
            "rank",
            "skill_name",
            F.coalesce("skill_category", F.lit(DEFAULT_CATEGORY)).alias(
                "skill_category"
            ),
            "posting_count",
            percentage(F.col("posting_count"), F.col("count"), 2).alias(
                "posting_share_pct"
            ),
            "period",
        )
    )


def skill_momentum(trends: DataFrame, country: str | None = None) -> DataFrame:
    """Compute the ratio of each skill's 7-day to 30-day daily posting rate, per scope.

    Each window uses its own latest snapshot. A skill that is missing from the 7-day snapshot
    is excluded rather than reported as zero.
    """
    window = F.col("window_days")
    rows = with_scope(trends.filter(window.isin(SHORT_WINDOW, LONG_WINDOW)), country)
    short_count = F.col("cnt_7d")
    long_count = F.col("cnt_30d")
    return (
        _sum_latest_postings(rows, ["scope", "window_days"])
        .groupBy("scope", "skill_name")
        .agg(
            F.max(F.when(window == SHORT_WINDOW, F.col("posting_count"))).alias(
                "cnt_7d"
            ),
            F.max(F.when(window == LONG_WINDOW, F.col("posting_count"))).alias(
                "cnt_30d"
            ),
        )
        .filter(short_count.isNotNull() & (long_count >= MIN_MOMENTUM_POSTINGS))
        .withColumn(
            "momentum",
            ratio_half_up(short_count * LONG_WINDOW, long_count * SHORT_WINDOW, 2),
        )
    )


def skill_movers(momentum: DataFrame, limit: int = 8) -> DataFrame:
    """Return each scope's fastest ``rising`` and ``declining`` skills.

    If fewer than three of a side's ranked skills pass its threshold, that side falls back to the
    scope's unfiltered top or bottom skills, so a skill can appear on both sides.
    """
    require_between("limit", limit, 1, MAX_MOVERS)
    momentum_col = F.col("momentum")
    sides = F.array(
        *(
            F.struct(
                F.lit(side).alias("side"),
                score.alias("pull"),
                passes_threshold.alias("passes"),
            )
            for side, score, passes_threshold in (
                ("rising", momentum_col, momentum_col > RISING_ABOVE),
                ("declining", -momentum_col, momentum_col < DECLINING_BELOW),
            )
        )
    )
    keys = ["scope", "side"]
    ranked = top_n_per_group(
        momentum.select("*", F.inline(sides)),
        keys,
        [F.desc("pull"), "skill_name"],
        limit,
    )
    return (
        ranked.withColumn(
            "passing", F.count_if("passes").over(Window.partitionBy(keys))
        )
        .filter(F.col("passes") | (F.col("passing") < MIN_MOVERS))
        .select(*keys, "rank", "skill_name", "cnt_7d", "cnt_30d", "momentum")
    )

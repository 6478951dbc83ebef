"""Skill demand analytics: rankings by role, co-occurrence, frequent itemsets and forecasts."""

from __future__ import annotations

import math
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import instant, utc_date
from hirelake.functions.postings import is_open, is_real, posted_within
from hirelake.functions.ratios import ratio_half_even
from hirelake.operators.duplicates import SOURCE_KEY
from hirelake.operators.skills import collect_skill_lists, extract_skill_mentions
from hirelake.operators.titles import normalize_titles
from hirelake.scale.joins import broadcast_if_small, join_group_aggregates, union_all
from hirelake.scale.ranking import top_n_per_group
from hirelake.session import checkpoint
from hirelake.vocabulary import require_between


def get_open_skill_lists(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Return ``job_id`` and sorted ``skills`` for every open posting with at least one skill."""
    return collect_skill_lists(
        skills.join(postings.filter(is_open()), "job_id", "left_semi")
    )


def skill_demand_from_raw(
    raw: DataFrame,
    title_rules: DataFrame,
    skill_aliases: DataFrame,
    as_of: date,
    window_days: int = 30,
    limit: int = 10,
) -> DataFrame:
    """Rank each role family's skills directly from raw records, without ingesting them.

    Records are deduplicated by source id, keeping the first to arrive. Shares are relative to the
    record count across all families.
    """
    valid = raw.filter(is_real()).dropna(subset=["source_id", "title_raw"])
    is_recent = posted_within(window_days, as_of)
    # Old records are needed for deduplication but never tagged, so avoid shuffling their text.
    valid = valid.withColumn(
        "description_raw", F.when(is_recent, F.col("description_raw"))
    )
    recent = top_n_per_group(valid, SOURCE_KEY, ["arrival"], 1).filter(is_recent)
    counts = (
        extract_skill_mentions(
            normalize_titles(recent, title_rules), skill_aliases, ["title_family"]
        )
        .groupBy("title_family", "skill_name")
        .agg(F.count("*").alias("posting_count"))
    )
    top_skills = top_n_per_group(
        counts, ["title_family"], [F.desc("posting_count"), "skill_name"], limit
    )
    return top_skills.withColumn("total", recent.agg(F.count("*")).scalar()).select(
        "title_family",
        "rank",
        "skill_name",
        "posting_count",
        ratio_half_even(F.col("posting_count"), F.col("total"), 4).alias(
            "posting_share"
        ),
    )


def skill_requirement_mix(
    postings: DataFrame, skills: DataFrame, as_of: date, window_days: int = 90
) -> DataFrame:
    """Compute each skill's share of postings per role family, and how often it is required."""
    recent = postings.filter(is_open() & posted_within(window_days, as_of))
    counts = (
        recent.join(skills, "job_id")
        .groupBy("title_family", "skill_name")
        .agg(
            F.count("*").alias("postings"),
            F.count_if("is_required").alias("required"),
            F.count_if(~F.col("is_required")).alias("preferred"),
            F.avg("confidence_score").alias("mean_confidence"),
        )
    )
    return join_group_aggregates(
        counts, recent.groupBy("title_family").count(), ["title_family"]
    ).select(
        "title_family",
        "skill_name",
        "postings",
        "required",
        "preferred",
        F.try_divide("postings", "count").alias("family_share"),
        F.try_divide("required", F.col("required") + F.col("preferred")).alias(
            "required_share"
        ),
        "mean_confidence",
    )


def skill_cooccurrence(
    postings: DataFrame, skills: DataFrame, min_together: int = 3
) -> DataFrame:
    """Compute the co-occurrence count, lift and Jaccard index of skill pairs on open postings.

    Skills too rare for any pair are pruned first. Pairs are then generated within each posting's
    short skill list and partially aggregated before the shuffle, so shuffle size is bounded by the
    taxonomy. Self-pairs give the per-skill counts, and counting the first row of each list gives
    the total number of lists.
    """
    frequent_skills = checkpoint(
        skills.groupBy("skill_name").count().filter(F.col("count") >= min_together)
    )
    skill_if_frequent = F.when(F.isnotnull("count"), F.col("skill_name"))
    with_counts = skills.join(
        broadcast_if_small(frequent_skills, frequent_skills.count()),
        "skill_name",
        "left",
    )
    remaining_skills = F.slice("skills", F.col("place") + 1, F.size("skills"))
    counts = checkpoint(
        get_open_skill_lists(
            postings, with_counts.withColumn("skill_name", skill_if_frequent)
        )
        .select("skills", F.posexplode_outer("skills").alias("place", "skill_a"))
        .select("place", "skill_a", F.explode_outer(remaining_skills).alias("skill_b"))
        .groupBy("skill_a", "skill_b")
        .agg(
            F.count("*").alias("together"),
            F.count_if(F.zeroifnull("place") == 0).alias("lists"),
        )
    )
    self_pairs = counts.filter("skill_a <=> skill_b")
    pairs = counts.filter(
        F.expr("skill_a < skill_b") & (F.col("together") >= min_together)
    )
    for skill_col, count_col in (("skill_a", "postings_a"), ("skill_b", "postings_b")):
        pairs = pairs.join(
            self_pairs.select(skill_col, F.col("together").alias(count_col)), skill_col
        )
    count_ab, count_a, count_b = (
        F.col(name).cast("double") for name in ("together", "postings_a", "postings_b")
    )
    return pairs.select(
        "skill_a",
        "skill_b",
        "together",
        "postings_a",
        "postings_b",
        (
            count_ab * self_pairs.agg(F.sum("lists")).scalar() / (count_a * count_b)
        ).alias("lift"),
        (count_ab / (count_a + count_b - count_ab)).alias("jaccard"),
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each ``skills`` itemset by one item from ``rest``, in every way that keeps it sorted."""
    return itemsets.select("*", F.posexplode("rest").alias("place", "skill")).select(
        F.concat("skills", F.array("skill")).alias("skills"),
        F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
        "count",
    )


def frequent_skill_sets(
    postings: DataFrame,
    skills: DataFrame,
    min_postings: int = 10,
    min_support: float = 0.01,
) -> DataFrame:
    """Find all frequent itemsets of two or more skills in open postings.

    As in Apriori, itemsets grow one skill at a time and only frequent ones are extended, so a
    posting is never expanded into all of its subsets. Each pass starts from the previous pass's
    frequent itemsets and shuffles only partial counts; no task holds all the lists for one skill.
    """
    skill_lists = checkpoint(
        get_open_skill_lists(postings, skills).groupBy("skills").count()
    )
    total_postings = skill_lists.agg(F.sum("count")).first()[0] or 0
    min_count = max(
        min_postings, math.ceil(total_postings * Fraction(str(min_support)))
    )

    def find_frequent(itemsets: DataFrame) -> DataFrame:
        counts = itemsets.groupBy("skills").agg(F.sum("count").alias("postings"))
        return checkpoint(counts.filter(F.col("postings") >= min_count))

    singletons = skill_lists.withColumn("skill", F.explode("skills")).withColumn(
        "skills", F.array("skill")
    )
    levels = [find_frequent(singletons)]
    # The number of frequent skills is at most the mean list length divided by the minimum support.
    frequent_skills = levels[0].agg(F.flatten(F.collect_list("skills"))).scalar()

    # Each row holds a candidate itemset from one skill list, and the skills that can extend it.
    remaining_skills = F.array_intersect("skills", frequent_skills).alias("rest")
    candidates = _extend_itemsets(
        checkpoint(skill_lists.select(remaining_skills, "count")).withColumn(
            "skills", F.array()
        )
    )
    # An itemset of size n + 1 has n + 1 subsets of size n, which must all be frequent.
    while (num_frequent := levels[-1].count()) > len(levels):
        extendable = candidates.filter(F.size("rest") > 0)
        frequent_prefixes = extendable.join(
            broadcast_if_small(levels[-1], num_frequent), "skills", "left_semi"
        )
        candidates = _extend_itemsets(checkpoint(frequent_prefixes))
        levels.append(find_frequent(candidates))
    return (
        union_all(levels)
        .select(
            "skills",
            F.size("skills").alias("size"),
            "postings",
            F.try_divide("postings", F.lit(total_postings)).alias("support"),
        )
        .filter("size >= 2")
    )


def forecast_skill_demand(
    postings: DataFrame,
    skills: DataFrame,
    as_of: date,
    history_weeks: int = 12,
    weeks_ahead: int = 4,
    min_history: int = 10,
) -> DataFrame:
    """Forecast weekly postings per skill and country with a linear trend, starting this week.

    The trend is fitted on the complete weeks before the week of ``as_of``. Empty weeks contribute
    nothing to either least-squares sum, so the series never need to be gap-filled or collected.
    """
    require_between("history_weeks", history_weeks, 2)
    require_between("weeks_ahead", weeks_ahead, 1)
    this_monday = as_of - timedelta(as_of.weekday())
    first_monday = this_monday - timedelta(weeks=history_weeks)
    mean_week = (history_weeks - 1) / 2
    sum_squared_deviations = history_weeks * (history_weeks**2 - 1) / 12

    week_index = F.floor(F.datediff(utc_date("posted_at"), F.lit(first_monday)) / 7)
    history = postings.filter(
        is_real()
        & posted_within(history_weeks * 7, this_monday)
        & (F.col("posted_at") < F.lit(instant(this_monday)))
    ).select(
        "job_id", "location_country", (week_index - mean_week).alias("from_middle")
    )
    trends = (
        history.join(skills, "job_id")
        .groupBy("skill_name", "location_country")
        .agg(
            F.count("*").alias("history_postings"),
            (F.sum("from_middle") / sum_squared_deviations).alias("slope"),
        )
        .filter(F.col("history_postings") >= min_history)
    )
    week_offset = F.col("ahead")
    weekly_mean = F.col("history_postings") / history_weeks
    projected = weekly_mean + F.col("slope") * (
        week_offset + (history_weeks - mean_week)
    )
    return trends.withColumn(
        "ahead", F.explode(F.lit(list(range(weeks_ahead))))
    ).select(
        "skill_name",
        "location_country",
        F.date_add(F.lit(this_monday), week_offset * 7).alias("week_start"),
        "history_postings",
        F.round("slope", 4).alias("weekly_slope"),
        F.round(F.greatest(projected, F.lit(0.0)), 4).alias("forecast"),
    )

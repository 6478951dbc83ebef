"""Skill demand snapshots by date, and changes in share relative to earlier snapshots."""

from __future__ import annotations

from bisect import bisect
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.basics import typed_literal
from hirelake.functions.dates import utc_date
from hirelake.functions.postings import is_open
from hirelake.functions.ratios import ratio_half_even
from hirelake.operators.skills import select_facts_with_skills
from hirelake.scale.joins import join_group_aggregates
from hirelake.vocabulary import SKILL_WINDOWS

SEGMENT_KEY = ("skill_name", "title_family", "location_country")
SNAPSHOT_KEY = ("period", "window_days")
DAILY_GROUP_KEY = ("posted_day", "title_family", "location_country", "skill_name")
# Posting columns that determine whether a posting is counted, and in which group.
COUNTED_COLUMNS = (
    "source_platform",
    "is_active",
    "posted_at",
    "title_family",
    "location_country",
)


@dataclass(frozen=True)
class BaselineWindow:
    """The minimum, ideal and maximum age in days of a snapshot used as a baseline."""

    youngest: int
    ideal: int
    oldest: int

    def admits(self, age_days: Column) -> Column:
        return age_days.between(self.youngest, self.oldest)

    def preference(self, age_days: Column) -> list[Column]:
        """Return sort keys that rank by distance from the ideal age, then by recency."""
        return [F.abs(age_days - self.ideal), age_days]

    def span(self, periods: Sequence[date]) -> tuple[date, date]:
        """Return the earliest and latest possible baseline dates for the given periods."""
        return min(periods) - timedelta(self.oldest), max(periods) - timedelta(
            self.youngest
        )


MONTH_AGO = BaselineWindow(20, 30, 40)
YEAR_AGO = BaselineWindow(335, 365, 395)
CHANGE_BASELINES = {"mom_change": MONTH_AGO, "yoy_change": YEAR_AGO}


def _build_date_intervals(
    periods: Sequence[date], windows: Sequence[int], in_hindsight: bool
) -> tuple[Column, Column]:
    """Split the date range into intervals at every window boundary.

    All days in an interval belong to the same snapshots. Returns two expressions: one maps
    ``posted_day`` to its interval index (``stretch``), the other maps that index to its periods
    and windows.
    """
    end_dates = {
        period: period + timedelta(1) if in_hindsight else date.max
        for period in periods
    }
    window_ranges = {
        (period, days): (period - timedelta(days), end_dates[period])
        for period in periods
        for days in windows
    }
    boundaries = sorted(
        {day for bounds in window_ranges.values() for day in bounds} - {date.max}
    )
    last_offset = (boundaries[-1] - boundaries[0]).days
    interval_by_offset = [
        bisect(boundaries, boundaries[0] + timedelta(n)) - 1
        for n in range(last_offset + 1)
    ]
    snapshots_by_interval = [
        [
            {"period": str(period), "window_days": days}
            for (period, days), (start, end) in window_ranges.items()
            if start <= boundary < end
        ]
        for boundary in boundaries
    ]
    offset = F.least(F.datediff("posted_day", F.lit(boundaries[0])), F.lit(last_offset))
    snapshots = typed_literal(
        snapshots_by_interval, "array<array<struct<period:date,window_days:int>>>"
    )
    return F.get(typed_literal(interval_by_offset, "array<int>"), offset), F.get(
        snapshots, "stretch"
    )


def _explode_unit_counts(tagged_postings: DataFrame) -> DataFrame:
    """Explode each open, dated posting into a count of 1 per skill, plus a null-skill row."""
    return tagged_postings.filter(is_open() & F.isnotnull("posted_at")).select(
        utc_date("posted_at").alias("posted_day"),
        "title_family",
        "location_country",
        F.explode(F.concat(F.array(F.lit(None).cast("string")), "skills")).alias(
            "skill_name"
        ),
        F.lit(1).alias("postings"),
    )


def daily_counts(postings: DataFrame, skills: DataFrame | None = None) -> DataFrame:
    """Count open ``postings`` per UTC day, family, country and skill.

    Rows with a null ``skill_name`` count all postings, with or without skills. Each posting belongs
    to a single day, so counts are additive across days and across disjoint sets of postings.
    Omit ``skills`` if the postings already have a ``skills`` column.
    """
    open_postings = postings.filter(is_open())
    tagged = (
        open_postings
        if skills is None
        else select_facts_with_skills(open_postings, skills, COUNTED_COLUMNS)
    )
    return (
        _explode_unit_counts(tagged)
        .groupBy(*DAILY_GROUP_KEY)
        .agg(F.count("*").alias("postings"))
    )


def compute_skill_demand(
    tagged_postings: DataFrame,
    periods: Sequence[date],
    windows: Sequence[int] = SKILL_WINDOWS,
    in_hindsight: bool = False,
) -> DataFrame:
    """Run ``compute_demand_from_counts`` directly on postings that have a ``skills`` column."""
    return compute_demand_from_counts(
        _explode_unit_counts(tagged_postings), periods, windows, in_hindsight
    )


def compute_demand_from_counts(
    counts: DataFrame,
    periods: Sequence[date],
    windows: Sequence[int] = SKILL_WINDOWS,
    in_hindsight: bool = False,
) -> DataFrame:
    """Sum ``daily_counts`` by skill, family and country for each period and lookback window.

    ``posting_share`` is the count divided by all open postings in the window, across families and
    countries and with or without skills. Windows have no upper bound, so future-dated postings are
    included. To backfill a past day, set ``in_hindsight`` to exclude postings after the period.

    The counts are scanned once, regardless of the number of periods and windows.
    """
    interval_index, snapshots = _build_date_intervals(periods, windows, in_hindsight)
    interval_counts = (
        counts.filter(F.col("posted_day") >= min(periods) - timedelta(max(windows)))
        .groupBy(*SEGMENT_KEY, interval_index.alias("stretch"))
        .agg(F.sum("postings").alias("postings"))
        .select("*", F.inline(snapshots))
    )

    # Use a conditional sum: a filter would be pushed down, making each branch scan the counts.
    def sum_by_snapshot(
        condition: Column, keys: Sequence[str], output_col: str
    ) -> DataFrame:
        total = F.sum(F.when(condition, F.col("postings"))).alias(output_col)
        return (
            interval_counts.groupBy(*keys, *SNAPSHOT_KEY)
            .agg(total)
            .dropna(subset=output_col)
        )

    demand = sum_by_snapshot(F.isnotnull("skill_name"), SEGMENT_KEY, "posting_count")
    # Safe to broadcast: one row per period and window, regardless of the number of postings.
    totals = F.broadcast(sum_by_snapshot(F.isnull("skill_name"), (), "total"))
    share = ratio_half_even(F.col("posting_count"), F.col("total"), 6)
    return demand.join(totals, list(SNAPSHOT_KEY)).select(
        *SEGMENT_KEY, *SNAPSHOT_KEY, "posting_count", share.alias("posting_share")
    )


def with_share_changes(
    demand: DataFrame, history: DataFrame, periods: Sequence[date]
) -> DataFrame:
    """Add ``mom_change`` and ``yoy_change``, the share differences from a month and a year earlier.

    The history is first aggregated to one row per group and period, so the join is one-to-one.
    A change is null if the group has no snapshot within the baseline window.
    """
    snapshot_date = F.col("taken")
    age_days = F.datediff("period", snapshot_date)

    def baseline_share(baseline: BaselineWindow) -> Column:
        sort_key = F.struct(*baseline.preference(age_days), "trend_id")
        return F.min_by("posting_share", F.when(baseline.admits(age_days), sort_key))

    baselines = (
        history.withColumnRenamed("period", "taken")
        .filter(
            snapshot_date.between(*MONTH_AGO.span(periods))
            | snapshot_date.between(*YEAR_AGO.span(periods))
        )
        .withColumn(
            "period", F.explode(typed_literal(list(map(str, periods)), "array<date>"))
        )
        .filter(MONTH_AGO.admits(age_days) | YEAR_AGO.admits(age_days))
        .groupBy(*SEGMENT_KEY, *SNAPSHOT_KEY)
        .agg(
            *(
                baseline_share(baseline).alias(name)
                for name, baseline in CHANGE_BASELINES.items()
            )
        )
    )
    return join_group_aggregates(
        demand, baselines, [*SEGMENT_KEY, *SNAPSHOT_KEY], "left"
    ).withColumns(
        {name: F.col("posting_share") - F.col(name) for name in CHANGE_BASELINES}
    )

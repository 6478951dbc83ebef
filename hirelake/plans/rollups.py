"""Write the dated snapshots and daily summaries that back the reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.basics import typed_literal, deterministic_uuid
from hirelake.functions.dates import instant
from hirelake.functions.postings import is_real, posted_within
from hirelake.operators import sketches, trends
from hirelake.operators.signals import company_signals
from hirelake.operators.skills import select_facts_with_skills
from hirelake.plans.daily_counts import (
    DAILY_COUNTS,
    ROLLUP_COLUMNS,
    update_daily_counts,
)
from hirelake.plans.signal_updates import (
    get_signal_watermarks,
    build_signals_from_facts,
)
from hirelake.plans.snapshots import replace_periods
from hirelake.session import checkpoint, checkpoint_with_count, run_concurrently
from hirelake.sources.tables import (
    COMPANIES,
    COMPANY_SIGNALS,
    JOB_POSTINGS,
    JOB_SKILLS,
    SKILL_TRENDS,
    Table,
)
from hirelake.sources.warehouse import Replace, Warehouse
from hirelake.vocabulary import LONGEST_ROLLUP_WINDOW

ROLLUP_TABLES = (SKILL_TRENDS, COMPANY_SIGNALS)

# Month start dates, or None for all months.
Months = Sequence[date] | None


def _month_of_day() -> Column:
    return F.trunc("day", "month")


SALARY_SUMMARIES = Table(
    "salary_summaries",
    "day date, title_family string, salary_currency string, postings bigint, salaries binary",
    partition="month",
    derive_partition=_month_of_day,
)
EMPLOYER_SUMMARIES = Table(
    "employer_summaries",
    "day date, skill_name string, postings bigint, employers binary",
    partition="month",
    derive_partition=_month_of_day,
)


def refresh_rollups(
    warehouse: Warehouse,
    as_of: date,
    now: datetime | None = None,
    rollups: Sequence[Table] = ROLLUP_TABLES,
    ingested_before: datetime | None = None,
) -> DataFrame:
    """Write the snapshots for ``as_of`` and return ``rows_written`` per ``table_name``.

    Overwrites that day's rows, even if the new snapshot is empty, and leaves other days unchanged.
    ``now`` is stored as ``computed_at``. With ``ingested_before``, the snapshots are a
    point-in-time view of the warehouse.

    If the warehouse has daily tables, the changed days are recounted and both rollups are built
    from those tables. Refreshing the same day again recomputes only companies with new postings.
    Otherwise both rollups share a single scan of the past year's postings.
    """
    if warehouse.holds(DAILY_COUNTS) and not ingested_before:
        update_daily_counts(warehouse)
        tagged_postings = None
    else:
        tagged_postings = _read_tagged_postings(warehouse, as_of, ingested_before)
        tagged_postings = (
            checkpoint(tagged_postings)
            if COMPANY_SIGNALS in rollups
            else tagged_postings
        )

    def build_snapshot(table: Table) -> tuple[list[Replace], dict]:
        if table is SKILL_TRENDS:
            snapshot_df = _build_skill_snapshots(warehouse, tagged_postings, [as_of])
        elif tagged_postings is None:
            snapshot_df = build_signals_from_facts(
                warehouse, as_of, _get_lookback_start_month(as_of)
            )
        else:
            snapshot_df = company_signals(
                warehouse.read(COMPANIES), tagged_postings, as_of
            )
        timestamped_df = snapshot_df.withColumn(
            "computed_at", F.lit(instant(now or as_of))
        )
        snapshot_df, row_count = checkpoint_with_count(timestamped_df)
        report = {"table_name": table.name, "rows_written": row_count}
        return replace_periods(warehouse, table, snapshot_df, [as_of]), report

    tasks = [partial(build_snapshot, table) for table in rollups]
    changes, reports = zip(*run_concurrently(warehouse.spark, tasks))
    signals_from_facts = tagged_postings is None and COMPANY_SIGNALS in rollups
    warehouse.publish(
        *chain(*changes),
        marks=get_signal_watermarks(warehouse) if signals_from_facts else None,
    )
    return warehouse.spark.tvf.inline(
        typed_literal(reports, "array<struct<table_name:string,rows_written:bigint>>")
    )


def backfill_skill_trends(
    warehouse: Warehouse, first_day: date, last_day: date, now: datetime
) -> DataFrame:
    """Backfill the missing skill snapshots in an inclusive date range and return the added rows.

    All missing days are computed in a single pass over the daily counts (or over the postings if
    there are no daily counts) and published atomically. Share changes are computed against the
    previously stored snapshots.
    """
    existing_df = warehouse.read(SKILL_TRENDS, since=first_day).filter(
        F.col("period").between(first_day, last_day)
    )
    existing_days = existing_df.agg(F.collect_set("period")).first()[0]
    days = (
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    )
    missing_days = [day for day in days if day not in existing_days]

    if missing_days:
        if warehouse.holds(DAILY_COUNTS):
            update_daily_counts(warehouse)
            tagged_postings = None
        else:
            tagged_postings = _read_tagged_postings(warehouse, missing_days[0])
        snapshots_df = _build_skill_snapshots(
            warehouse, tagged_postings, missing_days, in_hindsight=True
        )
        timestamped_df = checkpoint(
            snapshots_df.withColumn("computed_at", F.lit(instant(now)))
        )
        warehouse.publish(
            *replace_periods(warehouse, SKILL_TRENDS, timestamped_df, missing_days)
        )
    return warehouse.read_partitions(SKILL_TRENDS, missing_days)


def refresh_salary_summaries(warehouse: Warehouse, months: Months = None) -> DataFrame:
    """Rebuild the daily salary sketches for ``months`` and return the full table."""
    summaries = sketches.build_daily_salary_summaries(
        _read_postings_for_months(warehouse, months)
    )
    warehouse.publish(Replace(SALARY_SUMMARIES, summaries, months))
    return warehouse.read(SALARY_SUMMARIES)


def refresh_employer_summaries(
    warehouse: Warehouse, months: Months = None
) -> DataFrame:
    """Rebuild the daily per-skill employer sketches for ``months`` and return the full table."""
    skills = warehouse.read(JOB_SKILLS, since=min(months) if months else None)
    summaries = sketches.build_daily_employer_summaries(
        _read_postings_for_months(warehouse, months), skills
    )
    warehouse.publish(Replace(EMPLOYER_SUMMARIES, summaries, months))
    return warehouse.read(EMPLOYER_SUMMARIES)


def _read_postings_for_months(warehouse: Warehouse, months: Months) -> DataFrame:
    if months is None:
        return warehouse.read(JOB_POSTINGS)
    return warehouse.read_partitions(JOB_POSTINGS, months)


def _read_tagged_postings(
    warehouse: Warehouse, first_period: date, ingested_before: datetime | None = None
) -> DataFrame:
    """Read the rollup columns and skills of real postings within the longest rollup window."""
    first_month = _get_lookback_start_month(first_period)
    postings = warehouse.read(JOB_POSTINGS, since=first_month).filter(
        is_real() & posted_within(LONGEST_ROLLUP_WINDOW, first_period)
    )
    if ingested_before:
        postings = postings.filter(
            F.col("ingested_at") < F.lit(instant(ingested_before))
        )
    return select_facts_with_skills(
        postings, warehouse.read(JOB_SKILLS, since=first_month), ROLLUP_COLUMNS
    )


def _get_lookback_start_month(period: date) -> date:
    return (period - timedelta(LONGEST_ROLLUP_WINDOW)).replace(day=1)


def _build_skill_snapshots(
    warehouse: Warehouse,
    tagged_postings: DataFrame | None,
    periods: Sequence[date],
    in_hindsight: bool = False,
) -> DataFrame:
    """Build skill snapshots from ``tagged_postings``, or from the daily counts if it is None."""
    if tagged_postings is None:
        daily_counts = warehouse.read(
            DAILY_COUNTS, since=_get_lookback_start_month(min(periods))
        )
        demand = trends.compute_demand_from_counts(
            daily_counts, periods, in_hindsight=in_hindsight
        )
    else:
        demand = trends.compute_skill_demand(
            tagged_postings, periods, in_hindsight=in_hindsight
        )
    history = warehouse.read(SKILL_TRENDS, since=trends.YEAR_AGO.span(periods)[0])
    key_cols = (
        F.col(name).cast("string")
        for name in (*trends.SNAPSHOT_KEY, *trends.SEGMENT_KEY)
    )
    return trends.with_share_changes(demand, history, periods).withColumn(
        "trend_id", deterministic_uuid("trend", *key_cols)
    )

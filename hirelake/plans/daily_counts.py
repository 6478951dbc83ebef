"""Incrementally maintained daily tables that feed the rollups.

Skill trends are aggregated from exact daily counts, and company signals from a narrow hiring fact
table. A load adds its new postings to both as it writes them, without reading existing postings. A
job that updates postings or tags marks the affected days in the same commit, and
``update_daily_counts`` later recomputes only those days. If a job is interrupted, every day is
therefore either correct or marked for a recount, and nothing is double-counted.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import utc_date
from hirelake.functions.postings import is_real
from hirelake.operators.signals import HIRING_COLUMNS, hiring_facts
from hirelake.operators.skills import select_facts_with_skills
from hirelake.operators.trends import COUNTED_COLUMNS, DAILY_GROUP_KEY, daily_counts
from hirelake.scale.joins import apply_bloom_filter
from hirelake.session import checkpoint, checkpoint_with_metrics
from hirelake.sources.tables import JOB_POSTINGS, JOB_SKILLS, Table
from hirelake.sources.warehouse import Append, TableChange, Replace, Warehouse

# Posting columns that affect either rollup.
ROLLUP_COLUMNS = tuple(dict.fromkeys([*COUNTED_COLUMNS, *HIRING_COLUMNS]))


def _posted_month() -> Column:
    return F.trunc("posted_day", "month")


DAILY_COUNTS = Table(
    "daily_counts",
    """posted_day date, title_family string, location_country string, skill_name string,
    postings bigint""",
    partition="posted_month",
    derive_partition=_posted_month,
)
HIRING_FACTS = Table(
    "hiring_facts",
    """posted_day date, source_platform string, company_id string, posted_at timestamp,
    is_active boolean, title_family string, salary_min int, salary_max int, skills array<string>""",
    partition="posted_month",
    derive_partition=_posted_month,
)
# Maps each daily table to the function that derives it from postings and their skills.
DAILY_TABLES = {DAILY_COUNTS: daily_counts, HIRING_FACTS: hiring_facts}
CHANGED_DAYS = Table("changed_days", "posted_day date")


def rebuild_daily_tables(
    postings: DataFrame, skills: DataFrame
) -> tuple[Replace, Replace]:
    """Return the changes that rebuild the daily counts and hiring facts from these postings.

    Both share one join. Its output is partitioned by month, so the facts are written without
    another shuffle and most of the counting happens in the map-side partial aggregation.
    """
    dated_postings = postings.filter(is_real() & F.isnotnull("posted_at"))
    month = JOB_POSTINGS.partition
    tagged = select_facts_with_skills(dated_postings, skills, ROLLUP_COLUMNS)
    tagged = tagged.withColumn(month, JOB_POSTINGS.partition_value())
    tagged = checkpoint(tagged.hint("rebalance", month))
    return (
        Replace(DAILY_COUNTS, daily_counts(tagged)),
        Replace(HIRING_FACTS, hiring_facts(tagged), rebalance=False),
    )


def append_to_daily_tables(
    warehouse: Warehouse, postings: DataFrame, skills: DataFrame
) -> list[TableChange]:
    """Return the changes that add new postings to the daily tables.

    Publish them in the same commit as the postings.
    """
    counts, facts = rebuild_daily_tables(postings, skills)
    deltas, months = checkpoint_with_metrics(
        counts.rows, F.collect_set(DAILY_COUNTS.partition_value())
    )
    existing = warehouse.read_partitions(DAILY_COUNTS, months).select(deltas.columns)
    merged = (
        existing.union(deltas)
        .groupBy(*DAILY_GROUP_KEY)
        .agg(F.sum("postings").alias("postings"))
    )
    return [
        Replace(DAILY_COUNTS, merged, months),
        Append(HIRING_FACTS, facts.rows, rebalance=False),
    ]


def mark_changed_days(
    warehouse: Warehouse, changed_postings: DataFrame
) -> list[TableChange]:
    """Return the change that marks these postings' ``posted_at`` days for a recount.

    Returns an empty list if the warehouse has no daily counts table.
    """
    if not warehouse.holds(DAILY_COUNTS):
        return []
    days = changed_postings.select(utc_date("posted_at").alias("posted_day"))
    return [Append(CHANGED_DAYS, days.dropna().distinct())]


def get_days_to_recount(warehouse: Warehouse) -> list[date]:
    """Return the days marked as changed since the last update."""
    return sorted(
        warehouse.read(CHANGED_DAYS).agg(F.collect_set("posted_day")).first()[0]
    )


def update_daily_counts(warehouse: Warehouse) -> list[date] | None:
    """Recompute the days marked as changed, and return them.

    If no days are marked, nothing else is read or written. If a daily table does not exist yet,
    runs a full rebuild and returns ``None``.
    """
    source_tables = (JOB_POSTINGS, JOB_SKILLS)
    changes = [Replace(CHANGED_DAYS, CHANGED_DAYS.empty(warehouse.spark))]
    if not all(map(warehouse.holds, DAILY_TABLES)):
        warehouse.publish(
            *changes, *rebuild_daily_tables(*map(warehouse.read, source_tables))
        )
        return None
    if days := get_days_to_recount(warehouse):
        months = {day.replace(day=1) for day in days}

        def read_affected_months(table: Table) -> DataFrame:
            return warehouse.read_partitions(table, months).select(table.columns)

        postings, skills = map(read_affected_months, source_tables)
        affected_postings = postings.filter(utc_date("posted_at").isin(days))
        skills = apply_bloom_filter(skills, affected_postings, ["job_id"])
        for table, derive in DAILY_TABLES.items():
            unchanged = read_affected_months(table).filter(
                ~F.col("posted_day").isin(days)
            )
            changes.append(
                Replace(
                    table,
                    unchanged.unionByName(derive(affected_postings, skills)),
                    months,
                )
            )
        warehouse.publish(*changes)
    return days

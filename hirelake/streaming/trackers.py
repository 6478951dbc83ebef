"""Streaming queries that maintain result tables as raw records, postings and skills arrive.

Input may arrive out of order. Job boards deliver postings months late, so there are no watermarks
and late data is never dropped. Each tracker starts a query that upserts changed rows into its
table; see ``start_foreach_batch`` for ``checkpoint`` and ``every``. Concurrent trackers may share a
warehouse folder, but each needs its own ``Warehouse`` instance.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelake import session
from hirelake.functions.dates import utc_date, week_start
from hirelake.functions.postings import is_open, is_real, posted_within
from hirelake.operators.duplicates import SOURCE_KEY, flag_existing_records
from hirelake.operators.signals import daily_company_postings, hiring_peaks
from hirelake.operators.skills import extract_skill_mentions
from hirelake.operators.trends import SEGMENT_KEY
from hirelake.plans.register import open_register
from hirelake.scale.joins import join_group_aggregates
from hirelake.scale.partitions import deduplicate_within_partitions
from hirelake.sources.tables import COMPANIES, SKILL_ALIASES, Table
from hirelake.sources.warehouse import Replace, Warehouse
from hirelake.streaming.increments import start_foreach_batch, upsert

NEW_POSTINGS = Table(
    "new_postings",
    """source_platform string, source_id string, first_arrival bigint, title_raw string,
    posted_at timestamp, sightings bigint, first_seen_at timestamp, last_seen_at timestamp""",
    key=SOURCE_KEY,
)
WEEKLY_POSTINGS = Table(
    "weekly_postings",
    """location_country string, week_start date, postings bigint, with_salary bigint,
    latest_posted_at timestamp""",
    key=("location_country", "week_start"),
)
SLIDING_SKILL_DEMAND = Table(
    "sliding_skill_demand",
    "window_start date, skill_name string, postings bigint",
    key=("window_start", "skill_name"),
)
CURRENT_SKILL_COUNTS = Table(
    "current_skill_counts",
    """skill_name string, title_family string, location_country string, posting_count bigint,
    required_count bigint""",
    key=SEGMENT_KEY,
)
DAILY_COMPANY_POSTINGS = Table(
    "daily_company_postings",
    "company_id string, day date, postings bigint",
    partition="month",
    derive_partition=lambda: F.trunc("day", "month"),
    key=("company_id", "day"),
)
HIRING_PEAKS = Table(
    "hiring_peaks",
    """company_id string, company_name string, peak_postings bigint, peak_day date,
    top_velocity_day date""",
    key=("company_id",),
)


def track_new_postings(
    raw: DataFrame, warehouse: Warehouse, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``new_postings``: source IDs not yet in the warehouse, with occurrence counts.

    Records are aggregated per ID before the register lookup, so a frequently fetched ID does not
    become a hot key in the join.
    """
    earliest = F.min(
        F.struct(F.col("arrival").alias("first_arrival"), "title_raw", "posted_at")
    )
    keyed_records = raw.dropna(subset=list(SOURCE_KEY)).select(
        *SOURCE_KEY, "arrival", "title_raw", "posted_at", "fetched_at"
    )
    source_stats = (
        deduplicate_within_partitions(keyed_records)
        .dropDuplicates(["arrival"])
        .groupBy(*SOURCE_KEY)
        .agg(
            earliest.alias("first"),
            F.count("*").alias("sightings"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
        .select(*SOURCE_KEY, "first.*", "sightings", "first_seen_at", "last_seen_at")
    )

    def upsert_new_postings(batch_df: DataFrame, _: int) -> None:
        warehouse.reopen()
        null_hash_df = batch_df.withColumn("content_hash", F.lit(None).cast("string"))
        flagged_df = flag_existing_records(null_hash_df, open_register(warehouse))
        upsert(warehouse, NEW_POSTINGS, flagged_df.filter(F.isnull("job_with_id")))

    return start_foreach_batch(source_stats, upsert_new_postings, checkpoint, every)


def track_weekly_postings(
    postings: DataFrame, warehouse: Warehouse, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``weekly_postings``: non-demo posting counts per country and week.

    A late posting updates the week in which it was posted.
    """
    weekly_counts = (
        postings.filter(is_real() & F.isnotnull("posted_at"))
        .groupBy("location_country", week_start("posted_at").alias("week_start"))
        .agg(
            F.count("*").alias("postings"),
            F.count("salary_min").alias("with_salary"),
            F.max("posted_at").alias("latest_posted_at"),
        )
    )
    return _upsert_changes(weekly_counts, warehouse, WEEKLY_POSTINGS, checkpoint, every)


def track_skill_demand(
    raw: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    every: str | None = None,
    window_days: int = 7,
) -> StreamingQuery:
    """Maintain ``sliding_skill_demand``: distinct source IDs per skill in daily sliding windows."""
    records = (
        raw.filter(is_real())
        .dropna(subset=["source_id", "posted_at"])
        .withColumn("day", utc_date("posted_at"))
    )
    window_starts = F.explode(F.sequence(F.date_sub("day", window_days - 1), "day"))
    mentions = extract_skill_mentions(
        records, warehouse.read(SKILL_ALIASES), [*SOURCE_KEY, "day"]
    )
    demand = (
        deduplicate_within_partitions(mentions.select(*SOURCE_KEY, "day", "skill_name"))
        .select(*SOURCE_KEY, "skill_name", window_starts.alias("window_start"))
        .distinct()
        .groupBy("window_start", "skill_name")
        .agg(F.count("*").alias("postings"))
    )
    return _upsert_changes(demand, warehouse, SLIDING_SKILL_DEMAND, checkpoint, every)


def track_skill_counts(
    postings: DataFrame,
    skills: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    as_of: date,
    every: str | None = None,
    window_days: int = 30,
) -> StreamingQuery:
    """Maintain ``current_skill_counts`` from a stream-stream join of postings and skills.

    The join emits each match once, when both sides have arrived, and the matches are added to the
    stored counts. Incrementing is not idempotent, so the batch ID is committed with the counts and
    a replayed micro-batch is skipped.
    """
    recent_postings = postings.filter(is_open() & posted_within(window_days, as_of))
    posting_skills = recent_postings.select(
        "job_id", "title_family", "location_country"
    ).join(skills.select("job_id", "skill_name", "is_required"), "job_id")

    def increment_counts(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize even a replayed micro-batch, or the join would not commit its state.
        deltas = session.checkpoint(
            batch_df.groupBy(*SEGMENT_KEY).agg(
                F.count("*").alias("posting_count"),
                F.count_if("is_required").alias("required_count"),
            )
        )
        last_batch_id = warehouse.mark(checkpoint)
        progress = {checkpoint: batch_id}
        if batch_id == 0:
            warehouse.publish(Replace(CURRENT_SKILL_COUNTS, deltas), marks=progress)
        elif last_batch_id == batch_id - 1:
            existing = join_group_aggregates(
                warehouse.read(CURRENT_SKILL_COUNTS), deltas, SEGMENT_KEY, "left_semi"
            )
            sum_exprs = (
                F.sum(name).alias(name) for name in ("posting_count", "required_count")
            )
            totals = existing.unionByName(deltas).groupBy(*SEGMENT_KEY).agg(*sum_exprs)
            upsert(warehouse, CURRENT_SKILL_COUNTS, totals, progress)
        elif last_batch_id != batch_id:
            raise RuntimeError(
                f"{checkpoint} does not belong to the counts in {warehouse.root}"
            )

    return start_foreach_batch(
        posting_skills, increment_counts, checkpoint, every, "append"
    )


def track_hiring_peaks(
    postings: DataFrame, warehouse: Warehouse, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``hiring_peaks``: each company's peak 30-day window and first day of top velocity.

    The stream counts postings per company and day. A late posting can shift a peak to any date, so
    peaks are recomputed from the daily counts for every company whose counts changed.
    """

    def update_peaks(batch_df: DataFrame, _: int) -> None:
        upserted_df = upsert(warehouse, DAILY_COMPANY_POSTINGS, batch_df)
        changed_ids = upserted_df.select("company_id").distinct()
        counts = warehouse.read(DAILY_COMPANY_POSTINGS).join(
            changed_ids, "company_id", "left_semi"
        )
        upsert(warehouse, HIRING_PEAKS, hiring_peaks(counts, warehouse.read(COMPANIES)))

    return start_foreach_batch(
        daily_company_postings(postings), update_peaks, checkpoint, every
    )


def _upsert_changes(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    return start_foreach_batch(
        stream_df,
        lambda batch_df, _: upsert(warehouse, table, batch_df),
        checkpoint,
        every,
    )

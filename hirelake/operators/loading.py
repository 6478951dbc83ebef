"""Build the rows that a load inserts into the warehouse and compute load statistics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.basics import deterministic_uuid
from hirelake.functions.dates import instant
from hirelake.functions.text import collapse_space
from hirelake.operators.duplicates import (
    INSERTED,
    OUTCOMES,
    SKIPPED_CONTENT,
    SOURCE_KEY,
)
from hirelake.operators.titles import normalize_titles
from hirelake.scale.joins import MAX_BROADCAST_ROWS, prefilter_by_keys, union_all
from hirelake.scale.ranking import top_n_per_group
from hirelake.session import checkpoint_with_metrics
from hirelake.sources.tables import JOB_POSTINGS

DATASET_VERSION = "1.0.0"

LOAD_STATS_COLUMNS = ("processed", *OUTCOMES, "skills", "new_companies")


def materialize_outcomes(outcomes: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a load's outcomes and return them with the number of inserted records."""
    return checkpoint_with_metrics(outcomes, F.count_if(F.col("outcome") == INSERTED))


def select_inserted_records(
    validated: DataFrame, outcomes: DataFrame, count: int
) -> DataFrame:
    """Return the ``count`` records to insert, with ``job_id``, ``company_id`` and ``content_hash``.

    Skipped records make up most of a repeated poll, so they are filtered out before any
    descriptions are shuffled.
    """
    inserted = outcomes.filter(F.col("outcome") == INSERTED)
    derived = inserted.select("arrival", "company_id", "content_hash")
    records = validated.drop("as_received", "errors", "accepted")
    if count <= MAX_BROADCAST_ROWS:
        joined = records.join(F.broadcast(derived), "arrival")
    else:
        joined = prefilter_by_keys(records, inserted, ["arrival"], count).join(
            derived, "arrival"
        )
    deduplicated = top_n_per_group(joined, ["arrival"], ["arrival"], 1).drop("rank")
    return deduplicated.withColumn("job_id", deterministic_uuid("posting", *SOURCE_KEY))


def build_posting_rows(
    inserted: DataFrame, title_rules: DataFrame, now: datetime, dataset_version: str
) -> DataFrame:
    """Enrich inserted records and conform them to the ``job_postings`` schema."""
    timestamp = F.lit(instant(now))
    enriched = normalize_titles(inserted, title_rules).withColumns(
        {
            "location_region": F.lit(None).cast("string"),
            "description_cleaned": collapse_space("description_raw"),
            "ingested_at": timestamp,
            "last_seen_at": timestamp,
            "is_active": F.lit(True),
            "is_deduplicated": F.lit(False),
            "dataset_version": F.lit(dataset_version),
        }
    )
    return enriched.selectExpr(*JOB_POSTINGS.columns)


def select_new_company_records(outcomes: DataFrame) -> DataFrame:
    """Return the earliest eligible record for each new company.

    Companies are resolved after the id check and before the content check, so a record skipped as
    a content duplicate can create a company, but one skipped as an id duplicate cannot.
    """
    eligible = outcomes.filter(
        (F.col("matched_by") == "new")
        & F.col("outcome").isin(INSERTED, SKIPPED_CONTENT)
    )
    return top_n_per_group(eligible, ["company_id"], ["arrival"], 1).drop("rank")


def compute_load_stats(
    outcomes: DataFrame, added_skills: DataFrame, group_col: str
) -> DataFrame:
    """Count a load's records by outcome, plus the skills and companies added, per ``group_col``.

    A grand total row flagged ``is_total`` is always included, even for an empty load.
    """
    events = union_all(
        [
            outcomes.select(group_col, F.col("outcome").alias("event")),
            added_skills.select(group_col, F.lit("skills").alias("event")),
            select_new_company_records(outcomes).select(
                group_col, F.lit("new_companies").alias("event")
            ),
        ]
    )
    event = F.col("event")
    group_stats = events.groupBy(group_col).agg(
        F.count_if(event.isin(*OUTCOMES)).alias("processed"),
        *(F.count_if(event == name).alias(name) for name in LOAD_STATS_COLUMNS[1:]),
    )
    totals = group_stats.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in LOAD_STATS_COLUMNS)
    )
    return union_all(
        [
            group_stats.withColumn("is_total", F.lit(False)),
            totals.withColumn("is_total", F.lit(True)),
        ]
    ).select("is_total", group_col, *LOAD_STATS_COLUMNS)

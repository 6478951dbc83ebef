"""Run the streaming trackers on the exported files until all available data is processed."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hirelake.queries.inputs import AS_OF, create_scratch_warehouse
from hirelake.session import new_scratch_path
from hirelake.sources.folders import Folder
from hirelake.sources.tables import JOB_POSTINGS, JOB_SKILLS, RAW_POSTINGS, Table
from hirelake.streaming import trackers
from hirelake.streaming.increments import stream_table


def _stream_export(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    if not Folder(spark, table.path_in(data_dir)).exists():
        raise FileNotFoundError(table.path_in(data_dir))
    # The file stream source rejects a single-file path, so use a glob that matches only that file.
    return stream_table(spark, table, f"{data_dir}/{{{table.name}}}.parquet")


def _run_tracker_to_completion(
    spark: SparkSession,
    data_dir: str,
    tracker: Callable[..., StreamingQuery],
    sink_table: Table,
    *source_tables: Table,
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir)
    stream_dfs = [_stream_export(spark, data_dir, table) for table in source_tables]
    tracker(
        *stream_dfs, warehouse, new_scratch_path(spark, "stream")
    ).awaitTermination()
    return warehouse.read(sink_table)


def stream_new_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source ID not yet in the warehouse, with when it was first and last seen."""
    return _run_tracker_to_completion(
        spark,
        data_dir,
        trackers.track_new_postings,
        trackers.NEW_POSTINGS,
        RAW_POSTINGS,
    )


def stream_weekly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per country and week, updating past weeks for late-arriving data."""
    return _run_tracker_to_completion(
        spark,
        data_dir,
        trackers.track_weekly_postings,
        trackers.WEEKLY_POSTINGS,
        JOB_POSTINGS,
    )


def stream_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand per skill over a 7-day sliding window, extracting skills as records arrive."""
    return _run_tracker_to_completion(
        spark,
        data_dir,
        trackers.track_skill_demand,
        trackers.SLIDING_SKILL_DEMAND,
        RAW_POSTINGS,
    )


def stream_skill_trends(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the current 30-day skill counts from separate posting and skill streams."""
    tracker = partial(trackers.track_skill_counts, as_of=as_of)
    return _run_tracker_to_completion(
        spark,
        data_dir,
        tracker,
        trackers.CURRENT_SKILL_COUNTS,
        JOB_POSTINGS,
        JOB_SKILLS,
    )


def stream_hiring_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's peak 30-day window and the day it first reached top hiring velocity."""
    return _run_tracker_to_completion(
        spark,
        data_dir,
        trackers.track_hiring_peaks,
        trackers.HIRING_PEAKS,
        JOB_POSTINGS,
    )

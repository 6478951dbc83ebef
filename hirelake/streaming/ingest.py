"""Incremental ingestion of feed responses from the landing zone into the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelake.functions.dates import instant
from hirelake.plans.daily_counts import update_daily_counts
from hirelake.plans.ingest import load_responses
from hirelake.plans.rollups import refresh_rollups
from hirelake.sources.landing import stream_responses
from hirelake.sources.warehouse import Warehouse
from hirelake.streaming.increments import start_foreach_batch

MAX_RESPONSES_PER_LOAD = 10_000_000


def incremental_ingest(
    spark: SparkSession,
    landing_path: str,
    warehouse_root: str,
    checkpoint: str,
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
    every: str | None = None,
    load_size: int = MAX_RESPONSES_PER_LOAD,
) -> StreamingQuery:
    """Load new landing files and refresh the rollups in each micro-batch.

    Runs must arrive complete and in order. The stream's only state is its log of processed files.
    The register stores every ID and hash, so late data is never dropped and replaying a micro-batch
    after a failure creates no duplicates. Each load updates the daily tables, and both rollups are
    refreshed from those, so a micro-batch never scans stored postings or skills. A backlog is
    loaded in chunks of about ``load_size`` responses, split only at run boundaries.
    """

    def load_batch(responses: DataFrame, _: int) -> None:
        warehouse = Warehouse(spark, warehouse_root)
        now = clock()
        update_daily_counts(warehouse)
        for first, last in _split_run_ranges(responses, load_size):
            load_responses(
                warehouse, responses.filter(F.col("run_id").between(first, last)), now
            )
        refresh_rollups(warehouse, instant(now).date(), now)

    return start_foreach_batch(
        stream_responses(spark, landing_path), load_batch, checkpoint, every, "append"
    )


def _split_run_ranges(responses: DataFrame, chunk_size: int) -> list[Row]:
    """Return the first and last run ID of each chunk of about ``chunk_size`` responses.

    The unpartitioned window runs in a single task, but only processes one row per run.
    """
    offset = F.sum("count").over(Window.orderBy("run_id")) - F.col("count")
    runs = (
        responses.groupBy("run_id")
        .count()
        .withColumn("part", F.floor(offset / chunk_size))
    )
    return sorted(
        runs.groupBy("part")
        .agg(F.min("run_id"), F.max("run_id"))
        .drop("part")
        .collect()
    )

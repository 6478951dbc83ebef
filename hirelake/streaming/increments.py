"""Shared streaming helpers for file sources, micro-batch processing and upserts."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hirelake.plans.writes import upsert_rows
from hirelake.session import checkpoint_with_count
from hirelake.sources.tables import Table, create_empty_df
from hirelake.sources.warehouse import Warehouse


def stream_table(
    spark: SparkSession, table: Table, path: str, max_batch_bytes: int = 2**40
) -> DataFrame:
    """Stream Parquet files with the table's schema from a folder or glob.

    A backlog is split into micro-batches of about ``max_batch_bytes``, which limits reprocessing
    after a failure.
    """
    return table.stream(spark, path, maxBytesPerTrigger=max_batch_bytes)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its batch ID.

    If ``every`` is a trigger interval such as ``"6 hours"``, the query keeps running. Otherwise it
    processes all available data and stops, and a later call with the same ``checkpoint`` location
    resumes from there. After a failure, the last micro-batch is replayed with the same batch ID.
    """

    def process_in_original_session(batch_df: DataFrame, batch_id: int) -> None:
        # Adaptive query execution is disabled in a stateful stream's session. A union inherits the
        # session of its left side, which restores skew handling for the downstream batch work.
        process_batch(
            create_empty_df(stream_df.sparkSession, batch_df.schema).union(batch_df),
            batch_id,
        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(process_in_original_session)
        .start()
    )


def upsert(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    marks: Mapping[str, int] | None = None,
) -> DataFrame:
    """Upsert ``df`` by the table's key and return the upserted rows. This is idempotent."""
    df, row_count = checkpoint_with_count(df)
    warehouse.publish(upsert_rows(warehouse, table, df, row_count), marks=marks)
    return df

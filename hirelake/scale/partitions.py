"""Helpers for balancing work across tasks where Spark does not do so automatically."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def spread(df: DataFrame, scan_df: DataFrame | None = None) -> DataFrame:
    """Repartition an input with few splits across all cores before expensive text processing.

    ``scan_df`` is the underlying scan, if ``df`` is not a plain scan itself. When there are enough
    splits, as with any large input, ``df`` is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = (df if scan_df is None else scan_df).rdd.getNumPartitions()
    return df if num_splits * 2 > num_cores else df.repartition(num_cores)


def deduplicate_within_partitions(df: DataFrame) -> DataFrame:
    """Drop most duplicate rows within each partition, without a shuffle.

    Streaming deduplication happens only after the shuffle, so all copies of a heavily duplicated
    row would go to one task. This step leaves one copy per Arrow batch of a few thousand rows.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_rows = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct_rows.cast(batch.schema).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)

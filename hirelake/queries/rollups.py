"""Queries that write rollup snapshots to a scratch warehouse and read them back."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.dates import instant
from hirelake.operators.trends import SEGMENT_KEY, SNAPSHOT_KEY
from hirelake.plans import rollups
from hirelake.queries.inputs import AS_OF, NOW, create_scratch_warehouse
from hirelake.scale.joins import union_all
from hirelake.sources.tables import COMPANY_SIGNALS, SKILL_TRENDS, Table


def _compute_snapshot(
    spark: SparkSession, data_dir: str, table: Table, as_of: date
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir)
    rollups.refresh_rollups(warehouse, as_of, rollups=[table])
    return warehouse.read_partitions(table, [as_of]).drop("trend_id", "computed_at")


def refresh_skill_trends(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Snapshot skill demand per title family, country and window, with MoM and YoY change."""
    return _compute_snapshot(spark, data_dir, SKILL_TRENDS, as_of)


def refresh_company_signals(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Snapshot hiring volume, velocity, median salary, top skills and top roles per company."""
    return _compute_snapshot(spark, data_dir, COMPANY_SIGNALS, as_of)


def refresh_rollups(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Refresh both rollups as of midnight and again later that day, and summarize all snapshots."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    rollups.refresh_rollups(warehouse, as_of, ingested_before=instant(as_of))
    rollups.refresh_rollups(warehouse, as_of)

    def summarize_snapshots(
        table: Table, postings_col: str, **non_null_count_cols: str
    ) -> DataFrame:
        by_snapshot = warehouse.read(table).groupBy(
            F.lit(table.name).alias("table_name"), *SNAPSHOT_KEY
        )
        return by_snapshot.agg(
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(postings_col)).alias("postings"),
            *(
                F.count(column).alias(alias)
                for alias, column in non_null_count_cols.items()
            ),
        )

    return union_all(
        [
            summarize_snapshots(
                SKILL_TRENDS,
                "posting_count",
                with_mom="mom_change",
                with_yoy="yoy_change",
            ),
            summarize_snapshots(COMPANY_SIGNALS, "total_postings"),
        ]
    )


def backfill_skill_trends(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Backfill this month's missing skill snapshots through yesterday and return the added rows."""
    today = instant(now).date()
    backfilled_df = rollups.backfill_skill_trends(
        create_scratch_warehouse(spark, data_dir),
        today.replace(day=1),
        today - timedelta(1),
        now,
    )
    return backfilled_df.select(
        *SNAPSHOT_KEY, *SEGMENT_KEY, "posting_count", "posting_share"
    )

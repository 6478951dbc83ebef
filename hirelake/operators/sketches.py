"""Approximate aggregations using mergeable sketches.

A daily summary has a fixed size regardless of how many postings it covers. Once written, the
summaries can be merged over any lookback window without rescanning the postings.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import utc_date
from hirelake.functions.postings import (
    clean_or_raw_title,
    is_open,
    is_real,
    covering_windows,
)

# KLL sketch size for a rank error of about 0.4%.
QUANTILE_SKETCH_SIZE = 800
# 2^14 HyperLogLog registers, for a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14
# A frequent-items sketch's count error is below this factor * row count / tracked items.
_FREQUENT_ITEMS_ERROR = 3.5

SALARY_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def _explode_windows(
    summaries: DataFrame, as_of: date, windows: Sequence[int]
) -> DataFrame:
    matching_windows = covering_windows(F.datediff(F.lit(as_of), "day"), windows)
    recent = summaries.filter(F.col("day") >= as_of - timedelta(max(windows)))
    return recent.withColumn("window_days", F.explode(matching_windows))


def build_daily_salary_summaries(postings: DataFrame) -> DataFrame:
    """Build a KLL sketch of all postings' minimum salaries per day, family and currency."""
    salary_sketch = F.kll_sketch_agg_bigint(
        F.col("salary_min").cast("bigint"), QUANTILE_SKETCH_SIZE
    )
    return (
        postings.dropna(subset=["salary_min", "posted_at"])
        .groupBy(utc_date("posted_at").alias("day"), "title_family", "salary_currency")
        .agg(F.count("*").alias("postings"), salary_sketch.alias("salaries"))
    )


def approx_salary_benchmarks(
    summaries: DataFrame, as_of: date, windows: Sequence[int], min_sample: int = 10
) -> DataFrame:
    """Estimate salary percentiles per window, family and currency from the daily summaries."""
    group_keys = ["window_days", "title_family", "salary_currency"]
    merged_sketch = F.kll_merge_agg_bigint("salaries", QUANTILE_SKETCH_SIZE)
    estimates = F.kll_sketch_get_quantile_bigint(
        merged_sketch, F.lit(list(SALARY_QUANTILES.values()))
    )
    return (
        _explode_windows(summaries, as_of, windows)
        .groupBy(group_keys)
        .agg(
            F.sum("postings").alias("sample_size"),
            estimates.cast("array<double>").alias("estimates"),
        )
        .filter(F.col("sample_size") >= min_sample)
        .select(
            *group_keys,
            "sample_size",
            *(
                F.get("estimates", i).alias(name)
                for i, name in enumerate(SALARY_QUANTILES)
            ),
        )
    )


def build_daily_employer_summaries(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the companies with open postings per day and skill."""
    return (
        postings.filter(is_open())
        .dropna(subset=["company_id", "posted_at"])
        .join(skills, "job_id")
        .groupBy(utc_date("posted_at").alias("day"), "skill_name")
        .agg(
            F.count("*").alias("postings"),
            F.hll_sketch_agg("company_id", DISTINCT_SKETCH_BITS).alias("employers"),
        )
    )


def approx_companies_hiring(
    summaries: DataFrame, as_of: date, windows: Sequence[int]
) -> DataFrame:
    """Estimate the distinct count of hiring companies per window and skill from the daily summaries."""
    return (
        _explode_windows(summaries, as_of, windows)
        .groupBy("window_days", "skill_name")
        .agg(
            F.sum("postings").alias("postings"),
            F.hll_sketch_estimate(F.hll_union_agg("employers")).alias(
                "companies_hiring"
            ),
        )
    )


def approx_top_titles(
    postings: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find titles that make up at least ``min_share`` of real postings, without shuffling titles.

    The count error is below ``tolerance`` times the total posting count, and no title with a share
    below ``min_share - tolerance`` is reported. Each task sketches its own partition, and the
    sketches are merged in two stages so that no single task receives them all.
    """
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / (tolerance / 2))
    share_threshold = min_share - tolerance / 2
    max_titles = math.ceil(1 / (min_share - tolerance))
    num_buckets = math.isqrt(postings.sparkSession.sparkContext.defaultParallelism)
    merge_aggs = [
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("total_postings").alias("total_postings"),
    ]
    merged = (
        postings.filter(is_real())
        .select(
            F.lower(clean_or_raw_title()).alias("title"),
            (F.spark_partition_id() % num_buckets).alias("merger"),
        )
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(title, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("total_postings"),
        )
        # Group by an always-true key so that empty input yields no rows instead of an empty sketch.
        .groupBy(F.col("merger") >= 0)
        .agg(*merge_aggs)
    )
    return (
        merged.select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_titles})")),
            "total_postings",
        )
        .filter(F.col("count") >= F.col("total_postings") * share_threshold)
        .toDF("title", "postings", "total_postings")
    )

"""Single-pass pagination with total match counts for a batch of requests."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from hirelake.functions.basics import typed_literal
from hirelake.scale.joins import union_all
from hirelake.scale.ranking import SHALLOW_GROUP_ROWS, Ordering, paginate
from hirelake.session import materialize_on_driver, checkpoint_with_metrics
from hirelake.vocabulary import require_between

# Low-order bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


class PagedResult(NamedTuple):
    """The page ``rows`` and each request's total match count, even if its page is empty."""

    rows: DataFrame
    totals: list[int]


def paginate_with_counts(
    matches_df: DataFrame,
    request_count: int,
    order: Ordering,
    size: int,
    offset: int = 0,
    remaining: Column | None = None,
) -> PagedResult:
    """Return one page per ``request`` (numbered from 1), with ``rank`` and ``total_count`` added.

    Only matches satisfying ``remaining``, such as those after a cursor, are returned, but all are
    counted. The totals are observed in the same pass as the per-task top-N, so the matches are
    computed only once. The pages are small and are collected to the driver.
    """
    require_between("the end of a page", offset + size, 1, 2**31 - 1)
    request = F.col("request")
    counts = F.array(
        *(
            F.count_if(request == request_id)
            for request_id in range(1, request_count + 1)
        )
    )

    def collect_pages(df: DataFrame) -> DataFrame:
        df = df if remaining is None else df.filter(remaining)
        # Adaptive execution prunes a plan that turns out to be empty, which discards its metrics.
        placeholder_df = df.sparkSession.sql("SELECT 0 AS request")
        pages_df = paginate(
            union_all([df, placeholder_df]), order, size, offset, ["request"]
        )
        return materialize_on_driver(pages_df).filter(request > 0)

    if offset + size > SHALLOW_GROUP_ROWS:
        # Deep pagination needs range partitioning, which reads its input twice.
        checkpointed_df, totals = checkpoint_with_metrics(matches_df, counts)
        result_df = collect_pages(checkpointed_df)
    else:
        observation = Observation()
        result_df = collect_pages(_observe_counts(matches_df, observation, counts))
        metrics = observation.get
        totals = (
            matches_df.agg(counts).first()[0]
            if metrics["repeated_tasks"]
            else metrics["counts"]
        )
    total_count = F.element_at(typed_literal(list(totals), "array<bigint>"), request)
    return PagedResult(result_df.withColumn("total_count", total_count), list(totals))


def build_isin_filter(small_df: DataFrame, column: str) -> Column:
    """Build an IN predicate for pushdown from a small DataFrame, such as a page or curated list."""
    return F.col(column).isin(
        {value for (value,) in small_df.select(column).collect()} - {None}
    )


def _observe_counts(
    df: DataFrame, observation: Observation, counts: Column
) -> DataFrame:
    """Observe ``counts`` along with the number of task reruns, which make the counts unreliable.

    Upstream of a shuffle, a task that is rerun after executor loss is counted twice in the
    metrics. This is detected by the ID of its first row appearing more than once.
    """
    row_id = F.col("_serial")
    first_row_id = F.when(row_id.bitwiseAND(2**_ROW_BITS - 1) == 0, row_id)
    rerun_count = F.count(first_row_id) - F.size(F.collect_set(first_row_id))
    return (
        df.withColumn("_serial", F.monotonically_increasing_id())
        .observe(
            observation, counts.alias("counts"), rerun_count.alias("repeated_tasks")
        )
        .drop("_serial")
    )

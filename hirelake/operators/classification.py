"""Use a hosted classifier to assign role families to titles that match no keyword rule."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.basics import let
from hirelake.functions.dates import instant
from hirelake.functions.postings import clean_or_raw_title, is_classified, is_real
from hirelake.functions.text import is_json, trim_space
from hirelake.scale.ranking import paginate, with_row_number
from hirelake.session import checkpoint, new_scratch_path, register_pickle_by_value
from hirelake.sources.tables import CLASSIFIER_REPLIES
from hirelake.vocabulary import OTHER_FAMILY, TITLE_FAMILIES, require_between

register_pickle_by_value(__name__)

BATCH_SIZE = 25
# Retrying a failed task repeats at most this many paid calls.
CALLS_PER_TASK = 4
# Tasks per core in each wave of calls, unless the caller sets a concurrency limit.
_TASKS_PER_CORE = 8

# Takes [{"id": ..., "title": ...}] and returns the model's reply as text, which is expected to be
# the JSON array [{"id": ..., "family": ...}]. It runs on the executors, so it must be picklable.
TitleModel = Callable[[list[dict[str, str]]], str]


def unclassified(postings: DataFrame) -> DataFrame:
    """Return the real postings whose family is null or Other."""
    return postings.filter(is_real() & ~is_classified())


def select_unclassified(
    postings: DataFrame, limit: int = 0, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Queue the unclassified titles in batches, latest ingested first. A limit of 0 means all."""
    require_between("limit", limit, 0)
    require_between("batch_size", batch_size, 1)
    titles = unclassified(postings).select(
        "job_id", clean_or_raw_title().alias("title"), "ingested_at"
    )
    order_by = [F.desc_nulls_first("ingested_at"), "job_id"]
    queue = (
        paginate(titles, order_by, limit)
        if limit
        else with_row_number(titles, "rank", order_by)
    )
    position = F.col("rank").cast("bigint")
    return queue.select(
        "job_id",
        "title",
        position.alias("position"),
        F.ceil(position / batch_size).alias("batch_no"),
    )


def classify_in_waves(
    queue: DataFrame, model: TitleModel, now: datetime, concurrency: int | None = None
) -> Iterator[DataFrame]:
    """Send each queued batch to ``model`` and yield one ``classifier_replies`` DataFrame per wave.

    Waves are sent lazily, so each can be persisted before the next incurs any cost. At most
    ``concurrency`` calls are in flight at a time, one per core by default. A call that raises is
    logged and produces a null reply. Each wave is checkpointed, so reusing it never repeats a call.
    """

    def call_model(request: list[dict[str, str]]) -> str | None:
        try:
            reply = model(request)
        except Exception:
            logging.getLogger(__name__).warning(
                "a classifier call failed", exc_info=True
            )
            return None
        return reply if isinstance(reply, str) else None

    def classify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            replies = pa.array(
                map(call_model, batch["request"].to_pylist()), pa.string()
            )
            yield batch.drop_columns("request").append_column("reply", replies)

    entry = F.struct(F.col("job_id").alias("id"), "title").alias("entry")
    spark = queue.sparkSession
    batch_id = F.col("batch_id")
    # Write the requests sorted by batch id, so that each wave reads only its own range.
    requests_path = new_scratch_path(spark, "requests")
    (
        queue.groupBy(F.col("batch_no").alias("batch_id"))
        .agg(
            F.sort_array(F.collect_list(F.struct("position", entry)))["entry"].alias(
                "request"
            )
        )
        .withColumn("job_ids", F.col("request.id"))
        .orderBy(batch_id)
        .write.parquet(requests_path)
    )
    requests = spark.read.parquet(requests_path)
    first_id, num_batches = requests.agg(
        F.zeroifnull(F.min(batch_id)), F.count("*")
    ).first()
    num_tasks = concurrency or _TASKS_PER_CORE * spark.sparkContext.defaultParallelism

    for offset in range(0, num_batches, num_tasks * CALLS_PER_TASK):
        num_calls = min(num_batches - offset, num_tasks * CALLS_PER_TASK)
        partition_id = F.floor((batch_id - first_id - offset) / CALLS_PER_TASK).cast(
            "int"
        )
        replies = (
            requests.filter(
                batch_id.between(first_id + offset, first_id + offset + num_calls - 1)
            )
            .repartitionById(math.ceil(num_calls / CALLS_PER_TASK), partition_id)
            .mapInArrow(
                classify_partition,
                "batch_id bigint, job_ids array<string>, reply string",
            )
            .withColumn("answered_at", F.lit(instant(now)))
        )
        yield checkpoint(replies.select(CLASSIFIER_REPLIES.columns))


def _parse_answers(reply: Column | str) -> Column:
    """Parse a reply into maps, or null unless it is a JSON array of objects that all have an id."""

    def parse_json(text: Column) -> Column:
        return F.when(is_json(text), F.from_json(text, "array<map<string,string>>"))

    def validate_ids(answers: Column) -> Column:
        return F.when(
            F.forall(answers, lambda answer: F.map_contains_key(answer, "id")), answers
        )

    without_code_fence = F.regexp_replace(
        trim_space(reply), r"(?s)^```[a-z]*+(.*?)(?:```)?\z", "$1"
    )
    return let(let(without_code_fence, parse_json), validate_ids)


def failed_batches(replies: DataFrame) -> DataFrame:
    """Return the ids of the batches whose reply is missing, truncated or malformed."""
    return (
        replies.filter(_parse_answers("reply").isNull()).select("batch_id").distinct()
    )


def extract_reply_labels(replies: DataFrame) -> DataFrame:
    """Return one ``title_family`` for every posting that was sent to the classifier.

    Within a batch, the last answer for an id is used and answers for ids not sent are ignored. The
    label comes from the first batch with a known family except Other, and defaults to Other.
    """
    requested = replies.select("batch_id", F.explode("job_ids").alias("job_id"))
    last_answers = (
        replies.select(
            "batch_id", F.posexplode(_parse_answers("reply")).alias("place", "answer")
        )
        .groupBy("batch_id", F.col("answer")["id"].alias("job_id"))
        .agg(F.max_by(F.col("answer")["family"], "place").alias("family"))
    )
    valid_answers = last_answers.filter(
        F.col("family").isin(
            [family for family in TITLE_FAMILIES if family != OTHER_FAMILY]
        )
    )
    first_valid_family = F.min_by(
        "family", F.when(F.isnotnull("family"), F.col("batch_id"))
    )
    return (
        requested.distinct()
        .join(valid_answers, ["batch_id", "job_id"], "left")
        .groupBy("job_id")
        .agg(F.coalesce(first_valid_family, F.lit(OTHER_FAMILY)).alias("title_family"))
    )


def relabel_postings(postings: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the ``old_family`` and new ``title_family`` of each unclassified posting sent."""
    candidates = unclassified(postings).select(
        "job_id", F.col("title_family").alias("old_family")
    )
    return candidates.join(extract_reply_labels(replies), "job_id")


def count_labels_by_family(labels: DataFrame) -> DataFrame:
    """Count and rank the labelled postings per family."""
    counts = labels.groupBy("title_family").agg(F.count("*").alias("postings"))
    return paginate(counts, [F.desc("postings"), "title_family"], len(TITLE_FAMILIES))

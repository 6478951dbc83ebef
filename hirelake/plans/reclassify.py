"""Reclassify the role families of stored postings with a hosted classifier."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import instant
from hirelake.operators import classification
from hirelake.plans.rollups import refresh_rollups
from hirelake.plans.writes import update_postings
from hirelake.scale.joins import union_all
from hirelake.sources.tables import CLASSIFIER_REPLIES, JOB_POSTINGS
from hirelake.sources.warehouse import Append, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReclassificationResult:
    """Counts of submitted postings per assigned family, and the number of failed batches."""

    tally: DataFrame
    failed_batches: int


def request_labels(
    warehouse: Warehouse,
    model: classification.TitleModel,
    now: datetime,
    limit: int = 0,
    batch_size: int = classification.BATCH_SIZE,
    concurrency: int | None = None,
    resume: bool = False,
    dry_run: bool = False,
) -> DataFrame:
    """Send unclassified titles to ``model``, then store and return its raw replies.

    Replies are persisted after each wave of batches and applied separately, so they can be
    previewed and applied without paying for the requests again. Batch ids continue from the highest
    stored id. With ``resume``, postings that already have a successful stored reply are skipped.
    A dry run stores nothing.
    """
    stored_replies = warehouse.read(CLASSIFIER_REPLIES)
    postings = warehouse.read(JOB_POSTINGS)
    if resume:
        successful = stored_replies.join(
            classification.failed_batches(stored_replies), "batch_id", "left_anti"
        )
        processed_ids = successful.select(F.explode("job_ids").alias("job_id"))
        postings = postings.join(processed_ids, "job_id", "left_anti")
    max_batch_id = stored_replies.agg(F.max("batch_id")).first()[0] or 0
    pending = classification.select_unclassified(postings, limit, batch_size)
    pending = pending.withColumn("batch_no", F.col("batch_no") + max_batch_id)

    reply_dfs = [CLASSIFIER_REPLIES.empty(warehouse.spark)]
    for replies in classification.classify_in_waves(pending, model, now, concurrency):
        if not dry_run:
            warehouse.publish(Append(CLASSIFIER_REPLIES, replies.hint("rebalance")))
        reply_dfs.append(replies)
    return union_all(reply_dfs)


def reclassify_titles(
    warehouse: Warehouse,
    now: datetime,
    dry_run: bool = False,
    unstored: DataFrame | None = None,
) -> ReclassificationResult:
    """Apply stored replies to unclassified postings, then refresh the rollups for ``now``'s date.

    Replies in ``unstored`` are applied too. A dry run returns the same report without writing.
    """
    replies = warehouse.read(CLASSIFIER_REPLIES)
    if unstored is not None:
        replies = replies.unionByName(unstored)
    labels = classification.relabel_postings(warehouse.read(JOB_POSTINGS), replies)
    failed_count = classification.failed_batches(replies).count()
    log.info(
        "%d classifier batches failed; their postings count as Other", failed_count
    )
    if not dry_run:
        changed = labels.filter(~F.equal_null("title_family", "old_family"))
        update_postings(warehouse, changed, ["title_family"])
        refresh_rollups(warehouse, instant(now).date(), now)
    return ReclassificationResult(
        classification.count_labels_by_family(labels), failed_count
    )

"""Archive closed postings older than every rollup window, so reports no longer scan them."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from hirelake.functions.dates import days_before, instant
from hirelake.plans.daily_counts import mark_changed_days
from hirelake.plans.register import open_register
from hirelake.scale.joins import broadcast_if_small
from hirelake.session import checkpoint_with_metrics
from hirelake.sources.tables import (
    ARCHIVED_POSTINGS,
    ARCHIVED_SKILLS,
    JOB_POSTINGS,
    JOB_SKILLS,
)
from hirelake.sources.warehouse import Append, Replace, Warehouse
from hirelake.vocabulary import LONGEST_ROLLUP_WINDOW


def get_rollup_horizon(as_of: date) -> datetime:
    """Return the start of the longest rollup window.

    Archiving postings dated before it does not affect later snapshots.
    """
    return days_before(as_of, LONGEST_ROLLUP_WINDOW)


def archive_old_postings(warehouse: Warehouse, cutoff: date | datetime) -> int:
    """Archive inactive postings dated before ``cutoff``, with their skills, and return the count.

    Postings with a null ``is_active`` or ``posted_at`` are kept. Rows are moved unchanged and stay
    in the register, so archived postings are never re-ingested. All four tables are committed
    atomically, so an interrupted run cannot lose or duplicate rows. Only the affected monthly
    partitions are rewritten.
    """
    open_register(warehouse)
    cutoff = instant(cutoff)
    month = F.col(JOB_POSTINGS.partition)
    is_archivable = ~F.col("is_active") & (F.col("posted_at") < F.lit(cutoff))
    archivable = warehouse.scan(JOB_POSTINGS).filter(
        (month <= cutoff.date()) & is_archivable
    )
    to_archive, count, months = checkpoint_with_metrics(
        archivable.select("job_id", "posted_at", month),
        F.count(F.lit(1)),
        F.collect_set(month),
    )
    if count:
        job_ids = broadcast_if_small(to_archive.select("job_id"), count)
        postings = warehouse.read_partitions(JOB_POSTINGS, months)
        skills = warehouse.read_partitions(JOB_SKILLS, months)
        warehouse.publish(
            Append(ARCHIVED_POSTINGS, postings.filter(is_archivable)),
            Append(ARCHIVED_SKILLS, skills.join(job_ids, "job_id", "left_semi")),
            Replace(
                JOB_POSTINGS,
                postings.filter(~F.coalesce(is_archivable, F.lit(False))),
                months,
            ),
            Replace(JOB_SKILLS, skills.join(job_ids, "job_id", "left_anti"), months),
            *mark_changed_days(warehouse, to_archive),
        )
    return count

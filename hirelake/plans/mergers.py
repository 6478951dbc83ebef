"""Merge duplicate companies in the warehouse."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import instant
from hirelake.operators import mergers
from hirelake.plans.daily_counts import mark_changed_days
from hirelake.plans.register import (
    POSTING_REGISTER,
    read_all_postings,
    rebuild_register,
)
from hirelake.plans.snapshots import rebuild_latest_rows
from hirelake.scale.joins import broadcast_if_small
from hirelake.session import checkpoint_with_count
from hirelake.sources.tables import (
    ARCHIVED_POSTINGS,
    COMPANIES,
    COMPANY_SIGNALS,
    JOB_POSTINGS,
)
from hirelake.sources.warehouse import Replace, Warehouse


def merge_duplicate_companies(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Keep one company per duplicate group, and reassign the others' postings and signals to it.

    Returns each deleted ``company_id`` with its ``survivor_id``. All tables are committed
    atomically, so an interrupted run leaves no partial merge and a rerun is a no-op. Only the month
    and period partitions containing a deleted company's rows are rewritten. Archived postings are
    also reassigned, and the register, hiring facts and latest signals are kept in sync.
    """
    companies = warehouse.read(COMPANIES)
    survivor_mapping, count = checkpoint_with_count(
        mergers.map_companies_to_survivors(companies)
    )
    survivor_mapping = broadcast_if_small(survivor_mapping, count)
    deleted = survivor_mapping.filter("company_id != survivor_id")
    if not count:
        return deleted

    merged_companies = mergers.merge_companies(
        companies, survivor_mapping, F.lit(instant(now))
    )
    reassign = partial(mergers.repointed_postings, members=survivor_mapping)
    merge_signals = partial(mergers.merged_signals, members=survivor_mapping)
    changes = [
        Replace(COMPANIES, merged_companies),
        rebuild_latest_rows(warehouse, COMPANY_SIGNALS, merge_signals),
    ]
    if warehouse.holds(POSTING_REGISTER):
        changes.append(rebuild_register(reassign(read_all_postings(warehouse))))
    transforms = {
        JOB_POSTINGS: reassign,
        ARCHIVED_POSTINGS: reassign,
        COMPANY_SIGNALS: merge_signals,
    }
    for table in filter(warehouse.holds, transforms):
        affected_rows = warehouse.read(table).join(deleted, "company_id", "left_semi")
        if partitions := table.partitions_of(affected_rows):
            updated = transforms[table](warehouse.read_partitions(table, partitions))
            changes.append(Replace(table, updated, partitions))
        if table is JOB_POSTINGS:
            changes += mark_changed_days(warehouse, affected_rows)
    warehouse.publish(*changes)
    return deleted

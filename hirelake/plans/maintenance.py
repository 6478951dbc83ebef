"""Maintenance jobs for stored tables. Jobs that update postings return their changes."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.lifecycle import compute_freshness_changes, with_is_active
from hirelake.operators.near_duplicates import find_near_duplicates
from hirelake.operators.skills import compute_tag_changes
from hirelake.operators.titles import build_family_rules, with_rule_families
from hirelake.plans.daily_counts import mark_changed_days
from hirelake.plans.writes import rewrite_postings, update_postings, with_new_values
from hirelake.scale.joins import split_by_bloom_filter
from hirelake.scale.partitions import spread
from hirelake.session import checkpoint, checkpoint_with_metrics
from hirelake.sources.folders import Folder
from hirelake.sources.tables import (
    JOB_POSTINGS,
    JOB_SKILLS,
    SKILL_ALIASES,
    TITLE_RULES,
    Table,
)
from hirelake.sources.warehouse import Append, Replace, Warehouse


def compact_table(warehouse: Warehouse, table: Table, min_writes: int = 1) -> None:
    """Compact only the partitions whose data spans at least ``min_writes`` writes.

    Loads mostly fragment recent months, so with ``min_writes >= 2`` the cost does not grow with the
    table's history. An unpartitioned table is treated as a single partition.
    """
    if not table.partition:
        if warehouse.holds(table) and len(warehouse.folders(table)) >= min_writes:
            warehouse.publish(Replace(table, warehouse.scan(table)))
        return
    partition_writes = warehouse.scan(table).select(table.partition, "write").distinct()
    fragmented = (
        partition_writes.groupBy(table.partition)
        .count()
        .filter(F.col("count") >= min_writes)
    )
    if partitions := table.partitions_of(fragmented):
        warehouse.publish(
            Replace(table, warehouse.read_partitions(table, partitions), partitions)
        )


def list_unused_folders(warehouse: Warehouse, table: Table) -> list[str]:
    """List write and partition folders that are no longer referenced, for a retention policy."""
    table_path = f"{warehouse.root}/{table.name}"
    used_folders = set(warehouse.folders(table))
    used_writes = {folder.partition("/")[0] for folder in used_folders}
    # Skip writes newer than the latest referenced one, as they may belong to a running job.
    latest_write = max(used_writes, default="")

    def list_subfolders(path: str) -> list[str]:
        return [name for name in Folder(warehouse.spark, path).names() if "=" in name]

    stale_writes = {
        write for write in list_subfolders(table_path) if write < latest_write
    } - used_writes
    partitions = {
        f"{write}/{name}"
        for write in used_writes
        for name in list_subfolders(f"{table_path}/{write}")
    }
    return [
        f"{table_path}/{folder}"
        for folder in sorted(stale_writes | (partitions - used_folders))
    ]


def retag_postings(warehouse: Warehouse) -> DataFrame:
    """Retag all stored descriptions with the current taxonomy and merge the changes.

    Affected monthly partitions are rewritten only if a tag is removed; otherwise new tags are
    appended.
    """
    postings = warehouse.read(JOB_POSTINGS)
    aliases = warehouse.read(SKILL_ALIASES)
    tag_changes = compute_tag_changes(
        spread(postings), warehouse.read(JOB_SKILLS), aliases
    )
    is_added = F.col("change") == "added"
    changes, added_count, removed_count = checkpoint_with_metrics(
        tag_changes.join(postings.select("job_id", "posted_at"), "job_id", "left"),
        F.count_if(is_added),
        F.count_if(~is_added),
    )
    added = JOB_SKILLS.placed(changes.filter(is_added))
    if removed_count:
        months = JOB_SKILLS.partitions_of(changes)
        existing = warehouse.read_partitions(JOB_SKILLS, months)
        removed = changes.filter(~is_added)
        join_keys = ["job_id", "skill_name"]
        # Unaffected tags are already partitioned by month, so they are written without a shuffle.
        removal_candidates, unaffected = split_by_bloom_filter(
            existing, removed, join_keys
        )
        to_rebalance = removal_candidates.join(
            removed, join_keys, "left_anti"
        ).unionByName(added)
        tags = unaffected.unionByName(
            to_rebalance.hint("rebalance", JOB_SKILLS.partition)
        )
        skills_replace = Replace(JOB_SKILLS, tags, months, rebalance=False)
        warehouse.publish(skills_replace, *mark_changed_days(warehouse, changes))
    elif added_count:
        warehouse.publish(
            Append(JOB_SKILLS, added), *mark_changed_days(warehouse, changes)
        )
    return changes.drop("posted_at")


def reapply_title_rules(warehouse: Warehouse) -> DataFrame:
    """Update ``title_family`` on stored postings from the current title rules, with no shuffle."""
    apply_rules = partial(
        with_rule_families, rules=build_family_rules(warehouse.read(TITLE_RULES))
    )
    changes = checkpoint(
        apply_rules(warehouse.read(JOB_POSTINGS))
        .filter(~F.equal_null("title_family", "old_family"))
        .select("job_id", "old_family", "title_family", "keyword", "posted_at")
    )
    rewrite_postings(warehouse, changes, changes, apply_rules)
    return changes.drop("posted_at")


def expire_stale_postings(
    warehouse: Warehouse,
    fetched_records: DataFrame,
    now: datetime,
    stale_after_days: int = 30,
) -> DataFrame:
    """Update ``last_seen_at`` for postings in ``fetched_records``, and deactivate stale postings.

    Only ``last_seen_at`` updates are joined to the stored rows. Staleness is computed per row, so
    expiring postings never shuffles their descriptions, however many expire.
    """
    extra_columns = ["posted_at", F.col("last_seen_at").alias("was_seen_at")]
    last_seen_changed = ~F.equal_null("was_seen_at", "last_seen_at")
    changes, seen_count = checkpoint_with_metrics(
        compute_freshness_changes(
            warehouse.read(JOB_POSTINGS),
            fetched_records,
            now,
            stale_after_days,
            extra_columns,
        ),
        F.count_if(last_seen_changed),
    )

    def update_freshness(postings: DataFrame) -> DataFrame:
        updated = with_new_values(
            postings, changes.filter(last_seen_changed), seen_count, ["last_seen_at"]
        )
        return with_is_active(updated, now, stale_after_days)

    status_changes = changes.filter(~F.equal_null("was_active", "is_active"))
    rewrite_postings(warehouse, changes, status_changes, update_freshness)
    return changes.drop("posted_at", "was_seen_at")


def flag_near_duplicates(warehouse: Warehouse, threshold: float = 0.8) -> DataFrame:
    """Set ``is_deduplicated`` on near-duplicates of earlier postings, and return all of them."""
    postings = warehouse.read(JOB_POSTINGS)
    duplicates = find_near_duplicates(postings, threshold)
    unflagged = duplicates.join(
        postings.filter("is_deduplicated"), "job_id", "left_anti"
    )
    updates = unflagged.select("job_id", F.lit(True).alias("is_deduplicated"))
    update_postings(warehouse, updates, ["is_deduplicated"])
    return duplicates

"""Track the history of job board edits to postings, which a regular load discards."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirelake.functions.dates import month_start
from hirelake.operators import revisions
from hirelake.operators.duplicates import SOURCE_KEY
from hirelake.operators.validation import validate_postings
from hirelake.plans.writes import upsert_rows
from hirelake.scale.joins import broadcast_if_small, union_all
from hirelake.session import checkpoint, checkpoint_with_count
from hirelake.sources.tables import Table
from hirelake.sources.warehouse import Append, Warehouse

POSTING_REVISIONS = Table(
    "posting_revisions",
    """source_platform string, source_id string, version int, first_arrival bigint,
    valid_from timestamp, valid_to timestamp, sightings bigint, changed_columns array<string>,
    title_raw string, company_name string, location_city string, description_raw string,
    salary_min int, salary_max int, posted_at timestamp""",
    partition="valid_month",
    derive_partition=lambda: month_start("valid_from"),
    key=SOURCE_KEY,
    looked_up_by="source_id",
)
POSTING_SIGHTINGS = Table(
    "posting_sightings",
    """source_platform string, source_id string, fetched_at timestamp, arrival bigint,
    digests array<binary>""",
)


def record_revisions(warehouse: Warehouse, raw_df: DataFrame) -> int:
    """Merge valid raw records into the revision history and return the number of new records.

    Only postings in the batch are recomputed, from a narrow log of their sightings. Records can
    therefore arrive in any batches and in any order: a late-arriving record can split a version
    that is already closed, and reprocessing a record is a no-op.
    """
    key_cols = list(SOURCE_KEY)
    valid_df = validate_postings(raw_df).filter("accepted")
    batch_sightings, row_count = checkpoint_with_count(
        revisions.build_sightings(valid_df)
    )
    batch_keys = broadcast_if_small(
        batch_sightings.select(key_cols).distinct(), row_count
    )
    stored_sightings = checkpoint(
        warehouse.read(POSTING_SIGHTINGS).join(batch_keys, key_cols, "left_semi")
    )
    new_sightings, row_count = checkpoint_with_count(
        batch_sightings.join(
            stored_sightings, [*key_cols, *revisions.FETCH_ORDER], "left_anti"
        )
    )
    if row_count:
        stored_revisions = warehouse.read(POSTING_REVISIONS).join(
            batch_keys, key_cols, "left_semi"
        )
        tracked_values = union_all(
            df.select(*key_cols, *revisions.TRACKED_COLUMNS)
            for df in (valid_df, stored_revisions)
        )
        versions = revisions.build_versions(stored_sightings.unionByName(new_sightings))
        history_with_count = checkpoint_with_count(
            revisions.with_tracked_values(versions, tracked_values)
        )
        warehouse.publish(
            Append(POSTING_SIGHTINGS, new_sightings),
            upsert_rows(warehouse, POSTING_REVISIONS, *history_with_count),
        )
    return row_count

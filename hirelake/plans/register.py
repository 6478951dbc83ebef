"""Lookup index of the source id and content hash of every stored posting, current or archived.

Loads check incoming records against this register instead of reading the postings. It is a narrow
table bucketed by its lookup key, so a batch of any size is checked without shuffling stored data.
A small batch decodes only the row groups that contain one of its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirelake.operators.duplicates import LOOKUP_KEY, build_register_entries
from hirelake.scale.joins import union_all
from hirelake.sources.bucketed import BucketedTable
from hirelake.sources.tables import ARCHIVED_POSTINGS, JOB_POSTINGS
from hirelake.sources.warehouse import Replace, Warehouse

POSTING_REGISTER = BucketedTable(
    "posting_register",
    f"""{LOOKUP_KEY} string, job_id string, source_platform string, source_id string,
    content_hash string""",
    looked_up_by=LOOKUP_KEY,
    varied=(LOOKUP_KEY, "job_id", "source_id", "content_hash"),
)


def read_all_postings(warehouse: Warehouse) -> DataFrame:
    """Return the union of current and archived postings."""
    archive_tables = [ARCHIVED_POSTINGS] if warehouse.holds(ARCHIVED_POSTINGS) else []
    return union_all(map(warehouse.read, [JOB_POSTINGS, *archive_tables]))


def rebuild_register(postings: DataFrame) -> Replace:
    """Return a change that overwrites the register with entries for ``postings``."""
    return Replace(POSTING_REGISTER, build_register_entries(postings))


def open_register(warehouse: Warehouse) -> DataFrame:
    """Read the register, first building it from the stored postings if it does not exist."""
    if not warehouse.holds(POSTING_REGISTER):
        warehouse.publish(rebuild_register(read_all_postings(warehouse)))
    return warehouse.read(POSTING_REGISTER)

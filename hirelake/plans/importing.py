"""Import a flat export into a warehouse and reconcile row counts and key checksums."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.plans.derived import add_derived_tables
from hirelake.scale.joins import union_all
from hirelake.session import checkpoint, run_concurrently
from hirelake.sources import tables
from hirelake.sources.table_sets import TableSet
from hirelake.sources.warehouse import Replace, Warehouse, open_tables

# Key columns of each table, used for the inventory checksum.
INVENTORY_KEYS = {
    tables.COMPANIES: ("company_id",),
    tables.JOB_POSTINGS: ("job_id",),
    tables.JOB_SKILLS: ("job_id", "skill_name"),
    tables.SKILL_TRENDS: ("trend_id",),
    tables.COMPANY_SIGNALS: ("company_id", "period", "window_days"),
    tables.ARCHIVED_POSTINGS: ("job_id",),
    tables.ARCHIVED_SKILLS: ("job_id", "skill_name"),
}
# Load and maintenance jobs also need these tables, so they are copied if the export has them.
_AUXILIARY_TABLES = (*tables.MANUALLY_MAINTAINED_TABLES, tables.CLASSIFIER_REPLIES)
_IMPORT_VERSION_MARK = "version written by the import"


class ImportMismatchError(RuntimeError):
    """The stored tables differ from the export."""


def build_inventory(source: TableSet) -> DataFrame:
    """Return the ``row_count`` and ``key_checksum`` per ``table_name`` and ``month_start``.

    The checksum sums the first 32 bits of each key's SHA-256, so it is independent of row order
    and file layout. Rows without a date have a null month.
    """

    def hash_keys(table: tables.Table) -> DataFrame:
        month = (
            F.trunc(table.partition, "month")
            if table.partition
            else F.lit(None).cast("date")
        )
        digest = F.sha2(F.concat_ws("|", *INVENTORY_KEYS[table]), 256)
        # Take the substring on binary to avoid the cost of counting characters.
        hex_prefix = F.substring(digest.cast("binary"), 1, 8).cast("string")
        return source.scan(table).select(
            F.lit(table.name).alias("table_name"),
            month.alias("month_start"),
            F.conv(hex_prefix, 16, 10).cast("bigint").alias("term"),
        )

    # Sum the 16-bit halves separately: a few billion rows would overflow a bigint, and decimal
    # sums are slow.
    halves = (F.shiftright("term", 16), F.col("term") % 2**16)
    high, low = (F.sum(half).cast("decimal(19,0)") for half in halves)
    checksum = (high * 2**16 + low).cast("decimal(25,0)")
    return (
        union_all(map(hash_keys, filter(source.holds, INVENTORY_KEYS)))
        .groupBy("table_name", "month_start")
        .agg(F.count("*").alias("row_count"), checksum.alias("key_checksum"))
    )


def import_warehouse(
    spark: SparkSession, export_path: str, warehouse_root: str
) -> DataFrame:
    """Copy an export, or another warehouse, into a new warehouse, and return its inventory.

    Postings and their skills are partitioned by month and sorted by id, with Bloom filters; rollups
    are partitioned by period. Once the stored inventory matches the export's, the register, daily
    tables and latest snapshots are built. A mismatch raises ``ImportMismatchError``.

    Rerunning completes an interrupted or failed import, and only revalidates a finished one.
    Tables written by other jobs are never overwritten.
    """
    source = open_tables(spark, export_path)
    warehouse = Warehouse(spark, warehouse_root)
    if not any(map(source.holds, INVENTORY_KEYS)):
        raise FileNotFoundError(f"{export_path} holds no tables")
    has_tables = any(map(warehouse.holds, INVENTORY_KEYS))
    import_version = warehouse.mark(_IMPORT_VERSION_MARK)
    if has_tables and import_version is None:
        raise FileExistsError(f"{warehouse_root} already holds a warehouse")
    if not has_tables or import_version == warehouse.version:
        source_tables = filter(source.holds, (*INVENTORY_KEYS, *_AUXILIARY_TABLES))
        changes = (Replace(table, source.scan(table)) for table in source_tables)
        warehouse.publish(*changes, marks={_IMPORT_VERSION_MARK: warehouse.version + 1})

    expected, actual = run_concurrently(
        spark,
        [
            partial(checkpoint, build_inventory(table_set))
            for table_set in (source, warehouse)
        ],
    )
    # Safe to collect: an inventory has one row per table and month.
    if mismatches := set(expected.collect()) ^ set(actual.collect()):
        table_months = sorted(
            {f"{row.table_name} {row.month_start or 'undated'}" for row in mismatches}
        )
        raise ImportMismatchError(
            f"the warehouse differs from {export_path} in {', '.join(table_months)}"
        )
    add_derived_tables(warehouse)
    return actual

"""Tests for importing an export into a warehouse and looking up postings by ID."""

import hashlib
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from hirelake.operators.search import get_posting_details
from hirelake.plans.importing import (
    INVENTORY_KEYS,
    ImportMismatchError,
    import_warehouse,
)
from hirelake.plans.register import POSTING_REGISTER
from hirelake.plans.writes import append_postings
from hirelake.scale.joins import union_all
from hirelake.sources.table_sets import ParquetExports
from hirelake.sources.tables import (
    COMPANIES,
    JOB_POSTINGS,
    JOB_SKILLS,
    RULE_TABLES,
    Table,
)
from hirelake.sources.warehouse import Warehouse
from tests.builders import exports, tags, make_warehouse
from tests.comparing import assert_same_rows, count_scanned_rows, collect_sorted_tuples


def test_import_is_lossless_and_idempotent(spark, data_dir, imported):
    source = ParquetExports(spark, data_dir)
    for table in filter(source.holds, (*INVENTORY_KEYS, *RULE_TABLES)):
        assert_same_rows(imported.read(table), source.read(table))

    import_warehouse(spark, data_dir, imported.root)
    assert Warehouse(spark, imported.root).version == imported.version


def test_lossy_or_interrupted_import_fails_and_completes_on_rerun(
    spark, tmp_path, monkeypatch, stopped_after_writing
):
    posting_rows = [
        {"posted_at": datetime(1970, 1, 1, tzinfo=UTC)},
        {"posted_at": None},
    ]
    export_dir = exports(
        tmp_path / "export",
        job_postings=posting_rows,
        job_skills=tags(j1="Go", j2="SQL"),
    )
    root = str(tmp_path / "warehouse")
    original_save = Table.save

    def lossy_save(table, df, *args):
        return original_save(
            table, df.filter("job_id = 'j1'") if table is JOB_SKILLS else df, *args
        )

    def checksum(key):
        return int(hashlib.sha256(key.encode()).hexdigest()[:8], 16)

    with monkeypatch.context() as patch, pytest.raises(
        ImportMismatchError, match="skills undated"
    ):
        patch.setattr(Table, "save", lossy_save)
        import_warehouse(spark, export_dir, root)
    with stopped_after_writing(POSTING_REGISTER):
        import_warehouse(spark, export_dir, root)

    assert collect_sorted_tuples(import_warehouse(spark, export_dir, root)) == [
        ("job_postings", None, 1, checksum("j2")),
        ("job_postings", date(1970, 1, 1), 1, checksum("j1")),
        ("job_skills", None, 1, checksum("j2|SQL")),
        ("job_skills", date(1970, 1, 1), 1, checksum("j1|Go")),
    ]
    assert Warehouse(spark, root).holds(POSTING_REGISTER)


def test_import_rejects_unrelated_warehouse_and_missing_export(
    spark, data_dir, tmp_path
):
    warehouse = make_warehouse(tmp_path, companies=[{}])
    with pytest.raises(FileExistsError):
        import_warehouse(spark, data_dir, warehouse.root)
    with pytest.raises(FileNotFoundError):
        import_warehouse(spark, str(tmp_path / "mistyped"), str(tmp_path / "new"))


def test_lookup_by_id_skips_most_row_groups_across_loads(spark, tmp_path):
    warehouse = make_warehouse(tmp_path)
    for load in range(2):
        batch_df = spark.range(load * 24_000, (load + 1) * 24_000).selectExpr(
            "md5(string(id)) AS job_id",
            "timestamp(make_date(2025, id % 12 + 1, 9)) AS posted_at",
        )
        skills_df = batch_df.withColumn("skill_name", F.explode(F.lit(["Go", "SQL"])))
        postings_df = union_all([JOB_POSTINGS.empty(spark), batch_df])
        warehouse.publish(
            *append_postings(
                warehouse, postings_df, union_all([JOB_SKILLS.empty(spark), skills_df])
            )
        )
    job_ids = sorted(hashlib.md5(number).hexdigest() for number in (b"7", b"40000"))

    for table, row_group_size in ((JOB_POSTINGS, 2000), (JOB_SKILLS, 4000)):
        matched_df = warehouse.read(table).filter(F.col("job_id").isin(job_ids))
        assert 2 <= count_scanned_rows(matched_df) / row_group_size <= 3
    source_dfs = map(warehouse.read, (JOB_POSTINGS, COMPANIES, JOB_SKILLS))
    details_df = get_posting_details(*source_dfs, [*job_ids, "unknown"])
    assert collect_sorted_tuples(details_df, "job_id", "skills") == [
        (job_id, ["Go", "SQL"]) for job_id in job_ids
    ]

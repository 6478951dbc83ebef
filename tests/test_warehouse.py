"""Tests for warehouse commits, scratch warehouses, checkpoints and the shared directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from hirelake.plans.maintenance import compact_table, list_unused_folders
from hirelake.plans.writes import append_new_rows, update_postings
from hirelake.queries.inputs import create_scratch_warehouse
from hirelake.session import (
    checkpoint,
    checkpoint_with_count,
    new_scratch_path,
    get_shared_dir,
)
from hirelake.sources.tables import COMPANIES, JOB_POSTINGS, SKILL_TRENDS, Table
from hirelake.sources.warehouse import Append, Replace, Warehouse
from hirelake.streaming import increments
from tests.builders import ago, exports, make_df, make_warehouse
from tests.comparing import (
    assert_same_rows,
    collect_mapping,
    collect_sorted_tuples,
    values,
)

MONDAY = date(2026, 3, 30)
TUESDAY = date(2026, 3, 31)
COUNTS = Table("counts", "name string, total int", key=("name",))
DATED_COUNTS = Table(
    "counts", f"{COUNTS.ddl}, day date", partition="day", key=("name",)
)


def make_trend_rows(**period_by_id):
    return [
        {"trend_id": trend_id, "period": period}
        for trend_id, period in period_by_id.items()
    ]


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root)


def test_partition_overwrite_preserves_other_partitions_and_source(spark, tmp_path):
    warehouse = make_warehouse(
        tmp_path, skill_trends=make_trend_rows(kept=MONDAY, imported=TUESDAY)
    )
    for trend_id in ("first", "second"):
        df = make_df(SKILL_TRENDS, make_trend_rows(**{trend_id: TUESDAY}))
        warehouse.publish(Replace(SKILL_TRENDS, df, [TUESDAY]))
    scratch = create_scratch_warehouse(spark, warehouse.root)
    assert_same_rows(scratch.read(SKILL_TRENDS), warehouse.read(SKILL_TRENDS))

    scratch.publish(Replace(SKILL_TRENDS, make_df(SKILL_TRENDS), [TUESDAY]))
    assert values(scratch.read(SKILL_TRENDS), "trend_id") == ["kept"]
    assert values(reopen_warehouse(warehouse).read(SKILL_TRENDS), "trend_id") == [
        "kept",
        "second",
    ]
    assert SKILL_TRENDS.read(spark, str(tmp_path / "exports")).count() == 2
    assert len(list_unused_folders(warehouse, SKILL_TRENDS)) == 2


def test_scratch_warehouse_copies_nothing_until_source_rows_are_replaced(
    spark, tmp_path
):
    scratch = create_scratch_warehouse(
        spark, exports(tmp_path, skill_trends=make_trend_rows(given=MONDAY))
    )
    for trend_id in ("first", "second"):
        df = make_df(SKILL_TRENDS, make_trend_rows(**{trend_id: TUESDAY}))
        scratch.publish(Replace(SKILL_TRENDS, df, [TUESDAY]))
    assert values(scratch.read(SKILL_TRENDS), "trend_id") == ["given", "second"]
    assert values(reopen_warehouse(scratch).read(SKILL_TRENDS), "trend_id") == [
        "second"
    ]

    scratch.publish(
        Replace(
            SKILL_TRENDS, make_df(SKILL_TRENDS, make_trend_rows(third=MONDAY)), [MONDAY]
        )
    )
    assert values(scratch.read(SKILL_TRENDS), "trend_id") == ["second", "third"]


def test_interrupted_multi_table_publish_commits_nothing(
    tmp_path, stopped_after_writing
):
    warehouse = make_warehouse(tmp_path)
    with stopped_after_writing(JOB_POSTINGS):
        warehouse.publish(
            *(
                Append(table, make_df(table, [{}]))
                for table in (COMPANIES, JOB_POSTINGS)
            )
        )

    for reader in (warehouse, reopen_warehouse(warehouse)):
        assert reader.read(COMPANIES).isEmpty() and reader.read(JOB_POSTINGS).isEmpty()


def test_concurrent_writers_conflict_only_on_same_table(tmp_path):
    writer_a = make_warehouse(tmp_path)
    writer_b = reopen_warehouse(writer_a)
    writer_a.publish(Append(COMPANIES, make_df(COMPANIES, [{"company_id": "first"}])))

    with pytest.raises(RuntimeError, match="another job"):
        writer_b.publish(
            Append(COMPANIES, make_df(COMPANIES, [{"company_id": "second"}]))
        )
    writer_b.publish(Append(JOB_POSTINGS, make_df(JOB_POSTINGS, [{}])))
    writer_a.reopen()
    assert values(writer_a.read(COMPANIES), "company_id") == ["first"]
    assert writer_a.read_written_after(JOB_POSTINGS, writer_a.version - 1).count() == 1


def test_append_new_rows_skips_existing_keys(tmp_path):
    warehouse = make_warehouse(tmp_path, companies=[{"company_name": "Stored"}])
    incoming_df = make_df(
        COMPANIES, [{"company_name": "Renamed"}, {"company_name": "New"}]
    )
    warehouse.publish(
        append_new_rows(warehouse, COMPANIES, incoming_df, ["company_id"])
    )

    assert values(warehouse.read(COMPANIES), "company_name") == ["New", "Stored"]


def test_update_changes_only_affected_partitions_and_columns(tmp_path):
    rows = [
        {"posted_at": ts, "title_family": "HR"}
        for ts in (ago(1), ago(2), ago(99), None)
    ]
    warehouse = make_warehouse(tmp_path, job_postings=rows)
    before_df = warehouse.read(JOB_POSTINGS)
    updates = [
        {"job_id": "j1", "title_family": None},
        {"job_id": "j4", "title_family": "Sales"},
    ]
    update_postings(
        warehouse,
        make_df(JOB_POSTINGS, [*updates, {"job_id": "gone"}]),
        ["title_family"],
    )

    after_df = warehouse.read(JOB_POSTINGS)
    assert collect_mapping(after_df, "job_id", "title_family") == {
        "j1": None,
        "j2": "HR",
        "j3": "HR",
        "j4": "Sales",
    }
    assert_same_rows(after_df.drop("title_family"), before_df.drop("title_family"))
    assert values(warehouse.read_written_after(JOB_POSTINGS, 1), "job_id") == [
        "j1",
        "j2",
        "j4",
    ]
    with pytest.raises(ValueError, match="content_hash cannot be updated"):
        update_postings(warehouse, after_df, ["content_hash"])


def test_upserts_leave_one_folder_with_latest_row_per_key(spark, tmp_path):
    warehouse = make_warehouse(tmp_path)
    for total, names in enumerate([("a", "b", None), ("a", None), ("a",)]):
        df = make_df(COUNTS, [{"name": name, "total": total} for name in names])
        increments.upsert(warehouse, COUNTS, df)

    (folder,) = warehouse.folders(COUNTS)
    parquet_df = spark.read.parquet(f"{warehouse.root}/counts/{folder}")
    assert (
        collect_sorted_tuples(warehouse.read(COUNTS))
        == collect_sorted_tuples(parquet_df)
        == [(None, 1), ("a", 2), ("b", 0)]
    )


def test_upsert_rewrites_only_affected_partitions(tmp_path):
    warehouse = make_warehouse(tmp_path)
    for day_by_name in (
        {"stays": MONDAY, "moves": None, "beside": None},
        {"moves": TUESDAY},
    ):
        df = make_df(
            DATED_COUNTS,
            [{"name": name, "day": day} for name, day in day_by_name.items()],
        )
        increments.upsert(warehouse, DATED_COUNTS, df)
    assert values(warehouse.read_written_after(DATED_COUNTS, 2), "name") == [
        "beside",
        "moves",
    ]

    compact_table(warehouse, DATED_COUNTS)
    day_by_name = collect_mapping(
        warehouse.read_written_after(DATED_COUNTS, 3), "name", "day"
    )
    assert day_by_name == {"stays": MONDAY, "moves": TUESDAY, "beside": None}


def test_compaction_skips_partitions_below_min_writes(tmp_path):
    warehouse = make_warehouse(tmp_path)
    for day_by_name in (
        {"old": MONDAY, "a": TUESDAY, "b": None},
        {"c": TUESDAY, "d": None},
    ):
        df = make_df(
            DATED_COUNTS,
            [{"name": name, "day": day} for name, day in day_by_name.items()],
        )
        warehouse.publish(
            Append(DATED_COUNTS, df), Append(COMPANIES, make_df(COMPANIES, [{}]))
        )
    version_before = warehouse.version
    before_df = warehouse.read(DATED_COUNTS)

    for table in (COMPANIES, DATED_COUNTS):
        compact_table(warehouse, table, min_writes=3)
    assert warehouse.version == version_before

    for table in (COMPANIES, DATED_COUNTS):
        compact_table(warehouse, table, min_writes=2)
    assert values(
        warehouse.read_written_after(DATED_COUNTS, version_before), "name"
    ) == list("abcd")
    assert [len(warehouse.folders(table)) for table in (COMPANIES, DATED_COUNTS)] == [
        1,
        3,
    ]
    assert_same_rows(warehouse.read(DATED_COUNTS), before_df)


@pytest.mark.parametrize("rows", [0, 70])
def test_checkpoint_with_count_runs_single_spark_job(spark, rows):
    job_group = f"counting {rows} rows"
    spark.sparkContext.setJobGroup(job_group, job_group)
    checkpointed_df, count = checkpoint_with_count(
        spark.range(100).filter(f"id < {rows}")
    )

    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)) == 1
    assert count == rows == checkpointed_df.count()


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    assert new_scratch_path(spark, "work").startswith(get_shared_dir(spark))
    assert new_scratch_path(spark, "work") != new_scratch_path(spark, "work")


def test_checkpoint_survives_executor_cache_loss(spark):
    random_ids = checkpoint(
        spark.range(50).selectExpr("reflect('java.util.UUID', 'randomUUID') id")
    )
    ids_before = values(random_ids, "id")
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)

    assert values(random_ids, "id") == ids_before


def make_fake_session(master, checkpoint_dir):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=id
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_checkpoint_dir_is_required_except_in_local_mode():
    assert (
        get_shared_dir(make_fake_session("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    )
    assert Path(get_shared_dir(make_fake_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session("yarn", None))

"""Tests for auditing and repairing the posting register, daily tables and latest-row tables."""

from hirelake.operators.integrity import count_differences
from hirelake.plans.derived import (
    DERIVED_TABLES,
    add_derived_tables,
    audit_derived_tables,
    repair_derived_tables,
)
from hirelake.plans.writes import update_postings
from hirelake.sources.tables import COMPANY_SIGNALS, JOB_POSTINGS, JOB_SKILLS
from hirelake.sources.warehouse import Append, Replace
from tests.builders import ago, make_column_df, make_df, tags, make_warehouse
from tests.comparing import collect_sorted_tuples


def test_count_differences_handles_nulls_and_duplicates():
    stored = make_column_df(
        "array<string>", [None, None, ["a"], ["a"], ["a"], [None]]
    ).drop("place")
    expected = make_column_df("array<string>", [None, None, ["a"], [], [None]]).drop(
        "place"
    )

    assert collect_sorted_tuples(count_differences(stored, expected)) == [(6, 1, 2)]
    assert collect_sorted_tuples(
        count_differences(stored.limit(0), expected.limit(0))
    ) == [(0, 0, 0)]


def test_repair_detects_out_of_band_writes_and_rebuilds_only_affected_tables(tmp_path):
    warehouse = make_warehouse(
        tmp_path,
        job_postings=[{"company_id": "c1"}, {"company_id": "c1", "posted_at": ago(9)}],
        job_skills=tags(j1="SQL"),
        skill_trends=[{}],
        company_signals=[{"period": ago(1).date()}],
    )
    add_derived_tables(warehouse)
    # update_postings marks the day for recomputation, so the audit does not report it as drift.
    closed_postings = make_df(JOB_POSTINGS, [{"job_id": "j2", "is_active": False}])
    update_postings(warehouse, closed_postings, ["is_active"])
    warehouse.publish(
        Append(
            JOB_POSTINGS,
            make_df(JOB_POSTINGS, [{"job_id": "j3", "source_id": "unlisted"}]),
        ),
        Replace(JOB_SKILLS, warehouse.scan(JOB_SKILLS).limit(0)),
        Append(COMPANY_SIGNALS, make_df(COMPANY_SIGNALS, [{}])),
    )
    folders_before = {table: warehouse.folders(table) for table in DERIVED_TABLES}

    assert collect_sorted_tuples(repair_derived_tables(warehouse)) == [
        ("daily_counts", 2, 1, 2),
        ("hiring_facts", 1, 1, 1),
        ("latest_company_signals", 1, 1, 1),
        ("latest_skill_trends", 1, 0, 0),
        ("posting_register", 2, 1, 0),
    ]
    unchanged_tables = [
        table.name
        for table in folders_before
        if warehouse.folders(table) == folders_before[table]
    ]
    assert unchanged_tables == ["latest_skill_trends"]
    assert set(
        collect_sorted_tuples(audit_derived_tables(warehouse), "missing", "unexpected")
    ) == {(0, 0)}

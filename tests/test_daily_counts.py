"""Tests that the daily tables stay exact after loads and updates, and suffice to build rollups."""

from datetime import timedelta

import pytest

from hirelake.operators.signals import company_signals, hiring_facts
from hirelake.operators.skills import with_skills
from hirelake.operators.trends import daily_counts, compute_skill_demand
from hirelake.plans import maintenance, rollups
from hirelake.plans.archive import archive_old_postings
from hirelake.plans.daily_counts import DAILY_COUNTS, HIRING_FACTS, update_daily_counts
from hirelake.plans.ingest import ingest_records
from hirelake.plans.mergers import merge_duplicate_companies
from hirelake.plans.writes import update_postings
from hirelake.queries.definitions import render_sql
from hirelake.sources.landing import land_responses
from hirelake.sources.tables import (
    COMPANIES,
    COMPANY_SIGNALS,
    FEED_RESPONSES,
    JOB_POSTINGS,
    JOB_SKILLS,
    RAW_POSTINGS,
    SKILL_TRENDS,
)
from hirelake.streaming.ingest import incremental_ingest
from tests.builders import (
    NOW,
    TODAY,
    ago,
    aliases,
    make_df,
    response,
    tags,
    title_rules,
    unreadable,
    make_warehouse,
)
from tests.comparing import assert_same_rows, connect_duckdb, collect_sorted_tuples


def day(days_ago):
    return TODAY - timedelta(days_ago)


def assert_trends_match_full_refresh(warehouse):
    postings, skills = map(warehouse.read, (JOB_POSTINGS, JOB_SKILLS))
    demand = compute_skill_demand(with_skills(postings, skills), [TODAY])
    snapshot = warehouse.read_partitions(SKILL_TRENDS, [TODAY])

    assert_same_rows(warehouse.read(DAILY_COUNTS), daily_counts(postings, skills))
    assert_same_rows(snapshot.select(demand.columns), demand)


def assert_signals_match_full_refresh(warehouse):
    companies, postings, skills = map(
        warehouse.read, (COMPANIES, JOB_POSTINGS, JOB_SKILLS)
    )
    signals = company_signals(companies, with_skills(postings, skills), TODAY)
    snapshot = warehouse.read_partitions(COMPANY_SIGNALS, [TODAY])

    assert_same_rows(warehouse.read(HIRING_FACTS), hiring_facts(postings, skills))
    assert_same_rows(snapshot.select(signals.columns), signals)


def test_hiring_facts_include_dated_non_seed_company_postings_even_if_inactive():
    base_row = {"company_id": "c1"}
    rows = [base_row, base_row, base_row | {"is_active": False, "salary_min": 5}, {}]
    rows += [base_row | {"source_platform": "seed"}, base_row | {"posted_at": None}]
    skills = make_df(
        JOB_SKILLS, tags(j1="SQL Go", j2="Go SQL", j4="Go", j5="Go", j6="Go")
    )
    facts = hiring_facts(make_df(JOB_POSTINGS, rows), skills)

    assert collect_sorted_tuples(
        facts, "posted_day", "is_active", "salary_min", "skills"
    ) == [
        (day(1), False, 5, []),
        *[(day(1), True, None, ["Go", "SQL"])] * 2,
    ]


def test_daily_counts_aggregate_active_dated_postings_per_skill_and_overall():
    rows = [{}, {}, {"posted_at": ago(1.5, seconds=1), "location_country": None}]
    rows += [{"is_active": None}, {"source_platform": "seed"}, {"posted_at": None}]
    skills = make_df(
        JOB_SKILLS, tags(j1="Go SQL", j2="SQL", j4="SQL", j5="SQL", j6="SQL")
    )

    assert collect_sorted_tuples(daily_counts(make_df(JOB_POSTINGS, rows), skills)) == [
        (day(2), None, None, None, 1),
        (day(1), None, "US", None, 2),
        (day(1), None, "US", "Go", 1),
        (day(1), None, "US", "SQL", 2),
    ]


@pytest.mark.parametrize(
    ("name", "rollup"),
    [
        ("refresh_skill_trends", SKILL_TRENDS),
        ("refresh_company_signals", COMPANY_SIGNALS),
        ("backfill_skill_trends", SKILL_TRENDS),
    ],
)
def test_snapshots_match_reference_sql_without_reading_postings(
    imported, data_dir, name, rollup
):
    expected = connect_duckdb(data_dir).sql(render_sql(name)).to_arrow_table()
    start_version = imported.version
    with unreadable(imported, JOB_POSTINGS, JOB_SKILLS):
        if name.startswith("refresh"):
            rollups.refresh_rollups(imported, TODAY, rollups=[rollup])
        else:
            rollups.backfill_skill_trends(imported, day(30), day(1), NOW)

    written = imported.read_written_after(rollup, start_version)
    assert_same_rows(written.select(expected.column_names), expected)


def test_incremental_ingest_refreshes_rollups_without_reading_postings(
    spark, imported, tmp_path
):
    # Synthetic board response, with one posting that arrives two months late.
    job = {"position": "Cook", "company": "Oven", "description": "Quillon"}
    jobs = [
        job | {"id": 1, "date": "2026-03-30"},
        job | {"id": 2, "date": "2026-01-30"},
    ]
    landing = str(tmp_path / "landing")
    checkpoint = str(tmp_path / "checkpoint")
    land_responses(make_df(FEED_RESPONSES, [response("remoteok", jobs)]), landing)
    start_version = imported.version
    with unreadable(imported, JOB_POSTINGS, JOB_SKILLS):
        stream = incremental_ingest(
            spark, landing, imported.root, checkpoint, lambda: NOW
        )
        stream.awaitTermination()
    imported.reopen()

    assert collect_sorted_tuples(
        imported.read_written_after(HIRING_FACTS, start_version), "posted_day", "skills"
    ) == [
        (day(60), ["Quillon"]),
        (day(1), ["Quillon"]),
    ]
    assert_trends_match_full_refresh(imported)
    assert_signals_match_full_refresh(imported)


def test_ingest_counts_late_postings_once_without_reading_stored_postings(
    spark, imported, data_dir, stopped_after_writing
):
    raw = RAW_POSTINGS.read(spark, data_dir)
    with unreadable(imported, JOB_POSTINGS, JOB_SKILLS):
        with stopped_after_writing(DAILY_COUNTS):
            ingest_records(imported, raw, NOW)
        ingest_records(imported, raw.filter("arrival % 2 = 0"), NOW)
        ingest_records(imported, raw, NOW)
        rollups.refresh_rollups(imported, TODAY, rollups=[SKILL_TRENDS])

    assert_trends_match_full_refresh(imported)


def test_updates_recompute_only_affected_days(tmp_path, stopped_after_writing):
    warehouse = make_warehouse(
        tmp_path,
        job_postings=[
            {"posted_at": ago(200), "last_seen_at": ago(9)},
            {"posted_at": ago(40), "last_seen_at": ago(31)},
            {"posted_at": ago(3), "title_raw": "Cook"},
            {"posted_at": ago(2), "description_raw": "Rust"},
            {"posted_at": ago(1)},
            {"posted_at": None, "title_raw": "Cook"},
        ],
        job_skills=tags(j4="Outdated"),
        skill_aliases=aliases({"Rust": ["rust"]}),
        title_rules=title_rules({"cook": "HR"}),
    )
    assert update_daily_counts(warehouse) is None
    maintenance.expire_stale_postings(warehouse, make_df(RAW_POSTINGS, [{}]), NOW)
    maintenance.reapply_title_rules(warehouse)
    maintenance.retag_postings(warehouse)

    with unreadable(warehouse, JOB_POSTINGS, DAILY_COUNTS, before="2026-02"):
        with stopped_after_writing(DAILY_COUNTS):
            update_daily_counts(warehouse)
        assert update_daily_counts(warehouse) == [day(40), day(3), day(2)]
    version = warehouse.version
    assert (update_daily_counts(warehouse), warehouse.version) == ([], version)

    maintenance.expire_stale_postings(warehouse, make_df(RAW_POSTINGS), ago(-31))
    rollups.refresh_rollups(warehouse, TODAY)
    assert_trends_match_full_refresh(warehouse)
    assert collect_sorted_tuples(
        warehouse.read(DAILY_COUNTS), "posted_day", "title_family", "skill_name"
    ) == [
        (day(3), "HR", None),
        (day(2), None, None),
        (day(2), None, "Rust"),
        (day(1), None, None),
    ]


def test_signals_update_incrementally_after_salary_changes_merges_and_archival(
    tmp_path,
):
    warehouse = make_warehouse(
        tmp_path,
        companies=[{"company_name": "Oven"}, {"company_name": "OVEN Ltd"}],
        job_postings=[
            {"company_id": "c1", "posted_at": ago(1), "salary_min": 10},
            {"company_id": "c1", "posted_at": ago(2), "salary_min": 30},
            {"company_id": "c2", "posted_at": ago(50)},
            {"company_id": "c1", "posted_at": ago(200), "is_active": False},
        ],
        job_skills=tags(j1="SQL", j3="Go SQL", j4="Rust"),
    )
    update_daily_counts(warehouse)
    salary_updates = make_df(JOB_POSTINGS, [{"salary_min": 20}, {"salary_min": 30}])
    update_postings(warehouse, salary_updates, ["salary_min"])
    merge_duplicate_companies(warehouse, NOW)
    archive_old_postings(warehouse, ago(100))

    assert update_daily_counts(warehouse) == [day(200), day(50), day(1)]
    rollups.refresh_rollups(warehouse, TODAY, rollups=[COMPANY_SIGNALS])
    columns = (
        "company_id",
        "window_days",
        "total_postings",
        "median_salary_min",
        "top_skills",
    )
    assert collect_sorted_tuples(warehouse.read(COMPANY_SIGNALS), *columns) == [
        ("c1", 30, 2, 25, ["SQL"]),
        ("c1", 90, 3, 25, ["SQL", "Go"]),
        ("c1", 365, 3, 25, ["SQL", "Go"]),
    ]

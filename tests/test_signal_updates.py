"""Tests that a same-day refresh recomputes only companies with new postings and matches a full refresh."""

from datetime import timedelta

import pytest

from hirelake.operators import signals
from hirelake.operators.signals import company_signals
from hirelake.operators.skills import with_skills
from hirelake.plans import signal_updates
from hirelake.plans.archive import archive_old_postings
from hirelake.plans.daily_counts import update_daily_counts
from hirelake.plans.rollups import refresh_rollups
from hirelake.plans.snapshots import replace_periods
from hirelake.plans.writes import append_postings
from hirelake.sources.tables import COMPANIES, COMPANY_SIGNALS, JOB_POSTINGS, JOB_SKILLS
from hirelake.sources.warehouse import Warehouse
from tests.builders import TODAY, ago, make_df, tags, make_warehouse
from tests.comparing import assert_same_rows, values


def refresh(warehouse, day=TODAY, **options):
    refresh_rollups(warehouse, day, rollups=[COMPANY_SIGNALS], **options)


def post(warehouse, job_id, company_id, days_ago=1):
    row = {
        "job_id": job_id,
        "company_id": company_id,
        "posted_at": ago(days_ago),
        "salary_min": 70,
    }
    posting_df = make_df(JOB_POSTINGS, [row])
    skills_df = make_df(JOB_SKILLS, tags(**{job_id: "Rust"}))
    skills_df = skills_df.join(posting_df.select("job_id", "posted_at"), "job_id")
    warehouse.publish(*append_postings(warehouse, posting_df, skills_df))


@pytest.fixture
def warehouse(tmp_path):
    seeded_warehouse = make_warehouse(
        tmp_path,
        companies=[{}] * 4,
        job_postings=[
            {"company_id": "c1", "salary_min": 10},
            {"company_id": "c2", "posted_at": ago(30)},
            {"company_id": "c3", "posted_at": ago(200), "is_active": False},
        ],
        job_skills=tags(j1="SQL", j2="Go SQL"),
    )
    update_daily_counts(seeded_warehouse)
    refresh(seeded_warehouse)
    return seeded_warehouse


@pytest.fixture
def reworked(warehouse, monkeypatch):
    """Provide a function that refreshes a day and returns the recomputed company IDs.

    The function also checks the stored signals against a full recomputation.
    """
    recomputed_ids = set()

    def spy_company_signals(companies, facts, as_of):
        recomputed_ids.update(values(facts, "company_id"))
        return company_signals(companies, facts, as_of)

    def refresh_and_compare(day=TODAY):
        recomputed_ids.clear()
        refresh(warehouse, day)
        companies_df, postings_df, skills_df = map(
            warehouse.read, (COMPANIES, JOB_POSTINGS, JOB_SKILLS)
        )
        expected_df = company_signals(
            companies_df, with_skills(postings_df, skills_df), day
        )
        actual_df = warehouse.read_partitions(COMPANY_SIGNALS, [day])
        assert_same_rows(actual_df.select(expected_df.columns), expected_df)
        return recomputed_ids

    for module in (signals, signal_updates):
        monkeypatch.setattr(module, "company_signals", spy_company_signals)
    return refresh_and_compare


def test_recomputes_only_companies_with_new_postings_after_interruption(
    warehouse, reworked, stopped_after_writing
):
    post(warehouse, "late", "c1", days_ago=60)
    post(warehouse, "first", "c4")
    with stopped_after_writing(COMPANY_SIGNALS):
        refresh(warehouse)

    assert reworked() == {"c1", "c4"}
    assert reworked() == set()
    assert reworked(TODAY + timedelta(1)) == {"c1", "c2", "c3", "c4"}


def test_concurrent_load_is_picked_up_by_next_refresh(spark, warehouse, reworked):
    post(Warehouse(spark, warehouse.root), "meanwhile", "c2")
    refresh(warehouse)

    assert "c2" in reworked()


def test_falls_back_to_full_refresh_after_facts_or_signals_are_overwritten(
    warehouse, reworked
):
    archive_old_postings(warehouse, ago(100))
    assert reworked() == {"c1", "c2"}

    refresh(warehouse, ingested_before=ago(9))
    assert reworked() == {"c1", "c2"}

    external_signals_df = make_df(COMPANY_SIGNALS, [{"total_postings": 99}])
    warehouse.publish(
        *replace_periods(warehouse, COMPANY_SIGNALS, external_signals_df, [TODAY])
    )
    assert reworked() == {"c1", "c2"}

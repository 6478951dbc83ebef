"""Maintenance jobs shuffle the affected rows rather than the whole table."""

import pytest

from hirelake.plans import maintenance
from hirelake.plans.writes import update_postings
from hirelake.scale import joins
from hirelake.sources.tables import JOB_POSTINGS, JOB_SKILLS
from tests.builders import (
    NOW,
    ago,
    aliases,
    make_column_df,
    make_df,
    tags,
    make_warehouse,
)
from tests.comparing import collect_mapping, collect_sorted_tuples, values


@pytest.fixture
def beyond_broadcasts(monkeypatch, session_settings):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_expiry_shuffles_only_refetched_postings(
    tmp_path, beyond_broadcasts, rows_shuffled
):
    rows = [
        {"last_seen_at": ago(40), "is_active": False},
        {},
        *[{"last_seen_at": ago(40)}] * 98,
    ]
    warehouse = make_warehouse(tmp_path, job_postings=rows)
    fetched = make_df(JOB_POSTINGS, [{}]).withColumnRenamed("posted_at", "fetched_at")
    shuffled_before = rows_shuffled("description_raw")
    changes = maintenance.expire_stale_postings(warehouse, fetched, NOW)

    postings = warehouse.read(JOB_POSTINGS)
    assert (changes.count(), postings.count()) == (99, 100)
    assert collect_mapping(postings.filter("is_active"), "job_id", "last_seen_at") == {
        "j1": ago(1),
        "j2": None,
    }
    assert 0 < rows_shuffled("description_raw") - shuffled_before <= 2


def test_update_shuffles_only_matching_postings(
    tmp_path, beyond_broadcasts, rows_shuffled
):
    warehouse = make_warehouse(tmp_path, job_postings=[{"title_family": "HR"}] * 100)
    shuffled_before = rows_shuffled("description_raw")
    updates = make_df(JOB_POSTINGS, [{"title_family": "Sales"}, {}, {"job_id": "gone"}])
    update_postings(warehouse, updates, ["title_family"])

    assert values(warehouse.read(JOB_POSTINGS), "title_family") == [
        None,
        *["HR"] * 98,
        "Sales",
    ]
    assert 0 < rows_shuffled("description_raw") - shuffled_before <= 4


def test_retagging_shuffles_only_changed_tags(
    tmp_path, beyond_broadcasts, rows_shuffled
):
    correct_tags = {f"j{n}": "Go SQL" for n in range(1, 101)}
    warehouse = make_warehouse(
        tmp_path,
        job_postings=[{"description_raw": "Go and SQL."}] * len(correct_tags),
        job_skills=tags(**correct_tags | {"j1": "Go Perl", "gone": "Go"}),
        skill_aliases=aliases({"Go": ["go"], "SQL": ["sql"]}),
    )
    shuffled_before = rows_shuffled("skill_name")
    changes = maintenance.retag_postings(warehouse)

    assert collect_sorted_tuples(changes, "job_id", "skill_name", "change") == [
        ("gone", "Go", "removed"),
        ("j1", "Perl", "removed"),
        ("j1", "SQL", "added"),
    ]
    expected = collect_sorted_tuples(
        make_df(JOB_SKILLS, tags(**correct_tags)), "job_id", "skill_name"
    )
    assert (
        collect_sorted_tuples(warehouse.read(JOB_SKILLS), "job_id", "skill_name")
        == expected
    )
    assert 0 < rows_shuffled("skill_name") - shuffled_before < 20


@pytest.mark.parametrize("words", [1, joins.FILTER_WORDS])
def test_bloom_filter_split_preserves_all_rows_even_when_saturated(monkeypatch, words):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    keys = [None, 0, *range(500)]
    lookup_keys = [None, *range(0, 900, 9)]
    candidates, unmatched = joins.split_by_bloom_filter(
        make_column_df("int", keys), make_column_df("int", lookup_keys), ["value"]
    )

    assert values(candidates.union(unmatched), "value") == keys
    assert not set(values(unmatched, "value")) & set(lookup_keys)

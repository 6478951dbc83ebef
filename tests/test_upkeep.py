"""Tests for jobs that modify stored data: rollups, reclassification and maintenance."""

import json
import uuid
from datetime import timedelta

import pytest

from hirelake.operators import classification, trends
from hirelake.operators.skills import with_skills
from hirelake.plans import maintenance, reclassify, rollups
from hirelake.sources.tables import (
    CLASSIFIER_REPLIES,
    COMPANY_SIGNALS,
    JOB_POSTINGS,
    JOB_SKILLS,
    RAW_POSTINGS,
    SKILL_TRENDS,
)
from tests.builders import (
    NOW,
    TODAY,
    ago,
    aliases,
    make_df,
    tags,
    title_rules,
    make_warehouse,
)
from tests.comparing import collect_mapping, collect_sorted_tuples, values


def day(days_ago):
    return TODAY - timedelta(days_ago)


def test_window_starts_at_midnight_and_has_no_upper_bound():
    timestamps = [ago(7.5), ago(7.5, seconds=1), ago(-3), ago(1), ago(1), None]
    postings = make_df(JOB_POSTINGS, [{"posted_at": ts} for ts in timestamps])
    skills = make_df(JOB_SKILLS, tags(j1="SQL", j2="SQL", j3="Go", j6="SQL"))

    demand = trends.compute_skill_demand(with_skills(postings, skills), [TODAY], [7])
    assert collect_mapping(demand, "skill_name", "posting_share") == {
        "SQL": 0.25,
        "Go": 0.25,
    }


def test_mom_and_yoy_changes_use_nearest_snapshot():
    ages = {
        "young": [19],
        "first": [20],
        "last": [40, 395],
        "old": [41, 396],
        "tie": [35, 25, 25],
    }
    history = [
        {
            "skill_name": skill,
            "location_country": "US",
            "period": day(age),
            "posting_share": n / 8,
        }
        for skill, snapshot_ages in ages.items()
        for n, age in enumerate(snapshot_ages, 1)
    ]
    tagged = with_skills(
        make_df(JOB_POSTINGS, [{}]), make_df(JOB_SKILLS, tags(j1=" ".join(ages)))
    )
    demand = trends.compute_skill_demand(tagged, [TODAY], [30])
    changes = trends.with_share_changes(demand, make_df(SKILL_TRENDS, history), [TODAY])

    assert collect_sorted_tuples(changes, "skill_name", "mom_change", "yoy_change") == [
        ("first", 0.875, None),
        ("last", 0.875, 0.75),
        ("old", None, None),
        ("tie", 0.75, None),
        ("young", None, None),
    ]


@pytest.fixture
def warehouse(tmp_path):
    return make_warehouse(
        tmp_path,
        job_postings=[{"company_id": "c1", "ingested_at": NOW, "posted_at": ago(3)}],
        job_skills=tags(j1="SQL"),
        companies=[{}],
        skill_trends=[{"period": day(2)}, {"skill_name": "Outdated"}],
        company_signals=[{"period": day(2)}],
        classifier_replies=[
            {"job_ids": ["j1"], "reply": None},
            {"job_ids": ["j1"], "reply": make_classifier_reply(j1="Sales")},
        ],
    )


def test_refresh_overwrites_partition_even_with_empty_result(
    warehouse, stopped_after_writing
):
    with stopped_after_writing(SKILL_TRENDS):
        rollups.refresh_rollups(warehouse, TODAY)
    row_counts = rollups.refresh_rollups(warehouse, TODAY)
    assert collect_sorted_tuples(row_counts) == [
        ("company_signals", 3),
        ("skill_trends", 4),
    ]
    assert values(warehouse.read(SKILL_TRENDS), "period") == [day(2), *[TODAY] * 4]

    rollups.refresh_rollups(warehouse, TODAY, ingested_before=NOW)
    for table in (SKILL_TRENDS, COMPANY_SIGNALS):
        assert values(warehouse.read(table), "period") == [day(2)]


def test_backfill_adds_only_missing_days_and_is_idempotent(
    warehouse, stopped_after_writing
):
    with stopped_after_writing(SKILL_TRENDS):
        rollups.backfill_skill_trends(warehouse, day(4), day(1), NOW)
    added = rollups.backfill_skill_trends(warehouse, day(4), day(1), NOW)

    assert values(added, "period") == [day(3)] * 4 + [day(1)] * 4
    assert rollups.backfill_skill_trends(warehouse, day(4), day(1), NOW).isEmpty()
    assert len(set(values(warehouse.read(SKILL_TRENDS), "trend_id"))) == 10


def test_salary_summaries_are_refreshed_per_month(tmp_path):
    rows = [{"posted_at": ts, "salary_min": 50_000} for ts in (ago(1), ago(40))]
    warehouse = make_warehouse(tmp_path, job_postings=rows)
    march, february = (day(age).replace(day=1) for age in (1, 40))

    assert values(rollups.refresh_salary_summaries(warehouse, [february]), "day") == [
        day(40)
    ]
    assert values(rollups.refresh_salary_summaries(warehouse, [march]), "day") == [
        day(40),
        day(1),
    ]


def make_classifier_reply(**family_by_job):
    return json.dumps(
        [{"id": job, "family": family} for job, family in family_by_job.items()]
    )


def test_classifier_replies_are_parsed_strictly():
    # Synthetic model replies, including malformed ones.
    replies = [
        ("a b c", f"\n```json\n{make_classifier_reply(a='HR', b='hr', z='HR')}\n``` "),
        ("d", '[{"id": "d", "family": "HR"}, {"id": "d", "family": "Sales"}]'),
        ("e", '[{"id": "e", "family": "HR"}, {"id": "e"}]'),
        ("f", '[{"id": "f", "family": "HR"}, {"family": "HR"}]'),
        ("f", '[{"id": "f", "family": "HR"}, 3]'),
        ("f", '[{"id": "f", "family": "HR"}, null]'),
        ("f", '{"id": "f", "family": "HR"}'),
        ("f", make_classifier_reply(f="HR")[:-1]),
        ("f", f"{make_classifier_reply(f='HR')} I hope this helps."),
        ("f", "[]"),
        ("a b", make_classifier_reply(a="Design", b="Design")),
        ("g", f"```json {make_classifier_reply(g='HR')}"),
    ]
    replies_df = make_df(
        CLASSIFIER_REPLIES,
        [{"job_ids": ids.split(), "reply": text} for ids, text in replies],
    )
    replies_df = replies_df.union(replies_df)

    labels = collect_mapping(
        classification.extract_reply_labels(replies_df), "job_id", "title_family"
    )
    valid_labels = {"a": "HR", "b": "Design", "d": "Sales", "g": "HR"}
    assert labels == valid_labels | dict.fromkeys("cef", "Other")
    assert values(classification.failed_batches(replies_df), "batch_id") == [
        4,
        5,
        6,
        7,
        8,
        9,
    ]


def test_each_title_is_sent_once_and_failures_default_to_other(tmp_path):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def fake_model(request):
        (calls_dir / uuid.uuid4().hex).write_text(
            json.dumps([entry["id"] for entry in request])
        )
        if len(request) < 25:
            raise TimeoutError("a made-up outage")
        return json.dumps([{"id": entry["id"], "family": "HR"} for entry in request])

    rows = [{"ingested_at": ago(n)} for n in range(60)] + [{"title_family": "Sales"}]
    warehouse = make_warehouse(
        tmp_path, job_postings=rows, classifier_replies=[{"job_ids": []}]
    )
    replies = reclassify.request_labels(warehouse, fake_model, NOW)
    label_counts = classification.count_labels_by_family(
        classification.extract_reply_labels(replies)
    )

    assert collect_sorted_tuples(label_counts) == [("HR", 50, 1), ("Other", 10, 2)]
    assert values(replies, "batch_id") == [2, 3, 4]
    ids = [f"j{n}" for n in range(1, 61)]
    assert sorted(json.loads(path.read_text()) for path in calls_dir.iterdir()) == [
        ids[:25],
        ids[25:50],
        ids[50:],
    ]
    latest_unclassified = classification.select_unclassified(
        warehouse.read(JOB_POSTINGS), limit=2
    )
    assert values(latest_unclassified, "job_id") == ids[:2]


def test_replies_are_persisted_incrementally_except_in_dry_run(tmp_path):
    def fake_model(request):
        return json.dumps([{"id": entry["id"], "family": "HR"} for entry in request])

    warehouse = make_warehouse(tmp_path, job_postings=[{}] * 7)
    dry_run_replies = reclassify.request_labels(
        warehouse, fake_model, NOW, dry_run=True
    )
    preview = reclassify.reclassify_titles(
        warehouse, NOW, dry_run=True, unstored=dry_run_replies
    )
    assert (collect_sorted_tuples(preview.tally), warehouse.version) == (
        [("HR", 7, 1)],
        1,
    )

    reclassify.request_labels(
        warehouse, fake_model, NOW, limit=5, batch_size=1, concurrency=1
    )
    assert len(warehouse.folders(CLASSIFIER_REPLIES)) == 2
    resumed_replies = reclassify.request_labels(warehouse, fake_model, NOW, resume=True)
    assert collect_sorted_tuples(resumed_replies, "batch_id", "job_ids") == [
        (6, ["j6", "j7"])
    ]


def test_reclassify_supports_dry_run_recovers_from_crash_and_refreshes_rollups(
    warehouse, stopped_after_writing
):
    preview = reclassify.reclassify_titles(warehouse, NOW, dry_run=True)
    assert (collect_sorted_tuples(preview.tally), preview.failed_batches) == (
        [("Sales", 1, 1)],
        1,
    )
    with stopped_after_writing(JOB_POSTINGS):
        reclassify.reclassify_titles(warehouse, NOW)
    assert warehouse.version == 1

    reclassify.reclassify_titles(warehouse, NOW)
    assert values(warehouse.read(JOB_POSTINGS), "title_family") == ["Sales"]
    assert (
        values(warehouse.read_partitions(SKILL_TRENDS, [TODAY]), "title_family")
        == ["Sales"] * 4
    )


def test_retagging_removes_only_rule_based_tags(tmp_path):
    methods = {
        "SQL": "rule_based",
        "Old": "rule_based",
        "Edited": "manual",
        "Unsure": None,
    }
    warehouse = make_warehouse(
        tmp_path,
        job_postings=[{"description_raw": "SQL, ideally Rust"}],
        job_skills=[
            {**tags(j1=skill)[0], "extraction_method": method}
            for skill, method in methods.items()
        ],
        skill_aliases=aliases({"SQL": ["sql"], "Rust": ["Rust"]}),
    )
    changes = maintenance.retag_postings(warehouse)

    assert collect_mapping(changes, "skill_name", "change") == {
        "Rust": "added",
        "Old": "removed",
    }
    scores = collect_mapping(
        warehouse.read(JOB_SKILLS), "skill_name", "confidence_score"
    )
    assert scores == {"SQL": None, "Edited": None, "Unsure": None, "Rust": 0.85}
    assert maintenance.retag_postings(warehouse).isEmpty()


def test_title_rules_preserve_family_of_unmatched_postings(tmp_path):
    rows = [{"title_raw": "COOK", "title_normalized": ""}, {"title_family": "Sales"}]
    warehouse = make_warehouse(
        tmp_path, job_postings=rows, title_rules=title_rules({"cook": "HR"})
    )

    assert collect_sorted_tuples(maintenance.reapply_title_rules(warehouse)) == [
        ("j1", None, "HR", "cook")
    ]
    assert values(warehouse.read(JOB_POSTINGS), "title_family") == ["HR", "Sales"]
    assert maintenance.reapply_title_rules(warehouse).isEmpty()


def test_stale_postings_expire_and_refetched_postings_reactivate(tmp_path):
    rows = [
        {"last_seen_at": ago(99), "is_active": False},
        {"last_seen_at": ago(30, seconds=1)},
        {"last_seen_at": ago(30)},
        {"last_seen_at": None, "is_active": None},
    ]
    warehouse = make_warehouse(tmp_path, job_postings=rows)
    fetched = make_df(RAW_POSTINGS, [{}])

    assert collect_sorted_tuples(
        maintenance.expire_stale_postings(warehouse, fetched, NOW)
    ) == [
        ("j1", False, True, NOW),
        ("j2", True, False, ago(30, seconds=1)),
    ]
    active_flags = collect_mapping(warehouse.read(JOB_POSTINGS), "job_id", "is_active")
    assert active_flags == {"j1": True, "j2": False, "j3": True, "j4": None}
    assert maintenance.expire_stale_postings(warehouse, fetched, NOW).isEmpty()

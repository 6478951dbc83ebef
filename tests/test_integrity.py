"""Tests for warehouse integrity checks and merging duplicate companies."""

from pathlib import Path

from hirelake.operators.duplicates import fingerprint_postings
from hirelake.plans.mergers import merge_duplicate_companies
from hirelake.queries.monitoring import check_warehouse
from hirelake.sources.tables import (
    COMPANIES,
    COMPANY_SIGNALS,
    COUNTRY_HINTS,
    JOB_POSTINGS,
)
from tests.builders import NOW, aliases, exports, make_df, tags, make_warehouse
from tests.comparing import collect_sorted_tuples, values

# The SHA-256 of "c1|cook|zürich|2026-03-30" and of "unknown|||2026-01-01".
COOK_HASH = "ce6ee32ea13166e6ec08cf90c157a7bd1cebd74c592bbd4cbad5bc1147b90e06"
BLANK_HASH = "0aafed0bf4dabd9d210cacfd3c00a4725a17c90db0331d7c4eea125d6118bcec"
COOK = {
    "title_raw": "Cook - Remote",
    "title_normalized": "Cook",
    "location_city": "ZÜRICH",
}


def test_content_hashes_are_pinned():
    rows = [{**COOK, "company_id": "c1"}, {"title_raw": "", "posted_at": None}]
    hashed_df = fingerprint_postings(make_df(JOB_POSTINGS, rows))
    assert collect_sorted_tuples(hashed_df, "job_id", "content_hash") == [
        ("j1", COOK_HASH),
        ("j2", BLANK_HASH),
    ]


def test_check_warehouse_counts_every_violation_type(spark, tmp_path):
    export_dir = exports(
        tmp_path,
        companies=[{"domain": "a"}, {"domain": "a"}, {"domain": "A"}, {}, {}],
        job_postings=[
            {**COOK, "company_id": "c1", "content_hash": COOK_HASH},
            {
                **COOK,
                "company_id": "gone",
                "content_hash": COOK_HASH,
                "source_id": "s1",
            },
            {"posted_at": None, "content_hash": BLANK_HASH},
            {},
        ],
        job_skills=tags(j1="SQL SQL sql", j9="SQL"),
        skill_trends=[{}, {}, {"title_family": "HR", "skill_name": "Gone"}],
        skill_aliases=aliases({"SQL": ["sql", "sequel"]}),
    )
    Path(COUNTRY_HINTS.path_in(export_dir)).unlink()

    assert collect_sorted_tuples(check_warehouse(spark, export_dir)) == [
        ("empty", "country_hints", 0, 1),
        ("empty", "skill_aliases", 2, 0),
        ("empty", "title_rules", 0, 1),
        ("orphan", "company_signals", 0, 0),
        ("orphan", "job_postings", 4, 1),
        ("orphan", "job_skills", 4, 1),
        ("repeated_key", "companies", 5, 2),
        ("repeated_key", "company_signals", 0, 0),
        ("repeated_key", "job_postings", 4, 2),
        ("repeated_key", "job_skills", 4, 2),
        ("repeated_key", "skill_trends", 3, 2),
        ("stale_hash", "job_postings", 4, 2),
        ("unknown_skill", "job_skills", 4, 1),
        ("unknown_skill", "skill_trends", 3, 1),
    ]


def test_company_merge_applies_exactly_once_despite_interruption(
    tmp_path, stopped_after_writing
):
    warehouse = make_warehouse(
        tmp_path,
        companies=[
            {"company_name": "Oven", "domain": "oven.example"},
            {
                "company_id": "c0",
                "company_name": "OVEN Ltd",
                "company_aliases": ["Mill", None],
            },
            {"company_name": "mill", "domain": "zz.example"},
            {"company_name": "Alone"},
        ],
        job_postings=[
            {**COOK, "company_id": "c3"},
            {"company_id": "c4", "content_hash": "h"},
            {},
        ],
        company_signals=[
            {"total_postings": 4},
            {"company_id": "c0", "total_postings": 6, "top_skills": ["SQL"]},
            {"company_id": "c3"},
            {"company_id": "c3", "window_days": 30, "hiring_velocity_score": 1.5},
        ],
    )
    with stopped_after_writing(COMPANY_SIGNALS):
        merge_duplicate_companies(warehouse, NOW)
    deleted_df = merge_duplicate_companies(warehouse, NOW)

    assert collect_sorted_tuples(deleted_df) == [("c0", "c1"), ("c3", "c1")]
    assert (
        merge_duplicate_companies(warehouse, NOW).isEmpty() and warehouse.version == 2
    )
    assert collect_sorted_tuples(
        warehouse.read(COMPANIES), "company_id", "company_aliases", "updated_at"
    ) == [
        ("c1", ["Mill", "OVEN Ltd", "mill"], NOW),
        ("c4", None, None),
    ]
    assert collect_sorted_tuples(
        warehouse.read(JOB_POSTINGS), "job_id", "company_id", "content_hash"
    ) == [
        ("j1", "c1", COOK_HASH),
        ("j2", "c4", "h"),
        ("j3", None, None),
    ]
    signals_df = warehouse.read(COMPANY_SIGNALS)
    assert values(signals_df, "company_id") == ["c1", "c1"]
    assert collect_sorted_tuples(signals_df, *signals_df.columns[2:7]) == [
        (30, None, None, 1.5, None),
        (90, 10, 0, 16.7, ["SQL"]),
    ]

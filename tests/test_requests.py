"""Tests for requesting reports by name with custom arguments, via the Python API and the CLI."""

import json
from uuid import UUID

import pyarrow.parquet as pq
import pytest

from hirelake.queries.requests import Request, answer
from tests.builders import TODAY, ago, exports, tags
from tests.comparing import collect_sorted_tuples, values
from tests.test_cli import run

NIL_UUID = UUID(int=0)
ANALYST_POSTING = {
    "title_family": "Data Science",
    "seniority_level": "mid",
    "company_id": "c1",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    postings = [{**ANALYST_POSTING, "salary_min": 50_000 + 1000 * n} for n in range(11)]
    postings += [
        {"location_country": "DE", "work_modality": "hybrid", "posted_at": ago(40)}
    ]
    postings += [{"source_platform": "seed", "is_active": False, "company_id": "c2"}]
    return exports(
        tmp_path_factory.mktemp("exports"),
        job_postings=postings,
        job_skills=tags(j1="SQL"),
        companies=[{}, {}],
        company_signals=[
            {"window_days": 30, "total_postings": 7, "median_salary_max": 9}
        ],
        skill_trends=[{"title_family": "HR", "skill_name": f"S{n}"} for n in range(40)],
    )


def test_invalid_requests_are_rejected_with_reason_without_blocking_others(
    spark, folder
):
    invalid_requests = {
        "no report named 'ingest_postings'": Request("ingest_postings"),
        "takes no colour": Request("market_kpis", {"colour": "red"}),
        "limit cannot be 'ten'": Request("search_postings", {"limit": "ten"}),
        "country cannot be 7": Request("company_directory", {"country": 7}),
        "window must be one of": Request("salary_benchmarks", {"window": 45}),
        "window must be between": Request("job_summary", {"window": 10**12}),
        "salary_min must be between": Request(
            "search_postings", {"salary_min": 10**20}
        ),
        "year of now must be": Request("job_summary", {"now": "0001-01-02T00:00:00"}),
        "year of cursor must be": Request(
            "page_after_cursor", {"cursor": f"0001-01-01,{NIL_UUID}"}
        ),
        "arguments must be names with values": Request("market_kpis", None),
        "not valid Unicode": Request("search_postings", {"text": "\ud800"}),
        "not found": Request("company_documents", {"company_id": "c9"}),
    }
    valid_requests = [
        Request("market_kpis", {"country": "de"}),
        Request("weekly_history", {"days": 7, "country": None}),
        Request("family_skill_briefing", {"limit": 30}),
    ]
    *rejected, kpis, history, briefing = answer(
        spark, folder, [*invalid_requests.values(), *valid_requests]
    )

    assert all(
        message in response.reason and response.rows is None
        for message, response in zip(invalid_requests, rejected)
    )
    assert collect_sorted_tuples(kpis.rows, "scope", "total_postings") == [("DE", 1)]
    assert collect_sorted_tuples(history.rows, "scope", "postings") == [
        ("GLOBAL", 11),
        ("US", 11),
    ]
    assert values(briefing.rows, "rank") == list(range(1, 31))


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        (
            ["search_postings", "work_modality=hybrid"],
            {"job_id": "j12", "total_count": 1},
        ),
        (
            [
                "search_postings",
                "salary_min=55000",
                "sort=salary_asc",
                "limit=1",
                "offset=1",
            ],
            {"job_id": "j7", "rank": 2, "total_count": 6},
        ),
        (
            ["search_postings", "skills=SQL", "posted_after=2026-03-01"],
            {"skills": ["SQL"]},
        ),
        (
            ["posting_documents", "job_id=j13"],
            {"source_platform": "seed", "is_active": False},
        ),
        (
            [
                "salary_benchmarks",
                "seniority=mid",
                "country=us",
                "company_stage=ALL",
                "window=30",
            ],
            {"sample_size": 11, "p10": 51_000, "p50": 55_000},
        ),
        (["company_directory", "name=pany 1"], {"company_id": "c1", "active_jobs": 11}),
        (["company_lookup", "name=PANY 2"], {"company_id": "c2", "total_postings": 1}),
        (
            ["company_documents", "company_id=c1", "window=30"],
            {
                "total_postings": 7,
                "salary_benchmarks": {
                    "median_min": None,
                    "median_max": 9,
                    "currency": "USD",
                },
                "trend": [{"month_start": TODAY.replace(day=1), "postings": 11}],
            },
        ),
    ],
    ids=lambda value: " ".join(value)[:30],
)
def test_cli_forwards_filters(folder, tmp_path, arguments, expected):
    run("report", folder, *arguments, "--output", tmp_path / "out")
    (row,) = pq.read_table(tmp_path / "out").to_pylist()
    assert {name: row[name] for name in expected} == expected


def test_cli_reports_unknown_ids_and_processes_request_file(folder, tmp_path, capsys):
    with pytest.raises(SystemExit, match="posting 'j99' not found"):
        run("report", folder, "posting_documents", "job_id=j99")

    requests_path = tmp_path / "requests.json"
    requests_path.write_text(
        json.dumps([{}, {"report": "market_breakdowns", "country": "de"}])
    )
    run("answer", folder, requests_path, "--output", tmp_path / "out")
    assert "request 1: there is no report" in capsys.readouterr().out
    assert sorted(pq.read_table(tmp_path / "out/2")["value"].to_pylist()) == [
        "hybrid",
        "indeed",
    ]

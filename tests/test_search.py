"""Tests for job search, pagination and posting detail records."""

import re
from uuid import UUID

import pytest

from hirelake.operators import search
from hirelake.operators.search import Cursor, Search
from hirelake.sources.tables import COMPANIES, JOB_POSTINGS, JOB_SKILLS
from tests.builders import NOW, ago, make_df, tags
from tests.comparing import collect_dicts, get_query_plan, collect_sorted_tuples

SAMPLE_ID = str(UUID(int=1))


def test_filters_narrow_results_and_empty_filters_are_ignored():
    postings_df = make_df(
        JOB_POSTINGS,
        [
            {
                "title_raw": "Cook",
                "location_city": "Portland",
                "salary_min": 50_000,
                "company_id": "c1",
            },
            {
                "description_cleaned": "We COOK.",
                "location_country": "GB",
                "posted_at": None,
            },
            {"title_family": "HR", "work_modality": "hybrid", "seniority_level": "mid"},
            {"title_raw": "Cook", "is_active": False},
            {"title_raw": "Cook", "is_active": None},
            {"title_raw": "Cook", "source_platform": "seed"},
        ],
    )
    expected = {
        Search(text="", country="", salary_min=0, skills=" , "): "j1 j2 j3",
        Search(text="c_ok"): "j1 j2",
        Search(city="PORT"): "j1",
        Search(country="gb"): "j2",
        Search(company_id="c1", salary_min=50_000): "j1",
        Search(title_family="HR", modality="hybrid", seniority="mid"): "j3",
        Search(posted_after=ago(1)): "j1 j3",
        Search(skills="SQL"): "j1 j2",
        Search(skills=" Go,SQL,Go,"): "j2",
        Search(skills="sql"): "",
    }
    skills_df = make_df(JOB_SKILLS, tags(j1="SQL", j2="SQL Go", j4="SQL"))

    assert collect_sorted_tuples(
        search.matching_postings(postings_df, skills_df, list(expected)),
        "request",
        "job_id",
    ) == [
        (request, job_id)
        for request, job_ids in enumerate(expected.values(), 1)
        for job_id in job_ids.split()
    ]


def test_cursor_pagination_returns_each_dated_posting_once():
    rows = [{"job_id": str(UUID(int=n)), "posted_at": ago(n % 2)} for n in range(7)]
    postings_df = make_df(JOB_POSTINGS, [*rows, {"posted_at": None}])
    cursor, seen_ids = Cursor(ago(-1), SAMPLE_ID), []
    while cursor:
        page = collect_dicts(
            search.paginate_after_cursor(postings_df, cursor, page_size=3).orderBy(
                "rank"
            )
        )
        seen_ids += [UUID(row["job_id"]).int for row in page]
        cursor = page[-1]["is_cursor"] and Cursor(
            page[-1]["posted_at"], page[-1]["job_id"]
        )
    assert seen_ids == [6, 4, 2, 0, 5, 3, 1]

    mid_cursor = Cursor(NOW, str(UUID(int=2)))
    filters = [
        Search(),
        Search(text="Role 7"),
        Search(text="nothing"),
        Search(skills="SQL"),
    ]
    results_df, totals = search.search_postings(
        postings_df,
        make_df(JOB_SKILLS),
        make_df(COMPANIES),
        filters,
        page_size=2,
        cursor=mid_cursor,
    )
    assert totals == [8, 1, 0, 0]
    assert collect_sorted_tuples(results_df, "rank", "job_id", "total_count") == [
        (1, str(UUID(int=0)), 8),
        (2, str(UUID(int=5)), 8),
    ]


def test_search_without_matches_returns_zero_total(spark, data_dir):
    inputs = (
        table.read(spark, data_dir) for table in (JOB_POSTINGS, JOB_SKILLS, COMPANIES)
    )
    results_df, totals = search.search_postings(
        *inputs, [Search(skills="No Such Skill")]
    )
    assert results_df.isEmpty() and totals == [0]


@pytest.mark.parametrize(
    "parts", [(None, SAMPLE_ID), ("today", SAMPLE_ID), (NOW, "12"), (NOW, None)]
)
def test_rejects_malformed_cursor(parts):
    with pytest.raises(ValueError, match="cursor"):
        Cursor(*parts)


@pytest.mark.parametrize(
    "options",
    [
        {"page_size": 0},
        {"page_size": 101},
        {"offset": -1},
        {"sort": "oldest", "cursor": Cursor(NOW, SAMPLE_ID)},
    ],
)
def test_invalid_pagination_options_fail_fast(options):
    with pytest.raises(ValueError):
        search.search_postings(None, None, None, [Search()], **options)


def test_posting_documents_handle_missing_values():
    postings_df = make_df(
        JOB_POSTINGS,
        [
            {
                "salary_min": 0,
                "work_modality": "",
                "is_active": False,
                "source_platform": "seed",
            },
            {
                "company_id": "gone",
                "salary_min": 0,
                "salary_max": 5,
                "salary_currency": "",
            },
        ],
    )
    inputs = (postings_df, make_df(COMPANIES), make_df(JOB_SKILLS, tags(j2="go SQL")))
    (minimal_doc,), (partial_doc,) = (
        collect_dicts(search.posting_documents(*inputs, job_id))
        for job_id in ("j1", "j2")
    )

    assert (minimal_doc["company"], minimal_doc["salary"], minimal_doc["skills"]) == (
        None,
        None,
        [],
    )
    assert (minimal_doc["location"]["modality"], minimal_doc["employment_type"]) == (
        "unspecified",
        "full_time",
    )
    assert partial_doc["salary"] == {
        "min": 0,
        "max": 5,
        "currency": "USD",
        "source": None,
    }
    assert (partial_doc["company"]["company_name"], partial_doc["skills"]) == (
        "",
        ["SQL", "go"],
    )


def test_filters_are_pushed_down_and_description_columns_are_pruned(spark, data_dir):
    postings_df, skills_df = (
        table.read(spark, data_dir) for table in (JOB_POSTINGS, JOB_SKILLS)
    )
    plan = get_query_plan(
        search.matching_postings(postings_df, skills_df, [Search(country="de")]).select(
            "job_id"
        )
    )

    assert "EqualTo(location_country,DE)" in plan and "description" not in plan


def test_text_search_with_skill_filter_does_not_shuffle_descriptions(
    spark, data_dir, session_settings
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    postings_df, skills_df = (
        table.read(spark, data_dir) for table in (JOB_POSTINGS, JOB_SKILLS)
    )
    matches_df = search.matching_postings(
        postings_df, skills_df, [Search(text="cook", skills="SQL")]
    )

    shuffle_inputs = re.findall(
        r"\) Exchange\n(Input .*)", get_query_plan(matches_df.select("job_id"))
    )
    assert shuffle_inputs and "description" not in "".join(shuffle_inputs)

"""Tests that loads and refreshes run each expensive step once and that optimizations preserve results."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hirelake.functions.text import collapse_space
from hirelake.operators.signals import build_company_top_lists
from hirelake.operators.skills import select_facts_with_skills, with_skills
from hirelake.plans import ingest, quarantine
from hirelake.plans.daily_counts import DAILY_COUNTS, HIRING_FACTS, update_daily_counts
from hirelake.plans.derived import add_derived_tables
from hirelake.session import checkpoint
from hirelake.sources.feeds import unreadable_responses
from hirelake.sources.tables import FEED_RESPONSES, JOB_POSTINGS, JOB_SKILLS
from tests.builders import (
    NOW,
    TODAY,
    make_column_df,
    make_df,
    response,
    tags,
    make_warehouse,
)
from tests.comparing import (
    collect_mapping,
    count_table_scans,
    collect_sorted_tuples,
    values,
)


@pytest.mark.filterwarnings("ignore::hirelake.plans.ingest.EmptyRulesWarning")
def test_response_that_yielded_records_is_not_reparsed(tmp_path, monkeypatch):
    # Synthetic job board responses. The last two are deliberately truncated, and one reuses an ID.
    jobs = [{"id": 1, "position": "Cook", "description": "SQL"}]
    bodies = [(1, jobs), (2, jobs), (3, []), (2, '[{"id'), (4, "[")]
    response_rows = [
        response("remoteok", body, response_id=response_id)
        for response_id, body in bodies
    ]
    warehouse = make_warehouse(tmp_path)
    reparsed_ids = []

    def spy_unreadable_responses(responses, boards):
        reparsed_ids.extend(values(responses, "response_id"))
        return unreadable_responses(responses, boards)

    monkeypatch.setattr(quarantine, "unreadable_responses", spy_unreadable_responses)
    ingest.load_responses(
        warehouse, make_df(FEED_RESPONSES, response_rows), NOW, "remoteok"
    )

    quarantined_df = warehouse.read(quarantine.UNREADABLE_RESPONSES)
    assert collect_sorted_tuples(quarantined_df, "response_id", "body") == bodies[3:]
    assert reparsed_ids == [2, 2, 3, 4]


@pytest.mark.parametrize("build", [update_daily_counts, add_derived_tables])
def test_daily_tables_share_one_scan_of_job_skills(
    tmp_path, session_settings, executed_plans, build
):
    session_settings({"spark.sql.maxMetadataStringLength": "1000"})
    posting_rows = [{"company_id": "c1"}, {}]
    warehouse = make_warehouse(
        tmp_path, job_postings=posting_rows, job_skills=tags(j1="Go", j2="Go")
    )
    executed_plans.clear()
    build(warehouse)

    assert count_table_scans("job_skills", executed_plans) == 1
    assert collect_mapping(warehouse.read(DAILY_COUNTS), "skill_name", "postings") == {
        None: 2,
        "Go": 2,
    }
    assert collect_sorted_tuples(
        warehouse.read(HIRING_FACTS), "company_id", "skills"
    ) == [("c1", ["Go"])]


def test_top_lists_shuffle_postings_rather_than_exploded_skills(rows_shuffled):
    skill_names = [f"skill{number:02d}" for number in range(40)]
    postings_df = make_df(JOB_POSTINGS, [{"company_id": f"c{n}"} for n in range(20)])
    skills_df = make_df(
        JOB_SKILLS, tags(**{f"j{n + 1}": " ".join(skill_names) for n in range(20)})
    )
    tagged_df = checkpoint(with_skills(postings_df, skills_df))
    shuffled_before = rows_shuffled("company_id")
    top_lists_df = checkpoint(build_company_top_lists(tagged_df, TODAY, [30]))

    assert (
        collect_sorted_tuples(top_lists_df, "top_skills", "top_roles")
        == [(skill_names[:10], [])] * 20
    )
    assert 0 < rows_shuffled("company_id") - shuffled_before <= 2 * 20


def test_duplicate_postings_merge_into_one_row_with_concatenated_skills():
    postings_df = make_df(JOB_POSTINGS, [{}, {"job_id": "j1"}, {}, {"job_id": None}])
    tagged_df = select_facts_with_skills(
        postings_df, make_df(JOB_SKILLS, tags(j1="Go SQL", j9="C")), ["is_active"]
    )

    skill_list_counts = Counter(
        tuple(sorted(row.skills)) for row in tagged_df.collect()
    )
    assert skill_list_counts == {("Go", "Go", "SQL", "SQL"): 1, (): 2}


def test_collapse_space_matches_python_split_and_join():
    rng = random.Random(3)
    characters = "ab$\\~    \n\t\x00\x1f\x85\xa0\xe9\u200b\u3000\U0001f680"
    texts = [
        "".join(rng.choices(characters, k=rng.randint(0, 20))) for _ in range(2000)
    ]
    texts += ["a \xe9" * 200_000, "a " * 200_000, " " * 200_000]
    collapsed_df = make_column_df("string", texts).withColumn(
        "value", collapse_space("value")
    )

    assert collect_sorted_tuples(collapsed_df) == [
        (n, " ".join(text.split())) for n, text in enumerate(texts)
    ]


def test_only_low_cardinality_columns_are_dictionary_encoded(tmp_path):
    warehouse = make_warehouse(tmp_path, job_postings=[{}] * 50)
    (file,) = Path(warehouse.root, JOB_POSTINGS.name).rglob("*.parquet")
    columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    dictionary_columns = {
        column["path_in_schema"] for column in columns if column["has_dictionary_page"]
    }

    assert (
        "source_platform" in dictionary_columns
        and "description_raw" not in dictionary_columns
    )

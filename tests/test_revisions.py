"""Tests for posting revision history, against a hand-computed case and a sequential reference."""

import random
from itertools import groupby, pairwise

from hirelake.plans.revisions import POSTING_REVISIONS, record_revisions
from hirelake.sources.tables import RAW_POSTINGS
from tests.builders import ago, make_df, make_warehouse
from tests.comparing import collect_sorted_tuples

SPAN_COLUMNS = (
    "source_id",
    "version",
    "first_arrival",
    "valid_from",
    "valid_to",
    "sightings",
)


def test_revisions_handle_edits_reverts_and_corrections(tmp_path):
    edits = [
        {},
        {"salary_min": 12, "source_url": "untracked"},
        {"title_raw": "cook", "salary_min": 50_000},
        {"title_raw": "Rejected", "work_modality": "sometimes"},
        {},
    ]
    defaults = {"source_id": "a", "title_raw": "Cook"}
    records = [
        {**defaults, "fetched_at": ago(9 - n), **edit} for n, edit in enumerate(edits)
    ]
    raw_df = make_df(RAW_POSTINGS, records)
    warehouse = make_warehouse(tmp_path)

    assert record_revisions(warehouse, raw_df.union(raw_df)) == 4
    changed_columns = ["salary_min", "title_raw"]
    assert collect_sorted_tuples(
        warehouse.read(POSTING_REVISIONS),
        *SPAN_COLUMNS,
        "changed_columns",
        *changed_columns,
    ) == [
        ("a", 1, 1, ago(9), ago(7), 2, [], None, "Cook"),
        ("a", 2, 3, ago(7), ago(5), 1, changed_columns, 50_000, "cook"),
        ("a", 3, 5, ago(5), None, 1, changed_columns, None, "Cook"),
    ]
    assert (record_revisions(warehouse, raw_df), warehouse.version) == (0, 2)


def test_overlapping_out_of_order_batches_match_sequential_reference(
    tmp_path, stopped_after_writing
):
    rng = random.Random(1)
    records = [
        {
            "arrival": arrival,
            "source_id": "hot" if arrival % 2 else f"s{rng.randrange(90)}",
            "fetched_at": ago(rng.randrange(70)),
            "title_raw": rng.choice(["Cook", "Cook", "Baker"]),
        }
        for arrival in range(600)
    ]
    expected = []
    records.sort(
        key=lambda record: (
            record["source_id"],
            record["fetched_at"],
            record["arrival"],
        )
    )
    for source_id, posting_records in groupby(
        records, lambda record: record["source_id"]
    ):
        runs = [
            list(run)
            for _, run in groupby(posting_records, lambda record: record["title_raw"])
        ]
        for version, (run, next_run) in enumerate(pairwise([*runs, [{}]]), 1):
            span = (
                run[0]["arrival"],
                run[0]["fetched_at"],
                next_run[0].get("fetched_at"),
            )
            expected.append((source_id, version, *span, len(run), run[0]["title_raw"]))

    warehouse = make_warehouse(tmp_path)
    raw_df = make_df(RAW_POSTINGS, records)
    record_revisions(warehouse, raw_df.filter("arrival >= 100"))
    with stopped_after_writing(POSTING_REVISIONS):
        record_revisions(warehouse, raw_df.filter("arrival < 150"))

    assert record_revisions(warehouse, raw_df.filter("arrival < 150")) == 100
    assert (
        collect_sorted_tuples(
            warehouse.read(POSTING_REVISIONS), *SPAN_COLUMNS, "title_raw"
        )
        == expected
    )

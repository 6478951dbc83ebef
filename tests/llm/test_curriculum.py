"""Test curriculum planning against iterative budget redistribution and numerical integration.

All documents are synthetic.
"""

import random
from collections import Counter
from itertools import accumulate, cycle

import numpy as np
import pytest

from hirelake.llm import queries
from hirelake.llm.curriculum import (
    TrainingBudget,
    materialize_curriculum,
    plan_curriculum,
    compute_document_sizes,
)
from hirelake.sources.tables import Table
from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    DOCUMENTS,
    export_table,
    make_df_with_colliding_columns,
    split_words,
)

SCHEDULES = Table("schedules", "source string, schedule array<double>")
SCHEDULE_WEIGHTS = {
    "early": [4, 0],
    "steady": [1, 1, 1],
    "paused": [3, 0, 0, 3],
    None: [0, 0, 1, 5],
}


def corpus(sources, seed=1):
    rng = random.Random(seed)
    return [
        {"doc_id": n, "source": source, "text": f"w{n} " * rng.randint(1, 30)}
        for n, source in enumerate(sources)
    ]


def run_curriculum_planner(rows, schedules, budget=TrainingBudget(), partitions=3):
    docs_df = make_df_with_colliding_columns(DOCUMENTS, rows).repartition(partitions)
    schedule_rows = [
        {"source": source, "schedule": weights} for source, weights in schedules
    ]
    return plan_curriculum(
        compute_document_sizes(docs_df), make_df(SCHEDULES, schedule_rows), budget
    )


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, remaining, targets = (
        dict(zip(names, cycle([5, 2, 1]))),
        1.5 * sum(sizes.values()),
        {},
    )
    while True:
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (
            over_cap := [name for name in shares if shares[name] > 2 * sizes[name]]
        ):
            return targets | shares
        for name in over_cap:
            targets[name], remaining = 2 * sizes[name], remaining - 2 * sizes[name]
            del weights[name]


@pytest.fixture(scope="module")
def rows():
    return corpus(list(SCHEDULE_WEIGHTS) * 300)


@pytest.fixture(scope="module")
def mix(rows):
    return run_curriculum_planner(rows, SCHEDULE_WEIGHTS.items())


def test_targets_are_redistributed_and_met_on_edge_case_rows(spark, tmp_path):
    rows = corpus(["b"] * 200 + ["a", "B", "", "ｚ", "😀", None] * 12 + ["A"])
    rows += [
        {"doc_id": 900, "source": "void"},
        {"doc_id": 901, "source": "b", "text": " \n"},
    ]
    rows += [{"source": "a", "text": "long " * 4000}, rows[0], rows[0]]
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        sizes[row["source"]] += len(split_words(row.get("text")))
    targets = reference_targets(sizes)
    source_by_doc_id = {row.get("doc_id"): row["source"] for row in rows}
    result = collect_dicts(
        queries.mixed_documents(spark, export_table(tmp_path, DOCUMENTS, rows))
    )

    assert Counter((row["doc_id"], row["size"]) for row in result) == Counter(
        (row.get("doc_id"), len(split_words(row.get("text")))) for row in rows
    )
    for row in result:
        source = source_by_doc_id[row["doc_id"]]
        sampled_words[source] += row["taken"]
        assert row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(targets[source])
        assert 0 <= row["taken"] <= 2 * row["size"]
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)


def test_positions_invert_numerically_integrated_demand(mix):
    grid = np.linspace(0, 1, 120_001)
    targets = dict(collect_sorted_tuples(mix.documents, "source", "target"))
    readings = sorted(
        collect_dicts(mix.readings), key=lambda reading: reading["offset"]
    )
    for source, schedule in SCHEDULE_WEIGHTS.items():
        weights = np.interp(grid, np.linspace(0, 1, len(schedule)), schedule)
        cumulative_demand = np.cumsum(weights) / weights.sum() * targets[source]
        source_readings = [
            reading for reading in readings if reading["source"] == source
        ]
        word_counts = np.array([reading["words"] for reading in source_readings])

        demand_at_positions = np.interp(
            [reading["position"] for reading in source_readings],
            grid,
            cumulative_demand,
        )
        assert demand_at_positions == pytest.approx(
            np.cumsum(word_counts) - word_counts / 2, abs=0.5
        )


def test_offsets_are_contiguous_and_repeats_are_one_epoch_apart(rows, mix):
    ordered_rows = collect_dicts(
        materialize_curriculum(
            make_df_with_colliding_columns(DOCUMENTS, rows), mix.readings
        )
    )
    word_counts, positions = (
        [row[name] for row in ordered_rows] for name in ("words", "position")
    )
    early_ids = [row["doc_id"] for row in ordered_rows if row["source"] == "early"]

    assert [row["offset"] for row in ordered_rows] == [0, *accumulate(word_counts)][:-1]
    assert positions == sorted(positions)
    for row in ordered_rows:
        full_text = rows[row["doc_id"]]["text"]
        assert split_words(row["text"]) == split_words(full_text)[: row["words"]]
        assert (row["text"] == full_text) == (
            row["words"] == len(split_words(full_text))
        )
    assert (
        len(set(early_ids[:300])) == 300
        and early_ids[300:] == early_ids[: len(early_ids) - 300] != []
    )


def test_texts_are_truncated_to_planned_word_count_with_duplicate_or_null_ids():
    rows = [{"doc_id": 1, "source": "a", "text": " one\ttwo\n\nthr\u00a0ee four "}]
    rows += [{"doc_id": 1, "source": "b", "text": "w x y z"}]
    rows += [{"source": None, "text": text} for text in ("a", "b b b", "c c c c", None)]
    mix = run_curriculum_planner(
        rows, [("a", [1, 1]), ("b", [1, 1]), (None, [2, 2])], TrainingBudget(share=1.75)
    )
    ordered_rows = collect_dicts(
        materialize_curriculum(
            make_df_with_colliding_columns(DOCUMENTS, rows), mix.readings
        )
    )

    def get_texts(source):
        return [row["text"] for row in ordered_rows if row["source"] == source]

    assert get_texts("a") == [rows[0]["text"], " one\ttwo\n\nthr\u00a0ee"]
    assert get_texts("b") == ["w x y z", "w x y"]
    assert sorted(get_texts(None)[:3]) == ["a", "b b b", "c c c c"]
    assert sum(len(split_words(text)) for text in get_texts(None)) == 14


def test_plan_is_independent_of_partitioning_and_changes_with_seed(rows, mix):
    repartitioned_mix = run_curriculum_planner(
        rows[::-1], SCHEDULE_WEIGHTS.items(), partitions=7
    )
    reseeded_mix = run_curriculum_planner(
        rows, SCHEDULE_WEIGHTS.items(), TrainingBudget(seed=1)
    )

    assert_same_rows(repartitioned_mix.readings.drop("row"), mix.readings.drop("row"))
    assert collect_sorted_tuples(
        reseeded_mix.readings, "offset", "doc_id"
    ) != collect_sorted_tuples(mix.readings, "offset", "doc_id")


def test_unweighted_sources_are_excluded_regardless_of_budget():
    rows = [
        {"doc_id": n, "source": source, "text": "x y"}
        for n, source in enumerate("abcd")
    ]
    mix = run_curriculum_planner(
        rows, [("a", [1, 1]), ("b", [1, 1]), ("c", [0, 0])], TrainingBudget(share=9)
    )

    assert collect_sorted_tuples(
        mix.readings, "offset", "source", "epoch", "position"
    ) == [
        (0, "a", 0, 0.25),
        (2, "b", 0, 0.25),
        (4, "a", 1, 0.75),
        (6, "b", 1, 0.75),
    ]


@pytest.mark.parametrize(
    "shapes", [[[1]], [[1, -1]], [[1, None]], [None], [[1, 1], [2, 2]]]
)
def test_rejects_invalid_schedules(shapes):
    with pytest.raises(ValueError, match="one schedule"):
        run_curriculum_planner(corpus("a"), [("a", schedule) for schedule in shapes])


def test_empty_table_returns_empty_mix(spark, tmp_path):
    assert queries.mixed_documents(
        spark, export_table(tmp_path, DOCUMENTS, [])
    ).isEmpty()

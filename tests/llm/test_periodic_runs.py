"""Test periodic run detection against a brute-force reference. All texts are synthetic."""

import hashlib
import random
import time
from itertools import groupby, product

import numpy as np
import pytest

from hirelake.llm.batches import lengths_to_offsets
from hirelake.llm.periodic_runs import find_runs, periodic_runs
from hirelake.llm.queries import periodic_run_report
from hirelake.llm.suffix_index import WaveletTree
from tests.comparing import collect_dicts, get_query_plan, collect_sorted_tuples
from tests.llm.corpus import (
    DOCUMENTS,
    documents,
    prose,
    make_df_with_colliding_columns,
    split_words,
)


def plain_runs(words, shortest=12):
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            group_size = len(list(group))
            if is_match and group_size + period >= max(shortest, 2 * period):
                periods.setdefault((start, group_size + period), period)
            start += group_size
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def reference_report(words):
    runs = plain_runs(words)
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    longest_run = max(runs, key=lambda run: run[1], default=None)
    texts = (
        "".join(f"{start},{length},{period}\n" for start, length, period in runs),
        " ".join(word for i, word in enumerate(words) if i not in dropped_positions),
    )
    return (
        len(runs),
        *(
            (*longest_run, 1000 * longest_run[1] // longest_run[2])
            if runs
            else [None] * 4
        ),
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )


def runs_of(sequences, shortest):
    codes = np.array([code for sequence in sequences for code in sequence], np.int32)
    runs_by_sequence = [[] for _ in sequences]
    for seq_index, *run in zip(
        *find_runs(codes, lengths_to_offsets(list(map(len, sequences))), shortest)
    ):
        runs_by_sequence[seq_index].append(tuple(run))
    return runs_by_sequence


def fibonacci_word(length):
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def make_nested_repeats(rng, depth):
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 3))
    unit = make_nested_repeats(rng, depth - 1)
    parts = [
        (unit * 9)[rng.randrange(len(unit)) : rng.randint(1, 6 * len(unit))]
        for _ in "ab"
    ]
    return [*parts[0], *rng.choices(range(3), k=rng.randint(0, 1)), *parts[1]] or unit


def test_range_successor_matches_brute_force():
    rng = np.random.default_rng(1)
    values = rng.integers(64, size=200)
    (starts, ends), lower_bounds = np.sort(
        rng.integers(201, size=(2, 999)), 0
    ), rng.integers(99, size=999)

    assert WaveletTree(values).successor(starts, ends, lower_bounds).tolist() == [
        min((value for value in values[start:end] if value >= bound), default=-1)
        for start, end, bound in zip(starts, ends, lower_bounds)
    ]


@pytest.mark.parametrize("shortest", [2, 5, 12])
def test_short_binary_sequences_match_brute_force(shortest):
    sequences = [(), *product((0, 1), repeat=13), (), (0,)]
    assert runs_of(sequences, shortest) == [
        plain_runs(seq, shortest) for seq in sequences
    ]


@pytest.mark.parametrize("shortest", [2, 12, 13, 29])
def test_nested_and_adjacent_repeats_match_brute_force(shortest):
    rng = random.Random(shortest)
    sequences = [make_nested_repeats(rng, rng.randint(1, 3))[:300] for _ in range(400)]
    sequences += [fibonacci_word(700), [bin(n).count("1") % 2 for n in range(512)]]
    sequences += [
        ([0, 1] * 60 + [0]) * 2,
        ([0] * 70 + [1]) * 3,
        [0] * 90 + [1] + [0] * 200,
    ]
    assert runs_of(sequences, shortest) == [
        plain_runs(seq, shortest) for seq in sequences
    ]


def test_long_run_followed_by_short_run_at_end_of_batch():
    rng = random.Random(0)
    sequences = [
        [0] * 500 + [1] + [0] * 20,
        [0] * 20 + [1] + [0] * 500,
        [0, 1] * 200 + [1, 0] * 20,
    ]
    sequences += [make_nested_repeats(rng, 3)[:300] for _ in range(200)]
    assert [runs_of([seq], 12)[0] for seq in sequences] == list(
        map(plain_runs, sequences)
    )


@pytest.mark.parametrize(
    "sequence",
    [[0] * 200_000, fibonacci_word(200_000), ([0, 1] * 50_000 + [0]) * 2],
    ids=["one word", "fibonacci", "pyramid"],
)
def test_highly_repetitive_input_takes_near_linear_time(sequence):
    start_time = time.process_time()
    (runs,) = runs_of([sequence], 12)

    assert max(length for _, length, _ in runs) > 120_000
    assert time.process_time() - start_time < 20


def test_run_collapses_to_first_period():
    docs_df = make_df_with_colliding_columns(
        DOCUMENTS, documents(["So:\n" + "and  on\tit goes " * 3 + "and so forth"])
    )
    assert collect_dicts(
        docs_df.select(periodic_runs("text").alias("found")).select("found.*")
    ) == [
        {
            "runs": [{"start": 1, "length": 13, "period": 4}],
            "collapsed": "So: and on it goes so forth",
        }
    ]


def test_report_handles_edge_case_rows_without_shuffle():
    tied_runs_text = "a " * 12 + "b c " * 6
    texts = [None, "", " \n\v", "x " * 11, "x " * 12, tied_runs_text, "é\xa0😀 É " * 7]
    texts.append(f"{prose(1, 700)} " * 2)
    rows = [{"text": tied_runs_text}, *documents(texts), documents(texts)[-1]]
    report_df = periodic_run_report(make_df_with_colliding_columns(DOCUMENTS, rows))

    assert collect_sorted_tuples(report_df) == [
        (row.get("doc_id"), *reference_report(split_words(row["text"]))) for row in rows
    ]
    assert "Exchange" not in get_query_plan(report_df)
    assert periodic_run_report(make_df_with_colliding_columns(DOCUMENTS, [])).isEmpty()

"""Test hard negative mining against brute-force pairwise scoring. All vectors are synthetic."""

import math
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake.llm.anchor_tree import score_with_pruning, minimum_spanning_tree
from hirelake.llm.hard_negatives import (
    MiningConfig,
    quantize_labelled_embeddings,
    mine_hard_negatives,
)
from hirelake.sources.tables import Table
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import EMBEDDINGS, make_df_with_colliding_columns

LABELLED_EMBEDDINGS = Table("embeddings", f"{EMBEDDINGS.ddl}, label int")


def run_hard_negative_mining(rows, config=MiningConfig()):
    records = [dict(zip(("vec_id", "label", "embedding"), row)) for row in rows]
    vectors_df = quantize_labelled_embeddings(
        make_df_with_colliding_columns(LABELLED_EMBEDDINGS, records), scale=4
    )
    return collect_sorted_tuples(
        mine_hard_negatives(vectors_df, F.col("id") % 5 == 0, config)
    )


def reference_hard_negatives(rows):
    vectors = {
        vec_id: (label, [math.floor(4 * x) for x in embedding])
        for vec_id, label, embedding in rows
    }
    triplets = []
    for anchor_id, (anchor_label, anchor_vector) in vectors.items():
        ranking = sorted(
            (
                -sum(a * b for a, b in zip(anchor_vector, vector)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, (label, vector) in vectors.items()
            if vec_id != anchor_id and anchor_id % 5 == 0
        )
        for positive_score, positive_id in [
            (-score, vec_id) for score, vec_id, same_label in ranking if same_label
        ][:5]:
            negatives = [
                (vec_id, positive_score, -score)
                for score, vec_id, same_label in ranking
                if not same_label
                and 50 * positive_score <= -100 * score <= 95 * positive_score
            ]
            triplets += [
                (anchor_id, positive_id, rank, *row)
                for rank, row in enumerate(negatives[:3], 1)
            ]
    return sorted(triplets)


@pytest.mark.parametrize(
    "mining", [MiningConfig(), MiningConfig(block_anchors=16, shard_components=400)]
)
def test_triplets_match_brute_force_for_any_block_size(mining):
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.choice([0, 0, 0, 1, 2, n // 2]),
            [rng.randint(-16, 16) / 8 for _ in range(4)],
        )
        for n in range(-20, 280)
    ]
    rows += [(n, n % 2, [1.0, 0.5, 0.0, 0.0]) for n in range(300, 400)]
    rows += [(400, 0, []), (405, 1, [2.0]), (410, 2, [0.5] * 7), rows[0], rows[21]]
    invalid_rows = [
        (500, None, [1.0]),
        (505, 0, None),
        (510, 0, [None]),
        (None, 0, [9.0]),
    ]
    invalid_rows += [(515, 0, [math.nan]), (520, 1, [1.0, -math.inf])]

    assert (
        run_hard_negative_mining(rows + invalid_rows, mining)
        == reference_hard_negatives(rows)
        != []
    )


def test_score_window_bounds_are_inclusive():
    rows = [(0, 0, [0.25]), (1, 0, [25.0])]
    rows += [(n, 1, [score / 4]) for n, score in ((2, 49), (3, 50), (4, 95), (6, 96))]
    assert run_hard_negative_mining(rows) == [
        (0, 1, 1, 4, 100, 95),
        (0, 1, 2, 3, 100, 50),
    ]


@pytest.mark.parametrize("rows", [[], [(0, 1, [1.0]), (1, 1, [1.0])], [(1, 1, [1.0])]])
def test_returns_no_rows_without_anchors_or_negatives(rows):
    assert run_hard_negative_mining(rows) == []


def test_minimum_spanning_tree_weight_matches_kruskal():
    points = np.random.default_rng(1).integers(-9, 9, (60, 3))
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    components, total = np.arange(60), 0
    for a, b in zip(
        *np.unravel_index(np.argsort(distances, axis=None), distances.shape)
    ):
        if components[a] != components[b]:
            components[components == components[b]], total = (
                components[a],
                total + distances[a, b],
            )

    assert distances[
        np.arange(1, 60), minimum_spanning_tree(points)[1:]
    ].sum() == pytest.approx(total)


def test_pruning_skips_most_scores_for_clustered_anchors_without_false_negatives():
    rng = np.random.default_rng(2)
    centroids = rng.normal(0, 32, (8, 64))
    candidates = (centroids[np.arange(4000) % 8] + rng.normal(0, 2, (4000, 64))).astype(
        np.int64
    )
    anchors = candidates[:400]
    exact_scores = anchors @ candidates.T
    windows = [
        np.array([MiningConfig().window(int(row.max()))]) for row in exact_scores
    ]
    results = list(
        score_with_pruning(anchors, minimum_spanning_tree(anchors), windows, candidates)
    )

    assert sorted(anchor for anchor, _, _ in results) == list(range(400))
    assert (
        sum(len(scored_indices) for _, scored_indices, _ in results)
        < 0.3 * exact_scores.size
    )
    for anchor, scored_indices, scores in results:
        ((min_score, max_score),) = windows[anchor]
        in_window = np.flatnonzero(
            (exact_scores[anchor] >= min_score) & (exact_scores[anchor] <= max_score)
        )
        assert np.isin(in_window, scored_indices).all() and np.array_equal(
            scores, exact_scores[anchor, scored_indices]
        )


def test_traversing_deep_tree_with_leaf_at_every_level_uses_bounded_memory():
    parents = np.array([-1, *((node - 1) // 2 * 2 for node in range(1, 600))])
    anchors = np.arange(600)[:, None]
    candidates = np.arange(10_000)[:, None]
    tracemalloc.start()
    results = score_with_pruning(
        anchors, parents, [np.array([[5, 9]])] * 600, candidates
    )
    visited_count = sum(1 for _ in results)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert visited_count == 600 and peak_bytes < 30 * candidates.nbytes


@pytest.mark.parametrize("bits", [9, 10, 11, 12, 24, 25, 26, 29])
def test_scores_are_exact_near_float_precision_limits(bits):
    vectors = np.random.default_rng(bits).integers(-(1 << bits), 1 << bits, (30, 8))
    exact_scores = vectors.astype(object) @ vectors.astype(object).T
    full_range_windows = [np.array([[exact_scores.min(), exact_scores.max()]])] * 30
    results = score_with_pruning(
        vectors, minimum_spanning_tree(vectors), full_range_windows, vectors
    )

    assert {anchor: list(scores) for anchor, _, scores in results} == dict(
        enumerate(exact_scores.tolist())
    )

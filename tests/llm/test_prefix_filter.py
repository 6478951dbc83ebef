"""Test candidate search in dense regions against a brute-force pairwise comparison."""

import random
from itertools import combinations

from hirelake.llm.lsh_forest import ForestConfig, find_candidates_and_dense_nodes
from hirelake.llm.prefix_filter import find_cross_cluster_pairs
from hirelake.sources.tables import Table
from tests.builders import make_df
from tests.comparing import collect_sorted_tuples, values

TEXTS = Table("texts", "node bigint, family bigint, n_shingles bigint, text string")


def test_candidates_include_all_similar_cross_cluster_pairs_with_small_blocks():
    rng = random.Random(3)
    sets = [set(rng.sample(range(22), rng.randint(12, 21))) for _ in range(150)]
    cluster_ids = [max(n // 2, 30) for n in range(len(sets))]
    rows = [
        {
            "node": n,
            "family": cluster_ids[n],
            "n_shingles": len(shingles),
            "text": " ".join(map(str, shingles)),
        }
        for n, shingles in enumerate(sets)
    ]
    cross_pairs = {
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if cluster_ids[a] != cluster_ids[b]
    }
    similar_pairs = {
        (a, b)
        for a, b in cross_pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    }
    candidates = set(
        collect_sorted_tuples(
            find_cross_cluster_pairs(make_df(TEXTS, rows), 1, 80, block_rows=20)
        )
    )

    assert similar_pairs and similar_pairs <= candidates < cross_pairs


def test_region_spanning_tiny_partitions_is_marked_dense(spark, session_settings):
    session_settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "9",
        }
    )
    signatures_df = spark.range(5).selectExpr("id AS node", "X'0001' AS signature")
    _, dense_nodes_df = find_candidates_and_dense_nodes(
        signatures_df, ForestConfig(1, max_depth=1, min_depth=1)
    )

    assert values(dense_nodes_df, "node") == list(range(5))

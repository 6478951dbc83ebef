"""Test top-k search against brute-force pairwise scoring."""

import math
import random

import pytest

from hirelake.llm import queries
from hirelake.llm.top_k import top_k_search
from hirelake.sources.tables import Table
from tests.builders import make_df
from tests.comparing import assert_same_rows, connect_duckdb, collect_sorted_tuples
from tests.llm.corpus import EMBEDDINGS, export_table

VECTORS = Table("vectors", "id bigint, terms array<bigint>, weights array<bigint>")


@pytest.mark.parametrize(
    "block_postings", [40, 10**6], ids=["many blocks", "one block"]
)
def test_sparse_search_matches_brute_force(block_postings):
    rng = random.Random(1)
    vectors = [
        {
            term: rng.randint(-3, 3)
            for term in [0, *rng.sample(range(60), rng.randrange(6))]
        }
        for _ in range(200)
    ] + [{}, dict.fromkeys(range(5000), 1)]
    rows = [
        {"id": n, "terms": [*v], "weights": [*v.values()]}
        for n, v in enumerate(vectors)
    ]
    query_rows = rows[::8]

    def reference_top_k(query_id):
        scores = [
            sum(w * other.get(t, 0) for t, w in vectors[query_id].items())
            for other in vectors
        ]
        ranked_ids = sorted(
            set(range(len(rows))) - {query_id}, key=lambda n: (-scores[n], n)
        )
        return [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(ranked_ids[:4], 1)
        ]

    result_df = top_k_search(
        make_df(VECTORS, query_rows), make_df(VECTORS, rows), 4, block_postings
    )
    assert collect_sorted_tuples(result_df) == [
        hit for row in query_rows for hit in reference_top_k(row["id"])
    ]


def test_drops_invalid_vectors_and_removes_duplicates(spark, tmp_path):
    vectors = [
        (0, [1, -0.001]),
        (0, [1, -0.001]),
        (1, [0.5, 2]),
        (1, [0.5, 2]),
        (2, []),
        (3, [-1]),
    ]
    vectors += [(50, None), (100, [1, None]), (None, [9, 9])]
    vectors += [(4, [math.nan, 1]), (5, [math.inf, 1])]
    rows = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in vectors]

    assert collect_sorted_tuples(
        queries.nearest_vectors(spark, export_table(tmp_path, EMBEDDINGS, rows))
    ) == [
        (0, 1, 1, 256 * 128 - 512),
        (0, 2, 2, 0),
        (0, 3, 3, -256 * 256),
    ]


def test_empty_queries_or_corpus_return_no_rows():
    single_row_df = make_df(VECTORS, [{"id": 1, "terms": [1], "weights": [1]}])
    assert top_k_search(single_row_df, make_df(VECTORS), 5).isEmpty()
    assert top_k_search(make_df(VECTORS), single_row_df, 5).isEmpty()


def test_nearest_vectors_match_reference_sql(spark, data_dir):
    expected = (
        connect_duckdb(data_dir).sql(queries.NEAREST_VECTORS_SQL).to_arrow_table()
    )
    assert_same_rows(queries.nearest_vectors(spark, data_dir), expected)

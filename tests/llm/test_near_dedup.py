"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hirelake.llm import queries
from hirelake.llm.lsh_forest import ForestConfig, find_candidate_pairs
from hirelake.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from hirelake.llm.shingles import shingle_sets, signatures
from hirelake.scale import joins
from hirelake.sources.tables import Table
from tests.builders import make_df
from tests.comparing import connect_duckdb, collect_sorted_tuples
from tests.llm.corpus import (
    DOCUMENTS,
    documents,
    prose,
    make_df_with_colliding_columns,
    split_words,
)


def brute_force_clusters(texts, shingle_size=3, threshold_percent=85):
    shingles = []
    for text in texts:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles.append(
            {b" ".join(words[start : start + shingle_size]) for start in starts}
        )
    component_ids = list(range(len(shingles)))
    for a, b in combinations(component_ids, 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if (
            min_size
            and 100 * min_size >= threshold_percent * max_size
            and component_ids[a] != component_ids[b]
        ):
            overlap = len(shingles[a] & shingles[b])
            if 100 * overlap >= threshold_percent * (min_size + max_size - overlap):
                min_id, max_id = sorted((component_ids[a], component_ids[b]))
                component_ids = [
                    min_id if label == max_id else label for label in component_ids
                ]
    return [
        (n, len(shingles[n]), label, n == label)
        for n, label in enumerate(component_ids)
    ]


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{n}" for n in range(start, end))


def test_handles_edge_case_texts_transitive_matches_and_exact_threshold():
    long_text = prose(1, 40_000)
    texts = [
        None,
        "",
        " \n",
        "",
        "One two",
        "one\tTWO ",
        "one",
        "É a",
        "é a",
        "a\xa0b c",
        "a b c",
    ]
    texts += ["x x x", "x x x x x", "x x", long_text, long_text + " and a bit more"]
    texts += [make_numbered_words("t", 0, 22), make_numbered_words("t", 0, 19)]
    texts += [make_numbered_words("u", 0, 21), make_numbered_words("u", 0, 18)]
    texts += [
        make_numbered_words("c", start, start + 100) for start in range(60, 0, -6)
    ]
    groups_df = find_near_duplicate_groups(
        make_df_with_colliding_columns(DOCUMENTS, documents(texts)),
        NearDedupConfig(3, 85),
    )

    assert collect_sorted_tuples(groups_df) == brute_force_clusters(texts)


def test_small_blocks_miss_no_matches_among_many_near_threshold_documents():
    # Synthetic texts: variants of one template (mostly below the similarity threshold),
    # edited copies of those variants, and documents that share a passage.
    rng = random.Random(2)

    def replace_random_words(words, count):
        words = list(words)
        for index in rng.sample(range(len(words)), count):
            words[index] = f"x{rng.random()}"
        return words

    variants = [
        replace_random_words(
            make_numbered_words("w", 0, 150).split(), rng.randint(2, 5)
        )
        for _ in range(200)
    ]
    texts = [" ".join(words) for words in variants]
    texts += [
        " ".join(replace_random_words(rng.choice(variants), rng.randrange(5)))
        for _ in range(200)
    ]
    shared_prefix_texts = [f"{prose(0, 70)} {prose(n, 50)}" for n in range(1, 200)]
    texts += shared_prefix_texts + [
        f"{text} {prose(500 + n, 20)}"
        for n, text in enumerate(shared_prefix_texts[:50])
    ]
    rng.shuffle(texts)
    config = NearDedupConfig(3, 85, block_documents=60)
    groups_df = find_near_duplicate_groups(make_df(DOCUMENTS, documents(texts)), config)

    assert collect_sorted_tuples(groups_df) == brute_force_clusters(texts)


@pytest.mark.parametrize(("size", "percent", "own_words"), [(3, 85, 4), (5, 80, 6)])
def test_matches_pairs_dominated_by_a_common_passage(spark, size, percent, own_words):
    # Synthetic texts: four passages of 48 shingles, each in two short and many longer documents.
    unique_word_count_expr = f"IF(id < 8, {own_words}, {7 * own_words})"
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id",
        f"""concat_ws(' ',
            transform(sequence(1, {47 + size}), n -> concat('p', id % 4, '_', n)),
            transform(sequence(1, {unique_word_count_expr}), n -> concat('w', id, '_', n))) AS text""",
    )
    duplicates_df = find_near_duplicate_groups(
        docs_df, NearDedupConfig(size, percent)
    ).filter("NOT kept")

    assert collect_sorted_tuples(duplicates_df, "doc_id", "component_id") == [
        (4, 0),
        (5, 1),
        (6, 2),
        (7, 3),
    ]


def test_sample_document_groups_match_brute_force(spark, data_dir):
    rows = (
        connect_duckdb(data_dir)
        .sql("SELECT text FROM documents ORDER BY doc_id")
        .fetchall()
    )
    expected = brute_force_clusters([text for (text,) in rows])

    assert (
        collect_sorted_tuples(queries.near_duplicate_documents(spark, data_dir))
        == expected
    )
    assert not all(kept for *_, kept in expected)


def test_keeps_one_row_per_group_with_duplicate_or_null_ids():
    a, b, c, d = (prose(n) for n in range(4))
    rows = [(1, a), (1, a), (2, a + " x"), (None, a), (None, b), (None, b)]
    rows += [(1, c), (5, d), (6, None)]
    docs_df = make_df_with_colliding_columns(
        DOCUMENTS, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        collect_sorted_tuples(deduplicated_df, "doc_id", "text"), key=rows.index
    ) == [
        (1, a),
        (None, b),
        (1, c),
        (5, d),
        (6, None),
    ]


def test_does_not_broadcast_above_row_limit(
    monkeypatch, session_settings, executed_plans
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = [f"{prose(0)} {n}" for n in range(12)] + [prose(1)]
    deduplicated_df = drop_near_duplicates(
        make_df(DOCUMENTS, documents(texts)), NearDedupConfig(block_documents=5)
    )

    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [(0,), (12,)]
    assert "Broadcast" not in "".join(executed_plans)


def test_minhash_signatures_estimate_jaccard_similarity():
    shingles = shingle_sets(
        pa.array(
            [make_numbered_words("w", 0, 900), "", make_numbered_words("w", 100, 1000)]
        ),
        1,
    )
    first, empty, second = signatures(shingles, 4000)

    assert (first == second).mean() == pytest.approx(0.8, abs=0.02)
    assert not empty.any()


def test_lsh_forest_uses_longer_prefixes_for_dense_buckets():
    dense_labels = [(1, n // 3, n) for n in range(300)]
    labels = [*dense_labels, (2, 0, 0), (2, 1, 1), (2, 2, 2), (3, 0, 0)]
    signatures_df = make_df(
        Table("signed", "node bigint, signature binary"),
        [
            {"node": n, "signature": np.array(label, ">u2").tobytes()}
            for n, label in enumerate(labels)
        ],
    )
    pairs = set(
        collect_sorted_tuples(
            find_candidate_pairs(
                signatures_df, ForestConfig(1, max_depth=3, min_depth=1)
            )
        )
    )

    same_bucket_pairs = {
        pair for n in range(0, 303, 3) for pair in combinations(range(n, n + 3), 2)
    }
    assert same_bucket_pairs | {(n, n + 1) for n in range(299)} <= pairs
    assert len(pairs) < 2 * len(labels) and all(
        labels[a][0] == labels[b][0] for a, b in pairs
    )


def test_pairs_adjacent_rows_across_partition_boundaries(spark, session_settings):
    # With more partitions than rows, every adjacent pair spans a partition boundary.
    session_settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "9",
        }
    )
    signatures_df = spark.range(5).selectExpr("id AS node", "X'0001' AS signature")
    pairs_df = find_candidate_pairs(
        signatures_df, ForestConfig(1, max_depth=1, min_depth=1)
    )

    assert collect_sorted_tuples(pairs_df) == [(0, 1), (1, 2), (2, 3), (3, 4)]

"""Test text statistics against pure Python, and robust estimates against NumPy and labels."""

import random
import re
import unicodedata
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from hirelake.llm import queries
from hirelake.llm.mcd import RobustFit, chi_square_quantile
from hirelake.llm.quality import evaluate_quality, compute_text_statistics
from hirelake.sources.tables import Table
from tests.builders import make_df
from tests.comparing import (
    connect_duckdb,
    collect_dicts,
    collect_mapping,
    collect_sorted_tuples,
)
from tests.llm.corpus import (
    DOCUMENTS,
    documents,
    prose,
    make_df_with_colliding_columns,
    split_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


def test_statistics_match_reference_counts():
    texts = [
        None,
        "",
        " \n\t\n",
        "a",
        "a a",
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a b\nc a\vb c",
    ]
    texts += ["x\nx\nx \n\n\n \n \nx\r\nx", "😀é\xa0<b> $5 & #1|%*", "ab c d a bc d"]
    # Long enough to cause 32-bit hash collisions between distinct trigrams.
    texts.append(prose(1, 250_000))
    stats_df = compute_text_statistics(
        make_df_with_colliding_columns(DOCUMENTS, documents(texts)), "doc_id"
    )

    assert collect_sorted_tuples(stats_df, "doc_id", *COUNT_COLUMNS) == [
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_statistics_handle_mixed_whitespace_and_unicode_scripts():
    def count_char_classes(text):
        categories = [
            unicodedata.category(character) for character in "".join(split_words(text))
        ]
        return categories.count("Lu"), sum(
            category[0] not in "LM" for category in categories
        )

    rng = random.Random(1)
    fragments = [*" \t\n\v\f\r\x00\x1c\x85\xa0 azAZÉéǅ́中𝐀😀7#$|\\", "a b c ", "\nx\n"]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(300)]
    stats_df = compute_text_statistics(
        make_df_with_colliding_columns(DOCUMENTS, documents(texts)), "doc_id"
    )

    assert collect_sorted_tuples(
        stats_df, "doc_id", *COUNT_COLUMNS, "n_capitals", "n_non_letters"
    ) == [
        (doc_id, *reference_counts(text), *count_char_classes(text))
        for doc_id, text in enumerate(texts)
    ]


def test_chi_square_quantiles_match_published_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)


def test_estimates_are_robust_to_clustered_outliers():
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.9, 0], [0.9, 1, 0.2], [0, 0.2, 4]])
    inliers = rng.multivariate_normal([5, -2, 0], covariance, 3000)
    # Plausible on each individual axis, but inconsistent with the correlation of the first two.
    outliers = rng.normal([7, -4, 0], 0.7, (900, 3))
    strata = {"mixed": np.vstack([inliers, outliers]), None: np.ones((5, 3))}
    points_df = make_df(
        Table("points", "stratum string, point array<double>"),
        [
            {"stratum": name, "point": point}
            for name in strata
            for point in strata[name].tolist()
        ],
    )
    fits = {
        row["stratum"]: row
        for row in collect_dicts(RobustFit([0.01] * 3).fit(points_df))
    }

    estimated_covariance = np.linalg.inv(np.reshape(fits["mixed"]["precision"], (3, 3)))
    assert fits["mixed"]["center"] == pytest.approx([5, -2, 0], abs=0.15)
    assert estimated_covariance == pytest.approx(covariance, rel=0.1, abs=0.12)
    assert fits["mixed"]["log_det"] == pytest.approx(
        np.linalg.slogdet(estimated_covariance)[1]
    )
    assert fits[None]["center"] == pytest.approx([1, 1, 1])
    assert fits[None]["precision"] == pytest.approx(np.eye(3).ravel() * 1e4, abs=1e-3)


def test_documents_are_evaluated_within_their_stratum():
    def make_doc(doc_id, text, source="blog", lang="en"):
        return {"doc_id": doc_id, "text": text, "source": source, "lang": lang}

    # Synthetic data: uppercase is normal only for telegrams, and one outlier is heavily duplicated.
    clean = [make_doc(n, prose(n)) for n in range(40)]
    clean += [make_doc(n, prose(n).upper(), "telegram") for n in range(40, 62)]
    clean += [
        make_doc(70, prose(70, 30_000)),
        make_doc(None, prose(71), None),
        make_doc(72, prose(72), "a", None),
    ]
    clean += [make_doc(73, prose(73, 50)), clean[0]]
    outliers = [
        make_doc(80, prose(80).upper()),
        *[make_doc(81, prose(81).replace(" ", "### "))] * 90,
    ]
    base_failed = [
        make_doc(90, None),
        make_doc(91, ""),
        make_doc(92, prose(92, 49)),
        make_doc(93, "buy it now " * 40),
    ]
    docs_df = make_df_with_colliding_columns(DOCUMENTS, clean + outliers + base_failed)
    results = collect_dicts(evaluate_quality(docs_df))

    assert Counter(
        (row["doc_id"], row["base_failed"], row["kept"]) for row in results
    ) == Counter(
        (row["doc_id"], group is base_failed, group is clean)
        for group in (clean, outliers, base_failed)
        for row in group
    )
    strata = {row["doc_id"]: row["stratum"] for row in results}
    assert (strata[40], strata[None]) == ('["en","telegram"]', '["en",null]')
    assert len({row["distance"] for row in results if row["doc_id"] == 81}) == 1


def test_keeps_clean_documents_in_rare_non_latin_languages():
    def make_hangul_text(seed):
        rng = random.Random(seed)
        syllables = [chr(0xAC00 + 28 * n) for n in range(300)]
        return " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(90)
        )

    rows = [{"text": prose(n), "lang": "en"} for n in range(400)]
    for size in (1, 10, 49, 50):
        rows += [
            {"text": make_hangul_text(n), "lang": f"ko{size}"} for n in range(size)
        ]
    # Add a synthetic low-quality document to the language that has ten documents.
    rows.append(
        {"doc_id": 1, "text": make_hangul_text(99).replace(" ", " ## "), "lang": "ko10"}
    )

    assert collect_sorted_tuples(
        evaluate_quality(make_df(DOCUMENTS, rows)).where("NOT kept"), "doc_id"
    ) == [(1,)]


def test_distances_match_exhaustive_search():
    variance_floors = np.diag(np.square([0.05, 0.03, 0.05, 0.06, 0.12, 0.1]))

    def extract_features(text):
        n_words, n_chars, n_symbols, n_dup_lines, n_repeat_words = reference_counts(
            text
        )
        n_non_letters = sum(
            not character.isalpha() for character in "".join(split_words(text))
        )
        ratios = (
            np.array([n_symbols, sum(map(str.isupper, text)), n_non_letters]) / n_chars
        )
        ratios = [
            *ratios,
            n_dup_lines / len(text.splitlines()),
            n_repeat_words / n_words,
        ]
        return [np.log(n_chars / n_words), *np.arcsin(np.sqrt(ratios))]

    def squared_mahalanobis(points, center, covariance):
        return np.einsum(
            "ij,jk,ik->i", points - center, np.linalg.inv(covariance), points - center
        )

    # The consistency factors correct for keeping only the central 60% and 97.5% of normal data.
    def fit_mcd(points):
        subsets = map(np.array, combinations(points, -(-6 * len(points) // 10)))
        fits = [
            (subset.mean(0), 1.5941 * np.cov(subset.T, bias=True) + variance_floors)
            for subset in subsets
        ]
        best_fit = min(fits, key=lambda fit: np.linalg.det(fit[1]))
        inliers = points[squared_mahalanobis(points, *best_fit) <= 14.449]
        return len(inliers), inliers.mean(0), 1.0493 * np.cov(inliers.T, bias=True)

    # The first two texts are synthetic outliers.
    texts = [prose(0).upper(), prose(1).replace(" ", "$ "), *map(prose, range(2, 14))]
    points = np.array(list(map(extract_features, texts)))
    sources = np.array(list("ab" * 4 + "a" * 6))
    pooled_count, *pooled_fit = fit_mcd(points)
    expected = np.zeros(len(texts))
    for source in "ab":
        source_count, *source_fit = fit_mcd(points[sources == source])
        weight = source_count**3 / (source_count**3 + 8**3)
        center, scatter = (
            weight * a + (1 - weight) * b for a, b in zip(source_fit, pooled_fit)
        )
        covariance = scatter + (1 + 6 / pooled_count) * variance_floors
        expected[sources == source] = squared_mahalanobis(
            points[sources == source], center, covariance
        )

    rows = [
        row | {"source": source}
        for row, source in zip(documents(texts), sources.tolist())
    ]
    quality_df = evaluate_quality(make_df(DOCUMENTS, rows))
    _, distances, kept_flags = zip(
        *collect_sorted_tuples(quality_df, "doc_id", "distance", "kept")
    )
    assert distances == pytest.approx(np.sqrt(expected), rel=0.01)
    assert list(kept_flags) == list(expected <= 53.34) == [False] * 2 + [True] * 12


def test_empty_input_returns_no_rows():
    assert evaluate_quality(make_df_with_colliding_columns(DOCUMENTS, [])).isEmpty()


def test_rejects_text_with_mostly_short_duplicate_lines():
    # Synthetic low-quality text: normal prose followed by many copies of one short line.
    repetitive_text = " ".join(prose(100).split()) + "\nthered" * 11
    acceptable_text = " ".join(prose(101).split()) + "\nthered ingan only stow" * 2
    texts = [repetitive_text, acceptable_text, *map(prose, range(60))]
    quality_df = evaluate_quality(make_df(DOCUMENTS, documents(texts)))

    assert collect_sorted_tuples(
        quality_df.where("NOT kept"), "doc_id", "base_failed"
    ) == [(0, False)]


def test_results_match_labels_without_python_udfs(spark, data_dir, executed_plans):
    quality_df = queries.document_quality(spark, data_dir).where("NOT base_failed")
    kept_by_id = collect_mapping(quality_df, "doc_id", "kept")
    labels = dict(
        connect_duckdb(data_dir).sql("SELECT doc_id, quality FROM labels").fetchall()
    )

    for label in (0, 1):
        predictions = [
            kept_by_id[doc_id] for doc_id in kept_by_id if labels.get(doc_id) == label
        ]
        assert np.mean(predictions) == pytest.approx(label, abs=0.01)
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", "".join(executed_plans)
    )

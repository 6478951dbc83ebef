"""Test language identification on held-out rows."""

import math
import re
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hirelake.llm import language, queries
from hirelake.llm.language import (
    TrainingConfig,
    lowest_precise_score,
    predict_language,
    train_language_model,
)
from tests.builders import make_df
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.llm.corpus import (
    DOCUMENTS,
    SYLLABLES,
    documents,
    export_table,
    prose,
    make_df_with_colliding_columns,
)

LABELLED_DOCS = [
    {"doc_id": n, "text": prose(n, 40, lang), "lang": lang}
    for n, lang in enumerate(list(SYLLABLES) * 60)
]
RUSSIAN_TEXT = "съешь же ещё этих мягких французских булок да выпей чаю"
CHINESE_TEXT = "今天的天气很好，我们一起去公园散步，然后回家吃晚饭。"


@pytest.fixture(scope="module")
def model():
    invalid_rows = [
        {"text": None, "lang": "xx"},
        {"text": "12", "lang": "xx"},
        {"text": "no label"},
    ]
    duplicate_rows = [LABELLED_DOCS[0]] * 500
    train_df = make_df_with_colliding_columns(
        DOCUMENTS, LABELLED_DOCS + invalid_rows + duplicate_rows
    )
    return train_language_model(train_df, TrainingConfig(max_documents=150, steps=600))


def predicted(texts, model):
    docs_df = make_df_with_colliding_columns(DOCUMENTS, documents(texts))
    predictions_df = docs_df.select(
        "doc_id", predict_language("text", model).alias("answer")
    )
    return [
        row[1:] for row in collect_sorted_tuples(predictions_df, "doc_id", "answer.*")
    ]


def reference_bucket(subword, length):
    """Return the subword's hash bucket: SplitMix64 over its code points, zero-padded to `length`."""
    state = 0
    for code_point in map(ord, subword.ljust(length, "\0")):
        state = (state + code_point) % 2**64
        state = (state ^ state >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        state = (state ^ state >> 27) * 0x94D049BB133111EB % 2**64
        state ^= state >> 31
    return 0 if subword == " " else state >> 46


def reference_prediction(text, model):
    buckets = [
        reference_bucket(f" {word} "[start : start + length], length)
        for word in re.findall(r"[^\W\d_]+", text.lower())
        for start in range(len(word) + 1)
        for length in (1, 2, 3, 4)
    ]
    count = len(buckets)
    mean_embedding = [
        math.fsum(row[bucket] for bucket in buckets) / count for row in model.embeddings
    ]
    scale = model.sharpness * count / (count + model.half_evidence)
    logits = [scale * math.fsum(column * mean_embedding) for column in model.weights.T]
    best_index = logits.index(max(logits))
    coverage = math.fsum(model.familiar[bucket] for bucket in buckets) / count
    score = min(2 * coverage / model.usual_share[best_index], 1)
    score /= sum(math.exp(logit - logits[best_index]) for logit in logits)
    return (
        model.languages[best_index],
        pytest.approx(score, abs=1e-4),
        score >= model.threshold,
    )


def test_predictions_match_reference_mean_pooling_and_softmax(model):
    texts = [
        prose(n, 1 + n % 9, lang)
        for n, lang in enumerate(list(SYLLABLES) * 9, start=500)
    ]
    texts += [
        "A",
        "TH-er,ing  Ü\tñ 12x",
        f"{prose(1, 3)} {prose(2, 3, 'es')}",
        f"{RUSSIAN_TEXT} ther",
    ]
    predictions = predicted(texts, model)

    assert predictions == [reference_prediction(text, model) for text in texts]
    assert {accepted for _, _, accepted in predictions} == {True, False}


def test_tie_resolves_to_first_language_and_is_rejected(model):
    zero_weight_model = replace(model, weights=np.zeros_like(model.weights))
    assert predicted([prose(7, 40, "es")], zero_weight_model) == [
        ("de", pytest.approx(1 / 3), False)
    ]


def test_empty_table_returns_no_predictions(model):
    assert predicted([], model) == []


def test_unseen_texts_are_classified_accurately_with_calibrated_scores(model):
    langs = list(SYLLABLES) * 100
    for word_count, min_accuracy in ((1, 0.9), (30, 1)):
        predictions = predicted(
            [prose(1000 + n, word_count, lang) for n, lang in enumerate(langs)], model
        )
        accuracy = np.mean(
            [prediction[0] == lang for prediction, lang in zip(predictions, langs)]
        )

        assert accuracy >= min_accuracy
        assert np.mean([prediction[1] for prediction in predictions]) == pytest.approx(
            accuracy, abs=0.1
        )
    assert model.languages == ("de", "en", "es") and all(
        prediction[2] for prediction in predictions
    )


def test_edge_case_texts_are_undetermined_or_rejected_and_long_texts_are_not_truncated(
    model,
):
    mostly_german = f"{prose(1, 3000)} {prose(2, 30_000, 'de')}"
    *blank, russian, chinese, long = predicted(
        [
            None,
            "",
            "12 - 3 😀",
            "съешь же ещё этих мягких булок",
            "字" * 500,
            mostly_german,
        ],
        model,
    )

    assert blank == [("und", 0.0, False)] * 3
    assert russian[0] in model.languages and not russian[2] and not chinese[2]
    assert (long[0], long[2]) == ("de", True)


def test_model_trained_on_empty_table_rejects_only_texts_without_letters():
    model = train_language_model(make_df(DOCUMENTS, []))
    assert predicted(["word", "?"], model) == [("und", 1.0, True), ("und", 0.0, False)]


@pytest.mark.parametrize("labelled", [1, 60])
def test_single_language_model_accepts_its_language_and_rejects_other_scripts(labelled):
    model = train_language_model(
        make_df(DOCUMENTS, LABELLED_DOCS[::3][:labelled]), TrainingConfig(steps=200)
    )
    *english, russian, chinese = predicted(
        [*map(prose, range(900, 950)), RUSSIAN_TEXT, CHINESE_TEXT], model
    )

    assert set(english) == {("en", 1.0, True)}
    assert (
        russian[::2] == chinese[::2] == ("en", False)
        and max(russian[1], chinese[1]) < 0.2
    )


def test_training_and_calibration_use_full_text_of_long_documents(monkeypatch):
    rows = [
        {"text": prose(n, 3000, lang), "lang": lang} for n, lang in enumerate(SYLLABLES)
    ]
    texts = [row["text"] for row in rows]
    calibration_scores = []
    monkeypatch.setattr(
        language,
        "lowest_precise_score",
        lambda scores, *args: calibration_scores.extend(scores)
        or lowest_precise_score(scores, *args),
    )
    model = train_language_model(make_df(DOCUMENTS, rows), TrainingConfig(steps=200))
    buckets = np.setdiff1d(language._hash_subwords(pa.array(texts))[1], [0])

    assert model.embeddings[:, buckets].any(axis=0).mean() == 1
    assert sorted(calibration_scores) == pytest.approx(
        sorted(row[1] for row in predicted(texts, model))
    )


def test_model_is_independent_of_fetch_batch_size(monkeypatch):
    train_df = make_df(DOCUMENTS, LABELLED_DOCS[:30])
    config = TrainingConfig(steps=15)
    single_batch_model = train_language_model(train_df, config)
    monkeypatch.setattr(language, "_FETCHED_BUCKETS", 15_000)

    assert np.array_equal(
        train_language_model(train_df, config).embeddings, single_batch_model.embeddings
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def mask_held_out_label(row):
        return (
            row | {"lang": "xx"} if zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1 else row
        )

    null_id_row = {"text": prose(5)}
    unmasked_df, masked_df = (
        queries.document_languages(
            spark, export_table(tmp_path / name, DOCUMENTS, [*rows, null_id_row])
        )
        for name, rows in (
            ("seeing", LABELLED_DOCS),
            ("blind", map(mask_held_out_label, LABELLED_DOCS)),
        )
    )
    assert_same_rows(unmasked_df, masked_df)
    assert collect_sorted_tuples(
        masked_df.filter(F.isnull("doc_id")), "held_out", "lang_pred"
    ) == [(False, "en")]


def test_held_out_accuracy_on_sample_documents(spark, data_dir):
    langs = dict(
        connect_duckdb(data_dir).sql("SELECT doc_id, lang FROM documents").fetchall()
    )
    rows = collect_dicts(queries.document_languages(spark, data_dir).filter("held_out"))

    assert {row["doc_id"] for row in rows} == {
        d for d in langs if zlib.crc32(b"%d" % d) % 3 == 1
    }
    assert np.mean([row["lang_pred"] == langs[row["doc_id"]] for row in rows]) >= 0.99
    assert np.mean([row["accepted"] for row in rows]) >= 0.99


@pytest.mark.parametrize("seed", range(10))
def test_threshold_rises_for_low_precision_but_not_for_sampling_noise(seed):
    def compute_threshold(low_confidence_count):
        scores = np.append(
            np.ones(2400 - low_confidence_count),
            np.linspace(0.6, 1, low_confidence_count),
        )
        repeated_scores = np.tile(scores, 4)
        is_correct = (
            np.random.default_rng(seed).random(len(repeated_scores)) < repeated_scores
        )
        return lowest_precise_score(repeated_scores, is_correct, 0.99, len(scores))

    # 20% of low-confidence predictions are wrong, so the overall error rate is
    # 1% in the first case and 5% in the second.
    assert compute_threshold(120) == 0.6
    assert compute_threshold(600) > 0.7

"""Test secret detection and guess costs. All passwords, tokens and keys here are fake."""

import hashlib
import math
import random
import re
import time
from itertools import pairwise

import pytest

from hirelake.llm import queries
from hirelake.llm.guess_cost import COMMON_WORDS, GuessModel
from hirelake.llm.secret_scan import (
    redact_documents,
    redact_secrets,
    secret_spans,
    word_counts,
)
from tests.builders import make_df
from tests.comparing import collect_dicts, collect_mapping, collect_sorted_tuples
from tests.llm.corpus import (
    DOCUMENTS,
    documents,
    export_table,
    prose,
    make_df_with_colliding_columns,
)

BASELINE_RULES = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def find_baseline_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in BASELINE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    ]


def test_baseline_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "Token",
        "api_key",
        "APIKEY",
        "paſſword",
        "=",
        " : ",
        '"',
        " ",
        "😀",
        "\n",
        "AKIA",
        "x",
    ]
    fragments += ["AKIA" + "Q7" * 8, "0a" * 6, "f" * 23, "secret=ab"]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(500)]
    texts += [None, "", prose(1, 50_000) + " passwd='" + "9c" * 30_000]
    rows = [*documents(texts), {"doc_id": 0, "text": texts[0]}, {"text": texts[1]}]
    results = collect_dicts(
        queries.document_secrets(spark, export_table(tmp_path, DOCUMENTS, rows))
    )

    assert len(results) == len(rows)
    for row in results:
        expected = find_baseline_spans(
            texts[1 if row["doc_id"] is None else row["doc_id"]]
        )
        assert re.findall(r"(?:assign|access|hex)[^,]*", row["spans"]) == expected
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == "".join(expected).count(kind) for kind in BASELINE_RULES
        )


def test_assignment_span_includes_key_but_only_value_is_redacted(spark, tmp_path):
    texts = ["😀 my_Token = 'changeme'", f"secret={'a' * 24}", "passwd: k8Vq2zLw9XpT"]
    texts += ["token=abcde"]
    secrets_df = queries.document_secrets(
        spark, export_table(tmp_path, DOCUMENTS, documents(texts))
    )
    baseline_spans = ["assign:5:22", "assign:0:31,hex:7:31", "assign:0:20", ""]

    assert collect_sorted_tuples(secrets_df, "doc_id", "base_sha256") == [
        (doc_id, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(baseline_spans)
    ]
    assert (
        collect_mapping(secrets_df, "doc_id", "spans")[2]
        == "assign:0:20,credential:8:20"
    )
    redacted = collect_mapping(
        redact_documents(make_df(DOCUMENTS, documents(texts))), "doc_id", "text"
    )
    assert (redacted[0], redacted[2]) == (
        "😀 my_Token = '[SECRET]'",
        "passwd: [SECRET]",
    )


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        ("P@ssw0rd1987", [("P@ssw0rd", "word"), ("1987", "date")]),
        ("zxcvbnm24.12.2019", [("zxcvbnm", "walk"), ("24.12.2019", "date")]),
        ("x9Kx9Kx9K#h", [("x9Kx9Kx9K", "repeat"), ("#h", "brute_force")]),
        ("1qaz2wsx", [("1qaz", "walk"), ("2wsx", "walk")]),
        ("hafenJ8", [("hafen", "word"), ("J8", "brute_force")]),
        ("", []),
    ],
)
def test_segments_values_into_lowest_cost_patterns(value, expected):
    segments = GuessModel(["Hafen"]).segment(value)
    assert [
        (value[segment.start : segment.end], segment.pattern) for segment in segments
    ] == expected


def reference_guesses(value, start, end):
    """Yield the guess count of each pattern matching a substring of lowercase letters and #."""
    segment = value[start:end]
    keyboard_rows = ("qwertyuiop", "asdfghjkl", "zxcvbnm")
    yield 10 ** len(segment)
    if segment in COMMON_WORDS:
        yield 5 * (COMMON_WORDS.index(segment) + 1)
    for unit in (value[unit_start:start] for unit_start in range(start)):
        repeat_count = len(segment) // len(unit)
        if segment == unit * repeat_count and unit not in (2 * unit)[1:-1]:
            yield 5 * (repeat_count + 1)
    if len(segment) >= 3 and "#" not in segment:
        key_positions = [
            (n, 2 * row.index(c) + n)
            for c in segment
            for n, row in enumerate(keyboard_rows)
            if c in row
        ]
        moves = [(b[0] - a[0], b[1] - a[1]) for a, b in pairwise(key_positions)]
        if all((abs(dy), abs(dx)) in ((0, 2), (1, 1)) for dy, dx in moves):
            yield 5 * 47 * len(segment) * 4 ** (
                1 + sum(a != b for a, b in pairwise(moves))
            )


def test_cost_is_minimum_over_all_segmentations():
    rng = random.Random(2)
    fragments = [
        "pass",
        "word",
        "asdfghjk",
        "lkjhgfds",
        "as",
        "aabb",
        "a",
        "b",
        "#",
        "wsxcvbn",
        "my",
    ]
    for _ in range(300):
        units = ("".join(rng.choices(fragments, k=rng.randint(1, 2))) for _ in range(3))
        value = "".join(
            (unit * rng.randint(1, 4))[rng.randrange(2) :] for unit in units
        )[:48]
        min_guesses = [1]
        for end in range(1, len(value) + 1):
            min_guesses.append(
                min(
                    min_guesses[i] * min(reference_guesses(value, i, end))
                    for i in range(end)
                )
            )

        assert GuessModel().cost(value) == pytest.approx(math.log10(min_guesses[-1]))


@pytest.mark.parametrize("length", [4, 32, 33, 5000])
def test_cost_counts_repeated_unit_once_regardless_of_length(length):
    unit = "".join(map(chr, range(0x4E00, 0x4E00 + length)))
    model = GuessModel()
    assert model.cost(unit * 4) == pytest.approx(length + math.log10(5 * 4))


def test_long_keyboard_walk_is_scored_quickly():
    start_time = time.process_time()
    assert GuessModel().cost("as" * 16_000) == pytest.approx(2 + math.log10(5 * 16_000))
    assert time.process_time() - start_time < 3


def test_detects_hard_to_guess_values_and_ignores_placeholders():
    templates = [
        "pwd: {}",
        "db://me:{}@host/x",
        "the password is {}.",
        "run --token {} now",
    ]
    templates += ["secret='{}'"]
    non_secrets = [
        "pwd: changeme",
        "pwd = ${DB_PASS}",
        "pwd: <your password>",
        "pwd=getenv(x)",
    ]
    non_secrets += [
        "the password is incorrect",
        "pwd: your_api_key",
        "pwd: Hafenmeister",
    ]
    non_secrets += ["pwd: xxxxxxxxxxxxxxxx"]
    value = "k8#Vq!2z&Lw"
    texts = [template.format(value) for template in templates] + non_secrets
    spans_df = make_df_with_colliding_columns(DOCUMENTS, documents(texts)).select(
        "text", secret_spans("text", ["hafenmeister"]).alias("spans")
    )

    assert [
        [
            (span["kind"], row["text"][span["start"] : span["end"]])
            for span in row["spans"]
        ]
        for row in collect_dicts(spans_df)
    ] == [[("credential", value)]] * len(templates) + [[]] * len(non_secrets)


def test_redaction_merges_overlapping_spans_and_is_idempotent():
    texts = [
        f'é token = "{"3f9a" * 3 + "07bd41c8e652"}" AKIA{"Z" * 16}!',
        "nothing here",
        "",
        None,
    ]
    docs_df = make_df_with_colliding_columns(DOCUMENTS, documents(texts))
    redacted_df = docs_df.withColumn("text", redact_secrets("text"))
    expected = list(enumerate(['é token = "[SECRET]" [SECRET]!', *texts[1:]]))

    assert collect_sorted_tuples(redacted_df, "doc_id", "text") == expected
    assert (
        collect_sorted_tuples(redacted_df.select("doc_id", redact_secrets("text")))
        == expected
    )


def test_word_counts_exclude_duplicated_secrets(spark, tmp_path):
    docs_df = make_df(
        DOCUMENTS, documents(["The pwd: vqkzhrmw of the ship"] * 3 + ["boat", None])
    )

    assert collect_mapping(word_counts(docs_df), "word", "uses") == {
        "the": 6,
        "ship": 3,
        "boat": 1,
    }
    assert queries.document_secrets(
        spark, export_table(tmp_path, DOCUMENTS, [])
    ).isEmpty()


def test_rarest_word_in_large_vocabulary_is_not_redacted():
    to_letters = str.maketrans("0123456789", "bcdfghjklm")
    frequent_words = " ".join(f"w{n:05}".translate(to_letters) for n in range(40_000))
    texts = [
        frequent_words,
        frequent_words,
        "Der Hafenmeister kam",
        "pwd: h4fenmeister",
        None,
    ]
    docs_df = make_df_with_colliding_columns(
        DOCUMENTS, documents([*texts, "pwd: Kwaizvojter"])
    )
    redacted_df = redact_documents(docs_df)

    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(redacted_df, "doc_id", "text") == list(
        enumerate([*texts, "pwd: [SECRET]"])
    )

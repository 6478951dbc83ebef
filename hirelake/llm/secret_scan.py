"""Detect and redact secrets using pattern matching and guess cost estimation.

Three fixed patterns detect assignments, access keys and long hexadecimal strings. In addition, any
value in a credential context is scored by ``guess_cost``. This catches passwords with punctuation,
in URLs, on command lines and in prose, while ignoring placeholders and ordinary words.

The dictionary can be the full corpus vocabulary, and is never collected to the driver. The few
documents with a high-cost value look up its substrings with a join, and are then rescored using
the matching words.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hirelake.functions.basics import with_pushdown_barrier
from hirelake.llm.batches import (
    limit_arrow_batch_size,
    map_texts,
    release_memory,
    iter_slices,
    split_words,
    sanitize_text,
)
from hirelake.llm.guess_cost import GuessModel, normalized_forms
from hirelake.scale.joins import join_group_aggregates, prefilter_by_keys
from hirelake.session import checkpoint, checkpoint_with_count

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "credential")
# Minimum guess cost (log10 of the number of guesses) for a value to count as a real credential.
MIN_COST = 7.0
MASK = "[SECRET]"
# Length limits for dictionary words, which must contain only letters.
_MIN_LETTERS, _MAX_LETTERS = 3, 30
# Bytes of text per partial word count. Spark then sums the partial counts.
_COUNTED_BYTES = 3 << 20

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{24,}")

# Keywords that indicate a credential.
_CREDENTIAL_KEYWORDS = (
    "password|passwd|passphrase|passcode|pwd|secret|token|credentials?"
    "|(?:api|access|secret|private)[_-]?key"
)
_CREDENTIAL_CONTEXT_PATTERN = re.compile(
    rf"""
    (?: (?:{_CREDENTIAL_KEYWORDS})["']?\x20*(?::=|=>|[:=])\x20*
      | \bpass(?:word|phrase|code)\x20(?:is|was):?\x20+
      | --(?:{_CREDENTIAL_KEYWORDS})\x20+
      | \bauthorization:\x20*(?:bearer|basic)\x20+
    )
    (?: "([^"\n]++)" | '([^'\n]++)' | ["']?([^\s"',;]*[^\s"',;.)]) )
    | ://[^\s:/@]++:([^\s/@]++)@
    """,
    re.IGNORECASE | re.ASCII | re.VERBOSE,
)
# Placeholders for a value stored elsewhere: <name>, [name], ${name}, $NAME, %NAME% and function calls.
_PLACEHOLDER_PATTERN = re.compile(
    r"<.*>|\[.*\]|\$?\{.*\}|\$[A-Z_]+|%\w+%|[a-z_.]+[(\[].*"
)
# Matches every text that has a secret span. Arrow evaluates it much faster than the patterns above.
_PREFILTER_PATTERN = (
    rf"(?i:{_CREDENTIAL_KEYWORDS}|authorization:)|://\S+@|AKIA|[0-9a-f]{{24}}"
)

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "cost": pa.float64(),
        }
    )
)
_FINDINGS_TYPE = pa.struct({"spans": _SPANS_TYPE, "masked": pa.string()})


def word_counts(docs_df: DataFrame) -> DataFrame:
    """Return each lowercased ``word`` in the full corpus with its frequency in ``uses``.

    Values in credential contexts are excluded, so a widely copied secret does not enter the
    dictionary. Null and empty texts contribute nothing, duplicate rows are each counted, and an
    empty corpus gives an empty result.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            chunk
            for batch in batches
            for chunk in iter_slices(batch["text"], _COUNTED_BYTES)
        ):
            cleaned_texts = _map_candidate_texts(
                texts, lambda text: _CREDENTIAL_CONTEXT_PATTERN.sub(" ", text)
            )
            words = split_words(pc.utf8_lower(cleaned_texts))
            counts = pa.record_batch(
                {"word": words.vocabulary, "uses": np.bincount(words.codes)}
            )
            word_pattern = rf"^\pL{{{_MIN_LETTERS},{_MAX_LETTERS}}}$"
            yield counts.filter(
                pc.match_substring_regex(words.vocabulary, word_pattern)
            )
        release_memory()

    limit_arrow_batch_size(docs_df.sparkSession)
    return (
        docs_df.select(sanitize_text("text").alias("text"))
        .mapInArrow(count_words, "word string, uses long")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )


def with_secret_spans(
    docs_df: DataFrame,
    output_col: str,
    min_cost: float = MIN_COST,
    whole_matches: bool = False,
) -> DataFrame:
    """Add the ``secret_spans`` of ``text`` as ``output_col``, using the corpus as the dictionary.

    Every row is returned once with all its columns, regardless of their names, and an empty table
    stays empty. Words with equal frequency share a rank. With ``whole_matches``, an ``assign`` span
    covers the entire match, starting at the name, instead of only the value.
    """
    scanned_df = _scan_corpus(docs_df, min_cost, None, whole_matches)
    input_cols = (
        F.col("row")[column].alias(column)
        for column in docs_df.columns
        if column != output_col
    )
    return scanned_df.select(*input_cols, F.col("found.spans").alias(output_col))


def redact_documents(
    docs_df: DataFrame, min_cost: float = MIN_COST, mask: str = MASK
) -> DataFrame:
    """Mask the secrets found by ``with_secret_spans``, preserving all rows, columns and null texts."""
    redacted_row = F.col("row").withField(
        "text", F.coalesce("found.masked", "row.text")
    )
    return (
        _scan_corpus(docs_df, min_cost, mask)
        .select(redacted_row.alias("row"))
        .select("row.*")
    )


def secret_spans(
    text: Column | str, words: Sequence[str] = (), min_cost: float = MIN_COST
) -> Column:
    """Return the full text's secrets as ``(kind, start, end, cost)``, in code points, end exclusive.

    Spans are ordered by start, then in ``KINDS`` order; spans of different kinds may overlap. A
    span covers the value, not its name. Only ``credential`` spans have a ``cost``, which is at
    least ``min_cost``. ``words`` is a small dictionary, ordered by descending frequency.

    A null or empty text has no spans. Texts and values may have any length. Rows are scanned
    independently, so duplicate rows, empty tables and other columns need no special handling.
    """
    return _scan_text(text, F.lit("{}"), words, min_cost, None)["spans"]


def redact_secrets(
    text: Column | str,
    words: Sequence[str] = (),
    min_cost: float = MIN_COST,
    mask: str = MASK,
) -> Column:
    """Merge overlapping ``secret_spans`` and replace each with ``mask``. A null text stays null."""
    return F.coalesce(
        _scan_text(text, F.lit("{}"), words, min_cost, mask)["masked"], text
    )


def _scan_corpus(
    docs_df: DataFrame, min_cost: float, mask: str | None, whole_matches: bool = False
) -> DataFrame:
    """Return each input row as a ``row`` struct, with its scan results in ``found``.

    A dictionary can only lower a value's cost, so only texts with a high-cost value are rescanned
    with one.
    """
    first_pass = _scan_text("text", F.lit("{}"), (), min_cost, mask, whole_matches)
    scanned_df = docs_df.select(
        F.struct("*").alias("row"), with_pushdown_barrier(first_pass).alias("found")
    )
    needs_rescan = F.array_contains("found.spans.kind", "credential")
    candidates_df = checkpoint(
        scanned_df.where(needs_rescan).select(
            "row", F.monotonically_increasing_id().alias("number")
        )
    )
    candidate_words = F.explode(
        map_texts("row.text", _extract_candidate_words, "array<string>")
    ).alias("word")
    lookups_df, num_lookups = checkpoint_with_count(
        candidates_df.select("number", candidate_words)
    )

    counts_df = checkpoint(word_counts(docs_df))
    # The unpartitioned window has one row per distinct frequency: at most sqrt(2 * total words).
    rank = F.sum("count").over(Window.orderBy(F.desc("uses"))) - F.col("count") + 1
    ranks_df = counts_df.groupBy("uses").count().select("uses", rank.alias("rank"))
    matched_df = join_group_aggregates(
        lookups_df,
        prefilter_by_keys(counts_df, lookups_df, ["word"], num_lookups),
        ["word"],
    )
    ranks_json = F.to_json(F.map_from_entries(F.collect_list(F.struct("word", "rank"))))
    dictionaries_df = (
        join_group_aggregates(matched_df, ranks_df, ["uses"])
        .groupBy("number")
        .agg(ranks_json.alias("ranks"))
    )

    doc_ranks = F.coalesce("ranks", F.lit("{}"))
    second_pass = _scan_text("row.text", doc_ranks, (), min_cost, mask, whole_matches)
    rescanned_df = candidates_df.join(
        dictionaries_df.hint("merge"), "number", "left"
    ).select("row", second_pass)
    return scanned_df.where(~needs_rescan).union(rescanned_df)


def _scan_text(
    text: Column | str,
    ranks: Column,
    words: Sequence[str],
    min_cost: float,
    mask: str | None,
    whole_matches: bool = False,
) -> Column:
    """Return a text's secret ``spans``, plus the ``masked`` text if it has any and a mask is given.

    ``ranks`` is a JSON object mapping words to ranks. If it is empty, ``words`` is the dictionary.
    """
    default_model = GuessModel(words)

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan(texts: pa.Array, dictionaries: pa.Array) -> pa.Array:
        findings = [([], None)] * len(texts)
        for i in np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN)):
            doc_text = texts[i].as_py()
            doc_ranks = json.loads(dictionaries[i].as_py())
            model = GuessModel(doc_ranks) if doc_ranks else default_model
            if spans := _find_spans(doc_text, model, min_cost, whole_matches):
                findings[i] = spans, (
                    None if mask is None else _mask_spans(doc_text, spans, mask)
                )
        return pa.array(findings, _FINDINGS_TYPE)

    limit_arrow_batch_size(SparkSession.active())
    return scan(sanitize_text(text), ranks)


def _mask_spans(text: str, spans: Sequence[tuple], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end, _ in spans:
        if start > cursor or not parts:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _iter_credential_values(text: str) -> Iterator[tuple[int, str]]:
    """Yield ``(start, value)`` for each value in a credential context, skipping placeholders."""
    for match in _CREDENTIAL_CONTEXT_PATTERN.finditer(text):
        if not _PLACEHOLDER_PATTERN.fullmatch(match[match.lastindex]):
            yield match.start(match.lastindex), match[match.lastindex]


def _extract_candidate_words(texts: pa.Array) -> pa.Array:
    """Return the distinct substrings of each text's credential values that could be words."""

    def extract_substrings(text: str) -> set[str]:
        variants = {
            variant
            for _, value in _iter_credential_values(text)
            for variant in normalized_forms(value)
        }
        return {
            letters[start:end]
            for letters in re.findall(r"[^\W\d_]+", " ".join(variants))
            for start in range(len(letters))
            for end in range(
                start + _MIN_LETTERS, min(start + _MAX_LETTERS, len(letters)) + 1
            )
        }

    return pa.array(
        (list(extract_substrings(text)) for text in texts.to_pylist()),
        pa.list_(pa.string()),
    )


def _find_spans(
    text: str, model: GuessModel, min_cost: float, whole_matches: bool
) -> list[tuple]:
    spans = [
        *(
            ("assign", *m.span(0 if whole_matches else 2), None)
            for m in _ASSIGNMENT_PATTERN.finditer(text)
            if len(m[2]) >= _MIN_ASSIGNED_LENGTH
        ),
        *(("access", *m.span(), None) for m in _ACCESS_KEY_PATTERN.finditer(text)),
        *(("hex", *m.span(), None) for m in _HEX_PATTERN.finditer(text)),
    ]
    for start, value in _iter_credential_values(text):
        if (cost := model.cost(value)) >= min_cost:
            spans.append(("credential", start, start + len(value), cost))
    return sorted(spans, key=lambda span: span[1])


def _map_candidate_texts(texts: pa.Array, transform: Callable[[str], str]) -> pa.Array:
    """Apply ``transform`` to the texts that may contain a secret, leaving the rest unchanged."""
    candidate_indices = np.flatnonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    )
    transformed = pa.array(
        [transform(texts[i].as_py()) for i in candidate_indices], texts.type
    )
    take_indices = np.arange(len(texts))
    take_indices[candidate_indices] = len(texts) + np.arange(len(candidate_indices))
    return pa.concat_arrays([texts, transformed]).take(take_indices)

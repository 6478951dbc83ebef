"""Test BPE encoding and decoding against the tokenizers library."""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hirelake.llm import bpe, queries
from tests.builders import make_column_df
from tests.comparing import connect_duckdb, collect_sorted_tuples
from tests.llm.corpus import (
    DOCUMENTS,
    documents,
    export_table,
    prose,
    make_df_with_colliding_columns,
)

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_DIR / "byte_bpe_50k.json"))
VOCABULARY = bpe.Vocabulary.load()
EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u2003'sStdm!=0aé字😀",
    "ll",
    "re",
    "ve",
    "<|endoftext|>",
    "<|end",
    "\0",
]


def reference_token_ids(texts):
    encodings = REFERENCE_TOKENIZER.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=20,
    )
)
def test_encoding_matches_reference_tokenizer_for_arbitrary_text(texts):
    (ids,) = bpe.encode_texts(pa.array(["skipped ", *texts])[1:], VOCABULARY)

    assert ids.to_pylist() == reference_token_ids(texts)
    assert bpe.decode_ids(ids, VOCABULARY).to_pylist() == texts


def test_edge_case_and_long_texts_round_trip():
    texts = [
        None,
        "",
        "a" * 100_001,
        "=" * 777 + " " * 99,
        "ab" * 5000,
        prose(1, 50_000),
    ]
    # Only newer Unicode versions classify this character as a letter.
    texts.append("a౜'s")
    docs_df = make_df_with_colliding_columns(DOCUMENTS, documents(texts) * 2)
    encoded_df = docs_df.withColumn("ids", bpe.encode("text", VOCABULARY))

    assert collect_sorted_tuples(
        encoded_df.select("doc_id", "ids", bpe.decode("ids", VOCABULARY))
    ) == sorted(
        2
        * [(n, ids, texts[n] or "") for n, ids in enumerate(reference_token_ids(texts))]
    )


def test_malformed_id_lists_are_decoded_best_effort():
    id_lists = [
        [47249],
        [64, 222, 50256, 47249, 65],
        [64, 99_999],
        [None, -1, 64],
        [],
        None,
    ]
    decoded_df = make_column_df("array<int>", id_lists).select(
        "place", bpe.decode("value", VOCABULARY)
    )
    reference_texts = [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)
        for ids in id_lists[:3]
    ]

    assert collect_sorted_tuples(decoded_df) == list(
        enumerate([*reference_texts, "a", "", ""])
    )


def test_sample_document_digests_match_reference_tokenizer(spark, data_dir, tmp_path):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = (
        connect_duckdb(data_dir)
        .sql("SELECT doc_id, text FROM documents ORDER BY 1")
        .fetchall()
    )
    assert collect_sorted_tuples(queries.token_round_trip(spark, data_dir)) == [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for (doc_id, text), ids in zip(
            rows, reference_token_ids([text for _, text in rows])
        )
    ]
    assert queries.token_round_trip(
        spark, export_table(tmp_path, DOCUMENTS, [])
    ).isEmpty()


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.Vocabulary.load(str(TOKENIZER_DIR / "word_bpe_49k.json"))

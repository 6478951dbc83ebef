"""Test sequence packing by reassembling pieces and comparing them with each document's token IDs."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from hirelake.llm import queries
from hirelake.llm.packing import (
    TOKEN_ID_DTYPE,
    PackingConfig,
    assemble_sequences,
    pack_documents,
)
from tests.builders import make_df
from tests.comparing import connect_duckdb, collect_dicts, collect_sorted_tuples
from tests.llm.corpus import DOCUMENTS, documents, prose, make_df_with_colliding_columns
from tests.llm.test_bpe import VOCABULARY, reference_token_ids


def assert_well_packed(pieces, config):
    """Assert that sequences have no gaps or overlaps and at most one exceeds the padding limit."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"] == sequence_lengths[piece["sequence_id"]]
            and piece["length"] > 0
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= config.length
    assert (
        min(sorted(sequence_lengths.values())[1:]) >= config.length - config.max_padding
    )


def make_docs_with_lengths(*lengths):
    """Build a single-partition DataFrame of documents with these token counts, separator included."""
    return make_df(
        DOCUMENTS, documents(" a" * (length - 1) for length in lengths)
    ).coalesce(1)


def test_every_token_is_packed_exactly_once_after_multiple_merges():
    texts = [
        None,
        "",
        "<|endoftext|>",
        prose(0, 20_000),
        *(prose(n, n % 40) for n in range(150)),
    ]
    rows = [
        *documents(texts),
        {"doc_id": 9, "text": texts[9]},
        {"doc_id": None, "text": "x"},
    ]
    config = PackingConfig(length=64, open_windows=3, max_padding=1, merge_width=2)
    docs_df = make_df_with_colliding_columns(DOCUMENTS, rows).repartition(5)
    pieces = collect_dicts(pack_documents(docs_df, VOCABULARY, config))

    assert_well_packed(pieces, config)
    assert Counter(
        (piece["doc_id"], piece["doc_tokens"], position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece["ids"], TOKEN_ID_DTYPE), piece["start"]
        )
    ) == Counter(
        (row["doc_id"], len(ids) + 1, position, token)
        for row, ids in zip(rows, reference_token_ids([row["text"] for row in rows]))
        for position, token in enumerate([*ids, 0])
    )


def test_packing_uses_best_fit_and_evicts_fullest_window():
    config = PackingConfig(length=10, open_windows=2, max_padding=10)
    sequences = defaultdict(list)
    pieces_df = pack_documents(
        make_docs_with_lengths(5, 7, 2, 8, 1, 5), VOCABULARY, config
    )
    for sequence_id, _, length in collect_sorted_tuples(
        pieces_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append(length)

    assert list(sequences.values()) == [[7, 2], [5, 5], [8, 1]]


def test_emitted_windows_match_reference_best_fit():
    lengths = random.Random(1).choices(range(1, 50), k=200)
    windows, emitted = [], []
    for remaining in lengths:
        while remaining:
            candidates = [window for window in windows if sum(window) + remaining <= 32]
            if candidates or remaining < 32 and len(windows) == 4:
                window = max(candidates or windows, key=sum)
                windows.remove(window)
            else:
                window = []
            if candidates or sum(window) < 30:
                window.append(min(remaining, 32 - sum(window)))
                remaining -= window[-1]
                (emitted if sum(window) == 32 else windows).append(window)
            else:
                emitted.append(window)

    config = PackingConfig(length=32, open_windows=4, max_padding=2)
    sequences = defaultdict(list)
    pieces_df = pack_documents(make_docs_with_lengths(*lengths), VOCABULARY, config)
    for sequence_id, _, length in collect_sorted_tuples(
        pieces_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append(length)
    assert list(sequences.values())[: len(emitted)] == emitted
    assert assemble_sequences(pack_documents(make_df(DOCUMENTS), VOCABULARY)).isEmpty()


@pytest.mark.parametrize(("rest", "padded"), [(4, 4), (3, 10)])
def test_sequences_are_padded_unless_their_length_is_a_power_of_two(rest, padded):
    config = PackingConfig(length=10, separator_id=7)
    pieces_df = pack_documents(make_docs_with_lengths(10 + rest), VOCABULARY, config)
    sequences = collect_sorted_tuples(
        assemble_sequences(pieces_df, config), "n_tokens", "ids"
    )
    (token_id,) = reference_token_ids([" a"])[0]

    assert [np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for _, ids in sequences] == [
        [token_id] * (rest - 1) + [7] * (padded - rest + 1),
        [token_id] * 10,
    ]


def test_sample_documents_are_packed_without_token_loss(spark, data_dir):
    texts = dict(
        connect_duckdb(data_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    tokens = {
        doc_id: [*ids, 0]
        for doc_id, ids in zip(texts, reference_token_ids(texts.values()))
    }
    pieces = collect_dicts(queries.packed_pieces(spark, data_dir).orderBy("start"))

    assert_well_packed(pieces, PackingConfig())
    packed_counts = Counter()
    for piece in pieces:
        doc_id, start = piece["doc_id"], piece["start"]
        ids = np.array(tokens[doc_id][start : start + piece["length"]], "<u4")
        assert (start, piece["ids_crc32"]) == (
            packed_counts[doc_id],
            zlib.crc32(ids.tobytes()),
        )
        packed_counts[doc_id] += piece["length"]
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in tokens.items()}

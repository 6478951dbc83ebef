"""Byte-level BPE encoding and decoding using a pair occurrence index.

Instead of merging word by word, each task concatenates the distinct words of its texts into one
array and indexes every mergeable pair by its positions. It then applies the merges that occur in
ascending rank order, each vectorized over all of its positions. A merge adds only the two new
adjacent pairs to the index.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.llm.batches import get_string_buffers, map_texts, iter_slices
from hirelake.llm.bpe_words import pre_tokenize

# Bytes of a partition's text covered by one index. This bounds memory use per task.
INDEX_BYTES = 8 << 20
_CHUNK_BYTES = 512 << 10

# Sentinel that separates words and replaces symbols merged into their left neighbor.
_GAP = -1


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer lookup tables. Their size depends on the tokenizer file, not on the corpus."""

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray
    special_ids: dict[str, int]

    @staticmethod
    def load(path: str | None = None) -> Vocabulary:
        """Read a ``tokenizers`` JSON file, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.

        A file that needs more than plain byte-level BPE is refused with ``ValueError``. Its
        truncation and padding are not used.
        """
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )
        config = json.loads(file.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"]
        byte_to_char = _bytes_to_unicode()
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        char_to_byte = {char: byte for byte, char in enumerate(byte_to_char)}
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: content.encode() for content, token_id in special_ids.items()
        }
        tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]

        pairs = (
            p.split(" ") if isinstance(p, str) else p for p in config["model"]["merges"]
        )
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
        ).reshape(-1, 3)
        ranks = np.arange(len(merges))
        rank_by_token = np.full(len(tokens), -1)
        rank_by_token[merges[:, 2]] = ranks
        if (rank_by_token[merges[:, :2]] >= ranks[:, None]).any():
            raise ValueError(
                f"{file} uses a token in a merge before the merge that makes it"
            )
        byte_ids = np.array([vocab[char] for char in byte_to_char], np.int32)
        return Vocabulary(pa.array(tokens, pa.binary()), byte_ids, merges, special_ids)


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode each text as token ids, without truncation. Null or empty text gives an empty array.

    Special tokens in the text map to their ids, and none are added. Rows are encoded
    independently, so duplicate rows, empty tables and extra columns need no special handling.
    """
    return map_texts(
        text, lambda texts: encode_texts(texts, vocabulary), "array<int>", INDEX_BYTES
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode each array of ids to text, keeping special tokens. A null array gives an empty string.

    Null and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return decode_ids(id_lists, vocabulary)

    return decode_batch(ids)


def encode_and_decode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of token ``ids`` and their ``decoded`` text, computed in a single UDF."""

    def round_trip(texts: pa.Array) -> Iterator[pa.Array]:
        for ids in encode_texts(texts, vocabulary):
            yield pa.StructArray.from_arrays(
                [ids, decode_ids(ids, vocabulary)], ["ids", "decoded"]
            )

    return map_texts(
        text, round_trip, "struct<ids: array<int>, decoded: string>", INDEX_BYTES
    )


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> Iterator[pa.ListArray]:
    """Encode non-null texts within a task, using a single pair index for all of their words.

    Texts are pre-tokenized and their ids yielded in small chunks, so only the index grows large.
    """
    special_tokens = list(vocabulary.special_ids)
    chunks = [
        pre_tokenize(chunk, special_tokens)
        for chunk in iter_slices(texts, _CHUNK_BYTES)
    ]
    encoded_words = pa.chunked_array(
        [words.values for words in chunks]
    ).dictionary_encode()
    encoded_words = encoded_words.combine_chunks()
    ids_by_word = _PairIndex(encoded_words.dictionary, vocabulary).merge_all()
    word_offset = 0
    for words in chunks:
        ids = ids_by_word.take(
            encoded_words.indices.slice(word_offset, len(words.values))
        )
        yield pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)
        word_offset += len(words.values)


def decode_ids(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode lists of token ids within a task."""

    def decode_row(row: pa.ListScalar) -> str:
        ids = (
            row.values.drop_null().to_numpy() if row.is_valid else np.empty(0, np.int32)
        )
        valid_ids = ids[(ids >= 0) & (ids < len(vocabulary.tokens))]
        return (
            get_string_buffers(vocabulary.tokens.take(valid_ids))[0]
            .tobytes()
            .decode(errors="replace")
        )

    return pa.array(map(decode_row, id_lists), pa.string(), size=len(id_lists))


class _PairIndex:
    """A doubly linked list of all words' symbols, with pair positions indexed by merge rank."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = get_string_buffers(words)
        self.merges = vocabulary.merges
        self.symbols = np.insert(vocabulary.byte_ids[data], offsets, _GAP)
        self.gaps = offsets + np.arange(len(offsets))
        for content, token_id in vocabulary.special_ids.items():
            if (word_index := words.index(content).as_py()) >= 0:
                self.symbols[self.gaps[word_index] + 1 : self.gaps[word_index + 1]] = (
                    _GAP
                )
                self.symbols[self.gaps[word_index] + 1] = token_id

        keys = _pair_keys(self.merges[:, 0], self.merges[:, 1])
        self.ranks_by_key = np.argsort(keys).astype(np.int32)
        self.keys = np.append(keys[self.ranks_by_key], np.iinfo(np.int64).max)

        positions = np.arange(len(self.symbols), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        for chunk in np.array_split(
            positions[:-1], positions.nbytes // _CHUNK_BYTES + 1
        ):
            self._enter(chunk)

    def merge_all(self) -> pa.ListArray:
        """Apply all applicable merges in ascending rank order and return each word's token ids."""
        while self.active_ranks:
            self._apply(heapq.heappop(self.active_ranks))
        is_token = self.symbols != _GAP
        offsets = np.cumsum(is_token, dtype=np.int32)[self.gaps]
        return pa.ListArray.from_arrays(offsets, self.symbols[is_token])

    def _enter(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs that start at ``positions`` by their merge rank."""
        keys = _pair_keys(self.symbols[positions], self.symbols[self.after[positions]])
        key_indices = self.keys.searchsorted(keys)
        is_mergeable = self.keys[key_indices] == keys
        ranks = self.ranks_by_key[key_indices[is_mergeable]]
        if not len(ranks):
            return
        order = ranks.argsort()
        ranks = ranks[order]
        positions = positions[is_mergeable][order]
        group_starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, (start, end) in zip(
            ranks[group_starts].tolist(), pairwise([*group_starts, len(positions)])
        ):
            if rank not in self.positions:
                heapq.heappush(self.active_ranks, rank)
            self.positions.setdefault(rank, []).append(positions[start:end])

    def _apply(self, rank: int) -> None:
        left, right, merged = self.merges[rank].tolist()
        positions = np.concatenate(self.positions.pop(rank))
        # Lazy deletion: drop positions that a lower-ranked merge has since invalidated.
        positions = positions[
            (self.symbols[positions] == left)
            & (self.symbols[self.after[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.sort(positions))
        right_positions = self.after[positions]
        next_positions = self.after[right_positions]
        self.symbols[positions], self.symbols[right_positions] = merged, _GAP
        self.after[positions], self.before[next_positions] = next_positions, positions
        self._enter(np.concatenate([self.before[positions], positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of one symbol, keeping every other pair from the left."""
        positions = positions[np.diff(positions, prepend=-1) > 0]
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self.after[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair into an int64 key, which is negative if either symbol is ``_GAP``."""
    return left.astype(np.int64) << 32 | right


def _bytes_to_unicode() -> list[str]:
    """Return the byte-to-character mapping used in vocabulary files.

    Visible characters map to themselves, and the rest to code points starting at U+0100.
    """
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )

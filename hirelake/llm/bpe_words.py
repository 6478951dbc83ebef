r"""Pre-tokenization for byte-level BPE, vectorized over all bytes of a batch.

Produces the same matches as the standard pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from hirelake.llm.batches import get_string_buffers

# Contraction suffixes, each of which forms a separate word with its leading apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_LETTER, _NUMBER, _OTHER, _WHITE_SPACE = range(4)


def pre_tokenize(texts: pa.Array, special_tokens: Sequence[str]) -> pa.ListArray:
    """Split non-null texts into words. A special token is always a single word, wherever it occurs."""
    data, offsets = get_string_buffers(texts)
    special_spans = _find_special_token_spans(data, offsets, special_tokens)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[special_spans] = True

    is_word_start = _mark_word_starts(data, is_boundary)
    for start, end in special_spans:
        is_word_start[start + 1 : end] = False
    word_offsets = np.flatnonzero(is_word_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        word_offsets.searchsorted(offsets.astype(np.int32)), words
    )


def _mark_word_starts(data: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a word. No rule matches across a marked boundary."""
    char_classes = _classify_bytes(data)
    is_whitespace = char_classes == _WHITE_SPACE
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        data[:-1] != ord(" ")
    )

    # Split before the last character of a whitespace run, which can be up to three bytes long.
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    )
    for _ in range(2):
        last_whitespace -= data[last_whitespace] >> 6 == 0b10
    is_word_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, byte in enumerate(suffix, start=1):
            positions = positions[~is_boundary[positions + offset]]
            positions = positions[data[positions + offset] == byte]
        is_word_start[positions + 1], is_word_start[positions + 1 + len(suffix)] = (
            False,
            True,
        )
    return is_word_start


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the character class of each byte: letter, number, whitespace or other."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)

    # Unicode versions differ between libraries, so defer to tokenizers on what counts as a letter.
    def classify_code_point(code_point: int) -> int:
        for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
            if len(pre_tokenizer.pre_tokenize_str(example + chr(code_point))) == 1:
                return char_class
        return _WHITE_SPACE

    char_classes = np.frombuffer(
        bytearray(data).translate(bytes(map(classify_code_point, range(256)))), np.uint8
    )
    non_ascii_positions = np.flatnonzero(data >= 0x80).astype(np.int32)
    non_ascii_bytes = data[non_ascii_positions]
    code_points = np.frombuffer(
        non_ascii_bytes.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    encoded = pa.array(code_points).dictionary_encode()
    class_lookup = np.array(
        [classify_code_point(cp) for cp in encoded.dictionary.to_pylist()], np.uint8
    )
    char_indices = np.cumsum(non_ascii_bytes >= 0xC0, dtype=np.int32) - 1
    char_classes[non_ascii_positions] = class_lookup[encoded.indices.to_numpy()][
        char_indices
    ]
    return char_classes


def _find_special_token_spans(
    data: np.ndarray, offsets: np.ndarray, tokens: Sequence[str]
) -> np.ndarray:
    """Return the ``(start, end)`` of each special token, taking the longest match at a position."""
    longest_first = sorted((token.encode() for token in tokens), key=len, reverse=True)
    pattern = re.compile(b"|".join(map(re.escape, longest_first)))
    text_spans = pairwise(offsets.tolist()) if tokens else ()
    spans = [
        match.span()
        for start, end in text_spans
        for match in pattern.finditer(data, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)

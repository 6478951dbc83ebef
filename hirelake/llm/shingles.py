"""Word shingling, MinHash signatures, and exact Jaccard clustering of small groups of sets."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hirelake.llm.batches import (
    lengths_to_offsets,
    splitmix64,
    iter_slices,
    split_words,
)

# Shingles are permuted in chunks small enough to fit in the CPU cache.
_CHUNK_SHINGLES = 1 << 16
# Number of shingles per matrix multiplication when computing set intersections.
_MATRIX_COLUMNS = 4096


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text with fewer than
    ``shingle_size`` words yields one shingle, and a text with no words yields none.
    """
    sets = []
    for batch in iter_slices(texts):
        words = split_words(pc.ascii_lower(batch))
        vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.codes
        ]
        ngram_hashes = [hashes]
        for shift in range(1, shingle_size):
            ngram_hashes.append(splitmix64(ngram_hashes[-1][:-1]) + hashes[shift:])
        for start, end in pairwise(words.offsets.tolist()):
            width = max(min(shingle_size, end - start), 1)
            shingles = np.sort(ngram_hashes[width - 1][start : end - width + 1])
            sets.append(
                np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
            )
    return sets


def signatures(sets: Sequence[np.ndarray], num_hashes: int) -> np.ndarray:
    """Return one row of 16-bit MinHash values per set. Empty sets get an all-zero signature."""
    result = np.zeros((len(sets), num_hashes), np.uint16)
    multipliers = (
        splitmix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    non_empty = np.flatnonzero(sizes)
    chunk_ids = lengths_to_offsets(sizes[non_empty])[:-1] // _CHUNK_SHINGLES
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(non_empty)]
    ):
        rows = non_empty[start:end]
        values = splitmix64(np.concatenate([sets[row] for row in rows])).astype(
            np.uint32
        )
        offsets = lengths_to_offsets(sizes[rows])[:-1]
        min_hashes = np.array(
            [np.minimum.reduceat(values * m, offsets) for m in multipliers]
        )
        result[rows] = splitmix64(min_hashes.T.astype(np.uint64)).astype(np.uint16)
    return result


def find_component_roots(
    sets: Sequence[np.ndarray], sizes: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return, for each non-empty input set, the smallest index in its connected component.

    Two sets are adjacent if their Jaccard similarity is at least ``threshold_pct`` percent. This
    depends only on their ``sizes`` and their symmetric difference, so the sets may be passed as
    their symmetric differences from any common reference set.
    """
    input_sizes = np.array([len(shingles) for shingles in sets])
    _, shingle_ids, doc_freq = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    # A shingle in only one set is in no intersection, and a shingle in every set is in all of them.
    is_informative = (doc_freq > 1) & (doc_freq < len(sets))
    mask = is_informative[shingle_ids]
    set_ids = np.repeat(np.arange(len(sets)), input_sizes)[mask]
    chunk_ids, columns = np.divmod(
        lengths_to_offsets(is_informative)[shingle_ids[mask]], _MATRIX_COLUMNS
    )

    intersections = np.full(
        (len(sets), len(sets)), np.count_nonzero(doc_freq == len(sets))
    )
    for chunk_id in np.unique(chunk_ids):
        in_chunk = chunk_ids == chunk_id
        incidence = np.zeros((len(sets), columns[in_chunk].max() + 1), np.float32)
        incidence[set_ids[in_chunk], columns[in_chunk]] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    diff_sizes = input_sizes[:, None] + input_sizes - 2 * intersections
    adjacency = (100 + threshold_pct) * diff_sizes <= (100 - threshold_pct) * (
        sizes[:, None] + sizes
    )

    roots = np.full(len(sets), -1)
    for root in range(len(sets)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots

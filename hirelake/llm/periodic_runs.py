"""Find periodic runs (maximal repetitions) in text using internal pattern matching.

A run with period q matches itself, shifted by q, for at least q words. That match contains an
aligned block of about q/4 to q/2 words, which occurs again q words later. So for each block of
1, 2, 4, ... words, we search for its occurrences in the window two to four blocks ahead. These are
found by range successor queries over the suffixes that start with the block, and form at most a few
arithmetic progressions, which give the candidate periods (Kociumaka et al., 2015). Each candidate
is then extended in both directions. No hashing is used, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from hirelake.llm.batches import map_texts, lengths_to_offsets, split_words
from hirelake.llm.suffix_index import SuffixIndex

MIN_RUN_WORDS = 12
_RESULT_SCHEMA = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


class Runs(NamedTuple):
    """Periodic runs in a batch of sequences, ordered by sequence, start and period."""

    sequence: np.ndarray
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def periodic_runs(text: Column | str, min_words: int = MIN_RUN_WORDS) -> Column:
    """Return a struct with the full text's periodic ``runs`` and its ``collapsed`` form.

    Words are split on ASCII whitespace and indexed from 0. Each run has a ``start``, a ``length``
    and its smallest ``period``. It spans at least two periods and ``min_words`` words, and cannot
    be extended in either direction. Runs may overlap or nest, and are ordered by start, then period.
    ``collapsed`` drops the words after each run's first period and joins the rest with single spaces.

    Text that is null or has no words has no runs and collapses to an empty string. A text of n
    words uses about 8 log2(n) bytes per word, however repetitive it is. Rows are processed
    independently with no shuffle, so duplicate rows, empty tables and other columns need no
    special handling.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        runs = find_runs(words.codes, words.offsets, min_words)
        run_structs = (
            pa.record_batch(runs._asdict()).drop_columns("sequence").to_struct_array()
        )
        run_offsets = runs.sequence.searchsorted(np.arange(len(texts) + 1))

        run_starts = words.offsets[runs.sequence] + runs.start
        num_bins = len(words.codes) + 1
        start_counts = np.bincount(run_starts + runs.period, minlength=num_bins)
        end_counts = np.bincount(run_starts + runs.length, minlength=num_bins)
        keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
        retained_words = pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[words.offsets],
            words.vocabulary.take(words.codes[keep_mask]),
        )
        fields = {
            "runs": pa.ListArray.from_arrays(run_offsets, run_structs),
            "collapsed": pc.binary_join(
                retained_words, pa.scalar(" ", words.vocabulary.type)
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    return map_texts(text, process_batch, _RESULT_SCHEMA)


def find_runs(codes: np.ndarray, offsets: np.ndarray, min_length: int) -> Runs:
    """Find all runs of at least ``min_length`` symbols in each ``codes[offsets[i]:offsets[i + 1]]``."""
    index = SuffixIndex(codes, offsets)
    # Every run matches itself over at least half of ``min_length``, so smaller blocks can be skipped.
    min_level = ((max(min_length, 1) + 3) // 4).bit_length() - 1
    runs = np.empty((3, 0), np.int64)
    for level in range(min_level, len(index.ranks) - 1):
        min_period = 1 if level == min_level else (2 << level) - 1
        for position, period in _iter_candidates(index, level, min_period):
            start, end = index.stretch(position, period)
            is_run = end - start >= np.maximum(2 * period, min_length)
            runs = _keep_smallest_periods(
                np.hstack([runs, np.array([start, end, period])[:, is_run]])
            )
    start, end, period = runs[:, np.lexsort((runs[2], runs[0]))]
    return Runs(
        index.owner[start], index.place[start].astype(np.int64), end - start, period
    )


def _iter_candidates(
    index: SuffixIndex, level: int, min_period: int
) -> Iterator[np.ndarray]:
    """Yield arrays of candidate positions and periods, one block-sized window at a time."""
    block_size = 1 << level
    max_period = (4 << level) - 2
    blocks = index.repeated_blocks(level)
    min_shift = np.full(blocks.shape[1], min_period)
    while len(min_shift):
        first_shift = index.next_shift(blocks, min_shift)
        in_range = (first_shift > 0) & (first_shift <= max_period)
        blocks = blocks[:, in_range]
        first_shift = first_shift[in_range]
        position = blocks[0]
        step = index.next_shift(blocks, first_shift + 1) - first_shift

        # If two occurrences are more than half a block apart, a third cannot fit in the window.
        is_pair = (2 * step > block_size) & (step < block_size)
        is_dense = (step > 0) & (2 * step <= block_size)
        yield np.hstack(
            [
                [position, first_shift],
                [position[is_pair], (first_shift + step)[is_pair]],
                *_candidates_from_progressions(
                    index,
                    block_size,
                    *np.array([position, first_shift, step])[:, is_dense],
                ),
            ]
        )
        has_next_window = first_shift + block_size <= max_period
        blocks = blocks[:, has_next_window]
        min_shift = first_shift[has_next_window] + block_size


def _candidates_from_progressions(
    index: SuffixIndex,
    block_size: int,
    position: np.ndarray,
    first_shift: np.ndarray,
    step: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield the shifts in ``first_shift``, ``first_shift + step``, ... that could be a run's period.

    The block and its occurrences each lie in an interval with period ``step``. A match can extend
    beyond these intervals only if the shift aligns their starts or their ends. A match within them
    is long enough only if the intervals touch, in which case every shift may give a separate run.
    """
    start, end = index.stretch(position, step)
    match_start, match_end = index.stretch(position + first_shift, step)
    has_gap = end < match_start
    for shift in (match_start - start, match_end - end):
        # Aligning a long interval with a short one can shift the block past all its occurrences.
        is_occurrence = (first_shift <= shift) & (
            position + shift + block_size <= match_end
        )
        yield np.array([position, shift])[:, has_gap & is_occurrence]

    is_touching = ~has_gap & (start != match_start)
    num_terms = is_touching * (
        (np.minimum(match_end - block_size - position - first_shift, block_size - 1))
        // step
        + 1
    )
    term_index = np.arange(num_terms.sum()) - np.repeat(
        lengths_to_offsets(num_terms)[:-1], num_terms
    )
    position, first_shift, step = np.repeat(
        [position, first_shift, step], num_terms, axis=1
    )
    yield np.array([position, first_shift + term_index * step])


def _keep_smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Deduplicate runs by start and end, since multiples of a period yield the same interval."""
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]

"""Bloom filter cascade for exact membership tests over a known key universe, at a few bits per key.

Level 0 encodes the member keys. Level 1 encodes level 0's false positives from the rest of the
universe, level 2 encodes the members that are false positives of level 1, and so on until a level
has no false positives (Larisch et al., "CRLite", 2017). A lookup stops at the first level that
rejects the key: the key is a member if it passed an odd number of levels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.batches import lengths_to_offsets, splitmix64
from hirelake.session import checkpoint

# Each level has a false positive rate of about 2 ** -_NUM_HASHES, at 1.44 bits per hash per key.
_NUM_HASHES = 7
# Enough for 200 million member keys.
MAX_CASCADE_BYTES = 256 << 20
# Size of the bitmaps that ``bitmap_construct_agg`` returns.
_BITMAP_BITS = 32_768


class BloomCascade:
    """A cascade of broadcast Bloom filters. Lookups are exact for keys in its build universe."""

    def __init__(self, levels: Sequence[Broadcast]):
        self.levels = list(levels)

    @staticmethod
    def build(
        members_df: DataFrame,
        universe_df: DataFrame,
        max_bytes: int = MAX_CASCADE_BYTES,
    ) -> BloomCascade:
        """Build a cascade on ``key`` from ``members_df``, with no false positives in ``universe_df``.

        The universe is scanned once, and only the keys that pass level 0 are shuffled. Null keys
        are ignored and duplicates count once. Raises ``ValueError`` if the cascade would exceed
        ``max_bytes``, before the oversized level is collected to the driver.
        """
        include_df = checkpoint(_hash_keys(members_df).distinct())
        exclude_df = _hash_keys(universe_df)
        levels, total_bytes = [], 0
        while num_keys := include_df.count():
            level_bytes = 8 * math.ceil(num_keys * _NUM_HASHES / math.log(2) / 64)
            total_bytes += level_bytes
            if total_bytes > max_bytes:
                raise ValueError(
                    f"the cascade needs over {max_bytes} bytes; split the list"
                )
            bits = _build_level_bits(include_df, len(levels), level_bytes)
            levels.append(members_df.sparkSession.sparkContext.broadcast(bits))
            false_positives_df = exclude_df.filter(
                _might_contain(levels[-1], len(levels) - 1)
            )
            if len(levels) == 1:
                false_positives_df = false_positives_df.distinct().exceptAll(include_df)
            include_df, exclude_df = checkpoint(false_positives_df), include_df
        return BloomCascade(levels)

    def lists(self, keys: Column) -> Column:
        """Map an array of non-null keys to a boolean array marking which ones are members."""
        levels = self.levels

        @F.arrow_udf("array<boolean>")
        def check_membership(hash_lists: pa.Array) -> pa.Array:
            hashes = _hashes_to_numpy(hash_lists.flatten())
            is_member = np.zeros(hashes.shape[1], bool)
            candidates = np.arange(len(is_member))
            for depth, level in enumerate(levels):
                candidates = candidates[
                    _contains(level.value, hashes[:, candidates], depth)
                ]
                is_member[candidates] = depth % 2 == 0
            return pa.ListArray.from_arrays(
                lengths_to_offsets(hash_lists.value_lengths().fill_null(0)), is_member
            )

        return check_membership(F.transform(keys, _hash_key))


def _hash_key(key: Column) -> Column:
    return F.struct(
        F.xxhash64(key).alias("high"), F.xxhash64(F.lit(1), key).alias("low")
    )


def _hash_keys(keys_df: DataFrame) -> DataFrame:
    return keys_df.filter(F.isnotnull("key")).select(
        _hash_key(F.col("key")).alias("hash")
    )


def _hashes_to_numpy(hashes: pa.StructArray) -> np.ndarray:
    return np.stack([field.to_numpy().view(np.uint64) for field in hashes.flatten()])


def _probe_positions(
    hashes: np.ndarray, depth: int, num_bytes: int
) -> Iterator[np.ndarray]:
    """Yield every key's bit position in a level of ``num_bytes``, one array per hash function."""
    for seed in range(depth * _NUM_HASHES, (depth + 1) * _NUM_HASHES):
        positions = splitmix64(
            hashes[0] ^ splitmix64(hashes[1] + np.uint64(seed))
        ) % np.uint64(8 * num_bytes)
        yield positions.view(np.int64)


def _contains(bits: np.ndarray, hashes: np.ndarray, depth: int) -> np.ndarray:
    probed_bits = [
        bits[pos >> 3] >> (pos & 7) & 1
        for pos in _probe_positions(hashes, depth, len(bits))
    ]
    return np.all(probed_bits, axis=0)


def _might_contain(level: Broadcast, depth: int) -> Column:
    @F.arrow_udf("boolean")
    def probe_level(hashes: pa.Array) -> pa.Array:
        return pa.array(_contains(level.value, _hashes_to_numpy(hashes), depth))

    return probe_level("hash")


def _build_level_bits(hashes_df: DataFrame, depth: int, num_bytes: int) -> np.ndarray:
    """Build a level's bit array by aggregating bitmaps on executors and streaming them to the driver."""

    def emit_bit_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for positions in _probe_positions(
                _hashes_to_numpy(batch["hash"]), depth, num_bytes
            ):
                yield pa.record_batch(
                    list(np.divmod(positions, _BITMAP_BITS)), ["bitmap", "bit"]
                )

    bitmaps_df = (
        hashes_df.mapInArrow(emit_bit_positions, "bitmap long, bit long")
        .groupBy("bitmap")
        .agg(F.bitmap_construct_agg("bit"))
    )
    bits = np.zeros(
        (math.ceil(8 * num_bytes / _BITMAP_BITS), _BITMAP_BITS // 8), np.uint8
    )
    for bitmap_index, bitmap in bitmaps_df.toLocalIterator():
        bits[bitmap_index] = np.frombuffer(bitmap, np.uint8)
    return bits.ravel()[:num_bytes]

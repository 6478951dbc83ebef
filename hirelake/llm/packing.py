"""Bounded-space online bin packing of tokenized documents into training sequences.

Each partition keeps a fixed number of windows (bins) open and places pieces by best fit. When a
piece fits in none, the fullest window is emitted to make room. Only the windows still open at the
end of a partition are shuffled, and they are merged with the same algorithm.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hirelake.llm.batches import (
    limit_arrow_batch_size,
    to_record_batches,
    release_memory,
    iter_slices,
    sanitize_text,
)
from hirelake.llm.bpe import INDEX_BYTES, Vocabulary, encode_texts
from hirelake.scale.joins import union_all
from hirelake.session import new_scratch_path

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
# A sequence id holds a counter in this many low bits, and the packer id in the high bits.
_COUNTER_BITS = 32
_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "ids": pa.binary(),
        "left_over": pa.bool_(),
    }
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence format and per-task memory limits for packing.

    A window with more than ``max_padding`` free slots is filled with the head of the next piece
    before it is emitted; set it to ``length`` to split only documents longer than a sequence. Each
    merge task combines the open windows of ``merge_width`` upstream tasks.
    """

    length: int = 1024
    separator_id: int = 0
    open_windows: int = 64
    max_padding: int = 4
    merge_width: int = 128

    def __post_init__(self):
        if (
            min(
                self.length,
                self.open_windows,
                self.max_padding + 1,
                self.merge_width - 1,
            )
            < 1
        ):
            raise ValueError(f"cannot pack with {self}")


def pack_documents(
    docs_df: DataFrame, vocabulary: Vocabulary, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize ``(doc_id, text)``, append the separator to each document, and pack the token ids.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``sequence_id`` and contiguous ``offset`` in that sequence, and the
    ``ids`` as ``TOKEN_ID_DTYPE`` bytes. Every token is in exactly one piece, and all sequences but
    one have at most ``max_padding`` free slots. Which pieces share a sequence depends on the
    partitioning.

    A null or empty text yields only the separator, and a long text spans multiple sequences. Each
    row is a separate document, even if its id is null or the row is duplicated. Ties between
    equally full windows go to the one that reached that size first. Other columns are ignored, and
    empty input gives an empty result.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(config, TaskContext.get().partitionId())
        yield from packer.pack(
            _tokenize_documents(batches, vocabulary, config.separator_id), last=False
        )
        release_memory()

    limit_arrow_batch_size(docs_df.sparkSession)
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    round_dfs = [
        _checkpoint_pieces(
            texts_df.mapInArrow(pack_partition, from_arrow_schema(_PIECES_SCHEMA))
        )
    ]
    packer_id = F.shiftright("sequence_id", _COUNTER_BITS)
    while True:
        summary_df = round_dfs[-1].agg(
            F.min(packer_id), F.max(packer_id), F.bool_or("left_over")
        )
        min_id, max_id, has_leftovers = summary_df.first()
        if not has_leftovers:
            return union_all(round_dfs).where("NOT left_over").drop("left_over")
        merge_group_id = max_id + 1 + F.floor((packer_id - min_id) / config.merge_width)
        leftovers_df = (
            round_dfs[-1].where("left_over").withColumn("merger", merge_group_id)
        )
        round_dfs.append(
            _checkpoint_pieces(
                _repack_leftovers(
                    leftovers_df, config, max_id - min_id < config.merge_width
                )
            )
        )


def assemble_sequences(
    pieces_df: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, n_tokens, boundaries, ids)`` for a data loader.

    ``boundaries`` are the start offsets of the pieces. The ids are padded to the full length with
    the separator, unless ``n_tokens`` is a power of two. Each piece must appear once, as returned
    by ``pack_documents``. Other columns are ignored, and empty input gives an empty result.
    """
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padding = F.lit(np.array([config.separator_id], TOKEN_ID_DTYPE).tobytes())
    padded_ids = F.rpad(ids, config.length * TOKEN_ID_DTYPE.itemsize, padding)
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("boundaries"),
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
    )


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[_Piece, _Piece]:
        head = self._replace(ids=self.ids[:length])
        return head, self._replace(start=self.start + length, ids=self.ids[length:])


@dataclass
class _Window:
    free: int
    pieces: list[_Piece] = field(default_factory=list)

    def fill_from(self, piece: _Piece) -> _Piece:
        """Append as much of the piece as fits, and return the remainder."""
        head, remainder = piece.cut(self.free)
        self.pieces.append(head._replace(ids=head.ids.copy()))
        self.free -= len(head.ids)
        return remainder


class _Packer:
    """Best-fit packer for a single task. Open windows are sorted fullest first."""

    def __init__(self, config: PackingConfig, packer_id: int):
        self.packing, self.number = config, packer_id
        self.open: list[_Window] = []

    def pack(self, pieces: Iterable[_Piece], last: bool) -> Iterator[pa.RecordBatch]:
        """Pack all pieces. Unless ``last`` is set, windows still open are flagged ``left_over``."""
        return to_record_batches(self._rows(pieces, last), _PIECES_SCHEMA, "ids")

    def _rows(self, pieces: Iterable[_Piece], last: bool) -> Iterator[dict]:
        for counter, (window, is_leftover) in enumerate(self._windows(pieces, last)):
            offset = 0
            for piece in window.pieces:
                yield piece._asdict() | {
                    "length": len(piece.ids),
                    "sequence_id": self.number << _COUNTER_BITS | counter,
                    "offset": offset,
                    "ids": piece.ids.tobytes(),
                    "left_over": is_leftover,
                }
                offset += len(piece.ids)

    def _windows(
        self, pieces: Iterable[_Piece], last: bool
    ) -> Iterator[tuple[_Window, bool]]:
        for piece in pieces:
            yield from (
                (closed, False)
                for closed in self._place(piece, self.packing.open_windows)
            )
        # No merge round follows the last packer, so repack its emptiest windows into the others.
        while (
            last
            and len(self.open) > 1
            and self.open[-2].free > self.packing.max_padding
        ):
            for piece in self.open.pop().pieces:
                yield from ((closed, False) for closed in self._place(piece, limit=1))
        yield from ((window, not last) for window in self.open)

    def _place(self, piece: _Piece, limit: int) -> Iterator[_Window]:
        """Place one piece without opening windows beyond ``limit``, and yield any that close."""
        get_free_slots = attrgetter("free")
        while len(piece.ids):
            best_fit_index = bisect_left(self.open, len(piece.ids), key=get_free_slots)
            if best_fit_index < len(self.open):
                window = self.open.pop(best_fit_index)
            elif len(piece.ids) >= self.packing.length or len(self.open) < limit:
                window = _Window(self.packing.length)
            else:
                window = self.open.pop(0)
                if window.free <= self.packing.max_padding:
                    yield window
                    continue
            piece = window.fill_from(piece)
            if window.free:
                insort(self.open, window, key=get_free_slots)
            else:
                yield window


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, separator_id: int
) -> Iterator[_Piece]:
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for texts in iter_slices(batch["text"], INDEX_BYTES):
            for encoded in chain.from_iterable(encode_texts(texts, vocabulary)):
                ids = np.append(encoded.values.to_numpy(), separator_id).astype(
                    TOKEN_ID_DTYPE
                )
                yield _Piece(next(doc_ids), len(ids), 0, ids)


def _repack_leftovers(
    leftovers_df: DataFrame, config: PackingConfig, last: bool
) -> DataFrame:
    """Repack the leftover pieces in each merge group, longest first."""

    def repack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
        pieces = (
            _Piece(
                row["doc_id"],
                row["doc_tokens"],
                row["start"],
                np.frombuffer(row["ids"], TOKEN_ID_DTYPE),
            )
            for row in group.sort_by(sort_keys).to_pylist()
        )
        return pa.Table.from_batches(
            _Packer(config, key[0].as_py()).pack(pieces, last), _PIECES_SCHEMA
        )

    return leftovers_df.groupBy("merger").applyInArrow(
        repack_group, from_arrow_schema(_PIECES_SCHEMA)
    )


def _checkpoint_pieces(pieces_df: DataFrame) -> DataFrame:
    """Materialize the pieces as Parquet in shared storage, so placement reads can prune ``ids``."""
    spark = pieces_df.sparkSession
    path = new_scratch_path(spark, "pieces")
    pieces_df.write.parquet(path, compression="zstd")
    return spark.read.schema(pieces_df.schema).parquet(path)

"""Write WARC archives, make them splittable, and read their records through an index.

A WARC file compressed as a single gzip stream can only be read sequentially, by one task.
``normalise_archives`` decompresses such a file once, rewrites each record as a separate gzip member,
and writes a sidecar index of offsets. Any record can then be fetched with a single seek.

Tasks write to a temporary file and rename it to a deterministic name, so task retries are
idempotent. Folders must be on storage shared by all executors.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hirelake.llm.batches import (
    limit_arrow_batch_size,
    to_record_batches,
    sanitize_text,
)
from hirelake.llm.warc_format import (
    RECORD_END,
    parse_headers,
    format_headers,
    new_file,
    open_file,
    iter_records,
)
from hirelake.scale.joins import broadcast_if_small, join_group_aggregates
from hirelake.session import checkpoint
from hirelake.sources.folders import Folder

# Below this payload size, a revisit record saves no space.
MIN_REVISIT_BYTES = 100
INDEX_SUFFIX = ".idx.jsonl"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS

_INDEX_SCHEMA = "file string, offset long, length long, record_type string, record_id string, url string"
_NORMALISED_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "path": pa.string(),
        "records": pa.int64(),
        "error": pa.string(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(pages: DataFrame, folder: str, crawled_at: datetime) -> DataFrame:
    """Write ``(page_id, url, html)`` rows as one single-stream gzip WARC file per partition.

    Returns ``(path, records)``. Payloads of at least ``MIN_REVISIT_BYTES`` are deduplicated: the
    page with the smallest id is written as a response record, and the rest as revisit records with
    no payload. Page ids are stored in the ``Page-ID`` and ``Refers-To-Page-ID`` headers.

    Null HTML becomes an empty payload, and payloads may have any size. The header for a null id or
    URL is omitted, and null ids rank last. Every row produces a record; rows tied for the smallest
    id are all responses. Other columns are ignored, and an empty input writes no files.
    """
    folder = Folder(pages.sparkSession, folder).absolute()
    warc_date = crawled_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    with_digests = pages.select(
        "page_id", "url", sanitize_text("html").cast("binary").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    originals = checkpoint(
        with_digests.where(F.length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches)
        if not (first_row := next(rows, None)):
            return
        path = f"{folder}/pages-{TaskContext.get().partitionId():05d}.warc.gz"
        with (
            new_file(path) as file,
            gzip.GzipFile("", "wb", 1, file, mtime=0) as stream,
        ):
            for count, page in enumerate(chain([first_row], rows), start=1):
                stream.write(_build_page_record(page, warc_date, f"{path}#{count}"))
        yield pa.record_batch({"path": [path], "records": [count]})

    limit_arrow_batch_size(pages.sparkSession)
    originals = broadcast_if_small(originals, originals.count())
    with_originals = join_group_aggregates(with_digests, originals, ["digest"], "left")
    return checkpoint(
        with_originals.mapInArrow(write_partition, "path string, records long")
    )


def normalise_archives(
    archives: DataFrame, folder: str, compression_level: int = 3
) -> DataFrame:
    """Rewrite each archive ``path`` into ``folder`` with one gzip member per record, plus an index.

    Returns ``(source, path, records, error)``. Record bytes and order are preserved. A source may
    be single-member gzip, multi-member gzip, or uncompressed. It is streamed once, and a task holds
    one compressed record in memory at a time. If a source is corrupt, the records read up to that
    point are kept and ``error`` describes the failure. Null and duplicate paths are ignored.
    """
    folder = Folder(archives.sparkSession, folder).absolute()
    sources = checkpoint(archives.select("path").dropna().distinct())

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            yield pa.RecordBatch.from_pylist(
                [_normalise_archive(row["path"], folder, compression_level)],
                _NORMALISED_SCHEMA,
            )

    one_per_task = sources.repartitionByRange(max(sources.count(), 1), "path")
    return checkpoint(
        one_per_task.mapInArrow(
            normalise_partition, from_arrow_schema(_NORMALISED_SCHEMA)
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of a folder of normalised archives. Filter it to fetch a subset of records.

    There is one row per record, regardless of its size. An empty or missing folder returns no rows.
    """
    archive_folder = Folder(spark, folder)
    if archive_folder.exists():
        entries = spark.read.schema(_INDEX_SCHEMA).json(
            folder, pathGlobFilter=f"*{INDEX_SUFFIX}"
        )
    else:
        entries = spark.createDataFrame([], _INDEX_SCHEMA)
    return entries.withColumn(
        "path", F.concat(F.lit(f"{archive_folder.absolute()}/"), "file")
    ).drop("file")


def read_records(index: DataFrame, split_bytes: int = 8 << 20) -> DataFrame:
    """Fetch the record for each index row as ``(path, offset, fields, http_fields, payload)``.

    Header names are lowercased. The payload is the HTTP body, or the whole content block for
    non-HTTP records. Archives are distributed across tasks in splits of ``split_bytes``.

    Duplicate index rows produce duplicate records, and rows with a null path, offset or length are
    dropped. An empty block produces an empty payload, and large blocks are read in full. Other
    columns are ignored, and an empty index returns no records.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            _fetch_records(_rows(batches)), _RECORDS_SCHEMA, "payload"
        )

    # Index rows are tiny compared with their records, so AQE must not coalesce partitions by size.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        index.select("path", "offset", "length")
        .dropna()
        .repartition(num_partitions, "path", F.floor(F.col("offset") / split_bytes))
        .sortWithinPartitions("path", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _build_page_record(page: dict, warc_date: str, record_location: str) -> bytes:
    def make_record_id(name: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    has_duplicates = page["original"] is not None
    is_revisit = has_duplicates and page["original"] != page["page_id"]
    # Revisits may be written by other tasks, so they must be able to derive the original's id.
    original_id = (
        make_record_id(f"{warc_date} {page['original']} {page['digest']}")
        if has_duplicates
        else None
    )
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = format_headers("HTTP/1.1 200 OK", http_fields) + (
        b"" if is_revisit else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": (
            original_id
            if has_duplicates and not is_revisit
            else make_record_id(record_location)
        ),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = original_id
        fields["Refers-To-Page-ID"] = page["original"]
    return format_headers("WARC/1.1", fields) + block + RECORD_END


def _normalise_archive(source: str, folder: str, compression_level: int) -> dict:
    # Sources in different folders may share a file name, so append a hash of the full path.
    stem = (
        posixpath.basename(source)
        .removesuffix(".gz")
        .removesuffix(".warc")
        .lstrip("_.")
    )
    file_name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    report = {
        "source": source,
        "path": f"{folder}/{file_name}",
        "records": 0,
        "error": None,
    }

    # The index is opened before the archive and so committed after it, marking it as complete.
    with (
        open_file(source) as source_file,
        new_file(report["path"] + INDEX_SUFFIX) as index,
        new_file(report["path"]) as archive,
    ):
        stream = (
            gzip.GzipFile(fileobj=source_file)
            if source_file.peek(2).startswith(b"\x1f\x8b")
            else source_file
        )
        try:
            for header, fields, chunks in iter_records(stream):
                compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
                parts = [
                    compressor.compress(part)
                    for part in chain([header], chunks, [RECORD_END])
                ]
                member = b"".join([*parts, compressor.flush()])
                entry = {
                    "file": file_name,
                    "offset": archive.tell(),
                    "length": len(member),
                    "record_type": fields.get("warc-type"),
                    "record_id": fields.get("warc-record-id"),
                    "url": fields.get("warc-target-uri"),
                }
                archive.write(member)
                index.write(json.dumps(entry).encode() + b"\n")
                report["records"] += 1
        except (EOFError, ValueError, zlib.error, gzip.BadGzipFile) as exc:
            report["error"] = str(exc)
    return report


def _fetch_records(entries: Iterator[dict]) -> Iterator[dict]:
    for path, archive_entries in groupby(entries, itemgetter("path")):
        with open_file(path) as archive:
            for entry in archive_entries:
                archive.seek(entry["offset"])
                record = zlib.decompress(archive.read(entry["length"]), _GZIP_WBITS)
                _, fields, chunks = next(iter_records(io.BytesIO(record)))
                http_header, payload = b"", b"".join(chunks)
                if fields.get("content-type", "").startswith("application/http"):
                    http_header, _, payload = payload.partition(RECORD_END)
                yield entry | {
                    "fields": fields,
                    "http_fields": parse_headers(http_header),
                    "payload": payload,
                }

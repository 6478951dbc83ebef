"""WARC 1.1 record serialization and parsing, and streaming I/O on any Arrow file system."""

from __future__ import annotations

import io
import posixpath
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

RECORD_END = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 20
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")
_LINE_FOLDING = re.compile(r"\n[ \t]+")


def format_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize WARC or HTTP headers, omitting nulls and percent-encoding control characters."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    escaped = (
        line if line.isprintable() else _CONTROL.sub(_percent_encode, line)
        for line in lines
    )
    return "\r\n".join([start_line, *escaped]).encode() + RECORD_END


def _percent_encode(found: re.Match) -> str:
    return quote(found[0])


def parse_headers(header: bytes) -> dict[str, str]:
    """Parse WARC or HTTP headers into a dict keyed by lowercase field name."""
    unfolded = _LINE_FOLDING.sub(
        " ", header.decode(errors="replace").replace("\r\n", "\n")
    )
    lines = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.lower(): value.strip(" \t") for name, colon, value in lines if colon}


def iter_records(
    stream: BinaryIO,
) -> Iterator[tuple[bytes, dict[str, str], Iterator[bytes]]]:
    """Yield each record's raw header, parsed fields, and an iterator over its content block.

    Consume a block's chunks before advancing to the next record. Raises ``ValueError`` if a record
    is malformed and ``EOFError`` if it is truncated.
    """
    while line := stream.readline(_CHUNK_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts at {line[:40]!r}")
        header = line
        while line.strip():
            line = stream.readline(_CHUNK_BYTES - len(header))
            if not line.endswith(b"\n"):
                raise EOFError("a record's head does not end")
            header += line
        fields = parse_headers(header)
        content_length = fields.get("content-length", "")
        if not content_length.isdecimal():
            raise ValueError("a record has no length")
        yield header, fields, _iter_chunks(stream, int(content_length))


def _iter_chunks(stream: BinaryIO, length: int) -> Iterator[bytes]:
    while length:
        if not (chunk := stream.read(min(length, _CHUNK_BYTES))):
            raise EOFError("a record's block is cut off")
        length -= len(chunk)
        yield chunk


def open_file(address: str) -> BinaryIO:
    """Open a file for random access, buffered so that nearby reads need no extra I/O."""
    filesystem, path = _resolve_filesystem(address)
    return io.BufferedReader(filesystem.open_input_file(path), _CHUNK_BYTES)


@contextmanager
def new_file(address: str) -> Iterator[BinaryIO]:
    """Write a file atomically via a temporary file and rename, so task retries are safe."""
    filesystem, path = _resolve_filesystem(address)
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path, which is unescaped and uses other schemes, to an Arrow file system."""
    if match := re.fullmatch(r"(?:file:(?://)?)?(/.*)", address):
        return fs.LocalFileSystem(), match[1]
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", address), safe=":/@")
    )

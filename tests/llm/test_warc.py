"""Test WARC round trips and verify the written archives with the standard library."""

import gzip
import hashlib
import json
import random
import re
from pathlib import Path

from hirelake.llm import queries, warc
from tests.builders import NOW, make_column_df, make_df
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.llm.corpus import PAGES, export_table, prose


def record(record_id, block):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: x:{record_id}\r\n"
    return (
        f"{header}content-length:\r\n {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def local(path):
    return Path(path.removeprefix("file:"))


def test_edge_case_pages_round_trip_as_responses_and_revisits(spark, tmp_path):
    shared_html = "é" * 50
    small_html = "é" * 49 + "x"
    # Synthetic payload that mimics the end of its own record and the start of another.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    cases = [
        (None, shared_html, 3),
        (1, None, None),
        (2, "", None),
        *[(3, shared_html, None)] * 2,
    ]
    cases += [
        (4, shared_html, 3),
        (5, small_html, None),
        (6, small_html, None),
        (7, fake_boundary, None),
    ]
    cases += [(8, prose(1, 400_000), None)]
    urls = [None, "http://x/\r\nPage-ID: 99", ""]
    rows = [
        {"page_id": n, "html": html, "url": urls[(n or 0) % 3]} for n, html, _ in cases
    ]

    assert collect_sorted_tuples(
        queries.archived_pages(spark, export_table(tmp_path / "odd", PAGES, rows))
    ) == [
        (
            page_id,
            len(payload := (html or "").encode()),
            hashlib.sha256(payload).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, html, original_id in cases
    ]
    assert queries.archived_pages(
        spark, export_table(tmp_path / "none", PAGES, [])
    ).isEmpty()


def test_responses_and_revisits_match_sequential_deduplication_in_id_order(
    spark, tmp_path
):
    rng = random.Random(1)
    first_id_by_payload = {}
    rows = []
    expected = []
    for page_id in range(300):
        html = rng.choice("aé") * rng.choice([0, 49, 50, 99, 100, 700 + page_id % 40])
        payload = html.encode()
        original_id = first_id_by_payload.get(payload) if len(payload) >= 100 else None
        first_id_by_payload.setdefault(payload, page_id)
        record_type = "response" if original_id is None else "revisit"
        rows.insert(rng.randint(0, page_id), {"page_id": page_id, "html": html})
        digest = hashlib.sha256(payload).hexdigest()
        expected.append((page_id, len(payload), digest, record_type, original_id))

    assert (
        collect_sorted_tuples(
            queries.archived_pages(spark, export_table(tmp_path, PAGES, rows))
        )
        == expected
    )


def test_revisit_references_original_and_omits_payload(tmp_path):
    pages_df = make_df(
        PAGES, [{"page_id": n, "html": "same " * 30} for n in (1, 2)]
    ).coalesce(1)
    ((path, record_count),) = collect_sorted_tuples(
        warc.write_archives(pages_df, str(tmp_path), NOW)
    )
    text = gzip.decompress(local(path).read_bytes()).decode()

    first_id, second_id = re.findall("WARC-Record-ID: (.*)\r", text)
    assert re.findall("WARC-Refers-To: (.*)\r", text) == [first_id] != [second_id]
    assert (record_count, text.count("same")) == (2, 30)


def test_each_record_is_written_as_an_indexed_gzip_member(spark, tmp_path):
    records = [
        record(n, prose(n, 200_000 if n == 1 else 900).encode()) for n in range(4)
    ]
    gzip_stream = gzip.compress(b"".join(records))
    # The last two sources are intentionally corrupt.
    sources = {
        "one stream.warc.gz": (gzip_stream, 4, False),
        "members.warc.gz": (b"".join(map(gzip.compress, records)), 4, False),
        "plain.warc": (b"".join(records), 4, False),
        "empty.warc.gz": (b"", 0, False),
        "cut.warc.gz": (gzip_stream[:-500], 3, True),
        "stray.warc": (records[0] + b"garbage\n" + records[1], 1, True),
    }
    for name, (content, _, _) in sources.items():
        (tmp_path / name).write_bytes(content)
    paths_df = make_column_df(
        "string", [None, *(str(tmp_path / name) for name in [*sources, *sources])]
    )
    output_dir = str(tmp_path / "out")
    warc.normalise_archives(paths_df.toDF("place", "path"), output_dir)
    reports = collect_dicts(
        warc.normalise_archives(paths_df.toDF("place", "path"), output_dir)
    )

    assert len(reports) == len(sources) == len(list(Path(output_dir).iterdir())) / 2
    for report in reports:
        _, record_count, is_corrupt = sources[Path(report["source"]).name]
        content = local(report["path"]).read_bytes()
        index = map(
            json.loads,
            local(report["path"] + warc.INDEX_SUFFIX).read_text().splitlines(),
        )
        members = [content[entry["offset"] :][: entry["length"]] for entry in index]
        assert (report["records"], bool(report["error"])) == (record_count, is_corrupt)
        assert list(map(gzip.decompress, members)) == records[:record_count]
        assert b"".join(members) == content

    fetched_df = warc.read_records(
        warc.read_index(spark, output_dir).filter("url = 'x:3'")
    )
    assert (
        collect_sorted_tuples(fetched_df, "payload") == [(prose(3, 900).encode(),)] * 3
    )


def test_archived_pages_match_reference_sql(spark, data_dir):
    expected = connect_duckdb(data_dir).sql(queries.ARCHIVED_PAGES_SQL).to_arrow_table()
    assert_same_rows(queries.archived_pages(spark, data_dir), expected)

"""Tests for parsing job board responses. All bodies, including malformed ones, are synthetic."""

import hashlib
import json
from collections import Counter
from datetime import UTC, datetime
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest

from hirelake.operators import monitoring
from hirelake.queries import feeds as feed_queries
from hirelake.queries.monitoring import board_fetch_health
from hirelake.sources import feeds, landing
from hirelake.sources.boards import BOARDS_BY_NAME, RSS, TOP_LEVEL
from hirelake.sources.tables import COUNTRY_HINTS, FEED_RESPONSES
from tests.builders import NOW, exports, make_df, response
from tests.comparing import (
    assert_same_rows,
    collect_dicts,
    collect_mapping,
    get_query_plan,
    collect_sorted_tuples,
)

HINTS = {"us": "US", "uk": "GB", "canada": "CA", "australia": "AU"}


def read(*responses, min_tags=0):
    board = BOARDS_BY_NAME[responses[0]["board"]]
    hints = [{"board": "elsewhere", "hint": "a", "country": "XX"}]
    hints += [
        {"board": board.name, "hint": hint, "country": code}
        for hint, code in HINTS.items()
    ]
    records = feeds.feed_records(
        make_df(FEED_RESPONSES, responses),
        make_df(COUNTRY_HINTS, hints),
        [board],
        min_tags,
    )
    return collect_dicts(records.orderBy("arrival"))


def select_fields(records, *fields):
    return [tuple(record[field] for field in fields) for record in records]


def rss(*items):
    items_xml = "".join(f"<item>{item}</item>" for item in items)
    header = '<?xml version="1.0"?><rss xmlns:wwr="https://rss.example/ns">'
    return f"{header}<channel>{items_xml}</channel></rss>"


def test_top_level_items_require_id_title_and_description():
    job = {
        "id": 2**62 + 1,
        "position": "Cook",
        "description": "<p>Soup</p>",
        "tags": ["Retail", "AI"],
    }
    body = [
        {"notice": "terms"},
        {
            **job,
            "url": "",
            "apply_url": "apply",
            "location": "Ukraine",
            "salary_max": "70000",
        },
        None,
        7,
        {**job, "position": ""},
        {**job, "description": "<br>&nbsp;"},
        {**job, "tags": "not a list", "date": "2026-03-01"},
    ]
    fields = (
        "item_no",
        "source_id",
        "source_url",
        "location_country",
        "salary_max",
        "posted_at",
    )

    assert select_fields(read(response("remoteok", body)), *fields) == [
        (1, str(2**62 + 1), "apply", "GB", 70_000, NOW),
        (6, str(2**62 + 1), None, "US", None, datetime(2026, 3, 1, tzinfo=UTC)),
    ]
    assert select_fields(read(response("remoteok", body), min_tags=2), "item_no") == [
        (1,)
    ]


def test_deduplicates_within_run_before_dropping_empty_descriptions():
    job = {"id": 1, "title": "Cook", "description": "Soup"}
    records = read(
        response("remotive", {"jobs": [{**job, "description": ""}, {**job, "id": ""}]}),
        response(
            "remotive",
            {"jobs": [{**job, "id": "1"}, {**job, "id": 2}, {**job, "id": 2}]},
        ),
        response("remotive", {"jobs": [job]}, run_id=2),
    )
    assert select_fields(records, "response_id", "item_no", "source_id") == [
        (2, 1, "2"),
        (3, 0, "1"),
    ]


def test_country_sites_are_separate_sources_in_a_fixed_order():
    job = {
        "id": 1,
        "title": " Hybrid cook ",
        "description": "Soup",
        "salary_min": 0,
        "salary_max": 9.9,
    }
    responses = [
        response("adzuna", {"results": [job]}, country=country)
        for country in ("nz", "gb", "us", "gb")
    ]
    records = read(*responses)

    assert select_fields(
        records, "source_rank", "location_country", "salary_currency"
    ) == [
        (8, "US", "USD"),
        (9, "GB", "GBP"),
        (13, "NZ", "NZD"),
    ]
    fields = (
        "title_raw",
        "work_modality",
        "salary_min",
        "salary_max",
        "salary_source",
        "location_raw",
    )
    assert set(select_fields(records, *fields)) == {
        ("Hybrid cook", "hybrid", 0, 9, None, "Unknown")
    }


def test_only_json_numbers_are_parsed_as_epoch_seconds():
    timestamps = [86_400, 1.5, "86400", "2026-03-01", 10**15, True, None]
    body = {
        "data": [
            {"description": "Soup", "created_at": timestamp} for timestamp in timestamps
        ]
    }

    assert [record["posted_at"] for record in read(response("arbeitnow", body))] == [
        datetime(1970, 1, 2, tzinfo=UTC),
        datetime(1970, 1, 1, 0, 0, 1, 500_000, tzinfo=UTC),
        NOW,
        datetime(2026, 3, 1, tzinfo=UTC),
        *[NOW] * 3,
    ]


def test_uses_fallback_ids_and_matches_country_names_exactly():
    jobs = [
        {"id": 5, "slug": "cook", "company": {"headquarters": " CANADA "}},
        {"id": "", "slug": "cook", "company": {"headquarters": "Canada, UK"}},
        {"title": "\U0001f680" * 30},
    ]
    records = read(
        response("himalayas", {"jobs": [{**job, "description": "x"} for job in jobs]})
    )

    assert select_fields(records, "source_id", "location_city", "location_country") == [
        ("himalayas_5", " CANADA ", "CA"),
        ("himalayas_cook", "Canada, UK", "US"),
        ("himalayas_him_" + "\U0001f680" * 20, "Remote", "US"),
    ]


def test_country_is_resolved_from_first_location_matching_a_hint():
    location_lists = [
        [{}, {"name": "Canada"}, {"name": "UK, remote"}],
        [{"name": "Australia"}],
        [],
    ]
    jobs = [
        {"id": n, "contents": "x", "locations": locations}
        for n, locations in enumerate(location_lists)
    ]
    records = read(response("themuse", {"results": jobs}))

    assert select_fields(
        records, "location_raw", "location_city", "location_country", "work_modality"
    ) == [
        (", Canada, UK, remote", "", "CA", "remote"),
        ("Australia", "Australia", "US", "onsite"),
        ("Remote", "Remote", "US", "remote"),
    ]


def test_rss_distinguishes_missing_from_empty_elements():
    body = rss(
        "<title>Acme: Cook: nights</title><wwr:company/><wwr:region/><link> to </link>",
        "<title>Acme: Cook</title><description><![CDATA[<b>R&amp;D</b>]]></description>",
        "<title> </title><description>No title</description>",
        "<title>Cook</title><wwr:company>Big</wwr:company><wwr:region>UK</wwr:region>"
        '<guid isPermaLink="false"> g </guid>',
    )
    records = read(response("wwr", body))

    assert select_fields(
        records, "item_no", "title_raw", "company_name", "description_raw", "source_url"
    ) == [
        (0, "Cook: nights", "Acme", "Acme: Cook: nights", "to"),
        (1, "Cook", "Unknown", "R&D", None),
        (3, "Cook", "Big", "Cook", None),
    ]
    assert select_fields(
        records, "location_raw", "location_city", "location_country"
    ) == [
        ("Worldwide", "Remote", "US"),
        ("Worldwide", "Worldwide", "US"),
        ("UK", "UK", "GB"),
    ]
    digests = [hashlib.md5(guid).hexdigest()[:12] for guid in (b"", b"", b"g")]
    assert [record["source_id"] for record in records] == [
        f"wwr_{digest}" for digest in digests
    ]


def test_rss_extensions_are_resolved_by_namespace_not_prefix():
    body = rss(
        "<title>Cook</title><wwr:company>Big</wwr:company><wwr:region>UK</wwr:region>"
    )
    bodies = (
        body.replace("wwr", "job.s"),
        body.replace("rss.example", "other.example"),
    )
    records = read(*(response("wwr", text) for text in bodies))

    assert select_fields(records, "company_name", "location_raw") == [
        ("Big", "UK"),
        ("Unknown", "Worldwide"),
    ]


def test_search_snippets_derive_default_location_and_currency_from_request():
    job = {
        "title": " Cook ",
        "snippet": "<b>Hybrid</b>&nbsp;R&#39;n&amp;D",
        "description": "No",
    }
    jobs = [
        {
            **job,
            "id": 1,
            "location": " Pune , MH ",
            "salary": "9,00,000 - 6,00,000 in 2026",
        },
        {
            **job,
            "id": 2,
            "snippet": "",
            "description": "hybrid or remote",
            "salary": "1000 or 50k",
        },
        {**job, "id": 3, "company": " Oven ", "salary": "from 1001"},
        {**job, "id": 4, "title": " "},
        {**job, "id": 4},
        job,
    ]
    records = read(
        response("jooble", {"jobs": jobs}, country="IN", search_location="India")
    )

    assert select_fields(
        records, "source_id", "company_name", "location_raw", "location_city"
    ) == [
        ("1", "Unknown", "Pune , MH", "Pune"),
        ("2", "Unknown", "India", "India"),
        ("3", "Oven", "India", "India"),
    ]
    assert select_fields(
        records, "description_raw", "work_modality", "salary_min", "salary_max"
    ) == [
        ("Hybrid R'n&D", "hybrid", 600_000, 900_000),
        ("hybrid or remote", "remote", None, None),
        ("Hybrid R'n&D", "hybrid", 1001, None),
    ]
    assert set(select_fields(records, "title_raw", "salary_currency", "posted_at")) == {
        ("Cook", "INR", NOW)
    }


def test_search_results_use_hashed_ids_and_preserve_html_entities():
    full_job = {
        "title": "Cook",
        "company_name": "Oven",
        "description": "<p>Remote R&amp;D</p>",
        "location": "Hybrid in Pune",
        "apply_options": [{"link": "first"}, {"link": "second"}],
        "detected_extensions": {"posted_at": "2026-03-01"},
    }
    minimal_job = {
        "snippet": "Soup",
        "detected_extensions": {"posted_at": "3 days ago"},
    }
    request = {"country": "GB", "search_text": "chef", "search_location": " Leeds , UK"}
    body = {
        "jobs_results": [
            full_job,
            minimal_job,
            {"description": "<br>", "snippet": "unused"},
        ]
    }
    records = read(response("serpapi", body, **request))

    hash_inputs = (b"CookOven Leeds , UK", b" Leeds , UK")
    digests = [hashlib.md5(text).hexdigest()[:12] for text in hash_inputs]
    assert select_fields(
        records, "source_id", "source_url", "title_raw", "company_name", "posted_at"
    ) == [
        (
            f"serp_{digests[0]}",
            "first",
            "Cook",
            "Oven",
            datetime(2026, 3, 1, tzinfo=UTC),
        ),
        (f"serp_{digests[1]}", None, "chef", "Unknown", NOW),
    ]
    assert select_fields(
        records, "description_raw", "location_raw", "work_modality"
    ) == [
        ("Remote R&amp;D", "Hybrid in Pune", "hybrid"),
        ("Soup", " Leeds , UK", "onsite"),
    ]
    assert set(select_fields(records, "location_city", "salary_currency")) == {
        ("Leeds", "USD")
    }


def test_category_items_preserve_company_url_and_match_hints_exactly():
    full_job = {
        "jobDescription": "a&#39;&amp;lt;",
        "description": "No",
        "companyUrl": "https://Oven/",
    }
    jobs = [
        {
            **full_job,
            "id": 7,
            "jobGeo": " Canada ",
            "url": "",
            "jobUri": "to",
            "jobTitle": "Cook",
        },
        {
            "id": "8",
            "description": "Soup",
            "jobGeo": "Canada, UK",
            "pubDate": "2026-03-01 08:30",
        },
        {**full_job, "id": 8},
    ]
    records = read(response("jobicy", {"jobs": jobs}))

    assert select_fields(
        records, "source_id", "source_url", "title_raw", "company_domain"
    ) == [
        ("jobicy_7", "to", "Cook", "https://Oven/"),
        ("jobicy_8", None, "", None),
    ]
    assert select_fields(
        records, "location_city", "location_country", "description_raw", "posted_at"
    ) == [
        (" Canada ", "CA", "a&#39;<", NOW),
        ("Canada, UK", "US", "Soup", datetime(2026, 3, 1, 8, 30, tzinfo=UTC)),
    ]


def test_entire_response_body_must_be_well_formed():
    rss_body = rss("<title>Cook</title>")
    json_body = '{"jobs": [{"id": 1}, null]}'
    cases = [
        ("wwr", f"\ufeff{rss_body}\n<!-- end -->", 1),
        ("wwr", rss_body[:-3], "malformed body"),
        ("wwr", f"{rss_body} junk", "malformed body"),
        ("wwr", f"junk {rss_body}", "malformed body"),
        ("wwr", rss_body + rss_body[-20:], "malformed body"),
        ("wwr", "<rss/><rss/>", "malformed body"),
        ("wwr", "Service unavailable", "malformed body"),
        ("wwr", "<!DOCTYPE html><html>Busy</html>", 0),
        ("wwr", rss("<title>a & b</title>"), "malformed body"),
        ("wwr", "<html><channel><item/></channel></html>", 0),
        ("wwr", "<rss/>", 0),
        ("jobicy", json_body, 2),
        ("jobicy", json_body[:-1], "malformed body"),
        ("jobicy", f"{json_body} junk", "malformed body"),
        ("jobicy", f'{json_body},"x":1', "malformed body"),
        ("jobicy", f"{json_body},{json_body}", "malformed body"),
        ("remoteok", '[{}]],"x":[[1]', "malformed body"),
        ("jobicy", '{"jobs": [{"id": 1}], "page": tru}', "malformed body"),
        ("jobicy", "null", 0),
        ("jobicy", '{"jobs": {"id": 1}}', 0),
        ("jobicy", f"[{json_body}]", 0),
        ("remoteok", '{"error": "slow down"}', 0),
        ("remoteok", "", "empty body"),
        ("remoteok", None, "empty body"),
        ("pinboard", json_body, "unknown board"),
    ]
    responses = make_df(
        FEED_RESPONSES, [response(board, body) for board, body, _ in cases]
    )
    parsed = responses.select(
        "response_id", feeds.parse_response_items().alias("items")
    )
    item_counts = {
        response_id: len(items)
        for response_id, items in collect_mapping(
            parsed, "response_id", "items"
        ).items()
        if items is not None
    }
    reasons = collect_mapping(
        feeds.unreadable_responses(responses), "response_id", "reason"
    )

    assert {**item_counts, **reasons} == {
        response_id: case[2] for response_id, case in enumerate(cases, 1)
    }


def test_response_files_are_landed_with_request_metadata_from_path(spark, tmp_path):
    response_file = (
        tmp_path
        / "board=serpapi/run_id=7/country=IN/search_location=Pune%2C%20India/12.json"
    )
    response_file.parent.mkdir(parents=True)
    response_file.write_text('{"jobs_results":\n[]}')
    landing_dir = str(tmp_path.with_name(f"{tmp_path.name}-landing"))
    for invalid_path in (
        "board=wwr/run_id=1/notes.txt",
        "board=wwr/run_id=x/3.xml",
        "4.json",
    ):
        (tmp_path / invalid_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / invalid_path).write_text(invalid_path)
    rejected = landing.land_response_files(spark, str(tmp_path), landing_dir)

    assert collect_sorted_tuples(rejected, "body", "reason") == [
        ("4.json", "no board folder"),
        ("board=wwr/run_id=1/notes.txt", "file name is not a number"),
        ("board=wwr/run_id=x/3.xml", "no numbered run folder"),
    ]
    assert collect_sorted_tuples(
        landing.read_responses(spark, landing_dir).drop("fetched_at")
    ) == [(12, 7, "serpapi", "IN", None, "Pune, India", '{"jobs_results":\n[]}')]


def reference_response_items(response_row):
    """Parse a response's items with the standard library; return None if parsing fails."""
    items_path = BOARDS_BY_NAME[response_row["board"]].items_at
    try:
        if items_path == RSS:
            return ElementTree.fromstring(response_row["body"] or "").findall(
                "channel/item"
            )
        parsed = json.loads(response_row["body"] or "")
    except (ValueError, ElementTree.ParseError):
        return None
    items = parsed if items_path == TOP_LEVEL else parsed.get(items_path)
    return items if isinstance(items, list) else []


@pytest.fixture(scope="module")
def landed(data_dir):
    return pq.read_table(FEED_RESPONSES.path_in(data_dir)).to_pylist()


def test_fetch_health_matches_stdlib_parsers(spark, data_dir, landed):
    expected = Counter()
    for row in landed:
        items = reference_response_items(row)
        group_key = (row["board"], row["fetched_at"].date())
        expected[*group_key, "responses"] += 1
        expected[*group_key, "failed"] += not row["body"]
        expected[*group_key, "unreadable"] += bool(row["body"]) and items is None
        expected[*group_key, "no_items"] += items == []
        expected[*group_key, "items"] += len(items or [])
    runs = {(row["board"], row["fetched_at"].date(), row["run_id"]) for row in landed}
    expected.update((board, day, "runs") for board, day, _ in runs)

    health = board_fetch_health(spark, data_dir).unpivot(
        ["board", "fetch_day"], None, "measure", "n"
    )
    assert {row[:3]: row[3] for row in collect_sorted_tuples(health)} == dict(expected)


def test_rss_items_match_stdlib_parser(spark, data_dir, landed):
    expected = [
        (
            row["response_id"],
            item_no,
            "wwr_" + hashlib.md5(guid.encode()).hexdigest()[:12],
        )
        for row in landed
        if row["board"] == "wwr"
        for item_no, item in enumerate(reference_response_items(row) or [])
        for guid in [item.findtext("guid", "").strip()]
        if item.findtext("title", "").strip()
    ]
    records = feed_queries.feed_wwr(spark, data_dir)
    assert collect_sorted_tuples(
        records, "response_id", "item_no", "source_id"
    ) == sorted(expected)


def test_union_feeds_contains_all_board_records_in_load_order(spark, data_dir):
    combined = feed_queries.union_feeds(spark, data_dir)
    for board in BOARDS_BY_NAME:
        board_records = getattr(feed_queries, f"feed_{board}")(spark, data_dir)
        assert_same_rows(
            combined.filter(combined.board == board).select(board_records.columns),
            board_records,
        )

    counts_by_run = Counter()
    for run_id, *_, record_no in collect_sorted_tuples(
        combined, *feeds.LOAD_ORDER_COLUMNS, "record_no"
    ):
        counts_by_run[run_id] += 1
        assert record_no == counts_by_run[run_id]
    ranks = collect_sorted_tuples(combined.select("source_rank", "board").distinct())
    assert [rank for rank, _ in ranks] == list(range(1, 16))
    assert list(dict.fromkeys(board for _, board in ranks)) == list(BOARDS_BY_NAME)


def test_monitoring_reports_dropped_items_and_unmatched_locations(spark, tmp_path):
    job = {
        "title": "Cook",
        "description": "Soup",
        "candidate_required_location": "Peru",
    }
    jobs = [
        {**job, "id": 1},
        {**job, "id": 1},
        {**job, "id": 2, "description": ""},
        {**job, "id": 3, "title": None},
        {**job, "id": 4, "candidate_required_location": "USA"},
        job,
        {**job, "id": ""},
    ]
    remoteok_job = {"position": "Cook", "description": "Soup"}
    response_rows = [
        response("remotive", {"jobs": jobs}),
        response(
            "remoteok",
            [
                {"legal": "terms"},
                remoteok_job,
                *[{**remoteok_job, "id": 1}] * 2,
                {"id": 2},
            ],
        ),
        response("wwr", ""),
    ]
    responses = FEED_RESPONSES.read(
        spark, exports(tmp_path, feed_responses=response_rows)
    )
    hints = make_df(
        COUNTRY_HINTS, [{"board": "remotive", "hint": "usa", "country": "US"}]
    )

    attrition = monitoring.feed_attrition(responses, hints)
    assert get_query_plan(attrition).count("feed_responses.parquet") == 1
    assert collect_sorted_tuples(attrition) == [
        ("remoteok", 5, 1, 1, 0, 1, 0, 2),
        ("remotive", 7, 0, 2, 1, 1, 1, 2),
        ("wwr", 0, 0, 0, 0, 0, 0, 0),
    ]
    unmatched = monitoring.unmatched_locations(responses, hints)
    assert collect_sorted_tuples(unmatched) == [("remotive", "Peru", "Remote", 2)]

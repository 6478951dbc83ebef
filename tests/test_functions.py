"""Unit tests for column expressions."""

import json
import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from uuid import UUID

import pytest
from pyspark.sql import functions as F

from hirelake.functions import dates, pay, ratios, rules, text, work
from hirelake.functions.basics import deterministic_uuid
from tests.builders import make_column_df
from tests.comparing import collect_dicts


def results(function, inputs, data_type="string"):
    result_df = make_column_df(data_type, inputs).select(
        "place", function(F.col("value")).alias("result")
    )
    return [row["result"] for row in collect_dicts(result_df.orderBy("place"))]


def check(function, cases):
    assert dict(zip(cases, results(function, cases))) == cases


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=UTC)


def test_whitespace_handling_matches_python():
    alphabet = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    alphabet += [*"  ab.\xe9\u200b\u180e\U0001f680"] * 3
    rng = random.Random(1)
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(2000)]

    assert results(text.collapse_space, texts) == [
        " ".join(value.split()) for value in texts
    ]
    assert results(text.trim_space, texts) == [value.strip() for value in texts]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, "a < b&#39;s &quot;"),
        ({"entities": text.QUOTE_ENTITIES}, "a < b's \""),
        ({"decimal_entities_as": " "}, "a < b s &quot;"),
        ({"decimal_entities_as": ""}, "a < bs &quot;"),
        ({"entities": ()}, "a &amp;lt;&nbsp;b&#39;s &quot;"),
    ],
)
def test_markup_is_stripped(options, expected):
    html = "<b>a</b\n> &amp;lt;&nbsp;b&#39;s &quot;"
    check(
        lambda value: text.strip_markup(value, **options),
        {html: expected, "<br>": "", None: None},
    )


def test_is_json_accepts_only_a_single_complete_value():
    # Synthetic, deliberately malformed JSON.
    invalid = [
        '{"a": 1} x',
        '{"a": 1}}',
        "{'a': 1}",
        '{"a": [1,]}',
        '{"a": [{"b"',
        " ",
        "",
        None,
    ]
    invalid += ['{"a": 1},"x":1', "1,2", '1],"x":[2', '1,"a"]}', "NaN"]
    valid = [
        "[]",
        " 12\n",
        "null",
        '{"a": 1, "a": 2}',
        json.dumps({"reached_end": "\n"}),
    ]
    check(text.is_json, {**dict.fromkeys(invalid, False), **dict.fromkeys(valid, True)})


def test_search_supports_wildcards_but_not_escapes():
    check(
        lambda value: text.matches_search(value, "A_c%e"),
        {"xa\ncdE": True, "ace": False, None: None},
    )
    check(lambda value: text.matches_search(value, "a\\"), {"a\\b": True, "a%": False})


def test_timestamps_parse_as_utc_regardless_of_session_time_zone(session_settings):
    session_settings({"spark.sql.session.timeZone": "Asia/Kolkata"})
    unparseable = [
        "2026",
        "3 days ago",
        "18/03/2026",
        "2026-02-30",
        "1774000000",
        "",
        None,
    ]
    check(
        dates.parse_iso_8601,
        {
            "2026-03-18": utc_datetime(2026, 3, 18),
            "2026-03-18T12": utc_datetime(2026, 3, 18, 12),
            "2026-03-18 12:30": utc_datetime(2026, 3, 18, 12, 30),
            "2026-03-18T12:00:00+05:30": utc_datetime(2026, 3, 18, 6, 30),
            "2026-03-18T23:00-0200": utc_datetime(2026, 3, 19, 1),
            "2026-03-18T12:00:00.250Z": utc_datetime(2026, 3, 18, 12, 0, 0, 250_000),
            **dict.fromkeys(unparseable),
        },
    )
    check(
        dates.parse_rfc_2822,
        {
            "Wed, 18 Mar 2026 12:00:00 +0100": utc_datetime(2026, 3, 18, 11),
            "18 Mar 2026 12:00:00 -0000": utc_datetime(2026, 3, 18, 12),
            "\n Sun, 1 Nov 26 9:05 GMT ": utc_datetime(2026, 11, 1, 9, 5),
            "Wed, 18 Mar 2026 12:00:00 EST": utc_datetime(2026, 3, 18, 17),
            "Wed, 18 Mar 2026 12:00:07": utc_datetime(2026, 3, 18, 12, 0, 7),
            "Wed, 18 Mrz 2026 12:00:00 GMT": None,
            **dict.fromkeys(unparseable),
        },
    )
    late_night_timestamps = [
        utc_datetime(2026, 5, 31, 23, 59),
        utc_datetime(1969, 12, 31, 23),
    ]
    assert results(dates.utc_date, late_night_timestamps, "timestamp") == [
        date(2026, 5, 31),
        date(1969, 12, 31),
    ]
    assert results(dates.week_start, late_night_timestamps, "timestamp")[0] == date(
        2026, 5, 25
    )


def test_months_before_clamps_to_month_end():
    assert dates.months_before(utc_datetime(2026, 3, 31, 12), 6) == utc_datetime(
        2025, 9, 30, 12
    )


def test_parses_salary_ranges_from_text():
    check(
        pay.range_from_shorthand,
        {
            "$80k-$120k": [80_000, 120_000],
            "80-120k": [120_000],
            "64.1 K": [64_100],
            "90,000.75 to 70,000 and 20,000 bonus": [70_000, 90_000],
            "$50/hour": [],
            "9" * 30: [],
        },
    )
    check(
        pay.range_from_digits,
        {
            "60,000 - 45,000": [45_000, 60_000],
            "$80k": [],
            "1000 or 1001": [1001],
            None: None,
        },
    )


def test_salary_bounds_are_validated_independently_and_sorted():
    pairs = [["150000", "90000.9"], ["10000.5", "0"], ["5", "70000"], ["lots", None]]
    assert results(
        lambda pair: pay.range_from_bounds(pair[0], pair[1]), pairs, "array<string>"
    ) == [
        [90_000, 150_000],
        [None, None],
        [None, 70_000],
        [None, None],
    ]


def test_classifies_work_modality_and_employment_type():
    check(
        work.modality_in,
        {"Hybrid or REMOTELY": "remote", "hybrid": "hybrid", None: "onsite"},
    )
    check(
        work.employment_from_code, {"Freelance": "contract", "part-time": "full_time"}
    )
    labels = [
        ["Part-time", "Internship", "Full-time"],
        ["part-time intern", None],
        [],
        None,
    ]
    assert results(work.employment_from_labels, labels, "array<string>") == [
        "internship",
        "part_time",
        "full_time",
        "full_time",
    ]


@pytest.mark.parametrize(
    ("ratio", "mode"),
    [(ratios.ratio_half_even, ROUND_HALF_EVEN), (ratios.ratio_half_up, ROUND_HALF_UP)],
)
def test_ratios_match_decimal_arithmetic(ratio, mode):
    pairs = [
        [count, total] for count in (*range(60), 10**12) for total in (3, 8, 160, 800)
    ]
    expected = [
        float((Decimal(a) / b).quantize(Decimal("0.01"), mode)) for a, b in pairs
    ]

    actual = results(
        lambda pair: ratio(pair[0], pair[1], 2), [*pairs, [1, 0]], "array<bigint>"
    )
    assert actual == [*expected, None]


def test_deterministic_uuid_is_v8_and_distinguishes_composite_keys():
    keys = [["a", "bc"], ["ab", "c"], ["", None], [None, ""], ["a", "bc"]]
    ids = results(
        lambda key: deterministic_uuid("kind", key[0], key[1]), keys, "array<string>"
    )

    assert len(set(ids)) == 4 and ids[0] == ids[-1]
    assert {UUID(value).version for value in ids} == {8}


def test_collect_rules_rejects_oversized_table(spark, monkeypatch):
    monkeypatch.setattr(rules, "MAX_RULES", 3)
    with pytest.raises(ValueError, match="at most 3"):
        rules.collect_rules(spark.range(4), "id")

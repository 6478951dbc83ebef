"""Top-N lists per group match a plain Python count, regardless of group and batch size."""

import random
from collections import Counter

import pytest

from hirelake.scale.top_lists import get_most_frequent_names
from tests.comparing import collect_sorted_tuples

SCHEMA = "owner string, age int, many array<string>, few array<string>"
LIMITS = {"many": 4, "few": 1}


@pytest.mark.parametrize(
    ("gathered_rows", "batch_rows"), [(1000, 7), (50, 10_000), (0, 1)]
)
def test_most_frequent_names_match_python_counter(
    spark, session_settings, gathered_rows, batch_rows
):
    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    rng = random.Random(7)
    names = [None, "", "a", "B", "ab", "\xe9", "\uffff", "\U0001f680"]

    def sample_names():
        return rng.choices(names, k=rng.randint(0, 4)) if rng.random() < 0.9 else None

    owners = ["hot"] * 120 + rng.choices("abcdefghijklmnopqrstuvwxyz", k=120)
    rows = [
        (owner, rng.randint(-2, 33), sample_names(), sample_names()) for owner in owners
    ]
    rows += [("bare", 1, None, []), ("old", 31, ["a"], ["a"])]

    def get_top_names(owner, days, col_index, limit):
        name_lists = (
            row[col_index] or [] for row in rows if row[0] == owner and row[1] <= days
        )
        counts = Counter(
            name for name_list in name_lists for name in name_list if name is not None
        )
        return sorted(counts, key=lambda name: (-counts[name], name))[:limit]

    df = spark.createDataFrame(rows, SCHEMA)
    assert collect_sorted_tuples(
        get_most_frequent_names(df, "owner", LIMITS, [30, 7, 7], gathered_rows)
    ) == [
        (
            owner,
            days,
            get_top_names(owner, days, 2, 4),
            get_top_names(owner, days, 3, 1),
        )
        for owner in sorted({row[0] for row in rows})
        for days in (7, 30)
    ]


def test_groups_without_names_have_empty_lists(spark):
    df = spark.createDataFrame([("bare", 9, None, [None])], SCHEMA)

    assert collect_sorted_tuples(
        get_most_frequent_names(df, "owner", LIMITS, [7, 30])
    ) == [
        ("bare", 7, [], []),
        ("bare", 30, [], []),
    ]
    assert get_most_frequent_names(df.filter("age < 0"), "owner", LIMITS, [7]).isEmpty()

"""Tests for the skew-resistant primitives, against single-machine reference implementations."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from hirelake.operators.duplicates import flag_existing_records, build_register_entries
from hirelake.scale import claims, joins, ranking
from hirelake.scale.claims import deduplicate_by_either_key
from hirelake.scale.components import connected_components
from hirelake.scale.paging import paginate_with_counts
from hirelake.scale.partitions import deduplicate_within_partitions
from hirelake.scale.percentiles import exact_percentiles
from hirelake.sources.tables import JOB_POSTINGS, Table
from tests.builders import make_df
from tests.comparing import (
    collect_mapping,
    get_query_plan,
    collect_sorted_tuples,
    values,
)


def make_df_from_tuples(ddl, rows):
    table = Table("rows", ddl)
    return make_df(table, (dict(zip(table.columns, row)) for row in rows))


def reference_deduplicate(rows):
    seen_a, seen_b, retained = set(), set(), []
    for order, key_a, key_b in sorted(rows):
        if key_a not in seen_a and key_b not in seen_b:
            seen_a.add(key_a)
            seen_b.add(key_b)
            retained.append(order)
    return retained


def chain(length):
    return [(f"a{step // 2}", f"b{(step + 1) // 2}") for step in range(length)]


def make_overlapping_key_pairs(size):
    rng = random.Random(size)
    return [
        (
            "hot" if rng.random() < 1 / 3 else f"a{rng.randrange(150)}",
            f"b{rng.randrange(150)}",
        )
        for _ in range(size)
    ]


@pytest.mark.parametrize(
    ("keys", "block_rows"),
    [
        ([], 10),
        (chain(3), 10),
        (chain(50_000), 100_000),
        (chain(900), 400),
        (make_overlapping_key_pairs(900), 40),
    ],
    ids=[
        "empty",
        "short chain",
        "long chain",
        "chain across blocks",
        "hot key across blocks",
    ],
)
def test_deduplicate_by_either_key_matches_sequential_reference(keys, block_rows):
    rows = [(order, *pair) for order, pair in enumerate(keys)]
    df = make_df_from_tuples("turn bigint, a string, b string", rows + rows[::7])
    deduplicated_df = deduplicate_by_either_key(df, "turn", "a", "b", block_rows)

    assert values(deduplicated_df, "turn") == reference_deduplicate(rows)


def test_deduplication_scans_rows_at_most_once_and_shares_passes_across_chains(
    monkeypatch,
):
    keys = [(f"{prefix}{a}", f"{prefix}{b}") for a, b in chain(120) for prefix in "xyz"]
    rows = [(order, *pair) for order, pair in enumerate(keys)]
    original_walk, rows_per_pass = claims._walk, []
    monkeypatch.setattr(
        claims,
        "_walk",
        lambda df: rows_per_pass.append(df.count()) or original_walk(df),
    )
    deduplicated_df = deduplicate_by_either_key(
        make_df_from_tuples("turn bigint, a string, b string", rows),
        "turn",
        "a",
        "b",
        30,
    )

    assert values(deduplicated_df, "turn") == reference_deduplicate(rows)
    assert len(rows_per_pass) == 4 and sum(rows_per_pass) <= len(rows)


def test_small_batch_scans_only_conflicting_rows_sequentially(monkeypatch):
    keys = [(f"a{n}", f"b{n}") for n in range(50)] + [
        ("x", "p"),
        ("x", "q"),
        ("y", "q"),
    ]
    rows = [(order, *pair) for order, pair in enumerate(keys)]
    original_walk, rows_per_pass = claims._walk, []
    monkeypatch.setattr(
        claims,
        "_walk",
        lambda df: rows_per_pass.append(df.count()) or original_walk(df),
    )
    deduplicated_df = deduplicate_by_either_key(
        make_df_from_tuples("turn bigint, a string, b string", rows), "turn", "a", "b"
    )

    assert values(deduplicated_df, "turn") == reference_deduplicate(rows)
    assert rows_per_pass == [1]


def max_partition_share(df):
    partition_sizes = values(
        df.groupBy(F.spark_partition_id().alias("task")).count(), "count"
    )
    return max(partition_sizes) / sum(partition_sizes)


def test_unmatched_join_keys_do_not_skew_partitions(
    spark, session_settings, monkeypatch
):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 100)
    batch_df = spark.range(0, 9000, 1, 8).selectExpr(
        "id",
        "'indeed' AS source_platform",
        "if(id % 3 = 0, 'hot', 's' || id) AS source_id",
        "if(id % 3 = 0, null, 'h' || id) AS content_hash",
    )
    existing_df = make_df(JOB_POSTINGS, [{"content_hash": "h2"}])
    flagged_df = flag_existing_records(batch_df, build_register_entries(existing_df))

    assert max_partition_share(flagged_df) < 0.2
    assert collect_sorted_tuples(
        flagged_df.filter("id < 3"), "id", "job_with_id", "job_with_content"
    ) == [
        (0, None, None),
        (1, "j1", None),
        (2, None, "j1"),
    ]
    lookup_df = existing_df.select("content_hash", "job_id")
    assert (
        max_partition_share(
            joins.left_join_salting_nulls(batch_df, lookup_df, "content_hash", "id")
        )
        < 0.2
    )


def test_connected_components_handles_paths_stars_and_cycles():
    nodes = random.Random(2).sample(range(1000), 500)
    path = nodes[:200]
    star = nodes[200:497]
    pair = nodes[497:499]
    edges = [*zip(path, path[1:]), *((max(star), node) for node in star)]
    edges += [tuple(pair), tuple(pair[::-1]), (nodes[499], nodes[499])]

    roots_df = connected_components(make_df_from_tuples("a int, b int", edges))
    assert collect_mapping(roots_df, "node", "root") == {
        node: min(component)
        for component in (path, star, pair)
        for node in component
        if node != min(component)
    }


def reference_percentile(numbers, percent):
    sorted_values = sorted(number for number in numbers if number is not None)
    if not sorted_values:
        return None
    index, fraction = divmod(Fraction((len(sorted_values) - 1) * percent, 100), 1)
    interpolated = (
        sorted_values[index]
        + (sorted_values[index + bool(fraction)] - sorted_values[index]) * fraction
    )
    return pytest.approx(float(interpolated), rel=1e-14)


@pytest.mark.parametrize(
    "gathered_rows", [0, 50, 10_000], ids=["by bands", "mixed", "gathered"]
)
def test_percentiles_are_exact_for_groups_of_any_size(gathered_rows):
    rng = random.Random(3)
    groups = {
        "spread": [(rng.randrange(-(10**6), 10**9), rng.random()) for _ in range(3000)],
        "narrow": [
            (100_000 + rng.randrange(40), rng.choice([0.0, None])) for _ in range(500)
        ],
        "halfway": [(100_000, None)] * 5 + [(100_003, None)] * 5,
        "blank": [(None, None)] * 60,
        None: [(7, 1.5)],
    }
    df = make_df_from_tuples(
        "g string, x int, y double", [(g, *row) for g in groups for row in groups[g]]
    )
    percentile_specs = {
        f"{name}{percent}": (name, percent)
        for name in "xy"
        for percent in (0, 10, 50, 100)
    }

    result = collect_sorted_tuples(
        exact_percentiles(
            df, ["g"], percentile_specs, [F.count("*").alias("n")], gathered_rows
        )
    )
    counts_df = df.groupBy(df.columns).count()
    aggregates = [F.sum("count")]
    weighted_df = exact_percentiles(
        counts_df, ["g"], percentile_specs, aggregates, gathered_rows, "count"
    )
    assert collect_sorted_tuples(weighted_df) == result
    assert len(result) == len(groups)
    for group, count, *actual in result:
        x, y = zip(*groups[group])
        expected = [
            reference_percentile(x if name == "x" else y, percent)
            for name, percent in percentile_specs.values()
        ]
        assert count == len(x)
        assert actual == expected


def test_row_numbers_are_consecutive_when_group_spans_partitions():
    groups = ["hot"] * 600 + [None] * 50 + [f"g{n % 9}" for n in range(90)]
    rows = [
        (group, key)
        for key, group in enumerate(random.Random(4).sample(groups, len(groups)))
    ]

    numbered_df = ranking.with_row_number(
        make_df_from_tuples("g string, k int", rows), "n", [F.desc("k")], ["g"]
    )
    assert collect_mapping(numbered_df, "k", "n") == {
        key: sum(
            other_group == group and other_key >= key for other_group, other_key in rows
        )
        for group, key in rows
    }


def test_lag_returns_previous_value_across_partitions(spark):
    df = spark.range(900).selectExpr(
        "id", "if(id < 700, null, id DIV 100) AS g", "-id AS v"
    )
    lag_by_id = collect_mapping(
        ranking.with_lag(df, "before", "v", ["id"], ["g"]), "id", "before"
    )
    assert lag_by_id == {n: None if n in (0, 700, 800) else 1 - n for n in range(900)}


@pytest.mark.parametrize("offset", [0, ranking.SHALLOW_GROUP_ROWS])
def test_totals_count_all_matches_regardless_of_page(spark, offset):
    matches_df = spark.range(3000).selectExpr("id", "if(id < 10, 1, 3) AS request")
    page_df, totals = paginate_with_counts(
        matches_df, 3, ["id"], 1, offset, remaining=F.col("id") >= 50
    )

    assert totals == [10, 0, 2990]
    assert collect_sorted_tuples(page_df) == [(50 + offset, 3, offset + 1, 2990)]
    assert paginate_with_counts(
        matches_df.filter("id < 0"), 2, ["id"], 1, offset
    ).totals == [0, 0]


def test_totals_are_not_double_counted_when_tasks_rerun(spark, monkeypatch):
    # A range-partitioned sort runs every task twice, which simulates losing all executors.
    monkeypatch.setattr(ranking, "SHALLOW_GROUP_ROWS", 0)
    matches_df = spark.range(500).withColumn("request", F.lit(1))
    assert paginate_with_counts(matches_df, 1, ["id"], 5).totals == [500]


@pytest.mark.parametrize("offset", [5, ranking.SHALLOW_PAGE_ROWS + 5])
def test_shallow_and_deep_pagination(spark, offset):
    page_df = ranking.paginate(spark.range(20_000), [F.desc("id")], 3, offset)
    assert collect_sorted_tuples(page_df, "rank", "id") == [
        (offset + n, 20_000 - offset - n) for n in (1, 2, 3)
    ]
    assert dict(page_df.dtypes)["rank"] == "int"

    parity_df = spark.range(30_000).withColumn("odd", F.col("id") % 2)
    group_pages_df = ranking.paginate(parity_df, ["id"], 1, offset, ["odd"])
    assert collect_sorted_tuples(group_pages_df, "rank", "id") == [
        (offset + 1, 2 * offset + odd) for odd in (0, 1)
    ]


def test_join_group_aggregates_splits_skewed_partition(spark, session_settings):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, null, id) AS g", "md5(string(id))"
    )
    joined_df = joins.join_group_aggregates(df, df.groupBy("g").count(), ["g"])

    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_query_plan(joined_df)


def test_deduplicate_within_partitions_keeps_every_distinct_row(spark):
    df = spark.range(0, 30_000, 1, 2).selectExpr(
        "nullif(id % 3, 0) AS a", "'same' AS b"
    )
    deduplicated_rows = collect_sorted_tuples(deduplicate_within_partitions(df))

    assert set(deduplicated_rows) == {(None, "same"), (1, "same"), (2, "same")}
    assert len(deduplicated_rows) < 30


def test_broadcasts_only_when_row_count_is_within_limit(spark):
    df, keys_df = spark.range(100), spark.range(3)

    assert values(joins.prefilter_by_keys(df, keys_df, ["id"], 3), "id") == [0, 1, 2]
    assert (
        joins.prefilter_by_keys(df, keys_df, ["id"], joins.MAX_BROADCAST_KEYS + 1) is df
    )
    assert joins.broadcast_if_small(keys_df, joins.MAX_BROADCAST_ROWS + 1) is keys_df

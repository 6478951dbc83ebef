"""Source monitoring metrics: fetch failures, ingestion lag, data quality and cross-board overlap."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import month_start, utc_date
from hirelake.functions.postings import is_classified, is_real
from hirelake.functions.rules import collect_rules
from hirelake.functions.text import is_json, null_to_empty
from hirelake.operators.duplicates import job_opening_key
from hirelake.operators.validation import validate_postings
from hirelake.scale.percentiles import exact_percentiles
from hirelake.session import checkpoint
from hirelake.sources.boards import BOARDS, BOARDS_BY_NAME, Board
from hirelake.sources.feeds import (
    ITEM_KEY_COLUMNS,
    feed_records,
    map_items_to_records,
    parse_response_items,
    with_item_ids,
)
from hirelake.vocabulary import DEFAULT_COUNTRY

_MICROS_PER_HOUR = 3_600_000_000
_HOURS_PER_WEEK = 168


def board_fetch_health(responses: DataFrame) -> DataFrame:
    """Count failed, unparseable and empty responses, and items received, per board and day."""
    failed = F.col("failed")
    item_count = F.col("items")
    # Valid JSON from an unknown board counts as having no items, not as a parse failure.
    is_unknown_board_json = ~F.col("board").isin(*BOARDS_BY_NAME) & is_json(
        F.col("body")
    )
    parsed = responses.select(
        "board",
        utc_date("fetched_at").alias("fetch_day"),
        "run_id",
        (null_to_empty("body") == "").alias("failed"),
        F.when(is_unknown_board_json, 0)
        .otherwise(F.array_size(parse_response_items()))
        .alias("items"),
    )
    return parsed.groupBy("board", "fetch_day").agg(
        F.count("*").alias("responses"),
        F.count_distinct("run_id").alias("runs"),
        F.count_if(failed).alias("failed"),
        F.count_if(~failed & item_count.isNull()).alias("unreadable"),
        F.count_if(item_count == 0).alias("no_items"),
        F.zeroifnull(F.sum(item_count)).alias("items"),
    )


def feed_attrition(responses: DataFrame, country_hints: DataFrame) -> DataFrame:
    """Count the feed items dropped at each parsing and validation step, per board.

    Each item is counted under the first drop reason that applies: ``notices`` (a board notice),
    ``without_id`` (missing a required ID), ``repeated`` (a duplicate), ``incomplete`` or
    ``rejected`` (failed validation). The rest are ``valid``. The responses are scanned once.
    """

    def board_matches(predicate: Callable[[Board], bool]) -> Column:
        return F.col("board").isin([board.name for board in BOARDS if predicate(board)])

    items = responses.select(
        "*", F.posexplode_outer(parse_response_items()).alias("item_no", "item")
    )
    records = map_items_to_records(
        with_item_ids(items), country_hints, keep=["site", "id"], with_incomplete=True
    )
    has_id = null_to_empty("id") != ""
    repeats_ids = board_matches(lambda board: board.repeats_ids)
    needs_id = repeats_ids | board_matches(lambda board: "source_id" in board.required)
    may_be_notice = board_matches(lambda board: board.opens_with_notice) & (
        F.col("item_no") == 0
    )
    outcome = (
        F.when(F.isnull("item_no"), None)
        .when(may_be_notice & ~has_id, "notices")
        .when(needs_id & ~has_id, "without_id")
        .when(F.isnull("description_raw"), "incomplete")
        .when(F.col("accepted"), "valid")
        .otherwise("rejected")
    )
    # Group items by ID if they need deduplication, and by outcome otherwise.
    needs_dedup = repeats_ids & has_id
    groups = (
        validate_postings(records)
        .withColumn("fate", outcome)
        .withColumns(
            {
                "competes": needs_dedup,
                "id": F.when(needs_dedup, F.col("id")).otherwise(outcome),
            }
        )
        .groupBy(*ITEM_KEY_COLUMNS, "competes")
        .agg(
            F.count("fate").alias("items"),
            F.min_by("fate", F.struct("response_id", "item_no")).alias("fate"),
        )
        .withColumn("repeated", F.expr("if(competes, items - 1, 0)"))
    )

    def count_outcome(name: str) -> Column:
        return F.expr(f"sum(if(fate = '{name}', items - repeated, 0)) AS {name}")

    return groups.groupBy("board").agg(
        F.sum("items").alias("items"),
        *map(count_outcome, ("notices", "without_id")),
        F.sum("repeated").alias("repeated"),
        *map(count_outcome, ("incomplete", "rejected", "valid")),
    )


def unmatched_locations(responses: DataFrame, country_hints: DataFrame) -> DataFrame:
    """Count records that matched no hint and got the default country, per board and location.

    The most frequent locations are good candidates for new hints. Boards with no hints are excluded.
    """
    boards_with_hints = {
        hint.board for hint in collect_rules(country_hints, "hint_rank")
    }
    boards = [board for board in BOARDS if board.name in boards_with_hints] or BOARDS
    # Map every hint to a sentinel so that only unmatched locations get the default country.
    sentinel_hints = country_hints.withColumn("country", F.lit("matched"))
    return (
        feed_records(
            responses.filter(F.col("board").isin(boards_with_hints)),
            sentinel_hints,
            boards,
        )
        .filter(F.col("location_country") == DEFAULT_COUNTRY)
        .groupBy("board", "location_raw", "location_city")
        .agg(F.count("*").alias("records"))
    )


def posting_quality(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Count each platform's stored postings with missing, inconsistent or duplicate data."""
    salary_min = F.col("salary_min")
    salary_max = F.col("salary_max")
    issue_conditions = {
        "no_company": F.isnull("company_id"),
        "no_date": F.isnull("posted_at"),
        "posted_after_ingest": F.col("posted_at") > F.col("ingested_at"),
        "unclassified": ~is_classified(),
        "no_skills": F.isnull("is_tagged"),
        "no_salary": salary_min.isNull() & salary_max.isNull(),
        "reversed_salary": salary_min > salary_max,
    }
    tagged_jobs = skills.select("job_id", F.lit(True).alias("is_tagged")).distinct()
    issue_counts = (
        postings.join(tagged_jobs, "job_id", "left")
        .groupBy("source_platform")
        .agg(
            F.count("*").alias("postings"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in issue_conditions.items()
            ),
        )
    )

    postings_per_hash = F.sum("count").over(Window.partitionBy("content_hash"))
    shared_hash_counts = (
        postings.filter(F.isnotnull("content_hash"))
        .groupBy("content_hash", "source_platform")
        .count()
        .withColumn("all_holders", postings_per_hash)
        .filter("all_holders > 1")
        .groupBy("source_platform")
        .agg(F.sum("count").alias("shared_hash"))
    )
    return issue_counts.join(shared_hash_counts, "source_platform", "left").fillna(
        0, ["shared_hash"]
    )


def ingest_lag(postings: DataFrame) -> DataFrame:
    """Summarize the lag from posting to ingestion, in hours, per platform and ingestion month.

    ``later_day`` counts late-arriving postings that missed the snapshot for their posting date.
    """
    lag_micros = F.unix_micros("ingested_at") - F.unix_micros("posted_at")
    keys = ["source_platform", "ingest_month"]
    lags = (
        postings.filter(is_real())
        .dropna(subset=["posted_at", "ingested_at"])
        .select(
            "source_platform",
            month_start("ingested_at").alias("ingest_month"),
            (F.greatest(lag_micros, F.lit(0)) / _MICROS_PER_HOUR).alias("hours"),
            (utc_date("ingested_at") > utc_date("posted_at")).alias("is_later_day"),
        )
    )
    counts = [
        F.count("*").alias("postings"),
        F.count_if("is_later_day").alias("later_day"),
        F.count_if(F.col("hours") > _HOURS_PER_WEEK).alias("over_a_week"),
    ]
    percentile_specs = {
        "median_lag_hours": ("hours", 50),
        "p95_lag_hours": ("hours", 95),
    }
    return exact_percentiles(lags, keys, percentile_specs, counts).select(
        *keys, "postings", *percentile_specs, "later_day", "over_a_week"
    )


def cross_board_overlap(raw_postings: DataFrame) -> DataFrame:
    """Count the job openings each platform pair shares, and how often ``platform_a`` was first.

    Each opening is reduced to the sequence of its platforms in arrival order. Openings are
    aggregated by sequence first, so only distinct sequences are exploded into pairs.
    """
    first_listings = (
        raw_postings.filter(is_real() & F.isnotnull("title_raw"))
        .groupBy(job_opening_key().alias("opening"), "source_platform")
        .agg(F.min("arrival").alias("arrival"))
    )
    sorted_arrivals = F.sort_array(
        F.collect_list(F.struct("arrival", "source_platform"))
    )
    platform_sequences = checkpoint(
        first_listings.groupBy("opening")
        .agg(sorted_arrivals["source_platform"].alias("line_up"))
        .groupBy("line_up")
        .count()
    ).select("*", F.posexplode("line_up").alias("place", "platform"))

    later_platforms = F.slice("line_up", F.col("place") + 2, F.size("line_up"))
    pairs = (
        platform_sequences.withColumn("follower", F.explode(later_platforms))
        .groupBy(
            F.least("platform", "follower").alias("platform_a"),
            F.greatest("platform", "follower").alias("platform_b"),
        )
        .agg(
            F.sum("count").alias("shared"),
            F.expr("sum(if(platform < follower, count, 0))").alias("a_first"),
        )
    )
    platform_totals = platform_sequences.groupBy("platform").agg(F.sum("count"))
    for side in "ab":
        pairs = pairs.join(
            platform_totals.toDF(f"platform_{side}", f"listed_{side}"),
            f"platform_{side}",
        )
    jaccard = F.expr("shared / (listed_a + listed_b - shared)")
    return pairs.select(
        "platform_a", "platform_b", "shared", jaccard.alias("jaccard"), "a_first"
    )

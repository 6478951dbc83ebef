"""Convert landed responses to raw records: parse bodies, deduplicate items and map board fields."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import cache, lru_cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from hirelake.functions.basics import with_pushdown_barrier, let, map_lookup
from hirelake.functions.dates import parse_iso_8601
from hirelake.functions.rules import collect_rules, first_substring_rule, rules_literal
from hirelake.functions.text import json_items, null_to_empty
from hirelake.functions.work import modality_in
from hirelake.scale.joins import apply_bloom_filter, union_all
from hirelake.scale.partitions import spread
from hirelake.scale.ranking import top_n_per_group, with_running_total
from hirelake.session import checkpoint
from hirelake.sources.boards import BOARDS, REMOTE, RSS, TOP_LEVEL, Board
from hirelake.vocabulary import DEFAULT_CURRENCY, DEFAULT_EMPLOYMENT

# A tag counts as a technology tag if it contains one of these keywords.
TECHNOLOGY_TAGS = (
    "data engineer",
    "data engineering",
    "data science",
    "machine learning",
    "ml",
    "ai",
    "backend",
    "frontend",
    "devops",
    "python",
    "software engineer",
    "product manager",
    "pm",
    "analyst",
    "analytics",
)

LOAD_ORDER_COLUMNS = ("run_id", "source_rank", "response_id", "item_no")
# Deduplication key for items from boards that repeat ids.
ITEM_KEY_COLUMNS = ("run_id", "board", "site", "id")

# The fields a board may supply, as name -> (data type, default value).
# A null modality is inferred from the text. The posting time is a timestamp or an ISO 8601 string.
_BOARD_FIELDS = {
    "source_id": ("string", None),
    "source_url": ("string", None),
    "title_raw": ("string", None),
    "company_name": ("string", None),
    "company_domain": ("string", None),
    "location_raw": ("string", None),
    "location_city": ("string", REMOTE),
    "location_country": ("string", None),
    "work_modality": ("string", "remote"),
    "employment_type": ("string", DEFAULT_EMPLOYMENT),
    "seniority_level": ("string", None),
    "description_raw": ("string", None),
    "salary_range": ("array<bigint>", None),
    "salary_currency": ("string", DEFAULT_CURRENCY),
    "posted_at": ("timestamp", None),
    "posted_iso": ("string", None),
}

_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "excludeAttribute": "true",
    "columnNameOfCorruptRecord": "_malformed",
}
# Whitespace, comments and processing instructions, which may surround an XML document's root.
_XML_MISC_PATTERN = r"(?:\s++|<!--.*?-->|<\?.*?\?>)*+"
_XML_PROLOG_PATTERN = (
    rf"(?s)^\x{{feff}}?({_XML_MISC_PATTERN}(?:<!DOCTYPE[^>]*>{_XML_MISC_PATTERN})?)"
)


def _dispatch_by_board(
    boards: Sequence[Board], build_expr: Callable[[Board], Column]
) -> Column:
    board_name = F.col("board")
    return F.coalesce(
        *(F.when(board_name == board.name, build_expr(board)) for board in boards)
    )


def _parse_rss_items(body: Column, item_schema: str) -> Column:
    """Parse an RSS body into an array of JSON strings, or null if it is malformed.

    The parser stops at the end of the root element, so the root is wrapped in another element.
    """
    channel_schema = f"struct<item:array<struct<{item_schema}>>>"
    schema = f"rss array<struct<channel:array<{channel_schema}>>>, _malformed string"
    wrapped = F.concat(
        F.regexp_replace(body, _XML_PROLOG_PATTERN, "$1<whole>"), F.lit("</whole>")
    )
    root_tag = F.regexp_extract(body, rf"{_XML_PROLOG_PATTERN}<([^\s/>\\]+)", 2)
    root_end_template = (
        rf"(?s)<(?:/\Q%1$s\E\s*|\Q%1$s\E(?:\s[^<>]*)?/)>{_XML_MISC_PATTERN}\z"
    )

    def extract_items(document: Column) -> Column:
        items = F.flatten(F.array_compact(F.get(document["rss"], 0)["channel"]["item"]))
        is_well_formed = (
            document["_malformed"].isNull()
            & F.get(document["rss"], 1).isNull()
            & F.rlike(body, F.format_string(root_end_template, root_tag))
        )
        items_json = F.transform(items, lambda item: F.to_json(item))
        return F.when(is_well_formed, F.coalesce(items_json, F.array()))

    return let(F.from_xml(wrapped, schema, _XML_OPTIONS), extract_items)


def _normalize_namespace_prefix(
    body: Column, prefix: str, namespace_uri: str
) -> Column:
    """Rewrite a namespace's tags to use ``prefix``, whichever prefixes the document declares."""
    xmlns_pattern = rf"""xmlns:([^\s=\\]+)\s*=\s*["']{re.escape(namespace_uri)}["']"""

    def replace_prefixes(declared_prefixes: Column) -> Column:
        has_conflict = body.rlike(rf"xmlns:{prefix}\s*=") & ~F.array_contains(
            declared_prefixes, prefix
        )
        resolved_body = F.when(
            has_conflict, F.regexp_replace(body, f"(</?){prefix}:", "$1other:")
        )
        tag_pattern = F.format_string(
            r"(</?)(?:\Q%s\E):", F.array_join(declared_prefixes, r"\E|\Q")
        )
        return F.regexp_replace(
            resolved_body.otherwise(body), tag_pattern, f"$1{prefix}:"
        )

    return let(
        F.array_distinct(F.regexp_extract_all(body, F.lit(xmlns_pattern), 1)),
        replace_prefixes,
    )


@cache
def _parse_board_items(board: Board) -> Column:
    body = F.col("body")
    if board.items_at != RSS:
        return json_items(body, None if board.items_at == TOP_LEVEL else board.items_at)
    document = (
        _normalize_namespace_prefix(body, *board.namespace) if board.namespace else body
    )
    return let(document, lambda xml: _parse_rss_items(xml, board.item_schema))


def parse_response_items(boards: Sequence[Board] = BOARDS) -> Column:
    """Return a response's items as JSON strings, or null if any part of the body is malformed.

    Items stay unparsed at this step, so a schema mismatch in one item cannot affect the others.
    """
    return F.when(F.col("body") != "", _dispatch_by_board(boards, _parse_board_items))


def unreadable_responses(
    responses: DataFrame, boards: Sequence[Board] = BOARDS
) -> DataFrame:
    """Return the responses that none of ``boards`` can parse, with a ``reason`` column."""
    reason = (
        F.when(~_is_from_boards(boards), "unknown board")
        .when(null_to_empty("body") == "", "empty body")
        .otherwise("malformed body")
    )
    # A plain filter would be pushed down, parsing bodies before any join that reduces the row count.
    flagged = responses.withColumn(
        "_unreadable", with_pushdown_barrier(parse_response_items(boards).isNull())
    )
    return (
        flagged.filter("_unreadable").drop("_unreadable").withColumn("reason", reason)
    )


def select_unverified_responses(responses: DataFrame, records: DataFrame) -> DataFrame:
    """Filter out responses that produced ``records`` and are therefore known to be readable.

    No body is parsed or shuffled. Responses with a duplicate id are all kept, because a record
    cannot be attributed to one of them.
    """
    key_columns = ["run_id", "board", "response_id"]
    parsed_keys = records.select(*key_columns, F.lit(1).alias("count")).distinct()
    unverified_keys = (
        responses.groupBy(key_columns)
        .count()
        .join(parsed_keys, [*key_columns, "count"], "left_anti")
    )
    return apply_bloom_filter(responses, unverified_keys, key_columns)


def feed_items(responses: DataFrame, boards: Sequence[Board] = BOARDS) -> DataFrame:
    """Explode the boards' readable responses into items, with request columns and ``item_no``."""
    items = F.posexplode(parse_response_items(boards)).alias("item_no", "item")
    return responses.filter(_is_from_boards(boards)).select("*", items).drop("body")


def with_item_ids(items: DataFrame, boards: Sequence[Board] = BOARDS) -> DataFrame:
    """Add each item's ``id`` and, for multi-country boards, its country ``site``."""
    is_multi_country = _is_from_boards([board for board in boards if board.countries])
    return items.select(
        "*",
        F.when(is_multi_country, F.col("country")).alias("site"),
        F.inline(F.array(F.from_json("item", "id string"))),
    )


def deduplicate_items_by_id(
    items: DataFrame, boards: Sequence[Board] = BOARDS
) -> DataFrame:
    """Keep the first item per id, run and source, and drop items without an id.

    This runs before content validation, so an empty first item is kept over a complete duplicate.
    """
    items_with_ids = with_item_ids(items, boards).filter(F.col("id") != "")
    deduplicated = top_n_per_group(
        items_with_ids, ITEM_KEY_COLUMNS, ["response_id", "item_no"], 1
    )
    return deduplicated.select(items.columns)


def extract_deduplicated_items(
    responses: DataFrame, boards: Sequence[Board] = BOARDS
) -> DataFrame:
    """Extract items, deduplicating (and therefore shuffling) only for boards that repeat ids."""
    boards_to_dedup = [board for board in boards if board.repeats_ids]
    other_boards = [board for board in boards if not board.repeats_ids]
    item_dfs = [feed_items(responses, other_boards)] if other_boards else []
    if boards_to_dedup:
        item_dfs.append(
            deduplicate_items_by_id(
                feed_items(responses, boards_to_dedup), boards_to_dedup
            )
        )
    return union_all(item_dfs)


def filter_by_tags(
    items: DataFrame, min_tags: int, keywords: Sequence[str] = TECHNOLOGY_TAGS
) -> DataFrame:
    """Keep items with at least ``min_tags`` tags that contain a keyword; add ``relevant_tags``."""
    rules = rules_literal((keyword, keyword) for keyword in keywords)
    tags = F.coalesce(F.from_json("item", "tags array<string>")["tags"], F.array())
    match_count = F.size(
        F.filter(tags, lambda tag: first_substring_rule(tag, rules).isNotNull())
    )
    return items.withColumn("relevant_tags", match_count).filter(
        F.col("relevant_tags") >= min_tags
    )


def feed_records(
    responses: DataFrame,
    country_hints: DataFrame,
    boards: Sequence[Board] = BOARDS,
    min_tags: int = 0,
) -> DataFrame:
    """Parse the boards' responses into records with the raw schema, ready to be loaded.

    Each record also has its ``board``, the ``LOAD_ORDER_COLUMNS`` and an ``arrival`` struct of
    those columns. If ``min_tags`` is set, only items with at least that many technology tags are
    kept. Unreadable responses produce no records.
    """
    items = extract_deduplicated_items(responses, boards)
    if min_tags:
        items = filter_by_tags(items, min_tags)
    return map_items_to_records(spread(items, responses), country_hints, boards)


def map_items_to_records(
    items: DataFrame,
    country_hints: DataFrame,
    boards: Sequence[Board] = BOARDS,
    keep: Sequence[str] = (),
    with_incomplete: bool = False,
) -> DataFrame:
    """Map items to records, passing through the ``keep`` columns.

    If ``with_incomplete`` is set, incomplete records are retained with a null description.
    """
    hints = tuple(collect_rules(country_hints, "hint_rank"))
    platform_by_board = {board.name: board.platform for board in boards}
    inline_fn = F.inline_outer if with_incomplete else F.inline
    records = items.select(
        *keep,
        "run_id",
        _source_rank(boards).alias("source_rank"),
        "board",
        "response_id",
        "item_no",
        "fetched_at",
        map_lookup(F.col("board"), platform_by_board).alias("source_platform"),
        inline_fn(_map_items_by_board(tuple(boards), hints)),
    )
    salary_min = F.get("salary_range", 0)
    inferred_modality = modality_in("title_raw", "description_raw")
    return records.withColumns(
        {
            "arrival": F.struct(*LOAD_ORDER_COLUMNS),
            "work_modality": F.coalesce("work_modality", inferred_modality),
            "salary_min": salary_min,
            "salary_max": F.get("salary_range", 1),
            "salary_source": F.when(salary_min != 0, "posted"),
            "posted_at": F.coalesce(
                "posted_at", parse_iso_8601(F.col("posted_iso")), "fetched_at"
            ),
        }
    ).drop("salary_range", "posted_iso")


def with_record_numbers(records: DataFrame) -> DataFrame:
    """Add ``record_no``, each record's position in the load order of its run.

    Only per-response counts are sorted across the run; records are numbered within each response.
    """
    records = checkpoint(records)
    record_counts = records.groupBy("run_id", "source_rank", "response_id").count()
    offsets = with_running_total(
        record_counts,
        "_through",
        F.col("count"),
        ["source_rank", "response_id"],
        ["run_id"],
    ).select("response_id", (F.col("_through") - F.col("count")).alias("_before"))
    row_number = F.row_number().over(
        Window.partitionBy("response_id").orderBy("item_no")
    )
    return (
        records.join(offsets.hint("shuffle_hash"), "response_id")
        .withColumn("record_no", F.col("_before") + row_number)
        .drop("_before")
    )


def _is_from_boards(boards: Sequence[Board]) -> Column:
    return F.col("board").isin([board.name for board in boards])


# Cached because the expression takes seconds to build and a stream needs it for every micro-batch.
@lru_cache(maxsize=16)
def _map_items_by_board(boards: tuple[Board, ...], hints: tuple[Row, ...]) -> Column:
    defaults = {
        name: F.lit(value).cast(dtype) for name, (dtype, value) in _BOARD_FIELDS.items()
    }

    def build_mapping(board: Board) -> Column:
        board_hints = rules_literal(
            (row.hint, row.country) for row in hints if row.board == board.name
        )
        return _map_board_item(board, board_hints, defaults)

    return _dispatch_by_board(boards, build_mapping)


def _map_board_item(board: Board, hints: Column, defaults: dict[str, Column]) -> Column:
    """Return an array containing the item's record, or an empty array if it is incomplete."""

    def build_record(item: Column) -> Column:
        fields = dict(defaults)
        for name, value in board.fields(item, hints).items():
            fields[name] = F.lit(value).cast(_BOARD_FIELDS[name][0])
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def is_complete(record: Column) -> Column:
        required_fields = ("description_raw", *board.required)
        return reduce(and_, (record[name] != "" for name in required_fields))

    parsed = F.array(F.from_json("item", board.item_schema))
    return F.filter(F.transform(parsed, build_record), is_complete)


def _source_rank(boards: Sequence[Board]) -> Column:
    """Return a source's rank in load order. Unlisted country sites get their board's last rank."""
    first_rank_by_board, next_rank = {}, 1
    for board in dict.fromkeys((*BOARDS, *boards)):
        first_rank_by_board.setdefault(board.name, next_rank)
        next_rank += len(board.countries) or 1

    def build_rank(board: Board) -> Column:
        if not board.countries:
            return F.lit(first_rank_by_board[board.name])
        site_rank = F.array_position(
            F.lit(list(board.countries)), F.lower("country")
        ).cast("int")
        return F.when(site_rank > 0, site_rank).otherwise(len(board.countries)) + (
            first_rank_by_board[board.name] - 1
        )

    return _dispatch_by_board(boards, build_rank)

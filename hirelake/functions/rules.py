"""Ordered keyword rules, such as title keywords and country hints, applied without a join."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hirelake.functions.basics import typed_literal, let

MAX_RULES = 50_000


def collect_rules(rules: DataFrame, rank: str) -> list[Row]:
    """Collect a manually maintained rule table to the driver, sorted by the ``rank`` column.

    Raises ``ValueError`` if the table is too large to serialize with each task.
    """
    rows = rules.take(MAX_RULES + 1)
    if len(rows) > MAX_RULES:
        raise ValueError(f"a rule table may hold at most {MAX_RULES} rows")
    return sorted(rows, key=lambda row: (row[rank] is not None, row[rank]))


def rules_literal(pairs: Iterable[tuple[str, str]]) -> Column:
    """Build an array literal of rules from ``(keyword, value)`` pairs in priority order."""
    rules = [{"keyword": keyword, "value": value} for keyword, value in pairs]
    return typed_literal(rules, "array<struct<keyword:string,value:string>>")


def find_substring_rules(text: Column, rules: Column) -> Column:
    """Return the rules whose keyword is a substring of the lowercased text, preserving order."""
    return let(
        F.lower(text),
        lambda lower_text: F.filter(
            rules, lambda rule: lower_text.contains(rule["keyword"])
        ),
    )


def first_substring_rule(text: Column, rules: Column) -> Column:
    """Return the first rule whose keyword is a substring of the lowercased text, or null."""
    return F.get(find_substring_rules(text, rules), 0)


def first_exact_rule(text: Column, rules: Column) -> Column:
    """Return the first rule whose keyword equals the lowercased text, or null."""
    return let(
        F.lower(text),
        lambda lower_text: F.get(
            F.filter(rules, lambda rule: lower_text == rule["keyword"]), 0
        ),
    )

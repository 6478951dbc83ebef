"""General-purpose helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once per row, however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive ``value`` so that predicate pushdown does not evaluate it twice.

    The optimizer inlines a regular column's expression into downstream filters, but not a
    generator's.
    """
    return F.explode(F.array(value))


def typed_literal(value: object, schema: str) -> Column:
    """Convert nested Python lists and dicts to a single literal of the given SQL type."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def map_lookup(
    key: Column, mapping: Mapping[str, str], default: str | None = None
) -> Column:
    """Look up ``key`` in a small static mapping, falling back to ``default``."""
    mapped_value = F.try_element_at(
        typed_literal(dict(mapping), "map<string,string>"), key
    )
    return F.coalesce(mapped_value, F.lit(default))


def composite_key(*parts: Column | str) -> Column:
    """Combine string columns into one key. Two keys are equal only if all their parts are."""
    return F.to_json(F.array(*parts))


def deterministic_uuid(namespace: str, *parts: Column | str) -> Column:
    """Derive a version 8 UUID from a natural key, so that task retries produce the same id."""
    digest = F.sha2(composite_key(F.lit(namespace), *parts), 256)
    return F.regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )

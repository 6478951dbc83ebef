"""Filtering and scoping helpers for global and per-country reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.vocabulary import GLOBAL


def is_in_country(country: str | None) -> Column:
    """Return a predicate for a country code given in any case. None or ``GLOBAL`` matches all."""
    if not country or country.upper() == GLOBAL:
        return F.lit(True)
    return F.col("location_country") == country.upper()


def filter_by_country(rows: DataFrame, country: str | None) -> DataFrame:
    """Keep the rows that match ``is_in_country``."""
    return rows.filter(is_in_country(country)) if country else rows


def where_equal(rows: DataFrame, **wanted: object) -> DataFrame:
    """Apply an equality filter for each given column, skipping filters with a falsy value."""
    for name, value in wanted.items():
        if value:
            rows = rows.filter(F.col(name) == value)
    return rows


def with_scope(rows: DataFrame, country: str | None = None) -> DataFrame:
    """Add a ``scope`` column to aggregate by.

    Without a country, each row is emitted under ``GLOBAL`` and again under its own country, so one
    pass covers every scope. With a country, or ``GLOBAL``, only that scope is produced.
    """
    if country:
        return filter_by_country(rows, country).withColumn(
            "scope", F.lit(country.upper())
        )
    scopes = F.explode(F.array(F.lit(GLOBAL), "location_country"))
    return rows.withColumn("scope", scopes).filter(F.isnotnull("scope"))

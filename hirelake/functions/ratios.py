"""Rounded ratios of counts, using integer arithmetic so ties round the same on every platform."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def ratio_half_up(count: Column, total: Column, places: int) -> Column:
    """Return ``count / total`` rounded half-up, or null if ``total`` is not positive."""
    scale = 10**places
    numerator = count.cast("bigint") * (2 * scale) + total
    return F.when(total > 0, _integer_divide(numerator, total * 2) / scale)


def ratio_half_even(count: Column, total: Column, places: int) -> Column:
    """Return ``count / total`` rounded half-even, or null if ``total`` is not positive."""
    scale = 10**places
    numerator = count.cast("bigint") * (2 * scale) + total
    tie_correction = (numerator % (total * 4) == total * 2).cast("int")
    return F.when(
        total > 0, (_integer_divide(numerator, total * 2) - tie_correction) / scale
    )


def percentage(count: Column, total: Column, places: int) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half-even, or 0.0 if undefined."""
    return F.coalesce(ratio_half_even(count * 100, total, places), F.lit(0.0))

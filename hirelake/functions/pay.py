"""Salary range parsing and currency codes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.functions.basics import map_lookup
from hirelake.vocabulary import DEFAULT_CURRENCY

# ISO 4217 codes for the countries where a board or report uses the local currency.
CURRENCIES = {
    "AU": "AUD",
    "CA": "CAD",
    "DE": "EUR",
    "FR": "EUR",
    "GB": "GBP",
    "IN": "INR",
    "NL": "EUR",
    "NZ": "NZD",
    "SG": "SGD",
}
MAIN_MARKETS = ("AU", "CA", "DE", "GB", "IN", "SG")

# Smaller numbers in a board's salary field are hourly rates, bonuses or noise.
_MIN_ANNUAL_PAY = 10_000
_MIN_MONTHLY_PAY = 1_000


def local_currency(country: Column, countries: Iterable[str] = CURRENCIES) -> Column:
    """Return the local currency code for ``countries``, else USD. Amounts are not converted."""
    return map_lookup(
        country, {code: CURRENCIES[code] for code in countries}, DEFAULT_CURRENCY
    )


def whole_amount(number_text: Column) -> Column:
    """Parse a number and truncate it to a bigint; null if non-numeric or on overflow."""
    return number_text.try_cast("double").try_cast("bigint")


def range_from_bounds(first: Column, second: Column) -> Column:
    """Build ``[min, max]`` from two fields, swapping them if reversed.

    A value too small to be an annual salary becomes null.
    """
    low, high = (
        F.when(amount > _MIN_ANNUAL_PAY, amount)
        for amount in map(whole_amount, (first, second))
    )
    return F.when(low > high, F.array(high, low)).otherwise(F.array(low, high))


def range_from_shorthand(text: Column) -> Column:
    """Parse ``[min, max]`` from text such as ``$80k - $120,000``.

    The array is shorter if fewer than two amounts are found.
    """
    normalized = F.translate(F.lower(text), ", ", "")
    amounts = F.transform(
        F.regexp_extract_all(normalized, F.lit(r"\d+(?:\.\d+)?k?"), 0),
        lambda number: whole_amount(F.replace(number, F.lit("k"), F.lit("e3"))),
    )
    return _first_two_sorted(
        F.filter(amounts, lambda amount: amount >= _MIN_ANNUAL_PAY)
    )


def range_from_digits(text: Column) -> Column:
    """``[min, max]`` from text such as ``60,000 - 45,000``; shorter if fewer amounts are found."""
    amounts = F.transform(
        F.regexp_extract_all(F.translate(text, ",", ""), F.lit(r"\d+"), 0),
        lambda digits: digits.try_cast("bigint"),
    )
    return _first_two_sorted(
        F.filter(amounts, lambda amount: amount > _MIN_MONTHLY_PAY)
    )


def _first_two_sorted(amounts: Column) -> Column:
    return F.sort_array(F.slice(amounts, 1, 2))

"""Date arithmetic and timestamp parsing, always in UTC regardless of the session time zone."""

from __future__ import annotations

import calendar
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.functions.basics import let, map_lookup
from hirelake.functions.text import first_non_empty

_SECONDS_PER_DAY = 86_400
# Valid range of epoch seconds, covering the years 1 to 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)

_ISO_8601 = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2})(?::(\d{2})(?::(\d{2}(?:\.\d+)?))?)?(Z|[+-]\d{2}(?::?\d{2})?)?)?\z"
)
_RFC_2822 = (
    r"^\s*(?:[a-z]+,?\s*)?(\d{1,2})\s+([a-z]{3})[a-z]*\s+(\d{4}|\d{2})\s+"
    r"(\d{1,2}:\d{2})(?::(\d{2}))?(?:\s*([+-]\d{4})|\s+([a-z]+))?(?:\s*\(.*\))?\s*\z"
)
# RFC 2822 month and time zone names. Any other zone name, including GMT and UT, is treated as UTC.
_MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec"
_TIMEZONE_OFFSETS = {
    "edt": "-04",
    "est": "-05",
    "cdt": "-05",
    "cst": "-06",
    "mdt": "-06",
    "mst": "-07",
    "pdt": "-07",
    "pst": "-08",
}


def instant(moment: date | datetime) -> datetime:
    """Convert to a UTC datetime. Dates become midnight, and naive datetimes are assumed UTC."""
    if not isinstance(moment, datetime):
        return datetime.combine(moment, time.min, UTC)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def days_before(moment: date | datetime, days: int) -> datetime:
    """Subtract ``days``, returning midnight for a date and the same time of day for a datetime."""
    return instant(moment) - timedelta(days=days)


def months_before(moment: date | datetime, months: int) -> datetime:
    """Subtract calendar months, clamping to the last day of a shorter month."""
    moment = instant(moment)
    year, month = divmod(moment.year * 12 + moment.month - 1 - months, 12)
    last_day = calendar.monthrange(year, month + 1)[1]
    return moment.replace(year=year, month=month + 1, day=min(moment.day, last_day))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def _extract_groups(text: Column, pattern: str, num_groups: int) -> Column:
    """Return the capture groups of a full-match regex as an array, or null if it does not match."""
    template = ";".join(f"${i + 1}" for i in range(num_groups))
    return F.when(
        text.rlike(pattern), F.split(F.regexp_replace(text, pattern, template), ";")
    )


def parse_iso_8601(text: Column) -> Column:
    """Parse a full ISO 8601 date with optional time and zone. Any other input returns null."""

    def format_timestamp(groups: Column) -> Column:
        time_of_day = F.concat_ws(
            ":", *(first_non_empty(groups[i], "00") for i in (1, 2, 3))
        )
        return F.concat(
            groups[0], F.lit("T"), time_of_day, first_non_empty(groups[4], "Z")
        )

    return F.try_to_timestamp(
        let(_extract_groups(text, _ISO_8601, 5), format_timestamp)
    )


def parse_rfc_2822(text: Column) -> Column:
    """Parse an email or RSS timestamp like ``Wed, 18 Mar 2026 12:00:00 GMT``; null if invalid."""

    def format_timestamp(groups: Column) -> Column:
        day, month_name, year, hh_mm, seconds, offset, zone_name = (
            groups[i] for i in range(7)
        )
        century = (
            F.when(F.length(year) == 4, "").when(year < "50", "20").otherwise("19")
        )
        month = F.array_position(F.split(F.lit(_MONTHS), " "), month_name)
        zone = first_non_empty(offset, map_lookup(zone_name, _TIMEZONE_OFFSETS, "Z"))
        time_of_day = F.format_string(
            "%s:%s%s", hh_mm, first_non_empty(seconds, "00"), zone
        )
        return F.format_string("%s%s-%s-%sT%s", century, year, month, day, time_of_day)

    return F.try_to_timestamp(
        let(_extract_groups(F.lower(text), _RFC_2822, 7), format_timestamp)
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; null if out of range (e.g. epoch milliseconds)."""
    return F.when(seconds.between(*_EPOCH_RANGE), F.timestamp_seconds(seconds))

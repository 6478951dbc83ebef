"""Predicates and expressions on stored postings, shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.functions.dates import days_before
from hirelake.functions.text import first_non_empty
from hirelake.vocabulary import DEMO_PLATFORM, OTHER_FAMILY


def is_real() -> Column:
    """Check that the posting is not demo data."""
    return F.col("source_platform") != DEMO_PLATFORM


def is_open() -> Column:
    """Check that the posting is active and not demo data."""
    return is_real() & F.col("is_active")


def is_classified() -> Column:
    """Check that the posting has a role family other than Other. Never returns null."""
    family = F.col("title_family")
    return family.isNotNull() & (family != OTHER_FAMILY)


def posted_within(days: int, as_of: date | datetime) -> Column:
    """Check that ``posted_at`` is at most ``days`` before ``as_of``. Later dates also match."""
    return F.col("posted_at") >= F.lit(days_before(as_of, days))


def clean_or_raw_title() -> Column:
    """Return the normalized title, falling back to the raw title if it is null or empty."""
    return first_non_empty(F.col("title_normalized"), F.col("title_raw"))


def covering_windows(age_days: Column, windows: Sequence[int]) -> Column:
    """Return the lookback window lengths that cover ``age_days``, or null if none does."""
    lengths = sorted(set(windows))
    return F.coalesce(
        *(
            F.when(age_days <= days, F.lit(lengths[i:]))
            for i, days in enumerate(lengths)
        )
    )

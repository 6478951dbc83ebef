"""Shared feature helpers. All models are trained on postings represented as lists of terms."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.functions.dates import instant


def is_posted_before(cutoff: date | datetime) -> Column:
    """Return whether ``posted_at`` is before the cutoff, or false if it is null."""
    return F.coalesce(F.col("posted_at") < F.lit(instant(cutoff)), F.lit(False))


def prefix_terms(prefix: str, values: Column | str) -> Column:
    """Prefix each array element so that identical terms from different features do not collide."""
    return F.transform(values, lambda value: F.concat(F.lit(f"{prefix}="), value))

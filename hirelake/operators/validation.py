"""Validation and cleaning applied to every raw record before it is stored."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake import vocabulary

# Constraints of the postings table. Lengths are measured in code points.
REQUIRED_COLUMNS = (
    "source_id",
    "source_platform",
    "title_raw",
    "company_name",
    "description_raw",
)
MAX_LENGTHS = {
    "source_id": 255,
    "title_raw": 500,
    "company_name": 255,
    "location_raw": 255,
    "location_city": 100,
    "location_country": 2,
    "salary_currency": 3,
}
ALLOWED_VALUES = {
    "source_platform": vocabulary.SOURCE_PLATFORMS,
    "work_modality": vocabulary.WORK_MODALITIES,
    "employment_type": vocabulary.EMPLOYMENT_TYPES,
    "seniority_level": vocabulary.SENIORITY_LEVELS,
    "salary_source": vocabulary.SALARY_SOURCES,
}
DEFAULTS = {
    "location_country": vocabulary.DEFAULT_COUNTRY,
    "work_modality": vocabulary.UNSPECIFIED,
    "employment_type": vocabulary.DEFAULT_EMPLOYMENT,
    "salary_currency": vocabulary.DEFAULT_CURRENCY,
}
PLAUSIBLE_SALARY_RANGE = (10_000, 2_000_000)


def _validation_errors() -> Column:
    """Return a sorted array of the names of the columns that fail validation."""
    violations: dict[str, list[Column]] = defaultdict(list)
    for name in REQUIRED_COLUMNS:
        violations[name].append(F.isnull(name))
    for name, max_length in MAX_LENGTHS.items():
        violations[name].append(F.length(name) > max_length)
    for name, allowed in ALLOWED_VALUES.items():
        violations[name].append(~F.col(name).isin(*allowed))
    return F.array_compact(
        F.array(
            *(
                F.when(reduce(or_, violations[name]), name)
                for name in sorted(violations)
            )
        )
    )


def validate_postings(raw: DataFrame) -> DataFrame:
    """Apply defaults, null out implausible salaries, and add ``errors`` and ``accepted``.

    ``errors`` lists the invalid columns by name, and ``as_received`` preserves the original record.
    Invalid records are not dropped and never fail the job. Each salary bound is range-checked
    independently, regardless of currency, and an out-of-range value is not a validation error.
    """
    cleaned_columns = {
        name: F.coalesce(name, F.lit(default)) for name, default in DEFAULTS.items()
    }
    for name in ("salary_min", "salary_max"):
        salary = F.col(name)
        cleaned_columns[name] = F.when(
            salary.between(*PLAUSIBLE_SALARY_RANGE), salary
        ).cast("int")
    validated = raw.select(
        "*", F.struct("*").alias("as_received"), _validation_errors().alias("errors")
    )
    return validated.withColumns({**cleaned_columns, "accepted": F.size("errors") == 0})

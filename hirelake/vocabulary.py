"""Allowed values and defaults for the data model, and argument validation helpers."""

from __future__ import annotations

from collections.abc import Collection

DEMO_PLATFORM = "seed"
OTHER_FAMILY = "Other"
UNSPECIFIED = "unspecified"
GLOBAL = "GLOBAL"

# Allowed values for the corresponding warehouse columns.
SOURCE_PLATFORMS = (
    "linkedin",
    "indeed",
    "remoteok",
    "remotive",
    "arbeitnow",
    "adzuna",
    "jooble",
    "yc_jobs",
    "career_page",
    DEMO_PLATFORM,
    "other",
)
WORK_MODALITIES = ("remote", "hybrid", "onsite", UNSPECIFIED)
EMPLOYMENT_TYPES = ("full_time", "part_time", "contract", "internship")
SENIORITY_LEVELS = (
    "intern",
    "junior",
    "mid",
    "senior",
    "staff",
    "principal",
    "executive",
)
SALARY_SOURCES = ("posted", "inferred", "glassdoor_enrichment")
TITLE_FAMILIES = (
    "Data Engineering",
    "Data Science",
    "ML Engineering",
    "Software Engineering",
    "Product Management",
    "Design",
    "Marketing",
    "Operations",
    "Sales",
    "Finance",
    "HR",
    OTHER_FAMILY,
)

# Defaults for posting fields that the source omits.
DEFAULT_COUNTRY = "US"
DEFAULT_CURRENCY = "USD"
DEFAULT_EMPLOYMENT = "full_time"

# Lookback windows, in days, for the two rollup tables.
SKILL_WINDOWS = (7, 30, 90, 365)
COMPANY_WINDOWS = (30, 90, 365)
LONGEST_ROLLUP_WINDOW = max(*SKILL_WINDOWS, *COMPANY_WINDOWS)


def require_one_of(name: str, value: object, allowed: Collection[object]) -> None:
    """Raise ``ValueError`` if ``value`` is not in ``allowed``."""
    if value not in allowed:
        raise ValueError(
            f"{name} must be one of {', '.join(map(str, allowed))}; got {value!r}"
        )


def require_between(
    name: str, value: float, low: float, high: float = float("inf")
) -> None:
    """Raise ``ValueError`` unless ``value`` is between ``low`` and ``high``, inclusive."""
    if not low <= value <= high:
        raise ValueError(f"{name} must be between {low} and {high}; got {value!r}")

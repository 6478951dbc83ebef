"""Derive work modality and employment type from board-specific text and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.functions.basics import let, map_lookup
from hirelake.vocabulary import DEFAULT_EMPLOYMENT

# Job type codes that map to an employment type other than full-time.
_EMPLOYMENT_CODES = {
    "part_time": "part_time",
    "contract": "contract",
    "freelance": "contract",
    "internship": "internship",
}


def modality_in(*texts: Column | str) -> Column:
    """Return ``remote`` or ``hybrid``, in that order, if any text mentions it, else ``onsite``."""
    return let(
        F.lower(F.concat_ws(" ", *texts)),
        lambda text: F.when(text.contains("remote"), "remote")
        .when(text.contains("hybrid"), "hybrid")
        .otherwise("onsite"),
    )


def employment_from_code(code: Column) -> Column:
    """Map a job type code to an employment type by case-insensitive exact match."""
    return map_lookup(F.lower(code), _EMPLOYMENT_CODES, DEFAULT_EMPLOYMENT)


def employment_from_labels(labels: Column) -> Column:
    """Return the last non-full-time employment type found in free-text labels, or the default."""

    def classify_label(label: Column) -> Column:
        label = F.lower(label)
        return (
            F.when(label.contains("part"), "part_time")
            .when(label.rlike("contract|freelance"), "contract")
            .when(label.contains("intern"), "internship")
        )

    last_match = F.try_element_at(
        F.array_compact(F.transform(labels, classify_label)), F.lit(-1)
    )
    return F.coalesce(last_match, F.lit(DEFAULT_EMPLOYMENT))

"""Job title cleaning and seniority inference."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.functions.text import whole_word_pattern

# Regex patterns for location and employment terms, which do not describe the role.
NOISE_WORDS = (
    "remote",
    "hybrid",
    "onsite",
    "contract",
    r"part[^\n]time",
    r"full[^\n]time",
    "usa",
    "us",
    "ny",
    "sf",
    "nyc",
)
# Keywords for each seniority level, in priority order: the first matching level is used.
SENIORITY_WORDS = {
    "intern": ("intern",),
    "junior": ("junior", "associate", "i"),
    "staff": ("staff", "lead"),
    "principal": ("principal", "distinguished", "director"),
    "senior": ("senior", "sr", "iii", "iv"),
}
DEFAULT_SENIORITY = "mid"


def clean_title(title: Column | str) -> Column:
    """Remove noise words and trim leftover separators, preserving case and inner spacing."""
    without_noise = F.regexp_replace(
        title, "(?iu)" + whole_word_pattern(NOISE_WORDS), ""
    )
    return F.btrim(without_noise, F.lit(" ,/-"))


def infer_seniority(title: Column | str) -> Column:
    """Infer the seniority level from a cleaned title."""
    lower_title = F.lower(title)
    levels = (
        F.when(lower_title.rlike(whole_word_pattern(keywords)), level)
        for level, keywords in SENIORITY_WORDS.items()
    )
    return F.coalesce(*levels, F.lit(DEFAULT_SENIORITY))

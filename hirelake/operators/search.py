"""Job search: filtering, sorting, pagination and posting detail records."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.basics import typed_literal
from hirelake.functions.dates import instant
from hirelake.functions.postings import is_open
from hirelake.functions.text import first_non_empty, matches_search, null_to_empty
from hirelake.operators.skills import collect_skill_lists, with_skills
from hirelake.scale.joins import left_join_salting_nulls
from hirelake.scale.paging import PagedResult, paginate_with_counts, build_isin_filter
from hirelake.scale.ranking import paginate
from hirelake.session import materialize_on_driver
from hirelake.vocabulary import (
    DEFAULT_CURRENCY,
    DEFAULT_EMPLOYMENT,
    UNSPECIFIED,
    require_between,
)

MAX_PAGE_SIZE = 100
SORT_ORDERS = ("newest", "oldest", "salary_desc", "salary_asc")

_DESCRIPTION_COLUMNS = ("description_raw", "description_cleaned")
_COMPANY_COLUMNS = (
    "domain",
    "industry",
    "company_stage",
    "employee_count_range",
    "hq_country",
)


@dataclass(frozen=True)
class Search:
    """Filters on open postings, combined with AND. Empty and zero values are ignored.

    ``text`` searches the title and description, and ``city`` the city. Both are case-insensitive and
    treat ``_`` and ``%`` as wildcards. ``skills`` is a comma-separated list of exact skill names.
    """

    text: str | None = None
    title_family: str | None = None
    company_id: str | None = None
    city: str | None = None
    country: str | None = None
    modality: str | None = None
    seniority: str | None = None
    salary_min: int | None = None
    posted_after: date | datetime | None = None
    skills: str | None = None

    def skill_names(self) -> list[str]:
        return sorted({name.strip() for name in (self.skills or "").split(",")} - {""})

    def condition(self) -> Column:
        """Combine all filters except skills into one predicate, with the cheap checks first."""
        equality_filters = {
            "title_family": self.title_family,
            "company_id": self.company_id,
            "location_country": self.country and self.country.upper(),
            "work_modality": self.modality,
            "seniority_level": self.seniority,
        }
        predicates = [
            is_open(),
            *(
                F.col(name) == value
                for name, value in equality_filters.items()
                if value
            ),
        ]
        if self.salary_min:
            predicates.append(F.col("salary_min") >= self.salary_min)
        if self.posted_after:
            predicates.append(F.col("posted_at") >= F.lit(instant(self.posted_after)))
        if self.city:
            predicates.append(matches_search("location_city", self.city))
        if self.text:
            predicates.append(
                matches_search("title_raw", self.text)
                | matches_search("description_cleaned", self.text)
            )
        return reduce(and_, predicates)


@dataclass(frozen=True)
class Cursor:
    """Keyset pagination cursor: the sort key of a page's last posting in newest-first order."""

    posted_at: datetime
    job_id: str

    def __post_init__(self) -> None:
        try:
            is_valid = isinstance(self.posted_at, datetime) and (
                str(uuid.UUID(self.job_id)) == self.job_id
            )
        except (AttributeError, TypeError, ValueError):
            is_valid = False
        if not is_valid:
            raise ValueError(
                f"a cursor needs a time and a lower-case UUID; got {self!r}"
            )

    @classmethod
    def parse(cls, text: str) -> Cursor:
        """Parse an ISO timestamp and a job id separated by a comma."""
        posted_at, _, job_id = text.partition(",")
        return cls(datetime.fromisoformat(posted_at), job_id)

    def precedes(self) -> Column:
        """Return a predicate matching the postings that sort after this cursor."""
        posted_at = F.col("posted_at")
        cutoff = F.lit(instant(self.posted_at))
        return (posted_at <= cutoff) & (
            (posted_at < cutoff) | (F.col("job_id") < self.job_id)
        )


def matching_postings(
    postings: DataFrame, skills: DataFrame, searches: Sequence[Search]
) -> DataFrame:
    """Run several searches in one scan, returning one row per match with a 1-based ``request`` id."""
    conditions = [search.condition() for search in searches]
    request_ids = F.array(
        *(F.when(condition, i) for i, condition in enumerate(conditions, 1))
    )
    # Apply all other filters before joining skills, to avoid shuffling descriptions.
    matches = (
        postings.filter(reduce(or_, conditions))
        .withColumn("request", F.explode(request_ids))
        .filter(F.isnotnull("request"))
    )
    skill_filters = [search.skill_names() for search in searches]
    if any(skill_filters):
        requested_skills = skills.filter(
            F.col("skill_name").isin(sorted(set().union(*skill_filters)))
        )
        how = "inner" if all(skill_filters) else "left"
        required = F.element_at(
            typed_literal(skill_filters, "array<array<string>>"), F.col("request")
        )
        missing = F.array_except(required, F.coalesce("skills", F.array()))
        matches = matches.join(
            collect_skill_lists(requested_skills), "job_id", how
        ).filter(F.size(missing) == 0)
    return matches.select("request", *postings.columns)


def sort_keys(sort: str | None) -> list[Column]:
    """Return deterministic sort keys for one of ``SORT_ORDERS``. Other values sort newest first."""
    newest_first = [F.desc_nulls_first("posted_at"), F.desc("job_id")]
    if sort == "oldest":
        return [F.asc_nulls_last("posted_at"), F.asc("job_id")]
    if sort == "salary_desc":
        return [F.desc_nulls_last("salary_min"), *newest_first]
    if sort == "salary_asc":
        return [F.asc_nulls_last("salary_min"), *newest_first]
    return newest_first


def paginate_postings(
    postings: DataFrame, sort: str | None = None, page_size: int = 20, offset: int = 0
) -> DataFrame:
    """Return one page of postings; ``rank`` is each row's position in the full result set."""
    require_between("page_size", page_size, 1, MAX_PAGE_SIZE)
    require_between("offset", offset, 0)
    return paginate(postings, sort_keys(sort), page_size, offset)


def paginate_after_cursor(
    postings: DataFrame, cursor: Cursor, page_size: int = 20, pages: int = 1
) -> DataFrame:
    """Return the newest-first pages after a cursor, adding ``page``, ``rank`` and ``is_cursor``.

    ``is_cursor`` marks the last row of a full page, which is the cursor for the next page. Unlike an
    offset, a cursor costs the same at any depth and is unaffected by postings added between requests.
    """
    require_between("page_size", page_size, 1, MAX_PAGE_SIZE)
    require_between("pages", pages, 1)
    remaining = postings.filter(cursor.precedes())
    rank = F.col("rank")
    return paginate(remaining, sort_keys("newest"), page_size * pages).withColumns(
        {
            "page": F.ceil(rank / page_size).cast("int"),
            "rank": ((rank - 1) % page_size + 1).cast("int"),
            "is_cursor": rank % page_size == 0,
        }
    )


def search_postings(
    postings: DataFrame,
    skills: DataFrame,
    companies: DataFrame,
    searches: Sequence[Search],
    sort: str | None = None,
    page_size: int = 20,
    offset: int = 0,
    cursor: Cursor | None = None,
) -> PagedResult:
    """Return one page of detail records per search, with ``request``, ``rank`` and ``total_count``.

    Totals count all matches, regardless of the page or cursor. The postings are scanned once for
    all pages and totals. Each task emits only its top-ranked matches, and the ids on the resulting
    pages are pushed down into the companies and skills scans.
    """
    require_between("page_size", page_size, 1, MAX_PAGE_SIZE)
    require_between("offset", offset, 0)
    require_between("the number of searches", len(searches), 1)
    if cursor and (offset or sort in SORT_ORDERS[1:]):
        raise ValueError(
            "a cursor continues the newest-first order and takes no offset"
        )

    matches = matching_postings(postings, skills, searches).drop(*_DESCRIPTION_COLUMNS)
    cursor_filter = cursor.precedes() if cursor else None
    pages = paginate_with_counts(
        matches, len(searches), sort_keys(sort), page_size, offset, cursor_filter
    )
    keep = ("request", "rank", "total_count")
    return PagedResult(
        _get_small_batch_details(pages.rows, companies, skills, keep), pages.totals
    )


def get_posting_details(
    postings: DataFrame, companies: DataFrame, skills: DataFrame, job_ids: Sequence[str]
) -> DataFrame:
    """Fetch detail records for up to ``MAX_PAGE_SIZE`` postings by id. Unknown ids are skipped.

    All three tables are read with id filters. The warehouse sorts its files by these ids and keeps
    Bloom filters on them, so a lookup decodes only the row groups that contain the requested ids.
    """
    require_between("the number of ids", len(job_ids), 1, MAX_PAGE_SIZE)
    requested_postings = postings.filter(F.col("job_id").isin(*job_ids)).drop(
        *_DESCRIPTION_COLUMNS
    )
    return _get_small_batch_details(
        materialize_on_driver(requested_postings), companies, skills
    )


def posting_documents(
    postings: DataFrame,
    companies: DataFrame,
    skills: DataFrame,
    job_id: str | None = None,
) -> DataFrame:
    """Build nested detail records for one or all postings, including inactive and demo postings.

    ``company`` is null if the posting has none, and ``salary`` is null unless a bound is non-zero.
    """
    if job_id:
        return get_posting_details(postings, companies, skills, [job_id])
    return _with_details(postings, companies, skills)


def _get_small_batch_details(
    batch: DataFrame, companies: DataFrame, skills: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    companies = companies.filter(build_isin_filter(batch, "company_id"))
    return _with_details(
        batch, companies, skills.filter(build_isin_filter(batch, "job_id")), keep
    )


def _with_details(
    postings: DataFrame,
    companies: DataFrame,
    skills: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    has_company = F.isnotnull("company_id")
    salary_min = F.col("salary_min")
    salary_max = F.col("salary_max")
    has_salary = (salary_min != 0) | (salary_max != 0)
    # Keep the fields of a nullable struct nullable too, as Arrow readers expect.
    company_name = F.when(has_company, null_to_empty("company_name"))
    currency = F.when(
        has_salary, first_non_empty(F.col("salary_currency"), DEFAULT_CURRENCY)
    )

    company = F.struct(
        "company_id", company_name.alias("company_name"), *_COMPANY_COLUMNS
    )
    location = F.struct(
        F.col("location_raw").alias("raw"),
        F.col("location_city").alias("city"),
        F.col("location_country").alias("country"),
        first_non_empty(F.col("work_modality"), UNSPECIFIED).alias("modality"),
    )
    salary = F.struct(
        salary_min.alias("min"),
        salary_max.alias("max"),
        currency.alias("currency"),
        F.col("salary_source").alias("source"),
    )
    company_lookup = companies.select("company_id", "company_name", *_COMPANY_COLUMNS)
    return left_join_salting_nulls(
        with_skills(postings, skills), company_lookup, "company_id", "job_id"
    ).select(
        *keep,
        "job_id",
        "source_platform",
        "source_url",
        "title_raw",
        "title_normalized",
        "title_family",
        "seniority_level",
        F.when(has_company, company).alias("company"),
        location.alias("location"),
        first_non_empty(F.col("employment_type"), DEFAULT_EMPLOYMENT).alias(
            "employment_type"
        ),
        F.when(has_salary, salary).alias("salary"),
        "skills",
        "posted_at",
        "is_active",
    )

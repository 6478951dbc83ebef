"""Reports asked for by name, with arguments that may come from a command line or from JSON."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, fields
from datetime import date, datetime
from functools import partial
from types import NoneType, UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.dates import instant
from hirelake.operators.directory import Listing
from hirelake.operators.search import Cursor, Search
from hirelake.queries.catalog import REPORT_TOPICS, get_all_queries
from hirelake.queries.inputs import NOW
from hirelake.scale.joins import union_all
from hirelake.session import run_concurrently
from hirelake.vocabulary import require_between

# Reports that take a list of filter sets. A request gives the fields of one set directly.
_FILTER_TYPES = {"searches": Search, "listings": Listing}
_PARAMETER_ALIASES = {
    "work_modality": "modality",
    "seniority_level": "seniority",
    "window_days": "window",
    "days": "window",
    "page_size": "limit",
}
_PARSERS = {
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Cursor: Cursor.parse,
}
# Whole numbers must fit Spark's int, and times must leave room for the longest look-back.
_INT32_RANGE = (-(2**31), 2**31 - 1)
_YEAR_RANGE = (1000, 9000)


@dataclass(frozen=True)
class Request:
    """A report's name and its arguments. Omitted arguments keep their defaults."""

    report: str
    arguments: Mapping[str, object] = field(default_factory=dict)


@dataclass(frozen=True)
class Answer:
    """A report's ``rows`` with all of its columns, or else the ``reason`` why it was refused."""

    rows: DataFrame | None = None
    reason: str | None = None


_RANK_BY_COUNT_ARGS = {
    "title_family": "Data Engineering",
    "country": "us",
    "order_by": "posting_count",
}
_SOFTWARE_FAMILY_ARGS = {"title_family": "Software Engineering"}
# Each panel of the dashboard: its request, and the expressions shown as item and as value.
DASHBOARD_PANELS = (
    (
        Request(
            "family_skill_ranking", {**_RANK_BY_COUNT_ARGS, "window": 90, "limit": 10}
        ),
        "skill_name",
        "posting_count",
    ),
    (
        Request("global_skill_ranking", {"country": "AU", "window": 7, "limit": 12}),
        "skill_name",
        "posting_count",
    ),
    (
        Request(
            "job_summary", {**_SOFTWARE_FAMILY_ARGS, "country": "de", "window": 90}
        ),
        "if(dimension = 'company', value, null)",
        "postings",
    ),
    (
        Request(
            "salary_ladder", {**_SOFTWARE_FAMILY_ARGS, "country": "US", "window": 365}
        ),
        "seniority",
        "p50",
    ),
    (
        Request("company_directory", {"company_stage": "enterprise", "limit": 20}),
        "company_id",
        "active_jobs",
    ),
    (
        Request(
            "search_postings", {"text": "analyst", "modality": "hybrid", "limit": 5}
        ),
        "job_id",
        "total_count",
    ),
    # No snapshot has this window, so the panel shows how a refusal looks.
    (
        Request(
            "family_skill_ranking", {**_RANK_BY_COUNT_ARGS, "window": 45, "limit": 10}
        ),
        "skill_name",
        "posting_count",
    ),
)


def answer(
    spark: SparkSession, data_dir: str, requests: Iterable[Request], now: datetime = NOW
) -> list[Answer]:
    """Answer requests for reports side by side. An invalid one is refused and stops no other."""
    reports = get_all_queries(REPORT_TOPICS)

    def answer_one(request: Request) -> Answer:
        if not isinstance(request.report, str) or request.report not in reports:
            return Answer(reason=f"there is no report named {request.report!r}")
        report = reports[request.report]
        try:
            return Answer(
                report(
                    spark, data_dir, **bind_arguments(report, request.arguments, now)
                )
            )
        except (ValueError, LookupError) as refusal:
            return Answer(reason=str(refusal))

    return run_concurrently(
        spark, [partial(answer_one, request) for request in requests]
    )


def answer_requests(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """The ranked items of each panel of the dashboard, or one row that says it was refused."""
    answers = answer(
        spark, data_dir, [request for request, _, _ in DASHBOARD_PANELS], now
    )
    panels = []
    for number, (given, (_, item, value)) in enumerate(
        zip(answers, DASHBOARD_PANELS), 1
    ):
        if given.reason:
            shown = spark.sql("SELECT 'refused' AS status")
        else:
            shown = given.rows.selectExpr(
                "rank", "'ok' AS status", f"{item} AS item", f"bigint({value}) AS value"
            ).filter(F.isnotnull("item"))
        panels.append(shown.select(F.lit(number).alias("request"), "*"))
    return union_all(panels)


def bind_arguments(query: Callable, given: Mapping[str, object], now: datetime) -> dict:
    """Check ``given`` against a query's parameters, read texts as their types, and add the time.

    An argument of the wrong name, shape or range raises ``ValueError``.
    """
    if not isinstance(given, Mapping):
        raise ValueError(f"arguments must be names with values; got {given!r}")
    parameters = set(inspect.signature(query).parameters) - {"spark", "data_dir"}
    times = {"now": instant(now), "as_of": instant(now).date()}
    bound = {name: times[name] for name in times.keys() & parameters}
    given = {
        _PARAMETER_ALIASES.get(name, name): v
        for name, v in given.items()
        if v is not None
    }

    def take(names: Iterable[str], owner: object) -> dict:
        kinds = get_type_hints(owner)
        taken = {}
        for name in given.keys() & names:
            taken[name] = _coerce_argument(name, given.pop(name), kinds[name])
            _require_in_range(name, taken[name])
        return taken

    for name in _FILTER_TYPES.keys() & parameters:
        kind = _FILTER_TYPES[name]
        bound[name] = [kind(**take((own.name for own in fields(kind)), kind))]
    bound |= take(parameters, query)
    if given:
        raise ValueError(f"{query.__name__} takes no {', '.join(map(str, given))}")
    return bound


def _coerce_argument(name: str, value: object, kind: object) -> object:
    """The value as one of the annotated types. A list may be given as comma-separated text."""
    for option in get_args(kind) if get_origin(kind) is UnionType else [kind]:
        try:
            if get_origin(option) is Sequence:
                parts = value.split(",") if isinstance(value, str) else value
                parts = parts if isinstance(parts, list | tuple) and parts else [parts]
                return [
                    _coerce_argument(name, part, *get_args(option)) for part in parts
                ]
            if option is not NoneType and type(value) is option:
                return value
            if isinstance(value, str) and option in _PARSERS:
                return _PARSERS[option](value)
        except ValueError:
            continue
    raise ValueError(f"{name} cannot be {value!r}")


def _require_in_range(name: str, value: object) -> None:
    match value:
        case list():
            for part in value:
                _require_in_range(name, part)
        case Cursor() | Search() | Listing():
            _require_in_range(name, list(vars(value).values()))
        case int():
            require_between(name, value, *_INT32_RANGE)
        case date():
            require_between(f"the year of {name}", value.year, *_YEAR_RANGE)
        case str() if value.encode(errors="replace").decode() != value:
            raise ValueError(f"{name} is not valid Unicode text")

"""Definitions of the ten job boards: item locations, schemas and mappings to raw records.

To add a board, write a function that maps its parsed item to the record fields it supplies, and
register it in ``BOARDS``. The function may also use the request columns ``country``,
``search_text`` and ``search_location``. ``hirelake.sources.feeds`` fills in all other fields.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.functions import pay, work
from hirelake.functions.dates import from_epoch_seconds, parse_rfc_2822
from hirelake.functions.rules import first_exact_rule, first_substring_rule
from hirelake.functions.text import (
    QUOTE_ENTITIES,
    before_comma,
    first_non_empty,
    null_to_empty,
    strip_markup,
    trim_space,
)
from hirelake.vocabulary import DEFAULT_COUNTRY

FieldMapping = dict[str, Column | str | None]

TOP_LEVEL = "$"
RSS = "rss/channel/item"

UNKNOWN = "Unknown"
REMOTE = "Remote"
HIMALAYAS_JOB_URL_PREFIX = "https://board.example/jobs/"


@dataclass(frozen=True)
class Board:
    """Parsing configuration for one job board.

    Attributes:
        items_at: The JSON field that contains the items, or ``TOP_LEVEL`` or ``RSS``.
        fields: Maps an item and the board's country hints to record fields.
        required: A record is dropped if its description or any of these fields is empty.
        repeats_ids: Whether searches overlap. If so, only the first item per id in a run is kept.
        countries: The sites of a multi-country board, in load order. Each is a separate source.
        opens_with_notice: Whether a first item without an id is the board's terms of use.
        namespace: The prefix that ``item_schema`` uses for an RSS extension, and its namespace URI.
    """

    name: str
    platform: str
    items_at: str
    item_schema: str
    fields: Callable[[Column, Column], FieldMapping]
    required: tuple[str, ...] = ()
    repeats_ids: bool = False
    countries: tuple[str, ...] = ()
    opens_with_notice: bool = False
    namespace: tuple[str, str] | None = None


def _country_or_default(matched_hint: Column) -> Column:
    return F.coalesce(matched_hint["value"], F.lit(DEFAULT_COUNTRY))


def _add_prefix(prefix: str, text: Column) -> Column:
    return F.concat(F.lit(prefix), text)


def _build_hashed_id(prefix: str, *parts: Column) -> Column:
    return _add_prefix(prefix, F.substring(F.md5(F.concat_ws("", *parts)), 1, 12))


def _map_remoteok_item(item: Column, hints: Column) -> FieldMapping:
    location = first_non_empty(item["location"], REMOTE)
    return {
        "source_id": item["id"],
        "source_url": first_non_empty(item["url"], item["apply_url"]),
        "title_raw": item["position"],
        "company_name": first_non_empty(item["company"], UNKNOWN),
        "location_raw": location,
        "location_city": location,
        "location_country": _country_or_default(first_substring_rule(location, hints)),
        "description_raw": strip_markup(item["description"], decimal_entities_as=" "),
        "salary_range": pay.range_from_bounds(item["salary_min"], item["salary_max"]),
        "posted_iso": item["date"],
    }


def _map_remotive_item(item: Column, hints: Column) -> FieldMapping:
    location = first_non_empty(item["candidate_required_location"], REMOTE)
    return {
        "source_id": item["id"],
        "source_url": item["url"],
        "title_raw": item["title"],
        "company_name": trim_space(first_non_empty(item["company_name"], UNKNOWN)),
        "location_raw": location,
        "location_country": _country_or_default(first_substring_rule(location, hints)),
        "employment_type": work.employment_from_code(item["job_type"]),
        "description_raw": strip_markup(item["description"], QUOTE_ENTITIES),
        "salary_range": pay.range_from_shorthand(item["salary"]),
        "posted_iso": item["publication_date"],
    }


def _map_arbeitnow_item(item: Column, hints: Column) -> FieldMapping:
    is_remote = item["remote"]
    location = item["location"]
    created_at = item["created_at"]
    return {
        "source_id": item["slug"],
        "source_url": item["url"],
        "title_raw": item["title"],
        "company_name": trim_space(first_non_empty(item["company_name"], UNKNOWN)),
        "location_raw": first_non_empty(
            location, F.when(is_remote, REMOTE).otherwise(UNKNOWN)
        ),
        "location_city": first_non_empty(
            F.when(is_remote, REMOTE), before_comma(location), UNKNOWN
        ),
        "location_country": _country_or_default(first_substring_rule(location, hints)),
        "work_modality": F.when(is_remote, "remote").otherwise("onsite"),
        "employment_type": work.employment_from_labels(item["job_types"]),
        "description_raw": strip_markup(item["description"], QUOTE_ENTITIES),
        # to_json keeps the quotes around numeric strings, so they are not parsed as epoch seconds.
        "posted_at": from_epoch_seconds(
            F.to_json(created_at).try_cast("decimal(18,6)")
        ),
        "posted_iso": created_at.try_cast("string"),
    }


def _map_himalayas_item(item: Column, hints: Column) -> FieldMapping:
    title = null_to_empty(item["title"])
    headquarters = item["company"]["headquarters"]
    item_id = first_non_empty(
        item["id"], item["slug"], _add_prefix("him_", F.substring(title, 1, 20))
    )
    return {
        "source_id": _add_prefix("himalayas_", item_id),
        "source_url": _add_prefix(
            HIMALAYAS_JOB_URL_PREFIX, first_non_empty(item["slug"], item_id)
        ),
        "title_raw": title,
        "company_name": first_non_empty(item["company"]["name"], UNKNOWN),
        "location_raw": REMOTE,
        "location_city": first_non_empty(headquarters, REMOTE),
        "location_country": _country_or_default(
            first_exact_rule(trim_space(headquarters), hints)
        ),
        "description_raw": strip_markup(item["description"], decimal_entities_as=""),
        "posted_iso": first_non_empty(item["createdAt"], item["publishedAt"]),
    }


def _map_jobicy_item(item: Column, hints: Column) -> FieldMapping:
    location = first_non_empty(item["jobGeo"], REMOTE)
    return {
        "source_id": _add_prefix("jobicy_", item["id"]),
        "source_url": first_non_empty(item["url"], item["jobUri"]),
        "title_raw": null_to_empty(item["jobTitle"]),
        "company_name": first_non_empty(item["companyName"], UNKNOWN),
        "company_domain": item["companyUrl"],
        "location_raw": location,
        "location_city": location,
        "location_country": _country_or_default(
            first_exact_rule(trim_space(item["jobGeo"]), hints)
        ),
        "description_raw": strip_markup(
            first_non_empty(item["jobDescription"], item["description"])
        ),
        "posted_iso": item["pubDate"],
    }


def _map_themuse_item(item: Column, hints: Column) -> FieldMapping:
    locations = F.transform(item["locations"], lambda loc: null_to_empty(loc["name"]))
    location_text = F.when(
        F.size(locations) > 0, F.array_join(locations, ", ")
    ).otherwise(REMOTE)
    matches = F.array_compact(
        F.transform(locations, lambda loc: first_substring_rule(loc, hints))
    )
    return {
        "source_id": _add_prefix("muse_", item["id"]),
        "source_url": item["refs"]["landing_page"],
        "title_raw": null_to_empty(item["name"]),
        "company_name": first_non_empty(item["company"]["name"], UNKNOWN),
        "location_raw": location_text,
        "location_city": F.coalesce(F.get(locations, 0), F.lit(REMOTE)),
        "location_country": _country_or_default(F.get(matches, 0)),
        "work_modality": F.when(location_text.ilike("%remote%"), "remote").otherwise(
            "onsite"
        ),
        "description_raw": strip_markup(item["contents"]),
        "posted_iso": item["publication_date"],
    }


def _map_wwr_item(item: Column, hints: Column) -> FieldMapping:
    def extract_text(element: str) -> Column:
        return strip_markup(
            F.replace(F.replace(item[element], F.lit("<![CDATA[")), F.lit("]]>"))
        )

    headline = extract_text("title")
    company = extract_text("wwr:company")
    region = F.coalesce(extract_text("wwr:region"), F.lit("Worldwide"))
    # Headlines have the form "Company: Title". Use that company only if the company element is
    # present but empty.
    headline_company = F.when(
        company == "", F.trim(F.regexp_extract(headline, "^(.*?): ", 1))
    )
    return {
        "source_id": _build_hashed_id("wwr_", trim_space(item["guid"])),
        "source_url": trim_space(item["link"]),
        "title_raw": F.element_at(F.split(headline, ": ", 2), -1),
        "company_name": first_non_empty(company, headline_company, UNKNOWN),
        "location_raw": first_non_empty(region, "Worldwide"),
        "location_city": first_non_empty(region, REMOTE),
        "location_country": _country_or_default(first_substring_rule(region, hints)),
        "description_raw": first_non_empty(extract_text("description"), headline),
        "posted_at": parse_rfc_2822(item["pubDate"]),
    }


def _map_adzuna_item(item: Column, hints: Column) -> FieldMapping:
    city = F.try_element_at(item["location"]["area"], F.lit(-1))
    return {
        "source_id": item["id"],
        "source_url": item["redirect_url"],
        "title_raw": trim_space(item["title"]),
        "company_name": trim_space(
            first_non_empty(item["company"]["display_name"], UNKNOWN)
        ),
        "location_raw": first_non_empty(
            item["location"]["display_name"], city, UNKNOWN
        ),
        "location_city": city,
        "location_country": F.upper("country"),
        "work_modality": None,
        "description_raw": strip_markup(item["description"], QUOTE_ENTITIES),
        "salary_range": F.array(
            pay.whole_amount(item["salary_min"]), pay.whole_amount(item["salary_max"])
        ),
        "salary_currency": pay.local_currency(F.upper("country")),
        "posted_iso": item["created"],
    }


def _map_jooble_item(item: Column, hints: Column) -> FieldMapping:
    location = trim_space(first_non_empty(item["location"], F.col("search_location")))
    description = first_non_empty(item["snippet"], item["description"])
    return {
        "source_id": item["id"],
        "source_url": item["link"],
        "title_raw": trim_space(item["title"]),
        "company_name": trim_space(first_non_empty(item["company"], UNKNOWN)),
        "location_raw": location,
        "location_city": F.when(location != "", before_comma(location)),
        "location_country": F.col("country"),
        "work_modality": None,
        "description_raw": strip_markup(description, QUOTE_ENTITIES),
        "salary_range": pay.range_from_digits(item["salary"]),
        "salary_currency": pay.local_currency(F.col("country"), pay.MAIN_MARKETS),
    }


def _map_serpapi_item(item: Column, hints: Column) -> FieldMapping:
    search_location = F.col("search_location")
    description = first_non_empty(item["description"], item["snippet"])
    return {
        "source_id": _build_hashed_id(
            "serp_", item["title"], item["company_name"], search_location
        ),
        "source_url": first_non_empty(F.get(item["apply_options"], 0)["link"], None),
        "title_raw": first_non_empty(item["title"], F.col("search_text")),
        "company_name": first_non_empty(item["company_name"], UNKNOWN),
        "location_raw": first_non_empty(item["location"], search_location),
        "location_city": before_comma(search_location),
        "location_country": F.col("country"),
        "work_modality": work.modality_in(item["location"]),
        "description_raw": strip_markup(description, entities=()),
        "salary_currency": pay.local_currency(F.col("country"), ["IN"]),
        "posted_iso": item["detected_extensions"]["posted_at"],
    }


# Listed in load order: if two boards list the same job in one run, the earlier board's is kept.
BOARDS = (
    Board(
        name="remoteok",
        platform="remoteok",
        items_at=TOP_LEVEL,
        item_schema="""id string, position string, company string, description string,
            tags array<string>, location string, salary_min string, salary_max string, url string,
            apply_url string, date string""",
        fields=_map_remoteok_item,
        required=("source_id", "title_raw"),
        opens_with_notice=True,
    ),
    Board(
        name="remotive",
        platform="remotive",
        items_at="jobs",
        item_schema="""id string, title string, company_name string, description string,
            salary string, candidate_required_location string, job_type string, url string,
            publication_date string""",
        fields=_map_remotive_item,
        repeats_ids=True,
    ),
    Board(
        name="arbeitnow",
        platform="arbeitnow",
        items_at="data",
        item_schema="""slug string, title string, company_name string, description string,
            remote boolean, location string, job_types array<string>, url string,
            created_at variant""",
        fields=_map_arbeitnow_item,
    ),
    Board(
        name="himalayas",
        platform="other",
        items_at="jobs",
        item_schema="""id string, slug string, title string, description string,
            company struct<name:string,headquarters:string>, createdAt string,
            publishedAt string""",
        fields=_map_himalayas_item,
    ),
    Board(
        name="jobicy",
        platform="other",
        items_at="jobs",
        item_schema="""id string, jobTitle string, jobDescription string, description string,
            jobGeo string, companyName string, companyUrl string, url string, jobUri string,
            pubDate string""",
        fields=_map_jobicy_item,
        repeats_ids=True,
    ),
    Board(
        name="themuse",
        platform="other",
        items_at="results",
        item_schema="""id string, name string, contents string,
            locations array<struct<name:string>>, company struct<name:string>,
            refs struct<landing_page:string>, publication_date string""",
        fields=_map_themuse_item,
        repeats_ids=True,
    ),
    Board(
        name="wwr",
        platform="other",
        items_at=RSS,
        item_schema="""title string, link string, description string, pubDate string, guid string,
            `wwr:region` string, `wwr:company` string""",
        fields=_map_wwr_item,
        required=("title_raw",),
        namespace=("wwr", "https://rss.example/ns"),
    ),
    Board(
        name="adzuna",
        platform="adzuna",
        items_at="results",
        item_schema="""id string, title string, description string,
            location struct<area:array<string>,display_name:string>,
            company struct<display_name:string>, salary_min string, salary_max string,
            redirect_url string, created string""",
        fields=_map_adzuna_item,
        required=("title_raw",),
        repeats_ids=True,
        countries=("us", "gb", "in", "au", "de", "ca"),
    ),
    Board(
        name="jooble",
        platform="jooble",
        items_at="jobs",
        item_schema="""id string, title string, snippet string, description string, company string,
            location string, salary string, link string""",
        fields=_map_jooble_item,
        required=("title_raw",),
        repeats_ids=True,
    ),
    Board(
        name="serpapi",
        platform="other",
        items_at="jobs_results",
        item_schema="""title string, company_name string, description string, snippet string,
            location string, apply_options array<struct<link:string>>,
            detected_extensions struct<posted_at:string>""",
        fields=_map_serpapi_item,
    ),
)
BOARDS_BY_NAME = {board.name: board for board in BOARDS}

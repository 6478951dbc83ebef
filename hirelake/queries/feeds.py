"""Parse raw records from the job board responses in the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.plans.staging import COMBINED_RECORDS, combine_feeds, read_board
from hirelake.queries.inputs import create_scratch_warehouse
from hirelake.sources import feeds
from hirelake.sources.boards import BOARDS_BY_NAME
from hirelake.sources.landing import read_responses
from hirelake.sources.tables import FEED_RESPONSES

_IDENTITY_COLUMNS = (
    "response_id",
    "item_no",
    "source_id",
    "source_url",
    "title_raw",
    "company_name",
)
_LOCATION_COLUMNS = ("location_raw", "location_city", "location_country")
_CITY_COLUMNS = ("location_city", "location_country")
_SALARY_COLUMNS = ("salary_min", "salary_max")
_DESCRIPTION_COLUMN = "description_raw"


def _read_landing_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_responses(spark, FEED_RESPONSES.path_in(data_dir))


def _read_board_records(
    spark: SparkSession, data_dir: str, name: str, *own_fields: str
) -> DataFrame:
    """Return one board's records with the fields it supplies, quarantining malformed responses."""
    records = read_board(
        create_scratch_warehouse(spark, data_dir),
        _read_landing_responses(spark, data_dir),
        name,
    )
    return records.select(*_IDENTITY_COLUMNS, *own_fields, "posted_at")


def feed_remoteok(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse top-level JSON arrays, inferring the country from hints and ordering salary bounds."""
    return _read_board_records(
        spark,
        data_dir,
        "remoteok",
        *_CITY_COLUMNS,
        _DESCRIPTION_COLUMN,
        *_SALARY_COLUMNS,
    )


def feed_remotive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse category searches, deduplicating by id and run and extracting salaries from text."""
    location_cols = ("location_raw", "location_country")
    return _read_board_records(
        spark,
        data_dir,
        "remotive",
        *location_cols,
        "employment_type",
        _DESCRIPTION_COLUMN,
        *_SALARY_COLUMNS,
    )


def feed_arbeitnow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse paginated listings with a remote flag, job type labels and epoch or ISO timestamps."""
    return _read_board_records(
        spark,
        data_dir,
        "arbeitnow",
        *_LOCATION_COLUMNS,
        "work_modality",
        "employment_type",
        _DESCRIPTION_COLUMN,
    )


def feed_himalayas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse listings with nested companies, using the company headquarters as the location."""
    return _read_board_records(
        spark, data_dir, "himalayas", *_CITY_COLUMNS, _DESCRIPTION_COLUMN
    )


def feed_jobicy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse category searches that include the company domain, deduplicating by id and run."""
    return _read_board_records(
        spark, data_dir, "jobicy", "company_domain", *_CITY_COLUMNS, _DESCRIPTION_COLUMN
    )


def feed_themuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse listings with multiple locations per job, deduplicating by id and run."""
    return _read_board_records(
        spark,
        data_dir,
        "themuse",
        *_LOCATION_COLUMNS,
        "work_modality",
        _DESCRIPTION_COLUMN,
    )


def feed_wwr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse RSS documents, extracting the company name from the item title."""
    return _read_board_records(
        spark, data_dir, "wwr", *_LOCATION_COLUMNS, _DESCRIPTION_COLUMN
    )


def feed_adzuna(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse per-country searches, using the local currency and inferring modality from text."""
    return _read_board_records(
        spark,
        data_dir,
        "adzuna",
        *_LOCATION_COLUMNS,
        "work_modality",
        _DESCRIPTION_COLUMN,
        *_SALARY_COLUMNS,
        "salary_currency",
    )


def feed_jooble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse search snippets, extracting salaries from text and using fetch time as posting time."""
    return _read_board_records(
        spark,
        data_dir,
        "jooble",
        *_LOCATION_COLUMNS,
        "work_modality",
        _DESCRIPTION_COLUMN,
        *_SALARY_COLUMNS,
        "salary_currency",
    )


def feed_serpapi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse search API results, using hashed ids and the location of the search."""
    return _read_board_records(
        spark,
        data_dir,
        "serpapi",
        *_LOCATION_COLUMNS,
        "work_modality",
        _DESCRIPTION_COLUMN,
        "salary_currency",
    )


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all boards' records into one table, numbered in load order within each run."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    combine_feeds(warehouse, _read_landing_responses(spark, data_dir))
    return warehouse.read(COMBINED_RECORDS).drop("fetched_at")


def filter_by_tags(spark: SparkSession, data_dir: str, min_tags: int = 2) -> DataFrame:
    """Return the RemoteOK items with at least ``min_tags`` technology tags."""
    items = feeds.feed_items(
        _read_landing_responses(spark, data_dir), [BOARDS_BY_NAME["remoteok"]]
    )
    id_and_title = F.inline(F.array(F.from_json("item", "id string, position string")))
    return (
        feeds.filter_by_tags(items, min_tags)
        .select(
            "response_id",
            "item_no",
            id_and_title.alias("source_id", "title_raw"),
            "relevant_tags",
        )
        .filter("source_id != '' AND title_raw != ''")
    )

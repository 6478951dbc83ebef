"""Run individual load steps and persist their output for inspection or downstream consumers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.employers import match_companies, new_companies
from hirelake.operators.validation import validate_postings
from hirelake.plans.quarantine import quarantine_records, quarantine_responses
from hirelake.plans.writes import append_new_rows
from hirelake.scale.joins import broadcast_if_small, left_join_salting_nulls
from hirelake.session import checkpoint
from hirelake.sources.boards import BOARDS_BY_NAME
from hirelake.sources.feeds import feed_records, with_record_numbers
from hirelake.sources.tables import COMPANIES, COUNTRY_HINTS, RAW_POSTINGS, Table
from hirelake.sources.warehouse import Replace, Warehouse
from hirelake.vocabulary import require_one_of

COMBINED_RECORDS = Table(
    "combined_records",
    """run_id bigint, record_no bigint, source_rank int, board string, response_id bigint,
    item_no int, source_platform string, source_id string, source_url string, title_raw string,
    company_name string, company_domain string, location_raw string, location_city string,
    location_country string, work_modality string, employment_type string, description_raw string,
    salary_min bigint, salary_max bigint, salary_currency string, salary_source string,
    posted_at timestamp, fetched_at timestamp""",
)
ACCEPTED_RECORDS = Table("accepted_records", RAW_POSTINGS.ddl)


def read_board(warehouse: Warehouse, responses: DataFrame, board: str) -> DataFrame:
    """Parse one board's responses into records and quarantine the malformed responses."""
    require_one_of("board", board, BOARDS_BY_NAME)
    boards = [BOARDS_BY_NAME[board]]
    board_responses = responses.filter(F.col("board") == board)
    warehouse.publish(quarantine_responses(warehouse, board_responses, boards))
    return feed_records(board_responses, warehouse.read(COUNTRY_HINTS), boards)


def combine_feeds(warehouse: Warehouse, responses: DataFrame) -> None:
    """Write all boards' records to ``combined_records`` and quarantine malformed responses."""
    records = with_record_numbers(
        feed_records(responses, warehouse.read(COUNTRY_HINTS))
    )
    warehouse.publish(
        Replace(COMBINED_RECORDS, records), quarantine_responses(warehouse, responses)
    )


def validate_and_stage_records(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Overwrite ``accepted_records`` with the corrected valid records and quarantine the rest.

    Returns every record with its corrections and validation result.
    """
    validated_df = validate_postings(raw_df)
    accepted_df = (
        validated_df.filter("accepted").select(ACCEPTED_RECORDS.columns).distinct()
    )
    warehouse.publish(
        Replace(ACCEPTED_RECORDS, accepted_df),
        quarantine_records(warehouse, validated_df),
    )
    return validated_df


def register_companies(
    warehouse: Warehouse, raw_df: DataFrame, now: datetime
) -> DataFrame:
    """Insert previously unseen companies and resolve each record to its company.

    Returns ``arrival``, ``matched_by``, ``company_id`` and the company's ``stored_name``.
    """
    company_refs = raw_df.select("arrival", "company_name", "company_domain").distinct()
    matched_df = checkpoint(match_companies(company_refs, warehouse.read(COMPANIES)))
    previous_version = warehouse.version
    warehouse.publish(
        append_new_rows(
            warehouse, COMPANIES, new_companies(matched_df, now), ["company_id"]
        )
    )
    inserted_df = warehouse.read_written_after(COMPANIES, previous_version).select(
        "company_id", F.col("company_name").alias("created_name")
    )
    stored_name = F.coalesce("stored_name", "created_name").alias("stored_name")
    inserted_df = broadcast_if_small(inserted_df, inserted_df.count())
    return left_join_salting_nulls(
        matched_df, inserted_df, "company_id", "arrival"
    ).select("arrival", "matched_by", "company_id", stored_name)

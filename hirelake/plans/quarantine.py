"""Quarantine input that failed to load, with the reason, so it can be fixed and retried."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.plans.writes import append_new_rows
from hirelake.sources.boards import BOARDS, Board
from hirelake.sources.feeds import unreadable_responses
from hirelake.sources.tables import FEED_RESPONSES, Table
from hirelake.sources.warehouse import Append, Warehouse

UNREADABLE_RESPONSES = Table(
    "unreadable_responses", f"{FEED_RESPONSES.ddl}, reason string"
)
REJECTED_RECORDS = Table(
    "rejected_records",
    """record_hash string, source_platform string, source_id string, errors array<string>,
    record string""",
)


def quarantine_responses(
    warehouse: Warehouse, responses: DataFrame, boards: Sequence[Board] = BOARDS
) -> Append:
    """Return the append that quarantines unreadable responses, once per ``response_id``."""
    unreadable = unreadable_responses(responses, boards)
    return append_new_rows(warehouse, UNREADABLE_RESPONSES, unreadable, ["response_id"])


def quarantine_records(warehouse: Warehouse, validated: DataFrame) -> Append:
    """Return the append that quarantines invalid records, with their original values as JSON."""
    json_options = {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    rejected = (
        validated.filter("NOT accepted")
        .select(
            "source_platform",
            "source_id",
            "errors",
            F.to_json("as_received", json_options).alias("record"),
        )
        .distinct()
        .withColumn("record_hash", F.sha2("record", 256))
    )
    return append_new_rows(warehouse, REJECTED_RECORDS, rejected, ["record_hash"])

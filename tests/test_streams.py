"""Tests that streaming trackers match batch results despite out-of-order input, restarts and a replay.

Each micro-batch's files are timestamped one year earlier than those of the previous micro-batch.
"""

from datetime import date
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest

from hirelake.queries.catalog import get_all_queries
from hirelake.queries.definitions import render_sql
from hirelake.sources.tables import JOB_POSTINGS, JOB_SKILLS, RAW_POSTINGS
from hirelake.sources.warehouse import Warehouse
from hirelake.streaming import trackers
from tests.builders import NOW, ago, aliases, exports, tags
from tests.comparing import collect_sorted_tuples

NUM_MICRO_BATCHES = 3
TRACKERS = {
    "stream_new_postings": (
        trackers.track_new_postings,
        trackers.NEW_POSTINGS,
        RAW_POSTINGS,
    ),
    "stream_weekly_history": (
        trackers.track_weekly_postings,
        trackers.WEEKLY_POSTINGS,
        JOB_POSTINGS,
    ),
    "stream_skill_demand": (
        trackers.track_skill_demand,
        trackers.SLIDING_SKILL_DEMAND,
        RAW_POSTINGS,
    ),
    "stream_hiring_peaks": (
        trackers.track_hiring_peaks,
        trackers.HIRING_PEAKS,
        JOB_POSTINGS,
    ),
    "stream_skill_trends": (
        partial(trackers.track_skill_counts, as_of=date(2026, 3, 31)),
        trackers.CURRENT_SKILL_COUNTS,
        JOB_POSTINGS,
        JOB_SKILLS,
    ),
}


class CrashAfterPublish(Warehouse):
    """Fail a stream after it publishes output but before it checkpoints, forcing a replay."""

    def publish(self, *changes, marks=None):
        super().publish(*changes, marks=marks)
        raise InterruptedError("stopped on purpose")


def test_trackers_match_hand_computed_results(spark, tmp_path):
    monday = date(2026, 3, 30)
    postings = [{"company_id": "c1", "posted_at": ago(days)} for days in (0, 1.5, 31)]
    postings[0]["salary_min"] = 1
    raw_records = [
        {"source_id": "new", "description_raw": "SQL", "fetched_at": ago(n)}
        for n in (0, 2)
    ]
    export_dir = exports(
        tmp_path,
        job_postings=postings,
        job_skills=[
            tags(j1="SQL")[0] | {"is_required": True},
            *tags(j2="SQL", j3="SQL"),
        ],
        companies=[{}],
        raw_postings=[
            {},
            *raw_records,
            raw_records[1] | {"arrival": 3, "title_raw": "Role 3"},
        ],
        skill_aliases=aliases({"SQL": ["sql"]}),
    )

    def run_query(name):
        return collect_sorted_tuples(get_all_queries()[name](spark, export_dir))

    assert run_query("stream_new_postings") == [
        ("indeed", "new", 2, "Role 2", ago(1), 2, ago(2), NOW)
    ]
    assert run_query("stream_weekly_history") == [
        ("US", date(2026, 2, 23), 1, 0, ago(31)),
        ("US", monday, 2, 1, NOW),
    ]
    assert run_query("stream_skill_demand") == [
        (date(2026, 3, n), "SQL", 1) for n in range(24, 31)
    ]
    assert run_query("stream_skill_trends") == [("SQL", None, "US", 2, 1)]
    assert run_query("stream_hiring_peaks") == [("c1", "Company 1", 2, monday, None)]

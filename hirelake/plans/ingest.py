"""Load new postings into the warehouse.

A load atomically publishes its companies, postings, skills, register entries, daily tables and
quarantined input, and skips postings that are already in the register. It is therefore idempotent
and safe to retry after an interruption. It does not read existing postings or skills.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.dates import instant
from hirelake.functions.rules import MAX_RULES
from hirelake.operators import employers, loading
from hirelake.operators.duplicates import prepare_load_batch, assign_load_outcomes
from hirelake.operators.skills import tag_postings
from hirelake.operators.validation import validate_postings
from hirelake.plans.quarantine import quarantine_records, quarantine_responses
from hirelake.plans.register import open_register
from hirelake.plans.rollups import refresh_rollups
from hirelake.plans.writes import append_postings, append_new_rows
from hirelake.scale.joins import union_all
from hirelake.session import checkpoint, materialize_on_driver, run_concurrently
from hirelake.sources import tables
from hirelake.sources.boards import BOARDS, BOARDS_BY_NAME
from hirelake.sources.feeds import select_unverified_responses, feed_records
from hirelake.sources.landing import read_responses
from hirelake.sources.tables import COMPANIES, JOB_SKILLS
from hirelake.sources.warehouse import Append, TableChange, Warehouse
from hirelake.vocabulary import require_between, require_one_of

_MISSING_RULES_WARNINGS = {
    tables.TITLE_RULES: "every new posting gets the family Other",
    tables.SKILL_ALIASES: "new postings get no skills",
    tables.COUNTRY_HINTS: "places that boards give as text count as US",
}


class EmptyRulesWarning(UserWarning):
    """A rule table used by a load is empty. Escalate this to an error to reject such loads."""


def _load_rule_tables(
    warehouse: Warehouse, *rule_tables: tables.Table
) -> list[DataFrame]:
    """Fetch the given rule tables in one Spark job, and warn about each empty one."""
    all_rules = union_all(
        warehouse.read(t).withColumn("list", F.lit(t.name)) for t in rule_tables
    )
    # Fetch one row over the combined limit, so an oversized table is still rejected downstream.
    all_rules = materialize_on_driver(all_rules.limit(len(rule_tables) * MAX_RULES + 1))
    rule_dfs = [
        all_rules.filter(F.col("list") == table.name).select(table.columns)
        for table in rule_tables
    ]
    for table, df in zip(rule_tables, rule_dfs):
        if df.isEmpty():
            message = f"{table.name} is empty, so {_MISSING_RULES_WARNINGS[table]}; fill it with import-list"
            warnings.warn(message, EmptyRulesWarning, stacklevel=3)
    return rule_dfs


def _find_missing_curated_companies(warehouse: Warehouse, now: datetime) -> DataFrame:
    curated = warehouse.read(tables.CURATED_COMPANIES)
    existing = warehouse.read(COMPANIES)
    return checkpoint(employers.build_missing_curated_companies(curated, existing, now))


def bootstrap_companies(warehouse: Warehouse, now: datetime) -> None:
    """Insert curated companies whose domain is not stored yet. Existing rows are never updated."""
    missing = _find_missing_curated_companies(warehouse, now)
    if not missing.isEmpty():
        warehouse.publish(Append(COMPANIES, missing))


def ingest_records(
    warehouse: Warehouse,
    raw: DataFrame,
    now: datetime,
    report_by: str = "source_platform",
    dataset_version: str = loading.DATASET_VERSION,
    along_with: Sequence[TableChange] = (),
) -> DataFrame:
    """Load records from any source, and return load statistics grouped by ``report_by``.

    ``raw`` has the ``raw_postings`` schema. Its ``arrival`` column can be of any sortable type, and
    determines which duplicate of a posting is kept. Missing curated companies and the changes in
    ``along_with`` are published in the same commit as the load.
    """
    title_rules, aliases = _load_rule_tables(
        warehouse, tables.TITLE_RULES, tables.SKILL_ALIASES
    )
    validated = validate_postings(raw)

    def prepare_batch() -> tuple[DataFrame, tuple[DataFrame, int]]:
        curated = _find_missing_curated_companies(warehouse, now)
        known_companies = warehouse.read(COMPANIES).unionByName(curated)
        return curated, prepare_load_batch(validated, known_companies, keep=[report_by])

    tasks = [prepare_batch, partial(open_register, warehouse)]
    (curated, batch), register = run_concurrently(warehouse.spark, tasks)
    outcomes, count = loading.materialize_outcomes(
        assign_load_outcomes(*batch, register)
    )
    inserted = checkpoint(loading.select_inserted_records(validated, outcomes, count))

    postings = loading.build_posting_rows(inserted, title_rules, now, dataset_version)
    skills = tag_postings(inserted, aliases, keep=["posted_at"])
    companies = employers.new_companies(
        loading.select_new_company_records(outcomes), now
    )
    companies_append = append_new_rows(warehouse, COMPANIES, companies, ["company_id"])
    previous_version = warehouse.version
    warehouse.publish(
        Append(COMPANIES, curated.unionByName(companies_append.rows)),
        *append_postings(warehouse, postings, skills),
        quarantine_records(warehouse, validated),
        *along_with,
    )
    added_skills = warehouse.read_written_after(JOB_SKILLS, previous_version).join(
        inserted, "job_id"
    )
    return loading.compute_load_stats(outcomes, added_skills, report_by)


def load_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    now: datetime,
    board: str | None = None,
    min_tags: int = 0,
) -> DataFrame:
    """Load responses like ``ingest_responses``, but skip the refresh. Returns stats per board."""
    require_between("min_tags", min_tags, 0)
    boards = BOARDS
    if board:
        require_one_of("board", board, BOARDS_BY_NAME)
        boards = (BOARDS_BY_NAME[board],)
        responses = responses.filter(F.col("board") == board)

    (country_hints,) = _load_rule_tables(warehouse, tables.COUNTRY_HINTS)
    records = checkpoint(feed_records(responses, country_hints, boards, min_tags))
    quarantine_append = quarantine_responses(
        warehouse, select_unverified_responses(responses, records), boards
    )
    return ingest_records(
        warehouse, records, now, "board", along_with=[quarantine_append]
    )


def ingest_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    now: datetime,
    board: str | None = None,
    min_tags: int = 0,
) -> DataFrame:
    """Load board responses, refresh the rollups for the date of ``now``, and report per board.

    If ``board`` is set, responses from other boards are ignored. Only items with at least
    ``min_tags`` technology tags are loaded; 0 disables the filter. The report row for board ``all``
    contains the totals and the row counts of the two new snapshots.
    """
    load_stats = load_responses(warehouse, responses, now, board, min_tags)
    refresh_stats = refresh_rollups(warehouse, instant(now).date(), now)

    is_total = F.col("is_total")

    def snapshot_row_count(table: tables.Table) -> Column:
        rows_written = refresh_stats.filter(F.col("table_name") == table.name).agg(
            F.sum("rows_written")
        )
        return F.when(is_total, rows_written.scalar())

    return load_stats.select(
        F.when(is_total, "all").otherwise(F.col("board")).alias("board"),
        "processed",
        "rejected",
        "inserted",
        (F.col("skipped_id") + F.col("skipped_content")).alias("skipped"),
        "skills",
        "new_companies",
        snapshot_row_count(tables.SKILL_TRENDS).alias("trend_rows"),
        snapshot_row_count(tables.COMPANY_SIGNALS).alias("signal_rows"),
    )


def ingest_landing(
    spark: SparkSession,
    landing_path: str,
    warehouse_root: str,
    now: datetime,
    board: str | None = None,
    min_tags: int = 0,
) -> DataFrame:
    """Run ``ingest_responses`` on all responses in a landing folder."""
    responses = read_responses(spark, landing_path)
    return ingest_responses(
        Warehouse(spark, warehouse_root), responses, now, board, min_tags
    )

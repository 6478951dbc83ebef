"""Command-line interface. Run with ``python -m hirelake COMMAND`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import json
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hirelake.functions.dates import instant
from hirelake.operators.classification import BATCH_SIZE
from hirelake.operators.monitoring import board_fetch_health
from hirelake.plans import (
    archive,
    importing,
    ingest,
    maintenance,
    mergers,
    reclassify,
    rollups,
)
from hirelake.plans.daily_counts import HIRING_FACTS, update_daily_counts
from hirelake.plans.derived import audit_derived_tables, repair_derived_tables
from hirelake.plans.register import POSTING_REGISTER
from hirelake.plans.revisions import POSTING_SIGHTINGS, record_revisions
from hirelake.queries import requests
from hirelake.queries.catalog import get_all_queries
from hirelake.queries.monitoring import check_warehouse
from hirelake.session import get_spark
from hirelake.sources.boards import BOARDS_BY_NAME
from hirelake.sources.landing import land_response_files, read_responses
from hirelake.sources.tables import (
    CORE_TABLES,
    MANUALLY_MAINTAINED_TABLES,
    RAW_POSTINGS,
)
from hirelake.sources.warehouse import Replace, Warehouse
from hirelake.streaming.ingest import incremental_ingest

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_TABLES = {
    table.name: table
    for table in (*CORE_TABLES, POSTING_REGISTER, HIRING_FACTS, POSTING_SIGHTINGS)
}


def _resolve_now(args: Namespace) -> datetime:
    return instant(args.now or datetime.now(UTC))


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.version:
        raise SystemExit(
            f"{args.warehouse} is no warehouse; start one with init or import-list"
        )
    return warehouse


def _read_raw_records(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(RAW_POSTINGS.ddl).parquet(args.records)


def _init(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import a directory of <table>.parquet exports, and verify rows and keys by month."""
    summary_df = importing.import_warehouse(spark, args.exports, args.warehouse)
    return summary_df.orderBy("table_name", "month_start")


def _import_reference_table(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a manually maintained table from a CSV file with a header row."""
    table = _TABLES[args.table]
    df = spark.read.csv(
        args.csv,
        table.ddl,
        header=True,
        escape='"',
        enforceSchema=False,
        mode="FAILFAST",
    )
    Warehouse(spark, args.warehouse).publish(Replace(table, df))


def _land_responses(spark: SparkSession, args: Namespace) -> DataFrame:
    """Bundle individual response files into a landing directory, and list misnamed files."""
    return land_response_files(spark, args.files, args.landing).select("path", "reason")


def _check_landing_health(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show failed, unparseable and empty responses in a landing directory, latest day first."""
    health_df = board_fetch_health(read_responses(spark, args.landing))
    return health_df.orderBy(["fetch_day", "board"], ascending=[False, True])


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest all responses in a landing directory and refresh the rollups."""
    root = _open_warehouse(spark, args).root
    return ingest.ingest_landing(
        spark, args.landing, root, _resolve_now(args), args.board, args.min_tags
    )


def _ingest_incremental(spark: SparkSession, args: Namespace) -> None:
    """Ingest only the responses landed since the last run, once or at a fixed interval."""
    root = _open_warehouse(spark, args).root
    stream = incremental_ingest(
        spark,
        args.landing,
        root,
        args.checkpoint,
        lambda: _resolve_now(args),
        args.every,
    )
    stream.awaitTermination()


def _load_records(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load Parquet records in the raw postings schema from any source, and refresh the rollups."""
    warehouse = _open_warehouse(spark, args)
    now = _resolve_now(args)
    counts_df = ingest.ingest_records(warehouse, _read_raw_records(spark, args), now)
    rollups.refresh_rollups(warehouse, now.date(), now)
    return counts_df


def _refresh_rollups(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the daily snapshots of skill demand and company hiring."""
    now = _resolve_now(args)
    return rollups.refresh_rollups(_open_warehouse(spark, args), now.date(), now)


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill missing skill snapshots for a date range."""
    date_range = map(date.fromisoformat, (args.first_day, args.last_day))
    added_df = rollups.backfill_skill_trends(
        _open_warehouse(spark, args), *date_range, _resolve_now(args)
    )
    return added_df.groupBy("period").count().orderBy("period")


def _reclassify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply stored classifier responses to unclassified postings, or preview them in a dry run."""
    warehouse = _open_warehouse(spark, args)
    now = _resolve_now(args)
    responses = None
    if args.model:
        model = pkgutil.resolve_name(args.model)
        options = {
            name: vars(args)[name]
            for name in ("limit", "batch_size", "resume", "dry_run")
        }
        responses = reclassify.request_labels(warehouse, model, now, **options)
    unsaved_responses = responses if args.dry_run else None
    report = reclassify.reclassify_titles(
        warehouse, now, args.dry_run, unsaved_responses
    )
    print(f"failed batches: {report.failed_batches}")
    return report.tally


def _reapply_rules(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply the current title rules to all stored postings."""
    changes_df = maintenance.reapply_title_rules(_open_warehouse(spark, args))
    return changes_df.groupBy("old_family", "title_family").count()


def _retag(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tag all stored postings with the current taxonomy."""
    return (
        maintenance.retag_postings(_open_warehouse(spark, args))
        .groupBy("change")
        .count()
    )


def _expire_postings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Mark fetched records as seen and deactivate postings not seen for 30 days."""
    changes_df = maintenance.expire_stale_postings(
        _open_warehouse(spark, args), _read_raw_records(spark, args), _resolve_now(args)
    )
    return changes_df.groupBy("was_active", "is_active").count()


def _flag_duplicates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Flag near-duplicates of earlier postings from the same company."""
    return (
        maintenance.flag_near_duplicates(_open_warehouse(spark, args)).groupBy().count()
    )


def _refresh_daily_counts(spark: SparkSession, args: Namespace) -> None:
    """Recompute daily counts for days with changed postings, or for all days on the first run."""
    days = update_daily_counts(_open_warehouse(spark, args))
    print(f"recounted days: {'all' if days is None else len(days)}")


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Archive closed postings that are outside every rollup window, along with their skills."""
    cutoff = args.before or archive.get_rollup_horizon(_resolve_now(args).date())
    print(
        f"archived postings: {archive.archive_old_postings(_open_warehouse(spark, args), cutoff)}"
    )


def _record_revisions(spark: SparkSession, args: Namespace) -> None:
    """Add Parquet records in the raw postings schema to the revision history."""
    print(
        f"new sightings: {record_revisions(_open_warehouse(spark, args), _read_raw_records(spark, args))}"
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files, and list the directories it no longer references."""
    warehouse = _open_warehouse(spark, args)
    table = _TABLES[args.table]
    maintenance.compact_table(warehouse, table, args.min_writes)
    print(*maintenance.list_unused_folders(warehouse, table), sep="\n")


def _merge_companies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge duplicate companies, and list each deleted company with the one it was merged into."""
    return mergers.merge_duplicate_companies(
        _open_warehouse(spark, args), _resolve_now(args)
    )


def _check_integrity(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count key, referential integrity and fingerprint violations in the warehouse (read-only)."""
    return check_warehouse(spark, args.folder).orderBy("rule", "table_name")


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile the posting register, daily tables and latest rows against their source tables."""
    audit_fn = repair_derived_tables if args.repair else audit_derived_tables
    return audit_fn(_open_warehouse(spark, args))


def _run_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a warehouse or a directory of exports (read-only)."""
    query = get_all_queries()[args.query]
    raw_params = dict(argument.partition("=")[::2] for argument in args.arguments)
    try:
        return query(
            spark,
            args.folder,
            **requests.bind_arguments(query, raw_params, _resolve_now(args)),
        )
    except (ValueError, LookupError) as exc:
        raise SystemExit(str(exc)) from exc


def _run_report_batch(spark: SparkSession, args: Namespace) -> None:
    """Run a JSON list of report requests, each an object with a "report" and its arguments."""
    entries = json.loads(Path(args.requests).read_text(encoding="utf-8"))
    batch = [requests.Request(entry.pop("report", None), entry) for entry in entries]
    for index, response in enumerate(
        requests.answer(spark, args.folder, batch, _resolve_now(args)), 1
    ):
        print(f"request {index}: {response.reason or 'ok'}")
        _output_result(response.rows, args.output and f"{args.output}/{index}")


def _output_result(df: DataFrame | None, output_path: str | None) -> None:
    if df is None:
        return
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(50, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hirelake", description="Job-market analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in positional_args:
            subparser.add_argument(arg_name)
        subparser.add_argument(
            "--now", type=datetime.fromisoformat, help="run as of this UTC time"
        )
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        return subparser

    add_command("init", _init, "warehouse", "exports")
    subparser = add_command("import-list", _import_reference_table, "warehouse")
    subparser.add_argument(
        "table", choices=[table.name for table in MANUALLY_MAINTAINED_TABLES]
    )
    subparser.add_argument("csv")
    add_command("land", _land_responses, "files", "landing")
    add_command("health", _check_landing_health, "landing")

    subparser = add_command("ingest", _ingest, "warehouse", "landing")
    subparser.add_argument(
        "--board", choices=BOARDS_BY_NAME, help="load this board only"
    )
    subparser.add_argument(
        "--min-tags", type=int, default=0, help="technology tags an item needs"
    )
    subparser = add_command(
        "follow", _ingest_incremental, "warehouse", "landing", "checkpoint"
    )
    subparser.add_argument("--every", help='keep running, for example every "6 hours"')
    add_command("load-records", _load_records, "warehouse", "records")

    add_command("refresh", _refresh_rollups, "warehouse")
    add_command("backfill", _backfill, "warehouse", "first_day", "last_day")
    subparser = add_command("reclassify", _reclassify, "warehouse")
    subparser.add_argument(
        "--model", metavar="MODULE:FUNCTION", help="first ask this classifier"
    )
    subparser.add_argument(
        "--limit", type=int, default=0, help="titles to send; 0 means all"
    )
    subparser.add_argument(
        "--batch-size", type=int, default=BATCH_SIZE, help="titles per call"
    )
    subparser.add_argument(
        "--resume", action="store_true", help="skip titles that have a reply"
    )
    subparser.add_argument("--dry-run", action="store_true", help="write nothing")
    add_command("reapply-rules", _reapply_rules, "warehouse")
    add_command("retag", _retag, "warehouse")
    add_command("expire", _expire_postings, "warehouse", "records")
    add_command("flag-duplicates", _flag_duplicates, "warehouse")
    add_command("merge-companies", _merge_companies, "warehouse")
    add_command("recount", _refresh_daily_counts, "warehouse")
    subparser = add_command("archive", _archive, "warehouse")
    subparser.add_argument(
        "--before", type=datetime.fromisoformat, help="another UTC cut-off"
    )
    add_command("record-revisions", _record_revisions, "warehouse", "records")
    add_command("check", _check_integrity, "folder")
    subparser = add_command("audit", _audit, "warehouse")
    subparser.add_argument(
        "--repair", action="store_true", help="rebuild the tables that differ"
    )
    compact_parser = add_command("compact", _compact, "warehouse")
    compact_parser.add_argument("table", choices=_TABLES)
    compact_parser.add_argument(
        "--min-writes", type=int, default=1, help="skip less scattered partitions"
    )

    query_names = list(get_all_queries())
    subparser = add_command("report", _run_report, "folder")
    subparser.add_argument(
        "query", choices=query_names, metavar="query", help=", ".join(query_names)
    )
    subparser.add_argument(
        "arguments", nargs="*", metavar="NAME=VALUE", help="such as country=de"
    )
    add_command("answer", _run_report_batch, "folder", "requests")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    _output_result(args.run(get_spark(), args), args.output)

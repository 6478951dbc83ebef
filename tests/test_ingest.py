"""End-to-end ingestion tests: repeated, incremental, interrupted and streaming loads."""

import json
import re

import pytest
from pyspark.sql import functions as F

from hirelake.operators.loading import select_inserted_records
from hirelake.operators.validation import validate_postings
from hirelake.plans import ingest
from hirelake.plans.quarantine import REJECTED_RECORDS, UNREADABLE_RESPONSES
from hirelake.queries import loads
from hirelake.queries.definitions import render_sql
from hirelake.queries.feeds import union_feeds
from hirelake.scale.joins import MAX_BROADCAST_ROWS
from hirelake.sources import tables
from hirelake.sources.landing import land_responses
from hirelake.sources.warehouse import Warehouse
from hirelake.streaming.ingest import _split_run_ranges, incremental_ingest
from tests.builders import (
    NOW,
    aliases,
    backdate_files,
    exports,
    make_df,
    response,
    title_rules,
    make_warehouse,
)
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    collect_dicts,
    collect_mapping,
    get_query_plan,
    collect_sorted_tuples,
    values,
)

STORED_ROWS = {
    "job_postings": [{"source_id": "stored"}],
    "curated_companies": [{"company_name": "Acme", "domain": "acme.example"}],
    "skill_aliases": aliases({"SQL": ["sql"], "Rust": ["rust"]}),
    "title_rules": title_rules({"cook": "Operations"}),
    "country_hints": [{"board": "wwr", "hint": "uk", "country": "GB"}],
}
RECORDS = [
    {
        "source_id": "a",
        "title_raw": "Cook",
        "description_raw": " SQL,\n ideally  Rust ",
    },
    {"source_id": "b", "title_raw": "cook - remote", "company_name": "ACME "},
    {"source_id": "b", "title_raw": "Baker", "company_name": " Oven"},
    {"source_id": "a", "title_raw": "Waiter", "company_name": "Never Created"},
    {"source_id": "c", "title_raw": "Baker", "company_name": "OVEN"},
    {"source_id": "stored", "company_name": "Never Created"},
    {"source_id": "d", "work_modality": "sometimes", "salary_min": 12},
    {"source_id": "d", "company_name": "Unknown"},
]
LOADED_TABLES = (
    tables.COMPANIES,
    tables.JOB_POSTINGS,
    tables.JOB_SKILLS,
    REJECTED_RECORDS,
)


@pytest.fixture(scope="module")
def raw():
    records_df = make_df(tables.RAW_POSTINGS, RECORDS)
    return records_df.union(records_df.filter("arrival IN (1, 7)"))


@pytest.fixture(scope="module")
def loaded(tmp_path_factory, raw):
    warehouse = make_warehouse(tmp_path_factory.mktemp("loaded"), **STORED_ROWS)
    return warehouse, ingest.ingest_records(warehouse, raw, NOW)


def assert_same_tables(actual, expected, tables_to_compare):
    actual, expected = (
        Warehouse(warehouse.spark, warehouse.root) for warehouse in (actual, expected)
    )
    for table in tables_to_compare:
        assert_same_rows(actual.read(table), expected.read(table))


def test_load_writes_complete_rows_and_counts_every_record(loaded):
    warehouse, counts_df = loaded
    postings_df = warehouse.read(tables.JOB_POSTINGS)

    assert collect_sorted_tuples(counts_df.filter("is_total")) == [
        (True, None, 8, 1, 2, 2, 3, 2, 1)
    ]
    assert values(postings_df, "source_id") == ["a", "b", "d", "stored"]
    assert values(warehouse.read(tables.COMPANIES), "company_name") == ["Acme", "Oven"]
    assert (
        collect_dicts(postings_df.filter("source_id = 'a'"))[0].items()
        >= {
            "title_family": "Operations",
            "description_cleaned": "SQL, ideally Rust",
            "ingested_at": NOW,
            "last_seen_at": NOW,
            "is_active": True,
            "is_deduplicated": False,
            "dataset_version": "1.0.0",
        }.items()
    )
    assert collect_sorted_tuples(warehouse.read(tables.JOB_SKILLS).drop("job_id")) == [
        ("Rust", "tool", "rust", False, "rule_based", 0.85),
        ("SQL", "tool", "sql", True, "rule_based", 0.80),
    ]


def test_rejected_records_are_quarantined_unmodified(loaded):
    (rejected,) = collect_dicts(loaded[0].read(REJECTED_RECORDS))

    assert rejected["errors"] == ["work_modality"]
    assert json.loads(rejected["record"])["salary_min"] == 12


def test_incremental_interrupted_and_repeated_loads_match_single_load(
    tmp_path, raw, loaded, stopped_after_writing
):
    warehouse = make_warehouse(tmp_path, **STORED_ROWS)
    ingest.ingest_records(warehouse, raw.filter("arrival <= 3"), NOW)
    with stopped_after_writing(tables.JOB_SKILLS):
        ingest.ingest_records(warehouse, raw.filter("arrival > 3"), NOW)
    ingest.ingest_records(warehouse, raw.filter("arrival > 3").repartition(3), NOW)
    rerun_counts_df = ingest.ingest_records(warehouse, raw, NOW)

    assert collect_sorted_tuples(
        rerun_counts_df.filter("is_total"), "inserted", "skills", "new_companies"
    ) == [(0, 0, 0)]
    assert_same_tables(warehouse, loaded[0], LOADED_TABLES)


@pytest.mark.parametrize("count", [3, MAX_BROADCAST_ROWS + 1])
def test_skipped_records_are_filtered_before_descriptions_are_shuffled(
    spark, tmp_path, count
):
    validated_df = validate_postings(tables.RAW_POSTINGS.read(spark, exports(tmp_path)))
    outcomes_df = spark.range(3).selectExpr(
        "id AS arrival",
        "'inserted' AS outcome",
        "'c' AS company_id",
        "'h' AS content_hash",
    )
    plan_tree = get_query_plan(
        select_inserted_records(validated_df, outcomes_df, count)
    ).split("\n\n")[0]

    assert plan_tree.count("- Exchange") == 1 and plan_tree.index(
        "- Exchange"
    ) < plan_tree.index("HashJoin")


def test_load_runs_few_spark_jobs_and_no_python_udfs(spark, data_dir, executed_plans):
    spark.sparkContext.setJobGroup("one load", "one load")
    loads.ingest_postings(spark, data_dir).collect()

    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("one load")) <= 40
    assert not re.search("Python|Arrow", "".join(executed_plans))


@pytest.mark.filterwarnings("error::hirelake.plans.ingest.EmptyRulesWarning")
@pytest.mark.parametrize("table", ["title_rules", "skill_aliases", "country_hints"])
def test_load_warns_on_empty_rule_table_before_writing(tmp_path, table):
    warehouse = make_warehouse(tmp_path, **STORED_ROWS | {table: []})
    with pytest.raises(ingest.EmptyRulesWarning, match=f"{table} is empty"):
        ingest.ingest_responses(
            warehouse, make_df(tables.FEED_RESPONSES), NOW, "remoteok"
        )
    assert warehouse.version == 1


def test_backlog_is_split_only_at_run_boundaries():
    run_ids = [1, 1, 1, 1, 1, 2, 4, 4, 7]
    backlog_df = make_df(
        tables.FEED_RESPONSES, [{"run_id": run_id} for run_id in run_ids]
    )
    assert _split_run_ranges(backlog_df, 4) == [(1, 1), (2, 4), (7, 7)]


def test_restarted_stream_matches_batch_load(spark, tmp_path, stopped_after_writing):
    # Synthetic job board responses; the second is deliberately truncated.
    job = {"id": 1, "title": "Cook", "position": "Cook", "description": "SQL"}
    job |= {"company": "Oven", "company_name": "OVEN"}
    responses_df = make_df(
        tables.FEED_RESPONSES,
        [
            response("remotive", {"jobs": [job]}),
            response("jobicy", '{"jobs": [{"id'),
            response("remoteok", [job]),
            response("remotive", {"jobs": [{**job, "title": "Baker"}]}, run_id=2),
            response("remoteok", [job], run_id=2),
        ],
    )
    landing_dir = str(tmp_path / "landing")
    checkpoint_dir = str(tmp_path / "checkpoint")
    stream_warehouse, batch_warehouse = (
        make_warehouse(tmp_path / name, **STORED_ROWS) for name in ("stream", "batch")
    )

    def run_stream():
        query = incremental_ingest(
            spark, landing_dir, stream_warehouse.root, checkpoint_dir, lambda: NOW
        )
        query.awaitTermination()
        return Warehouse(spark, stream_warehouse.root).version

    land_responses(responses_df.filter("run_id = 1"), landing_dir)
    with stopped_after_writing(tables.SKILL_TRENDS):
        run_stream()
    run_stream()
    existing_files = set(tmp_path.glob("landing/*/*.parquet"))
    land_responses(responses_df.filter("run_id = 2"), landing_dir)
    backdate_files(set(tmp_path.glob("landing/*/*.parquet")) - existing_files)
    assert (
        Warehouse(spark, stream_warehouse.root).version < run_stream() == run_stream()
    )
    report_df = ingest.ingest_landing(spark, landing_dir, batch_warehouse.root, NOW)

    assert collect_sorted_tuples(report_df) == [
        ("all", 4, 0, 2, 2, 2, 1, 8, 3),
        ("remoteok", 2, 0, 1, 1, 1, 1, None, None),
        ("remotive", 2, 0, 1, 1, 1, 0, None, None),
    ]
    rollups = (tables.SKILL_TRENDS, tables.COMPANY_SIGNALS)
    assert_same_tables(
        stream_warehouse,
        batch_warehouse,
        (*LOADED_TABLES, *rollups, UNREADABLE_RESPONSES),
    )
    unreadable_df = Warehouse(spark, stream_warehouse.root).read(UNREADABLE_RESPONSES)
    assert collect_mapping(unreadable_df, "response_id", "reason") == {
        2: "malformed body"
    }


@pytest.fixture(scope="module")
def feeds_loaded_by_sql(spark, data_dir):
    """Return a DuckDB connection with the combined feeds loaded into ``loaded`` by the reference SQL."""
    combined_df = union_feeds(spark, data_dir).withColumns(
        {
            "arrival": F.expr("run_id * 1000000 + record_no"),
            "seniority_level": F.expr("string(null)"),
        }
    )
    connection = connect_duckdb(data_dir)
    connection.register("combined", combined_df.toArrow())
    load_sql = render_sql("loaded").replace("$x", "combined")
    connection.execute(
        f"CREATE TABLE loaded AS {render_sql('titled').replace('$x', f'({load_sql})')}"
    )
    return connection

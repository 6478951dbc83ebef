"""Tests for the register of posting IDs and content hashes, and the archiving it enables."""

import pytest

from hirelake.operators.duplicates import (
    flag_existing_records,
    find_register_entries,
    build_register_entries,
)
from hirelake.plans.archive import archive_old_postings, get_rollup_horizon
from hirelake.plans.ingest import ingest_records
from hirelake.plans.maintenance import compact_table
from hirelake.plans.mergers import merge_duplicate_companies
from hirelake.plans.register import POSTING_REGISTER, read_all_postings, open_register
from hirelake.plans.writes import append_postings
from hirelake.scale.joins import (
    MAX_BROADCAST_KEYS,
    MAX_PUSHDOWN_KEY_BYTES,
    MAX_PUSHDOWN_KEYS,
)
from hirelake.sources import tables
from hirelake.sources.tables import (
    ARCHIVED_POSTINGS,
    ARCHIVED_SKILLS,
    JOB_POSTINGS,
    JOB_SKILLS,
)
from hirelake.sources.warehouse import Append
from tests.builders import NOW, TODAY, ago, make_df, tags, unreadable, make_warehouse
from tests.comparing import (
    assert_same_rows,
    collect_mapping,
    get_query_plan,
    count_scanned_rows,
    collect_sorted_tuples,
    values,
)

pytestmark = pytest.mark.filterwarnings(
    "ignore::hirelake.plans.ingest.EmptyRulesWarning"
)

CLOSED_POSTING = {"is_active": False, "posted_at": ago(365.5, microseconds=1)}
# Batch sizes that trigger key pushdown, a broadcast join and a shuffle join, respectively.
BATCH_SIZES = (9, MAX_PUSHDOWN_KEYS, MAX_BROADCAST_KEYS)


def get_exchange_subplans(df):
    """Return the physical plan subtrees rooted at an Exchange node, as text."""
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    subplans = ""
    while stack:
        node = stack.pop()
        if "Exchange" in node.nodeName():
            subplans += node.toString()
        else:
            stack += map(node.children().apply, range(node.children().size()))
    return subplans


def assert_register_in_sync(warehouse):
    assert_same_rows(
        open_register(warehouse), build_register_entries(read_all_postings(warehouse))
    )


@pytest.fixture(scope="module")
def twice_written(tmp_path_factory):
    warehouse = make_warehouse(
        tmp_path_factory.mktemp("register"), job_postings=[{}] * 50
    )
    open_register(warehouse)
    new_postings_df = make_df(
        JOB_POSTINGS, [{"job_id": "later", "source_id": "x", "content_hash": "h7"}]
    )
    empty_skills_df = new_postings_df.select("job_id", "posted_at").join(
        make_df(JOB_SKILLS), "job_id"
    )
    warehouse.publish(*append_postings(warehouse, new_postings_df, empty_skills_df))
    return warehouse


@pytest.mark.parametrize("shuffle_partitions", ["3", "8", "64"])
@pytest.mark.parametrize("batch_rows", BATCH_SIZES)
def test_register_is_never_shuffled(
    spark, twice_written, session_settings, batch_rows, shuffle_partitions
):
    session_settings(
        {
            "spark.sql.shuffle.partitions": shuffle_partitions,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    batch_df = spark.range(9).selectExpr(
        "'indeed' AS source_platform",
        "'s' || id * 25 AS source_id",
        "'h' || id AS content_hash",
    )
    matches_df = find_register_entries(
        batch_df, batch_rows, open_register(twice_written)
    )
    exchange_subplans = get_exchange_subplans(matches_df)

    assert ("Range" in exchange_subplans) == (
        batch_rows > 9
    ) and "FileScan" not in exchange_subplans
    assert values(matches_df, "job_id") == ["j25", "j50", "later"]


def test_lookup_scans_only_row_groups_containing_its_keys(spark, tmp_path):
    def make_postings(start, count):
        return spark.range(start, start + count).selectExpr(
            "'j' || id AS job_id",
            "'indeed' AS source_platform",
            "md5(string(id)) AS source_id",
            "sha2(string(id), 256) AS content_hash",
        )

    def look_up_batch(start, count):
        return find_register_entries(
            make_postings(start, count), count, open_register(warehouse)
        )

    warehouse = make_warehouse(tmp_path)
    num_entries = 80_000
    for start in range(0, num_entries // 2, 10_000):
        warehouse.publish(
            Append(
                POSTING_REGISTER, build_register_entries(make_postings(start, 10_000))
            )
        )

    # Each of the four loads wrote one row group to each of the eight buckets.
    assert count_scanned_rows(look_up_batch(40_000, 2000)) <= num_entries * 2 / 32
    assert (
        num_entries / 4
        <= count_scanned_rows(look_up_batch(39_000, 2000))
        <= num_entries * 10 / 32
    )
    assert look_up_batch(39_000, 2000).count() == 2000
    assert count_scanned_rows(look_up_batch(7, 1)) < num_entries * 3 / 32
    assert "SelectedBucketsCount: 2 out of 8" in get_query_plan(look_up_batch(7, 1))


@pytest.mark.parametrize("batch_rows", BATCH_SIZES)
@pytest.mark.parametrize("longest", [5, MAX_PUSHDOWN_KEY_BYTES])
def test_edge_case_keys_match_with_every_lookup_strategy(batch_rows, longest):
    ids = [
        "it's",
        "back\\",
        "${spark.master}",
        "') OR ('a' = 'a",
        "求人 🙂",
        "",
        "x" * longest,
    ]
    existing_rows = [{"source_id": source_id} for source_id in [*ids, "unasked"]]
    register_df = build_register_entries(make_df(JOB_POSTINGS, existing_rows))

    def find_job_ids(*source_ids):
        batch_df = make_df(
            JOB_POSTINGS, [{"source_id": source_id} for source_id in source_ids]
        )
        return values(
            find_register_entries(batch_df, batch_rows, register_df), "job_id"
        )

    assert find_job_ids(*ids, None, "IT'S") == [f"j{number}" for number in range(1, 8)]
    assert find_job_ids(None) == find_job_ids() == []


def test_appends_keep_bucket_count_and_compaction_rebuckets(imported, session_settings):
    def get_bucket_counts():
        return [
            folder.rpartition("=")[2] for folder in imported.folders(POSTING_REGISTER)
        ]

    session_settings({"spark.sql.shuffle.partitions": "5"})
    with unreadable(imported, JOB_POSTINGS, JOB_SKILLS):
        stats_df = ingest_records(imported, make_df(tables.RAW_POSTINGS, [{}, {}]), NOW)
        assert values(stats_df.filter("is_total"), "inserted") == [2]
    assert get_bucket_counts() == ["8", "8"]

    compact_table(imported, POSTING_REGISTER)
    assert get_bucket_counts() == ["5"]
    assert_register_in_sync(imported)


def test_duplicate_hashes_share_one_entry_and_keys_do_not_collide():
    existing_rows = [{"content_hash": "same"}] * 30 + [
        {"source_platform": "ab", "source_id": "c"}
    ]
    register_df = build_register_entries(make_df(JOB_POSTINGS, existing_rows))
    incoming_rows = [
        {"source_id": "new", "content_hash": "same"},
        {"source_platform": "a", "source_id": "bc"},
        {"source_id": None, "content_hash": "2:abc"},
        {"source_platform": "ab", "source_id": "c"},
    ]
    flagged_df = flag_existing_records(
        make_df(JOB_POSTINGS, incoming_rows), register_df
    )

    assert register_df.count() == 32
    assert collect_sorted_tuples(
        flagged_df, "job_id", "job_with_id", "job_with_content"
    ) == [
        ("j1", None, "j1"),
        ("j2", None, None),
        ("j3", None, None),
        ("j4", "j31", None),
    ]


def test_archives_old_closed_postings_exactly_once_after_interruption(
    tmp_path, stopped_after_writing
):
    rows = [
        CLOSED_POSTING,
        CLOSED_POSTING | {"source_platform": "seed", "posted_at": ago(999)},
    ]
    rows += [
        CLOSED_POSTING | {"posted_at": posted_at}
        for posted_at in (ago(365.5), None, ago(1))
    ]
    rows += [CLOSED_POSTING | {"is_active": is_active} for is_active in (True, None)]
    warehouse = make_warehouse(
        tmp_path, job_postings=rows, job_skills=tags(j1="Go SQL", j3="Go")
    )
    original_df = warehouse.read(JOB_POSTINGS)
    with stopped_after_writing(ARCHIVED_SKILLS):
        archive_old_postings(warehouse, get_rollup_horizon(TODAY))

    assert [
        archive_old_postings(warehouse, get_rollup_horizon(TODAY)) for _ in range(2)
    ] == [2, 0]
    assert values(warehouse.read(ARCHIVED_POSTINGS), "job_id") == ["j1", "j2"]
    assert values(warehouse.read(ARCHIVED_SKILLS), "job_id") == ["j1", "j1"]
    assert values(warehouse.read(JOB_SKILLS), "job_id") == ["j3"]
    assert values(warehouse.read_written_after(JOB_POSTINGS, 1), "job_id") == [
        "j3",
        "j6",
        "j7",
    ]
    assert_same_rows(read_all_postings(warehouse), original_df)

    stats_df = ingest_records(warehouse, make_df(tables.RAW_POSTINGS, [{}]), NOW)
    assert values(stats_df.filter("is_total"), "skipped_id") == [1]


def test_company_merge_rehashes_archived_postings_and_register(tmp_path):
    duplicate = {"company_id": "c2", "content_hash": "outdated"}
    warehouse = make_warehouse(
        tmp_path,
        companies=[{"company_name": "Oven"}, {"company_name": "OVEN Ltd"}],
        job_postings=[
            CLOSED_POSTING | duplicate,
            duplicate,
            {"content_hash": "outdated"},
        ],
    )
    archive_old_postings(warehouse, get_rollup_horizon(TODAY))
    merge_duplicate_companies(warehouse, NOW)

    assert values(read_all_postings(warehouse), "company_id") == [None, "c1", "c1"]
    assert (
        collect_mapping(open_register(warehouse), "lookup_key", "job_id")["#outdated"]
        == "j3"
    )
    assert_register_in_sync(warehouse)

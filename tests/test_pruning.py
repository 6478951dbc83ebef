"""Partition pruning tests for reports and refreshes on a partitioned warehouse."""

import pytest
from pyspark.errors import AnalysisException

from hirelake.plans import rollups
from hirelake.queries.catalog import get_all_queries
from hirelake.queries.inputs import create_scratch_warehouse
from hirelake.sources.tables import COMPANY_SIGNALS, JOB_POSTINGS, JOB_SKILLS
from hirelake.sources.warehouse import Append
from tests.builders import TODAY, make_df, tags, unreadable
from tests.comparing import assert_same_rows, get_query_plan, count_table_scans


@pytest.mark.parametrize(
    ("name", "first_month"),
    [
        ("job_summary", "2026-03"),
        ("company_hiring_changes", "2026-03"),
        ("forecast_skill_demand", "2026-01"),
        ("weekly_history", "2025-12"),
        ("salary_ladder", "2025-12"),
        ("skill_requirement_mix", "2025-12"),
        ("company_lookup", "2025-12"),
        ("company_documents", "2025-09"),
        ("salary_benchmarks", "2025-03"),
        ("skill_salary_premium", "2025-03"),
        ("refresh_skill_trends", "2025-03"),
        ("refresh_company_signals", "2025-03"),
    ],
)
def test_query_reads_only_partitions_in_its_time_window(
    spark, data_dir, imported, name, first_month
):
    query = get_all_queries()[name]
    with unreadable(imported, JOB_POSTINGS, JOB_SKILLS, before=first_month):
        assert_same_rows(query(spark, imported.root), query(spark, data_dir))


def test_months_are_pruned_by_partition_filter(spark, imported):
    plan = get_query_plan(get_all_queries()["weekly_history"](spark, imported.root))
    (partition_filters,) = (
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    )

    assert "posted_month" in partition_filters and ">= 2025-12-01" in partition_filters


@pytest.mark.parametrize(
    "name", ["search_postings", "result_counts", "company_directory"]
)
def test_pages_and_totals_share_one_scan(spark, data_dir, executed_plans, name):
    get_all_queries()[name](spark, data_dir).collect()
    assert count_table_scans("job_postings", executed_plans) == 1


def test_refreshing_only_company_signals_scans_postings_and_skills_once(
    spark, data_dir, executed_plans
):
    rollups.refresh_rollups(
        create_scratch_warehouse(spark, data_dir), TODAY, rollups=[COMPANY_SIGNALS]
    )
    assert (
        count_table_scans("job_postings", executed_plans)
        == count_table_scans("job_skills", executed_plans)
        == 1
    )


def test_search_pushes_down_page_id_filters(spark, data_dir):
    plan = get_query_plan(get_all_queries()["search_postings"](spark, data_dir))

    assert (
        "In(job_id" in plan and "In(company_id" in plan and "job_postings" not in plan
    )


def test_appending_skills_requires_posted_at_for_partitioning(imported):
    with pytest.raises(AnalysisException, match="posted_at"):
        imported.publish(Append(JOB_SKILLS, make_df(JOB_SKILLS, tags(j1="SQL"))))

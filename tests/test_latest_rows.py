"""Tests that latest-row tables stay in sync with rollup history, which rankings and profiles never read."""

from datetime import timedelta

import pytest

from hirelake.operators.rankings import get_latest_snapshot
from hirelake.plans import rollups
from hirelake.plans.derived import add_derived_tables
from hirelake.plans.importing import import_warehouse
from hirelake.plans.mergers import merge_duplicate_companies
from hirelake.plans.snapshots import read_latest, replace_periods
from hirelake.queries.catalog import get_all_queries
from hirelake.queries.definitions import render_sql
from hirelake.sources.tables import COMPANY_SIGNALS, LATEST_ROW_TABLES, SKILL_TRENDS
from hirelake.sources.warehouse import Warehouse
from tests.builders import NOW, TODAY, exports, make_df, unreadable, make_warehouse
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    collect_mapping,
    collect_sorted_tuples,
)


def day(days_ago):
    return TODAY - timedelta(days_ago)


@pytest.mark.parametrize(
    "name",
    [
        "family_skill_ranking",
        "global_skill_ranking",
        "country_skill_ranking",
        "skill_movers",
        "company_directory",
        "company_profiles",
        "company_lookup",
    ],
)
def test_reports_match_reference_sql_without_reading_history(
    spark, data_dir, imported, name
):
    expected = connect_duckdb(data_dir).sql(render_sql(name)).to_arrow_table()
    with unreadable(imported, SKILL_TRENDS, COMPANY_SIGNALS):
        assert_same_rows(get_all_queries()[name](spark, imported.root), expected)


def test_profile_is_correct_for_company_with_only_the_oldest_of_400_periods(
    spark, tmp_path
):
    company_ages = [("c1", age) for age in range(400)] + [("c2", 399)]
    signals = [
        {"company_id": company_id, "period": day(age), "total_postings": age}
        for company_id, age in company_ages
    ]
    export_dir = exports(
        tmp_path / "export", companies=[{}, {}], company_signals=signals
    )
    import_warehouse(spark, export_dir, str(tmp_path))

    with unreadable(Warehouse(spark, str(tmp_path)), COMPANY_SIGNALS):
        profiles_df = get_all_queries()["company_profiles"](
            spark, str(tmp_path), window=[90]
        )
        assert collect_mapping(profiles_df, "company_id", "total_postings") == {
            "c1": 0,
            "c2": 399,
        }


def test_latest_rows_update_incrementally_and_fall_back_to_history_on_delete(
    tmp_path, stopped_after_writing
):
    warehouse = make_warehouse(tmp_path)

    def overwrite_periods(ages, *families_and_ages):
        rows = [
            {"title_family": family, "period": day(age)}
            for family, age in families_and_ages
        ]
        periods = list(map(day, ages))
        warehouse.publish(
            *replace_periods(
                warehouse, SKILL_TRENDS, make_df(SKILL_TRENDS, rows), periods
            )
        )
        latest_rows = collect_sorted_tuples(
            warehouse.read(LATEST_ROW_TABLES[SKILL_TRENDS]), "title_family", "period"
        )
        return [(family, (TODAY - period).days) for family, period in latest_rows]

    overwrite_periods([5], (None, 5), (None, 5), ("HR", 5))
    with unreadable(warehouse, SKILL_TRENDS):
        assert overwrite_periods([1], (None, 1), ("Sales", 1)) == [
            (None, 1),
            ("HR", 5),
            ("Sales", 1),
        ]
        assert overwrite_periods([3, 9], ("HR", 3), (None, 9)) == [
            (None, 1),
            ("HR", 3),
            ("Sales", 1),
        ]
        assert overwrite_periods([1], (None, 1), ("Sales", 1)) == [
            (None, 1),
            ("HR", 3),
            ("Sales", 1),
        ]
    with stopped_after_writing(SKILL_TRENDS):
        overwrite_periods([1])
    assert overwrite_periods([1]) == [(None, 5), (None, 5), ("HR", 3)]
    assert overwrite_periods([3, 7], ("HR", 7)) == [(None, 5), (None, 5), ("HR", 5)]


def test_adding_a_period_does_not_read_history_when_latest_table_is_missing(tmp_path):
    history = [{"title_family": family, "period": day(5)} for family in ("HR", "Sales")]
    warehouse = make_warehouse(tmp_path, skill_trends=history)
    today_df = make_df(SKILL_TRENDS, [{"title_family": "HR"}])
    with unreadable(warehouse, SKILL_TRENDS):
        warehouse.publish(*replace_periods(warehouse, SKILL_TRENDS, today_df, [TODAY]))
    assert read_latest(warehouse, SKILL_TRENDS).count() == 3

    add_derived_tables(warehouse)
    latest_periods = collect_mapping(
        read_latest(warehouse, SKILL_TRENDS), "title_family", "period"
    )
    assert latest_periods == {"HR": TODAY, "Sales": day(5)}


def test_all_rollup_writers_keep_latest_rows_in_sync(imported):
    merge_duplicate_companies(imported, NOW)
    rollups.backfill_skill_trends(imported, day(12), day(10), NOW)
    rollups.refresh_rollups(imported, TODAY)

    for rollup, latest_table in LATEST_ROW_TABLES.items():
        assert_same_rows(
            imported.read(latest_table),
            get_latest_snapshot(imported.read(rollup), latest_table.key),
        )

"""Tests for reports, using hand-computed cases and arguments that saved queries do not cover."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from hirelake.operators import (
    demand,
    directory,
    lifecycle,
    market,
    rankings,
    salaries,
    signals,
)
from hirelake.operators.skills import with_skills
from hirelake.sources.tables import (
    COMPANIES,
    COMPANY_SIGNALS,
    JOB_POSTINGS,
    JOB_SKILLS,
    SKILL_ALIASES,
    SKILL_TRENDS,
)
from tests.builders import NOW, TODAY, ago, make_column_df, make_df, tags
from tests.comparing import (
    assert_same_rows,
    collect_mapping,
    collect_sorted_tuples,
    values,
)

YESTERDAY = TODAY - timedelta(1)

SCOPED_REPORTS = {
    market.market_overview: (JOB_POSTINGS, JOB_SKILLS),
    market.job_summary: (JOB_POSTINGS, COMPANIES, NOW),
    market.weekly_history: (JOB_POSTINGS, NOW),
    rankings.skill_momentum: (SKILL_TRENDS,),
    rankings.country_skill_ranking: (SKILL_TRENDS, JOB_POSTINGS, SKILL_ALIASES),
}


@pytest.mark.parametrize("report", SCOPED_REPORTS)
def test_single_scope_report_matches_filtered_full_report(spark, data_dir, report):
    inputs = [
        arg if arg is NOW else arg.read(spark, data_dir)
        for arg in SCOPED_REPORTS[report]
    ]
    per_scope_df = report(*inputs, country="de").union(
        report(*inputs, country="GLOBAL")
    )

    assert_same_rows(per_scope_df, report(*inputs).filter("scope IN ('DE', 'GLOBAL')"))


def test_scope_without_postings_returns_zeros():
    seed_only_inputs = (
        make_df(JOB_POSTINGS, [{"source_platform": "seed"}]),
        make_df(JOB_SKILLS, tags(j1="SQL")),
    )

    assert collect_sorted_tuples(market.market_kpis(*seed_only_inputs, "zz")) == [
        ("ZZ", 0, 0, 0, 0, 0, None, 0.0)
    ]
    assert collect_sorted_tuples(market.market_overview(*seed_only_inputs)) == [
        ("GLOBAL", 0, 0, 0, 0, None, 0.0, [])
    ]


@pytest.mark.parametrize(
    "request_it",
    [
        lambda: market.weekly_history(None, NOW, days=6),
        lambda: market.weekly_history(None, NOW, days=366),
        lambda: rankings.family_skill_ranking(None, None, order_by="skill_name"),
        lambda: rankings.family_skill_ranking(None, None, window=14),
        lambda: rankings.family_skill_ranking(None, None, limit=101),
        lambda: rankings.skill_movers(None, limit=21),
        lambda: salaries.salary_benchmarks(None, None, TODAY, title_family="Design"),
        lambda: salaries.salary_benchmarks(None, None, TODAY, seniority="guru"),
        lambda: directory.company_directory(None, None, None, page_size=201),
    ],
)
def test_invalid_arguments_fail_fast(request_it):
    with pytest.raises(ValueError):
        request_it()


def test_momentum_rounds_half_up_and_movers_fall_back_with_few_skills():
    counts = {"Tie": (7, 80), "Rare": (1, 2), "Up": (14, 30), "Level": (7, 30)}
    rows = [
        {
            "skill_name": skill,
            "window_days": window,
            "posting_count": count,
            "period": period,
        }
        for skill, window_counts in counts.items()
        for window, count, period in zip((7, 30), window_counts, (TODAY, YESTERDAY))
    ]
    rows.append({"skill_name": "Gone", "posting_count": 9, "period": YESTERDAY})
    momentum_df = rankings.skill_momentum(make_df(SKILL_TRENDS, rows))

    assert collect_mapping(momentum_df, "skill_name", "momentum") == {
        "Tie": 0.38,
        "Up": 2.0,
        "Level": 1.0,
    }
    ranked_skills = [
        skill
        for _, _, skill in collect_sorted_tuples(
            rankings.skill_movers(momentum_df), "side", "rank", "skill_name"
        )
    ]
    assert ranked_skills == ["Tie", "Level", "Up", "Up", "Level", "Tie"]


def test_ranking_uses_latest_snapshot_matching_filters():
    trends_df = make_df(
        SKILL_TRENDS,
        [
            {"title_family": "HR", "location_country": "US"},
            {
                "title_family": "HR",
                "location_country": "DE",
                "period": YESTERDAY,
                "posting_share": 0.00625,
            },
            {"title_family": "Sales", "location_country": "DE"},
        ],
    )
    ranking_df = rankings.family_skill_ranking(
        trends_df, make_df(SKILL_ALIASES), "HR", "de"
    )
    assert collect_sorted_tuples(
        ranking_df, "period_end", "posting_share", "skill_category"
    ) == [(YESTERDAY, 0.0062, None)]


def test_benchmark_requires_ten_postings_and_rounds_half_to_even():
    role = {
        "title_family": "Data Science",
        "seniority_level": "mid",
        "company_id": "c1",
    }
    postings_df = make_df(
        JOB_POSTINGS,
        [{**role, "salary_min": salary} for salary in [100_000, 100_003] * 5],
    )
    companies_df = make_df(COMPANIES, [{"company_stage": "growth"}])
    benchmark_args = (companies_df, TODAY, "Data Science", "mid", "us", "growth")

    benchmark_df = salaries.salary_benchmarks(postings_df, *benchmark_args)
    assert collect_sorted_tuples(benchmark_df, "sample_size", "p50", "p75") == [
        (10, 100_002, None)
    ]
    assert salaries.salary_benchmarks(
        postings_df.filter("job_id != 'j1'"), *benchmark_args
    ).isEmpty()
    untagged_df = with_skills(postings_df, make_df(JOB_SKILLS))
    snapshot_df = signals.company_signals(companies_df, untagged_df, TODAY, [90])
    assert collect_sorted_tuples(snapshot_df.drop("company_id", "period")) == [
        (90, 10, 10, 16.7, [], ["Data Science"], 100_001, None)
    ]


def test_companies_without_signals_fall_back_to_posting_count():
    companies_df = make_df(
        COMPANIES,
        [
            {"company_name": "Oven Two", "company_stage": "growth"},
            {"company_name": "Oven One", "industry": "Baking"},
        ],
    )
    snapshots_df = make_df(
        COMPANY_SIGNALS,
        [
            {"hiring_velocity_score": 0.25},
            {"period": YESTERDAY, "total_postings": 9},
            {"window_days": 30},
        ],
    )
    postings_df = make_df(
        JOB_POSTINGS,
        [{"company_id": "c2", "source_platform": "seed"}, {"company_id": "c1"}],
    )
    searches_df = make_column_df("string", ["OVEN", "o%n t_o", "mill"]).toDF(
        "list_rank", "search_text"
    )

    assert collect_sorted_tuples(
        directory.company_lookup(
            searches_df, companies_df, snapshots_df, postings_df, NOW
        )
    ) == [
        (0, "OVEN", "c2", "Oven One", 1, None, None, None, None),
        (1, "o%n t_o", "c1", "Oven Two", None, None, 0.2, [], []),
        (2, "mill", *[None] * 7),
    ]
    assert collect_sorted_tuples(
        directory.company_profiles(companies_df, snapshots_df, postings_df, TODAY, "c2")
    ) == [("c2", 90, "Oven One", None, 1, 0, 0.0, [], [], None, None)]
    filters = [
        directory.Listing("oven", company_stage="growth"),
        directory.Listing(country="de"),
    ]
    directory_df, totals = directory.company_directory(
        companies_df, postings_df, snapshots_df, filters
    )
    assert totals == [1, 0]
    assert collect_sorted_tuples(
        directory_df, "company_id", "top_skills", "total_count"
    ) == [("c1", [], 1)]


def test_pay_index_ignores_mix_shifts_and_skipped_months():
    offers = [(90, "HR", 100), (90, "Sales", 400), (45, "HR", 100), (45, "HR", 140)]
    offers += [
        (45, "Design", 9000),
        (1, "HR", 240),
        (1, "Design", 72_000),
        (1, "Sales", 1),
    ]
    defaults = {"salary_currency": "USD"}
    rows = [
        dict(defaults, posted_at=ago(days), title_family=family, salary_min=salary)
        for days, family, salary in offers
    ]
    index_df = salaries.pay_growth_index(
        make_df(JOB_POSTINGS, [*rows, {**defaults, "salary_min": 0}])
    )

    assert [row[2:] for row in collect_sorted_tuples(index_df)] == [
        (2, 0, None, 100),
        (3, 0, None, 100),
        (3, 2, pytest.approx(4), pytest.approx(400)),
    ]


def test_repost_chain_breaks_only_when_gap_exceeds_thirty_days():
    timestamps = [
        ago(200),
        ago(170),
        ago(140),
        ago(110, microseconds=-1),
        ago(9),
        ago(9),
    ]
    rows = [
        {"company_id": "c1", "title_raw": "Cook", "posted_at": posted_at}
        for posted_at in timestamps
    ]
    rows[1] |= {
        "title_normalized": "COOK",
        "location_city": "",
        "source_platform": "other",
    }

    chains_df = lifecycle.find_repost_chains(make_df(JOB_POSTINGS, rows))
    assert collect_sorted_tuples(
        chains_df, "first_job_id", "postings", "platforms"
    ) == [("j1", 3, 2), ("j5", 2, 1)]


def test_cooccurrence_excludes_rare_skills_but_counts_their_postings():
    skill_lists = ["a b"] * 3 + ["a", " ".join(f"rare{n}" for n in range(20_000))]
    skills_df = make_df(
        JOB_SKILLS, tags(**{f"j{n}": names for n, names in enumerate(skill_lists, 1)})
    )
    pairs_df = demand.skill_cooccurrence(make_df(JOB_POSTINGS, [{}] * 6), skills_df)

    assert collect_sorted_tuples(pairs_df) == [
        ("a", "b", 3, 4, 3, 3 * 5 / (4 * 3), 3 / 4)
    ]


def test_reports_every_subset_of_frequent_skill_set():
    skill_lists = (
        ["a b c d e"] * 10
        + ["a b z"] * 9
        + [" ".join(f"rare{n}" for n in range(20_000))]
    )
    skills_df = make_df(
        JOB_SKILLS, tags(**{f"j{n}": names for n, names in enumerate(skill_lists, 1)})
    )
    itemsets_df = demand.frequent_skill_sets(
        make_df(JOB_POSTINGS, [{}] * 21), skills_df
    )

    assert itemsets_df.count() == 2**5 - 6
    assert values(itemsets_df.filter(F.col("support") > 0.5), "skills") == [["a", "b"]]

"""Report tests with small, hand-computed examples covering ties, nulls and window boundaries."""

from datetime import date, timedelta

import pytest

from hirelake.operators import (
    demand,
    directory,
    lifecycle,
    market,
    monitoring,
    rankings,
    salaries,
    search,
    signals,
    skills,
    titles,
)
from hirelake.queries.market import market_kpis, market_overview
from hirelake.sources.tables import (
    COMPANIES,
    COMPANY_SIGNALS,
    JOB_POSTINGS,
    JOB_SKILLS,
    RAW_POSTINGS,
    SKILL_ALIASES,
    SKILL_TRENDS,
    TITLE_RULES,
)
from tests.builders import NOW, TODAY, ago, aliases, exports, make_df, tags, title_rules
from tests.comparing import get_query_plan, collect_sorted_tuples

DEMO_POSTING = {"source_platform": "seed"}


def postings(*rows):
    return make_df(JOB_POSTINGS, rows)


def just_over_days_ago(days):
    return ago(days, microseconds=1)


@pytest.mark.parametrize(
    ("order", "expected"),
    [
        ("newest", "3214"),
        ("oldest", "4123"),
        ("salary_desc", "4312"),
        ("salary_asc", "3142"),
    ],
)
def test_sort_orders_handle_nulls_and_break_ties(order, expected):
    postings_df = postings(
        {"salary_min": 5},
        {},
        {"salary_min": 5, "posted_at": None},
        {"salary_min": 9, "posted_at": ago(2)},
    )
    page = collect_sorted_tuples(
        search.paginate_postings(postings_df, order), "rank", "job_id"
    )
    assert "".join(job_id[1:] for _, job_id in page) == expected


def test_market_kpis_and_overview_each_scan_postings_twice(spark, tmp_path):
    rows = [
        {"company_id": "c1", "title_family": "Sales", "salary_min": 0},
        {
            "company_id": "c2",
            "title_family": "HR",
            "is_active": False,
            "posted_at": ago(-2),
        },
        {"title_family": "Other", "is_active": None, "source_platform": "adzuna"},
        {"company_id": "c1", "location_country": None, "source_platform": "adzuna"},
        {
            **DEMO_POSTING,
            "company_id": "c3",
            "title_family": "Sales",
            "location_country": "DE",
        },
    ]
    input_dir = exports(
        tmp_path, job_postings=rows, job_skills=tags(j1="a", j2="a b", j4="c", j5="d")
    )
    kpis = market_kpis(spark, input_dir)
    overview = market_overview(spark, input_dir)

    assert [
        get_query_plan(df).count("job_postings.parquet") for df in (kpis, overview)
    ] == [2, 2]
    assert collect_sorted_tuples(kpis) == [
        ("GLOBAL", 4, 2, 3, 1, 2, ago(-2), 25.0),
        ("US", 3, 1, 2, 1, 2, ago(-2), 33.3),
    ]
    assert collect_sorted_tuples(
        overview, "scope", "top_family", "data_sources.source_platform"
    ) == [
        ("GLOBAL", "HR", ["adzuna", "indeed"]),
        ("US", "HR", ["indeed", "adzuna"]),
    ]
    assert collect_sorted_tuples(
        market.market_breakdowns(postings(*rows), "us").drop("scope")
    ) == [
        ("modality", "remote", 1),
        ("source", "adzuna", 1),
        ("source", "indeed", 2),
        ("top_family", "HR", 1),
    ]


def test_job_summary_groups_companies_by_name_and_uses_exact_timestamp_cutoff():
    postings_df = postings(
        {
            "company_id": "c1",
            "title_family": "HR",
            "seniority_level": "mid",
            "posted_at": ago(30),
        },
        {"company_id": "c2", "title_family": "Other", "work_modality": "hybrid"},
        {"company_id": "c1", "posted_at": just_over_days_ago(30)},
        {"company_id": "c1", "is_active": False},
    )
    summary = market.job_summary(
        postings_df, make_df(COMPANIES, [{"company_name": "Oven"}] * 2), NOW
    )

    assert collect_sorted_tuples(summary.filter("scope = 'US'").drop("scope")) == [
        ("company", 1, "Oven", 2),
        ("family", 1, "HR", 1),
        ("modality", 1, "hybrid", 1),
        ("modality", 2, "remote", 1),
        ("seniority", 1, "mid", 1),
        ("seniority", 2, "unspecified", 1),
        ("total", 1, "all", 2),
    ]


def test_weeks_start_on_monday_and_lookback_uses_calendar_months():
    timestamps = [
        ago(1.5),
        just_over_days_ago(1.5),
        ago(90),
        just_over_days_ago(90),
        ago(182),
        just_over_days_ago(182),
        None,
    ]
    rows = ({"posted_at": ts, "company_id": "c"} for ts in timestamps)
    postings_df = postings(*rows, {**DEMO_POSTING, "company_id": "c"})

    assert collect_sorted_tuples(
        market.weekly_history(postings_df, NOW, "US").drop("scope")
    ) == [
        (date(2025, 12, 29), 1),
        (date(2026, 3, 23), 1),
        (date(2026, 3, 30), 1),
    ]
    assert collect_sorted_tuples(
        directory.company_monthly_trend(postings_df, NOW).drop("company_id")
    ) == [
        (date(2025, 9, 1), 1),
        (date(2025, 12, 1), 2),
        (date(2026, 3, 1), 3),
    ]


def test_global_and_country_rankings_use_different_denominators():
    counts = [("Go", "US", 1), ("Go", "DE", 2), ("C", "US", 3), ("Nil", "US", None)]
    rows = [
        {"skill_name": s, "location_country": c, "posting_count": n}
        for s, c, n in counts
    ]
    trends_df = make_df(
        SKILL_TRENDS, [*rows, {**rows[0], "period": TODAY - timedelta(1)}]
    )
    postings_df = postings(
        {}, {}, DEMO_POSTING, {"location_country": "FR"}, {"is_active": False}
    )
    inputs = (trends_df, postings_df, make_df(SKILL_ALIASES, aliases({"Go": ["go"]})))

    columns = ("rank", "skill_name", "skill_category", "posting_count")
    assert collect_sorted_tuples(
        rankings.global_skill_ranking(*inputs), *columns, "posting_share"
    ) == [
        (1, "C", None, 3, 0.75),
        (2, "Go", "tool", 3, 0.75),
        (3, "Nil", None, 0, 0.0),
    ]
    us_ranking = rankings.country_skill_ranking(*inputs, "us", limit=2)
    assert collect_sorted_tuples(us_ranking, *columns, "posting_share_pct") == [
        (1, "C", "other", 3, 150.0),
        (2, "Go", "tool", 1, 50.0),
    ]


def test_salary_ladder_sorts_by_min_salary_and_requires_three_postings_per_level():
    offers = {"senior": [10, 51, 90], None: [20, 21, 22], "mid": [1, 2]}
    role = {"title_family": "HR", "location_country": "GB"}
    rows = [
        {**role, "seniority_level": s, "salary_min": pay}
        for s in offers
        for pay in offers[s]
    ]
    rows[0] |= {"salary_max": 70, "posted_at": ago(90), **DEMO_POSTING}
    ladder = salaries.salary_ladder(
        postings(*rows, rows[-1] | {"posted_at": just_over_days_ago(90)}), NOW
    )

    assert collect_sorted_tuples(ladder.drop(*role)) == [
        ("senior", 1, 3, 30, 51, 70, "GBP"),
        ("unspecified", 2, 3, 20, 21, None, "GBP"),
    ]


def test_salary_outliers_are_strictly_outside_iqr_bounds():
    rows = [{"salary_min": pay} for pay in (70, 100, 110, 120, 151)]
    rows += [{"salary_min": pay, "salary_currency": "INR"} for pay in (1, 1, 1, 999)]
    outliers = salaries.salary_outliers(
        postings(*rows, {**DEMO_POSTING, "salary_min": 1})
    )
    assert collect_sorted_tuples(outliers) == [("j5", 151, 5, 100.0, 120.0, "high")]


def test_skill_premium_is_ratio_of_salary_to_peer_median():
    postings_df = postings(*({"salary_min": pay} for pay in (50, 100, 300, 0)))
    skills_df = make_df(JOB_SKILLS, tags(j1="Go C", j2="Go", j3="Go", j4="Go"))
    premium = salaries.skill_salary_premium(postings_df, skills_df, TODAY, min_sample=2)
    assert collect_sorted_tuples(premium) == [("Go", 3, 1.0, 1.5)]


def test_forecast_extrapolates_linear_trend_and_clamps_at_zero():
    # Weeks 1-3 have 1, 2, 3 "Up" postings and 3, 1, 0 "Down"; the last posting is too recent.
    ages = [22.5, 20, 20, 15, 15, 8, 8, 1.6, 1.5]
    postings_df = postings(*({"posted_at": ago(age)} for age in ages))
    job_skills = ["Up Down", "Down", "Down", "Up Down", "Up", "Up", "Up", "Up", "Down"]
    skills_df = make_df(
        JOB_SKILLS, tags(**{f"j{n}": names for n, names in enumerate(job_skills, 1)})
    )
    forecast = demand.forecast_skill_demand(
        postings_df, skills_df, TODAY, 3, 1, min_history=4
    )

    assert collect_sorted_tuples(forecast.drop("location_country")) == [
        ("Down", date(2026, 3, 30), 4, -1.5, 0.0),
        ("Up", date(2026, 3, 30), 6, 1.0, 4.0),
    ]


def test_unlabelled_mentions_count_as_neither_required_nor_preferred():
    labels = zip(tags(j1="Go", j2="Go", j3="Go"), (True, False, None), (1.0, 0.5, None))
    rows = [
        tag | {"is_required": required, "confidence_score": score}
        for tag, required, score in labels
    ]
    skills_df = make_df(JOB_SKILLS, rows)
    mix = demand.skill_requirement_mix(postings({}, {}, {}, {}), skills_df, TODAY)
    assert collect_sorted_tuples(mix) == [(None, "Go", 3, 1, 1, 0.75, 0.5, 0.75)]


def test_rolling_remote_share_spans_three_calendar_months_including_gaps():
    postings_df = postings(
        {},
        {"work_modality": "unspecified"},
        {"work_modality": "hybrid", "posted_at": ago(70)},
        {"work_modality": "onsite", "posted_at": ago(100)},
    )
    assert [
        row[2:]
        for row in collect_sorted_tuples(market.remote_share_by_month(postings_df))
    ] == [
        (date(2025, 12, 1), 1, 0.0, 0.0, 0.0),
        (date(2026, 1, 1), 1, 0.0, 1.0, 0.0),
        (date(2026, 3, 1), 1, 1.0, 0.0, 0.5),
    ]


def test_tied_hiring_changes_get_same_rank():
    history = [
        ("c1", 30, 0),
        ("c1", 25, 9),
        ("c2", 40, 1),
        ("c3", 20, 2),
        ("c4", 41, 0),
    ]
    snapshots_df = make_df(
        COMPANY_SIGNALS,
        (
            dict(
                company_id=c,
                period=TODAY - timedelta(age),
                total_postings=n,
                window_days=30,
            )
            for c, age, n in history
        ),
    )
    postings_df = postings(
        *({"company_id": company} for company in ("c1", "c2", "c2", "c4"))
    )
    changes = signals.compute_hiring_changes(
        make_df(COMPANIES, [{}] * 4), postings_df, snapshots_df, TODAY
    )

    assert collect_sorted_tuples(changes, "company_id", "change", "industry_rank") == [
        ("c1", 1, 1),
        ("c2", 1, 1),
        ("c3", -2, 3),
    ]


def test_active_postings_are_right_censored_at_their_age():
    lifetimes = [
        (0, False),
        (7.9, False),
        (7, True),
        (20, True),
        (100, False),
        (-1, False),
        (3, None),
    ]
    postings_df = postings(
        *(
            {"posted_at": ago(age), "last_seen_at": NOW, "is_active": active}
            for age, active in lifetimes
        )
    )
    assert [
        row[2:]
        for row in collect_sorted_tuples(
            lifecycle.posting_lifetimes(postings_df, [7, 90, 100])
        )
    ] == [
        (7, 5, 4, 2, pytest.approx(4 / 5 * 3 / 4)),
        (90, 5, 1, 2, pytest.approx(4 / 5 * 3 / 4)),
        (100, 5, 1, 3, 0.0),
    ]


def test_discovers_short_unknown_terms_listed_with_known_skill():
    text = "Tools: SQL, Zig / CI/CD, a  b c, a b c d, my sql,, node.js. "
    text += "Also: Elm, Nim. Go, Lang; Zig"
    postings_df = postings(
        *({"description_cleaned": text, "company_id": c} for c in (*"abb", None))
    )
    taxonomy_df = make_df(
        SKILL_ALIASES, aliases({"SQL": ["sql"], "Go": ["go, lang", "go lang"]})
    )
    new_skills = skills.discover_new_skills(postings_df, taxonomy_df)

    assert collect_sorted_tuples(new_skills) == [
        (term, 4, 2) for term in ("a  b c", "ci/cd", "node.js", "zig")
    ]


def test_raw_demand_deduplicates_before_applying_date_filter():
    records = [
        {"source_id": "a", "posted_at": just_over_days_ago(30.5)},
        {"source_id": "a", "description_raw": "SQL"},
        {"title_raw": "Cook", "description_raw": "SQL", "posted_at": ago(30.5)},
        {},
        {},
    ]
    ranking = demand.skill_demand_from_raw(
        make_df(RAW_POSTINGS, records),
        make_df(TITLE_RULES, title_rules({"cook": "HR"})),
        make_df(SKILL_ALIASES, aliases({"SQL": ["sql"]})),
        TODAY,
    )
    assert collect_sorted_tuples(ranking) == [("HR", 1, "SQL", 1, 0.3333)]


def test_title_rule_usage_and_unclassified_phrases():
    title_families = [
        ("Head Cook", "Sales"),
        ("Cook", "HR"),
        ("Head Baker", None),
        ("baker", "Other"),
    ]
    postings_df = postings(
        *(
            {"title_raw": title, "title_family": family}
            for title, family in title_families
        )
    )
    rules_df = make_df(
        TITLE_RULES, title_rules({"cook": "HR", "head cook": "Sales", "vet": "HR"})
    )

    assert collect_sorted_tuples(
        titles.title_rule_usage(postings_df, rules_df).drop("title_family", "keyword")
    ) == [
        (1, 2, 2, 1),
        (2, 1, 0, 0),
        (3, 0, 0, 0),
    ]
    assert collect_sorted_tuples(titles.rank_unclassified_phrases(postings_df)) == [
        ("baker", 1, 2, 0, None),
        ("head baker", 2, 1, 0, None),
    ]


def test_posting_quality_and_ingest_lag_per_source():
    postings_df = postings(
        {"content_hash": "h", "ingested_at": ago(2), "salary_min": 2, "salary_max": 1},
        {
            "company_id": "c",
            "title_family": "HR",
            "posted_at": ago(10),
            "ingested_at": NOW,
        },
        {**DEMO_POSTING, "content_hash": "h", "posted_at": None},
    )
    assert collect_sorted_tuples(
        monitoring.posting_quality(postings_df, make_df(JOB_SKILLS, tags(j1="a b")))
    ) == [
        ("indeed", 2, 1, 0, 1, 1, 1, 1, 1, 1),
        ("seed", 1, 1, 1, 0, 1, 1, 1, 0, 1),
    ]
    assert collect_sorted_tuples(monitoring.ingest_lag(postings_df)) == [
        ("indeed", date(2026, 3, 1), 2, 120, 228, 1, 1)
    ]


def test_cross_board_overlap_counts_shared_and_first_seen_postings():
    listings = [
        ("indeed", "A"),
        ("adzuna", "a"),
        ("adzuna", "B"),
        ("indeed", "B"),
        ("indeed", "C"),
    ]
    raw_df = make_df(
        RAW_POSTINGS, [{"source_platform": p, "title_raw": t} for p, t in listings * 2]
    )
    assert collect_sorted_tuples(monitoring.cross_board_overlap(raw_df)) == [
        ("adzuna", "indeed", 2, 2 / 3, 1)
    ]

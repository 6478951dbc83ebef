"""Record-level tests: validation, title rules, skill tagging, company matching and deduplication."""

import random

import pytest

from hirelake.operators import duplicates, employers, skills, titles, validation
from hirelake.sources.tables import (
    COMPANIES,
    CURATED_COMPANIES,
    JOB_POSTINGS,
    RAW_POSTINGS,
    SKILL_ALIASES,
    TITLE_RULES,
)
from tests.builders import NOW, aliases, make_df, title_rules
from tests.comparing import collect_mapping, get_query_plan, collect_sorted_tuples

TAXONOMY = {
    "Python": ["python", "python3"],
    "Spark": ["Apache Spark", "spark", "pyspark", "spark"],
    "Java": ["java"],
    "Go": [" go "],
    "C++": ["c++"],
    "Japanese": ["日本語"],
    "Planning": ["forecasting"],
    "Finance": ["forecasting"],
}


def collect_in_arrival_order(df, *columns):
    return [row[1:] for row in collect_sorted_tuples(df, "arrival", *columns)]


def test_validation_reports_every_failing_column():
    records = [
        {"title_raw": "", "company_name": "", "location_city": "\U0001f680" * 100},
        {"source_id": None, "work_modality": "Remote", "location_country": "USA"},
        {"source_platform": None, "seniority_level": "", "title_raw": "x" * 501},
    ]
    assert collect_in_arrival_order(
        validation.validate_postings(make_df(RAW_POSTINGS, records)),
        "accepted",
        "errors",
    ) == [
        (True, []),
        (False, ["location_country", "source_id", "work_modality"]),
        (False, ["seniority_level", "source_platform", "title_raw"]),
    ]


def test_validation_fills_defaults_and_nulls_out_of_range_salaries_independently():
    records = [
        {"salary_min": 9_999, "salary_max": 2_000_000, "location_country": None},
        {"salary_min": 10_000, "salary_max": 2_000_001, "location_country": ""},
    ]
    validated_df = validation.validate_postings(make_df(RAW_POSTINGS, records))
    assert collect_in_arrival_order(
        validated_df, "salary_min", "salary_max", "location_country", "work_modality"
    ) == [
        (None, 2_000_000, "US", "unspecified"),
        (10_000, None, "", "unspecified"),
    ]


def test_titles_are_normalized_and_classified_by_first_matching_rule():
    rules = {
        "ml engineer": "ML",
        "data engineer": "Data",
        " pm ": "Product",
        "coo": "Operations",
    }
    rules |= {"product manager": "Product", "engineer": "Software"}
    expected = {
        "Senior Data Engineer - Remote USA": ("Senior Data Engineer", "Data", "senior"),
        "Staff ML Engineer, Platform": ("Staff ML Engineer, Platform", "ML", "staff"),
        "Senior Associate Product Manager": (
            "Senior Associate Product Manager",
            "Product",
            "junior",
        ),
        "VP of Vibes": ("VP of Vibes", "Other", "mid"),
        "Sr. Engineer (PART-time)": ("Sr. Engineer ()", "Software", "senior"),
        "Recruiting Coordinator II": ("Recruiting Coordinator II", "Operations", "mid"),
        "Internal PM": ("Internal PM", "Other", "mid"),
        "\xe9us us_2 remote/NYC": ("\xe9us us_2", "Other", "mid"),
        "Remote, US": ("", "Other", "mid"),
    }
    records = [{"title_raw": title, "seniority_level": ""} for title in expected]
    records.append({"title_raw": "Intern", "seniority_level": "executive"})

    result_df = titles.normalize_titles(
        make_df(RAW_POSTINGS, records), make_df(TITLE_RULES, title_rules(rules))
    )
    assert collect_in_arrival_order(
        result_df, "title_normalized", "title_family", "seniority_level"
    ) == [
        *expected.values(),
        ("Intern", "Other", "executive"),
    ]


def extract_mentions(descriptions, taxonomy=TAXONOMY):
    records_df = make_df(
        RAW_POSTINGS, [{"description_raw": text} for text in descriptions]
    )
    return skills.extract_skill_mentions(
        records_df, make_df(SKILL_ALIASES, aliases(taxonomy)), ["arrival"]
    )


def test_aliases_match_at_non_letter_boundaries_in_priority_order():
    descriptions = [
        "Python, python and PYTHON3",
        "pyspark; \U0001f680 Spark",
        "javascript, use go daily",
        "c++17, go / 日本語",
        "x " * 20_000 + "forecasting",
        "",
        None,
    ]
    assert collect_sorted_tuples(
        extract_mentions(descriptions), "arrival", "skill_name", "skill_raw", "position"
    ) == [
        (1, "Python", "python", 1),
        (2, "Spark", "spark", 12),
        (4, "C++", "c++", 1),
        (4, "Go", " go ", 7),
        (4, "Japanese", "日本語", 13),
        (5, "Finance", "forecasting", 40_001),
        (5, "Planning", "forecasting", 40_001),
    ]


def test_tagging_matches_brute_force_search():
    rng = random.Random(5)

    def random_text(max_length):
        return "".join(
            rng.choices("abAB .+\\1\xe9\n\U0001f680", k=rng.randint(1, max_length))
        )

    taxonomy = {f"skill {n}": [random_text(4) for _ in range(3)] for n in range(40)}
    descriptions = [random_text(40) for _ in range(200)]
    expected = []
    for arrival, description in enumerate(descriptions, 1):
        text = f"#{description.lower()}#"
        for skill, skill_aliases in taxonomy.items():
            matches = [
                (arrival, skill, alias, start)
                for alias in map(str.lower, skill_aliases)
                for start in range(1, len(text))
                if text.startswith(alias, start)
                and not {text[start - 1], text[start + len(alias)]} & {"a", "b"}
            ]
            expected += matches[:1]

    mentions_df = extract_mentions(descriptions, taxonomy)
    assert collect_sorted_tuples(
        mentions_df, "arrival", "skill_name", "skill_raw", "position"
    ) == sorted(expected)


def test_requirement_label_uses_first_cue_of_each_type_before_mention():
    expected = {
        "Required skills: Java": (True, 0.95),
        "Required: C. Nice to have: Java": (False, 0.85),
        "Required: C. Nice to have: D. Required: Java": (False, 0.85),
        "Surplus stock. You should know Java": (True, 0.95),
        "Proven experience with boats is a plus. Java": (False, 0.85),
        "Strong tea. Experience with tea. Java": (True, 0.80),
        "Java is preferred": (True, 0.80),
        "bonus" + " " * 195 + "Java": (False, 0.85),
        "bonus" + " " * 196 + "Java": (True, 0.80),
    }
    labelled_df = skills.label_requirements(extract_mentions(expected))
    assert collect_in_arrival_order(
        labelled_df, "is_required", "confidence_score"
    ) == list(expected.values())


def test_tagging_avoids_shuffle_and_reads_only_two_columns(spark, data_dir):
    tagged_df = skills.tag_postings(
        JOB_POSTINGS.read(spark, data_dir), SKILL_ALIASES.read(spark, data_dir)
    )
    plan = get_query_plan(tagged_df)

    assert "hashpartitioning" not in plan and "Python" not in plan.partition("\n\n")[0]
    assert "ReadSchema: struct<job_id:string,description_raw:string>" in plan


def test_companies_match_by_domain_then_by_name():
    existing_companies = [
        {"company_name": "Acme"},
        {"company_name": "ACME", "domain": "b.example"},
        {"company_name": "Padded ", "domain": ""},
    ]
    records = [
        {"company_name": "Unknown", "company_domain": "b.example"},
        {"company_name": "\xa0acme ", "company_domain": "B.example"},
        {"company_name": "UNKNOWN"},
        {"company_name": None},
        {"company_name": " padded", "company_domain": ""},
        {"company_name": "Padded "},
        {"company_name": " Unknown"},
    ]
    matched_df = employers.match_companies(
        make_df(RAW_POSTINGS, records), make_df(COMPANIES, existing_companies)
    )

    assert collect_in_arrival_order(matched_df, "matched_by", "stored_name") == [
        ("domain", "ACME"),
        ("name", "ACME"),
        *[("none", None)] * 2,
        *[("new", None)] * 3,
    ]
    assert collect_sorted_tuples(
        employers.new_companies(matched_df, NOW),
        "company_name",
        "company_aliases",
        "domain",
    ) == [
        ("Unknown", [], None),
        ("padded", [], None),
    ]


def test_curated_companies_are_deduplicated_by_exact_domain_keeping_first_entry():
    curated_entries = [
        ("Known", "a.example"),
        ("First", "A.example"),
        ("Second", "A.example"),
    ]
    curated_df = make_df(
        CURATED_COMPANIES,
        [{"company_name": name, "domain": domain} for name, domain in curated_entries],
    )
    missing_df = employers.build_missing_curated_companies(
        curated_df, make_df(COMPANIES, [{"domain": "a.example"}]), NOW
    )

    assert collect_sorted_tuples(missing_df, "company_name", "domain") == [
        ("First", "A.example")
    ]


def test_companies_are_grouped_transitively_by_name_and_external_id():
    companies = [
        {"company_name": "Tin & Co, Inc."},
        {"company_name": "Zinc", "company_aliases": [None, "TINCO"]},
        {"company_name": "zinc GmbH", "crunchbase_id": "lead"},
        {"company_name": "Brass", "crunchbase_id": "lead"},
        {"company_name": "Lead", "crunchbase_id": ""},
        {"company_name": "Inc", "crunchbase_id": ""},
        {"company_name": "LLC", "company_aliases": ["Z"]},
    ]
    postings = [
        {"company_id": "c1"},
        {"company_id": "c4"},
        {"company_id": "c5", "is_active": False},
    ]
    groups_df = employers.summarize_duplicate_groups(
        make_df(COMPANIES, companies), make_df(JOB_POSTINGS, postings)
    )

    assert collect_sorted_tuples(groups_df) == [
        *((f"c{n}", "c1", 4, 2) for n in (1, 2, 3, 4)),
        *((f"c{n}", f"c{n}", 1, 0) for n in (5, 6, 7)),
    ]


@pytest.mark.parametrize(
    ("second", "outcome"),
    [
        ({"source_id": "b", "title_raw": "COOK, remote"}, "same_content"),
        ({"source_id": "a", "title_raw": "Chef"}, "same_id"),
    ],
)
def test_dropped_duplicate_does_not_suppress_later_records(second, outcome):
    records = [
        {"source_id": "a", "title_raw": "Cook"},
        second,
        {"source_id": "b", "title_raw": "Chef"},
    ]
    result_df = duplicates.dedupe_batch(
        make_df(RAW_POSTINGS, [*records, {"source_id": None}])
    )

    assert collect_sorted_tuples(result_df) == [
        (1, "kept", 1),
        (2, outcome, 1),
        (3, "kept", 3),
    ]


def test_separators_in_values_do_not_cause_dedupe_key_collisions():
    records = [
        {"company_name": "a|b", "title_raw": "c"},
        {"company_name": "a", "title_raw": "b|c"},
    ]
    result_df = duplicates.dedupe_batch(make_df(RAW_POSTINGS, records))

    assert collect_mapping(result_df, "arrival", "outcome") == {1: "kept", 2: "kept"}

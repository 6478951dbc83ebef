"""Tests for sketches, similarity search and models against exact results or held-out data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake.models import peers, role_profiles
from hirelake.operators import sketches
from hirelake.operators.demand import get_open_skill_lists
from hirelake.operators.near_duplicates import find_near_duplicates
from hirelake.plans import maintenance, training
from hirelake.queries import market, salaries, skills
from hirelake.queries.inputs import create_scratch_warehouse
from hirelake.sources.tables import JOB_POSTINGS, JOB_SKILLS, Table
from hirelake.sources.warehouse import Replace
from tests.builders import TODAY, ago, make_df, tags, make_warehouse
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    collect_dicts,
    collect_mapping,
    collect_sorted_tuples,
    values,
)

CUTOFF_DATE = TODAY.replace(day=1)
IN_WINDOW_PREDICATE = "posted_at >= DATE '2026-03-31' - window_days"


def test_salary_percentile_rank_error_is_within_two_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        f"""SELECT window_days, title_family, salary_currency, list(salary_min)
        FROM (SELECT *, unnest([30, 90, 365]) AS window_days FROM job_postings)
        WHERE salary_min IS NOT NULL AND {IN_WINDOW_PREDICATE} GROUP BY ALL HAVING count(*) >= 10"""
    )
    groups = {row[:3]: np.array(row[3]) for row in exact.fetchall()}
    estimates = {
        row[:3]: row[3:]
        for row in collect_sorted_tuples(
            salaries.approx_salary_benchmarks(spark, data_dir)
        )
    }

    assert estimates.keys() == groups.keys()
    for key, (size, *percentiles) in estimates.items():
        assert size == len(groups[key])
        for quantile, estimate in zip((0.1, 0.5, 0.9), percentiles):
            assert (groups[key] < estimate).mean() <= quantile + 0.02
            assert (groups[key] <= estimate).mean() >= quantile - 0.02


def test_approx_company_counts_are_within_five_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        f"""SELECT window_days, skill_name, count(*), count(DISTINCT company_id)
        FROM (SELECT *, unnest([7, 30, 90, 365]) AS window_days FROM job_postings)
        JOIN job_skills USING (job_id)
        WHERE is_active AND source_platform <> 'seed' AND company_id IS NOT NULL AND {IN_WINDOW_PREDICATE}
        GROUP BY ALL"""
    )
    assert collect_sorted_tuples(skills.approx_companies_hiring(spark, data_dir)) == [
        (*row[:3], pytest.approx(row[3], rel=0.05)) for row in sorted(exact.fetchall())
    ]


def test_sketch_error_bounds_hold_for_inputs_much_larger_than_sketch_size(spark):
    num_rows = 200_000
    postings = spark.range(num_rows).selectExpr(
        "string(id) AS job_id",
        "string(id % 60000) AS company_id",
        "int(id) AS salary_min",
        "timestamp '2026-03-31 00:00:00Z' - make_dt_interval(int(id % 7)) AS posted_at",
        "CASE WHEN id % 3 = 0 THEN 'Hot' WHEN id % 600 IN (1, 2, 4) THEN 'just enough' "
        "WHEN id % 900 IN (5, 7, 8) THEN 'too rare' ELSE string(id) END AS title_raw",
        "'' AS title_normalized",
        "'indeed' AS source_platform",
        "true AS is_active",
        "'HR' AS title_family",
        "string(null) AS salary_currency",
    )
    job_skills = postings.selectExpr("job_id", "'SQL' AS skill_name")

    benchmarks = sketches.approx_salary_benchmarks(
        sketches.build_daily_salary_summaries(postings), TODAY, [10]
    )
    assert collect_sorted_tuples(benchmarks, "p10", "p50", "p90")[0] == pytest.approx(
        (20_000, 100_000, 180_000), abs=num_rows * 0.02
    )
    employer_summaries = sketches.build_daily_employer_summaries(postings, job_skills)
    assert collect_sorted_tuples(
        sketches.approx_companies_hiring(employer_summaries, TODAY, [10])
    ) == [(10, "SQL", num_rows, pytest.approx(60_000, rel=0.05))]
    assert collect_mapping(
        sketches.approx_top_titles(postings), "title", "postings"
    ) == pytest.approx(
        {"hot": num_rows / 3, "just enough": num_rows / 200}, abs=num_rows * 0.001
    )


def test_approx_top_titles_finds_all_heavy_hitters_within_error_bounds(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT lower(coalesce(nullif(title_normalized, ''), title_raw)), count(*)
        FROM job_postings WHERE source_platform <> 'seed' GROUP BY ALL"""
    )
    counts = Counter(dict(exact.fetchall()))
    reported = collect_sorted_tuples(market.approx_top_titles(spark, data_dir))

    heavy_hitters = {
        title for title in counts if counts[title] >= 0.005 * counts.total()
    }
    assert heavy_hitters and heavy_hitters <= {title for title, _, _ in reported}
    for title, estimate, total in reported:
        assert total == counts.total() and counts[title] >= 0.004 * total
        assert abs(estimate - counts[title]) <= 0.001 * total


def assert_near_duplicates_match_brute_force(duplicates, postings):
    """Check the duplicates against exact pairwise Jaccard similarities within each company."""
    seen_by_company = defaultdict(list)
    expected_matches = defaultdict(dict)
    eligible = postings.filter("source_platform != 'seed'").dropna(
        subset=["company_id", "posted_at"]
    )
    for _, job_id, company_id, text in collect_sorted_tuples(
        eligible, "posted_at", "job_id", "company_id", "description_cleaned"
    ):
        words = (text or "").lower().split()
        if shingles := set(zip(words, words[1:], words[2:])):
            for other_id, other_shingles in seen_by_company[company_id]:
                if (
                    jaccard := len(shingles & other_shingles)
                    / len(shingles | other_shingles)
                ) >= 0.8:
                    expected_matches[job_id][other_id] = jaccard
            seen_by_company[company_id].append((job_id, shingles))

    reported = collect_sorted_tuples(duplicates, "job_id", "duplicate_of", "similarity")
    flagged_ids = {job_id for job_id, _, _ in reported}
    assert (
        len(flagged_ids) == len(reported) >= max(1, int(0.95 * len(expected_matches)))
    )
    assert flagged_ids >= {
        job_id for job_id in expected_matches if 1 in expected_matches[job_id].values()
    }
    assert all(
        expected_matches[job_id].get(other_id) == jaccard
        for job_id, other_id, jaccard in reported
    )


def test_near_duplicates_are_found_and_flagged(spark, data_dir):
    warehouse = create_scratch_warehouse(spark, data_dir)
    before = warehouse.read(JOB_POSTINGS)
    duplicates = maintenance.flag_near_duplicates(warehouse)

    assert_near_duplicates_match_brute_force(duplicates, before)
    after = warehouse.read(JOB_POSTINGS)
    assert values(after.filter("is_deduplicated"), "job_id") == values(
        duplicates, "job_id"
    )
    assert_same_rows(after.drop("is_deduplicated"), before.drop("is_deduplicated"))


def test_near_duplicates_are_found_among_many_variants_of_one_template():
    # Synthetic texts: variants of one template, mostly just below the similarity threshold,
    # plus mutated copies of those variants.
    rng = random.Random(6)

    def mutate_words(words, num_changes):
        words = list(words)
        for index in rng.sample(range(len(words)), num_changes):
            words[index] = f"x{rng.random()}"
        return words

    variants = [mutate_words([f"w{n}" for n in range(100)], 3) for _ in range(150)]
    texts = variants + [
        mutate_words(rng.choice(variants), rng.randrange(5)) for _ in range(250)
    ]
    rows = [
        {
            "company_id": "c",
            "posted_at": ago(rng.randrange(9)),
            "description_cleaned": " ".join(words),
        }
        for words in texts
    ]
    edge_case_texts = ["one two", "one two", None, "", "a\xa0b  C", "A b c"]
    rows += [
        {"company_id": "d", "description_cleaned": text} for text in edge_case_texts
    ]
    rows += [{**rows[0], "company_id": company_id} for company_id in ("e", None, None)]
    postings = make_df(JOB_POSTINGS, rows)

    assert_near_duplicates_match_brute_force(find_near_duplicates(postings), postings)


def compute_peer_accuracy(company_peers, profiles):
    """Validate peers by brute force; return the share within 0.02 of the true cosine per rank."""
    rows = collect_sorted_tuples(profiles)
    company_index = {company: n for n, (company, _, _) in enumerate(rows)}
    vocabulary = sorted({skill for _, skill_names, _ in rows for skill in skill_names})
    skill_counts = [dict(zip(skill_names, counts)) for _, skill_names, counts in rows]
    vectors = np.array(
        [[counts.get(skill, 0) for skill in vocabulary] for counts in skill_counts]
    )
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -1)
    ranked_cosines = -np.sort(-cosines)

    peer_rows = collect_sorted_tuples(company_peers)
    ranks = range(1, min(5, len(rows) - 1) + 1)
    assert [row[:2] for row in peer_rows] == [
        (company, rank) for company in company_index for rank in ranks
    ]
    assert len({(company, peer) for company, _, peer, _ in peer_rows}) == len(peer_rows)
    assert [row[3] for row in peer_rows] == pytest.approx(
        [cosines[company_index[row[0]], company_index[row[2]]] for row in peer_rows]
    )
    return np.mean(
        [
            cosine >= ranked_cosines[company_index[company], rank - 1] - 0.02
            for company, rank, _, cosine in peer_rows
        ]
    )


def test_peers_approximate_exact_nearest_neighbors(spark, data_dir):
    profiles = peers.build_hiring_profiles(
        JOB_POSTINGS.read(spark, data_dir), JOB_SKILLS.read(spark, data_dir)
    )
    expected = connect_duckdb(data_dir).sql(
        """WITH tags AS (
            SELECT * FROM job_postings JOIN job_skills USING (job_id)
            WHERE source_platform <> 'seed' AND company_id IS NOT NULL
            QUALIFY count(DISTINCT job_id) OVER (PARTITION BY company_id) >= 5)
        SELECT company_id, list(skill_name ORDER BY skill_name) AS skills,
            list(n ORDER BY skill_name) AS counts
        FROM (SELECT company_id, skill_name, count(*) AS n FROM tags GROUP BY ALL) GROUP BY ALL"""
    )
    assert_same_rows(profiles, expected.to_arrow_table())
    assert compute_peer_accuracy(peers.find_company_peers(profiles), profiles) >= 0.95


@pytest.mark.parametrize("companies", [3, 90])
def test_peer_search_handles_identical_and_unrelated_companies_in_small_blocks(
    companies,
):
    skills_by_job = {
        f"j{n + 1}": ("SQL Go", f"own{n}", f"SQL s{n % 4} t{n % 5}")[n % 3]
        for n in range(companies)
    }
    postings = make_df(
        JOB_POSTINGS, [{"company_id": f"c{n}"} for n in range(companies)]
    )
    profiles = peers.build_hiring_profiles(
        postings, make_df(JOB_SKILLS, tags(**skills_by_job)), min_postings=1
    )

    company_peers = peers.find_company_peers(
        profiles, orders=companies, block_companies=16
    )
    assert compute_peer_accuracy(company_peers, profiles) == 1


def test_peer_search_matches_on_niche_skills_among_many_common_skills():
    rng = random.Random(8)

    def make_profile(company):
        counts = {f"common{n}": 1 for n in rng.sample(range(300), 12)}
        counts |= {f"niche{company % 150}.{n}": rng.randint(3, 9) for n in range(4)}
        return {
            "company_id": f"c{company}",
            "skills": [*counts],
            "counts": [*counts.values()],
        }

    table = Table(
        "profiles", "company_id string, skills array<string>, counts array<bigint>"
    )
    profiles = make_df(table, map(make_profile, range(1200)))
    assert (
        compute_peer_accuracy(
            peers.find_company_peers(profiles, block_companies=50), profiles
        )
        >= 0.99
    )


def test_salary_model_learns_scale_of_rare_currency_despite_outliers(tmp_path):
    rng = random.Random(9)

    def make_posting(currency, base_salary, seniority):
        # Synthetic salaries; one in twenty is 100x too large to simulate a typo.
        salary = (
            base_salary * (1.6 if seniority == "senior" else 1) * rng.uniform(0.9, 1.1)
        )
        return {
            "title_raw": f"Role w{rng.randrange(3000)}",
            "salary_currency": currency,
            "seniority_level": seniority,
            "salary_min": int(salary * rng.choices([1, 100], [19, 1])[0]),
            "posted_at": ago(60),
        }

    unlabeled_rows = [
        {"salary_currency": code, "seniority_level": "mid"}
        for code in ("INR", "USD", "it's")
    ]
    training_rows = [
        make_posting("USD", 80_000, rng.choice(["mid", "senior"])) for _ in range(6000)
    ]
    training_rows += [make_posting("INR", 1_800_000, "senior") for _ in range(18)]
    warehouse = make_warehouse(tmp_path, job_postings=unlabeled_rows + training_rows)
    estimates = training.infer_salaries(warehouse, CUTOFF_DATE, str(tmp_path / "model"))

    assert collect_mapping(estimates, "job_id", "inferred_salary_min") == pytest.approx(
        {"j1": 1_800_000, "j2": 80_000, "j3": 80_000}, rel=0.2
    )


def test_role_profiles_separate_clusters_that_differ_only_in_rare_skills():
    common_lists = [[f"common{n}" for n in range(5000)]] * 3
    niche_lists = [[f"{niche}{n}" for n in range(50)] for niche in "aabb"]
    table = Table("lists", "job_id int, skills array<string>")
    skill_lists = make_df(
        table,
        [
            {"job_id": n, "skills": names}
            for n, names in enumerate(common_lists + niche_lists)
        ],
    )
    clusters = collect_mapping(
        role_profiles.assign_profiles(skill_lists, 3), "job_id", "cluster_id"
    )

    assert len({clusters[0], clusters[3], clusters[5]}) == 3


def make_warehouse_with_modified_postings(spark, data_dir, transform):
    warehouse = create_scratch_warehouse(spark, data_dir)
    warehouse.publish(Replace(JOB_POSTINGS, transform(warehouse.read(JOB_POSTINGS))))
    return warehouse


def nullify_after_cutoff(column):
    return lambda df: df.withColumn(
        column, F.when(df.posted_at < CUTOFF_DATE, df[column])
    )


def test_title_family_model_is_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    warehouse = create_scratch_warehouse(spark, data_dir)
    predictions = training.train_title_family_model(
        warehouse, CUTOFF_DATE, str(tmp_path / "model")
    )

    eval_rows = collect_sorted_tuples(
        predictions.filter("stored_family != 'Other'"),
        "stored_family",
        "predicted_family",
    )
    accuracy = np.mean([stored == predicted for stored, predicted in eval_rows])
    assert accuracy >= 0.9
    assert all(0 <= confidence <= 1 for confidence in values(predictions, "confidence"))
    sizes, accuracies = zip(
        *collect_sorted_tuples(
            warehouse.read(training.FAMILY_MODEL_ACCURACY), "postings", "accuracy"
        )
    )
    assert np.average(accuracies, weights=sizes) == pytest.approx(accuracy)

    masked_warehouse = make_warehouse_with_modified_postings(
        spark, data_dir, nullify_after_cutoff("title_family")
    )
    masked_predictions = training.train_title_family_model(
        masked_warehouse, CUTOFF_DATE, str(tmp_path / "blind")
    )
    assert_same_rows(
        masked_predictions.drop("stored_family"), predictions.drop("stored_family")
    )


def test_salary_model_is_accurate_without_label_leakage(spark, data_dir, tmp_path):
    warehouse = create_scratch_warehouse(spark, data_dir)
    estimates = training.infer_salaries(warehouse, CUTOFF_DATE, str(tmp_path / "model"))

    rows = collect_sorted_tuples(estimates)
    median_error = np.median(
        [
            abs(inferred - posted) / posted
            for _, posted, inferred in rows
            if (posted or 0) > 0
        ]
    )
    assert median_error <= 0.2
    assert all(0 < inferred < np.inf for _, _, inferred in rows)
    reported = collect_mapping(
        warehouse.read(training.PAY_MODEL_ERRORS), "currency", "median_error"
    )
    assert reported["all"] == pytest.approx(median_error)
    stored = warehouse.read(training.INFERRED_SALARIES)
    assert collect_sorted_tuples(stored, "job_id", "salary_min", "salary_source") == [
        (job_id, inferred, "inferred")
        for job_id, posted, inferred in rows
        if (posted or 0) <= 0
    ]

    masked_warehouse = make_warehouse_with_modified_postings(
        spark, data_dir, nullify_after_cutoff("salary_min")
    )
    masked_estimates = training.infer_salaries(
        masked_warehouse, CUTOFF_DATE, str(tmp_path / "blind")
    )
    assert_same_rows(
        masked_estimates.drop("posted_salary_min"), estimates.drop("posted_salary_min")
    )


@pytest.mark.parametrize("examples", [0, 1])
def test_models_handle_zero_or_one_training_example(tmp_path, examples):
    training_row = {"title_family": "HR", "salary_min": 50_000, "posted_at": ago(60)}
    warehouse = make_warehouse(
        tmp_path,
        job_postings=[
            {"posted_at": None, "description_raw": None},
            *[training_row] * examples,
        ],
        job_skills=tags(j1="SQL")[:examples],
    )
    family_predictions = training.train_title_family_model(
        warehouse, CUTOFF_DATE, str(tmp_path / "families")
    )
    salary_estimates = training.infer_salaries(
        warehouse, CUTOFF_DATE, str(tmp_path / "pay")
    )

    assert (
        collect_sorted_tuples(family_predictions)
        == [("j1", None, "HR", 1.0)] * examples
    )
    assert (
        collect_sorted_tuples(salary_estimates)
        == [("j1", None, pytest.approx(50_000, rel=0.001))] * examples
    )
    assert (
        collect_sorted_tuples(training.cluster_role_profiles(warehouse))
        == [("j1", 0, 1, 0.0)] * examples
    )


def test_role_profile_clusters_are_compact_and_deterministic_with_exact_distances(
    spark, data_dir
):
    warehouse = create_scratch_warehouse(spark, data_dir)
    skill_lists = get_open_skill_lists(
        warehouse.read(JOB_POSTINGS), warehouse.read(JOB_SKILLS)
    )
    rows = collect_dicts(
        training.cluster_role_profiles(warehouse).join(skill_lists, "job_id", "full")
    )
    vocabulary = sorted({skill for row in rows for skill in row["skills"]})
    vectors = np.array(
        [np.isin(vocabulary, row["skills"]) for row in rows], dtype=float
    )
    clusters = np.array([row["cluster_id"] for row in rows])

    centroids = {
        cluster: vectors[clusters == cluster].mean(axis=0) for cluster in range(12)
    }
    distances = [
        ((vector - centroids[cluster]) ** 2).sum()
        for vector, cluster in zip(vectors, clusters)
    ]
    assert [row["squared_distance"] for row in rows] == pytest.approx(distances)
    assert sum(distances) <= 0.9 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    for cluster, size, top_skills in collect_sorted_tuples(
        warehouse.read(training.ROLE_PROFILES)
    ):
        assert size == (clusters == cluster).sum()
        assert top_skills == [
            vocabulary[n] for n in np.argsort(-centroids[cluster], kind="stable")[:10]
        ]

    rerun_assignments = role_profiles.assign_profiles(skill_lists.repartition(5))
    assert collect_mapping(rerun_assignments, "job_id", "cluster_id") == {
        row["job_id"]: row["cluster_id"] for row in rows
    }

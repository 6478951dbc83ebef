"""Shuffle volume tests for the company peer search. All profiles are synthetic."""

import pytest

from hirelake.models.peers import find_company_peers
from hirelake.session import checkpoint
from hirelake.sources.tables import Table
from tests.builders import make_df
from tests.comparing import collect_sorted_tuples

PROFILES = Table(
    "profiles", "company_id string, skills array<string>, counts array<bigint>"
)


def make_profile(company_id, skill_counts):
    return {
        "company_id": company_id,
        "skills": [*skill_counts],
        "counts": [*skill_counts.values()],
    }


def test_profile_is_shuffled_once_per_ordering_without_company_id(rows_shuffled):
    num_companies, num_orderings = 60, 40
    rows = [
        make_profile(f"c{n}", {"SQL": 1 + n % 3, f"s{n % 7}": 2})
        for n in range(num_companies)
    ]
    peers_df = checkpoint(
        find_company_peers(
            make_df(PROFILES, rows), orders=num_orderings, block_companies=20
        )
    )

    assert peers_df.count() == 5 * num_companies
    assert (
        num_companies * num_orderings
        <= rows_shuffled("skills")
        < 1.25 * num_companies * num_orderings
    )
    assert rows_shuffled("company_id") < 12 * num_companies


@pytest.mark.parametrize("count", [127, 128, 40_000, 2**31])
def test_cosine_similarity_is_accurate_for_large_counts_and_many_skills(count):
    rare_skills = {f"s{n}": 1 for n in range(200)}
    rows = [
        make_profile("a", {"SQL": count, **rare_skills}),
        make_profile("b", {"SQL": 1}),
    ]
    expected_cosine = pytest.approx(
        count / (count**2 + len(rare_skills)) ** 0.5, rel=1e-12
    )

    peers_df = find_company_peers(make_df(PROFILES, rows))
    assert collect_sorted_tuples(peers_df) == [
        ("a", 1, "b", expected_cosine),
        ("b", 1, "a", expected_cosine),
    ]


@pytest.mark.parametrize("companies", [0, 1])
def test_returns_no_peers_for_fewer_than_two_companies(companies):
    assert find_company_peers(
        make_df(PROFILES, [make_profile("a", {"SQL": 1})] * companies)
    ).isEmpty()

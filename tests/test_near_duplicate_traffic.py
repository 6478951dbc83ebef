"""Shuffle volume tests for near-duplicate detection. All texts are synthetic."""

from hirelake.operators.near_duplicates import find_near_duplicates
from hirelake.sources.tables import JOB_POSTINGS
from tests.builders import make_df
from tests.comparing import collect_sorted_tuples


def test_texts_without_near_duplicates_are_not_shuffled(
    session_settings, rows_shuffled
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    base_text, *unrelated_texts = (
        " ".join(f"w{n}.{position}" for position in range(41)) for n in range(200)
    )
    texts = [base_text, base_text, f"{base_text} more", *unrelated_texts]
    rows = [{"company_id": "c", "description_cleaned": text} for text in texts]

    duplicates_df = find_near_duplicates(make_df(JOB_POSTINGS, rows))
    assert collect_sorted_tuples(duplicates_df) == [
        ("j2", "c", "j1", 1),
        ("j3", "c", "j1", 39 / 40),
    ]
    assert 0 < rows_shuffled("shingles") < 20

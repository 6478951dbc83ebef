"""Data quality checks for the warehouse's unique keys, foreign keys and content hashes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import null_to_empty
from hirelake.operators.duplicates import SOURCE_KEY, content_hash
from hirelake.operators.trends import SEGMENT_KEY, SNAPSHOT_KEY
from hirelake.scale.joins import union_all
from hirelake.sources.tables import (
    COMPANIES,
    COMPANY_SIGNALS,
    JOB_POSTINGS,
    JOB_SKILLS,
    RULE_TABLES,
    SKILL_ALIASES,
    SKILL_TRENDS,
    Table,
)

UNIQUE_KEYS = {
    COMPANIES: ("domain",),
    JOB_POSTINGS: SOURCE_KEY,
    JOB_SKILLS: ("job_id", "skill_name"),
    COMPANY_SIGNALS: ("company_id", *SNAPSHOT_KEY),
    SKILL_TRENDS: (*SEGMENT_KEY, *SNAPSHOT_KEY),
}
# Each entry is (rule name, child table, foreign key column, parent table).
FOREIGN_KEYS = (
    ("orphan", JOB_POSTINGS, "company_id", COMPANIES),
    ("orphan", COMPANY_SIGNALS, "company_id", COMPANIES),
    ("orphan", JOB_SKILLS, "job_id", JOB_POSTINGS),
    ("unknown_skill", JOB_SKILLS, "skill_name", SKILL_ALIASES),
    ("unknown_skill", SKILL_TRENDS, "skill_name", SKILL_ALIASES),
)
CHECKED_TABLES = (*UNIQUE_KEYS, *RULE_TABLES)


def check_tables(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the ``row_count`` and ``violations`` for each ``rule`` and ``table_name``.

    Rows are aggregated by key before any join to avoid skew from hot keys.
    """
    expected_hash = content_hash(null_to_empty("title_normalized"))
    is_stale = ~F.equal_null("content_hash", expected_hash)
    results = [
        *(("empty", table, _check_not_empty(tables[table])) for table in RULE_TABLES),
        *(
            ("repeated_key", t, _check_unique_key(tables[t], t, key))
            for t, key in UNIQUE_KEYS.items()
        ),
        *(
            (rule, t, _check_foreign_key(tables[t], key, tables[parent]))
            for rule, t, key, parent in FOREIGN_KEYS
        ),
        (
            "stale_hash",
            JOB_POSTINGS,
            tables[JOB_POSTINGS].agg(F.count("*"), F.count_if(is_stale)),
        ),
    ]
    return union_all(
        counts.select(F.lit(rule), F.lit(table.name), "*").toDF(
            "rule", "table_name", "row_count", "violations"
        )
        for rule, table, counts in results
    )


def count_differences(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the stored ``row_count`` and the number of ``missing`` and ``unexpected`` rows.

    The comparison is null-safe, covers all columns and counts every duplicate. Map-side partial
    aggregation keeps heavily duplicated rows from causing skew.
    """
    tagged_dfs = (
        df.select(
            F.struct(*stored.columns).alias("row"), F.lit(is_stored).alias("is_stored")
        )
        for df, is_stored in ((stored, True), (expected, False))
    )
    stored_count = F.count_if("is_stored")
    count_diff = F.col("surplus")
    return (
        union_all(tagged_dfs)
        .groupBy("row")
        .agg(
            stored_count.alias("held"),
            (2 * stored_count - F.count("*")).alias("surplus"),
        )
        .agg(
            F.zeroifnull(F.sum("held")).alias("row_count"),
            F.zeroifnull(F.sum(F.when(count_diff < 0, -count_diff))).alias("missing"),
            F.zeroifnull(F.sum(F.when(count_diff > 0, count_diff))).alias("unexpected"),
        )
    )


def _check_not_empty(df: DataFrame) -> DataFrame:
    return df.agg(F.count("*"), (F.count("*") == 0).cast("bigint"))


def _check_unique_key(df: DataFrame, table: Table, key: Sequence[str]) -> DataFrame:
    """Count rows with a duplicate key. Nulls compare equal, but null company domains are exempt."""
    must_be_unique = F.isnotnull("domain") if table is COMPANIES else F.lit(True)
    return _count_violations(
        df.groupBy(*key).count(), must_be_unique & (F.col("count") > 1)
    )


def _check_foreign_key(df: DataFrame, key: str, parent: DataFrame) -> DataFrame:
    parent_keys = parent.select(key, F.lit(True).alias("is_known")).distinct()
    key_counts = df.groupBy(key).count().join(parent_keys, key, "left")
    return _count_violations(key_counts, F.isnotnull(key) & F.isnull("is_known"))


def _count_violations(key_counts: DataFrame, is_violation: Column) -> DataFrame:
    count = F.col("count")
    return key_counts.agg(
        F.zeroifnull(F.sum(count)), F.zeroifnull(F.sum(F.when(is_violation, count)))
    )

"""Merge duplicate companies into a single surviving record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import null_to_empty
from hirelake.operators.duplicates import content_hash
from hirelake.operators.employers import assign_duplicate_groups
from hirelake.operators.signals import TOP_LIST_LIMITS, hiring_velocity
from hirelake.operators.trends import SNAPSHOT_KEY
from hirelake.scale.joins import join_group_aggregates, left_join_salting_nulls


def map_companies_to_survivors(companies: DataFrame) -> DataFrame:
    """Map each ``company_id`` that has duplicates to its ``survivor_id``, including survivors.

    The survivor is the company with the smallest domain, nulls last, with ties broken by id.
    """
    members = assign_duplicate_groups(companies).join(
        companies.select("company_id", "domain"), "company_id"
    )
    precedence = F.struct(F.isnull("domain"), "domain", "company_id")
    survivors = (
        members.groupBy("group_id")
        .agg(
            F.min_by("company_id", precedence).alias("survivor_id"),
            F.count("*").alias("size"),
        )
        .filter("size > 1")
    )
    return join_group_aggregates(members, survivors, ["group_id"]).select(
        "company_id", "survivor_id"
    )


def merge_companies(
    companies: DataFrame, members: DataFrame, updated_at: Column
) -> DataFrame:
    """Drop duplicate companies and add their names and aliases to the survivor's aliases."""
    duplicates = members.filter("company_id != survivor_id")
    aliases = F.coalesce("company_aliases", F.array())
    inherited_aliases = (
        companies.join(duplicates, "company_id")
        .withColumn("name", F.explode(F.array_append(aliases, F.col("company_name"))))
        .groupBy(F.col("survivor_id").alias("company_id"))
        .agg(F.sort_array(F.collect_set("name")).alias("inherited"))
    )
    return (
        companies.join(duplicates, "company_id", "left_anti")
        .join(inherited_aliases, "company_id", "left")
        .withColumns(
            {
                "company_aliases": F.coalesce(
                    F.array_union(aliases, "inherited"), "company_aliases"
                ),
                "updated_at": F.nvl2("inherited", updated_at, "updated_at"),
            }
        )
        .drop("inherited")
    )


def repointed_postings(postings: DataFrame, members: DataFrame) -> DataFrame:
    """Reassign postings of duplicate companies to the survivor and recompute their content hash."""
    is_reassigned = F.col("company_id") != F.col("survivor_id")
    new_hash = F.when(F.col("moves"), content_hash(null_to_empty("title_normalized")))
    return (
        left_join_salting_nulls(postings, members, "company_id", "job_id")
        .withColumns(
            {
                "moves": is_reassigned,
                "company_id": F.coalesce("survivor_id", "company_id"),
            }
        )
        .withColumn("content_hash", F.coalesce(new_hash, "content_hash"))
        .drop("moves", "survivor_id")
    )


def merged_signals(signals: DataFrame, members: DataFrame) -> DataFrame:
    """Reassign snapshots to the survivors and merge those with the same period and window.

    Counts are summed and hiring velocity is recomputed from them. Lists and medians are not
    additive, so they come from the member with the most postings. A snapshot with nothing to merge
    keeps its values.
    """
    count_cols = ("total_postings", "active_postings")
    non_additive_cols = (
        *TOP_LIST_LIMITS,
        "median_salary_min",
        "median_salary_max",
        "computed_at",
    )
    metrics = F.struct(*count_cols, "hiring_velocity_score", *non_additive_cols)

    def replace_if_merged(name: str, value: Column) -> Column:
        return F.when(F.col("rows") > 1, value).otherwise(F.col(name))

    merged = (
        signals.join(members, "company_id")
        .groupBy("survivor_id", *SNAPSHOT_KEY)
        .agg(
            F.count("*").alias("rows"),
            F.max_by(metrics, F.struct("total_postings", "company_id")).alias(
                "largest"
            ),
            *(F.sum(F.zeroifnull(name)).alias(f"all_{name}") for name in count_cols),
        )
        .select("*", "largest.*", F.col("survivor_id").alias("company_id"))
        .withColumns(
            {name: replace_if_merged(name, F.col(f"all_{name}")) for name in count_cols}
        )
        .withColumn(
            "hiring_velocity_score",
            replace_if_merged("hiring_velocity_score", hiring_velocity()),
        )
    )
    unchanged = signals.join(members, "company_id", "left_anti")
    return unchanged.unionByName(merged.select(signals.columns))

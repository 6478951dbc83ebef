"""Company entity resolution: match records to companies and group duplicate companies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.basics import deterministic_uuid
from hirelake.functions.dates import instant
from hirelake.functions.postings import is_open
from hirelake.functions.text import null_to_empty, trim_space, words
from hirelake.scale.components import connected_components
from hirelake.scale.joins import (
    join_group_aggregates,
    left_join_salting_nulls,
    union_all,
)
from hirelake.scale.ranking import top_n_per_group
from hirelake.sources.tables import COMPANIES

LEGAL_SUFFIXES = ("inc", "ltd", "llc", "gmbh")


def normalize_company_name(name: Column | str) -> Column:
    """Lowercase and trim a company name for matching."""
    return trim_space(F.lower(name))


def _to_company_rows(df: DataFrame, now: datetime) -> DataFrame:
    timestamp = F.lit(instant(now))
    with_defaults = df.withColumns(
        {"company_aliases": F.array(), "created_at": timestamp, "updated_at": timestamp}
    )
    return union_all([COMPANIES.empty(df.sparkSession), with_defaults]).select(
        COMPANIES.columns
    )


def build_missing_curated_companies(
    curated: DataFrame, companies: DataFrame, now: datetime
) -> DataFrame:
    """Build a company row for each curated domain not yet stored, using its first entry."""
    # The list is hand-maintained and small, so rank it in one partition to avoid a shuffle.
    first_entries = top_n_per_group(curated.coalesce(1), ["domain"], ["list_rank"], 1)
    missing = first_entries.join(companies.select("domain"), "domain", "left_anti")
    return _to_company_rows(
        missing.withColumn(
            "company_id", deterministic_uuid("company domain", "domain")
        ),
        now,
    )


def match_companies(records: DataFrame, companies: DataFrame) -> DataFrame:
    """Add each record's ``company_id``, the company's ``stored_name``, and ``matched_by``.

    In order of precedence, ``matched_by`` is ``domain`` for an exact domain match, ``none`` if the
    record has no employer name, ``name`` for a name match, and otherwise ``new``. A new company's
    id is derived from its normalized name, so all its records get the same id without a shuffle.
    """
    company = F.struct("company_id", "company_name")
    domain_key = F.concat(F.lit("domain "), F.nullif(F.col("domain"), F.lit("")))
    keys = F.explode(
        F.array(domain_key, F.concat(F.lit("name "), F.lower("company_name")))
    )
    precedence = F.struct(F.isnull("domain"), "domain", "company_id")
    # Both joins share one lookup table, so the companies are scanned and exchanged only once.
    lookup = (
        companies.withColumn("_key", keys)
        .filter(F.isnotnull("_key"))
        .groupBy("_key")
        .agg(F.min_by(company, precedence))
    )
    has_company_name = ~F.lower(null_to_empty("company_name")).isin("", "unknown")
    joined = records.withColumn(
        "_name_key", F.when(has_company_name, normalize_company_name("company_name"))
    )
    for key_type, column in (("domain", "company_domain"), ("name", "_name_key")):
        keyed = joined.withColumn("_key", F.concat(F.lit(f"{key_type} "), column))
        joined = left_join_salting_nulls(
            keyed, lookup.toDF("_key", f"_by_{key_type}"), "_key", "arrival"
        )

    matched_company = F.coalesce("_by_domain", "_by_name")
    new_id = F.when(has_company_name, deterministic_uuid("company name", "_name_key"))
    return joined.withColumns(
        {
            "matched_by": F.when(F.isnotnull("_by_domain"), "domain")
            .when(~has_company_name, "none")
            .when(F.isnotnull("_by_name"), "name")
            .otherwise("new"),
            "company_id": F.coalesce(matched_company["company_id"], new_id),
            "stored_name": matched_company["company_name"],
        }
    ).drop("_key", "_name_key", "_by_domain", "_by_name")


def new_companies(matched: DataFrame, now: datetime) -> DataFrame:
    """Build one company row per new ``company_id``, using the name from its earliest record."""
    earliest_names = (
        matched.filter(F.col("matched_by") == "new")
        .groupBy("company_id")
        .agg(trim_space(F.min_by("company_name", "arrival")).alias("company_name"))
    )
    return _to_company_rows(earliest_names, now)


def _canonicalize_name(name: Column) -> Column:
    """Lowercase a name and strip punctuation, whitespace and any trailing legal suffix."""
    joined_words = F.array_join(words(name), " ")
    return F.regexp_replace(
        joined_words, rf"(?:^| )(?:{'|'.join(LEGAL_SUFFIXES)})\z| ", ""
    )


def assign_duplicate_groups(companies: DataFrame) -> DataFrame:
    """Assign each company a ``group_id``, the smallest id in its connected component.

    Companies are connected by a shared name, alias or Crunchbase id. Each is linked to the smallest
    id with the same match key, which avoids generating pairwise edges.
    """
    names = F.array_append(
        F.coalesce("company_aliases", F.array()), F.col("company_name")
    )
    key_array = F.array_prepend(
        F.transform(names, _canonicalize_name), F.col("crunchbase_id")
    )
    match_keys = (
        companies.select("company_id", F.posexplode(key_array).alias("place", "trait"))
        .filter(F.col("trait") != "")
        .select("company_id", (F.col("place") == 0).alias("is_register_id"), "trait")
    )
    key_cols = ["is_register_id", "trait"]
    shared_keys = (
        match_keys.groupBy(key_cols)
        .agg(F.min("company_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = join_group_aggregates(match_keys, shared_keys, key_cols).select(
        "company_id", "first_holder"
    )
    components = connected_components(edges).toDF("company_id", "root")
    return (
        companies.select("company_id")
        .join(components, "company_id", "left")
        .select("company_id", F.coalesce("root", "company_id").alias("group_id"))
    )


def summarize_duplicate_groups(companies: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each company with its duplicate group's id, size and open posting count."""
    members = assign_duplicate_groups(companies)
    open_counts = postings.filter(is_open()).groupBy("company_id").count()
    totals = (
        members.join(open_counts, "company_id", "left")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("group_size"),
            F.sum(F.zeroifnull("count")).alias("group_postings"),
        )
    )
    return join_group_aggregates(members, totals, ["group_id"])

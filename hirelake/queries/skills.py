"""Skill demand reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators import demand, rankings, sketches, skills
from hirelake.plans.rollups import refresh_employer_summaries
from hirelake.queries.inputs import (
    AS_OF,
    read,
    read_tables,
    window_start,
    create_scratch_warehouse,
)
from hirelake.scale.partitions import spread
from hirelake.sources.tables import (
    JOB_POSTINGS,
    JOB_SKILLS,
    SKILL_ALIASES,
    SKILL_TRENDS,
)
from hirelake.vocabulary import GLOBAL, SKILL_WINDOWS


def skill_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill with its category and its aliases in match priority order."""
    return skills.skill_taxonomy(read(spark, data_dir, SKILL_ALIASES))


def discover_new_skills(
    spark: SparkSession, data_dir: str, min_companies: int = 2
) -> DataFrame:
    """Find terms missing from the taxonomy that multiple companies list alongside known skills."""
    postings_df, aliases_df = read_tables(spark, data_dir, JOB_POSTINGS, SKILL_ALIASES)
    return skills.discover_new_skills(spread(postings_df), aliases_df, min_companies)


def family_skill_ranking(
    spark: SparkSession,
    data_dir: str,
    title_family: str | None = None,
    country: str | None = None,
    window: int = 30,
    limit: int = 25,
    order_by: Sequence[str] = rankings.ORDERINGS,
) -> DataFrame:
    """Rank each title family's top skills by count, share and month-over-month change."""
    source_dfs = read_tables(spark, data_dir, SKILL_TRENDS, SKILL_ALIASES, latest=True)
    return rankings.family_skill_ranking(
        *source_dfs, title_family, country, window, limit, order_by
    )


def family_skill_briefing(
    spark: SparkSession,
    data_dir: str,
    title_family: str | None = None,
    country: str | None = None,
    window: int = 30,
    limit: int = 15,
) -> DataFrame:
    """Return each title family's top skills, with share and MoM change as percentages."""
    source_dfs = read_tables(spark, data_dir, SKILL_TRENDS, SKILL_ALIASES, latest=True)
    return rankings.family_skill_briefing(
        *source_dfs, title_family, country, window, limit
    )


def global_skill_ranking(
    spark: SparkSession,
    data_dir: str,
    country: str | None = None,
    window: int | None = None,
    limit: int = 25,
) -> DataFrame:
    """Rank the top skills across all title families, for the given window or for every window."""
    source_dfs = read_tables(
        spark, data_dir, SKILL_TRENDS, JOB_POSTINGS, SKILL_ALIASES, latest=True
    )
    return rankings.global_skill_ranking(*source_dfs, country, window, limit)


def country_skill_ranking(
    spark: SparkSession,
    data_dir: str,
    country: str | None = None,
    window: int = 30,
    limit: int = 15,
) -> DataFrame:
    """Rank each country's top skills, with demand as a percentage of its open postings."""
    source_dfs = read_tables(
        spark, data_dir, SKILL_TRENDS, JOB_POSTINGS, SKILL_ALIASES, latest=True
    )
    ranking_df = rankings.country_skill_ranking(*source_dfs, country, window, limit)
    if not country:
        ranking_df = ranking_df.filter(F.col("scope") != GLOBAL)
    return ranking_df.withColumnRenamed("scope", "location_country")


def skill_momentum(
    spark: SparkSession, data_dir: str, country: str | None = None
) -> DataFrame:
    """Compare each skill's 7-day and 30-day posting rates, globally and per country."""
    return rankings.skill_momentum(
        *read_tables(spark, data_dir, SKILL_TRENDS, latest=True), country
    )


def skill_movers(
    spark: SparkSession, data_dir: str, country: str | None = None, limit: int = 8
) -> DataFrame:
    """Return the fastest rising and declining skills, globally and per country."""
    return rankings.skill_movers(skill_momentum(spark, data_dir, country), limit)


def skill_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring skills and their lift."""
    return demand.skill_cooccurrence(
        *read_tables(spark, data_dir, JOB_POSTINGS, JOB_SKILLS)
    )


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent skill sets of any size with at least 1% support among open postings."""
    return demand.frequent_skill_sets(
        *read_tables(spark, data_dir, JOB_POSTINGS, JOB_SKILLS)
    )


def skill_requirement_mix(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, window: int = 90
) -> DataFrame:
    """Return each skill's prevalence and how often it is required, per title family."""
    since = window_start(as_of, window)
    source_dfs = read_tables(
        spark, data_dir, JOB_POSTINGS, JOB_SKILLS, posted_since=since
    )
    return demand.skill_requirement_mix(*source_dfs, as_of, window)


def forecast_skill_demand(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    history_weeks: int = 12,
    weeks_ahead: int = 4,
) -> DataFrame:
    """Forecast weekly posting counts per skill and country from the most recent complete weeks."""
    since = window_start(as_of, 7 * history_weeks + as_of.weekday())
    source_dfs = read_tables(
        spark, data_dir, JOB_POSTINGS, JOB_SKILLS, posted_since=since
    )
    return demand.forecast_skill_demand(*source_dfs, as_of, history_weeks, weeks_ahead)


def approx_companies_hiring(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the distinct count of hiring companies per skill and window from daily summaries."""
    summaries_df = refresh_employer_summaries(create_scratch_warehouse(spark, data_dir))
    return sketches.approx_companies_hiring(summaries_df, as_of, SKILL_WINDOWS)

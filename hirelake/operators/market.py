"""Job market summary metrics, globally and per country.

Scoped reports take an optional ``country``. Without it, all scopes are computed in the same pass.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import month_start, week_start
from hirelake.functions.postings import is_classified, is_open, is_real, posted_within
from hirelake.functions.ratios import percentage
from hirelake.operators.scopes import filter_by_country, where_equal, with_scope
from hirelake.scale.joins import union_all
from hirelake.scale.ranking import top_n_per_group
from hirelake.vocabulary import GLOBAL, UNSPECIFIED, WORK_MODALITIES, require_between

# Maximum number of values per dimension in the job summary.
SUMMARY_LIMITS = {
    "total": 1,
    "modality": len(WORK_MODALITIES),
    "seniority": 6,
    "family": 8,
    "company": 10,
}
HISTORY_DAYS_RANGE = (7, 365)

# Maps each distinct-count metric to the dimension it counts.
_DISTINCT_COUNT_DIMENSIONS = {
    "unique_skills": "skill",
    "companies_hiring": "company",
    "role_families": "family",
}


def _classified_family() -> Column:
    return F.when(is_classified(), F.col("title_family"))


def _count_by_dimension(
    scoped: DataFrame, dimensions: Mapping[str, Column], weight: Column
) -> DataFrame:
    """Compute weighted row counts for several dimensions in one aggregation, ignoring nulls."""
    stack_args = [
        arg for name, value in dimensions.items() for arg in (F.lit(name), value)
    ]
    return (
        scoped.select(
            "scope",
            weight.alias("weight"),
            F.stack(F.lit(len(dimensions)), *stack_args).alias("dimension", "value"),
        )
        .filter(F.isnotnull("value"))
        .groupBy("scope", "dimension", "value")
        .agg(F.sum("weight").alias("postings"))
    )


def _compute_summary_metrics(
    postings: DataFrame, skills: DataFrame, country: str | None
) -> DataFrame:
    """Compute all metrics per scope from one aggregation of postings and one join to skills."""
    real_postings = filter_by_country(postings.filter(is_real()), country)
    hiring_company = F.when(F.col("is_active"), F.col("company_id"))
    dimensions = {
        "source": F.col("source_platform"),
        "family": _classified_family(),
        "company": hiring_company,
    }
    measures = {
        "postings": F.count("*"),
        "active": F.count_if("is_active"),
        "with_salary": F.count("salary_min"),
    }
    posting_counts = (
        real_postings.withColumns(dimensions)
        .groupBy("location_country", *dimensions)
        .agg(
            F.max("posted_at").alias("newest"),
            *(c.alias(name) for name, c in measures.items()),
        )
        .unpivot(
            ["location_country", "newest", *measures],
            list(dimensions),
            "dimension",
            "value",
        )
    )
    distinct_skills = (
        real_postings.join(skills, "job_id")
        .selectExpr("location_country", "'skill' AS dimension", "skill_name AS value")
        .distinct()
    )
    value_metrics = (
        with_scope(
            union_all([posting_counts, distinct_skills]).filter(F.isnotnull("value")),
            country,
        )
        .groupBy("scope", "dimension", "value")
        .agg(
            F.max("newest").alias("newest"),
            *(F.sum(name).alias(name) for name in measures),
        )
    )

    def when_dimension(dimension: str, value: Column) -> Column:
        return F.when(F.col("dimension") == dimension, value)

    def sum_measure(measure: str) -> Column:
        return F.zeroifnull(F.sum(when_dimension("source", F.col(measure))))

    value, count = F.col("value"), F.col("postings")
    source = F.struct(value.alias("source_platform"), count).alias("source")
    sources = F.collect_list(when_dimension("source", F.struct(-count, source)))
    required_scope = postings.sparkSession.tvf.explode(
        F.lit([(country or GLOBAL).upper()])
    )
    return (
        union_all([value_metrics, required_scope.toDF("scope")])
        .groupBy("scope")
        .agg(
            sum_measure("postings").alias("total_postings"),
            sum_measure("active").alias("active_postings"),
            *(
                F.count(when_dimension(dimension, value)).alias(name)
                for name, dimension in _DISTINCT_COUNT_DIMENSIONS.items()
            ),
            F.max("newest").alias("last_ingested"),
            F.min_by(value, when_dimension("family", F.struct(-count, value))).alias(
                "top_family"
            ),
            percentage(sum_measure("with_salary"), sum_measure("postings"), 1).alias(
                "salary_coverage_pct"
            ),
            F.sort_array(sources)["source"].alias("data_sources"),
        )
    )


def market_kpis(
    postings: DataFrame, skills: DataFrame, country: str | None = None
) -> DataFrame:
    """Compute all-time volume, distinct counts, freshness and salary coverage for real postings.

    ``last_ingested`` is the latest ``posted_at``. The requested scope (``GLOBAL`` by default)
    always has a row, even without postings.
    """
    return _compute_summary_metrics(postings, skills, country).drop(
        "top_family", "data_sources"
    )


def market_breakdowns(postings: DataFrame, country: str | None = None) -> DataFrame:
    """Count real postings by source, by specified modality (active only) and for the top family."""
    modality = F.col("work_modality")
    counts = _count_by_dimension(
        with_scope(postings.filter(is_real()), country),
        {
            "source": F.col("source_platform"),
            "modality": F.when(
                F.col("is_active") & (modality != UNSPECIFIED), modality
            ),
            "top_family": _classified_family(),
        },
        F.lit(1),
    )
    rank_window = Window.partitionBy("scope", "dimension").orderBy(
        F.desc("postings"), "value"
    )
    return (
        counts.withColumn("place", F.row_number().over(rank_window))
        .filter("dimension != 'top_family' OR place = 1")
        .drop("place")
    )


def market_overview(
    postings: DataFrame, skills: DataFrame, country: str | None = None
) -> DataFrame:
    """Return one row per scope with its summary metrics, top family and data sources."""
    return _compute_summary_metrics(postings, skills, country).drop(
        "role_families", "last_ingested"
    )


def job_summary(
    postings: DataFrame,
    companies: DataFrame,
    now: datetime,
    title_family: str | None = None,
    country: str | None = None,
    window_days: int = 30,
) -> DataFrame:
    """Rank modalities, seniority levels, families and company names by recent open postings.

    Postings are aggregated before the join to companies, so a large employer does not cause skew.
    """
    recent = filter_by_country(
        where_equal(postings, title_family=title_family), country
    ).filter(is_open() & posted_within(window_days, now))
    aggregated = recent.groupBy(
        "location_country",
        "work_modality",
        "seniority_level",
        "title_family",
        "company_id",
    ).count()
    with_names = aggregated.join(
        companies.select("company_id", "company_name"), "company_id", "left"
    )
    counts = _count_by_dimension(
        with_scope(with_names, country),
        {
            "total": F.lit("all"),
            "modality": F.col("work_modality"),
            "seniority": F.coalesce("seniority_level", F.lit(UNSPECIFIED)),
            "family": _classified_family(),
            "company": F.col("company_name"),
        },
        F.col("count"),
    )
    top_values = top_n_per_group(
        counts,
        ["scope", "dimension"],
        [F.desc("postings"), "value"],
        max(SUMMARY_LIMITS.values()),
    )
    limits = F.create_map(
        *(F.lit(item) for pair in SUMMARY_LIMITS.items() for item in pair)
    )
    return top_values.filter(F.col("rank") <= limits[F.col("dimension")]).select(
        "scope", "dimension", "rank", "value", "postings"
    )


def weekly_history(
    postings: DataFrame, now: datetime, country: str | None = None, days: int = 90
) -> DataFrame:
    """Count real postings per week (starting Monday) in the last ``days``, omitting empty weeks."""
    require_between("days", days, *HISTORY_DAYS_RANGE)
    recent = with_scope(postings.filter(is_real() & posted_within(days, now)), country)
    return recent.groupBy("scope", week_start("posted_at").alias("week_start")).agg(
        F.count("*").alias("postings")
    )


def remote_share_by_month(postings: DataFrame) -> DataFrame:
    """Compute the share of remote and hybrid postings per family, country and month.

    ``remote_share_3m`` is a rolling share over the current and two preceding calendar months.
    """
    modality = F.col("work_modality")
    month = F.col("month_start")
    market_cols = ["title_family", "location_country"]
    monthly = (
        postings.filter(
            is_real() & F.isnotnull("posted_at") & (modality != UNSPECIFIED)
        )
        .groupBy(*market_cols, month_start("posted_at").alias("month_start"))
        .agg(
            F.count("*").alias("postings"),
            F.count_if(modality == "remote").alias("remote"),
            F.count_if(modality == "hybrid").alias("hybrid"),
        )
    )
    window_3m = (
        Window.partitionBy(market_cols)
        .orderBy(F.year(month) * 12 + F.month(month))
        .rangeBetween(-2, 0)
    )
    return monthly.select(
        *market_cols,
        month,
        "postings",
        F.try_divide("remote", "postings").alias("remote_share"),
        F.try_divide("hybrid", "postings").alias("hybrid_share"),
        (F.sum("remote").over(window_3m) / F.sum("postings").over(window_3m)).alias(
            "remote_share_3m"
        ),
    )

"""Pay benchmarks and comparisons. Amounts are never converted between currencies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import month_start, utc_date
from hirelake.functions.pay import MAIN_MARKETS, local_currency
from hirelake.functions.postings import is_real, posted_within, covering_windows
from hirelake.operators.scopes import filter_by_country, where_equal, with_scope
from hirelake.scale.joins import join_group_aggregates, left_join_salting_nulls
from hirelake.scale.percentiles import exact_percentiles
from hirelake.session import checkpoint
from hirelake.vocabulary import (
    COMPANY_WINDOWS,
    DEFAULT_CURRENCY,
    SENIORITY_LEVELS,
    TITLE_FAMILIES,
    UNSPECIFIED,
    require_one_of,
)

BENCHMARK_FAMILIES = TITLE_FAMILIES[:5]
ALL_STAGES = "ALL"

# Percentiles up to the median use posted minimums; higher percentiles use posted maximums.
PAY_BAND_PERCENTILES = {
    "p10": ("salary_min", 10),
    "p25": ("salary_min", 25),
    "p50": ("salary_min", 50),
    "p75": ("salary_max", 75),
    "p90": ("salary_max", 90),
}

# Grouping key for postings with comparable pay.
PEER_GROUP_COLUMNS = (
    "title_family",
    "seniority_level",
    "location_country",
    "salary_currency",
)


def salary_benchmarks(
    postings: DataFrame,
    companies: DataFrame,
    as_of: date,
    title_family: str | None = None,
    seniority: str | None = None,
    country: str | None = None,
    company_stage: str | None = None,
    windows: Sequence[int] = (90,),
    min_sample: int = 10,
) -> DataFrame:
    """Compute exact salary percentiles per window, family, seniority, country and company stage.

    Each filter restricts the result to one value; if omitted, all values are returned, along with
    the ``GLOBAL`` and ``ALL`` rollups. Demo and inactive postings are included. Currencies are
    pooled and labelled USD, so filter the postings by currency first where that matters.
    """
    if title_family:
        require_one_of("title_family", title_family, BENCHMARK_FAMILIES)
    if seniority:
        require_one_of("seniority", seniority, SENIORITY_LEVELS)
    for window in windows:
        require_one_of("window", window, COMPANY_WINDOWS)

    rows = where_equal(
        postings, title_family=title_family, seniority_level=seniority
    ).filter(
        F.col("title_family").isin(*BENCHMARK_FAMILIES)
        & posted_within(max(windows), as_of)
    )
    rows = rows.dropna(subset=["salary_min", "seniority_level"])
    stages = F.array(F.lit(ALL_STAGES))
    if company_stage != ALL_STAGES:
        stage_lookup = companies.select("company_id", "company_stage")
        rows = left_join_salting_nulls(rows, stage_lookup, "company_id", "posted_at")
        stages = F.array_compact(F.array_append(stages, F.col("company_stage")))

    # A posting fans out to up to twelve groups, so pre-aggregate identical offers before exploding.
    age_days = F.datediff(F.lit(as_of), utc_date("posted_at"))
    offer_columns = (
        "title_family",
        "seniority_level",
        "location_country",
        "salary_min",
        "salary_max",
    )
    offer_counts = checkpoint(
        rows.withColumns(
            {"stages": stages, "windows": covering_windows(age_days, windows)}
        )
        .groupBy(*offer_columns, "stages", "windows")
        .count()
    )
    rows = (
        with_scope(offer_counts, country)
        .withColumnRenamed("scope", "country")
        .withColumn("window_days", F.explode("windows"))
        .withColumn("company_stage", F.explode("stages"))
        .transform(where_equal, company_stage=company_stage)
    )

    keys = [
        "window_days",
        "title_family",
        "seniority_level",
        "country",
        "company_stage",
    ]
    sample_size = F.sum("count").alias("sample_size")
    return (
        exact_percentiles(
            rows, keys, PAY_BAND_PERCENTILES, [sample_size], copies="count"
        )
        .filter(F.col("sample_size") >= min_sample)
        .withColumns({name: F.rint(name) for name in PAY_BAND_PERCENTILES})
        .withColumn("currency", F.lit(DEFAULT_CURRENCY))
    )


def salary_ladder(
    postings: DataFrame,
    now: datetime,
    title_family: str | None = None,
    country: str | None = None,
    window_days: int = 90,
    min_sample: int = 3,
) -> DataFrame:
    """Compute pay bands by seniority per family and country, ranked by lowest salary ascending."""
    keys = ["title_family", "location_country"]
    rows = (
        filter_by_country(where_equal(postings, title_family=title_family), country)
        .filter(posted_within(window_days, now))
        .dropna(subset=[*keys, "salary_min"])
        .withColumn("seniority", F.coalesce("seniority_level", F.lit(UNSPECIFIED)))
    )
    quartile_columns = ("p25", "p50", "p75")
    percentile_specs = {
        "lowest": ("salary_min", 0),
        **{name: PAY_BAND_PERCENTILES[name] for name in quartile_columns},
    }
    pay_bands = exact_percentiles(
        rows,
        [*keys, "seniority"],
        percentile_specs,
        [F.count("*").alias("sample_size")],
    )
    return pay_bands.filter(F.col("sample_size") >= min_sample).select(
        *keys,
        "seniority",
        F.row_number()
        .over(Window.partitionBy(keys).orderBy("lowest", "seniority"))
        .alias("rank"),
        "sample_size",
        *(F.rint(name).cast("int").alias(name) for name in quartile_columns),
        local_currency(F.col("location_country"), MAIN_MARKETS).alias("currency"),
    )


def _compute_peer_percentiles(
    postings: DataFrame, percentiles: Mapping[str, int], min_peers: int
) -> DataFrame:
    """Compute minimum salary percentiles and the ``peers`` count for groups of ``min_peers`` or more."""
    percentile_specs = {
        name: ("salary_min", percentile) for name, percentile in percentiles.items()
    }
    peer_stats = exact_percentiles(
        postings, PEER_GROUP_COLUMNS, percentile_specs, [F.count("*").alias("peers")]
    )
    return peer_stats.filter(F.col("peers") >= min_peers)


def salary_outliers(
    postings: DataFrame, min_peers: int = 5, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Flag minimum salaries more than ``iqr_multiplier`` IQRs outside their peers' quartiles."""
    postings_with_salary = postings.filter(is_real() & F.isnotnull("salary_min"))
    quartiles = _compute_peer_percentiles(
        postings_with_salary, {"q1": 25, "q3": 75}, min_peers
    )
    salary = F.col("salary_min")
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = (q3 - q1) * iqr_multiplier
    direction = F.when(salary < q1 - margin, "low").when(salary > q3 + margin, "high")
    return (
        join_group_aggregates(postings_with_salary, quartiles, PEER_GROUP_COLUMNS)
        .select("job_id", salary, "peers", q1, q3, direction.alias("direction"))
        .filter(F.isnotnull("direction"))
    )


def skill_salary_premium(
    postings: DataFrame,
    skills: DataFrame,
    as_of: date,
    window_days: int = 365,
    min_peers: int = 3,
    min_sample: int = 10,
) -> DataFrame:
    """Compute the median and mean ratio of posted pay to the peer group median, per skill.

    A ratio of 1.1 means 10% above the median for the same role, seniority and market.
    """
    postings_with_salary = postings.filter(
        is_real() & (F.col("salary_min") > 0) & posted_within(window_days, as_of)
    )
    medians = _compute_peer_percentiles(postings_with_salary, {"usual": 50}, min_peers)
    ratios = checkpoint(
        join_group_aggregates(postings_with_salary, medians, PEER_GROUP_COLUMNS)
        .select("job_id", (F.col("salary_min") / F.col("usual")).alias("ratio"))
        .join(skills, "job_id")
        .select("skill_name", "ratio")
    )
    aggregates = [F.count("*").alias("sample_size"), F.avg("ratio").alias("mean_ratio")]
    return (
        exact_percentiles(
            ratios, ["skill_name"], {"median_ratio": ("ratio", 50)}, aggregates
        )
        .filter(F.col("sample_size") >= min_sample)
        .select("skill_name", "sample_size", "median_ratio", "mean_ratio")
    )


def pay_growth_index(postings: DataFrame) -> DataFrame:
    """Compute a chained monthly index (base 100) of posted minimum pay for each country.

    Each ``PEER_GROUP_COLUMNS`` group's median is compared with its previous calendar month's.
    ``pay_ratio`` is the geometric mean of these changes over the month's ``matched_postings``, so
    shifts in the mix of roles, levels and currencies do not affect it. In a month with no match it
    is null and the index carries forward. Only one row per group and month is ever sorted.
    """
    postings_with_salary = postings.filter(
        is_real() & (F.col("salary_min") > 0)
    ).dropna(subset=["posted_at", "location_country", "salary_currency"])
    month = month_start("posted_at").alias("month_start")
    offer_counts = checkpoint(
        postings_with_salary.groupBy(*PEER_GROUP_COLUMNS, month, "salary_min").count()
    )
    monthly_medians = exact_percentiles(
        offer_counts,
        [*PEER_GROUP_COLUMNS, "month_start"],
        {"pay": ("salary_min", 50)},
        [F.sum("count").alias("postings")],
        copies="count",
    )
    peer_window = Window.partitionBy(*PEER_GROUP_COLUMNS).orderBy("month_start")
    is_consecutive_month = F.add_months(
        F.lag("month_start").over(peer_window), 1
    ) == F.col("month_start")
    log_growth = F.col("growth")
    weight = F.col("postings")
    matched_count = F.sum(F.when(log_growth.isNotNull(), weight))
    cumulative_window = Window.partitionBy("location_country").orderBy("month_start")
    return (
        monthly_medians.withColumn(
            "growth",
            F.when(
                is_consecutive_month,
                F.log(F.col("pay") / F.lag("pay").over(peer_window)),
            ),
        )
        .groupBy("location_country", "month_start")
        .agg(
            F.sum(weight).alias("postings"),
            F.zeroifnull(matched_count).alias("matched_postings"),
            (F.sum(log_growth * weight) / matched_count).alias("growth"),
        )
        .withColumn("pay_ratio", F.exp(log_growth))
        .withColumn(
            "pay_index",
            100 * F.exp(F.zeroifnull(F.sum(log_growth).over(cumulative_window))),
        )
        .drop("growth")
    )

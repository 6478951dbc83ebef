"""Regression model that imputes the minimum salary for postings that do not state one.

Pay is modelled as a per-currency baseline multiplied by factors for country, seniority, role,
employer and skills. The baselines are unregularized medians, so rare currencies are fitted as well
as common ones. The factors are fitted on all examples by ridge regression on log pay, using Huber
loss so that a mistyped salary has no more influence than a mild outlier.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    HashingTF,
    SQLTransformer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.pay import local_currency
from hirelake.functions.postings import clean_or_raw_title, is_real
from hirelake.functions.rules import collect_rules
from hirelake.functions.text import null_to_empty, words
from hirelake.models.features import is_posted_before, prefix_terms
from hirelake.operators.skills import with_skills
from hirelake.scale.joins import left_join_salting_nulls
from hirelake.scale.percentiles import exact_percentiles

# These categorical columns are one-hot encoded. High-cardinality terms are hashed instead.
FEATURE_COLUMNS = (
    "salary_currency",
    "location_country",
    "seniority_level",
    "title_family",
    "work_modality",
    "employment_type",
    "company_stage",
    "employee_count_range",
)
# Small enough for the normal equation solver, which needs only one pass over the postings.
NUM_HASH_FEATURES = 1_024
RIDGE_PENALTY = 0.002
# Salaries within this factor of their estimate get full weight; the rest are down-weighted.
FULL_WEIGHT_FACTOR = 1.5
NUM_FITS = 2

# Log values and weights are rounded to multiples of this step, so sums are exact in any order.
_QUANTIZATION_STEP = 2**-10


def examples(
    postings: DataFrame, skills: DataFrame, companies: DataFrame, cutoff: date
) -> DataFrame:
    """Build features per real posting. ``is_training`` flags those with pay before the cutoff."""
    currency = F.coalesce("salary_currency", local_currency(F.col("location_country")))
    categories = F.array(
        *(F.concat(F.lit(f"{name}="), null_to_empty(name)) for name in FEATURE_COLUMNS)
    )
    terms = F.concat(
        prefix_terms("industry", F.array(null_to_empty("industry"))),
        prefix_terms("title", F.array_distinct(words(clean_or_raw_title()))),
        prefix_terms("skill", "skills"),
    )
    postings_with_skills = with_skills(postings.filter(is_real()), skills)
    return (
        left_join_salting_nulls(postings_with_skills, companies, "company_id", "job_id")
        .withColumn("salary_currency", currency)
        .select(
            "job_id",
            F.col("salary_min").alias("posted_salary_min"),
            "salary_currency",
            ((F.zeroifnull("salary_min") > 0) & is_posted_before(cutoff)).alias(
                "is_training"
            ),
            categories.alias("facts"),
            # Hash each term twice so that terms colliding in one bucket stay distinguishable.
            F.concat(terms, prefix_terms("again", terms)).alias("terms"),
        )
    )


def fit(training: DataFrame) -> PipelineModel:
    """Alternately fit the currency offsets and the regression. Requires at least one example."""
    categories = collect_rules(
        training.select(F.explode("facts").alias("fact")).distinct(), "fact"
    )
    encoders = [
        CountVectorizerModel.from_vocabulary(
            [row.fact for row in categories], "facts", "fact_vector"
        ),
        HashingTF(
            inputCol="terms", outputCol="term_vector", numFeatures=NUM_HASH_FEATURES
        ),
        VectorAssembler(inputCols=["fact_vector", "term_vector"], outputCol="features"),
    ]
    encoded = PipelineModel(encoders).transform(training)
    regression = LinearRegression(
        regParam=RIDGE_PENALTY, standardization=False, weightCol="weight"
    )
    huber_delta = math.log(FULL_WEIGHT_FACTOR)
    abs_residual = F.abs(F.col("label") - F.col("prediction"))

    scored = encoded.withColumn("prediction", F.lit(0.0))
    for _ in range(NUM_FITS):
        regression_model = regression.fit(
            _build_currency_offset_stage(scored)
            .transform(scored)
            .withColumn("label", _quantize(F.log("posted_salary_min") - F.col("level")))
            .withColumn(
                "weight",
                _quantize(huber_delta / F.greatest(abs_residual, F.lit(huber_delta))),
            )
            .drop("prediction")
        )
        scored = regression_model.transform(encoded)
    return PipelineModel(
        [*encoders, regression_model, _build_currency_offset_stage(scored)]
    )


def _quantize(value: Column) -> Column:
    return F.rint(value / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


def _build_currency_offset_stage(scored: DataFrame) -> SQLTransformer:
    """Build the stage that adds ``level``, the median log-pay residual for each currency.

    Unseen currencies fall back to the offset of the most frequent currency.
    """
    residual = _quantize(F.log("posted_salary_min") - F.col("prediction"))
    per_currency = scored.groupBy(F.hex("salary_currency").alias("code")).agg(
        F.median(residual).alias("level"), F.count("*").alias("postings")
    )
    offsets = collect_rules(per_currency, "code")
    when_clauses = " ".join(f"WHEN '{row.code}' THEN {row.level}D" for row in offsets)
    default_offset = max(offsets, key=lambda row: row.postings).level
    offset_expr = f"CASE hex(salary_currency) {when_clauses} ELSE {default_offset}D END"
    return SQLTransformer(statement=f"SELECT *, {offset_expr} AS level FROM __THIS__")


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Predict ``inferred_salary_min`` for each example, in whole units of its own currency."""
    estimate = F.greatest(
        F.rint(F.exp(F.col("level") + F.col("prediction"))), F.lit(1.0)
    )
    return model.transform(df).select(
        "job_id",
        "posted_salary_min",
        estimate.alias("inferred_salary_min"),
        "salary_currency",
    )


def compute_relative_errors(predictions: DataFrame) -> DataFrame:
    """Return the median and p90 error relative to posted pay, per currency and for ``all``."""
    posted_salary = F.col("posted_salary_min")
    errors = predictions.filter(posted_salary > 0).select(
        F.explode(F.array(F.lit("all"), "salary_currency")).alias("currency"),
        (F.abs(F.col("inferred_salary_min") - posted_salary) / posted_salary).alias(
            "error"
        ),
    )
    percentiles = {"median_error": ("error", 50), "p90_error": ("error", 90)}
    return exact_percentiles(
        errors, ["currency"], percentiles, [F.count("*").alias("postings")]
    )

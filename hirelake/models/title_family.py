"""A role-family classifier trained on postings that already have a family.

Naive Bayes trains in a single pass and only sums counts, so it is cheap at any scale and produces
the same model regardless of partitioning.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.postings import clean_or_raw_title, is_classified, is_real
from hirelake.functions.text import null_to_empty, words
from hirelake.models.features import is_posted_before, prefix_terms
from hirelake.operators.skills import with_skills
from hirelake.operators.titles import extract_ngrams
from hirelake.vocabulary import OTHER_FAMILY

NUM_HASH_FEATURES = 2**15
# Titles are short but carry the strongest signal, so each title n-gram is counted this many times.
TITLE_WEIGHT = 3


def examples(postings: DataFrame, skills: DataFrame, cutoff: date) -> DataFrame:
    """Extract each real posting's terms. ``is_training`` flags classified ones before the cutoff."""
    title_terms = prefix_terms("title", extract_ngrams(clean_or_raw_title()))
    description = null_to_empty(F.coalesce("description_cleaned", "description_raw"))
    return with_skills(postings.filter(is_real()), skills).select(
        "job_id",
        F.col("title_family").alias("stored_family"),
        (is_classified() & is_posted_before(cutoff)).alias("is_training"),
        F.concat(
            F.flatten(F.array_repeat(title_terms, TITLE_WEIGHT)),
            prefix_terms("skill", "skills"),
            F.array_distinct(words(description)),
        ).alias("terms"),
    )


def fit(training_df: DataFrame) -> PipelineModel:
    """Fit the classifier. Requires at least one training example."""
    stages = [
        StringIndexer(
            inputCol="stored_family", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="terms", outputCol="features", numFeatures=NUM_HASH_FEATURES
        ),
        NaiveBayes(smoothing=0.1),
    ]
    return Pipeline(stages=stages).fit(training_df)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Return each example's ``predicted_family``, with its probability as ``confidence``."""
    indexer, hasher, classifier = model.stages
    families = F.lit(list(indexer.labels))
    return classifier.transform(hasher.transform(df)).select(
        "job_id",
        "stored_family",
        F.get(families, F.col("prediction").cast("int")).alias("predicted_family"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def compute_accuracy_per_family(predictions: DataFrame) -> DataFrame:
    """Compute the posting count and prediction accuracy for each stored family except Other."""
    is_correct = F.col("predicted_family") == F.col("stored_family")
    return (
        predictions.filter(F.col("stored_family") != OTHER_FAMILY)
        .groupBy(F.col("stored_family").alias("title_family"))
        .agg(
            F.count("*").alias("postings"),
            F.avg(is_correct.cast("int")).alias("accuracy"),
        )
    )

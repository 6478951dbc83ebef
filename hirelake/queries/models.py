"""Models trained on a scratch warehouse, with the current month as the holdout set."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans import training
from hirelake.queries.inputs import AS_OF, create_scratch_warehouse
from hirelake.session import new_scratch_path


def learn_title_family(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Train a classifier and predict the title family of unclassified and holdout postings."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    model_path = new_scratch_path(spark, "family-model")
    return training.train_title_family_model(
        warehouse, as_of.replace(day=1), model_path
    )


def infer_salaries(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Predict the minimum salary for postings that lack one or are in the holdout set."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    model_path = new_scratch_path(spark, "pay-model")
    return training.infer_salaries(warehouse, as_of.replace(day=1), model_path)


def cluster_role_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster open postings into 12 role profiles, using only skills as features."""
    return training.cluster_role_profiles(
        create_scratch_warehouse(spark, data_dir)
    ).select("job_id", "skill_count", "cluster_id", "squared_distance")

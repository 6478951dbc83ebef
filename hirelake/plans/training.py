"""Jobs that train, save, apply and evaluate models on warehouse data.

Models are trained on postings before a cutoff date and evaluated on later ones, to match production
use. Predictions come from the reloaded model, so the metrics describe the saved artifact.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.models import pay, role_profiles, title_family
from hirelake.operators.demand import get_open_skill_lists
from hirelake.scale.partitions import spread
from hirelake.session import checkpoint
from hirelake.sources.tables import (
    COMPANIES,
    JOB_POSTINGS,
    JOB_SKILLS,
    Table,
    create_empty_df,
)
from hirelake.sources.warehouse import Replace, Warehouse

PREDICTED_FAMILIES = Table(
    "predicted_families",
    "job_id string, stored_family string, predicted_family string, confidence double",
)
FAMILY_MODEL_ACCURACY = Table(
    "family_model_accuracy", "title_family string, postings bigint, accuracy double"
)
INFERRED_SALARIES = Table(
    "inferred_salaries",
    "job_id string, salary_min double, salary_currency string, salary_source string",
)
PAY_MODEL_ERRORS = Table(
    "pay_model_errors",
    "currency string, postings bigint, median_error double, p90_error double",
)
ROLE_PROFILES = Table(
    "role_profiles", "cluster_id int, postings bigint, top_skills array<string>"
)


def train_title_family_model(
    warehouse: Warehouse, cutoff_date: date, model_path: str
) -> DataFrame:
    """Train the title family classifier and predict on all real postings outside the training set.

    The model is saved to ``model_path``, which must not exist yet. Per-family accuracy on the
    held-out postings is written to ``family_model_accuracy``. Returns an empty DataFrame if the
    training set is empty.
    """
    postings = spread(warehouse.read(JOB_POSTINGS))
    skills = warehouse.read(JOB_SKILLS)
    train_df, test_df = _train_test_split(
        title_family.examples(postings, skills, cutoff_date)
    )
    if train_df.isEmpty():
        return PREDICTED_FAMILIES.empty(warehouse.spark)
    model = _save_and_reload(title_family.fit(train_df), model_path)
    predictions = checkpoint(title_family.predict(model, test_df))
    warehouse.publish(
        Replace(PREDICTED_FAMILIES, predictions),
        Replace(
            FAMILY_MODEL_ACCURACY, title_family.compute_accuracy_per_family(predictions)
        ),
    )
    return predictions


def infer_salaries(
    warehouse: Warehouse, cutoff_date: date, model_path: str
) -> DataFrame:
    """Predict the minimum salary of all real postings outside the training set.

    The model is saved to ``model_path``, which must not exist yet. Predictions for postings with no
    minimum salary are written to ``inferred_salaries``, and error metrics for the rest to
    ``pay_model_errors``. Returns an empty DataFrame if the training set is empty.
    """
    source_dfs = map(warehouse.read, (JOB_POSTINGS, JOB_SKILLS, COMPANIES))
    train_df, test_df = _train_test_split(pay.examples(*source_dfs, cutoff_date))
    if train_df.isEmpty():
        return create_empty_df(
            warehouse.spark,
            "job_id string, posted_salary_min int, inferred_salary_min double",
        )
    predictions = checkpoint(
        pay.predict(_save_and_reload(pay.fit(train_df), model_path), test_df)
    )
    imputed_df = predictions.filter(F.zeroifnull("posted_salary_min") <= 0).withColumns(
        {"salary_min": F.col("inferred_salary_min"), "salary_source": F.lit("inferred")}
    )
    warehouse.publish(
        Replace(INFERRED_SALARIES, imputed_df),
        Replace(PAY_MODEL_ERRORS, pay.compute_relative_errors(predictions)),
    )
    return predictions.drop("salary_currency")


def cluster_role_profiles(warehouse: Warehouse, num_clusters: int = 12) -> DataFrame:
    """Cluster open postings by their skills and write cluster summaries to ``role_profiles``."""
    skill_lists = checkpoint(
        get_open_skill_lists(warehouse.read(JOB_POSTINGS), warehouse.read(JOB_SKILLS))
    )
    assignments = checkpoint(role_profiles.assign_profiles(skill_lists, num_clusters))
    skill_counts = checkpoint(role_profiles.count_cluster_skills(assignments))
    warehouse.publish(
        Replace(ROLE_PROFILES, role_profiles.describe_profiles(skill_counts))
    )
    return role_profiles.compute_centroid_distances(assignments, skill_counts)


def _train_test_split(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    examples = checkpoint(examples)
    return examples.filter("is_training"), examples.filter("NOT is_training")


def _save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    model.save(path)
    return PipelineModel.load(path)

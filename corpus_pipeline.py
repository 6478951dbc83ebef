"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written as Parquet to shared
storage and read back as the next stage's ``docs``, so losing an executor recomputes at most part
of one stage. All stages except the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.bpe import Vocabulary
from hirelake.llm.language import predict_language, train_language_model
from hirelake.llm.near_dedup import drop_near_duplicates
from hirelake.llm.packing import pack_documents
from hirelake.llm.quality import drop_low_quality_documents
from hirelake.llm.queries import read_table
from hirelake.llm.secret_scan import redact_documents
from hirelake.session import trigger_context_cleanup, new_scratch_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_cleanup(work: Stage) -> Stage:
    """Wrap a stage to first release the previous stage's plans, broadcasts and shuffle files.

    This is safe because the previous stage's output has already been written.
    """

    @wraps(work)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        trigger_context_cleanup(spark)
        return work(spark, docs, sf_dir)

    return wrapper


@_with_cleanup
def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and outliers within their language and source.

    Null and empty texts are dropped, and long texts are scored without truncation. Duplicate rows
    and rows with equal distances are kept or dropped together. Extra columns are preserved, and
    empty input gives empty output.
    """
    return drop_low_quality_documents(docs)


@_with_cleanup
def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents not confidently identified as one of the corpus's labelled languages.

    Texts that are null, contain no letters or tie between languages are dropped. Rows with a null
    ``lang`` are classified like any other, and duplicate rows get the same result. Extra columns
    are preserved, and empty input gives empty output.
    """
    return docs.filter(predict_language("text", train_language_model(docs))["accepted"])


@_with_cleanup
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked by 80% five-word shingle similarity.

    Duplicate rows are kept once, and null ids sort last. Null texts and texts without words never
    match and are all kept. Extra columns are preserved, and empty input gives empty output.
    """
    return drop_near_duplicates(docs)


@_with_cleanup
def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``.

    All rows are kept, including duplicates, and a null text has a null length. Texts are scanned
    without truncation. Extra columns are preserved, and empty input gives empty output.
    """
    return redact_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


@_with_cleanup
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 1024-token sequences, returning one row per segment with its ids.

    A null or empty text becomes a single separator token, a long text spans multiple sequences,
    and duplicate rows are each packed. Extra columns are dropped, and empty input gives empty
    output.
    """
    return pack_documents(docs, Vocabulary.load())


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents.parquet`` in ``sf_dir`` and return the packed segments.

    Null and empty texts are dropped in the first stage, and duplicate rows in the third. See each
    stage's operator for how it handles edge cases. Extra columns are preserved until packing, and
    empty input gives empty output.
    """
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs

"""Read and write the landing folder, where fetched board responses are staged for loading.

Each response is a row of ``feed_responses``: the JSON or RSS body and the request parameters.
Responses are batched into Parquet files, because a file per response would mean billions of small
files. Use ``land_response_files`` for crawlers that do write one file per response.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.sources.folders import Folder
from hirelake.sources.tables import FEED_RESPONSES


def land_responses(responses: DataFrame, landing_path: str) -> None:
    """Write responses to the landing folder atomically, as a single delivery."""
    folder = Folder(responses.sparkSession, landing_path)
    delivery_name = f"delivery-{uuid.uuid4().hex}"
    # Readers ignore names that start with an underscore. Sorting enables data skipping by board.
    sorted_responses = responses.to(FEED_RESPONSES.schema).sortWithinPartitions("board")
    sorted_responses.write.parquet(f"{folder.path}/_{delivery_name}")
    folder.reveal(f"_{delivery_name}", delivery_name)


def read_responses(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read all responses in the landing folder."""
    return spark.read.schema(FEED_RESPONSES.ddl).parquet(
        landing_path, recursiveFileLookup=True
    )


def stream_responses(spark: SparkSession, landing_path: str) -> DataFrame:
    """Stream responses from the landing folder, reading each file once."""
    return FEED_RESPONSES.stream(spark, landing_path)


def land_response_files(
    spark: SparkSession, source_path: str, landing_path: str
) -> DataFrame:
    """Land response bodies saved one per file, and return the quarantined files.

    Files with invalid paths are stored with their ``path``, ``body`` and ``reason`` under
    ``_quarantine`` in the landing folder, which loads ignore.
    """
    files = read_response_files(spark, source_path)
    quarantine_path = (
        f"{landing_path.rstrip('/')}/_quarantine/delivery-{uuid.uuid4().hex}"
    )
    files.filter(F.isnotnull("reason")).write.parquet(quarantine_path)
    land_responses(files.filter(F.isnull("reason")), landing_path)
    return spark.read.schema(files.schema).parquet(quarantine_path)


def read_response_files(spark: SparkSession, source_path: str) -> DataFrame:
    """Read response bodies saved one per file, as ``board=adzuna/run_id=7/country=gb/1234.json``.

    The file name is the response id and the modification time is the fetch time. The ``country``,
    ``search_text`` and ``search_location`` folders are optional, and their values are URL-encoded.
    Each file produces a row with its ``path``, plus a ``reason`` if the path lacks a valid board,
    run id or response id.
    """
    files = spark.read.load(source_path, format="binaryFile", recursiveFileLookup=True)

    def extract_from_path(pattern: str):
        return F.nullif(F.regexp_extract("path", pattern, 1), F.lit(""))

    def extract_request_field(name: str):
        return F.try_url_decode(extract_from_path(f".*/{name}=([^/]*)/")).alias(name)

    reason = (
        F.when(F.isnull("board"), "no board folder")
        .when(F.isnull("run_id"), "no numbered run folder")
        .when(F.isnull("response_id"), "file name is not a number")
    )
    return files.select(
        "path",
        extract_from_path(r"/(\d+)\.\w+$").try_cast("bigint").alias("response_id"),
        extract_request_field("run_id").try_cast("bigint").alias("run_id"),
        *map(
            extract_request_field,
            ("board", "country", "search_text", "search_location"),
        ),
        F.col("modificationTime").alias("fetched_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    ).withColumn("reason", reason)

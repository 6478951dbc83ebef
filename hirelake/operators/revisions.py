"""Build each posting's version history (SCD Type 2) from the records fetched from its board.

Changes are detected by hashing each tracked column, which avoids sorting full descriptions. Records
are ordered across range partitions, so a frequently fetched posting does not skew a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.duplicates import SOURCE_KEY
from hirelake.scale.joins import join_group_aggregates
from hirelake.scale.ranking import top_n_per_group, with_lag, with_running_total

TRACKED_COLUMNS = (
    "company_name",
    "description_raw",
    "location_city",
    "posted_at",
    "salary_max",
    "salary_min",
    "title_raw",
)
FETCH_ORDER = ("fetched_at", "arrival")
_DIGEST_BYTES = 16


def hash_tracked_columns() -> Column:
    """Return the ``digests`` array: one hash per tracked column, in order. Nulls stay null."""
    values = (
        F.unix_micros(name) if name == "posted_at" else F.col(name)
        for name in TRACKED_COLUMNS
    )
    digests = (F.unhex(F.sha2(value.cast("string"), 256)) for value in values)
    return F.array(
        *(F.substring(digest, 1, _DIGEST_BYTES) for digest in digests)
    ).alias("digests")


def build_sightings(records: DataFrame) -> DataFrame:
    """Project records to their source key, fetch order and ``digests``, and deduplicate them."""
    return records.select(*SOURCE_KEY, *FETCH_ORDER, hash_tracked_columns()).distinct()


def build_versions(sightings: DataFrame) -> DataFrame:
    """Split each posting's sightings, in fetch order, into versions when a tracked column changes.

    ``version`` starts at 1. Each version is valid from its first sighting until the next version
    starts; the current one is open-ended. Reverting to earlier values creates a new version.
    ``changed_columns`` lists the columns that differ from the previous version.
    """
    is_new_version = ~F.equal_null("digests", "before")
    lagged = with_lag(sightings, "before", "digests", FETCH_ORDER, SOURCE_KEY)
    versioned = with_running_total(
        lagged, "own", is_new_version.cast("int"), FETCH_ORDER, SOURCE_KEY
    )

    # Also emit each version's first sighting to the previous version, to set its ``valid_to``.
    own_version = F.col("own").cast("int")
    is_own_version = F.col("own") == F.col("version")
    target_versions = F.when(
        is_new_version & (own_version > 1), F.array(own_version, own_version - 1)
    ).otherwise(F.array(own_version))
    changed_columns = (
        F.when(
            (own_version > 1)
            & ~F.equal_null(F.get("digests", index), F.get("before", index)),
            name,
        )
        for index, name in enumerate(TRACKED_COLUMNS)
    )
    version_start = F.struct(
        F.col("arrival").alias("first_arrival"),
        F.col("fetched_at").alias("valid_from"),
        F.array_compact(F.array(*changed_columns)).alias("changed_columns"),
        "digests",
    )
    return (
        versioned.withColumn("version", F.explode(target_versions))
        .groupBy(*SOURCE_KEY, "version")
        .agg(
            F.any_value(
                F.when(is_own_version & is_new_version, version_start), True
            ).alias("opening"),
            F.min(F.when(~is_own_version, F.col("fetched_at"))).alias("valid_to"),
            F.count_if(is_own_version).alias("sightings"),
        )
        .select(*SOURCE_KEY, "version", "opening.*", "valid_to", "sightings")
    )


def with_tracked_values(versions: DataFrame, records: DataFrame) -> DataFrame:
    """Add the tracked columns to each version from any of its posting's records with equal digests."""
    join_keys = [*SOURCE_KEY, "digests"]
    hashed = records.select(*SOURCE_KEY, *TRACKED_COLUMNS, hash_tracked_columns())
    deduplicated = top_n_per_group(hashed, join_keys, ["source_id"], 1).drop("rank")
    return join_group_aggregates(versions, deduplicated, join_keys).drop("digests")

"""Detect duplicate postings by source id or content hash."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.basics import composite_key
from hirelake.functions.dates import utc_date
from hirelake.functions.text import null_to_empty
from hirelake.functions.titles import clean_title
from hirelake.operators.employers import match_companies, normalize_company_name
from hirelake.scale import joins
from hirelake.scale.claims import deduplicate_by_either_key
from hirelake.scale.joins import (
    broadcast_if_small,
    join_group_aggregates,
    prefilter_with_pushdown,
)
from hirelake.session import checkpoint, checkpoint_with_count

SOURCE_KEY = ("source_platform", "source_id")
LOOKUP_KEY = "lookup_key"

# Placeholders used in the content hash when the company or date is null.
DEFAULT_COMPANY = "unknown"
DEFAULT_DATE = "2026-01-01"

REJECTED = "rejected"
SKIPPED_ID = "skipped_id"
SKIPPED_CONTENT = "skipped_content"
INSERTED = "inserted"
OUTCOMES = (REJECTED, SKIPPED_ID, SKIPPED_CONTENT, INSERTED)

# Raw columns needed to compute the content hash.
_CONTENT_COLUMNS = (
    "company_name",
    "company_domain",
    "title_raw",
    "location_city",
    "posted_at",
)


def _content_key_parts(title: Column) -> tuple[Column, Column, Column]:
    return (
        F.lower(title),
        F.lower(null_to_empty("location_city")),
        F.coalesce(utc_date("posted_at").cast("string"), F.lit(DEFAULT_DATE)),
    )


def content_hash(title: Column) -> Column:
    """Return the SHA-256 hash of a row's company, cleaned ``title``, city and posting date."""
    company = F.coalesce("company_id", F.lit(DEFAULT_COMPANY))
    return F.sha2(F.concat_ws("|", company, *_content_key_parts(title)), 256)


def job_opening_key() -> Column:
    """Return the dedup key used before company resolution: employer, title, city and date."""
    employer = normalize_company_name(null_to_empty("company_name"))
    return composite_key(employer, *_content_key_parts(clean_title("title_raw")))


def fingerprint_postings(matched: DataFrame) -> DataFrame:
    """Add a ``content_hash`` of company, title, city and date, or null if the title is null.

    Platform, source id, description and salary are excluded so that the same opening has the same
    hash on every job board.
    """
    digest = content_hash(clean_title("title_raw"))
    return matched.withColumn("content_hash", F.when(F.isnotnull("title_raw"), digest))


def _build_lookup_keys() -> dict[str, Column]:
    """Map each match column to its register lookup key. A key is null if any part is null."""
    platform, source_id = SOURCE_KEY
    return {
        "job_with_id": F.concat(F.length(platform), F.lit(":"), platform, source_id),
        "job_with_content": F.concat(F.lit("#"), "content_hash"),
    }


def build_register_entries(postings: DataFrame) -> DataFrame:
    """Build one register entry per ``lookup_key``, with the smallest matching ``job_id``.

    Source id entries also store the source key and content hash. Postings with the same hash share
    one content entry, so a heavily duplicated opening does not skew its bucket.
    """
    keys = F.posexplode(F.array(*_build_lookup_keys().values())).alias(
        "by_content", LOOKUP_KEY
    )
    is_id_key = F.col("by_content") == 0
    id_aggs = (
        F.min(F.when(is_id_key, F.col(name))).alias(name)
        for name in (*SOURCE_KEY, "content_hash")
    )
    return (
        postings.select("job_id", *SOURCE_KEY, "content_hash", keys)
        .filter(F.isnotnull(LOOKUP_KEY))
        .groupBy(LOOKUP_KEY)
        .agg(F.min("job_id").alias("job_id"), *id_aggs)
    )


def find_register_entries(
    batch: DataFrame, row_count: int, register: DataFrame
) -> DataFrame:
    """Return the ``lookup_key`` and ``job_id`` of the register entries that may match a batch.

    The strategy depends on ``row_count``. A single poll pushes its keys down to prune buckets and
    row groups, a backlog broadcasts them to a scan, and larger batches deduplicate them and shuffle
    them to the register's buckets. All return the same entries, and none shuffles a bucketed
    register.
    """
    batch_keys = batch.select(
        F.explode(F.array(*_build_lookup_keys().values())).alias(LOOKUP_KEY)
    )
    if 2 * row_count <= joins.MAX_BROADCAST_KEYS:
        entries = prefilter_with_pushdown(
            register, batch_keys, LOOKUP_KEY, 2 * row_count
        )
    else:
        # Deduplicating on the key alone would force the register to match that partitioning.
        distinct_keys = batch_keys.select(LOOKUP_KEY, F.length(LOOKUP_KEY)).distinct()
        entries = register.join(distinct_keys, LOOKUP_KEY, "left_semi")
    return entries.groupBy(LOOKUP_KEY).agg(F.min("job_id").alias("job_id"))


def flag_existing_records(fingerprinted: DataFrame, register: DataFrame) -> DataFrame:
    """Add ``job_with_id`` and ``job_with_content``, the ids of any matching stored postings.

    ``register`` holds the output of ``build_register_entries`` and is read once. Matches are
    counted before the join to the batch, so a hot id with no match is not shuffled to one task.
    """
    return _join_register_matches(*checkpoint_with_count(fingerprinted), register)


def _join_register_matches(
    batch: DataFrame, row_count: int, register: DataFrame
) -> DataFrame:
    matches = broadcast_if_small(
        *checkpoint_with_count(find_register_entries(batch, row_count, register))
    )
    for name, key in _build_lookup_keys().items():
        keyed = batch.withColumn(LOOKUP_KEY, key)
        lookup = matches.toDF(LOOKUP_KEY, name)
        batch = join_group_aggregates(keyed, lookup, [LOOKUP_KEY], "left")
    return batch.drop(LOOKUP_KEY)


def fingerprint_records(raw: DataFrame, companies: DataFrame, *keep: str) -> DataFrame:
    """Return distinct records with their ``arrival``, company match, hash and ``keep`` columns."""
    records = raw.select(
        *dict.fromkeys(["arrival", *_CONTENT_COLUMNS, *keep])
    ).distinct()
    return fingerprint_postings(match_companies(records, companies))


def match_existing_records(
    raw: DataFrame, companies: DataFrame, register: DataFrame
) -> DataFrame:
    """Return each distinct record's ``status`` and the ``job_id`` it duplicates, if any."""
    records = fingerprint_records(raw, companies, *SOURCE_KEY)
    return flag_existing_records(
        records.select("arrival", *SOURCE_KEY, "content_hash"), register
    ).select(
        "arrival",
        F.when(F.isnotnull("job_with_id"), "known_id")
        .when(F.isnotnull("job_with_content"), "known_content")
        .otherwise("new")
        .alias("status"),
        F.coalesce("job_with_id", "job_with_content").alias("job_id"),
    )


def _with_retained_arrival(
    records: DataFrame, retained: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add the ``arrival`` of the retained record with the same ``key`` as ``output_col``."""
    return join_group_aggregates(
        records, retained.select(key, F.col("arrival").alias(output_col)), [key], "left"
    )


def dedupe_batch(raw: DataFrame) -> DataFrame:
    """Label the duplicates within a batch, matching on either source id or content.

    In arrival order, a record is ``kept`` unless it matches an earlier kept record, in which case
    it is ``same_id`` or ``same_content`` and ``kept_arrival`` identifies that record. Records with
    a null source key or title are dropped.
    """
    records = checkpoint(
        raw.dropna(subset=[*SOURCE_KEY, "title_raw"])
        .select(
            "arrival",
            composite_key(*SOURCE_KEY).alias("id"),
            job_opening_key().alias("content"),
        )
        .distinct()
    )
    retained = deduplicate_by_either_key(records, "arrival", "id", "content")
    records = _with_retained_arrival(records, retained, "id", "id_holder")
    records = _with_retained_arrival(records, retained, "content", "content_holder")
    arrival = F.col("arrival")
    id_match_arrival = F.col("id_holder")
    return records.select(
        arrival,
        F.when(id_match_arrival == arrival, "kept")
        .when(id_match_arrival < arrival, "same_id")
        .otherwise("same_content")
        .alias("outcome"),
        F.when(id_match_arrival <= arrival, id_match_arrival)
        .otherwise(F.col("content_holder"))
        .alias("kept_arrival"),
    )


def prepare_load_batch(
    validated: DataFrame, companies: DataFrame, keep: Sequence[str] = ()
) -> tuple[DataFrame, int]:
    """Checkpoint the columns needed to assign load outcomes, and return the batch and row count.

    There is one row per arrival, with its company match, its ``content_hash`` and the ``keep``
    columns. Descriptions are not needed and are excluded to avoid shuffling them.
    """
    columns = list(
        dict.fromkeys(["arrival", *SOURCE_KEY, "company_name", "accepted", *keep])
    )
    records = fingerprint_records(validated, companies, *columns)
    return checkpoint_with_count(
        records.select(*columns, "matched_by", "company_id", "content_hash")
    )


def assign_load_outcomes(
    batch: DataFrame, count: int, register: DataFrame
) -> DataFrame:
    """Assign one of ``OUTCOMES`` to each ``prepare_load_batch`` row, as if inserted in order."""
    flagged = _join_register_matches(batch, count, register)
    records = checkpoint(flagged.withColumn("_id", _build_lookup_keys()["job_with_id"]))

    new_records = records.filter(
        "accepted AND job_with_id IS NULL AND job_with_content IS NULL"
    )
    retained = broadcast_if_small(
        deduplicate_by_either_key(new_records, "arrival", "_id", "content_hash"), count
    )
    arrival = F.col("arrival")
    id_match_arrival = F.col("_id_holder")
    outcome = (
        F.when(~F.col("accepted"), REJECTED)
        .when(F.isnotnull("job_with_id") | (id_match_arrival < arrival), SKIPPED_ID)
        .when(id_match_arrival == arrival, INSERTED)
        .otherwise(SKIPPED_CONTENT)
    )
    return _with_retained_arrival(records, retained, "_id", "_id_holder").select(
        *batch.columns, outcome.alias("outcome")
    )

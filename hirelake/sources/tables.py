"""Explicit schemas and storage layouts for the core tables. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelake.functions.dates import month_start
from hirelake.sources.folders import Folder

# Date partition values. None represents the null partition.
Partitions = Collection[date | None]

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Updates rewrite whole monthly partitions of mostly text, which zstd compresses better than Snappy.
_FILE_OPTIONS = {"compression": "zstd"}
# Keep row groups small enough for a 1 MB Bloom filter. Adaptive sizing shrinks it for small files.
_LOOKUP_WRITE_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.candidates.number": 8,
}
# By default, a file stream silently skips files over a week older than the newest it has seen.
_UNLIMITED_FILE_AGE = "1000000d"


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    ``partition`` is the date partition column. It is part of the schema unless ``derive_partition``
    computes it. An upsert replaces existing rows with the same ``key``. Files are sorted by the
    ``looked_up_by`` column and have Bloom filters on it, so a point lookup skips all but one or two
    row groups. ``varied`` lists high-cardinality columns, for which dictionary encoding is disabled
    to save write time.
    """

    name: str
    ddl: str
    partition: str | None = None
    derive_partition: Callable[[], Column] | None = None
    key: tuple[str, ...] = ()
    looked_up_by: str | None = None
    varied: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def partition_value(self) -> Column:
        return (
            self.derive_partition() if self.derive_partition else F.col(self.partition)
        )

    def placed(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the storage schema, deriving the partition column if it is missing."""
        schema = self._stored_schema
        return self._with_partition(df).selectExpr(*schema.names).to(schema)

    def partitions_of(self, df: DataFrame) -> list[date | None]:
        """Return the distinct partition values in ``df``."""
        partitions_df = self._with_partition(df).agg(
            F.collect_set(F.struct(self.partition))
        )
        return [value for (value,) in partitions_df.first()[0]]

    def within(self, partitions: Partitions) -> Column:
        """Return a predicate matching rows in the given partitions. It never evaluates to null."""
        column = F.col(self.partition)
        is_listed = column.isNotNull() & column.isin(sorted(set(partitions) - {None}))
        return is_listed | column.isNull() if None in partitions else is_listed

    def outside(self, folders: Sequence[str], partitions: Partitions) -> list[str]:
        """Return the folders that do not belong to any of the given partitions."""
        suffixes = tuple(f"={value or _NULL_PARTITION}" for value in partitions)
        return [folder for folder in folders if not folder.endswith(suffixes)]

    def save(
        self,
        df: DataFrame,
        root: str,
        write_dir: str,
        retained: Sequence[str],
        rebalance: bool,
    ) -> list[str]:
        """Write ``df`` and return the new folders, to be read along with the ``retained`` ones.

        Rebalancing writes a small partition as one file and splits a large one across tasks.
        """
        df = self.placed(df)
        path = f"{root}/{self.name}/{write_dir}"
        partition_cols = [self.partition] if self.partition else []
        if partition_cols and rebalance:
            df = df.hint("rebalance", *partition_cols)
        if self.looked_up_by:
            df = df.sortWithinPartitions(*partition_cols, self.looked_up_by)
        df.write.options(**self._write_options()).parquet(
            path, partitionBy=partition_cols or None
        )
        if not partition_cols:
            return [write_dir]
        entries = Folder(df.sparkSession, path).names()
        return [f"{write_dir}/{name}" for name in entries if "=" in name]

    def load(self, spark: SparkSession, root: str, folders: Sequence[str]) -> DataFrame:
        """Read the folders as one DataFrame, including the partition and ``write`` columns."""
        ddl = f"{self._stored_ddl}, write string"
        base_path = f"{root}/{self.name}"
        if not folders:
            return create_empty_df(spark, ddl)
        reader = spark.read.schema(ddl).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders))

    def path_in(self, folder: str) -> str:
        """Return the path of this table's Parquet export, which may be a file or a directory."""
        return f"{folder.rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read this table from a folder of Parquet exports."""
        return spark.read.schema(self.ddl).parquet(self.path_in(folder))

    def stream(self, spark: SparkSession, path: str, **options: object) -> DataFrame:
        """Stream this table's Parquet files from ``path``, reading each once regardless of age."""
        reader = spark.readStream.schema(self.ddl).options(
            maxFileAge=_UNLIMITED_FILE_AGE, **options
        )
        return reader.parquet(path, recursiveFileLookup=True)

    def empty(self, spark: SparkSession) -> DataFrame:
        return create_empty_df(spark, self.ddl)

    @property
    def _stored_ddl(self) -> str:
        return (
            f"{self.ddl}, {self.partition} date" if self.derive_partition else self.ddl
        )

    @cached_property
    def _stored_schema(self) -> StructType:
        return StructType.fromDDL(self._stored_ddl)

    def _write_options(self) -> dict[str, object]:
        encoding_options = {
            f"parquet.enable.dictionary#{column}": False for column in self.varied
        }
        if not self.looked_up_by:
            return _FILE_OPTIONS | encoding_options
        bloom_options = {f"parquet.bloom.filter.enabled#{self.looked_up_by}": True}
        return _FILE_OPTIONS | encoding_options | _LOOKUP_WRITE_OPTIONS | bloom_options

    def _with_partition(self, df: DataFrame) -> DataFrame:
        if not self.derive_partition or self.partition in df.columns:
            return df
        return df.withColumn(self.partition, self.derive_partition())


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    ddl = schema if isinstance(schema, str) else schema.toDDL()
    return spark.sql(
        f"SELECT blank.* FROM (SELECT CAST(NULL AS STRUCT<{ddl}>) AS blank) LIMIT 0"
    )


def _posted_month() -> Column:
    return month_start("posted_at")


FEED_RESPONSES = Table(
    "feed_responses",
    """response_id bigint, run_id bigint, board string, country string, search_text string,
    search_location string, fetched_at timestamp, body string""",
)
RAW_POSTINGS = Table(
    "raw_postings",
    """arrival bigint, source_id string, source_platform string, source_url string,
    title_raw string, company_name string, company_domain string, location_raw string,
    location_city string, location_country string, work_modality string, employment_type string,
    seniority_level string, description_raw string, salary_min int, salary_max int,
    salary_currency string, salary_source string, posted_at timestamp, fetched_at timestamp""",
)
JOB_POSTINGS = Table(
    "job_postings",
    """job_id string, source_id string, source_platform string, source_url string,
    title_raw string, title_normalized string, title_family string, company_id string,
    location_raw string, location_city string, location_country string, location_region string,
    work_modality string, employment_type string, seniority_level string, description_raw string,
    description_cleaned string, salary_min int, salary_max int, salary_currency string,
    salary_source string, posted_at timestamp, ingested_at timestamp, last_seen_at timestamp,
    is_active boolean, is_deduplicated boolean, content_hash string, dataset_version string""",
    partition="posted_month",
    derive_partition=_posted_month,
    looked_up_by="job_id",
    varied=(
        "job_id",
        "source_id",
        "source_url",
        "description_raw",
        "description_cleaned",
        "posted_at",
        "content_hash",
    ),
)
# Partitioned by the posting's month, so writes must include its ``posted_at`` or ``posted_month``.
JOB_SKILLS = Table(
    "job_skills",
    """job_id string, skill_name string, skill_category string, skill_raw string,
    is_required boolean, extraction_method string, confidence_score double""",
    partition="posted_month",
    derive_partition=_posted_month,
    looked_up_by="job_id",
)
ARCHIVED_POSTINGS = replace(JOB_POSTINGS, name="archived_postings")
ARCHIVED_SKILLS = replace(JOB_SKILLS, name="archived_skills")
COMPANIES = Table(
    "companies",
    """company_id string, company_name string, company_aliases array<string>, domain string,
    industry string, company_stage string, employee_count_range string, hq_country string,
    crunchbase_id string, created_at timestamp, updated_at timestamp""",
    looked_up_by="company_id",
)
SKILL_TRENDS = Table(
    "skill_trends",
    """trend_id string, skill_name string, title_family string, location_country string,
    period date, window_days int, posting_count bigint, posting_share double, mom_change double,
    yoy_change double, computed_at timestamp""",
    partition="period",
)
COMPANY_SIGNALS = Table(
    "company_signals",
    """company_id string, period date, window_days int, total_postings bigint,
    active_postings bigint, hiring_velocity_score double, top_skills array<string>,
    top_roles array<string>, median_salary_min int, median_salary_max int,
    computed_at timestamp""",
    partition="period",
)
# Maps each rollup to a table of the latest period's rows per group. ``key`` is the grouping key.
LATEST_ROW_TABLES = {
    SKILL_TRENDS: Table(
        "latest_skill_trends",
        SKILL_TRENDS.ddl,
        key=("title_family", "location_country", "window_days"),
    ),
    COMPANY_SIGNALS: Table(
        "latest_company_signals",
        COMPANY_SIGNALS.ddl,
        key=("company_id", "window_days"),
        looked_up_by="company_id",
    ),
}
CLASSIFIER_REPLIES = Table(
    "classifier_replies",
    "batch_id bigint, answered_at timestamp, job_ids array<string>, reply string",
)
CURATED_COMPANIES = Table(
    "curated_companies",
    """list_rank bigint, company_name string, domain string, industry string,
    company_stage string, employee_count_range string, hq_country string""",
)
SKILL_ALIASES = Table(
    "skill_aliases",
    "alias_rank bigint, skill_name string, skill_category string, alias string",
)
TITLE_RULES = Table(
    "title_rules", "rule_rank bigint, title_family string, keyword string"
)
COUNTRY_HINTS = Table(
    "country_hints", "hint_rank bigint, board string, hint string, country string"
)

RULE_TABLES = (SKILL_ALIASES, TITLE_RULES, COUNTRY_HINTS)
MANUALLY_MAINTAINED_TABLES = (CURATED_COMPANIES, *RULE_TABLES)
CORE_TABLES = (
    FEED_RESPONSES,
    RAW_POSTINGS,
    JOB_POSTINGS,
    JOB_SKILLS,
    COMPANIES,
    SKILL_TRENDS,
    COMPANY_SIGNALS,
    CLASSIFIER_REPLIES,
    *MANUALLY_MAINTAINED_TABLES,
)

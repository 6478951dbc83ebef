"""Spark session setup and helpers for storing intermediate results in a shared directory."""

from __future__ import annotations

import gc
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# These settings affect only performance and resource usage, not results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # INT96, the default, has no column statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state is never evicted, so the state store must be able to grow beyond memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # One load generates more classes than the default codegen cache holds, and streams repeat it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds classes to its session, and isolation makes the compiler look up classes remotely.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_spark(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``conf``."""
    builder = SparkSession.builder.appName("hirelake").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that is accessible to all executors and survives executor loss.

    On a cluster it must be set in ``spark.checkpoint.dir``. Only local sessions fall back to a
    temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="hirelake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, *aggregates: Column) -> tuple:
    """Return the checkpointed DataFrame followed by its aggregate values, all from one job.

    The aggregates are observed in the job's final stage, where Spark counts a retried task once.
    """
    observation = Observation()
    aliased_aggs = (
        aggregate.alias(f"_{index}") for index, aggregate in enumerate(aggregates)
    )
    return checkpoint(df.observe(observation, *aliased_aggs)), *observation.get.values()


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the checkpointed DataFrame and its row count, without a separate count job."""
    return checkpoint_with_metrics(df, F.count(F.lit(1)))


def materialize_on_driver(small_df: DataFrame) -> DataFrame:
    """Collect a DataFrame of bounded size to the driver so that later reads trigger no job."""
    return small_df.sparkSession.createDataFrame(small_df.toArrow(), small_df.schema)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], object]]
) -> list:
    """Run independent steps concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def trigger_context_cleanup(spark: SparkSession) -> None:
    """Trigger cleanup of broadcasts and shuffle files that no DataFrame references any more.

    Spark's ContextCleaner detects them only after a garbage collection, which it requests every
    30 minutes.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with each task, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

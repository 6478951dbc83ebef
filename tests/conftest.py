from __future__ import annotations

import os
import shutil
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from hirelake.plans.importing import import_warehouse
from hirelake.session import get_spark
from hirelake.sources.tables import Table
from hirelake.sources.warehouse import Warehouse


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = get_spark(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def imported_once(spark, data_dir, tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("imported")
    import_warehouse(spark, data_dir, str(root))
    return root


@pytest.fixture
def imported(spark, imported_once, tmp_path) -> Warehouse:
    """Return an isolated, per-test copy of the warehouse imported from the test data."""
    return Warehouse(spark, str(shutil.copytree(imported_once, tmp_path / "imported")))


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides Spark session config for the duration of a test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def executed_plans(spark, monkeypatch) -> list[str]:
    """Capture the query plans of the test's checkpoints, writes and actions, in execution order."""
    plans = []

    def patch_action(cls: type, action: str) -> None:
        original_action = getattr(cls, action)

        def record_plan(self, *args, **kwargs):
            df = self._df if cls is DataFrameWriter else self
            execution = df._jdf.queryExecution()
            plans.append(
                spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
            )
            return original_action(self, *args, **kwargs)

        monkeypatch.setattr(cls, action, record_plan)

    for action in ("checkpoint", "collect", "count", "isEmpty", "toArrow"):
        patch_action(type(spark.range(0)), action)
    for action in ("parquet", "saveAsTable"):
        patch_action(DataFrameWriter, action)
    return plans


@pytest.fixture
def rows_shuffled(spark, monkeypatch):
    """Return a function counting rows with a given column shuffled by checkpoints and writes."""
    recorded_dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = DataFrameWriter.parquet

    def record_checkpoint(df):
        recorded_dfs.append(df)
        return original_checkpoint(df)

    def record_write(writer, *args, **kwargs):
        # A write does not expose its metrics, so compute the DataFrame again to capture them.
        record_checkpoint(writer._df)
        return original_write(writer, *args, **kwargs)

    def count_shuffled(plan, column: str) -> int:
        if plan.nodeName() == "AdaptiveSparkPlan":
            return count_shuffled(plan.executedPlan(), column)
        if plan.nodeName().endswith("QueryStage"):
            return count_shuffled(plan.plan(), column)
        children = plan.children()
        row_count = sum(
            count_shuffled(children.apply(i), column) for i in range(children.size())
        )
        if plan.nodeName() == "Exchange" and column in plan.schema().fieldNames():
            row_count += plan.metrics().apply("shuffleRecordsWritten").value()
        return row_count

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return lambda column: sum(
        count_shuffled(df._jdf.queryExecution().executedPlan(), column)
        for df in recorded_dfs
    )


@pytest.fixture
def stopped_after_writing(monkeypatch):
    """Return a context manager that fails a job after it writes a table, before the commit."""

    @contextmanager
    def inject_failure(table: Table):
        original_write = Warehouse._write

        def write_then_fail(warehouse, change):
            folders = original_write(warehouse, change)
            if change.table is table:
                raise InterruptedError("stopped on purpose")
            return folders

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(Warehouse, "_write", write_then_fail)
            yield

    return inject_failure

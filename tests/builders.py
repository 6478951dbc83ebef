"""Builders for small test tables. All names, text and IDs are synthetic."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hirelake.sources.table_sets import ParquetExports
from hirelake.sources.tables import CORE_TABLES, Table
from hirelake.sources.warehouse import Replace, Warehouse

NOW = datetime(2026, 3, 31, 12, tzinfo=UTC)
TODAY = NOW.date()


def ago(days: float = 0, **kwargs: float) -> datetime:
    return NOW - timedelta(days, **kwargs)


def _default_row(table_name: str, n: int) -> dict:
    """Return defaults for a table's n-th row, so tests only specify the relevant columns."""
    posting_defaults = {
        "source_platform": "indeed",
        "source_id": f"s{n}",
        "title_raw": f"Role {n}",
        "description_raw": "Some work.",
        "location_country": "US",
        "posted_at": ago(1),
    }
    return {
        "raw_postings": {
            **posting_defaults,
            "arrival": n,
            "company_name": "Acme",
            "fetched_at": NOW,
        },
        "job_postings": {
            **posting_defaults,
            "job_id": f"j{n}",
            "work_modality": "remote",
            "is_active": True,
        },
        "job_skills": {"extraction_method": "rule_based"},
        "companies": {"company_id": f"c{n}", "company_name": f"Company {n}"},
        "company_signals": {"company_id": "c1", "period": TODAY, "window_days": 90},
        "skill_trends": {
            "trend_id": f"t{n}",
            "skill_name": "SQL",
            "period": TODAY,
            "window_days": 30,
        },
        "feed_responses": {"response_id": n, "run_id": 1, "fetched_at": NOW},
        "classifier_replies": {"batch_id": n, "answered_at": NOW},
        "curated_companies": {"list_rank": n},
        "skill_aliases": {"alias_rank": n, "skill_category": "tool"},
        "title_rules": {"rule_rank": n},
        "country_hints": {"hint_rank": n},
    }.get(table_name, {})


def arrow(table: Table, rows: Iterable[dict]) -> pa.Table:
    filled_rows = [
        {**_default_row(table.name, n), **row} for n, row in enumerate(rows, 1)
    ]
    assert set().union(*filled_rows) <= set(table.columns)
    return pa.Table.from_pylist(filled_rows, to_arrow_schema(table.schema))


def make_df(table: Table, rows: Iterable[dict] = ()) -> DataFrame:
    return SparkSession.active().createDataFrame(arrow(table, rows), table.schema)


def make_column_df(data_type: str, items: Iterable) -> DataFrame:
    """Create a DataFrame with the items in a typed ``value`` column, indexed by ``place``."""
    table = Table("items", f"place int, value {data_type}")
    return make_df(
        table, ({"place": index, "value": item} for index, item in enumerate(items))
    )


def exports(folder: Path, **table_rows: Iterable[dict]) -> str:
    """Export every core table to ``folder`` as Parquet. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in CORE_TABLES:
        pq.write_table(
            arrow(table, table_rows.pop(table.name, [])), table.path_in(str(folder))
        )
    assert not table_rows
    return str(folder)


def backdate_files(files: Iterable[Path], days: int = 365) -> None:
    """Backdate file modification times to simulate a restore from an old backup."""
    for file in files:
        mtime = file.stat().st_mtime - timedelta(days).total_seconds()
        os.utime(file, (mtime, mtime))


def make_warehouse(folder: Path, **table_rows: Iterable[dict]) -> Warehouse:
    """Create a warehouse whose first version contains only the given tables."""
    source = ParquetExports(
        SparkSession.active(), exports(folder / "exports", **table_rows)
    )
    warehouse = Warehouse(source.spark, str(folder / "warehouse"))
    warehouse.publish(
        *(Replace(t, source.scan(t)) for t in CORE_TABLES if t.name in table_rows)
    )
    return warehouse


@contextmanager
def unreadable(
    warehouse: Warehouse, *tables: Table, before: str = "~"
) -> Iterator[None]:
    """Temporarily corrupt the tables' files so that any job reading them fails.

    If ``before`` is given, only partitions whose value sorts before it are corrupted.
    """
    original_contents = {
        file: file.read_bytes()
        for table in tables
        for file in Path(warehouse.root, table.name).rglob("*.parquet")
        if file.parent.name.partition("=")[2] < before
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def tags(**skills_by_job: str) -> list[dict]:
    """Build ``job_skills`` rows from space-separated names, e.g. ``tags(j1="SQL Python")``."""
    return [
        {"job_id": job_id, "skill_name": name}
        for job_id, names in skills_by_job.items()
        for name in names.split()
    ]


def aliases(taxonomy: dict[str, list[str]]) -> list[dict]:
    return [
        {"skill_name": name, "alias": alias}
        for name, terms in taxonomy.items()
        for alias in terms
    ]


def title_rules(families: dict[str, str]) -> list[dict]:
    return [
        {"keyword": keyword, "title_family": family}
        for keyword, family in families.items()
    ]


def response(board: str, body: object, **request_fields: object) -> dict:
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {"board": board, "body": text, **request_fields}

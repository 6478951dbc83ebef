"""Test the CLI end to end, from an empty directory to a report."""

import json

import pyarrow.parquet as pq
import pytest

from hirelake.cli import main


def run(*arguments):
    main([*map(str, arguments), "--now", "2026-03-31T12:00"])


def test_ingests_saved_responses_and_writes_report(tmp_path, capsys):
    warehouse_dir = tmp_path / "warehouse"
    landing_dir = tmp_path / "landing"
    lookup_csvs = {
        "skill_aliases": "alias_rank,skill_name,skill_category,alias\n1,SQL,technical,sql\n",
        "title_rules": 'rule_rank,title_family,keyword\n1,Operations," cook"\n',
    }
    for table, csv_text in lookup_csvs.items():
        (tmp_path / f"{table}.csv").write_text(csv_text)
        run("import-list", warehouse_dir, table, tmp_path / f"{table}.csv")
    # Synthetic job board response.
    response_path = tmp_path / "saved/board=remoteok/run_id=1/1.json"
    response_path.parent.mkdir(parents=True)
    job = {"id": 1, "position": "Head Cook", "description": "SQL", "date": "2026-03-30"}
    response_path.write_text(json.dumps([job]))

    run("land", tmp_path / "saved", landing_dir)
    run("ingest", warehouse_dir, landing_dir)
    run(
        "report",
        warehouse_dir,
        "family_skill_briefing",
        "--output",
        tmp_path / "report",
    )

    assert "remoteok" in capsys.readouterr().out
    (row,) = pq.read_table(tmp_path / "report").to_pylist()
    assert (row["title_family"], row["skill_name"], row["posting_share_pct"]) == (
        "Operations",
        "SQL",
        100,
    )


def test_every_maintenance_command_runs(tmp_path, data_root, capsys):
    warehouse_dir = tmp_path / "warehouse"
    exports_dir = data_root / "sf0.001"
    records_path = exports_dir / "raw_postings.parquet"
    run("init", warehouse_dir, exports_dir)

    for command, expected_output in [
        (("health", exports_dir / "feed_responses.parquet"), "unreadable"),
        (("load-records", warehouse_dir, records_path), "inserted"),
        (("backfill", warehouse_dir, "2026-03-02", "2026-03-03"), "2026-03-03"),
        (
            ("reclassify", warehouse_dir, "--model", "json:dumps", "--dry-run"),
            "failed batches",
        ),
        (("reapply-rules", warehouse_dir), "old_family"),
        (("retag", warehouse_dir), "added"),
        (("expire", warehouse_dir, records_path), "was_active"),
        (("flag-duplicates", warehouse_dir), "count"),
        (("recount", warehouse_dir), "recounted days"),
        (("archive", warehouse_dir), "archived postings"),
        (("record-revisions", warehouse_dir, records_path), "new sightings"),
        (("compact", warehouse_dir, "posting_register"), "write="),
        (("compact", warehouse_dir, "job_postings"), "write="),
    ]:
        run(*command)
        assert expected_output in capsys.readouterr().out

    run("recount", warehouse_dir)
    run("audit", warehouse_dir, "--output", tmp_path / "audit")
    audit_results = pq.read_table(tmp_path / "audit").to_pydict()
    assert (
        all(audit_results["row_count"])
        and audit_results["missing"] == audit_results["unexpected"] == [0] * 5
    )


def test_rejects_nonexistent_warehouse_path(tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        run("refresh", tmp_path / "missing")

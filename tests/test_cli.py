"""The command-line entry point runs a job and writes its result."""

from __future__ import annotations

import shutil

import pytest

from audit_tables import tables_dir
from trailsync.__main__ import available_jobs, main


def test_jobs_exclude_helpers_and_need_only_a_folder():
    jobs = available_jobs()
    assert {"audit_page", "sync_by_session", "stream_latest_page"} <= set(jobs)
    assert "trail_of" not in jobs and "write_replica_json" not in jobs


def test_cli_writes_a_page(spark, tmp_path):
    out = tmp_path / "page"
    assert main(["trail_page_ranked", tables_dir("sf0.001"), "--page", "2", "--out", str(out)]) == 0
    page = spark.read.parquet(str(out))
    assert sorted(r.rn for r in page.collect()) == list(range(101, 201))


def test_cli_repeats_a_poll(spark, tmp_path):
    folder = tmp_path / "audit"
    folder.mkdir()
    for name in ("audit_trail", "audit_detail"):
        shutil.copy(f"{tables_dir('sf0.001')}/{name}.parquet", folder)
    replica = str(tmp_path / "polled")
    args = ["poll_sync_append_all", str(folder), "--append-to", replica, "--every", "0.1", "--times", "2"]
    assert main(args) == 0
    rows = spark.read.parquet(replica)
    assert rows.count() == 200 and rows.distinct().count() <= 100


def test_cli_lands_where_told(spark, tmp_path):
    target = str(tmp_path / "landed")
    for _ in range(2):
        assert main(["ingest_legacy_trail", tables_dir("sf0.001"), "--target", target]) == 0
    there = spark.read.parquet(f"{tables_dir('sf0.001')}/legacy_trail.parquet").count()
    assert spark.read.parquet(target).count() == there


def test_cli_refuses_arguments_that_a_job_lacks():
    with pytest.raises(SystemExit):
        main(["sync_by_session", "/nowhere", "--page", "2"])

"""Physical plans keep the properties the library is built on: pushed time
bounds, pruned columns, map-side limits for hot keys, and no Python UDFs."""

from __future__ import annotations

import re

import pytest

from audit_tables import tables_dir
from trailsync.plans import detail, listing, replica, replication, trail


def plan_of(df, capsys, mode: str = "simple") -> str:
    capsys.readouterr()
    df.explain(mode=mode)
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def folder():
    return tables_dir("sf0.01")


def test_page_bound_reaches_both_scans(spark, folder, capsys):
    plan = plan_of(listing.audit_page(spark, folder), capsys)
    pushed = re.findall(r"PushedFilters: \[([^\n]*)", plan)
    assert sum("GreaterThanOrEqual(event_timestamp,ScalarSubquery" in p for p in pushed) >= 2


def test_session_sync_limits_rows_per_key_on_both_sides(spark, folder, capsys):
    plan = plan_of(replication.sync_by_session(spark, folder), capsys)
    assert plan.count("WindowGroupLimit") >= 4
    assert "Partial" in plan and "Final" in plan


def test_mark_filters_reach_the_scans(spark, folder, capsys):
    plan = plan_of(replication.sync_if_newer(spark, folder), capsys)
    pushed = re.findall(r"PushedFilters: \[([^\n]*)", plan)
    assert sum("GreaterThan(event_timestamp,ScalarSubquery" in p for p in pushed) >= 2


@pytest.mark.parametrize(
    "job, columns",
    [(trail.project_full_from_wide, 20), (detail.scan_audit_detail, 3), (replica.distinct_os_usernames, 1)],
)
def test_scans_read_only_the_columns_they_need(spark, folder, capsys, job, columns):
    plan = plan_of(job(spark, folder), capsys, "formatted")
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert len(schema.split(",")) == columns


@pytest.mark.parametrize(
    "job",
    [
        listing.audit_page,
        listing.serve_page_requests,
        replication.sync_by_timestamp_ms,
        replication.sync_append_all,
        replica.replica_append_missing,
        trail.truncate_to_millis,
    ],
)
def test_no_python_udfs(spark, folder, capsys, job):
    plan = plan_of(job(spark, folder), capsys)
    assert "PythonUDF" not in plan and "EvalPython" not in plan

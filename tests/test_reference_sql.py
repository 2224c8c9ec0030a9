"""Each query against plain SQL stating what it returns, run in DuckDB."""

from __future__ import annotations

import functools
import re

import pytest

from audit_tables import assert_same_rows, duck_for, rows_of, sql_rows, tables_dir
from trailsync.plans import detail, ingest, integrity, listing, lookups, replica, replication, security, trail

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")

CASES = {
    "audit_page": (listing.audit_page, listing.AUDIT_PAGE_SQL),
    "audit_page_growing": (functools.partial(listing.audit_page_growing, page=2), listing.AUDIT_PAGE_GROWING_SQL),
    "audit_page_current_day": (
        functools.partial(listing.audit_page_current_day, as_of="2026-03-30"),
        listing.AUDIT_PAGE_CURRENT_DAY_SQL,
    ),
    "attach_sql_text": (listing.attach_sql_text, listing.ATTACH_SQL_TEXT_SQL),
    "rank_by_recency": (listing.rank_by_recency, listing.RANK_BY_RECENCY_SQL),
    "sort_newest_first": (listing.sort_newest_first, listing.SORT_NEWEST_FIRST_SQL),
    "trail_page_ordered": (listing.trail_page_ordered, listing.TRAIL_PAGE_ORDERED_SQL),
    "trail_page_ranked": (listing.trail_page_ranked, listing.TRAIL_PAGE_RANKED_SQL),
    "summary_page": (listing.summary_page, listing.SUMMARY_PAGE_SQL),
    "filter_current_day": (
        functools.partial(listing.filter_current_day, as_of="2026-03-30"),
        listing.FILTER_CURRENT_DAY_SQL,
    ),
    "invalid_page_requests": (listing.invalid_page_requests, listing.INVALID_PAGE_REQUESTS_SQL),
    "serve_page_requests": (listing.serve_page_requests, listing.SERVE_PAGE_REQUESTS_SQL),
    "serve_page_requests_deep": (listing.serve_page_requests_deep, listing.SERVE_PAGE_REQUESTS_DEEP_SQL),
    "newest_page_per_user": (listing.newest_page_per_user, listing.NEWEST_PAGE_PER_USER_SQL),
    "replica_coverage_by_day": (replica.replica_coverage_by_day, replica.REPLICA_COVERAGE_BY_DAY_SQL),
    "anti_join_session": (replication.anti_join_session, replication.ANTI_JOIN_SESSION_SQL),
    "anti_join_timestamp": (replication.anti_join_timestamp, replication.ANTI_JOIN_TIMESTAMP_SQL),
    "first_per_session": (replication.first_per_session, replication.FIRST_PER_SESSION_SQL),
    "first_per_timestamp": (replication.first_per_timestamp, replication.FIRST_PER_TIMESTAMP_SQL),
    "sync_by_session": (replication.sync_by_session, replication.SYNC_BY_SESSION_SQL),
    "sync_by_session_null_safe": (replication.sync_by_session_null_safe, replication.SYNC_BY_SESSION_NULL_SAFE_SQL),
    "sync_by_session_conformed": (replication.sync_by_session_conformed, replication.SYNC_BY_SESSION_CONFORMED_SQL),
    "poll_sync_by_session": (replication.poll_sync_by_session, replication.POLL_SYNC_BY_SESSION_SQL),
    "sync_by_timestamp": (replication.sync_by_timestamp, replication.SYNC_BY_TIMESTAMP_SQL),
    "sync_by_timestamp_ms": (replication.sync_by_timestamp_ms, replication.SYNC_BY_TIMESTAMP_MS_SQL),
    "poll_sync_by_timestamp": (replication.poll_sync_by_timestamp, replication.POLL_SYNC_BY_TIMESTAMP_SQL),
    "incremental_sync_by_timestamp": (
        replication.incremental_sync_by_timestamp,
        replication.INCREMENTAL_SYNC_BY_TIMESTAMP_SQL,
    ),
    "sync_append_all": (replication.sync_append_all, replication.SYNC_APPEND_ALL_SQL),
    "poll_sync_append_all": (replication.poll_sync_append_all, replication.POLL_SYNC_APPEND_ALL_SQL),
    "sync_if_newer": (replication.sync_if_newer, replication.SYNC_IF_NEWER_SQL),
    "sync_if_newer_batch": (replication.sync_if_newer_batch, replication.SYNC_IF_NEWER_BATCH_SQL),
    "poll_sync_if_newer": (replication.poll_sync_if_newer, replication.POLL_SYNC_IF_NEWER_SQL),
    "sync_bounds": (replication.sync_bounds, replication.SYNC_BOUNDS_SQL),
    "append_by_name": (replication.append_by_name, replication.APPEND_BY_NAME_SQL),
    "append_columns_swapped": (replication.append_columns_swapped, replication.APPEND_COLUMNS_SWAPPED_SQL),
    "scan_replica": (replica.scan_replica, replica.SCAN_REPLICA_SQL),
    "scan_audit_trail": (trail.scan_audit_trail, trail.SCAN_AUDIT_TRAIL_SQL),
    "scan_audit_detail": (detail.scan_audit_detail, detail.SCAN_AUDIT_DETAIL_SQL),
    "scan_legacy_trail": (trail.scan_legacy_trail, trail.SCAN_LEGACY_TRAIL_SQL),
    "ensure_replica_table": (replica.ensure_replica_table, replica.ENSURE_REPLICA_TABLE_SQL),
    "distinct_os_usernames": (replica.distinct_os_usernames, replica.DISTINCT_OS_USERNAMES_SQL),
    "distinct_os_usernames_ignore_case": (
        replica.distinct_os_usernames_ignore_case,
        replica.DISTINCT_OS_USERNAMES_IGNORE_CASE_SQL,
    ),
    "distinct_action_names": (replica.distinct_action_names, replica.DISTINCT_ACTION_NAMES_SQL),
    "latest_record": (replica.latest_record, replica.LATEST_RECORD_SQL),
    "dedupe_replica_append": (replica.dedupe_replica_append, replica.DEDUPE_REPLICA_APPEND_SQL),
    "replica_append_missing": (replica.replica_append_missing, replica.REPLICA_APPEND_MISSING_SQL),
    "failed_logon_runs": (security.failed_logon_runs, security.FAILED_LOGON_RUNS_SQL),
    "session_owner_changes": (security.session_owner_changes, security.SESSION_OWNER_CHANGES_SQL),
    "session_gaps": (integrity.session_gaps, integrity.SESSION_GAPS_SQL),
    "changed_sql_text": (integrity.changed_sql_text, integrity.CHANGED_SQL_TEXT_SQL),
    "clean_sql_text": (detail.clean_sql_text, detail.CLEAN_SQL_TEXT_SQL),
    "replace_nul": (detail.replace_nul, detail.REPLACE_NUL_SQL),
    "strip_after_unlock": (detail.strip_after_unlock, detail.STRIP_AFTER_UNLOCK_SQL),
    "truncate_sql_text": (detail.truncate_sql_text, detail.TRUNCATE_SQL_TEXT_SQL),
    "truncate_to_millis": (trail.truncate_to_millis, trail.TRUNCATE_TO_MILLIS_SQL),
    "conform_trail_accepted": (trail.conform_trail_accepted, trail.CONFORM_TRAIL_ACCEPTED_SQL),
    "conform_trail_rejected": (trail.conform_trail_rejected, trail.CONFORM_TRAIL_REJECTED_SQL),
    "project_full_from_wide": (trail.project_full_from_wide, trail.PROJECT_FULL_FROM_WIDE_SQL),
    "parse_lookup_timestamps": (lookups.parse_lookup_timestamps, lookups.PARSE_LOOKUP_TIMESTAMPS_SQL),
    "lookup_sql_text": (lookups.lookup_sql_text, lookups.LOOKUP_SQL_TEXT_SQL),
    "ingest_audit_trail": (ingest.ingest_audit_trail, ingest.INGEST_AUDIT_TRAIL_SQL),
    "ingest_legacy_trail": (ingest.ingest_legacy_trail, ingest.INGEST_LEGACY_TRAIL_SQL),
    "ingest_audit_detail": (ingest.ingest_audit_detail, ingest.INGEST_AUDIT_DETAIL_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table_set(request):
    folder = tables_dir(request.param)
    return folder, duck_for(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(name, spark, table_set):
    folder, duck = table_set
    run, sql = CASES[name]
    df = run(spark, folder)
    expected, cols = sql_rows(duck, sql, drop=("uuid",))
    assert [c for c in df.columns if c != "uuid"] == cols
    got = rows_of(df, drop=("uuid",))
    assert_same_rows(got, expected)
    if "uuid" in df.columns and not name.startswith(("scan_", "ensure_")):
        uuids = [r[0] for r in df.select("uuid").collect()]
        assert all(UUID.match(u) for u in uuids)
        assert len(set(uuids)) == len(uuids)

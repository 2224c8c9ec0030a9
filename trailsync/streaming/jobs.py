"""Stream jobs over a tables folder, run until the available input is processed.

Each job reads trail files as a stream and returns what the stream stored. It
keeps its output and its progress in the folder ``work``: called again with the
same one, it takes up where it stopped and adds only what has arrived since.
Without one it starts in a fresh folder under the shared checkpoint folder. In
production the same ``start_*`` functions run with a processing-time trigger
against the folder where trail files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsync.operators.conform import REASON
from trailsync.operators.hours import listing_index
from trailsync.plans.listing import JOINED_ORDER_SQL, PAGE_SIZE
from trailsync.schema import SQL_TEXT, TRAIL_COLUMNS
from trailsync.session import work_folder
from trailsync.sources.tables import read_table
from trailsync.sources.versions import VersionedTable
from trailsync.streaming import landing
from trailsync.streaming.hours import start_hour_counts
from trailsync.streaming.replication import (
    APPEND_POLICY,
    INSTANT_POLICY,
    NEWER_POLICY,
    SESSION_POLICY,
    current_page,
    run_to_end,
    start_latest_page,
    start_sync,
)
from trailsync.streaming.sessions import start_current_sessions


def trail_files(folder: str, names: str = "audit_trail") -> str:
    """Stream source path of a tables folder's trail: the tables that the pattern ``names`` fits."""
    return f"{folder.rstrip('/')}/{names}.parque[t]"


def _details(spark: SparkSession, folder: str):
    return lambda: read_table(spark, folder, "audit_detail")


def _synced(
    spark: SparkSession, folder: str, policy: str, replica: str | None, work: str | None, names: str = "audit_trail", rejects: str | None = None
) -> VersionedTable:
    """The replica, a copy that streams can add to, once the trail files there are have been added."""
    work = work or work_folder(spark, f"stream-{policy}")
    query = start_sync(
        spark,
        trail_files(folder, names),
        _details(spark, folder),
        f"{work}/rows",
        f"{work}/checkpoint",
        policy,
        replica=None if replica is None else read_table(spark, folder, replica),
        rejects=rejects,
    )
    run_to_end(query)
    return VersionedTable(spark, f"{work}/rows")


def stream_sync_by_session(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Rows a session-keyed replication stream adds to the keyed replica."""
    return _synced(spark, folder, SESSION_POLICY, "replica_keyed", work).read(added=True)


def stream_sync_by_timestamp(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Rows an instant-keyed replication stream adds to the keyed replica."""
    return _synced(spark, folder, INSTANT_POLICY, "replica_keyed", work).read(added=True)


def stream_sync_append_all(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Rows an append replication stream adds: every joined event once."""
    return _synced(spark, folder, APPEND_POLICY, None, work).read(added=True)


def stream_sync_if_newer(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Rows a high-water-mark stream adds to the append replica."""
    return _synced(spark, folder, NEWER_POLICY, "replica_append", work).read(added=True)


def stream_sync_by_session_restart(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Rows a session-keyed stream adds when it is stopped after two trail files and resumed with all four."""
    work = work or work_folder(spark, "stream-restart")
    for names in ("trail_file_[12]", "trail_file_[1234]"):
        replica = _synced(spark, folder, SESSION_POLICY, "replica_keyed", work, names)
    return replica.read(added=True)


def replica_after_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The append replica as its readers see it once a stream has added all trail files to it."""
    return _synced(spark, folder, APPEND_POLICY, "replica_append", work, "trail_file_[1234]").read()


def stream_with_quarantine(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """All joined events of the trail files: those stored, and those set aside with the columns that don't fit."""
    work = work or work_folder(spark, "stream-quarantine")
    stored = _synced(spark, folder, APPEND_POLICY, None, work, "trail_file_[1234]", rejects=f"{work}/rejects").read()
    rejected = VersionedTable(spark, f"{work}/rejects").read()
    return stored.select(*TRAIL_COLUMNS, SQL_TEXT, F.lit(None).cast("string").alias(REASON)).union(rejected)


def hourly_listing_index(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Where each hour's events begin in the listing of all trail files, and on which page."""
    work = work or work_folder(spark, "hourly-index")
    source = trail_files(folder, "trail_file_[1234]")
    run_to_end(start_hour_counts(spark, source, _details(spark, folder), f"{work}/hours", f"{work}/checkpoint"))
    return listing_index(VersionedTable(spark, f"{work}/hours").read(), PAGE_SIZE)


def current_sessions_after_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The keyed replica with every session at its newest event, once a stream has read all trail files."""
    work = work or work_folder(spark, "current-sessions")
    query = start_current_sessions(
        spark,
        trail_files(folder, "trail_file_[1234]"),
        _details(spark, folder),
        f"{work}/rows",
        f"{work}/checkpoint",
        replica=read_table(spark, folder, "replica_keyed"),
    )
    run_to_end(query)
    return VersionedTable(spark, f"{work}/rows").read()


def stream_latest_page(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The first listing page as the stream last published it."""
    work = work or work_folder(spark, "stream_latest_page")
    query = start_latest_page(
        spark,
        trail_files(folder),
        _details(spark, folder),
        f"{work}/pages",
        f"{work}/checkpoint",
    )
    run_to_end(query)
    return current_page(spark, f"{work}/pages")


def stream_distinct_os_usernames(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Distinct OS users seen by the stream."""
    work = work or work_folder(spark, "stream_distinct_os_usernames")
    run_to_end(landing.start_distinct_users(spark, trail_files(folder), f"{work}/users", f"{work}/checkpoint"))
    return landing.users_seen(spark, f"{work}/users")


def stream_ingest_audit_trail(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The trail landed by a stream, partitioned by event day."""
    work = work or work_folder(spark, "stream_ingest_audit_trail")
    run_to_end(landing.start_landing(spark, trail_files(folder), f"{work}/trail", f"{work}/checkpoint"))
    return landing.landed_rows(spark, f"{work}/trail")


# ---------------------------------------------------------- reference SQL
# Stream results that do not depend on micro-batch bounds, as plain SQL.

STREAM_DISTINCT_OS_USERNAMES_SQL = "SELECT DISTINCT os_username FROM audit_trail"

_TRAIL_FILES_SQL = " UNION ALL ".join(f"SELECT * FROM trail_file_{n}" for n in range(1, 5))

HOURLY_LISTING_INDEX_SQL = f"""
SELECT *, CAST((newest_rn - 1) // 100 + 1 AS BIGINT) AS page FROM (
  SELECT event_hour, joined_rows, CAST(sum(joined_rows) OVER (ORDER BY event_hour DESC) - joined_rows + 1 AS BIGINT) AS newest_rn FROM (
    SELECT date_trunc('hour', t.event_timestamp) AS event_hour, count(*) AS joined_rows
    FROM ({_TRAIL_FILES_SQL}) t LEFT JOIN audit_detail d ON t.sessionid = d.sessionid AND t.event_timestamp = d.event_timestamp
    GROUP BY 1))
"""

# Each stored row competes with its session's joined rows; sessions not stored yet get their first one.
CURRENT_SESSIONS_SQL = f"""
WITH joined AS (
  SELECT t.*, left(d.sql_text, 4000) AS sql_text
  FROM ({_TRAIL_FILES_SQL}) t LEFT JOIN audit_detail d ON t.sessionid = d.sessionid AND t.event_timestamp = d.event_timestamp
), offered AS (
  SELECT *, 0 AS later FROM replica_keyed
  UNION ALL BY NAME
  SELECT j.*, CAST(NULL AS INTEGER) AS rnum, r.uuid, 1 AS later FROM replica_keyed r JOIN joined j ON r.sessionid = j.sessionid
  UNION ALL BY NAME
  SELECT j.*, CAST(NULL AS INTEGER) AS rnum, 'session ' || sessionid AS uuid, 1 AS later
  FROM joined j WHERE sessionid NOT IN (SELECT sessionid FROM replica_keyed WHERE sessionid IS NOT NULL)
)
SELECT * EXCLUDE (later) FROM offered QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY {JOINED_ORDER_SQL}, later) = 1
"""

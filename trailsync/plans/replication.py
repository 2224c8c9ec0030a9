"""Replication policies: which joined events to store in a replica.

Four policies decide what a sync stores:

* **by session**: one row per session the replica lacks (its newest event);
  NULL sessions never match and are stored every time, unless ``null_safe``.
* **by instant**: one row per event time the replica lacks, to the
  microsecond or, with ``precision='ms'``, to the millisecond.
* **append all**: every row, with cleaned SQL text and no deduplication.
* **if newer**: rows strictly newer than the replica's newest event time
  (its high-water mark), per row or, literally, all-or-nothing per batch.

A batch is any frame of joined rows: the whole trail, or one listing page
(the *poll* variants). Each policy returns the rows to store, in the target
replica's layout; ``store`` materializes and appends them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsync.functions.time import before_all, minus_hours, ntz_literal, truncate_to_millis
from trailsync.operators import conform as conform_ops
from trailsync.operators.dedup import first_per_key, keep_unseen, leaders_per_key, new_per_key, only_keys_of
from trailsync.operators.enrich import attach_sql_text
from trailsync.operators.layout import append_layout, keyed_layout, wide_layout
from trailsync.operators.ordering import entry_number, joined_order
from trailsync.plans.listing import (
    JOINED_ORDER_SQL,
    JOINED_ROWS_SQL,
    RANKED_LISTING_SQL,
    detail_of,
    listing_page,
    trail_of,
)
from trailsync.schema import EVENT_TIME, SESSION, TRAIL_COLUMNS
from trailsync.sources.tables import append, read_table

US = "us"
MS = "ms"


def _instant(precision: str) -> Column:
    if precision == US:
        return F.col(EVENT_TIME)
    if precision == MS:
        return truncate_to_millis(EVENT_TIME)
    raise ValueError(f"precision must be 'us' or 'ms', got {precision!r}")


# ---------------------------------------------------------------- operators


def unseen_sessions(batch: DataFrame, replica: DataFrame) -> DataFrame:
    """Batch rows whose session is NULL or absent from the replica (exact match)."""
    return keep_unseen(batch, F.col(SESSION), replica, F.col(SESSION))


def unseen_instants(batch: DataFrame, replica: DataFrame, precision: str = US) -> DataFrame:
    """Batch rows whose event time is NULL or absent from the replica."""
    return keep_unseen(batch, _instant(precision), replica, _instant(precision))


def by_session(batch: DataFrame, replica: DataFrame, null_safe: bool = False) -> DataFrame:
    """Rows a session-keyed sync stores: the newest row of each new session,
    plus every NULL-session row (or, ``null_safe``, at most one)."""
    return new_per_key(batch, replica, F.col(SESSION), joined_order(batch), null_safe=null_safe)


def by_instant(batch: DataFrame, replica: DataFrame, precision: str = US) -> DataFrame:
    """Rows an instant-keyed sync stores: the first row in ORDER of each event
    time (or millisecond) the replica lacks; NULL times pass through."""
    key = _instant(precision)
    return new_per_key(batch, replica, key, joined_order(batch))


def _key_of(key: str, precision: str = US) -> Column:
    return F.col(SESSION) if key == SESSION else _instant(precision)


def first_new_per_key(
    trail: DataFrame,
    detail: DataFrame,
    key: str,
    replica: DataFrame | None = None,
    *,
    precision: str = US,
    null_safe: bool = False,
) -> DataFrame:
    """``new_per_key`` over the joined trail, joining only the rows that can win.

    ORDER compares event time, entry number and session before the SQL text,
    so a key's first joined row comes from the trail rows leading that key on
    those three. Only the leaders of keys the replica lacks are joined to
    their records; NULL keys never match a record, so they join to nothing
    and pass as before. The result equals ``new_per_key`` (or
    ``first_per_key`` without a replica) applied to all joined rows, while
    the join sees about one trail row per key instead of every event.
    """
    k = _key_of(key, precision)
    prefix = [
        F.col(EVENT_TIME).desc_nulls_first(),
        entry_number().desc_nulls_last(),
        F.col(SESSION).asc_nulls_last(),
    ]
    leaders = leaders_per_key(trail, k, prefix, null_is_key=null_safe)
    if replica is not None:
        leaders = keep_unseen(leaders, k, replica, k, null_safe=null_safe)
    joined = attach_sql_text(leaders, detail)
    return first_per_key(joined, k, joined_order(joined), null_is_key=null_safe)


def high_water_mark(replica: DataFrame, precision: str = US) -> Column:
    """Scalar subquery: the replica's newest event time, NULL when it has none."""
    return replica.agg(F.max(_instant(precision))).scalar()


def newer_rows(batch: DataFrame, replica: DataFrame) -> DataFrame:
    """Batch rows strictly newer than the replica's mark (every non-NULL row
    when there is no mark). A row tied with the mark is not stored."""
    bound = replica.agg(F.coalesce(F.max(EVENT_TIME), before_all())).scalar()
    return batch.where(F.col(EVENT_TIME) > bound)


def newer_than_mark(trail: DataFrame, detail: DataFrame, replica: DataFrame) -> DataFrame:
    """Joined rows strictly newer than the replica's mark (all non-NULL rows
    when the replica has no mark). The bound reaches both scans as a pushed
    filter, so only events past the mark are read and joined."""
    bound = replica.agg(F.coalesce(F.max(EVENT_TIME), before_all())).scalar()
    newer = F.col(EVENT_TIME) > bound
    return attach_sql_text(trail.where(newer), detail.where(newer))


def gate_batch(batch: DataFrame, replica: DataFrame, precision: str = US) -> DataFrame:
    """All of a bounded batch if its oldest event is strictly newer than the
    replica's mark, else nothing; nothing when either bound is missing."""
    mark = high_water_mark(replica, precision)
    oldest = batch.agg(F.min(_instant(precision))).scalar()
    return batch.where(oldest > mark)


def conformed_by_session(batch: DataFrame, replica: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows to store, quarantine): rows that break a column width are set
    aside first, and the session policy runs on the rest."""
    accepted, rejected = conform_ops.conform(batch)
    return by_session(accepted, replica), rejected


def store(rows: DataFrame, target: str) -> int:
    """Append rows to a replica table, once.

    The rows are checkpointed first: the policy's anti-join may read the very
    table being appended to, and its UUIDs must not be drawn twice.
    """
    fixed = rows.checkpoint(eager=True)
    append(fixed, target)
    return fixed.count()


# --------------------------------------------------------------------- jobs


def _joined(spark: SparkSession, folder: str) -> DataFrame:
    return attach_sql_text(trail_of(spark, folder), detail_of(spark, folder))


def _page(spark: SparkSession, folder: str, page: int = 1) -> DataFrame:
    return listing_page(trail_of(spark, folder), detail_of(spark, folder), page)


def _keyed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "replica_keyed")


def _appended(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "replica_append")


def anti_join_session(spark: SparkSession, folder: str) -> DataFrame:
    """Joined events whose session the keyed replica does not hold."""
    # The test reads only the session, so unseen events are found before the join.
    return attach_sql_text(unseen_sessions(trail_of(spark, folder), _keyed(spark, folder)), detail_of(spark, folder))


def anti_join_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Joined events whose event time the keyed replica does not hold."""
    return attach_sql_text(unseen_instants(trail_of(spark, folder), _keyed(spark, folder)), detail_of(spark, folder))


def first_per_session(spark: SparkSession, folder: str) -> DataFrame:
    """The newest joined event of every session; NULL sessions pass through."""
    return first_new_per_key(trail_of(spark, folder), detail_of(spark, folder), SESSION)


def first_per_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """The first joined event of every event time; NULL times pass through."""
    return first_new_per_key(trail_of(spark, folder), detail_of(spark, folder), EVENT_TIME)


def sync_by_session(spark: SparkSession, folder: str) -> DataFrame:
    """All joined events: one row per session the keyed replica lacks."""
    rows = first_new_per_key(trail_of(spark, folder), detail_of(spark, folder), SESSION, _keyed(spark, folder))
    return keyed_layout(rows)


def sync_by_session_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """As ``sync_by_session``, NULL counting as one more session."""
    trail, detail = trail_of(spark, folder), detail_of(spark, folder)
    return keyed_layout(first_new_per_key(trail, detail, SESSION, _keyed(spark, folder), null_safe=True))


def sync_by_session_conformed(spark: SparkSession, folder: str) -> DataFrame:
    """Session sync of the rows that fit the replica's columns."""
    # Widths are checked on trail columns only, so rows are set aside before the join.
    accepted, _ = conform_ops.conform(trail_of(spark, folder))
    return keyed_layout(first_new_per_key(accepted, detail_of(spark, folder), SESSION, _keyed(spark, folder)))


def sync_by_session_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The rows the conformed session sync sets aside, with the failing columns."""
    _, rejected = conformed_by_session(_joined(spark, folder), _keyed(spark, folder))
    return rejected


def poll_sync_by_session(spark: SparkSession, folder: str) -> DataFrame:
    """One poll: page 1 of the listing, rows of sessions the replica lacks."""
    page = _page(spark, folder)
    return keyed_layout(by_session(page, only_keys_of(_keyed(spark, folder), page, F.col(SESSION))), rnum="rnum")


def sync_by_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """All joined events: one row per event time the keyed replica lacks."""
    rows = first_new_per_key(trail_of(spark, folder), detail_of(spark, folder), EVENT_TIME, _keyed(spark, folder))
    return keyed_layout(rows)


def sync_by_timestamp_ms(spark: SparkSession, folder: str) -> DataFrame:
    """As ``sync_by_timestamp``, comparing times at millisecond precision."""
    trail, detail = trail_of(spark, folder), detail_of(spark, folder)
    return keyed_layout(first_new_per_key(trail, detail, EVENT_TIME, _keyed(spark, folder), precision=MS))


def poll_sync_by_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """One poll: page 1 of the listing, rows of instants the replica lacks."""
    page = _page(spark, folder)
    return keyed_layout(by_instant(page, only_keys_of(_keyed(spark, folder), page, F.col(EVENT_TIME))), rnum="rnum")


def incremental_by_instant(
    trail: DataFrame, detail: DataFrame, replica: DataFrame, look_back_hours: int = 1
) -> DataFrame:
    """Instant-keyed rows to store, reading only events after the replica's
    mark minus a look-back.

    The mark is fetched first, so the time bound is a literal: a parquet scan
    skips older row groups and a JDBC source adds it to its ``WHERE`` clause,
    which is how a live database is polled incrementally. Late events inside
    the look-back are still compared with what the replica holds.
    """
    mark = replica.agg(F.max(EVENT_TIME)).first()[0]
    if mark is not None:
        since = minus_hours(ntz_literal(mark), look_back_hours)
        recent = F.col(EVENT_TIME) > since
        trail, detail, replica = trail.where(recent), detail.where(recent), replica.where(recent)
    return first_new_per_key(trail, detail, EVENT_TIME, replica)


def incremental_sync_by_timestamp(spark: SparkSession, folder: str, look_back_hours: int = 1) -> DataFrame:
    """Incremental instant-keyed sync of a tables folder, in the keyed layout."""
    rows = incremental_by_instant(trail_of(spark, folder), detail_of(spark, folder), _keyed(spark, folder), look_back_hours)
    return keyed_layout(rows)


def sync_append_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every joined event, cleaned, in the append replica's layout."""
    return append_layout(_joined(spark, folder))


def poll_sync_append_all(spark: SparkSession, folder: str) -> DataFrame:
    """One poll: page 1 of the listing, cleaned, with its ranks."""
    return append_layout(_page(spark, folder), rnum="rnum", rn="rn")


def sync_if_newer(spark: SparkSession, folder: str) -> DataFrame:
    """Joined events strictly newer than the append replica's mark, cleaned."""
    rows = newer_than_mark(trail_of(spark, folder), detail_of(spark, folder), _appended(spark, folder))
    return append_layout(rows)


def sync_if_newer_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Page 1, stored only if all of it is newer than the append replica's mark."""
    return append_layout(gate_batch(_page(spark, folder), _appended(spark, folder)), rnum="rnum", rn="rn")


def poll_sync_if_newer(spark: SparkSession, folder: str) -> DataFrame:
    """The gated poll with times compared at millisecond precision."""
    return append_layout(gate_batch(_page(spark, folder), _appended(spark, folder), MS), rnum="rnum", rn="rn")


def sync_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the append replica's mark and page 1's oldest event time."""
    mark = high_water_mark(_appended(spark, folder))
    oldest = _page(spark, folder).agg(F.min(EVENT_TIME)).scalar()
    return spark.range(1).select(mark.alias("mark"), oldest.alias("oldest"))


def append_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Page 1 in the keyed replica's layout, fields matched by name, no dedup."""
    return keyed_layout(_page(spark, folder), rnum="rnum")


def append_columns_swapped(spark: SparkSession, folder: str, page: int = 2) -> DataFrame:
    """A listing page stored through a positional mapping that swaps rn and rnum."""
    return append_layout(_page(spark, folder, page), rnum="rn", rn="rnum")


def append_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Every joined event in the 105-column archive layout, ready to append to
    the wide archive; columns the trail does not carry are NULL."""
    return wide_layout(_joined(spark, folder))


# ---------------------------------------------------------- reference SQL

_TRAIL_LIST = ", ".join(TRAIL_COLUMNS)

_FIRST_PER_SESSION_SQL = f"""
SELECT * EXCLUDE (k) FROM (
  SELECT *, row_number() OVER (PARTITION BY sessionid ORDER BY {JOINED_ORDER_SQL}) AS k
  FROM batch WHERE sessionid IS NOT NULL
) WHERE k = 1
UNION ALL
SELECT * FROM batch WHERE sessionid IS NULL
"""

_FIRST_PER_INSTANT_SQL = f"""
SELECT * EXCLUDE (k) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_timestamp ORDER BY {JOINED_ORDER_SQL}) AS k
  FROM batch WHERE event_timestamp IS NOT NULL
) WHERE k = 1
UNION ALL
SELECT * FROM batch WHERE event_timestamp IS NULL
"""

ANTI_JOIN_SESSION_SQL = f"""
SELECT * FROM ({JOINED_ROWS_SQL}) j
WHERE j.sessionid IS NULL
   OR NOT EXISTS (SELECT 1 FROM replica_keyed r WHERE r.sessionid = j.sessionid)
"""

ANTI_JOIN_TIMESTAMP_SQL = f"""
SELECT * FROM ({JOINED_ROWS_SQL}) j
WHERE j.event_timestamp IS NULL
   OR NOT EXISTS (SELECT 1 FROM replica_keyed r WHERE r.event_timestamp = j.event_timestamp)
"""

FIRST_PER_SESSION_SQL = f"WITH batch AS ({JOINED_ROWS_SQL}) {_FIRST_PER_SESSION_SQL}"

FIRST_PER_TIMESTAMP_SQL = f"WITH batch AS ({JOINED_ROWS_SQL}) {_FIRST_PER_INSTANT_SQL}"

# Keyed-layout rows: rnum NULL, a fresh uuid.
SYNC_BY_SESSION_SQL = f"""
WITH batch AS ({ANTI_JOIN_SESSION_SQL})
SELECT {_TRAIL_LIST}, CAST(NULL AS INTEGER) AS rnum, CAST(uuid() AS VARCHAR) AS uuid, sql_text
FROM ({_FIRST_PER_SESSION_SQL})
"""

SYNC_BY_SESSION_NULL_SAFE_SQL = f"""
WITH batch AS (
  SELECT * FROM ({JOINED_ROWS_SQL}) j
  WHERE NOT EXISTS (SELECT 1 FROM replica_keyed r WHERE r.sessionid IS NOT DISTINCT FROM j.sessionid)
)
SELECT {_TRAIL_LIST}, CAST(NULL AS INTEGER) AS rnum, CAST(uuid() AS VARCHAR) AS uuid, sql_text
FROM (
  SELECT *, row_number() OVER (PARTITION BY sessionid ORDER BY {JOINED_ORDER_SQL}) AS k FROM batch
) WHERE k = 1
"""

SYNC_BY_TIMESTAMP_SQL = f"""
WITH batch AS ({ANTI_JOIN_TIMESTAMP_SQL})
SELECT {_TRAIL_LIST}, CAST(NULL AS INTEGER) AS rnum, CAST(uuid() AS VARCHAR) AS uuid, sql_text
FROM ({_FIRST_PER_INSTANT_SQL})
"""

SYNC_BY_TIMESTAMP_MS_SQL = f"""
WITH batch AS (
  SELECT * FROM ({JOINED_ROWS_SQL}) j
  WHERE j.event_timestamp IS NULL OR NOT EXISTS (
    SELECT 1 FROM replica_keyed r
    WHERE date_trunc('millisecond', r.event_timestamp) = date_trunc('millisecond', j.event_timestamp))
)
SELECT {_TRAIL_LIST}, CAST(NULL AS INTEGER) AS rnum, CAST(uuid() AS VARCHAR) AS uuid, sql_text
FROM (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY date_trunc('millisecond', event_timestamp) ORDER BY {JOINED_ORDER_SQL}) AS k
    FROM batch WHERE event_timestamp IS NOT NULL
  ) WHERE k = 1
  UNION ALL
  SELECT * FROM batch WHERE event_timestamp IS NULL
)
"""

_PAGE_ONE_SQL = f"""
SELECT * EXCLUDE (rn), CAST(rn AS INTEGER) AS rn, CAST(rn AS INTEGER) AS rnum
FROM ({RANKED_LISTING_SQL}) ranked WHERE rn <= 100
"""

POLL_SYNC_BY_SESSION_SQL = f"""
WITH page AS ({_PAGE_ONE_SQL}),
batch AS (
  SELECT * FROM page p
  WHERE p.sessionid IS NULL
     OR NOT EXISTS (SELECT 1 FROM replica_keyed r WHERE r.sessionid = p.sessionid)
)
SELECT {_TRAIL_LIST}, rnum, CAST(uuid() AS VARCHAR) AS uuid, sql_text
FROM ({_FIRST_PER_SESSION_SQL})
"""

POLL_SYNC_BY_TIMESTAMP_SQL = f"""
WITH page AS ({_PAGE_ONE_SQL}),
batch AS (
  SELECT * FROM page p
  WHERE p.event_timestamp IS NULL
     OR NOT EXISTS (SELECT 1 FROM replica_keyed r WHERE r.event_timestamp = p.event_timestamp)
)
SELECT {_TRAIL_LIST}, rnum, CAST(uuid() AS VARCHAR) AS uuid, sql_text
FROM ({_FIRST_PER_INSTANT_SQL})
"""

# Rows read after the replica's mark minus one hour, one per unseen instant.
INCREMENTAL_SYNC_BY_TIMESTAMP_SQL = f"""
WITH mark AS (SELECT max(event_timestamp) - INTERVAL 1 HOUR AS since FROM replica_keyed),
batch AS (
  SELECT t.*, substring(d.sql_text, 1, 4000) AS sql_text
  FROM audit_trail t
  LEFT JOIN audit_detail d
    ON t.sessionid = d.sessionid AND t.event_timestamp = d.event_timestamp
  WHERE t.event_timestamp > (SELECT since FROM mark)
),
fresh AS (
  SELECT * FROM batch b
  WHERE NOT EXISTS (SELECT 1 FROM replica_keyed r WHERE r.event_timestamp = b.event_timestamp)
)
SELECT {_TRAIL_LIST}, CAST(NULL AS INTEGER) AS rnum, CAST(uuid() AS VARCHAR) AS uuid, sql_text
FROM (
  SELECT *, row_number() OVER (PARTITION BY event_timestamp ORDER BY {JOINED_ORDER_SQL}) AS k
  FROM fresh
) WHERE k = 1
"""

CLEANED_TEXT_SQL = (
    "regexp_replace(replace(sql_text, chr(0), '?'), "
    "'UNLOCK[\\t\\n\\x0B\\f\\r \\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}"
    "\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]+', 'UNLOCK', 'g')"
)

SYNC_APPEND_ALL_SQL = f"""
SELECT {_TRAIL_LIST}, {CLEANED_TEXT_SQL} AS sql_text,
       CAST(NULL AS INTEGER) AS rnum, CAST(NULL AS INTEGER) AS rn
FROM ({JOINED_ROWS_SQL})
"""

POLL_SYNC_APPEND_ALL_SQL = f"""
SELECT {_TRAIL_LIST}, {CLEANED_TEXT_SQL} AS sql_text, rnum, rn FROM ({_PAGE_ONE_SQL})
"""

SYNC_IF_NEWER_SQL = f"""
SELECT {_TRAIL_LIST}, {CLEANED_TEXT_SQL} AS sql_text,
       CAST(NULL AS INTEGER) AS rnum, CAST(NULL AS INTEGER) AS rn
FROM ({JOINED_ROWS_SQL}) j
WHERE j.event_timestamp IS NOT NULL
  AND ((SELECT max(event_timestamp) FROM replica_append) IS NULL
       OR j.event_timestamp > (SELECT max(event_timestamp) FROM replica_append))
"""

SYNC_IF_NEWER_BATCH_SQL = f"""
SELECT {_TRAIL_LIST}, {CLEANED_TEXT_SQL} AS sql_text, rnum, rn FROM ({_PAGE_ONE_SQL}) p
WHERE (SELECT min(event_timestamp) FROM ({_PAGE_ONE_SQL}))
    > (SELECT max(event_timestamp) FROM replica_append)
"""

POLL_SYNC_IF_NEWER_SQL = f"""
SELECT {_TRAIL_LIST}, {CLEANED_TEXT_SQL} AS sql_text, rnum, rn FROM ({_PAGE_ONE_SQL}) p
WHERE (SELECT date_trunc('millisecond', min(event_timestamp)) FROM ({_PAGE_ONE_SQL}))
    > (SELECT date_trunc('millisecond', max(event_timestamp)) FROM replica_append)
"""

SYNC_BOUNDS_SQL = f"""
SELECT (SELECT max(event_timestamp) FROM replica_append) AS mark,
       (SELECT min(event_timestamp) FROM ({_PAGE_ONE_SQL})) AS oldest
"""

APPEND_BY_NAME_SQL = f"""
SELECT {_TRAIL_LIST}, rnum, CAST(uuid() AS VARCHAR) AS uuid, sql_text FROM ({_PAGE_ONE_SQL})
"""

# Page 2, stored with rn in rnum and rnum in rn.
APPEND_COLUMNS_SWAPPED_SQL = f"""
SELECT {_TRAIL_LIST}, {CLEANED_TEXT_SQL} AS sql_text,
       CAST(rn AS INTEGER) AS rnum, CAST(rn - 100 AS INTEGER) AS rn
FROM ({RANKED_LISTING_SQL}) ranked WHERE rn BETWEEN 101 AND 200
"""

SYNC_BY_SESSION_CONFORMED_SQL = f"""
WITH fitting AS (
  SELECT * FROM ({JOINED_ROWS_SQL}) j
  WHERE coalesce(length(audit_type), 0) <= 50 AND coalesce(length(sessionid), 0) <= 50
    AND coalesce(length(os_username), 0) <= 50 AND coalesce(length(userhost), 0) <= 50
    AND coalesce(length(terminal), 0) <= 50 AND coalesce(length(instance_id), 0) <= 50
    AND coalesce(length(dbid), 0) <= 50 AND coalesce(length(authentication_type), 0) <= 50
    AND coalesce(length(dbusername), 0) <= 50 AND coalesce(length(client_program_name), 0) <= 255
    AND coalesce(length(entry_id), 0) <= 50 AND coalesce(length(statement_id), 0) <= 50
    AND coalesce(length(action_name), 0) <= 50 AND coalesce(length(os_process), 0) <= 50
    AND coalesce(length(transaction_id), 0) <= 50 AND coalesce(length(scn), 0) <= 50
    AND coalesce(length(object_schema), 0) <= 50
),
batch AS (
  SELECT * FROM fitting f
  WHERE f.sessionid IS NULL
     OR NOT EXISTS (SELECT 1 FROM replica_keyed r WHERE r.sessionid = f.sessionid)
)
SELECT {_TRAIL_LIST}, CAST(NULL AS INTEGER) AS rnum, CAST(uuid() AS VARCHAR) AS uuid, sql_text
FROM ({_FIRST_PER_SESSION_SQL})
"""

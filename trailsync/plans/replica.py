"""Reading, serving and repairing replica tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trailsync.functions.text import clean_sql_text, ignoring_case, truncate_text
from trailsync.operators.dedup import keep_unseen
from trailsync.operators.layout import append_layout
from trailsync.operators.ordering import JOINED_LEADING, order_of
from trailsync.operators.paging import at_or_after, time_bound
from trailsync.plans.listing import JOINED_ORDER_SQL, JOINED_ROWS_SQL
from trailsync.plans.replication import CLEANED_TEXT_SQL, first_new_per_key
from trailsync.schema import (
    APPEND_REPLICA_COLUMNS,
    EVENT_TIME,
    KEYED_REPLICA_SCHEMA,
    SESSION,
    SQL_TEXT,
    TRAIL_COLUMNS,
    TRAIL_SCHEMA,
    width_of,
)
from trailsync.session import work_folder
from trailsync.sources.json_export import as_json, write_json_lines
from trailsync.sources.tables import ensure_table, overwrite, read_path, read_table, reads_from, replace_from_self, table_path

# ---------------------------------------------------------------- operators


def distinct_values(df: DataFrame, column: str, ignore_case: bool = False) -> DataFrame:
    """Distinct values of one column, NULL forming one row.

    Comparison is binary. ``ignore_case`` lower-cases first and returns the
    lower-cased values. A partial aggregate runs before the shuffle, so a
    value held by most rows still costs one row per task.
    """
    c = ignoring_case(column) if ignore_case else F.col(column)
    return df.select(c.alias(column)).distinct()


def latest(df: DataFrame) -> DataFrame:
    """The first row in ORDER (newest), or no row.

    A one-column scalar subquery finds the newest event time first; it reaches
    the scan as a pushed filter, so only the row groups holding the newest
    rows are read in full.
    """
    newest = at_or_after(df, time_bound(df, 1))
    return newest.orderBy(*order_of(newest, JOINED_LEADING)).limit(1)


def distinct_events(replica: DataFrame) -> DataFrame:
    """One row per stored event: rows equal on the 20 trail columns and
    sql_text (NULL equal to NULL) are copies; positions are ignored."""
    return replica.select(*TRAIL_COLUMNS, SQL_TEXT).dropDuplicates()


def missing_from(trail: DataFrame, replica: DataFrame) -> DataFrame:
    """Distinct trail rows up to the replica's newest event time that equal no
    replica row on the 20 trail columns (NULL equal to NULL).

    EXCEPT DISTINCT plans as a null-safe anti-join on all 20 columns, so rows
    of one hot session still hash apart.
    """
    mark = replica.agg(F.max(EVENT_TIME)).scalar()
    upto = trail.where(F.col(EVENT_TIME) <= mark).select(*TRAIL_COLUMNS)
    return upto.subtract(replica.select(*TRAIL_COLUMNS))


def copy_unseen_uuids(source: DataFrame, target: DataFrame) -> DataFrame:
    """Source rows whose uuid equals no target uuid; a NULL uuid never matches."""
    return keep_unseen(source, F.col("uuid"), target, F.col("uuid"))


# --------------------------------------------------------------------- jobs


def _keyed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "replica_keyed")


def _appended(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "replica_append")


def ensure_replica_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create the keyed replica with its 23-column layout if absent; an existing
    table is left exactly as it is."""
    return ensure_table(spark, table_path(folder, "replica_keyed"), KEYED_REPLICA_SCHEMA)


def scan_replica(spark: SparkSession, folder: str) -> DataFrame:
    """The whole keyed replica as stored."""
    return _keyed(spark, folder)


def export_replica_json(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed replica as one JSON object per row, keyed by uuid."""
    replica = _keyed(spark, folder)
    return as_json(replica, "uuid", replica.columns)


def write_replica_json(spark: SparkSession, folder: str, target: str) -> None:
    """Write the keyed replica's JSON objects as JSON lines."""
    write_json_lines(export_replica_json(spark, folder), target)


def distinct_os_usernames(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_values(_keyed(spark, folder), "os_username")


def distinct_os_usernames_ignore_case(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_values(_keyed(spark, folder), "os_username", ignore_case=True)


def distinct_action_names(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_values(_keyed(spark, folder), "action_name")


def latest_record(spark: SparkSession, folder: str) -> DataFrame:
    """The append replica's newest row, the mark the gated sync reads."""
    return latest(_appended(spark, folder))


def dedupe_replica_append(spark: SparkSession, folder: str) -> DataFrame:
    """The append replica with copies from overlapping or repeated polls removed."""
    return distinct_events(_appended(spark, folder))


def repair_append_replica(spark: SparkSession, path: str) -> DataFrame:
    """Replace an append replica's rows with one stored row of each distinct event, all 23 columns unchanged.

    Returns the repaired replica. The old table is kept beside it.
    """
    replica = read_path(spark, path)
    replace_from_self(replica.dropDuplicates([*TRAIL_COLUMNS, SQL_TEXT]).select(*APPEND_REPLICA_COLUMNS), path)
    return read_path(spark, path)


def with_newest_events(replica: DataFrame, trail: DataFrame, detail: DataFrame) -> DataFrame:
    """Replica rows, those of sessions with a later event showing the newest one.

    Such a row keeps its uuid and has no page position any more. Rows without a
    session never change.
    """
    known = replica.where(F.col(SESSION).isNotNull())
    newest = first_new_per_key(trail.where(F.col(SESSION).isNotNull()), detail, SESSION)
    newest = newest.select(F.struct(*TRAIL_COLUMNS, SQL_TEXT).alias("_newest"), F.col(SESSION).alias("_session"))
    later = F.coalesce(F.col("_newest")[EVENT_TIME] > F.col(EVENT_TIME), F.lit(False))
    taken = {c: F.when(later, F.col("_newest")[c]).otherwise(F.col(c)) for c in [*TRAIL_COLUMNS, SQL_TEXT]}
    taken["rnum"] = F.when(~later, F.col("rnum"))
    shown = known.join(newest, F.col(SESSION) == F.col("_session"), "left").select(*(taken.get(c, F.col(c)).alias(c) for c in replica.columns))
    return shown.union(replica.where(F.col(SESSION).isNull()))


def _cut(column: str) -> Column:
    """A trail column as the keyed replica stores it: strings are cut to its widths."""
    return F.left(column, F.lit(width_of(column))) if isinstance(TRAIL_SCHEMA[column].dataType, StringType) else F.col(column)


def united(appended: DataFrame, keyed: DataFrame) -> DataFrame:
    """Every distinct event of ``appended``, and those of ``keyed`` that it lacks, in the append replica's layout.

    The keyed replica cuts strings, so events are compared after the same cut and
    the uncut row stays. SQL text is cleaned first. Page positions become NULL.
    """
    whole, short = (distinct_events(r.withColumn(SQL_TEXT, clean_sql_text(SQL_TEXT))) for r in (appended, keyed))
    held = whole.select(*(_cut(c).alias(f"_{c}") for c in TRAIL_COLUMNS), F.col(SQL_TEXT).alias(f"_{SQL_TEXT}"))
    same = [_cut(c).eqNullSafe(F.col(f"_{c}")) for c in TRAIL_COLUMNS] + [F.col(SQL_TEXT).eqNullSafe(F.col(f"_{SQL_TEXT}"))]
    return append_layout(whole.union(short.join(held, same, "left_anti")), clean=False)


def with_late_text(replica: DataFrame, detail: DataFrame) -> DataFrame:
    """Replica rows, those without SQL text given that of their raw records: the smallest
    by code point after the cut to 4,000, which the listing puts first."""
    texts = (
        detail.where(F.col(SESSION).isNotNull() & F.col(SQL_TEXT).isNotNull())
        .groupBy(F.col(SESSION).alias("_session"), F.col(EVENT_TIME).alias("_time"))
        .agg(F.min(truncate_text(SQL_TEXT)).alias("_text"))
    )
    bare = replica.where(F.col(SQL_TEXT).isNull())
    found = bare.join(texts, (F.col(SESSION) == F.col("_session")) & (F.col(EVENT_TIME) == F.col("_time")), "left")
    found = found.select(*(F.col("_text").alias(c) if c == SQL_TEXT else F.col(c) for c in replica.columns))
    return found.union(replica.where(F.col(SQL_TEXT).isNotNull()))


def coverage_by_day(trail: DataFrame, keyed: DataFrame, appended: DataFrame) -> DataFrame:
    """For each day of ``trail``: its distinct events, and how many of them either replica holds.

    Events are compared on the 20 trail columns, cut to the replica's widths.
    One aggregation over all three tables finds what they share.
    """
    cut = [_cut(c).alias(c) for c in TRAIL_COLUMNS]
    marks = ("in_trail", "in_keyed", "in_append")
    all_rows = None
    for mark, table in zip(marks, (trail, keyed, appended), strict=True):
        rows = table.select(*cut, *(F.lit(m == mark).alias(m) for m in marks))
        all_rows = rows if all_rows is None else all_rows.union(rows)
    events = all_rows.groupBy(*TRAIL_COLUMNS).agg(*(F.max(m).alias(m) for m in marks)).where("in_trail")
    return events.groupBy(F.to_date(EVENT_TIME).alias("event_date")).agg(
        F.count(F.lit(1)).alias("source_events"), F.count_if("in_keyed").alias("keyed_events"), F.count_if("in_append").alias("append_events")
    )


def replica_coverage_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """How complete both replicas are, day by day."""
    return coverage_by_day(read_table(spark, folder, "audit_trail"), _keyed(spark, folder), _appended(spark, folder))


def refresh_replica_sessions(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the keyed replica to ``target`` with each stored session at its newest event, and return it.

    ``target`` may be the replica itself; the old table is then kept beside it.
    """
    replica, trail, detail = (read_table(spark, folder, t) for t in ("replica_keyed", "audit_trail", "audit_detail"))
    rows, target = with_newest_events(replica, trail, detail), target or work_folder(spark, "replica")
    (replace_from_self if reads_from(replica, target) else overwrite)(rows, target)
    return read_path(spark, target)


def fill_late_sql_text(spark: SparkSession, path: str, detail: DataFrame) -> DataFrame:
    """Complete the keyed replica at ``path`` with SQL texts that came late, and return it.

    The old table is kept beside it.
    """
    replace_from_self(with_late_text(read_path(spark, path), detail), path)
    return read_path(spark, path)


def merge_replicas(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write both replicas, united with each stored event once, to ``target``, and return that table."""
    target = target or work_folder(spark, "merged-replica")
    overwrite(united(_appended(spark, folder), _keyed(spark, folder)), target)
    return read_path(spark, target)


def replica_append_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Trail events up to the append replica's mark that it does not hold."""
    return missing_from(read_table(spark, folder, "audit_trail"), _appended(spark, folder))


# ---------------------------------------------------------- reference SQL

DISTINCT_OS_USERNAMES_SQL = "SELECT DISTINCT os_username FROM replica_keyed"

DISTINCT_OS_USERNAMES_IGNORE_CASE_SQL = "SELECT DISTINCT lower(os_username) AS os_username FROM replica_keyed"

DISTINCT_ACTION_NAMES_SQL = "SELECT DISTINCT action_name FROM replica_keyed"

SCAN_REPLICA_SQL = "SELECT * FROM replica_keyed"

ENSURE_REPLICA_TABLE_SQL = SCAN_REPLICA_SQL

LATEST_RECORD_SQL = """
SELECT * FROM replica_append
ORDER BY event_timestamp DESC NULLS FIRST,
  TRY_CAST(entry_id AS DECIMAL(38,0)) DESC NULLS LAST,
  sessionid ASC NULLS LAST, sql_text ASC NULLS LAST,
  audit_type ASC NULLS LAST, os_username ASC NULLS LAST, userhost ASC NULLS LAST,
  terminal ASC NULLS LAST, instance_id ASC NULLS LAST, dbid ASC NULLS LAST,
  authentication_type ASC NULLS LAST, dbusername ASC NULLS LAST,
  client_program_name ASC NULLS LAST, entry_id ASC NULLS LAST, statement_id ASC NULLS LAST,
  event_timestamp_utc ASC NULLS LAST, action_name ASC NULLS LAST, return_code ASC NULLS LAST,
  os_process ASC NULLS LAST, transaction_id ASC NULLS LAST, scn ASC NULLS LAST,
  object_schema ASC NULLS LAST, rnum ASC NULLS LAST, rn ASC NULLS LAST
LIMIT 1
"""

_TRAIL_LIST = ", ".join(TRAIL_COLUMNS)

DEDUPE_REPLICA_APPEND_SQL = f"SELECT DISTINCT {_TRAIL_LIST}, sql_text FROM replica_append"

REPLICA_APPEND_MISSING_SQL = f"""
SELECT {_TRAIL_LIST} FROM audit_trail
WHERE event_timestamp <= (SELECT max(event_timestamp) FROM replica_append)
EXCEPT
SELECT {_TRAIL_LIST} FROM replica_append
"""

REFRESH_REPLICA_SESSIONS_SQL = f"""
WITH newest AS (
  SELECT * FROM ({JOINED_ROWS_SQL}) joined WHERE sessionid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sessionid ORDER BY {JOINED_ORDER_SQL}) = 1
)
SELECT n.* EXCLUDE (sql_text), CAST(NULL AS INTEGER) AS rnum, r.uuid, n.sql_text
FROM replica_keyed r JOIN newest n ON r.sessionid = n.sessionid AND n.event_timestamp > r.event_timestamp
UNION ALL BY NAME
SELECT r.* FROM replica_keyed r WHERE NOT EXISTS (
  SELECT 1 FROM newest n WHERE r.sessionid = n.sessionid AND n.event_timestamp > r.event_timestamp)
"""

REPLICA_COVERAGE_BY_DAY_SQL = """
WITH cut AS (
  SELECT 0 AS t, * FROM audit_trail
  UNION ALL BY NAME SELECT 1 AS t, * EXCLUDE (rnum, uuid, sql_text) FROM replica_keyed
  UNION ALL BY NAME SELECT 2 AS t, * EXCLUDE (rnum, rn, sql_text) FROM replica_append
), events AS (
  SELECT event_timestamp, bool_or(t = 0) AS here, bool_or(t = 1) AS keyed, bool_or(t = 2) AS appended FROM cut
  GROUP BY event_timestamp, event_timestamp_utc, return_code, left(client_program_name, 255),
    left(audit_type, 50), left(sessionid, 50), left(os_username, 50), left(userhost, 50), left(terminal, 50),
    left(instance_id, 50), left(dbid, 50), left(authentication_type, 50), left(dbusername, 50), left(entry_id, 50),
    left(statement_id, 50), left(action_name, 50), left(os_process, 50), left(transaction_id, 50), left(scn, 50),
    left(object_schema, 50)
)
SELECT CAST(event_timestamp AS DATE) AS event_date, count(*) AS source_events,
  count_if(keyed) AS keyed_events, count_if(appended) AS append_events
FROM events WHERE here GROUP BY 1
"""

_STRINGS = [c for c in TRAIL_COLUMNS if isinstance(TRAIL_SCHEMA[c].dataType, StringType)]
_SAME_CUT_SQL = " AND ".join(
    f"left(k.{c}, {width_of(c)}) IS NOT DISTINCT FROM left(a.{c}, {width_of(c)})" if c in _STRINGS else f"k.{c} IS NOT DISTINCT FROM a.{c}"
    for c in TRAIL_COLUMNS
)

MERGE_REPLICAS_SQL = f"""
WITH a AS (SELECT DISTINCT {_TRAIL_LIST}, {CLEANED_TEXT_SQL} AS sql_text FROM replica_append),
k AS (SELECT DISTINCT {_TRAIL_LIST}, {CLEANED_TEXT_SQL} AS sql_text FROM replica_keyed)
SELECT *, CAST(NULL AS INTEGER) AS rnum, CAST(NULL AS INTEGER) AS rn FROM (
  SELECT * FROM a
  UNION ALL
  SELECT * FROM k WHERE NOT EXISTS (SELECT 1 FROM a WHERE k.sql_text IS NOT DISTINCT FROM a.sql_text AND {_SAME_CUT_SQL}))
"""

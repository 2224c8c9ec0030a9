"""Typed lookups of one event's SQL text by session and instant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsync.functions.time import parse_event_time
from trailsync.operators.enrich import JOIN_KEYS, joinable_detail
from trailsync.schema import EVENT_TIME, SESSION
from trailsync.sources.tables import read_table

#: With more to look up, most row groups hold one of the sessions anyway.
FEW_LOOKUPS = 10


def parsed_lookups(lookups: DataFrame) -> DataFrame:
    """``lookup_id``, ``sessionid`` and the typed instant (NULL if unreadable)."""
    return lookups.select("lookup_id", SESSION, parse_event_time("event_timestamp_text").alias(EVENT_TIME))


def answer_lookups(lookups: DataFrame, detail: DataFrame) -> DataFrame:
    """One row per detail record matching a lookup's session and instant.

    Unreadable or NULL lookups are dropped before the join; the join is an
    ordinary equi-join on both keys, so the planner may broadcast the lookups
    when they are small and shuffle otherwise. The sessions of up to FEW_LOOKUPS
    lookups also become a filter of the scan, which then reads the texts only in
    row groups that may hold one of them.
    """
    wanted = parsed_lookups(lookups).where(F.col(SESSION).isNotNull() & F.col(EVENT_TIME).isNotNull())
    first = lookups.select(SESSION).limit(FEW_LOOKUPS + 1).collect()
    if len(first) <= FEW_LOOKUPS:
        detail = detail.where(F.col(SESSION).isin([r[0] for r in first if r[0] is not None]))
    records = joinable_detail(detail, extra=("os_user",))
    found = wanted.join(records, JOIN_KEYS)
    return found.select("lookup_id", "os_user", SESSION, EVENT_TIME, "sql_text")


def parse_lookup_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Each lookup's typed instant, read from the two accepted text formats."""
    return parsed_lookups(read_table(spark, folder, "text_lookups")).select("lookup_id", EVENT_TIME)


def lookup_sql_text(spark: SparkSession, folder: str) -> DataFrame:
    """Answer typed lookups with the SQL text of the matching raw records."""
    return answer_lookups(read_table(spark, folder, "text_lookups"), read_table(spark, folder, "audit_detail"))


# ---------------------------------------------------------- reference SQL

_PARSED_SQL = r"""
SELECT lookup_id, sessionid,
  CASE
    WHEN regexp_full_match(s, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\.[0-9]{1,6})?')
    THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d.%s',
        CAST(regexp_extract(s, '^([0-9]{4})-', 1) AS INTEGER),
        CAST(regexp_extract(s, '^[0-9]{4}-([0-9]{1,2})-', 1) AS INTEGER),
        CAST(regexp_extract(s, '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2}) ', 1) AS INTEGER),
        CAST(regexp_extract(s, ' ([0-9]{1,2}):', 1) AS INTEGER),
        CAST(regexp_extract(s, ':([0-9]{1,2}):', 1) AS INTEGER),
        CAST(regexp_extract(s, ':[0-9]{1,2}:([0-9]{1,2})', 1) AS INTEGER),
        rpad(regexp_extract(s, '\.([0-9]{1,6})$', 1), 6, '0')) AS TIMESTAMP)
    WHEN regexp_full_match(s, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\.[0-9]{1,6})? [AaPp][Mm]')
     AND CAST(regexp_extract(s, ' ([0-9]{1,2}):', 1) AS INTEGER) BETWEEN 1 AND 12
    THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d.%s',
        CAST(regexp_extract(s, '/([0-9]{4}) ', 1) AS INTEGER),
        CAST(regexp_extract(s, '^([0-9]{1,2})/', 1) AS INTEGER),
        CAST(regexp_extract(s, '^[0-9]{1,2}/([0-9]{1,2})/', 1) AS INTEGER),
        CAST(regexp_extract(s, ' ([0-9]{1,2}):', 1) AS INTEGER) % 12
          + CASE WHEN upper(right(s, 2)) = 'PM' THEN 12 ELSE 0 END,
        CAST(regexp_extract(s, ':([0-9]{1,2}):', 1) AS INTEGER),
        CAST(regexp_extract(s, ':[0-9]{1,2}:([0-9]{1,2})', 1) AS INTEGER),
        rpad(regexp_extract(s, '\.([0-9]{1,6}) ', 1), 6, '0')) AS TIMESTAMP)
  END AS event_timestamp
FROM (SELECT *, trim(event_timestamp_text, ' ') AS s FROM text_lookups)
"""

# Lookups whose fields are out of range parse to NULL: hours above 23, minutes
# or seconds above 59 fail the cast.
PARSE_LOOKUP_TIMESTAMPS_SQL = f"SELECT lookup_id, event_timestamp FROM ({_PARSED_SQL})"

LOOKUP_SQL_TEXT_SQL = f"""
SELECT l.lookup_id, d.os_user, d.sessionid, d.event_timestamp, substring(d.sql_text, 1, 4000) AS sql_text
FROM ({_PARSED_SQL}) l
JOIN audit_detail d ON d.sessionid = l.sessionid AND d.event_timestamp = l.event_timestamp
"""

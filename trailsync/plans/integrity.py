"""Reports on what a replica lost, and on stored SQL text that its raw records no longer confirm."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailsync.functions.text import clean_sql_text
from trailsync.operators.enrich import JOIN_KEYS, joinable_detail
from trailsync.plans.replication import CLEANED_TEXT_SQL
from trailsync.schema import EVENT_TIME, SESSION, SQL_TEXT
from trailsync.sources.tables import read_table

#: Entry numbers of a session that one task looks at together.
SPAN = 10_000


def missing_entries(events: DataFrame, span: int = SPAN) -> DataFrame:
    """The runs of entry numbers that ``events`` lacks within its sessions.

    A session numbers its entries from 1, so a hole shows without the source at
    hand; what follows the last entry does not. ``after_time`` is the newest time of
    the entry before the hole (NULL before the first one), ``before_time`` the oldest of the one behind it.
    Events without a session or a positive whole number are left out.

    Each session is looked at in spans of numbers, so a session that holds a large part of all
    events is spread over tasks; only each span's last entry is compared across them.
    """
    number = F.col("entry_id").try_cast("bigint")
    entries = (
        events.select(SESSION, number.alias("number"), EVENT_TIME)
        .where(F.col(SESSION).isNotNull() & (F.col("number") > 0))
        .groupBy(SESSION, "number")
        .agg(F.min(EVENT_TIME).alias("before_time"), F.max(EVENT_TIME).alias("last_time"))
        .withColumns({"span": F.floor(F.col("number") / span), "entry": F.struct("number", "last_time")})
    )
    before = lambda keys, order: F.lag("entry").over(Window.partitionBy(*keys).orderBy(order))
    ends = entries.groupBy(SESSION, "span").agg(F.max("entry").alias("entry"))
    ends = ends.select(F.col(SESSION).alias("of"), F.col("span").alias("at"), before([SESSION], "span").alias("in_earlier_span"))
    # Only a span's first entry looks at the spans before it.
    found = entries.withColumn("in_span", before([SESSION, "span"], "number")).where("in_span IS NULL OR number > in_span.number + 1")
    found = found.join(ends, (F.col(SESSION) == F.col("of")) & (F.col("span") == F.col("at")))
    found = found.withColumn("previous", F.coalesce("in_span", "in_earlier_span"))
    first = F.coalesce("previous.number", F.lit(0)) + 1
    holes = found.where(F.col("number") > first)
    return holes.select(
        SESSION, first.alias("first_missing"), (F.col("number") - 1).alias("last_missing"), F.col("previous.last_time").alias("after_time"), "before_time"
    )


def unconfirmed_texts(replica: DataFrame, detail: DataFrame) -> DataFrame:
    """Stored SQL texts that no raw record of the same session and instant has.

    Both sides are compared as the append replica stores text: cut, then cleaned.
    ``events`` counts the stored rows, ``records`` the raw records of that session and
    instant today; none means that they are gone. ``current_sql_text`` is the first of their texts by code point.
    """
    records = joinable_detail(detail).withColumn(SQL_TEXT, clean_sql_text(SQL_TEXT))
    stored = replica.where(F.col(SQL_TEXT).isNotNull()).withColumn(SQL_TEXT, clean_sql_text(SQL_TEXT))
    stored = stored.groupBy(*JOIN_KEYS, SQL_TEXT).agg(F.count("*").alias("events"))
    changed = stored.join(records, [*JOIN_KEYS, SQL_TEXT], "left_anti")
    today = records.groupBy(*JOIN_KEYS).agg(F.count("*").alias("records"), F.min(SQL_TEXT).alias("current_sql_text"))
    return changed.join(today, JOIN_KEYS, "left").select(
        *JOIN_KEYS, SQL_TEXT, "events", F.coalesce("records", F.lit(0)).alias("records"), "current_sql_text"
    )


def session_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Entries that the append replica lacks within the sessions it holds."""
    return missing_entries(read_table(spark, folder, "replica_append"))


def changed_sql_text(spark: SparkSession, folder: str) -> DataFrame:
    """SQL texts of the append replica that differ from their raw records."""
    return unconfirmed_texts(read_table(spark, folder, "replica_append"), read_table(spark, folder, "audit_detail"))


# ---------------------------------------------------------- reference SQL

SESSION_GAPS_SQL = """
WITH entries AS (
  SELECT sessionid, TRY_CAST(entry_id AS BIGINT) AS number, min(event_timestamp) AS before_time, max(event_timestamp) AS last_time
  FROM replica_append WHERE sessionid IS NOT NULL AND TRY_CAST(entry_id AS BIGINT) > 0 GROUP BY ALL
), pairs AS (
  SELECT *, coalesce(lag(number) OVER w, 0) AS previous, lag(last_time) OVER w AS after_time
  FROM entries WINDOW w AS (PARTITION BY sessionid ORDER BY number)
)
SELECT sessionid, previous + 1 AS first_missing, number - 1 AS last_missing, after_time, before_time
FROM pairs WHERE number > previous + 1
"""

CHANGED_SQL_TEXT_SQL = f"""
WITH records AS (
  SELECT sessionid, event_timestamp, {CLEANED_TEXT_SQL} AS sql_text
  FROM (SELECT * REPLACE (substring(sql_text, 1, 4000) AS sql_text) FROM audit_detail)
), stored AS (
  SELECT sessionid, event_timestamp, {CLEANED_TEXT_SQL} AS sql_text, count(*) AS events
  FROM replica_append WHERE sql_text IS NOT NULL GROUP BY ALL
)
SELECT s.*,
  (SELECT count(*) FROM records r WHERE r.sessionid = s.sessionid AND r.event_timestamp = s.event_timestamp) AS records,
  (SELECT min(r.sql_text) FROM records r WHERE r.sessionid = s.sessionid AND r.event_timestamp = s.event_timestamp) AS current_sql_text
FROM stored s
WHERE NOT EXISTS (
  SELECT 1 FROM records r WHERE r.sessionid = s.sessionid AND r.event_timestamp = s.event_timestamp AND r.sql_text = s.sql_text)
"""

"""Security reports over the audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailsync.functions.text import ignoring_case
from trailsync.functions.time import truncate_to_hour
from trailsync.schema import EVENT_TIME, SESSION, TRAIL_COLUMNS
from trailsync.sources.tables import read_table


def failed_logons(trail: DataFrame) -> DataFrame:
    """Each user's runs of failed logons: those with the same next successful logon, or with none.

    Copies of an event count once. NULL is a user of its own. Logons are counted
    by user and time first. Then each user's time is looked at hour by hour, so
    no task holds more of a busy user than an hour and a row for every other one.
    """
    logons = trail.where(F.col("action_name") == "LOGON").select(*TRAIL_COLUMNS).dropDuplicates()
    failed = F.coalesce(F.col("return_code") != 0, F.lit(True))
    times = logons.groupBy("os_username", EVENT_TIME).agg(F.count_if(failed).alias("failed"), F.count_if(~failed).alias("passed"))
    times = times.withColumn("hour", truncate_to_hour(EVENT_TIME)).withColumn("passed_at", F.when(F.col("passed") > 0, F.col(EVENT_TIME)))
    # Backwards in time, what came before is what comes next.
    later = lambda keys, time: Window.partitionBy(*keys).orderBy(F.col(time).desc()).rowsBetween(Window.unboundedPreceding, -1)
    hours = times.groupBy("os_username", "hour").agg(F.min("passed_at").alias("first"))
    hours = hours.select(F.col("os_username").alias("user"), F.col("hour").alias("of"), F.min("first").over(later(["os_username"], "hour")).alias("in_later_hour"))
    times = times.withColumn("in_hour", F.min("passed_at").over(later(["os_username", "hour"], EVENT_TIME))).where("failed > 0")
    found = times.join(hours, F.col("os_username").eqNullSafe(F.col("user")) & F.col("hour").eqNullSafe(F.col("of")))
    runs = found.groupBy("os_username", F.coalesce("in_hour", "in_later_hour").alias("succeeded_at")).agg(
        F.min(EVENT_TIME).alias("first_failed_at"), F.max(EVENT_TIME).alias("last_failed_at"), F.sum("failed").alias("failed_logons")
    )
    return runs.select("os_username", "first_failed_at", "last_failed_at", "failed_logons", "succeeded_at")


def users_of_shared_sessions(trail: DataFrame) -> DataFrame:
    """The OS users and the hosts of each session in which events name several of them.

    ``names`` counts those of a session, by ``kind`` (``os_username`` or
    ``userhost``). ``alone`` tells whether no other was seen from ``first_at`` to
    ``last_at``: where all are, the session went from hand to hand; else it is
    pooled. Names are compared in lower case and without blanks at their end.
    Events without a session, a time or a name say nothing.

    Tasks first reduce their events to a row for each name, so a pooled session
    costs no more than its users and hosts.
    """
    kinds = ("os_username", "userhost")
    named = F.explode(F.array(*(F.struct(F.lit(c).alias("kind"), ignoring_case(F.rtrim(c)).alias("name")) for c in kinds)))
    events = trail.where(F.col(SESSION).isNotNull() & F.col(EVENT_TIME).isNotNull()).select(SESSION, EVENT_TIME, named.alias("by"))
    seen = events.where("by.name <> ''").groupBy(SESSION, "by.kind", "by.name").agg(F.min(EVENT_TIME).alias("first_at"), F.max(EVENT_TIME).alias("last_at"))
    session = Window.partitionBy(SESSION, "kind")
    in_order = session.orderBy("first_at", "name")
    before = F.max("last_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.lead("first_at").over(in_order)
    alone = F.coalesce(before < F.col("first_at"), F.lit(True)) & F.coalesce(after > F.col("last_at"), F.lit(True))
    return seen.select("*", F.count("*").over(session).alias("names"), alone.alias("alone")).where("names > 1")


def failed_logon_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of failed logons in the audit trail, and when a successful logon followed."""
    return failed_logons(read_table(spark, folder, "audit_trail"))


def session_owner_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of the audit trail that several OS users or hosts used, and when each of them did."""
    return users_of_shared_sessions(read_table(spark, folder, "audit_trail"))


# ---------------------------------------------------------- reference SQL

FAILED_LOGON_RUNS_SQL = """
WITH logons AS (SELECT DISTINCT * FROM audit_trail WHERE action_name = 'LOGON'),
failed AS (
  SELECT os_username, event_timestamp, (
    SELECT min(s.event_timestamp) FROM logons s
    WHERE s.return_code = 0 AND s.os_username IS NOT DISTINCT FROM f.os_username AND s.event_timestamp > f.event_timestamp
  ) AS succeeded_at
  FROM logons f WHERE return_code <> 0
)
SELECT os_username, min(event_timestamp) AS first_failed_at, max(event_timestamp) AS last_failed_at,
  count(*) AS failed_logons, succeeded_at
FROM failed GROUP BY os_username, succeeded_at
"""

SESSION_OWNER_CHANGES_SQL = """
WITH named AS (
  SELECT sessionid, event_timestamp, 'os_username' AS kind, lower(rtrim(os_username, ' ')) AS name FROM audit_trail
  UNION ALL
  SELECT sessionid, event_timestamp, 'userhost', lower(rtrim(userhost, ' ')) FROM audit_trail
), seen AS (
  SELECT sessionid, kind, name, min(event_timestamp) AS first_at, max(event_timestamp) AS last_at
  FROM named WHERE sessionid IS NOT NULL AND event_timestamp IS NOT NULL AND name <> '' GROUP BY ALL
)
SELECT s.*,
  (SELECT count(*) FROM seen o WHERE o.sessionid = s.sessionid AND o.kind = s.kind) AS names,
  NOT EXISTS (
    SELECT 1 FROM seen o
    WHERE o.sessionid = s.sessionid AND o.kind = s.kind AND o.name <> s.name AND o.first_at <= s.last_at AND o.last_at >= s.first_at
  ) AS alone
FROM seen s WHERE names > 1
"""

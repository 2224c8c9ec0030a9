"""Keep every session's newest event current while trail files arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailsync.operators.dedup import keep_unseen
from trailsync.operators.layout import keyed_layout
from trailsync.operators.ordering import key_of
from trailsync.plans.replication import first_new_per_key
from trailsync.schema import KEYED_REPLICA_SCHEMA, SESSION, SQL_TEXT, TRAIL_COLUMNS
from trailsync.streaming.replication import SESSION_POLICY, each_batch, replica_table, trail_stream

EVENT = [*TRAIL_COLUMNS, SQL_TEXT]


def newer_sessions(newest: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``newest``, one for each session, that the stored rows lack or that come before one of them in ORDER."""
    last = stored.groupBy(F.col(SESSION).alias("_session")).agg(F.max(key_of(EVENT)).alias("_last"))
    met = newest.join(last, F.col(SESSION) == F.col("_session"), "left")
    return met.where(F.col("_last").isNull() | (key_of(EVENT) < F.col("_last"))).select(*EVENT)


def with_newer(stored: DataFrame, newer: DataFrame) -> DataFrame:
    """Stored rows, each showing its session's row of ``newer`` if that comes first in ORDER, and the sessions not stored yet.

    A row keeps its uuid; one that changes has no page position any more.
    """
    offered = newer.select(F.struct(*EVENT).alias("_new"), key_of(EVENT).alias("_key"), F.col(SESSION).alias("_session"))
    takes = F.coalesce(F.col("_key") < key_of(EVENT), F.lit(False))
    met = stored.join(offered, F.col(SESSION) == F.col("_session"), "left").withColumn("_takes", takes)
    taken = {c: F.when(F.col("_takes"), F.col("_new")[c]).otherwise(F.col(c)) for c in EVENT}
    taken["rnum"] = F.when(~F.col("_takes"), F.col("rnum"))
    shown = met.select(*(taken.get(c, F.col(c)).alias(c) for c in KEYED_REPLICA_SCHEMA.fieldNames()))
    return shown.union(keyed_layout(keep_unseen(newer, F.col(SESSION), stored, F.col(SESSION))))


def start_current_sessions(
    spark: SparkSession,
    source: str,
    detail: Callable[[], DataFrame],
    target: str,
    checkpoint: str,
    *,
    replica: DataFrame | None = None,
    buckets: int = 32,
    trigger: dict | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the keyed replica at ``target`` showing each session's newest joined event.

    If there is no such table yet, it begins with the rows of ``replica``, dealt
    to ``buckets`` by session. A micro-batch reads the buckets of its sessions
    and writes those in which a row changes; readers see all its changes or
    none. Rows without a session stay as they are, and none are added.
    """
    table = replica_table(spark.createDataFrame([], KEYED_REPLICA_SCHEMA) if replica is None else replica, target, SESSION_POLICY, buckets)

    def work(batch: DataFrame, name: tuple[str, int]) -> None:
        if table.has(name):
            return
        known = batch.where(F.col(SESSION).isNotNull())
        newest = first_new_per_key(known, detail(), SESSION)
        # Read more than once: to find what changes, and to write it.
        newer = newer_sessions(newest, table.read(table.buckets_of(known))).checkpoint()
        changing = table.buckets_of(newer)
        table.replace(with_newer(table.read(changing), newer), changing, name)

    return each_batch(trail_stream(spark, source, files_per_trigger), checkpoint, work, trigger)

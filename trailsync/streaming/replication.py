"""Continuous replication of the audit trail with Structured Streaming.

Trail files are read as a stream in arrival order; each micro-batch is joined
to the detail records there are by then and handed to a replication policy inside
``foreachBatch``. Rows go into the replica's own table, which has versions: it
knows which micro-batches it holds, so one replayed after a failure adds
nothing, and the checkpoint makes a restarted query resume after the last
committed micro-batch. Under the session policy the replica is dealt to buckets
by session, and a micro-batch reads only the buckets of its own sessions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trailsync.functions.text import clean_sql_text
from trailsync.operators.conform import REASON, conform, misfits
from trailsync.operators.enrich import attach_sql_text
from trailsync.operators.layout import append_layout, keyed_layout
from trailsync.operators.ordering import joined_order
from trailsync.operators.paging import time_bound
from trailsync.plans import replication as policies
from trailsync.schema import (
    APPEND_REPLICA_SCHEMA,
    EVENT_TIME,
    KEYED_REPLICA_SCHEMA,
    SESSION,
    SQL_TEXT,
    TRAIL_COLUMNS,
    TRAIL_SCHEMA,
)
from trailsync.sources.tables import check_schema
from trailsync.sources.versions import VersionedTable, create, stream_name

SESSION_POLICY = "session"
INSTANT_POLICY = "instant"
APPEND_POLICY = "append"
NEWER_POLICY = "newer"

LAYOUTS = {
    SESSION_POLICY: KEYED_REPLICA_SCHEMA,
    INSTANT_POLICY: KEYED_REPLICA_SCHEMA,
    APPEND_POLICY: APPEND_REPLICA_SCHEMA,
    NEWER_POLICY: APPEND_REPLICA_SCHEMA,
}

PAGE_SCHEMA = T.StructType(
    [*TRAIL_SCHEMA.fields, T.StructField(SQL_TEXT, T.StringType()), *(T.StructField(c, T.IntegerType()) for c in ("rn", "rnum"))]
)

#: Rows that don't fit the replica's columns, with the names of those columns.
REJECTED_SCHEMA = T.StructType([*TRAIL_SCHEMA.fields, T.StructField(SQL_TEXT, T.StringType()), T.StructField(REASON, T.StringType())])


def trail_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """The trail as a stream of parquet files, with its declared schema.

    Files already present are checked against the declared schema, so a
    missing or retyped column fails the job instead of reading as NULL.
    """
    try:
        existing = spark.read.parquet(source)
    except AnalysisException:
        existing = None  # no files have arrived yet
    if existing is not None:
        check_schema(existing, TRAIL_SCHEMA, source)
    reader = spark.readStream.schema(TRAIL_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def replica_table(replica: DataFrame, target: str, policy: str, buckets: int = 32) -> VersionedTable:
    """The table at ``target`` that streams can add to; made of the rows of ``replica`` if there is none yet."""
    rows = replica.select(*LAYOUTS[policy].fieldNames())
    return create(rows, target, SESSION if policy == SESSION_POLICY else None, buckets)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def rows_for_batch(policy: str, trail: DataFrame, detail: DataFrame, state: DataFrame) -> DataFrame:
    """The rows one micro-batch of trail events stores under ``policy``.

    Keyed policies join only the leading rows of unseen keys, and the
    high-water-mark policy filters by the mark before joining.
    """
    if policy == SESSION_POLICY:
        return keyed_layout(policies.first_new_per_key(trail, detail, SESSION, state))
    if policy == INSTANT_POLICY:
        # Only stored rows within the batch's time span can share an instant
        # with it; the span reaches the state's scans as pushed filters.
        earliest = trail.agg(F.min(EVENT_TIME)).scalar()
        latest = trail.agg(F.max(EVENT_TIME)).scalar()
        state = state.where((F.col(EVENT_TIME) >= earliest) & (F.col(EVENT_TIME) <= latest))
        return keyed_layout(policies.first_new_per_key(trail, detail, EVENT_TIME, state))
    if policy == APPEND_POLICY:
        return append_layout(attach_sql_text(trail, detail))
    if policy == NEWER_POLICY:
        # A mark older than the batch's earliest time passes every batch row,
        # as no mark does, so only stored times from that point on matter.
        earliest = trail.agg(F.min(EVENT_TIME)).scalar()
        return append_layout(policies.newer_than_mark(trail, detail, state.where(F.col(EVENT_TIME) >= earliest)))
    raise ValueError(f"unknown policy {policy!r}")


def rejected_rows(bad: DataFrame, detail: DataFrame) -> DataFrame:
    """Trail rows that carry a ``reason``, with their cleaned SQL text."""
    joined = attach_sql_text(bad, detail)
    return joined.select(*TRAIL_COLUMNS, clean_sql_text(SQL_TEXT).alias(SQL_TEXT), misfits().alias(REASON))


def each_batch(
    stream: DataFrame, checkpoint: str, work: Callable[[DataFrame, tuple[str, int]], None], trigger: dict | None = None
) -> StreamingQuery:
    """Run ``work`` on each micro-batch, which is named by the stream's lasting id and its number."""

    def process(batch: DataFrame, batch_id: int) -> None:
        work(batch, (stream_name(batch.sparkSession, checkpoint), batch_id))

    return _trigger(stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint), trigger).start()


def start_sync(
    spark: SparkSession,
    source: str,
    detail: Callable[[], DataFrame],
    target: str,
    checkpoint: str,
    policy: str,
    *,
    replica: DataFrame | None = None,
    rejects: str | None = None,
    trigger: dict | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start continuous replication of the trail files at ``source`` into the replica at ``target``.

    If there is no such table yet, it begins with the rows of ``replica`` (read,
    never written), or empty. ``detail`` is called for each micro-batch, so
    records that arrive later are found. With ``rejects``, rows that don't fit
    the replica's columns go to the table there, with the reason, instead.
    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process what
    is available, then stop).
    """
    table = replica_table(spark.createDataFrame([], LAYOUTS[policy]) if replica is None else replica, target, policy)
    set_aside = None if rejects is None else create(spark.createDataFrame([], REJECTED_SCHEMA), rejects)

    def work(batch: DataFrame, name: tuple[str, int]) -> None:
        if set_aside is not None:
            # Only trail columns can fail to fit, so rows part before the join.
            batch, bad = conform(batch)
            set_aside.append(rejected_rows(bad, detail()), name)
        if not table.has(name):
            state = table.read(table.buckets_of(batch) if policy == SESSION_POLICY else None)
            # One write evaluates the rows once, so each UUID is drawn once.
            table.append(rows_for_batch(policy, batch, detail(), state), name)

    return each_batch(trail_stream(spark, source, files_per_trigger), checkpoint, work, trigger)


def start_latest_page(
    spark: SparkSession,
    source: str,
    detail: Callable[[], DataFrame],
    target: str,
    checkpoint: str,
    *,
    size: int = 100,
    trigger: dict | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the newest-first listing's first page current as events arrive.

    The top ``size`` rows of everything seen is the top ``size`` of the last
    page and the new micro-batch, so the state is one page, whatever the
    arrival order or lateness. Each page is a version of the table at ``target``.
    """
    table = create(spark.createDataFrame([], PAGE_SCHEMA), target)

    def work(batch: DataFrame, name: tuple[str, int]) -> None:
        if table.has(name):
            return
        bound = time_bound(batch, size)
        fresh = batch.where(F.col(EVENT_TIME).isNull() | (F.col(EVENT_TIME) >= bound))
        joined = attach_sql_text(fresh, detail().where(F.col(EVENT_TIME) >= bound))
        seen = joined.unionByName(table.read().select(*TRAIL_COLUMNS, SQL_TEXT))
        order = joined_order(seen)
        # One page is small enough to be numbered by one task.
        page = seen.orderBy(*order).limit(size).withColumn("rn", F.row_number().over(Window.orderBy(*order)))
        table.replace(page.withColumn("rnum", F.col("rn")), batch=name)

    return each_batch(trail_stream(spark, source, files_per_trigger), checkpoint, work, trigger)


def current_page(spark: SparkSession, target: str) -> DataFrame:
    """The page published by the newest micro-batch."""
    return VersionedTable(spark, target).read()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


"""Streams that land the trail or keep a running view of it.

Landing writes through Spark's file sink, whose commit log makes every
micro-batch visible exactly once, across restarts, to readers of the target
folder. The running list of users is a table with versions, which knows the
micro-batches that it holds, so a replayed one adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trailsync.operators.dedup import keep_unseen
from trailsync.plans.ingest import EVENT_DATE, LANDED_TRAIL_SCHEMA, with_event_date
from trailsync.sources.versions import VersionedTable, create
from trailsync.streaming.replication import each_batch, trail_stream

USERS_SCHEMA = T.StructType([T.StructField("os_username", T.StringType())])


def start_landing(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Land arriving trail files in a table partitioned by ``event_date``."""
    landed = with_event_date(trail_stream(spark, source, files_per_trigger))
    writer = (
        landed.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .partitionBy(EVENT_DATE)
        .outputMode("append")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def landed_rows(spark: SparkSession, target: str) -> DataFrame:
    """The committed rows of a landed table."""
    return spark.read.schema(LANDED_TRAIL_SCHEMA).parquet(target)


def start_distinct_users(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the list of distinct OS users seen in the trail stream.

    Each micro-batch takes its distinct users with a partial aggregate before
    any shuffle, so a user behind a third of all events still costs one row
    per task, and adds the users not stored before (NULL is one value,
    comparison exact) to the table at ``target``, which merges small files.
    """
    table = create(spark.createDataFrame([], USERS_SCHEMA), target)
    user = F.col("os_username")

    def work(batch: DataFrame, name: tuple[str, int]) -> None:
        if not table.has(name):
            table.append(keep_unseen(batch.select(user).distinct(), user, table.read(), user, null_safe=True), name)

    return each_batch(trail_stream(spark, source, files_per_trigger), checkpoint, work, trigger)


def users_seen(spark: SparkSession, target: str) -> DataFrame:
    """Every distinct OS user the stream has seen."""
    return VersionedTable(spark, target).read()

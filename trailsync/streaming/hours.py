"""Keep the listing's hourly index current while trail files arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailsync.operators.hours import COUNT, HOUR, HOUR_COUNTS, joined_counts
from trailsync.sources.versions import create
from trailsync.streaming.replication import each_batch, trail_stream


def start_hour_counts(
    spark: SparkSession,
    source: str,
    detail: Callable[[], DataFrame],
    target: str,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Add the joined rows of each micro-batch to the counts per hour in the table at ``target``.

    The table has a row for each hour of data, so it is written whole. Late
    events count in their own hour, and a replayed micro-batch changes nothing.
    """
    table = create(spark.createDataFrame([], HOUR_COUNTS), target)

    def work(batch: DataFrame, name: tuple[str, int]) -> None:
        counts = table.read().union(joined_counts(batch, detail()))
        table.replace(counts.groupBy(HOUR).agg(F.sum(COUNT).alias(COUNT)).coalesce(1), batch=name)

    return each_batch(trail_stream(spark, source, files_per_trigger), checkpoint, work, trigger)

"""An index of a newest-first listing by the hour: how many rows each hour has, and where they begin.

It has a row for each hour of data, so it stays small however many events there
are, and it finds the hours of any page without a look at the events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailsync.functions.time import truncate_to_hour
from trailsync.operators.enrich import JOIN_KEYS
from trailsync.schema import EVENT_TIME, SESSION

HOUR = "event_hour"
COUNT = "joined_rows"
HOUR_COUNTS = f"{HOUR} timestamp_ntz, {COUNT} long"


def joined_counts(trail: DataFrame, detail: DataFrame) -> DataFrame:
    """Rows of the joined listing in each hour. Only the two key columns are read.

    Both sides are counted by key first, so repeated keys cost one row in the join.
    """
    events = trail.groupBy(*JOIN_KEYS).agg(F.count(F.lit(1)).alias("_events"))
    records = detail.where(F.col(SESSION).isNotNull()).groupBy(*JOIN_KEYS).agg(F.count(F.lit(1)).alias("_records"))
    rows = F.col("_events") * F.coalesce("_records", F.lit(1))
    joined = events.join(records, JOIN_KEYS, "left")
    return joined.groupBy(truncate_to_hour(EVENT_TIME).alias(HOUR)).agg(F.sum(rows).alias(COUNT))


def listing_index(counts: DataFrame, size: int) -> DataFrame:
    """Each hour with its rows, the rank ``newest_rn`` of its first one, and the ``page`` of ``size`` rows that this is on."""
    newest = Window.orderBy(F.col(HOUR).desc_nulls_first())
    start = F.sum(COUNT).over(newest) - F.col(COUNT) + 1
    return counts.withColumn("newest_rn", start).withColumn("page", F.floor((F.col("newest_rn") - 1) / size) + 1)


def hours_of(index: DataFrame, first: int, last: int) -> tuple[Column, int] | None:
    """Where the rows ranked ``first`` to ``last`` lie: a filter for their hours, and the number of rows before these.

    None if there are no such rows.
    """
    within = index.where((F.col("newest_rn") <= last) & (F.col("newest_rn") + F.col(COUNT) > first))
    found = within.agg(
        F.min(HOUR).cast("string").alias("oldest"), F.max(HOUR).cast("string").alias("newest"), F.min("newest_rn").alias("start"), F.count_if(F.col(HOUR).isNull()).alias("untimed")
    ).first()
    if found["start"] is None:
        return None
    time = F.col(EVENT_TIME)
    bounds = F.lit(False)
    if found["oldest"] is not None:
        end = F.lit(found["newest"]).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(1))
        bounds = (time >= F.lit(found["oldest"]).cast("timestamp_ntz")) & (time < end.cast("timestamp_ntz"))
    return (time.isNull() | bounds if found["untimed"] else bounds), found["start"] - 1

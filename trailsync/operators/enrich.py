"""Attach each audit event's SQL text from the raw detail records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsync.functions.text import truncate_text
from trailsync.schema import EVENT_TIME, SESSION, SQL_TEXT, SQL_TEXT_LIMIT, TRAIL_COLUMNS

JOIN_KEYS = [SESSION, EVENT_TIME]


def joinable_detail(detail: DataFrame, limit: int = SQL_TEXT_LIMIT, extra: tuple[str, ...] = ()) -> DataFrame:
    """Detail records that can match an event, with the text already cut.

    A NULL key equals nothing, so such records are dropped before any shuffle,
    and cutting the text here keeps the join's shuffle small.
    """
    return detail.where(F.col(SESSION).isNotNull() & F.col(EVENT_TIME).isNotNull()).select(
        *JOIN_KEYS, *extra, truncate_text(SQL_TEXT, limit).alias(SQL_TEXT)
    )


def attach_sql_text(trail: DataFrame, detail: DataFrame, limit: int = SQL_TEXT_LIMIT, *, by_time: bool = False) -> DataFrame:
    """Left equi-join of events to detail records on (sessionid, event_timestamp).

    Every trail row survives, repeats included; k matching records give k rows
    and no match gives one row with NULL ``sql_text``. The hot session spreads
    over partitions because the join hashes both keys together. With ``by_time``
    a join that sorts compares times first. That is faster, as they tell nearly
    all rows apart, but rows of a session no longer lie together in the result.
    """
    events = trail.select(*TRAIL_COLUMNS)
    joined = events.join(joinable_detail(detail, limit), JOIN_KEYS[::-1] if by_time else JOIN_KEYS, "left")
    return joined.select(*TRAIL_COLUMNS, SQL_TEXT)

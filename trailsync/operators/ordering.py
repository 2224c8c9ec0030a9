"""The newest-first total order used by listings, pages and per-key choices.

ORDER is: ``event_timestamp`` descending with NULL first; ``entry_id`` read as a
number, descending, NULL or non-numeric last; then the ``leading`` columns and
every remaining column ascending in schema order, NULLs last. Strings compare
by code point, which is Spark's binary UTF-8 order. Because every column takes
part, two rows that tie are equal in every column and so interchangeable.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsync.functions.time import ntz_literal
from trailsync.schema import EVENT_TIME

ENTRY = "entry_id"

# Leading columns after the two keys, for joined rows (trail + sql_text).
JOINED_LEADING = ("sessionid", "sql_text")


def entry_number(col: Column | str = ENTRY) -> Column:
    """``entry_id`` as a number; NULL when missing or not numeric."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("decimal(38,0)")


def recency_order(columns: Sequence[str], leading: Sequence[str] = ()) -> list[Column]:
    """Sort expressions of ORDER over a frame with ``columns``."""
    exprs: list[Column] = []
    if EVENT_TIME in columns:
        exprs.append(F.col(EVENT_TIME).desc_nulls_first())
    if ENTRY in columns:
        exprs.append(entry_number().desc_nulls_last())
    first = [c for c in leading if c in columns]
    rest = [c for c in columns if c not in first and c != EVENT_TIME]
    exprs += [F.col(c).asc_nulls_last() for c in first + rest]
    return exprs


def order_of(df: DataFrame, leading: Sequence[str] = ()) -> list[Column]:
    return recency_order(df.columns, leading)


def joined_order(df: DataFrame) -> list[Column]:
    """ORDER for joined rows: sessionid and sql_text break ties first."""
    return recency_order(df.columns, JOINED_LEADING)


def order_key(row: Mapping[str, Column], leading: Sequence[str] = JOINED_LEADING) -> Column:
    """ORDER as one value: of two rows, given by their columns, the one with the smaller value comes first."""
    number = entry_number(row[ENTRY])
    back = ntz_literal(dt.datetime.max) - row[EVENT_TIME]  # grows towards the past
    first = [c for c in leading if c in row]
    rest = [row[c] for c in first + [c for c in row if c not in first and c != EVENT_TIME]]
    parts = [row[EVENT_TIME].isNotNull(), back, number.isNull(), -number, *(x for c in rest for x in (c.isNull(), c))]
    return F.struct(*(p.alias(f"k{i}") for i, p in enumerate(parts)))


def key_of(columns: Sequence[str], leading: Sequence[str] = JOINED_LEADING) -> Column:
    """``order_key`` of each row of a frame with ``columns``."""
    return order_key({c: F.col(c) for c in columns}, leading)

"""Shape rows into the replica layouts and the wide archive layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsync.functions.text import clean_sql_text
from trailsync.schema import SQL_TEXT, TRAIL_COLUMNS, WIDE_SCHEMA


def _int_or_null(df: DataFrame, name: str | None) -> Column:
    if name is not None and name in df.columns:
        return F.col(name).cast("int")
    return F.lit(None).cast("int")


def keyed_layout(rows: DataFrame, rnum: str | None = None) -> DataFrame:
    """The keyed replica's 23 columns: trail, ``rnum``, a fresh ``uuid``, ``sql_text``.

    ``uuid`` is a random version-4 UUID in lower-case hex, drawn per row. There
    is no ``rn``. ``rnum`` comes from the named column, or is NULL.
    """
    return rows.select(
        *TRAIL_COLUMNS,
        _int_or_null(rows, rnum).alias("rnum"),
        F.uuid().alias("uuid"),
        F.col(SQL_TEXT),
    )


def append_layout(rows: DataFrame, rnum: str | None = None, rn: str | None = None, clean: bool = True) -> DataFrame:
    """The append replica's 23 columns: trail, ``sql_text`` (cleaned), ``rnum``, ``rn``.

    Passing ``rnum='rn', rn='rnum'`` stores the page rank in ``rnum`` and the
    page position in ``rn``, as an explicit positional mapping that swaps them
    does.
    """
    text = clean_sql_text(SQL_TEXT) if clean else F.col(SQL_TEXT)
    return rows.select(
        *TRAIL_COLUMNS,
        text.alias(SQL_TEXT),
        _int_or_null(rows, rnum).alias("rnum"),
        _int_or_null(rows, rn).alias("rn"),
    )


def wide_layout(rows: DataFrame) -> DataFrame:
    """Rows in the 105-column archive layout, in archive order.

    Columns the rows lack are added as typed NULLs by name, the way an insert
    that lists only some columns leaves the others empty.
    """
    empty = rows.sparkSession.createDataFrame([], WIDE_SCHEMA)
    known = [c for c in rows.columns if c in WIDE_SCHEMA.fieldNames()]
    shaped = empty.unionByName(rows.select(*known), allowMissingColumns=True)
    return shaped.select(*WIDE_SCHEMA.fieldNames())

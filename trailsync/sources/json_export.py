"""Rows as the JSON objects the listing and dump endpoints return.

NULL fields are written as ``null`` rather than omitted, numbers stay numbers,
control characters are escaped (NUL as ``\\u0000``), and timestamps are written
as ``YYYY-MM-DDTHH:MM:SS.mmmZ``: the stored clock value cut to milliseconds
with no zone shift, as a JavaScript ``Date`` would print it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
}


def json_object(columns: Sequence[str]) -> Column:
    """Compact JSON object of ``columns``, keys in the given order."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_OPTIONS)


def as_json(df: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """``key`` plus a ``json`` column holding each row as one object."""
    cols = list(columns or df.columns)
    return df.select(F.col(key), json_object(cols).alias("json"))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per line (the ``json`` column as text)."""
    df.select("json").write.mode("overwrite").text(path)

"""Check rows against the replica's declared column widths and types.

A database enforces ``VARCHAR(n)`` and column types on insert, and an insert
that breaks them fails. Checking first splits a batch into rows that will
store and a quarantine that names, per row, the columns that would not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailsync.functions.text import char_length
from trailsync.schema import TRAIL_SCHEMA, width_of

REASON = "reason"


def misfits(schema: T.StructType = TRAIL_SCHEMA) -> Column:
    """Comma-joined names, in schema order, of the columns a row breaks; '' if none.

    Strings longer than their declared width (in code points, blanks counted)
    break it; so do values that cannot be read as the declared type. NULL
    always fits.
    """
    checks = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            bad = char_length(c) > width_of(field.name)
        else:
            bad = c.isNotNull() & c.try_cast(field.dataType).isNull()
        checks.append(F.when(bad, F.lit(field.name)))
    return F.concat_ws(",", *checks)


def conform(df: DataFrame, schema: T.StructType = TRAIL_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): each row lands in exactly one; rejected rows carry ``reason``."""
    tagged = df.withColumn(REASON, misfits(schema))
    accepted = tagged.where(F.col(REASON) == "").drop(REASON)
    rejected = tagged.where(F.col(REASON) != "")
    return accepted, rejected

"""Validation of listing page numbers as received from clients."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_PAGE = 2_147_483_647

NOT_INTEGER = "not_integer"
BELOW_ONE = "below_one"
TOO_LARGE = "too_large"

# An optional sign and ASCII digits only; no blanks, no other digits.
_INTEGER = r"^([+-]?)0*([0-9]+)\z"


def page_reason(text: Column | str) -> Column:
    """NULL for a usable page text, else why it is not one.

    NULL or empty text means page 1. Leading zeros are allowed ('07' is 7).
    """
    t = _c(text)
    sign = F.regexp_extract(t, _INTEGER, 1)
    digits = F.regexp_extract(t, _INTEGER, 2)
    value = digits.try_cast("decimal(38,0)")
    return (
        F.when(t.isNull() | (t == ""), F.lit(None).cast("string"))
        .when(~t.rlike(_INTEGER), F.lit(NOT_INTEGER))
        .when((sign == "-") | (digits == "0"), F.lit(BELOW_ONE))
        .when((F.length(digits) > 10) | (value > MAX_PAGE), F.lit(TOO_LARGE))
    )


def page_number(text: Column | str) -> Column:
    """The page a valid text names, else NULL."""
    t = _c(text)
    digits = F.regexp_extract(t, _INTEGER, 2)
    return (
        F.when(t.isNull() | (t == ""), F.lit(1))
        .when(page_reason(t).isNull(), digits.cast("long").cast("int"))
    )


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col

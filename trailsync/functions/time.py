"""Column expressions over event times.

Event times are ``timestamp_ntz`` wall-clock values. Every expression here
works on the stored clock value and never goes through the session time zone,
so a value that does not exist in that zone (a daylight-saving gap) is kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower bound used where "no mark" must compare below every real event time.
NO_MARK = dt.datetime(1, 1, 1)


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal of a wall-clock value.

    Built from its text, because a Python ``datetime`` literal is read as an
    instant in the process's zone and would shift when cast in another
    session zone.
    """
    return F.lit(value.isoformat(sep=" ", timespec="microseconds")).cast("timestamp_ntz")


def before_all() -> Column:
    """A time below every representable event time, for "no mark" bounds."""
    one_micro = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit("0.000001").cast("decimal(18,6)"))
    return (ntz_literal(NO_MARK) - one_micro).cast("timestamp_ntz")


def truncate_to_millis(col: Column | str) -> Column:
    """Drop the microseconds within the millisecond (toward the past)."""
    c = _c(col)
    seconds = F.extract(F.lit("SECOND"), c)  # decimal(8,6): seconds with fraction
    micros_in_milli = (seconds * 1_000_000).cast("long") % 1000
    return (
        c - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (micros_in_milli.cast("decimal(18,0)") / 1_000_000).cast("decimal(18,6)"))
    ).cast("timestamp_ntz")


def truncate_to_hour(col: Column | str) -> Column:
    """The full hour at or before a wall-clock value."""
    c = _c(col)
    within = F.make_dt_interval(F.lit(0), F.lit(0), F.minute(c), F.extract(F.lit("SECOND"), c).cast("decimal(18,6)"))
    return (c - within).cast("timestamp_ntz")


def minus_hours(col: Column | str, hours: int) -> Column:
    """Wall-clock value ``hours`` earlier."""
    return (_c(col) - F.make_dt_interval(F.lit(0), F.lit(hours))).cast("timestamp_ntz")


def on_day(col: Column | str, day: dt.date | str | None = None) -> Column:
    """True when the stored clock value lies on ``day`` (default: today).

    Written as a half-open range so that it reaches the parquet scan as a
    pushed-down filter and prunes row groups and date partitions.
    """
    start = F.current_date() if day is None else F.lit(_as_date(day))
    start_ts = start.cast("timestamp_ntz")
    end_ts = F.date_add(start, 1).cast("timestamp_ntz")
    c = _c(col)
    return (c >= start_ts) & (c < end_ts)


def event_date(col: Column | str) -> Column:
    """Calendar date of the stored clock value (no zone shift)."""
    return F.to_date(_c(col))


_DIGITS = "([0-9]{1,2})"
_FRACTION = r"(?:\.([0-9]{1,6}))?"
# 24-hour 'Y-M-D h:m:s[.f]'.
ISO_PATTERN = r"^([0-9]{4})-" + _DIGITS + "-" + _DIGITS + " " + _DIGITS + ":" + _DIGITS + ":" + _DIGITS + _FRACTION + r"\z"
# 12-hour 'M/D/Y h:m:s[.f] AM|PM', any case.
US_PATTERN = (
    "^" + _DIGITS + "/" + _DIGITS + r"/([0-9]{4}) " + _DIGITS + ":" + _DIGITS + ":" + _DIGITS + _FRACTION
    + r" ([AaPp][Mm])\z"
)


def parse_event_time(col: Column | str) -> Column:
    """Parse typed event times in the two accepted formats, else NULL.

    Leading and trailing spaces (U+0020 only) are ignored. Accepted are
    24-hour ``2026-03-05 14:02:11.123456`` and 12-hour
    ``3/5/2026 2:02:11.123456 PM``; the fraction is optional and has 1 to 6
    digits ('.9' is 900,000 microseconds). Anything else, including dates that
    do not exist, gives NULL.
    """
    s = F.regexp_replace(_c(col), r"^ +| +\z", "")

    def grab(pattern: str, i: int) -> Column:
        return F.regexp_extract(s, pattern, i)

    iso = s.rlike(ISO_PATTERN)
    us = s.rlike(US_PATTERN)
    year = F.when(iso, grab(ISO_PATTERN, 1)).when(us, grab(US_PATTERN, 3)).cast("int")
    month = F.when(iso, grab(ISO_PATTERN, 2)).when(us, grab(US_PATTERN, 1)).cast("int")
    day = F.when(iso, grab(ISO_PATTERN, 3)).when(us, grab(US_PATTERN, 2)).cast("int")
    hour_text = F.when(iso, grab(ISO_PATTERN, 4)).when(us, grab(US_PATTERN, 4)).cast("int")
    minute = F.when(iso, grab(ISO_PATTERN, 5)).when(us, grab(US_PATTERN, 5)).cast("int")
    second = F.when(iso, grab(ISO_PATTERN, 6)).when(us, grab(US_PATTERN, 6)).cast("int")
    fraction = F.when(iso, grab(ISO_PATTERN, 7)).when(us, grab(US_PATTERN, 7))
    micros = F.when(fraction == "", F.lit(0)).otherwise(F.rpad(fraction, 6, "0").cast("int"))
    pm = F.upper(grab(US_PATTERN, 8)) == "PM"
    hour = F.when(iso, hour_text).otherwise(hour_text % 12 + F.when(pm, 12).otherwise(0))
    valid_hour = F.when(iso, hour_text.between(0, 23)).otherwise(hour_text.between(1, 12))
    valid = (iso | us) & valid_hour & minute.between(0, 59) & second.between(0, 59)
    seconds = (second + micros / F.lit(1_000_000)).cast("decimal(16,6)")
    return F.when(valid, F.try_make_timestamp_ntz(year, month, day, hour, minute, seconds))


def _as_date(day: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col

"""Ranks and pages.

A row's rank in a newest-first order is the number of newer rows plus its place
among the rows of its own event time. Counting the rows of each time reads few
columns, and whole rows are dealt out by their time once, so whole tables are
ranked without a global sort and without stored copies.

A page needs only the hours that it lies in. Counts of rows per hour tell which
these are and how many rows come before them; the bounds reach the scans as
pushed filters, and what is left is a short top-k. Pages work alike at every
depth.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailsync.functions.time import NO_MARK, ntz_literal
from trailsync.schema import EVENT_TIME

_PLACE = "_place"


def rank_all(df: DataFrame, order: Sequence[Column], name: str = "rn") -> DataFrame:
    """Every row with its 1-based rank in ``order``, as a bigint column.

    ``order`` begins with the event time, newest first and NULL before all.
    Whole rows are shuffled once, by their event time.
    """
    times = df.groupBy(F.col(EVENT_TIME).alias("_time")).agg(F.count(F.lit(1)).alias("_n"))
    times = times.withColumn("_hour", _hour_number(F.col("_time")))
    # One row per hour of data: bounded by the time span, not by the row count.
    hours = times.groupBy("_hour").agg(F.sum("_n").alias("_n")).select(
        F.col("_hour").alias("_of_hour"), _sum_before(Window.orderBy(F.col("_hour").desc_nulls_first())).alias("_newer")
    )
    in_hour = Window.partitionBy("_hour").orderBy(F.col("_time").desc())
    starts = times.withColumn("_start", _sum_before(in_hour)).join(hours, F.col("_hour") == F.col("_of_hour"))
    starts = starts.select("_time", (F.col("_start") + F.col("_newer")).alias("_start"))
    placed = df.withColumn(_PLACE, F.row_number().over(Window.partitionBy(EVENT_TIME).orderBy(*order)))
    # Nothing comes before the rows without a time, which find no start.
    ranked = placed.join(starts, F.col(EVENT_TIME) == F.col("_time"), "left")
    return ranked.withColumn(name, F.coalesce("_start", F.lit(0)) + F.col(_PLACE)).drop(_PLACE, "_start", "_time")


def _sum_before(window) -> Column:
    """Rows counted in ``_n`` before the current row of a window."""
    return F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def rank_range(
    df: DataFrame, order: Sequence[Column], first: int, last: int, name: str = "rn"
) -> DataFrame:
    """Rows ranked ``first`` to ``last`` (1-based, inclusive) with their rank as int."""
    if last < first:
        return df.limit(0).withColumn(name, F.lit(None).cast("int"))
    ranked = rank_all(df, order, name)
    return ranked.where(F.col(name).between(first, last)).withColumn(name, F.col(name).cast("int"))


#: Up to so many rows are ranked as one sorted list, more of them by their groups.
SORTED_ROWS = 100_000


def rank_first(df: DataFrame, order: Sequence[Column], first: int, last: int, before: int = 0, name: str = "rn") -> DataFrame:
    """Rows ranked ``first`` to ``last``, where ``before`` rows that are not in ``df`` come before all of its rows."""
    if last - before > SORTED_ROWS:
        ranked = rank_range(df, order, first - before, last - before, name)
        return ranked.withColumn(name, (F.col(name) + before).cast("int"))
    top = df.orderBy(*order).limit(last - before)  # each task sends no more than that
    ranked = top.withColumn(name, (F.row_number().over(Window.orderBy(*order)) + before).cast("int"))
    return ranked.where(F.col(name) >= first)


def at_or_after(df: DataFrame, bound: Column, time_col: str = EVENT_TIME, date_col: str = "event_date") -> DataFrame:
    """Rows whose time is NULL or at or after ``bound``.

    On a table partitioned by the event date, the same bound also prunes
    whole date partitions, so older days are never listed or opened.
    """
    kept = df.where(F.col(time_col).isNull() | (F.col(time_col) >= bound))
    if date_col in df.columns:
        kept = kept.where(F.col(date_col).isNull() | (F.col(date_col) >= F.to_date(bound)))
    return kept


def _hour_number(col: Column) -> Column:
    """Hours since 1970-01-01 00:00 of a wall-clock value (no zone involved)."""
    return F.datediff(F.to_date(col), F.lit("1970-01-01").cast("date")) * 24 + F.hour(col)


def time_bound(df: DataFrame, k: int, time_col: str = EVENT_TIME) -> Column:
    """Scalar subquery: the start of the newest hour by which, counting from the
    newest rows (NULL times first), at least k rows are seen.

    Rows before that hour cannot be among the first k. One aggregate over the
    time column gives a row per hour of data, so the running count runs over a
    table bounded by the time span, not the row count; the rows kept are the
    first k plus at most the rest of one hour. When there are fewer than k
    rows the bound is the lowest possible time.
    """
    counts = df.select(_hour_number(F.col(time_col)).alias("_hour")).groupBy("_hour").agg(F.count(F.lit(1)).alias("_n"))
    newest_first = Window.orderBy(F.col("_hour").desc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    reached = counts.withColumn("_seen", F.sum("_n").over(newest_first)).where(F.col("_seen") >= k)
    hour = reached.agg(F.max("_hour").alias("_hour"))
    start = F.date_add(F.lit("1970-01-01").cast("date"), (F.col("_hour") / 24).cast("int")).cast("timestamp_ntz")
    start = (start + F.make_dt_interval(F.lit(0), (F.col("_hour") % 24).cast("int"))).cast("timestamp_ntz")
    return hour.select(F.coalesce(start, ntz_literal(NO_MARK))).scalar()


def page_bounds(page: int, size: int, growing: bool = False) -> tuple[int, int]:
    """First and last rank of a page.

    Fixed pages hold ranks ``size*(p-1)+1`` to ``size*p``. Growing pages are the
    literal result of filtering on the rank before counting rows: page p holds
    up to ``size*p`` rows, ranks ``size*(p-1)+1`` to ``size*(2p-1)``.
    """
    check_page(page)
    first = size * (page - 1) + 1
    last = size * (2 * page - 1) if growing else size * page
    return first, last


def check_page(page) -> int:
    """Reject a page number that is not an integer of at least 1."""
    if isinstance(page, bool) or not isinstance(page, int) or page < 1:
        raise ValueError(f"page must be an integer of at least 1, got {page!r}")
    return page


def storage_page(df: DataFrame, page: int, size: int, name: str = "rnum") -> DataFrame:
    """A page of a parquet table in storage order, with a running row number.

    Storage order is file by file (by path), and within a file by row index.
    Row counts per file give each file's first position; only the files that
    overlap the page are read (a filter on the file path prunes the others),
    and a row's position is its file's start plus its row index. Successive
    pages therefore tile the table exactly, however it is split into tasks.
    """
    first, last = page_bounds(page, size)
    path = F.col("_metadata.file_path")
    sizes = df.select(path.alias("_file")).groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_file", "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    # Every listed file holds at least one row, so at most `size` files overlap a page.
    spans = starts.where((F.col("_start") < last) & (F.col("_start") + F.col("_n") >= first)).collect()
    if not spans:
        return df.limit(0).withColumn(name, F.lit(None).cast("int"))
    start_of = F.create_map(*[F.lit(v) for s in spans for v in (s["_file"], s["_start"])])
    position = start_of[path] + F.col("_metadata.row_index") + 1
    rows = df.where(path.isin([s["_file"] for s in spans])).withColumn(name, position)
    return rows.where(F.col(name).between(first, last)).withColumn(name, F.col(name).cast("int"))

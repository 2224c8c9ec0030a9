"""The newest-first listing of audit events and the pages cut from it.

The listing pairs every trail event with its SQL text (a left join on session
and instant, text cut to 4,000 code points) and ranks the joined rows by the
recency ORDER. A page first finds the hours that it lies in, from counts per hour.
Their bounds are pushed into both parquet scans, so the join only sees those
events and their records. With a stored index of the hours, which landing jobs
and streams keep current, nothing else of the trail is read at any depth.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailsync.functions.requests import page_number, page_reason
from trailsync.functions.time import ntz_literal, on_day
from trailsync.operators import enrich
from trailsync.operators.hours import hours_of, joined_counts, listing_index
from trailsync.operators.ordering import joined_order, key_of, order_key, order_of, recency_order
from trailsync.operators.paging import (
    at_or_after,
    check_page,
    page_bounds,
    rank_all,
    rank_first,
    rank_range,
    storage_page,
    time_bound,
)
from trailsync.schema import EVENT_TIME, PAGE_COLUMNS, SQL_TEXT, TRAIL_COLUMNS, TRAIL_SCHEMA
from trailsync.session import work_folder
from trailsync.sources.json_export import as_json
from trailsync.sources.tables import read_path, read_table, table_path

PAGE_SIZE = 100
#: Pages up to this rank are cut from the sorted start of the listing; counting what comes before them would take longer.
COUNTED_FROM = 10_000

# Answered page requests: the request, then its page of the listing.
SERVED_SCHEMA = T.StructType(
    [T.StructField("request_id", T.LongType()), T.StructField("page", T.IntegerType())]
    + TRAIL_SCHEMA.fields
    + [T.StructField(c, T.StringType() if c == SQL_TEXT else T.IntegerType()) for c in PAGE_COLUMNS[20:]]
)


def trail_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "audit_trail")


def detail_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "audit_detail")


# ---------------------------------------------------------------- operators


def listing(trail: DataFrame, detail: DataFrame, first: int = 1, last: int | None = None) -> DataFrame:
    """Joined rows ranked ``first`` to ``last`` in ORDER, with ``rn``.

    Each trail row yields at least one joined row, and ORDER starts with the
    event time, so events older than the hour of the ``last``-th newest one
    can't reach rank ``last`` and are filtered out before the join.
    """
    if last is not None:
        bound = time_bound(trail, last)
        trail = at_or_after(trail, bound)
        detail = detail.where(F.col(EVENT_TIME) >= bound)
    joined = enrich.attach_sql_text(trail, detail)
    if last is None:
        return rank_all(joined, joined_order(joined)).where(F.col("rn") >= first)
    rank = rank_first if last <= COUNTED_FROM else rank_range
    return rank(joined, joined_order(joined), first, last)


def listing_length(trail: DataFrame, detail: DataFrame) -> int:
    """Number of joined rows, counted from the two key columns alone."""
    keys = enrich.JOIN_KEYS
    records = enrich.joinable_detail(detail).select(*keys)
    return trail.select(*keys).join(records, keys, "left").count()


def listing_page(
    trail: DataFrame,
    detail: DataFrame,
    page: int = 1,
    size: int = PAGE_SIZE,
    growing: bool = False,
    index: DataFrame | None = None,
) -> DataFrame:
    """One page of the listing: the 20 trail columns, sql_text, rn and rnum.

    ``rnum`` numbers the page's rows from 1 in rank order. ``growing`` gives
    the literal paging where page p holds up to ``size * p`` rows. ``index`` is
    a ``listing_index`` of the same trail and detail records; without it, the
    hours are counted anew.
    """
    first, last = page_bounds(page, size, growing)
    before = 0
    if index is None:
        # Each event has a joined row at least, so none before this hour can be on the page.
        bound = time_bound(trail, last)
        trail, detail = at_or_after(trail, bound), detail.where(F.col(EVENT_TIME) >= bound)
        if first > COUNTED_FROM:
            index = listing_index(joined_counts(trail, detail), size)
    if index is not None:
        found = hours_of(index, first, last)
        if found is None:
            trail = trail.limit(0)
        else:
            within, before = found
            trail, detail = trail.where(within), detail.where(within)
    joined = enrich.attach_sql_text(trail, detail)
    rows = rank_first(joined, joined_order(joined), first, last, before)
    return rows.select(*TRAIL_COLUMNS, SQL_TEXT, "rn", (F.col("rn") - (first - 1)).cast("int").alias("rnum"))


@dataclass(frozen=True)
class Position:
    """Where a reader of the listing stopped: the last row it got, and how many rows equal to that one it has."""

    row: Row
    copies: int


def read_on(trail: DataFrame, detail: DataFrame, after: Position | None = None, size: int | None = None) -> DataFrame:
    """The next ``size`` joined rows (default: all) after a position, newest first, numbered by ``rnum``.

    A position is a place in ORDER, not a page number, so events that arrive
    meanwhile shift nothing: newer ones are left out, older ones follow in turn.
    """
    skip, older, time = 0, trail, F.col(EVENT_TIME)
    if after is not None:
        last = after.row[EVENT_TIME]
        if last is None:
            same, older = time.isNull(), trail.where(time.isNotNull())
        else:
            same, older = time == ntz_literal(last), trail.where(time < ntz_literal(last))
            trail, detail = (t.where(time <= ntz_literal(last)) for t in (trail, detail))
        # Only rows of the position's own time need a look at where they stand to it.
        beside = enrich.attach_sql_text(trail.where(same), detail.where(same))
        skip = after.copies + beside.where(key_of(beside.columns) < order_key(_literals(after.row))).count()
    if size is not None:
        # Each older event has a joined row at least, so the next rows lie in the hours that hold ``size`` of them.
        bound = time_bound(older, size)
        trail, detail = at_or_after(trail, bound), detail.where(time >= bound)
    joined = enrich.attach_sql_text(trail, detail)
    order = joined_order(joined)
    if size is None:
        rows = rank_all(joined, order, "rnum").where(F.col("rnum") > skip)
    else:
        rows = rank_first(joined, order, skip + 1, skip + size, name="rnum")
    return rows.withColumn("rnum", (F.col("rnum") - skip).cast("int"))


def position_after(rows: DataFrame, before: Position | None = None) -> Position | None:
    """The position after ``rows``, as ``read_on`` returned them from the position ``before``."""
    last = rows.orderBy(F.col("rnum").desc()).drop("rnum").first()
    if last is None:
        return before
    copies = rows.where(key_of([*TRAIL_COLUMNS, SQL_TEXT]) == order_key(_literals(last))).count()
    last = last.asDict()
    last = Row(**{c: last[c] for c in [*TRAIL_COLUMNS, SQL_TEXT]})
    return Position(last, copies + (before.copies if before is not None and before.row == last else 0))


def _literals(row: Row) -> dict[str, Column]:
    types = {**{f.name: f.dataType for f in TRAIL_SCHEMA}, SQL_TEXT: T.StringType()}
    literal = lambda v: ntz_literal(v) if isinstance(v, dt.datetime) else F.lit(v)
    return {c: literal(row[c]).cast(types[c]) for c in [*TRAIL_COLUMNS, SQL_TEXT]}


def trail_page(trail: DataFrame, page: int = 1, size: int = PAGE_SIZE, running: bool = True) -> DataFrame:
    """A page of the trail alone, newest first.

    ``running``: ``rnum`` is the position across pages (101 to 200 on page 2).
    Otherwise ``rn`` is the global rank and ``rnum`` restarts at 1 on each page.
    """
    first, last = page_bounds(page, size)
    bound = time_bound(trail, last)
    newest = at_or_after(trail, bound).select(*TRAIL_COLUMNS)
    rows = rank_first(newest, order_of(newest), first, last)
    if running:
        return rows.withColumnRenamed("rn", "rnum")
    return rows.withColumn("rnum", (F.col("rn") - (first - 1)).cast("int"))


# --------------------------------------------------------------------- jobs


def audit_page(spark: SparkSession, folder: str, page: int = 1, size: int = PAGE_SIZE, hours: str | None = None) -> DataFrame:
    """Flagship listing: page ``page`` of the newest events with their SQL text.

    ``hours`` is a table of the listing's rows in each hour, as a stream keeps
    it. With it, only the page's own hours are read.
    """
    index = None if hours is None else listing_index(read_path(spark, hours), size)
    return listing_page(trail_of(spark, folder), detail_of(spark, folder), check_page(page), size, index=index)


def audit_page_growing(spark: SparkSession, folder: str, page: int = 1, size: int = PAGE_SIZE) -> DataFrame:
    """The literal, growing paging: page p returns ranks 100p-99 to 200p-100."""
    return listing_page(trail_of(spark, folder), detail_of(spark, folder), check_page(page), size, growing=True)


def read_listing_onward(spark: SparkSession, folder: str, size: int = PAGE_SIZE) -> DataFrame:
    """One reader's way through the listing while four trail files arrive: a page after each file, the rest at the end."""
    reads, position = work_folder(spark, "reads"), None
    for number in range(1, 5):
        arrived = spark.read.parquet(*(table_path(folder, f"trail_file_{n}") for n in range(1, number + 1)))
        path = f"{reads}/read_no={number}"
        read_on(arrived, detail_of(spark, folder), position, size if number < 4 else None).write.parquet(path)
        if number < 4:
            position = position_after(spark.read.parquet(path), position)
    return spark.read.parquet(reads).select("read_no", *TRAIL_COLUMNS, SQL_TEXT, "rnum")


def audit_page_json(spark: SparkSession, folder: str, page: int = 1) -> DataFrame:
    """A listing page as the JSON objects the listing endpoint returns."""
    rows = audit_page(spark, folder, page)
    return as_json(rows, "rn", rows.columns)


def audit_page_current_day(
    spark: SparkSession, folder: str, as_of: dt.date | str | None = None, page: int = 1
) -> DataFrame:
    """The listing of one calendar day (default today), ranked among that day's rows."""
    day = on_day(EVENT_TIME, as_of)
    trail = trail_of(spark, folder).where(day)
    detail = detail_of(spark, folder).where(day)
    return listing_page(trail, detail, check_page(page))


def attach_sql_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every trail event with its SQL text: the whole joined listing, unranked."""
    return enrich.attach_sql_text(trail_of(spark, folder), detail_of(spark, folder))


def rank_by_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Every joined event with its global rank ``rn`` (bigint), newest first."""
    joined = attach_sql_text(spark, folder)
    return rank_all(joined, joined_order(joined), "rn")


def sort_newest_first(spark: SparkSession, folder: str) -> DataFrame:
    """The whole trail newest first, with each row's position ``pos`` (bigint)."""
    trail = trail_of(spark, folder)
    return rank_all(trail, order_of(trail), "pos")


def trail_page_ordered(spark: SparkSession, folder: str, page: int = 1) -> DataFrame:
    """A trail page with a running row number across pages."""
    return trail_page(trail_of(spark, folder), check_page(page), running=True)


def trail_page_ranked(spark: SparkSession, folder: str, page: int = 1) -> DataFrame:
    """A trail page with the global rank and the position on the page."""
    return trail_page(trail_of(spark, folder), check_page(page), running=False)


SUMMARY_COLUMNS = ["audit_type", "os_username", "sessionid", "userhost", "event_timestamp", "action_name"]


def summary_page(spark: SparkSession, folder: str, page: int = 1) -> DataFrame:
    """A page of a six-column summary; ranked on all 20 columns before projecting."""
    rows = trail_page(trail_of(spark, folder), check_page(page), running=True)
    return rows.select(*SUMMARY_COLUMNS, "rnum")


def legacy_page(spark: SparkSession, folder: str, page: int = 1) -> DataFrame:
    """A page of the legacy trail in storage order with a running row number."""
    return storage_page(read_table(spark, folder, "legacy_trail"), check_page(page), PAGE_SIZE)


RAW_COLUMNS = ["audit_type", "os_username", "event_timestamp", "userhost", "dbusername", "action_name"]


def raw_page(spark: SparkSession, folder: str, page: int = 1) -> DataFrame:
    """A page of six raw-record columns in storage order with a running row number."""
    rows = storage_page(detail_of(spark, folder), check_page(page), PAGE_SIZE)
    return rows.select(*RAW_COLUMNS, "rnum")


def filter_current_day(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Trail events of one calendar day, default today."""
    return trail_of(spark, folder).where(on_day(EVENT_TIME, as_of))


def newest_page_per_user(spark: SparkSession, folder: str, size: int = PAGE_SIZE) -> DataFrame:
    """Each OS user's newest ``size`` joined events, numbered from 1; NULL is a user of its own.

    The ORDER begins with time, entry and session, and each event gives one joined
    row or more, so only a user's first events on those three are joined.
    Spark limits both ranks before it shuffles, so a busy user costs little.
    """
    trail = trail_of(spark, folder)
    by_user = Window.partitionBy("os_username")
    place = F.rank().over(by_user.orderBy(*recency_order([EVENT_TIME, "entry_id"])[:2], F.col("sessionid").asc_nulls_last()))
    first = trail.withColumn("rnum", place).where(F.col("rnum") <= size).drop("rnum")
    joined = enrich.attach_sql_text(first, detail_of(spark, folder))
    ranked = joined.withColumn("rnum", F.row_number().over(by_user.orderBy(*joined_order(joined))))
    return ranked.where(F.col("rnum") <= size).select(*TRAIL_COLUMNS, SQL_TEXT, "rnum")


def invalid_page_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Listing requests whose page text is not a usable page number, with the reason."""
    requests = read_table(spark, folder, "page_requests")
    return requests.select("request_id", "page", "requested_at", page_reason("page").alias("reason")).where(
        F.col("reason").isNotNull()
    )


def serve_page_requests(spark: SparkSession, folder: str, log: str = "page_requests") -> DataFrame:
    """Answer a log of listing requests: each valid request gets its page.

    Retries (same request id and page) are answered once. All requested pages
    come from one ranking of the listing, no deeper than the deepest page that
    has rows; each listing row knows its page number, so requests meet their
    rows in an equi-join rather than one query per page.
    """
    requests = read_table(spark, folder, log)
    valid = (
        requests.where(page_reason("page").isNull())
        .dropDuplicates(["request_id", "page"])
        .select("request_id", page_number("page").alias("page"))
        .distinct()
    )
    trail, detail = trail_of(spark, folder), detail_of(spark, folder)
    deepest = valid.agg(F.max("page")).first()[0]
    # The listing has a row for each event at least; only requests past those need its full length.
    if deepest is not None and deepest * PAGE_SIZE > trail.count():
        last_page = -(-listing_length(trail, detail) // PAGE_SIZE)
        valid = valid.where(F.col("page") <= last_page)
        deepest = valid.agg(F.max("page")).first()[0]
    if deepest is None:
        return _empty_served(spark)
    asked = valid.select(F.col("page").alias("_page")).distinct()
    rows = listing(trail, detail, 1, PAGE_SIZE * int(deepest))
    rows = rows.withColumn("_page", (F.floor((F.col("rn") - 1) / PAGE_SIZE) + 1).cast("int")).join(asked, "_page", "left_semi")
    served = valid.join(rows, valid["page"] == rows["_page"])
    return served.select(
        "request_id",
        valid["page"],
        *TRAIL_COLUMNS,
        SQL_TEXT,
        F.col("rn").cast("int").alias("rn"),
        (F.col("rn") - (valid["page"] - 1) * PAGE_SIZE).cast("int").alias("rnum"),
    )


def serve_page_requests_deep(spark: SparkSession, folder: str) -> DataFrame:
    """Answer the log of requests that go far back in the listing."""
    return serve_page_requests(spark, folder, "deep_page_requests")


def _empty_served(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SERVED_SCHEMA)


# ---------------------------------------------------------- reference SQL
# Plain SQL over tables registered under their own names, stating what the
# queries above return; the tests run it in DuckDB and compare.

JOINED_ROWS_SQL = """
SELECT t.*, substring(d.sql_text, 1, 4000) AS sql_text
FROM audit_trail t
LEFT JOIN audit_detail d
  ON t.sessionid = d.sessionid AND t.event_timestamp = d.event_timestamp
"""

# ORDER for joined rows.
JOINED_ORDER_SQL = """
event_timestamp DESC NULLS FIRST,
TRY_CAST(entry_id AS DECIMAL(38,0)) DESC NULLS LAST,
sessionid ASC NULLS LAST, sql_text ASC NULLS LAST,
audit_type ASC NULLS LAST, os_username ASC NULLS LAST, userhost ASC NULLS LAST,
terminal ASC NULLS LAST, instance_id ASC NULLS LAST, dbid ASC NULLS LAST,
authentication_type ASC NULLS LAST, dbusername ASC NULLS LAST,
client_program_name ASC NULLS LAST, entry_id ASC NULLS LAST, statement_id ASC NULLS LAST,
event_timestamp_utc ASC NULLS LAST, action_name ASC NULLS LAST, return_code ASC NULLS LAST,
os_process ASC NULLS LAST, transaction_id ASC NULLS LAST, scn ASC NULLS LAST,
object_schema ASC NULLS LAST
"""

# ORDER for trail rows alone.
TRAIL_ORDER_SQL = """
event_timestamp DESC NULLS FIRST,
TRY_CAST(entry_id AS DECIMAL(38,0)) DESC NULLS LAST,
audit_type ASC NULLS LAST, sessionid ASC NULLS LAST, os_username ASC NULLS LAST,
userhost ASC NULLS LAST, terminal ASC NULLS LAST, instance_id ASC NULLS LAST,
dbid ASC NULLS LAST, authentication_type ASC NULLS LAST, dbusername ASC NULLS LAST,
client_program_name ASC NULLS LAST, entry_id ASC NULLS LAST, statement_id ASC NULLS LAST,
event_timestamp_utc ASC NULLS LAST, action_name ASC NULLS LAST, return_code ASC NULLS LAST,
os_process ASC NULLS LAST, transaction_id ASC NULLS LAST, scn ASC NULLS LAST,
object_schema ASC NULLS LAST
"""

RANKED_LISTING_SQL = f"""
SELECT *, row_number() OVER (ORDER BY {JOINED_ORDER_SQL}) AS rn
FROM ({JOINED_ROWS_SQL}) joined
"""

# Page 1 of the listing.
AUDIT_PAGE_SQL = f"""
SELECT * EXCLUDE (rn), CAST(rn AS INTEGER) AS rn, CAST(rn AS INTEGER) AS rnum
FROM ({RANKED_LISTING_SQL}) ranked
WHERE rn <= 100
"""

# Page 2 of the growing paging: ranks 101 to 300.
AUDIT_PAGE_GROWING_SQL = f"""
SELECT * EXCLUDE (rn), CAST(rn AS INTEGER) AS rn, CAST(rn - 100 AS INTEGER) AS rnum
FROM ({RANKED_LISTING_SQL}) ranked
WHERE rn BETWEEN 101 AND 300
"""

# Page 1 of the listing of 2026-03-30.
AUDIT_PAGE_CURRENT_DAY_SQL = f"""
SELECT * EXCLUDE (rn), CAST(rn AS INTEGER) AS rn, CAST(rn AS INTEGER) AS rnum
FROM (
  SELECT *, row_number() OVER (ORDER BY {JOINED_ORDER_SQL}) AS rn
  FROM ({JOINED_ROWS_SQL}) joined
  WHERE event_timestamp >= TIMESTAMP '2026-03-30 00:00:00'
    AND event_timestamp < TIMESTAMP '2026-03-31 00:00:00'
) ranked
WHERE rn <= 100
"""

ATTACH_SQL_TEXT_SQL = JOINED_ROWS_SQL

RANK_BY_RECENCY_SQL = RANKED_LISTING_SQL

SORT_NEWEST_FIRST_SQL = f"""
SELECT *, row_number() OVER (ORDER BY {TRAIL_ORDER_SQL}) AS pos FROM audit_trail
"""

TRAIL_PAGE_ORDERED_SQL = f"""
SELECT * EXCLUDE (pos), CAST(pos AS INTEGER) AS rnum
FROM ({SORT_NEWEST_FIRST_SQL}) ranked WHERE pos <= 100
"""

TRAIL_PAGE_RANKED_SQL = f"""
SELECT * EXCLUDE (pos), CAST(pos AS INTEGER) AS rn, CAST(pos AS INTEGER) AS rnum
FROM ({SORT_NEWEST_FIRST_SQL}) ranked WHERE pos <= 100
"""

SUMMARY_PAGE_SQL = f"""
SELECT audit_type, os_username, sessionid, userhost, event_timestamp, action_name,
       CAST(pos AS INTEGER) AS rnum
FROM ({SORT_NEWEST_FIRST_SQL}) ranked WHERE pos <= 100
"""

# Trail events of 2026-03-30.
FILTER_CURRENT_DAY_SQL = """
SELECT * FROM audit_trail
WHERE event_timestamp >= TIMESTAMP '2026-03-30 00:00:00'
  AND event_timestamp < TIMESTAMP '2026-03-31 00:00:00'
"""

# Requests whose page text is unusable, and why.
INVALID_PAGE_REQUESTS_SQL = """
SELECT request_id, page, requested_at, reason FROM (
  SELECT *,
    CASE
      WHEN page IS NULL OR page = '' THEN NULL
      WHEN NOT regexp_full_match(page, '[+-]?[0-9]+') THEN 'not_integer'
      WHEN starts_with(page, '-') OR ltrim(ltrim(page, '+'), '0') = '' THEN 'below_one'
      WHEN length(ltrim(ltrim(page, '+'), '0')) > 10
        OR TRY_CAST(ltrim(ltrim(page, '+'), '0') AS HUGEINT) > 2147483647 THEN 'too_large'
    END AS reason
  FROM page_requests
) WHERE reason IS NOT NULL
"""

# Every valid request answered with its page of the listing.
SERVE_PAGE_REQUESTS_DEEP_SQL = f"""
WITH valid AS (
  SELECT DISTINCT request_id, CASE WHEN coalesce(page, '') = '' THEN 1 ELSE TRY_CAST(page AS HUGEINT) END AS page
  FROM deep_page_requests WHERE coalesce(page, '') = '' OR regexp_full_match(page, '[+-]?[0-9]+')
), ranked AS ({RANKED_LISTING_SQL})
SELECT v.request_id, CAST(v.page AS INTEGER) AS page, r.* EXCLUDE (rn), CAST(r.rn AS INTEGER) AS rn,
       CAST(r.rn - (v.page - 1) * 100 AS INTEGER) AS rnum
FROM valid v JOIN ranked r ON v.page = (r.rn - 1) // 100 + 1
"""

NEWEST_PAGE_PER_USER_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY os_username ORDER BY {JOINED_ORDER_SQL}) AS INTEGER) AS rnum
FROM ({JOINED_ROWS_SQL}) joined QUALIFY rnum <= 100
"""

SERVE_PAGE_REQUESTS_SQL = f"""
WITH retried AS (SELECT DISTINCT request_id, page FROM page_requests),
valid AS (
  SELECT request_id,
    CASE WHEN page IS NULL OR page = '' THEN 1
         ELSE TRY_CAST(ltrim(page, '+') AS INTEGER) END AS page
  FROM retried
  WHERE page IS NULL OR page = ''
     OR (regexp_full_match(page, '[+-]?[0-9]+') AND NOT starts_with(page, '-')
         AND ltrim(ltrim(page, '+'), '0') <> ''
         AND length(ltrim(ltrim(page, '+'), '0')) <= 10
         AND TRY_CAST(ltrim(ltrim(page, '+'), '0') AS HUGEINT) <= 2147483647)
), ranked AS ({RANKED_LISTING_SQL})
SELECT v.request_id, v.page, r.* EXCLUDE (rn), CAST(r.rn AS INTEGER) AS rn,
       CAST(r.rn - (v.page - 1) * 100 AS INTEGER) AS rnum
FROM valid v JOIN ranked r ON r.rn > (v.page - 1) * 100 AND r.rn <= v.page * 100
"""

"""Jobs that follow arriving trail files: current sessions, late SQL text, set-aside rows, the hourly index, reading on."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from audit_tables import assert_same_rows, duck_for, rows_of, sql_rows, tables_dir
from trailsync.functions.text import clean_sql_text
from trailsync.operators.conform import misfits
from trailsync.operators.enrich import attach_sql_text
from trailsync.operators.hours import listing_index
from trailsync.operators.ordering import joined_order, key_of
from trailsync.plans import listing
from trailsync.schema import SQL_TEXT, TRAIL_COLUMNS
from trailsync.sources.tables import read_table
from trailsync.sources.versions import VersionedTable
from trailsync.streaming import jobs

EVENT = [*TRAIL_COLUMNS, SQL_TEXT]


@pytest.fixture(scope="module")
def folder():
    return tables_dir("sf0.001")


@pytest.fixture(scope="module")
def joined(spark, folder):
    files = [read_table(spark, folder, f"trail_file_{n}") for n in range(1, 5)]
    trail = files[0].union(files[1]).union(files[2]).union(files[3])
    return attach_sql_text(trail, read_table(spark, folder, "audit_detail")).cache()


def test_order_key_sorts_like_the_order(spark, joined):
    by_key = joined.withColumn("k", F.row_number().over(Window.orderBy(key_of(EVENT))))
    both = by_key.withColumn("o", F.row_number().over(Window.orderBy(*joined_order(joined), "k")))
    assert both.where("k <> o").count() == 0


def test_current_sessions(spark, folder):
    work = tempfile.mkdtemp(prefix="trailsync-sessions-")
    found = jobs.current_sessions_after_stream(spark, folder, work)
    start = read_table(spark, folder, "replica_keyed")
    assert_same_rows(rows_of(found, ["uuid"]), sql_rows(duck_for(folder), jobs.CURRENT_SESSIONS_SQL, ["uuid"])[0])
    assert found.select("uuid").distinct().count() == found.count()
    assert found.join(start, "uuid", "left_semi").count() == start.count()
    # Nothing new has come, so a second run leaves the version as it is.
    version = VersionedTable(spark, f"{work}/rows").version()
    jobs.current_sessions_after_stream(spark, folder, work)
    assert VersionedTable(spark, f"{work}/rows").version() == version


def test_rows_that_do_not_fit_are_set_aside_with_their_reason(spark, folder, joined):
    expected = joined.withColumn(SQL_TEXT, clean_sql_text(SQL_TEXT)).withColumn("reason", F.nullif(misfits(), F.lit("")))
    found = jobs.stream_with_quarantine(spark, folder)
    assert found.where("reason is not null").count() > 0
    assert_same_rows(rows_of(found), rows_of(expected))


def test_pages_through_the_stored_index_equal_counted_ones(spark, folder, joined, capsys):
    work = tempfile.mkdtemp(prefix="trailsync-hours-")
    counts = jobs.hourly_listing_index(spark, folder, work)
    assert counts.agg(F.sum("joined_rows")).first()[0] == joined.count()
    trail, detail = read_table(spark, folder, "audit_trail"), read_table(spark, folder, "audit_detail")
    index = listing_index(VersionedTable(spark, f"{work}/hours").read(), 100)
    for page in (1, 2, 6, joined.count() // 100 + 1, 99):
        by_index = listing.listing_page(trail, detail, page, index=index)
        assert rows_of(by_index.orderBy("rn")) == rows_of(listing.listing_page(trail, detail, page).orderBy("rn"))
    capsys.readouterr()
    listing.audit_page(spark, folder, 6, hours=f"{work}/hours").explain()
    scans = [line for line in capsys.readouterr().out.splitlines() if "FileScan" in line]
    assert len(scans) == 2 and all("event_timestamp,2026" in s for s in scans)


def test_reading_on_neither_repeats_nor_skips(spark, folder):
    found = {n: [] for n in range(1, 5)}
    for r in listing.read_listing_onward(spark, folder, 70).orderBy("read_no", "rnum").collect():
        found[r.read_no].append(tuple(r)[1:])
    detail, position, arrived = read_table(spark, folder, "audit_detail"), 0, None
    for n in range(1, 5):
        new = read_table(spark, folder, f"trail_file_{n}")
        arrived = new if arrived is None else arrived.union(new)
        rows = attach_sql_text(arrived, detail)
        every = [tuple(r) for r in rows.orderBy(*joined_order(rows)).collect()]
        start = 0
        if n > 1:
            start = every.index(last) + done  # rows equal to the last one lie together
        read = every[start : start + 70] if n < 4 else every[start:]
        assert found[n] == [(*r, i) for i, r in enumerate(read, 1)]
        same = read.count(read[-1])
        done = same + (done if n > 1 and read[-1] == last else 0)
        last = read[-1]


def test_reading_on_shuffles_little(spark, folder, capsys):
    trail, detail = read_table(spark, folder, "audit_trail"), read_table(spark, folder, "audit_detail")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as with large tables
    try:
        listing.read_on(trail, detail).explain("formatted")
        steps = capsys.readouterr().out.split("\n\n")
        whole = [s for s in steps if ") Exchange\n" in s and "userhost#" in s]
        assert len(whole) == 2  # for the join and for the ranks
        listing.read_on(trail, detail, size=70).explain("formatted")
        assert "Subquery" in capsys.readouterr().out  # the bound on the hours that are read
    finally:
        spark.conf.set(setting, before)


def test_position_counts_rows_equal_to_the_last(spark, folder):
    detail = read_table(spark, folder, "audit_detail")
    one = read_table(spark, folder, "audit_trail").where("sessionid is null").limit(1).collect()
    trail = spark.createDataFrame(one * 5, read_table(spark, folder, "audit_trail").schema)
    position, sizes = None, []
    for _ in range(4):
        rows = listing.read_on(trail, detail, position, 2)
        position = listing.position_after(rows, position)
        sizes.append(rows.count())
    assert sizes == [2, 2, 1, 0] and position.copies == 5

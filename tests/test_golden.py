"""Hand-built cases with known answers: ranking, paging and the policies.

All times are on 2024-01-01; the rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from trailsync.operators.enrich import attach_sql_text
from trailsync.operators.layout import keyed_layout
from trailsync.operators.ordering import joined_order
from trailsync.operators.paging import rank_all
from trailsync.plans import replication as R
from trailsync.plans.listing import listing_page
from trailsync.plans.replica import distinct_values
from trailsync.schema import DETAIL_SCHEMA, KEYED_REPLICA_SCHEMA, TRAIL_COLUMNS, TRAIL_SCHEMA, APPEND_REPLICA_SCHEMA


def t(h, m, s=0, us=0):
    return dt.datetime(2024, 1, 1, h, m, s, us)


# entry_id, sessionid, os_username, event_timestamp
EVENTS = [
    ("1", "S1", "alice", t(10, 0)),
    ("2", "S1", "alice", t(10, 1)),
    ("3", "S2", "Bob", t(10, 2, 0, 123456)),
    ("4", "S3", "bob", t(10, 2, 0, 123999)),
    ("5", None, None, t(10, 3)),
    ("6", None, "carol", t(10, 3)),
    ("7", "S2", "Bob", t(10, 4)),
]

# sessionid, event_timestamp, sql_text
RECORDS = [
    ("S1", t(10, 1), "SELECT 1\x00"),
    ("S2", t(10, 2, 0, 123456), "ALTER USER x ACCOUNT UNLOCK \x00"),
    ("S2", t(10, 4), "COMMIT"),
    ("S2", t(10, 4), "UPDATE t"),
    (None, t(10, 3), "never joins"),
    ("S9", t(10, 5), "orphan"),
]


@pytest.fixture(scope="module")
def trail(spark):
    rows = []
    for entry, session, user, ts in EVENTS:
        row = {c: None for c in TRAIL_COLUMNS}
        row.update(
            audit_type="Standard", sessionid=session, os_username=user, entry_id=entry,
            statement_id="1", event_timestamp=ts, event_timestamp_utc=ts, return_code=0,
            instance_id="1", dbid="1", scn=entry,
        )
        rows.append(tuple(row[c] for c in TRAIL_COLUMNS))
    return spark.createDataFrame(rows, TRAIL_SCHEMA)


@pytest.fixture(scope="module")
def detail(spark):
    rows = [("Standard", s, None, None, None, None, None, ts, text) for s, ts, text in RECORDS]
    return spark.createDataFrame(rows, DETAIL_SCHEMA)


@pytest.fixture(scope="module")
def ranked(trail, detail):
    joined = attach_sql_text(trail, detail)
    return rank_all(joined, joined_order(joined)).cache()


def ranks_of(rows_df, ranked_df):
    """The ranks of the chosen rows, found by matching all joined columns."""
    cols = TRAIL_COLUMNS + ["sql_text"]
    cond = [rows_df[c].eqNullSafe(ranked_df[c]) for c in cols]
    matched = rows_df.join(ranked_df, cond).select(ranked_df["rn"])
    return sorted(r[0] for r in matched.collect())


def test_ranks_follow_order(ranked):
    got = [(r["entry_id"], r["sql_text"]) for r in ranked.orderBy("rn").collect()]
    assert got == [
        ("7", "COMMIT"), ("7", "UPDATE t"), ("6", None), ("5", None),
        ("4", None), ("3", "ALTER USER x ACCOUNT UNLOCK \x00"), ("2", "SELECT 1\x00"), ("1", None),
    ]


def test_fixed_and_growing_pages(trail, detail):
    fixed = listing_page(trail, detail, page=2, size=2)
    assert [(r.rn, r.rnum) for r in fixed.orderBy("rn").collect()] == [(3, 1), (4, 2)]
    growing = listing_page(trail, detail, page=2, size=2, growing=True)
    assert [(r.rn, r.rnum) for r in growing.orderBy("rn").collect()] == [(3, 1), (4, 2), (5, 3), (6, 4)]
    assert listing_page(trail, detail, page=9, size=2).count() == 0


def test_page_must_be_positive_integer(trail, detail):
    for bad in (0, -1, 1.5, "2", True):
        with pytest.raises(ValueError):
            listing_page(trail, detail, page=bad)


def empty(spark, schema):
    return spark.createDataFrame([], schema)


def test_session_policy_and_rerun(spark, trail, detail, ranked):
    batch = attach_sql_text(trail, detail)
    stored = R.by_session(batch, empty(spark, KEYED_REPLICA_SCHEMA))
    assert ranks_of(stored, ranked) == [1, 3, 4, 5, 7]
    replica = keyed_layout(stored)
    again = R.by_session(batch, replica)
    assert ranks_of(again, ranked) == [3, 4]
    null_safe = R.by_session(batch, replica, null_safe=True)
    assert null_safe.count() == 0
    first_null_safe = R.by_session(batch, empty(spark, KEYED_REPLICA_SCHEMA), null_safe=True)
    assert ranks_of(first_null_safe, ranked) == [1, 3, 5, 7]


def test_instant_policy_at_both_precisions(spark, trail, detail, ranked):
    batch = attach_sql_text(trail, detail)
    none = empty(spark, KEYED_REPLICA_SCHEMA)
    assert ranks_of(R.by_instant(batch, none), ranked) == [1, 3, 5, 6, 7, 8]
    assert ranks_of(R.by_instant(batch, none, precision="ms"), ranked) == [1, 3, 5, 7, 8]


def mark_replica(spark, mark):
    rows = [] if mark is None else [tuple(mark if c == "event_timestamp" else None for c in APPEND_REPLICA_SCHEMA.fieldNames())]
    return spark.createDataFrame(rows, APPEND_REPLICA_SCHEMA)


@pytest.mark.parametrize(
    "mark, batch_gate, row_gate",
    [(None, [], [1, 2, 3]), (t(10, 2), [1, 2, 3], [1, 2, 3]), (t(10, 3), [], [1, 2])],
)
def test_high_water_mark_gates(spark, trail, detail, ranked, mark, batch_gate, row_gate):
    page = listing_page(trail, detail, page=1, size=3)
    replica = mark_replica(spark, mark)
    assert sorted(r.rn for r in R.gate_batch(page, replica).collect()) == batch_gate
    assert sorted(r.rn for r in R.newer_rows(page, replica).collect()) == row_gate


def test_distinct_users_with_and_without_case(trail):
    assert distinct_values(trail, "os_username").count() == 5
    lowered = sorted(r[0] or "" for r in distinct_values(trail, "os_username", ignore_case=True).collect())
    assert lowered == ["", "alice", "bob", "carol"]


def test_detail_rows_with_null_keys_never_join(trail, detail):
    joined = attach_sql_text(trail, detail)
    texts = {r.sql_text for r in joined.collect()}
    assert "never joins" not in texts and "orphan" not in texts
    assert joined.count() == 8

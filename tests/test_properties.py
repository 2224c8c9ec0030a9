"""Properties: set-based syncs equal a serial insert loop, pages tile the
listing, and results do not depend on how the input is partitioned.

The batches are random rows made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from audit_tables import tables_dir
from trailsync.operators.enrich import attach_sql_text
from trailsync.operators.layout import keyed_layout
from trailsync.operators.ordering import joined_order
from trailsync.operators.paging import rank_all
from trailsync.plans import replication as R
from trailsync.plans.listing import listing_page
from trailsync.schema import TRAIL_COLUMNS, TRAIL_SCHEMA

BASE = dt.datetime(2026, 3, 1, 12, 0, 0)


def random_batch(rng: random.Random, n: int):
    rows = []
    for i in range(n):
        session = rng.choice([None, "S1", "S2", "S3", "S4", "s1"])
        ts = BASE + dt.timedelta(microseconds=rng.choice([0, 1, 999, 1000, 1001, 250000, 1_000_000]))
        row = {c: None for c in TRAIL_COLUMNS}
        row.update(sessionid=session, event_timestamp=ts, event_timestamp_utc=ts, entry_id=str(rng.randint(1, 4)),
                   audit_type="Standard", dbid="1", instance_id="1", statement_id="1", scn=str(i), return_code=0)
        rows.append(tuple(row[c] for c in TRAIL_COLUMNS))
    return rows


def serial_inserts(ordered_rows, stored_keys, key_of):
    """Probe-then-insert, one row at a time, each insert visible to the next probe."""
    stored = set(stored_keys)
    kept = []
    for row in ordered_rows:
        key = key_of(row)
        if key is not None and key in stored:
            continue
        kept.append(row)
        if key is not None:
            stored.add(key)
    return kept


def millis(ts):
    return ts.replace(microsecond=ts.microsecond - ts.microsecond % 1000)


@pytest.mark.parametrize("seed", range(4))
def test_set_based_sync_equals_serial_loop(spark, seed):
    rng = random.Random(seed)
    batch = spark.createDataFrame(random_batch(rng, 40), TRAIL_SCHEMA).withColumn("sql_text", F.lit(None).cast("string"))
    replica_rows = random_batch(rng, 3)
    replica = keyed_layout(spark.createDataFrame(replica_rows, TRAIL_SCHEMA).withColumn("sql_text", F.lit(None).cast("string")))
    ordered = [r for r in rank_all(batch, joined_order(batch)).orderBy("rn").drop("rn").collect()]
    cases = [
        (R.by_session(batch, replica), lambda r: r["sessionid"], [r[1] for r in replica_rows]),
        (R.by_instant(batch, replica), lambda r: r["event_timestamp"], [r[12] for r in replica_rows]),
        (
            R.by_instant(batch, replica, precision="ms"),
            lambda r: millis(r["event_timestamp"]),
            [millis(r[12]) for r in replica_rows],
        ),
    ]
    for got, key_of, stored in cases:
        expected = serial_inserts(ordered, [k for k in stored if k is not None], key_of)
        assert sorted(map(repr, (tuple(r) for r in got.collect()))) == sorted(map(repr, (tuple(r) for r in expected)))


def test_fixed_pages_tile_the_listing(spark):
    folder = tables_dir("sf0.001")
    trail = spark.read.parquet(f"{folder}/audit_trail.parquet")
    detail = spark.read.parquet(f"{folder}/audit_detail.parquet")
    joined = attach_sql_text(trail, detail)
    ranked = rank_all(joined, joined_order(joined))
    total = ranked.count()
    pages = None
    for p in range(1, total // 250 + 2):
        page = listing_page(trail, detail, p, size=250).drop("rnum")
        pages = page if pages is None else pages.unionByName(page)
    assert pages.count() == total
    assert pages.withColumn("rn", F.col("rn").cast("long")).exceptAll(ranked).count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    folder = tables_dir("sf0.001")
    trail = spark.read.parquet(f"{folder}/audit_trail.parquet")
    detail = spark.read.parquet(f"{folder}/audit_detail.parquet")
    replica = spark.read.parquet(f"{folder}/replica_keyed.parquet")
    outputs = []
    for parts in (1, 7):
        t, d = trail.repartition(parts), detail.repartition(parts)
        joined = attach_sql_text(t, d)
        rows = R.by_session(joined, replica)
        page = listing_page(t, d, 2)
        outputs.append((sorted(map(repr, rows.collect())), sorted(map(repr, page.collect()))))
    assert outputs[0] == outputs[1]


def test_pages_work_alike_at_every_depth(spark):
    """Pages of ten ranks tile the whole listing, and none leaves files behind."""
    folder = tables_dir("sf0.001")
    trail = spark.read.parquet(f"{folder}/audit_trail.parquet")
    detail = spark.read.parquet(f"{folder}/audit_detail.parquet")
    joined = attach_sql_text(trail, detail)
    whole = {r.rn: repr(r) for r in rank_all(joined, joined_order(joined)).withColumn("rn", F.col("rn").cast("int")).collect()}
    assert sorted(whole) == list(range(1, joined.count() + 1))
    for page in (1, 2, 50, 101, len(whole) // 10 + 1, len(whole)):
        rows = listing_page(trail, detail, page, size=10).drop("rnum").collect()
        assert sorted(map(repr, rows)) == sorted(whole[n] for n in range(10 * page - 9, 10 * page + 1) if n in whole)


def test_ranks_with_tied_and_missing_keys(spark):
    rows = [(t, e, s) for t in (None, BASE, BASE) for e in (None, "x", "2", "10") for s in ("a", "b", None)]
    df = spark.createDataFrame(rows, "event_timestamp timestamp_ntz, entry_id string, sessionid string")
    ranked = sorted((r.rn, r.event_timestamp is not None, -int(r.entry_id) if (r.entry_id or "x") != "x" else 0) for r in rank_all(df, joined_order(df)).collect())
    assert [r[0] for r in ranked] == list(range(1, len(rows) + 1))
    assert [r[1:] for r in ranked] == sorted(r[1:] for r in ranked)


def test_request_log_without_valid_pages(spark, tmp_path):
    import os

    from trailsync.plans import listing

    folder = tables_dir("sf0.001")
    for name in ("audit_trail", "audit_detail"):
        os.symlink(f"{folder}/{name}.parquet", tmp_path / f"{name}.parquet")
    # Made-up requests, every page text unusable.
    requests = spark.createDataFrame(
        [(1, "0", BASE), (2, "abc", BASE), (3, "-4", BASE), (4, "99999999999", BASE)],
        "request_id bigint, page string, requested_at timestamp_ntz",
    )
    requests.write.parquet(str(tmp_path / "page_requests.parquet"))
    served = listing.serve_page_requests(spark, str(tmp_path))
    assert served.count() == 0 and served.schema == listing.SERVED_SCHEMA
    reasons = sorted(r.reason for r in listing.invalid_page_requests(spark, str(tmp_path)).collect())
    assert reasons == ["below_one", "below_one", "not_integer", "too_large"]


@pytest.mark.parametrize("k", [1, 37, 500, 999, 1000, 5000])
def test_hourly_bound_keeps_the_first_k(spark, k):
    from trailsync.operators.paging import time_bound

    folder = tables_dir("sf0.001")
    trail = spark.read.parquet(f"{folder}/audit_trail.parquet")
    times = sorted((r[0] for r in trail.select("event_timestamp").collect()), reverse=True)
    bound = spark.range(1).select(time_bound(trail, k)).first()[0]
    kept = [t for t in times if t >= bound]
    assert len(kept) >= min(k, len(times))
    if k <= len(times):
        kth = times[k - 1]
        assert bound <= kth and bound == kth.replace(minute=0, second=0, microsecond=0)


def test_far_past_the_end_requests_are_answered_without_rows(spark, tmp_path, monkeypatch):
    import os

    from trailsync.plans import listing

    folder = tables_dir("sf0.001")
    for name in ("audit_trail", "audit_detail"):
        os.symlink(f"{folder}/{name}.parquet", tmp_path / f"{name}.parquet")
    # Made-up requests: page 2 and a valid page far past the end of the listing.
    requests = spark.createDataFrame(
        [(1, "2", BASE), (2, "2147483647", BASE)], "request_id bigint, page string, requested_at timestamp_ntz"
    )
    requests.write.parquet(str(tmp_path / "page_requests.parquet"))
    ranked = []
    whole = listing.listing
    monkeypatch.setattr(listing, "listing", lambda *args: ranked.append(args[2:]) or whole(*args))
    served = listing.serve_page_requests(spark, str(tmp_path))
    assert ranked == [(1, 200)]
    trail = spark.read.parquet(f"{folder}/audit_trail.parquet")
    detail = spark.read.parquet(f"{folder}/audit_detail.parquet")
    page_two = listing_page(trail, detail, 2)
    assert served.where("request_id = 2").count() == 0
    assert sorted(map(repr, served.drop("request_id", "page").collect())) == sorted(map(repr, page_two.collect()))
    assert listing.listing_length(trail, detail) == attach_sql_text(trail, detail).count()

"""Streams over a trail split into arriving files: laws, restarts and replays."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from audit_tables import tables_dir
from trailsync.operators.enrich import attach_sql_text
from trailsync.plans import replication as R
from trailsync.plans.listing import listing_page
from trailsync.schema import APPEND_REPLICA_COLUMNS, TRAIL_COLUMNS
from trailsync.sources.versions import VersionedTable
from trailsync.streaming import landing
from trailsync.streaming.replication import (
    APPEND_POLICY,
    INSTANT_POLICY,
    NEWER_POLICY,
    SESSION_POLICY,
    current_page,
    run_to_end,
    start_latest_page,
    start_sync,
)

PARTS = 4


@pytest.fixture(scope="module")
def tables(spark):
    folder = tables_dir("sf0.001")
    trail = spark.read.parquet(f"{folder}/audit_trail.parquet")
    detail = spark.read.parquet(f"{folder}/audit_detail.parquet")
    return folder, trail, detail


@pytest.fixture(scope="module")
def arrivals(spark, tables):
    """The trail cut into PARTS files, in arrival (file) order."""
    _, trail, _ = tables
    root = tempfile.mkdtemp(prefix="trailsync-arrivals-")
    numbered = trail.withColumn("_pos", F.row_number().over(Window.orderBy(F.monotonically_increasing_id())))
    total = trail.count()
    step = -(-total // PARTS)
    for i in range(PARTS):
        part = numbered.where((F.col("_pos") > i * step) & (F.col("_pos") <= (i + 1) * step)).drop("_pos")
        part.coalesce(1).write.parquet(os.path.join(root, f"stage-{i}"))
    return root


def deliver(arrivals, into, parts):
    """Move staged files into the watched folder, one file per arrival."""
    for i in parts:
        stage = os.path.join(arrivals, f"stage-{i}")
        for name in sorted(os.listdir(stage)):
            if name.endswith(".parquet"):
                os.link(os.path.join(stage, name), os.path.join(into, f"part-{i:03d}.parquet"))


def run(spark, tables, arrivals, policy, replica=None, parts=range(PARTS), work=None):
    _, _, detail = tables
    work = work or tempfile.mkdtemp(prefix="trailsync-stream-")
    watched = os.path.join(work, "incoming")
    os.makedirs(watched, exist_ok=True)
    deliver(arrivals, watched, parts)
    q = start_sync(spark, watched, lambda: detail, f"{work}/rows", f"{work}/ckpt", policy, replica=replica, files_per_trigger=1)
    run_to_end(q)
    return work, VersionedTable(spark, f"{work}/rows").read(added=True)


def test_session_stream_law(spark, tables, arrivals):
    folder, trail, detail = tables
    replica = spark.read.parquet(f"{folder}/replica_keyed.parquet")
    work, stored = run(spark, tables, arrivals, SESSION_POLICY, replica)
    assert list(VersionedTable(spark, f"{work}/rows").version().done.values()) == [PARTS - 1]
    joined = attach_sql_text(trail, detail)
    new_sessions = joined.where("sessionid is not null").select("sessionid").distinct().join(replica, "sessionid", "left_anti")
    per_session = stored.where("sessionid is not null").groupBy("sessionid").count()
    assert per_session.where("count <> 1").count() == 0
    assert sorted(r[0] for r in per_session.select("sessionid").collect()) == sorted(r[0] for r in new_sessions.collect())
    assert stored.where("sessionid is null").count() == joined.where("sessionid is null").count()
    every = TRAIL_COLUMNS + ["sql_text"]
    assert stored.select(*every).join(joined, [stored[c].eqNullSafe(joined[c]) for c in every], "left_anti").count() == 0
    uuids = stored.select("uuid")
    assert uuids.distinct().count() == stored.count()
    assert uuids.join(replica.select("uuid"), "uuid", "left_semi").count() == 0


def test_instant_stream_law(spark, tables, arrivals):
    folder, trail, detail = tables
    replica = spark.read.parquet(f"{folder}/replica_keyed.parquet")
    _, stored = run(spark, tables, arrivals, INSTANT_POLICY, replica)
    joined = attach_sql_text(trail, detail)
    new_instants = joined.select("event_timestamp").distinct().join(replica, "event_timestamp", "left_anti")
    assert stored.groupBy("event_timestamp").count().where("count <> 1").count() == 0
    assert stored.count() == new_instants.count()


def test_append_stream_restart_and_replay(spark, tables, arrivals):
    _, trail, detail = tables
    work, _ = run(spark, tables, arrivals, APPEND_POLICY, parts=range(2))
    work, stored = run(spark, tables, arrivals, APPEND_POLICY, parts=range(2, PARTS), work=work)
    expected = R.append_layout(attach_sql_text(trail, detail))
    assert stored.count() == expected.count()
    assert stored.select(*APPEND_REPLICA_COLUMNS).exceptAll(expected).count() == 0
    # Forget the last commit: the restarted query replays that micro-batch.
    commits = os.path.join(work, "ckpt", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    _, replayed = run(spark, tables, arrivals, APPEND_POLICY, parts=[], work=work)
    assert replayed.count() == expected.count()


def test_newer_stream_law(spark, tables, arrivals):
    folder, trail, detail = tables
    replica = spark.read.parquet(f"{folder}/replica_append.parquet")
    m0 = replica.agg(F.max("event_timestamp")).first()[0]
    _, stored = run(spark, tables, arrivals, NEWER_POLICY, replica)
    joined = attach_sql_text(trail, detail)
    assert stored.where(F.col("event_timestamp") <= F.lit(m0)).count() == 0
    assert stored.select(*APPEND_REPLICA_COLUMNS[:20]).exceptAll(joined.select(*TRAIL_COLUMNS)).count() == 0
    # Whatever is newest of all is newer than any mark it may have met.
    newest = joined.agg(F.max("event_timestamp")).first()[0]
    assert newest > m0 and stored.where(F.col("event_timestamp") == F.lit(newest)).count() > 0
    # So is every event newer than all that arrived before it.
    arrived = trail.coalesce(1).withColumn("_at", F.monotonically_increasing_id())
    before = F.max("event_timestamp").over(Window.orderBy("_at").rowsBetween(Window.unboundedPreceding, -1))
    records = arrived.withColumn("_before", before).where((F.col("event_timestamp") > F.lit(m0)) & (F.col("event_timestamp") > F.col("_before")))
    assert records.count() > 1
    assert records.select(*TRAIL_COLUMNS).exceptAll(stored.select(*TRAIL_COLUMNS)).count() == 0


def test_latest_page_stream_equals_batch_page(spark, tables, arrivals):
    _, trail, detail = tables
    work = tempfile.mkdtemp(prefix="trailsync-page-")
    watched = os.path.join(work, "incoming")
    os.makedirs(watched)
    deliver(arrivals, watched, reversed(range(PARTS)))
    run_to_end(start_latest_page(spark, watched, lambda: detail, f"{work}/pages", f"{work}/ckpt", files_per_trigger=1))
    page = current_page(spark, f"{work}/pages")
    expected = listing_page(trail, detail, 1)
    assert page.count() == 100
    assert page.exceptAll(expected).count() == 0
    table = VersionedTable(spark, f"{work}/pages").version()
    assert table.number == PARTS and len(table.parts) == 1  # each micro-batch published a page in place of the last one


def test_distinct_users_and_landing(spark, tables, arrivals):
    _, trail, _ = tables
    work = tempfile.mkdtemp(prefix="trailsync-land-")
    watched = os.path.join(work, "incoming")
    os.makedirs(watched)
    deliver(arrivals, watched, range(2))
    run_to_end(landing.start_landing(spark, watched, f"{work}/trail", f"{work}/ckpt", files_per_trigger=1))
    run_to_end(landing.start_distinct_users(spark, watched, f"{work}/users", f"{work}/ckpt-users"))
    deliver(arrivals, watched, range(2, PARTS))
    run_to_end(landing.start_landing(spark, watched, f"{work}/trail", f"{work}/ckpt", files_per_trigger=1))
    run_to_end(landing.start_distinct_users(spark, watched, f"{work}/users", f"{work}/ckpt-users"))
    landed = landing.landed_rows(spark, f"{work}/trail")
    assert landed.drop("event_date").exceptAll(trail).count() == 0
    assert landed.count() == trail.count()
    assert landed.where(F.to_date("event_timestamp") != F.col("event_date")).count() == 0
    users = landing.users_seen(spark, f"{work}/users")
    assert users.count() == trail.select("os_username").distinct().count()
    assert users.where("os_username is null").count() == 1


def test_stream_rejects_a_retyped_trail(spark, tables):
    from trailsync.sources.tables import SchemaMismatch
    from trailsync.streaming.replication import trail_stream

    _, trail, _ = tables
    watched = tempfile.mkdtemp(prefix="trailsync-retyped-")
    trail.withColumn("return_code", F.col("return_code").cast("long")).write.mode("overwrite").parquet(watched)
    with pytest.raises(SchemaMismatch):
        trail_stream(spark, watched)


def test_session_stream_law_across_a_restart(spark, tables, arrivals):
    folder, trail, detail = tables
    replica = spark.read.parquet(f"{folder}/replica_keyed.parquet")
    work, _ = run(spark, tables, arrivals, SESSION_POLICY, replica, parts=range(2))
    _, stored = run(spark, tables, arrivals, SESSION_POLICY, replica, parts=range(2, PARTS), work=work)
    joined = attach_sql_text(trail, detail)
    new_sessions = joined.where("sessionid is not null").select("sessionid").distinct().join(replica, "sessionid", "left_anti")
    per_session = stored.where("sessionid is not null").groupBy("sessionid").count()
    assert per_session.where("count <> 1").count() == 0
    assert per_session.count() == new_sessions.count()
    assert stored.where("sessionid is null").count() == joined.where("sessionid is null").count()


def test_jobs_resume_and_write_the_replica(spark, tables):
    from trailsync.streaming import jobs

    folder, _, detail = tables
    work = tempfile.mkdtemp(prefix="trailsync-jobs-")
    parts = [spark.read.parquet(f"{folder}/trail_file_{k}.parquet") for k in range(1, 5)]
    joined = attach_sql_text(parts[0].union(parts[1]).union(parts[2]).union(parts[3]), detail)
    replica = spark.read.parquet(f"{folder}/replica_append.parquet")
    expected = replica.unionByName(R.append_layout(joined))
    for _ in range(2):  # the second call finds no new files
        rows = jobs.replica_after_stream(spark, folder, f"{work}/append")
        assert rows.count() == expected.count() and rows.exceptAll(expected).count() == 0

    stored = spark.read.parquet(f"{folder}/replica_keyed.parquet")
    first = jobs.stream_sync_by_session_restart(spark, folder, f"{work}/session").collect()
    assert sorted(map(repr, jobs.stream_sync_by_session_restart(spark, folder, f"{work}/session").collect())) == sorted(map(repr, first))
    sessions = [r.sessionid for r in first if r.sessionid is not None]
    new = joined.where("sessionid is not null").select("sessionid").distinct().join(stored, "sessionid", "left_anti")
    assert sorted(sessions) == sorted(r.sessionid for r in new.collect())
    assert len(first) - len(sessions) == joined.where("sessionid is null").count()

"""Tables with versions: complete reads, repeated micro-batches, buckets, merging, and jobs that replace what they read."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from audit_tables import tables_dir
from trailsync.plans import ingest, replica
from trailsync.sources import versions
from trailsync.sources.tables import append, overwrite, read_path, read_table, replace_from_self
from trailsync.sources.versions import VersionedTable, create


def scratch(name):
    return os.path.join(tempfile.mkdtemp(prefix=f"trailsync-{name}-"), "table")


def rows(spark, *keys):
    return spark.createDataFrame([(k, "x") for k in keys], "k string, v string")


def keys(df):
    return sorted((r.k for r in df.collect()), key=str)


def test_readers_keep_their_version_and_replayed_batches_add_nothing(spark):
    path = scratch("versions")
    table = create(rows(spark, "a", None), path)
    old = table.read()
    for _ in range(2):
        table.append(rows(spark, "b"), ("stream", 0))
    append(rows(spark, "c"), path)  # as other jobs do
    assert keys(old) == [None, "a"] and keys(read_path(spark, path)) == [None, "a", "b", "c"]
    assert keys(table.read(added=True)) == ["b", "c"]
    assert keys(create(rows(spark, "z"), path).read()) == [None, "a", "b", "c"]  # it is there already
    replace_from_self(table.read().where("k > 'a'"), path)
    assert keys(table.read()) == ["b", "c"]


def test_one_changed_key_rewrites_one_bucket(spark):
    table = create(rows(spark, *map(str, range(100)), None), scratch("buckets"), "k", 8)
    before = {p.folder for p in table.version().parts}
    changed = rows(spark, "7")
    touched = table.buckets_of(changed)
    assert len(touched) == 1 and len(before) == 9
    table.replace(table.read(touched).withColumn("v", F.when(F.col("k") == "7", "new").otherwise(F.col("v"))), touched)
    after = {p.folder for p in table.version().parts}
    assert len(after - before) == len(before - after) == 1
    assert table.read().where("v = 'new'").count() == 1 and table.read().count() == 101


def test_many_small_parts_become_few_and_replaced_ones_go_in_time(spark, monkeypatch):
    monkeypatch.setattr(versions, "KEEP_SECONDS", 0)
    table = create(rows(spark), scratch("merge"))
    for i in range(20):
        table.append(rows(spark, str(i)).coalesce(1), ("stream", i))
    assert keys(table.read()) == sorted(map(str, range(20)))
    parts = table.version().parts
    assert len(parts) <= 2 * versions.MERGE_AT
    assert len([n for n in os.listdir(f"{table.path}/versions") if n.endswith(".json") and n[0] != "."]) == 1
    assert len(os.listdir(f"{table.path}/parts")) == len(parts)


def test_replaced_tables_survive_jobs_that_read_them(spark):
    folder = os.path.dirname(scratch("in-place"))
    for name in ("audit_trail", "audit_detail", "replica_keyed"):
        overwrite(read_table(spark, tables_dir("sf0.001"), name), f"{folder}/{name}.parquet")
    trail = f"{folder}/audit_trail.parquet"
    for job in (ingest.ingest_audit_trail, replica.refresh_replica_sessions):
        with pytest.raises(ValueError, match="read from it"):
            job(spark, folder, trail)
    assert spark.read.parquet(trail).count() == read_table(spark, tables_dir("sf0.001"), "audit_trail").count()
    apart = sorted(map(repr, replica.refresh_replica_sessions(spark, folder).collect()))
    for _ in range(2):  # a second run changes nothing
        replica.refresh_replica_sessions(spark, folder, f"{folder}/replica_keyed.parquet")
        assert sorted(map(repr, read_table(spark, folder, "replica_keyed").collect())) == apart

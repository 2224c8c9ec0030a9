"""Readers, writers and the jobs that write: schema checks, repeatable
writes, JSON objects, storage-order pages and replica repair."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from audit_tables import tables_dir
from trailsync.operators.paging import storage_page
from trailsync.plans import ingest, listing, replica, replication
from trailsync.plans.lookups import answer_lookups
from trailsync.schema import DETAIL_SCHEMA, KEYED_REPLICA_SCHEMA, TRAIL_SCHEMA
from trailsync.sources.tables import SchemaMismatch, ensure_table, findable_by, overwrite, read_typed


@pytest.fixture(scope="module")
def small():
    return tables_dir("sf0.001")


def scratch(name):
    return tempfile.mkdtemp(prefix=f"trailsync-{name}-")


def test_read_typed_rejects_missing_or_retyped_columns(spark, small):
    trail = spark.read.parquet(f"{small}/audit_trail.parquet")
    folder = scratch("schema")
    trail.drop("scn").write.parquet(f"{folder}/missing")
    trail.withColumn("return_code", F.col("return_code").cast("long")).write.parquet(f"{folder}/retyped")
    for bad in ("missing", "retyped"):
        with pytest.raises(SchemaMismatch):
            read_typed(spark, f"{folder}/{bad}", TRAIL_SCHEMA)
    assert read_typed(spark, f"{small}/audit_trail.parquet", TRAIL_SCHEMA).count() == trail.count()


def test_ingest_rerun_replaces(spark, small):
    target = os.path.join(scratch("ingest"), "trail")
    first = ingest.ingest_audit_trail(spark, small, target).count()
    again = ingest.ingest_audit_trail(spark, small, target)
    assert again.count() == first == spark.read.parquet(f"{small}/audit_trail.parquet").count()
    assert {p.split("=")[0] for p in os.listdir(target) if "=" in p} == {"event_date"}


def test_ensure_table_creates_once_and_never_touches(spark):
    path = os.path.join(scratch("ensure"), "replica")
    created = ensure_table(spark, path, KEYED_REPLICA_SCHEMA)
    assert created.count() == 0 and created.schema == KEYED_REPLICA_SCHEMA
    row = tuple(None for _ in KEYED_REPLICA_SCHEMA.fields)
    spark.createDataFrame([row], KEYED_REPLICA_SCHEMA).write.mode("append").parquet(path)
    assert ensure_table(spark, path, KEYED_REPLICA_SCHEMA).count() == 1


def test_page_json_objects(spark, small):
    rows = {r.rn: json.loads(r.json) for r in listing.audit_page_json(spark, small).collect()}
    assert sorted(rows) == list(range(1, 101))
    obj = rows[1]
    assert list(obj) == listing.TRAIL_COLUMNS + ["sql_text", "rn", "rnum"]
    assert isinstance(obj["return_code"], int) and obj["rn"] == 1 and obj["rnum"] == 1
    assert all(k in o for o in rows.values() for k in ("terminal", "sql_text"))
    ts = obj["event_timestamp"]
    assert len(ts) == 24 and ts[10] == "T" and ts.endswith("Z")


def test_replica_json_keeps_nulls_and_escapes_nul(spark, small):
    out = replica.export_replica_json(spark, small)
    some = [json.loads(r.json) for r in out.limit(50).collect()]
    assert all(len(o) == 23 for o in some)
    # A made-up row: an identifier holding a NUL character and a NULL text.
    made_up = spark.createDataFrame([("a\x00b", None)], "uuid string, sql_text string")
    text = replica.as_json(made_up, "uuid").first().json
    assert "\\u0000" in text and '"sql_text":null' in text


def test_storage_pages_tile_a_multi_file_table(spark, small):
    folder = scratch("legacy")
    legacy = spark.read.parquet(f"{small}/legacy_trail.parquet")
    legacy.repartition(3).write.parquet(f"{folder}/legacy")
    table = spark.read.parquet(f"{folder}/legacy")
    total = table.count()
    pages = [storage_page(spark.read.parquet(f"{folder}/legacy"), p, 70) for p in range(1, total // 70 + 3)]
    numbers = sorted(r.rnum for page in pages for r in page.select("rnum").collect())
    assert numbers == list(range(1, total + 1))
    stacked = pages[0]
    for page in pages[1:]:
        stacked = stacked.unionByName(page)
    assert stacked.drop("rnum").exceptAll(table).count() == 0


def test_store_appends_once_and_repair_dedupes(spark, small):
    folder = scratch("store")
    target = os.path.join(folder, "replica_append")
    rows = replication.poll_sync_append_all(spark, small)
    assert replication.store(rows, target) == 100
    replication.store(rows, target)
    assert spark.read.parquet(target).count() == 200
    replica.repair_append_replica(spark, target)
    repaired = spark.read.parquet(target)
    assert repaired.count() == rows.drop("rnum", "rn").distinct().count()
    assert repaired.columns == rows.columns


def test_wide_layout_keeps_archive_order_and_types(spark, small):
    from trailsync.schema import WIDE_COLUMNS, WIDE_SCHEMA

    wide = replication.append_wide(spark, small)
    assert len(WIDE_COLUMNS) == 105 and wide.columns == WIDE_COLUMNS
    assert wide.schema == WIDE_SCHEMA
    joined = replication.attach_sql_text(
        spark.read.parquet(f"{small}/audit_trail.parquet"), spark.read.parquet(f"{small}/audit_detail.parquet")
    )
    assert wide.count() == joined.count()
    assert wide.where("proxy_sessionid is not null or protocol_message is not null").count() == 0
    assert wide.select(*joined.columns).exceptAll(joined).count() == 0


def test_pages_of_a_landed_trail_prune_day_partitions(spark, small, capsys):
    target = os.path.join(scratch("landed"), "trail")
    landed = ingest.ingest_audit_trail(spark, small, target)
    trail = spark.read.parquet(f"{small}/audit_trail.parquet")
    detail = spark.read.parquet(f"{small}/audit_detail.parquet")
    from_landed = listing.listing_page(landed, detail, 1)
    assert sorted(map(repr, from_landed.collect())) == sorted(map(repr, listing.listing_page(trail, detail, 1).collect()))
    capsys.readouterr()
    from_landed.explain()
    plan = capsys.readouterr().out
    partition_filters = [line for line in plan.splitlines() if "PartitionFilters: [" in line]
    assert any("event_date" in line.split("PartitionFilters: [")[1] for line in partition_filters)


def test_rerun_after_store_yields_only_null_sessions(spark, small):
    folder = scratch("rerun")
    for name in ("audit_trail", "audit_detail"):
        os.symlink(f"{small}/{name}.parquet", os.path.join(folder, f"{name}.parquet"))
    replica_path = os.path.join(folder, "replica_keyed.parquet")
    spark.read.parquet(f"{small}/replica_keyed.parquet").write.parquet(replica_path)
    first = replication.sync_by_session(spark, folder)
    stored = replication.store(first, replica_path)
    nulls = first.where("sessionid is null").count()
    assert stored > nulls > 0
    again = replication.sync_by_session(spark, folder)
    assert again.count() == nulls and again.where("sessionid is not null").count() == 0
    instants = replication.sync_by_timestamp(spark, folder)
    replication.store(instants, replica_path)
    assert replication.sync_by_timestamp(spark, folder).count() == 0


def test_jdbc_column_types_follow_declared_widths():
    from trailsync.sources.tables import jdbc_column_types

    types = dict(part.split(" ", 1) for part in jdbc_column_types(KEYED_REPLICA_SCHEMA).split(", "))
    assert types["client_program_name"] == "VARCHAR(255)" and types["uuid"] == "VARCHAR(50)"
    assert "sql_text" not in types and "return_code" not in types and "event_timestamp" not in types


def _as_json_value(value):
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%dT%H:%M:%S.") + f"{value.microsecond // 1000:03d}Z"
    return value


def test_json_objects_round_trip_to_their_rows(spark, small):
    pages = [
        (listing.audit_page(spark, small), listing.audit_page_json(spark, small), "rn"),
        (replica.scan_replica(spark, small), replica.export_replica_json(spark, small), "uuid"),
    ]
    for rows, objects, key in pages:
        by_key = {r[key]: r.asDict() for r in rows.collect()}
        parsed = {r[key]: json.loads(r.json) for r in objects.collect()}
        assert parsed.keys() == by_key.keys()
        for k, obj in parsed.items():
            assert obj == {c: _as_json_value(v) for c, v in by_key[k].items()}


def test_quarantine_matches_a_plain_width_check(spark, small):
    from trailsync.schema import TRAIL_COLUMNS, TRAIL_SCHEMA, width_of

    rejected = replication.sync_by_session_quarantine(spark, small).collect()
    joined = replication.attach_sql_text(
        spark.read.parquet(f"{small}/audit_trail.parquet"), spark.read.parquet(f"{small}/audit_detail.parquet")
    ).collect()
    strings = [f.name for f in TRAIL_SCHEMA.fields if f.dataType.simpleString() == "string"]
    expected = []
    for row in joined:
        bad = [c for c in strings if row[c] is not None and len(row[c]) > width_of(c)]
        if bad:
            expected.append(repr(tuple(row[c] for c in TRAIL_COLUMNS + ["sql_text"]) + (",".join(bad),)))
    got = [repr(tuple(r[c] for c in TRAIL_COLUMNS + ["sql_text", "reason"])) for r in rejected]
    assert sorted(got) == sorted(expected) and expected


def test_a_few_lookups_read_few_row_groups(spark, small):
    detail = read_typed(spark, f"{small}/audit_detail.parquet", DETAIL_SCHEMA)
    target = os.path.join(scratch("bloom"), "detail")
    # Random sessions in many row groups, so that neither their ranges nor a dictionary could tell them apart.
    many = detail.limit(200).crossJoin(spark.range(500)).withColumn("sessionid", F.md5(F.concat("event_timestamp", "id")))
    small_groups = findable_by("sessionid") | {"parquet.block.size": "200000", "parquet.enable.dictionary": "false"}
    overwrite(many.drop("id").coalesce(1), target, options=small_groups)
    landed = spark.read.parquet(target)
    one = landed.limit(1).collect()[0]
    lookup = [(1, one.sessionid, str(one.event_timestamp))]
    lookups = spark.createDataFrame(lookup, "lookup_id long, sessionid string, event_timestamp_text string")
    assert answer_lookups(lookups, landed).count() == 1
    scan = landed.where(F.col("sessionid").isin([one.sessionid]))
    assert len(scan.collect()) == 1
    leaf = scan._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert leaf.metrics().apply("numOutputRows").value() < landed.count() / 5

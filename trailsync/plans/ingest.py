"""Batch landing of source tables as typed, repeatable tables.

Each job checks the input against its declared schema and fails on any
difference, then replaces its target, so a rerun leaves the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trailsync.functions.time import event_date
from trailsync.operators.enrich import joinable_detail
from trailsync.schema import DETAIL_SCHEMA, EVENT_TIME, LEGACY_SCHEMA, SESSION, TRAIL_SCHEMA
from trailsync.session import work_folder
from trailsync.sources.tables import findable_by, overwrite, read_typed, table_path

EVENT_DATE = "event_date"
LANDED_TRAIL_SCHEMA = T.StructType(TRAIL_SCHEMA.fields + [T.StructField(EVENT_DATE, T.DateType(), True)])
PREPARED_DETAIL_SCHEMA = T.StructType(
    [DETAIL_SCHEMA[c] for c in ("sessionid", "event_timestamp", "os_user", "sql_text")]
)


def with_event_date(trail: DataFrame) -> DataFrame:
    return trail.withColumn(EVENT_DATE, event_date(EVENT_TIME))


def land_trail(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Land a trail file or folder as a table partitioned by ``event_date``."""
    trail = read_typed(spark, source, TRAIL_SCHEMA)
    overwrite(with_event_date(trail), target, partition_by=[EVENT_DATE])
    return spark.read.schema(LANDED_TRAIL_SCHEMA).parquet(target)


def land_legacy_trail(spark: SparkSession, source: str, target: str) -> DataFrame:
    overwrite(read_typed(spark, source, LEGACY_SCHEMA), target)
    return spark.read.schema(LEGACY_SCHEMA).parquet(target)


def land_detail(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Keep joinable detail records with their text cut to the listing's limit.

    Bloom filters let a lookup of a few sessions read only the row groups that hold them.
    """
    detail = read_typed(spark, source, DETAIL_SCHEMA)
    overwrite(joinable_detail(detail, extra=("os_user",)), target, options=findable_by(SESSION))
    return spark.read.schema(PREPARED_DETAIL_SCHEMA).parquet(target)


def ingest_audit_trail(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land ``audit_trail`` partitioned by event day; the landed rows."""
    return land_trail(spark, table_path(folder, "audit_trail"), target or work_folder(spark, "audit_trail"))


def ingest_legacy_trail(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land ``legacy_trail`` with its declared types; the landed rows."""
    return land_legacy_trail(spark, table_path(folder, "legacy_trail"), target or work_folder(spark, "legacy_trail"))


def ingest_audit_detail(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Prepare ``audit_detail`` for joining; the prepared rows."""
    return land_detail(spark, table_path(folder, "audit_detail"), target or work_folder(spark, "audit_detail"))


# ---------------------------------------------------------- reference SQL

INGEST_AUDIT_TRAIL_SQL = "SELECT *, CAST(event_timestamp AS DATE) AS event_date FROM audit_trail"

INGEST_LEGACY_TRAIL_SQL = "SELECT * FROM legacy_trail"

INGEST_AUDIT_DETAIL_SQL = """
SELECT sessionid, event_timestamp, os_user, substring(sql_text, 1, 4000) AS sql_text
FROM audit_detail WHERE sessionid IS NOT NULL AND event_timestamp IS NOT NULL
"""

"""Jobs over the audit trail alone: precision, validation and projection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsync.functions.time import truncate_to_millis as millis
from trailsync.operators.conform import conform
from trailsync.schema import LEGACY_SCHEMA, TRAIL_COLUMNS, TRAIL_SCHEMA
from trailsync.sources.tables import read_table, read_typed, table_path


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; values are untouched."""
    return df.toDF(*[c.lower() for c in df.columns])


def _trail(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "audit_trail")


def scan_audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """The audit trail with its 20 declared columns; any other layout fails."""
    return read_typed(spark, table_path(folder, "audit_trail"), TRAIL_SCHEMA)


def scan_legacy_trail(spark: SparkSession, folder: str) -> DataFrame:
    """The older trail format with its 8 declared columns."""
    return read_typed(spark, table_path(folder, "legacy_trail"), LEGACY_SCHEMA)


def truncate_to_millis(spark: SparkSession, folder: str) -> DataFrame:
    """Event times (local and UTC) reduced to whole milliseconds."""
    trail = _trail(spark, folder)
    cut = {"event_timestamp", "event_timestamp_utc"}
    return trail.select(*[millis(c).alias(c) if c in cut else F.col(c) for c in trail.columns])


def conform_trail_accepted(spark: SparkSession, folder: str) -> DataFrame:
    """Trail rows that fit the replica's declared widths and types."""
    accepted, _ = conform(_trail(spark, folder))
    return accepted


def conform_trail_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Trail rows that would not fit, with the failing columns in ``reason``."""
    _, rejected = conform(_trail(spark, folder))
    return rejected


def project_full_from_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 standard trail columns from the 105-column export; only those
    20 columns are read from the files."""
    wide = lowercase_columns(read_table(spark, folder, "audit_trail_wide"))
    return wide.select(*TRAIL_COLUMNS)


# ---------------------------------------------------------- reference SQL

_TRAIL_LIST = ", ".join(TRAIL_COLUMNS)

SCAN_AUDIT_TRAIL_SQL = "SELECT * FROM audit_trail"

SCAN_LEGACY_TRAIL_SQL = "SELECT * FROM legacy_trail"

TRUNCATE_TO_MILLIS_SQL = """
SELECT * REPLACE (
  date_trunc('millisecond', event_timestamp) AS event_timestamp,
  date_trunc('millisecond', event_timestamp_utc) AS event_timestamp_utc)
FROM audit_trail
"""

_REASON_SQL = """
concat_ws(',',
  CASE WHEN length(audit_type) > 50 THEN 'audit_type' END,
  CASE WHEN length(sessionid) > 50 THEN 'sessionid' END,
  CASE WHEN length(os_username) > 50 THEN 'os_username' END,
  CASE WHEN length(userhost) > 50 THEN 'userhost' END,
  CASE WHEN length(terminal) > 50 THEN 'terminal' END,
  CASE WHEN length(instance_id) > 50 THEN 'instance_id' END,
  CASE WHEN length(dbid) > 50 THEN 'dbid' END,
  CASE WHEN length(authentication_type) > 50 THEN 'authentication_type' END,
  CASE WHEN length(dbusername) > 50 THEN 'dbusername' END,
  CASE WHEN length(client_program_name) > 255 THEN 'client_program_name' END,
  CASE WHEN length(entry_id) > 50 THEN 'entry_id' END,
  CASE WHEN length(statement_id) > 50 THEN 'statement_id' END,
  CASE WHEN length(action_name) > 50 THEN 'action_name' END,
  CASE WHEN length(os_process) > 50 THEN 'os_process' END,
  CASE WHEN length(transaction_id) > 50 THEN 'transaction_id' END,
  CASE WHEN length(scn) > 50 THEN 'scn' END,
  CASE WHEN length(object_schema) > 50 THEN 'object_schema' END)
"""

CONFORM_TRAIL_ACCEPTED_SQL = f"SELECT * FROM audit_trail WHERE {_REASON_SQL} = ''"

CONFORM_TRAIL_REJECTED_SQL = f"""
SELECT * FROM (SELECT *, {_REASON_SQL} AS reason FROM audit_trail) WHERE reason <> ''
"""

_UPPER_AS_LOWER = ", ".join(f"{c.upper()} AS {c}" for c in TRAIL_COLUMNS)

PROJECT_FULL_FROM_WIDE_SQL = f"SELECT {_UPPER_AS_LOWER} FROM audit_trail_wide"

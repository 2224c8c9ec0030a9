"""SQL-text preparation over the raw detail records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsync.functions import text
from trailsync.schema import DETAIL_COLUMNS, SQL_TEXT
from trailsync.sources.tables import read_table


def with_text(detail: DataFrame, expr: Column) -> DataFrame:
    """The detail records with ``sql_text`` replaced by ``expr``, columns in place."""
    return detail.select(*[expr.alias(SQL_TEXT) if c == SQL_TEXT else F.col(c) for c in DETAIL_COLUMNS])


def _detail(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "audit_detail")


def scan_audit_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The raw records pruned to the join keys and the SQL text: only these
    three columns are read from the files."""
    return _detail(spark, folder).select("sessionid", "event_timestamp", SQL_TEXT)


def clean_sql_text(spark: SparkSession, folder: str) -> DataFrame:
    """SQL text as the append replica stores it: NUL to '?', no space after UNLOCK."""
    return with_text(_detail(spark, folder), text.clean_sql_text(SQL_TEXT))


def replace_nul(spark: SparkSession, folder: str) -> DataFrame:
    return with_text(_detail(spark, folder), text.replace_nul(SQL_TEXT))


def strip_after_unlock(spark: SparkSession, folder: str) -> DataFrame:
    return with_text(_detail(spark, folder), text.strip_after_unlock(SQL_TEXT))


def truncate_sql_text(spark: SparkSession, folder: str) -> DataFrame:
    """SQL text cut to the listing's 4,000 code points."""
    return with_text(_detail(spark, folder), text.truncate_text(SQL_TEXT))


# ---------------------------------------------------------- reference SQL

_WS = (
    "[\\t\\n\\x0B\\f\\r \\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}"
    "\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]"
)

_OTHER = "audit_type, sessionid, os_username, os_user, userhost, dbusername, action_name, event_timestamp"

SCAN_AUDIT_DETAIL_SQL = "SELECT sessionid, event_timestamp, sql_text FROM audit_detail"

REPLACE_NUL_SQL = f"SELECT {_OTHER}, replace(sql_text, chr(0), '?') AS sql_text FROM audit_detail"

STRIP_AFTER_UNLOCK_SQL = f"""
SELECT {_OTHER}, regexp_replace(sql_text, 'UNLOCK{_WS}+', 'UNLOCK', 'g') AS sql_text FROM audit_detail
"""

CLEAN_SQL_TEXT_SQL = f"""
SELECT {_OTHER},
  regexp_replace(replace(sql_text, chr(0), '?'), 'UNLOCK{_WS}+', 'UNLOCK', 'g') AS sql_text
FROM audit_detail
"""

TRUNCATE_SQL_TEXT_SQL = f"SELECT {_OTHER}, substring(sql_text, 1, 4000) AS sql_text FROM audit_detail"

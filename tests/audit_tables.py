"""The test tables, in Spark and DuckDB, and comparisons between the two.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
from collections import Counter

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]

TABLES = [
    "audit_trail",
    "audit_detail",
    "legacy_trail",
    "audit_trail_wide",
    "replica_keyed",
    "replica_append",
    "text_lookups",
    "page_requests",
    "deep_page_requests",
    *(f"trail_file_{n}" for n in range(1, 5)),
]


def tables_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows_of(df, drop=()):
    keep = [c for c in df.columns if c not in drop]
    return [tuple(r) for r in df.select(*keep).collect()]


def sql_rows(con, sql, drop=()):
    rel = con.sql(sql)
    cols = rel.columns
    idx = [i for i, c in enumerate(cols) if c not in drop]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()], [cols[i] for i in idx]


def assert_same_rows(got, expected):
    g, e = Counter(map(repr, got)), Counter(map(repr, expected))
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    only_got = list((g - e).elements())[:3]
    only_exp = list((e - g).elements())[:3]
    assert not only_got and not only_exp, f"only in Spark: {only_got}\nonly in SQL: {only_exp}"

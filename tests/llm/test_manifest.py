from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from trailsync.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra string"


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """All levels of a tree over ``nodes``, built whole."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def leaf_of(row):
    values = (row[0], row[3], row[2], row[4], row[1])
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def path_of(levels, at):
    for level in levels[:-1]:
        first = at - at % 3
        yield level[first:at], level[at + 1 : first + 3]
        at //= 3


def brute(rows, change):
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    of = {s: sorted((r for r in rows if r[3] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))) for s in sources}
    trees = {s: tree([leaf_of(r) for r in of[s]]) for s in sources}
    top = tree([trees[s][-1][0] for s in sources])
    found = []
    for i, s in enumerate(sources):
        for at, row in enumerate(of[s]):
            path = [*path_of(trees[s], at), *path_of(top, i)]
            version = leaf_of(change(row))
            for left, right in path:
                version = digest([*left, version, *right])
            proof = digest(x for left, right in path for x in left + right)
            root = top[-1][0]
            found.append((row[0], leaf_of(row), trees[s][-1][0], root, proof, version, version == root))
    return sorted(found, key=repr)


def check(spark, rows, height=7):
    """Documents whose id is divisible by 3 are received without their line breaks."""
    cut = lambda r: (r[0], r[1].replace("\n", ""), *r[2:]) if r[0] is not None and r[0] % 3 == 0 and r[1] is not None else r
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    fields = [F.translate("text", "\n", "").alias(c) if c == "text" else F.col(c) for c in manifest.RECORD]
    docs = docs.withColumn("received", F.when(F.col("doc_id") % 3 == 0, F.struct(*fields)))
    assert sorted((tuple(r) for r in manifest.verify_documents(docs, height=height).collect()), key=repr) == brute(rows, cut)


@pytest.mark.parametrize("height", [1, 7])
def test_versions_equal_those_of_whole_trees(spark, height):
    sizes = {"a": 31, None: 1, "": 2, "é": 9, "Z": 10, "a b": 3, "b": 4, "\U0001f600": 1, "￿": 3}
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            i += 7 if i % 2 else -3
            rows.append((i, f"line {i}\nnext\n" * (i % 4), "en", source, i * 10, "x"))
    check(spark, rows, height)


def test_nulls_repeated_rows_and_no_rows(spark):
    rows = [(3, "a\nb", "en", "s", 3, None), (3, "a\nb", "en", "s", 3, None), (3, "c", "en", "s", 1, None), (None, "d\n", None, "s", None, None), (6, None, "en", None, 0, None)]
    check(spark, rows)
    check(spark, rows[:1])
    assert not manifest.verify_documents(spark.createDataFrame([], SCHEMA + ", received struct<doc_id:long,source:string,lang:string,n_chars:long,text:string>")).collect()

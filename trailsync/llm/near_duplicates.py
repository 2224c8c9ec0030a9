"""Near-duplicate documents by SimHash, linked up to a number of differing bits.

Two fingerprints that differ in at most 2h bits have a value in the middle that
differs from each in at most h. So every distinct fingerprint is dealt out under
all values within h bits of it, and whatever meets under one value is linked. No
more fingerprints can meet there than there are values within h bits, however
many documents share them, so no group is large.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from xxhash import xxh64_intdigest

from trailsync.llm.columns import add_columns
from trailsync.llm.tables import saved

SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer.

    Words stand between ASCII white space, A-Z in lower case. Repeated shingles
    count each time; a text of fewer words is one shingle; one without words
    gives 0. A bit is set if it is in over half of the shingles' XXH64 hashes.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) > shingle else (b" ".join(words),)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and the ``fingerprint`` of each row."""
    return add_columns(
        docs, "text", lambda texts: {"fingerprint": [fingerprint(t, shingle) for t in texts]}, "fingerprint long", list(keep)
    )


def linked_fingerprints(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a`` > ``b`` between distinct fingerprints that differ in at most ``max_bits`` bits.

    All that meet under one value are within ``max_bits`` of each other; each is
    linked to the smallest, which keeps them together without listing all pairs.
    """
    if max_bits % 2 or max_bits < 0:
        raise ValueError("max_bits has to be even, as all that meet in the middle are linked")
    flips = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    flips = F.array(*(F.lit(x - (1 << 64) if x >> 63 else x) for x in flips))
    dealt = distinct.select("fingerprint", F.explode(flips).alias("flip")).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"))
    met = dealt.select(F.col("fingerprint").alias("a"), F.min("fingerprint").over(Window.partitionBy("middle")).alias("b"))
    return met.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) of each node in links ``a`` > ``b``.

    In turn, every node links its larger neighbours, then its smaller ones, to
    the smallest it knows, until each node hangs on its root. The number of
    turns grows with the logarithm of the longest chain.
    """
    links, before = saved(links, "links"), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("k"), F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, F.col("a") == F.col("k")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("k"), "least")
        smaller = larger.join(least, F.col("a") == F.col("k")).where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = saved(smaller.union(least.select("k", "least")).distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` (``doc_id`` among them), ``fingerprint``, ``component_id`` and ``root`` of each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own
    included. Rows with a null ``doc_id`` link others but name no component; it
    is null only where all rows of one have none. ``root`` is the smallest
    fingerprint that links lead to, and tells components apart in any case. Texts without words share the
    fingerprint 0. No documents give no rows.
    """
    prints = saved(fingerprints(docs, shingle, keep), "fingerprints")
    groups = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "groups")
    roots = saved(components(linked_fingerprints(groups.select("fingerprint"), max_bits)), "roots")
    members = roots.union(roots.select("root", "root").distinct())
    least = (
        members.join(groups, F.col("node") == F.col("fingerprint"))
        .groupBy("root")
        .agg(F.min("first_id").alias("least_id"))
    )
    named = members.join(least, "root").select(F.col("node").alias("fingerprint"), "least_id", "root")
    ids = groups.join(named, "fingerprint", "left").select(
        "fingerprint",
        F.when(F.col("root").isNotNull(), F.col("least_id")).otherwise(F.col("first_id")).alias("component_id"),
        F.coalesce("root", "fingerprint").alias("root"),
    )
    return prints.join(ids, "fingerprint").select(*keep, "fingerprint", "component_id", "root")


def one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each group of near-duplicates in ``docs``: that of the smallest ``doc_id``.

    Rows without a ``doc_id`` come last. Of different texts of one ``doc_id`` in
    a group, the one with the smallest MD5 stays, and of rows that repeat both,
    any one. A null text counts as empty.
    """
    named = F.when(F.col("doc_id").isNull(), "-").otherwise(F.concat(F.lit("+"), F.col("doc_id").cast("string")))
    row_key = F.concat(F.md5(F.coalesce("text", F.lit(""))), named).alias("row_key")
    found = near_duplicates(docs.select("doc_id", "text", row_key), shingle, max_bits, keep=("doc_id", "row_key"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first")
    stay = found.groupBy("root").agg(first).select("first.row_key")
    rows = docs.select(row_key, F.struct("*").alias("document"))
    return rows.join(stay, "row_key", "left_semi").dropDuplicates(["row_key"]).select("document.*")

"""A Merkle manifest of a corpus, and the versions that changed documents lead to.

Each source has a tree over its documents in ascending ``doc_id``; a top tree
stands over the sources. A node is the hash of up to three children. Trees are
cut into aligned blocks of a fixed number of levels. One task hashes one block,
and the blocks' own hashes are the leaves of the next, smaller forest, so no
task holds more than a block, however large a source is.

Nothing stored changes when a document does. Its new leaf starts a new version
of the tree that shares all nodes with the old one but the leaf's ancestors.
Those are copied within the leaf's block first, then block by block up to the
root. A version needs only its ancestors' other children for that, so these are
handed down to the blocks instead of sending all versions to the one top block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window, functions as F

from trailsync.llm.tables import saved

#: Children of a node.
WIDTH = 3
#: Levels of nodes in a block, which thus has up to 3**7 = 2187 leaves.
HEIGHT = 7
#: Columns of a document that its leaf covers.
RECORD = ("doc_id", "source", "lang", "n_chars", "text")

#: A block's other children on the way to the root: level by level those on the left, and those on the right.
PATH = "tree long, position long, subroot string, root string, left array<string>, right array<string>"


def leaf_hash(values: Iterable[Column]) -> Column:
    """Hash of values, each ``-`` if null, else its length in bytes, ``:`` and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)).cast("binary"), 256)


def numbered(df: DataFrame, *order: str) -> DataFrame:
    """The rows as a table, with their 0-based ``place`` in ascending order, nulls first.

    Tasks sort ranges of rows; the ranges' row counts then tell where each begins.
    """
    rows = df.withColumn("row", F.monotonically_increasing_id())  # lets equal rows go to different tasks
    ranges = rows.repartitionByRange(*order, "row").sortWithinPartitions(*order, "row").drop("row")
    ranges = saved(ranges.withColumn("range", F.spark_partition_id()).withColumn("nth", F.monotonically_increasing_id()), "numbered")
    sizes = ranges.groupBy("range").agg(F.count("*").alias("n"), F.min("nth").alias("first"))
    # One row for each task of the sort.
    starts = sizes.select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n") - F.col("first")).alias("start"))
    return ranges.join(F.broadcast(starts), "range").withColumn("place", F.col("nth") + F.col("start")).drop("range", "nth", "start")


def levels_of(block: pa.Table, height: int) -> list[list[bytes]]:
    """The nodes of a block, level by level from its leaves to its one root.

    A tree of a single block ends where one node is left; other blocks have all ``height`` levels above their leaves.
    """
    levels = [[d.encode() for d in block["digest"].to_pylist()]]
    alone = block["size"][0].as_py() <= WIDTH**height
    while len(levels[-1]) > 1 or not (alone or len(levels) > height):
        below = levels[-1]
        levels.append([parent(below[i : i + WIDTH]) for i in range(0, len(below), WIDTH)])
    return levels


def parent(children: Iterable[bytes]) -> bytes:
    return sha256(b"".join(children)).hexdigest().encode()


def others(levels: list[list[bytes]], at: int) -> Iterator[tuple[bytes, bytes]]:
    """Siblings on the left and on the right of a leaf's ancestors within its block, itself first."""
    for level in levels[:-1]:
        first = at - at % WIDTH
        yield b"".join(level[first:at]), b"".join(level[at + 1 : first + WIDTH])
        at //= WIDTH


def version_root(leaf: bytes, path: Iterable[tuple[bytes, bytes]]) -> bytes:
    """The root of the version that has ``leaf`` in this place: only its ancestors are made anew."""
    for left, right in path:
        leaf = parent((left, leaf, right))
    return leaf


def by_block(nodes: DataFrame, height: int) -> GroupedData:
    return nodes.groupBy("tree", F.floor(F.col("position") / WIDTH**height).alias("block"))


def hash_blocks(nodes: DataFrame, height: int) -> DataFrame:
    """The forest over a forest's blocks: their hashes as the nodes ``tree, position, size, digest``.

    ``size`` is the number of nodes of the tree.
    """

    def work(key: tuple, block: pa.Table) -> pa.Table:
        tree, position = (k.as_py() for k in key)
        blocks = -(-block["size"][0].as_py() // WIDTH**height)
        top = levels_of(block.sort_by("position"), height)[-1][0].decode()
        return pa.table({"tree": [tree], "position": [position], "size": [blocks], "digest": [top]})

    blocks = by_block(nodes.select("tree", "position", "size", "digest"), height)
    return saved(blocks.applyInArrow(work, "tree long, position long, size long, digest string"), "blocks")


def hand_down(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """PATH of each node, given that of each block."""

    def work(key: tuple, block: pa.Table, over: pa.Table) -> pa.Table:
        block, over = block.sort_by("position"), over.to_pylist()[0]
        levels = levels_of(block, height)
        paths = [[*others(levels, i)] for i in range(len(block))]
        sides = [[[step[side].decode() for step in path] + over[name] for path in paths] for side, name in enumerate(("left", "right"))]
        same = [[over[c]] * len(block) for c in ("subroot", "root")]
        return pa.Table.from_arrays([block["tree"], block["position"], *(pa.array(c, pa.string()) for c in same), *(pa.array(s, pa.list_(pa.string())) for s in sides)], names=["tree", "position", "subroot", "root", "left", "right"])

    blocks = by_block(nodes.select("tree", "position", "size", "digest"), height)
    return blocks.cogroup(above.groupBy("tree", "position")).applyInArrow(work, PATH)


def grow(leaves: DataFrame, height: int) -> list[DataFrame]:
    """Forests over ``leaves``, each made of the blocks of the one before, until every tree is one node."""
    forests = [leaves]
    while len(forests) == 1 or forests[-1].where("size > 1").limit(1).count():
        forests.append(hash_blocks(forests[-1], height))
    return forests


def verify_documents(docs: DataFrame, received: str = "received", height: int = HEIGHT) -> DataFrame:
    """Each document's place in the manifest of ``docs``, and whether its received state still fits.

    ``docs`` has the columns RECORD and a struct ``received`` of the same fields:
    the document as it was found now, or null if unchanged. Returns ``doc_id``,
    ``leaf``, ``subroot`` (of its source), ``root``, ``proof`` (a hash of all
    siblings of the leaf and its ancestors, from the leaf up, left to right),
    ``version`` (the root with the received document in its place, all others as
    recorded) and ``verified`` (whether that is the root).

    Null values and null sources count as values of their own; null ids come
    first. Rows that repeat an id are leaves of their own, in order of their
    hashes. No documents give no rows. Other columns are ignored. Blocks have
    ``height`` levels above their leaves.
    """
    now = [F.col(received)[c] for c in RECORD]
    changed = F.when(F.col(received).isNotNull(), leaf_hash(now)).alias("changed")
    hashed = saved(docs.select("doc_id", "source", leaf_hash(F.col(c) for c in RECORD).alias("leaf"), changed), "leaves")
    places = saved(numbered(hashed, "source", "doc_id", "leaf"), "places")

    # A source's tree is named by the place of its first document, which also orders the sources.
    trees = saved(places.groupBy("source").agg(F.min("place").alias("tree"), F.count("*").alias("size")), "trees")
    leaves = places.join(trees, places["source"].eqNullSafe(trees["source"])).select(
        "tree", (F.col("place") - F.col("tree")).alias("position"), "size", F.col("leaf").alias("digest"), "doc_id", "changed"
    )
    leaves = saved(leaves, "leaves")
    forests = grow(leaves, height)
    subroots = saved(numbered(forests[-1].select("tree", "digest"), "tree"), "subroots")
    n_sources = subroots.count()
    top = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("place").alias("position"), F.lit(n_sources).cast("long").alias("size"), "digest")
    above = grow(top, height)

    root = above[-1].select("tree", "position", F.lit("").alias("subroot"), F.col("digest").alias("root"), *(F.array().cast("array<string>").alias(c) for c in ("left", "right")))
    for forest in above[-2::-1]:
        root = hand_down(forest, root, height)
    named = subroots.select(F.col("tree").alias("of"), "place", "digest")
    path = root.join(named, F.col("position") == F.col("place")).select(
        F.col("of").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("digest").alias("subroot"), "root", "left", "right"
    )
    for forest in forests[-2:0:-1]:
        path = hand_down(forest, path, height)
    return versions(leaves, path, height)


def versions(leaves: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """The result of ``verify_documents``, given the PATH of each block of ``leaves``."""

    def work(key: tuple, block: pa.Table, over: pa.Table) -> pa.Table:
        block, over = block.sort_by("position"), over.to_pylist()[0]
        leaf = block["digest"].to_pylist()
        levels = levels_of(block, height)
        upper = [(a.encode(), b.encode()) for a, b in zip(over["left"], over["right"])]
        proof, version = [], []
        for at, changed in enumerate(block["changed"].to_pylist()):
            path = [*others(levels, at), *upper]
            proof.append(sha256(b"".join(a + b for a, b in path)).hexdigest())
            version.append(version_root((changed or leaf[at]).encode(), path).decode())
        same = {c: [over[c]] * len(leaf) for c in ("subroot", "root")}
        return pa.table({"doc_id": block["doc_id"], "leaf": leaf, **same, "proof": proof, "version": version, "verified": [v == over["root"] for v in version]})

    schema = "leaf string, subroot string, root string, proof string, version string, verified boolean"
    blocks = by_block(leaves, height).cogroup(above.groupBy("tree", "position"))
    return blocks.applyInArrow(work, f"doc_id {leaves.schema['doc_id'].dataType.simpleString()}, {schema}")

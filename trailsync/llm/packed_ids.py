"""Token ids in bit-packed files for training.

A file holds the ids of consecutive documents, each in as few bits as the
vocabulary needs. Layout, all numbers little-endian:

- 8 bytes ``PACKIDS1``, then as 32-bit integers the bits of an id and the ids of a block
- the blocks: ids one after the other, lowest bit first, each block from a full byte on
- as 64-bit integers: where each block begins in the file and where the last ends;
  the id at which each document begins and the end of the last; the document ids
- a byte for each document: 1 if it has a document id
- as 64-bit integers the number of blocks, of documents and of ids

Eight ids fill a whole number of bytes, so numpy packs and unpacks all groups of
eight at once, and any range of ids is read from its own blocks alone.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from trailsync.llm import bpe
from trailsync.llm.columns import slices

MAGIC = b"PACKIDS1"
HEAD = struct.Struct("<8sII")
TAIL = struct.Struct("<QQQ")
BLOCK_IDS = 65_536


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The ids in ``bits`` bits each, padded with zeros to a multiple of eight ids."""
    groups = np.pad(ids.astype(np.uint64), (0, -len(ids) % 8)).reshape(-1, 8)
    out = np.zeros((len(groups), bits), np.uint8)
    for k in range(8):
        first, shift = divmod(k * bits, 8)
        value = groups[:, k] << np.uint64(shift)
        for j in range((shift + bits + 7) // 8):
            out[:, first + j] |= (value >> np.uint64(8 * j)).astype(np.uint8)
    return out.tobytes()


def unpack(packed: bytes, bits: int) -> np.ndarray:
    """The ids of packed bytes, with those that ``pack`` added."""
    groups = np.frombuffer(packed, np.uint8).reshape(-1, bits)
    out = np.empty((len(groups), 8), np.uint32)
    for k in range(8):
        first, shift = divmod(k * bits, 8)
        value = np.zeros(len(groups), np.uint64)
        for j in range((shift + bits + 7) // 8):
            value |= groups[:, first + j].astype(np.uint64) << np.uint64(8 * j)
        out[:, k] = (value >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)


class PackedWriter:
    """Writes one file; documents are added in order."""

    def __init__(self, file, bits: int):
        self.file, self.bits = file, bits
        self.at = file.write(HEAD.pack(MAGIC, bits, BLOCK_IDS)) or HEAD.size
        self.blocks, self.starts, self.doc_ids, self.open, self.n_open = [self.at], [0], [], [], 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.starts.append(self.starts[-1] + len(ids))
        self.open.append(ids)
        self.n_open += len(ids)
        if self.n_open >= BLOCK_IDS:
            rest = np.concatenate(self.open)
            full = len(rest) // BLOCK_IDS * BLOCK_IDS
            for i in range(0, full, BLOCK_IDS):
                self._block(rest[i : i + BLOCK_IDS])
            self.open, self.n_open = [rest[full:]], len(rest) - full

    def _block(self, ids: np.ndarray) -> None:
        packed = pack(ids, self.bits)
        self.file.write(packed)
        self.blocks.append(self.blocks[-1] + len(packed))

    def finish(self) -> None:
        if self.n_open:
            self._block(np.concatenate(self.open))
        for numbers in (self.blocks, self.starts, [d or 0 for d in self.doc_ids]):
            self.file.write(np.array(numbers, "<i8").tobytes())
        self.file.write(np.array([d is not None for d in self.doc_ids], np.uint8).tobytes())
        self.file.write(TAIL.pack(len(self.blocks) - 1, len(self.doc_ids), self.starts[-1]))


class PackedFile:
    """Reads any range of ids of one file, and its documents."""

    def __init__(self, file):
        self.file = file
        magic, self.bits, self.block_ids = HEAD.unpack(file.read_at(HEAD.size, 0))
        if magic != MAGIC:
            raise ValueError("not a file of packed ids")
        end = file.size() - TAIL.size
        n_blocks, n_docs, self.n_ids = TAIL.unpack(file.read_at(TAIL.size, end))
        sizes = [8 * (n_blocks + 1), 8 * (n_docs + 1), 8 * n_docs, n_docs]
        at = end - sum(sizes)
        parts = []
        for size, kind in zip(sizes, ("<i8", "<i8", "<i8", "u1"), strict=True):
            parts.append(np.frombuffer(file.read_at(size, at), kind))
            at += size
        self.blocks, self.starts, doc_ids, known = parts
        self.doc_ids = [d if k else None for d, k in zip(doc_ids.tolist(), known.tolist(), strict=True)]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to ``stop``; only their blocks are read."""
        if start >= stop:
            return np.empty(0, np.uint32)
        first, last = start // self.block_ids, (stop - 1) // self.block_ids
        packed = self.file.read_at(int(self.blocks[last + 1] - self.blocks[first]), int(self.blocks[first]))
        return unpack(packed, self.bits)[start - first * self.block_ids : stop - first * self.block_ids]

    def documents(self, at_once: int = 16 * BLOCK_IDS) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document's id, start and ids, in order; reads about ``at_once`` ids at a time."""
        k = 0
        while k < len(self.doc_ids):
            stop = max(k + 1, int(np.searchsorted(self.starts, self.starts[k] + at_once, "right")) - 1)
            ids, base = self.ids(int(self.starts[k]), int(self.starts[stop])), self.starts[k]
            for i in range(k, stop):
                yield self.doc_ids[i], int(self.starts[i]), ids[self.starts[i] - base : self.starts[i + 1] - base]
            k = stop


def write_packed(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> None:
    """Encode every text, end it with ``end_id``, and write all in ascending ``doc_id`` order.

    ``folder`` is new and shared by all nodes, as a path or an address that
    pyarrow can write to. Each task writes one file under a name of its own and
    then gives it its final name, so a repeated task does no harm. The table
    ``folder/files`` lists the files in order. A null text is empty; null
    ``doc_id`` come first; those with equal ``doc_id``
    stand in an order that their texts fix.
    """
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, writer, task = bpe.load(tokenizer), None, TaskContext.get()
        end = np.array([end_id], bpe.ID)
        store, root = fs.FileSystem.from_uri(folder)
        name = f"{root}/{task.partitionId():06d}.ids"
        for batch in batches:
            for part in slices(batch, "text"):
                if writer is None:
                    store.create_dir(root)
                    file = store.open_output_stream(f"{name}.{task.taskAttemptId()}")
                    writer = PackedWriter(file, max(coder.vocabulary_size - 1, end_id).bit_length())
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True):
                    writer.add(doc_id, np.concatenate([np.frombuffer(coder.encode(text), bpe.ID), end]))
        if writer is not None:
            writer.finish()
            file.close()
            store.move(f"{name}.{task.taskAttemptId()}", name)
            yield pa.RecordBatch.from_pydict({"part": [task.partitionId()], "name": [name.rpartition("/")[2]], "n_ids": [writer.starts[-1]]})

    ordered.mapInArrow(write, "part long, name string, n_ids long").write.parquet(f"{folder}/files")


def read_packed(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (the ids of all documents before it) and ``ids`` (little-endian
    32-bit integers) of every document in a folder of ``write_packed``."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/files")
    n = files.count()
    files = files.select("name", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start")).repartition(max(1, n), "name")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, first in zip(batch["name"].to_pylist(), batch["start"].to_pylist(), strict=True):
                with store.open_input_file(f"{root}/{name}") as file:
                    rows, held = [], 0
                    for doc_id, start, ids in PackedFile(file).documents():
                        rows.append((doc_id, first + start, ids.astype(bpe.ID).tobytes()))
                        held += len(ids)
                        if held >= 1 << 21:
                            yield rows_of(rows)
                            rows, held = [], 0
                    if rows:
                        yield rows_of(rows)

    return files.mapInArrow(read, "doc_id long, start long, ids binary")


def rows_of(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.binary())],
        names=["doc_id", "start", "ids"],
    )

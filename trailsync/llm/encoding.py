"""Encode documents with byte-level BPE and decode them again.

A long text isn't left to one task: it is cut into leaves of equal length, which
the tasks encode side by side, and each document's leaves are then joined two by
two like a tree (``bpe.ByteLevelBPE.join``). Shorter texts stay where they are.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from trailsync.llm import bpe
from trailsync.llm.columns import add_columns

#: Texts of more characters are encoded in leaves of this length.
LEAF_CHARS = 32_768


def encode(docs: DataFrame, tokenizer: str, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian 32-bit integers) for each row of ``docs``.

    ``tokenizer`` is the path of a byte-level ``tokenizers`` file, readable on
    every node. A null text counts as empty. Rows with equal or null ``doc_id``
    are separate documents; an exact copy of a row gives its own row.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    short = add_columns(texts.where(F.length("text") <= leaf_chars), "text", Encode(tokenizer), "ids binary", ["doc_id"])
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{leaf_chars}}}"), F.lit(0))
    leaves = (
        texts.where(F.length("text") > leaf_chars)
        .select("doc_id", F.sha2("text", 256).alias("text_key"), F.posexplode(cut).alias("leaf", "text"))
        .groupBy("doc_id", "text_key", "leaf", "text")
        .agg(F.count("*").alias("copies"))
    )
    encoded = add_columns(leaves, "text", Encode(tokenizer), "ids binary", ["doc_id", "text_key", "leaf", "copies"])

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("leaf")
        ids = bpe.load(tokenizer).join_all(table["ids"].to_pylist())
        return pa.table({"doc_id": table["doc_id"][:1], "ids": pa.array([ids], pa.binary()), "copies": table["copies"][:1]})

    joined = encoded.groupBy("doc_id", "text_key").applyInArrow(
        join, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary, copies long"
    )
    return short.union(joined.select("doc_id", "ids", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy"))


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """The rows of ``encode`` with the ``text`` that their ids spell, special tokens included."""
    return add_columns(encoded, "ids", Decode(tokenizer), "text string", ["doc_id", "ids"])


class Encode:
    def __init__(self, tokenizer: str):
        self.tokenizer = tokenizer

    def __call__(self, texts: list[str]) -> dict:
        encode = bpe.load(self.tokenizer).encode
        return {"ids": [encode(t or "") for t in texts]}


class Decode(Encode):
    def __call__(self, ids: list[bytes]) -> dict:
        decode = bpe.load(self.tokenizer).decode
        return {"text": [decode(i or b"") for i in ids]}

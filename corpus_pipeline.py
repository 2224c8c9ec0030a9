"""From raw documents to token ids: filter, deduplicate, decontaminate, mask credentials, encode.

Each stage takes ``(spark, docs, folder)``, works on all documents that the one
before it kept, and returns them with the columns of ``documents``; the last
returns their ids. ``run`` writes each stage's result as a table in the shared
folder and reads it again, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from trailsync.llm import credentials, decontamination, encoding, near_duplicates, quality_rules
from trailsync.llm.queries import table, tokenizer_file
from trailsync.session import work_folder


def whole(docs: DataFrame) -> DataFrame:
    """The documents with all their columns once more in ``document``, to carry along whatever their names are."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality_rules.judge_documents(whole(docs), table(spark, folder, "labels"), keep=("document",))
    return judged.where("kept").select("document.*")


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    found = decontamination.find_contamination(whole(docs), table(spark, folder, "benchmark"), keep=("document",))
    return found.where(F.size("hits") == 0).select("document.*")


def mask_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials masked."""
    return credentials.mask_credentials(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers) of each document."""
    encoded = encoding.encode(docs, tokenizer_file(None))
    return encoded.select("doc_id", F.floor(F.length("ids") / 4).alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", quality),
    ("near duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("credential masking", mask_credentials),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of what all stages keep of ``documents``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

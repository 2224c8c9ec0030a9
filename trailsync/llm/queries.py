"""Each operator over a whole table of a folder ``<folder>/<table>.parquet``.

The tokenizer is the file ``byte_bpe_50k.json`` in the folder that the
environment variable TOKENIZER_DIR names, unless another path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from trailsync.llm import (
    context_lengths,
    credentials,
    decontamination,
    encoding,
    license_notices,
    near_duplicates,
    packed_ids,
    quality_classifier,
    quality_rules,
    top_k,
    url_filter,
)
from trailsync.llm.tables import saved
from trailsync.session import work_folder

#: Parts of the web that the corpus takes or leaves.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_and_decode(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Number of tokens of each document, and hashes of its ids and of the text that they decode to."""
    path = tokenizer_file(tokenizer)
    decoded = encoding.decode(encoding.encode(table(spark, folder, "documents"), path), path)
    return decoded.select(
        "doc_id",
        F.floor(F.length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def quality_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Plain features of each document, and whether it reads like trusted text."""
    return quality_rules.judge_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def tokens_by_context_limit(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Documents and tokens within each context limit."""
    counts = context_lengths.token_counts(table(spark, folder, "documents"), tokenizer_file(tokenizer))
    histogram = saved(context_lengths.length_histogram(counts), "length-histogram")  # read twice, encoded once
    return context_lengths.context_limits(histogram)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = decontamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit["end"] - hit["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def packed_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as packed ids, and read back where each begins, its length and checksum."""
    files = work_folder(spark, "packed-ids")
    packed_ids.write_packed(table(spark, folder, "documents"), tokenizer_file(tokenizer), files)
    return packed_ids.read_packed(spark, files).select(
        "doc_id", "start", F.floor(F.length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def credential_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials."""
    found = credentials.find_credentials(table(spark, folder, "documents"))
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count: dict[str, Column] = {kind: F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in credentials.KINDS[:3]}
    base = listed(F.filter("spans", lambda s: s["kind"].isin(*credentials.KINDS[:3])))
    return found.select("doc_id", *count.values(), F.sha2(base.cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, by its content and by what is recorded about it."""
    return quality_classifier.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest document id in its group."""
    found = near_duplicates.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in each document."""
    return license_notices.find_notices(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors most like each fiftieth one."""
    vectors = table(spark, folder, "embeddings")
    return top_k.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)

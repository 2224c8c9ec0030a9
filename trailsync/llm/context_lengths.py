"""How many tokens and documents a training run sees under any context limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from trailsync.llm import bpe
from trailsync.llm.columns import add_columns

#: Suffix sums are made within runs of so many lengths and over their totals.
RUN = 1024


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of each row; a null text has no tokens."""

    def count(texts: list[str]) -> dict:
        encode = bpe.load(tokenizer).encode
        return {"n_tokens": [len(encode(t or "")) // bpe.ID.itemsize for t in texts]}

    return add_columns(docs, "text", count, "n_tokens long", ["doc_id"])


def length_histogram(counts: DataFrame) -> DataFrame:
    """One row for each length: ``n_tokens`` and ``n_docs``."""
    return counts.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each length means as a context limit, from suffix sums over the histogram.

    For a limit equal to ``n_tokens``: ``docs_longer`` documents are cut,
    ``docs_within`` fit, which is the quantile ``share_within`` of all;
    ``tokens_within`` are the tokens of those that fit, ``tokens_truncated`` all
    tokens left when longer documents are cut to the limit, and
    ``tokens_total`` all tokens there are. A limit L between two rows has the
    ``docs_longer`` and ``tokens_within`` of the lower row and leaves
    ``tokens_within + L * docs_longer`` tokens. No documents give no rows.
    """
    rows = histogram.withColumn("run", F.floor(F.col("n_tokens") / RUN)).withColumn("tokens", F.col("n_tokens") * F.col("n_docs"))
    later = Window.orderBy(F.desc("run")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    runs = (
        rows.groupBy("run")
        .agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("run_tokens"))
        .select(
            "run",
            F.coalesce(F.sum("docs").over(later), F.lit(0)).alias("later_docs"),
            F.coalesce(F.sum("run_tokens").over(later), F.lit(0)).alias("later_tokens"),
            F.sum("docs").over(everything).alias("docs_total"),
            F.sum("run_tokens").over(everything).alias("tokens_total"),
        )
    )
    longer = Window.partitionBy("run").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.join(runs, "run").select(
        "n_tokens",
        "n_docs",
        "docs_total",
        "tokens_total",
        (F.col("later_docs") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0))).alias("docs_longer"),
        (F.col("later_tokens") + F.coalesce(F.sum("tokens").over(longer), F.lit(0))).alias("tokens_longer"),
    )
    within = F.col("docs_total") - F.col("docs_longer")
    return sums.select(
        "n_tokens",
        "n_docs",
        within.alias("docs_within"),
        "docs_longer",
        (within / F.col("docs_total")).alias("share_within"),
        (F.col("tokens_total") - F.col("tokens_longer")).alias("tokens_within"),
        (F.col("tokens_total") - F.col("tokens_longer") + F.col("n_tokens") * F.col("docs_longer")).alias("tokens_truncated"),
        "tokens_total",
    )

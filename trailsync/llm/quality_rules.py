"""Keep documents that read more like trusted text than the corpus at large does.

Two multinomials over hashed byte n-grams are counted: one of trusted documents,
one of the whole raw corpus. A document's score is the log of how much more
likely the trusted one makes it, per n-gram, so long and short texts compare.
Every document is judged by a fixed threshold; nothing is drawn at random.
Counts of a few plain features go along, and rule out very short and repetitive
texts whatever their score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from trailsync.llm.columns import add_columns, slices

#: Bytes of an n-gram, and the hash buckets that n-grams are counted in.
NGRAM = 4
BUCKETS = 1 << 16
#: Buckets whose counts travel together.
SPAN = 1 << 10
#: N-grams expected in trusted text that count before the counts themselves do.
PRIOR = 20.0
#: Bits that tell most other documents from trusted ones before any are shuffled; 16 MB.
FILTER_BITS = 1 << 27
#: Documents that trusted text makes less likely than this per n-gram, in natural logarithms, are dropped.
LEAST_SCORE = -0.5

LEAST_WORDS = 50
MOST_REPEATED = 50  # percent


def buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the n-gram at each byte of all texts, BUCKETS where none begins; where each text starts."""
    raw = [t.encode() if t else b"" for t in texts]
    starts = np.cumsum([0] + [len(r) for r in raw])
    data = np.frombuffer(b"".join(raw) + b"\0" * (NGRAM - 1), np.uint8)
    grams = np.zeros(int(starts[-1]), np.uint32)
    for k in range(NGRAM):
        grams |= data[k : k + len(grams)].astype(np.uint32) << np.uint32(8 * k)
    found = ((grams * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int32)
    for k in range(1, NGRAM):
        found[np.maximum(starts[1:] - k, starts[:-1])[np.diff(starts) > 0]] = BUCKETS
    return found, starts


def likely_rows(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` may be in ``ids``: all that are, and few others.

    A Bloom filter of one hash. Its bits take ``FILTER_BITS`` / 8 bytes however many ids there are.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bits = ids.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    place = F.bitmap_bit_position(slot)
    octet = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    there = (F.bitmap_bucket_number(slot) == F.col("part")) & (F.getbit(octet, (place % 8).cast("int")) == 1)
    return docs.join(F.broadcast(bits), there, "left_semi")


def count_ngrams(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``bucket``, ``raw`` and ``trusted``: how often n-grams occur in all of ``docs``, and in
    those whose ``doc_id`` is in ``trusted``. Each task adds up its own documents and hands on
    one array for each span of buckets. Only rows that may be trusted are dealt by
    ``doc_id`` to tell which are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(buckets(part["text"].to_pylist())[0], minlength=BUCKETS + 1)
        rows = total[:-1].reshape(-1, SPAN)
        there = np.flatnonzero(rows.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array([rows[k].tobytes() for k in there], pa.binary())], names=["span", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS // SPAN, SPAN), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                total[int(row["trusted"]), row["span"]] += np.frombuffer(row["counts"], np.int64)
        raw, good = total.reshape(2, -1)
        there = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (there, raw[there], good[there])], names=["bucket", "raw", "trusted"])

    good = likely_rows(docs.select("doc_id", "text"), trusted).join(trusted.hint("shuffle_hash"), "doc_id", "left_semi")
    counted = [rows.select("text").mapInArrow(count, "span long, counts binary").withColumn("trusted", F.lit(t)) for t, rows in enumerate((docs, good))]
    return counted[0].union(counted[1]).repartition("span").mapInArrow(add_up, "bucket long, raw long, trusted long")


def likelihood_ratios(counts: DataFrame) -> np.ndarray:
    """The log ratio of the trusted to the raw multinomial for each bucket; 0 where neither says anything.

    The result has one number a bucket, however large the corpus is.
    """
    table = np.zeros((2, BUCKETS + 1))
    for bucket, raw, trusted in counts.collect():
        table[:, bucket] = raw, trusted
    raw, trusted = table
    expected = raw * (trusted.sum() / max(1.0, raw.sum()))
    return np.log((trusted + PRIOR) / (expected + PRIOR))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """The distinct ``doc_id`` of all good labelled documents that aren't toxic."""
    return labels.where("quality = 1 AND coalesce(toxic, 0) = 0 AND doc_id IS NOT NULL").select("doc_id").distinct()


def plain_features(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, and words in repeated runs of three."""
    if not text:
        return 0, 0, 0, 0, 0
    raw = text.encode()
    words = raw.split()
    in_words = len(text) - (len(raw) - len(raw.translate(None, b" \t\n\v\f\r")))
    symbols = len(raw) - len(raw.translate(None, b"#*$%&|<>"))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return len(words), in_words, symbols, len(lines) - len(set(lines)), repeated_words(words)


def repeated_words(words: list[bytes]) -> int:
    """Words within runs of three words that the text has twice or more."""
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    often, covered, upto = Counter(runs), 0, 0
    for at, run in enumerate(runs):
        if often[run] > 1:
            covered += at + 3 - max(at, upto)
            upto = at + 3
    return covered


def judge_documents(
    docs: DataFrame, labels: DataFrame, least_score: float = LEAST_SCORE, keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """For each row of ``docs``: the columns ``keep``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``score`` and ``kept``.

    ``labels`` (``doc_id``, ``quality``, ``toxic``) names the trusted documents;
    with none, every score is 0. ``base_failed`` holds for texts of under 50 words or
    with over half their words in repeated runs; others are kept if their score
    is ``least_score`` or more. A null text counts as empty. Rows with a null
    ``doc_id`` are judged like others.
    """
    ratios = likelihood_ratios(count_ngrams(docs, trusted_documents(labels))).astype(np.float32)

    def judge(texts: list[str | None]) -> dict:
        found, starts = buckets(texts)
        ratio = np.concatenate([[0.0], np.cumsum(ratios[found], dtype=np.float64)])
        number = np.maximum(np.diff(starts) - NGRAM + 1, 1)
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        rows = np.array([plain_features(t) for t in texts], np.int64).reshape(-1, 5)
        failed = (rows[:, 0] < LEAST_WORDS) | (100 * rows[:, 4] > MOST_REPEATED * rows[:, 0])
        score = np.diff(ratio[starts]) / number
        return dict(zip(names, map(pa.array, rows.T.copy()), strict=True)) | {
            "base_failed": pa.array(failed), "score": pa.array(score), "kept": pa.array(~failed & (score >= least_score)),
        }

    fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, score double, kept boolean"
    return add_columns(docs, "text", judge, fields, list(keep))

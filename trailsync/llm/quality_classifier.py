"""Classify documents by quality with two views that teach each other.

One classifier sees a text's content, the other only what is recorded about it:
language, source and length. Both learn from a bounded sample of labelled
documents. Then, over some rounds, each labels those documents of an unlabelled
pool that it is sure of for the other to learn from. Held-out labels calibrate
both views and weigh them against each other. All documents are scored with
the combined views.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from trailsync.llm.columns import add_columns

#: The classifiers are fitted on about this many labelled documents at most, and trade labels for as many others.
SAMPLE = 10_000
ROUNDS = 2
#: A view is sure of a document from this calibrated probability on.
SURE = 0.97
#: Labelled documents kept for calibration, one in so many.
HELD_OUT = 5

CONTENT = 1 << 18
STEPS = 16
RECORD = 1 << 12


class Buckets(dict):
    """The bucket of each word. Starts afresh when full, so memory is bounded."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        self[word] = bucket = zlib.crc32(word) % (CONTENT - 8 * STEPS)
        return bucket


BUCKETS = Buckets()
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def content_features(text: str | None) -> np.ndarray:
    """The different words of a text and the size of some shares in it, as numbers below CONTENT."""
    raw = text.encode() if text else b""
    listed = raw.lower().split()
    words, size = set(listed), max(1, len(raw))
    shares = (
        (size - len(raw.translate(None, CAPITALS))) / size,
        (size - len(raw.translate(None, SYMBOLS))) / size,
        (size - len(raw.translate(None, b"0123456789"))) / size,
        len(words) / max(1, len(listed)),
        len(listed) / size,
    )
    steps = [CONTENT - STEPS * (k + 1) + min(STEPS - 1, int(STEPS * x**0.5)) for k, x in enumerate(shares)]
    return np.unique(np.fromiter(map(BUCKETS.__getitem__, words), np.int32, len(words))).tolist() + steps


def record_features(lang: str | None, source: str | None, n_chars: int | None) -> list[int]:
    """What is recorded about a document, as numbers below RECORD; nulls are values of their own."""
    length = int(n_chars).bit_length() if n_chars is not None and n_chars >= 0 else None
    return [zlib.crc32(f"{name}={value}".encode()) % RECORD for name, value in (("lang", lang), ("source", source), ("length", length))]


@dataclass
class Rows:
    """Features of documents: each row's are ``features[starts[i]:starts[i + 1]]``."""

    features: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, rows: list[list[int]]) -> Rows:
        starts = np.cumsum([0] + [len(r) for r in rows])
        return cls(np.fromiter((x for r in rows for x in r), np.int64, int(starts[-1])), starts)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(weights[self.features])])
        return total[self.starts[1:]] - total[self.starts[:-1]]


def fit(rows: Rows, good: np.ndarray, counts: np.ndarray, size: int, steps: int = 80, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the last of them constant; ``counts``: what each row counts.

    Nesterov's accelerated gradient, with steps as long as the curvature allows.
    """
    lengths = np.diff(rows.starts)

    def back(values: np.ndarray) -> np.ndarray:
        total = np.bincount(rows.features, np.repeat(values, lengths), size + 1)
        total[-1] = values.sum()
        return total

    direction = back(counts)
    for _ in range(8):  # the largest eigenvalue, by power iteration
        direction /= np.linalg.norm(direction)
        direction = back((rows.sums(direction) + direction[-1]) * counts)
    step = 1 / (0.3 * np.linalg.norm(direction) + ridge)
    weights = ahead = np.zeros(size + 1)
    for k in range(steps):
        miss = (1 / (1 + np.exp(-np.clip(rows.sums(ahead) + ahead[-1], -30, 30))) - good) * counts
        before, weights = weights, ahead - step * (back(miss) + ridge * ahead)
        ahead = weights + k / (k + 3) * (weights - before)
    return weights


def calibrate(scores: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights, the last constant, with which the columns of ``scores`` give calibrated log odds (Newton's method)."""
    x = np.column_stack([scores, np.ones(len(scores))])
    weights, ridge = np.zeros(x.shape[1]), np.diag([1.0] * (x.shape[1] - 1) + [1e-6])
    smooth = np.where(good > 0, (good.sum() + 1) / (good.sum() + 2), 1 / ((1 - good).sum() + 2))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + ridge, x.T @ (p - smooth) + ridge @ weights)
        weights -= step / max(1.0, np.abs(step).max())
    return weights


@dataclass
class Model:
    """Weights of both views, and those that combine them."""

    content: np.ndarray
    record: np.ndarray
    combine: np.ndarray

    def scores(self, content: Rows, record: Rows) -> np.ndarray:
        views = np.column_stack([content.sums(self.content) + self.content[-1], record.sums(self.record) + self.record[-1]])
        return 1 / (1 + np.exp(-np.clip(np.clip(views, -20, 20) @ self.combine[:-1] + self.combine[-1], -30, 30)))


def learning_sample(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id``, ``quality`` (null for the pool), ``content`` and ``record`` features of about
    ``sample`` labelled and as many other documents, chosen by a hash of their id."""
    share = lambda df: min(1.0, sample / max(1, df.count()))
    chosen = lambda part: F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(1_000_000)) < int(part * 1_000_000)
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = known.where(chosen(share(known)))
    picked = (
        docs.select("doc_id", "text", "lang", "source", "n_chars")
        .join(F.broadcast(known), "doc_id", "left")
        .where(F.col("quality").isNotNull() | chosen(share(docs)))
    )

    def features(rows: list[dict]) -> dict:
        ints = lambda made: [np.array(x, "<i4").tobytes() for x in made]
        return {
            "content": ints(content_features(r["text"]) for r in rows),
            "record": ints(record_features(r["lang"], r["source"], r["n_chars"]) for r in rows),
        }

    packed = picked.select("doc_id", "quality", F.struct("text", "lang", "source", "n_chars").alias("document"))
    return add_columns(packed, "document", features, "content binary, record binary", ["doc_id", "quality"])


def co_train(sample: DataFrame, rounds: int = ROUNDS, sure: float = SURE) -> Model | None:
    """Both views, taught by the labelled rows of ``sample`` and by each other; None without labels of both kinds."""
    table = sample.toArrow().sort_by([("doc_id", "ascending"), ("content", "ascending")])
    quality = table["quality"].to_pylist()
    rows = {v: [np.frombuffer(x, "<i4").tolist() for x in table[v].to_pylist()] for v in ("content", "record")}
    known = np.random.default_rng(0).permutation([i for i, q in enumerate(quality) if q is not None]).tolist()
    pool = [i for i, q in enumerate(quality) if q is None]
    held, taught = known[::HELD_OUT], [i for k, i in enumerate(known) if k % HELD_OUT]
    good = lambda some: np.array([float(quality[i] == 1) for i in some])
    if not 0 < good(taught).sum() < len(taught) or not 0 < good(held).sum() < len(held):
        return None
    size, other = {"content": CONTENT, "record": RECORD}, {"content": "record", "record": "content"}
    of = lambda view, some: Rows.of([rows[view][i] for i in some])
    views, lent = {}, {v: ([], []) for v in rows}
    for round_ in range(rounds + 1):
        for view in rows:
            extra, labels = lent[view]
            counts = np.array([1.0] * len(taught) + [0.5] * len(extra))
            views[view] = fit(of(view, taught + extra), np.concatenate([good(taught), labels]), counts, size[view])
        if round_ == rounds or not pool:
            break
        for view in rows:
            score = lambda some: of(view, some).sums(views[view]) + views[view][-1]
            scale, shift = calibrate(score(held)[:, None], good(held))
            odds = scale * score(pool) + shift
            certain = np.flatnonzero(np.abs(odds) >= np.log(sure / (1 - sure)))
            lent[other[view]] = [pool[i] for i in certain], (odds[certain] > 0).astype(float)
    model = Model(views["content"], views["record"], np.zeros(3))
    both = [of(v, held).sums(views[v]) + views[v][-1] for v in rows]
    model.combine = calibrate(np.clip(np.column_stack(both), -20, 20), good(held))
    return model


def score_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5, sample: int = SAMPLE) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``quality_score`` (the probability that it is good) and ``kept``.

    ``kept`` holds from a score of ``least`` on. Labels of a repeated ``doc_id``
    count as the worse one. Without labels of both kinds nothing can be learnt:
    all scores are null and all documents are kept.
    """
    model = co_train(learning_sample(docs, labels, sample))
    if model is None:
        return docs.select("doc_id", F.lit(None).cast("double").alias("quality_score"), F.lit(True).alias("kept"))
    model.content, model.record = model.content.astype(np.float32), model.record.astype(np.float32)

    def score(rows: list[dict]) -> dict:
        content = Rows.of([content_features(r["text"]) for r in rows])
        record = Rows.of([record_features(r["lang"], r["source"], r["n_chars"]) for r in rows])
        scores = model.scores(content, record)
        return {"quality_score": pa.array(scores), "kept": pa.array(scores >= least)}

    documents = docs.select("doc_id", F.struct("text", "lang", "source", "n_chars").alias("document"))
    return add_columns(documents, "document", score, "quality_score double, kept boolean", ["doc_id"])

"""Exact top-k search by inner product.

Every query is scored against every vector, block by block, but no list of
scores leaves a task. Tasks count scores in histograms instead. Their sum tells
in which bin a query's k-th highest score lies; that bin is divided again until
it holds a single value. Only then are the rows at or above it returned, and of
those that tie with it only the ones with the smallest ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from trailsync.llm.tables import saved
from trailsync.session import work_folder

#: Components are multiplied by this and rounded down before vectors are compared.
SCALE = 256
#: Queries that are scored in one pass over the vectors; all tasks receive them.
QUERIES_A_PASS = 4096
#: A histogram divides a range of scores into so many bins.
BINS = 1024
#: Scores beyond this, in either direction, count as this.
LARGEST = 1 << 62
#: Scores that a task computes at a time.
SCORES_AT_ONCE = 1 << 22


def integer_vectors(batch: pa.RecordBatch, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scaled whole-number vectors of a batch's rows (id, vector) that take part.

    Null ids, null vectors and vectors with a null or non-finite component are
    left out. Shorter vectors are filled up with zeros, to ``width`` if given.
    """
    there = pa.RecordBatch.from_arrays(batch.columns[:2], ["id", "vector"])
    there = there.filter(pc.and_(there["id"].is_valid(), there["vector"].is_valid()))
    sizes = there["vector"].value_lengths().to_numpy(zero_copy_only=False)
    width = int(max(sizes, default=0)) if width is None else width
    matrix = np.zeros((len(sizes), width))
    values = there["vector"].flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    matrix[np.arange(width) < sizes[:, None]] = values
    whole = np.isfinite(matrix).all(axis=1)
    return there["id"].to_numpy()[whole], np.floor(matrix[whole] * SCALE)


def reach(vectors: DataFrame) -> tuple[int, float]:
    """Length of the longest vector, and the greatest norm of any."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, matrix = integer_vectors(batch)
            norm = float(np.sqrt((matrix * matrix).sum(axis=1)).max(initial=0))
            yield pa.RecordBatch.from_pydict({"width": [matrix.shape[1]], "norm": [norm]})

    widest, longest = vectors.mapInArrow(measure, "width long, norm double").agg(F.max("width"), F.max("norm")).first()
    return widest or 0, longest or 0.0


class Queries:
    """Query vectors of one pass, and for each the range ``low <= score < high`` that its k-th score lies in.

    ``need`` is how many of the k are to be found within the range; the others
    lie above it.
    """

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, norm: float, k: int):
        self.ids, self.matrix = ids, matrix
        # No product of two vectors exceeds that of their norms.
        bound = min(float(LARGEST), 1.001 * norm * float(np.sqrt((matrix * matrix).sum(axis=1)).max(initial=0)) + 1)
        self.kind = np.float32 if bound < 1 << 23 else np.float64 if bound < 1 << 52 else object  # each exact up to there
        self.low = np.full(len(ids), -int(bound), np.int64)
        self.high = np.full(len(ids), int(bound) + 1, np.int64)
        self.need = np.full(len(ids), k, np.int64)

    def step(self) -> np.ndarray:
        """Width of a bin, by query."""
        return np.maximum(1, -((self.low - self.high) // BINS))

    def scores(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids of vectors, their scores for each query (queries in rows), and where a vector may answer a query."""
        ids, matrix = integer_vectors(batch, self.matrix.shape[1])
        mine = self._exact(self.matrix)
        each = max(1, SCORES_AT_ONCE // max(1, len(self.ids)))
        for start in range(0, len(ids), each):
            part = slice(start, start + each)
            found = mine @ self._exact(matrix[part]).T
            if self.kind is object:
                found = np.clip(found, -LARGEST, LARGEST)
            yield ids[part], found.astype(np.int64), self.ids[:, None] != ids[part]

    def _exact(self, matrix: np.ndarray) -> np.ndarray:
        if self.kind is object:
            return np.array([[int(x) for x in row] for row in matrix], object).reshape(matrix.shape)
        return matrix.astype(self.kind)


def count_scores(vectors: DataFrame, queries: Queries) -> DataFrame:
    """``query``, ``bin`` (0 is the lowest), how many of all ``vectors`` score in it, and how many the query needs.

    A task leaves out the bins below its own k-th highest score, as the k-th
    highest of all is no lower.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high, step = queries.low[:, None], queries.high[:, None], queries.step()[:, None]
        counts = np.zeros(len(queries.ids) * BINS, np.int64)
        for batch in batches:
            for _, scores, other in queries.scores(batch):
                query, vector = np.nonzero(other & (scores >= low) & (scores < high))
                bins = (scores[query, vector] - low[query, 0]) // step[query, 0]
                counts += np.bincount(query * BINS + bins, minlength=len(counts))
        counts = counts.reshape(-1, BINS)
        above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        query, bins = np.nonzero((counts > 0) & (above < queries.need[:, None]))
        yield pa.RecordBatch.from_pydict({"query": query, "bin": bins, "n": counts[query, bins], "need": queries.need[query]})

    counted = vectors.mapInArrow(count, "query long, bin long, n long, need long")
    return counted.groupBy("query", "bin", "need").agg(F.sum("n").alias("n"))


def find_thresholds(vectors: DataFrame, queries: Queries) -> None:
    """Narrow each query's range down to its k-th highest score, or, with fewer vectors, to the lowest."""
    by_query = Window.partitionBy("query").orderBy(F.col("bin").desc())
    while (queries.high - queries.low > 1).any():
        so_far = count_scores(vectors, queries).withColumn("above", F.sum("n").over(by_query) - F.col("n"))
        # The lowest bin that still begins within the first k; one row for each query of the pass.
        kth = so_far.where(F.col("above") < F.col("need")).groupBy("query").agg(F.min(F.struct("bin", "above")).alias("kth"))
        step, low, high = queries.step(), queries.low.copy(), queries.high.copy()
        queries.high = low + 1  # stays so where no vector is left to answer
        for query, (at, above) in kth.collect():
            queries.low[query] = low[query] + at * step[query]
            queries.high[query] = min(high[query], queries.low[query] + step[query])
            queries.need[query] -= above


def above_thresholds(vectors: DataFrame, queries: Queries, k: int) -> DataFrame:
    """``query``, ``query_id``, ``rank``, ``vec_id`` and ``score`` of the k best vectors for each query."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tied: dict[int, np.ndarray] = {}
        for batch in batches:
            for ids, scores, other in queries.scores(batch):
                query, vector = np.nonzero(other & (scores > queries.low[:, None]))
                yield rows(query, ids[vector], scores[query, vector])
                for query in np.nonzero((other & (scores == queries.low[:, None])).any(axis=1))[0]:
                    same = ids[other[query] & (scores[query] == queries.low[query])]
                    same = np.concatenate([tied.get(query, same[:0]), same])
                    tied[query] = np.sort(same)[: queries.need[query]]
        for query, ids in tied.items():
            yield rows(np.full(len(ids), query), ids, np.full(len(ids), queries.low[query]))

    def rows(query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"query": query, "query_id": queries.ids[query], "vec_id": ids, "score": scores})

    best = vectors.mapInArrow(choose, "query long, query_id long, vec_id long, score long")
    by_query = Window.partitionBy("query").orderBy(F.col("score").desc(), "vec_id")
    return best.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` (a whole number) and ``embedding``; other columns
    are ignored. Components are multiplied by 256 and rounded down. Ties go to
    the smaller ``vec_id``; a query never finds a vector of its own id. Rows with
    a null id, a null vector, or a null, infinite or NaN component take no part.
    Shorter vectors count as filled up with zeros. A vector that is there twice
    is found twice; a query that is there twice is answered once, but different
    queries of one id are each answered. No vectors or no queries give no rows.

    Each pass sends at most about ``QUERIES_A_PASS`` queries to all tasks and
    stores its answers, so more queries mean more passes, not more memory.
    """
    columns = [F.col("vec_id").cast("long"), "embedding"]
    vectors, wanted = vectors.select(*columns), queries.select(*columns)
    asked = saved(wanted.where("vec_id is not null and embedding is not null").distinct(), "queries")
    width, norm = reach(vectors)
    width = max(width, asked.agg(F.max(F.size("embedding"))).first()[0] or 0)
    passes = -(-asked.count() // QUERIES_A_PASS)
    found = work_folder(vectors.sparkSession, "top-k")
    answers = "query_id long, rank int, vec_id long, score long"
    vectors.sparkSession.createDataFrame([], answers).write.parquet(found)
    for number in range(passes):
        taken = asked.where(F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(passes)) == number).toArrow()
        blocks = [integer_vectors(batch, width) for batch in taken.to_batches()]
        if not sum(len(ids) for ids, _ in blocks):
            continue
        block = Queries(np.concatenate([b[0] for b in blocks]), np.concatenate([b[1] for b in blocks]), norm, k)
        find_thresholds(vectors, block)
        above_thresholds(vectors, block, k).select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(found)
    return vectors.sparkSession.read.schema(answers).parquet(found)

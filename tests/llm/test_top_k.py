from __future__ import annotations

import math
import random
from itertools import zip_longest

import numpy as np
import pytest

from trailsync.llm import top_k as search

as_float = lambda x: float(np.float32(x))  # what an array<float> keeps
SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, queries, k):
    """Every pair scored in plain Python."""
    usable = lambda rows: [
        (i, [math.floor(256 * x) for x in v])
        for i, v, *_ in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for query, mine in usable(queries):
        scores = [(-sum(a * b for a, b in zip_longest(mine, v, fillvalue=0)), i) for i, v in usable(rows) if i != query]
        found += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def answers(spark, rows, queries, k):
    made = [spark.createDataFrame(r, SCHEMA) for r in (rows, queries)]
    return sorted(tuple(r) for r in search.top_k(made[0].repartition(5), made[1], k).collect())


@pytest.mark.parametrize("scale", [0.1, 30.0, 1e6])
def test_answers_equal_those_of_all_pairs(spark, scale):
    rng = random.Random(3)
    rows = [(i, [as_float(scale * rng.uniform(-1, 1)) for _ in range(6)], 0) for i in range(300)]
    assert answers(spark, rows, rows[::20], 5) == brute(rows, rows[::20], 5)


def test_ties_go_to_the_smallest_ids_and_odd_vectors_take_no_part(spark):
    same = [0.5, 0.25]
    rows = [(i, same, 0) for i in range(100, 0, -1)]
    rows += [(200, [1.0, 1.0], 0), (201, [0.5], 0), (202, [], 0), (203, [-1.0, -1.0, 4.0], 0)]
    rows += [(None, [9.0, 9.0], 0), (301, None, 0), (302, [None, 9.0], 0), (303, [math.nan, 9.0], 0), (304, [math.inf, 9.0], 0)]
    queries = rows[:1] + rows[-9:]
    found = answers(spark, rows, queries, 4)
    assert found == brute(rows, queries, 4)
    assert [r[2] for r in found if r[0] == 100] == [200, 1, 2, 3]


def test_repeated_rows_few_rows_and_none(spark):
    rows = [(1, [1.0], 0), (2, [0.5], 0), (2, [0.5], 0), (3, [-2.0], 0)]
    assert answers(spark, rows, rows[:1] * 2, 5) == [(1, 1, 2, 32768), (1, 2, 2, 32768), (1, 3, 3, -131072)]
    assert answers(spark, rows[:1], rows[:1], 5) == []
    assert answers(spark, [], rows[:1], 5) == answers(spark, rows, [], 5) == []


def test_many_queries_take_several_passes(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERIES_A_PASS", 7)
    rng = random.Random(4)
    rows = [(i, [as_float(rng.gauss(0, 1)) for _ in range(4)], 0) for i in range(120)]
    assert answers(spark, rows, rows[::3], 3) == brute(rows, rows[::3], 3)

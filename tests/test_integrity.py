"""Holes in numbered sessions, and stored text without a record, on rows made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from trailsync.plans.integrity import missing_entries, unconfirmed_texts

START = datetime(2026, 1, 1)


@pytest.mark.parametrize("span", [1, 7, 10_000])
def test_holes_are_found_across_spans(spark, span):
    rng = random.Random(span)
    kept = {s: sorted(rng.sample(range(1, 120), n)) for s, n in (("a", 60), ("b", 5), ("c", 1), ("d", 118))}
    at = lambda n: START + timedelta(seconds=n)
    rows = [(s, str(n), at(n)) for s, numbers in kept.items() for n in numbers for _ in range(rng.randint(1, 2))]
    odd = [(None, "50", START), ("e", None, START), ("e", "x", START), ("e", "0", START), ("e", "-3", START)]
    events = spark.createDataFrame(rows + odd, "sessionid string, entry_id string, event_timestamp timestamp_ntz")
    expected = set()
    for s, numbers in kept.items():
        for a, b in zip([0, *numbers], numbers):
            if b > a + 1:
                expected.add((s, a + 1, b - 1, at(a) if a else None, at(b)))
    found = [tuple(r) for r in missing_entries(events, span).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert missing_entries(events.where("false")).collect() == []


def test_texts_without_a_record(spark):
    schema = "sessionid string, event_timestamp timestamp_ntz, sql_text string"
    long = "x" * 4000
    replica = [("a", START, "same"), ("a", START, "old"), ("a", START, "old"), ("b", START, "gone"), ("c", START, None), ("d", START, long), ("e", START, "UNLOCKed ?"), (None, START, "bare")]
    detail = [("a", START, "same"), ("a", START, "new"), (None, START, "bare"), ("d", START, long + "tail"), ("e", START, "UNLOCK ed \0"), ("b", START + timedelta(1), "gone")]
    found = unconfirmed_texts(spark.createDataFrame(replica, schema), spark.createDataFrame(detail, schema)).collect()
    assert sorted((r.sessionid or "", r.sql_text, r.events, r.records, r.current_sql_text) for r in found) == [
        ("", "bare", 1, 0, None), ("a", "old", 2, 2, "new"), ("b", "gone", 1, 0, None),
    ]

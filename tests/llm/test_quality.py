from __future__ import annotations

import random

import numpy as np
import pytest

from trailsync.llm import quality_classifier, quality_rules

SYLLABLES = ["ta", "re", "mi", "lo", "ne", "su", "ka", "vo"]


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(n))


def shouting(rng: random.Random, n: int) -> str:
    return " ".join(w.upper() + "!!" for w in prose(rng, n).split())


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up prose, and shouted texts as the bad ones; a third of the labels held back."""
    rng = random.Random(7)
    rows = [(i, shouting(rng, 120) if i % 5 == 0 else prose(rng, 120)) for i in range(600)]
    docs = spark.createDataFrame(
        [(i, t, "en", f"site{i % 7}", len(t), True, 0.0) for i, t in rows],
        "doc_id long, text string, lang string, source string, n_chars long, kept boolean, score double",
    )
    labels = spark.createDataFrame([(i, int(i % 5 != 0), None) for i in range(600) if i % 3], "doc_id long, quality int, toxic int")
    return docs, labels


def brute_features(text):
    """The plain features by their definitions."""
    import re

    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = (text or "").split("\n")
    dup = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), dup, len(repeated)


def test_plain_features_match_their_definitions():
    rng = random.Random(2)
    parts = ["a", "b", "é", "語", " ", "\n", "\n\n", "\t", "\x0b", "\xa0", "\x85", "#", "<|>", "a b c ", "line\n"]
    for text in [None, "", " \n"] + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(500)]:
        assert quality_rules.plain_features(text) == brute_features(text), repr(text)


def test_buckets_count_each_ngram_of_each_text():
    texts = [None, "", "abc", "abcd", "abcde", "語a", "ab"]
    found, starts = quality_rules.buckets(texts)
    for i, text in enumerate(texts):
        own = found[starts[i] : starts[i + 1]]
        raw = (text or "").encode()
        assert (own < quality_rules.BUCKETS).sum() == max(0, len(raw) - 3)
        again, _ = quality_rules.buckets([text])
        assert own.tolist() == again.tolist()


def test_scores_are_mean_log_likelihood_ratios(corpus):
    docs, labels = corpus
    texts = {r.doc_id: r.text for r in docs.collect()}
    trusted = {r.doc_id for r in labels.collect() if r.quality == 1}
    raw, good = np.zeros(quality_rules.BUCKETS), np.zeros(quality_rules.BUCKETS)
    grams = {}
    for i, text in texts.items():
        found, _ = quality_rules.buckets([text])
        grams[i] = found[found < quality_rules.BUCKETS]
        np.add.at(raw, grams[i], 1)
        if i in trusted:
            np.add.at(good, grams[i], 1)
    ratio = np.log((good + quality_rules.PRIOR) / (raw * good.sum() / raw.sum() + quality_rules.PRIOR))
    for r in quality_rules.judge_documents(docs, labels).collect():
        assert r.score == pytest.approx(ratio[grams[r.doc_id]].mean(), abs=1e-4)
        assert r.kept == (r.doc_id % 5 != 0)


def test_all_trusted_documents_count(spark):
    labels = spark.range(150_000).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic")
    docs = spark.range(150_000).selectExpr("id AS doc_id", "'four' AS text")
    (count,) = quality_rules.count_ngrams(docs, quality_rules.trusted_documents(labels)).collect()
    assert (count.raw, count.trusted) == (150_000, 150_000)


def test_likely_rows_hold_all_trusted_and_few_others(spark):
    docs = spark.range(-20_000, 20_000).selectExpr("id AS doc_id").union(spark.sql("SELECT CAST(NULL AS LONG)"))
    found = [r.doc_id for r in quality_rules.likely_rows(docs, docs.where("doc_id % 10 = 0")).collect()]
    assert {i for i in range(-20_000, 20_000) if i % 10 == 0} <= set(found)
    assert len(found) == len(set(found)) < 4_040


def test_rules_on_odd_rows(spark, corpus):
    rng = random.Random(1)
    text = prose(rng, 100)
    docs = spark.createDataFrame([(None, text), (1, None), (2, ""), (3, text), (3, text), (4, "same old words " * 50)], "doc_id long, text string")
    for labels in (corpus[1], corpus[1].where("false")):
        rows = quality_rules.judge_documents(docs, labels).collect()
        assert sorted((r.doc_id or 0, r.n_words, r.base_failed) for r in rows) == [
            (0, 100, False), (1, 0, True), (2, 0, True), (3, 100, False), (3, 100, False), (4, 150, True),
        ]
    assert quality_rules.judge_documents(docs.where("false"), corpus[1]).collect() == []


def test_classifier_on_held_out_documents(corpus):
    docs, labels = corpus
    rows = quality_classifier.score_documents(docs, labels).collect()
    unseen = [r for r in rows if r.doc_id % 3 == 0]
    assert len(rows) == 600
    assert np.mean([r.kept == (r.doc_id % 5 != 0) for r in unseen]) >= 0.97


def test_sure_labels_pass_between_the_views(spark):
    """Content tells good from bad; sources do too, but the few labelled documents show only some sources."""
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(900):
        bad = i % 3 == 0
        text = shouting(rng, 40) if bad else prose(rng, 40)
        rows.append((i, text, "en", f"{'bad' if bad else 'good'}{rng.randint(0, 2 if i < 240 else 5)}", 200))
        if i < 240:
            labels.append((i, int(not bad), 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    sample = quality_classifier.learning_sample(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    alone, taught = (quality_classifier.co_train(sample, rounds=r, sure=0.8) for r in (0, 2))
    weight = lambda model, source: model.record[quality_classifier.record_features("en", source, 200)[1]]
    assert weight(alone, "bad5") == weight(alone, "good5") == 0
    assert weight(taught, "bad5") < -0.5 and weight(taught, "good5") > 0.5


def test_classifier_on_odd_rows(spark, corpus):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(None, None, None, None, None), (1, "", "", "", -1), (1, "x " * 9999, "en", None, 2)], schema)
    labels = spark.createDataFrame([(1, 1, None), (1, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = quality_classifier.score_documents(docs, labels).collect()
    assert [(r.quality_score, r.kept) for r in rows] == [(None, True)] * 3
    assert quality_classifier.score_documents(docs.where("false"), labels).collect() == []
    mixed = corpus[0].select(docs.columns).union(docs)
    assert quality_classifier.score_documents(mixed, corpus[1]).count() == 603

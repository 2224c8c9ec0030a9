from __future__ import annotations

import random

import pytest
from xxhash import xxh64_intdigest

import corpus_pipeline
from trailsync.llm import near_duplicates as near


def brute_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def brute_components(prints):
    """The smallest id reachable from each row by links of two bits or fewer."""
    left, found = set(range(len(prints))), {}
    while left:
        group, edge = set(), [left.pop()]
        while edge:
            i = edge.pop()
            group.add(i)
            near_i = {j for j in left if (prints[i][1] ^ prints[j][1]).bit_count() <= 2}
            left -= near_i
            edge += near_i
        ids = [prints[i][0] for i in group if prints[i][0] is not None]
        found |= dict.fromkeys(group, min(ids, default=None))
    return [found[i] for i in range(len(prints))]


def test_fingerprints_match_their_definition():
    rng = random.Random(1)
    parts = ["a", "B", "É", "語", " ", "\n", "\xa0", "word ", "X y "]
    for text in [None, "", " ", "a b", "a b c"] + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 80))) for _ in range(300)]:
        assert near.fingerprint(text) & (2**64 - 1) == brute_fingerprint(text), repr(text)


def test_links_reach_all_that_differ_in_few_bits(spark):
    rng = random.Random(2)
    values = {0, 1, 3, 7, 15, 31, 2**63}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):  # a chain, each a few bits from the one before
            values.add(value)
            for _ in range(rng.randint(1, 3)):
                value ^= 1 << rng.randrange(64)
    values = sorted(values)
    signed = [v - 2**64 if v >> 63 else v for v in values]
    links = near.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    root = {r.node: r.root for r in near.components(links).collect()}
    groups: dict = {}
    for v, s in zip(values, signed, strict=True):
        groups.setdefault(root.get(s, s), set()).add(v)
    want: dict = {}
    for v, c in zip(values, brute_components([(v, v) for v in values]), strict=True):
        want.setdefault(c, set()).add(v)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))


def test_long_chains_meet_at_their_smallest(spark):
    chain = list(range(400))
    random.Random(3).shuffle(chain)
    links = [(max(a, b), min(a, b)) for a, b in zip(chain, chain[1:])]
    rows = near.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in rows} == dict.fromkeys(range(1, 400), 0)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(9)
    text = lambda: " ".join(f"w{rng.randint(0, 5000)}" for _ in range(400))
    rows = []
    for i in range(40):
        own = text()
        rows += [(3 * i + k, own if k < 2 else own + " one more") for k in range(3)]
    rows += [(200, None), (201, ""), (202, " "), (None, rows[0][1]), (None, text()), (203, "short"), (203, "short"), (204, "word " * 50_000)]
    return spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id long, text string, component_id int, fingerprint string")


def test_groups_match_a_plain_search(spark, docs):
    rows = near.near_duplicates(docs).collect()
    assert sorted(((r.doc_id, r.fingerprint) for r in rows), key=repr) == sorted(((r.doc_id, near.fingerprint(r.text)) for r in docs.collect()), key=repr)
    want = brute_components([(r.doc_id, r.fingerprint & (2**64 - 1)) for r in rows])
    assert [r.component_id for r in rows] == want
    assert near.near_duplicates(docs.where("false")).collect() == []


def test_one_of_each_group_stays(docs):
    groups = near.near_duplicates(docs).collect()
    kept = near.one_of_each(docs)
    assert kept.columns == docs.columns
    ids = sorted(r.doc_id for r in kept.collect() if r.doc_id is not None)
    assert ids == sorted({r.component_id for r in groups if r.component_id is not None})


def test_different_texts_of_one_id_are_judged_apart(spark):
    one, other = "one text that two documents share", "another text of its own"
    rows = [(3, one), (5, one), (5, other), (5, other), (None, other + "!"), (None, other + "!"), (6, None), (6, "")]
    kept = near.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, other + "!"), (3, one), (5, other), (6, "")]


def test_one_stays_of_copies_that_share_an_id_or_have_none(spark):
    rng = random.Random(4)
    bases = [" ".join(f"w{rng.randint(0, 5000)}" for _ in range(3000)) for _ in range(4)]
    close = []
    for base in bases:  # a text whose fingerprint is close to the base's, but not the same text
        tries = (f"{base} more{i}" for i in range(1000))
        close.append(next(t for t in tries if (near.fingerprint(t) ^ near.fingerprint(base)).bit_count() <= 2))
    ids = [(1, 1), (None, None), (None, 2), (1, 3)]
    rows = [row for base, other, (a, b) in zip(bases, close, ids, strict=True) for row in ((a, base), (b, other))]
    kept = near.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    of = {text: k for k, pair in enumerate(zip(bases, close, strict=True)) for text in pair}
    assert sorted((of[r.text], r.doc_id or 0) for r in kept) == [(0, 1), (1, 0), (2, 2), (3, 1)]


def test_an_odd_number_of_bits_is_refused(spark):
    with pytest.raises(ValueError):
        near.linked_fingerprints(spark.createDataFrame([(1,)], "fingerprint long"), 3)


def test_pipeline_on_odd_rows(spark, tmp_path):
    """Every stage takes what the one before it kept, whatever other columns are called."""
    rng = random.Random(12)
    text = lambda: " ".join(rng.choice(["ta", "re", "mi", "lo"]) + rng.choice(["ne", "su", "ka", "vo"]) + str(rng.randint(0, 99)) for _ in range(90))
    shared, copied = text(), text()
    secret = text() + " password=" + "k3" * 9  # made up for this test
    rows = [(1, text()), (2, copied), (3, copied), (4, shared), (5, None), (6, "short"), (7, secret), (None, text())]
    schema = "doc_id long, text string, lang string, source string, n_chars long, kept string, document string"
    spark.createDataFrame([(i, t, None, "s", None, "k", None) for i, t in rows], schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, " ".join(shared.split()[20:40]))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(1, 1, 0), (2, None, None)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs, names = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == spark.read.parquet(str(tmp_path / "documents.parquet")).columns
        names.append(sorted(r.doc_id or 0 for r in docs.collect()))
    assert names == [[0, 1, 2, 3, 4, 7], [0, 1, 2, 4, 7], [0, 1, 2, 7], [0, 1, 2, 7]]
    assert not any("k3k3" in r.text for r in docs.collect())
    assert sorted(r.doc_id or 0 for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == names[-1]

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from trailsync.llm import bpe, context_lengths, encoding, packed_ids

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
CODER = bpe.ByteLevelBPE(PATH, cached=10_000)
WHOLE = Tokenizer.from_file(PATH)

PARTS = [
    "a", "the", "ing", " ", "  ", "\n", "\t", "'", "'s", "'ll", "1", "23", ".", "...", "é", "ß", "語", "日本", "한국", "ก้", "😀", "،", "՘",
    "<|endoftext|>", "<|endo", "ftext|>", "　", "\xa0", "aaaaaaaa", "!!!", "    ", "\x1c", "\x00",
]
TEXTS = st.lists(st.sampled_from(PARTS), max_size=60).map("".join)

ODD = [
    (1, "Plain words, and more words."),
    (1, "Plain words, and more words."),
    (2, None),
    (3, ""),
    (None, "no id"),
    (4, "x" * 3000),
    (5, "word  spaced \n out 12345 <|endoftext|> 語語語 " * 100),
    (5, "another text under the same id"),
    (6, " \n\t "),
    (7, "word " * 20_000),
    (7, "word " * 20_000),
]


def ids_of(text: str | None) -> bytes:
    return np.array(WHOLE.encode(text or "", add_special_tokens=False).ids, bpe.ID).tobytes()


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_pieces_give_the_ids_of_the_whole_text(text):
    assert CODER.encode(text) == ids_of(text)
    assert CODER.decode(ids_of(text)) == WHOLE.decode(WHOLE.encode(text, add_special_tokens=False).ids, skip_special_tokens=False)


@settings(max_examples=600, deadline=None)
@given(TEXTS, st.integers(1, 12))
def test_joined_parts_give_the_ids_of_the_whole_text(text, size):
    parts = [CODER.encode(text[i : i + size]) for i in range(0, len(text), size)]
    assert CODER.join_all(parts) == ids_of(text)


def test_kept_pieces_stay_within_their_bound():
    coder = bpe.ByteLevelBPE(PATH, cached=20_000)
    for k in range(50):
        text = " ".join(f"w{k}x{i}" for i in range(40))
        assert coder.encode(text) == ids_of(text)
        assert coder.held <= 20_000 and len(coder.pieces) <= 20_000 // bpe.PIECE_BYTES


def test_broken_characters_decode_like_the_library():
    rng = random.Random(5)
    for _ in range(300):
        ids = [rng.choice((rng.randrange(256), rng.randrange(WHOLE.get_vocab_size()))) for _ in range(12)]
        assert CODER.decode(np.array(ids, bpe.ID).tobytes()) == WHOLE.decode(ids, skip_special_tokens=False)


def test_long_uncut_runs_join_exactly():
    rng = random.Random(3)
    for letters in ("ab", "the", "語日本", "1234", "!?.", " \n"):
        text = "".join(rng.choice(letters) for _ in range(5000))
        assert CODER.join_all([CODER.encode(text[i : i + 97]) for i in range(0, len(text), 97)]) == ids_of(text)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "own", "own") for i, t in ODD], "doc_id long, text string, ids string, copies string")


def test_documents_encode_and_decode(spark, docs):
    for leaf in (1000, encoding.LEAF_CHARS):
        rows = encoding.decode(encoding.encode(docs, PATH, leaf_chars=leaf), PATH).collect()
        key = lambda r: (r[0] is None, r[0] or 0, r[1])
        assert sorted(((r.doc_id, bytes(r.ids), r.text) for r in rows), key=key) == sorted(((i, ids_of(t), t or "") for i, t in ODD), key=key)


def test_no_documents(spark, docs, tmp_path):
    none = docs.where("false")
    assert encoding.decode(encoding.encode(none, PATH), PATH).collect() == []
    assert context_lengths.context_limits(context_lengths.length_histogram(context_lengths.token_counts(none, PATH))).collect() == []
    packed_ids.write_packed(none, PATH, str(tmp_path / "none"))
    assert packed_ids.read_packed(spark, str(tmp_path / "none")).collect() == []


def test_context_limits_match_plain_sums(spark):
    rng = random.Random(1)
    lengths = [rng.choice([0, 1, 5, 1023, 1024, 1025, 5000, rng.randint(0, 9000)]) for _ in range(300)]
    counts = spark.createDataFrame([(n,) for n in lengths], "n_tokens long")
    rows = context_lengths.context_limits(context_lengths.length_histogram(counts)).collect()
    assert sorted(r.n_tokens for r in rows) == sorted(set(lengths))
    for r in rows:
        assert r.n_docs == lengths.count(r.n_tokens)
        assert r.docs_within == sum(n <= r.n_tokens for n in lengths) == len(lengths) - r.docs_longer
        assert r.share_within == r.docs_within / len(lengths)
        assert r.tokens_within == sum(n for n in lengths if n <= r.n_tokens)
        assert r.tokens_truncated == sum(min(n, r.n_tokens) for n in lengths)
        assert r.tokens_total == sum(lengths)


@settings(max_examples=100, deadline=None)
@given(st.integers(1, 32), st.data())
def test_packing_keeps_every_id(bits, data):
    ids = np.array(data.draw(st.lists(st.integers(0, 2**bits - 1), max_size=50)), np.uint32)
    packed = packed_ids.pack(ids, bits)
    assert len(packed) == -(-len(ids) // 8) * bits
    assert packed_ids.unpack(packed, bits)[: len(ids)].tolist() == ids.tolist()


def test_packed_files_hold_all_documents_in_order(spark, docs, tmp_path):
    folder = str(tmp_path / "ids")
    packed_ids.write_packed(docs, PATH, folder)
    rows = sorted(packed_ids.read_packed(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((i for i, _ in ODD), key=lambda i: -1 if i is None else i)
    start = 0
    for r in rows:
        assert r.start == start
        start += len(r.ids) // 4
    end = np.array([0], bpe.ID).tobytes()
    assert sorted((r.doc_id or 0, bytes(r.ids)) for r in rows) == sorted((i or 0, ids_of(t) + end) for i, t in ODD)


def test_any_range_of_a_packed_file_can_be_read(tmp_path):
    from pyarrow import fs

    ids = np.random.default_rng(0).integers(0, 50_000, 200_000).astype(np.uint32)
    with fs.LocalFileSystem().open_output_stream(str(tmp_path / "a.ids")) as file:
        writer = packed_ids.PackedWriter(file, 17)
        writer.add(1, ids[:150_000])
        writer.add(None, ids[150_000:])
        writer.finish()
    with fs.LocalFileSystem().open_input_file(str(tmp_path / "a.ids")) as file:
        packed = packed_ids.PackedFile(file)
        for start, stop in ((0, 0), (0, 1), (65_535, 65_537), (131_072, 131_073), (7, 199_999), (0, 200_000)):
            assert packed.ids(start, stop).tolist() == ids[start:stop].tolist()
        assert [(d, s, len(x)) for d, s, x in packed.documents(at_once=1000)] == [(1, 0, 150_000), (None, 150_000, 50_000)]

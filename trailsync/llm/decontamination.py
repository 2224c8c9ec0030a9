"""Find benchmark texts that documents repeat word for word.

Each task builds suffix arrays over shards of the documents and binary-searches
the suffixes of the benchmark items in them. A table of hash bits first tells
where in a shard a match may start at all, and which items' suffixes may start
one. Only those are sorted and searched, so the cost follows the documents and
what they repeat, not the size of the benchmark. The benchmark's texts reach the
tasks in blocks of bounded size, which the tasks prepare.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, functions as F

from trailsync.llm.columns import add_columns
from trailsync.llm.words import numbered, words

WINDOW = 10
#: The benchmark is searched in blocks of about this many characters. Prepared, they take some 40 times as much memory in a task.
BLOCK_CHARS = 8 << 20
#: Leading bits of a window's hash by which places are told apart first.
HASH_BITS = 24

HITS = "array<struct<start:int,end:int>>"
MATCHES = "array<struct<item_id:string,start:int,end:int>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_chars: int = BLOCK_CHARS, keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """For each row of ``docs``: the columns ``keep``, ``n_words``, ``hits``, ``items`` and ``matches``.

    A window is ``window`` consecutive words of an item, or all words of a
    shorter one. ``hits`` are the longest stretches of words (``start`` to before
    ``end``) that occurrences of windows cover, and ``items`` the distinct
    ``item_id`` with such windows, sorted as strings; an item with a null id
    gives hits only. ``matches`` has for each item with windows there the longest
    run of words that the document shares with it, at its first place. Null and
    wordless texts have no words and no windows.
    """
    found, earlier = docs.select(*keep, "text"), []
    for block in benchmark_blocks(benchmark, window, block_chars):
        found = add_columns(found, "text", block, f"n_words long, hits {HITS}, items array<string>, matches {MATCHES}", [*keep, "text", *earlier])
        if earlier:
            found = found.withColumns({"hits": merge_stretches(F.concat("hits", "hits_before")), **{c: F.array_union(c, f"{c}_before") for c in ("items", "matches")}})
        earlier = [f"{c}_before" for c in ("hits", "items", "matches")]
        found = found.withColumns({c: F.col(c.removesuffix("_before")) for c in earlier})
    return found.select(*keep, "n_words", "hits", *(F.array_sort(c).alias(c) for c in ("items", "matches")))


def merge_stretches(hits):
    """Sorted stretches without overlaps, from any."""
    last = lambda done: F.element_at(done, -1)
    joined = lambda done, x: F.concat(
        F.slice(done, 1, F.size(done) - 1),
        F.array(F.struct(last(done)["start"].alias("start"), F.greatest(last(done)["end"], x["end"]).alias("end"))),
    )
    step = lambda done, x: F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= x["start"]), joined(done, x)).otherwise(F.concat(done, F.array(x)))
    return F.aggregate(F.array_sort(hits), F.array().cast(HITS), step)


def benchmark_blocks(benchmark: DataFrame, window: int, block_chars: int) -> Iterator[BenchmarkBlock]:
    items, held, blocks = [], 0, 0
    for item_id, text in benchmark.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL").toLocalIterator():
        items.append((item_id, text))
        held += len(text)
        if held >= block_chars:
            yield BenchmarkBlock(tuple(items), window)
            items, held, blocks = [], 0, blocks + 1
    if items or not blocks:
        yield BenchmarkBlock(tuple(items), window)


@dataclass(frozen=True)
class BenchmarkBlock:
    """Ids and texts of some items. Tasks get these alone and make the windows themselves."""

    items: tuple[tuple[str | None, str], ...]
    window: int

    def __call__(self, texts: list[str | None]) -> dict:
        return prepared(self)(texts)


@lru_cache(maxsize=1)
def prepared(block: BenchmarkBlock) -> Windows:
    """Made once for all tasks that a Python process runs on one block."""
    return Windows(block.items, block.window)


class Windows:
    """The windows of some items, ready to be searched in documents."""

    def __init__(self, items: tuple[tuple[str | None, str], ...], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        self.texts = [np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(t)], np.int64) for _, t in items]
        self.width = window
        ids = np.concatenate([*(x for t in self.texts for x in (t, [0])), np.zeros(window, np.int64)]).astype(np.int64)
        begin = np.cumsum([0] + [len(t) + 1 for t in self.texts])
        counts = [max(1, len(t) - window + 1) if len(t) else 0 for t in self.texts]
        owners = np.repeat(np.arange(len(self.texts)), counts)
        places = np.concatenate([np.arange(b, b + n) for b, n in zip(begin, counts)] + [np.zeros(0, np.int64)]).astype(np.int64)
        self.low, first, same = np.unique(self.keys(ids, places), return_index=True, return_inverse=True)
        order = np.argsort(same, kind="stable")
        self.owners, self.owned = owners[order], np.searchsorted(same[order], np.arange(len(first) + 1))
        self.sizes = np.minimum(window, np.array([len(t) for t in self.texts], np.int64)[owners[first]] if len(first) else np.zeros(0, np.int64))
        self.high = self.keys(ids, places[first], 0xFFFFFFFF)
        self.hashes = np.zeros(len(first), np.uint64)
        for size, hashed in self.prefixes(ids):
            self.hashes[self.sizes == size] = hashed[places[first][self.sizes == size]]
        self.likely = np.zeros(1 << HASH_BITS, bool)
        self.likely[self.hashes >> np.uint64(64 - HASH_BITS)] = True

    def keys(self, ids: np.ndarray, places: np.ndarray, fill: int = 0) -> np.ndarray:
        """Up to ``width`` words from each place on, as bytes that sort like the lists of their numbers."""
        rows = np.full((len(places), self.width), fill, ">u4")
        on = np.ones(len(places), bool)
        for k in range(self.width):
            on = on & (ids[np.minimum(places + k, len(ids) - 1)] > 0)
            rows[on, k] = ids[places[on] + k]
        return rows.view(f"S{4 * self.width}").ravel()

    def prefixes(self, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each size that windows have, the hash of so many words from each place on."""
        sizes = set(self.sizes.tolist())
        hashed = np.zeros(len(ids), np.uint64)
        for k in range(max(sizes, default=0)):
            hashed = (hashed[: len(ids) - k] ^ ids[k:].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            hashed ^= hashed >> np.uint64(29)
            if k + 1 in sizes:
                yield k + 1, hashed

    def __call__(self, texts: list[str | None]) -> dict:
        ids, starts = numbered(texts, self.vocabulary)
        cover = np.zeros(len(ids) + 1, np.int64)
        items: list[set[int]] = [set() for _ in texts]
        suffixes, keys, live = self.suffix_array(ids)
        first, last = np.searchsorted(keys, self.low[live], "left"), np.searchsorted(keys, self.high[live], "right")
        for k, a, b in zip(live.tolist(), first.tolist(), last.tolist()):
            if a < b:
                places = suffixes[a:b]
                np.add.at(cover, places, 1)
                np.add.at(cover, places + self.sizes[k], -1)
                owners = self.owners[self.owned[k] : self.owned[k + 1]].tolist()
                for doc in np.unique(np.searchsorted(starts, places, "right") - 1).tolist():
                    items[doc].update(owners)
        covered = np.cumsum(cover[:-1]) > 0
        edges = np.diff(np.concatenate([[0], covered.astype(np.int8), [0]]))
        begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        hits: list[list] = [[] for _ in texts]
        of = np.searchsorted(starts, begin, "right") - 1
        for doc, a, b in zip(of.tolist(), (begin - starts[of]).tolist(), (end - starts[of]).tolist(), strict=True):
            hits[doc].append({"start": a, "end": b})
        matches = [self.matches(ids[starts[i] : starts[i + 1]], hits[i], found) if found else [] for i, found in enumerate(items)]
        names = [sorted({self.names[i] for i in found} - {None}) for found in items]
        return {"n_words": (np.diff(starts) - 1).tolist(), "hits": hits, "items": names, "matches": matches}

    def suffix_array(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The suffixes that may start a window, in order, the words that each starts with, and the windows that may be there."""
        places, seen = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        for size, hashed in self.prefixes(ids):
            at = np.flatnonzero(self.likely[hashed >> np.uint64(64 - HASH_BITS)])
            at = at[unknown[at + size] == unknown[at]]
            places.append(at)
            seen.append(hashed[at])
        found = np.unique(np.concatenate(places))
        keys = self.keys(ids, found)
        order = np.argsort(keys, kind="stable")
        return found[order], keys[order], np.flatnonzero(np.isin(self.hashes, np.concatenate(seen)))

    def matches(self, doc: np.ndarray, hits: list[dict], items: set[int]) -> list[dict]:
        """The longest match of each item. It lies within a hit, as all of its windows are there."""
        parts = [np.append(doc[h["start"] : h["end"]], 0) for h in hits]
        at = np.concatenate([np.arange(h["start"], h["end"] + 1) for h in hits])
        found = ((self.names[i], *longest_match(np.concatenate(parts), self.texts[i], min(self.width, len(self.texts[i])))) for i in sorted(items))
        return [{"item_id": name, "start": int(at[start]), "end": int(at[start]) + size} for name, start, size in found]


def longest_match(doc: np.ndarray, item: np.ndarray, least: int) -> tuple[int, int]:
    """First place and length of the longest run of words of ``doc`` that is in ``item``, where one of ``least`` words is.

    Whether runs of some length match shows by their hashes; the greatest such length is found by halving.
    """
    size = max(len(doc), len(item)) + 1
    powers = np.cumprod(np.full(size, 0x9E3779B97F4A7C15, np.uint64))
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum((x.astype(np.uint64) + np.uint64(1)) * powers[: len(x)])]) for x in (doc, item)]

    def places(length: int) -> np.ndarray:
        runs = [(s[length:] - s[:-length]) * powers[::-1][: len(s) - length] for s in sums]
        return np.flatnonzero(np.isin(*runs))

    low, high = least, min(len(doc), len(item))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if len(places(middle)) else (low, middle - 1)
    return int(places(low)[0]), low

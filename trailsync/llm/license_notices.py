"""Find license notices in texts, slightly changed ones included.

MinHash bands over overlapping runs of words retrieve the notices that a place
may hold; the share of a notice's own shingles found there decides. A notice is
compared with runs of about its own length, so even a one-line notice in a long
document collides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, functions as F

from trailsync.llm.columns import add_columns
from trailsync.llm.words import numbered, words

SHINGLE = 5
SIMILARITY = 0.8
#: A run with similarity s to a notice shares a band with probability 1 - (1 - s^ROWS)^BANDS: 0.9997 at 0.8.
BANDS, ROWS = 8, 2

#: Licenses of the Free Software Foundation with the versions whose notices differ in the number only.
GNU = (
    ("GPL", "General Public License", ("2.0", "3.0")),
    ("LGPL", "Library General Public License", ("2.0",)),
    ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "Affero General Public License", ("3.0",)),
)
#: A notice without a version has a name without one.
GNU_PLAIN = "Licensed under the GNU {}"
GNU_NOTICES = (
    "Licensed under the GNU {}, version {}",
    "Licensed under the GNU {} v{}",
    "it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License",
    "it under the terms of the GNU {} as published by the Free Software Foundation; either version {}, or (at your option)",
    "it under the terms of the GNU {} as published by the Free Software Foundation; version {} of the License",
    "it under the terms of the GNU {} version {} as published by the Free Software Foundation",
)

CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def gnu_notices():
    for name, title, versions in GNU:
        yield name, GNU_PLAIN.format(title)
        for version in versions:
            for notice in GNU_NOTICES:
                yield f"{name}-{version}", notice.format(title, version.removesuffix(".0"))


def creative_commons_notices():
    for code, title in CREATIVE_COMMONS.items():
        for article in ("a", "the"):
            yield f"CC-{code}", f"Licensed under {article} Creative Commons {title} License"
        for version in CREATIVE_COMMONS_VERSIONS:
            called = title if version == "4.0" else title.replace("NoDerivatives", "NoDerivs")
            for article in ("a", "the"):
                yield f"CC-{code}-{version}", f"Licensed under {article} Creative Commons {called} {version}"
            yield f"CC-{code}-{version}", f"Licensed under CC {code} {version}"


#: Names of licenses and the notices that texts carry for them. Each version has its own, so that the exact one has the largest share.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License 2.0"),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("BSD", "Released under the BSD License."),
    ("BSD", "Licensed under the BSD License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Licensed under the ISC License."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED AS IS"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
    ("CDDL", "The contents of this file are subject to the terms of the Common Development and Distribution License"),
    ("Artistic-2.0", "under the terms of the Artistic License 2.0"),
    ("EUPL-1.2", "Licensed under the EUPL, Version 1.2"),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    ("GFDL-1.2", "modify this document under the terms of the GNU Free Documentation License, Version 1.2"),
    ("GFDL-1.3", "modify this document under the terms of the GNU Free Documentation License, Version 1.3"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "This project is Apache 2.0 licensed"),
    ("BSD", "under the terms of the BSD license"),
    ("ISC", "under the terms of the ISC license"),
    ("MIT", "under the terms of the MIT license"),
    ("MIT", "This project is MIT licensed"),
    ("MIT", "Dual licensed under the MIT"),
    *((f"{name}-{n}.0", f"under the GNU {name} v{n}") for name, n in (("GPL", 2), ("GPL", 3), ("LGPL", 3), ("AGPL", 3))),
    *gnu_notices(),
    *creative_commons_notices(),
)


#: A tag that names licenses by their identifiers, joined by AND, OR and WITH.
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+() \t-]{1,300})")
EXCEPTION = re.compile(r"\bWITH\s+[A-Za-z0-9.+-]+")


def tagged(text: str | None) -> Iterator[tuple[str, int, int]]:
    """Licenses that tags in a text name, each with the tag's place in words."""
    for m in TAG.finditer(text or "") if text and "SPDX" in text else ():
        names = re.split(r"\s(?:AND|OR)\s", EXCEPTION.sub("", m[1]))
        start = len(words(text[: m.start()]))
        for name in names:
            if name := next(iter(re.findall(r"[A-Za-z0-9.+-]*[A-Za-z0-9+]", name)), ""):
                yield name.removesuffix("-only").removesuffix("-or-later"), start, start + len(words(m[0]))


def find_notices(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``licenses`` (sorted names) and ``notices`` (where each stands, in words from
    ``start`` to before ``end``) of each row.

    A notice counts where at least ``similarity`` of its shingles of five words
    stand together. Of notices found at overlapping places the one with the
    larger share counts, then the longer. Tags like ``SPDX-License-Identifier: MIT``
    count as they are. Null texts have none.
    """
    return add_columns(
        docs, "text", Finder(notices, similarity), "licenses array<string>, notices array<struct<kind:string,start:int,end:int>>", ["doc_id"]
    )


class Finder:
    def __init__(self, notices: tuple[tuple[str, str], ...], similarity: float):
        self.similarity = similarity
        self.vocabulary: dict[bytes, int] = {}
        self.names, self.shingles = [], []
        levels: dict[int, list[tuple[int, np.ndarray]]] = {}
        for name, text in notices:
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)], np.int32)
            if len(ids) < SHINGLE:
                raise ValueError(f"a notice needs {SHINGLE} words or more: {text}")
            level = (len(ids) - SHINGLE + 1).bit_length() - 1
            lows = list(self.minima(ids, {level}))
            levels.setdefault(level, []).append((len(self.names), np.stack([low[: len(ids) - SHINGLE + 2 - (1 << level)] for _, _, low in lows])))
            self.names.append(name)
            self.shingles.append({tuple(ids[i : i + SHINGLE].tolist()) for i in range(len(ids) - SHINGLE + 1)})
        self.levels = set(levels)
        #: For each level (runs of 2^level shingles) and hash: a table of the low bits that notices have there.
        self.near = {}
        #: For each level and last hash of a band: the notices that have a band's values.
        self.bands: dict[tuple[int, int], dict[tuple[int, ...], set[int]]] = {}
        for level, of_level in levels.items():
            for k in range(BANDS * ROWS):
                table = np.zeros(1 << 16, bool)
                for _, signature in of_level:
                    table[signature[k] & 0xFFFF] = True
                self.near[level, k] = table
            for k in range(ROWS - 1, BANDS * ROWS, ROWS):
                held = self.bands[level, k] = {}
                for notice, signature in of_level:
                    for band in signature[k - ROWS + 1 : k + 1].T.tolist():
                        held.setdefault(tuple(band), set()).add(notice)

    def minima(self, ids: np.ndarray, levels):
        """Hash number, level, and the least hash of the run of shingles that starts at each word."""
        shingle = np.zeros(max(0, len(ids) - SHINGLE + 1), np.uint32)
        for k in range(SHINGLE):
            shingle = (shingle ^ ids[k : len(ids) - SHINGLE + 1 + k].astype(np.uint32)) * np.uint32(0x9E3779B1)
            shingle ^= shingle >> np.uint32(15)
        for k in range(BANDS * ROWS):
            low = (shingle ^ np.uint32(0x85EBCA6B * (k + 1) & 0xFFFFFFFF)) * np.uint32(0xC2B2AE35)
            low ^= low >> np.uint32(16)
            for level in range(max(levels) + 1):
                if level:
                    half = 1 << (level - 1)
                    low = np.minimum(low, np.concatenate([low[half:], np.full(min(half, len(low)), 0xFFFFFFFF, np.uint32)]))
                if level in levels:
                    yield k, level, low

    def __call__(self, texts: list[str | None]) -> dict:
        ids, starts = numbered(texts, self.vocabulary)
        bands: dict[int, list[np.ndarray]] = {}
        places: dict[int, set[tuple[int, int]]] = {}
        for k, level, low in self.minima(ids, self.levels):
            rows = bands.setdefault(level, [])
            rows.append(low)
            if len(rows) == ROWS:
                hit = np.logical_and.reduce([self.near[level, k - ROWS + 1 + r][low & 0xFFFF] for r, low in enumerate(rows)])
                for at in np.flatnonzero(hit).tolist() if hit.any() else ():
                    for notice in self.bands[level, k].get(tuple(int(low[at]) for low in rows), ()):
                        places.setdefault(notice, set()).add(at)
                bands[level] = []
        found: list[list] = [[] for _ in texts]
        for notice, at in places.items():
            for start, end, share in self.verified(ids, starts, sorted(at), notice):
                doc = int(np.searchsorted(starts, start, "right")) - 1
                found[doc].append((-share, start - end, start - int(starts[doc]), end - int(starts[doc]), self.names[notice]))
        rows = [self.best(f) + [{"kind": k, "start": a, "end": b} for k, a, b in tagged(t)] for f, t in zip(found, texts)]
        return {"licenses": [sorted({r["kind"] for r in row}) for row in rows], "notices": rows}

    def verified(self, ids: np.ndarray, starts: np.ndarray, places: list[int], notice: int) -> Iterator[tuple[int, int, float]]:
        """Stretches around the places, each within one text, with enough of the notice's shingles.

        Places near each other are looked at together.
        """
        own = self.shingles[notice]
        reach = len(own) + len(own) // 4
        texts = np.searchsorted(starts, places, "right")
        begin = end = 0
        for at, low, high in zip(places, starts[texts - 1].tolist(), starts[texts].tolist()):
            if max(low, at - reach) >= end:
                yield from self.stretches(ids[begin:end].tolist(), begin, own, reach)
                begin = max(low, at - reach)
            end = min(high, at + 2 * reach + SHINGLE)
        yield from self.stretches(ids[begin:end].tolist(), begin, own, reach)

    def stretches(self, near: list[int], offset: int, own: set[tuple], reach: int) -> Iterator[tuple[int, int, float]]:
        hits = [(i, s) for i in range(len(near) - SHINGLE + 1) if (s := tuple(near[i : i + SHINGLE])) in own]
        first, held = 0, Counter()
        for last, (i, shingle) in enumerate(hits):
            held[shingle] += 1
            while hits[first][0] < i - reach:
                held[hits[first][1]] -= 1
                if not held[hits[first][1]]:
                    del held[hits[first][1]]
                first += 1
            # The best end is where the next hit lies too far on, or adds nothing.
            whole = last + 1 == len(hits) or hits[last + 1][0] > hits[first][0] + reach
            if whole and len(held) / len(own) >= self.similarity:
                yield offset + hits[first][0], offset + i + SHINGLE, len(held) / len(own)
                first, held = last + 1, Counter()

    @staticmethod
    def best(found: list[tuple]) -> list[dict]:
        kept: list[tuple] = []
        for f in sorted(found):
            if all(f[3] <= k[2] or f[2] >= k[3] for k in kept):
                kept.append(f)
        return [{"kind": name, "start": a, "end": b} for _, _, a, b, name in sorted(kept, key=lambda f: f[2])]

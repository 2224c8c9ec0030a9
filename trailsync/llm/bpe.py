"""Byte-level BPE that gives the ids of the ``tokenizers`` library, faster on large corpora.

The library spends most of its time on offsets and on words that it has seen
before. A text is therefore cut in front of each space that starts a word, where
the byte-level split always cuts too. The library encodes only the pieces that are
new, all of a text in one call, and numpy tells their ids apart.

Texts can also be encoded in parts, cut anywhere, and put together again: around
a join a small window is encoded anew, and grows until its ends agree with what
the parts have there.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

ID = np.dtype("<u4")

#: Letters that every Unicode version has; the library's tables are older than those of ``regex``.
LETTERS = "A-Za-zÀ-ÖØ-öø-ʯΑ-ΡΣ-Ωα-ωА-яぁ-ゖァ-ヺ一-龥가-힣"
#: Positions where the byte-level split cuts whatever stands further left or right.
SURE_CUT = regex.compile(
    rf"(?<=\S)(?=\s)|(?= \S)|(?<=[{LETTERS}])(?=[^\s\p{{L}}])|(?<=[0-9])(?=[^\s\p{{N}}])|(?<=[^\s\p{{L}}\p{{N}}'])(?=[{LETTERS}0-9])"
)
#: A run that the byte-level split never cuts.
ONE_KIND = regex.compile(rf"[{LETTERS}]+|[0-9]+|[^\s\p{{L}}\p{{N}}]+|\s+")

TWO_SPACES = re.compile(r"\s\s")
BEFORE_WORD = re.compile(r"(?= \S)")


#: About what Python needs to keep one piece with its ids, and for each of its characters.
PIECE_BYTES, CHAR_BYTES = 200, 4
#: Ids decoded at a time.
DECODE_IDS = 65_536


class ByteLevelBPE:
    """Encodes and decodes with a byte-level ``tokenizers`` file.

    ``cached``: about the bytes that pieces may take before they are dropped; a
    single text may exceed it by its own pieces.
    """

    def __init__(self, path: str, cached: int = 120 << 20):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        split = json.loads(self.tokenizer.to_str())
        kind = split["pre_tokenizer"] or {}
        if split["normalizer"] or kind.get("type") != "ByteLevel" or kind["add_prefix_space"] or not kind["use_regex"]:
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        added = self.tokenizer.get_added_tokens_decoder()
        if any(t.lstrip or t.rstrip or t.single_word or not t.content.isascii() for t in added.values()):
            raise ValueError(f"{path} has added tokens that take in their surroundings or aren't ASCII")
        self.added = {t.content: np.array([i], ID).tobytes() for i, t in added.items()}
        self.any_added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if added else None
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        letters = byte_letters()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.spelled = {i: bytes(letters[c] for c in t) for t, i in vocabulary.items() if t not in self.added}
        self.spelled |= {i: t.content.encode() for i, t in added.items()}
        self.starts_piece = np.zeros(max(self.spelled) + 1, bool)
        self.starts_piece[[i for i, t in self.spelled.items() if t.startswith(b" ")]] = True
        #: The ids of a space and the piece after it.
        self.pieces: dict[str, bytes] = {}
        self.cached, self.held = cached, 0

    def encode(self, text: str) -> bytes:
        """The ids of the whole text as little-endian 32-bit integers."""
        if self.any_added and any(t in text for t in self.added):
            return b"".join(self.added.get(part) or self._plain(part) for part in self.any_added.split(text))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if TWO_SPACES.search(text):
            first, *rest = BEFORE_WORD.split(text)
            rest = [piece[1:] for piece in rest]
        else:
            first, *rest = text.split(" ")
        if new := set(rest).difference(self.pieces):
            size = PIECE_BYTES * len(new) + CHAR_BYTES * sum(map(len, new))
            if self.pieces and self.held + size > self.cached:
                self.pieces, self.held, new = {}, 0, set(rest)
                size = PIECE_BYTES * len(new) + CHAR_BYTES * sum(map(len, new))
            self.pieces.update(self._encoded(new))
            self.held += size
        return self.piece(first) + b"".join(map(self.pieces.__getitem__, rest))

    def _encoded(self, pieces: set[str]) -> Iterator[tuple[str, bytes]]:
        """Each piece with its ids. In a text of pieces without further spaces, each starts at the one
        token that starts with a space."""
        single = [p for p in pieces if p and " " not in p]
        text = " " + " ".join(single) if single else ""
        if single and not (self.any_added and self.any_added.search(text)):
            (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
            ids = np.array(found.ids, ID)
            starts = np.flatnonzero(self.starts_piece[ids])
            if len(starts) == len(single):
                raw, ends = ids.tobytes(), (ID.itemsize * np.append(starts, len(ids))).tolist()
                yield from zip(single, (raw[a:b] for a, b in zip(ends, ends[1:])), strict=True)
                pieces = pieces.difference(single)
        for piece in pieces:
            yield piece, self.piece(" " + piece)

    def piece(self, text: str) -> bytes:
        tokenize = self.tokenizer.model.tokenize
        ids = [t.id for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text) for t in tokenize(word)]
        return np.array(ids, ID).tobytes()

    def decode(self, ids: bytes) -> str:
        """The text that the ids spell, special tokens included; broken characters give U+FFFD."""
        return self._raw(np.frombuffer(ids, ID)).decode("utf-8", errors="replace")

    def _raw(self, ids: np.ndarray) -> bytes:
        parts = (ids[k : k + DECODE_IDS].tolist() for k in range(0, len(ids), DECODE_IDS))
        return b"".join([b"".join(map(self.spelled.__getitem__, part)) for part in parts])

    # Parts of a text

    def join_all(self, parts: list[bytes]) -> bytes:
        """The ids of a text from those of its parts, which are joined two by two."""
        parts = [np.frombuffer(p, ID) for p in parts]
        while len(parts) > 1:
            pairs = [self.join(*parts[i : i + 2]) for i in range(0, len(parts) - 1, 2)]
            parts = pairs + parts[2 * len(pairs) :]
        return parts[0].tobytes() if parts else b""

    def join(self, left: np.ndarray, right: np.ndarray, window: int = 8) -> np.ndarray:
        """The ids of a text from those of its two halves.

        The window starts at a sure cut of the left half, where the ids on its
        left can't change. Within an uncut run it starts at a token; then the new
        ids have to start with that same token, as BPE depends on what lies
        further left only through the token next to it. The right end is alike.
        """
        while True:
            a, b = left[-window:], right[:window]
            all_left, all_right = len(a) == len(left), len(b) == len(right)
            (tail, whole_tail), (head, whole_head) = self._text(a), self._text(b)
            near = self._cuts(tail, head)
            start = max((p for p in near if 0 < p <= len(tail) - 1), default=0)
            end = min((p for p in near if len(tail) + 1 <= p < len(tail) + len(head)), default=len(tail) + len(head))
            loose_left, loose_right = not start and not all_left, end == len(tail) + len(head) and not all_right
            if not (
                loose_left and not (whole_tail and ONE_KIND.fullmatch(tail))
                or loose_right and not (whole_head and ONE_KIND.fullmatch(head))
            ):
                old_left = np.frombuffer(self.encode(tail[start:]), ID) if start else a
                old_right = np.frombuffer(self.encode(head[: end - len(tail)]), ID) if end < len(tail) + len(head) else b
                new = np.frombuffer(self.encode((tail + head)[start:end]), ID)
                agree = np.array_equal(a[len(a) - len(old_left) :], old_left) and np.array_equal(b[: len(old_right)], old_right)
                agree &= not loose_left or new[0] == a[0]
                agree &= not loose_right or new[-1] == b[-1]
                if agree:
                    return np.concatenate([left[: len(left) - len(old_left)], new, right[len(old_right) :]])
            window *= 2

    def _text(self, ids: np.ndarray) -> tuple[str, bool]:
        """The text of some tokens without characters cut at the ends; whether there were none."""
        raw = self._raw(ids)
        text = raw.decode("utf-8", errors="ignore")
        return text, len(text.encode()) == len(raw)

    def _cuts(self, tail: str, head: str) -> list[int]:
        """Sure cuts in each of the two texts, none within or just before an added token."""
        both = tail + head
        found = [m.start() for m in SURE_CUT.finditer(tail)] + [len(tail) + m.start() for m in SURE_CUT.finditer(head)]
        if self.any_added and found:
            taken = {p for m in self.any_added.finditer(both) for p in range(m.start() - 1, m.end())}
            found = [p for p in found if p not in taken]
        return found


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for
    themselves, the others follow from code point 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def load(path: str) -> ByteLevelBPE:
    """One encoder for each file and Python process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already run side by side
    return ByteLevelBPE(path)

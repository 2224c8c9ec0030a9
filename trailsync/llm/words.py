"""Words of texts: runs of ASCII letters and digits or of any other non-ASCII characters, A-Z in lower case."""

from __future__ import annotations

from itertools import chain, repeat

import numpy as np

#: For each byte the one that counts: letters and digits in lower case, bytes of non-ASCII characters, else a space.
PLAIN = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words(text: str | None) -> list[bytes]:
    """The words in UTF-8; a null text has none."""
    return text.encode().translate(PLAIN).split() if text else []


def numbered(texts: list[str | None], vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as numbers of ``vocabulary`` from 1 on, others as 0, and 0 after
    each text; and where each text starts, with the end of the last."""
    found = [words(t) for t in texts]
    starts = np.cumsum([0] + [len(w) + 1 for w in found])
    end = (b"",)
    flat = chain.from_iterable(x for w in found for x in (w, end))
    return np.fromiter(map(vocabulary.get, flat, repeat(0)), np.int32, int(starts[-1])), starts

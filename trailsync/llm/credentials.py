"""Find credentials in texts.

Some credentials show by their form alone. Others are only a long mixed string,
which may as well be a checksum or a file name. Such a weak candidate is reported
only when its other parts are near: what it gives access to or whom it belongs
to. Parts are joined on the overlap of their surroundings within a text. A plain
web link is such a part only beside an identifier, and the host and path of an
address are never candidates themselves. Neither are inline data nor names made
of words, as files and classes have.
"""

from __future__ import annotations

import re
from bisect import bisect_left

from pyspark.sql import DataFrame, functions as F

from trailsync.llm.columns import add_columns

#: Characters around a weak candidate within which its other parts count.
SCOPE = 200

#: Credentials that show by their form, in the order in which spans with equal start are listed.
ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KINDS = ("assign", "access", "hex", "linked")

#: A run that is long enough to hold any credential without a name in front.
LONG_RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
WEAK = re.compile(r"(?=[^0-9]*[0-9])(?=[^A-Z]*[A-Z])(?=[^a-z]*[a-z])[A-Za-z0-9+/_=-]{20,}\Z")
#: The words and numbers that a name is made of. In random characters, such pieces are short.
PIECE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
PIECE_LENGTH = 3.5
#: Files written out within a text.
INLINE_DATA = re.compile(r"data:[\w/+.;=-]{0,100};base64,[A-Za-z0-9+/=]+", re.A | re.I)
#: Names of settings may have a prefix that ends in an underscore, as in DB_USER.
IDENTIFIER = re.compile(r"""(?<![A-Za-z0-9])(?:(?:access|account|client|key|user)[_-]?(?:key[_-]?)?id|user(?:name)?|login|account|client)["']?\s{0,3}[:=]\s{0,3}["']?[\w.@-]{3,}""", re.A | re.I)
ENDPOINT = re.compile(r"""(?<![A-Za-z0-9])(?:host|server|endpoint|bucket)["']?\s{0,3}[:=]\s{0,3}["']?[\w.-]{3,}""", re.A | re.I)
#: Scheme, what stands before an @ (a name and perhaps a password), and host with path. The query isn't part of it, as it may hold a credential.
URL = re.compile(
    r"""(?<![A-Za-z0-9])(?:(https?|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://([^\s/?#@:"'<>]+(?::(?:(?!://)[^\s@"'<>])*)?@)?|(?=www\.))([^\s?#"'<>`,;|)\]}]+)""",
    re.A | re.I,
)
#: Hosts of web addresses that name a service or a port, unlike those of pages to read.
SERVICE = re.compile(
    r"(?:[^/:]*[.-])?(?:api|auth|blob|broker|cache|db|database|ftp|gateway|git|imap|ldap|mongo|mongodb|mq|mysql|postgres|queue|redis|registry|s3|smtp|sql|storage|vault|vpn)\d*(?:[.:/-]|\Z)|[^/:]+:\d",
    re.A | re.I,
)


def credential_spans(text: str | None, scope: int = SCOPE) -> list[tuple[str, int, int]]:
    """Kind, start and end of each credential in code points, by start and then kind."""
    if not text:
        return []
    spans, lower = [], text.lower()
    if any(name in lower for name in ("passw", "secret", "token", "api")):
        spans += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 6]
    runs = [m.span() for m in LONG_RUN.finditer(text)]
    for start, end in runs:
        for kind, form, least in (("access", ACCESS, 20), ("hex", HEX, 24)):
            spans += [(kind, *m.span()) for m in form.finditer(text, start, end) if m.end() - m.start() >= least]
    weak = [(a, b) for a, b in runs if WEAK.match(text, a, b) and not any(x < b and a < y for _, x, y in spans) and not is_name(text[a:b])]
    if weak:
        identifiers = [m.span() for m in IDENTIFIER.finditer(text)] + [(x, y) for kind, x, y in spans if kind == "access"]
        services, links, addresses = [m.span() for m in ENDPOINT.finditer(text)], [], []
        for m in URL.finditer(text):
            addresses.append(m.span(3))
            web = (m[1] or "http").lower().startswith("http") and not m[2] and not SERVICE.match(text, *m.span(3))
            (links if web else services).append(m.span(3))
        data = [m.span() for m in INLINE_DATA.finditer(text)]
        weak = [(a, b) for a, b in weak if not within(a, b, addresses) and not within(a, b, data)]
        spans += [("linked", a, b) for a, b in near(weak, identifiers + services + near(links, identifiers, scope), scope)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def is_name(run: str) -> bool:
    """Whether a run of characters is made of words and numbers, not of random characters."""
    pieces = PIECE.findall(run)
    return sum(map(len, pieces)) >= PIECE_LENGTH * len(pieces)


def within(a: int, b: int, stretches: list[tuple[int, int]]) -> bool:
    """Whether one of the sorted stretches, which don't overlap, holds all from ``a`` to ``b``."""
    k = bisect_left(stretches, (a + 1,)) - 1
    return k >= 0 and b <= stretches[k][1]


def near(spans: list[tuple[int, int]], parts: list[tuple[int, int]], scope: int) -> list[tuple[int, int]]:
    """The spans with a part within ``scope`` characters that isn't inside or around the span itself."""
    parts = sorted(parts)
    reach = []  # the greatest end so far
    for _, end in parts:
        reach.append(max(end, reach[-1]) if reach else end)
    found = []
    for a, b in spans:
        k = bisect_left(parts, (b + scope,)) - 1
        while k >= 0 and reach[k] > a - scope:
            if parts[k][1] > a - scope and (parts[k][1] <= a or parts[k][0] >= b):
                found.append((a, b))
                break
            k -= 1
    return found


def find_credentials(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points, by start) of each row; none for null texts."""

    def find(texts: list[str | None]) -> dict:
        return {"spans": [[{"kind": k, "start": a, "end": b} for k, a, b in credential_spans(t, scope)] for t in texts]}

    return add_columns(docs, "text", find, "spans array<struct<kind:string,start:int,end:int>>", ["doc_id"])


def mask_credentials(docs: DataFrame, mask: str = "[credential]", scope: int = SCOPE) -> DataFrame:
    """``docs`` with each credential in ``text`` replaced by ``mask`` and ``n_chars`` to match; null texts stay."""

    def clean(texts: list[str | None]) -> dict:
        return {"clean_text": [masked(t, mask, scope) for t in texts]}

    cleaned = add_columns(docs.select("text", F.struct("*").alias("document")), "text", clean, "clean_text string", ["document"])
    old = lambda c: F.col("document")[c]
    new = {"text": F.col("clean_text")}
    if "n_chars" in docs.columns:
        changed = ~F.col("clean_text").eqNullSafe(old("text"))
        new["n_chars"] = F.when(changed, F.length("clean_text").cast(docs.schema["n_chars"].dataType)).otherwise(old("n_chars"))
    return cleaned.select(*(new.get(c, old(c)).alias(c) for c in docs.columns))


def masked(text: str | None, mask: str, scope: int = SCOPE) -> str | None:
    done, out = 0, []
    for _, start, end in credential_spans(text, scope):
        if start >= done:
            out += [text[done:start], mask]
        done = max(done, end)
    return "".join(out) + text[done:] if out else text

"""Allow or block pages by their URL: rules for hosts and paths, else weighted terms."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame, functions as F

from trailsync.llm.columns import add_columns


@dataclass(frozen=True)
class Vocabulary:
    """Terms that tell what a page is about, in lower case.

    One ``strict`` term blocks a page. So do several different ``soft`` ones of
    one subject, unless an ``innocent`` one is there as well.
    """

    strict: tuple[str, ...]
    soft: tuple[tuple[str, str], ...]
    innocent: tuple[str, ...] = ()

    @classmethod
    def of(cls, terms: DataFrame) -> Vocabulary:
        """From a table of ``term`` and ``kind``: strict, innocent, or the subject of a soft term. All tasks receive it, so it has to fit them."""
        rows = [(t.lower(), kind) for t, kind in terms.where("term <> '' and kind is not null").select("term", "kind").distinct().collect()]
        of_kind = lambda name: tuple(sorted(t for t, kind in rows if kind == name))
        return cls(of_kind("strict"), tuple(sorted((t, k) for t, k in rows if k not in ("strict", "innocent"))), of_kind("innocent"))


VOCABULARY = Vocabulary(
    strict=("porn", "porno", "xxx", "hentai", "camgirls", "milf", "warez", "keygen", "darknetmarket", "onlinecasino"),
    soft=tuple(
        (term, subject)
        for subject, terms in {
            "adult": ("adult", "sex", "nude", "escort", "dating", "free"),
            "gambling": ("casino", "poker", "betting", "jackpot", "slots", "bonus", "free"),
            "medicine": ("viagra", "cialis", "pills", "cheap", "free"),
            "money": ("loan", "payday", "cheap"),
            "copies": ("torrent", "crack", "cracked", "serial", "replica", "hack", "cheap", "free"),
        }.items()
        for term in terms
    ),
    innocent=("education", "health", "prevention", "research", "school", "university", "violence"),
)


def judge_urls(
    pages: DataFrame,
    rules: Iterable[tuple[str, str]] = (),
    vocabulary: Vocabulary = VOCABULARY,
    soft_hits: int = 2,
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of each row.

    A rule is a verdict and a host with a path, like ``("block", "example.com/en/")``.
    It fits its host and all subdomains where the path starts with its own; the
    longest rule that fits decides. Elsewhere a page is blocked if its URL has
    one strict term or ``soft_hits`` different soft ones of a subject and no
    innocent one. Terms stand between characters other than letters and digits;
    as hosts run words together, a strict term there may also just begin or end
    one. ``terms`` lists them. A URL that is null or has no ``://`` has an empty
    host and path and is judged by terms.
    """
    judge = Judge(tuple(rules), vocabulary, soft_hits)
    return add_columns(pages, "url", judge, "host string, path string, rule string, verdict string, terms array<string>", ["page_id"])


class Judge:
    def __init__(self, rules: tuple, vocabulary: Vocabulary, soft_hits: int):
        self.rules: dict[str, list[tuple[str, str]]] = {}
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            self.rules.setdefault(host, []).append((slash + path, verdict))
        for of_host in self.rules.values():
            of_host.sort(key=lambda r: -len(r[0]))
        self.known, self.soft_hits = vocabulary, soft_hits
        self.all_terms = tuple(sorted({*vocabulary.strict, *vocabulary.innocent, *(t for t, _ in vocabulary.soft)}))

    def __call__(self, urls: list[str | None]) -> dict:
        rows = [self.judge(url or "") for url in urls]
        return dict(zip(("host", "path", "rule", "verdict", "terms"), zip(*rows, strict=True), strict=True))

    def judge(self, url: str) -> tuple[str, str, str | None, str, list[str]]:
        host, path = split_url(url)
        terms = found_terms(url, self.all_terms) | found_terms(host, self.known.strict, edges=1)
        if rule := self.rule(host, path):
            return host, path, rule[0], rule[1], sorted(terms)
        subjects = Counter(subject for t, subject in self.known.soft if t in terms) if terms.isdisjoint(self.known.innocent) else {}
        bad = not terms.isdisjoint(self.known.strict) or max(subjects.values(), default=0) >= self.soft_hits
        return host, path, None, "block" if bad else "allow", sorted(terms)

    def rule(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits, and its verdict."""
        labels, fits = host.split("."), []
        for k in range(len(labels)):
            name = ".".join(labels[k:])
            fits += [(name + start, verdict) for start, verdict in self.rules.get(name, []) if path.startswith(start)][:1]
        return max(fits, key=lambda r: len(r[0]), default=None)


def split_url(url: str) -> tuple[str, str]:
    """The host, A-Z in lower case, and the path."""
    rest = url.partition("://")[2].partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(LOWER), slash + path


LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


@lru_cache(maxsize=8)
def automaton(terms: tuple[str, ...]) -> ahocorasick.Automaton:
    made = ahocorasick.Automaton()
    for term in terms:
        made.add_word(term, term)
    made.make_automaton()
    return made


def found_terms(url: str, terms: tuple[str, ...], edges: int = 2) -> set[str]:
    """The different terms in the URL that have no letter or digit beside them, on ``edges`` of their two sides at least."""
    url = url.translate(LOWER)
    if not terms:
        return set()
    edge = lambda at: not 0 <= at < len(url) or not url[at].isalnum()
    return {t for end, t in automaton(terms).iter(url) if edge(end + 1) + edge(end - len(t)) >= edges}

"""Allow or block web pages by their URL, with listed rules and rules mined from labelled URLs.

FP-growth finds combinations of URL parts that go with a verdict.  Of those,
the ones that are frequent and sure enough become rules, unless a shorter one
says the same as surely.  An inverted index holds each under its rarest part,
so a URL is only compared with rules that it may match.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.common import map_rows
from tickbars.session import materialize

HOST_PARTS, PATH_PARTS = 4, 3
LABEL = "verdict="


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = (url or "").partition("://")[2]
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host) :])[0]
    return host.encode().lower().decode(), path


def url_parts(host: str, path: str) -> list[str]:
    """The parts that rules combine: the host's last four labels, the path's first three steps and its ending.

    Their number is bounded, and so is that of their combinations.  Digits count as 0.
    """
    labels = host.rsplit(".", HOST_PARTS)[-HOST_PARTS:][::-1] if host else []
    steps = [s for s in path.split("/", PATH_PARTS + 2) if s][:PATH_PARTS]
    ending = re.search(r"\.([A-Za-z]{1,5})$", path)
    parts = [f"host{i}={label}" for i, label in enumerate(labels, 1)] + [f"path{i}={step}" for i, step in enumerate(steps, 1)]
    return [re.sub(r"(?<==).+", lambda m: re.sub(r"\d+", "0", m[0]), p) for p in parts] + ([f"ending={ending[1]}"] if ending else [])


class UrlList:
    """Listed rules such as ``("block", "example.org/es/")``: a host, with its subdomains, and how the path begins."""

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.by_host: dict[str, list[tuple[str, str, str]]] = defaultdict(list)
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            self.by_host[host.lower()].append((slash + path, rule, verdict))
        self.labels = max((host.count(".") + 1 for host in self.by_host), default=0)

    def __call__(self, host: str, path: str) -> tuple[str, str] | tuple[None, None]:
        """Rule and verdict of the longest rule that fits (of equal ones, that with the longer host)."""
        best, name = (0, 0, None, None), ""
        for label in reversed(host.rsplit(".", self.labels)[-self.labels :] if self.labels else []):
            name = f"{label}.{name}" if name else label
            for start, rule, verdict in self.by_host.get(name, ()):
                if path.startswith(start):
                    best = max(best, (len(rule), len(name), rule, verdict), key=lambda b: b[:2])
        return best[2:]


@dataclass(frozen=True)
class MinedRule:
    parts: frozenset[str]
    verdict: str
    confidence: float
    support: float

    def rank(self) -> tuple:
        """Rules that match the same URL are taken in this order: the surest first, then the most frequent."""
        return -self.confidence, -self.support, len(self.parts), sorted(self.parts), self.verdict


def without_redundant(rules: Iterable[MinedRule]) -> list[MinedRule]:
    """The rules of which no part alone gives the same verdict as surely."""
    kept: dict[tuple[frozenset, str], float] = {}
    result = []
    for rule in sorted(rules, key=lambda r: (len(r.parts), r.rank())):
        smaller = (frozenset(c) for n in range(1, len(rule.parts)) for c in combinations(sorted(rule.parts), n))
        if all(kept.get((parts, rule.verdict), -1) < rule.confidence for parts in smaller):
            kept[rule.parts, rule.verdict] = rule.confidence
            result.append(rule)
    return result


def mine_rules(labelled: DataFrame, min_support: float = 0.001, min_confidence: float = 0.9) -> list[MinedRule]:
    """Rules from URLs with known verdicts (columns url and verdict; rows with a null verdict are left out).

    A URL has at most 8 parts and so at most 256 combinations, of which no more
    than 256 / ``min_support`` can be frequent, whatever the number of URLs.
    So the rules fit the driver.
    """

    def rows(source: Iterable[tuple]) -> Iterator[tuple]:
        for url, verdict in source:
            yield [*url_parts(*split_url(url)), LABEL + verdict],

    baskets = materialize(map_rows(labelled.where("verdict is not null"), ["url", "verdict"], rows, "items array<string>", 10_000))
    if baskets.isEmpty():
        return []
    found = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(baskets).associationRules
    verdicts = found.where(F.col("consequent")[0].startswith(LABEL)).select("antecedent", F.col("consequent")[0], "confidence", "support")
    return without_redundant(
        MinedRule(frozenset(parts), label.removeprefix(LABEL), confidence, support) for parts, label, confidence, support in verdicts.collect()
    )


class RuleIndex:
    """Mined rules by their rarest part."""

    def __init__(self, rules: Sequence[MinedRule]):
        uses: dict[str, int] = defaultdict(int)
        for rule in rules:
            for part in rule.parts:
                uses[part] += 1
        self.by_part: dict[str, list[tuple[int, MinedRule]]] = defaultdict(list)
        for place, rule in enumerate(sorted(rules, key=MinedRule.rank)):
            self.by_part[min(rule.parts, key=lambda p: (uses[p], p))].append((place, rule))

    def __call__(self, parts: Iterable[str]) -> str | None:
        """The verdict of the first rule, by rank, whose parts are all there."""
        parts = set(parts)
        fits = [found for part in parts for found in self.by_part.get(part, ()) if found[1].parts <= parts]
        return min(fits, key=lambda f: f[0])[1].verdict if fits else None


def listed_verdicts(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """url and the verdict of the listed rules, null where none fits."""
    listed = UrlList(rules)
    return map_rows(pages, ["url"], lambda source: ((url, listed(*split_url(url))[1]) for (url,) in source), "url string, verdict string", 10_000)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], mined: Sequence[MinedRule], otherwise: str = "allow") -> DataFrame:
    """The verdict on every page: a listed rule's, else a mined one's, else ``otherwise``.

    Returns page_id, host, path, rule (the listed one, or null), verdict and
    by (``list``, ``mined`` or ``default``).  A null URL and one without
    ``://`` have an empty host and path, which no rule fits.  Repeated rows are
    judged each.
    """
    shared = pages.sparkSession.sparkContext.broadcast((UrlList(rules), RuleIndex(mined)))

    def rows(source: Iterable[tuple]) -> Iterator[tuple]:
        listed, index = shared.value
        for page_id, url in source:
            host, path = split_url(url)
            rule, verdict = listed(host, path)
            by = "list"
            if rule is None:
                verdict = index(url_parts(host, path))
                verdict, by = (verdict, "mined") if verdict else (otherwise, "default")
            yield page_id, host, path, rule, verdict, by

    return map_rows(pages, ["page_id", "url"], rows, "page_id long, host string, path string, rule string, verdict string, by string", 10_000)

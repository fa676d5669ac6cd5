"""The audit of sources against brute force."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tickbars.llm import divergence


def audit_by_hand(rows, min_docs=3, top=200):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    result = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        names = [s for g, s in counts if g == lang]
        total = sum((counts[lang, s] for s in names), Counter())

        def shares(count):
            n = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (n + len(kept)) for t in kept}

        p, q = {s: shares(counts[lang, s]) for s in names}, shares(total)
        for s in names:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in names if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                ranked = sorted(found, key=lambda x: (x[0], x[1].encode()))
                result |= {(lang, s, part, item, -v, r) for r, (v, item) in enumerate(ranked, 1) if part == "pair" or r <= top}
    return result


@pytest.mark.parametrize("block", [256, 2])
def test_audit_equals_brute_force(spark, block):
    draw = random.Random(1)
    words = ["the", "The", "naïve", "中文", "x", "ÀB", "a1b", "o'clock", " ", *("".join(draw.choices("abc", k=4)) for _ in range(40))]
    rows = [(" ".join(draw.choices(words, k=draw.randint(0, 60))), draw.choice(["en", "de", None]), draw.choice(["s1", "s2", "é", "z", None, ""])) for _ in range(150)]
    rows += [(None, "en", "void"), ("", "xx", "alone"), ("only once", "yy", "a"), ("other", "yy", "b"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, source string, place int, value int").repartition(3)
    assert {tuple(r) for r in divergence.audit_sources(docs, block=block).collect()} == audit_by_hand(rows)
    assert {tuple(r) for r in divergence.audit_sources(docs, 3, 2).where("part = 'term'").collect()} == {r for r in audit_by_hand(rows, 3, 2) if r[2] == "term"}


def test_no_documents(documents):
    assert divergence.audit_sources(documents([])).count() == 0

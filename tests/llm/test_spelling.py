"""Spelling variants against brute force."""

import random
from collections import Counter

from tickbars.llm import spelling


def edits(word, letters):
    """All strings one edit from ``word``."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (found | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def groups_by_hand(counts, ratio=5):
    letters = {c for word in counts for c in word}
    near = {word: [other for other in edits(word, letters) if other in counts] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def result(df):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def test_groups_equal_brute_force(spark):
    draw = random.Random(2)
    counts = {}
    for _ in range(60):  # invented words, each with variants and variants of those
        word = "".join(draw.choices("abetéößz", k=draw.randint(6, 12)))
        for n in (2000, 300, 300, 40, 5):
            counts.setdefault(word, n + draw.randint(0, 2))
            word = draw.choice(sorted(w for w in edits(word, "abeté") if len(w) > 5))
    counts |= {"aaaaaa": 9, "a" * 300: 5, "a" * 301: 50}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    want = groups_by_hand(counts)
    assert result(spelling.group_variants(words)) == want
    assert sum(form is not None for form, *_ in want.values()) > 100
    near = {r.word: r.n_near for r in spelling.near_words(words, most=7).collect()}  # many shards, some in parts
    assert near == {word: row[3] for word, row in want.items() if row[3]}


def test_words_of_odd_documents(documents, odd_rows):
    texts = ["Colour colour COLOUR, colour; colour color" * 9, "Éclair éclair éclair éclair éclair éclair", *(t for _, t in odd_rows)]
    got = {r.word: r.n for r in spelling.count_words(documents(list(enumerate(texts)))).collect()}
    want = Counter(["colour"] * 37 + ["colorcolour"] * 8 + ["éclair"] * 5 + ["xnaïve"] * 39)
    assert got == {word: n for word, n in want.items() if n >= 5}
    assert spelling.spelling_variants(documents([])).count() == 0

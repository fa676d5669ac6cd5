"""Group spelling variants: rare words that lie one edit from a much more frequent one.

Words are arranged in a trie by how many letters of each group in ``LEVELS``
they have, one group a level.  One edit takes away at most one letter and adds
at most one, so a depth-first search that may once meet a count one higher and
once a count one lower reaches every word within an edit.  Those at the leaves
that begin or end alike are compared letter by letter.

The trie is too large for one machine.  Its top levels are cut into shards of
bounded size; each word is searched in the shards that the same walk reaches.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.common import Memo, map_rows
from tickbars.session import materialize

LETTERS = "A-Za-zÀ-ÿ"
# Letter groups in the order of the trie's levels; any other letter goes by its code point.
LEVELS = "e t n a o i r s h dé lü uö cä mè gpà bf vwy kxzjqß".split()
LEVEL_OF = Memo(lambda letter: ord(letter) % len(LEVELS))
LEVEL_OF.update({letter: level for level, group in enumerate(LEVELS) for letter in group})
TOP_LEVELS = 4
END = 2
HIGHEST = 7  # higher counts are taken for this one, which keeps the top of the trie small


def letter_counts(word: str) -> tuple[int, ...]:
    """How many letters of each level's group a word has."""
    counts = [0] * len(LEVELS)
    for letter in word:
        counts[LEVEL_OF[letter]] += 1
    return tuple(counts) if len(word) <= HIGHEST else tuple(min(n, HIGHEST) for n in counts)


def reachable(trie, counts: Sequence[int]) -> list:
    """Leaves of a trie of nested dictionaries whose counts exceed ``counts`` by at most one letter and lack at most one."""
    leaves, left = [], [(trie, 0, 1, 1)]
    while left:
        node, level, surplus, deficit = left.pop()
        while isinstance(node, dict):
            n = counts[level]
            level += 1
            if surplus and n + 1 in node:
                left.append((node[n + 1], level, 0, deficit))
            if deficit and n - 1 in node:
                left.append((node[n - 1], level, surplus, 0))
            node = node.get(n)
        if node is not None:
            leaves.append(node)
    return leaves


def one_edit(a: str, b: str) -> bool:
    """Whether inserting, deleting or replacing exactly one letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = 0
    while at < len(a) and a[at] == b[at]:
        at += 1
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def insert(trie: dict, counts: Sequence[int], word: str, n: int) -> None:
    """Add a word to a trie, whose leaves hold their words by both ends."""
    for count in counts[:-1]:
        trie = trie.setdefault(count, {})
    starts, ends = trie.setdefault(counts[-1], ({}, {}))
    starts.setdefault(word[:END], []).append((word, n))
    ends.setdefault(word[-END:], []).append((word, n))


def near_in(leaves: list, word: str) -> Iterator[tuple[str, int]]:
    """The words of ``leaves`` that are one edit from ``word``, with their counts.

    An edit leaves the first or the last two letters of a word of five or more alike.
    """
    start, end = word[:END], word[-END:]
    for starts, ends in leaves:
        for pair in starts.get(start, ()):
            if one_edit(word, pair[0]):
                yield pair
        for pair in ends.get(end, ()):
            if pair[0][:END] != start and one_edit(word, pair[0]):
                yield pair


def cut_top(sizes: dict[tuple[int, ...], int], most: int) -> tuple[dict | range, int]:
    """The trie's top levels with shard numbers as leaves, and how many there are.

    ``sizes`` has the number of words for each combination of top counts.  A
    branch of at most ``most`` words is one shard.  A larger one is divided by
    the next level, and at the last level into numbered parts.
    """
    shards = 0

    def cut(sizes: dict[tuple[int, ...], int], level: int) -> dict | range:
        nonlocal shards
        total = sum(sizes.values())
        if total <= most or level == TOP_LEVELS:
            first, shards = shards, shards + max(1, -(-total // most))
            return range(first, shards)
        branches: dict[int, dict] = {}
        for counts, n in sizes.items():
            branches.setdefault(counts[level], {})[counts] = n
        return {count: cut(branch, level + 1) for count, branch in sorted(branches.items())}

    return cut(sizes, 0), shards


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """word and n for all words of at least ``min_length`` letters that occur ``min_count`` times or more.

    Words are runs of ``LETTERS``; only A-Z are lower-cased.  A null text has none.
    """

    def rows(source: Iterable[tuple]) -> Iterator[tuple]:
        word, counts = re.compile(f"[{LETTERS}]{{{min_length},}}"), Counter()
        for (text,) in source:
            counts.update(word.findall((text or "").encode().lower().decode()))  # on bytes, only A-Z change
            if len(counts) > 500_000:
                yield from counts.items()
                counts.clear()
        yield from counts.items()

    return map_rows(docs, ["text"], rows, "word string, n long", 20_000).groupBy("word").agg(
        F.sum("n").alias("n")
    ).where(F.col("n") >= min_count)


def near_words(words: DataFrame, most: int = 20_000) -> DataFrame:
    """word, n_near, and the most frequent near word (near, near_n; ties to the first by code points) where there is one.

    ``words`` has distinct words of five or more letters with their counts n.
    A task holds the trie of one shard, about ``most`` words, while the words
    to look up pass by.
    """
    context = words.sparkSession.sparkContext
    tops = map_rows(words, ["word"], lambda rows: ((letter_counts(w)[:TOP_LEVELS],) for (w,) in rows), "top array<int>", 20_000)
    top, shards = cut_top({tuple(t): n for t, n in tops.groupBy("top").count().collect()}, most)  # at most 8 ** 4 rows
    shared = context.broadcast(top)

    def visits(source: Iterable[tuple]) -> Iterator[tuple]:
        for word, n in source:
            counts = letter_counts(word)
            home, level = shared.value, 0
            while isinstance(home, dict):
                home, level = home[counts[level]], level + 1
            alike = crc32(bytes(counts))
            yield home[crc32(word.encode()) % len(home)], False, alike, word, n
            for part in reachable(shared.value, counts):
                for shard in part:
                    yield shard, True, alike, word, n

    dealt = map_rows(words, ["word", "n"], visits, "shard int, looks boolean, alike long, word string, n long", 20_000)
    dealt = dealt.repartition(max(1, shards), "shard").sortWithinPartitions("shard", "looks", "alike")

    def search(source: Iterable[tuple]) -> Iterator[tuple]:
        at, trie, last, leaves = None, {}, None, []
        for shard, looks, _, word, n in source:
            if shard != at:
                at, trie, last = shard, {}, None
            counts = letter_counts(word)
            if not looks:
                insert(trie, counts, word, n)
                continue
            if counts != last:  # words with equal counts come together and share a walk
                last, leaves = counts, reachable(trie, counts)
            if near := [(-m, other) for other, m in near_in(leaves, word)]:
                yield word, len(near), *min(near)

    found = map_rows(dealt, dealt.columns, search, "word string, n_near long, less long, near string", 20_000)
    best = F.min(F.struct("less", "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n")
    )


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Give every word its form and the root of its group.

    ``words`` has distinct words of five or more letters with their counts n.
    A word's form is its most frequent near word, if that occurs ``ratio``
    times as often or more, else null.  Returns word, form, root (where the
    forms lead in the end; the word itself without one), n, n_near and form_n.
    """
    words = materialize(words.select("word", "n"))
    is_form = F.col("near_n") >= ratio * F.col("n")
    forms = materialize(words.join(near_words(words), "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near_n")).alias("form_n"),
    ))
    # Each pass doubles the steps that a root stands for; counts rise along them, so they end.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Spelling variants among the words of ``docs`` (see :func:`count_words` and :func:`group_variants`).

    Other columns than text are not read.  Repeated rows count each, and
    without any word there is no result row.
    """
    if min_length < 5:
        raise ValueError("min_length must be at least 5")
    return group_variants(count_words(docs, min_length, min_count), ratio)

"""Quality rules: counts of the usual defects, and how far a text strays from its language.

The histogram of a text's character classes and that of its common words are
compared with references by Jensen-Shannon distance.  The references are
measured over all documents of each language that pass the base rules, so
they follow the corpus.  Words are compared only in languages whose common
words are listed.  Short texts have no reliable histogram; guards exempt
them.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.common import filter_rows, map_rows, ship_package
from tickbars.session import materialize

# The most frequent words of each language.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er".split(),
    "en": "the of and to in a is that for it as was with be by on not he this are or his from at".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o".split(),
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce".split(),
}
VOCABULARY = {word: i for i, word in enumerate(sorted({w for words in COMMON_WORDS.values() for w in words}), 1)}
SYMBOLS = "#*$%&|<>"
PUNCTUATION = ".,;:!?'\"()-"
CLASSES = 8
MIN_CHARACTERS = 200
MIN_WORDS = 50
MAX_CHARACTER_DISTANCE = 0.35
MAX_MEAN_DISTANCE = 0.25  # of both histograms


@cache
def character_classes() -> np.ndarray:
    """Class of each code point: 0 other, 1 white space, 2 digit, 3 punctuation, 4 small letter, 5 capital,
    6 other letter, 7 symbol."""
    kinds = {"Ll": 4, "Lu": 5, "Lt": 5, "Lm": 6, "Lo": 6, "Mn": 6, "Mc": 6, "Nd": 2, "Zs": 1}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c)), 0) for c in range(sys.maxunicode + 1)), np.uint8)
    table[[9, 10, 11, 12, 13]] = 1
    table[[ord(c) for c in PUNCTUATION]] = 3
    table[[ord(c) for c in SYMBOLS]] = 7
    return table


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words inside runs of ``window`` words that the text holds twice or more."""
    runs = list(zip(*(words[i:] for i in range(window))))
    counts = Counter(runs)
    if len(counts) == len(runs):
        return 0
    covered = reached = 0
    for start, run in enumerate(runs):
        if counts[run] > 1:
            covered += start + window - max(start, reached)
            reached = start + window
    return covered


def profile(text: str | None) -> tuple:
    """The counts of one text: words, characters in words, symbols, duplicate lines,
    repeated words, the two histograms."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    classes = np.bincount(character_classes()[np.frombuffer(text.encode("utf-32-le"), np.uint32)], minlength=CLASSES)
    spaces = sum(map(text.count, " \t\n\r\x0b\x0c"))
    common = np.zeros(len(VOCABULARY) + 1, np.int64)
    for word, n in Counter(text.lower().split()).items():
        common[VOCABULARY.get(word.strip(PUNCTUATION), 0)] += n
    return (
        len(words), len(text) - spaces, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
        repeated_words(words), classes, common,
    )


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of ``p`` from the distribution ``q``."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.sqrt(np.clip(terms.sum(axis=1) / 2, 0, 1))


def shares(histograms: pd.Series) -> np.ndarray:
    """Histograms as rows that add up to 1; empty ones stay zero."""
    rows = np.stack(histograms.to_list()).astype(float)
    return rows / np.maximum(rows.sum(axis=1, keepdims=True), 1)


def references(profiles: DataFrame) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Reference histograms by language, over all its documents that pass the base rules and hold few symbols:
    the character classes of every language, and the common words of those that have a list."""
    long = profiles.where("not base_failed and 20 * n_symbols <= n_words and lang is not null").select(
        "lang", F.posexplode(F.concat("classes", "common")).alias("at", "n")
    )
    listed = F.col("lang").isin(list(COMMON_WORDS)) | (F.col("at") < CLASSES)
    sums: dict[str, np.ndarray] = {}
    for lang, at, n in long.where("n > 0").where(listed).groupBy("lang", "at").agg(F.sum("n")).collect():
        sums.setdefault(lang, np.zeros(CLASSES + 1 + len(VOCABULARY)))[at] = n
    share = lambda counts: counts / counts.sum()
    return (
        {lang: share(s[:CLASSES]) for lang, s in sorted(sums.items())},
        {lang: share(s[CLASSES:]) for lang, s in sorted(sums.items()) if lang in COMMON_WORDS},
    )


COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"


def base_failed(n_words: int, n_repeat_words: int) -> bool:
    """Whether a text is too short (under 10 words) or repeats more than a fifth of its words."""
    return n_words < 10 or 100 * n_repeat_words > 20 * n_words


def profiles_of(docs: DataFrame) -> DataFrame:
    """doc_id, lang, the counts and both histograms of every document."""

    def rows(source: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, lang, text in source:
            found = profile(text)
            yield doc_id, lang, *found[:5], base_failed(found[0], found[4]), *found[5:]

    schema = f"doc_id long, lang string, {COUNTS}, classes array<int>, common array<int>"
    return map_rows(docs, ["doc_id", "lang", "text"], rows, schema)


def with_verdicts(frame: pd.DataFrame, known: tuple[dict[str, np.ndarray], dict[str, np.ndarray]]) -> pd.DataFrame:
    """Profiles with char_distance and word_distance to the nearest of the ``known`` references, and kept."""
    far = [pd.Series(np.nan, frame.index), pd.Series(np.nan, frame.index)]
    if len(frame):
        enough = (frame["classes"].map(sum) >= MIN_CHARACTERS, frame["n_words"] >= MIN_WORDS)
        for i, column in enumerate(("classes", "common")):
            if known[i]:
                rows = shares(frame[column])
                nearest = np.min([js_distance(rows, r) for r in known[i].values()], axis=0)
                far[i] = pd.Series(nearest, frame.index).where(enough[i] & frame["lang"].isin(list(known[i])))
    strays = (far[0] > MAX_CHARACTER_DISTANCE) | ((far[0] + far[1]) / 2 > MAX_MEAN_DISTANCE)
    return frame.assign(char_distance=far[0], word_distance=far[1], kept=~frame["base_failed"].astype(bool) & ~strays)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Defect counts of every document and whether to keep it.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under 10 words, or over 20 % repeated ones),
    char_distance and word_distance (to the nearest language; null for texts
    under the minimum length and where the text's own language has no such
    reference) and kept.  Null and empty texts fail.  Without a reference for
    its language, the base rules decide on a text alone.  Repeated rows are
    judged each.
    """
    profiles = materialize(profiles_of(docs))
    known = references(profiles)
    ship_package(docs.sparkSession.sparkContext)

    def verdicts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield with_verdicts(frame, known).drop(columns=["lang", "classes", "common"])

    return profiles.mapInPandas(verdicts, f"doc_id long, {COUNTS}, char_distance double, word_distance double, kept boolean")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` would keep, with all their columns.

    Texts are read twice, for the references and for the verdicts, and never shuffled.
    """
    known = references(profiles_of(docs))

    def keep(source: Iterable[tuple]) -> Iterator[bool]:
        names = ["lang", "n_words", "base_failed", "classes", "common"]
        while part := list(islice(source, 500)):
            found = [(lang, profile(text)) for lang, text in part]
            frame = pd.DataFrame([(lang, f[0], base_failed(f[0], f[4]), f[5], f[6]) for lang, f in found], columns=names)
            yield from with_verdicts(frame, known)["kept"].tolist()

    return filter_rows(docs, ["lang", "text"], keep)

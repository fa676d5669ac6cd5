"""How far the sources of a language differ in their words.

One ``bytes.translate`` lowers a text's letters and blanks all that separates
words, ``bytes.split`` cuts it, and a counter of each document gives both how
often a term occurs and in how many documents.  Tasks add these up before
anything is shuffled, so only the terms that a source has take part.

A group's share of a term is taken with one more occurrence than counted, in
whole billionths, so that all results are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.common import map_rows
from tickbars.session import broadcast_if_small, materialize

SCALE = 1_000_000_000
TERMS = 512  # compared at once
# Lowers A-Z and turns every other ASCII character but a-z into a space.
TABLE = bytes(ord(chr(b).lower()) if chr(b).isascii() and chr(b).isalpha() else b if b > 127 else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8: runs of letters and non-ASCII characters, A-Z lower-cased."""
    return text.translate(TABLE).split()


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences n and documents df of every term in every group: lang, source, term, n, df.

    Null counts as an empty text, language or source.  Each group also has a
    row with a null term, so that groups without terms are known.
    """

    def rows(source: Iterable[tuple]) -> Iterator[tuple]:
        groups: dict[tuple, tuple[Counter, Counter]] = {}
        held = 0

        def results() -> Iterator[tuple]:
            for (lang, name), (n, df) in groups.items():
                yield lang, name, None, 0, 0
                for term, times in n.items():
                    yield lang, name, term, times, df[term]

        for lang, name, text in source:
            counts = Counter(terms_of(text))
            n, df = groups.setdefault((lang, name), (Counter(), Counter()))
            held -= len(n)
            n.update(counts)
            df.update(counts.keys())
            held += len(n)
            if held > 500_000:
                yield from results()
                groups.clear()
                held = 0
        yield from results()

    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = map_rows(
        filled.withColumn("text", F.col("text").cast("binary")), ["lang", "source", "text"], rows,
        "lang string, source string, term binary, n long, df long", 20_000,
    )
    return counted.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("n").alias("n"), F.sum("df").alias("df"))


def share(n: Column, total: Column, kept: Column) -> Column:
    """A term's share in billionths: 1 + floor(SCALE * (n + 1) / (total + kept)); decimals keep large counts exact."""
    return F.call_function("div", SCALE * (n + 1).cast("decimal(20,0)"), (total + kept).cast("decimal(20,0)")) + 1


def pair_sums(shares: DataFrame, groups: DataFrame, block: int = 256) -> DataFrame:
    """Summed divergence of every two groups of a language: lang, place, other, value, terms.

    ``shares`` has the share p of every term that a group has; ``groups`` has
    place, the group's number in its language from 0, and its share p0 of a
    term that it lacks.  Terms are dealt to all tasks, which compare ``block``
    groups with as many others at a time and return one sum for each pair.
    ``terms`` tells how many terms a sum covers; both groups lack the others.
    The list of groups is broadcast: the result holds a row for each two of
    them, so it is always far larger.
    """
    absent: dict[str, np.ndarray] = {}
    for lang, rows in groups.select("lang", "place", "p0").toPandas().sort_values("place").groupby("lang"):
        absent[lang] = rows["p0"].to_numpy(np.int64)
    shared = shares.sparkSession.sparkContext.broadcast(absent)
    last = groups.groupBy("lang").agg(F.floor(F.max("place") / block).cast("int").alias("last"))
    blocks = shares.join(broadcast_if_small(last), "lang")
    own = F.floor(F.col("place") / block).cast("int")
    dealt = blocks.withColumn("with", F.explode(F.sequence(F.lit(0), "last"))).select(
        "lang", F.least(own, "with").alias("a"), F.greatest(own, "with").alias("b"), "term", "place", "p"
    )
    keys = ["lang", "a", "b", "term"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, sums, terms = None, [], 0

        def results() -> pd.DataFrame:
            lang, a, b = at
            first, second = np.nonzero(np.ones_like(sums[0]))
            parts = [(first + a * block, second + b * block, sums[0].ravel())]
            if a != b:
                parts.append((second + b * block, first + a * block, sums[1].ravel()))
            place, other, value = (np.concatenate(x) for x in zip(*parts))
            return pd.DataFrame({"lang": lang, "place": place, "other": other, "value": value, "terms": terms})

        for frame in whole_terms(frames, keys):
            for key, part in frame.groupby(keys[:3], sort=False):
                absences = [shared.value[key[0]][which * block : (which + 1) * block] for which in key[1:]]
                if key != at:
                    if at:
                        yield results()
                    terms = 0
                    at, sums = key, [np.zeros((len(absences[0]), len(absences[1])), np.int64) for _ in range(2)]
                number = pd.factorize(part["term"])[0]
                terms += int(number[-1]) + 1
                place = part["place"].to_numpy()
                for start in range(0, number[-1] + 1, TERMS):
                    now = (number >= start) & (number < start + TERMS)
                    p = []
                    for which, missing in zip(key[1:], absences):
                        here = now & (place // block == which)
                        matrix = np.tile(missing, (int(number[now][-1]) - start + 1, 1))
                        matrix[number[here] - start, place[here] - which * block] = part["p"].to_numpy()[here]
                        p.append(matrix)
                    for i in range(len(absences[0])):
                        squares = (p[0][:, i : i + 1] - p[1]) ** 2
                        sums[0][i] += (squares // p[1]).sum(axis=0)
                        if key[1] != key[2]:
                            sums[1][i] += (squares // p[0][:, i : i + 1]).sum(axis=0)
        if at:
            yield results()

    parts = dealt.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, "lang string, place int, other int, value long, terms long")
    return parts.where("place <> other").groupBy("lang", "place", "other").agg(F.sum("value").alias("value"), F.sum("terms").alias("terms"))


def whole_terms(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Sorted frames cut anew so that the rows of a key are never parted."""
    held = None
    for frame in frames:
        frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
        last = (frame[keys] == frame[keys].iloc[-1]).all(axis=1) if len(frame) else None
        if last is None or last.all():
            held = frame
            continue
        yield frame[~last]
        held = frame[last]
    if held is not None and len(held):
        yield held


def audit_sources(docs: DataFrame, min_docs: int = 3, top: int = 200, block: int = 256) -> DataFrame:
    """Compare the words of every source with those of its language and of its other sources.

    Terms count that at least ``min_docs`` documents of the language have.
    With p the share of a term in one group and q in another, the divergence is
    the sum of floor((p - q)^2 / q).  Returns lang, source, part, item, value
    and rank.  Part ``pair`` has the divergence from each other source of the
    language (item).  Part ``term`` has the ``top`` terms that make a source
    stand out from its language.  Ties go to the smaller item by bytes.

    Null languages and sources are groups of their own, named ''; repeated
    rows count each; a group without terms still is compared.
    """
    counts = materialize(count_terms(docs))
    kept = materialize(
        counts.where("term is not null").groupBy("lang", "term").agg(F.sum("df").alias("df"), F.sum("n").alias("lang_n"))
        .where(F.col("df") >= min_docs).drop("df")
    )
    present = materialize(counts.where("term is not null").drop("df").join(kept, ["lang", "term"]))
    langs = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_n").alias("lang_total"))
    totals = present.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    known = counts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").select(
        "lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("kept", F.lit(0)).alias("kept"), "lang_total",
        (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("place"),
    )
    groups = materialize(known.withColumn("p0", F.when(F.col("kept") > 0, share(F.lit(0), F.col("total"), F.col("kept")))))
    shares = present.join(broadcast_if_small(groups), ["lang", "source"]).select(
        "lang", "source", "place", "term", share(F.col("n"), F.col("total"), F.col("kept")).alias("p"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("kept")).alias("q"),
    )
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    divergence = lambda p, q: F.call_function("div", (p - q) * (p - q), q)
    terms = (
        shares.where("p > q").select("lang", "source", F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))
        .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top)
    )
    sums = pair_sums(shares.drop("q"), groups.where("kept > 0"), block)
    others = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("other"), F.col("p0").alias("q0"))
    lacked = (F.col("kept") - F.coalesce("terms", F.lit(0))) * divergence(F.col("p0"), F.col("q0"))
    pairs = groups.join(others, "lang").where("place <> other").join(sums, ["lang", "place", "other"], "left").select(
        "lang", "source", "item", (F.coalesce("value", F.lit(0)) + F.coalesce(lacked, F.lit(0))).alias("value")
    ).withColumn("rank", F.row_number().over(by_value))
    columns = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return columns(pairs, "pair").union(columns(terms, "term"))

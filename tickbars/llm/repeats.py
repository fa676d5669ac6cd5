"""Remove passages that an earlier text already holds.

Every string of ``length`` bytes that starts anywhere earlier - in a document
of smaller id, or before in the same one - is removed where it comes again.

Texts are compared through a Burrows-Wheeler transform built column by column,
one symbol per string in each round, with the common prefixes of neighbours
kept up to date.  To make that possible at any scale, only passages that can
repeat are compared, and only with their likes: each window of ``length``
bytes belongs to its smallest hashed group of ``GROUP`` bytes, its anchor, so
equal windows have equal anchors at equal places.  Windows whose anchor occurs
once in the corpus are left out.  The rest are laid in strings around their
anchor, sorted by anchor in Spark's shuffle files, and read in sequence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.common import map_rows, release_shuffles, remove_folder, ship_package
from tickbars.session import materialize, new_folder

GROUP = 32
CHUNK = 1 << 19


def anchors(data: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """Anchors of a text: hash, position, and the first and last window that belong to it.

    A window belongs to the leftmost of its groups with the smallest hash.
    """
    text = np.frombuffer(data, np.uint8)
    for start in range(0, len(text) - length + 1, CHUNK):
        part = text[start : start + CHUNK + length - 1]
        hashes = part.astype(np.uint64) + np.uint64(1)
        reach = 1
        while reach < GROUP:
            hashes = (hashes[:-reach] * np.uint64(0x9E3779B97F4A7C15 + 2 * reach)) ^ (hashes[reach:] + (hashes[reach:] >> np.uint64(29)))
            reach *= 2
        span = length - GROUP + 1
        best = (hashes & np.uint64(~(2 * CHUNK - 1) & (1 << 64) - 1)) | np.arange(len(hashes), dtype=np.uint64)
        reach = 1
        while 2 * reach <= span:
            best = np.minimum(best[:-reach], best[reach:])
            reach *= 2
        if rest := span - reach:
            best = np.minimum(best[:-rest], best[rest:])
        owner = (best & np.uint64(2 * CHUNK - 1)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        last = np.r_[first[1:], len(owner)] - 1
        at = owner[first]
        yield from zip(hashes[at].view(np.int64).tolist(), (at + start).tolist(), (first + start).tolist(), (last + start).tolist())


def repeated_windows(strings: list[bytes], anchor_at: np.ndarray, rank: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of strings that a string of lower rank has at the same place.

    ``anchor_at`` is each string's anchor position; the anchors are aligned.
    Returns string numbers and window starts within the string.  Columns are
    taken from the last to the first.  ``order`` sorts the strings by what
    follows the column, so the column read in that order is the transform's;
    ``common`` holds the shared prefix of each string and its neighbour before.
    """
    n, left = len(strings), length - GROUP
    rows = np.full((n, left + length), 256, np.uint16)  # 256: no symbol here, equal to nothing
    for row, string, at in zip(rows, strings, (left - anchor_at).tolist()):
        row[at : at + len(string)] = np.frombuffer(string, np.uint8)
    columns = np.ascontiguousarray(rows.T)
    del rows
    anchor_at, rank = anchor_at.astype(np.int32), rank.astype(np.int32)
    order, common = np.arange(n, dtype=np.int32), np.zeros(n, np.int16)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for column in range(left + length - 1, -1, -1):
        symbols = columns[column, order]
        by_symbol = np.argsort(symbols, kind="stable")
        between = np.minimum.reduceat(np.append(common[1:], 0), by_symbol)[:-1]
        order, symbols = order[by_symbol], symbols[by_symbol]
        common = np.zeros(n, np.int16)
        common[1:] = np.where((symbols[1:] == symbols[:-1]) & (symbols[1:] < 256), between + 1, 0)
        if column <= left and (common >= length).any():
            starts = np.flatnonzero(common < length)
            lowest = np.repeat(np.minimum.reduceat(rank[order], starts), np.diff(np.r_[starts, n]))
            later = order[rank[order] > lowest]
            found.append((later, column - left + anchor_at[later]))
    if not found:
        return np.array([], np.int32), np.array([], np.int32)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def packed_texts(docs: DataFrame) -> DataFrame:
    """doc (the id, null last), text_key and the compressed UTF-8 text, to keep shuffles small."""

    def rows(source: Iterable[tuple]) -> Iterator[tuple]:
        press = zstandard.ZstdCompressor(level=5)
        for doc, text in source:
            data = (text or "").encode()
            yield doc, xxhash.xxh64_intdigest(data) - (1 << 63), press.compress(data)

    return map_rows(docs, ["doc", "text"], rows, "doc long, text_key long, packed binary", 500)


def text_prints(docs: DataFrame, length: int) -> DataFrame:
    """Size, digest and distinct anchors of every text; ``twice`` are those the text itself repeats."""

    def rows(source: Iterable[tuple]) -> Iterator[tuple]:
        for doc, text in source:
            data = (text or "").encode()
            hashes = np.array([a[0] for a in anchors(data, length)], np.int64)
            unique, counts = np.unique(hashes, return_counts=True)
            yield (
                doc, xxhash.xxh64_intdigest(data) - (1 << 63), len(data), hashlib.sha256(data).hexdigest(),
                unique[counts == 1], unique[counts > 1],
            )

    return map_rows(
        docs, ["doc", "text"], rows,
        "doc long, text_key long, n_bytes long, sha256 string, once array<long>, twice array<long>", 500,
    )


def anchored_strings(docs: DataFrame, shared: DataFrame, length: int) -> DataFrame:
    """The strings around every occurrence of a shared anchor, with their place.

    ``shared`` lists the shared anchors of each document (doc, hashes).
    A string that its text has held before comes without its bytes.
    """

    def rows(source: Iterable[tuple]) -> Iterator[tuple]:
        unpack = zstandard.ZstdDecompressor()
        for doc, text_key, packed, hashes in source:
            data, wanted, seen = unpack.decompress(packed), set(hashes), set()
            for anchor, at, first, last in anchors(data, length):
                if anchor in wanted:
                    string = data[first : last + length]
                    name = xxhash.xxh3_128_digest(string, at - first)
                    yield doc, text_key, first, last + length, anchor, at - first, name, None if name in seen else string
                    seen.add(name)

    return map_rows(
        packed_texts(docs).join(shared, "doc"), ["doc", "text_key", "packed", "hashes"], rows,
        "doc long, text_key long, start long, end long, anchor long, anchor_at int, name binary, string binary",
    )


def spans_by_transform(strings: DataFrame, length: int, block: int = 30_000) -> DataFrame:
    """Repeated spans (doc, text_key, start, end) of distinct strings, each at its first place.

    Strings are dealt out by anchor and come sorted, so a task holds one block
    of whole anchors at a time.
    """
    ship_package(strings.sparkSession.sparkContext)

    def spans(frame: pd.DataFrame) -> pd.DataFrame:
        place = ["doc", "text_key", "start"]
        frame = frame.drop_duplicates(place).sort_values(place, ignore_index=True)
        which, at = repeated_windows(frame["string"].to_list(), frame["anchor_at"].to_numpy(), np.arange(len(frame)), length)
        begins = frame["start"].to_numpy()[which] + at
        order = np.lexsort((begins, which))
        which, begins = which[order], begins[order]
        opens = np.flatnonzero(np.r_[True, (which[1:] != which[:-1]) | (begins[1:] != begins[:-1] + 1)][: len(which)])
        closes = np.r_[opens[1:], len(which)][: len(opens)] - 1
        found = frame.loc[which[opens], ["doc", "text_key"]]
        return found.assign(start=begins[opens], end=begins[closes] + length)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            held.append(frame)
            if sum(map(len, held)) >= block:
                both = pd.concat(held, ignore_index=True)
                unfinished = both["anchor"] == both["anchor"].iloc[-1]
                if not unfinished.all():
                    yield spans(both[~unfinished])
                held = [both[unfinished]]
        if held:
            yield spans(pd.concat(held, ignore_index=True))

    return strings.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
        run, "doc long, text_key long, start long, end long"
    )


def spans_by_window(strings: DataFrame, length: int) -> DataFrame:
    """As :func:`spans_by_transform`, for anchors with more strings than one task should hold.

    Each window is a row of its own, and the first place of equal ones is an
    aggregate, so that no group is gathered.
    """
    windows = strings.select(
        "doc", "text_key", "start", "string", F.explode(F.sequence(F.lit(0), F.length("string") - length)).alias("at")
    ).select(
        "doc", "text_key", (F.col("start") + F.col("at")).alias("start"),
        F.md5(F.substring("string", F.col("at") + 1, F.lit(length))).alias("window"),
    )
    place = F.struct("doc", "text_key", "start")
    firsts = windows.groupBy("window").agg(F.min(place).alias("first"))
    return windows.join(firsts, "window").where(place != F.col("first")).select(
        "doc", "text_key", "start", (F.col("start") + length).alias("end")
    )


def shared_anchors(prints: DataFrame) -> DataFrame:
    """The anchors of each document (doc, hashes) that it repeats or that another one has."""
    hashes = prints.select("doc", F.explode(F.concat("once", "twice")).alias("hash"))
    shared = hashes.groupBy("hash").count().where("count > 1").select("hash").union(
        prints.select(F.explode("twice").alias("hash"))
    ).distinct()
    return hashes.join(shared, "hash").groupBy("doc").agg(F.collect_list("hash").alias("hashes"))


def merged_by_text(spans: DataFrame) -> DataFrame:
    """Each text's spans as one list of edges (start, end, start, ...) without overlaps."""

    def rows(source: Iterable[tuple]) -> Iterator[tuple]:
        for doc, text_key, found in source:
            yield doc, text_key, [edge for span in merge_spans((s["start"], s["end"]) for s in found) for edge in span]

    gathered = spans.groupBy("doc", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return map_rows(gathered, ["doc", "text_key", "spans"], rows, "doc long, text_key long, edges array<long>", 500)


def repeated_spans(docs: DataFrame, shared: DataFrame, length: int, crowd: int) -> DataFrame:
    """What to remove from texts that are not whole copies: doc, text_key, edges.

    The steps are stored in a folder of their own, which is removed in the end.
    """
    spark: SparkSession = docs.sparkSession
    folder = new_folder(spark, "anchored-strings")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        release_shuffles(spark)
        return spark.read.parquet(f"{folder}/{name}")

    strings = stored(anchored_strings(docs, shared, length), "strings")
    place = ["doc", "text_key", "start"]
    firsts = stored(
        strings.groupBy("name", "anchor").agg(F.min(F.struct(*place)).alias("first")).select("name", "anchor", "first.*"), "firsts"
    )
    copied = stored(strings.select("name", *place, "end").join(
        firsts.select("name", *[F.col(c).alias(f"first_{c}") for c in place]), "name"
    ).where("doc <> first_doc or text_key <> first_text_key or start <> first_start").select(*place, "end"), "copied")
    rivals = firsts.groupBy("anchor").agg(F.count("*").alias("rivals")).where("rivals > 1")
    compared = stored(
        strings.select(*place, "anchor_at", "string").join(firsts.join(rivals, "anchor").drop("name"), place), "compared"
    )
    found = materialize(merged_by_text(
        copied.union(spans_by_transform(compared.where(F.col("rivals") <= crowd).drop("rivals"), length))
        .union(spans_by_window(compared.where(F.col("rivals") > crowd), length))
    ))
    remove_folder(spark, folder)
    release_shuffles(spark)
    return found


def remove_repeats(docs: DataFrame, length: int = 100, crowd: int = 5000) -> DataFrame:
    """Cut repeated passages out of every document.

    Returns doc_id, text_sha256 (of the whole text), n_bytes, n_removed, n_spans (removed runs), kept_sha256 (of
    the remaining bytes) and kept (those bytes as text, with characters that a
    cut has split left out; null where nothing was removed).  A null text
    counts as empty.  Rows that repeat both id and text count as one document,
    and each gets its result; a null id comes after all others.
    """
    last = F.lit((1 << 63) - 1)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), last).alias("doc"), "text")
    prints = materialize(text_prints(docs, length))
    sizes = prints.select("doc", "text_key", "n_bytes", "sha256")
    firsts = sizes.groupBy("sha256").agg(F.min("doc").alias("first"))
    sized = materialize(sizes.join(firsts, "sha256").withColumn("copy", (F.col("doc") > F.col("first")) & (F.col("n_bytes") >= length)))
    fresh = sized.where("not copy").select("doc", "text_key").distinct()
    shared = materialize(shared_anchors(prints.join(fresh, ["doc", "text_key"])))
    del prints, sizes, firsts
    release_shuffles(docs.sparkSession)
    spans = repeated_spans(docs, shared, length, crowd)

    def rows(source: Iterable[tuple]) -> Iterator[tuple]:
        unpack = zstandard.ZstdDecompressor()
        for doc, text_key, packed, edges in source:
            data = unpack.decompress(packed)
            kept = b"".join(data[a:b] for a, b in zip([0, *edges[1::2]], [*edges[::2], len(data)]))
            yield doc, text_key, len(data) - len(kept), len(edges) // 2, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")

    cut = map_rows(
        packed_texts(docs).join(spans, ["doc", "text_key"]).dropDuplicates(["doc", "text_key"]),
        ["doc", "text_key", "packed", "edges"], rows,
        "doc long, text_key long, n_removed long, n_spans long, kept_sha256 string, kept string", 200,
    )
    return sized.join(cut, ["doc", "text_key"], "left").select(
        F.nullif("doc", last).alias("doc_id"),
        F.col("sha256").alias("text_sha256"),
        "n_bytes",
        F.when(F.col("copy"), F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("copy"), 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(F.col("copy"), hashlib.sha256().hexdigest()).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"),
        F.when(F.col("copy"), "").otherwise(F.col("kept")).alias("kept"),
    )

"""Near-duplicate documents by SimHash, found with covering locality-sensitive hashing.

A document's 64-bit fingerprint takes each bit by majority over the hashes of
its word shingles.  To find all pairs within ``radius`` differing bits, the
bit positions are dealt to 2^(radius+1) - 1 groups, numbered from 1.  Table v
keeps the groups g for which g AND v has an odd number of set bits.  Any
``radius`` groups leave some table that keeps none of them, so every pair
within the radius has equal keys in at least one table: no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.common import fields, map_rows
from tickbars.llm.components import connected_components
from tickbars.session import materialize

BITS = 64


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # on bytes, only A-Z and ASCII white space count
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, carry: Sequence[str] = ()) -> DataFrame:
    """doc_id, fingerprint (long) and the columns ``carry`` of every document; a null text counts as empty."""

    def rows(source: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text, *carried in source:
            yield doc_id, fingerprint(text, shingle_words), *carried

    return map_rows(docs, ["doc_id", "text", *carry], rows, "doc_id long, fingerprint long" + fields(docs, carry))


def covering_masks(radius: int) -> list[int]:
    """Bit masks, one for each table, of which one spares any ``radius`` bit positions."""
    groups = (2 << radius) - 1
    return [
        sum(1 << bit for bit in range(BITS) if (bit % groups + 1 & table).bit_count() % 2)
        for table in range(1, groups + 1)
    ]


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits (1 or 2).

    Only fingerprints that share a key with another in some table go on.  In
    place of comparing all pairs of a crowded key, each is then filed under
    itself and its 64 one-bit neighbours: two fingerprints lie within two bits
    exactly if they meet there.  Such a meeting point has at most 65 members, whatever
    the data, and each is linked to the smallest.
    """
    if radius not in (1, 2):
        raise ValueError("radius must be 1 or 2")
    keyed = prints.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(signed(mask))) for mask in covering_masks(radius)
    ])).alias("table", "key"))
    shared = keyed.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    close = keyed.join(shared, ["table", "key"]).select("fingerprint").distinct()
    flips = [F.lit(signed(1 << bit)) for bit in range(BITS)]
    meeting = close.select("fingerprint", F.explode(F.array(
        F.col("fingerprint"), *[F.col("fingerprint").bitwiseXOR(flip) for flip in flips]
    )).alias("point"))
    if radius == 1:  # one of the two must be the meeting point itself
        meeting = meeting.withColumn("own", F.col("fingerprint") == F.col("point"))
        members = meeting.groupBy("point").agg(F.collect_list("fingerprint").alias("near"), F.max("own").alias("own")).where("own")
    else:
        members = meeting.groupBy("point").agg(F.collect_list("fingerprint").alias("near"))
    members = members.where(F.size("near") > 1)
    return members.select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a != b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2, carry: Sequence[str] = ()) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates.

    Returns doc_id, fingerprint (16 lower-case hexadecimal digits),
    component_id, the smallest doc_id that links of at most ``radius``
    differing bits lead to, root, which differs between groups even where
    they share that id, and the columns of ``docs`` that ``carry`` names.  Texts without words have fingerprint zero and are
    linked like others.  Repeated rows fall into one group; rows whose doc_id
    is null stay, and count for a group's id only if it has no other.
    """
    prints = materialize(fingerprints(docs, shingle_words, carry))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = connected_components(near_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = materialize(rooted.join(firsts, "root").select("fingerprint", "component_id", "root"))
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id", "root", *carry
    )

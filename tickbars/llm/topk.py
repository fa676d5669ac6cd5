"""Exact top-k search by inner product over a bit-sliced index.

The index holds quantised vectors in blocks.  In a block, bit b of component j
of all vectors is one bitmap, a slice.  A query's scores for the whole block
are sums of slices, added with carry-save adders on bitmaps, so they come out
bit-sliced too.  The best rows are then selected from the most significant
score slice downwards; rows that tie at the boundary are told apart by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.common import ship_package

BLOCK_VALUES = 1 << 22  # components in a block of the index, 32 MB
QUERY_VALUES = 1 << 12  # and in a block of queries
BLOCK_COLUMNS = ("size", "width", "ids", "components")
SPREAD = 16  # tasks that share the queries of one index block


def slices_of(values: np.ndarray) -> np.ndarray:
    """Bitmaps of the non-negative integers ``values``, least significant bit first."""
    bits = max(1, int(values.max(initial=0)).bit_length())
    padded = np.zeros(-(-len(values) // 64) * 64, np.int64)
    padded[: len(values)] = values
    return np.stack([np.packbits(padded >> b & 1, bitorder="little").view(np.uint64) for b in range(bits)])


def sliced_scores(slices: list[np.ndarray], query: np.ndarray, low: np.ndarray) -> tuple[list[np.ndarray], int]:
    """Score slices of all rows, least significant first, and the constant to add to each score.

    ``slices`` holds, for each component, the slices of value - ``low``.  A
    negative factor multiplies the complement, which keeps all terms positive.
    """
    terms: list[list[np.ndarray]] = [[]]
    constant = 0
    for component, factor, least in zip(slices, query.tolist(), low.tolist()):
        constant += factor * least
        if factor < 0:
            constant += factor * ((1 << len(component)) - 1)
            component = ~component
        for shift in range(abs(factor).bit_length()):
            if abs(factor) >> shift & 1:
                while len(terms) < shift + len(component):
                    terms.append([])
                for bit, bitmap in enumerate(component):
                    terms[shift + bit].append(bitmap)
    scores = []
    for weight, same in enumerate(terms):  # terms grows while carries are left
        while len(same) > 1:
            a, b, c = same.pop(), same.pop(), same.pop() if same else None
            differ = a ^ b
            if weight + 1 == len(terms):
                terms.append([])
            if c is None:
                terms[weight + 1].append(a & b)
                same.append(differ)
            else:
                terms[weight + 1].append((a & b) | (differ & c))
                same.insert(0, differ ^ c)
        scores.append(same[0] if same else np.zeros_like(slices[0][0]))
    return scores, constant


def best_rows(scores: list[np.ndarray], allowed: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores among ``allowed`` rows, ties to the lower position."""
    sure, open_rows = np.zeros_like(allowed), allowed
    for bitmap in reversed(scores):
        ahead = open_rows & bitmap
        n = int(np.bitwise_count(sure).sum() + np.bitwise_count(ahead).sum())
        if n >= k:
            open_rows = ahead
        else:
            sure, open_rows = sure | ahead, open_rows & ~bitmap
    rows = [np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little")) for x in (sure, open_rows)]
    return np.concatenate([rows[0], rows[1][: max(k - len(rows[0]), 0)]])


def integer_blocks(vectors: DataFrame, most: int, scale: int) -> DataFrame:
    """Vectors of one dimension in blocks of about ``most`` components: ids and floor(scale * x), as binary columns."""
    ship_package(vectors.sparkSession.sparkContext)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[int, np.ndarray]]] = {}

        def block(size: int) -> pa.RecordBatch:
            found = sorted(held.pop(size), key=lambda r: r[0])
            values = np.floor(scale * np.stack([v for _, v in found])).astype("<i8")
            ids = np.array([i for i, _ in found], "<i8")
            width = next(w for w in ("<i2", "<i4", "<i8") if w == "<i8" or np.abs(values).max() <= np.iinfo(w).max)
            return pa.RecordBatch.from_pydict({
                "size": pa.array([size], pa.int32()), "width": [width], "ids": [ids.tobytes()], "components": [values.astype(width).tobytes()]
            })

        for batch in batches:
            for key, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                value = np.array(vector.values.to_numpy(zero_copy_only=False), float)
                held.setdefault(len(value), []).append((key, value))
                if len(held[len(value)]) * len(value) >= most:
                    yield block(len(value))
        for size in list(held):
            yield block(size)

    return vectors.mapInArrow(run, "size int, width string, ids binary, components binary")


class IndexBlock:
    """The bit slices of one block of vectors."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values, self.low = ids, values, values.min(axis=0)
        self.slices = [slices_of(column) for column in (values - self.low).T]
        self.real = slices_of(np.ones(len(ids), np.int64))[0]

    def best(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int, int]]:
        """The k best rows other than the query itself: query_id, vec_id, score."""
        scores, _ = sliced_scores(self.slices, query, self.low)
        allowed = self.real & ~slices_of((self.ids == query_id).astype(np.int64))[0]
        rows = best_rows(scores, allowed, k)
        return list(zip([query_id] * len(rows), self.ids[rows].tolist(), (self.values[rows] @ query).tolist()))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The k best other rows for each query row, by integer inner product.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries.
    Components become floor(scale * x).  Returns query_id, rank (from 1),
    vec_id and score; ties go to the smaller vec_id.  Vectors that are null or
    empty, or hold null or non-finite components, take no part, nor do rows
    without an id, and only vectors of equal dimension are compared.  A
    repeated query id counts once.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite
    )
    queries = usable.where(is_query).dropDuplicates(["vec_id"])
    n_blocks = -(-(usable.agg(F.sum(F.size("embedding"))).first()[0] or 0) // BLOCK_VALUES) or 1
    index = integer_blocks(usable.repartition(n_blocks), 2 * BLOCK_VALUES, scale).withColumn("place", F.spark_partition_id())
    # Each part of the index goes to SPREAD tasks, and every query block to one of them.  So the
    # index is moved SPREAD times whatever the number of queries, and no task gets all pairs.
    copies = index.select(F.lit(False).alias("asks"), "place", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"), *BLOCK_COLUMNS)
    asked = integer_blocks(queries, QUERY_VALUES, scale).select(
        F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("place"),
        F.pmod(F.xxhash64("ids"), F.lit(SPREAD)).cast("int").alias("part"), *BLOCK_COLUMNS,
    )
    meeting = copies.union(asked).repartition(min(n_blocks * SPREAD, 10_000), "place", "part").sortWithinPartitions("place", "part", "asks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, blocks = None, {}  # by dimension; a place's index blocks come before its queries
        for batch in batches:
            for i in range(batch.num_rows):
                asks, place, part, size, width, ids, components = (column[i].as_py() for column in batch.columns)
                if (place, part) != at:
                    at, blocks = (place, part), {}
                ids, values = np.frombuffer(ids, "<i8"), np.frombuffer(components, width).reshape(-1, size).astype("<i8")
                if not asks:
                    blocks.setdefault(size, []).append(IndexBlock(ids, values))
                    continue
                found = [row for block in blocks.get(size, []) for query_id, query in zip(ids.tolist(), values) for row in block.best(query_id, query, k)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        meeting.mapInArrow(search, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )

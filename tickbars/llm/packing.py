"""Pack tokenised documents into training sequences of fixed length.

Only the histogram of piece lengths decides the packing, so its cost does not
grow with the number of documents.  Patterns of one to three pieces that fill
a sequence exactly are enumerated, non-negative least squares fits how often
to repeat each one to match the histogram, and the counts are rounded down.
What is left over is packed best-fit, longest pieces first.  The outcome is a
short list of runs: so many pieces of a length go to consecutive sequences at
one offset.  Pieces sorted by length then look their place up by position.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.byte_bpe import ByteBPE, in_blocks
from tickbars.llm.common import map_rows, read_bytes
from tickbars.operators.ordering import number_rows
from tickbars.session import materialize


class JsonBPE:
    """Encodes texts by a byte-level BPE vocabulary in the ``tokenizers`` JSON format."""

    def __init__(self, content: bytes):
        described = json.loads(content)
        # The format writes each byte as one character: itself where it prints, else the next from 256 on.
        printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in printed]
        byte_of = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(hidden)}
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        vocabulary = described["model"]["vocab"]
        self.bpe = ByteBPE({bytes(byte_of[c] for c in t): i for t, i in vocabulary.items() if t not in self.special})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; special tokens written out in a text become their ids."""
        parts: list[list[str | int]] = []
        for text in texts:
            split: list[str | int] = [text]
            for token, number in self.special.items():
                if token in text:
                    split = [x for part in split for x in ([part] if isinstance(part, int) else
                             [y for piece in part.split(token) for y in (number, piece)][1:])]
            parts.append(split)
        encoded = self.bpe.encode([p for split in parts for p in split if isinstance(p, str)])
        return [
            np.concatenate([np.array([p], "<u4") if isinstance(p, int) else next(encoded)[0] for p in split])
            for split in parts
        ]


@lru_cache(maxsize=2)
def json_bpe(content: bytes) -> JsonBPE:
    return JsonBPE(content)


def cut(tokens: int, length: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces; only the first may be shorter than ``length``."""
    first = tokens % length or length
    return [(0, first), *((start, length) for start in range(first, tokens, length))]


def pack_ids(ids: np.ndarray, press: zstandard.ZstdCompressor) -> bytes:
    """Token ids compressed byte plane by byte plane, as the upper bytes are mostly alike."""
    return press.compress(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unpack_ids(packed: bytes, unpack: zstandard.ZstdDecompressor) -> np.ndarray:
    """The token ids that :func:`pack_ids` has compressed."""
    planes = np.frombuffer(unpack.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


def token_pieces(docs: DataFrame, vocabulary_path: str, length: int = 2048, end_id: int = 0, with_ids: bool = True) -> DataFrame:
    """Tokenise every document, close it with ``end_id`` and cut it into pieces.

    Returns doc_id, piece (from 0), start (the document's tokens before it),
    length, ids_crc32 (of the ids as little-endian unsigned 32-bit integers)
    and, unless ``with_ids`` is off, packed_ids (those integers compressed, to
    keep shuffles small; :func:`unpack_ids` reads them).  A null text counts
    as empty: one piece that holds the end token alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_bytes(vocabulary_path))

    def rows(source: Iterable[tuple]) -> Iterator[tuple]:
        bpe = json_bpe(shared.value)
        press = zstandard.ZstdCompressor(level=3)
        for block in in_blocks(source):
            for (doc_id, _), ids in zip(block, bpe.encode([t or "" for _, t in block])):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for piece, (start, size) in enumerate(cut(len(ids), length)):
                    part = ids[start : start + size]
                    yield doc_id, piece, start, size, zlib.crc32(part.tobytes()), *([pack_ids(part, press)] if with_ids else [])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", packed_ids binary" * with_ids
    return map_rows(docs, ["doc_id", "text"], rows, schema)


def exact_patterns(length: int, shares: int = 8) -> list[tuple[int, ...]]:
    """Combinations of at most three lengths that fill a sequence exactly.

    All pairs are listed; for triples, the rest beside the longest part is
    split at ``shares`` even steps, which keeps their number in proportion to
    ``length``.
    """
    found = {(length,)} | {(a, length - a) for a in range((length + 1) // 2, length)}
    for a in range(-(-length // 3), length - 1):
        rest = length - a
        for share in range(1, shares + 1):
            c = max(1, rest * share // (2 * shares))
            if rest - c <= a:
                found.add((a, rest - c, c))
    return sorted(found)


def fit_repeats(patterns: list[tuple[int, ...]], histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """How often to use each pattern: non-negative least squares by accelerated projected gradients."""
    width = max(map(len, patterns))
    at = np.array([p + (0,) * (width - len(p)) for p in patterns])  # length 0 pads and is ignored
    target = histogram.astype(float)
    target[0] = 0

    def total(x: np.ndarray) -> np.ndarray:
        made = np.bincount(at.ravel(), np.repeat(x, width), len(target))
        made[0] = 0
        return made

    uses = np.bincount(at.ravel(), minlength=len(target))
    uses[0] = 0
    bound = float(width * uses.max())  # no eigenvalue of the normal matrix exceeds it
    x = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(steps):
        moved = np.maximum(ahead - (total(ahead) - target)[at].sum(axis=1) / bound, 0)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = moved + (pace - 1) / faster * (moved - x)
        x, pace = moved, faster
    return x


def plan_runs(histogram: np.ndarray) -> pd.DataFrame:
    """Place all pieces of a length histogram (index: length) into sequences.

    Returns runs: ``n`` pieces of ``length`` that go to the sequences from
    ``sequence`` on, one each, at ``offset``.  The number of runs depends on
    the sequence length, not on the number of pieces.
    """
    length = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    runs: list[tuple[int, int, int, int]] = []
    used = 0

    def place(pattern: Iterable[int], n: int, sequence: int, offset: int) -> None:
        for size in pattern:
            runs.append((size, n, sequence, offset))
            left[size] -= n
            offset += size

    patterns = [p for p in exact_patterns(length) if all(left[size] for size in p)]
    repeats = np.floor(fit_repeats(patterns, left)).astype(int).tolist() if patterns else []
    for pattern, n in zip(patterns, repeats):
        if n := min([n, *(int(left[size]) // k for size, k in Counter(pattern).items())]):
            place(pattern, n, used, 0)
            used += n

    spaces: dict[int, list[tuple[int, int]]] = {}  # by free tokens: first sequence and how many
    levels: list[int] = []

    def leave(free: int, sequence: int, n: int) -> None:
        if free and n:
            if free not in spaces:
                insort(levels, free)
            spaces.setdefault(free, []).append((sequence, n))

    for size in range(length, 0, -1):
        while left[size]:
            level = bisect_left(levels, size)
            if level < len(levels):
                free = levels[level]
                sequence, n = spaces[free].pop()
                if not spaces[free]:
                    del spaces[free], levels[level]
            else:
                free, sequence, n = length, used, -(-int(left[size]) // (length // size))
                used += n
            each = min(free // size, int(left[size]))
            full = min(n, int(left[size]) // each)
            place([size] * each, full, sequence, length - free)
            leave(free - each * size, sequence, full)
            rest = int(left[size]) if full < n else 0  # fewer than ``each`` remain for the next sequence
            if rest:
                place([size] * rest, 1, sequence + full, length - free)
                leave(free - rest * size, sequence + full, 1)
            leave(free, sequence + full + bool(rest), n - full - bool(rest))
    return pd.DataFrame(runs, columns=["length", "n", "sequence", "offset"])


def pack(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Give every piece its sequence and its offset there.

    ``pieces`` has doc_id, piece and length (at most ``length``).  All its
    columns stay, but packed_ids, which becomes ids, the tokens themselves;
    sequence_id and offset (long) are added.  Offsets have no gaps and start at
    0.  Many pieces of one length, such as copies, are spread over tasks like
    any others.
    """
    histogram = np.zeros(length + 1, np.int64)
    for size, n in pieces.groupBy("length").count().collect():  # at most ``length`` rows
        histogram[size] = n
    runs = plan_runs(histogram).sort_values("length", kind="stable")
    begins = (runs["n"].cumsum() - runs["n"]).tolist()
    shared = pieces.sparkSession.sparkContext.broadcast((begins, runs["sequence"].tolist(), runs["offset"].tolist()))
    numbered = number_rows(pieces, [F.col("length"), F.col("doc_id"), F.col("piece")], "position")
    places = [c for c in pieces.columns if c != "packed_ids"]
    packed = ["packed_ids"] if "packed_ids" in pieces.columns else []

    def look_up(source: Iterable[tuple]) -> Iterator[tuple]:
        begins, sequences, offsets = shared.value
        unpack = zstandard.ZstdDecompressor()
        for position, *row in source:
            run = bisect_right(begins, position - 1) - 1
            ids = [unpack_ids(row.pop(), unpack)] if packed else []
            yield *row, sequences[run] + position - 1 - begins[run], offsets[run], *ids

    schema = ", ".join(f"`{c}` {pieces.schema[c].dataType.simpleString()}" for c in places)
    schema += ", sequence_id long, offset long" + ", ids array<int>" * len(packed)
    return map_rows(numbered, ["position", *places, *packed], look_up, schema, 500 if packed else 10_000)


def pack_documents(docs: DataFrame, vocabulary_path: str, length: int = 2048, with_ids: bool = True) -> DataFrame:
    """Tokenise and pack all documents; one row per piece.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset and,
    unless ``with_ids`` is off, ids: the piece's tokens.  A sequence is the ids
    of its rows in the order of their offsets.  Repeated rows are packed each.
    """
    return pack(materialize(token_pieces(docs, vocabulary_path, length, with_ids=with_ids)), length)

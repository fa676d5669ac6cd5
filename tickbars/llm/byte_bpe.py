"""Byte-level BPE: encode texts to token ids and decode them again.

Texts are split into pre-tokens without a regular expression.  Every code
point has a class, every class is a transition function over a few scanner
states, and composing functions is associative.  So the scanner's state after
each character comes from a blocked prefix scan over a whole batch of texts,
in a few hundred array operations.  States of neighbouring characters then
tell where pre-tokens start.  Each distinct pre-token is merged once per
worker and kept in a bounded cache.

The split is that of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
"""

from __future__ import annotations

import base64
import hashlib
import sys
from array import array
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame

from tickbars.llm.common import Memo, map_rows, read_bytes

# Scanner states: what the characters read so far end with.
START, LETTERS, DIGITS, OTHERS, WHITE, SPACE, QUOTE, QUOTE_RV, QUOTE_L, ENDED = range(10)
# What a state means for a boundary: 0 nothing yet, 1 letters, 2 digits,
# 3 other signs, 4 white space, 5 a plain space (may lead the next pre-token).
KIND = np.array([0, 1, 2, 3, 4, 5, 3, 1, 1, 1], np.uint8)
# Classes of code points; the last five are letters that can end a contraction.
OTHER, DIGIT, WHITE_SPACE, PLAIN_SPACE, APOSTROPHE, LETTER, STMD, RV, E, L = range(10)


@cache
def code_point_classes() -> np.ndarray:
    """The class of every code point, by the Unicode properties of the tokenizer library."""
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    characters = "".join(chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)
    single_bytes = {bytes([i]): i for i in range(256)}
    for members, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", DIGIT), (r"\s+", WHITE_SPACE)):
        matcher = tiktoken.Encoding("members", pat_str=members, mergeable_ranks=single_bytes, special_tokens={})
        found = bytes(matcher.encode_ordinary(characters)).decode()
        table[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    table[ord(" ")], table[ord("'")] = PLAIN_SPACE, APOSTROPHE
    for letters, kind in (("stmd", STMD), ("rv", RV), ("e", E), ("l", L)):
        table[[ord(x) for x in letters]] = kind
    return table


def step(state: int, kind: int) -> int:
    """The scanner's state after it reads a character of class ``kind``."""
    plain = {OTHER: OTHERS, DIGIT: DIGITS, WHITE_SPACE: WHITE, PLAIN_SPACE: SPACE}
    if kind in plain:
        return plain[kind]
    if kind == APOSTROPHE:  # opens a pre-token unless it continues one or follows a plain space
        return OTHERS if state in (OTHERS, SPACE, QUOTE) else QUOTE
    contraction = {(QUOTE, STMD): ENDED, (QUOTE, RV): QUOTE_RV, (QUOTE, L): QUOTE_L, (QUOTE_RV, E): ENDED, (QUOTE_L, L): ENDED}
    return contraction.get((state, kind), LETTERS)


@cache
def transition_monoid() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that class functions compose to.

    Returns the functions (one row of resulting states each, the identity
    last), the composition table (first, then second), and for each class its
    function's number, followed by those for a class that opens a text.
    """
    reads = [tuple(step(s, c) for s in range(10)) for c in range(10)]
    opens = [tuple(step(START, c) for _ in range(10)) for c in range(10)]
    known = list(dict.fromkeys([*reads, *opens]))
    seen = set(known)
    for first in known:
        for second in [*reads, *opens]:
            both = tuple(second[s] for s in first)
            if both not in seen:
                seen.add(both)
                known.append(both)
    known.append(tuple(range(10)))
    number = {f: i for i, f in enumerate(known)}
    functions = np.array(known, np.uint8)
    table = np.array([[number[tuple(b[s] for s in a)] for b in known] for a in known], np.uint8)
    return functions, table, np.array([number[f] for f in [*reads, *opens]], np.uint8)


def scan_states(classes: np.ndarray, opens: np.ndarray, width: int = 4096) -> np.ndarray:
    """The scanner's state after each character; ``opens`` marks first characters of texts."""
    functions, compose, of_class = transition_monoid()
    n = len(classes)
    depth = -(-n // width)
    flat = np.full(width * depth, len(functions) - 1, np.uint8)
    flat[:n] = of_class[classes + np.uint8(10) * opens]
    lanes = np.ascontiguousarray(flat.reshape(width, depth).T)
    for i in range(1, depth):
        lanes[i] = compose[lanes[i - 1], lanes[i]]
    total = lanes[-1].copy()
    reach = 1
    while reach < width:
        total[reach:] = compose[total[:-reach], total[reach:]]
        reach *= 2
    entering = np.zeros(width, np.uint8)
    entering[1:] = functions[total[:-1], START]
    return functions[lanes, entering].T.reshape(-1)[:n]


def pre_token_starts(points: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Marks the characters that start a pre-token in texts laid end to end."""
    states = scan_states(code_point_classes()[points], opens)
    kind = KIND[states]
    before = np.zeros_like(states)
    before[1:] = states[:-1]
    before[opens] = START
    kind_before = KIND[before]
    word_follows = np.zeros(len(kind), bool)
    word_follows[:-1] = (kind[1:] < 4) & ~opens[1:]
    starts = np.where(
        kind < 4,
        ((kind != kind_before) & (kind_before != 5)) | (before == ENDED),
        (kind_before < 4) | word_follows,
    )
    ended = np.flatnonzero(states == ENDED)
    starts[ended - (before[ended] != QUOTE)] = False
    return starts


def split_texts(texts: list[str]) -> list[list[bytes]]:
    """Each text's pre-tokens as UTF-8 slices."""
    sizes = np.array([len(t) for t in texts])
    joined = "".join(texts)
    if not joined:
        return [[] for _ in texts]
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    firsts = np.cumsum(sizes) - sizes
    opens = np.zeros(len(points), bool)
    opens[firsts[sizes > 0]] = True
    starts = np.flatnonzero(pre_token_starts(points, opens))
    data = joined.encode()
    if len(data) == len(points):
        at = starts
    else:
        widths = 1 + (points > 0x7F).astype(np.uint8) + (points > 0x7FF) + (points > 0xFFFF)
        at = (np.cumsum(widths, dtype=np.int64) - widths)[starts]
    edges = [*at.tolist(), len(data)]
    pieces = [data[a:b] for a, b in zip(edges, edges[1:])]
    cuts = np.searchsorted(starts, [*firsts, len(points)]).tolist()
    return [pieces[a:b] for a, b in zip(cuts, cuts[1:])]


class ByteBPE:
    """Encoder and decoder of one vocabulary of byte-string ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        # The pattern takes a pre-token whole, so the library only merges its pairs.
        merger = tiktoken.Encoding("merge", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.merged = Memo(lambda piece: array("I", merger.encode_ordinary(piece.decode())).tobytes())
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.length_of = np.zeros(max(ranks.values()) + 1, np.int64)
        self.length_of[list(self.bytes_of)] = [len(t) for t in self.bytes_of.values()]

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each text's token ids and the byte offset at which each token starts."""
        for pieces in split_texts(texts):
            ids = np.frombuffer(b"".join(map(self.merged.__getitem__, pieces)), "<u4")
            lengths = self.length_of[ids]
            yield ids, np.cumsum(lengths) - lengths

    def decode(self, ids: np.ndarray, offsets: np.ndarray, start: int = 0, stop: int | None = None) -> bytes:
        """The text's bytes from ``start`` to ``stop``; offsets find the tokens that hold them."""
        first = max(int(np.searchsorted(offsets, start, "right")) - 1, 0)
        last = len(ids) if stop is None else int(np.searchsorted(offsets, stop))
        if first >= last:
            return b""
        found = b"".join(map(self.bytes_of.__getitem__, ids[first:last].tolist()))
        skip = start - int(offsets[first])
        return found[skip : None if stop is None else skip + stop - start]


@lru_cache(maxsize=2)
def bpe_of(ranks_file: bytes) -> ByteBPE:
    """The encoder of a rank file's content, kept by each worker with its cache."""
    lines = (line.split() for line in ranks_file.splitlines() if line)
    return ByteBPE({base64.b64decode(token): int(rank) for token, rank in lines})


def in_blocks(rows: Iterable[tuple], characters: int = 1_000_000) -> Iterator[list[tuple]]:
    """Rows (id, text) in blocks of about so many characters."""
    block, size = [], 0
    for row in rows:
        block.append(row)
        size += len(row[1] or "")
        if size >= characters:
            yield block
            block, size = [], 0
    if block:
        yield block


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids and byte offsets of every document.

    Returns doc_id, ids and offsets (where each token's bytes start in the
    text's UTF-8 form).  A null text counts as empty and gives empty arrays;
    repeated rows are encoded each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_bytes(ranks_path))

    def rows(source: Iterable[tuple]) -> Iterator[tuple]:
        bpe = bpe_of(shared.value)
        for block in in_blocks(source):
            for (key, _), (ids, offsets) in zip(block, bpe.encode([t or "" for _, t in block])):
                yield key, ids, offsets

    return map_rows(docs, ["doc_id", "text"], rows, "doc_id long, ids array<int>, offsets array<long>", 200)


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every document, decode its ids, and return digests of both.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers) and decoded_sha256 (of the decoded bytes), both lower-case
    hexadecimal.  A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_bytes(ranks_path))

    def rows(source: Iterable[tuple]) -> Iterator[tuple]:
        bpe = bpe_of(shared.value)
        for block in in_blocks(source):
            for (key, _), (ids, offsets) in zip(block, bpe.encode([t or "" for _, t in block])):
                decoded = hashlib.sha256(bpe.decode(ids, offsets)).hexdigest()
                yield key, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), decoded

    return map_rows(docs, ["doc_id", "text"], rows, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")

"""Count the tokens a SentencePiece model gives for each document, without encoding it whole.

The models' pieces never continue past a word, so a text's token count is the
sum over its words, each taken with the space before it.  Counts are looked up
in two tiers: a broadcast table of the frequent words - those the vocabulary
itself holds as one piece, so its size is bounded by the vocabulary - and a
bounded cache in each worker for the rest.  No word is ever shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tickbars.llm.common import Memo, map_rows, read_bytes

SPACE_SIGN = "▁"


def frequent_lengths(model: SentencePieceProcessor) -> dict[str, int]:
    """Token counts of all words that the vocabulary holds with a leading space."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(SPACE_SIGN in piece.lstrip(SPACE_SIGN) for piece in pieces):
        raise ValueError("the model has pieces that continue past a word; words can't be counted alone")
    words = [p[1:] for p in pieces if p.startswith(SPACE_SIGN) and SPACE_SIGN not in p[1:]]
    # The model puts a space before any text but the empty one, whose space is one piece.
    return {word: len(model.encode(word)) if word else 1 for word in ["", *words]}


class WordLengths:
    """Token counts by word: the frequent table first, then a cache, then the model."""

    def __init__(self, model: SentencePieceProcessor, frequent: dict[str, int]):
        self.frequent = frequent
        self.rest = Memo(lambda word: len(model.encode(word)))

    def __call__(self, word: str) -> int:
        found = self.frequent.get(word)
        return self.rest[word] if found is None else found

    def count(self, text: str) -> int:
        """Tokens of ``text``."""
        if not text:
            return 0
        text = text.replace(SPACE_SIGN, " ")
        if text[0] == " " or "  " in text:  # a run of spaces may share pieces with the word after it
            return sum(self(run[1:]) for run in re.findall(" +[^ ]*", " " + text))
        return sum(map(self, text.split(" ")))


@lru_cache(maxsize=2)
def load_model(content: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=content)


_lengths: dict[int, WordLengths] = {}


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Token counts of every document under the SentencePiece model at ``model_path``.

    Returns doc_id, n_bytes (UTF-8), n_tokens (no begin or end tokens) and
    over_limit (more than ``limit`` tokens).  A null text counts as empty;
    repeated rows are counted each.
    """
    content = read_bytes(model_path)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((content, frequent_lengths(load_model(content))))

    def rows(source: Iterable[tuple]) -> Iterator[tuple]:
        content, frequent = shared.value
        key = hash(content)
        if key not in _lengths:
            _lengths[key] = WordLengths(load_model(content), frequent)
        lengths = _lengths[key]
        for doc_id, text in source:
            text = text or ""
            n = lengths.count(text)
            yield doc_id, len(text.encode()), n, n > limit

    return map_rows(docs, ["doc_id", "text"], rows, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")

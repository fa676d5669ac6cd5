"""Encoding, counting and packing against the tokenizer libraries."""

import base64
import os
import random
import zlib

import numpy as np
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickbars.llm import byte_bpe, packing, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_bpe_equals_the_library_and_decodes(spark, documents, odd_rows):
    path = f"{FOLDER}/byte_bpe_multi_50k.tiktoken"
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(1)
    texts = ["".join(draw.choices("aelrvstmd''''  \n\t12.,Éß中\xa0😀", k=draw.randint(0, 30))) for _ in range(3000)]
    bpe = byte_bpe.ByteBPE(ranks)
    for text, (ids, offsets) in zip(texts, bpe.encode(texts)):
        assert ids.tolist() == library.encode_ordinary(text)
        assert bpe.decode(ids, offsets) == text.encode()
        assert bpe.decode(ids, offsets, 2, 9) == text.encode()[2:9]
    got = byte_bpe.encode_texts(documents(odd_rows), path).collect()
    assert sorted((str(r.doc_id), r.ids) for r in got) == sorted((str(i), library.encode_ordinary(t or "")) for i, t in odd_rows)
    assert byte_bpe.round_trip_digests(documents([]), path).count() == 0


def test_counts_equal_the_library(documents, odd_rows):
    path = f"{FOLDER}/piece_bpe_32k.model"
    model = SentencePieceProcessor(model_file=path)
    got = token_counts.count_tokens(documents(odd_rows), path, limit=10).collect()
    want = [(str(i), len((t or "").encode()), len(model.encode(t or ""))) for i, t in odd_rows]
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in got) == sorted(want)
    assert all(r.over_limit == (r.n_tokens > 10) for r in got)


def test_plans_fill_sequences_without_gaps():
    draw = np.random.default_rng(1)
    for size in (1, 30, 5000):
        lengths = np.clip(np.exp(draw.normal(6.3, 1, size)).astype(int) + 1, 1, 2048)
        runs = packing.plan_runs(np.bincount(lengths, minlength=2049))
        assert np.array_equal(np.bincount(runs["length"], runs["n"], 2049), np.bincount(lengths, minlength=2049))
        used = np.zeros((runs["sequence"] + runs["n"]).max(), int)
        for length, n, first, _ in runs.itertuples(index=False):
            used[first : first + n] += length
        assert 0 < used.min() and used.max() <= 2048 and len(used) <= 1.01 * lengths.sum() / 2048 + 1


def test_packed_pieces_hold_the_tokens(documents, odd_rows):
    rows = [(i, t) for i, t in odd_rows if i != 4] + [(4, "once")]
    path = f"{FOLDER}/byte_bpe_50k.json"
    library, texts, ends = Tokenizer.from_file(path), dict(rows), {}
    for r in sorted(packing.pack_documents(documents(rows), path, 512).collect(), key=lambda r: (r.sequence_id, r.offset)):
        ids = [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0][r.start : r.start + r.length]
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32 and len(ids) == r.length and r.ids == ids
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512
    assert packing.pack_documents(documents([]), path).count() == 0

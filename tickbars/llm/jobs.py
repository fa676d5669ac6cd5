"""The corpus operators over the tables of a data folder.

Every job is a function ``(spark, data_dir) -> DataFrame`` that reads the
whole table ``<data_dir>/<table>.parquet``.  Tokenizer files are looked for in
``tokenizers``, by default the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm import (
    byte_bpe, divergence, licenses, packing, page_text, quality, repeats, simhash, token_counts, topk, toxicity, url_rules
)
from tickbars.llm.common import tokenizer_folder

# The longest rule that fits a URL decides; it holds for subdomains too.
URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out() -> Column:
    """A quarter of the documents, whose labels are kept for measuring accuracy."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """A model trained on the documents and labels that are not held out."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    return toxicity.train_toxicity(docs.where(~held_out()), labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents, with the held-out ones marked."""
    scores = toxicity.score_toxicity(read(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where the pieces of all documents lie in training sequences of 2048 tokens; the ids by checksum."""
    return packing.pack_documents(
        read(spark, data_dir, "documents"), f"{tokenizer_folder(tokenizers)}/byte_bpe_50k.json", with_ids=False
    )


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all documents with the multilingual byte-level BPE and decode them again."""
    return byte_bpe.round_trip_digests(
        read(spark, data_dir, "documents"), f"{tokenizer_folder(tokenizers)}/byte_bpe_multi_50k.tiktoken"
    )


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 4096."""
    return token_counts.count_tokens(
        read(spark, data_dir, "documents"), f"{tokenizer_folder(tokenizers)}/piece_bpe_32k.model"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts of all documents, and which to keep."""
    return quality.judge_quality(read(spark, data_dir, "documents"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return page_text.extract_pages(read(spark, data_dir, "pages"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.scan_licenses(read(spark, data_dir, "documents")).drop("detections")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return topk.top_k(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of all documents once passages of 100 bytes that occur earlier are cut."""
    return repeats.remove_repeats(read(spark, data_dir, "documents")).drop("text_sha256", "kept")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash of three-word shingles."""
    return simhash.near_duplicates(read(spark, data_dir, "documents")).drop("root")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to allow or block by URL; the pages that a listed rule decides teach the rules for all others."""
    pages = read(spark, data_dir, "pages")
    mined = url_rules.mine_rules(url_rules.listed_verdicts(pages, URL_RULES))
    return url_rules.judge_urls(pages, URL_RULES, mined).drop("by")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the words of every source differ from its language's other sources, and by which terms."""
    return divergence.audit_sources(read(spark, data_dir, "documents"))

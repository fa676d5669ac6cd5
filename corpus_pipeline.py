"""Turn a table of raw documents into packed training sequences.

``run`` applies the stages in order.  Each one works on all documents that the
one before has kept, and its result is written out, so a lost executor costs
no more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm import packing, quality, repeats, simhash, toxicity
from tickbars.llm.common import remove_folder, text_digest, tokenizer_folder
from tickbars.llm.jobs import held_out, read
from tickbars.session import new_folder


def keyed(docs: DataFrame) -> DataFrame:
    """Documents as a column ``doc`` beside their id and text digest.

    Ids can be shared or null, so only both together name a document.  Inside
    ``doc`` no column of the table can clash with one of an operator's results.
    """
    return docs.select("doc_id", text_digest().alias("text_sha256"), F.struct("*").alias("doc"))


def matching(docs: DataFrame, listed: DataFrame, how: str) -> DataFrame:
    """Join :func:`keyed` documents to the rows of ``listed`` with the same id and text; a null id equals a null id."""
    listed = listed.withColumnsRenamed({"doc_id": "listed_id", "text_sha256": "listed_sha256"})
    same = F.col("doc_id").eqNullSafe(F.col("listed_id")) & (F.col("text_sha256") == F.col("listed_sha256"))
    return docs.join(listed, same, how)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null and empty texts do not.  Repeated rows are judged each."""
    return quality.keep_good(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents not predicted toxic by a model trained on those of them that are not held out.

    Null and empty texts stay, as do all documents where no label is left to
    learn from.  Repeated rows are judged each.
    """
    labels = read(spark, data_dir, "labels").where(~held_out())
    return toxicity.keep_clean(docs, toxicity.train_toxicity(docs.where(~held_out()), labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of smallest id from each group of near duplicates.

    A null id comes after all others, and of rows equal in id and text one
    stays.  Texts without words, null ones included, form one group.
    """
    texts = docs.select("doc_id", "text", text_digest().alias("text_sha256"))
    groups = simhash.near_duplicates(texts, carry=["text_sha256"])
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_sha256")).alias("first")
    kept = matching(keyed(docs), groups.groupBy("root").agg(first).select("first.doc_id", "first.text_sha256"), "left_semi")
    if not groups.groupBy("doc_id", "text_sha256").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id", "text_sha256"])
    return kept.select("doc.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, less the passages that an earlier one holds; n_chars follows the text.

    Null texts and texts under the passage length stay as they are, and rows
    equal in id and text get the same result.
    """
    key = ["doc_id", "text_sha256"]
    cut = repeats.remove_repeats(docs).where("n_removed > 0").select(*key, F.col("kept").alias("cut")).dropDuplicates(key)
    changed = {"text": F.coalesce("cut", "doc.text"), "n_chars": F.coalesce(F.length("cut"), "doc.n_chars")}
    return matching(keyed(docs), cut, "left").select(
        *[changed.get(c, F.col("doc")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns]
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents tokenised and placed in sequences of 2048 tokens, one row per piece with its token ids."""
    return packing.pack_documents(docs, f"{tokenizer_folder(None)}/byte_bpe_50k.json")


STAGES = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``<data_dir>/documents.parquet`` and return the packed pieces."""
    folder = new_folder(spark, "corpus-pipeline")
    docs = read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            remove_folder(spark, f"{folder}/{number - 1}")
    return docs

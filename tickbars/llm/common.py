"""Helpers shared by the corpus operators."""

from __future__ import annotations

import gc
import os
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class Memo(dict):
    """A dictionary that computes missing values and stays bounded.

    Reading a missing key computes its value.  Keys longer than ``longest``
    are never kept, and a full table is emptied, so memory stays below about
    ``capacity`` short entries however long a worker lives.
    """

    def __init__(self, compute: Callable, capacity: int = 300_000, longest: int = 48):
        super().__init__()
        self.compute, self.capacity, self.longest = compute, capacity, longest

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.capacity:
                self.clear()
            self[key] = value
        return value


def tokenizer_folder(folder: str | None) -> str:
    """``folder``, or the one the environment variable TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


def read_bytes(path: str) -> bytes:
    """A small vocabulary file's content, read once by the calling process."""
    with open(path, "rb") as file:
        return file.read()


_archives: dict[str, tempfile.TemporaryDirectory] = {}


def ship_package(context: SparkContext) -> None:
    """Let the executors of this application import the package, installed there or not."""
    if context.applicationId not in _archives:
        folder = tempfile.TemporaryDirectory(prefix="tickbars-package-")
        package = Path(__file__).parents[1]
        context.addPyFile(shutil.make_archive(f"{folder.name}/{package.name}", "zip", package.parent, package.name))
        _archives[context.applicationId] = folder


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    It does so when the driver's JVM finds their results unreferenced, which
    on a large heap can be long after the disks have filled.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling job has made, in whatever store it lies."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def text_digest() -> Column:
    """SHA-256 of a document's text; with the id it tells documents apart that share one or have none."""
    return F.sha2(F.coalesce("text", F.lit("")), 256)


def fields(df: DataFrame, columns: Iterable[str]) -> str:
    """Columns of ``df`` as the end of a schema string."""
    return "".join(f", `{c}` {df.schema[c].dataType.simpleString()}" for c in columns)


def tuples(batch: pa.RecordBatch, columns: Iterable[int]) -> Iterator[tuple]:
    """The rows of a batch, a few at a time, so that long texts are not all held as Python objects."""
    for start in range(0, batch.num_rows, 256):
        part = batch.slice(start, 256)
        yield from zip(*(part.column(i).to_pylist() for i in columns))


def filter_rows(df: DataFrame, columns: list[str], keep: Callable[[Iterable[tuple]], Iterable[bool]]) -> DataFrame:
    """The rows of ``df`` that ``keep`` approves, with all columns as they are.

    ``keep`` turns tuples of ``columns`` into one truth value each.  The other
    columns pass by untouched, whatever their names, and nothing is shuffled.
    """
    ship_package(df.sparkSession.sparkContext)
    places = [df.columns.index(c) for c in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(keep(tuples(batch, places)), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def map_rows(
    df: DataFrame,
    columns: list[str],
    rows: Callable[[Iterable[tuple]], Iterator[tuple]],
    schema: str,
    batch_rows: int = 2000,
) -> DataFrame:
    """Apply ``rows`` (an iterator of tuples to one of tuples) inside every task.

    Only ``columns`` are read.  Results leave the task in Arrow batches of
    ``batch_rows`` rows, so a task holds one input batch and one output batch.
    """
    ship_package(df.sparkSession.sparkContext)
    target = StructType.fromDDL(schema)
    arrow = to_arrow_schema(target)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for row in rows(row for batch in batches for row in tuples(batch, range(batch.num_columns))):
            held.append(row)
            if len(held) >= batch_rows:
                yield to_batch(held)
                held = []
        if held:
            yield to_batch(held)

    def to_batch(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*held), arrow)], schema=arrow
        )

    return df.select(*[F.col(c) for c in columns]).mapInArrow(run, target)

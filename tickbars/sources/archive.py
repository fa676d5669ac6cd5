"""A page archive laid out so that the poll filters prune whole files.

The session and minute-edge filters are computed from ``polled_at``; on a
flat archive Parquet statistics cannot use them, so every page body is read
even though only the polls at the minute edge can become ticks.  Written by
poll date and a minute-edge flag, the archive lets a scan for ingest list and
read only the edge partitions of the dates it needs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StructField, StructType

from tickbars.operators.filters import EDGE_SECONDS
from tickbars.session import broadcast_if_small, materialize
from tickbars.sources.schemas import PAGE_SCHEMA

ARCHIVE_SCHEMA = StructType(
    PAGE_SCHEMA.fields + [StructField("poll_date", DateType()), StructField("minute_edge", BooleanType())]
)


def archive_pages(pages: DataFrame, path: str, seconds: Iterable[int] = EDGE_SECONDS) -> None:
    """Append captured pages to an archive partitioned by poll date and minute-edge flag."""
    laid_out = pages.select(
        *PAGE_SCHEMA.fieldNames(),
        F.to_date("polled_at").alias("poll_date"),
        F.second("polled_at").isin(list(seconds)).alias("minute_edge"),
    )
    (
        laid_out.hint("rebalance", "poll_date", "minute_edge")
        .write.mode("append")
        .partitionBy("poll_date", "minute_edge")
        .parquet(path)
    )


def archive_new_pages(spark: SparkSession, pages: DataFrame, path: str) -> None:
    """Add the pages that the archive at ``path`` lacks, each id once.

    Rows of one id are copies.  Which ids repeat, or are archived already, is
    found from the ids alone; only the bodies of repeated pages are shuffled.
    """
    ids = pages.select("id", F.to_date("polled_at").alias("poll_date"))
    repeated = materialize(ids.groupBy("id").count().where("count > 1").select("id"))
    try:
        known = spark.read.schema(ARCHIVE_SCHEMA).parquet(path).select("id", "poll_date")
        pages = pages.join(broadcast_if_small(materialize(ids.join(known, ["id", "poll_date"], "left_semi").select("id").distinct())), "id", "left_anti")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
    repeated = broadcast_if_small(repeated)
    archive_pages(
        pages.join(repeated, "id", "left_anti").unionByName(pages.join(repeated, "id", "left_semi").dropDuplicates(["id"])), path
    )


def read_archive(
    spark: SparkSession,
    path: str,
    edge_only: bool = True,
    from_date: dt.date | None = None,
    to_date: dt.date | None = None,
) -> DataFrame:
    """Pages of an archive written by :func:`archive_pages`, as ``PAGE_SCHEMA`` rows.

    ``edge_only`` keeps only the minute-edge partitions - all that ingest can
    use - and the date bounds (both included) prune poll dates; all of these
    are partition filters, so the other files are never read.
    """
    pages = spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
    if edge_only:
        pages = pages.where(F.col("minute_edge"))
    if from_date is not None:
        pages = pages.where(F.col("poll_date") >= F.lit(from_date))
    if to_date is not None:
        pages = pages.where(F.col("poll_date") <= F.lit(to_date))
    return pages.select(*PAGE_SCHEMA.fieldNames())

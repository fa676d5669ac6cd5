"""Scans and appends of Parquet tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions.times import wall_clock
from tickbars.sources.schemas import PAGE_SCHEMA, SERIES_SCHEMA, TABLE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` (``<folder>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def scan_pages(
    spark: SparkSession, path: str, fmt: str = "parquet", offset_hours: int = 9
) -> DataFrame:
    """Read a page archive with its fixed schema.

    Adds ``captured_local``, the capture instant as exchange wall clock at a
    fixed UTC offset (no daylight saving), and ``body_chars``, the body length
    in characters.  Repeated captures are kept; jobs that need each page once
    deduplicate on ``id`` after dropping the body, so the shuffle never carries
    page text.
    """
    pages = spark.read.schema(PAGE_SCHEMA).format(fmt).load(path)
    return pages.select(
        "id",
        "code",
        "polled_at",
        wall_clock(F.col("captured_at"), offset_hours).alias("captured_local"),
        "status",
        F.length("body").alias("body_chars"),
    )


def scan_tier(
    spark: SparkSession,
    path: str,
    from_date: dt.date | None = None,
    to_date: dt.date | None = None,
) -> DataFrame:
    """Read one stored tier with its fixed schema, limited to a date range.

    Both ends are included.  On a tier partitioned by ``date`` the range
    becomes a partition filter, so other dates are never listed or read; on a
    single file it is pushed to the Parquet reader as a row-group filter.
    """
    tier = spark.read.schema(SERIES_SCHEMA).parquet(path)
    if from_date is not None:
        tier = tier.where(F.col("date") >= F.lit(from_date))
    if to_date is not None:
        tier = tier.where(F.col("date") <= F.lit(to_date))
    return tier


def append_series(df: DataFrame, path: str) -> None:
    """Append rows to a tier at ``path``, partitioned by ``date``, keeping duplicates.

    Existing partitions are never rewritten: append only adds files.  The
    ``rebalance`` hint lets adaptive execution size the output files per date
    instead of writing one small file per task and date.
    """
    rows = df.select(*SERIES_SCHEMA.fieldNames())
    rows.hint("rebalance", "date").write.mode("append").partitionBy("date").parquet(path)

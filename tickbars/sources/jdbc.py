"""Tiers in a relational database, read and written in parallel over JDBC.

Reads split on the arrival id: Spark issues ``num_partitions`` range queries
``id >= a AND id < b`` in parallel, so a large tier is not pulled through one
connection.  Writes cap concurrent connections with ``num_partitions`` and
send rows in batches.  Credentials are passed in ``properties`` by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.sources.schemas import SERIES_SCHEMA

SERIES_COLUMNS = ("id", "code", "value", "datetime")


def id_range_options(table: str, low: int, high: int, num_partitions: int) -> dict[str, str]:
    """Options that split a JDBC read of ``table`` into id ranges."""
    if num_partitions < 1:
        raise ValueError("num_partitions must be positive")
    return {
        "dbtable": table,
        "partitionColumn": "id",
        "lowerBound": str(low),
        "upperBound": str(high + 1),
        "numPartitions": str(num_partitions),
    }


def read_tier_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 64,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read one tier ``(id, code, value, datetime)`` and add ``date``.

    The id bounds come from one small ``min``/``max`` query; rows outside
    them are still read (by the first and last partitions).
    """
    props = dict(properties or {})
    bounds = (
        spark.read.format("jdbc")
        .options(url=url, query=f"SELECT min(id) AS lo, max(id) AS hi FROM {table}", **props)
        .load()
        .first()
    )
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], SERIES_SCHEMA)
    split = id_range_options(table, int(bounds["lo"]), int(bounds["hi"]), num_partitions)
    # wall-clock quote times come back as TIMESTAMP_NTZ, untouched by the session zone
    reader = spark.read.format("jdbc").options(
        url=url, fetchsize=str(fetch_size), preferTimestampNTZ="true", **split, **props
    )
    rows = reader.load().select(*SERIES_COLUMNS)
    return rows.select(
        F.col("id").cast("long"),
        F.col("code").cast("string"),
        F.col("value").cast("double"),
        F.col("datetime").cast("timestamp_ntz"),
        F.to_date(F.col("datetime").cast("timestamp_ntz")).alias("date"),
    )


def write_tier_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    mode: str = "append",
    num_partitions: int = 16,
    batch_size: int = 10_000,
) -> None:
    """Write tier rows ``(id, code, value, datetime)`` to ``table``.

    ``append`` keeps duplicates, as the tick tier needs; publish refreshed
    bar tiers with ``overwrite`` plus ``truncate`` in ``properties`` to keep
    the table definition.
    """
    (
        df.select(*SERIES_COLUMNS)
        .coalesce(num_partitions)
        .write.format("jdbc")
        .options(url=url, dbtable=table, batchsize=str(batch_size), **dict(properties or {}))
        .mode(mode)
        .save()
    )

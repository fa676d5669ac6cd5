"""Global ordering and dense row numbering without a single-task window."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.session import materialize


def bar_order() -> list[Column]:
    """Ascending bar time with NULL last, then code in binary string order."""
    return [F.col("datetime").asc_nulls_last(), F.col("code").asc()]


def order_bars(df: DataFrame) -> DataFrame:
    """Put bars in ascending time order, NULL times last, ties by code."""
    return df.orderBy(*bar_order())


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in ``order`` and return them in that order.

    ``row_number()`` over an unpartitioned window would pull every row into
    one task.  Instead the rows are range-partitioned and sorted, checkpointed
    so that partition contents stay fixed, and each row gets its partition's
    offset (from a per-partition count: one small row per partition) plus its
    index within the partition.  Every step is distributed; only the
    partition counts reach the driver.
    """
    ordered = materialize(df.orderBy(*order))
    part = F.spark_partition_id()
    counts = dict(
        (r[0], r[1]) for r in ordered.groupBy(part.alias("p")).count().collect()
    )
    n_parts = max(counts, default=-1) + 1
    offsets = [0, *accumulate(counts.get(p, 0) for p in range(n_parts))][:n_parts]
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets] or [F.lit(0).cast("long")]), part + 1)
    local = F.monotonically_increasing_id() - (part.cast("long") * F.lit(1 << 33))
    return ordered.select((offset + local + 1).alias(name), *df.columns)

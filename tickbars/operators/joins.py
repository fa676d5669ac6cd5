"""Rows picked by arrival id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rows_at_ids(df: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Full rows of ``df`` whose id appears in ``ids`` (one output row per input row).

    A semi join: repeated ids in ``ids`` never multiply rows.  Ids are nearly
    unique, so both sides spread evenly over the shuffle whatever the symbol
    mix; adaptive execution turns it into a broadcast when ``ids`` is small.
    """
    return df.join(ids.select(F.col(id_col)), id_col, "left_semi")


def superseded_rows(df: DataFrame, keys: Sequence[str] = ("code", "datetime"), id_col: str = "id") -> DataFrame:
    """Rows whose id is below the highest id of their key group.

    Copies of a winning row share its id and are not listed, while every copy
    of a losing row is.  A window needs one exchange, where a join with the
    winners needs three.
    """
    latest = F.max(id_col).over(Window.partitionBy(*keys))
    return df.withColumn("_latest", latest).where(F.col(id_col) < F.col("_latest")).drop("_latest")

"""Returns between the marks of a trading calendar, and how they correlate."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.times import timestamp_literal
from tickbars.operators.rollups import one_minute_bars
from tickbars.session import materialize

CODES_PER_BLOCK = 256


def is_price(value: Column) -> Column:
    """Finite and above 0."""
    return value.isNotNull() & ~F.isnan(value) & (value > 0) & (value < F.lit(float("inf")))


def session_returns(ticks: DataFrame, sessions: DataFrame, now: dt.datetime, minutes: int = 5) -> DataFrame:
    """Per code, its returns at every mark of the calendar up to ``now``, in time order (code, returns).

    Marks lie ``minutes`` apart from each session's opening on.  A return
    compares the last known prices at a mark and at the same session's mark
    before; it is NULL where one is missing.  All codes have equally long
    arrays.  The calendar is of bounded size and becomes a literal.
    """
    spans = [F.struct(timestamp_literal(s["opens"]).alias("opens"), timestamp_literal(s["closes"]).alias("closes"))
             for s in sessions.select("opens", "closes").distinct().collect()]
    calendar = F.array(*spans).cast("array<struct<opens:timestamp_ntz,closes:timestamp_ntz>>")
    moment = timestamp_literal(now)
    prices = one_minute_bars(ticks.where(F.col("datetime") <= moment)).where(is_price(F.col("value"))).select("code", F.col("datetime").alias("at"), "value")
    marks = prices.select("code").distinct().select("code", F.inline(calendar)).select(
        "code", F.col("opens").alias("session"), F.explode(F.expr(f"sequence(opens, closes, INTERVAL {int(minutes)} MINUTE)")).alias("at")
    ).where(F.col("at") <= moment)
    # At equal times a price comes before the mark that it counts for.
    so_far = Window.partitionBy("code").orderBy("at", F.col("session").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = prices.unionByName(marks, allowMissingColumns=True).withColumn("price", F.last("value", ignorenulls=True).over(so_far))
    before = F.lag("price").over(Window.partitionBy("code", "session").orderBy("at"))
    returns = known.where("session IS NOT NULL").withColumn("change", F.col("price") / before - 1)
    series = F.array_sort(F.collect_list(F.struct("at", "session", "change")))
    return returns.groupBy("code").agg(F.transform(series, lambda r: r["change"]).alias("returns"))


def correlations(series: DataFrame) -> DataFrame:
    """Pearson correlation of the returns of every two codes with at least two common marks.

    ``series`` is as :func:`session_returns` gives it.  Codes are dealt into
    blocks, and each task compares two blocks, so none holds all codes.  The
    correlation is NULL where one code's common returns are all equal.
    """
    series = materialize(series.where(F.size(F.filter("returns", lambda r: r.isNotNull())) >= 2))
    blocks = -(-series.count() // CODES_PER_BLOCK) or 1
    dealt = series.withColumn("block", F.pmod(F.xxhash64("code"), F.lit(blocks)).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )

    def compare(key: tuple[int, int], group: pd.DataFrame) -> pd.DataFrame:
        low, high = key
        group = group.sort_values("code", ignore_index=True)
        values = np.array([np.asarray(r, float) for r in group["returns"]])
        known, block, codes = ~np.isnan(values), group["block"].to_numpy(), group["code"].to_numpy()
        found = []
        for i in np.flatnonzero(block == low):
            others = np.arange(i + 1, len(codes)) if low == high else np.flatnonzero(block == high)
            common = known[i] & known[others]
            marks = common.sum(axis=1)
            others, common, marks = others[marks >= 2], common[marks >= 2], marks[marks >= 2]
            if not len(others):
                continue
            moves, varied = [], np.ones(len(others), bool)
            for side in (np.broadcast_to(values[i], common.shape), values[others]):
                varied &= np.where(common, side, np.inf).min(axis=1) < np.where(common, side, -np.inf).max(axis=1)
                mean = np.where(common, side, 0).sum(axis=1) / marks
                moves.append(np.where(common, side - mean[:, None], 0))
            a, b = moves
            spread = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
            score = np.divide((a * b).sum(axis=1), spread, out=np.full(len(others), np.nan), where=varied & (spread > 0))
            found += [(*sorted((codes[i], codes[j])), n, None if np.isnan(s) else s) for j, n, s in zip(others, marks.tolist(), score.tolist())]
        return pd.DataFrame(found, columns=["code_a", "code_b", "marks", "correlation"])

    return dealt.groupBy(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).applyInPandas(
        compare, "code_a string, code_b string, marks long, correlation double"
    )

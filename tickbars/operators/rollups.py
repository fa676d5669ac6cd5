"""Last-price rollups and keep-latest deduplication.

Every rollup is a single ``groupBy`` with ``max``/``max_by``: a two-phase
hash aggregate whose map side keeps one row per key and task before the
shuffle.  A symbol holding a third of all ticks therefore sends at most one
row per bar and task across the network, and the key includes the bar time,
so even that symbol spreads over many reducers.  No join back to the input is
needed to recover the winning row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.ordering import time_then_id
from tickbars.functions.times import floor_time

BAR_COLUMNS = ("code", "datetime", "id", "value")


def latest_ids(df: DataFrame, keys: Sequence = ("code", "datetime"), id_col: str = "id") -> DataFrame:
    """Highest id per group; ``keys`` may be column names or expressions."""
    return df.groupBy(*keys).agg(F.max(id_col).alias("latest_id"))


def last_by_arrival(df: DataFrame, keys: Sequence) -> DataFrame:
    """``id`` and ``value`` of the highest-id row per group (a NULL value wins too)."""
    return df.groupBy(*keys).agg(
        F.max("id").alias("id"), F.max_by("value", "id").alias("value")
    )


def last_by_time(
    df: DataFrame,
    keys: Sequence,
    time_col: str = "datetime",
    columns: Sequence[str] = ("id", "value"),
    only: Column | None = None,
) -> DataFrame:
    """The row with the greatest ``time_col`` per group, ties to the highest id.

    Returns the group keys plus ``columns`` of the winner.  Rows whose time
    is NULL lose to any timed row and compare by id among themselves.  The
    packed ``(time, id)`` key keeps this a hash aggregate with map-side
    combine.  ``only`` restricts the candidates inside the aggregate (a group
    without any candidate gets NULL columns); unlike a filter in front of the
    aggregate it is never pushed below - and so never re-evaluates - the
    projection that computes it.
    """
    key = time_then_id(F.col(time_col), F.col("id"))
    if only is not None:
        key = F.when(only, key)
    return df.groupBy(*keys).agg(*[F.max_by(c, key).alias(c) for c in columns])


def one_minute_bars(ticks: DataFrame) -> DataFrame:
    """Last-arrived price per ``(code, datetime)``.

    Groups on the exact ``datetime``: ticks that carry seconds stay apart
    (floor them first with :func:`bars` and ``minutes=1``).  "Last" means
    highest id, never highest price or latest time.
    """
    return last_by_arrival(ticks, ["code", "datetime"]).select(*BAR_COLUMNS)


def bars(ticks: DataFrame, minutes: int = 5, order: str = "arrival") -> DataFrame:
    """Last-price bars of ``minutes`` width, labelled by bucket start.

    Buckets are ``[start, start + minutes)``, aligned to the hour; empty
    buckets give no row and NULL times form one bucket of their own.
    ``order='arrival'`` takes the highest-id tick of each bucket;
    ``order='event_time'`` the tick with the latest quote time, ties to the
    highest id.
    """
    keys = [F.col("code"), floor_time(F.col("datetime"), minutes).alias("datetime")]
    if order == "arrival":
        out = last_by_arrival(ticks, keys)
    elif order == "event_time":
        out = last_by_time(ticks, keys)
    else:
        raise ValueError(f"order must be 'arrival' or 'event_time', got {order!r}")
    return out.select(*BAR_COLUMNS)


def five_minute_bars(rows: DataFrame, order: str = "arrival") -> DataFrame:
    """Five-minute last-price bars of ticks or of one-minute bars.

    Because a bar carries the id of its winning tick, rolling up one-minute
    bars gives the same five-minute bars as rolling up their ticks.
    """
    return bars(rows, 5, order)


def dedup_keep_latest(df: DataFrame, keys: Sequence[str] = ("code", "datetime"), id_col: str = "id") -> DataFrame:
    """Keep the whole highest-id row per key; identical copies collapse to one.

    NULL keys form one group and a NULL value on the winning row is kept.
    Written as an aggregate rather than ``row_number()`` over a window so the
    map side already drops superseded rows before the shuffle.
    """
    others = [c for c in df.columns if c not in keys and c != id_col]
    agg = df.groupBy(*keys).agg(
        F.max(id_col).alias(id_col), *[F.max_by(c, id_col).alias(c) for c in others]
    )
    return agg.select(*df.columns)


def merge_keep_latest(
    stored: DataFrame, fresh: DataFrame, keys: Sequence[str] = ("code", "datetime"), id_col: str = "id"
) -> DataFrame:
    """Upsert ``fresh`` rows into ``stored`` rows: the highest id per key wins.

    When a stored row and a fresh row carry the same id but differ (a tick
    corrected after its bar was stored), the fresh row wins, as in a MERGE
    that updates on match.  The preference is folded into one decimal rank,
    ``2 * id + fresh``, so the merge stays a single hash aggregate.
    """
    flagged = stored.withColumn("_fresh", F.lit(0)).unionByName(fresh.withColumn("_fresh", F.lit(1)))
    rank = F.col(id_col).cast("decimal(20,0)") * F.lit(2) + F.col("_fresh")
    others = [c for c in stored.columns if c not in keys]
    merged = flagged.groupBy(*keys).agg(*[F.max_by(c, rank).alias(c) for c in others])
    return merged.select(*stored.columns)

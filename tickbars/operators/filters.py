"""Row filters on poll time and quote time."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Trading session in minutes after midnight, both ends included (09:00-17:00),
# and the poll seconds kept around each minute boundary.
SESSION_START = 540
SESSION_END = 1020
EDGE_SECONDS = (59, 0, 1, 2)


def in_session(ts: Column, start: int = SESSION_START, end: int = SESSION_END) -> Column:
    """Minute of day (``hour*60 + minute``) within ``[start, end]``; seconds ignored."""
    return (F.hour(ts) * 60 + F.minute(ts)).between(start, end)


def filter_session(
    df: DataFrame, col: str = "polled_at", start: int = SESSION_START, end: int = SESSION_END
) -> DataFrame:
    """Keep rows whose minute of day lies in the inclusive session range.

    ``start=540, end=1020`` keeps 09:00:00 to 17:00:59.999.  A range with
    ``start > end`` keeps nothing; weekends and holidays are not excluded.
    """
    return df.where(in_session(F.col(col), start, end))


def filter_minute_edge(
    df: DataFrame, col: str = "polled_at", seconds: Iterable[int] = EDGE_SECONDS
) -> DataFrame:
    """Thin a dense feed to the samples whose second (fractions ignored) is listed."""
    return df.where(F.second(F.col(col)).isin(list(seconds)))


def cutoff(as_of: dt.date | str) -> Column:
    """Midnight of ``as_of`` as a ``TIMESTAMP_NTZ`` literal (constant-folded, pushable)."""
    day = as_of if isinstance(as_of, str) else as_of.isoformat()
    dt.date.fromisoformat(day)  # reject anything that is not a plain date
    return F.expr(f"TIMESTAMP_NTZ '{day} 00:00:00'")


def expire_before(df: DataFrame, as_of: dt.date | str, col: str = "datetime") -> DataFrame:
    """Drop rows earlier than midnight of ``as_of``.

    Midnight itself, future-dated rows and NULL times stay.  The predicate is
    a plain comparison with a literal, so it reaches the Parquet scan and
    skips row groups (and, in date-partitioned tiers, whole files) that end
    before the cutoff.
    """
    return df.where((F.col(col) >= cutoff(as_of)) | F.col(col).isNull())

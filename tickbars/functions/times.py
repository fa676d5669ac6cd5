"""Wall-clock time arithmetic on ``TIMESTAMP_NTZ`` columns.

Quote and poll times are exchange wall-clock values without a zone.  Every
expression here uses only field extraction and interval arithmetic on
``TIMESTAMP_NTZ``, so results never depend on the session time zone - not
even inside a daylight-saving gap, where ``date_trunc`` (which returns a zoned
``TIMESTAMP``) would move the value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
EPOCH_DATE = "DATE '1970-01-01'"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Shapes of a time label: a previous-close date "M/d" (one or two digits
# each), or a time of day "H:mm" / "H:mm:ss" (hour 0-23, two-digit minute and
# second).  \z anchors at the very end: $ would also accept a trailing newline.
DATE_LABEL = r"^([0-9]{1,2})/([0-9]{1,2})\z"
TIME_LABEL = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?\z"


def timestamp_literal(moment: dt.datetime) -> Column:
    """A wall-clock moment as a ``TIMESTAMP_NTZ`` constant."""
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


def floor_time(ts: Column, minutes: int = 5) -> Column:
    """Start of the ``minutes``-wide bucket holding ``ts``.

    Seconds and fractions are dropped and the minute is floored to a multiple
    of ``minutes`` within its hour, so buckets restart at every hour:
    09:04:59.999 gives 09:00 and 23:59:59 gives 23:55.  ``minutes`` must
    divide 60.  NULL stays NULL.
    """
    if minutes < 1 or 60 % minutes:
        raise ValueError(f"bucket width must divide 60 minutes, got {minutes}")
    seconds = F.extract(F.lit("SECOND"), ts)  # decimal seconds with fraction
    back = F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts) % F.lit(minutes), seconds)
    return ts - back


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock value, zone-free."""
    days = F.datediff(ts.cast("date"), F.expr(EPOCH_DATE)).cast("long")
    seconds_of_day = F.hour(ts) * 3600 + F.minute(ts) * 60
    fraction = (F.extract(F.lit("SECOND"), ts) * MICROS_PER_SECOND).cast("long")
    return days * MICROS_PER_DAY + seconds_of_day.cast("long") * MICROS_PER_SECOND + fraction


def wall_clock(instant: Column, offset_hours: int = 9) -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` of an instant at a fixed UTC offset.

    Works on the instant's epoch microseconds, so neither the session time
    zone nor daylight saving can change the result.
    """
    micros = F.unix_micros(instant) + F.lit(offset_hours * 3600 * MICROS_PER_SECOND)
    return F.timestamp_add("MICROSECOND", micros, F.expr(EPOCH_NTZ))


def resolve_quote_time(label: Column, polled_at: Column, close: str = "15:30") -> Column:
    """Complete a partial time label into a timestamp using the poll time.

    * ``M/d`` - that month and day in the *poll year* at the close time,
      if the date exists.  The year is never corrected, so ``12/30`` polled
      in January lands in the future.
    * ``H:mm`` or ``H:mm:ss`` - that time on the poll date.
    * anything else (empty, ``--:--``, ``yyyy/MM/dd``, words) - NULL.

    No trimming is applied.
    """
    close_h, close_m = (int(p) for p in close.split(":"))
    as_date = F.try_make_timestamp_ntz(
        F.year(polled_at),
        F.regexp_extract(label, DATE_LABEL, 1).cast("int"),
        F.regexp_extract(label, DATE_LABEL, 2).cast("int"),
        F.lit(close_h),
        F.lit(close_m),
        F.lit(0),
    )
    second = F.regexp_extract(label, TIME_LABEL, 4)
    as_time = F.try_make_timestamp_ntz(
        F.year(polled_at),
        F.month(polled_at),
        F.dayofmonth(polled_at),
        F.regexp_extract(label, TIME_LABEL, 1).cast("int"),
        F.regexp_extract(label, TIME_LABEL, 2).cast("int"),
        F.when(second == "", F.lit(0)).otherwise(second.cast("int")),
    )
    return F.when(label.rlike(DATE_LABEL), as_date).when(label.rlike(TIME_LABEL), as_time)

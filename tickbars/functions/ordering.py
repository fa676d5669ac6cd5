"""Sort keys that keep "latest row per group" aggregates hash-based.

``max_by(value, struct(time, id))`` is correct but a struct aggregation buffer
is not mutable in Spark's row format, so the planner falls back to a
sort-based aggregate on both sides of the shuffle.  Packing ``(time, id)``
into one ``DECIMAL(38,0)`` keeps the same order and lets ``max_by`` run as a
two-phase hash aggregate with map-side combine, which matters when one symbol
holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickbars.functions.times import epoch_micros

# A NULL time sorts below every real timestamp (year 1 is about -6.2e16 us).
_NULL_TIME_MICROS = -(2 * 10**17)
_ID_SPAN = "CAST(100000000000000000000 AS DECIMAL(21,0))"  # 10^20 > 2^64
_ID_SHIFT = "CAST(9223372036854775808 AS DECIMAL(20,0))"  # 2^63: ids become >= 0


def time_then_id(ts: Column, row_id: Column) -> Column:
    """A ``DECIMAL(38,0)`` that orders rows by time, then by id.

    NULL times sort first and compare by id among themselves; a NULL id makes
    the key NULL, so ``max_by`` ignores that row.
    """
    micros = F.coalesce(epoch_micros(ts), F.lit(_NULL_TIME_MICROS))
    return micros.cast("decimal(20,0)") * F.expr(_ID_SPAN) + (
        row_id.cast("decimal(20,0)") + F.expr(_ID_SHIFT)
    )

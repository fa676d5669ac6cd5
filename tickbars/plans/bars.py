"""Jobs that roll ticks and stored bars up into last-price series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars import operators as ops
from tickbars.functions.ordering import time_then_id
from tickbars.functions.times import epoch_micros, floor_time, timestamp_literal
from tickbars.operators.ordering import bar_order, number_rows
from tickbars.operators.rollups import BAR_COLUMNS, last_by_time
from tickbars.session import broadcast_if_small
from tickbars.sources.files import read_table
from tickbars.sources.schemas import SERIES_SCHEMA


def ticks_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticks")


def minute_bars_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars: last-arrived price per symbol and exact quote time."""
    return ops.one_minute_bars(ticks_of(spark, data_dir))


def five_minute_bars_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute bars: last-arrived price per symbol and bucket."""
    return ops.five_minute_bars(ticks_of(spark, data_dir))


def five_minute_bars_event_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute bars whose price is the latest by quote time, ties to the highest id."""
    return ops.five_minute_bars(ticks_of(spark, data_dir), order="event_time")


def five_minute_bars_from_minute_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute bars cascaded from the stored one-minute tier, stale copies included."""
    return ops.five_minute_bars(read_table(spark, data_dir, "minute_bars"))


def bars_at_width(spark: SparkSession, data_dir: str, width: int = 15) -> DataFrame:
    """Last-price bars of any width that divides an hour."""
    return ops.bars(ticks_of(spark, data_dir), width)


def minute_bars_floored(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars of quote times truncated to the minute."""
    return ops.bars(ticks_of(spark, data_dir), 1)


def bucket_starts(spark: SparkSession, data_dir: str, minutes: int = 5) -> DataFrame:
    """Every tick labelled with the start of its bucket."""
    ticks = ticks_of(spark, data_dir).select("id", "datetime")
    return ops.bucket_starts(ticks, "datetime", minutes)


def latest_tick_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id of the last-arrived tick per symbol and quote time."""
    return ops.latest_ids(ticks_of(spark, data_dir), ["code", "datetime"])


def latest_tick_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole rows of the last-arrived tick per symbol and quote time.

    The winning row is carried through the aggregate itself (``max_by`` of
    every column), which replaces a join back to the ticks on the winning
    ids.
    """
    return ops.dedup_keep_latest(ticks_of(spark, data_dir))


def superseded_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks that a later tick with the same symbol and quote time replaces."""
    return ops.superseded_rows(ticks_of(spark, data_dir))


def ordered_five_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five-minute bars in time order (NULL last, ties by code), numbered from 1."""
    bars = ops.five_minute_bars(ticks_of(spark, data_dir))
    return number_rows(bars, bar_order()).select("position", *BAR_COLUMNS)


def arrival_event_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute bars whose arrival-order and quote-time-order winners differ.

    Both winners come from one aggregate per bucket.
    """
    ticks = ticks_of(spark, data_dir).where(F.col("datetime").isNotNull())
    key = time_then_id(F.col("datetime"), F.col("id"))
    both = ticks.groupBy("code", floor_time(F.col("datetime"), 5).alias("datetime")).agg(
        F.max("id").alias("arrival_id"),
        F.max_by("value", "id").alias("arrival_value"),
        F.max_by("id", key).alias("event_id"),
        F.max_by("value", key).alias("event_value"),
    )
    return both.where(F.col("arrival_id") != F.col("event_id"))


def latest_price(spark: SparkSession, data_dir: str, now: str = "2027-01-06 12:00:00") -> DataFrame:
    """Each symbol's latest one-minute bar at or before ``now``; future bars never win."""
    moment = F.expr(f"TIMESTAMP_NTZ '{dt.datetime.fromisoformat(now).isoformat(sep=' ')}'")
    bars = read_table(spark, data_dir, "minute_bars").where(F.col("datetime") <= moment)
    return last_by_time(bars, ["code"], "datetime", ("datetime", "id", "value"))


def daily_last_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's last tick of every quote date, by quote time then id."""
    ticks = ticks_of(spark, data_dir).where(F.col("datetime").isNotNull())
    return last_by_time(
        ticks, ["code", F.to_date("datetime").alias("date")], "datetime", ("datetime", "id", "value")
    )


def symbol_minute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct quote times per active symbol and stored day, zeros included.

    The stored days (bounded by the calendar) are collected and attached to
    each active symbol; counts come from a two-step distinct aggregate, so a
    busy symbol is combined map-side before any shuffle.
    """
    ticks = ticks_of(spark, data_dir).where(F.col("datetime").isNotNull())
    days = sorted(r[0] for r in ticks.select(F.to_date("datetime").alias("d")).distinct().collect())
    active = read_table(spark, data_dir, "symbols").where(F.col("active")).select("code")
    grid = active.select("code", F.explode(F.array(*[F.lit(d) for d in days]) if days else F.array().cast("array<date>")).alias("date"))
    minutes = (
        ticks.select("code", F.to_date("datetime").alias("date"), "datetime")
        .distinct()
        .groupBy("code", "date")
        .agg(F.count("*").alias("minutes"))
    )
    return grid.join(minutes, ["code", "date"], "left").select(
        "code", "date", F.coalesce("minutes", F.lit(0)).cast("long").alias("minutes")
    )


def tick_gaps_in_session(
    spark: SparkSession, data_dir: str, as_of: str = "2026-12-21", now: str = "2027-01-06 12:00:00"
) -> DataFrame:
    """Outages of the poller: runs of session minutes without a stored tick, per active symbol.

    Sessions dated from ``as_of`` on that have closed by ``now`` count.  A
    symbol's covered minutes of a session are gathered in one array, which the
    session's length bounds; the gaps lie between its neighbours.
    """
    sessions = read_table(spark, data_dir, "trading_sessions").where(
        (F.col("date") >= F.lit(dt.date.fromisoformat(as_of))) & (F.col("closes") <= timestamp_literal(dt.datetime.fromisoformat(now)))
    ).distinct()
    # The calendar does not grow with the ticks, so each symbol carries it as an array.
    calendar = F.array(*[
        F.struct(timestamp_literal(s["opens"]).alias("opens"), timestamp_literal(s["closes"]).alias("closes"), F.lit(s["date"]).alias("date"))
        for s in sessions.collect()
    ]).cast("array<struct<opens:timestamp_ntz,closes:timestamp_ntz,date:date>>")
    active = read_table(spark, data_dir, "symbols").where(F.col("active")).select("code").distinct()
    minutes = ticks_of(spark, data_dir).select("code", floor_time(F.col("datetime"), 1).alias("minute")).distinct()
    in_session = (F.to_date("minute") == F.to_date("opens")) & F.col("minute").between(F.col("opens"), F.col("closes"))
    covered = minutes.join(broadcast_if_small(sessions), in_session).groupBy("code", "opens").agg(F.collect_set("minute").alias("covered"))
    step = F.expr("INTERVAL 1 MINUTE")
    outside = F.array(F.col("opens") - step, F.col("closes") + step)
    edges = F.array_sort(F.concat(outside, F.coalesce("covered", F.array().cast("array<timestamp_ntz>"))))
    gaps = F.transform(F.slice("edges", 2, F.size("edges")), lambda after, i: F.struct(
        (F.col("edges")[i] + step).alias("gap_start"), (after - step).alias("gap_end")
    ))
    found = active.select("code", F.inline(calendar)).join(covered, ["code", "opens"], "left").withColumn("edges", edges)
    length = (epoch_micros(F.col("gap_end")) - epoch_micros(F.col("gap_start"))) / 60_000_000 + 1
    return found.select("code", "date", F.inline(gaps)).where("gap_start <= gap_end").withColumn("minutes", length.cast("long"))


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, high, low and close per symbol and trading day, and the change from the previous close.

    Days outside the trading calendar, such as misdated ones, do not count.
    """
    days = read_table(spark, data_dir, "trading_sessions").select("date").distinct()
    prices = ops.one_minute_bars(ticks_of(spark, data_dir)).where(F.col("value").isNotNull())
    traded = prices.withColumn("date", F.to_date("datetime")).join(broadcast_if_small(days), "date", "left_semi")
    candles = traded.groupBy("code", "date").agg(
        F.min_by("value", "datetime").alias("open"),
        F.max("value").alias("high"),
        F.min("value").alias("low"),
        F.max_by("value", "datetime").alias("close"),
    )
    previous = F.lag("close").over(Window.partitionBy("code").orderBy("date"))
    change = F.when(F.col("previous_close") != 0, F.col("close") / F.col("previous_close") - 1)
    return candles.withColumn("previous_close", previous).withColumn("change", change)


def session_grid(codes: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every minute of the trading sessions, both ends included, for each code (code, minute).

    The calendar is of bounded size and becomes a literal.
    """
    spans = [
        F.struct(timestamp_literal(s["opens"]).alias("opens"), timestamp_literal(s["closes"]).alias("closes"))
        for s in sessions.select("opens", "closes").distinct().collect()
    ]
    calendar = F.array(*spans).cast("array<struct<opens:timestamp_ntz,closes:timestamp_ntz>>")
    return codes.select("code").distinct().select("code", F.inline(calendar)).select(
        "code", F.explode(F.expr("sequence(opens, closes, INTERVAL 1 MINUTE)")).alias("minute")
    )


def session_price_grid(spark: SparkSession, data_dir: str, now: str = "2027-01-06 12:00:00") -> DataFrame:
    """Each symbol's last known price at every session minute up to ``now``, without gaps.

    A price counts from the minute it falls in, and stays until the next one,
    however many days later.  Prices are first reduced to one per symbol and
    minute, so the calendar bounds what one symbol's running window reads,
    whatever its share of the rows.
    """
    stored = read_table(spark, data_dir, "minute_bars")
    grid = session_grid(stored, read_table(spark, data_dir, "trading_sessions")).where(
        F.col("minute") <= timestamp_literal(dt.datetime.fromisoformat(now))
    )
    prices = ops.one_minute_bars(stored).where(F.col("value").isNotNull() & F.col("datetime").isNotNull())
    quotes = prices.select("code", floor_time(F.col("datetime"), 1).alias("minute"), "value", F.col("datetime").alias("quoted_at"))
    minutes = quotes.withColumn("listed", F.lit(False)).unionByName(
        grid.withColumn("listed", F.lit(True)), allowMissingColumns=True
    ).groupBy("code", "minute").agg(
        F.max_by("value", "quoted_at").alias("value"), F.max("quoted_at").alias("quoted_at"), F.max("listed").alias("listed")
    )
    so_far = Window.partitionBy("code").orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = minutes.select(
        "code", "minute", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("value", "quoted_at")], "listed"
    )
    return filled.where("listed").drop("listed")


def busiest_code(ticks: DataFrame) -> str | None:
    """The code with the most ticks (ties to the smallest code)."""
    top = ticks.groupBy("code").count().orderBy(F.desc("count"), F.asc("code")).first()
    return None if top is None else top["code"]


def symbol_five_minute_series(
    spark: SparkSession,
    data_dir: str,
    code: str | None = None,
    from_ts: str = "2027-01-04 09:00:00",
    to_ts: str = "2027-01-05 15:30:00",
) -> DataFrame:
    """One symbol's five-minute bars with bucket start in ``[from_ts, to_ts]``, in time order.

    Without ``code`` the busiest symbol is used.  The symbol and the tick times
    that can fall in those buckets are filtered before the rollup, so both
    predicates reach the Parquet scan.
    """
    ticks = ticks_of(spark, data_dir)
    code = code if code is not None else busiest_code(ticks)
    lo = F.expr(f"TIMESTAMP_NTZ '{dt.datetime.fromisoformat(from_ts).isoformat(sep=' ')}'")
    hi = F.expr(f"TIMESTAMP_NTZ '{dt.datetime.fromisoformat(to_ts).isoformat(sep=' ')}'")
    own = ticks.where(
        (F.col("code") == F.lit(code))
        & (F.col("datetime") >= lo)
        & (F.col("datetime") < hi + F.expr("INTERVAL 5 MINUTES"))
    )
    series = ops.five_minute_bars(own).where(F.col("datetime").between(lo, hi))
    return series.orderBy("datetime").select("datetime", "id", "value")


def approx_daily_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile price per symbol and quote date.

    ``percentile_approx`` keeps a mergeable sketch per group, so the map side
    pre-aggregates a busy symbol before the shuffle; each result is a value
    that occurs in the group.  ``accuracy`` 1000 bounds the rank error at
    0.1 % of the group - well inside a 1 % tolerance - with sketches a tenth
    the size of the default.
    """
    ticks = ticks_of(spark, data_dir).where(F.col("value").isNotNull() & F.col("datetime").isNotNull())
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy)
    return (
        ticks.groupBy("code", F.to_date("datetime").alias("date"))
        .agg(q.alias("q"))
        .select("code", "date", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))
    )


def expire_ticks(spark: SparkSession, data_dir: str, as_of: str = "2027-01-04") -> DataFrame:
    """Ticks at or after midnight of ``as_of`` (NULL and future times stay)."""
    return ops.expire_before(ticks_of(spark, data_dir), as_of).select(*SERIES_SCHEMA.fieldNames())


__all__ = [
    "approx_daily_price_quantiles",
    "arrival_event_disagreements",
    "bars_at_width",
    "bucket_starts",
    "busiest_code",
    "daily_candles",
    "daily_last_price",
    "expire_ticks",
    "five_minute_bars_event_order",
    "five_minute_bars_from_minute_tier",
    "five_minute_bars_from_ticks",
    "latest_price",
    "latest_tick_ids",
    "latest_tick_rows",
    "minute_bars_floored",
    "minute_bars_from_ticks",
    "ordered_five_minute_bars",
    "session_price_grid",
    "superseded_ticks",
    "symbol_five_minute_series",
    "symbol_minute_coverage",
    "tick_gaps_in_session",
]


# ---------------------------------------------------------------------------
# Result SQL (DuckDB, tables registered as views under their names),
# written with date_trunc and QUALIFY rather than the Spark aggregates.

def _bucket(width: int) -> str:
    return f"date_trunc('hour', datetime) + to_minutes(CAST(minute(datetime) // {width} * {width} AS BIGINT))"


_LAST_ARRIVED = "QUALIFY row_number() OVER (PARTITION BY code, bucket ORDER BY id DESC) = 1"

MINUTE_BARS_SQL = """
SELECT code, datetime, id, value FROM ticks
QUALIFY row_number() OVER (PARTITION BY code, datetime ORDER BY id DESC) = 1
"""

FIVE_MINUTE_BARS_SQL = f"""
SELECT code, bucket AS datetime, id, value
FROM (SELECT code, {_bucket(5)} AS bucket, id, value FROM ticks) {_LAST_ARRIVED}
"""

FIVE_MINUTE_BARS_EVENT_ORDER_SQL = f"""
SELECT code, bucket AS datetime, id, value
FROM (SELECT code, {_bucket(5)} AS bucket, datetime AS t, id, value FROM ticks)
QUALIFY row_number() OVER (PARTITION BY code, bucket ORDER BY t DESC NULLS LAST, id DESC) = 1
"""

FIVE_MINUTE_BARS_FROM_MINUTE_TIER_SQL = f"""
SELECT code, bucket AS datetime, id, value
FROM (SELECT code, {_bucket(5)} AS bucket, id, value FROM minute_bars) {_LAST_ARRIVED}
"""

FIFTEEN_MINUTE_BARS_SQL = f"""
SELECT code, bucket AS datetime, id, value
FROM (SELECT code, {_bucket(15)} AS bucket, id, value FROM ticks) {_LAST_ARRIVED}
"""

FLOORED_MINUTE_BARS_SQL = f"""
SELECT code, bucket AS datetime, id, value
FROM (SELECT code, date_trunc('minute', datetime) AS bucket, id, value FROM ticks) {_LAST_ARRIVED}
"""

BUCKET_STARTS_SQL = f"SELECT id, datetime, {_bucket(5)} AS bucket FROM ticks"

LATEST_TICK_IDS_SQL = "SELECT code, datetime, max(id) AS latest_id FROM ticks GROUP BY code, datetime"

LATEST_TICK_ROWS_SQL = """
SELECT id, code, value, datetime, date FROM ticks
QUALIFY row_number() OVER (PARTITION BY code, datetime ORDER BY id DESC) = 1
"""

SUPERSEDED_TICKS_SQL = """
SELECT id, code, value, datetime, date FROM ticks t
WHERE id < (SELECT max(id) FROM ticks u WHERE u.code = t.code AND u.datetime IS NOT DISTINCT FROM t.datetime)
"""

ORDERED_FIVE_MINUTE_BARS_SQL = f"""
SELECT row_number() OVER (ORDER BY datetime ASC NULLS LAST, code ASC) AS position, code, datetime, id, value
FROM ({FIVE_MINUTE_BARS_SQL}) ORDER BY position
"""

ARRIVAL_EVENT_DISAGREEMENTS_SQL = f"""
WITH b AS (SELECT code, {_bucket(5)} AS bucket, datetime AS t, id, value FROM ticks WHERE datetime IS NOT NULL),
a AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY code, bucket ORDER BY id DESC) = 1),
e AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY code, bucket ORDER BY t DESC, id DESC) = 1)
SELECT a.code, a.bucket AS datetime, a.id AS arrival_id, a.value AS arrival_value,
       e.id AS event_id, e.value AS event_value
FROM a JOIN e ON a.code = e.code AND a.bucket = e.bucket WHERE a.id <> e.id
"""

LATEST_PRICE_SQL = """
SELECT code, datetime, id, value FROM minute_bars WHERE datetime <= TIMESTAMP '2027-01-06 12:00:00'
QUALIFY row_number() OVER (PARTITION BY code ORDER BY datetime DESC, id DESC) = 1
"""

DAILY_LAST_PRICE_SQL = """
SELECT code, CAST(datetime AS DATE) AS date, datetime, id, value FROM ticks WHERE datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code, CAST(datetime AS DATE) ORDER BY datetime DESC, id DESC) = 1
"""

SYMBOL_MINUTE_COVERAGE_SQL = """
WITH days AS (SELECT DISTINCT CAST(datetime AS DATE) AS date FROM ticks WHERE datetime IS NOT NULL),
act AS (SELECT code FROM symbols WHERE active),
m AS (SELECT code, CAST(datetime AS DATE) AS date, count(DISTINCT datetime) AS minutes
      FROM ticks WHERE datetime IS NOT NULL GROUP BY 1, 2)
SELECT a.code, d.date, coalesce(m.minutes, 0) AS minutes
FROM act a CROSS JOIN days d LEFT JOIN m ON m.code = a.code AND m.date = d.date
"""

SYMBOL_FIVE_MINUTE_SERIES_SQL = f"""
WITH c AS (SELECT code FROM ticks GROUP BY code ORDER BY count(*) DESC, code ASC LIMIT 1)
SELECT datetime, id, value FROM ({FIVE_MINUTE_BARS_SQL}) b
WHERE b.code = (SELECT code FROM c)
  AND datetime BETWEEN TIMESTAMP '2027-01-04 09:00:00' AND TIMESTAMP '2027-01-05 15:30:00'
ORDER BY datetime
"""

TICK_GAPS_SQL = """
WITH s AS (SELECT DISTINCT * FROM trading_sessions
           WHERE date >= DATE '2026-12-21' AND closes <= TIMESTAMP '2027-01-06 12:00:00'),
a AS (SELECT DISTINCT code FROM symbols WHERE active),
m AS (SELECT code, date, opens, unnest(generate_series(opens, closes, INTERVAL 1 MINUTE)) AS minute FROM a, s),
u AS (SELECT * FROM m ANTI JOIN (SELECT code, date_trunc('minute', datetime) AS minute FROM ticks) USING (code, minute)),
g AS (SELECT *, minute - to_minutes(row_number() OVER (PARTITION BY code, opens ORDER BY minute)) AS run FROM u)
SELECT code, date, min(minute) AS gap_start, max(minute) AS gap_end, count(*) AS minutes FROM g GROUP BY code, date, opens, run
"""

DAILY_CANDLES_SQL = f"""
WITH p AS (SELECT *, CAST(datetime AS DATE) AS date FROM ({MINUTE_BARS_SQL}) WHERE value IS NOT NULL),
c AS (SELECT code, date, arg_min(value, datetime) AS open, max(value) AS high, min(value) AS low,
             arg_max(value, datetime) AS close
      FROM p WHERE date IN (SELECT date FROM trading_sessions) GROUP BY code, date),
b AS (SELECT *, lag(close) OVER (PARTITION BY code ORDER BY date) AS previous_close FROM c)
SELECT *, CASE WHEN previous_close <> 0 THEN close / previous_close - 1 END AS change FROM b
"""

SESSION_PRICE_GRID_SQL = """
WITH p AS (SELECT code, datetime AS quoted_at, value FROM (
             SELECT * FROM minute_bars QUALIFY row_number() OVER (PARTITION BY code, datetime ORDER BY id DESC) = 1)
           WHERE value IS NOT NULL AND datetime IS NOT NULL),
m AS (SELECT DISTINCT unnest(generate_series(opens, closes, INTERVAL 1 MINUTE)) AS minute FROM trading_sessions),
g AS (SELECT code, minute, minute + INTERVAL 1 MINUTE AS until
      FROM (SELECT DISTINCT code FROM minute_bars), m WHERE minute <= TIMESTAMP '2027-01-06 12:00:00')
SELECT g.code, g.minute, p.value, p.quoted_at
FROM g ASOF LEFT JOIN p ON g.code = p.code AND g.until > p.quoted_at
"""

EXPIRE_TICKS_SQL = """
SELECT id, code, value, datetime, date FROM ticks
WHERE datetime >= TIMESTAMP '2027-01-04 00:00:00' OR datetime IS NULL
"""

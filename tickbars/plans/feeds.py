"""Jobs that hand stored pages and prices on to others: clients, backtests and later ingests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.functions.markers import BOARD_END, BOARD_START, NEW_FIELD_END, NEW_PRICE_STARTS, TIME_START
from tickbars.functions.times import floor_time, wall_clock
from tickbars.operators import maintenance
from tickbars.operators.ingest import quote_outcomes
from tickbars.operators.returns import correlations, session_returns
from tickbars.operators.rollups import last_by_time
from tickbars.plans.bars import session_grid
from tickbars.plans.common import fresh_store
from tickbars.plans.pages import PRICE_VALUE, QUOTE_OUTCOMES_SQL, QUOTE_TIME, SESSION_OUTCOMES_SQL
from tickbars.plans.tiers import REFRESH_BARS_SQL
from tickbars.session import materialize, new_folder
from tickbars.sources.archive import ARCHIVE_SCHEMA, archive_new_pages
from tickbars.sources.files import read_table


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each captured page once, by poll date and minute edge, so that ingests read only usable polls."""
    path = new_folder(spark, "page-archive")
    archive_new_pages(spark, read_table(spark, data_dir, "quote_pages"), path)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def recover_rejected_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archive, then read its rejects again by the markers of the new page layout."""
    store, pages = fresh_store(spark), read_table(spark, data_dir, "quote_pages")
    maintenance.ingest(store, pages)
    return maintenance.recover_rejects(store, pages).select("id", "code", "polled_at", "first_reason", "value", "datetime", "reason")


def bar_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored bar tiers with all ticks and publish only the bars that are new or have another price."""
    store = fresh_store(spark, data_dir, maintenance.BAR_TIERS)
    changes = maintenance.refresh_with_changes(store, read_table(spark, data_dir, "ticks"))
    path = new_folder(spark, "bar-changes")
    changes.write.parquet(path)
    return spark.read.schema(changes.schema).parquet(path)


def point_in_time_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and session minute, the newest price whose page had arrived before the minute ended.

    The pages are read once and reduced in the scan to one price per symbol
    and minute in which it becomes known.  Copies of a page are equal, so the
    reduction needs no page ids, and its memory and what one symbol's running
    window reads follow the minutes, not the pages.
    """
    pages = read_table(spark, data_dir, "quote_pages").withColumn("arrived_at", wall_clock(F.col("captured_at"), 9))
    outcomes = quote_outcomes(pages, dedup=False, carry=["arrived_at"])
    known_from = floor_time(F.greatest("datetime", "arrived_at"), 1)
    newest = last_by_time(
        outcomes.withColumn("minute", known_from), ["code", "minute"], "datetime", ("id", "value", "datetime", "arrived_at"),
        only=F.col("reason").isNull(),
    ).where("id IS NOT NULL")
    prices = materialize(newest.select("code", "minute", F.struct(F.col("datetime").alias("quoted_at"), "id", "value", "arrived_at").alias("price")))
    grid = session_grid(prices, read_table(spark, data_dir, "trading_sessions"))
    marked = prices.withColumn("listed", F.lit(False)).unionByName(grid.withColumn("listed", F.lit(True)), allowMissingColumns=True)
    # A minute's price comes before its row of the grid; where sessions overlap, the last such row stands for the minute.
    in_order = Window.partitionBy("code").orderBy("minute", "listed")
    known = marked.select(
        "code", "minute", "listed", F.max("price").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("price"),
        F.lead("minute").over(in_order).alias("next"),
    ).where("listed AND price IS NOT NULL AND NOT (minute <=> next)")
    return known.select("code", "minute", "price.id", "price.value", "price.quoted_at", "price.arrived_at")


def fill_tick_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the session minutes that the stored ticks lack from pages that the normal ingest skips; returns the added ticks."""
    store = fresh_store(spark, data_dir, ["ticks"])
    return maintenance.fill_gaps(store, read_table(spark, data_dir, "quote_pages"), read_table(spark, data_dir, "trading_sessions"))


def return_correlations(spark: SparkSession, data_dir: str, now: str = "2027-01-06 12:00:00") -> DataFrame:
    """Which symbols move together: the correlation of five-minute returns for every pair of symbols."""
    ticks, sessions = read_table(spark, data_dir, "ticks"), read_table(spark, data_dir, "trading_sessions")
    return correlations(session_returns(ticks, sessions, dt.datetime.fromisoformat(now)))


# ---------------------------------------------------------------------------
# Result SQL (DuckDB, tables registered as views under their names).

ARCHIVE_PAGES_SQL = """
SELECT DISTINCT id, code, polled_at, captured_at, status, body,
  CAST(polled_at AS DATE) AS poll_date, second(polled_at) IN (59, 0, 1, 2) AS minute_edge
FROM quote_pages
"""

_FIRST, _SECOND = NEW_PRICE_STARTS
RECOVER_REJECTED_PAGES_SQL = f"""
WITH r AS (SELECT id, reason AS first_reason FROM ({QUOTE_OUTCOMES_SQL}) WHERE reason IS NOT NULL),
p AS (SELECT DISTINCT id, code, polled_at, body, first_reason FROM quote_pages JOIN r USING (id)),
b AS (SELECT *, instr(body, '{BOARD_START}') AS bs FROM p),
c AS (SELECT *, substring(body, bs + {len(BOARD_START)}) AS tail FROM b),
d AS (SELECT *, instr(tail, '{BOARD_END}') AS be FROM c),
e AS (SELECT *, CASE WHEN bs > 0 AND be > 0 THEN substring(tail, 1, be - 1) END AS board FROM d),
f AS (SELECT *, CASE WHEN instr(board, '{_FIRST}') > 0 THEN substring(board, instr(board, '{_FIRST}') + {len(_FIRST)})
                     WHEN instr(board, '{_SECOND}') > 0 THEN substring(board, instr(board, '{_SECOND}') + {len(_SECOND)}) END AS pt,
             CASE WHEN instr(board, '{TIME_START}') > 0 THEN substring(board, instr(board, '{TIME_START}') + {len(TIME_START)}) END AS tt FROM e),
g AS (SELECT *, CASE WHEN instr(pt, '{NEW_FIELD_END}') > 0 THEN split_part(pt, '{NEW_FIELD_END}', 1) END AS raw_price,
             CASE WHEN instr(tt, '{NEW_FIELD_END}') > 0 THEN split_part(tt, '{NEW_FIELD_END}', 1) END AS raw_label FROM f),
v AS (SELECT *, {PRICE_VALUE} AS v_value, {QUOTE_TIME} AS v_time FROM g),
w AS (SELECT *, CASE
  WHEN body IS NULL THEN 'no_body' WHEN bs = 0 THEN 'board_start' WHEN be = 0 THEN 'board_end'
  WHEN pt IS NULL THEN 'price_start' WHEN raw_price IS NULL THEN 'price_end'
  WHEN tt IS NULL THEN 'time_start' WHEN raw_label IS NULL THEN 'time_end'
  WHEN v_value IS NULL THEN 'bad_price' WHEN v_time IS NULL THEN 'bad_time' END AS reason FROM v)
SELECT id, code, polled_at, first_reason, CASE WHEN reason IS NULL THEN v_value END AS value,
  CASE WHEN reason IS NULL THEN v_time END AS datetime, reason
FROM w
"""

_CHANGES = """
SELECT '{tier}' AS tier, n.code, n.datetime, CASE WHEN o.code IS NULL THEN 'added' ELSE 'revised' END AS change, n.id, n.value, o.value AS old_value
FROM (SELECT * FROM after WHERE tier = '{tier}' QUALIFY row_number() OVER (PARTITION BY code, datetime ORDER BY id DESC) = 1) n
LEFT JOIN (SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY code, datetime ORDER BY id DESC) = 1) o
  ON n.code = o.code AND n.datetime = o.datetime
WHERE o.code IS NULL OR n.value IS DISTINCT FROM o.value
"""
BAR_CHANGE_FEED_SQL = (
    f"WITH after AS ({REFRESH_BARS_SQL}) " + _CHANGES.format(tier="minute", table="minute_bars")
    + " UNION ALL " + _CHANGES.format(tier="five_minute", table="five_minute_bars")
)

POINT_IN_TIME_PRICES_SQL = f"""
WITH a AS (SELECT DISTINCT id, make_timestamp(epoch_us(captured_at) + 32400000000) AS arrived_at FROM quote_pages),
p AS (SELECT code, id, value, datetime AS quoted_at, arrived_at FROM ({QUOTE_OUTCOMES_SQL}) JOIN a USING (id) WHERE reason IS NULL),
m AS (SELECT DISTINCT unnest(generate_series(opens, closes, INTERVAL 1 MINUTE)) AS minute FROM trading_sessions)
SELECT code, minute, id, value, quoted_at, arrived_at
FROM m JOIN p ON greatest(quoted_at, arrived_at) < minute + INTERVAL 1 MINUTE
QUALIFY row_number() OVER (PARTITION BY code, minute ORDER BY quoted_at DESC, id DESC) = 1
"""

FILL_TICK_GAPS_SQL = f"""
WITH c AS (SELECT id, code, value, datetime, date_trunc('minute', datetime) AS minute FROM ({SESSION_OUTCOMES_SQL}) WHERE reason IS NULL)
SELECT id, code, value, datetime, CAST(datetime AS DATE) AS date FROM c
WHERE id NOT IN (SELECT id FROM ticks WHERE id IS NOT NULL)
  AND EXISTS (SELECT 1 FROM trading_sessions WHERE minute BETWEEN opens AND closes)
  AND NOT EXISTS (SELECT 1 FROM ticks t WHERE t.code = c.code AND date_trunc('minute', t.datetime) = c.minute)
QUALIFY row_number() OVER (PARTITION BY code, minute ORDER BY id DESC) = 1
"""

RETURN_CORRELATIONS_SQL = """
WITH p AS (SELECT * FROM (SELECT code, datetime, value FROM ticks QUALIFY row_number() OVER (PARTITION BY code, datetime ORDER BY id DESC) = 1)
           WHERE value > 0 AND isfinite(value)),
m AS (SELECT DISTINCT opens, unnest(generate_series(opens, closes, INTERVAL 5 MINUTE)) AS mark FROM trading_sessions),
g AS (SELECT code, opens, mark FROM (SELECT DISTINCT code FROM p), m WHERE mark <= TIMESTAMP '2027-01-06 12:00:00'),
k AS (SELECT g.*, p.value FROM g ASOF LEFT JOIN p ON g.code = p.code AND g.mark >= p.datetime),
r AS (SELECT code, opens, mark, value / lag(value) OVER (PARTITION BY code, opens ORDER BY mark) - 1 AS change FROM k)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS marks,
  CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM r a JOIN r b ON a.opens = b.opens AND a.mark = b.mark AND a.code < b.code
WHERE a.change IS NOT NULL AND b.change IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""

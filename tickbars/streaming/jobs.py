"""Streaming jobs over the tables of a folder, run until the input is used up.

Each job streams one table of ``data_dir`` (``<table>.parquet``, a file or a
folder of part files) with ``availableNow``, so it processes everything present and stops, then
returns what its sink holds.  In production the same flows run with a
processing-time trigger over a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tickbars.operators import maintenance
from tickbars.operators.ingest import OUTCOME_COLUMNS
from tickbars.plans.bars import MINUTE_BARS_SQL
from tickbars.plans.pages import INGEST_PAGES_SQL, LATEST_TOKEN_SQL, QUOTE_OUTCOMES_SQL
from tickbars.plans.tiers import REFRESH_BARS_SQL, REFRESH_FROM_PAGES_SQL
from tickbars.plans.common import distinct_pages, fresh_store, tier_rows
from tickbars.session import new_folder
from tickbars.sources.files import read_table
from tickbars.sources.schemas import PAGE_SCHEMA, SERIES_SCHEMA
from tickbars.streaming import alerts, flows

RUN_TO_END = {"availableNow": True}
BYTES_PER_BATCH = 2_000_000_000
BAR_TIERS = ("minute_bars", "five_minute_bars")


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = PAGE_SCHEMA if name == "quote_pages" else SERIES_SCHEMA
    # The glob matches the table itself, so a single file streams like a folder of them.
    return flows.file_stream(spark, f"{data_dir}/{name}.parque[t]", schema, max_bytes_per_trigger=BYTES_PER_BATCH)


def _run(flow, spark: SparkSession, stream: DataFrame, target) -> None:
    """Start ``flow`` with a fresh checkpoint, wait until the input is used up, re-raise failures."""
    query = flow(stream, target, new_folder(spark, "checkpoint"), RUN_TO_END)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the page archive into ticks and rejects; returns every appended row.

    Ticks carry no poll time, so it is looked up from the archive for the
    returned rows.
    """
    store = fresh_store(spark)
    _run(flows.stream_ticks, spark, table_stream(spark, data_dir, "quote_pages"), store)
    polled = distinct_pages(read_table(spark, data_dir, "quote_pages"), "id", "polled_at")
    ticks = store.read("ticks").join(polled, "id").select(
        "id", "code", "polled_at", "value", "datetime", F.lit(None).cast("string").alias("reason")
    )
    rejects = store.read("rejects").select(
        "id", "code", "polled_at", F.lit(None).cast("double").alias("value"),
        F.lit(None).cast("timestamp_ntz").alias("datetime"), "reason",
    )
    return ticks.unionByName(rejects).select(*OUTCOME_COLUMNS)


def stream_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ticks into the stored bar tiers; returns both tiers afterwards."""
    store = fresh_store(spark, data_dir, BAR_TIERS)
    _run(flows.stream_bars, spark, table_stream(spark, data_dir, "ticks"), store)
    maintenance.compact(store)
    return tier_rows(store, BAR_TIERS)


def stream_pages_to_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream pages to ticks and on into the stored bar tiers; returns both tiers afterwards."""
    store = fresh_store(spark, data_dir, BAR_TIERS)
    _run(flows.stream_pages_to_bars, spark, table_stream(spark, data_dir, "quote_pages"), store)
    maintenance.compact(store)
    return tier_rows(store, BAR_TIERS)


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ticks into a fresh one-minute tier; returns its bars."""
    store = fresh_store(spark)
    _run(flows.stream_minute_bars, spark, table_stream(spark, data_dir, "ticks"), store)
    return maintenance.current_bars(store, "minute_bars").select("code", "datetime", "id", "value")


def _read_view(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a view holds; empty if its stream had no input to write it from."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ticks into the latest-received price per symbol."""
    out = new_folder(spark, "latest-price")
    _run(flows.stream_latest_price, spark, table_stream(spark, data_dir, "ticks"), out)
    return _read_view(spark, out, "code string, id long, value double, datetime timestamp_ntz")


def stream_latest_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pages into the current token per symbol."""
    out = new_folder(spark, "latest-token")
    _run(flows.stream_latest_token, spark, table_stream(spark, data_dir, "quote_pages"), out)
    return _read_view(spark, out, "code string, token string, id long, polled_at timestamp_ntz")


def stream_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pages into running counts of rejected pages per symbol and reason."""
    out = new_folder(spark, "reject-counts")
    _run(flows.stream_reject_counts, spark, table_stream(spark, data_dir, "quote_pages"), out)
    return _read_view(spark, out, "code string, reason string, pages long")


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ticks into alerts on every move of three percent since a symbol's last alert."""
    out = new_folder(spark, "price-alerts")
    sessions = read_table(spark, data_dir, "trading_sessions")
    _run(lambda stream, *rest: alerts.stream_price_alerts(stream, sessions, *rest), spark, table_stream(spark, data_dir, "ticks"), out)
    return _read_view(spark, f"{out}/alerts", alerts.ALERT_SCHEMA).select("id", "code", "datetime", "value", "reference", "change")


__all__ = [
    "stream_bars",
    "stream_ingest",
    "stream_latest_price",
    "stream_latest_token",
    "stream_minute_bars",
    "stream_pages_to_bars",
    "stream_price_alerts",
    "stream_reject_counts",
]


# ---------------------------------------------------------------------------
# Result SQL (DuckDB): a stream over a whole table must end where the batch
# job over that table ends.

STREAM_INGEST_SQL = INGEST_PAGES_SQL
STREAM_BARS_SQL = REFRESH_BARS_SQL
STREAM_PAGES_TO_BARS_SQL = REFRESH_FROM_PAGES_SQL
STREAM_MINUTE_BARS_SQL = MINUTE_BARS_SQL
STREAM_LATEST_TOKEN_SQL = LATEST_TOKEN_SQL

LAST_RECEIVED_PRICE_SQL = """
SELECT code, id, value, datetime FROM ticks
QUALIFY row_number() OVER (PARTITION BY code ORDER BY id DESC) = 1
"""

REJECT_COUNTS_SQL = f"""
SELECT code, reason, count(*) AS pages FROM ({QUOTE_OUTCOMES_SQL})
WHERE reason IS NOT NULL GROUP BY code, reason
"""

PRICE_ALERTS_SQL = """
WITH RECURSIVE t AS (
  SELECT id, code, datetime, value, max(datetime) OVER (PARTITION BY code ORDER BY id) AS newest FROM ticks
  WHERE value > 0 AND isfinite(value) AND CAST(datetime AS DATE) IN (SELECT date FROM trading_sessions)),
c AS (SELECT id, code, datetime, value FROM t WHERE datetime = newest),
a AS (
  SELECT min(id) AS id, code, arg_min(value, id) AS value, NULL::DOUBLE AS reference FROM c GROUP BY code
  UNION ALL
  SELECT min(c.id), c.code, arg_min(c.value, c.id), any_value(a.value) FROM a JOIN c ON c.code = a.code AND c.id > a.id
  WHERE c.value / a.value - 1 >= 0.03 OR c.value / a.value - 1 <= -0.03 GROUP BY c.code)
SELECT id, a.code, c.datetime, a.value, reference, a.value / reference - 1 AS change FROM a JOIN c USING (id) WHERE reference IS NOT NULL
"""

"""Jobs over the page archive: extraction, filters, tokens, lag and audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars import operators as ops
from tickbars.functions.markers import (
    BOARD_END,
    BOARD_START,
    FIELD_END,
    PRICE_START,
    TIME_START,
    TOKEN_END,
    TOKEN_START,
    redact_spans,
)
from tickbars.functions.times import epoch_micros, floor_time
from tickbars.operators.filters import EDGE_SECONDS, SESSION_END, SESSION_START
from tickbars.operators.ingest import OUTCOME_COLUMNS, quote_outcomes, reject_rows
from tickbars.operators.maintenance import ingest, ingest_checked
from tickbars.operators.rollups import last_by_time
from tickbars.plans.common import distinct_pages, fresh_store
from tickbars.session import broadcast_if_small, new_folder
from tickbars.sources.files import read_table, scan_pages as scan_page_archive

# Symbols are a listing of bounded size; above this many rows the join
# falls back to a shuffle.
SYMBOL_BROADCAST_ROWS = 1_000_000


def pages_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_pages")


def extract_between(spark: SparkSession, data_dir: str, start: str = "<title>", end: str = "</title>") -> DataFrame:
    """Text between two literal markers of every web page, or which marker is missing."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "html")
    return ops.extract_between(pages, "html", start, end).select("page_id", "content", "reason")


def extract_quote_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price text and time label of every distinct quote page, with the first failure."""
    pages = pages_of(spark, data_dir).select("id", "code", "body")
    cut = ops.extract_quote(pages)
    return distinct_pages(cut, "id", "code", "price_text", "time_label", "reason")


def parse_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric value of each page's price text (NULL when not a plain number).

    Pages without a price text are dropped inside the deduplication, never
    by a filter that the optimizer could push into the extraction.
    """
    cut = ops.extract_quote(pages_of(spark, data_dir).select("id", "body"), keep_partial=True)
    found = distinct_pages(cut, "id", "price_text", keep=F.col("price_text").isNotNull())
    return ops.parse_prices(found).select("id", "price_text", "value")


def resolve_quote_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full quote time of each page's time label, completed from the poll time."""
    cut = ops.extract_quote(pages_of(spark, data_dir).select("id", "polled_at", "body"), keep_partial=True)
    found = distinct_pages(cut, "id", "polled_at", "time_label", keep=F.col("time_label").isNotNull())
    return ops.resolve_quote_times(found).select("id", "polled_at", "time_label", "datetime")


def session_polls(spark: SparkSession, data_dir: str, start: int = SESSION_START, end: int = SESSION_END) -> DataFrame:
    """Distinct polls whose poll minute lies inside the trading session."""
    polls = pages_of(spark, data_dir).select("id", "code", "polled_at")
    return distinct_pages(ops.filter_session(polls, "polled_at", start, end), "id", "code", "polled_at")


def minute_edge_polls(spark: SparkSession, data_dir: str, seconds: Sequence[int] = EDGE_SECONDS) -> DataFrame:
    """Distinct polls taken at the listed seconds around each minute boundary."""
    polls = pages_of(spark, data_dir).select("id", "code", "polled_at")
    return distinct_pages(ops.filter_minute_edge(polls, "polled_at", seconds), "id", "code", "polled_at")


def page_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embedded access token of every distinct page, or why it is missing."""
    pages = pages_of(spark, data_dir).select("id", "code", "polled_at", "body")
    return distinct_pages(ops.extract_token(pages), "id", "code", "polled_at", "token", "reason")


def latest_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current token per symbol: from its latest-polled page carrying one, ties to the highest id.

    Copies of a page carry the same token, so no deduplication is needed
    before the per-symbol aggregate; pages without a token are excluded
    inside the aggregate rather than by a filter in front of it.
    """
    pages = pages_of(spark, data_dir).select("id", "code", "polled_at", "body")
    tokens = ops.extract_token(pages)
    latest = last_by_time(
        tokens, ["code"], "polled_at", ("token", "id", "polled_at"), only=F.col("token").isNotNull()
    )
    return latest.where(F.col("id").isNotNull()).select("code", "token", "id", "polled_at")


def token_rotation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and poll hour: distinct pages carrying a token and distinct tokens seen.

    Tokens rotate every hour, so more than one token within an hour shows a
    rotation (or pages served stale); a symbol missing from an hour had no
    token at all.  Hours are floored on the wall clock, independent of the
    session time zone.
    """
    pages = pages_of(spark, data_dir).select("id", "code", "polled_at", "body")
    tokens = distinct_pages(
        ops.extract_token(pages), "id", "code", "polled_at", "token", keep=F.col("token").isNotNull()
    )
    hourly = tokens.groupBy("code", floor_time(F.col("polled_at"), 60).alias("poll_hour"))
    return hourly.agg(F.count("*").alias("pages"), F.count_distinct("token").alias("tokens"))


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page archive with capture times on the exchange wall clock and body lengths."""
    return scan_page_archive(spark, f"{data_dir}/quote_pages.parquet")


def capture_lag(spark: SparkSession, data_dir: str, late_seconds: float = 60.0, offset_hours: int = 9) -> DataFrame:
    """Per symbol and poll date: distinct pages, largest capture lag, pages later than a minute.

    The lag is the capture instant minus the poll time read at the exchange's
    fixed UTC offset, computed on epoch microseconds so the session time zone
    plays no part.
    """
    pages = distinct_pages(pages_of(spark, data_dir), "id", "code", "polled_at", "captured_at")
    lag = (
        F.unix_micros("captured_at") - epoch_micros(F.col("polled_at")) + F.lit(offset_hours * 3_600_000_000)
    ) / F.lit(1_000_000.0)
    return (
        pages.withColumn("lag", lag)
        .groupBy("code", F.to_date("polled_at").alias("poll_date"))
        .agg(
            F.count("*").alias("pages"),
            F.max("lag").alias("max_lag_seconds"),
            F.count_if(F.col("lag") > late_seconds).alias("late_pages"),
        )
    )


def unknown_symbol_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pages requested for a code that matches no listed symbol exactly."""
    symbols = read_table(spark, data_dir, "symbols").select("code")
    pages = pages_of(spark, data_dir).select("id", "code", "polled_at")
    unknown = pages.join(broadcast_if_small(symbols, SYMBOL_BROADCAST_ROWS), "code", "left_anti")
    return distinct_pages(unknown, "id", "code", "polled_at")


def unpolled_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active listed symbols without a single archived page, with trimmed names.

    The archive side is reduced to its distinct codes (a map-side aggregate)
    before the anti join, so only a few rows per task are shuffled.
    """
    symbols = read_table(spark, data_dir, "symbols").where(F.col("active"))
    polled = pages_of(spark, data_dir).select("code").distinct()
    name = F.regexp_replace("name", r"^\s+|\s+$", "")
    return symbols.join(polled, "code", "left_anti").select("code", name.alias("name"))


def sample_pages(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 20261228) -> DataFrame:
    """A reproducible sample of about ``fraction`` of the distinct pages, bodies included.

    Membership is a hash of the page id and the seed, so the same pages are
    drawn whatever the file layout or partitioning, and all copies of a
    capture are in or out together.  The filter runs before the
    deduplication, so only the sample is shuffled.
    """
    buckets = 1_000_000
    keep = F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(buckets)) < F.lit(int(fraction * buckets))
    picked = pages_of(spark, data_dir).where(keep)
    return distinct_pages(picked, "id", "code", "polled_at", "status", "body")


def approx_symbols_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct symbols polled per day (HyperLogLog++, mergeable partial sketches)."""
    pages = pages_of(spark, data_dir).select("code", "polled_at")
    return pages.groupBy(F.to_date("polled_at").alias("poll_date")).agg(
        F.approx_count_distinct("code", rsd).cast("double").alias("symbols")
    )


def ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn the archive into ticks and rejects stored in a fresh tier store.

    Returns one outcome row per distinct page inside the session and at the
    minute edge: a tick (value and datetime) or a reject (reason).
    """
    store = fresh_store(spark)
    return ingest(store, pages_of(spark, data_dir)).select(*OUTCOME_COLUMNS)


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected pages per poll date, symbol and failure reason."""
    rejects = reject_rows(quote_outcomes(pages_of(spark, data_dir)))
    return rejects.groupBy("poll_date", "code", "reason").agg(F.count("*").alias("pages"))


def quarantine_price_outliers(spark: SparkSession, data_dir: str, factor: float = 2.0) -> DataFrame:
    """Ingest with a price check: every tick, its symbol's median price of the day, and whether it was set aside."""
    flagged = ingest_checked(fresh_store(spark), pages_of(spark, data_dir), factor)
    return flagged.select("id", "code", "value", "datetime", "median", "quarantined")


def redact_page_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the archive whose access tokens are blotted out; returns the copy."""
    body, redactions = redact_spans(F.col("body"))
    copy = new_folder(spark, "redacted-pages")
    pages_of(spark, data_dir).select(
        "id", "code", "polled_at", "captured_at", "status", body.alias("body"), redactions.alias("redactions")
    ).write.parquet(copy)
    return spark.read.parquet(copy)


def misdated_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks whose quote time lies after the poll ('future') or on an earlier date ('previous_close')."""
    ticks = quote_outcomes(pages_of(spark, data_dir)).where(F.col("reason").isNull())
    kind = F.when(F.col("datetime") > F.col("polled_at"), F.lit("future")).when(
        F.to_date("datetime") < F.to_date("polled_at"), F.lit("previous_close")
    )
    return ticks.select("id", "code", "polled_at", "datetime", kind.alias("kind")).where(
        F.col("kind").isNotNull()
    )


__all__ = [
    "approx_symbols_per_day",
    "capture_lag",
    "extract_between",
    "extract_quote_fields",
    "ingest_pages",
    "latest_token",
    "minute_edge_polls",
    "misdated_quotes",
    "page_tokens",
    "parse_prices",
    "quarantine_price_outliers",
    "redact_page_tokens",
    "reject_summary",
    "resolve_quote_times",
    "sample_pages",
    "scan_pages",
    "session_polls",
    "token_rotation_audit",
    "unknown_symbol_pages",
    "unpolled_symbols",
]


# ---------------------------------------------------------------------------
# Result SQL (DuckDB, tables registered as views under their names).  Each
# constant states what the job of the same name returns, written with
# position arithmetic and QUALIFY rather than the Spark formulation.

_SESSION_WHERE = "WHERE hour(polled_at) * 60 + minute(polled_at) BETWEEN 540 AND 1020"
_SESSION_EDGE_WHERE = _SESSION_WHERE + " AND second(polled_at) IN (59, 0, 1, 2)"

_QUOTE_CUT_TEMPLATE = """
WITH p AS (SELECT DISTINCT id, code, polled_at, body FROM quote_pages {where}),
b AS (SELECT *, instr(body, '{board_start}') AS bs FROM p),
b2 AS (SELECT *, CASE WHEN bs > 0 THEN instr(substring(body, bs + {board_len}), '{board_end}') END AS be FROM b),
b3 AS (SELECT *, CASE WHEN be > 0 THEN substring(body, bs + {board_len}, be - 1) END AS board FROM b2),
f AS (SELECT *, instr(board, '{price_start}') AS ps, instr(board, '{time_start}') AS ts FROM b3),
f2 AS (
  SELECT *,
    CASE WHEN ps > 0 THEN instr(substring(board, ps + {price_len}), '{field_end}') END AS pe,
    CASE WHEN ts > 0 THEN instr(substring(board, ts + {time_len}), '{field_end}') END AS te
  FROM f)
SELECT id, code, polled_at,
  CASE WHEN pe > 0 THEN substring(board, ps + {price_len}, pe - 1) END AS raw_price,
  CASE WHEN te > 0 THEN substring(board, ts + {time_len}, te - 1) END AS raw_label,
  CASE WHEN body IS NULL THEN 'no_body' WHEN bs = 0 THEN 'board_start' WHEN be = 0 THEN 'board_end'
       WHEN ps = 0 THEN 'price_start' WHEN pe = 0 THEN 'price_end'
       WHEN ts = 0 THEN 'time_start' WHEN te = 0 THEN 'time_end' END AS cut_reason
FROM f2
"""

_MARKERS = dict(
    board_start=BOARD_START,
    board_end=BOARD_END,
    board_len=len(BOARD_START),
    price_start=PRICE_START,
    price_len=len(PRICE_START),
    time_start=TIME_START,
    time_len=len(TIME_START),
    field_end=FIELD_END,
)

# Raw price text, time label and cut failure of every distinct quote page.
QUOTE_CUT_SQL = _QUOTE_CUT_TEMPLATE.format(where="", **_MARKERS)
# The same, for polls inside the session and at the minute edge only.
SESSION_QUOTE_CUT_SQL = _QUOTE_CUT_TEMPLATE.format(where=_SESSION_EDGE_WHERE, **_MARKERS)

PRICE_VALUE = (
    "CASE WHEN regexp_full_match(trim(replace(raw_price, ',', '')), '[+-]?[0-9]+([.][0-9]+)?') "
    "THEN CAST(trim(replace(raw_price, ',', '')) AS DOUBLE) END"
)
QUOTE_TIME = """CASE
  WHEN regexp_full_match(raw_label, '[0-9]{1,2}/[0-9]{1,2}') THEN
    try_cast(printf('%04d-%02d-%02d 15:30:00', year(polled_at),
                    CAST(split_part(raw_label, '/', 1) AS INTEGER),
                    CAST(split_part(raw_label, '/', 2) AS INTEGER)) AS TIMESTAMP)
  WHEN regexp_full_match(raw_label, '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') THEN
    CAST(polled_at AS DATE) + make_time(CAST(split_part(raw_label, ':', 1) AS BIGINT),
                                        CAST(split_part(raw_label, ':', 2) AS BIGINT),
                                        CAST(coalesce(nullif(split_part(raw_label, ':', 3), ''), '0') AS DOUBLE))
END"""

_OUTCOMES_TEMPLATE = f"""
WITH q AS ({{cut}}),
v AS (SELECT *, {PRICE_VALUE} AS v_value, {QUOTE_TIME} AS v_time FROM q),
r AS (SELECT *, coalesce(cut_reason, CASE WHEN v_value IS NULL THEN 'bad_price' END,
                         CASE WHEN v_time IS NULL THEN 'bad_time' END) AS reason FROM v)
SELECT id, code, polled_at,
  CASE WHEN reason IS NULL THEN v_value END AS value,
  CASE WHEN reason IS NULL THEN v_time END AS datetime,
  reason
FROM r
"""
# One outcome per distinct in-session, minute-edge page: tick or reject.
QUOTE_OUTCOMES_SQL = _OUTCOMES_TEMPLATE.replace("{cut}", SESSION_QUOTE_CUT_SQL)
# The same for in-session pages polled at any second.
SESSION_OUTCOMES_SQL = _OUTCOMES_TEMPLATE.replace("{cut}", _QUOTE_CUT_TEMPLATE.format(where=_SESSION_WHERE, **_MARKERS))

EXTRACT_BETWEEN_SQL = """
WITH t AS (SELECT page_id, html, instr(html, '<title>') AS s FROM pages),
t2 AS (SELECT *, CASE WHEN s > 0 THEN instr(substring(html, s + 7), '</title>') END AS e FROM t)
SELECT page_id,
  CASE WHEN e > 0 THEN substring(html, s + 7, e - 1) END AS content,
  CASE WHEN html IS NULL THEN 'no_text' WHEN s = 0 THEN 'start_missing' WHEN e = 0 THEN 'end_missing' END AS reason
FROM t2
"""

EXTRACT_QUOTE_FIELDS_SQL = f"""
SELECT id, code,
  CASE WHEN cut_reason IS NULL THEN raw_price END AS price_text,
  CASE WHEN cut_reason IS NULL THEN raw_label END AS time_label,
  cut_reason AS reason
FROM ({QUOTE_CUT_SQL})
"""

PARSE_PRICES_SQL = f"""
SELECT id, raw_price AS price_text, {PRICE_VALUE} AS value
FROM ({QUOTE_CUT_SQL}) WHERE raw_price IS NOT NULL
"""

RESOLVE_QUOTE_TIMES_SQL = f"""
SELECT id, polled_at, raw_label AS time_label, {QUOTE_TIME} AS datetime
FROM ({QUOTE_CUT_SQL}) WHERE raw_label IS NOT NULL
"""

SESSION_POLLS_SQL = """
SELECT DISTINCT id, code, polled_at FROM quote_pages
WHERE hour(polled_at) * 60 + minute(polled_at) BETWEEN 540 AND 1020
"""

MINUTE_EDGE_POLLS_SQL = """
SELECT DISTINCT id, code, polled_at FROM quote_pages WHERE second(polled_at) IN (59, 0, 1, 2)
"""

_TOKEN_LEN = len(TOKEN_START)
PAGE_TOKENS_SQL = f"""
WITH p AS (SELECT DISTINCT id, code, polled_at, body FROM quote_pages),
t AS (SELECT *, instr(body, '{TOKEN_START}') AS s FROM p),
t2 AS (SELECT *, CASE WHEN s > 0 THEN instr(substring(body, s + {_TOKEN_LEN}), '{TOKEN_END}') END AS e FROM t)
SELECT id, code, polled_at,
  CASE WHEN e > 0 THEN substring(body, s + {_TOKEN_LEN}, e - 1) END AS token,
  CASE WHEN body IS NULL THEN 'no_body' WHEN s = 0 THEN 'token_start' WHEN e = 0 THEN 'token_end' END AS reason
FROM t2
"""

LATEST_TOKEN_SQL = f"""
SELECT code, token, id, polled_at FROM ({PAGE_TOKENS_SQL}) WHERE token IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY polled_at DESC, id DESC) = 1
"""

TOKEN_ROTATION_AUDIT_SQL = f"""
SELECT code, date_trunc('hour', polled_at) AS poll_hour, count(*) AS pages, count(DISTINCT token) AS tokens
FROM ({PAGE_TOKENS_SQL}) WHERE token IS NOT NULL GROUP BY 1, 2
"""

SCAN_PAGES_SQL = """
SELECT id, code, polled_at,
  make_timestamp(epoch_us(captured_at) + 32400000000) AS captured_local,
  status, CAST(length(body) AS INTEGER) AS body_chars
FROM quote_pages
"""

CAPTURE_LAG_SQL = """
WITH p AS (SELECT DISTINCT id, code, polled_at, captured_at FROM quote_pages),
l AS (SELECT *, CAST(epoch_us(captured_at) - epoch_us(polled_at) + 32400000000 AS DOUBLE) / 1000000 AS lag FROM p)
SELECT code, CAST(polled_at AS DATE) AS poll_date, count(*) AS pages,
  max(lag) AS max_lag_seconds, count(*) FILTER (WHERE lag > 60) AS late_pages
FROM l GROUP BY 1, 2
"""

UNKNOWN_SYMBOL_PAGES_SQL = """
SELECT DISTINCT id, code, polled_at FROM quote_pages q
WHERE NOT EXISTS (SELECT 1 FROM symbols s WHERE s.code = q.code)
"""

UNPOLLED_SYMBOLS_SQL = r"""
SELECT code, regexp_replace(name, '^\s+|\s+$', '', 'g') AS name FROM symbols s
WHERE active AND NOT EXISTS (SELECT 1 FROM quote_pages q WHERE q.code = s.code)
"""

INGEST_PAGES_SQL = QUOTE_OUTCOMES_SQL

REJECT_SUMMARY_SQL = f"""
SELECT CAST(polled_at AS DATE) AS poll_date, code, reason, count(*) AS pages
FROM ({QUOTE_OUTCOMES_SQL}) WHERE reason IS NOT NULL GROUP BY 1, 2, 3
"""

QUARANTINE_PRICE_OUTLIERS_SQL = f"""
WITH t AS (SELECT *, CAST(datetime AS DATE) AS date FROM ({QUOTE_OUTCOMES_SQL}) WHERE reason IS NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY code, date ORDER BY value) AS rank,
             count(*) OVER (PARTITION BY code, date) AS n FROM t),
m AS (SELECT code, date, n, value AS median FROM r WHERE rank = (n + 1) // 2)
SELECT id, code, value, datetime, median, n >= 3 AND (value < median / 2 OR value > median * 2) AS quarantined
FROM t JOIN m USING (code, date)
"""

# A body is cut at its first start marker again and again; what follows each cut is a token up to the end marker.
REDACT_PAGE_TOKENS_SQL = f"""
WITH RECURSIVE p AS (SELECT row_number() OVER () AS row, * FROM quote_pages),
c AS (
  SELECT row, '' AS done, body AS rest, 0 AS redactions FROM p
  UNION ALL
  SELECT row, done || substring(rest, 1, instr(rest, '{TOKEN_START}') + {_TOKEN_LEN - 1}) || 'REDACTED',
    CASE WHEN instr(substring(rest, instr(rest, '{TOKEN_START}') + {_TOKEN_LEN}), '{TOKEN_END}') = 0 THEN ''
         ELSE substring(rest, instr(rest, '{TOKEN_START}') + {_TOKEN_LEN - 1}
                              + instr(substring(rest, instr(rest, '{TOKEN_START}') + {_TOKEN_LEN}), '{TOKEN_END}')) END,
    redactions + 1
  FROM c WHERE instr(rest, '{TOKEN_START}') > 0)
SELECT id, code, polled_at, captured_at, status, done || rest AS body, redactions
FROM p JOIN (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY row ORDER BY redactions DESC) = 1) USING (row)
"""

MISDATED_QUOTES_SQL = f"""
SELECT id, code, polled_at, datetime,
  CASE WHEN datetime > polled_at THEN 'future' ELSE 'previous_close' END AS kind
FROM ({QUOTE_OUTCOMES_SQL})
WHERE reason IS NULL AND (datetime > polled_at OR CAST(datetime AS DATE) < CAST(polled_at AS DATE))
"""

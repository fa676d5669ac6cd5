"""Index of the result SQL that states what each job returns.

The SQL constants live beside the jobs they describe; this module only maps
job names to them.  Jobs whose result is an estimate or a sample have no
entry; their tests check bounds instead.
"""

from tickbars.plans import bars, feeds, pages
from tickbars.streaming import jobs as streams

RESULT_SQL: dict[str, str] = {
    "scan_pages": pages.SCAN_PAGES_SQL,
    "extract_between": pages.EXTRACT_BETWEEN_SQL,
    "extract_quote_fields": pages.EXTRACT_QUOTE_FIELDS_SQL,
    "parse_prices": pages.PARSE_PRICES_SQL,
    "resolve_quote_times": pages.RESOLVE_QUOTE_TIMES_SQL,
    "session_polls": pages.SESSION_POLLS_SQL,
    "minute_edge_polls": pages.MINUTE_EDGE_POLLS_SQL,
    "page_tokens": pages.PAGE_TOKENS_SQL,
    "latest_token": pages.LATEST_TOKEN_SQL,
    "token_rotation_audit": pages.TOKEN_ROTATION_AUDIT_SQL,
    "capture_lag": pages.CAPTURE_LAG_SQL,
    "unknown_symbol_pages": pages.UNKNOWN_SYMBOL_PAGES_SQL,
    "unpolled_symbols": pages.UNPOLLED_SYMBOLS_SQL,
    "ingest_pages": pages.INGEST_PAGES_SQL,
    "reject_summary": pages.REJECT_SUMMARY_SQL,
    "quarantine_price_outliers": pages.QUARANTINE_PRICE_OUTLIERS_SQL,
    "redact_page_tokens": pages.REDACT_PAGE_TOKENS_SQL,
    "misdated_quotes": pages.MISDATED_QUOTES_SQL,
    "minute_bars_from_ticks": bars.MINUTE_BARS_SQL,
    "five_minute_bars_from_ticks": bars.FIVE_MINUTE_BARS_SQL,
    "five_minute_bars_event_order": bars.FIVE_MINUTE_BARS_EVENT_ORDER_SQL,
    "five_minute_bars_from_minute_tier": bars.FIVE_MINUTE_BARS_FROM_MINUTE_TIER_SQL,
    "bars_at_width": bars.FIFTEEN_MINUTE_BARS_SQL,
    "minute_bars_floored": bars.FLOORED_MINUTE_BARS_SQL,
    "bucket_starts": bars.BUCKET_STARTS_SQL,
    "latest_tick_ids": bars.LATEST_TICK_IDS_SQL,
    "latest_tick_rows": bars.LATEST_TICK_ROWS_SQL,
    "superseded_ticks": bars.SUPERSEDED_TICKS_SQL,
    "ordered_five_minute_bars": bars.ORDERED_FIVE_MINUTE_BARS_SQL,
    "arrival_event_disagreements": bars.ARRIVAL_EVENT_DISAGREEMENTS_SQL,
    "latest_price": bars.LATEST_PRICE_SQL,
    "daily_last_price": bars.DAILY_LAST_PRICE_SQL,
    "symbol_minute_coverage": bars.SYMBOL_MINUTE_COVERAGE_SQL,
    "symbol_five_minute_series": bars.SYMBOL_FIVE_MINUTE_SERIES_SQL,
    "tick_gaps_in_session": bars.TICK_GAPS_SQL,
    "daily_candles": bars.DAILY_CANDLES_SQL,
    "session_price_grid": bars.SESSION_PRICE_GRID_SQL,
    "expire_ticks": bars.EXPIRE_TICKS_SQL,
    "archive_pages": feeds.ARCHIVE_PAGES_SQL,
    "recover_rejected_pages": feeds.RECOVER_REJECTED_PAGES_SQL,
    "bar_change_feed": feeds.BAR_CHANGE_FEED_SQL,
    "point_in_time_prices": feeds.POINT_IN_TIME_PRICES_SQL,
    "fill_tick_gaps": feeds.FILL_TICK_GAPS_SQL,
    "return_correlations": feeds.RETURN_CORRELATIONS_SQL,
    "stream_price_alerts": streams.PRICE_ALERTS_SQL,
    "stream_ingest": streams.STREAM_INGEST_SQL,
    "stream_bars": streams.STREAM_BARS_SQL,
    "stream_pages_to_bars": streams.STREAM_PAGES_TO_BARS_SQL,
    "stream_minute_bars": streams.STREAM_MINUTE_BARS_SQL,
    "stream_latest_price": streams.LAST_RECEIVED_PRICE_SQL,
    "stream_latest_token": streams.STREAM_LATEST_TOKEN_SQL,
    "stream_reject_counts": streams.REJECT_COUNTS_SQL,
}

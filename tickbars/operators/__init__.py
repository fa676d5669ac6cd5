"""DataFrame -> DataFrame steps of the tick and bar dataflow."""

from tickbars.operators.extract import (
    bucket_starts,
    extract_between,
    extract_quote,
    extract_token,
    parse_prices,
    resolve_quote_times,
)
from tickbars.operators.filters import expire_before, filter_minute_edge, filter_session
from tickbars.operators.joins import rows_at_ids, superseded_rows
from tickbars.operators.ordering import number_rows, order_bars
from tickbars.operators.rollups import (
    bars,
    dedup_keep_latest,
    five_minute_bars,
    last_by_arrival,
    last_by_time,
    latest_ids,
    merge_keep_latest,
    one_minute_bars,
)

__all__ = [
    "bars",
    "bucket_starts",
    "dedup_keep_latest",
    "expire_before",
    "extract_between",
    "extract_quote",
    "extract_token",
    "filter_minute_edge",
    "filter_session",
    "five_minute_bars",
    "last_by_arrival",
    "last_by_time",
    "latest_ids",
    "merge_keep_latest",
    "number_rows",
    "one_minute_bars",
    "order_bars",
    "parse_prices",
    "resolve_quote_times",
    "rows_at_ids",
    "superseded_rows",
]

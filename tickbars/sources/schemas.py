"""Fixed schemas of every table the jobs read or write.

Tables are always read with these declared schemas, never inferred, so a scan
costs no extra pass and a drifting file fails loudly instead of silently
changing types.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# A captured quote page: poll time is exchange wall clock, capture time an
# instant.
PAGE_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("code", StringType()),
        StructField("polled_at", TimestampNTZType()),
        StructField("captured_at", TimestampType()),
        StructField("status", IntegerType()),
        StructField("body", StringType()),
    ]
)

# The shape shared by the tick tier and both bar tiers; ``date`` is the
# calendar date of ``datetime`` and the partition column of stored tiers.
SERIES_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("code", StringType()),
        StructField("value", DoubleType()),
        StructField("datetime", TimestampNTZType()),
        StructField("date", DateType()),
    ]
)

# Pages that produced no tick, with the first failure; partitioned by the
# poll date.
REJECT_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("code", StringType()),
        StructField("polled_at", TimestampNTZType()),
        StructField("reason", StringType()),
        StructField("poll_date", DateType()),
    ]
)

SYMBOL_SCHEMA = StructType(
    [
        StructField("code", StringType()),
        StructField("name", StringType()),
        StructField("venue", StringType()),
        StructField("active", BooleanType()),
        StructField("listed_on", DateType()),
    ]
)

# The trading calendar: one row per session, with its first and last minute.
SESSION_SCHEMA = StructType(
    [
        StructField("opens", TimestampNTZType()),
        StructField("closes", TimestampNTZType()),
        StructField("date", DateType()),
    ]
)

# Generic web pages, for marker extraction over arbitrary documents.
TEXT_PAGE_SCHEMA = StructType(
    [
        StructField("page_id", LongType()),
        StructField("url", StringType()),
        StructField("html", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "quote_pages": PAGE_SCHEMA,
    "ticks": SERIES_SCHEMA,
    "minute_bars": SERIES_SCHEMA,
    "five_minute_bars": SERIES_SCHEMA,
    "symbols": SYMBOL_SCHEMA,
    "trading_sessions": SESSION_SCHEMA,
    "pages": TEXT_PAGE_SCHEMA,
}

"""Field extraction from page text, as DataFrame steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions.markers import (
    BOARD_END,
    BOARD_START,
    FIELD_END,
    PRICE_START,
    TIME_START,
    TOKEN_END,
    TOKEN_START,
    board_fields,
    end_position,
    marker_span,
    token_field,
)
from tickbars.functions.prices import parse_price
from tickbars.functions.times import floor_time, resolve_quote_time


def extract_between(
    df: DataFrame,
    col: str,
    start: str,
    end: str,
    content: str = "content",
    reason: str = "reason",
) -> DataFrame:
    """Add the text between two literal markers and, on failure, why.

    ``reason`` is ``no_text`` (input NULL), ``start_missing`` or
    ``end_missing``; ``content`` is NULL whenever ``reason`` is set and may be
    ``''`` on success.
    """
    text = F.col(col)
    span, missing = marker_span(text, start, end)
    why = F.when(text.isNull(), F.lit("no_text")).when(
        missing.isNotNull(), F.concat(missing, F.lit("_missing"))
    )
    return df.withColumn(content, F.when(why.isNull(), span)).withColumn(reason, why)


def extract_quote(
    df: DataFrame,
    body: str = "body",
    board: tuple[str, str] = (BOARD_START, BOARD_END),
    price: tuple[str, str] = (PRICE_START, FIELD_END),
    time: tuple[str, str] = (TIME_START, FIELD_END),
    keep_partial: bool = False,
) -> DataFrame:
    """Add ``price_text``, ``time_label`` and ``reason`` cut from each page.

    Fields are NULL whenever ``reason`` is set, unless ``keep_partial`` asks
    for each field found on its own (see :func:`board_fields`).

    The board is cut once into its own column and both fields are searched
    inside it, so a page is scanned for the board only once.  The body column
    is kept; drop it before any shuffle.
    """
    board_text, board_missing = marker_span(F.col(body), *board)
    staged = df.withColumn("_board", board_text).withColumn("_board_missing", board_missing)
    fields = board_fields(
        F.col("_board"), F.col("_board_missing"), F.col(body), price, time, keep_partial
    )
    return staged.select(
        *df.columns,
        fields["price_text"].alias("price_text"),
        fields["time_label"].alias("time_label"),
        fields["reason"].alias("reason"),
    )


def extract_token(
    df: DataFrame, body: str = "body", start: str = TOKEN_START, end: str = TOKEN_END
) -> DataFrame:
    """Add the embedded access ``token`` and, when it is missing, ``reason``.

    The markers' positions are columns of their own, so each page is searched
    for them only once.
    """
    placed = df.withColumn("_start", F.instr(F.col(body), start))
    placed = placed.withColumn("_end", end_position(F.col(body), start, F.col("_start"), end))
    token, reason = token_field(F.col(body), F.col("_start"), F.col("_end"), start)
    return placed.withColumn("token", token).withColumn("reason", reason).drop("_start", "_end")


def parse_prices(df: DataFrame, col: str = "price_text", out: str = "value") -> DataFrame:
    """Add the numeric price of a price text (NULL when it is not a plain number)."""
    return df.withColumn(out, parse_price(F.col(col)))


def resolve_quote_times(
    df: DataFrame,
    label: str = "time_label",
    polled_at: str = "polled_at",
    out: str = "datetime",
    close: str = "15:30",
) -> DataFrame:
    """Add the full quote time completed from a time label and the poll time."""
    return df.withColumn(out, resolve_quote_time(F.col(label), F.col(polled_at), close))


def bucket_starts(
    df: DataFrame, col: str = "datetime", minutes: int = 5, out: str = "bucket"
) -> DataFrame:
    """Label each row with the start of its ``minutes``-wide bucket within the hour."""
    return df.withColumn(out, floor_time(F.col(col), minutes))

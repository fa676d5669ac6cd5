"""Literal marker extraction from page text.

A field is the text after the first occurrence of a start marker up to the
first occurrence of an end marker that begins after it.  Markers are literal
and case-sensitive; nothing is trimmed, unescaped or balanced, and a match may
span lines.  Positions count characters, so multi-byte text is safe.

``regexp_extract`` cannot tell a missing marker from empty content and
``substring_index`` returns the whole input on a miss, so the span is computed
from ``instr``/``locate`` positions instead.  Everything stays inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers of a quote page: the price board runs from BOARD_START to BOARD_END;
# inside it the price text and the time label each run to FIELD_END.
BOARD_START = '"mainStocksPriceBoard":'
BOARD_END = "otherExchanges"
PRICE_START = '"price":"'
TIME_START = '"priceDateTime":"'
FIELD_END = '",'
# The layout that pages changed to: another name for the price, and fields that may end their object.
NEW_PRICE_STARTS = (PRICE_START, '"lastPrice":"')
NEW_FIELD_END = '"'
# Marker of the access token embedded in a page, anywhere in the body.
TOKEN_START = '"stocksJwtToken":"'
TOKEN_END = '",'


def marker_span(text: Column, start: str, end: str) -> tuple[Column, Column]:
    """Return ``(content, missing)`` for the span between two literal markers.

    ``content`` is the text between the markers (``''`` when they touch) and
    NULL on failure.  ``missing`` is ``'start'`` when the start marker never
    occurs, ``'end'`` when no end marker follows it, and NULL on success or
    when ``text`` is NULL (callers name that case themselves).  An empty start
    matches at the first character; an empty end yields ``''``.
    """
    start_at = F.instr(text, start)  # 1-based, 0 when absent
    return cut_span(text, start, start_at, end_position(text, start, start_at, end))


def end_position(text: Column, start: str, start_at: Column, end: str) -> Column:
    """Where the end marker of a span begins (0 when absent), ``start_at`` being its start marker's place."""
    begin = start_at + F.lit(len(start))
    # locate() with an empty needle always answers 1; an empty end marker
    # simply closes the span where it opens.
    return begin if end == "" else F.call_function("locate", F.lit(end), text, begin)


def cut_span(text: Column, start: str, start_at: Column, end_at: Column) -> tuple[Column, Column]:
    """``(content, missing)`` of :func:`marker_span`, from the markers' positions."""
    begin = start_at + F.lit(len(start))
    found = (start_at > 0) & (end_at > 0)
    content = F.when(found, text.substr(begin, end_at - begin))
    missing = F.when(start_at == 0, F.lit("start")).when(end_at == 0, F.lit("end"))
    return content, missing


def board_fields(
    board: Column,
    board_missing: Column,
    body: Column,
    price: tuple[str, str] = (PRICE_START, FIELD_END),
    time: tuple[str, str] = (TIME_START, FIELD_END),
    keep_partial: bool = False,
) -> dict[str, Column]:
    """Price text, time label and first failure reason of a quote page.

    ``board`` is the page's price board cut out with :func:`marker_span`
    (markers ``BOARD_START``/``BOARD_END``) and ``board_missing`` its failure.
    Cutting the fields from the board means prices elsewhere on the page (an
    index, other exchanges) are never taken.  ``reason`` is the first failure
    in the order ``no_body``, ``board_start``, ``board_end``,
    ``price_start``, ``price_end``, ``time_start``, ``time_end``; both fields
    are NULL when it is set and may be empty strings on success.  With
    ``keep_partial`` each field is kept whenever its own span was found in
    the board, whatever happened to the other one.
    """
    price_text, price_missing = marker_span(board, *price)
    time_label, time_missing = marker_span(board, *time)
    reason = (
        F.when(body.isNull(), F.lit("no_body"))
        .when(board_missing.isNotNull(), F.concat(F.lit("board_"), board_missing))
        .when(price_missing.isNotNull(), F.concat(F.lit("price_"), price_missing))
        .when(time_missing.isNotNull(), F.concat(F.lit("time_"), time_missing))
    )
    if keep_partial:
        return {"price_text": price_text, "time_label": time_label, "reason": reason}
    return {
        "price_text": F.when(reason.isNull(), price_text),
        "time_label": F.when(reason.isNull(), time_label),
        "reason": reason,
    }


def first_marked(text: Column, starts: Sequence[str], end: str) -> tuple[Column, Column]:
    """As :func:`marker_span`, with the first of several start markers that occurs at all."""
    content, missing = marker_span(text, starts[-1], end)
    for start in reversed(starts[:-1]):
        occurs = F.instr(text, start) > 0
        cut, cut_missing = marker_span(text, start, end)
        content, missing = F.when(occurs, cut).otherwise(content), F.when(occurs, cut_missing).otherwise(missing)
    return content, missing


def redact_spans(text: Column, start: str = TOKEN_START, end: str = TOKEN_END) -> tuple[Column, Column]:
    """``(redacted, count)``: every text between the two markers replaced by ``REDACTED``.

    Spans are taken from left to right without overlap and the markers stay.
    A start marker that no end marker follows, as in a truncated page, blots
    out the rest.  The count is 0 for a NULL text.
    """
    span = rf"(?s)(\Q{start}\E).*?(\Q{end}\E|\z)"
    count = F.coalesce(F.regexp_count(text, F.lit(span)), F.lit(0)).cast("long")
    return F.regexp_replace(text, span, "$1REDACTED$2"), count


def token_field(
    body: Column, start_at: Column, end_at: Column, start: str = TOKEN_START
) -> tuple[Column, Column]:
    """``(token, reason)`` for the access token embedded anywhere in a page.

    ``start_at`` and ``end_at`` are the positions of its markers.
    ``reason`` is ``no_body``, ``token_start`` or ``token_end``; the token is
    opaque and returned as found (possibly empty), never decoded or trimmed.
    """
    token, missing = cut_span(body, start, start_at, end_at)
    reason = F.when(body.isNull(), F.lit("no_body")).when(
        missing.isNotNull(), F.concat(F.lit("token_"), missing)
    )
    return F.when(reason.isNull(), token), reason

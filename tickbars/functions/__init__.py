"""Column expressions built only from Spark's built-in functions."""

from tickbars.functions.markers import (
    BOARD_END,
    BOARD_START,
    FIELD_END,
    PRICE_START,
    TIME_START,
    TOKEN_END,
    TOKEN_START,
    board_fields,
    marker_span,
    token_field,
)
from tickbars.functions.times import (
    epoch_micros,
    floor_time,
    resolve_quote_time,
    wall_clock,
)
from tickbars.functions.ordering import time_then_id

__all__ = [
    "BOARD_END",
    "board_fields",
    "BOARD_START",
    "FIELD_END",
    "PRICE_START",
    "TIME_START",
    "TOKEN_END",
    "TOKEN_START",
    "epoch_micros",
    "floor_time",
    "marker_span",
    "resolve_quote_time",
    "time_then_id",
    "token_field",
    "wall_clock",
]

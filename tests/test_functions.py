"""Column functions: marker extraction, prices, time labels, buckets, filters."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickbars.functions import epoch_micros, floor_time, resolve_quote_time, wall_clock
from tickbars.operators import extract_between, filter_minute_edge, filter_session
from tickbars.operators.filters import expire_before

# (name, text, start, end, content, reason)
MARKER_CASES = [
    ("one span", "<b>up 3</b>", "<b>", "</b>", "up 3", None),
    ("first span wins", "<b>one</b><b>two</b>", "<b>", "</b>", "one", None),
    ("no start", "up 3</b>", "<b>", "</b>", None, "start_missing"),
    ("no end", "<b>up 3", "<b>", "</b>", None, "end_missing"),
    ("empty content", "<b></b>", "<b>", "</b>", "", None),
    ("end marker also before start", "</b>x<b>y</b>", "<b>", "</b>", "y", None),
    ("nesting is not balanced", "<b>a<b>c</b></b>", "<b>", "</b>", "a<b>c", None),
    ("markers are literal", "a.*b[c", ".*", "[", "b", None),
    ("multi-byte text and newline", "株<b>終\n値</b>", "<b>", "</b>", "終\n値", None),
    ("empty start marker", "ab;", "", ";", "ab", None),
    ("empty end marker", "<b>x", "<b>", "", "", None),
    ("start marker at the very end", "xx<b>", "<b>", "</b>", None, "end_missing"),
    ("case sensitive", "<B>x</B>", "<b>", "</b>", None, "start_missing"),
    ("null text", None, "<b>", "</b>", None, "no_text"),
]


@pytest.mark.parametrize("name,text,start,end,content,reason", MARKER_CASES, ids=[c[0] for c in MARKER_CASES])
def test_extract_between(spark, name, text, start, end, content, reason):
    df = spark.createDataFrame([(text,)], "t string")
    row = extract_between(df, "t", start, end).first()
    assert (row["content"], row["reason"]) == (content, reason)


PRICE_CASES = [
    ("2,845.5", 2845.5),
    ("1,2,3", 123.0),
    ("-5", -5.0),
    ("+7", 7.0),
    (" 1,000 ", 1000.0),
    ("---", None),
    ("-", None),
    ("", None),
    ("NaN", None),
    ("12d", None),
    ("1.", None),
    (".5", None),
    ("12\n", None),
    (None, None),
]


LABEL_CASES = [
    ("12/30", "2025-01-02 09:00:00", dt.datetime(2025, 12, 30, 15, 30)),
    ("2/28", "2025-03-03 09:00:00", dt.datetime(2025, 2, 28, 15, 30)),
    ("02/28", "2025-03-03 09:00:00", dt.datetime(2025, 2, 28, 15, 30)),
    ("09:05:30", "2025-03-03 09:06:00", dt.datetime(2025, 3, 3, 9, 5, 30)),
    ("9:00", "2025-03-03 09:01:02", dt.datetime(2025, 3, 3, 9, 0)),
    ("23:59", "2025-03-03 09:01:02", dt.datetime(2025, 3, 3, 23, 59)),
    ("02/29", "2025-03-03 09:00:00", None),
    ("2/29", "2024-03-03 09:00:00", dt.datetime(2024, 2, 29, 15, 30)),
    ("2024/12/30", "2025-01-02 09:00:00", None),
    ("", "2025-03-03 09:00:00", None),
    ("--:--", "2025-03-03 09:00:00", None),
    ("24:00", "2025-03-03 09:00:00", None),
    ("9:5", "2025-03-03 09:00:00", None),
    (" 9:05", "2025-03-03 09:00:00", None),
    ("9:05\n", "2025-03-03 09:00:00", None),
    ("close", "2025-03-03 09:00:00", None),
    ("13/01", "2025-03-03 09:00:00", None),
]


def test_resolve_quote_time(spark):
    rows = [(label, dt.datetime.fromisoformat(p)) for label, p, _ in LABEL_CASES]
    df = spark.createDataFrame(rows, "label string, polled_at timestamp_ntz")
    got = [r[0] for r in df.select(resolve_quote_time(F.col("label"), F.col("polled_at"))).collect()]
    assert got == [want for _, _, want in LABEL_CASES]


def test_floor_time_is_zone_free(spark):
    cases = [
        (dt.datetime(2025, 3, 3, 9, 4, 59, 999000), 5, dt.datetime(2025, 3, 3, 9, 0)),
        (dt.datetime(2025, 3, 3, 9, 5), 5, dt.datetime(2025, 3, 3, 9, 5)),
        (dt.datetime(2025, 3, 3, 23, 59, 59), 5, dt.datetime(2025, 3, 3, 23, 55)),
        (dt.datetime(2024, 3, 10, 2, 33, 20, 500000), 5, dt.datetime(2024, 3, 10, 2, 30)),
        (dt.datetime(2025, 3, 3, 9, 59, 30), 15, dt.datetime(2025, 3, 3, 9, 45)),
        (dt.datetime(2025, 3, 3, 9, 59, 30), 1, dt.datetime(2025, 3, 3, 9, 59)),
        (None, 5, None),
    ]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            for ts, width, want in cases:
                df = spark.createDataFrame([(ts,)], "t timestamp_ntz")
                assert df.select(floor_time(F.col("t"), width)).first()[0] == want, (zone, ts, width)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_floor_time_rejects_widths_that_do_not_divide_an_hour():
    with pytest.raises(ValueError):
        floor_time(F.col("t"), 7)


def test_epoch_micros_and_wall_clock(spark):
    ts = dt.datetime(2027, 1, 1, 9, 0, 0, 123456)
    df = spark.createDataFrame([(ts,)], "t timestamp_ntz")
    micros = df.select(epoch_micros(F.col("t"))).first()[0]
    assert micros == int((ts - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    instant = spark.createDataFrame([(dt.datetime(2027, 1, 1, 0, 0, tzinfo=dt.timezone.utc),)], "c timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert instant.select(wall_clock(F.col("c"), 9)).first()[0] == dt.datetime(2027, 1, 1, 9, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_session_and_minute_edge_filters(spark):
    times = [
        dt.datetime(2025, 3, 3, 8, 59, 59),
        dt.datetime(2025, 3, 3, 9, 0, 0),
        dt.datetime(2025, 3, 3, 17, 0, 59, 900000),
        dt.datetime(2025, 3, 3, 17, 1, 0),
    ]
    df = spark.createDataFrame([(t,) for t in times], "polled_at timestamp_ntz")
    assert [r[0] for r in filter_session(df).collect()] == times[1:3]
    assert filter_session(df, start=1020, end=540).count() == 0
    seconds = [dt.datetime(2025, 3, 3, 9, 0, s) for s in (58, 59, 2, 3)]
    edge = spark.createDataFrame([(t,) for t in seconds], "polled_at timestamp_ntz")
    assert [r[0] for r in filter_minute_edge(edge).collect()] == seconds[1:3]


def test_expire_before_boundaries(spark):
    rows = [
        (1, dt.datetime(2025, 3, 2, 23, 59, 59, 999999)),
        (2, dt.datetime(2025, 3, 3, 0, 0)),
        (3, None),
        (4, dt.datetime(2025, 12, 30, 15, 30)),
    ]
    df = spark.createDataFrame(rows, "id long, datetime timestamp_ntz")
    kept = sorted(r[0] for r in expire_before(df, dt.date(2025, 3, 3)).collect())
    assert kept == [2, 3, 4]

"""A worked trading day, end to end: pages -> ticks -> bars -> stream -> retention."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tickbars.operators import five_minute_bars, one_minute_bars
from tickbars.operators.extract import extract_token
from tickbars.operators.maintenance import backfill, compact, current_bars, purge, refresh_bars
from tickbars.sources.schemas import PAGE_SCHEMA, SERIES_SCHEMA
from tickbars.sources.store import TierStore
from tickbars.streaming.flows import file_stream, stream_bars

# Pages below are made up for the test.  The prices "1" and "2" sit outside
# the price board and must never be taken.
TEMPLATE = (
    '<html>"stocksJwtToken":"dummy-token","index":{"price":"1","x":0},'
    '"mainStocksPriceBoard":{"price":"%s","priceDateTime":"%s",'
    '"otherExchanges":[{"price":"2","x":0}]}</html>'
)
DAY = dt.date(2025, 3, 3)
# Tick files land in one folder per micro-batch: batch=<n>/part-*.parquet.
LANDED = StructType(SERIES_SCHEMA.fields + [StructField("batch", IntegerType())])

# id, code, poll time, price text, time label; None body means a busy page.
POLLS = [
    (1, "AAA", "08:59:59", "1,000", "02/28"),
    (2, "AAA", "09:00:00", "1,000", "02/28"),
    (3, "AAA", "09:00:59", "1,010.5", "09:00"),
    (4, "AAA", "09:01:02", "1,012", "9:00"),
    (5, "AAA", "09:01:30", "1,099", "09:01"),
    (6, "AAA", "09:04:59", "1,020", "09:04"),
    (7, "AAA", "09:05:01", "1,025", "09:05"),
    (8, "AAA", "09:06:00", "1,018", "09:03"),
    (9, "BBB", "09:06:01", "980", "09:04"),
    (10, "BBB", "09:06:02", "---", "09:06"),
    (11, "BBB", "09:07:00", "981", "--:--"),
    (12, "BBB", "09:07:01", None, None),
    (13, "AAA", "17:00:59", "1,030", "15:30"),
    (14, "AAA", "17:01:00", "1,031", "15:30"),
]


def at(clock: str, day: dt.date = DAY) -> dt.datetime:
    return dt.datetime.combine(day, dt.time.fromisoformat(clock))


def page_rows():
    rows = []
    for pid, code, clock, price, label in POLLS:
        polled = at(clock)
        body = "<html>busy</html>" if price is None else TEMPLATE % (price, label)
        captured = (polled - dt.timedelta(hours=9)).replace(tzinfo=dt.timezone.utc)
        rows.append((pid, code, polled, captured, 200, body))
    return rows


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame(page_rows(), PAGE_SCHEMA)


EXPECTED_TICKS = {
    2: ("AAA", 1000.0, dt.datetime(2025, 2, 28, 15, 30)),
    3: ("AAA", 1010.5, at("09:00")),
    4: ("AAA", 1012.0, at("09:00")),
    6: ("AAA", 1020.0, at("09:04")),
    7: ("AAA", 1025.0, at("09:05")),
    8: ("AAA", 1018.0, at("09:03")),
    9: ("BBB", 980.0, at("09:04")),
    13: ("AAA", 1030.0, at("15:30")),
}
EXPECTED_REJECTS = {10: "bad_price", 11: "bad_time", 12: "board_start"}


def test_token(pages):
    tokens = {r["token"] for r in extract_token(pages).collect()}
    assert tokens == {"dummy-token", None}


def ticks_of(spark, ids):
    return spark.createDataFrame(
        [(i, *EXPECTED_TICKS[i]) for i in ids], "id long, code string, value double, datetime timestamp_ntz"
    )


def test_bars_both_orders(spark):
    ticks = ticks_of(spark, EXPECTED_TICKS)
    minute_ids = sorted(r["id"] for r in one_minute_bars(ticks).collect())
    assert minute_ids == [2, 4, 6, 7, 8, 9, 13]
    arrival = {(r["code"], r["datetime"]): (r["id"], r["value"]) for r in five_minute_bars(ticks).collect()}
    assert arrival == {
        ("AAA", dt.datetime(2025, 2, 28, 15, 30)): (2, 1000.0),
        ("AAA", at("09:00")): (8, 1018.0),
        ("BBB", at("09:00")): (9, 980.0),
        ("AAA", at("09:05")): (7, 1025.0),
        ("AAA", at("15:30")): (13, 1030.0),
    }
    event = {(r["code"], r["datetime"]): (r["id"], r["value"]) for r in five_minute_bars(ticks, "event_time").collect()}
    assert event[("AAA", at("09:00"))] == (6, 1020.0)
    cascaded = five_minute_bars(one_minute_bars(ticks))
    assert sorted(cascaded.collect()) == sorted(five_minute_bars(ticks).collect())


def tier(store, name):
    return sorted(tuple(r) for r in store.read(name).collect())


def test_backfill_refresh_and_retention(spark, pages, workdir):
    store = TierStore(spark, os.path.join(workdir, "store")).create()
    backfill(store, pages)
    assert sorted(r["id"] for r in store.read("ticks").collect()) == sorted(EXPECTED_TICKS)
    assert sorted(r["id"] for r in store.read("rejects").collect()) == sorted(EXPECTED_REJECTS)
    assert len(tier(store, "minute_bars")) == 7
    assert len(tier(store, "five_minute_bars")) == 5

    before = {name: tier(store, name) for name in ("ticks", "minute_bars", "five_minute_bars")}
    backfill(store, pages)
    refresh_bars(store, store.read("ticks"))
    refresh_bars(store, store.read("ticks"))
    assert {name: tier(store, name) for name in before} == before

    status = purge(store, DAY)
    assert status == [("ticks", 1, 7, "OK"), ("minute_bars", 1, 6, "OK"), ("five_minute_bars", 1, 4, "OK")]
    assert len(tier(store, "ticks")) == 7
    assert len(tier(store, "minute_bars")) == 6
    assert len(tier(store, "five_minute_bars")) == 4
    assert purge(store, DAY) == [("ticks", 0, 7, "OK"), ("minute_bars", 0, 6, "OK"), ("five_minute_bars", 0, 4, "OK")]


def test_purge_reports_a_failing_tier_and_goes_on(spark, workdir):
    store = TierStore(spark, os.path.join(workdir, "store")).create()
    store.append("ticks", ticks_of(spark, EXPECTED_TICKS).withColumn("date", F.to_date("datetime")))
    status = purge(store, DAY, tiers=("ticks", "no_such_tier", "minute_bars"))
    assert status == [("ticks", 1, 7, "OK"), ("no_such_tier", None, None, "FAILED"), ("minute_bars", 0, 0, "OK")]


def test_stream_with_restarts(spark, workdir):
    landing = os.path.join(workdir, "landing")
    checkpoint = os.path.join(workdir, "checkpoint")
    store = TierStore(spark, os.path.join(workdir, "store")).create()
    seen = []
    for n, ids in enumerate(([2, 3, 4], [6, 7], [8, 9, 13])):
        ticks_of(spark, ids).withColumn("date", F.to_date("datetime")).coalesce(1).write.parquet(
            os.path.join(landing, f"batch={n}")
        )
        source = file_stream(spark, landing, LANDED, "*.parquet")
        query = stream_bars(source.drop("batch"), store, checkpoint, {"availableNow": True})
        query.awaitTermination()
        bar = current_bars(store, "five_minute_bars").where((F.col("code") == "AAA") & (F.col("datetime") == at("09:00")))
        seen.append(bar.first()["value"])
    assert seen == [1012.0, 1020.0, 1018.0]
    batch = TierStore(spark, os.path.join(workdir, "batch")).create()
    refresh_bars(batch, ticks_of(spark, EXPECTED_TICKS))
    compact(store)
    for name in ("minute_bars", "five_minute_bars"):
        assert tier(store, name) == tier(batch, name)

"""Physical plan checks: the plans we want at scale, not just right answers."""

from __future__ import annotations

import datetime as dt
import io
import os
import re
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from tickbars.operators import five_minute_bars, one_minute_bars
from tickbars.plans import bars, feeds, pages
from tickbars.sources.files import read_table, scan_tier
from tickbars.sources.store import TierStore

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_no_python_in_any_lazy_job(spark, small):
    jobs = [
        pages.extract_quote_fields, pages.parse_prices, pages.resolve_quote_times, pages.page_tokens,
        pages.latest_token, pages.capture_lag, pages.unknown_symbol_pages, pages.unpolled_symbols,
        pages.sample_pages, pages.approx_symbols_per_day, pages.reject_summary, pages.misdated_quotes,
        bars.minute_bars_from_ticks, bars.five_minute_bars_event_order, bars.arrival_event_disagreements,
        bars.daily_last_price, bars.latest_price, bars.symbol_minute_coverage, bars.approx_daily_price_quantiles,
    ]
    for job in jobs:
        text = plan(job(spark, small))
        assert not any(node in text for node in PYTHON_NODES), job.__name__


def test_rollups_are_hash_aggregates_without_joins(spark, small):
    ticks = read_table(spark, small, "ticks")
    for df in (one_minute_bars(ticks), five_minute_bars(ticks), five_minute_bars(ticks, "event_time"),
               bars.daily_last_price(spark, small)):
        text = plan(df)
        assert "HashAggregate" in text and "SortAggregate" not in text
        assert "Join" not in text


def test_superseded_rows_need_one_exchange(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(bars.superseded_ticks(spark, small))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1


def test_latest_token_reads_pages_once(spark, small):
    # A string winner cannot live in a hash-aggregate buffer, so this one
    # aggregates by sort; it still needs no join and no second page scan.
    text = plan(pages.latest_token(spark, small))
    assert "Join" not in text
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1


def test_known_prices_are_reduced_in_one_scan_of_the_pages(spark, small, monkeypatch):
    # Neither a join nor an aggregate may hold every page id: memory would grow with the pages.
    stored = []
    monkeypatch.setattr(feeds, "materialize", lambda df: stored.append(plan(df)) or df.localCheckpoint(), raising=False)
    rest = plan(feeds.point_in_time_prices(spark, small))
    text = "".join(stored)
    assert "Join" not in text + rest and "quote_pages" not in rest
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1
    keys = re.findall(r"^Keys \[\d+\]: (.*)$", text, re.M)
    assert keys and not any(re.search(r"\bid#", k) for k in keys)


def test_retention_filter_reaches_the_scan(spark, small):
    text = plan(bars.expire_ticks(spark, small))
    assert "PushedFilters: [Or(GreaterThanOrEqual(datetime" in text


def test_tier_scan_prunes_partitions(spark, small, workdir):
    store = TierStore(spark, os.path.join(workdir, "store")).create()
    store.load("minute_bars", read_table(spark, small, "minute_bars"))
    df = scan_tier(spark, store.path("minute_bars"), dt.date(2027, 1, 4), dt.date(2027, 1, 5))
    text = plan(df)
    assert "PartitionFilters: [isnotnull(date" in text
    dates = {r["date"] for r in df.select("date").distinct().collect()}
    assert dates <= {dt.date(2027, 1, 4), dt.date(2027, 1, 5)}


def test_global_numbering_has_no_single_partition_stage(spark, small):
    ticks = read_table(spark, small, "ticks")
    from tickbars.operators.ordering import bar_order, number_rows

    text = plan(number_rows(five_minute_bars(ticks), bar_order()))
    assert "SinglePartition" not in text and "Window" not in text


def test_symbol_series_filters_reach_the_scan(spark, small):
    text = plan(bars.symbol_five_minute_series(spark, small, code="9649"))
    assert "PushedFilters: [IsNotNull(code), IsNotNull(datetime), EqualTo(code,9649)" in text


def test_refresh_reads_only_touched_partitions(spark, small, workdir):
    from tickbars.operators.maintenance import with_date
    from tickbars.operators.rollups import merge_keep_latest

    store = TierStore(spark, os.path.join(workdir, "store")).create()
    store.load("minute_bars", read_table(spark, small, "minute_bars"))
    day = dt.date(2027, 1, 5)
    fresh = with_date(read_table(spark, small, "ticks").select("id", "code", "value", "datetime"))
    text = plan(merge_keep_latest(store.read_dates("minute_bars", [day]), fresh))
    assert f"PartitionFilters: [isnotnull(date#" in text and f"= {day})]" in text
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1


def test_exactly_once_check_never_shuffles_stored_ids(spark, small, workdir):
    from tickbars.operators.maintenance import with_date

    store = TierStore(spark, os.path.join(workdir, "store"))
    ticks = read_table(spark, small, "ticks")
    store.load("ticks", ticks)
    one_day = ticks.where(F.col("date") == F.lit(dt.date(2027, 1, 5)))
    batch = with_date(one_day.select("id", "code", "value", "datetime"))
    text = plan(store.unstored("ticks", batch))
    sections = re.split(r"\n(?=\(\d+\) )", text)
    stored_scans = [s for s in sections if re.match(r"\(\d+\) Scan parquet", s) and "/store/ticks" in s]
    assert stored_scans and "BroadcastHashJoin" in text and "LeftSemi" in text
    assert all("PartitionFilters: [isnotnull(date" in s for s in stored_scans)
    assert store.unstored("ticks", batch).count() == 0


def test_broadcast_only_below_a_checked_row_bound(spark):
    from tickbars.session import broadcast_if_small, fits

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(0, 1000).withColumnRenamed("id", "k")
        small_side = spark.range(0, 10).withColumnRenamed("id", "k")
        assert fits(small_side, 10) and not fits(small_side, 9)
        joined = big.join(broadcast_if_small(small_side, 10), "k", "left_anti")
        assert "BroadcastHashJoin" in plan(joined)
        refused = big.join(broadcast_if_small(small_side, 5), "k", "left_anti")
        assert "BroadcastHashJoin" not in plan(refused)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

"""Tier store behaviour: partition-level rewrites, idempotent appends, stream ingest."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tests.test_worked_day import page_rows
from tickbars.operators.maintenance import BAR_TIERS, append_bars, append_ticks, compact, current_bars, dedup_tier, refresh_bars
from tickbars.sources.files import read_table
from tickbars.sources.schemas import PAGE_SCHEMA, SERIES_SCHEMA
from tickbars.sources.store import TierStore, stragglers
from tickbars.streaming.flows import file_stream, stream_ticks

LANDED_PAGES = StructType(PAGE_SCHEMA.fields + [StructField("batch", IntegerType())])


def files_by_partition(path):
    out = {}
    for f in glob.glob(os.path.join(path, "date=*", "*.parquet")):
        out.setdefault(os.path.basename(os.path.dirname(f)), set()).add((os.path.basename(f), os.path.getmtime(f)))
    return out


def test_refresh_rewrites_only_touched_dates(spark, small, workdir):
    store = TierStore(spark, os.path.join(workdir, "store")).create()
    for name in ("minute_bars", "five_minute_bars"):
        store.load(name, read_table(spark, small, name))
    before = {name: files_by_partition(store.path(name)) for name in ("minute_bars", "five_minute_bars")}
    day = dt.date(2027, 1, 5)
    ticks = read_table(spark, small, "ticks").where(F.to_date("datetime") == F.lit(day))
    assert refresh_bars(store, ticks) == [day]
    for name, parts in before.items():
        after = files_by_partition(store.path(name))
        touched = {p for p in parts if parts[p] != after.get(p)}
        assert touched <= {f"date={day}"}, (name, touched)
    rows = sorted(tuple(r) for r in store.read("minute_bars").collect())
    refresh_bars(store, ticks)
    assert sorted(tuple(r) for r in store.read("minute_bars").collect()) == rows


def test_append_skips_stored_ids(spark, small, workdir):
    store = TierStore(spark, os.path.join(workdir, "store")).create()
    ticks = read_table(spark, small, "ticks")
    append_ticks(store, ticks)
    append_ticks(store, ticks)
    assert store.read("ticks").count() == ticks.count()


def test_append_of_a_batch_too_large_to_broadcast_skips_stored_ids(spark, small, workdir, monkeypatch):
    monkeypatch.setattr("tickbars.sources.store.BROADCAST_IDS", 0)
    test_append_skips_stored_ids(spark, small, workdir)


def test_old_ids_are_told_from_the_rest_of_a_batch():
    assert stragglers([3, 5, 1000, 1001, 1002], 1100) == [3, 5]
    assert stragglers([3, 500, 1000], 2000) == []  # most of the range remains
    assert stragglers([7, 7], 7) == stragglers([7], 7) == stragglers([], None) == []


def test_one_old_replay_skips_the_row_groups_that_lack_it(spark, workdir):
    store = TierStore(spark, os.path.join(workdir, "store"))
    at = dt.datetime(2027, 1, 5, 9, 1)
    columns = ["code", "value", "datetime", "date"]
    ticks = lambda ids: ids.select("id", F.lit("a"), F.lit(1.0), F.lit(at), F.lit(at.date())).toDF("id", *columns)
    store.append("ticks", ticks(spark.range(0, 1_000_000, 2)))  # too many ids for a Parquet dictionary
    store.append("ticks", ticks(spark.range(2_000_000, 2_000_100)))

    def rows_read(old: int) -> int:
        found = store.ids_like("ticks", [at.date()], [old, 2_000_050, 2_000_051], 2_000_060)
        found.collect()
        leaves = found._jdf.queryExecution().executedPlan().collectLeaves()
        return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))

    assert rows_read(500_001) == 100  # not stored, though within the range of the first file
    assert rows_read(500_000) > 100
    batch = ticks(spark.createDataFrame([(i,) for i in (500_000, 500_001, 2_000_099, 2_000_100)], "id long"))
    assert sorted(r["id"] for r in store.unstored("ticks", batch).collect()) == [500_001, 2_000_100]


def test_dedup_tier_is_idempotent(spark, odd, workdir):
    store = TierStore(spark, os.path.join(workdir, "store")).create()
    store.load("minute_bars", read_table(spark, odd, "minute_bars"))
    dedup_tier(store, "minute_bars")
    once = sorted(tuple(r) for r in store.read("minute_bars").collect())
    dedup_tier(store, "minute_bars")
    assert sorted(tuple(r) for r in store.read("minute_bars").collect()) == once
    keys = store.read("minute_bars").groupBy("code", "datetime").count()
    assert keys.where("count > 1").count() == 0


def test_stream_of_split_ticks_with_restart_equals_one_refresh(spark, odd, workdir):
    from tickbars.streaming.flows import stream_bars

    landed = StructType(SERIES_SCHEMA.fields + [StructField("batch", IntegerType())])
    ticks = read_table(spark, odd, "ticks")
    cuts = ticks.selectExpr("percentile_approx(id, array(0.3, 0.7))").first()[0]
    parts = [
        ticks.where(F.col("id") <= cuts[0]),
        ticks.where((F.col("id") > cuts[0]) & (F.col("id") <= cuts[1])),
        ticks.where(F.col("id") > cuts[1]),
    ]
    landing = os.path.join(workdir, "landing")
    checkpoint = os.path.join(workdir, "checkpoint")
    streamed = TierStore(spark, os.path.join(workdir, "streamed"))
    batch = TierStore(spark, os.path.join(workdir, "batch"))
    for store in (streamed, batch):
        for name in ("minute_bars", "five_minute_bars"):
            store.load(name, read_table(spark, odd, name))
    for n, part in enumerate(parts):
        part.write.parquet(os.path.join(landing, f"batch={n}"))
        if n == 1:
            continue  # two files arrive while the stream is stopped
        source = file_stream(spark, landing, landed, "*.parquet", max_files_per_trigger=1).drop("batch")
        stream_bars(source, streamed, checkpoint, {"availableNow": True}).awaitTermination()
        if n == 0:
            files = {name: files_by_partition(streamed.path(name)) for name in BAR_TIERS}
            assert streamed.read("arrivals").count() <= part.count()  # what is written follows the batch
    assert files == {name: files_by_partition(streamed.path(name)) for name in BAR_TIERS}
    refresh_bars(batch, ticks)
    rows = lambda df: sorted((tuple(r) for r in df.select("id", "code", "value", "datetime", "date").collect()), key=repr)
    want = {name: rows(batch.read(name)) for name in BAR_TIERS}
    assert {name: rows(current_bars(streamed, name)) for name in BAR_TIERS} == want
    append_bars(streamed, parts[0], 0)  # a micro-batch that is run again
    assert compact(streamed) and not compact(streamed)
    assert {name: rows(streamed.read(name)) for name in BAR_TIERS} == want


def test_a_later_batch_wins_where_ids_are_equal(spark, workdir):
    store = TierStore(spark, workdir)
    at = dt.datetime(2027, 1, 5, 9, 1)
    tick = lambda value: spark.createDataFrame([(7, "a", value, at)], "id long, code string, value double, datetime timestamp_ntz")
    for batch, value in enumerate((1.0, None, 3.0)):
        append_bars(store, tick(value), batch)
        assert [r["value"] for r in current_bars(store, "five_minute_bars").collect()] == [value]


def test_append_series_keeps_duplicates_and_existing_files(spark, small, workdir):
    from tickbars.sources.files import append_series

    path = os.path.join(workdir, "ticks")
    ticks = read_table(spark, small, "ticks")
    append_series(ticks, path)
    before = files_by_partition(path)
    append_series(ticks, path)
    after = files_by_partition(path)
    assert all(files <= after[part] for part, files in before.items())
    assert spark.read.parquet(path).count() == 2 * ticks.count()


def test_refresh_handles_ticks_without_quote_time(spark, workdir):
    store = TierStore(spark, os.path.join(workdir, "store"))
    t = dt.datetime(2027, 1, 4, 9, 1)
    ticks = spark.createDataFrame(
        [(1, "AAA", 10.0, t), (2, "AAA", 11.0, None), (3, "AAA", None, None)],
        "id long, code string, value double, datetime timestamp_ntz",
    )
    refresh_bars(store, ticks)
    minute = sorted((tuple(r) for r in store.read("minute_bars").collect()), key=repr)
    assert minute == sorted([(1, "AAA", 10.0, t, dt.date(2027, 1, 4)), (3, "AAA", None, None, None)], key=repr)
    five = {r["id"]: r["datetime"] for r in store.read("five_minute_bars").collect()}
    assert five == {1: dt.datetime(2027, 1, 4, 9, 0), 3: None}
    refresh_bars(store, ticks)
    assert sorted((tuple(r) for r in store.read("minute_bars").collect()), key=repr) == minute


def test_scan_pages_reads_other_formats_with_the_declared_schema(spark, workdir):
    from tickbars.sources.files import scan_pages

    pages = spark.createDataFrame(page_rows(), PAGE_SCHEMA)
    path = os.path.join(workdir, "pages-json")
    pages.write.json(path)
    scanned = {r["id"]: r for r in scan_pages(spark, path, fmt="json").collect()}
    assert len(scanned) == pages.count()
    first = scanned[1]
    assert first["polled_at"] == dt.datetime(2025, 3, 3, 8, 59, 59)
    assert first["captured_local"] == first["polled_at"]
    assert first["body_chars"] == len(page_rows()[0][5])


def test_keyed_stream_views_survive_batches_and_a_restart(spark, odd, workdir):
    from tickbars.plans import pages as page_jobs
    from tickbars.streaming.flows import stream_latest_price, stream_latest_token, stream_reject_counts

    landing_pages = os.path.join(workdir, "pages")
    landing_ticks = os.path.join(workdir, "ticks")
    archive = read_table(spark, odd, "quote_pages")
    ticks = read_table(spark, odd, "ticks")
    page_cut = archive.selectExpr("percentile_approx(id, 0.5)").first()[0]
    tick_cut = ticks.selectExpr("percentile_approx(id, 0.5)").first()[0]
    page_parts = [archive.where(F.col("id") <= page_cut), archive.where(F.col("id") > page_cut)]
    # the second page batch also replays some pages of the first
    page_parts[1] = page_parts[1].unionByName(page_parts[0].where(F.col("status") != 200))
    tick_parts = [ticks.where(F.col("id") <= tick_cut), ticks.where(F.col("id") > tick_cut)]

    page_schema = StructType(PAGE_SCHEMA.fields + [StructField("batch", IntegerType())])
    tick_schema = StructType(SERIES_SCHEMA.fields + [StructField("batch", IntegerType())])
    outs = {k: os.path.join(workdir, k) for k in ("price", "token", "rejects")}
    for n in range(2):
        page_parts[n].write.parquet(os.path.join(landing_pages, f"batch={n}"))
        tick_parts[n].write.parquet(os.path.join(landing_ticks, f"batch={n}"))
        page_stream = file_stream(spark, landing_pages, page_schema, "*.parquet").drop("batch")
        tick_stream = file_stream(spark, landing_ticks, tick_schema, "*.parquet").drop("batch")
        for flow, source, key in (
            (stream_latest_price, tick_stream, "price"),
            (stream_latest_token, page_stream, "token"),
            (stream_reject_counts, page_stream, "rejects"),
        ):
            query = flow(source, outs[key], os.path.join(workdir, f"checkpoint-{key}"), {"availableNow": True})
            query.awaitTermination()

    state = os.path.join(workdir, "checkpoint-rejects", "state", "**")
    assert glob.glob(f"{state}/*.zip", recursive=True) and not glob.glob(f"{state}/*.delta", recursive=True)  # kept on disk

    def table(path, cols):
        return sorted((tuple(r) for r in spark.read.parquet(path).select(*cols).collect()), key=repr)

    want_price = ticks.groupBy("code").agg(F.max("id").alias("id"))
    want_price = want_price.join(ticks, ["code", "id"]).select("code", "id", "value", "datetime")
    assert table(outs["price"], ["code", "id", "value", "datetime"]) == sorted(
        (tuple(r) for r in want_price.collect()), key=repr
    )
    assert table(outs["token"], ["code", "token", "id", "polled_at"]) == sorted(
        (tuple(r) for r in page_jobs.latest_token(spark, odd).collect()), key=repr
    )
    want_rejects = page_jobs.reject_summary(spark, odd).groupBy("code", "reason").agg(F.sum("pages").alias("pages"))
    assert table(outs["rejects"], ["code", "reason", "pages"]) == sorted(
        (tuple(r) for r in want_rejects.collect()), key=repr
    )

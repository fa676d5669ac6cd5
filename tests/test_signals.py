"""Filled gaps, return correlations and price alerts beyond their result SQL."""

import datetime as dt

import numpy as np

from tickbars.operators import maintenance, returns
from tickbars.plans.common import fresh_store
from tickbars.session import new_folder
from tickbars.sources.files import read_table
from tickbars.sources.schemas import SERIES_SCHEMA
from tickbars.streaming import alerts, flows, jobs


def test_filling_gaps_again_adds_nothing(spark, small):
    store = fresh_store(spark, small, ["ticks"])
    pages, sessions = read_table(spark, small, "quote_pages"), read_table(spark, small, "trading_sessions")
    before = store.read("ticks").count()
    added = maintenance.fill_gaps(store, pages, sessions).count()
    assert added > 0 and store.read("ticks").count() == before + added
    assert maintenance.fill_gaps(store, pages.union(pages), sessions).count() == 0


def test_correlations_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(returns, "CODES_PER_BLOCK", 4)
    draw = np.random.default_rng(3)
    series = {f"c{i:02}": [None if draw.random() < 0.2 else float(x) for x in draw.normal(size=12)] for i in range(15)}
    series |= {"flat": [0.5] * 12, "late": [None] * 11 + [1.0], "none": [None] * 12}
    got = {(r.code_a, r.code_b): (r.marks, r.correlation) for r in returns.correlations(spark.createDataFrame(list(series.items()), "code string, returns array<double>")).collect()}
    want = {}
    for a in series:
        for b in series:
            both = np.array([(x, y) for x, y in zip(series[a], series[b]) if x is not None and y is not None])
            if a < b and len(both) >= 2:
                want[a, b] = len(both), None if "flat" in (a, b) else round(np.corrcoef(both.T)[0, 1], 9)
    assert {pair: (n, None if c is None else round(c, 9)) for pair, (n, c) in got.items()} == want


def test_alerts_survive_restarts_between_batches(spark, small):
    """Ticks arrive in five files; the stream stops and starts again after each."""
    ticks, sessions = read_table(spark, small, "ticks"), read_table(spark, small, "trading_sessions")
    landing, out, checkpoint = (new_folder(spark, name) for name in ("landing", "alerts", "checkpoint"))
    bounds = ticks.approxQuantile("id", [0.0, 0.2, 0.4, 0.6, 0.8], 0.0) + [float("inf")]
    for low, high in zip(bounds, bounds[1:]):
        ticks.where(f"id >= {int(low)}" + ("" if high == float("inf") else f" AND id < {int(high)}")).coalesce(1).write.mode("append").parquet(landing)
        stream = flows.file_stream(spark, landing, SERIES_SCHEMA)
        query = alerts.stream_price_alerts(stream, sessions, out, checkpoint, {"availableNow": True})
        query.awaitTermination()
        assert query.exception() is None
    columns = ["id", "code", "datetime", "value", "reference", "change"]
    got = spark.read.schema(alerts.ALERT_SCHEMA).parquet(f"{out}/alerts").select(columns).collect()
    assert sorted(got) == sorted(jobs.stream_price_alerts(spark, small).collect()) and len(got) > 0


def test_a_batch_of_moves(spark):
    at = lambda minute: dt.datetime(2027, 1, 4, 9, minute)
    rows = [(1, "a", 100.0, at(0)), (2, "a", 102.0, at(2)), (3, "a", 90.0, at(1)), (4, "a", 103.0, at(2)), (5, "a", 99.0, at(3)), (6, "b", 5.0, at(0))]
    ticks = spark.createDataFrame(rows, "id long, code string, value double, datetime timestamp_ntz")
    state = spark.createDataFrame([("b", at(0), 4.0), ("c", at(0), 1.0)], alerts.STATE_SCHEMA)
    got = alerts.price_moves(ticks, state, 0.03).collect()
    assert sorted((r.id, r.code, r.reference) for r in got if r.id) == [(4, "a", 100.0), (5, "a", 103.0), (6, "b", 4.0)]
    assert sorted((r.code, r.datetime, r.value) for r in got if not r.id) == [("a", at(3), 99.0), ("b", at(0), 5.0), ("c", at(0), 1.0)]

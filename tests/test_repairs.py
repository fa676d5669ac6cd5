"""Repair of misdated rows, the price check of ingest, and token redaction."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickbars.functions.markers import redact_spans
from tickbars.operators import maintenance
from tickbars.plans.common import fresh_store
from tickbars.sources.files import read_table
from tickbars.sources.store import TIERS

NOW = dt.datetime(2027, 1, 6, 12)


def state(store, names=TIERS):
    return {name: sorted(map(str, store.read(name).collect())) for name in names}


def test_an_interrupted_repair_ends_like_a_whole_one(spark, small, monkeypatch):
    whole, broken = fresh_store(spark, small, TIERS), fresh_store(spark, small, TIERS)
    before = state(whole)
    maintenance.repair_misdated(whole, NOW)
    repaired = state(whole)
    assert repaired != before and len(repaired["ticks"]) == len(before["ticks"])
    maintenance.repair_misdated(whole, NOW)
    assert state(whole) == repaired

    def lost(name, dates):
        raise OSError("storage went away")

    with monkeypatch.context() as patch:
        patch.setattr(broken, "empty_dates", lost)
        with pytest.raises(OSError):
            maintenance.repair_misdated(broken, NOW)
    maintenance.repair_misdated(broken, NOW)
    assert state(broken) == repaired


def test_years_back(spark):
    cases = {
        dt.datetime(2027, 1, 6, 12, 1): dt.datetime(2026, 1, 6, 12, 1),
        dt.datetime(2027, 12, 30, 15, 30): dt.datetime(2026, 12, 30, 15, 30),
        dt.datetime(2029, 1, 6, 12): dt.datetime(2027, 1, 6, 12),
        dt.datetime(2028, 2, 29, 9): dt.datetime(2026, 2, 28, 9),
    }
    rows = spark.createDataFrame([(t,) for t in cases], "t timestamp_ntz")
    now = F.lit(NOW).cast("timestamp_ntz")
    assert {r[0]: r[1] for r in rows.select("t", maintenance.years_back(F.col("t"), now)).collect()} == cases


def test_outliers_go_to_quarantine_once(spark, small):
    store, pages = fresh_store(spark), read_table(spark, small, "quote_pages")
    flagged = maintenance.ingest_checked(store, pages, factor=1.001)
    maintenance.ingest_checked(store, pages, factor=1.001)
    for table, side in (("ticks", ~F.col("quarantined")), ("quarantine", F.col("quarantined"))):
        want = sorted(r.id for r in flagged.where(side).collect())
        assert want and sorted(r.id for r in store.read(table).collect()) == want


def test_redaction(spark):
    # The tokens are made up for the test.
    cases = {
        None: (None, 0),
        "no token": ("no token", 0),
        'x"stocksJwtToken":"ab\nc","y': ('x"stocksJwtToken":"REDACTED","y', 1),
        '"stocksJwtToken":"",': ('"stocksJwtToken":"REDACTED",', 1),
        '"stocksJwtToken":"a","stocksJwtToken":"b': ('"stocksJwtToken":"REDACTED","stocksJwtToken":"REDACTED', 2),
        '"stocksJwtToken":"a"stocksJwtToken":",b",': ('"stocksJwtToken":"REDACTED",b",', 1),
        '"stocksJwtToken":"' + "é" * 200_000: ('"stocksJwtToken":"REDACTED', 1),
    }
    rows = spark.createDataFrame([(t,) for t in cases], "body string")
    got = {r[0]: (r[1], r[2]) for r in rows.select("body", *redact_spans(F.col("body"))).collect()}
    assert got == cases
    again = spark.createDataFrame([(t,) for t, _ in cases.values()], "body string").select("body", redact_spans(F.col("body"))[0])
    assert all(r[0] == r[1] for r in again.collect())

"""What maintenance jobs rewrite, and how often they start Spark jobs."""

import datetime as dt
import os

from tickbars.operators.maintenance import BAR_TIERS, backfill, dedup_tier, purge
from tickbars.plans.common import fresh_store
from tickbars.sources.files import read_table
from tickbars.sources.store import TIERS


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_backfill_with_other_rules_replaces_what_the_pages_gave_before(spark, small):
    pages = read_table(spark, small, "quote_pages")
    half = pages.where("id % 2 = 0")
    again, mixed, want = (fresh_store(spark) for _ in range(3))
    backfill(again, pages)
    before = {name: rows(again.read(name)) for name in (*TIERS, "rejects")}
    backfill(again, pages)
    assert {name: rows(again.read(name)) for name in before} == before
    for rules in ({"close": "15:00"}, {"close": "15:00", "session": (600, 700)}):
        fresh = fresh_store(spark)
        backfill(again, pages, **rules)
        backfill(fresh, pages, **rules)
        assert rows(fresh.read("ticks")) != before["ticks"]
        for name in before:
            assert rows(again.read(name)) == rows(fresh.read(name)), name
    backfill(mixed, pages)
    backfill(mixed, half, close="15:00")  # only half of the pages follow the new rules
    backfill(want, half, close="15:00")
    backfill(want, pages.where("id % 2 = 1"))
    for name in before:
        assert rows(mixed.read(name)) == rows(want.read(name)), name


def test_retention_takes_as_many_jobs_for_many_dates_as_for_one(spark, small):
    tracker = spark.sparkContext.statusTracker()
    jobs = {}
    for as_of in ("2026-12-18", "2027-01-06"):
        store = fresh_store(spark, small, BAR_TIERS)
        spark.sparkContext.setJobGroup(f"purge {as_of}", "")
        status = purge(store, as_of)
        spark.sparkContext.setJobGroup("other", "")
        jobs[as_of] = len(tracker.getJobIdsForGroup(f"purge {as_of}"))
        limit = dt.date.fromisoformat(as_of)
        assert all(store.read(name).where(f"datetime < '{limit}'").isEmpty() for name in BAR_TIERS)
        assert [s[2] for s in status[1:]] == [store.read(name).count() for name in BAR_TIERS]
        assert purge(store, as_of)[1][1:] == (0, status[1][2], "OK")
    assert jobs["2026-12-18"] == jobs["2027-01-06"]


def test_dedup_leaves_the_files_of_clean_dates(spark, small):
    store = fresh_store(spark)
    bars = read_table(spark, small, "minute_bars").dropDuplicates(["code", "datetime"])
    store.load("minute_bars", bars.unionByName(bars.where("date = '2027-01-05'")))
    files = lambda: {d: sorted(os.listdir(f"{store.path('minute_bars')}/{d}")) for d in os.listdir(store.path("minute_bars")) if "=" in d}
    before = files()
    dedup_tier(store, "minute_bars")
    assert [d for d, names in files().items() if names != before[d]] == ["date=2027-01-05"]
    assert rows(store.read("minute_bars")) == rows(bars.select(store.read("minute_bars").columns))

"""Stored rows survive failed writes and partial backfills; streams read any table layout."""

import pytest
from pyspark.sql import functions as F

from tickbars.cli import _parse_param
from tickbars.operators import maintenance
from tickbars.plans.common import fresh_store
from tickbars.session import shared_dir
from tickbars.sources.files import read_table
from tickbars.streaming import jobs
from tickbars.streaming.flows import rejects_only


@pytest.fixture()
def failing_writes(spark):
    """Makes the tasks of Parquet writes fail."""
    options = spark.sparkContext._jsc.hadoopConfiguration()

    def fail():
        options.set("parquet.writer.version", "none")

    yield fail
    options.unset("parquet.writer.version")


def test_failed_dedup_and_retention_lose_no_kept_row(spark, small, failing_writes):
    store = fresh_store(spark, small, ("ticks", "minute_bars"))
    bars, kept = store.read("minute_bars").count(), store.read("ticks").where("date >= '2026-12-29'").count()
    failing_writes()
    with pytest.raises(Exception):
        maintenance.dedup_tier(store, "minute_bars")
    assert store.read("minute_bars").count() == bars
    assert maintenance.purge(store, "2026-12-29", ("ticks",))[0][3] == "FAILED"
    assert store.read("ticks").where("date >= '2026-12-29'").count() == kept > 0


def test_backfilling_a_part_again_changes_nothing(spark, small):
    store, pages = fresh_store(spark), read_table(spark, small, "quote_pages")
    names = ("ticks", "rejects", "minute_bars", "five_minute_bars")
    state = lambda: {name: sorted(map(str, store.read(name).collect())) for name in names}
    maintenance.backfill(store, pages)
    before = state()
    maintenance.backfill(store, pages.where(F.to_date("polled_at") == "2026-12-31"))
    maintenance.backfill(store, pages)
    assert state() == before


@pytest.mark.parametrize("name", ["stream_ingest", "stream_minute_bars", "stream_latest_price", "stream_latest_token", "stream_reject_counts"])
def test_streams_read_folders_like_files(spark, small, workdir, name):
    for table in ("quote_pages", "ticks"):
        spark.read.parquet(f"{small}/{table}.parquet").repartition(3).write.parquet(f"{workdir}/{table}.parquet")
    rows = [sorted(map(str, getattr(jobs, name)(spark, folder).collect())) for folder in (small, workdir)]
    assert rows[0] == rows[1] and rows[0]


def test_ticks_are_gone_before_rejects_are_counted(spark):
    outcomes = spark.createDataFrame([(1, "a", None), (2, "a", "no_body")], "id long, code string, reason string")
    assert [tuple(r) for r in rejects_only(outcomes).collect()] == [(2, "a", "no_body")]


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(Session())


def test_list_parameters_of_the_command_line():
    assert _parse_param("seconds=59", "Sequence[int]") == ("seconds", (59,))
    assert _parse_param("seconds=59,0", None) == ("seconds", (59, 0))

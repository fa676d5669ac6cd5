"""The command-line runner."""

from __future__ import annotations

import os

from tickbars.cli import main


def test_run_writes_parquet(spark, small, workdir):
    out = os.path.join(workdir, "latest")
    main(["latest_price", small, "--out", out, "--param", "now=2027-01-05T12:00:00"])
    rows = spark.read.parquet(out).collect()
    assert rows and all(r["datetime"].isoformat() <= "2027-01-05T12:00:00" for r in rows)


def test_a_single_value_is_still_a_list(spark, small, workdir):
    out = os.path.join(workdir, "edges")
    main(["minute_edge_polls", small, "--out", out, "--param", "seconds=59"])
    rows = spark.read.parquet(out).collect()
    assert rows and {r["polled_at"].second for r in rows} == {59}

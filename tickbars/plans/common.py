"""Helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.session import new_folder
from tickbars.sources.files import read_table
from tickbars.sources.store import TierStore

TIER_LABELS = {"ticks": "tick", "minute_bars": "minute", "five_minute_bars": "five_minute"}
TIER_OUTPUT = ("tier", "id", "code", "value", "datetime", "date")


def fresh_store(spark: SparkSession, data_dir: str | None = None, seed: Iterable[str] = ()) -> TierStore:
    """A new store in the shared folder, with tables ``seed`` imported from ``data_dir``.

    Other tables start empty: they read as empty until a job writes them.
    """
    store = TierStore(spark, new_folder(spark, "tiers"))
    for name in seed:
        store.load(name, read_table(spark, data_dir, name))
    return store


def tier_rows(store: TierStore, names: Iterable[str]) -> DataFrame:
    """Every stored row of the given tiers, labelled with ``tier``."""
    parts = [
        store.read(name).select(F.lit(TIER_LABELS[name]).alias("tier"), *TIER_OUTPUT[1:])
        for name in names
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def distinct_pages(pages: DataFrame, *columns: str, keep: Column | None = None) -> DataFrame:
    """One row per page id with only ``columns``; replayed captures collapse.

    Copies of a capture are identical and ``columns`` are computed from the
    row alone, so the rows of one id are equal and grouping on ``columns``
    keeps one.  Unlike ``dropDuplicates(["id"])`` - whose ``first()`` of
    string columns forces a sort-based aggregate - this is a hash aggregate
    with map-side combine.  ``keep`` selects rows by a condition evaluated
    inside the aggregate: a filter on an extracted column placed in front of
    it would be pushed into the extraction and cut every page twice.
    """
    if keep is None:
        return pages.select(*columns).distinct()
    flagged = pages.select(*columns, keep.cast("int").alias("_keep"))
    kept = flagged.groupBy(*columns).agg(F.max("_keep").alias("_keep"))
    return kept.where(F.col("_keep") == 1).select(*columns)

"""A folder of date-partitioned Parquet tiers: ticks, bars, bars not merged yet, rejects and quarantined ticks.

Parquet tables have no row-level ``DELETE`` or ``MERGE``, so every change is a
partition-level write:

* appends add files and never touch existing partitions;
* upserts compute the merged rows of the touched dates and replace exactly
  those date partitions (dynamic partition overwrite, swapped in at commit);
* retention overwrites all expired partitions in one job, each with a single
  row that has nothing but its date, and that reads leave out.

One writer per store is assumed; every change is idempotent, so a job that
dies half way is simply run again.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickbars.sources.schemas import REJECT_SCHEMA, SERIES_SCHEMA

TIERS = ("ticks", "minute_bars", "five_minute_bars")
ARRIVAL_SCHEMA = StructType([StructField("batch", LongType()), *SERIES_SCHEMA.fields])
SCHEMAS = {name: SERIES_SCHEMA for name in (*TIERS, "quarantine")} | {"arrivals": ARRIVAL_SCHEMA, "rejects": REJECT_SCHEMA}
PARTITION = {name: "date" for name in (*TIERS, "quarantine", "arrivals")} | {"rejects": "poll_date"}
# Largest batch (in rows) whose ids are broadcast when checking which are stored
# already: 8-byte ids, so the broadcast stays within tens of megabytes.
BROADCAST_IDS = 2_000_000
# Tables whose ids are looked up by every append, and how many ids of a batch are looked up one by one.
BY_ID = ("ticks", "quarantine", "rejects")
STRAGGLERS = 100


def on_dates(column: str, dates: Iterable) -> Column:
    """Predicate selecting the given partition values; a None value selects NULL."""
    values = list(dates)
    known = [d for d in values if d is not None]
    pred = F.col(column).isin(known) if known else F.lit(False)
    if len(known) < len(values):
        pred = pred | F.col(column).isNull()
    return pred


def stragglers(lowest: list[int], highest: int) -> list[int]:
    """The ids of a batch before the widest gap among its ``lowest`` ones, if the range of its ids is less than half without them."""
    gaps = [b - a for a, b in zip(lowest, lowest[1:])]
    at = max(range(len(gaps)), key=gaps.__getitem__, default=0)
    return lowest[: at + 1] if gaps and gaps[at] > highest - lowest[at + 1] else []


def off_dates(column: str, dates: Iterable) -> Column:
    """Predicate selecting all other partition values, NULL included if it is not listed."""
    return ~F.coalesce(on_dates(column, dates), F.lit(False))


class TierStore:
    """The stored tiers of one deployment, below a root folder.

    ``<root>/ticks``, ``<root>/minute_bars``, ``<root>/five_minute_bars`` are
    partitioned by ``date``, as are ``<root>/quarantine`` and ``<root>/arrivals``
    (bars that a stream has appended); ``<root>/rejects`` by ``poll_date``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def create(self, names: Iterable[str] = tuple(SCHEMAS)) -> TierStore:
        """Create missing tables as empty partitioned folders; existing ones are left alone.

        Reads treat a missing table as empty and writes create their table,
        so this only makes an empty store visible on storage.
        """
        for name in names:
            empty = self.spark.createDataFrame([], SCHEMAS[name])
            empty.write.mode("ignore").partitionBy(PARTITION[name]).parquet(self.path(name))
        return self

    def load(self, name: str, rows: DataFrame) -> None:
        """Replace table ``name`` with ``rows`` (used to import an existing export)."""
        self.replace_all(name, rows)

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema; a table never written reads as empty."""
        rows = self._stored(name)
        if rows is None:
            return self.spark.createDataFrame([], SCHEMAS[name])
        part = PARTITION[name]
        return rows.where(F.col("id").isNotNull() | F.col("code").isNotNull() | F.col(part).isNull())

    def _stored(self, name: str) -> DataFrame | None:
        """The rows in the files of a table, the marks of emptied dates included; None if it was never written."""
        try:
            return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def exists(self, name: str) -> bool:
        """Whether a table was ever written."""
        return self._stored(name) is not None

    def read_dates(self, name: str, dates: Iterable) -> DataFrame:
        """Read only the given partitions (a partition filter, so others are not listed)."""
        return self.read(name).where(on_dates(PARTITION[name], dates))

    def _rows(self, name: str, rows: DataFrame) -> DataFrame:
        return rows.select(*SCHEMAS[name].fieldNames())

    def _writer(self, name: str, rows: DataFrame) -> DataFrameWriter:
        """A writer of rows laid out as the table is, with Bloom filters on ids that appends look up."""
        part = PARTITION[name]
        writer = self._rows(name, rows).hint("rebalance", part).write.partitionBy(part)
        if name in BY_ID:  # adaptive: as large as the ids of a row group need
            writer = writer.option("parquet.bloom.filter.enabled#id", True).option("parquet.bloom.filter.adaptive.enabled", True)
        return writer

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows; existing partitions are never rewritten."""
        self._writer(name, rows).mode("append").parquet(self.path(name))

    def append_new(self, name: str, rows: DataFrame) -> None:
        """Append the rows whose ``id`` is not stored yet (see :meth:`unstored`)."""
        fresh = self.unstored(name, rows) if self.exists(name) else rows
        if fresh is not None:
            self.append(name, fresh)

    def unstored(self, name: str, rows: DataFrame) -> DataFrame | None:
        """The rows of ``rows`` whose ``id`` is not stored yet; None for an empty batch.

        Rows keep their partition when a page is replayed, so only the touched
        partitions are compared, and only stored ids within the batch's id
        range: ids rise with arrival and every append writes files of a narrow
        id range, so Parquet statistics skip the rest.  A few old pages replayed
        among new ones would widen that range to most of a day; they are looked
        up by id instead, where Bloom filters skip what does not hold them (see
        :meth:`ids_like`).  When the batch has at
        most :data:`BROADCAST_IDS` rows (counted in the same summary job), its
        ids are broadcast to filter the stored ids map-side, so the stored
        side is scanned but never shuffled; only the few ids already stored
        take part in the final anti join.  Running the same append twice
        writes nothing the second time, which makes stream sinks exactly-once
        even when a micro-batch is re-executed after a failure.  ``rows`` is
        read more than once; pass a persisted or checkpointed input when it is
        expensive.
        """
        part = PARTITION[name]
        summary = rows.agg(
            F.count("*").alias("n"),
            F.collect_set(part).alias("parts"),
            F.count_if(F.col(part).isNull()).alias("nulls"),
            F.max("id").alias("hi"),
        ).first()
        if summary is None or summary["n"] == 0:
            return None
        dates = list(summary["parts"]) + ([None] if summary["nulls"] else [])
        lowest = [r[0] for r in rows.select("id").where("id IS NOT NULL").orderBy("id").limit(STRAGGLERS + 1).collect()]
        stored = self.ids_like(name, dates, lowest, summary["hi"])
        if summary["n"] <= BROADCAST_IDS:
            stored = stored.join(F.broadcast(rows.select("id")), "id", "left_semi")
        return self._rows(name, rows).join(stored, "id", "left_anti")

    def ids_like(self, name: str, dates: Iterable, lowest: list[int], highest: int | None) -> DataFrame:
        """Stored ids of ``dates`` that a batch may hold, given its ``lowest`` ids in order and its highest.

        Ids far below the rest are looked up one by one, the others by their range.
        """
        ids = self.read_dates(name, dates).select("id")
        old = stragglers(lowest, highest)
        found = ids.where(F.col("id").between(lowest[len(old)] if lowest else None, highest))
        # At most ten to a scan filter: Spark passes longer lists on as a range, for which no Bloom filter helps.
        some = [F.col("id").isin(old[i : i + 10]) for i in range(0, len(old), 10)]
        return found.union(ids.where(reduce(or_, some))) if some else found

    def replace_dates(self, name: str, rows: DataFrame) -> None:
        """Replace exactly the partitions present in ``rows``; others stay as they are.

        ``rows`` may be computed from this same table: with dynamic partition
        overwrite the new files are staged and swapped in only when the job
        commits, after every task - retries included - has finished reading.
        """
        self._writer(name, rows).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path(name))

    def empty_dates(self, name: str, dates: Iterable) -> None:
        """Remove all rows of the given partitions in one job; no other file is touched."""
        part = PARTITION[name]
        marks = [{part: date} for date in dates if date is not None]
        if marks:
            self.replace_dates(name, self.spark.createDataFrame(marks, SCHEMAS[name]))
        if len(marks) < len(list(dates)):  # a row without a date can't mark its partition
            raise ValueError("the partition of rows without a date can't be emptied")

    def set_dates(self, name: str, rows: DataFrame, dates: Iterable) -> None:
        """Make ``rows`` all that the given partitions hold, where they had other rows or none.

        ``rows`` is read twice; pass a checkpointed result.
        """
        left = {r[0] for r in rows.select(PARTITION[name]).distinct().collect()}  # bounded by the calendar
        if left:
            self.replace_dates(name, rows)
        self.empty_dates(name, [d for d in dates if d not in left])

    def replace_all(self, name: str, rows: DataFrame) -> None:
        """Replace the whole table with ``rows``.

        A full overwrite deletes the table before its tasks run, so ``rows``
        must not be a lazy read of this table: pass a checkpointed result.
        """
        self._writer(name, rows).mode("overwrite").option("partitionOverwriteMode", "static").parquet(self.path(name))

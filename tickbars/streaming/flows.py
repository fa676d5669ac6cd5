"""Streaming queries over arriving pages and ticks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickbars.operators import maintenance
from tickbars.operators.extract import extract_token
from tickbars.operators.ingest import quote_outcomes
from tickbars.operators.rollups import last_by_time
from tickbars.sources.store import TierStore

DEFAULT_TRIGGER = {"processingTime": "1 minute"}
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the files arriving in ``folder``, read with a declared schema.

    ``pattern`` restricts the stream to matching file names; files are taken
    in arrival order, ``max_files_per_trigger`` or ``max_bytes_per_trigger`` at
    a time.  ``folder`` may be a glob.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.load(folder)


def _start(
    stream: DataFrame, checkpoint: str, trigger: dict | None, name: str, sink, mode: str = "append"
) -> StreamingQuery:
    return (
        stream.writeStream.queryName(name)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .foreachBatch(sink)
        .start()
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams first started inside keep their state on the executors' disks (RocksDB), not in their memory.

    A stream that is restarted stays with the kind of store it began with.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, DISK_STATE_STORE)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def stream_ticks(
    pages: DataFrame, store: TierStore, checkpoint: str, trigger: dict | None = None, **rules
) -> StreamingQuery:
    """Continuously turn arriving pages into appended ticks and rejects.

    Each micro-batch applies the batch ingest rules; pages already stored
    (same id, including replays in later batches) are skipped.
    """

    def sink(batch: DataFrame, _epoch: int) -> None:
        maintenance.ingest(store, batch, **rules)

    return _start(pages, checkpoint, trigger, "stream_ticks", sink)


def add_bars(store: TierStore, ticks: DataFrame, epoch: int, compact_every: int, tiers: Sequence[str] = maintenance.BAR_TIERS) -> None:
    """Append the bars of a micro-batch; every ``compact_every``-th one also merges all appended bars into ``tiers``."""
    maintenance.append_bars(store, ticks, epoch)
    if epoch % compact_every == compact_every - 1:
        maintenance.compact(store, tiers)


def stream_bars(
    ticks: DataFrame, store: TierStore, checkpoint: str, trigger: dict | None = None, compact_every: int = 60
) -> StreamingQuery:
    """Keep both bar tiers current: every micro-batch appends its bars, however late their ticks are.

    Read them with :func:`~tickbars.operators.maintenance.current_bars`, which
    shows open bars too.  Days are rewritten only by every
    ``compact_every``-th micro-batch, or when the store is compacted between runs.
    """

    def sink(batch: DataFrame, epoch: int) -> None:
        add_bars(store, batch, epoch, compact_every)

    return _start(ticks, checkpoint, trigger, "stream_bars", sink)


def stream_minute_bars(
    ticks: DataFrame, store: TierStore, checkpoint: str, trigger: dict | None = None, compact_every: int = 60
) -> StreamingQuery:
    """As :func:`stream_bars`, for the one-minute tier only."""

    def sink(batch: DataFrame, epoch: int) -> None:
        add_bars(store, batch, epoch, compact_every, ["minute_bars"])

    return _start(ticks, checkpoint, trigger, "stream_minute_bars", sink)


def stream_pages_to_bars(
    pages: DataFrame, store: TierStore, checkpoint: str, trigger: dict | None = None, compact_every: int = 60, **rules
) -> StreamingQuery:
    """The whole flow: each micro-batch ingests its pages, then appends the bars of their ticks as :func:`stream_bars` does."""

    def sink(batch: DataFrame, epoch: int) -> None:
        outcomes = maintenance.ingest(store, batch, **rules)
        add_bars(store, outcomes.where(F.col("reason").isNull()), epoch, compact_every)

    return _start(pages, checkpoint, trigger, "stream_pages_to_bars", sink)


def _overwrite(path: str, keep: Column | None = None):
    """Sink that replaces a small table with the complete result of each micro-batch."""

    def sink(batch: DataFrame, _epoch: int) -> None:
        rows = batch if keep is None else batch.where(keep)
        rows.write.mode("overwrite").parquet(path)

    return sink


def stream_latest_price(
    ticks: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Most recently received tick per symbol (highest id, whatever its quote time).

    State holds one row per symbol; after each micro-batch the complete,
    symbol-sized result replaces the table at ``path``.
    """
    latest = ticks.groupBy("code").agg(
        F.max("id").alias("id"),
        F.max_by("value", "id").alias("value"),
        F.max_by("datetime", "id").alias("datetime"),
    )
    return _start(latest, checkpoint, trigger, "stream_latest_price", _overwrite(path), "complete")


def stream_latest_token(
    pages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Current token per symbol: from the latest-polled page carrying one, ties to the highest id.

    State holds one row per symbol.
    """
    tokens = extract_token(pages.select("id", "code", "polled_at", "body"))
    latest = last_by_time(
        tokens, ["code"], "polled_at", ("token", "id", "polled_at"), only=F.col("token").isNotNull()
    )
    sink = _overwrite(path, F.col("id").isNotNull())
    return _start(latest, checkpoint, trigger, "stream_latest_token", sink, "complete")


def stream_reject_counts(
    pages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, **rules
) -> StreamingQuery:
    """Running count of distinct rejected pages per symbol and reason.

    Rejects are deduplicated on id in the state store, so a page replayed in
    a later micro-batch is counted once and the state holds only rejected ids.
    A page may be replayed at any time, so ids are never dropped; the state
    grows with them and is kept on disk.
    """
    counts = rejects_only(quote_outcomes(pages, dedup=False, **rules)).dropDuplicates(["id"]).groupBy("code", "reason").agg(
        F.count("*").alias("pages")
    )
    with state_on_disk(pages.sparkSession):
        return _start(counts, checkpoint, trigger, "stream_reject_counts", _overwrite(path), "complete")


def rejects_only(outcomes: DataFrame) -> DataFrame:
    """The rejected pages (id, code, reason), with ticks gone before any exchange.

    Ticks have no reason to explode.  A filter on the extracted reason would
    be pushed into the extraction and repeat it.
    """
    reasons = F.when(F.col("reason").isNotNull(), F.array("reason")).otherwise(F.array().cast("array<string>"))
    return outcomes.select("id", "code", F.explode(reasons).alias("reason"))


__all__ = [
    "file_stream",
    "stream_bars",
    "stream_latest_price",
    "stream_latest_token",
    "stream_minute_bars",
    "stream_pages_to_bars",
    "stream_reject_counts",
    "stream_ticks",
]

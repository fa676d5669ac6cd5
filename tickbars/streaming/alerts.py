"""Alerts on price moves while ticks stream in."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbars.operators.returns import is_price
from tickbars.session import broadcast_if_small, materialize

ALERT_SCHEMA = "id long, code string, datetime timestamp_ntz, value double, reference double, change double"
STATE_SCHEMA = "code string, datetime timestamp_ntz, value double"


def price_moves(ticks: DataFrame, state: DataFrame, move: float) -> DataFrame:
    """Alerts of a batch of ticks, and each code's new state: the rows without an id.

    ``state`` has, per code, the newest quote time so far and the reference
    price.  A code's ticks are read in id order.  The first one sets the
    reference; one that moved by ``move`` against it is an alert and sets it
    anew.  Ticks quoted before an earlier one are passed over.  Each code's
    rows stream through one task, which holds only the current state.
    """
    rows = ticks.select("code", "id", "datetime", "value").unionByName(state.withColumn("id", F.lit(None).cast("long")))
    ordered = rows.repartition("code").sortWithinPartitions("code", F.col("id").asc_nulls_first(), "datetime", "value")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = newest = reference = None

        def table(found: list[tuple]) -> pa.RecordBatch:
            types = [pa.int64(), pa.string(), pa.timestamp("us"), pa.float64(), pa.float64(), pa.float64()]
            columns = zip(*found) if found else [[]] * len(types)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["id", "code", "datetime", "value", "reference", "change"])

        for batch in batches:
            found = []
            for own, tick, quoted, value in zip(*(column.to_pylist() for column in batch.columns)):
                if own != code:
                    if code is not None:
                        found.append((None, code, newest, reference, None, None))
                    code, newest, reference = own, quoted, value
                elif quoted >= newest:
                    newest, change = quoted, value / reference - 1
                    if change >= move or change <= -move:
                        found.append((tick, code, quoted, value, reference, change))
                        reference = value
            yield table(found)
        if code is not None:
            yield table([(None, code, newest, reference, None, None)])

    return ordered.mapInArrow(run, ALERT_SCHEMA)


def stream_price_alerts(
    ticks: DataFrame, sessions: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, move: float = 0.03
) -> StreamingQuery:
    """Append an alert to ``<path>/alerts`` whenever a symbol moved by ``move`` since its last alert.

    Ticks must arrive in id order; only prices on dates of ``sessions`` count.
    A batch writes its alerts under its own number and the symbols' state
    beside that of the batch before, so a batch that is run again after a
    failure starts from the same state and replaces its own alerts.
    """
    days = broadcast_if_small(sessions.select(F.col("date").alias("day")).distinct())

    def sink(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        before = spark.read.schema(STATE_SCHEMA).parquet(f"{path}/state/{(epoch - 1) % 2}") if epoch else spark.createDataFrame([], STATE_SCHEMA)
        counted = batch.where(is_price(F.col("value"))).join(days, F.to_date("datetime") == F.col("day"), "left_semi")
        moves = materialize(price_moves(counted, before, move))
        moves.where("id IS NOT NULL").write.mode("overwrite").parquet(f"{path}/alerts/batch={epoch}")
        moves.where("id IS NULL").select("code", "datetime", "value").write.mode("overwrite").parquet(f"{path}/state/{epoch % 2}")

    return (
        ticks.writeStream.queryName("stream_price_alerts").option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 minute"})).foreachBatch(sink).start()
    )

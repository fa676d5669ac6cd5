"""Structured Streaming versions of ingest and refresh.

Two kinds of sink are used:

* tier sinks (``foreachBatch``) append ticks and rejects and upsert bars in
  the tier store.  Every write is idempotent - appends skip ids already
  stored and upserts keep the highest id - so a micro-batch re-executed after
  a failure changes nothing, and the checkpoint makes restarts resume where
  they stopped.  No watermark is used: a tick of any lateness revises its
  bar.
* small keyed views (latest price, latest token, reject counts) keep their
  state in the streaming state store and rewrite a small table with the
  complete result after each micro-batch.
"""

from tickbars.streaming.flows import (
    file_stream,
    stream_bars,
    stream_latest_price,
    stream_latest_token,
    stream_minute_bars,
    stream_pages_to_bars,
    stream_reject_counts,
    stream_ticks,
)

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

"""Session-level helpers: the shared work folder, lineage cuts, bounded broadcasts."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep checkpoints and the tables they own below it.  Only when the
    session names none and runs on this machine alone is a fresh local folder
    set as the checkpoint directory; on a cluster that is an error, as
    executors would not see each other's files.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:  # a Spark Connect session has no local context
        context = None
    base = named or (context.getCheckpointDir() if context is not None else None)
    if not base:
        if context is None or not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="tickbars-")
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(base)
    return base.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path below :func:`shared_dir` (not created yet)."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one result feeds several writes or where a job rewrites the
    very table it read: later stages and retried tasks read the checkpoint,
    not the inputs, so an executor lost mid-job cannot see a half-rewritten
    table.  Reliable checkpoints only - never executor-local storage.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; stops counting past the bound."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its row count.

    Beyond the bound the DataFrame is returned unchanged and the planner
    falls back to a shuffle join.
    """
    return F.broadcast(df) if fits(df, max_rows) else df

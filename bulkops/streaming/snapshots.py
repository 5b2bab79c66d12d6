"""Streams of monitoring snapshots."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkops.functions import micros_between
from bulkops.jobs.fs import exists
from bulkops.sources.schemas import SESSION_SNAPSHOT
from bulkops.streaming.keys import run_until_done



def lock_wait_stream(stream: DataFrame, work_dir: str) -> None:
    """Land the sessions that wait on a lock, as snapshots arrive.

    Each micro-batch writes its distinct waiting rows to a fresh folder under its id. Repeats
    across files are removed when reading, so snapshots may land in any order and however
    late, and a replayed micro-batch counts once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        waits = batch.where(F.col("wait_event_type") == "Lock").dropDuplicates()
        waits.write.parquet(os.path.join(work_dir, "waits", f"batch={batch_id}", f"attempt={uuid.uuid4().hex[:8]}"))

    run_until_done(stream, handle, os.path.join(work_dir, "checkpoints", "lock_waits"))


def lock_wait_windows(spark: SparkSession, work_dir: str, window: str = "10 minutes") -> DataFrame:
    """Waiting sessions, snapshots with any and the longest wait per ``(instance, window_start)``,
    over everything landed so far."""
    path = os.path.join(work_dir, "waits")
    landed = spark.read.parquet(path).drop("batch", "attempt") if exists(spark, path) else spark.createDataFrame([], SESSION_SNAPSHOT)
    return (
        landed.dropDuplicates()
        .groupBy("instance", F.window("snapshot_ts", window).start.alias("window_start"), "snapshot_ts")
        .agg(F.count(F.lit(1)).alias("waiting"), F.max(micros_between("snapshot_ts", "query_start")).alias("wait_us"))
        .groupBy("instance", "window_start")
        .agg(
            F.sum("waiting").cast("long").alias("waiting_sessions"),
            F.count(F.lit(1)).alias("snapshots"),
            F.max("wait_us").alias("max_wait_us"),
        )
    )

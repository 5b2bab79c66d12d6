"""Streams of arriving keys: fill rows as keys arrive, enqueue them, and track them."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bulkops.functions import fill_target
from bulkops.jobs.fs import exists
from bulkops.jobs.runlog import RunLog, utcnow
from bulkops.jobs.table import MaintainedTable
from bulkops.operators.backfill import changes_row
from bulkops.operators.checks import floor_div
from bulkops.plans.ranking import prefix_max_before

Pairs = Sequence[tuple[str, str]]


def read_file_stream(
    spark: SparkSession, pattern: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet file stream over the files matching ``pattern``, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def run_until_done(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Process every file available now, then stop; progress is kept in ``checkpoint``."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def _touched_ranges(keys: DataFrame, key: str, width: int) -> list[int]:
    # Distinct key-range partitions of a micro-batch's keys: at most one value per
    # partition of the table, so the list is bounded by the table's layout.
    return [r[0] for r in keys.select(floor_div(F.col(key), width).alias("r")).distinct().collect()]


def drain_key_stream(
    stream: DataFrame,
    table: MaintainedTable,
    key: str,
    pairs: Pairs,
    work_dir: str,
    key_width: int,
    run_id: str,
    key_col: str = "key_id",
) -> RunLog:
    """Fill the table rows of every key as it arrives.

    Each micro-batch stages its distinct non-null keys, rewrites only the key-range
    partitions they touch with those rows filled, and logs keys claimed and rows
    changed. The fill is idempotent, so a micro-batch replayed after a failure changes
    nothing more; each attempt writes to its own directory.
    """
    spark = table.spark
    log = RunLog(spark, os.path.join(work_dir, "logs", run_id))

    def handle(batch: DataFrame, batch_id: int) -> None:
        started = utcnow()
        attempt = f"batch={batch_id}-{uuid.uuid4().hex[:8]}"
        keys_path = os.path.join(work_dir, "claims", run_id, attempt)
        batch.where(F.col(key_col).isNotNull()).select(F.col(key_col).alias(key)).distinct().write.parquet(keys_path)
        keys = spark.read.parquet(keys_path)
        claimed = keys.count()
        existing = set(v for v in table.partition_values() if v is not None)
        touched = [v for v in _touched_ranges(keys, key, key_width) if v in existing]
        listed = keys.withColumn("_listed", F.lit(True))

        def fill(part: DataFrame) -> DataFrame:
            hit = F.coalesce(F.col("_listed"), F.lit(False))
            flagged = part.join(listed, key, "left").withColumn("_changed", hit & changes_row(pairs))
            return flagged.withColumns({t: F.when(hit, fill_target(s, t)).otherwise(F.col(t)) for s, t in pairs}).drop(
                "_listed"
            )

        rw = table.rewrite(
            touched, fill, os.path.join(table.root, "versions", run_id, attempt),
            metrics=[F.count_if(F.col("_changed")).alias("rows_changed")], helper_cols=["_changed"],
        )
        log.append(run_id, "key_stream", "ok", batch_id, claimed, int(rw.metrics.get("rows_changed", 0)), started, utcnow(), rw.replaced)

    run_until_done(stream, handle, os.path.join(work_dir, "checkpoints", "drain"))
    return log


def enqueue_key_stream(
    stream: DataFrame,
    queue: MaintainedTable,
    table_keys: DataFrame,
    work_dir: str,
    key_width: int,
    key_col: str = "key_id",
    time_col: str = "arrived_at",
) -> None:
    """Upsert arriving keys into the queue: each key with a table row and no queue entry
    before the stream started gets one pending entry, stamped with its earliest arrival.

    The ids queued before the stream are staged once as a baseline, so a later, earlier
    arrival of a key the stream added moves its stamps back instead of adding an entry.
    Replaying a micro-batch takes the same minimum again and adds nothing.
    """
    spark = queue.spark
    baseline_path = os.path.join(work_dir, "queue_baseline")
    if not exists(spark, baseline_path):
        queue.data().select("id").distinct().write.parquet(baseline_path)
    baseline = spark.read.parquet(baseline_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt = f"batch={batch_id}-{uuid.uuid4().hex[:8]}"
        fresh_path = os.path.join(work_dir, "arrivals", attempt)
        (
            batch.where(F.col(key_col).isNotNull())
            .groupBy(F.col(key_col).alias("id"))
            .agg(F.min(time_col).alias("_t"))
            .join(table_keys.select(F.col(table_keys.columns[0]).alias("id")), "id", "left_semi")
            .join(baseline, "id", "left_anti")
            .write.parquet(fresh_path)
        )
        fresh = spark.read.parquet(fresh_path)
        touched = _touched_ranges(fresh, "id", key_width)
        if not touched:
            return
        existing = set(v for v in queue.partition_values() if v is not None)
        rewrite = [v for v in touched if v in existing]
        new_parts = [v for v in touched if v not in existing]

        def upsert(part: DataFrame) -> DataFrame:
            here = fresh.where(floor_div(F.col("id"), key_width).isin(rewrite))
            old = part.join(here, "id", "left").select(
                "id", "status", "attempts",
                F.least(F.col("created_at"), F.coalesce(F.col("_t"), F.col("created_at"))).alias("created_at"),
                F.least(F.col("updated_at"), F.coalesce(F.col("_t"), F.col("updated_at"))).alias("updated_at"),
                queue.partition_col,
            )
            added = here.join(part.select("id"), "id", "left_anti").select(
                "id", F.lit("pending").alias("status"), F.lit(0).cast("int").alias("attempts"),
                F.col("_t").alias("created_at"), F.col("_t").alias("updated_at"),
                floor_div(F.col("id"), key_width).alias(queue.partition_col),
            )
            return old.unionByName(added)

        queue.rewrite(rewrite, upsert, os.path.join(queue.root, "versions", "stream", attempt), size_by_input=False)
        if new_parts:
            rows = fresh.where(floor_div(F.col("id"), key_width).isin(new_parts)).select(
                "id", F.lit("pending").alias("status"), F.lit(0).cast("int").alias("attempts"),
                F.col("_t").alias("created_at"), F.col("_t").alias("updated_at"),
            )
            queue.add(rows, os.path.join(queue.root, "versions", "stream-new", attempt))

    run_until_done(stream, handle, os.path.join(work_dir, "checkpoints", "enqueue"))


def first_seen_stream(stream: DataFrame, target: MaintainedTable, work_dir: str, key_width: int, key_col: str = "key_id", time_col: str = "arrived_at") -> None:
    """Keep ``key_id, first_arrived_at, last_arrived_at, arrivals`` per key in a keyed table.

    The counts are a streaming aggregation whose state lives in the checkpoint; each
    micro-batch emits the keys it updated with their totals so far, and those rows
    replace the keys' rows in the partitions they fall in. Late rows count like any
    other. The state holds one row per distinct key.
    """
    totals = (
        stream.where(F.col(key_col).isNotNull())
        .groupBy(key_col)
        .agg(F.min(time_col).alias("first_arrived_at"), F.max(time_col).alias("last_arrived_at"), F.count(F.lit(1)).alias("arrivals"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        attempt = f"batch={batch_id}-{uuid.uuid4().hex[:8]}"
        path = os.path.join(work_dir, "updates", attempt)
        batch.write.parquet(path)
        updated = spark.read.parquet(path)
        touched = _touched_ranges(updated, key_col, key_width)
        existing = set(v for v in target.partition_values() if v is not None)
        rewrite = [v for v in touched if v in existing]
        fresh = [v for v in touched if v not in existing]
        if rewrite:
            here = updated.where(floor_div(F.col(key_col), key_width).isin(rewrite))
            target.rewrite(
                rewrite,
                lambda part: part.join(here.select(key_col), key_col, "left_anti").unionByName(
                    here.withColumn(target.partition_col, floor_div(F.col(key_col), key_width))
                ),
                os.path.join(target.root, "versions", attempt),
                size_by_input=False,
            )
        if fresh:
            target.add(updated.where(floor_div(F.col(key_col), key_width).isin(fresh)), os.path.join(target.root, "versions", f"{attempt}-new"))

    run_until_done(totals, handle, os.path.join(work_dir, "checkpoints", "first_seen"), output_mode="update")


def file_stats_stream(stream: DataFrame, landed_path: str, quarantine_path: str, key_col: str = "key_id") -> None:
    """Land each micro-batch of arrivals, and quarantine null keys.

    Every write goes to a fresh ``batch_id=<n>/attempt=<id>`` folder; a micro-batch replayed
    after a restart lands the same rows again, and readers keep one copy (see
    :func:`landed_rows`), so nothing is counted twice and nothing is overwritten.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt = f"batch_id={batch_id}/attempt={uuid.uuid4().hex[:8]}"
        out = os.path.join(landed_path, attempt)
        batch.write.parquet(out)
        rows = batch.sparkSession.read.parquet(out)
        rows.where(F.col(key_col).isNull()).write.parquet(os.path.join(quarantine_path, attempt))

    run_until_done(stream, handle, os.path.join(os.path.dirname(landed_path), "checkpoints", "file_stats"))


def landed_rows(
    spark: SparkSession, landed_path: str, order_col: str = "arrival_id", time_col: str = "arrived_at"
) -> DataFrame:
    """Rows landed by :func:`file_stats_stream`, one copy per ``order_col``, with a ``late`` flag.

    A row is late when it arrived earlier than some row with a smaller ``order_col``. The flag
    is judged over everything landed, so files may land in any order.
    """
    rows = spark.read.parquet(landed_path).drop("batch_id", "attempt").dropDuplicates([order_col])
    flagged = prefix_max_before(rows, order_col, time_col, "_before")
    return flagged.withColumn("late", F.coalesce(F.col(time_col) < F.col("_before"), F.lit(False))).drop("_before")

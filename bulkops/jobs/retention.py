"""Retention jobs: delete expired rows of a month-partitioned table, oldest first."""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bulkops.functions import expired
from bulkops.jobs.backfill import Run
from bulkops.jobs.runlog import RunLog
from bulkops.jobs.runner import Ahead, BatchOutcome, run_batches
from bulkops.jobs.table import MaintainedTable
from bulkops.operators.checks import check_delete_conditions, refuse_unsafe_delete
from bulkops.operators.reports import retention_stats
from bulkops.plans.ranges import validate_size
from bulkops.plans.ranks import EMPTY_RETENTION, PERIOD_LENGTH, retention_batches
from bulkops.session import new_run_id


def up_to_bound(time: str, key: str, last_micros: int | Column, last_key: int | Column) -> Column:
    """``(time, key) <= (last_time, last_key)``: the pinned upper bound of a batch."""
    t = F.unix_micros(F.col(time))
    return (t < F.lit(last_micros)) | ((t == F.lit(last_micros)) & (F.col(key) <= F.lit(last_key)))


def retention_manifest(df: DataFrame, time: str, key: str, cutoff: Column, size: int, held: DataFrame | None) -> DataFrame:
    """The retention plan: one row per batch with its keys, rows and pinned bound."""
    return retention_batches(df, time, key, cutoff, size, held)


def deletes_ahead(
    table: MaintainedTable, run_id: str, partitions: set, period: str, gone: Callable[[DataFrame], DataFrame], up_to: Callable[[Column], Column]
) -> Callable[[list], dict]:
    """Write what is left of the partitions after each of several consecutive deletes, in one job.

    ``gone`` adds ``_gone`` to the rows, true for those that leave in some batch of the plan;
    ``up_to(batch)`` tells whether a row lies below the upper bound of a batch (a struct with
    ``micros`` and ``key``). A row leaves with the first batch whose bound it does not pass.
    """

    def deleted(rows: DataFrame) -> DataFrame:
        own = F.when(F.col("_gone"), F.get(F.filter("_batches", up_to), F.lit(0))["no"])
        rows = gone(rows).withColumn("_own", own)
        return rows.withColumn("_changed", F.coalesce(F.col("_own") == F.col("_batch"), F.lit(False))).drop("_gone")

    def write(group: list) -> dict:
        batches = [
            (b["batch_no"], touched(partitions, b, period), b["last_micros"], b["last_key"] if "last_key" in b else None)
            for b in group if b["last_micros"] is not None
        ]
        new_dir = os.path.join(table.root, "versions", run_id, f"ahead={group[0]['batch_no']}")
        kept = F.coalesce(F.col("_own") > F.col("_batch"), F.lit(True))
        return table.write_ahead(batches, "micros: bigint, key: bigint", deleted, new_dir, "rows_deleted", kept, ("_own",))

    return write


def touched(partitions: set, batch, period: str) -> list:
    """The partitions from the first to the last time of a batch."""
    first, last = (period_label(batch[c], period) for c in ("first_micros", "last_micros"))
    return sorted(p for p in partitions if first <= p <= last)


def noop_manifest(spark) -> DataFrame:
    """The single no-op batch a generated delete script holds when nothing expired."""
    return spark.createDataFrame([(1, 0, 0, None, None, None, None, None)], EMPTY_RETENTION)


def period_label(micros: int, period: str) -> str:
    """The UTC label of an epoch-microsecond instant, as ``plans.ranks.period_of`` writes it."""
    t = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=micros)
    return t.strftime("%Y-%m-%dT%H")[: PERIOD_LENGTH[period]]


def run_retention(
    table: MaintainedTable,
    time: str,
    key: str,
    cutoff: Column,
    batch_size: int,
    pause: float,
    work_dir: str,
    held: DataFrame | None = None,
    run_id: str | None = None,
    last_batch_no: int | None = None,
    noop_when_empty: bool = False,
    operation: str = "retention",
    timeout: float | None = None,
    period: str = "month",
    condition: Column | None = None,
) -> Run:
    """Delete expired rows oldest first in batches of ``batch_size`` distinct keys.

    The plan ranks the expired keys (not held) once and pins each batch to its last
    ``(time, key)``. Applying batch ``n`` deletes the expired, unheld rows up to that
    bound from the month partitions between the batch's first and last time; a
    partition left empty is dropped. Replaying a batch deletes nothing more, and
    calling the job again plans only what is still expired.

    With a ``condition`` only the expired rows that it selects are deleted. A condition that
    also selects fresh rows is refused before anything is planned or written.
    """
    validate_size(batch_size, pause)
    spark = table.spark
    chosen = F.lit(True) if condition is None else F.coalesce(condition, F.lit(False))
    if condition is not None:
        refuse_unsafe_delete(check_delete_conditions(table.data(), expired(time, cutoff), {"condition": condition}), "condition")
    run_id = run_id or new_run_id(operation)
    manifest_path = os.path.join(work_dir, "manifests", run_id)
    if held is not None:
        # Read once, so a hold released during the run cannot let a batch delete unplanned rows.
        held_path = os.path.join(work_dir, "held", run_id)
        held.select("key_id").distinct().write.parquet(held_path)
        held = spark.read.parquet(held_path)
    retention_manifest(table.data().where(chosen), time, key, cutoff, batch_size, held).write.parquet(manifest_path)
    manifest = spark.read.parquet(manifest_path)
    if noop_when_empty and manifest.isEmpty():
        manifest_path = os.path.join(work_dir, "manifests", f"{run_id}-noop")
        noop_manifest(spark).write.parquet(manifest_path)
        manifest = spark.read.parquet(manifest_path)
    log = RunLog(spark, os.path.join(work_dir, "logs", run_id))
    existing = {v for v in table.partition_values() if v is not None}
    held_flags = held.withColumnsRenamed({"key_id": key}).withColumn("_held", F.lit(True)) if held is not None else None

    def held_out(rows: DataFrame, gone: Column, name: str) -> DataFrame:
        if held_flags is None:
            return rows.withColumn(name, gone)
        return rows.join(held_flags, key, "left").withColumn(name, gone & ~F.coalesce(F.col("_held"), F.lit(False))).drop("_held")

    def apply(batch) -> BatchOutcome:
        if not batch["keys"]:
            return BatchOutcome(rows_changed=0)
        gone = lambda: expired(time, cutoff) & up_to_bound(time, key, batch["last_micros"], batch["last_key"]) & chosen
        rw = table.rewrite(
            touched(existing, batch, period),
            lambda part: held_out(part, gone(), "_deleted"),
            os.path.join(table.root, "versions", run_id, f"batch={batch['batch_no']}"),
            metrics=[F.count_if(F.col("_deleted")).alias("rows_deleted")],
            helper_cols=["_deleted"],
            keep=~F.col("_deleted"),
            ahead=ahead.take(batch),
        )
        existing.difference_update(rw.dropped)
        return BatchOutcome(rows_changed=int(rw.metrics.get("rows_deleted", 0)), replaced=rw.replaced)

    write = deletes_ahead(
        table, run_id, existing, period,
        lambda rows: held_out(rows, expired(time, cutoff) & chosen, "_gone"),
        lambda b: up_to_bound(time, key, b["micros"], b["key"]),
    )
    ahead = Ahead(spark, manifest.orderBy("batch_no").toLocalIterator(prefetchPartitions=True), write, last_batch_no, timeout)
    applied = run_batches(spark, ahead, apply, log, run_id, operation, pause, last_batch_no=last_batch_no, timeout=timeout)
    stats_path = os.path.join(work_dir, "stats", run_id)
    retention_stats(table.data(), time, cutoff).write.parquet(stats_path)
    return Run(run_id, manifest_path, log, stats_path, applied)

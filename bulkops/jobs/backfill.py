"""Backfill jobs: fill timestamp targets of a key-range partitioned table batch by batch."""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bulkops.functions import any_pending, fill_target
from bulkops.jobs.runlog import RunLog
from bulkops.jobs.runner import Ahead, BatchOutcome, run_batches
from bulkops.jobs.table import MaintainedTable
from bulkops.operators.backfill import changes_row
from bulkops.operators.reports import backfill_stats
from bulkops.plans.ranges import batch_manifest, range_batches, validate_size
from bulkops.session import new_run_id

Pairs = Sequence[tuple[str, str]]


@dataclass
class Run:
    """Where a run left its manifest, log and final statistics."""

    run_id: str
    manifest_path: str
    log: RunLog
    stats_path: str
    applied: int

    def manifest(self, spark) -> DataFrame:
        return spark.read.parquet(self.manifest_path)

    def report(self, spark) -> DataFrame:
        """Manifest rows joined with the logged outcome of each applied batch."""
        log = self.log.read().where(F.col("status") == "ok").select("batch_no", "rows_changed", "rows_claimed")
        return self.manifest(spark).join(log, "batch_no")

    def stats(self, spark) -> DataFrame:
        return spark.read.parquet(self.stats_path)


def key_partition_range(lo: int, hi: int, width: int) -> tuple[int, int]:
    """The key-range partitions (``floor(key / width)``) an inclusive key range touches."""
    return lo // width, hi // width


def apply_range_manifest(
    table: MaintainedTable,
    manifest: DataFrame,
    key: str,
    change: Callable[[DataFrame, Column], DataFrame],
    pause: float,
    work_dir: str,
    key_width: int,
    run_id: str,
    operation: str,
    last_batch_no: int | None = None,
    timeout: float | None = None,
    stop_if: Callable | None = None,
) -> RunLog:
    """Apply a reviewed manifest of key ranges (``batch_no, from_id, to_id``) to a key-range
    partitioned table, in ``batch_no`` order, one committed batch at a time.

    ``change(rows, inside)`` receives the rows of the partitions a range touches and a
    Column that is true inside the range; it returns the new rows and must add a boolean
    ``_changed`` column marking the rows it changed (counted into the log, then dropped).
    Only partitions the range touches are read and rewritten. The manifest is streamed
    to the driver. The new partitions of several batches are written ahead in one job
    (:class:`~bulkops.jobs.runner.Ahead`); each batch is then switched in alone.
    """
    validate_size(1, pause)
    spark = table.spark
    log = RunLog(spark, os.path.join(work_dir, "logs", run_id))
    existing = sorted(v for v in table.partition_values() if v is not None)

    def touched(batch) -> list:
        first, last = key_partition_range(batch["from_id"], batch["to_id"], key_width)
        return existing[bisect_left(existing, first) : bisect_right(existing, last)]

    def write(group: list) -> dict:
        if any(b["from_id"] <= a["to_id"] for a, b in pairwise(group)):
            return {}  # Overlapping ranges see each other's changes, so each is applied to the table itself.

        def changed(rows: DataFrame) -> DataFrame:
            inside = lambda b: F.col(key).between(b["lo"], b["hi"])
            rows = rows.withColumn("_own", F.get(F.filter("_batches", inside), F.lit(0))["no"])
            rows = change(rows, F.coalesce(F.col("_own") <= F.col("_batch"), F.lit(False)))
            return rows.withColumn("_changed", F.col("_changed") & (F.col("_own") == F.col("_batch"))).drop("_own")

        batches = [(b["batch_no"], touched(b), b["from_id"], b["to_id"]) for b in group]
        new_dir = os.path.join(table.root, "versions", run_id, f"ahead={group[0]['batch_no']}")
        return table.write_ahead(batches, "lo: bigint, hi: bigint", changed, new_dir, "rows_changed")

    def apply(batch) -> BatchOutcome:
        inside = F.col(key).between(F.lit(batch["from_id"]), F.lit(batch["to_id"]))
        rw = table.rewrite(
            touched(batch),
            lambda part: change(part, inside),
            os.path.join(table.root, "versions", run_id, f"batch={batch['batch_no']}"),
            metrics=[F.count_if(F.col("_changed")).alias("rows_changed")],
            helper_cols=["_changed"],
            ahead=ahead.take(batch),
        )
        return BatchOutcome(rows_changed=int(rw.metrics.get("rows_changed", 0)), replaced=rw.replaced)

    ahead = Ahead(spark, manifest.orderBy("batch_no").toLocalIterator(prefetchPartitions=True), write, last_batch_no, timeout)
    run_batches(spark, ahead, apply, log, run_id, operation, pause, last_batch_no=last_batch_no, timeout=timeout, stop_if=stop_if)
    return log


def fill_change(pairs: Pairs) -> Callable[[DataFrame, Column], DataFrame]:
    """The backfill as a range change: fill targets inside the range, flag rows that change."""

    def change(rows: DataFrame, inside: Column) -> DataFrame:
        flagged = rows.withColumn("_changed", inside & changes_row(pairs))
        return flagged.withColumns({t: F.when(inside, fill_target(s, t)).otherwise(F.col(t)) for s, t in pairs})

    return change


def run_backfill(
    table: MaintainedTable,
    key: str,
    pairs: Pairs,
    batch_size: int,
    pause: float,
    work_dir: str,
    key_width: int,
    run_id: str | None = None,
    last_batch_no: int | None = None,
    operation: str = "backfill",
    timeout: float | None = None,
) -> Run:
    """Plan a range backfill from the table's present state and apply it.

    1. Arguments are validated before anything is read.
    2. The manifest (bounds read once, one row per range holding pending rows) is
       written as a reviewable table before any change.
    3. Each range is applied alone by :func:`apply_range_manifest`: the one or two
       key-range partitions it touches are rewritten with the range filled, switched
       in, logged, then the job pauses.
    4. Backfill statistics of the final table are written next to the manifest.

    Running it again plans only what is still pending, so a stopped run resumes by
    calling it again; a filled row is never changed twice.
    """
    validate_size(batch_size, pause)
    spark = table.spark
    run_id = run_id or new_run_id(operation)
    manifest_path = os.path.join(work_dir, "manifests", run_id)
    batch_manifest(table.data(), key, pairs, batch_size).write.parquet(manifest_path)
    manifest = spark.read.parquet(manifest_path)
    log = apply_range_manifest(
        table, manifest, key, fill_change(pairs), pause, work_dir, key_width, run_id, operation,
        last_batch_no=last_batch_no, timeout=timeout,
    )
    applied = log.read().where(F.col("status") == "ok").count()
    stats_path = os.path.join(work_dir, "stats", run_id)
    backfill_stats(table.data(), pairs).write.parquet(stats_path)
    return Run(run_id, manifest_path, log, stats_path, applied)


def unlike_plan(batch, outcome: BatchOutcome) -> str | None:
    """The stop criterion of a watched backfill: a batch changed other than the planned number of rows."""
    if outcome.rows_changed != batch["expected_rows"]:
        return f"rows_changed {outcome.rows_changed}, expected {batch['expected_rows']}"
    return None


def run_watched_backfill(
    table: MaintainedTable, key: str, pairs: Pairs, batch_sizes: tuple[int, int], pause: float, work_dir: str, timeout: float | None = None
) -> DataFrame:
    """Backfill under a stop criterion, then go on around what caused the stop, in smaller batches.

    The first run ends after the first batch that changes fewer rows than planned. The pending
    rows that no fill can change are then written to ``<work_dir>/exceptions``, and a second run
    fills all others. It takes the table from storage as a new session would. Each run writes its
    plan before its first change and keeps its own log.

    Columns: run_no, batch_no, from_id, to_id, expected_rows, rows_changed, stopped.
    """
    for size in batch_sizes:
        validate_size(size, pause)
    spark, reports = table.spark, []
    for run_no, (size, where) in enumerate(zip(batch_sizes, (any_pending(pairs), changes_row(pairs))), 1):
        run_id = new_run_id(f"backfill-{run_no}")
        plan_path = os.path.join(work_dir, "manifests", run_id)
        range_batches(table.data(), key, where, size).write.parquet(plan_path)
        plan = spark.read.parquet(plan_path)
        log = apply_range_manifest(
            table, plan, key, fill_change(pairs), pause, work_dir, table.key_width, run_id, "backfill", timeout=timeout, stop_if=unlike_plan
        )
        stop = log.stopped()
        done = log.read().where("status = 'ok'").select("batch_no", "rows_changed")
        reports.append(
            plan.join(done, "batch_no").select(
                F.lit(run_no).cast("long").alias("run_no"), "batch_no", "from_id", "to_id", "expected_rows", "rows_changed",
                (F.col("batch_no") == F.lit(stop["batch_no"] if stop else -1)).alias("stopped"),
            )
        )
        if not stop or run_no == 2:
            break
        table.data().where(any_pending(pairs) & ~changes_row(pairs)).write.parquet(os.path.join(work_dir, "exceptions"))
        table = MaintainedTable.reopen(spark, f"{table.name}_resumed", table.root, table.partition_of)
    return reports[0] if len(reports) == 1 else reports[0].unionByName(reports[1])


def rebuild_and_swap(table: MaintainedTable, change, backup_name: str, new_root: str) -> MaintainedTable:
    """Write ``change`` of the whole table as a new table and swap it in under the old name.

    For changes that touch most rows, one full rewrite is cheaper than many batches.
    The new table's row count is checked against the old one before the swap; the old
    table stays registered as ``backup_name`` (with its files) until validation passes.
    The two renames are separate catalog operations, not one atomic swap.
    """
    spark = table.spark
    new_name = f"{table.name}_rebuilt"
    new = MaintainedTable.create(
        spark, change(table.data()), new_name, new_root, table.partition_col, table.partition_of, table.sort_by,
        key_width=table.key_width,
    )
    old_rows, new_rows = table.read().count(), new.read().count()
    if old_rows != new_rows:
        raise RuntimeError(f"rebuilt table has {new_rows} rows, the old one {old_rows}; not swapped")
    old_name = table.name
    table.rename(backup_name)
    new.rename(old_name)
    return new

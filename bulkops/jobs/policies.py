"""Retention by policy: one resumable run over several stored tables, each with its own time column and cutoff."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bulkops.functions import expired, instant
from bulkops.jobs.fs import read_texts, write_text
from bulkops.jobs.retention import deletes_ahead, touched
from bulkops.jobs.runlog import RunLog
from bulkops.jobs.runner import Ahead, BatchOutcome, run_batches
from bulkops.jobs.table import MaintainedTable
from bulkops.plans.ranges import validate_size
from bulkops.plans.ranking import global_rank
from bulkops.plans.ranks import period_for, period_of
from bulkops.session import new_run_id, table_name


@dataclass(frozen=True)
class RetentionPolicy:
    """Rows of ``table`` with ``time`` before ``cutoff`` (UTC) go, if they also meet ``only``."""

    table: str
    time: str
    cutoff: str
    only: str = "true"

    def gone(self) -> Column:
        return expired(self.time, instant(self.cutoff)) & F.coalesce(F.expr(self.only), F.lit(False))


def check_policies(policies: Sequence[RetentionPolicy], read: Callable[[str], DataFrame]) -> None:
    """Reject unknown tables and columns, columns that hold no instants, conditions and cutoffs that do not parse."""
    if len({p.table for p in policies}) < len(policies):
        raise ValueError("a table has more than one retention policy")
    for p in policies:
        df = read(p.table)
        if p.time not in df.columns or not isinstance(df.schema[p.time].dataType, T.TimestampType):
            raise ValueError(f"{p.table}.{p.time} is not a timestamp column")
        if not isinstance(df.select(F.expr(p.only).alias("only")).schema["only"].dataType, T.BooleanType) or not df.select(p.gone()).columns:
            raise ValueError(f"{p.table}: {p.only!r} is not a condition")


def time_batches(df: DataFrame, time: str, where: Column, size: int) -> DataFrame:
    """Oldest-first batches of about ``size`` rows: ``batch_no, rows, first_micros, last_micros``.

    A batch ends at an instant, so rows with equal times leave together and no key is needed.
    """
    micros = df.where(where).select(F.unix_micros(time).alias("micros"), F.monotonically_increasing_id().alias("tie"))
    numbered = global_rank(micros, ["micros", "tie"]).select("micros", F.ceil(F.col("rank") / size).cast("long").alias("batch_no"))
    return numbered.groupBy("batch_no").agg(F.count(F.lit(1)).alias("rows"), F.min("micros").alias("first_micros"), F.max("micros").alias("last_micros"))


def _stored(spark: SparkSession, policy: RetentionPolicy, read: Callable[[str], DataFrame], folder: str, period: str | None, size: int) -> tuple[MaintainedTable, int, str]:
    """The stored table of a policy, its rows before the first delete and the period of its partitions,
    from this or an earlier session."""
    root = os.path.join(folder, "tables", policy.table)
    chosen = os.path.join(root, "period")
    if not read_texts(spark, chosen):
        write_text(spark, os.path.join(chosen, "period"), period or period_for(read(policy.table), policy.time, size))
    period = read_texts(spark, chosen)[0]
    label = period_of(policy.time, period)
    table = MaintainedTable.reopen(spark, table_name(policy.table), root, label)
    if table is None:
        table = MaintainedTable.create(spark, read(policy.table), table_name(policy.table), root, "_period", label, [policy.time])
    counted = os.path.join(root, "rows_before")
    if not read_texts(spark, counted):
        write_text(spark, os.path.join(counted, "rows"), str(table.read().count()))
    return table, int(read_texts(spark, counted)[0]), period


def run_policies(
    spark: SparkSession,
    policies: Sequence[RetentionPolicy],
    read: Callable[[str], DataFrame],
    folder: str,
    batch_size: int,
    pause: float,
    timeout: float | None = None,
    period: str | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Delete what the policies name, oldest first, in committed batches; one row per table.

    The tables are stored under ``folder`` on the first run (``read`` gives their rows) and taken
    from there by every later one, also in another session: a run that was stopped goes on where
    it was, and one more run deletes nothing. Batches are planned from the table's present rows
    and written before the first delete. Partitions that lie wholly before a batch's end are
    dropped, so a batch writes at most the rest of one partition. ``stop_after`` ends the run after
    so many batches of a table and leaves the later tables for the next run. The partitions hold a
    ``period`` each (month, day or hour), by default one that suits the batch size.

    Columns: table_name, rows_before, rows_deleted, rows_after, oldest_kept.
    """
    validate_size(batch_size, pause)
    check_policies(policies, read)
    reports = []
    for policy in policies:
        table, before, stored_by = _stored(spark, policy, read, folder, period, batch_size)
        run_id = new_run_id(f"retention-{policy.table}")
        plan_path = os.path.join(folder, "manifests", run_id)
        time_batches(table.data(), policy.time, policy.gone(), batch_size).write.parquet(plan_path)
        plan = spark.read.parquet(plan_path)
        partitions = {v for v in table.partition_values() if v is not None}

        def apply(batch) -> BatchOutcome:
            gone = lambda: policy.gone() & (F.unix_micros(policy.time) <= F.lit(batch["last_micros"]))
            done = table.rewrite(
                touched(partitions, batch, stored_by),
                lambda rows: rows.withColumn("_deleted", gone()),
                os.path.join(table.root, "versions", run_id, f"batch={batch['batch_no']}"),
                metrics=[F.count_if("_deleted").alias("rows_deleted")],
                helper_cols=["_deleted"],
                keep=~F.col("_deleted"),
                ahead=ahead.take(batch),
            )
            partitions.difference_update(done.dropped)
            return BatchOutcome(rows_changed=int(done.metrics.get("rows_deleted", 0)), replaced=done.replaced)

        log = RunLog(spark, os.path.join(folder, "logs", run_id))
        write = deletes_ahead(
            table, run_id, partitions, stored_by,
            lambda rows: rows.withColumn("_gone", policy.gone()),
            lambda b: F.unix_micros(policy.time) <= b["micros"],
        )
        ahead = Ahead(spark, plan.orderBy("batch_no").toLocalIterator(), write, stop_after, timeout)
        applied = run_batches(spark, ahead, apply, log, run_id, "retention", pause, last_batch_no=stop_after, timeout=timeout)
        left = table.data().agg(F.count(F.lit(1)).alias("rows_after"), F.min(policy.time).alias("oldest_kept"))
        reports.append(
            left.select(
                F.lit(policy.table).alias("table_name"),
                F.lit(before).cast("long").alias("rows_before"),
                (F.lit(before) - F.col("rows_after")).cast("long").alias("rows_deleted"),
                "rows_after",
                "oldest_kept",
            )
        )
        if stop_after is not None and applied >= stop_after:
            break
    report = reports[0]
    for other in reports[1:]:
        report = report.unionByName(other)
    return report

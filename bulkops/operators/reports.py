"""Progress and run reports: table counts, batch logs and their stop criteria.

Run logs have one row per applied batch: ``run_id, operation, status, batch_no,
rows_claimed, rows_changed, started_at, finished_at, replaced_paths``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bulkops.functions import any_pending, micros_between


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def backfill_stats(df: DataFrame, pairs: Sequence[tuple[str, str]], names: Sequence[str] | None = None) -> DataFrame:
    """One row: total rows, rows still backfillable, and per pair rows with source and target
    both null (``<name>_source_null_rows``; names default to the target without ``_ts``)."""
    aggs = [
        F.count(F.lit(1)).alias("total_rows"),
        _count_if(any_pending(pairs)).alias("backfillable_remaining"),
    ]
    for i, (source, target) in enumerate(pairs):
        name = names[i] if names else (target[:-3] if target.endswith("_ts") else target)
        aggs.append(_count_if(F.col(source).isNull() & F.col(target).isNull()).alias(f"{name}_source_null_rows"))
    return df.agg(*aggs)


def retention_stats(df: DataFrame, time: str, cutoff: Column) -> DataFrame:
    """One row: all rows and rows strictly older than the cutoff (null times are not old)."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"), _count_if(F.col(time) < cutoff).alias("old_rows"))


def running_sum(
    df: DataFrame, group: str, order: str, value: Column, out: str, block: int = 4096
) -> DataFrame:
    """Sum of ``value`` over rows of the same ``group`` whose ``order`` is at most this row's.

    Rows with equal ``order`` all count (a RANGE frame). Computed in two levels so a
    group with very many rows is not sorted in one task: per ``block`` of order values a
    subtotal, a running sum over the subtotals, then a running sum inside each block.
    """
    blk = F.call_function("div", F.col(order), F.lit(block).cast("long"))
    with_blk = df.withColumn("_blk", blk).withColumn("_v", F.coalesce(value, F.lit(0)).cast("long"))
    sub = with_blk.groupBy(group, "_blk").agg(F.sum("_v").alias("_sub"))
    before = sub.select(
        group,
        "_blk",
        F.coalesce(
            F.sum("_sub").over(Window.partitionBy(group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
    )
    inner = Window.partitionBy(group, "_blk").orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
    return (
        with_blk.join(before, [group, "_blk"])
        .withColumn(out, (F.col("_before") + F.sum("_v").over(inner)).cast("long"))
        .drop("_blk", "_v", "_before")
    )


def batch_progress(log: DataFrame) -> DataFrame:
    """Each distinct log row with the running total of rows changed in its run."""
    rows = log.dropDuplicates()
    return running_sum(rows, "run_id", "batch_no", F.col("rows_changed"), "running_changed").select(
        "run_id", "batch_no", "status", "rows_changed", "running_changed"
    )


def flag_batches(plan: DataFrame, log: DataFrame, slow_factor: float = 3.0, trailing: int = 5) -> DataFrame:
    """Stop criteria for finished batches: the count differs from the plan, or the batch
    took more than ``slow_factor`` times the mean of the ``trailing`` batches before it
    in the same run (ordered by batch number, then times and count).

    The trailing mean does not gather a run into one task: finished batches get a global
    rank in ``(run_id, order)`` (rows of a run are contiguous), each row sends its
    duration to the ``trailing`` ranks after it, and the means are taken per receiving
    rank, a join on unique ``(run_id, rank)`` keys.
    """
    from bulkops.plans.ranking import global_rank

    done = (
        log.dropDuplicates()
        .where((F.col("status") == "ok") & F.col("finished_at").isNotNull())
        .join(plan.select("run_id", "batch_no", "expected_rows").dropDuplicates(["run_id", "batch_no"]), ["run_id", "batch_no"])
        .withColumn("duration_us", micros_between("finished_at", "started_at"))
        .withColumn("_tie", F.xxhash64(*log.columns))
    )
    narrow = done.select(
        "run_id", "batch_no", "started_at", "finished_at", "rows_changed", "_tie", "expected_rows", "duration_us"
    )
    ranked = global_rank(narrow, ["run_id", "batch_no", "started_at", "finished_at", "rows_changed", "_tie"], "_rank")
    sent = ranked.select(
        "run_id",
        F.explode(F.sequence(F.col("_rank") + 1, F.col("_rank") + trailing)).alias("_rank"),
        F.col("duration_us").alias("_d"),
    )
    means = sent.groupBy("run_id", "_rank").agg(F.avg("_d").alias("_trailing_mean"))
    return ranked.join(means, ["run_id", "_rank"], "left").select(
        "run_id",
        "batch_no",
        "expected_rows",
        "rows_changed",
        "duration_us",
        (F.col("rows_changed") != F.col("expected_rows")).alias("count_mismatch"),
        F.coalesce(F.col("duration_us") > F.lit(slow_factor) * F.col("_trailing_mean"), F.lit(False)).alias("slow"),
    )


def run_summary(log: DataFrame) -> DataFrame:
    """One row per run: operation, batches, failed batches, start, finish, rows changed and
    the status of its last batch (``failed`` if the rows of the last batch disagree)."""
    rows = log.dropDuplicates()
    per_run = rows.groupBy("run_id").agg(
        F.min("operation").alias("operation"),
        F.countDistinct("batch_no").alias("batches"),
        F.count_if(F.col("status") == "failed").cast("long").alias("failed_batches"),
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("finished_at"),
        F.coalesce(F.sum("rows_changed"), F.lit(0)).cast("long").alias("rows_changed"),
        F.max("batch_no").alias("_last"),
    )
    last = (
        rows.groupBy("run_id", "batch_no")
        .agg(F.min("status").alias("_lo"), F.max("status").alias("_hi"))
        .select(
            "run_id",
            F.col("batch_no").alias("_last"),
            F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(F.lit("failed")).alias("last_status"),
        )
    )
    return per_run.join(last, ["run_id", "_last"], "left").select(
        "run_id", "operation", "batches", "failed_batches", "started_at", "finished_at", "rows_changed", "last_status"
    )


def replaced_paths(log: DataFrame) -> DataFrame:
    """Directories replaced by complete runs (no failed batch, every batch finished):
    one row per distinct ``(run_id, batch_no, path)`` of their ``ok`` batches."""
    rows = log.dropDuplicates()
    complete = (
        rows.groupBy("run_id")
        .agg(
            F.count_if(F.col("status") == "failed").alias("_failed"),
            F.count_if(F.col("finished_at").isNull()).alias("_open"),
        )
        .where((F.col("_failed") == 0) & (F.col("_open") == 0))
        .select("run_id")
    )
    return (
        rows.where(F.col("status") == "ok")
        .join(complete, "run_id", "left_semi")
        .select("run_id", "batch_no", F.explode("replaced_paths").alias("path"))
        .distinct()
    )


def table_health(df: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Rows, files and bytes per partition, from the files that hold each row.

    Many small files in a partition are the file-table counterpart of dead tuples; the
    sizes come from the scan's hidden ``_metadata`` column, so no file is opened twice.
    """
    per_file = df.select(
        *partition_cols,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_size").alias("_size"),
    ).groupBy(*partition_cols, "_file", "_size").agg(F.count(F.lit(1)).alias("_rows"))
    return per_file.groupBy(*partition_cols).agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("files"),
        F.sum("_size").cast("long").alias("bytes"),
        F.min("_size").cast("long").alias("smallest_file_bytes"),
        F.max("_size").cast("long").alias("largest_file_bytes"),
    )


def run_throughput(log: DataFrame) -> DataFrame:
    """Per run: applied batches, rows changed, time spent inside batches and wall time, and
    the rates they give (rows per busy second, batches per wall minute) to size the batch
    width and pause of the next run. Failed and unfinished batches are left out."""
    ok = log.dropDuplicates().where((F.col("status") == "ok") & F.col("finished_at").isNotNull())
    per_run = ok.groupBy("run_id").agg(
        F.min("operation").alias("operation"),
        F.count(F.lit(1)).alias("batches"),
        F.coalesce(F.sum("rows_changed"), F.lit(0)).cast("long").alias("rows_changed"),
        F.sum(micros_between("finished_at", "started_at")).cast("long").alias("busy_us"),
        (F.unix_micros(F.max("finished_at")) - F.unix_micros(F.min("started_at"))).alias("wall_us"),
    )
    return per_run.select(
        "*",
        F.try_divide(F.col("rows_changed") * F.lit(1_000_000.0), F.col("busy_us")).alias("rows_per_busy_second"),
        F.try_divide(F.col("batches") * F.lit(60_000_000.0), F.col("wall_us")).alias("batches_per_wall_minute"),
    )


def queue_age(queue: DataFrame, now: Column) -> DataFrame:
    """Pending queue entries by age at ``now`` (under an hour, under a day, under a week,
    older), with distinct ids and the oldest entry of each bucket."""
    age = micros_between(now, F.col("created_at"))
    hour = 3_600_000_000
    bucket = (
        F.when(age < hour, F.lit("under_1h"))
        .when(age < 24 * hour, F.lit("1h_to_1d"))
        .when(age < 7 * 24 * hour, F.lit("1d_to_7d"))
        .otherwise(F.lit("over_7d"))
    )
    return (
        queue.where(F.col("status") == "pending")
        .groupBy(bucket.alias("age_bucket"))
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.countDistinct("id").alias("keys"),
            F.min("created_at").alias("oldest_created_at"),
            F.max("attempts").cast("long").alias("max_attempts"),
        )
    )

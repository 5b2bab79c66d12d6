"""Table-level maintenance: partition expiry, backup and restore, compaction, loading."""

from __future__ import annotations

import math
import os
import urllib.parse
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkops.functions import expired
from bulkops.jobs.fs import delete_dir
from bulkops.jobs.table import MaintainedTable
from bulkops.operators.reports import table_health


def drop_expired_partitions(table: MaintainedTable, time: str, cutoff: Column, new_dir: str) -> DataFrame:
    """Expire a time-partitioned table by partition.

    One aggregation counts rows and kept rows per partition. Partitions with no kept
    row are dropped by name (their files stay until validation passes); partitions
    holding both expired and kept rows are rewritten without the expired ones; the
    others are not touched. Returns ``partition, action, rows_before, rows_after``.
    """
    spark = table.spark
    summary = (
        table.read()
        .groupBy(table.partition_col)
        .agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(~expired(time, cutoff)).alias("rows_after"))
        .select(
            F.col(table.partition_col).alias("partition"),
            F.when(F.col(table.partition_col).isNull(), F.lit("keep"))
            .when(F.col("rows_after") == 0, F.lit("drop"))
            .when(F.col("rows_after") < F.col("rows_before"), F.lit("rewrite"))
            .otherwise(F.lit("keep"))
            .alias("action"),
            F.col("rows_before").cast("long"),
            F.col("rows_after").cast("long"),
        )
    )
    summary_path = os.path.join(new_dir, "_summary")
    summary.write.parquet(summary_path)
    summary = spark.read.parquet(summary_path)
    plan = summary.where(F.col("action") != "keep").select("partition", "action").collect()
    for row in plan:
        if row["action"] == "drop":
            table.drop_partition(row["partition"])
    rewrite = [r["partition"] for r in plan if r["action"] == "rewrite"]
    if rewrite:
        table.rewrite(rewrite, lambda part: part.where(~expired(time, cutoff)), os.path.join(new_dir, "rewritten"))
    return summary


def backup_rows(df: DataFrame, where: Column, path: str) -> DataFrame:
    """Save the rows a change will remove or alter, and read the saved copy back."""
    df.where(where).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def restore_rows(df: DataFrame, backup: DataFrame, key: str) -> DataFrame:
    """Add back every backup row whose key is absent from ``df`` (copies included)."""
    missing = backup.join(df.select(key).distinct(), key, "left_anti")
    return df.unionByName(missing.select(*df.columns))


def plain_path(path: str) -> str:
    """A path without scheme and host and with ``..`` resolved, to compare locations that the
    catalog and the caller write differently."""
    return os.path.normpath("/" + urllib.parse.urlsplit(path).path.lstrip("/"))


def remove_dirs(spark: SparkSession, paths: Sequence[str], inside: str) -> list[str]:
    """Delete directories this library wrote, and only those under ``inside``.

    Any other path is left alone and not returned.
    """
    root = plain_path(inside)
    removed = []
    for p in paths:
        plain = plain_path(p)
        if plain != root and os.path.commonpath([plain, root]) == root and delete_dir(spark, p):
            removed.append(p)
    return removed


def compact(table: MaintainedTable, target_bytes: int, new_dir: str, min_files: int = 2) -> tuple[DataFrame, list[str]]:
    """Merge small files: partitions with at least ``min_files`` files averaging below
    ``target_bytes`` are rewritten into about ``bytes / target_bytes`` files each, sorted
    as the table is. Statistics are refreshed afterwards.

    Returns per-partition health before and after, and the directories replaced. Row
    counts per partition are checked to be unchanged.
    """
    spark = table.spark
    col = table.partition_col
    before = table_health(table.read(), [col]).select(
        F.col(col).alias("partition"), F.col("rows").alias("rows_before"), F.col("files").alias("files_before"),
        F.col("bytes").alias("bytes_before"),
    )
    before_path = os.path.join(new_dir, "_before")
    before.write.parquet(before_path)
    before = spark.read.parquet(before_path)
    small = before.where(
        F.col("partition").isNotNull()
        & (F.col("files_before") >= min_files)
        & (F.col("bytes_before") / F.col("files_before") < F.lit(target_bytes))
    ).select("partition", "bytes_before").collect()
    replaced: list[str] = []
    if small:
        values = [r["partition"] for r in small]
        files = max(1, math.ceil(sum(r["bytes_before"] for r in small) / target_bytes))
        order = [col, *table.sort_by]
        rw = table.rewrite(
            values,
            lambda part: part.repartitionByRange(files, *order).sortWithinPartitions(*order),
            os.path.join(new_dir, "compacted"),
            size_by_input=False,
        )
        replaced = rw.replaced
    table.analyze()
    after = table_health(table.read(), [col]).select(
        F.col(col).alias("partition"), F.col("rows").alias("rows_after"), F.col("files").alias("files_after"),
        F.col("bytes").alias("bytes_after"),
    )
    report = before.alias("b").join(after.alias("a"), F.col("b.partition").eqNullSafe(F.col("a.partition")), "full_outer").select(
        F.coalesce(F.col("b.partition"), F.col("a.partition")).alias("partition"),
        "rows_before", "rows_after", "files_before", "files_after", "bytes_before", "bytes_after",
    )
    bad = report.where(~F.col("rows_before").eqNullSafe(F.col("rows_after"))).limit(1).collect()
    if bad:
        raise RuntimeError(f"compaction changed row counts: {bad[0]}")
    return report, replaced

"""Exact global ranks without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row to one task. Here rows are
range-partitioned on the ordering instead: each range is sorted in its own task and
numbered there, and a table with one count per range (as many rows as ranges, a size we
choose) gives each range its offset. A row's rank is its range's offset plus its
position inside the range.

The range bounds come from a sample, so two evaluations of the same plan may cut the
ranges differently. The numbered rows are therefore written once to the shared folder
and both the counts and the ranks are read from those files.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bulkops.session import shared_dir

_PID, _POS, _OFF = "_range_no", "_range_pos", "_range_offset"


def default_ranges(df: DataFrame) -> int:
    """Number of key ranges: the session's shuffle partition count."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def global_rank(
    df: DataFrame,
    order: Sequence[str | Column],
    rank_col: str = "rank",
    ranges: int | None = None,
    stage_path: str | None = None,
) -> DataFrame:
    """Add a 1-based rank in ``order``, which must be unique per row.

    ``df`` should hold only the columns the caller needs, since it is staged once in
    the shared folder (``stage_path``, by default a fresh folder there). The offsets
    table has ``ranges`` rows and is broadcast; the staged rows are not shuffled again.
    """
    spark = df.sparkSession
    n = ranges or default_ranges(df)
    path = stage_path or os.path.join(shared_dir(spark), "bulkops", "ranks", uuid.uuid4().hex)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    numbered = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33))
    )
    numbered.write.mode("errorifexists").parquet(path)
    staged = spark.read.parquet(path)
    counts = staged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _PID,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFF),
    )
    return (
        staged.join(F.broadcast(offsets), _PID)
        .withColumn(rank_col, F.col(_OFF) + F.col(_POS) + F.lit(1))
        .drop(_PID, _POS, _OFF)
    )


def prefix_max_before(
    df: DataFrame,
    order: str,
    value: str,
    out: str,
    seed=None,
    ranges: int | None = None,
    stage_path: str | None = None,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows with a smaller ``order`` (unique per row),
    and ``seed`` (a Column or literal carried from earlier data) when given.

    Computed like :func:`global_rank`: ranges of ``order`` are sorted and scanned in
    their own tasks, and the maximum of all earlier ranges comes from a table with one
    row per range.
    """
    spark = df.sparkSession
    n = ranges or default_ranges(df)
    path = stage_path or os.path.join(shared_dir(spark), "bulkops", "prefix", uuid.uuid4().hex)
    numbered = df.repartitionByRange(n, F.col(order)).withColumn(_PID, F.spark_partition_id())
    numbered.write.mode("errorifexists").parquet(path)
    staged = spark.read.parquet(path)
    per_range = staged.groupBy(_PID).agg(F.max(value).alias("_m"))
    earlier = per_range.select(
        _PID, F.max("_m").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier_ranges_max")
    )
    inside = Window.partitionBy(_PID).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    result = staged.join(F.broadcast(earlier), _PID).withColumn(
        out, F.greatest(F.col("_earlier_ranges_max"), F.max(value).over(inside), *([seed] if seed is not None else []))
    )
    return result.drop(_PID, "_earlier_ranges_max")

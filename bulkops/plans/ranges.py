"""Fixed-width key-range batches, the plan of a range backfill.

Batch ``n`` covers ``lo + (n-1)*size`` to ``min(lo + n*size - 1, hi)`` where ``lo`` and
``hi`` are the smallest and largest pending key when the plan is made. Width counts
keys, not rows, so gaps give empty ranges; only ranges holding a pending row are kept,
under their own number. Arithmetic is done in ``DECIMAL(38,0)`` so keys near the ends of
the ``bigint`` range cannot overflow, and no list of empty ranges is ever built.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bulkops.functions import any_pending
from bulkops.operators.backfill import changes_row, update_range

Pairs = Sequence[tuple[str, str]]

MAX_BIGINT = 2**63 - 1

RANGE_SCHEMA = T.StructType(
    [T.StructField("batch_no", T.LongType()), T.StructField("from_id", T.LongType()), T.StructField("to_id", T.LongType())]
)


def validate_size(batch_size: int, pause: float = 0.0) -> None:
    """Reject a batch size below 1 or a negative pause before anything is read."""
    if not isinstance(batch_size, int) or batch_size <= 0:
        raise ValueError(f"batch_size must be a positive integer, got {batch_size!r}")
    if pause is None or pause < 0:
        raise ValueError(f"pause must be >= 0 seconds, got {pause!r}")


def key_bounds(df: DataFrame, key: str, where: Column) -> DataFrame:
    """One row: smallest and largest key of the rows matching ``where``, and their count."""
    return df.where(where).agg(
        F.min(key).alias("min_id"), F.max(key).alias("max_id"), F.count(F.lit(1)).alias("pending_rows")
    )


def bounds_of(df: DataFrame, key: str, where: Column) -> tuple[int | None, int | None]:
    """The bounds as two driver-side scalars (one small aggregate row)."""
    row = df.where(where).agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    return row["lo"], row["hi"]


def range_batch_no(key: str, lo: int, size: int) -> Column:
    """The batch number of a key: ``(key - lo) div size + 1``, without overflow."""
    return F.expr(f"CAST((CAST({key} AS DECIMAL(38,0)) - CAST({lo} AS DECIMAL(38,0))) DIV {size} AS BIGINT) + 1")


def range_from(batch_no: str, lo: int, size: int) -> Column:
    """First key of batch ``batch_no`` (a column name): ``lo + (batch_no - 1) * size``."""
    expr = f"CAST(CAST({lo} AS DECIMAL(38,0)) + (CAST({batch_no} AS DECIMAL(38,0)) - 1) * {size} AS BIGINT)"
    return F.expr(expr)


def range_to(batch_no: str, lo: int, hi: int, size: int) -> Column:
    """Last key of batch ``batch_no``: ``min(lo + batch_no * size - 1, hi)``."""
    expr = (
        f"CAST(LEAST(CAST({lo} AS DECIMAL(38,0)) + CAST({batch_no} AS DECIMAL(38,0)) * {size} - 1, "
        f"CAST({hi} AS DECIMAL(38,0))) AS BIGINT)"
    )
    return F.expr(expr)


def range_batches(
    df: DataFrame, key: str, where: Column, size: int, bounds: tuple[int | None, int | None] | None = None
) -> DataFrame:
    """Numbered ranges holding at least one matching row, with ``expected_rows`` per range."""
    validate_size(size)
    lo, hi = bounds if bounds is not None else bounds_of(df, key, where)
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], RANGE_SCHEMA.add("expected_rows", T.LongType()))
    if (hi - lo) // size + 1 > MAX_BIGINT:
        raise ValueError(
            f"keys {lo}..{hi} in batches of {size} need batch numbers beyond the bigint range; use a larger batch size"
        )
    counts = (
        df.where(where)
        .select(range_batch_no(key, lo, size).alias("batch_no"))
        .groupBy("batch_no")
        .agg(F.count(F.lit(1)).alias("expected_rows"))
    )
    return counts.select(
        "batch_no",
        range_from("batch_no", lo, size).alias("from_id"),
        range_to("batch_no", lo, hi, size).alias("to_id"),
        "expected_rows",
    )


def pending_predicate_text(pairs: Pairs) -> str:
    return " OR ".join(f"({t} IS NULL AND {s} IS NOT NULL)" for s, t in pairs)


def batch_manifest(df: DataFrame, key: str, pairs: Pairs, size: int, bounds=None) -> DataFrame:
    """The reviewable plan of a range backfill: bounds, predicate text and expected rows.

    The predicate selects exactly the pending rows of the range; it is what a reviewer
    reads and what an operator could run by hand.
    """
    ranges = range_batches(df, key, any_pending(pairs), size, bounds)
    pred = pending_predicate_text(pairs)
    return ranges.select(
        "batch_no",
        "from_id",
        "to_id",
        "expected_rows",
        F.format_string(f"{key} BETWEEN %d AND %d AND ({pred})", F.col("from_id"), F.col("to_id")).alias("predicate"),
    )


def explain_text(df: DataFrame, mode: str = "formatted") -> str:
    """The physical plan as text, as ``df.explain(mode)`` prints it."""
    buf = StringIO()
    with redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def dry_run_range(df: DataFrame, key: str, lo: int, hi: int, pairs: Pairs) -> tuple[dict, str]:
    """Run one backfill batch without keeping anything.

    The update is executed into Spark's ``noop`` sink while an ``Observation`` counts the
    rows scanned, pending and changed; nothing is written. Returns the counts and the
    formatted plan of the batch.
    """
    scanned = df.where(F.col(key).between(F.lit(lo), F.lit(hi)))
    flagged = scanned.withColumn("_pending", any_pending(pairs)).withColumn("_changes", changes_row(pairs))
    obs = Observation("dry_run")
    updated = update_range(flagged, key, lo, hi, pairs).observe(
        obs,
        F.count(F.lit(1)).alias("rows_scanned"),
        F.count_if(F.col("_pending")).alias("rows_pending"),
        F.count_if(F.col("_pending") & F.col("_changes")).alias("rows_changed"),
    )
    plan = explain_text(updated)
    updated.write.format("noop").mode("overwrite").save()
    m = obs.get
    counts = {
        "rows_scanned": int(m["rows_scanned"]),
        "rows_pending": int(m["rows_pending"]),
        "rows_changed": int(m["rows_changed"]),
    }
    counts["rows_filtered"] = counts["rows_scanned"] - counts["rows_pending"]
    return counts, plan


def partition_batches(df: DataFrame, key: str, where: Column, width: int) -> DataFrame:
    """One batch per key-range partition (``floor(key / width)``) holding matching rows.

    Batch ``n`` covers the smallest to the largest matching key of the ``n``-th such
    partition, so each batch rewrites exactly one partition of a table partitioned the
    same way. The window numbering the batches runs over one row per
    partition, not over table rows.
    """
    from pyspark.sql import Window

    from bulkops.operators.checks import floor_div

    per_part = (
        df.where(where)
        .groupBy(floor_div(F.col(key), width).alias("_part"))
        .agg(F.min(key).alias("from_id"), F.max(key).alias("to_id"), F.count(F.lit(1)).alias("expected_rows"))
    )
    return per_part.select(
        F.row_number().over(Window.orderBy("_part")).cast("long").alias("batch_no"),
        "from_id",
        "to_id",
        "expected_rows",
    )

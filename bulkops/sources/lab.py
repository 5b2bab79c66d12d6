"""Deterministic lab tables for rehearsing bulk jobs and for tests.

The backfill table holds keys ``1..rows`` with epoch-microsecond sources and half-filled
timestamp targets; the retention table holds old and fresh rows around a cutoff. Both
follow fixed modular rules, so their counts are known in advance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkops.functions import epoch_to_timestamp, instant

# Start instants of the lab data: the backfill table counts seconds from the first, the
# retention table's old rows from the second and its fresh rows from the third.
BACKFILL_START = "2026-01-01 00:00:00"
OLD_START = "2026-03-01 00:00:00"
FRESH_START = "2026-04-15 00:00:00"
LAB_CUTOFF = "2026-04-07 00:00:00"


def make_backfill_table(spark: SparkSession, rows: int = 50_000, payload_bytes: int = 100) -> DataFrame:
    """``id, created_at, processed_at, created_ts, processed_ts, payload`` for ids 1..rows.

    created_at: start plus ``id`` seconds in epoch microseconds, null when ``id % 17 = 0``;
    processed_at: 60 s later, null when ``id % 19 = 0``; created_ts is filled for odd ids
    and processed_ts when ``id % 3 <> 0`` (when their source exists); payload is ``x``
    repeated.
    """
    base = F.unix_micros(instant(BACKFILL_START))
    i = F.col("id")
    created = F.when(i % 17 != 0, base + i * 1_000_000)
    processed = F.when(i % 19 != 0, base + i * 1_000_000 + 60_000_000)
    df = spark.range(1, rows + 1).select(i, created.alias("created_at"), processed.alias("processed_at"))
    return df.select(
        "id",
        "created_at",
        "processed_at",
        F.when(F.col("id") % 2 == 1, epoch_to_timestamp("created_at")).alias("created_ts"),
        F.when(F.col("id") % 3 != 0, epoch_to_timestamp("processed_at")).alias("processed_ts"),
        F.repeat(F.lit("x"), payload_bytes).alias("payload"),
    )


def make_retention_table(
    spark: SparkSession, rows: int = 30_000, old_rows: int = 12_000, payload_bytes: int = 120
) -> DataFrame:
    """``audit_record_id, created_at, payload`` for ids 1..rows: the first ``old_rows`` at
    the old start plus ``n`` seconds, the rest at the fresh start plus ``n`` seconds."""
    n = F.col("id")
    secs = n * 1_000_000
    old = F.timestamp_micros(F.unix_micros(instant(OLD_START)) + secs)
    fresh = F.timestamp_micros(F.unix_micros(instant(FRESH_START)) + secs)
    return spark.range(1, rows + 1).select(
        n.alias("audit_record_id"),
        F.when(n <= old_rows, old).otherwise(fresh).alias("created_at"),
        F.repeat(F.lit("a"), payload_bytes).alias("payload"),
    )

"""Maintained copies of the ledger exports, partitioned for batch work.

* transaction_log and the work queue by key range (``floor(id / width)``), sorted by id,
  so a range batch rewrites one or two partitions;
* audit_record by UTC month, day or hour of ``created_at``, sorted by
  ``(created_at, audit_record_id)``: months for expiring whole partitions, shorter periods for
  oldest-first batches, which then rewrite only the periods they span.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkops.jobs.fs import bytes_under
from bulkops.jobs.table import MaintainedTable
from bulkops.ledger.common import AUDIT_KEY, AUDIT_TIME, BACKFILL_BATCH, DELETE_BATCH, KEY_RANGE_WIDTH, QUEUE_BATCH, load
from bulkops.operators.checks import floor_div
from bulkops.plans.ranks import month_of, period_for, period_of
from bulkops.session import table_name
from bulkops.sources.readers import export_path

# Size above which a key-range table is cut into more partitions.
TARGET_PARTITION_BYTES = 1 << 30
# Even a table below that size is cut into a few partitions, if its keys span enough ranges.
LEAST_PARTITIONS = 16
# Most partitions of a table that is cut into one partition a batch.
MOST_PARTITIONS = 50_000


def key_width_for(df: DataFrame, key: str, data_bytes: int) -> int:
    """Width of key-range partitions: ``LEAST_PARTITIONS`` over the key span, or more so that each
    holds at most about ``TARGET_PARTITION_BYTES``.

    The span is taken between the 1st and 99th percentiles (one approximate aggregation), so a few
    outlying keys near the ends of the ``bigint`` range do not stretch it. A partition is at least
    ``KEY_RANGE_WIDTH`` wide.
    """
    parts = max(LEAST_PARTITIONS, math.ceil(data_bytes / TARGET_PARTITION_BYTES))
    found = df.agg(F.percentile_approx(F.col(key), [0.01, 0.99], 10_000).alias("q")).first()["q"]
    if not found:
        return KEY_RANGE_WIDTH
    return max(KEY_RANGE_WIDTH, math.ceil((int(found[1]) - int(found[0])) / 0.98 / parts))


def batch_width_for(df: DataFrame, key: str) -> int:
    """Width of key-range partitions for batched changes: one backfill batch, or more where the keys
    would need over ``MOST_PARTITIONS`` of them.

    A batch then touches two partitions at most and a partition is written again about twice,
    whatever the size of the table.
    """
    found = df.agg(F.percentile_approx(F.col(key), [0.01, 0.99], 10_000).alias("q")).first()["q"]
    return max(BACKFILL_BATCH, math.ceil((int(found[1]) - int(found[0])) / 0.98 / MOST_PARTITIONS)) if found else BACKFILL_BATCH


def claim_width_for(pending: DataFrame, key: str) -> int:
    """Width of key-range partitions that hold about as many pending keys as one turn claims."""
    found = pending.agg(F.percentile_approx(F.col(key), [0.01, 0.99], 10_000).alias("q"), F.count(key).alias("n")).first()
    if not found["q"]:
        return BACKFILL_BATCH
    return max(BACKFILL_BATCH, math.ceil((int(found["q"][1]) - int(found["q"][0])) / 0.98 * QUEUE_BATCH / found["n"]))


def key_range_table(
    spark: SparkSession, df: DataFrame, work: str, name: str, key: str = "id", width: int = KEY_RANGE_WIDTH
) -> MaintainedTable:
    return MaintainedTable.create(
        spark, df, table_name(name), os.path.join(work, name), "key_range",
        floor_div(F.col(key), width), [key], key_width=width,
    )


def month_table(spark: SparkSession, df: DataFrame, work: str, name: str) -> MaintainedTable:
    return MaintainedTable.create(
        spark, df, table_name(name), os.path.join(work, name), "month", month_of(AUDIT_TIME), [AUDIT_TIME, AUDIT_KEY],
    )


def transaction_log(spark: SparkSession, data_dir: str, work: str) -> MaintainedTable:
    """transaction_log by key range, the width chosen from the export's size."""
    df = load(spark, data_dir, "transaction_log")
    width = key_width_for(df, "id", bytes_under(spark, export_path(data_dir, "transaction_log")))
    return key_range_table(spark, df, work, "transaction_log", width=width)


def transaction_log_for_batches(spark: SparkSession, data_dir: str, work: str, width: int | None = None) -> MaintainedTable:
    """transaction_log by key ranges about as wide as a backfill batch, or of a given width."""
    df = load(spark, data_dir, "transaction_log")
    return key_range_table(spark, df, work, "transaction_log", width=width or batch_width_for(df, "id"))


def work_queue(spark: SparkSession, data_dir: str, work: str, width: int = KEY_RANGE_WIDTH) -> MaintainedTable:
    """The work queue by key range of the same width as the table it feeds."""
    return key_range_table(spark, load(spark, data_dir, "transaction_update_queue"), work, "transaction_update_queue", width=width)


def audit_record(spark: SparkSession, data_dir: str, work: str) -> MaintainedTable:
    """audit_record by month, the layout for expiring whole months."""
    return month_table(spark, load(spark, data_dir, "audit_record"), work, "audit_record")


def audit_record_for_batches(spark: SparkSession, data_dir: str, work: str, size: int = DELETE_BATCH) -> MaintainedTable:
    """audit_record laid out for oldest-first deletes of ``size`` keys: by month, day or hour, so that
    a batch rewrites little more than the rows it deletes."""
    df = load(spark, data_dir, "audit_record")
    period = period_for(df, AUDIT_TIME, size)
    return MaintainedTable.create(
        spark, df, table_name("audit_record"), os.path.join(work, "audit_record"), period, period_of(AUDIT_TIME, period), [AUDIT_TIME, AUDIT_KEY],
    )

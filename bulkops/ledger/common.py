"""Settings shared by the ledger tasks and small helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bulkops.functions import instant
from bulkops.sources import read_export
from bulkops.sources.schemas import BACKFILL_PAIRS

# The retention cutoff of the ledger, the fixed clock used by queue tasks, and the
# maintained database with its two tables as monitoring names them.
CUTOFF = "2026-04-07 00:00:00"
NOW = "2026-07-01 00:00:00"
DATABASE = "ledger"
MAINTAINED_RELATIONS = ("ledger.transaction_log", "ledger.audit_record")

# Batch sizes and pause of the ledger runbook.
BACKFILL_BATCH = 5000
QUEUE_BATCH = 5000
DELETE_BATCH = 3000
GENERATED_DELETE_BATCH = 5000
PAUSE_SECONDS = 0.05

PAIRS = BACKFILL_PAIRS
KEY = "id"
AUDIT_KEY = "audit_record_id"
AUDIT_TIME = "created_at"

# Width (in ids) of key-range partitions where a task fixes it instead of taking it from the data.
KEY_RANGE_WIDTH = 100_000


def cutoff():
    return instant(CUTOFF)


def now():
    return instant(NOW)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_export(spark, data_dir, name)


# SQL fragments for the statements that state each task's result (DuckDB dialect).
PENDING_SQL_COND = (
    "((created_ts IS NULL AND created_at IS NOT NULL) OR (processed_ts IS NULL AND processed_at IS NOT NULL))"
)


def convert_sql(col: str) -> str:
    """Epoch microseconds to an instant in SQL, null outside years 0001-9999."""
    return (
        f"CASE WHEN {col} BETWEEN -62135596800000000 AND 253402300799999999 "
        f"THEN TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds({col}) END"
    )


def changes_sql() -> str:
    """True when filling turns some target from null to non-null; never null itself."""
    return (
        "coalesce((created_ts IS NULL AND created_at BETWEEN -62135596800000000 AND 253402300799999999) OR "
        "(processed_ts IS NULL AND processed_at BETWEEN -62135596800000000 AND 253402300799999999), false)"
    )


FILLED_COLUMNS_SQL = (
    f"id, account_id, created_at, processed_at, "
    f"coalesce(created_ts, {convert_sql('created_at')}) AS created_ts, "
    f"coalesce(processed_ts, {convert_sql('processed_at')}) AS processed_ts, payload"
)

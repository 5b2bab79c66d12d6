"""Backfill tasks on transaction_log: fill ``created_ts`` and ``processed_ts`` from the
epoch-microsecond columns ``created_at`` and ``processed_at``.

These are the read-only steps: selecting, converting, planning, previewing and
checking. The tasks that change the table are in :mod:`bulkops.ledger.backfill_runs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkops.functions import any_pending, timestamp_to_epoch
from bulkops.ledger.common import (
    BACKFILL_BATCH,
    FILLED_COLUMNS_SQL,
    KEY,
    PAIRS,
    PENDING_SQL_COND,
    changes_sql,
    convert_sql,
    load,
)
from bulkops.operators import backfill as ops
from bulkops.operators import checks, reports
from bulkops.plans import ranges, ranks
from bulkops.sources import scan_range as _scan_range

SCAN_LO, SCAN_HI = 100_000, 250_000
UPDATE_LO, UPDATE_HI = 100_000, 104_999
DRY_RUN_LO, DRY_RUN_HI = 1, 5000
BUCKET_WIDTH = 100_000
QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "transaction_log")


def scan_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with ``100000 <= id <= 250000``; the bounds reach the Parquet scan."""
    return _scan_range(_log(spark, data_dir), KEY, SCAN_LO, SCAN_HI)


SCAN_RANGE_SQL = f"SELECT * FROM transaction_log WHERE id BETWEEN {SCAN_LO} AND {SCAN_HI}"


def pending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a null target whose source is present."""
    return ops.pending_rows(_log(spark, data_dir), PAIRS)


PENDING_ROWS_SQL = f"SELECT * FROM transaction_log WHERE {PENDING_SQL_COND}"


def source_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source next to its exact instant."""
    return ops.instants(_log(spark, data_dir), KEY, PAIRS)


EPOCH_TO_TIMESTAMP_SQL = (
    f"SELECT id, created_at, {convert_sql('created_at')} AS created_instant, "
    f"processed_at, {convert_sql('processed_at')} AS processed_instant FROM transaction_log"
)


def target_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each target as epoch microseconds, independent of the session time zone."""
    return _log(spark, data_dir).select(
        KEY,
        timestamp_to_epoch("created_ts").alias("created_ts_micros"),
        timestamp_to_epoch("processed_ts").alias("processed_ts_micros"),
    )


TIMESTAMP_TO_EPOCH_SQL = (
    "SELECT id, epoch_us(created_ts) AS created_ts_micros, epoch_us(processed_ts) AS processed_ts_micros "
    "FROM transaction_log"
)


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with its null targets filled from their own sources."""
    return ops.fill_missing(_log(spark, data_dir), PAIRS)


FILL_MISSING_SQL = f"SELECT {FILLED_COLUMNS_SQL} FROM transaction_log"


def update_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """One range batch (ids 100000..104999) applied; other rows unchanged."""
    return ops.update_range(_log(spark, data_dir), KEY, UPDATE_LO, UPDATE_HI, PAIRS)


UPDATE_RANGE_SQL = f"""
SELECT id, account_id, created_at, processed_at,
  CASE WHEN id BETWEEN {UPDATE_LO} AND {UPDATE_HI} THEN coalesce(created_ts, {convert_sql('created_at')}) ELSE created_ts END AS created_ts,
  CASE WHEN id BETWEEN {UPDATE_LO} AND {UPDATE_HI} THEN coalesce(processed_ts, {convert_sql('processed_at')}) ELSE processed_ts END AS processed_ts,
  payload
FROM transaction_log
"""


def update_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the keys listed in key_arrivals filled, with a flag on rows that changed."""
    keys = load(spark, data_dir, "key_arrivals")
    return ops.update_by_keys(_log(spark, data_dir), keys, KEY, PAIRS, key_col="key_id")


UPDATE_BY_KEYS_SQL = f"""
WITH listed AS (SELECT DISTINCT key_id AS id FROM key_arrivals WHERE key_id IS NOT NULL)
SELECT t.id, t.account_id, t.created_at, t.processed_at,
  CASE WHEN l.id IS NOT NULL THEN coalesce(t.created_ts, {convert_sql('t.created_at')}) ELSE t.created_ts END AS created_ts,
  CASE WHEN l.id IS NOT NULL THEN coalesce(t.processed_ts, {convert_sql('t.processed_at')}) ELSE t.processed_ts END AS processed_ts,
  t.payload,
  (l.id IS NOT NULL AND {changes_sql().replace('created_ts', 't.created_ts').replace('created_at', 't.created_at').replace('processed_ts', 't.processed_ts').replace('processed_at', 't.processed_at')}) AS changed
FROM transaction_log t LEFT JOIN listed l ON t.id = l.id
"""


def key_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest pending id and the number of pending rows."""
    return ranges.key_bounds(_log(spark, data_dir), KEY, any_pending(PAIRS))


KEY_BOUNDS_SQL = f"""
SELECT min(id) AS min_id, max(id) AS max_id, count(*)::BIGINT AS pending_rows
FROM transaction_log WHERE {PENDING_SQL_COND}
"""


def _range_plan_sql(size: int, extra: str = "") -> str:
    # Shared SQL for the key-range plan: bounds, a row's batch and the clipped range.
    return f"""
WITH p AS (SELECT * FROM transaction_log WHERE {PENDING_SQL_COND}),
b AS (SELECT min(id)::HUGEINT AS lo, max(id)::HUGEINT AS hi FROM p),
n AS (SELECT (((p.id::HUGEINT - b.lo) // {size}) + 1)::BIGINT AS batch_no, b.lo, b.hi FROM p, b),
g AS (SELECT batch_no, any_value(lo) AS lo, any_value(hi) AS hi, count(*)::BIGINT AS expected_rows FROM n GROUP BY batch_no)
SELECT batch_no, (lo + (batch_no::HUGEINT - 1) * {size})::BIGINT AS from_id,
  least(lo + batch_no::HUGEINT * {size} - 1, hi)::BIGINT AS to_id, expected_rows{extra}
FROM g
"""


def range_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered 5000-key ranges over the pending span that hold a pending row."""
    return ranges.range_batches(_log(spark, data_dir), KEY, any_pending(PAIRS), BACKFILL_BATCH).select(
        "batch_no", "from_id", "to_id"
    )


RANGE_BATCHES_SQL = f"SELECT batch_no, from_id, to_id FROM ({_range_plan_sql(BACKFILL_BATCH)})"


def batch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviewable range plan: bounds, expected rows and the predicate of each batch."""
    return ranges.batch_manifest(_log(spark, data_dir), KEY, PAIRS, BACKFILL_BATCH).select(
        "batch_no", "from_id", "to_id", "expected_rows", "predicate"
    )


def backfill_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows, rows still backfillable, and rows missing both source and target per pair."""
    return reports.backfill_stats(_log(spark, data_dir), PAIRS)


BACKFILL_STATS_SQL = f"""
SELECT count(*)::BIGINT AS total_rows,
  count(*) FILTER (WHERE {PENDING_SQL_COND})::BIGINT AS backfillable_remaining,
  count(*) FILTER (WHERE created_at IS NULL AND created_ts IS NULL)::BIGINT AS created_source_null_rows,
  count(*) FILTER (WHERE processed_at IS NULL AND processed_ts IS NULL)::BIGINT AS processed_source_null_rows
FROM transaction_log
"""


def backfill_dry_run_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of one batch (ids 1..5000) executed into a no-op sink; nothing is written.

    The batch's physical plan is printed.
    """
    counts, plan = ranges.dry_run_range(_log(spark, data_dir), KEY, DRY_RUN_LO, DRY_RUN_HI, PAIRS)
    print(plan)
    return spark.createDataFrame(
        [(counts["rows_scanned"], counts["rows_pending"], counts["rows_changed"], counts["rows_filtered"])],
        "rows_scanned long, rows_pending long, rows_changed long, rows_filtered long",
    )


BACKFILL_DRY_RUN_BATCH_SQL = f"""
SELECT count(*)::BIGINT AS rows_scanned,
  count(*) FILTER (WHERE {PENDING_SQL_COND})::BIGINT AS rows_pending,
  count(*) FILTER (WHERE {PENDING_SQL_COND} AND {changes_sql()})::BIGINT AS rows_changed,
  (count(*) - count(*) FILTER (WHERE {PENDING_SQL_COND}))::BIGINT AS rows_filtered
FROM transaction_log WHERE id BETWEEN {DRY_RUN_LO} AND {DRY_RUN_HI}
"""


def check_epoch_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources by apparent unit, and filled targets that disagree with or lack a source."""
    return checks.check_epoch_units(_log(spark, data_dir), PAIRS)


def _units_sql(src: str, tgt: str) -> str:
    unit = (
        f"CASE WHEN {src} IS NULL THEN 'null' WHEN {src} > -100000000000 AND {src} < 100000000000 THEN 's' "
        f"WHEN {src} > -100000000000000 AND {src} < 100000000000000 THEN 'ms' "
        f"WHEN {src} > -100000000000000000 AND {src} < 100000000000000000 THEN 'us' ELSE 'ns' END"
    )
    return f"""
SELECT '{src}' AS column_name, {unit} AS category FROM transaction_log
UNION ALL SELECT '{src}', 'target_disagrees' FROM transaction_log
  WHERE {src} IS NOT NULL AND {tgt} IS NOT NULL
    AND ({src} NOT BETWEEN -62135596800000000 AND 253402300799999999 OR epoch_us({tgt}) <> {src})
UNION ALL SELECT '{src}', 'target_without_source' FROM transaction_log WHERE {tgt} IS NOT NULL AND {src} IS NULL
"""


CHECK_EPOCH_UNITS_SQL = f"""
SELECT column_name, category, count(*)::BIGINT AS rows FROM (
{_units_sql('created_at', 'created_ts')}
UNION ALL
{_units_sql('processed_at', 'processed_ts')}
) GROUP BY column_name, category
"""


def key_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and pending rows per bucket of 100000 keys, with each bucket's smallest and largest id."""
    return checks.key_distribution(_log(spark, data_dir), KEY, any_pending(PAIRS), BUCKET_WIDTH)


KEY_DISTRIBUTION_SQL = f"""
SELECT floor(id::HUGEINT / {BUCKET_WIDTH})::BIGINT AS bucket, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE {PENDING_SQL_COND})::BIGINT AS pending_rows, min(id) AS min_id, max(id) AS max_id
FROM transaction_log GROUP BY 1
"""


def pending_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, pending rows and share of the table per account, exposing the hot account."""
    return checks.pending_by_account(_log(spark, data_dir), "account_id", any_pending(PAIRS))


PENDING_BY_ACCOUNT_SQL = f"""
SELECT account_id, count(*)::BIGINT AS rows, count(*) FILTER (WHERE {PENDING_SQL_COND})::BIGINT AS pending_rows,
  count(*)::DOUBLE / (SELECT count(*) FROM transaction_log) AS share
FROM transaction_log GROUP BY account_id
"""


def rank_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches of 5000 distinct pending ids by rank, with their rows."""
    return ranks.rank_batches(_log(spark, data_dir), KEY, any_pending(PAIRS), BACKFILL_BATCH).select(
        "batch_no", "from_id", "to_id", "keys", "rows"
    )


RANK_BATCHES_SQL = f"""
WITH k AS (SELECT id, count(*) AS n FROM transaction_log WHERE {PENDING_SQL_COND} GROUP BY id),
r AS (SELECT id, n, row_number() OVER (ORDER BY id) AS rk FROM k)
SELECT ((rk - 1) // {BACKFILL_BATCH} + 1)::BIGINT AS batch_no, min(id) AS from_id, max(id) AS to_id,
  count(*)::BIGINT AS keys, sum(n)::BIGINT AS rows
FROM r GROUP BY 1
"""


def approx_rank_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 5000 pending rows per batch, cut at approximate quantiles of the id."""
    return ranks.approx_rank_batches(_log(spark, data_dir), KEY, any_pending(PAIRS), BACKFILL_BATCH)


def key_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of the pending ids (rank error within 0.001 of the rows)."""
    return ranks.key_quantiles(_log(spark, data_dir), KEY, any_pending(PAIRS), QUANTILES)


def distinct_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact pending rows and an estimate of the distinct accounts they belong to."""
    return (
        _log(spark, data_dir)
        .where(any_pending(PAIRS))
        .agg(
            F.count(F.lit(1)).alias("pending_rows"),
            F.approx_count_distinct("account_id", 0.01).cast("long").alias("accounts"),
        )
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids occurring more than once, separating exact repeats from conflicting versions."""
    return checks.key_violations(_log(spark, data_dir), KEY)


KEY_VIOLATIONS_SQL = """
WITH v AS (SELECT id, account_id, created_at, processed_at, created_ts, processed_ts, payload, count(*) AS c
           FROM transaction_log GROUP BY ALL)
SELECT id, sum(c)::BIGINT AS copies, count(*)::BIGINT AS versions FROM v GROUP BY id HAVING sum(c) > 1
"""


def check_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof the fill is idempotent and never rewrites a filled value or loses a row."""
    return checks.check_change(_log(spark, data_dir), PAIRS)


def validate_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the table before a fill classified against the table after it."""
    before = _log(spark, data_dir)
    after = ops.fill_missing(before, PAIRS)
    return checks.validate_change(before, after, PAIRS)


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column nulls, exact distinct counts, min, max and longest string."""
    return checks.column_statistics(_log(spark, data_dir))


def _stats_sql(col: str, kind: str) -> str:
    if kind == "ts":
        lo = f"strftime(min({col}) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')"
        hi = f"strftime(max({col}) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')"
    elif kind == "str":
        lo, hi = f"min({col})", f"max({col})"
    else:
        lo, hi = f"min({col})::VARCHAR", f"max({col})::VARCHAR"
    length = f"max(length({col}))::BIGINT" if kind == "str" else "NULL::BIGINT"
    return (
        f"SELECT '{col}' AS column_name, count(*) FILTER (WHERE {col} IS NULL)::BIGINT AS null_count, "
        f"count(DISTINCT {col})::BIGINT AS distinct_count, {lo} AS min_value, {hi} AS max_value, "
        f"{length} AS max_length FROM transaction_log"
    )


COLUMN_STATISTICS_SQL = "\nUNION ALL\n".join(
    _stats_sql(c, k)
    for c, k in [
        ("id", "int"), ("account_id", "int"), ("created_at", "int"), ("processed_at", "int"),
        ("created_ts", "ts"), ("processed_ts", "ts"), ("payload", "str"),
    ]
)


BATCH_MANIFEST_SQL = f"""
SELECT batch_no, from_id, to_id, expected_rows,
  format('id BETWEEN {{}} AND {{}} AND ((created_ts IS NULL AND created_at IS NOT NULL) OR (processed_ts IS NULL AND processed_at IS NOT NULL))', from_id, to_id) AS predicate
FROM ({_range_plan_sql(BACKFILL_BATCH)})
"""

CHECK_CHANGE_SQL = f"""
SELECT count(*)::BIGINT AS rows, count(*) FILTER (WHERE {changes_sql()})::BIGINT AS changed_first,
  0::BIGINT AS changed_second, 0::BIGINT AS filled_overwritten, 0::BIGINT AS source_null_filled, 0::BIGINT AS rows_lost
FROM transaction_log
"""

VALIDATE_BACKFILL_SQL = f"""
WITH c AS (SELECT count(*) FILTER (WHERE NOT {changes_sql()}) AS unchanged, count(*) FILTER (WHERE {changes_sql()}) AS filled,
  count(*) FILTER (WHERE created_ts IS NULL AND created_at BETWEEN -62135596800000000 AND 253402300799999999) AS fc,
  count(*) FILTER (WHERE processed_ts IS NULL AND processed_at BETWEEN -62135596800000000 AND 253402300799999999) AS fp
  FROM transaction_log)
SELECT 'unchanged' AS category, unchanged::BIGINT AS rows FROM c
UNION ALL SELECT 'filled', filled::BIGINT FROM c
UNION ALL SELECT 'unexpected', 0::BIGINT UNION ALL SELECT 'deleted', 0::BIGINT UNION ALL SELECT 'inserted', 0::BIGINT
UNION ALL SELECT 'filled_created_ts', fc::BIGINT FROM c
UNION ALL SELECT 'filled_processed_ts', fp::BIGINT FROM c
"""

"""Retention tasks on audit_record: rows whose ``created_at`` is strictly before the
cutoff expire, oldest first by ``(created_at, audit_record_id)``.

These are the read-only steps; :mod:`bulkops.ledger.retention_runs` changes the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkops.functions import expired
from bulkops.ledger.common import AUDIT_KEY, AUDIT_TIME, CUTOFF, DELETE_BATCH, GENERATED_DELETE_BATCH, cutoff, load
from bulkops.operators import checks, reports
from bulkops.operators.checks import one_row_union
from bulkops.operators import retention as ops
from bulkops.plans import ranks
from bulkops.plans.ranges import explain_text

CUTOFF_SQL = f"TIMESTAMPTZ '{CUTOFF}+00'"
EXPIRED_SQL = f"(created_at IS NOT NULL AND created_at < {CUTOFF_SQL})"
HELD_AUDIT_SQL = (
    "SELECT DISTINCT key_id FROM held_keys WHERE released_at IS NULL AND lower(trim(table_name)) = 'audit_record'"
)


def _audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "audit_record")


def _held(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.held_keys(load(spark, data_dir, "held_keys"), "audit_record")


def split_expired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row flagged expired or kept; null times and rows at the cutoff are kept."""
    return ops.split_expired(_audit(spark, data_dir), AUDIT_TIME, cutoff())


SPLIT_EXPIRED_SQL = f"SELECT *, coalesce(created_at < {CUTOFF_SQL}, false) AS expired FROM audit_record"


def oldest_expired(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next batch: 3000 oldest distinct expired rows whose keys are not held."""
    return ops.oldest_expired(_audit(spark, data_dir), AUDIT_TIME, AUDIT_KEY, cutoff(), DELETE_BATCH, _held(spark, data_dir))


OLDEST_EXPIRED_SQL = f"""
SELECT DISTINCT * FROM audit_record
WHERE {EXPIRED_SQL} AND audit_record_id NOT IN ({HELD_AUDIT_SQL})
ORDER BY created_at, audit_record_id LIMIT {DELETE_BATCH}
"""


def _first_batch_keys(df: DataFrame) -> DataFrame:
    keys = ranks.expired_keys(df, AUDIT_TIME, AUDIT_KEY, cutoff())
    return keys.orderBy(AUDIT_TIME, AUDIT_KEY).limit(DELETE_BATCH).select(AUDIT_KEY)


def delete_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table without every row of the first batch's 3000 keys."""
    audit = _audit(spark, data_dir)
    return ops.delete_by_keys(audit, _first_batch_keys(audit), AUDIT_KEY)


FIRST_BATCH_KEYS_SQL = f"""
SELECT audit_record_id FROM (SELECT audit_record_id, min(created_at) AS t FROM audit_record WHERE {EXPIRED_SQL}
GROUP BY audit_record_id) ORDER BY t, audit_record_id LIMIT {DELETE_BATCH}
"""
DELETE_BY_KEYS_SQL = f"SELECT * FROM audit_record WHERE audit_record_id NOT IN ({FIRST_BATCH_KEYS_SQL})"


def retention_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every expired key in an oldest-first batch of 3000, with each batch's bounds."""
    return ranks.retention_batches(_audit(spark, data_dir), AUDIT_TIME, AUDIT_KEY, cutoff(), DELETE_BATCH).select(
        "batch_no", "keys", "rows", "first_created_at", "last_created_at", "last_key"
    )


RETENTION_BATCHES_SQL = f"""
WITH k AS (SELECT audit_record_id, min(created_at) AS t, count(*) AS n FROM audit_record WHERE {EXPIRED_SQL} GROUP BY 1),
r AS (SELECT *, ((row_number() OVER (ORDER BY t, audit_record_id) - 1) // {DELETE_BATCH} + 1)::BIGINT AS batch_no FROM k),
l AS (SELECT batch_no, t, audit_record_id, row_number() OVER (PARTITION BY batch_no ORDER BY t DESC, audit_record_id DESC) AS rn FROM r)
SELECT r.batch_no, count(*)::BIGINT AS keys, sum(n)::BIGINT AS rows, min(r.t) AS first_created_at,
  any_value(l.t) AS last_created_at, any_value(l.audit_record_id) AS last_key
FROM r JOIN l ON l.batch_no = r.batch_no AND l.rn = 1 GROUP BY r.batch_no
"""


def count_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered 5000-row batches from the count of expired rows, as a generated script."""
    return ranks.count_batches(_audit(spark, data_dir), AUDIT_TIME, cutoff(), GENERATED_DELETE_BATCH)


COUNT_BATCHES_SQL = f"""
WITH e AS (SELECT count(*) AS n FROM audit_record WHERE {EXPIRED_SQL})
SELECT (o // {GENERATED_DELETE_BATCH} + 1)::BIGINT AS batch_no, o::BIGINT AS offset_no, {GENERATED_DELETE_BATCH}::BIGINT AS batch_size
FROM e, range(0, greatest(e.n - 1, 0) + 1, {GENERATED_DELETE_BATCH}) r(o)
"""


def retention_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows and rows older than the cutoff."""
    return reports.retention_stats(_audit(spark, data_dir), AUDIT_TIME, cutoff())


RETENTION_STATS_SQL = f"""
SELECT count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE created_at < {CUTOFF_SQL})::BIGINT AS old_rows FROM audit_record
"""


def retention_dry_run_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first batch's keys, rows and bound, and all expired rows; nothing is deleted.

    The batch is a top-k over distinct expired keys; the expired total is a second
    aggregate of the same keys. Both are single rows, put side by side.
    The plan that picks the batch is printed.
    """
    audit = _audit(spark, data_dir)
    keys = ranks.expired_keys(audit, AUDIT_TIME, AUDIT_KEY, cutoff())
    first = keys.orderBy(AUDIT_TIME, AUDIT_KEY).limit(DELETE_BATCH)
    batch = first.agg(
        F.count(F.lit(1)).alias("batch_keys"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("batch_rows"),
        F.max(F.struct(F.unix_micros(AUDIT_TIME).alias("t"), F.col(AUDIT_KEY).alias("k"))).alias("_last"),
    ).select("batch_keys", "batch_rows", F.col("_last.t").alias("_t"), F.col("_last.k").alias("last_key"))
    total = keys.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("expired_rows"))
    print(explain_text(first))
    return one_row_union(total, batch).select(
        "expired_rows", "batch_keys", "batch_rows", F.timestamp_micros("_t").alias("last_created_at"), "last_key"
    )


RETENTION_DRY_RUN_BATCH_SQL = f"""
WITH k AS (SELECT audit_record_id, min(created_at) AS t, count(*) AS n FROM audit_record WHERE {EXPIRED_SQL} GROUP BY 1),
f AS (SELECT * FROM k ORDER BY t, audit_record_id LIMIT {DELETE_BATCH}),
l AS (SELECT t, audit_record_id FROM f ORDER BY t DESC, audit_record_id DESC LIMIT 1)
SELECT (SELECT coalesce(sum(n), 0) FROM k)::BIGINT AS expired_rows, (SELECT count(*) FROM f)::BIGINT AS batch_keys,
  (SELECT coalesce(sum(n), 0) FROM f)::BIGINT AS batch_rows, (SELECT t FROM l) AS last_created_at,
  (SELECT audit_record_id FROM l) AS last_key
"""


def retention_partition_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview of expiry by month: what dropping and rewriting month partitions would do,
    from one aggregation, without writing anything."""
    from bulkops.functions import expired
    from bulkops.plans.ranks import month_of

    gone = expired(AUDIT_TIME, cutoff())
    return (
        _audit(spark, data_dir)
        .groupBy(month_of(AUDIT_TIME).alias("month"))
        .agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(~gone).alias("rows_after"))
        .select(
            "month",
            F.when(F.col("month").isNull(), F.lit("keep"))
            .when(F.col("rows_after") == 0, F.lit("drop"))
            .when(F.col("rows_after") < F.col("rows_before"), F.lit("rewrite"))
            .otherwise(F.lit("keep"))
            .alias("action"),
            F.col("rows_before").cast("long"),
            F.col("rows_after").cast("long"),
        )
    )


def check_delete_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which candidate conditions of the retention delete spare every fresh audit row."""
    audit = _audit(spark, data_dir)
    old = expired(AUDIT_TIME, cutoff())
    last_key = audit.where(old).agg(F.max(AUDIT_KEY)).first()[0]
    at = F.col(AUDIT_TIME)
    report = checks.check_delete_conditions(
        audit,
        old,
        {
            "before_cutoff": at < cutoff(),
            "through_cutoff": at <= cutoff(),
            "undated": at.isNull() | (at < cutoff()),
            "key_range": F.col(AUDIT_KEY) <= F.lit(last_key).cast("long"),
        },
    )
    checks.refuse_unsafe_delete(report, "before_cutoff")
    return report


CHECK_DELETE_PREDICATES_SQL = f"""
WITH a AS (SELECT coalesce(created_at < {CUTOFF_SQL}, false) AS old, created_at, audit_record_id FROM audit_record),
p AS (SELECT old, unnest([
  {{'condition': 'before_cutoff', 'hit': created_at < {CUTOFF_SQL}}},
  {{'condition': 'through_cutoff', 'hit': created_at <= {CUTOFF_SQL}}},
  {{'condition': 'undated', 'hit': created_at IS NULL OR created_at < {CUTOFF_SQL}}},
  {{'condition': 'key_range', 'hit': audit_record_id <= (SELECT max(audit_record_id) FROM a WHERE old)}}]) AS c FROM a)
SELECT c.condition AS condition, count(*) FILTER (WHERE c.hit)::BIGINT AS selected_rows,
  count(*) FILTER (WHERE c.hit AND NOT old)::BIGINT AS fresh_rows,
  count(*) FILTER (WHERE old AND NOT coalesce(c.hit, false))::BIGINT AS missed_rows,
  count(*) FILTER (WHERE c.hit AND NOT old) = 0 AS safe
FROM p GROUP BY 1
"""

"""Retention runs that delete from a month-partitioned copy of audit_record."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkops.functions import expired
from bulkops.jobs.maintenance import backup_rows, drop_expired_partitions, restore_rows
from bulkops.jobs.policies import RetentionPolicy, run_policies
from bulkops.jobs.retention import run_retention
from bulkops.jobs.table import MaintainedTable
from bulkops.ledger import tables
from bulkops.ledger.common import (
    AUDIT_KEY,
    AUDIT_TIME,
    CUTOFF,
    DELETE_BATCH,
    GENERATED_DELETE_BATCH,
    PAUSE_SECONDS,
    cutoff,
    load,
)
from bulkops.ledger.retention import CUTOFF_SQL, EXPIRED_SQL, HELD_AUDIT_SQL
from bulkops.operators.reports import running_sum
from bulkops.operators.retention import held_keys
from bulkops.plans.ranges import validate_size
from bulkops.session import workspace

RESUME_STOP_AFTER = 2
AUDIT_COLUMNS = ["audit_record_id", "created_at", "actor", "action", "payload"]


def _checked(spark: SparkSession, name: str, size: int = DELETE_BATCH) -> str:
    """Validate the batch size and pause before anything is read or written."""
    validate_size(size, PAUSE_SECONDS)
    return workspace(spark, name)


def _run(table: MaintainedTable, work: str, size: int, **kw):
    return run_retention(
        table, AUDIT_TIME, AUDIT_KEY, cutoff(), size, PAUSE_SECONDS, work, period=table.partition_col, **kw
    )


def _report(run, spark) -> DataFrame:
    return run.report(spark).select(
        "batch_no",
        F.col("keys").alias("keys_deleted"),
        F.col("rows_changed").alias("rows_deleted"),
        "last_created_at",
        "last_key",
    )


def retention_procedure_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete expired rows oldest first in batches of 3000 keys with running totals."""
    work = _checked(spark, "retention-procedure")
    table = tables.audit_record_for_batches(spark, data_dir, work)
    run = _run(table, work, DELETE_BATCH)
    report = _report(run, spark).withColumn("_run", F.lit(run.run_id))
    return running_sum(report, "_run", "batch_no", F.col("rows_deleted"), "total_deleted").drop("_run")


def retention_generated_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a manifest of 5000-key batches with pinned bounds, then apply it batch by batch."""
    work = _checked(spark, "retention-generated", GENERATED_DELETE_BATCH)
    table = tables.audit_record_for_batches(spark, data_dir, work, GENERATED_DELETE_BATCH)
    run = _run(table, work, GENERATED_DELETE_BATCH, noop_when_empty=True)
    return run.report(spark).select(
        "batch_no", F.col("keys").alias("expected_keys"), "last_created_at", "last_key",
        F.col("rows_changed").alias("rows_deleted"),
    )


def retention_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop after two batches, then finish with a new run planned from what remains."""
    work = _checked(spark, "retention-resume")
    table = tables.audit_record_for_batches(spark, data_dir, work)
    _run(table, work, DELETE_BATCH, last_batch_no=RESUME_STOP_AFTER)
    return _report(_run(table, work, DELETE_BATCH), spark)


def retention_skip_held_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oldest-first retention that skips keys another writer holds; afterwards the only
    expired rows left are held ones, which are counted in a report beside the run."""
    work = _checked(spark, "retention-held")
    table = tables.audit_record_for_batches(spark, data_dir, work)
    held = held_keys(load(spark, data_dir, "held_keys"), "audit_record")
    run = _run(table, work, DELETE_BATCH, held=held)
    left = (
        table.data()
        .where(expired(AUDIT_TIME, cutoff()))
        .join(held.withColumnRenamed("key_id", AUDIT_KEY).withColumn("_held", F.lit(True)), AUDIT_KEY, "left")
        .agg(
            F.count(F.lit(1)).alias("expired_rows_left"),
            F.count_if(F.col("_held").isNull()).alias("unheld_expired_rows_left"),
        )
    )
    left.write.parquet(os.path.join(work, "held_report", run.run_id))
    return _report(run, spark)


def retention_partition_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop wholly expired months by name and rewrite only the month holding the cutoff."""
    work = workspace(spark, "retention-partitions")
    table = tables.audit_record(spark, data_dir, work)
    summary = drop_expired_partitions(table, AUDIT_TIME, cutoff(), os.path.join(table.root, "versions", "expire"))
    return summary.select(F.col("partition").alias("month"), "action", "rows_before", "rows_after")


def backup_then_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the expired rows, delete them, then restore from the backup; the restored
    table is written and returned, and equals the input."""
    work = workspace(spark, "backup-restore")
    table = tables.audit_record(spark, data_dir, work)
    gone = expired(AUDIT_TIME, cutoff())
    backup = backup_rows(table.data(), gone, os.path.join(work, "backup"))
    expected = table.data().where(gone).count()
    saved = backup.count()
    if saved != expected:
        raise RuntimeError(f"backup holds {saved} rows, {expected} expired; nothing deleted")
    drop_expired_partitions(table, AUDIT_TIME, cutoff(), os.path.join(table.root, "versions", "delete"))
    restored_path = os.path.join(work, "restored")
    restore_rows(table.data(), backup, AUDIT_KEY).select(*AUDIT_COLUMNS).write.parquet(restored_path)
    return spark.read.parquet(restored_path)


def retention_plan_sql(size: int, held: bool = False, skip: int = 0) -> str:
    """Oldest-first batches of expired keys as SQL; ``skip`` leading batches are left out
    and the rest renumbered from 1."""
    not_held = f" AND audit_record_id NOT IN ({HELD_AUDIT_SQL})" if held else ""
    return f"""
WITH k AS (SELECT audit_record_id, min(created_at) AS t, count(*) AS n FROM audit_record
           WHERE {EXPIRED_SQL}{not_held} GROUP BY 1),
r AS (SELECT *, ((row_number() OVER (ORDER BY t, audit_record_id) - 1) // {size} + 1)::BIGINT AS b FROM k),
l AS (SELECT b, t, audit_record_id, row_number() OVER (PARTITION BY b ORDER BY t DESC, audit_record_id DESC) AS rn FROM r)
SELECT (r.b - {skip})::BIGINT AS batch_no, count(*)::BIGINT AS keys, sum(n)::BIGINT AS rows,
  any_value(l.t) AS last_created_at, any_value(l.audit_record_id) AS last_key
FROM r JOIN l ON l.b = r.b AND l.rn = 1 WHERE r.b > {skip} GROUP BY r.b
"""


RETENTION_PROCEDURE_RUN_SQL = f"""
SELECT batch_no, keys AS keys_deleted, rows AS rows_deleted, last_created_at, last_key,
  sum(rows) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS total_deleted
FROM ({retention_plan_sql(DELETE_BATCH)})
"""

RETENTION_GENERATED_RUN_SQL = f"""
WITH p AS ({retention_plan_sql(GENERATED_DELETE_BATCH)})
SELECT batch_no, keys AS expected_keys, last_created_at, last_key, rows AS rows_deleted FROM p
UNION ALL
SELECT 1::BIGINT, 0::BIGINT, NULL::TIMESTAMPTZ, NULL::BIGINT, 0::BIGINT WHERE NOT EXISTS (SELECT 1 FROM p)
"""

RETENTION_RESUME_AFTER_STOP_SQL = f"""
SELECT batch_no, keys AS keys_deleted, rows AS rows_deleted, last_created_at, last_key
FROM ({retention_plan_sql(DELETE_BATCH, skip=RESUME_STOP_AFTER)})
"""

RETENTION_SKIP_HELD_RUN_SQL = f"""
SELECT batch_no, keys AS keys_deleted, rows AS rows_deleted, last_created_at, last_key
FROM ({retention_plan_sql(DELETE_BATCH, held=True)})
"""

RETENTION_PARTITION_DROP_SQL = f"""
WITH m AS (SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
                  coalesce(created_at < {CUTOFF_SQL}, false) AS gone FROM audit_record)
SELECT month,
  CASE WHEN month IS NULL THEN 'keep' WHEN bool_and(gone) THEN 'drop' WHEN bool_or(gone) THEN 'rewrite' ELSE 'keep' END AS action,
  count(*)::BIGINT AS rows_before, count(*) FILTER (WHERE NOT gone)::BIGINT AS rows_after
FROM m GROUP BY month
"""

BACKUP_THEN_RESTORE_SQL = "SELECT * FROM audit_record"


def validate_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the oldest-first delete on a copy of audit_record, then classify every row of
    the table before against after: kept, deleted as expired, deleted though not
    expired, expired but kept, inserted."""
    from bulkops.operators.checks import validate_retention as classify

    work = _checked(spark, "retention-validate")
    before = load(spark, data_dir, "audit_record")
    table = tables.audit_record_for_batches(spark, data_dir, work)
    _run(table, work, DELETE_BATCH)
    return classify(before, table.data().select(*AUDIT_COLUMNS), AUDIT_TIME, cutoff())


VALIDATE_RETENTION_SQL = f"""
WITH c AS (SELECT count(*) FILTER (WHERE NOT coalesce(created_at < {CUTOFF_SQL}, false)) AS kept,
                  count(*) FILTER (WHERE created_at < {CUTOFF_SQL}) AS gone FROM audit_record)
SELECT 'kept' AS category, kept::BIGINT AS rows FROM c
UNION ALL SELECT 'deleted_expired', gone::BIGINT FROM c
UNION ALL SELECT 'deleted_unexpired', 0::BIGINT
UNION ALL SELECT 'kept_expired', 0::BIGINT
UNION ALL SELECT 'inserted', 0::BIGINT
"""


#: Held keys, snapshots and logs are kept for a shorter time than the audit trail.
RECENT_CUTOFF = "2026-05-08 00:00:00"
POLICIES = (
    RetentionPolicy("audit_record", "created_at", CUTOFF),
    RetentionPolicy("transaction_update_queue", "updated_at", RECENT_CUTOFF, only="status = 'done'"),
    RetentionPolicy("key_arrivals", "arrived_at", RECENT_CUTOFF),
    RetentionPolicy("held_keys", "released_at", RECENT_CUTOFF),
    RetentionPolicy("session_snapshot", "snapshot_ts", RECENT_CUTOFF),
    RetentionPolicy("lock_snapshot", "snapshot_ts", RECENT_CUTOFF),
    RetentionPolicy("batch_run_log", "started_at", RECENT_CUTOFF),
)
BATCH_SECONDS = 600


def ledger_retention_run(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Expire the rows of all ledger tables by policy; queue entries go only once done.

    With a work folder the tables stay there, and the next run goes on with them.
    """
    return run_policies(
        spark, POLICIES, lambda name: load(spark, data_dir, name), work or workspace(spark, "retention-policies"), DELETE_BATCH, PAUSE_SECONDS,
        timeout=BATCH_SECONDS,
    )


LEDGER_RETENTION_RUN_SQL = " UNION ALL ".join(
    f"""SELECT '{p.table}' AS table_name, count(*)::BIGINT AS rows_before, count(*) FILTER (WHERE gone)::BIGINT AS rows_deleted,
  count(*) FILTER (WHERE NOT gone)::BIGINT AS rows_after, min({p.time}) FILTER (WHERE NOT gone) AS oldest_kept
FROM (SELECT *, coalesce({p.time} < TIMESTAMPTZ '{p.cutoff}+00' AND ({p.only}), false) AS gone FROM {p.table})"""
    for p in POLICIES
)

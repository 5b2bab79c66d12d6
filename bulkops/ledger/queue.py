"""Work-queue tasks on transaction_update_queue, which lists transaction_log keys to
backfill. Read-only steps; :mod:`bulkops.ledger.queue_runs` drains the queue.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkops.functions import any_pending
from bulkops.ledger.common import NOW, PAIRS, PENDING_SQL_COND, QUEUE_BATCH, changes_sql, load, now
from bulkops.operators import workqueue as ops
from bulkops.operators.checks import one_row_union
from bulkops.operators.retention import held_keys
from bulkops.plans import ranks
from bulkops.session import workspace

NOW_SQL = f"TIMESTAMPTZ '{NOW}+00'"
HELD_LOG_SQL = (
    "SELECT DISTINCT key_id FROM held_keys WHERE released_at IS NULL AND lower(trim(table_name)) = 'transaction_log'"
)
STAGED_KEYS = 10


def _queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "transaction_update_queue")


def _held(spark: SparkSession, data_dir: str) -> DataFrame:
    return held_keys(load(spark, data_dir, "held_keys"), "transaction_log")


def enqueue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The queue with every pending, not yet queued transaction_log id added as pending."""
    rows = load(spark, data_dir, "transaction_log").where(any_pending(PAIRS))
    return ops.enqueue(_queue(spark, data_dir), rows, "id", now())


ENQUEUE_SQL = f"""
SELECT * FROM transaction_update_queue
UNION ALL
SELECT DISTINCT id, 'pending', 0::INTEGER, {NOW_SQL}, {NOW_SQL} FROM transaction_log
WHERE {PENDING_SQL_COND} AND id NOT IN (SELECT id FROM transaction_update_queue)
"""


def claim_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5000 lowest pending ids not held by another writer."""
    return ops.claim(_queue(spark, data_dir), QUEUE_BATCH, _held(spark, data_dir))


CLAIM_KEYS_SQL = f"""
SELECT DISTINCT id FROM transaction_update_queue WHERE status = 'pending' AND id NOT IN ({HELD_LOG_SQL})
ORDER BY id LIMIT {QUEUE_BATCH}
"""


def mark_done(spark: SparkSession, data_dir: str) -> DataFrame:
    """The queue after the claimed batch is marked done with one more attempt."""
    queue = _queue(spark, data_dir)
    claimed = ops.claim(queue, QUEUE_BATCH, _held(spark, data_dir))
    return ops.mark_done(queue, claimed, now())


MARK_DONE_SQL = f"""
WITH c AS ({CLAIM_KEYS_SQL})
SELECT q.id, CASE WHEN c.id IS NOT NULL THEN 'done' ELSE q.status END AS status,
  (CASE WHEN c.id IS NOT NULL THEN q.attempts + 1 ELSE q.attempts END)::INTEGER AS attempts, q.created_at,
  CASE WHEN c.id IS NOT NULL THEN {NOW_SQL} ELSE q.updated_at END AS updated_at
FROM transaction_update_queue q LEFT JOIN c ON q.id = c.id
"""


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue entries whose transaction_log row still exists."""
    return ops.cascade_delete(_queue(spark, data_dir), load(spark, data_dir, "transaction_log"), "id")


CASCADE_DELETE_SQL = "SELECT * FROM transaction_update_queue WHERE id IN (SELECT id FROM transaction_log)"


def queue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and distinct ids per stored status."""
    return ops.queue_stats(_queue(spark, data_dir))


QUEUE_STATS_SQL = """
SELECT status, count(*)::BIGINT AS entries, count(DISTINCT id)::BIGINT AS keys FROM transaction_update_queue GROUP BY status
"""


def stage_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten lowest pending ids, frozen to the shared folder and read back from it."""
    from bulkops.operators.workqueue import stage_keys as stage

    rows = load(spark, data_dir, "transaction_log").where(any_pending(PAIRS))
    return stage(rows, "id", os.path.join(workspace(spark, "staged-keys"), "keys"), n=STAGED_KEYS)


STAGE_KEYS_SQL = f"SELECT DISTINCT id FROM transaction_log WHERE {PENDING_SQL_COND} ORDER BY id LIMIT {STAGED_KEYS}"


def queue_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue entries failing each key, check and foreign-key rule, every rule listed."""
    queue = _queue(spark, data_dir)
    from bulkops.operators.checks import duplicate_key_rows

    dup = duplicate_key_rows(queue, ["id"]).select(F.col("failing_rows").alias("duplicate_key"))
    rules = queue.agg(
        F.count_if(~F.coalesce(F.col("status").isin("pending", "done"), F.lit(False))).cast("long").alias("bad_status"),
        F.count_if(F.coalesce(F.col("attempts") < 0, F.lit(False))).cast("long").alias("negative_attempts"),
        F.count_if(F.coalesce(F.col("updated_at") < F.col("created_at"), F.lit(False))).cast("long").alias("updated_before_created"),
        F.count_if(F.coalesce((F.col("status") == "done") & (F.col("attempts") == 0), F.lit(False))).cast("long").alias("done_without_attempt"),
    )
    orphans = (
        queue.join(load(spark, data_dir, "transaction_log").select("id"), "id", "left_anti")
        .agg(F.count(F.lit(1)).cast("long").alias("orphan"))
    )
    names = ["duplicate_key", "bad_status", "negative_attempts", "orphan", "updated_before_created", "done_without_attempt"]
    wide = one_row_union(one_row_union(dup, rules), orphans)
    return wide.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("long").alias("failing_rows")) for n in names])).alias("_c")
    ).select("_c.check", "_c.failing_rows")


QUEUE_CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'duplicate_key' AS "check", count(*)::BIGINT AS failing_rows FROM transaction_update_queue
  WHERE id IN (SELECT id FROM transaction_update_queue GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'bad_status', count(*)::BIGINT FROM transaction_update_queue WHERE status IS NULL OR status NOT IN ('pending', 'done')
UNION ALL SELECT 'negative_attempts', count(*)::BIGINT FROM transaction_update_queue WHERE attempts < 0
UNION ALL SELECT 'orphan', count(*)::BIGINT FROM transaction_update_queue WHERE id NOT IN (SELECT id FROM transaction_log WHERE id IS NOT NULL)
UNION ALL SELECT 'updated_before_created', count(*)::BIGINT FROM transaction_update_queue WHERE updated_at < created_at
UNION ALL SELECT 'done_without_attempt', count(*)::BIGINT FROM transaction_update_queue WHERE status = 'done' AND attempts = 0
"""


def queue_batch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drain laid out as numbered turns of 5000 pending ids with the rows each would change."""
    return ranks.queue_plan(_queue(spark, data_dir), load(spark, data_dir, "transaction_log"), "id", PAIRS, QUEUE_BATCH).select(
        "batch_no", "first_id", "last_id", "keys", "rows_to_change"
    )


QUEUE_BATCH_PLAN_SQL = f"""
WITH k AS (SELECT DISTINCT id FROM transaction_update_queue WHERE status = 'pending'),
r AS (SELECT id, ((row_number() OVER (ORDER BY id) - 1) // {QUEUE_BATCH} + 1)::BIGINT AS batch_no FROM k),
c AS (SELECT id, count(*) AS n FROM transaction_log WHERE {changes_sql()} GROUP BY id)
SELECT batch_no, min(r.id) AS first_id, max(r.id) AS last_id, count(*)::BIGINT AS keys,
  coalesce(sum(c.n), 0)::BIGINT AS rows_to_change
FROM r LEFT JOIN c ON r.id = c.id GROUP BY batch_no
"""


def queue_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending entries by age at the fixed clock, to spot keys stuck behind held rows."""
    from bulkops.operators.reports import queue_age as age

    return age(_queue(spark, data_dir), now())


QUEUE_AGE_SQL = f"""
WITH p AS (SELECT *, epoch_us({NOW_SQL}) - epoch_us(created_at) AS age FROM transaction_update_queue WHERE status = 'pending')
SELECT CASE WHEN age < 3600000000 THEN 'under_1h' WHEN age < 86400000000 THEN '1h_to_1d'
            WHEN age < 604800000000 THEN '1d_to_7d' ELSE 'over_7d' END AS age_bucket,
  count(*)::BIGINT AS entries, count(DISTINCT id)::BIGINT AS keys, min(created_at) AS oldest_created_at,
  max(attempts)::BIGINT AS max_attempts
FROM p GROUP BY 1
"""

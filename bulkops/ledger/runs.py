"""Reports over the durable logs and plans of past maintenance runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bulkops.ledger.common import load
from bulkops.operators import reports


def batch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged batch with the running total of rows changed in its run."""
    return reports.batch_progress(load(spark, data_dir, "batch_run_log"))


BATCH_PROGRESS_SQL = """
SELECT run_id, batch_no, status, rows_changed,
  sum(coalesce(rows_changed, 0)) OVER (PARTITION BY run_id ORDER BY batch_no RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_changed
FROM (SELECT DISTINCT * FROM batch_run_log)
"""


def flag_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished batches flagged when their count differs from the plan or they ran slow."""
    return reports.flag_batches(load(spark, data_dir, "batch_plan"), load(spark, data_dir, "batch_run_log"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run: operation, batches, failures, start, finish, rows changed, last status."""
    return reports.run_summary(load(spark, data_dir, "batch_run_log"))


RUN_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT * FROM batch_run_log),
lastb AS (SELECT run_id, max(batch_no) AS b FROM l GROUP BY run_id),
ls AS (SELECT l.run_id, CASE WHEN min(status) = max(status) THEN min(status) ELSE 'failed' END AS last_status
       FROM l JOIN lastb ON l.run_id = lastb.run_id AND l.batch_no = lastb.b GROUP BY l.run_id)
SELECT l.run_id, min(operation) AS operation, count(DISTINCT batch_no)::BIGINT AS batches,
  count(*) FILTER (WHERE status = 'failed')::BIGINT AS failed_batches, min(started_at) AS started_at,
  max(finished_at) AS finished_at, coalesce(sum(rows_changed), 0)::BIGINT AS rows_changed, any_value(ls.last_status) AS last_status
FROM l LEFT JOIN ls ON l.run_id = ls.run_id GROUP BY l.run_id
"""


def replaced_paths_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directories replaced by complete runs, which may be removed once validation passes."""
    return reports.replaced_paths(load(spark, data_dir, "batch_run_log"))


REPLACED_PATHS_CLEANUP_SQL = """
WITH l AS (SELECT DISTINCT * FROM batch_run_log),
c AS (SELECT run_id FROM l GROUP BY run_id
      HAVING count(*) FILTER (WHERE status = 'failed') = 0 AND count(*) FILTER (WHERE finished_at IS NULL) = 0)
SELECT DISTINCT run_id, batch_no, unnest(replaced_paths) AS path FROM l
WHERE status = 'ok' AND run_id IN (SELECT run_id FROM c)
"""


FLAG_BATCHES_SQL = """
WITH l AS (SELECT DISTINCT * FROM batch_run_log),
p AS (SELECT DISTINCT run_id, batch_no, expected_rows FROM batch_plan),
d AS (SELECT l.run_id, l.batch_no, p.expected_rows, l.rows_changed,
             epoch_us(l.finished_at) - epoch_us(l.started_at) AS duration_us, l.started_at, l.finished_at
      FROM l JOIN p ON l.run_id = p.run_id AND l.batch_no = p.batch_no
      WHERE l.status = 'ok' AND l.finished_at IS NOT NULL)
SELECT run_id, batch_no, expected_rows, rows_changed, duration_us, rows_changed <> expected_rows AS count_mismatch,
  coalesce(duration_us > 3 * avg(duration_us) OVER (PARTITION BY run_id ORDER BY batch_no, started_at, finished_at, rows_changed
                                                   ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), false) AS slow
FROM d
"""


def run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows changed per busy second and batches per wall minute of each logged run."""
    return reports.run_throughput(load(spark, data_dir, "batch_run_log"))


RUN_THROUGHPUT_SQL = """
WITH ok AS (SELECT DISTINCT * FROM batch_run_log), d AS (SELECT * FROM ok WHERE status = 'ok' AND finished_at IS NOT NULL),
g AS (SELECT run_id, min(operation) AS operation, count(*)::BIGINT AS batches, coalesce(sum(rows_changed), 0)::BIGINT AS rows_changed,
        sum(epoch_us(finished_at) - epoch_us(started_at))::BIGINT AS busy_us,
        (epoch_us(max(finished_at)) - epoch_us(min(started_at)))::BIGINT AS wall_us
      FROM d GROUP BY run_id)
SELECT *, CASE WHEN busy_us <> 0 THEN rows_changed * 1000000.0 / busy_us END AS rows_per_busy_second,
  CASE WHEN wall_us <> 0 THEN batches * 60000000.0 / wall_us END AS batches_per_wall_minute
FROM g
"""

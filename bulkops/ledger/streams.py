"""Streaming tasks over the key arrival files and session snapshots.

Each reads the exported files as a file stream (a glob matching the export), runs
until every available file is processed, and returns the resulting table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkops.jobs.table import MaintainedTable
from bulkops.ledger import tables
from bulkops.jobs.fs import bytes_under
from bulkops.ledger.common import KEY, PAIRS, convert_sql, load
from bulkops.sources.readers import export_path
from bulkops.operators.checks import floor_div
from bulkops.session import new_run_id, table_name, workspace
from bulkops.sources.schemas import KEY_ARRIVALS, SESSION_SNAPSHOT
from bulkops.streaming.keys import (
    drain_key_stream,
    enqueue_key_stream,
    file_stats_stream,
    first_seen_stream,
    landed_rows,
    read_file_stream,
)
from bulkops.streaming.snapshots import lock_wait_stream, lock_wait_windows

LOG_COLUMNS = ["id", "account_id", "created_at", "processed_at", "created_ts", "processed_ts", "payload"]
#: Files taken into one micro-batch, so a backlog is worked off in bounded steps.
FILES_PER_BATCH = 1_000
QUEUE_COLUMNS = ["id", "status", "attempts", "created_at", "updated_at"]


def _arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_file_stream(spark, os.path.join(data_dir, "key_arrivals*.parquet"), KEY_ARRIVALS, FILES_PER_BATCH)


def queue_drain_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill transaction_log rows for keys as their files arrive; returns the table after
    every available file is processed."""
    work = workspace(spark, "key-stream")
    table = tables.transaction_log(spark, data_dir, work)
    drain_key_stream(_arrivals(spark, data_dir), table, KEY, PAIRS, work, table.key_width, new_run_id("key_stream"))
    return table.data().select(*LOG_COLUMNS)


QUEUE_DRAIN_STREAM_SQL = f"""
WITH listed AS (SELECT DISTINCT key_id AS id FROM key_arrivals WHERE key_id IS NOT NULL)
SELECT t.id, t.account_id, t.created_at, t.processed_at,
  CASE WHEN l.id IS NOT NULL THEN coalesce(t.created_ts, {convert_sql('t.created_at')}) ELSE t.created_ts END AS created_ts,
  CASE WHEN l.id IS NOT NULL THEN coalesce(t.processed_ts, {convert_sql('t.processed_at')}) ELSE t.processed_ts END AS processed_ts,
  t.payload
FROM transaction_log t LEFT JOIN listed l ON t.id = l.id
"""


def enqueue_arrivals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge arriving keys into the queue, each new key once; returns the queue."""
    work = workspace(spark, "enqueue-stream")
    queue = tables.work_queue(spark, data_dir, work)
    keys = load(spark, data_dir, "transaction_log").select("id")
    enqueue_key_stream(_arrivals(spark, data_dir), queue, keys, work, queue.key_width)
    return queue.data().select(*QUEUE_COLUMNS)


ENQUEUE_ARRIVALS_STREAM_SQL = """
SELECT * FROM transaction_update_queue
UNION ALL
SELECT key_id, 'pending', 0::INTEGER, min(arrived_at), min(arrived_at) FROM key_arrivals
WHERE key_id IS NOT NULL AND key_id IN (SELECT id FROM transaction_log)
  AND key_id NOT IN (SELECT id FROM transaction_update_queue)
GROUP BY key_id
"""


def arrivals_first_seen_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last arrival and number of arrivals of each key, upserted as files arrive."""
    work = workspace(spark, "first-seen")
    arrivals = load(spark, data_dir, "key_arrivals")
    width = tables.key_width_for(arrivals, "key_id", bytes_under(spark, export_path(data_dir, "key_arrivals")))
    empty = spark.createDataFrame([], "key_id long, first_arrived_at timestamp, last_arrived_at timestamp, arrivals long")
    target = MaintainedTable.create(
        spark, empty, table_name("key_first_seen"), os.path.join(work, "first_seen"), "key_range",
        floor_div(F.col("key_id"), width), ["key_id"], key_width=width,
    )
    first_seen_stream(_arrivals(spark, data_dir), target, work, width)
    return target.data().select("key_id", "first_arrived_at", "last_arrived_at", "arrivals")


ARRIVALS_FIRST_SEEN_STREAM_SQL = """
SELECT key_id, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at, count(*)::BIGINT AS arrivals
FROM key_arrivals WHERE key_id IS NOT NULL GROUP BY key_id
"""


def arrival_file_stats_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Per arrived file: arrivals, null keys, distinct keys, late rows and time span.
    Rows with a null key are also quarantined to a side table.

    Called again with the same ``work`` folder, also in a new session, it reads only files
    that arrived since."""
    work = work or workspace(spark, "file-stats")
    landed = os.path.join(work, "landed")
    file_stats_stream(_arrivals(spark, data_dir), landed, os.path.join(work, "quarantine"))
    rows = landed_rows(spark, landed)
    return rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_if(F.col("key_id").isNull()).cast("long").alias("null_keys"),
        F.countDistinct("key_id").alias("distinct_keys"),
        F.count_if(F.col("late")).cast("long").alias("late_rows"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )


ARRIVAL_FILE_STATS_STREAM_SQL = """
WITH a AS (SELECT *, max(arrived_at) OVER (ORDER BY arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
           FROM key_arrivals)
SELECT file_name, count(*)::BIGINT AS arrivals, count(*) FILTER (WHERE key_id IS NULL)::BIGINT AS null_keys,
  count(DISTINCT key_id)::BIGINT AS distinct_keys, count(*) FILTER (WHERE arrived_at < before)::BIGINT AS late_rows,
  min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM a GROUP BY file_name
"""


def lock_wait_windows_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Sessions waiting on a lock per instance and ten-minute window, from a snapshot stream;
    the windows are written to a table and returned.

    Called again with the same ``work`` folder, also in a new session, it reads only snapshots
    that arrived since."""
    work = work or workspace(spark, "lock-waits")
    stream = read_file_stream(spark, os.path.join(data_dir, "session_snapshot*.parquet"), SESSION_SNAPSHOT, FILES_PER_BATCH)
    lock_wait_stream(stream, work)
    out = os.path.join(work, new_run_id("windows"))
    lock_wait_windows(spark, work).write.parquet(out)
    return spark.read.parquet(out).select("instance", "window_start", "waiting_sessions", "snapshots", "max_wait_us")


LOCK_WAIT_WINDOWS_STREAM_SQL = """
WITH s AS (SELECT DISTINCT * FROM session_snapshot WHERE wait_event_type = 'Lock')
SELECT instance, to_timestamp((epoch_us(snapshot_ts) // 600000000) * 600) AS window_start,
  count(*)::BIGINT AS waiting_sessions, count(DISTINCT snapshot_ts)::BIGINT AS snapshots,
  max(epoch_us(snapshot_ts) - epoch_us(query_start)) AS max_wait_us
FROM s GROUP BY ALL
"""

"""Reports on small made-up rows, with expected values written by hand."""

from __future__ import annotations

import datetime
import os
import uuid

from pyspark.sql import functions as F

from bulkops.jobs.maintenance import compact
from bulkops.jobs.table import MaintainedTable
from bulkops.operators.monitoring import lock_report, snapshot_summary
from bulkops.operators.reports import flag_batches, table_health
from bulkops.session import shared_dir, table_name

SESSIONS = (
    "instance string, snapshot_ts timestamp, pid int, datname string, usename string, application_name string, "
    "client_addr string, wait_event_type string, wait_event string, state string, query string, query_start timestamp"
)
LOCKS = "instance string, snapshot_ts timestamp, pid int, locktype string, mode string, relation string, database string, granted boolean"


def at(minute: int, second: int = 0) -> datetime.datetime:
    return datetime.datetime(2026, 5, 1, 12, minute, second)


def session(pid, wait, state, start):
    return ("db1", at(30), pid, "d", "u", "app", "addr", wait, None, state, f"query {pid}", start)


def test_lock_report_and_snapshot_summary(spark):
    sessions = spark.createDataFrame(
        [session(1, None, "active", at(10)), session(2, "Lock", "active", at(20)), session(2, "Lock", "active", at(20)), session(3, None, "idle", at(0))], SESSIONS
    )
    locks = spark.createDataFrame(
        [
            ("db1", at(30), 1, "relation", "Exclusive", "orders", "d", True),
            ("db1", at(30), 2, "relation", "Share", "orders", "d", False),
            ("db1", at(30), 3, "relation", "Share", "other", "d", True),
        ],
        LOCKS,
    )
    assert [(r.pid, r.granted) for r in lock_report(locks, sessions.dropDuplicates(), ["orders"]).collect()] == [(2, False), (1, True)]
    row = snapshot_summary(sessions, locks).first()
    assert (row.sessions, row.non_idle, row.waiting_on_lock, row.ungranted_locks, row.oldest_query_us) == (3, 2, 1, 1, 20 * 60_000_000)


def test_flagged_batches(spark):
    plan = spark.createDataFrame([("r", n, 10) for n in range(1, 5)], "run_id string, batch_no long, expected_rows long")
    runs = [(1, 10, 10), (2, 9, 10), (3, 10, 31), (4, 10, 10)]
    log = spark.createDataFrame(
        [("r", n, "ok", rows, at(n), at(n, seconds)) for n, rows, seconds in runs] + [("r", 5, "failed", None, at(5), None)],
        "run_id string, batch_no long, status string, rows_changed long, started_at timestamp, finished_at timestamp",
    )
    found = {r.batch_no: (r.count_mismatch, r.slow) for r in flag_batches(plan, log).collect()}
    assert found == {1: (False, False), 2: (True, False), 3: (False, True), 4: (False, False)}


def test_health_before_and_after_compaction(spark):
    root = os.path.join(shared_dir(spark), "bulkops-tests", uuid.uuid4().hex)
    rows = spark.range(30).select("id", F.lit("x").alias("v"))
    table = MaintainedTable.create(spark, rows, table_name("small_files"), os.path.join(root, "t"), "part", F.lit(1).cast("long"), ["id"], ranges=3)
    health = table_health(table.read(), ["part"]).first()
    assert (health.part, health.rows, health.files) == (1, 30, 3)
    report, replaced = compact(table, 1 << 20, os.path.join(root, "new"))
    row = report.first()
    assert (row.rows_before, row.rows_after, row.files_before, row.files_after, len(replaced)) == (30, 30, 3, 1, 1)
    assert sorted(r.id for r in table.data().collect()) == list(range(30))

"""Rules that hold after a load, queues that stay reconciled, and lock waits, on small hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F
from bulkops.operators.enforcement import with_outcomes
from bulkops.operators.monitoring import lock_impact, lock_wait_episodes


def test_each_row_gets_one_outcome(spark):
    rows = [
        (1, "pending", "a"), (1, "pending", "a"), (2, "pending", "a"), (2, "pending", "b"), (3, "odd", "a"), (4, "done", None),
        (None, "done", "a"), (None, "done", "a"), (5, "done", "a"), (9, "done", "a"), (2, None, "a"),
    ]
    df = spark.createDataFrame(rows, "id long, status string, payload string")
    parent = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5)], "id long")
    found = with_outcomes(df, "id", ["id", "status", "payload"], ~F.col("status").isin("pending", "done"), parent)
    assert sorted((r.id or 0, r.outcome) for r in found.collect()) == [
        (0, "null"), (0, "repeat"), (1, "loaded"), (1, "repeat"), (2, "conflict"), (2, "conflict"), (2, "null"), (3, "bad_status"), (4, "null"), (5, "loaded"), (9, "orphan"),
    ]


def snapshots(spark):
    at = lambda minute: dt.datetime(2026, 1, 1, 0, minute)
    locks = [("i", at(m), pid, "db", "t", False) for m, pid in [(0, 1), (1, 1), (1, 2), (3, 1)]]
    locks += [("i", at(m), 9, "db", "t", True) for m in range(4)] + [("i", at(0), 5, None, None, False), ("i", at(3), 7, None, "t", False)]
    sessions = [("i", at(m), pid, app, at(0)) for m in range(4) for pid, app in [(1, "web"), (2, ""), (7, "batch"), (9, "batch")]]
    return (
        spark.createDataFrame(locks, "instance string, snapshot_ts timestamp, pid int, database string, relation string, granted boolean"),
        spark.createDataFrame(sessions, "instance string, snapshot_ts timestamp, pid int, application_name string, query_start timestamp"),
    )


def test_a_gap_makes_two_episodes(spark):
    locks, sessions = snapshots(spark)
    found = lock_wait_episodes(locks, sessions)
    rows = sorted((r.database or "", r.started_at.minute, r.last_seen_at.minute, r.cleared_at and r.cleared_at.minute, r.length_us, r.snapshots, r.waiters, r.peak_waiters) for r in found.collect())
    assert rows == [("", 3, 3, None, 0, 1, 1, 1), ("db", 0, 1, 2, 60_000_000, 2, 2, 2), ("db", 3, 3, None, 0, 1, 1, 1)]
    assert sorted(map(str, found.collect())) == sorted(map(str, lock_wait_episodes(locks.union(locks), sessions.union(sessions)).collect()))


def test_waits_behind_one_application(spark):
    locks, sessions = snapshots(spark)
    expected = [("i", "", "t", 1, 1, 60_000_000), ("i", "web", "t", 3, 3, 180_000_000)]
    assert sorted(map(tuple, lock_impact(locks, sessions, "batch").collect())) == expected
    assert sorted(map(tuple, lock_impact(locks.union(locks), sessions.union(sessions), "batch").collect())) == expected

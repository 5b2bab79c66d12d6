"""Restart safety of the stream consumers and the batch loop's stop rules."""

from __future__ import annotations

import datetime
import os
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bulkops.jobs.runlog import RunLog
from bulkops.jobs.table import MaintainedTable
from bulkops.ledger import streams
from bulkops.ledger.common import load
from bulkops.operators.checks import floor_div
from bulkops.session import shared_dir, table_name
from bulkops.sources.schemas import KEY_ARRIVALS, SESSION_SNAPSHOT
from bulkops.streaming.keys import enqueue_key_stream, file_stats_stream, first_seen_stream, landed_rows, read_file_stream
from bulkops.streaming.snapshots import lock_wait_stream, lock_wait_windows


def _work(spark):
    return os.path.join(shared_dir(spark), "bulkops-tests", uuid.uuid4().hex)


def _split_landing(spark, data_dir, work):
    """Land the key arrivals as two files, the second holding the later arrivals."""
    arrivals = load(spark, data_dir, "key_arrivals")
    middle = arrivals.agg(F.percentile_approx("arrival_id", 0.5)).first()[0]
    landing = os.path.join(work, "landing")
    return arrivals, middle, landing


def test_enqueue_stream_restart_adds_each_key_once(spark, small_dir):
    work = _work(spark)
    arrivals, middle, landing = _split_landing(spark, small_dir, work)
    queue_df = load(spark, small_dir, "transaction_update_queue")
    queue = MaintainedTable.create(
        spark, queue_df, f"q_{uuid.uuid4().hex[:8]}", os.path.join(work, "q"), "key_range",
        floor_div(F.col("id"), 100_000), ["id"],
    )
    keys = load(spark, small_dir, "transaction_log").select("id")
    pattern = os.path.join(landing, "*", "*.parquet")
    arrivals.where(F.col("arrival_id") <= middle).write.parquet(os.path.join(landing, "a"))
    enqueue_key_stream(read_file_stream(spark, pattern, KEY_ARRIVALS), queue, keys, work, 100_000)
    arrivals.where(F.col("arrival_id") > middle).write.parquet(os.path.join(landing, "b"))
    enqueue_key_stream(read_file_stream(spark, pattern, KEY_ARRIVALS), queue, keys, work, 100_000)
    added = queue.data().join(queue_df.select("id"), "id", "left_anti")
    expected = (
        arrivals.where(F.col("key_id").isNotNull())
        .join(keys.withColumnRenamed("id", "key_id"), "key_id", "left_semi")
        .join(queue_df.select(F.col("id").alias("key_id")), "key_id", "left_anti")
        .groupBy("key_id")
        .agg(F.min("arrived_at").alias("t"))
    )
    got = added.select(F.col("id").alias("key_id"), F.col("created_at").alias("t"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert added.groupBy("id").count().where("count > 1").count() == 0


def test_first_seen_stream_restart_counts_nothing_twice(spark, small_dir):
    work = _work(spark)
    arrivals, middle, landing = _split_landing(spark, small_dir, work)
    empty = spark.createDataFrame([], "key_id long, first_arrived_at timestamp, last_arrived_at timestamp, arrivals long")
    target = MaintainedTable.create(
        spark, empty, f"f_{uuid.uuid4().hex[:8]}", os.path.join(work, "f"), "key_range",
        floor_div(F.col("key_id"), 100_000), ["key_id"],
    )
    pattern = os.path.join(landing, "*", "*.parquet")
    arrivals.where(F.col("arrival_id") <= middle).write.parquet(os.path.join(landing, "a"))
    first_seen_stream(read_file_stream(spark, pattern, KEY_ARRIVALS), target, work, 100_000)
    first_seen_stream(read_file_stream(spark, pattern, KEY_ARRIVALS), target, work, 100_000)
    arrivals.where(F.col("arrival_id") > middle).write.parquet(os.path.join(landing, "b"))
    first_seen_stream(read_file_stream(spark, pattern, KEY_ARRIVALS), target, work, 100_000)
    expected = (
        arrivals.where(F.col("key_id").isNotNull())
        .groupBy("key_id")
        .agg(F.min("arrived_at").alias("first_arrived_at"), F.max("arrived_at").alias("last_arrived_at"),
             F.count(F.lit(1)).alias("arrivals"))
    )
    got = target.data().select(*expected.columns)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


@pytest.mark.parametrize("later_first", [False, True])
def test_late_rows_do_not_depend_on_landing_order(spark, small_dir, later_first):
    work = _work(spark)
    arrivals, middle, landing = _split_landing(spark, small_dir, work)
    halves = [arrivals.where(F.col("arrival_id") <= middle), arrivals.where(F.col("arrival_id") > middle)]
    landed, quarantine = os.path.join(work, "landed"), os.path.join(work, "quarantine")
    for name, half in zip("ab", reversed(halves) if later_first else halves):
        half.write.parquet(os.path.join(landing, name))
        file_stats_stream(read_file_stream(spark, os.path.join(landing, "*", "*.parquet"), KEY_ARRIVALS), landed, quarantine)
    flags = landed_rows(spark, landed).select("arrival_id", "late")
    before = F.max("arrived_at").over(Window.orderBy("arrival_id").rowsBetween(Window.unboundedPreceding, -1))
    exact = arrivals.select("arrival_id", F.coalesce(F.col("arrived_at") < before, F.lit(False)).alias("late"))
    assert flags.exceptAll(exact).count() == 0 and exact.exceptAll(flags).count() == 0
    assert spark.read.parquet(quarantine).count() == arrivals.where(F.col("key_id").isNull()).count()


def test_lock_waits_land_in_any_order(spark):
    """Made-up snapshots: the newest file lands first, and one row repeats across files."""
    work = _work(spark)
    at = lambda text: datetime.datetime.fromisoformat(f"2026-05-01 {text}")
    row = lambda ts, pid, kind="Lock": ("db1", at(ts), pid, "d", "u", "app", "addr", kind, "tuple", "active", "q", at("00:00:00"))
    files = [[row("20:00:00", 1)], [row("01:00:00", 1), row("01:05:00", 2), row("01:05:00", 3, "IO")], [row("01:05:00", 2), row("01:05:00", 4)]]
    names = ["instance", "snapshot_ts", "pid", "datname", "usename", "application_name", "client_addr", "wait_event_type", "wait_event", "state", "query", "query_start"]
    assert lock_wait_windows(spark, work).count() == 0
    for i, rows in enumerate(files):
        table = spark.createDataFrame(rows, T.StructType([SESSION_SNAPSHOT[n] for n in names])).select(SESSION_SNAPSHOT.names)
        table.write.parquet(os.path.join(work, "landing", str(i)))
        lock_wait_stream(read_file_stream(spark, os.path.join(work, "landing", "*", "*.parquet"), SESSION_SNAPSHOT), work)
    found = {(r.window_start, r.waiting_sessions, r.snapshots, r.max_wait_us) for r in lock_wait_windows(spark, work).collect()}
    hour = 3_600_000_000
    assert found == {(at("20:00:00"), 1, 1, 20 * hour), (at("01:00:00"), 3, 2, hour + hour // 12)}


def test_rows_are_added_beside_a_null_partition(spark):
    work = _work(spark)
    columns = "id long, v string"
    start = spark.createDataFrame([(None, "a"), (1, "b")], columns)
    table = MaintainedTable.create(spark, start, table_name("nulls"), os.path.join(work, "t"), "part", floor_div(F.col("id"), 10), ["id"])
    assert table.add(spark.createDataFrame([(25, "c"), (31, "d")], columns), os.path.join(work, "more")) == [2, 3]
    assert sorted(r.v for r in table.data().collect()) == ["a", "b", "c", "d"]
    other = MaintainedTable.create(spark, start.where("id = 1"), table_name("nulls"), os.path.join(work, "u"), "part", floor_div(F.col("id"), 10), ["id"])
    assert other.add(spark.createDataFrame([(None, "e")], columns), os.path.join(work, "null")) == [None]
    assert sorted(r.v for r in other.data().collect()) == ["b", "e"]


@pytest.mark.parametrize("task, landed", [(streams.arrival_file_stats_stream, "landed"), (streams.lock_wait_windows_stream, "waits")])
def test_a_stream_task_called_again_rereads_nothing(spark, small_dir, task, landed):
    work = _work(spark)
    rows = lambda: (sorted(map(str, task(spark, small_dir, work).collect())), spark.read.parquet(os.path.join(work, landed)).count())
    assert rows() == rows()

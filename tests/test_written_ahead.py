"""Batches commit one at a time, but one job writes the results of many."""

import os
import threading
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from bulkops.functions import instant
from bulkops.jobs.backfill import run_backfill
from bulkops.jobs.retention import run_retention
from bulkops.jobs.table import MaintainedTable
from bulkops.operators.checks import floor_div
from bulkops.plans.ranks import period_of
from bulkops.session import workspace

PAIRS = [("created_at", "created_ts")]


@pytest.fixture
def writes(monkeypatch):
    paths, real = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **k: (paths.append(path), real(self, path, *a, **k))[1])
    return paths


def stored(spark, df, work, name, width=10):
    return MaintainedTable.create(spark, df, f"{name}_{uuid.uuid4().hex[:8]}", os.path.join(work, name), "part", floor_div(F.col("id"), width), ["id"], key_width=width)


def log_rows(spark):
    """300 ids, every third one twice, every seventh already filled."""
    df = spark.range(300).selectExpr("id", "id * 1000000 as created_at", "if(id % 7 = 0, timestamp_micros(5), null) as created_ts")
    return df.union(df.where("id % 3 = 0"))


def filled(df):
    return df.withColumn("created_ts", F.coalesce("created_ts", F.timestamp_micros("created_at")))


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_backfill(spark, writes):
    work = workspace(spark, "ahead-test")
    df = log_rows(spark)
    table = stored(spark, df, work, "log")
    del writes[:]
    run = run_backfill(table, "id", PAIRS, 8, 0.0, work, 10)
    assert run.applied == 38 and len(writes) < 10
    assert run.report(spark).where("rows_changed <> expected_rows").isEmpty()
    assert same(table.data(), filled(df))


def test_retention(spark, writes):
    work = workspace(spark, "ahead-test")
    # One row an hour from 2026-01-01 on, some without a time, some twice.
    df = spark.range(1000).selectExpr("id", "if(id % 50 = 0, null, timestamp_micros(1767225600000000 + id * 3600000000)) as at")
    df = df.union(df.where("id % 5 = 0"))
    table = MaintainedTable.create(spark, df, f"a_{uuid.uuid4().hex[:8]}", os.path.join(work, "a"), "day", period_of("at", "day"), ["at", "id"])
    del writes[:]
    run = run_retention(table, "at", "id", instant("2026-01-30 05:00:00"), 20, 0.0, work, held=spark.createDataFrame([(33,)], "key_id long"), period="day")
    assert run.applied == 35 and len(writes) < 12
    assert run.report(spark).where("rows_changed <> rows").isEmpty()
    assert same(table.data(), df.where("at is null or at >= timestamp_micros(1769749200000000) or id = 33"))


def test_catalog_statements_of_a_change_run_side_by_side(spark, monkeypatch):
    df = log_rows(spark)
    work = workspace(spark, "ahead-test")
    table = stored(spark, df, work, "log", width=100)
    together, real = threading.Barrier(3, timeout=30), spark.sql

    def waits_for_the_others(query, *args, **kwargs):
        if query.startswith("ALTER TABLE"):
            together.wait()
        return real(query, *args, **kwargs)

    monkeypatch.setattr(spark, "sql", waits_for_the_others)
    # Two partitions get a new place and one is left empty.
    table.rewrite([0, 1, 2], lambda rows: rows.where("id < 200"), os.path.join(work, "new"))
    monkeypatch.setattr(spark, "sql", real)
    assert sorted(table.partition_values()) == [0, 1]
    assert same(table.data(), df.where("id < 200"))


def test_period_labels_in_a_clock_change(spark):
    """02:30 UTC on 8 March 2026 reads like a time that New York skips."""
    times = spark.sql("SELECT timestamp_micros(m) AS at FROM VALUES (1772937000000000L), (-1L), (253402300800000000L), (null) AS t(m)")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = {p: [r[0] for r in times.select(period_of("at", p)).collect()] for p in ("month", "day", "hour")}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == {
        "month": ["2026-03", "1969-12", "+10000-", None],
        "day": ["2026-03-08", "1969-12-31", "+10000-01-", None],
        "hour": ["2026-03-08T02", "1969-12-31T23", "+10000-01-01T", None],
    }

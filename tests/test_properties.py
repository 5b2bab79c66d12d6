"""Properties of the transforms and jobs on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bulkops.functions import MAX_INSTANT_MICROS, any_pending, instant
from bulkops.jobs.backfill import run_backfill
from bulkops.jobs.fs import exists
from bulkops.jobs.maintenance import backup_rows, drop_expired_partitions, remove_dirs, restore_rows
from bulkops.jobs.retention import run_retention
from bulkops.jobs.table import MaintainedTable
from bulkops.ledger import backfill as ledger_backfill
from bulkops.ledger.common import load
from bulkops.operators import backfill as ops
from bulkops.operators.checks import check_epoch_units, constraint_report, floor_div, key_violations, validate_change
from bulkops.plans.ranges import range_batches, validate_size
from bulkops.plans.ranking import global_rank, prefix_max_before
from bulkops.plans.ranks import month_of
from bulkops.session import shared_dir
from bulkops.sources.schemas import KEY_ARRIVALS, TRANSACTION_LOG
from bulkops.streaming.keys import drain_key_stream, read_file_stream

PAIRS = (("created_at", "created_ts"), ("processed_at", "processed_ts"))
MAXL = 9223372036854775807
MINL = -9223372036854775808
UTC = dt.timezone.utc


def _work(spark):
    return os.path.join(shared_dir(spark), "bulkops-tests", uuid.uuid4().hex)


def _keyed(spark, df, work, width=100_000):
    return MaintainedTable.create(
        spark, df, f"t_{uuid.uuid4().hex[:8]}", os.path.join(work, "t"), "key_range", floor_div(F.col("id"), width), ["id"]
    )


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _edge_rows(spark):
    # Made-up rows for the test: extreme, negative and sparse keys, null and out-of-range
    # sources, a filled target that disagrees with its source, a target without a source,
    # and an exact duplicate row.
    t = dt.datetime(2026, 1, 1, tzinfo=UTC)
    rows = [
        (-5, 1, 1_767_225_600_000_000, None, None, None, "neg"),
        (0, 1, -1, 5, None, None, "epoch edges"),
        (7, None, 10**18, MINL, None, None, "nanoseconds and min long"),
        (8, 2, 1_767_225_600_000_001, 1_767_225_660_000_001, t, None, "created filled, disagrees"),
        (9, 2, None, None, t, None, "target without source"),
        (10, 3, 1_767_225_600_123_456, 1_767_225_660_123_456, None, None, "x" * 3000),
        (10, 3, 1_767_225_600_123_456, 1_767_225_660_123_456, None, None, "x" * 3000),
        (MAXL - 1, 4, 1_072_915_200_000_001, None, None, None, "2004"),
        (MAXL, 4, MAX_INSTANT_MICROS, MAX_INSTANT_MICROS + 1, None, None, "near max"),
    ]
    return spark.createDataFrame(rows, TRANSACTION_LOG.simpleString().replace("struct<", "").rstrip(">").replace(":", " "))


def test_fill_is_exact_and_idempotent(spark):
    df = _edge_rows(spark)
    once = ops.fill_missing(df, PAIRS)
    assert _same(ops.fill_missing(once, PAIRS), once)
    got = {(r["id"], r["payload"][:5]): (r["c"], r["p"]) for r in once.select(
        "id", "payload", F.unix_micros("created_ts").alias("c"), F.unix_micros("processed_ts").alias("p")).collect()}
    assert got[(-5, "neg")] == (1_767_225_600_000_000, None)
    assert got[(0, "epoch")] == (-1, 5)
    assert got[(7, "nanos")] == (None, None)
    # A filled target is kept even though it disagrees with its source.
    assert got[(8, "creat")][0] == 1_767_225_600_000_000
    assert got[(MAXL - 1, "2004")] == (1_072_915_200_000_001, None)
    assert got[(MAXL, "near ")] == (MAX_INSTANT_MICROS, None)


def test_range_plan_does_not_overflow(spark):
    plan = range_batches(_edge_rows(spark), "id", any_pending(PAIRS), 5000)
    rows = sorted((r["from_id"], r["to_id"], r["expected_rows"]) for r in plan.collect())
    assert rows[0] == (-5, 4994, 6)
    assert rows[-1][1] == MAXL and rows[-1][0] <= MAXL - 1
    assert sum(r[2] for r in rows) == 8


def test_bad_arguments_rejected_before_reading():
    with pytest.raises(ValueError):
        validate_size(0, 0.05)
    with pytest.raises(ValueError):
        validate_size(10, -1)


def test_epoch_units(spark):
    got = {(r["column_name"], r["category"]): r["rows"] for r in check_epoch_units(_edge_rows(spark), PAIRS).collect()}
    assert {k[1]: v for k, v in got.items() if k[0] == "created_at"} == {
        "us": 5, "s": 1, "ns": 2, "null": 1, "target_disagrees": 1, "target_without_source": 1,
    }
    assert {k[1]: v for k, v in got.items() if k[0] == "processed_at"} == {"null": 3, "s": 1, "ns": 2, "us": 3}


def test_key_violations_separate_repeats_from_versions(spark):
    df = _edge_rows(spark).unionByName(_edge_rows(spark).where("id = 8").withColumn("payload", F.lit("changed")))
    got = {r["id"]: (r["copies"], r["versions"]) for r in key_violations(df, "id").collect()}
    assert got == {10: (2, 1), 8: (2, 2)}


def test_constraints_catch_seeded_faults(spark):
    now = dt.datetime(2026, 7, 1, tzinfo=UTC)
    # Made-up queue rows: a repeated key, a null key, a bad status, a negative attempt count
    # and an id without a parent row.
    queue = spark.createDataFrame(
        [(1, "pending", 0, now, now), (1, "done", 1, now, now), (None, "pending", 0, now, now),
         (2, "Pending", 0, now, now), (3, "done", -1, now, now), (99, "pending", 0, now, now)],
        "id long, status string, attempts int, created_at timestamp, updated_at timestamp",
    )
    parent = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    got = {r["check"]: r["failing_rows"] for r in constraint_report(
        queue, "q", "id", not_null=["id", "status"], check=F.col("status").isin("pending", "done") & (F.col("attempts") >= 0),
        parent=parent).collect()}
    assert got == {"duplicate_key": 2, "null_key": 1, "not_null": 1, "bad_check": 2, "orphan": 1}


def test_validate_change_finds_unexpected_rows(spark):
    before = _edge_rows(spark)
    after = ops.fill_missing(before, PAIRS)
    # Seed faults: overwrite a filled target, delete one row, insert a new one.
    after = (
        after.withColumn("created_ts", F.when(F.col("id") == 8, F.timestamp_micros(F.lit(0))).otherwise(F.col("created_ts")))
        .where(F.col("id") != -5)
        .unionByName(after.where(F.col("id") == 9).withColumn("id", F.lit(12345).cast("long")))
    )
    got = {r["category"]: r["rows"] for r in validate_change(before, after, PAIRS).collect()}
    assert got["unexpected"] == 1 and got["deleted"] == 1 and got["inserted"] == 1
    assert got["unchanged"] + got["filled"] + got["unexpected"] + got["deleted"] == before.count()


def test_global_rank_matches_window(spark, medium_dir):
    audit = load(spark, medium_dir, "audit_record").dropDuplicates(["audit_record_id"]).where("created_at IS NOT NULL")
    ranked = global_rank(audit.select("audit_record_id", "created_at"), ["created_at", "audit_record_id"])
    exact = audit.select("audit_record_id", F.row_number().over(Window.orderBy("created_at", "audit_record_id")).alias("rank"))
    assert _same(ranked.select("audit_record_id", "rank"), exact)


def test_prefix_max_matches_window(spark, medium_dir):
    arr = load(spark, medium_dir, "key_arrivals")
    got = prefix_max_before(arr, "arrival_id", "arrived_at", "m").select("arrival_id", "m")
    exact = arr.select(
        "arrival_id",
        F.max("arrived_at").over(Window.orderBy("arrival_id").rowsBetween(Window.unboundedPreceding, -1)).alias("m"),
    )
    assert _same(got, exact)


@pytest.mark.parametrize("size", [20_000, 10**12])
def test_batched_equals_one_shot_and_rerun_changes_nothing(spark, odd_dir, size):
    work = _work(spark)
    source = load(spark, odd_dir, "transaction_log")
    table = _keyed(spark, source, work)
    run_backfill(table, "id", PAIRS, size, 0.0, work, 100_000)
    assert _same(table.data().select(*source.columns), ops.fill_missing(source, PAIRS))
    again = run_backfill(table, "id", PAIRS, size, 0.0, work, 100_000)
    assert again.log.read().agg(F.coalesce(F.sum("rows_changed"), F.lit(0))).first()[0] == 0


def _audit_rows(spark):
    # Made-up audit rows: a null time, a row exactly at the cutoff, repeated copies of a
    # key, equal times broken by key, and rows in a month that expires completely.
    def t(s):
        return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)

    rows = [
        (1, t("2026-02-01 00:00:00"), "a", "insert", "p"), (2, t("2026-02-01 00:00:00"), "a", "insert", "p"),
        (3, t("2026-04-06 23:59:59.999999"), "b", "update", "p"), (3, t("2026-04-06 23:59:59.999999"), "b", "update", "p"),
        (4, t("2026-04-07 00:00:00"), "c", "delete", "p"), (5, None, "d", "login", "p"),
        (6, t("2026-05-01 00:00:00"), "e", "export", "p"), (7, t("2026-04-01 00:00:00"), "f", "insert", "p"),
    ]
    return spark.createDataFrame(rows, "audit_record_id long, created_at timestamp, actor string, action string, payload string")


def _monthly(spark, df, work):
    return MaintainedTable.create(
        spark, df, f"a_{uuid.uuid4().hex[:8]}", os.path.join(work, "a"), "month", month_of("created_at"),
        ["created_at", "audit_record_id"],
    )


def test_retention_keeps_null_and_cutoff_rows_and_drops_empty_months(spark):
    work = _work(spark)
    df = _audit_rows(spark)
    table = _monthly(spark, df, work)
    cutoff = instant("2026-04-07 00:00:00")
    run = run_retention(table, "created_at", "audit_record_id", cutoff, 2, 0.0, work)
    assert run.applied == 2
    kept = sorted(r[0] for r in table.data().select("audit_record_id").collect())
    assert kept == [4, 5, 6]
    assert "2026-02" not in table.partition_values()
    report = run.report(spark).orderBy("batch_no").collect()
    assert [(r["keys"], r["rows_changed"], r["last_key"]) for r in report] == [(2, 2, 2), (2, 3, 3)]


def test_retention_refuses_a_condition_that_selects_fresh_rows(spark):
    work = _work(spark)
    df = _audit_rows(spark)
    table = _monthly(spark, df, work)
    cutoff = instant("2026-04-07 00:00:00")
    with pytest.raises(ValueError, match="fresh rows"):
        run_retention(table, "created_at", "audit_record_id", cutoff, 2, 0.0, work, condition=F.col("created_at") <= cutoff)
    assert table.data().count() == df.count()
    run_retention(table, "created_at", "audit_record_id", cutoff, 2, 0.0, work, condition=(F.col("created_at") < cutoff) & (F.col("actor") == "f"))
    assert _same(table.data().select("audit_record_id"), df.where("audit_record_id <> 7").select("audit_record_id"))


def test_retention_skips_held_keys(spark):
    work = _work(spark)
    table = _monthly(spark, _audit_rows(spark), work)
    held = spark.createDataFrame([(2,)], "key_id long")
    run_retention(table, "created_at", "audit_record_id", instant("2026-04-07 00:00:00"), 10, 0.0, work, held=held)
    assert sorted(r[0] for r in table.data().select("audit_record_id").collect()) == [2, 4, 5, 6]


def test_partition_drop_and_backup_restore_identity(spark):
    work = _work(spark)
    df = _audit_rows(spark)
    table = _monthly(spark, df, work)
    cutoff = instant("2026-04-07 00:00:00")
    expired = F.coalesce(F.col("created_at") < cutoff, F.lit(False))
    backup = backup_rows(table.data(), expired, os.path.join(work, "backup"))
    summary = {r["partition"]: r["action"] for r in drop_expired_partitions(table, "created_at", cutoff, os.path.join(work, "x")).collect()}
    assert summary == {"2026-02": "drop", "2026-04": "rewrite", "2026-05": "keep", None: "keep"}
    restored = restore_rows(table.data(), backup, "audit_record_id")
    assert _same(restored.select(*df.columns), df)


def test_key_stream_restart_reads_nothing_twice(spark, small_dir):
    work = _work(spark)
    landing = os.path.join(work, "landing")
    arrivals = load(spark, small_dir, "key_arrivals")
    first, second = arrivals.where("arrival_id % 2 = 0"), arrivals.where("arrival_id % 2 = 1")
    first.write.parquet(os.path.join(landing, "part-a"))
    source = load(spark, small_dir, "transaction_log")
    table = _keyed(spark, source, work)
    pattern = os.path.join(landing, "*", "*.parquet")
    drain_key_stream(read_file_stream(spark, pattern, KEY_ARRIVALS), table, "id", PAIRS, work, 100_000, "stream")
    second.write.parquet(os.path.join(landing, "part-b"))
    log = drain_key_stream(read_file_stream(spark, pattern, KEY_ARRIVALS), table, "id", PAIRS, work, 100_000, "stream")
    rows = log.read().orderBy("batch_no").collect()
    assert [r["batch_no"] for r in rows] == [0, 1]
    assert rows[1]["rows_claimed"] == second.where("key_id IS NOT NULL").select("key_id").distinct().count()
    expected = ops.update_by_keys(source, arrivals, "id", PAIRS, key_col="key_id", changed_col=None)
    assert _same(table.data().select(*source.columns), expected)


def test_plans_push_filters_and_stay_in_the_jvm(spark, small_dir):
    plan = ledger_backfill.scan_range(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(id,100000)" in plan
    bounds = ledger_backfill.key_bounds(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "payload" not in bounds.split("ReadSchema")[1]
    for fn in (ledger_backfill.fill_missing, ledger_backfill.pending_rows, ledger_backfill.check_epoch_units,
               ledger_backfill.update_by_keys, ledger_backfill.rank_batches):
        text = fn(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_analyze_returns_catalog_statistics(spark):
    from bulkops.jobs.table import analyze_table

    work = _work(spark)
    table = _keyed(spark, _edge_rows(spark), work)
    stats = {r["column_name"]: r for r in analyze_table(table, ["id", "payload"]).collect()}
    assert stats["id"]["min"] == "-5" and stats["id"]["max"] == str(MAXL)
    assert stats["payload"]["num_nulls"] == "0" and stats["payload"]["max_col_len"] == "3000"


def test_apply_range_manifest_with_any_change(spark):
    from bulkops.jobs.backfill import apply_range_manifest

    work = _work(spark)
    table = _keyed(spark, _edge_rows(spark), work, width=10)
    manifest = spark.createDataFrame([(1, 0, 9), (2, 10, 19)], "batch_no long, from_id long, to_id long")

    def tag(rows, inside):
        return rows.withColumn("_changed", inside).withColumn(
            "payload", F.when(inside, F.concat(F.col("payload"), F.lit("!"))).otherwise(F.col("payload"))
        )

    log = apply_range_manifest(table, manifest, "id", tag, 0.0, work, 10, "tagging", "tag")
    assert [(r["batch_no"], r["rows_changed"]) for r in log.read().orderBy("batch_no").collect()] == [(1, 4), (2, 2)]
    tagged = table.data().where(F.col("payload").endswith("!")).count()
    assert tagged == 6


def test_results_do_not_depend_on_session_time_zone(spark, small_dir):
    from bulkops.ledger import backfill as b, retention as r, streams as s
    from tests.compare import assert_same, duck

    cases = [
        (b.column_statistics, b.COLUMN_STATISTICS_SQL),
        (r.retention_partition_plan, None),
        (s.lock_wait_windows_stream, s.LOCK_WAIT_WINDOWS_STREAM_SQL),
        (r.split_expired, r.SPLIT_EXPIRED_SQL),
    ]
    from bulkops.ledger.retention_runs import RETENTION_PARTITION_DROP_SQL

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for fn, sql in cases:
            assert_same(fn(spark, small_dir), duck(small_dir), sql or RETENTION_PARTITION_DROP_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_retention_on_day_partitions(spark):
    from bulkops.plans.ranks import period_of

    work = _work(spark)
    df = _audit_rows(spark)
    table = MaintainedTable.create(
        spark, df, f"d_{uuid.uuid4().hex[:8]}", os.path.join(work, "d"), "day", period_of("created_at", "day"),
        ["created_at", "audit_record_id"],
    )
    run = run_retention(table, "created_at", "audit_record_id", instant("2026-04-07 00:00:00"), 2, 0.0, work, period="day")
    assert run.applied == 2
    assert sorted(r[0] for r in table.data().select("audit_record_id").collect()) == [4, 5, 6]
    assert "2026-02-01" not in table.partition_values() and "2026-04-07" in table.partition_values()


def test_multiset_difference_is_exact(spark):
    from bulkops.operators.checks import multiset_difference

    a = _edge_rows(spark)
    # Made-up change: one copy of the repeated row is lost and one row is altered.
    b = a.where(F.col("id") != 10).unionByName(a.where(F.col("id") == 10).limit(1)).withColumn(
        "payload", F.when(F.col("id") == 0, F.lit("altered")).otherwise(F.col("payload"))
    )
    got = multiset_difference(a, b).first()
    assert (got["only_a"], got["only_b"]) == (2, 1)
    same = multiset_difference(a, a).first()
    assert (same["only_a"], same["only_b"]) == (0, 0)


def test_failure_after_switch_before_log_then_resume(spark, odd_dir, monkeypatch):
    from bulkops.jobs import runlog

    work = _work(spark)
    source = load(spark, odd_dir, "transaction_log")
    table = _keyed(spark, source, work, width=10_000)
    real_append = runlog.RunLog.append
    calls = {"n": 0}

    def lost_log(self, *args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("injected failure while logging")
        return real_append(self, *args, **kwargs)

    monkeypatch.setattr(runlog.RunLog, "append", lost_log)
    with pytest.raises(RuntimeError):
        run_backfill(table, "id", PAIRS, 5000, 0.0, work, 10_000, run_id="unlogged")
    monkeypatch.setattr(runlog.RunLog, "append", real_append)
    still_changeable = table.data().where(ops.changes_row(PAIRS)).count()
    resumed = run_backfill(table, "id", PAIRS, 5000, 0.0, work, 10_000, run_id="after")
    assert _same(table.data().select(*source.columns), ops.fill_missing(source, PAIRS))
    # The resumed run changes exactly what the interrupted one left, so no row changes twice.
    changed = resumed.log.read().agg(F.coalesce(F.sum("rows_changed"), F.lit(0))).first()[0]
    assert changed == still_changeable


def test_batch_rewrites_only_the_partitions_it_touches(spark, odd_dir):
    work = _work(spark)
    source = load(spark, odd_dir, "transaction_log")
    table = _keyed(spark, source, work, width=10_000)
    before = {v: table.location(v) for v in table.partition_values()}
    run = run_backfill(table, "id", PAIRS, 5000, 0.0, work, 10_000, last_batch_no=1)
    first = run.manifest(spark).where("batch_no = 1").first()
    touched = {v for v in before if first["from_id"] // 10_000 <= v <= first["to_id"] // 10_000}
    fresh = MaintainedTable(spark, table.name, table.root, table.partition_col, table.partition_of, table.sort_by)
    after = {v: fresh.location(v) for v in fresh.partition_values()}
    assert set(after) == set(before)
    assert {v for v in before if before[v] != after[v]} == touched
    plan = table.read().where(F.col("key_range").isin(sorted(touched)))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(key_range" in plan or "PartitionFilters: [key_range" in plan


def test_key_width_grows_with_data(spark, medium_dir):
    from bulkops.ledger.tables import KEY_RANGE_WIDTH, TARGET_PARTITION_BYTES, key_width_for

    df = load(spark, medium_dir, "transaction_log")
    assert key_width_for(df, "id", 10_000_000) == KEY_RANGE_WIDTH
    # As if the same keys carried 100 partitions' worth of bytes: about 100 ranges over the
    # bulk of the keys, whatever the outlying keys near the bigint maximum.
    wide = key_width_for(df, "id", 100 * TARGET_PARTITION_BYTES)
    assert KEY_RANGE_WIDTH <= wide < 10 * KEY_RANGE_WIDTH


def test_wait_for_chains_are_followed_to_the_end(spark):
    from bulkops.operators.monitoring import blocking_chain_depth

    snap1 = dt.datetime(2026, 5, 1, tzinfo=UTC)
    snap2 = dt.datetime(2026, 5, 2, tzinfo=UTC)
    # Made-up lock rows: in one snapshot pid i holds r{i} and waits for r{i+1}, a chain of
    # 70 sessions; in another, three sessions wait on each other in a cycle.
    rows = []
    for i in range(1, 71):
        rows.append(("db1", snap1, i, "relation", "RowExclusiveLock", f"r{i}", "ledger", True))
        if i < 70:
            rows.append(("db1", snap1, i, "relation", "RowExclusiveLock", f"r{i + 1}", "ledger", False))
    for i in range(3):
        rows.append(("db1", snap2, 100 + i, "relation", "AccessExclusiveLock", f"c{i}", "ledger", True))
        rows.append(("db1", snap2, 100 + i, "relation", "AccessExclusiveLock", f"c{(i + 1) % 3}", "ledger", False))
    locks = spark.createDataFrame(
        rows,
        "instance string, snapshot_ts timestamp, pid int, locktype string, mode string, relation string, "
        "database string, granted boolean",
    )
    got = {(r["snapshot_ts"].day, r["pid"]): (r["blockers_reachable"], r["in_cycle"]) for r in blocking_chain_depth(locks).collect()}
    assert got[(1, 1)] == (69, False) and got[(1, 69)] == (1, False) and (1, 70) not in got
    assert got[(2, 100)] == (2, True)


def test_empty_inputs(spark):
    work = _work(spark)
    empty_keys = spark.createDataFrame([], "id long")
    assert global_rank(empty_keys, ["id"]).count() == 0
    assert range_batches(empty_keys, "id", F.lit(True), 10).count() == 0
    # Nothing expired: the generated plan holds one no-op batch and deletes nothing.
    fresh = _audit_rows(spark).where(F.col("created_at") >= F.lit(dt.datetime(2026, 4, 7, tzinfo=UTC)))
    table = _monthly(spark, fresh, work)
    run = run_retention(table, "created_at", "audit_record_id", instant("2026-04-07 00:00:00"), 5, 0.0, work,
                        noop_when_empty=True)
    report = run.report(spark).collect()
    assert [(r["batch_no"], r["keys"], r["rows_changed"], r["last_key"]) for r in report] == [(1, 0, 0, None)]
    assert _same(table.data().select(*fresh.columns), fresh)


def test_sample_of_changes_is_stable_and_only_changed(spark, medium_dir):
    from bulkops.operators.checks import sample_changes

    before = load(spark, medium_dir, "transaction_log").dropDuplicates(["id"])
    after = ops.fill_missing(before, PAIRS)
    first = sample_changes(before, after, "id", PAIRS, per_mille=100)
    second = sample_changes(before, after, "id", PAIRS, per_mille=100)
    assert _same(first, second) and first.count() > 0
    assert first.where(F.col("created_ts_before").isNotNull() & ~F.col("created_ts_before").eqNullSafe(F.col("created_ts_after"))).count() == 0
    changed = after.join(before.where(ops.changes_row(PAIRS)).select("id"), "id", "left_semi").count()
    assert first.count() < changed


def test_validate_retention_finds_wrong_deletes(spark):
    from bulkops.operators.checks import validate_retention

    before = _audit_rows(spark)
    cutoff = instant("2026-04-07 00:00:00")
    # Seeded faults: a fresh row deleted, an expired row kept, a row that was never there.
    after = (
        before.where(~F.col("audit_record_id").isin(1, 3, 6))
        .unionByName(before.where(F.col("audit_record_id") == 1))
        .unionByName(before.where(F.col("audit_record_id") == 6).withColumn("audit_record_id", F.lit(99).cast("long")))
    )
    got = {r["category"]: r["rows"] for r in validate_retention(before, after, "created_at", cutoff).collect()}
    assert got == {"kept": 2, "deleted_expired": 2, "deleted_unexpired": 1, "kept_expired": 3, "inserted": 1}


def test_only_folders_inside_the_table_are_removed(spark):
    work = os.path.join(shared_dir(spark), "bulkops-tests", uuid.uuid4().hex)
    made = [os.path.join(work, d) for d in ("table/old", "table/keep", "table-other/old")]
    for path in made:
        spark.range(1).write.parquet(path)
    asked = ["file:" + made[0], os.path.join(work, "table/../table-other/old"), made[2], os.path.join(work, "table")]
    assert remove_dirs(spark, asked, os.path.join(work, "table")) == asked[:1]
    assert [exists(spark, p) for p in made] == [False, True, True]

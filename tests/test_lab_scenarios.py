"""End-to-end scenarios on the generated lab tables, with their known counts."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from bulkops.functions import instant
from bulkops.jobs.backfill import run_backfill
from bulkops.jobs.retention import run_retention
from bulkops.jobs.table import MaintainedTable
from bulkops.operators.backfill import fill_missing
from bulkops.operators.checks import floor_div
from bulkops.operators.reports import backfill_stats, retention_stats
from bulkops.plans.ranges import batch_manifest, dry_run_range
from bulkops.plans.ranks import count_batches, month_of, retention_batches
from bulkops.session import shared_dir
from bulkops.sources.lab import LAB_CUTOFF, make_backfill_table, make_retention_table

PAIRS = (("created_at", "created_ts"), ("processed_at", "processed_ts"))
WIDTH = 10_000


def _work(spark):
    return os.path.join(shared_dir(spark), "bulkops-tests", uuid.uuid4().hex)


def _keyed(spark, df, work, name="lab_log"):
    return MaintainedTable.create(
        spark, df, f"{name}_{uuid.uuid4().hex[:8]}", os.path.join(work, name), "key_range",
        floor_div(F.col("id"), WIDTH), ["id"],
    )


def _monthly(spark, df, work):
    return MaintainedTable.create(
        spark, df, f"lab_audit_{uuid.uuid4().hex[:8]}", os.path.join(work, "audit"), "month",
        month_of("created_at"), ["created_at", "audit_record_id"],
    )


def test_default_backfill_table_counts(spark):
    df = make_backfill_table(spark)
    stats = backfill_stats(df, PAIRS).first()
    assert stats["total_rows"] == 50_000
    assert stats["backfillable_remaining"] == 31_889
    assert stats["created_source_null_rows"] == 2_941
    assert stats["processed_source_null_rows"] == 2_631


def test_custom_sizes(spark):
    stats = backfill_stats(make_backfill_table(spark, 12_345), PAIRS).first()
    assert (stats["total_rows"], stats["backfillable_remaining"]) == (12_345, 7_874)
    assert (stats["created_source_null_rows"], stats["processed_source_null_rows"]) == (726, 649)
    audit = retention_stats(make_retention_table(spark, 6_789, 2_345), "created_at", instant(LAB_CUTOFF)).first()
    assert (audit["total_rows"], audit["old_rows"]) == (6_789, 2_345)


@pytest.mark.parametrize(
    "size,batches,first,last",
    [(5000, 10, (2, 5001, 3190), (45002, 50000, 3189)), (4000, 13, (2, 4001, 2552), (48002, 50000, 1275)),
     (3500, 15, (2, 3501, 2234), (49002, 50000, 638))],
)
def test_manifest_shape(spark, size, batches, first, last):
    rows = batch_manifest(make_backfill_table(spark), "id", PAIRS, size).orderBy("batch_no").collect()
    assert len(rows) == batches
    assert (rows[0]["from_id"], rows[0]["to_id"], rows[0]["expected_rows"]) == first
    assert (rows[-1]["from_id"], rows[-1]["to_id"], rows[-1]["expected_rows"]) == last
    assert "BETWEEN" in rows[0]["predicate"]


def test_dry_run_changes_nothing(spark):
    df = make_backfill_table(spark)
    counts, plan = dry_run_range(df, "id", 1, 5000, PAIRS)
    assert counts == {"rows_scanned": 5000, "rows_pending": 3189, "rows_changed": 3189, "rows_filtered": 1811}
    assert "PushedFilters" in plan or "Range" in plan


def test_generated_update_then_nothing_pending(spark):
    work = _work(spark)
    table = _keyed(spark, make_backfill_table(spark), work)
    run = run_backfill(table, "id", PAIRS, 4000, 0.0, work, WIDTH)
    assert run.applied == 13
    stats = run.stats(spark).first()
    assert stats["backfillable_remaining"] == 0
    assert (stats["created_source_null_rows"], stats["processed_source_null_rows"]) == (2_941, 2_631)
    expected = fill_missing(make_backfill_table(spark), PAIRS)
    assert table.data().exceptAll(expected).count() == 0 and expected.exceptAll(table.data()).count() == 0


def test_converted_values_are_exact(spark):
    df = fill_missing(make_backfill_table(spark, 100), PAIRS)
    bad = df.where(
        F.col("created_at").isNotNull() & (F.unix_micros("created_ts") != F.col("created_at"))
    ).count()
    assert bad == 0


@pytest.mark.parametrize("size,batches,last_rows", [(2500, 5, 2000), (3000, 4, 3000), (5000, 3, 2000)])
def test_retention_batches_shape(spark, size, batches, last_rows):
    rows = retention_batches(make_retention_table(spark), "created_at", "audit_record_id", instant(LAB_CUTOFF), size)
    got = rows.orderBy("batch_no").collect()
    assert len(got) == batches and got[-1]["rows"] == last_rows


def test_procedure_delete_keeps_fresh_rows(spark):
    work = _work(spark)
    table = _monthly(spark, make_retention_table(spark), work)
    run = run_retention(table, "created_at", "audit_record_id", instant(LAB_CUTOFF), 2500, 0.0, work)
    assert run.applied == 5
    stats = run.stats(spark).first()
    assert (stats["total_rows"], stats["old_rows"]) == (18_000, 0)
    # The wholly expired month was dropped, not rewritten to an empty directory.
    assert "2026-03" not in table.partition_values()


def test_generated_delete_script_batches(spark):
    df = make_retention_table(spark)
    got = count_batches(df, "created_at", instant(LAB_CUTOFF), 4000).collect()
    assert [(r["batch_no"], r["offset_no"]) for r in got] == [(1, 0), (2, 4000), (3, 8000)]
    empty = count_batches(df.limit(0), "created_at", instant(LAB_CUTOFF), 4000).collect()
    assert [(r["batch_no"], r["offset_no"]) for r in empty] == [(1, 0)]


def test_reports_read_the_jobs_own_logs(spark):
    from bulkops.jobs.runlog import RunLog
    from bulkops.operators.reports import batch_progress, run_summary

    work = _work(spark)
    table = _keyed(spark, make_backfill_table(spark, 12_345), work)
    run_backfill(table, "id", PAIRS, 4000, 0.0, work, WIDTH, run_id="first", last_batch_no=2)
    run_backfill(table, "id", PAIRS, 4000, 0.0, work, WIDTH, run_id="second")
    logs = RunLog(spark, os.path.join(work, "logs")).read()
    summary = {r["run_id"]: r for r in run_summary(logs).collect()}
    assert summary["first"]["batches"] == 2 and summary["first"]["last_status"] == "ok"
    assert summary["first"]["rows_changed"] + summary["second"]["rows_changed"] == 7_874
    last = batch_progress(logs).where("run_id = 'second'").orderBy(F.col("batch_no").desc()).first()
    assert last["running_changed"] == summary["second"]["rows_changed"]

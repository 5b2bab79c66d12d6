"""Each ledger task against the SQL statement of its result, on the small tables and on the odd ones
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from bulkops.ledger import backfill, monitoring, queue, retention, retention_runs, runs, shared_tables
from tests.compare import assert_same, duck

CASES = {
    "scan_range": (backfill.scan_range, backfill.SCAN_RANGE_SQL),
    "pending_rows": (backfill.pending_rows, backfill.PENDING_ROWS_SQL),
    "source_instants": (backfill.source_instants, backfill.EPOCH_TO_TIMESTAMP_SQL),
    "target_epochs": (backfill.target_epochs, backfill.TIMESTAMP_TO_EPOCH_SQL),
    "fill_missing": (backfill.fill_missing, backfill.FILL_MISSING_SQL),
    "update_range": (backfill.update_range, backfill.UPDATE_RANGE_SQL),
    "update_by_keys": (backfill.update_by_keys, backfill.UPDATE_BY_KEYS_SQL),
    "key_bounds": (backfill.key_bounds, backfill.KEY_BOUNDS_SQL),
    "range_batches": (backfill.range_batches, backfill.RANGE_BATCHES_SQL),
    "backfill_stats": (backfill.backfill_stats, backfill.BACKFILL_STATS_SQL),
    "backfill_dry_run_batch": (backfill.backfill_dry_run_batch, backfill.BACKFILL_DRY_RUN_BATCH_SQL),
    "check_epoch_units": (backfill.check_epoch_units, backfill.CHECK_EPOCH_UNITS_SQL),
    "key_distribution": (backfill.key_distribution, backfill.KEY_DISTRIBUTION_SQL),
    "pending_by_account": (backfill.pending_by_account, backfill.PENDING_BY_ACCOUNT_SQL),
    "rank_batches": (backfill.rank_batches, backfill.RANK_BATCHES_SQL),
    "key_violations": (backfill.key_violations, backfill.KEY_VIOLATIONS_SQL),
    "column_statistics": (backfill.column_statistics, backfill.COLUMN_STATISTICS_SQL),
    "split_expired": (retention.split_expired, retention.SPLIT_EXPIRED_SQL),
    "check_delete_predicates": (retention.check_delete_predicates, retention.CHECK_DELETE_PREDICATES_SQL),
    "oldest_expired": (retention.oldest_expired, retention.OLDEST_EXPIRED_SQL),
    "delete_by_keys": (retention.delete_by_keys, retention.DELETE_BY_KEYS_SQL),
    "retention_batches": (retention.retention_batches, retention.RETENTION_BATCHES_SQL),
    "count_batches": (retention.count_batches, retention.COUNT_BATCHES_SQL),
    "retention_stats": (retention.retention_stats, retention.RETENTION_STATS_SQL),
    "retention_dry_run_batch": (retention.retention_dry_run_batch, retention.RETENTION_DRY_RUN_BATCH_SQL),
    "enqueue": (queue.enqueue, queue.ENQUEUE_SQL),
    "claim_keys": (queue.claim_keys, queue.CLAIM_KEYS_SQL),
    "mark_done": (queue.mark_done, queue.MARK_DONE_SQL),
    "cascade_delete": (queue.cascade_delete, queue.CASCADE_DELETE_SQL),
    "queue_stats": (queue.queue_stats, queue.QUEUE_STATS_SQL),
    "stage_keys": (queue.stage_keys, queue.STAGE_KEYS_SQL),
    "queue_constraint_violations": (queue.queue_constraint_violations, queue.QUEUE_CONSTRAINT_VIOLATIONS_SQL),
    "queue_batch_plan": (queue.queue_batch_plan, queue.QUEUE_BATCH_PLAN_SQL),
    "active_sessions": (monitoring.active_sessions, monitoring.ACTIVE_SESSIONS_SQL),
    "lock_report": (monitoring.lock_report, monitoring.LOCK_REPORT_SQL),
    "relation_locks_in_database": (monitoring.relation_locks_in_database, monitoring.RELATION_LOCKS_IN_DATABASE_SQL),
    "monitor_snapshot_summary": (monitoring.monitor_snapshot_summary, monitoring.MONITOR_SNAPSHOT_SUMMARY_SQL),
    "blocking_pairs": (monitoring.blocking_pairs, monitoring.BLOCKING_PAIRS_SQL),
    "blocking_chain_depth": (monitoring.blocking_chain_depth, monitoring.BLOCKING_CHAIN_DEPTH_SQL),
    "maintenance_lock_impact": (monitoring.maintenance_lock_impact, monitoring.MAINTENANCE_LOCK_IMPACT_SQL),
    "lock_wait_episodes": (monitoring.lock_wait_episodes, monitoring.LOCK_WAIT_EPISODES_SQL),
    "stale_holds": (monitoring.stale_holds, monitoring.STALE_HOLDS_SQL),
    "batch_progress": (runs.batch_progress, runs.BATCH_PROGRESS_SQL),
    "run_summary": (runs.run_summary, runs.RUN_SUMMARY_SQL),
    "replaced_paths_cleanup": (runs.replaced_paths_cleanup, runs.REPLACED_PATHS_CLEANUP_SQL),
    "orders_retention_batches": (shared_tables.orders_retention_batches, shared_tables.ORDERS_RETENTION_BATCHES_SQL),
    "lineitem_cascade_after_retention": (
        shared_tables.lineitem_cascade_after_retention,
        shared_tables.LINEITEM_CASCADE_AFTER_RETENTION_SQL,
    ),
    "lineitem_key_check": (shared_tables.lineitem_key_check, shared_tables.LINEITEM_KEY_CHECK_SQL),
    "run_throughput": (runs.run_throughput, runs.RUN_THROUGHPUT_SQL),
    "queue_age": (queue.queue_age, queue.QUEUE_AGE_SQL),
    "retention_partition_plan": (retention.retention_partition_plan, retention_runs.RETENTION_PARTITION_DROP_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_task_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    fn, sql = CASES[name]
    assert_same(fn(spark, data_dir), duck(data_dir), sql)

"""Declared schemas of the maintained tables and their exports.

Nothing is inferred: a file whose columns or types differ from these is rejected by
:func:`bulkops.sources.readers.read_declared`.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _TS, _B = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRANSACTION_LOG = _schema(
    ("id", _L), ("account_id", _L), ("created_at", _L), ("processed_at", _L),
    ("created_ts", _TS), ("processed_ts", _TS), ("payload", _S),
)
AUDIT_RECORD = _schema(
    ("audit_record_id", _L), ("created_at", _TS), ("actor", _S), ("action", _S), ("payload", _S),
)
WORK_QUEUE = _schema(
    ("id", _L), ("status", _S), ("attempts", _I), ("created_at", _TS), ("updated_at", _TS),
)
KEY_ARRIVALS = _schema(
    ("arrival_id", _L), ("key_id", _L), ("arrived_at", _TS), ("file_name", _S),
)
HELD_KEYS = _schema(
    ("hold_id", _L), ("table_name", _S), ("key_id", _L), ("holder", _S),
    ("held_since", _TS), ("released_at", _TS),
)
SESSION_SNAPSHOT = _schema(
    ("instance", _S), ("snapshot_ts", _TS), ("pid", _I), ("datname", _S), ("usename", _S),
    ("application_name", _S), ("client_addr", _S), ("wait_event_type", _S), ("wait_event", _S),
    ("state", _S), ("query", _S), ("query_start", _TS),
)
LOCK_SNAPSHOT = _schema(
    ("instance", _S), ("snapshot_ts", _TS), ("pid", _I), ("locktype", _S), ("mode", _S),
    ("relation", _S), ("database", _S), ("granted", _B),
)
BATCH_RUN_LOG = _schema(
    ("run_id", _S), ("operation", _S), ("status", _S), ("batch_no", _L), ("rows_claimed", _L),
    ("rows_changed", _L), ("started_at", _TS), ("finished_at", _TS),
    ("replaced_paths", T.ArrayType(_S, True)),
)
BATCH_PLAN = _schema(
    ("run_id", _S), ("batch_no", _L), ("from_id", _L), ("to_id", _L), ("last_time", _TS),
    ("last_key", _L), ("expected_rows", _L), ("predicate", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "transaction_log": TRANSACTION_LOG,
    "audit_record": AUDIT_RECORD,
    "transaction_update_queue": WORK_QUEUE,
    "key_arrivals": KEY_ARRIVALS,
    "held_keys": HELD_KEYS,
    "session_snapshot": SESSION_SNAPSHOT,
    "lock_snapshot": LOCK_SNAPSHOT,
    "batch_run_log": BATCH_RUN_LOG,
    "batch_plan": BATCH_PLAN,
}

# The timestamp pairs a backfill fills: (epoch-microsecond source, timestamp target).
BACKFILL_PAIRS = (("created_at", "created_ts"), ("processed_at", "processed_ts"))

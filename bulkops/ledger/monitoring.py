"""Monitoring tasks over session, lock and hold snapshots of the ledger database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bulkops.ledger.common import DATABASE, MAINTAINED_RELATIONS, NOW, load, now
from bulkops.operators import monitoring as ops

NOW_SQL = f"TIMESTAMPTZ '{NOW}+00'"


def active_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-idle sessions of the ledger database with age and the first 160 characters of the query."""
    return ops.active_sessions(load(spark, data_dir, "session_snapshot"), DATABASE)


ACTIVE_SESSIONS_SQL = f"""
SELECT instance, snapshot_ts, pid, usename, application_name, client_addr,
  epoch_us(snapshot_ts) - epoch_us(query_start) AS duration_us, wait_event_type, wait_event, state,
  substring(query, 1, 160) AS query_head
FROM (SELECT DISTINCT * FROM session_snapshot)
WHERE datname = '{DATABASE}' AND state IS NOT NULL AND state <> 'idle'
"""


def _locks_sql(where: str, with_locktype: bool) -> str:
    lt = "l.locktype, " if with_locktype else ""
    return f"""
SELECT l.instance, l.snapshot_ts, l.pid, s.application_name,
  epoch_us(l.snapshot_ts) - epoch_us(s.query_start) AS duration_us, s.wait_event_type, s.wait_event,
  {lt}l.mode, l.granted, l.relation, substring(s.query, 1, 120) AS query_head
FROM (SELECT DISTINCT * FROM lock_snapshot) l
JOIN (SELECT DISTINCT * FROM session_snapshot) s
  ON l.instance = s.instance AND l.snapshot_ts = s.snapshot_ts AND l.pid = s.pid
WHERE {where}
"""


def lock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locks on the two maintained tables with their sessions, waiters first."""
    return ops.lock_report(load(spark, data_dir, "lock_snapshot"), load(spark, data_dir, "session_snapshot"), MAINTAINED_RELATIONS)


LOCK_REPORT_SQL = _locks_sql("l.relation IN ('ledger.transaction_log', 'ledger.audit_record')", True)


def relation_locks_in_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every relation lock of the ledger database with its session, waiters first."""
    return ops.relation_locks_in_database(
        load(spark, data_dir, "lock_snapshot"), load(spark, data_dir, "session_snapshot"), DATABASE
    )


RELATION_LOCKS_IN_DATABASE_SQL = _locks_sql(f"l.database = '{DATABASE}' AND l.relation IS NOT NULL", False)


def monitor_snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per instance snapshot: sessions, non-idle, lock waits, ungranted locks, oldest query."""
    return ops.snapshot_summary(load(spark, data_dir, "session_snapshot"), load(spark, data_dir, "lock_snapshot"))


MONITOR_SNAPSHOT_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT * FROM session_snapshot), l AS (SELECT DISTINCT * FROM lock_snapshot),
g AS (SELECT instance, snapshot_ts, count(*) AS n FROM l WHERE NOT granted GROUP BY ALL)
SELECT s.instance, s.snapshot_ts, count(*)::BIGINT AS sessions,
  count(*) FILTER (WHERE state IS NOT NULL AND state <> 'idle')::BIGINT AS non_idle,
  count(*) FILTER (WHERE wait_event_type = 'Lock')::BIGINT AS waiting_on_lock,
  coalesce(any_value(g.n), 0)::BIGINT AS ungranted_locks,
  max(epoch_us(s.snapshot_ts) - epoch_us(query_start)) FILTER (WHERE state IS NOT NULL AND state <> 'idle') AS oldest_query_us
FROM s LEFT JOIN g ON s.instance = g.instance AND s.snapshot_ts = g.snapshot_ts
GROUP BY s.instance, s.snapshot_ts
"""


def blocking_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each waiting session paired with the sessions holding a lock on the same relation."""
    return ops.blocking_pairs(load(spark, data_dir, "lock_snapshot"))


BLOCKING_PAIRS_SQL = """
SELECT DISTINCT w.instance, w.snapshot_ts, w.pid AS waiting_pid, h.pid AS holding_pid, w.relation
FROM lock_snapshot w JOIN lock_snapshot h
  ON w.instance = h.instance AND w.snapshot_ts = h.snapshot_ts AND w.relation = h.relation
WHERE NOT w.granted AND h.granted AND w.pid <> h.pid
"""


def blocking_chain_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per waiting session: sessions reachable along wait-for edges, and whether it is in a cycle."""
    return ops.blocking_chain_depth(load(spark, data_dir, "lock_snapshot"))


BLOCKING_CHAIN_DEPTH_SQL = f"""
WITH RECURSIVE e AS ({BLOCKING_PAIRS_SQL}),
edges AS (SELECT DISTINCT instance, snapshot_ts, waiting_pid AS src, holding_pid AS dst FROM e),
reach(instance, snapshot_ts, src, dst) AS (
  SELECT * FROM edges
  UNION
  SELECT r.instance, r.snapshot_ts, r.src, e2.dst FROM reach r
  JOIN edges e2 ON r.instance = e2.instance AND r.snapshot_ts = e2.snapshot_ts AND r.dst = e2.src
)
SELECT instance, snapshot_ts, src AS pid, count(DISTINCT dst) FILTER (WHERE dst <> src)::BIGINT AS blockers_reachable,
  bool_or(dst = src) AS in_cycle
FROM reach GROUP BY ALL
"""


def stale_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open holds older than a day at the fixed clock, with their age."""
    return ops.stale_holds(load(spark, data_dir, "held_keys"), now())


STALE_HOLDS_SQL = f"""
SELECT hold_id, lower(trim(table_name)) AS table_name, key_id, holder,
  epoch_us({NOW_SQL}) - epoch_us(held_since) AS held_for_us
FROM held_keys WHERE released_at IS NULL AND held_since < {NOW_SQL} - INTERVAL 24 HOUR
"""


MAINTENANCE_APPLICATION = "batch-runner"


def maintenance_lock_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications that wait behind locks of the maintenance job, by instance and relation."""
    return ops.lock_impact(load(spark, data_dir, "lock_snapshot"), load(spark, data_dir, "session_snapshot"), MAINTENANCE_APPLICATION)


MAINTENANCE_LOCK_IMPACT_SQL = f"""
WITH m AS (SELECT l.*, s.application_name, s.query_start FROM lock_snapshot l
  JOIN session_snapshot s USING (instance, snapshot_ts, pid) WHERE relation IS NOT NULL),
w AS (SELECT * FROM m WHERE application_name <> '{MAINTENANCE_APPLICATION}' AND NOT granted AND EXISTS (
  SELECT 1 FROM m h WHERE h.application_name = '{MAINTENANCE_APPLICATION}' AND h.granted AND h.instance = m.instance
    AND h.snapshot_ts = m.snapshot_ts AND h.relation = m.relation AND h.pid <> m.pid))
SELECT instance, application_name, relation, count(DISTINCT (snapshot_ts, pid))::BIGINT AS waits,
  count(DISTINCT snapshot_ts)::BIGINT AS snapshots, max(epoch_us(snapshot_ts) - epoch_us(query_start)) AS max_query_us
FROM w GROUP BY ALL
"""


def lock_wait_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lasting or passing wait for a relation, from its first to its last snapshot."""
    return ops.lock_wait_episodes(load(spark, data_dir, "lock_snapshot"), load(spark, data_dir, "session_snapshot"))


LOCK_WAIT_EPISODES_SQL = """
WITH t AS (SELECT instance, snapshot_ts, row_number() OVER w AS no, lead(snapshot_ts) OVER w AS next_ts
  FROM (SELECT instance, snapshot_ts FROM lock_snapshot UNION SELECT instance, snapshot_ts FROM session_snapshot)
  WINDOW w AS (PARTITION BY instance ORDER BY snapshot_ts)),
l AS (SELECT DISTINCT instance, database, relation, snapshot_ts, pid, no, next_ts FROM lock_snapshot JOIN t USING (instance, snapshot_ts)
  WHERE relation IS NOT NULL AND NOT granted),
g AS (SELECT *, no - dense_rank() OVER (PARTITION BY instance, database, relation ORDER BY no) AS run,
  count(*) OVER (PARTITION BY instance, database, relation, no) AS waiting FROM l)
SELECT instance, database, relation, min(snapshot_ts) AS started_at, max(snapshot_ts) AS last_seen_at,
  nullif(max(coalesce(next_ts, 'infinity')), 'infinity') AS cleared_at, epoch_us(max(snapshot_ts)) - epoch_us(min(snapshot_ts)) AS length_us,
  count(DISTINCT no)::BIGINT AS snapshots, count(DISTINCT pid)::BIGINT AS waiters, max(waiting)::BIGINT AS peak_waiters
FROM g GROUP BY instance, database, relation, run
"""

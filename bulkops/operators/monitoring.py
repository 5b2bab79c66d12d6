"""Reports over exported monitoring snapshots: sessions, locks, waits and holds.

Snapshots come from many instances sampled over time, so every join is on
``(instance, snapshot_ts, pid)`` and ages are measured from ``snapshot_ts`` rather than
from the clock of the machine running the report.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bulkops.functions import head_text, micros_between
from bulkops.session import shared_dir

SNAP = ["instance", "snapshot_ts"]
SESSION_KEY = ["instance", "snapshot_ts", "pid"]


def non_idle(state: Column) -> Column:
    """State present and not exactly ``idle`` (so ``Active`` and ``idle in transaction`` count)."""
    return F.coalesce(state.isNotNull() & (state != F.lit("idle")), F.lit(False))


def active_sessions(sessions: DataFrame, database: str, head: int = 160) -> DataFrame:
    """Non-idle sessions of one database with their age and the head of their query."""
    s = sessions.dropDuplicates()
    return (
        s.where((F.col("datname") == database) & non_idle(F.col("state")))
        .select(
            "instance", "snapshot_ts", "pid", "usename", "application_name", "client_addr",
            micros_between("snapshot_ts", "query_start").alias("duration_us"),
            "wait_event_type", "wait_event", "state",
            head_text("query", head).alias("query_head"),
            "query_start",
        )
        .orderBy("instance", "snapshot_ts", F.col("query_start").asc_nulls_last(), "pid")
        .drop("query_start")
    )


def _locks_with_sessions(locks: DataFrame, sessions: DataFrame, lock_filter: Column, head: int) -> DataFrame:
    l = locks.dropDuplicates().where(lock_filter)
    s = sessions.dropDuplicates().select(
        *SESSION_KEY, "application_name", "wait_event_type", "wait_event", "query", "query_start"
    )
    return l.join(s, SESSION_KEY).select(
        "instance", "snapshot_ts", "pid", "application_name",
        micros_between("snapshot_ts", "query_start").alias("duration_us"),
        "wait_event_type", "wait_event", "locktype", "mode", "granted", "relation",
        head_text("query", head).alias("query_head"),
        "query_start",
    )


def lock_report(locks: DataFrame, sessions: DataFrame, relations: Sequence[str], head: int = 120) -> DataFrame:
    """Locks on the named relations with their sessions, waiters first, oldest query first."""
    out = _locks_with_sessions(locks, sessions, F.col("relation").isin(list(relations)), head)
    return out.orderBy("granted", F.col("query_start").asc_nulls_last(), "instance", "snapshot_ts", "pid").drop("query_start")


def relation_locks_in_database(locks: DataFrame, sessions: DataFrame, database: str, head: int = 120) -> DataFrame:
    """Every relation lock of one database with its session, waiters first."""
    out = _locks_with_sessions(
        locks, sessions, (F.col("database") == database) & F.col("relation").isNotNull(), head
    ).drop("locktype")
    return out.orderBy("granted", F.col("query_start").asc_nulls_last(), "relation", "instance", "snapshot_ts", "pid").drop(
        "query_start"
    )


def snapshot_summary(sessions: DataFrame, locks: DataFrame) -> DataFrame:
    """One row per instance snapshot: sessions, non-idle, waiting on a lock, ungranted locks
    and the age of the oldest non-idle query."""
    s = sessions.dropDuplicates()
    age = micros_between("snapshot_ts", "query_start")
    per = s.groupBy(*SNAP).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(non_idle(F.col("state"))).cast("long").alias("non_idle"),
        F.count_if(F.coalesce(F.col("wait_event_type") == "Lock", F.lit(False))).cast("long").alias("waiting_on_lock"),
        F.max(F.when(non_idle(F.col("state")), age)).alias("oldest_query_us"),
    )
    ungranted = (
        locks.dropDuplicates()
        .where(~F.col("granted"))
        .groupBy(*SNAP)
        .agg(F.count(F.lit(1)).alias("ungranted_locks"))
    )
    return per.join(ungranted, SNAP, "left").select(
        *SNAP, "sessions", "non_idle", "waiting_on_lock",
        F.coalesce(F.col("ungranted_locks"), F.lit(0)).cast("long").alias("ungranted_locks"),
        "oldest_query_us",
    )


def wait_edges(locks: DataFrame) -> DataFrame:
    """Wait-for edges per snapshot: a session with an ungranted relation lock waits for each
    other session holding a granted lock on the same relation.

    Waiters and holders are reduced to distinct ``(snapshot, relation, pid)`` first, so
    repeated lock rows do not multiply the pairs.
    """
    base = locks.where(F.col("relation").isNotNull()).select(*SNAP, "relation", "pid", "granted")
    waiters = base.where(~F.col("granted")).select(*SNAP, "relation", F.col("pid").alias("waiting_pid")).distinct()
    holders = base.where(F.col("granted")).select(*SNAP, "relation", F.col("pid").alias("holding_pid")).distinct()
    return (
        waiters.join(holders, [*SNAP, "relation"])
        .where(F.col("waiting_pid") != F.col("holding_pid"))
        .select(*SNAP, "waiting_pid", "holding_pid", "relation")
    )


def blocking_pairs(locks: DataFrame) -> DataFrame:
    """Distinct (snapshot, waiting pid, holding pid, relation) rows."""
    return wait_edges(locks).distinct()


def blocking_chain_depth(locks: DataFrame, work_path: str | None = None) -> DataFrame:
    """For each waiting pid of each snapshot: how many other pids it reaches along wait-for
    edges, and whether it reaches itself (a cycle).

    Reachable pairs are extended by path doubling: each round joins the pairs found so
    far with themselves on ``(snapshot, pid)``, so the covered path length doubles and a
    chain of length ``d`` needs about ``log2(d)`` rounds. Each round's pairs are written
    to the shared folder, cutting the lineage, and the loop stops when a round adds
    nothing, which it must: there are finitely many pairs.
    """
    spark = locks.sparkSession
    root = work_path or os.path.join(shared_dir(spark), "bulkops", "reach", uuid.uuid4().hex)
    edges = (
        wait_edges(locks)
        .select(*SNAP, F.col("waiting_pid").alias("src"), F.col("holding_pid").alias("dst"))
        .distinct()
    )
    path = os.path.join(root, "round=0")
    edges.write.parquet(path)
    reach = spark.read.parquet(path)
    rnd = 0
    while True:
        longer = (
            reach.alias("a")
            .join(
                reach.alias("b"),
                (F.col("a.instance") == F.col("b.instance"))
                & (F.col("a.snapshot_ts") == F.col("b.snapshot_ts"))
                & (F.col("a.dst") == F.col("b.src")),
            )
            .select(F.col("a.instance"), F.col("a.snapshot_ts"), F.col("a.src"), F.col("b.dst"))
        )
        fresh = longer.distinct().join(reach, [*SNAP, "src", "dst"], "left_anti")
        rnd += 1
        new_path = os.path.join(root, f"round={rnd}")
        fresh.write.parquet(new_path)
        if spark.read.parquet(new_path).isEmpty():
            break
        merged_path = os.path.join(root, f"reach={rnd}")
        reach.unionByName(spark.read.parquet(new_path)).write.parquet(merged_path)
        reach = spark.read.parquet(merged_path)
    return reach.groupBy(*SNAP, F.col("src").alias("pid")).agg(
        F.count_distinct(F.when(F.col("dst") != F.col("src"), F.col("dst"))).cast("long").alias("blockers_reachable"),
        F.max(F.col("dst") == F.col("src")).alias("in_cycle"),
    )


def stale_holds(holds: DataFrame, now: Column, older_than_hours: int = 24) -> DataFrame:
    """Holds still open and older than the threshold, with their age in microseconds."""
    limit = F.timestamp_micros(F.unix_micros(now) - F.lit(older_than_hours * 3600 * 1_000_000))
    return holds.where(F.col("released_at").isNull() & (F.col("held_since") < limit)).select(
        "hold_id",
        F.lower(F.trim(F.col("table_name"))).alias("table_name"),
        "key_id",
        "holder",
        micros_between(now, F.col("held_since")).alias("held_for_us"),
    )


def lock_impact(locks: DataFrame, sessions: DataFrame, maintenance: str) -> DataFrame:
    """Which applications wait behind locks of the application ``maintenance``, per relation.

    A session is impacted when it waits for a lock on a relation on which, in the same snapshot, a
    maintenance session with another pid holds one. Whether another pid holds it is read from the
    smallest and largest holding pid, so waiters and holders are never paired.

    Columns: instance, application_name, relation, waits (distinct sessions and snapshots),
    snapshots, max_query_us (the longest running query among the impacted sessions).
    """
    place = [*SNAP, "relation"]
    sessions = sessions.groupBy(*SESSION_KEY, "application_name").agg(F.min("query_start").alias("query_start"))
    met = locks.where(F.col("relation").isNotNull()).select(*SESSION_KEY, "relation", "granted").distinct().join(sessions, SESSION_KEY)
    own = F.col("application_name") == maintenance
    holders = met.where(own & F.col("granted")).groupBy(*place).agg(F.min("pid").alias("low"), F.max("pid").alias("high"))
    waits = met.where(~own & ~F.col("granted")).join(holders, place).where("low <> pid or high <> pid")
    group = ["instance", "application_name", "relation"]
    per_snapshot = waits.groupBy(*group, "snapshot_ts").agg(
        F.count(F.lit(1)).alias("waits"), F.max(micros_between("snapshot_ts", "query_start")).alias("query_us")
    )
    return per_snapshot.groupBy(*group).agg(
        F.sum("waits").alias("waits"), F.count(F.lit(1)).alias("snapshots"), F.max("query_us").alias("max_query_us")
    )


def lock_wait_episodes(locks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Unbroken series of snapshots in which a relation is waited for, with start, end and length.

    The snapshots of an instance are numbered; an episode is a run of consecutive numbers. Locks
    without a relation are left out, a null database is a value like others, and repeated rows
    change nothing.
    """
    times = locks.select(*SNAP).union(sessions.select(*SNAP)).distinct()
    # One row per snapshot of an instance, however many sessions or locks it holds.
    in_order = Window.partitionBy("instance").orderBy("snapshot_ts")
    times = times.withColumns({"no": F.row_number().over(in_order), "next_ts": F.lead("snapshot_ts").over(in_order)})
    relation = ["instance", "database", "relation"]
    waited = locks.where(F.col("relation").isNotNull() & ~F.col("granted")).groupBy(*relation, "snapshot_ts").agg(F.collect_set("pid").alias("pids"))
    run = F.col("no") - F.row_number().over(Window.partitionBy(*relation).orderBy("no"))
    waiters = waited.join(times, SNAP).withColumn("run", run).select("*", F.size("pids").alias("waiting"), F.explode("pids").alias("pid"))
    per_pid = waiters.groupBy(*relation, "run", "pid").agg(
        F.min(F.struct("snapshot_ts", "no")).alias("first"), F.max(F.struct("snapshot_ts", "no", "next_ts")).alias("last"), F.max("waiting").alias("peak")
    )
    episodes = per_pid.groupBy(*relation, "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.count(F.lit(1)).alias("waiters"), F.max("peak").alias("peak")
    )
    return episodes.select(
        *relation,
        F.col("first.snapshot_ts").alias("started_at"),
        F.col("last.snapshot_ts").alias("last_seen_at"),
        F.col("last.next_ts").alias("cleared_at"),
        micros_between("last.snapshot_ts", "first.snapshot_ts").alias("length_us"),
        (F.col("last.no") - F.col("first.no") + 1).cast("long").alias("snapshots"),
        "waiters",
        F.col("peak").cast("long").alias("peak_waiters"),
    )

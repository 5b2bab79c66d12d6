"""Loading, health and compaction of the maintained ledger tables."""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkops.jobs.fs import bytes_under
from bulkops.jobs.keyed_layout import matches, store_by_key
from bulkops.jobs.maintenance import compact, remove_dirs
from bulkops.ledger import tables
from bulkops.ledger.common import load
from bulkops.operators.checks import column_statistics as column_stats
from bulkops.operators.checks import constraint_report
from bulkops.operators.enforcement import LOADED, with_outcomes
from bulkops.operators.reports import replaced_paths, table_health as health
from bulkops.jobs.table import register_external
from bulkops.session import table_name, workspace
from bulkops.sources.readers import export_path, read_declared
from bulkops.sources.schemas import TRANSACTION_LOG

COMPACT_TARGET_BYTES = 128 * 1024 * 1024


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three maintained exports with their declared schemas (a mismatch fails),
    count constraint violations, write them as partitioned tables with statistics, and
    return the violation report. Rows are written unchanged; nothing is dropped."""
    work = workspace(spark, "load")
    log = load(spark, data_dir, "transaction_log")
    audit = load(spark, data_dir, "audit_record")
    queue = load(spark, data_dir, "transaction_update_queue")
    report = (
        constraint_report(log, "transaction_log", "id", not_null=["payload"])
        .unionByName(constraint_report(audit, "audit_record", "audit_record_id", not_null=["created_at", "payload"]))
        .unionByName(
            constraint_report(
                queue,
                "transaction_update_queue",
                "id",
                not_null=["id", "status", "attempts", "created_at", "updated_at"],
                check=F.col("status").isin("pending", "done") & (F.col("attempts") >= 0),
                parent=log,
            )
        )
    )
    report_path = os.path.join(work, "violations")
    report.write.parquet(report_path)
    width = tables.key_width_for(log, "id", bytes_under(spark, export_path(data_dir, "transaction_log")))
    for maintained in (
        tables.key_range_table(spark, log, work, "transaction_log", width=width),
        tables.month_table(spark, audit, work, "audit_record"),
        tables.key_range_table(spark, queue, work, "transaction_update_queue", width=width),
    ):
        maintained.analyze()
    return spark.read.parquet(report_path)


LOAD_RAW_TABLES_SQL = """
WITH t AS (SELECT * FROM transaction_log), a AS (SELECT * FROM audit_record), q AS (SELECT * FROM transaction_update_queue)
SELECT 'transaction_log' AS table_name, 'duplicate_key' AS "check", coalesce(sum(n), 0)::BIGINT AS failing_rows
  FROM (SELECT count(*) AS n FROM t WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'transaction_log', 'null_key', count(*) FILTER (WHERE id IS NULL)::BIGINT FROM t
UNION ALL SELECT 'transaction_log', 'not_null', count(*) FILTER (WHERE payload IS NULL)::BIGINT FROM t
UNION ALL SELECT 'audit_record', 'duplicate_key', coalesce(sum(n), 0)::BIGINT
  FROM (SELECT count(*) AS n FROM a WHERE audit_record_id IS NOT NULL GROUP BY audit_record_id HAVING count(*) > 1)
UNION ALL SELECT 'audit_record', 'null_key', count(*) FILTER (WHERE audit_record_id IS NULL)::BIGINT FROM a
UNION ALL SELECT 'audit_record', 'not_null', count(*) FILTER (WHERE created_at IS NULL OR payload IS NULL)::BIGINT FROM a
UNION ALL SELECT 'transaction_update_queue', 'duplicate_key', coalesce(sum(n), 0)::BIGINT
  FROM (SELECT count(*) AS n FROM q WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'transaction_update_queue', 'null_key', count(*) FILTER (WHERE id IS NULL)::BIGINT FROM q
UNION ALL SELECT 'transaction_update_queue', 'not_null',
  count(*) FILTER (WHERE id IS NULL OR status IS NULL OR attempts IS NULL OR created_at IS NULL OR updated_at IS NULL)::BIGINT FROM q
UNION ALL SELECT 'transaction_update_queue', 'bad_check',
  count(*) FILTER (WHERE NOT coalesce(status IN ('pending', 'done') AND attempts >= 0, false))::BIGINT FROM q
UNION ALL SELECT 'transaction_update_queue', 'orphan', count(*)::BIGINT FROM q
  WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM t WHERE id IS NOT NULL)
"""


def table_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, files and bytes per partition of maintained copies of both tables."""
    work = workspace(spark, "health")
    log = tables.transaction_log(spark, data_dir, work)
    audit = tables.audit_record(spark, data_dir, work)
    return (
        health(log.read(), [log.partition_col])
        .select(F.lit("transaction_log").alias("table_name"), F.col(log.partition_col).cast("string").alias("partition"), "*")
        .drop(log.partition_col)
        .unionByName(
            health(audit.read(), [audit.partition_col])
            .select(F.lit("audit_record").alias("table_name"), F.col(audit.partition_col).alias("partition"), "*")
            .drop(audit.partition_col)
        )
    )


def compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the small files of a maintained transaction_log, refresh its statistics and,
    once row counts per partition are validated, remove the directories it replaced.

    Only directories this compaction replaced are removed. Directories that the run log
    names for complete runs come from the data, not from this job, so they are counted
    and left alone.
    """
    work = workspace(spark, "compact")
    table = tables.transaction_log(spark, data_dir, work)
    report, replaced = compact(table, COMPACT_TARGET_BYTES, os.path.join(table.root, "versions", "compact"))
    removed = remove_dirs(spark, replaced, table.root)
    listed = replaced_paths(load(spark, data_dir, "batch_run_log")).count()
    return report.withColumns(
        {
            "removed_dirs": F.lit(len(removed)).cast("long"),
            "listed_dirs_not_removed": F.lit(listed).cast("long"),
        }
    ).withColumn("partition", F.col("partition").cast("string"))


def column_statistics_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact per-column statistics of transaction_log, stored with the table.

    The export is registered in the catalog as an external table (no copy), its catalog
    statistics are refreshed with ``ANALYZE TABLE`` for the optimizer, and the exact
    report (nulls, distinct values, min, max, longest string) is written to the shared
    folder and registered beside it as ``<table>_column_statistics``.
    """
    name = table_name("transaction_log")
    register_external(spark, export_path(data_dir, "transaction_log"), TRANSACTION_LOG, name)
    read_declared(spark, export_path(data_dir, "transaction_log"), TRANSACTION_LOG)
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")
    stats_path = os.path.join(workspace(spark, "column-stats"), "column_statistics")
    column_stats(spark.table(name)).write.parquet(stats_path)
    spark.sql(f"CREATE TABLE {name}_column_statistics USING parquet LOCATION '{stats_path}'")
    return spark.table(f"{name}_column_statistics")


def load_enforced_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three exports so that keys, checks and references hold; count rows per outcome.

    Loaded rows become partitioned tables. Rejected rows are written unchanged beside them, under
    the reason for it. A queue entry needs a transaction_log row that was itself loaded.
    """
    work = workspace(spark, "load-enforced")

    def judged(name: str, *rules, **kw) -> DataFrame:
        path = os.path.join(work, "judged", name)
        with_outcomes(load(spark, data_dir, name), *rules, **kw).write.partitionBy("outcome").parquet(path)
        return spark.read.parquet(path)

    log = judged("transaction_log", "id", ["id", "payload"])
    loaded = F.col("outcome") == LOADED
    queue_columns = ["id", "status", "attempts", "created_at", "updated_at"]
    found = {
        "transaction_log": log,
        "audit_record": judged("audit_record", "audit_record_id", ["audit_record_id", "created_at", "payload"]),
        "transaction_update_queue": judged(
            "transaction_update_queue", "id", queue_columns, bad_status=~F.col("status").isin("pending", "done"), parent=log.where(loaded)
        ),
    }
    width = tables.key_width_for(log, "id", bytes_under(spark, export_path(data_dir, "transaction_log")))
    for name, rows in found.items():
        kept = rows.where(loaded).drop("outcome")
        if name == "audit_record":
            tables.month_table(spark, kept, work, name).analyze()
        else:
            tables.key_range_table(spark, kept, work, name, width=width).analyze()
        rows.where(~loaded).write.partitionBy("outcome").parquet(os.path.join(work, "quarantine", name))
    counts = [rows.groupBy(F.lit(name).alias("table_name"), "outcome").agg(F.count(F.lit(1)).alias("rows")) for name, rows in found.items()]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def _outcomes_sql(table: str, key: str, null: str, bad_status: str = "false", orphan: str = "false") -> str:
    return f"""
SELECT '{table}' AS table_name, CASE WHEN copy > 1 THEN 'repeat' WHEN {null} THEN 'null' WHEN {bad_status} THEN 'bad_status'
  WHEN versions > 1 THEN 'conflict' WHEN {orphan} THEN 'orphan' ELSE 'loaded' END AS outcome, {key} AS key
FROM (SELECT *, count(*) FILTER (WHERE copy = 1) OVER (PARTITION BY {key}) AS versions
      FROM (SELECT *, row_number() OVER (PARTITION BY t) AS copy FROM {table} t))"""


LOAD_ENFORCED_TABLES_SQL = f"""
WITH l AS ({_outcomes_sql('transaction_log', 'id', 'id IS NULL OR payload IS NULL')}),
a AS ({_outcomes_sql('audit_record', 'audit_record_id', 'audit_record_id IS NULL OR created_at IS NULL OR payload IS NULL')}),
q AS ({_outcomes_sql(
    'transaction_update_queue', 'id', 'id IS NULL OR status IS NULL OR attempts IS NULL OR created_at IS NULL OR updated_at IS NULL',
    "status NOT IN ('pending', 'done')", "id NOT IN (SELECT key FROM l WHERE outcome = 'loaded')",
)})
SELECT table_name, outcome, count(*)::BIGINT AS rows FROM (FROM l UNION ALL FROM a UNION ALL FROM q) GROUP BY ALL
"""


#: Bytes of transaction_log per bucket of the keyed layout, and the least number of buckets.
BUCKET_BYTES = 256 * 1024 * 1024
LEAST_BUCKETS = 8


def keyed_layout_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store transaction_log, its queue and the arriving keys in buckets by key, and match them in place."""
    keys = {"transaction_log": "id", "transaction_update_queue": "id", "key_arrivals": "key_id"}
    buckets = max(LEAST_BUCKETS, math.ceil(bytes_under(spark, export_path(data_dir, "transaction_log")) / BUCKET_BYTES))
    names = store_by_key(spark, {name: (load(spark, data_dir, name), key) for name, key in keys.items()}, buckets, workspace(spark, "keyed-layout"))
    log = spark.table(names["transaction_log"])
    found = [
        matches(spark.table(names[name]), key, log, "id").select(F.lit(name).alias("table_name"), "rows", "keys", "matched_rows")
        for name, key in keys.items()
    ]
    return found[0].unionByName(found[1]).unionByName(found[2])


KEYED_LAYOUT_LOAD_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*)::BIGINT AS rows, count(DISTINCT {key})::BIGINT AS keys,
  count(*) FILTER (WHERE {key} IN (SELECT id FROM transaction_log))::BIGINT AS matched_rows FROM {name}"""
    for name, key in (("transaction_log", "id"), ("transaction_update_queue", "id"), ("key_arrivals", "key_id"))
)

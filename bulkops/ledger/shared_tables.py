"""Rehearsals of retention and key checks on the shared orders and lineitem tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkops.functions import expired, wall_time
from bulkops.operators import checks
from bulkops.operators.workqueue import cascade_delete
from bulkops.plans.ranking import global_rank
from bulkops.session import workspace
from bulkops.sources import read_export

ORDERS_CUTOFF = "1997-07-15 00:00:00"
ORDERS_BATCH = 5000


def orders_retention_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expired orders (date before the cutoff as wall time) in oldest-first batches of 5000."""
    orders = read_export(spark, data_dir, "orders")
    keys = orders.where(expired("o_orderdate", wall_time(ORDERS_CUTOFF))).select("o_orderkey", "o_orderdate")
    ranked = global_rank(keys, ["o_orderdate", "o_orderkey"])
    return (
        ranked.withColumn("batch_no", F.call_function("div", F.col("rank") - 1, F.lit(ORDERS_BATCH).cast("long")) + 1)
        .groupBy("batch_no")
        .agg(F.count(F.lit(1)).alias("keys"), F.max(F.struct("o_orderdate", "o_orderkey")).alias("_l"))
        .select("batch_no", "keys", F.col("_l.o_orderdate").alias("last_orderdate"), F.col("_l.o_orderkey").alias("last_orderkey"))
    )


ORDERS_RETENTION_BATCHES_SQL = f"""
WITH r AS (SELECT o_orderkey, o_orderdate, ((row_number() OVER (ORDER BY o_orderdate, o_orderkey) - 1) // {ORDERS_BATCH} + 1)::BIGINT AS batch_no
           FROM orders WHERE o_orderdate < TIMESTAMP '{ORDERS_CUTOFF}')
SELECT batch_no, count(*)::BIGINT AS keys, arg_max(o_orderdate, (o_orderdate, o_orderkey)) AS last_orderdate,
  arg_max(o_orderkey, (o_orderdate, o_orderkey)) AS last_orderkey
FROM r GROUP BY batch_no
"""


def lineitem_cascade_after_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete expired orders, cascade to their lineitems, and count what went and stayed.

    Both remaining tables are written to the shared folder; the counts are read from
    those written tables.
    """
    root = workspace(spark, "orders-cascade")
    orders = read_export(spark, data_dir, "orders")
    lineitem = read_export(spark, data_dir, "lineitem")
    keep = ~expired("o_orderdate", wall_time(ORDERS_CUTOFF))
    orders.where(keep).write.parquet(os.path.join(root, "orders"))
    kept_orders = spark.read.parquet(os.path.join(root, "orders"))
    cascade_delete(lineitem, kept_orders, "l_orderkey", "o_orderkey").write.parquet(os.path.join(root, "lineitem"))
    kept_lines = spark.read.parquet(os.path.join(root, "lineitem"))
    o_before, l_before = orders.count(), lineitem.count()
    o_after, l_after = kept_orders.count(), kept_lines.count()
    return spark.createDataFrame(
        [(o_before - o_after, o_after, l_before - l_after, l_after)],
        "orders_deleted long, orders_kept long, lineitem_deleted long, lineitem_kept long",
    )


LINEITEM_CASCADE_AFTER_RETENTION_SQL = f"""
WITH k AS (SELECT o_orderkey FROM orders WHERE NOT coalesce(o_orderdate < TIMESTAMP '{ORDERS_CUTOFF}', false))
SELECT (SELECT count(*) FROM orders) - (SELECT count(*) FROM k) AS orders_deleted,
  (SELECT count(*) FROM k) AS orders_kept,
  (SELECT count(*) FROM lineitem WHERE l_orderkey NOT IN (SELECT o_orderkey FROM k)) AS lineitem_deleted,
  (SELECT count(*) FROM lineitem WHERE l_orderkey IN (SELECT o_orderkey FROM k)) AS lineitem_kept
"""


def lineitem_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the declared key (l_orderkey, l_linenumber) of lineitem."""
    return checks.composite_key_check(read_export(spark, data_dir, "lineitem"), ["l_orderkey", "l_linenumber"])


LINEITEM_KEY_CHECK_SQL = """
WITH g AS (SELECT l_orderkey, l_linenumber, count(*) AS n FROM lineitem GROUP BY ALL)
SELECT sum(n)::BIGINT AS rows,
  count(*) FILTER (WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL)::BIGINT AS distinct_keys,
  coalesce(sum(n) FILTER (WHERE n > 1 AND l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL), 0)::BIGINT AS duplicate_key_rows,
  coalesce(sum(n) FILTER (WHERE l_orderkey IS NULL OR l_linenumber IS NULL), 0)::BIGINT AS null_key_rows
FROM g
"""

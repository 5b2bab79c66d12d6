"""Validation keeps only the rows that differ for its later steps."""

import os

from pyspark.sql import functions as F

from bulkops.operators.checks import validate_change
from bulkops.session import workspace


def test_equal_rows_are_counted_not_stored(spark):
    work = workspace(spark, "validate-test")
    rows = spark.range(100).selectExpr("id", "id * 1000000 as created_at", "if(id < 90, timestamp_micros(5), null) as created_ts")
    before = rows.union(rows.where("id in (3, 95)"))
    # Made-up faults: one row is lost, one filled with a wrong time.
    after = before.where("id <> 7").withColumn(
        "created_ts", F.when(F.col("id") == 92, F.timestamp_micros(F.lit(1))).otherwise(F.coalesce("created_ts", F.timestamp_micros("created_at")))
    )
    found = {r["category"]: r["rows"] for r in validate_change(before, after, [("created_at", "created_ts")], work_path=work).collect()}
    assert found == {"unchanged": 90, "filled": 10, "unexpected": 1, "deleted": 1, "inserted": 0, "filled_created_ts": 10}
    # Ten null and ten filled versions, and the lost row.
    assert spark.read.parquet(os.path.join(work, "exact")).count() == 21

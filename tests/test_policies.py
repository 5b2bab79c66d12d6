"""A retention run that is stopped in one process and finished in another."""

import os
import subprocess
import sys

import pytest

from bulkops.jobs.policies import RetentionPolicy, run_policies
from bulkops.session import workspace

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
POLICIES = [RetentionPolicy("events", "at", "2026-02-10 00:00:00", only="kind <> 'keep'"), RetentionPolicy("empty", "at", "2026-02-10 00:00:00")]


def rows(spark, name):
    """One row an hour over three months, some without a time, some to be kept at any age."""
    df = spark.range(0 if name == "empty" else 2160).selectExpr(
        "id", "if(id % 50 = 0, null, timestamp_micros(1767225600000000 + id * 3600000000)) as at", "if(id % 9 = 0, 'keep', 'x') as kind"
    )
    return df.union(df.where("id < 5"))


FIRST_SESSION = """
import sys
from pyspark.sql import SparkSession
from bulkops.jobs.policies import run_policies
from tests.test_policies import POLICIES, rows
spark = SparkSession.builder.master("local[2]").config("spark.sql.shuffle.partitions", "2").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate()
run_policies(spark, POLICIES, lambda name: rows(spark, name), sys.argv[1], 300, 0.0, stop_after=2)
"""


def test_another_session_finishes_the_run(spark):
    folder = workspace(spark, "policies-test")
    subprocess.run([sys.executable, "-c", FIRST_SESSION, folder], cwd=ROOT, check=True, timeout=300, env={**os.environ, "PYTHONPATH": ROOT})

    def no_reload(name):
        if name == "empty":
            return rows(spark, name)
        # Only the columns may be looked at: the rows left by the first session count.
        return rows(spark, name).where("raise_error('read again') is null")

    run = lambda: {r.table_name: r for r in run_policies(spark, POLICIES, no_reload, folder, 300, 0.0).collect()}
    kept = rows(spark, "events").where("coalesce(at >= timestamp_micros(1770681600000000), true) or kind = 'keep'")
    found = run()
    total = rows(spark, "events").count()
    assert (found["events"].rows_before, found["events"].rows_after) == (total, kept.count())
    assert found["events"].rows_deleted == total - kept.count()
    assert tuple(found["empty"])[1:] == (0, 0, 0, None)
    logs = spark.read.option("recursiveFileLookup", "true").parquet(f"{folder}/logs").where("rows_changed > 0")
    assert logs.select("run_id").distinct().count() == 2
    assert run() == found
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{folder}/logs").where("rows_changed > 0").count() == logs.count()


@pytest.mark.parametrize("policy, size", [(("events", "id", "2026-01-01"), 10), (("events", "at", "someday"), 10), (("events", "at", "2026-01-01", "kind"), 10), (("events", "at", "2026-01-01"), 0)])
def test_bad_arguments_change_nothing(spark, tmp_path, policy, size):
    with pytest.raises(Exception):
        run_policies(spark, [RetentionPolicy(*policy)], lambda name: rows(spark, name), str(tmp_path), size, 0.0)
    assert not list(tmp_path.iterdir())

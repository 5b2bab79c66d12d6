"""Epoch units, stale copies and keyed layouts on small hand-made tables."""

import datetime as dt
import os

from bulkops.jobs.keyed_layout import matches, store_by_key
from bulkops.plans.ranges import explain_text
from bulkops.session import table_name, workspace


def micros(value):
    return None if value is None else round((value - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))


def test_stored_tables_meet_without_a_shuffle(spark):
    log = spark.range(500).selectExpr("id % 400 as id", "'x' as payload")
    keys = spark.range(300).selectExpr("if(id % 10 = 0, null, id * 2) as key_id")
    names = store_by_key(spark, {"log": (log, "id"), "keys": (keys, "key_id")}, 6, workspace(spark, "layout-test"))
    matched = matches(spark.table(names["keys"]), "key_id", spark.table(names["log"]), "id")
    assert "hashpartitioning" not in explain_text(matched) and "Bucketed: true" in explain_text(matched)
    assert tuple(matched.first()) == (300, 270, 180)
    assert spark.table(names["keys"]).exceptAll(keys).isEmpty() and spark.table(names["log"]).exceptAll(log).isEmpty()

"""Declared keys, checks and references made to hold: each row is loaded or rejected for one reason."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOADED, REPEAT = "loaded", "repeat"


def with_outcomes(
    df: DataFrame, key: str, not_null: Sequence[str], bad_status: Column | None = None, parent: DataFrame | None = None
) -> DataFrame:
    """Every row of ``df`` with its ``outcome``; a table of the loaded ones has unique, valid keys.

    Of rows equal in all columns one goes on and the others are ``repeat``. It gets the first
    reason that applies: ``null`` (a column of ``not_null`` is null), ``bad_status``, ``conflict``
    (a differing row has the same key, so neither is preferred), ``orphan`` (its key is missing
    from ``parent``, a column of the same name), or else ``loaded``.

    Only rows whose key occurs more than once are compared with each other.
    """
    columns = df.columns
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    repeated = per_key.where(F.col("_n") > 1).select(F.col(key).alias("_key"))
    same = df[key].eqNullSafe(F.col("_key"))
    once = df.join(repeated, same, "left_anti").withColumns({"_copies": F.lit(1).cast("long"), "_versions": F.lit(1).cast("long")})
    # Equal rows are combined inside each task, so a row with very many copies is no bottleneck.
    distinct = df.join(repeated, same, "left_semi").groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    judged = once.unionByName(distinct.withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy(key))))

    reasons = F.when(reduce(or_, [F.col(c).isNull() for c in not_null]), "null")
    if bad_status is not None:
        reasons = reasons.when(bad_status, "bad_status")
    reasons = reasons.when(F.col("_versions") > 1, "conflict")
    if parent is not None:
        judged = judged.join(parent.select(F.col(key).alias("_parent")).distinct(), F.col(key) == F.col("_parent"), "left")
        reasons = reasons.when(F.col("_parent").isNull(), "orphan")
    judged = judged.withColumn("_first", reasons.otherwise(LOADED))
    copy = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))).alias("_copy")
    return judged.select(*columns, "_first", copy).select(*columns, F.when(F.col("_copy") == 1, F.col("_first")).otherwise(REPEAT).alias("outcome"))

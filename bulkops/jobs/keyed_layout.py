"""Tables stored in equally many buckets by key, so that keyed jobs join them without a shuffle."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkops.session import table_name


def store_by_key(spark: SparkSession, tables: Mapping[str, tuple[DataFrame, str]], buckets: int, root: str) -> dict[str, str]:
    """Write each table bucketed and sorted by its key column; returns the catalog name of each.

    ``tables`` maps a name to its rows and key. Equal keys lie in the same bucket number of every
    table; rows without a key are stored too.
    """
    names = {}
    for name, (df, key) in tables.items():
        names[name] = table_name(name)
        writer = df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
        writer.option("path", os.path.join(root, name)).saveAsTable(names[name])
    return names


def matches(table: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """One row: rows of ``table``, distinct non-null keys, and rows whose key ``other`` has.

    Both are counted per key inside their buckets and then merged bucket by bucket. The merge join
    is asked for, as a broadcast would send one table to every task.
    """
    counts = table.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    known = other.groupBy(F.col(other_key).alias("key")).agg(F.lit(True).alias("known"))
    return counts.join(known.hint("merge"), "key", "left").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.count("key").alias("keys"),
        F.coalesce(F.sum(F.when(F.col("known"), F.col("n"))), F.lit(0)).alias("matched_rows"),
    )

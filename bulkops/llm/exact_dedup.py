"""Exact duplicates with frequent texts split off before the shuffle.

A Misra-Gries pass over the digests of all texts finds every digest that could make up more
than a given share of the rows. Their exact counts are few enough to broadcast, so copies of
frequent texts are settled where they are read. The remaining digests, none of them
frequent, are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bulkops.llm.common import ascii_lower, keep_rows, row_key, staged

#: A digest with more than this share of the rows is settled without a shuffle. At most
#: 1 / FREQUENT_SHARE digests can be, which bounds the broadcast table to a few dozen KB.
FREQUENT_SHARE = 0.002


def exact_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent_share: float = FREQUENT_SHARE,
) -> DataFrame:
    """One row per input row: which row of its group of equal texts stays.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. The row with
    the largest id stays; null ids are smaller than all others, and rows that repeat both id
    and text are all marked kept (``drop_exact_duplicates`` leaves one). An empty table gives
    an empty result.

    Columns: id, row_key, digest (binary SHA-256 of the normalised text), keep_id,
    group_size, kept, n_kept (rows of the group marked kept).
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    digests = staged(
        spark,
        docs.select(
            docs[id_col].alias("id"),
            row_key(docs[id_col], docs[text_col]).alias("row_key"),
            F.unhex(F.sha2(ascii_lower(text).cast("binary"), 256)).alias("digest"),
        ),
        "text-digests",
    )
    suspects = possibly_frequent(digests, frequent_share)
    # A Misra-Gries pass names at most 1 / frequent_share digests: a bounded table.
    counted = _groups(digests.join(F.broadcast(suspects), "digest", "left_semi"))
    total = digests.count()
    frequent = staged(spark, counted.where(F.col("group_size") > frequent_share * total), "frequent-digests")

    settled = digests.join(F.broadcast(frequent), "digest").select(
        "id", "row_key", "digest", F.col("top.id").alias("keep_id"), "group_size", F.col("n_top").alias("n_kept")
    )
    group = Window.partitionBy("digest")
    rest = (
        digests.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
        .withColumn("keep_id", F.max("id").over(group))
        .withColumn("group_size", F.count(F.lit(1)).over(group))
        .withColumn("n_kept", F.sum(F.col("id").eqNullSafe(F.col("keep_id")).cast("long")).over(group))
    )
    return settled.unionByName(rest).withColumn("kept", F.col("id").eqNullSafe(F.col("keep_id")))


def possibly_frequent(digests: DataFrame, share: float) -> DataFrame:
    """Every digest that makes up more than ``share`` of the rows, and some others.

    They are counted as hex strings: ``freqItems`` does not see that two binary values are equal.
    """
    named = digests.select(F.hex("digest").alias("digest")).stat.freqItems(["digest"], share)
    return named.select(F.explode("digest_freqItems").alias("digest")).select(F.unhex("digest").alias("digest"))


def _groups(digests: DataFrame) -> DataFrame:
    """Per digest: its size, its largest id and how many rows carry that id."""
    by_id = digests.groupBy("digest", "id").agg(F.count(F.lit(1)).alias("n"))
    return by_id.groupBy("digest").agg(
        F.sum("n").alias("group_size"),
        F.max(F.struct("id", "n")).alias("top"),
    ).withColumn("n_top", F.col("top.n"))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of each group of equal texts: the one with the largest id."""
    found = staged(spark, exact_duplicates(spark, docs, id_col, text_col).where("kept"), "exact-kept")
    out = keep_rows(docs, found, id_col, text_col)
    if found.where("n_kept > 1").isEmpty():
        return out
    # Rows repeated with their id: the partial step of this aggregation leaves one per task.
    return _one_per_text(out, text_col)


def _one_per_text(docs: DataFrame, text_col: str) -> DataFrame:
    row = F.struct(*[docs[c] for c in docs.columns])
    digest = F.sha2(ascii_lower(F.coalesce(docs[text_col], F.lit(""))).cast("binary"), 256)
    return docs.groupBy(digest.alias("_digest")).agg(F.first(row).alias("_row")).select("_row.*")

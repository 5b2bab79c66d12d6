"""Helpers shared by the corpus operators: staging, ASCII lower-casing, filtering rows by decisions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkops.session import workspace


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else.

    ``lower`` does exactly that on pure ASCII text, and faster than ``translate``.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def staged(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs the rest of the job nothing that was
    already staged, and readers of the result all see the same rows.
    """
    path = workspace(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def row_key(doc_id: Column, text: Column) -> Column:
    """A 64-bit key of a row's id and text, for joins where ids may be null or repeated."""
    return F.xxhash64(doc_id, text)


def keep_rows(docs: DataFrame, kept: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` whose id and text appear in ``kept`` (columns ``id``, ``row_key``).

    Ids may be null. The columns of ``docs`` come back unchanged, whatever their names.
    """
    doc_id, text = docs[id_col], docs[text_col]
    same = (row_key(doc_id, text) == kept["row_key"]) & doc_id.eqNullSafe(kept["id"])
    return docs.join(kept, same, "left_semi")

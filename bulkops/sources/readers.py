"""Readers for exported tables and key-range scans."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bulkops.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A file's columns or types differ from the declared schema."""


def export_path(data_dir: str, name: str) -> str:
    """Location of one exported table (``<data_dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def _same_shape(found: T.StructType, declared: T.StructType) -> bool:
    if len(found.fields) != len(declared.fields):
        return False
    for f, d in zip(found.fields, declared.fields):
        if f.name != d.name or f.dataType != d.dataType:
            return False
    return True


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema and fail if the files disagree with it.

    The file footer is compared with the declaration before any data is read, so a
    mistyped or missing column stops the job instead of turning into nulls.
    """
    found = spark.read.parquet(path).schema
    if not _same_shape(found, schema):
        raise SchemaMismatch(
            f"{path}: expected {schema.simpleString()}, found {found.simpleString()}"
        )
    return spark.read.schema(schema).parquet(path)


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one exported table; maintenance tables are checked against their declaration."""
    path = export_path(data_dir, name)
    if name in SCHEMAS:
        return read_declared(spark, path, SCHEMAS[name])
    return spark.read.parquet(path)


def scan_range(df: DataFrame, key: str, lo: int, hi: int, partition_filter: Column | None = None) -> DataFrame:
    """Rows whose key lies in ``[lo, hi]``, both ends included.

    The literal bounds reach the Parquet scan as pushed filters; on a table partitioned
    by key range pass the matching ``partition_filter`` so whole directories are pruned.
    """
    out = df.where(F.col(key).between(F.lit(lo), F.lit(hi)))
    if partition_filter is not None:
        out = out.where(partition_filter)
    return out

"""Compare a Spark result with a DuckDB query over the same Parquet exports."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.TimestampNTZType):
            cols.append(F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{f.name}`)").alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = [tuple(r) for r in df.select(*cols).collect()]
    return df.columns, rows


def _duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    sel = []
    for n, t in zip(names, types):
        q = '"' + n + '"'
        sel.append(f"epoch_us({q}) AS {q}" if t.startswith("TIMESTAMP") else q)
    rows = con.sql(f"SELECT {', '.join(sel)} FROM ({sql})").fetchall()
    return names, [tuple(r) for r in rows]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def assert_same(df: DataFrame, con, sql: str) -> int:
    s_cols, s_rows = _spark_rows(df)
    d_cols, d_rows = _duck_rows(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    d = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    if s != d:
        only_s = list((s - d).items())[:5]
        only_d = list((d - s).items())[:5]
        raise AssertionError(f"results differ ({len(s_rows)} vs {len(d_rows)} rows)\nspark only: {only_s}\nsql only: {only_d}")
    return len(s_rows)

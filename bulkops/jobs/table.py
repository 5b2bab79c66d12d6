"""A maintained table: an external, partitioned Parquet table in the session catalog."""

from __future__ import annotations

import json
import math
import os
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bulkops.jobs.fs import bytes_under, read_texts, write_text
from bulkops.plans.ranking import default_ranges

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_TS_TYPE_CONF = "spark.sql.parquet.outputTimestampType"
# Upper bound on rows per written file, so a large partition is split into files of a
# size readers can split and skip by statistics.
MAX_RECORDS_PER_FILE = 5_000_000
# Target size of the files a partition rewrite writes.
TARGET_FILE_BYTES = 128 * 1024 * 1024
# Catalog statements of one change run side by side, as each takes far longer than its work.
_STATEMENTS = ThreadPoolExecutor(4, thread_name_prefix="bulkops-catalog")


@contextmanager
def micros_timestamps(spark: SparkSession):
    """Write timestamps as ``TIMESTAMP_MICROS`` so Parquet keeps their min/max statistics
    and time filters can skip row groups; restores the previous setting afterwards."""
    old = spark.conf.get(_TS_TYPE_CONF, None)
    spark.conf.set(_TS_TYPE_CONF, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(_TS_TYPE_CONF)
        else:
            spark.conf.set(_TS_TYPE_CONF, old)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


@dataclass
class Rewrite:
    """What one partition rewrite did."""

    metrics: dict
    replaced: list[str] = field(default_factory=list)
    switched: list = field(default_factory=list)
    dropped: list = field(default_factory=list)
    added: list = field(default_factory=list)


@dataclass
class WrittenAhead:
    """New partitions of one batch that are written but not yet part of the table."""

    path: str
    metrics: dict
    partitions: set = field(default_factory=set)


@dataclass
class MaintainedTable:
    """An external Parquet table partitioned by one derived column.

    ``partition_of`` derives the partition value from a row (a key range or a month),
    and rows are sorted by ``sort_by`` inside each file so key and time filters prune
    row groups. All data lives under ``root``: the first load in ``root/v0-*`` and each
    rewrite in its own directory under ``root/versions``.

    ``root/commits`` records the table's definition and every switch of partitions, one small file
    each. A session that does not know the table, say after the first one was lost, gets it back
    with :meth:`reopen`; a change counts once its file is there.
    """

    spark: SparkSession
    name: str
    root: str
    partition_col: str
    partition_of: Column
    sort_by: tuple[str, ...]
    numeric_partition: bool = True
    key_width: int | None = None
    _locations: dict = field(default_factory=dict, repr=False)
    _commits: int = field(default=0, repr=False)
    _first_load: str | None = field(default=None, repr=False)

    # ----------------------------------------------------------------- create and read
    @classmethod
    def create(
        cls,
        spark: SparkSession,
        df: DataFrame,
        name: str,
        root: str,
        partition_col: str,
        partition_of: Column,
        sort_by: Sequence[str],
        ranges: int | None = None,
        key_width: int | None = None,
    ) -> "MaintainedTable":
        """Write ``df`` partitioned and sorted, and register it under ``name``.

        Rows are range-partitioned on ``(partition, *sort_by)`` before writing, so every
        task writes a similar share and a large partition is split over several files.
        ``key_width`` records the width of key-range partitions, for jobs that map key
        ranges to partitions.
        """
        table = cls(spark, name, root, partition_col, partition_of, tuple(sort_by), key_width=key_width)
        data = df.withColumn(partition_col, partition_of)
        table.numeric_partition = not isinstance(data.schema[partition_col].dataType, T.StringType)
        # A load that was stopped leaves its folder behind; the next one takes another.
        path = os.path.join(root, f"v0-{uuid.uuid4().hex[:8]}")
        n = ranges or default_ranges(df)
        order = [partition_col, *sort_by]
        with micros_timestamps(spark):
            data.repartitionByRange(n, *order).sortWithinPartitions(*order).write.option(
                "maxRecordsPerFile", MAX_RECORDS_PER_FILE
            ).partitionBy(partition_col).parquet(path)
        cols = [f for f in data.schema.fields if f.name != partition_col]
        part = data.schema[partition_col]
        ddl = _ddl(T.StructType(cols + [part]))
        spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet PARTITIONED BY ({partition_col}) LOCATION '{path}'")
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        table._first_load = spark.sql(f"DESCRIBE FORMATTED {name}").where("col_name = 'Location'").first()["data_type"]
        table._record(
            {"path": path, "ddl": ddl, "partition": partition_col, "numeric": table.numeric_partition, "sort_by": list(sort_by), "key_width": key_width}
        )
        return table

    @classmethod
    def reopen(cls, spark: SparkSession, name: str, root: str, partition_of: Column) -> "MaintainedTable | None":
        """Register a table that an earlier session wrote under ``root``, as its last change left it.

        Returns None if no table was completed there.
        """
        commits = [json.loads(text) for text in read_texts(spark, os.path.join(root, "commits"))]
        if not commits:
            return None
        made = commits[0]
        table = cls(
            spark, name, root, made["partition"], partition_of, tuple(made["sort_by"]), made["numeric"], made["key_width"], _commits=len(commits)
        )
        spark.sql(f"CREATE TABLE {name} ({made['ddl']}) USING parquet PARTITIONED BY ({made['partition']}) LOCATION '{made['path']}'")
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        # Only the last place of each partition counts.
        places: dict = {}
        for change in commits[1:]:
            places.update(dict(change["add"] + change["set"]) | dict.fromkeys(change["drop"]))
        known = set(table.partition_values())
        table._switch(
            {
                "add": [(v, loc) for v, loc in places.items() if loc and v not in known],
                "set": [(v, loc) for v, loc in places.items() if loc and v in known],
                "drop": [v for v, loc in places.items() if not loc and v in known],
            }
        )
        return table

    def _record(self, change: dict) -> None:
        write_text(self.spark, os.path.join(self.root, "commits", f"{self._commits:09d}.json"), json.dumps(change))
        self._commits += 1

    def _switch(self, change: dict) -> None:
        """Point the catalog to the new directories of a recorded change."""
        alter = f"ALTER TABLE {self.name}"
        statements = [f"{alter} PARTITION ({self.spec(v)}) SET LOCATION '{loc}'" for v, loc in change["set"]]
        if change["add"]:
            statements.append(f"{alter} ADD " + " ".join(f"PARTITION ({self.spec(v)}) LOCATION '{loc}'" for v, loc in change["add"]))
        if change["drop"]:
            statements.append(f"{alter} DROP IF EXISTS " + ", ".join(f"PARTITION ({self.spec(v)})" for v in change["drop"]))
        if len(statements) == 1:
            self.spark.sql(statements[0])
        else:
            list(_STATEMENTS.map(self.spark.sql, statements))
        self._locations.update(change["set"] + change["add"])
        for v in change["drop"]:
            self._locations.pop(v, None)

    def read(self) -> DataFrame:
        """The table with its partition column."""
        return self.spark.table(self.name)

    def data(self) -> DataFrame:
        """The table without its partition column."""
        return self.read().drop(self.partition_col)

    # ----------------------------------------------------------------- partitions
    def partition_values(self) -> list:
        """Current partition values (``None`` for the null partition)."""
        out = []
        for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect():
            raw = unquote(row[0].split("=", 1)[1])
            if raw == NULL_PARTITION:
                out.append(None)
            else:
                out.append(int(raw) if self.numeric_partition else raw)
        return out

    def spec(self, value) -> str:
        if value is None:
            return f"{self.partition_col}=null"
        if self.numeric_partition:
            return f"{self.partition_col}={int(value)}"
        text = str(value).replace("\\", "\\\\").replace("'", "\\'")
        return f"{self.partition_col}='{text}'"

    def location(self, value) -> str:
        """Current directory of a partition (remembered after this object switches it)."""
        if value in self._locations:
            return self._locations[value]
        if self._first_load:
            return f"{self._first_load}/{self._dir_name(value)}"
        rows = self.spark.sql(f"DESCRIBE FORMATTED {self.name} PARTITION ({self.spec(value)})").where(
            F.col("col_name") == "Location"
        ).collect()
        self._locations[value] = rows[0]["data_type"]
        return self._locations[value]

    def _dir_name(self, value) -> str:
        return f"{self.partition_col}={NULL_PARTITION if value is None else value}"

    # ----------------------------------------------------------------- rewrite
    def rewrite(
        self,
        values: Iterable,
        transform: Callable[[DataFrame], DataFrame],
        new_dir: str,
        metrics: Sequence[Column] = (),
        helper_cols: Sequence[str] = (),
        keep: Column | None = None,
        size_by_input: bool = True,
        ahead: WrittenAhead | None = None,
    ) -> Rewrite:
        """Replace the listed partitions with ``transform`` of their current rows.

        Only those partitions are read (a partition filter on the catalog table). The
        result is written under ``new_dir`` while ``metrics`` are observed on it; then
        each listed partition is switched to its new directory or, if the transform
        left it empty, dropped. Partition values the transform created are added.
        ``keep`` filters rows after the metrics are observed (so a delete can count what
        it removes), and ``helper_cols`` are dropped before writing.

        With ``size_by_input`` the output is written as about one file per
        ``TARGET_FILE_BYTES`` of the partitions read, which suits changes that do not grow
        the data (fills, deletes); upserts that bring in new rows pass ``False`` and keep
        the parallelism of their input.

        ``ahead`` is this change as :meth:`write_ahead` has already written it; only the switch is
        left to do then.
        """
        values = [v for v in values if v is not None]
        if not values:
            return Rewrite(metrics={})
        if ahead:
            return self._replace(values, ahead.partitions, ahead.path, ahead.metrics)
        current = self.read().where(F.col(self.partition_col).isin(values))
        out = transform(current)
        if size_by_input:
            # About one file per TARGET_FILE_BYTES read instead of one per input split, so
            # repeated rewrites of a partition do not multiply small files.
            size = sum(bytes_under(self.spark, self.location(v)) for v in values)
            out = out.coalesce(max(1, math.ceil(size / TARGET_FILE_BYTES)))
        obs = Observation()
        observed = out.observe(obs, *metrics) if metrics else out
        if keep is not None:
            observed = observed.where(keep)
        written_obs = Observation()
        observed = observed.observe(written_obs, F.collect_set(F.col(self.partition_col)).alias("_written"))
        if helper_cols:
            observed = observed.drop(*helper_cols)
        with micros_timestamps(self.spark):
            observed.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(self.partition_col).parquet(new_dir)
        result = dict(obs.get) if metrics else {}
        return self._replace(values, set(written_obs.get["_written"] or []), new_dir, result)

    def _replace(self, values: list, written: set, new_dir: str, metrics: dict) -> Rewrite:
        """Commit a rewrite: the partitions in ``written`` now lie under ``new_dir``, the others are empty."""
        rw = Rewrite(metrics=metrics, replaced=[self.location(v) for v in values])
        rw.switched = [v for v in values if v in written]
        rw.dropped = [v for v in values if v not in written]
        rw.added = sorted(written - set(values), key=str)
        at = lambda parts: [(v, os.path.join(new_dir, self._dir_name(v))) for v in parts]
        change = {"set": at(rw.switched), "add": at(rw.added), "drop": rw.dropped}
        self._record(change)
        self._switch(change)
        return rw

    def write_ahead(
        self,
        batches: Sequence[tuple],
        bounds: str,
        transform: Callable[[DataFrame], DataFrame],
        new_dir: str,
        counted: str,
        keep: Column | None = None,
        helper_cols: Sequence[str] = (),
    ) -> dict[int, WrittenAhead]:
        """Write the partitions that several consecutive batches will replace, in one job.

        ``batches`` holds ``(batch_no, partitions, *bounds)`` in order, ``bounds`` their columns as DDL
        fields. A partition is written once for each batch that touches it, as it will be after that
        batch. ``transform`` gets its rows once for each such batch, with the column ``_batch`` (that
        batch) and the array ``_batches`` (``no`` and bounds of all batches touching the partition).
        It adds a boolean ``_changed``, true for the rows that ``_batch`` itself changes, which
        are counted as ``counted``; rows that do not meet ``keep`` are left out, ``helper_cols`` dropped.

        Nothing is switched: :meth:`rewrite` commits each batch by its entry in the result. Until
        then no other writer may change these partitions.
        """
        touching: dict = {}
        for no, values, *limits in batches:
            for v in values:
                if v is not None:
                    touching.setdefault(v, []).append((no, *limits))
        part = self.partition_col
        kind = self.read().schema[part].dataType.simpleString()
        fields = ", ".join(["no: bigint", *([bounds] if bounds else [])])
        plan = self.spark.createDataFrame(list(touching.items()), f"`{part}` {kind}, _batches array<struct<{fields}>>")
        current = self.read().where(F.col(part).isin(list(touching))).join(F.broadcast(plan), part)
        rows = transform(current.withColumn("_batch", F.explode("_batches.no"))).drop("_batches")
        kept = F.lit(True) if keep is None else keep
        order = ["_batch", part, *self.sort_by]
        with micros_timestamps(self.spark):
            rows.where(kept).drop("_changed", *helper_cols).sortWithinPartitions(*order).write.option(
                "maxRecordsPerFile", MAX_RECORDS_PER_FILE
            ).partitionBy("_batch", part).parquet(new_dir)
        found = {no: WrittenAhead(os.path.join(new_dir, f"_batch={no}"), {counted: 0}) for no, *_ in batches}
        for r in rows.groupBy("_batch", part).agg(F.count_if("_changed").alias("changed"), F.count_if(kept).alias("left")).collect():
            found[r["_batch"]].metrics[counted] += r["changed"]
            if r["left"]:
                found[r["_batch"]].partitions.add(r[part])
        return found

    def add(self, df: DataFrame, new_dir: str) -> list:
        """Add rows as new partitions (values not present yet); returns the values added."""
        existing = set(self.partition_values())
        data = df.withColumn(self.partition_col, self.partition_of)
        part = F.col(self.partition_col)
        # A null value matches no list, so the null partition is judged on its own.
        known = part.isin([v for v in existing if v is not None]) if existing - {None} else F.lit(False)
        fresh = data.where(F.when(part.isNull(), F.lit(None not in existing)).otherwise(~known))
        obs = Observation()
        with micros_timestamps(self.spark):
            fresh.observe(
                obs, F.collect_set(part).alias("_written"), F.count_if(part.isNull()).alias("_nulls")
            ).write.partitionBy(self.partition_col).parquet(new_dir)
        added = sorted(obs.get["_written"] or [], key=str) + [None] * (obs.get["_nulls"] > 0)
        change = {"set": [], "add": [(v, os.path.join(new_dir, self._dir_name(v))) for v in added], "drop": []}
        self._record(change)
        self._switch(change)
        return added

    def drop_partition(self, value) -> str:
        """Drop one partition by name; its files stay, and their directory is returned."""
        loc = self.location(value)
        change = {"set": [], "add": [], "drop": [value]}
        self._record(change)
        self._switch(change)
        return loc

    def rename(self, new_name: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} RENAME TO {new_name}")
        self.name = new_name

    def analyze(self, columns: Sequence[str] | None = None) -> None:
        """Refresh table and column statistics in the catalog, for the optimizer."""
        target = "ALL COLUMNS" if columns is None else "COLUMNS " + ", ".join(f"`{c}`" for c in columns)
        self.spark.sql(f"ANALYZE TABLE {self.name} COMPUTE STATISTICS FOR {target}")

    def catalog_statistics(self, columns: Sequence[str] | None = None) -> DataFrame:
        """The catalog's column statistics, one row per column, as text: ``min``, ``max``,
        ``num_nulls``, ``distinct_count`` (an estimate), ``avg_col_len``, ``max_col_len``."""
        names = list(columns) if columns is not None else [f.name for f in self.read().schema.fields]
        rows = []
        for c in names:
            info = {r["info_name"]: r["info_value"] for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name} `{c}`").collect()}
            rows.append((c, info.get("min"), info.get("max"), info.get("num_nulls"), info.get("distinct_count"),
                         info.get("avg_col_len"), info.get("max_col_len")))
        return self.spark.createDataFrame(
            rows,
            "column_name string, min string, max string, num_nulls string, distinct_count string, "
            "avg_col_len string, max_col_len string",
        )


def analyze_table(table: MaintainedTable, columns: Sequence[str] | None = None) -> DataFrame:
    """Refresh a table's statistics and return them as the catalog now holds them."""
    table.analyze(columns)
    return table.catalog_statistics(columns)


def register_external(spark: SparkSession, path: str, schema: T.StructType, name: str) -> str:
    """Register existing Parquet files as an external catalog table without copying them.

    Statistics computed on it live in the catalog; the files are only read.
    """
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet LOCATION '{path}'")
    return name

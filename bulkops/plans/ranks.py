"""Batches by rank: equal-sized batches of distinct keys in a chosen order.

Ranks come from :func:`bulkops.plans.ranking.global_rank`, so no step sorts all keys in
one task. A key's batch is ``(rank - 1) div size + 1``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bulkops.functions import expired, utc_text
from bulkops.operators.backfill import changes_row
from bulkops.operators.workqueue import PENDING
from bulkops.plans.ranking import global_rank


def _batch(rank: str, size: int) -> Column:
    return F.call_function("div", F.col(rank) - 1, F.lit(size).cast("long")) + 1


def rank_batches(df: DataFrame, key: str, where: Column, size: int) -> DataFrame:
    """Distinct matching keys ranked ascending, cut into batches of ``size`` keys.

    One row per batch: ``batch_no, from_id, to_id, keys, rows`` (rows count repeated
    rows). Sparse and outlying keys give the same number of keys per batch.
    """
    per_key = df.where(where).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    ranked = global_rank(per_key, [key])
    return (
        ranked.withColumn("batch_no", _batch("rank", size))
        .groupBy("batch_no")
        .agg(
            F.min(key).alias("from_id"),
            F.max(key).alias("to_id"),
            F.count(F.lit(1)).alias("keys"),
            F.sum("_rows").cast("long").alias("rows"),
        )
    )


#: Accuracy of the quantile sketches: with this many kept items a rank is off by less than
#: 0.05% of the rows, and a sketch takes a few hundred KB whatever it has seen.
SKETCH_ITEMS = 16_000
#: Sketches of single tasks meet in this many groups first, then in one.
SKETCH_GROUPS = 64
RANK_MARKS = 1_000


def _key_sketch(rows: DataFrame, key: str) -> DataFrame:
    """One row: a mergeable quantile sketch (KLL) of the keys and their number."""
    part = F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS))
    groups = rows.select(F.col(key), part.alias("_g")).groupBy("_g").agg(
        F.kll_sketch_agg_bigint(key, SKETCH_ITEMS).alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    return groups.agg(F.kll_merge_agg_bigint("_s", SKETCH_ITEMS).alias("_sketch"), F.sum("_n").alias("_total"))


def _doubles(values: Sequence[float]) -> Column:
    """An array of many numbers as one constant, which costs one call to the JVM instead of one a number."""
    return F.split(F.lit(",".join(map(repr, map(float, values)))), ",").cast("array<double>")


def _sketch_quantiles(sketch: DataFrame, qs: Sequence[float]) -> list[int]:
    """The sketched keys at the given ranks (0 to 1); no keys give an empty list."""
    row = sketch.where("_total > 0").select(F.kll_sketch_get_quantile_bigint("_sketch", _doubles(qs)).alias("ids")).first()
    return list(row["ids"]) if row else []


def approx_rank_batches(df: DataFrame, key: str, where: Column, target: int) -> DataFrame:
    """Batches of about ``target`` matching rows, cut at approximate ranks of the key.

    A sketch gives the keys at ``RANK_MARKS`` evenly spaced ranks. Between two of them a key's
    rank is interpolated, which is off by less than one mark's share of the rows, and the
    rank gives the batch. The marks stay as few however many batches there are.
    """
    from pyspark.ml.feature import Bucketizer

    rows = df.where(where).select(F.col(key).cast("long").alias(key))
    marks: dict[float, list[float]] = {}
    shares = [i / RANK_MARKS for i in range(RANK_MARKS + 1)]
    for share, mark in zip(shares, _sketch_quantiles(_key_sketch(rows, key), shares)):
        marks.setdefault(float(mark), []).append(share)
    if not marks:
        return df.sparkSession.createDataFrame([], "batch_no long, from_id long, to_id long, rows long")
    at = sorted(marks)
    at_next = [*at[1:], math.inf]
    first, last = [marks[m][0] for m in at_next[:-1]] + [1.0], [marks[m][-1] for m in at]
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).withColumn("_k", F.col(key).cast("double"))
    placed = Bucketizer(splits=[-math.inf, *at[1:], math.inf], inputCol="_k", outputCol="_at").transform(counts) if len(at) > 1 else counts.withColumn("_at", F.lit(0))
    mark = lambda values: F.get(_doubles(values), F.col("_at").cast("int"))
    part = F.greatest(F.lit(0.0), (F.col("_k") - mark(at)) / (mark(at_next) - mark(at)))
    share = mark(last) + part * (mark(first) - mark(last))
    total = rows.count()
    number = F.least(F.floor(share * total / target), F.lit(math.ceil(total / target) - 1))
    batches = placed.groupBy(number.alias("_b")).agg(F.min(key).alias("from_id"), F.max(key).alias("to_id"), F.sum("_n").alias("rows"))
    return global_rank(batches, ["from_id"]).select(F.col("rank").alias("batch_no"), "from_id", "to_id", "rows")


def key_quantiles(df: DataFrame, key: str, where: Column, percentiles: Sequence[float]) -> DataFrame:
    """Approximate percentiles of the matching keys (repeated rows counted), one row each."""
    sketch = _key_sketch(df.where(where).select(F.col(key).cast("long").alias(key)), key)
    qs = F.array(*[F.lit(float(q)) for q in percentiles])
    return (
        sketch.where("_total > 0")
        .select(F.arrays_zip(qs.alias("percentile"), F.kll_sketch_get_quantile_bigint("_sketch", qs).alias("id")).alias("_z"))
        .select(F.inline("_z"))
    )


def expired_keys(
    df: DataFrame, time: str, key: str, cutoff: Column, held: DataFrame | None = None
) -> DataFrame:
    """Distinct expired keys with their time and row count (``time, key, rows``).

    Copies of a key share its time; the smallest time is taken if they do not.
    """
    rows = df.where(expired(time, cutoff))
    if held is not None:
        rows = rows.join(held.withColumnRenamed("key_id", key), key, "left_anti")
    return rows.groupBy(key).agg(F.min(time).alias(time), F.count(F.lit(1)).alias("rows"))


PERIOD_LENGTH = {"month": 7, "day": 10, "hour": 13}


#: The first and last instant of the years 1 to 9999.
FOUR_DIGIT_YEARS = (-62_135_596_800_000_000, 253_402_300_799_999_999)


def period_of(ts: Column | str, period: str = "month") -> Column:
    """UTC month (``yyyy-MM``), day (``yyyy-MM-dd``) or hour (``yyyy-MM-ddTHH``) of an instant,
    whatever the session time zone; labels of one kind sort in time order."""
    length, day, hour = PERIOD_LENGTH[period], F.lit(86_400_000_000), F.lit(3_600_000_000)
    micros = F.unix_micros(ts)
    in_day = F.pmod(micros, day)
    label = F.date_from_unix_date(F.call_function("div", micros - in_day, day).cast("int")).cast("string")
    if period == "hour":
        label = F.concat(label, F.lit("T"), F.lpad(F.call_function("div", in_day, hour).cast("string"), 2, "0"))
    # Writing out the whole instant takes several times longer.
    whole = F.translate(F.substring(utc_text(ts), 1, length), " ", "T")
    return F.when(micros.between(*FOUR_DIGIT_YEARS), F.substring(label, 1, length)).otherwise(whole)


def period_for(df: DataFrame, time: str, size: int) -> str:
    """The longest period that holds two batches of ``size`` rows on average, or the hour.

    A batch rewrites the periods it touches, so longer ones would be written again for every
    batch they hold.
    """
    t = F.unix_micros(time)
    found = df.agg(F.count(time).alias("rows"), ((F.max(t) - F.min(t)) / 3_600_000_000).alias("hours")).first()
    for period, hours in (("month", 730.5), ("day", 24.0)):
        if found["rows"] * min(1.0, hours / max(found["hours"] or 0.0, 1.0)) <= 2 * size:
            return period
    return "hour"


def month_of(ts: Column | str) -> Column:
    """UTC month ``yyyy-MM`` of an instant."""
    return period_of(ts, "month")


def retention_batches(
    df: DataFrame, time: str, key: str, cutoff: Column, size: int, held: DataFrame | None = None
) -> DataFrame:
    """Every expired key assigned to an oldest-first batch in one pass.

    One row per batch: ``batch_no, keys, rows, first_created_at, last_created_at,
    last_key``, and the first and last time in epoch microseconds (``first_micros``,
    ``last_micros``) from which a job derives the time partitions the batch spans. ``(last_created_at, last_key)`` pins the
    batch: deleting expired rows up to that bound after the earlier batches deletes
    exactly this batch, and replaying it deletes nothing more.
    """
    keys = expired_keys(df, time, key, cutoff, held)
    ranked = global_rank(keys, [time, key])
    return (
        ranked.withColumn("batch_no", _batch("rank", size))
        .groupBy("batch_no")
        .agg(
            F.count(F.lit(1)).alias("keys"),
            F.sum("rows").cast("long").alias("rows"),
            F.min(time).alias("first_created_at"),
            F.max(F.struct(F.col(time), F.col(key))).alias("_last"),
        )
        .select(
            "batch_no", "keys", "rows", "first_created_at",
            F.col("_last")[time].alias("last_created_at"),
            F.col("_last")[key].alias("last_key"),
            F.unix_micros("first_created_at").alias("first_micros"),
            F.unix_micros(F.col("_last")[time]).alias("last_micros"),
        )
    )


def count_batches(df: DataFrame, time: str, cutoff: Column, size: int) -> DataFrame:
    """Fixed-size batches numbered from the count ``E`` of expired rows.

    Offsets run over ``0, size, 2*size, ...`` up to ``max(E - 1, 0)``, so an empty
    table still gives one (no-op) batch, as a generated delete script does.
    """
    spark = df.sparkSession
    e = df.where(expired(time, cutoff)).count()
    last = max(e - 1, 0)
    return spark.range(0, last + 1, size).select(
        (F.col("id") / size + 1).cast("long").alias("batch_no"),
        F.col("id").alias("offset_no"),
        F.lit(size).cast("long").alias("batch_size"),
    )


def queue_plan(queue: DataFrame, rows: DataFrame, key: str, pairs, size: int) -> DataFrame:
    """Numbered turns of a queue drain: the pending queue ids ranked ascending, cut into
    batches of ``size``, with the table rows each batch would change."""
    pending = queue.where(F.col("status") == PENDING).select(F.col("id").alias(key)).distinct()
    ranked = global_rank(pending, [key]).withColumn("batch_no", _batch("rank", size))
    changes = rows.where(changes_row(pairs)).groupBy(key).agg(F.count(F.lit(1)).alias("_chg"))
    return (
        ranked.join(changes, key, "left")
        .groupBy("batch_no")
        .agg(
            F.min(key).alias("first_id"),
            F.max(key).alias("last_id"),
            F.count(F.lit(1)).alias("keys"),
            F.coalesce(F.sum("_chg"), F.lit(0)).cast("long").alias("rows_to_change"),
        )
    )


EMPTY_RETENTION = T.StructType(
    [
        T.StructField("batch_no", T.LongType()),
        T.StructField("keys", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("first_created_at", T.TimestampType()),
        T.StructField("last_created_at", T.TimestampType()),
        T.StructField("last_key", T.LongType()),
        T.StructField("first_micros", T.LongType()),
        T.StructField("last_micros", T.LongType()),
    ]
)

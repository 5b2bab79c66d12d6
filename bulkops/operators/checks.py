"""Checks to run before and after a change: keys, constraints, units, distribution.

Every check is an aggregation with a map-side partial step, so a hot key or account
is combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from bulkops.functions import convertible, timestamp_to_epoch, utc_text


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Keys occurring in more than one row: ``copies`` (rows) and ``versions`` (distinct rows).

    ``versions = 1`` means exact repeats only. Rows are compared on all columns with
    nulls equal to nulls. A first pass counts rows per key on the key column alone; only
    the rows of repeated keys are then grouped on all their columns, so wide rows of
    unique keys are never shuffled.
    """
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(key)
    rows = df.join(repeated, key, "left_semi")
    per_row = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy(key).agg(
        F.sum("_copies").cast("long").alias("copies"), F.count(F.lit(1)).cast("long").alias("versions")
    )


def duplicate_key_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: rows whose key occurs more than once (all copies counted). Null keys excluded."""
    k = list(key)
    nonnull = None
    for c in k:
        one = F.col(c).isNotNull()
        nonnull = one if nonnull is None else nonnull & one
    counts = df.where(nonnull).groupBy(*k).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("long").alias("failing_rows")
    )


def composite_key_check(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: rows, distinct non-null keys, rows of duplicated keys and rows with a null part."""
    k = list(key)
    any_null = None
    for c in k:
        one = F.col(c).isNull()
        any_null = one if any_null is None else any_null | one
    per_key = (
        df.groupBy(*k)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_null", any_null)
    )
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count_if(~F.col("_null")).cast("long").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(~F.col("_null") & (F.col("_n") > 1), F.col("_n"))), F.lit(0))
        .cast("long")
        .alias("duplicate_key_rows"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("long").alias("null_key_rows"),
    )


def constraint_report(
    df: DataFrame,
    table: str,
    key: str,
    not_null: Sequence[str] = (),
    check: Column | None = None,
    parent: DataFrame | None = None,
    parent_key: str | None = None,
) -> DataFrame:
    """Rows failing each declared rule: ``duplicate_key``, ``null_key``, ``not_null``,
    ``bad_check`` and ``orphan`` (a key missing from ``parent``).

    Spark's file tables do not enforce keys or checks, so they are counted instead.
    Rules that were not declared are omitted.
    """
    spark = df.sparkSession
    parts = []
    dup = duplicate_key_rows(df, [key]).select(
        F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("check"), "failing_rows"
    )
    parts.append(dup)
    aggs = [_count_if(F.col(key).isNull()).alias("null_key")]
    names = ["null_key"]
    if not_null:
        any_null = None
        for c in not_null:
            one = F.col(c).isNull()
            any_null = one if any_null is None else any_null | one
        aggs.append(_count_if(any_null).alias("not_null"))
        names.append("not_null")
    if check is not None:
        aggs.append(_count_if(~F.coalesce(check, F.lit(False))).alias("bad_check"))
        names.append("bad_check")
    one_row = df.agg(*aggs)
    stacked = one_row.select(
        F.lit(table).alias("table_name"),
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("long").alias("failing_rows")) for n in names])
        ).alias("_c"),
    ).select("table_name", "_c.check", "_c.failing_rows")
    parts.append(stacked)
    if parent is not None:
        pk = parent_key or key
        orphans = (
            df.where(F.col(key).isNotNull())
            .join(parent.select(F.col(pk).alias(key)), key, "left_anti")
            .agg(F.count(F.lit(1)).cast("long").alias("failing_rows"))
            .select(F.lit(table).alias("table_name"), F.lit("orphan").alias("check"), "failing_rows")
        )
        parts.append(orphans)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def floor_div(c: Column, width: int) -> Column:
    """``floor(c / width)`` on longs, exactly and without overflow.

    Integer ``div`` truncates toward zero, so negative values are shifted to floor.
    """
    w = F.lit(width).cast("long")
    return F.when(c >= 0, _div(c, w)).otherwise(-_div(-(c + 1), w) - 1)


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def key_distribution(df: DataFrame, key: str, pending: Column, width: int) -> DataFrame:
    """Rows and pending rows per key bucket ``floor(key / width)``, with bucket bounds."""
    return (
        df.withColumn("bucket", floor_div(F.col(key), width))
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            _count_if(pending).cast("long").alias("pending_rows"),
            F.min(key).alias("min_id"),
            F.max(key).alias("max_id"),
        )
    )


def pending_by_account(df: DataFrame, account: str, pending: Column) -> DataFrame:
    """Rows and pending rows per account (nulls form one group) and each account's share.

    The table's row count is a single scalar read before the aggregation; the hot
    account is combined inside each task by the partial aggregate.
    """
    total = df.count()
    return df.groupBy(account).agg(
        F.count(F.lit(1)).alias("rows"), _count_if(pending).cast("long").alias("pending_rows")
    ).select(account, "rows", "pending_rows", F.try_divide(F.col("rows"), F.lit(total).cast("double")).alias("share"))


_UNIT_LIMITS = (("s", 10**11), ("ms", 10**14), ("us", 10**17))


def _unit(source: Column) -> Column:
    # Apparent unit of an epoch value by magnitude: seconds below 1e11, milliseconds below
    # 1e14, microseconds below 1e17, nanoseconds above.
    expr = F.when(source.isNull(), F.lit("null"))
    for name, limit in _UNIT_LIMITS:
        expr = expr.when((source > F.lit(-limit)) & (source < F.lit(limit)), F.lit(name))
    return expr.otherwise(F.lit("ns"))


def check_epoch_units(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Per source column: rows by apparent unit, filled targets that disagree with their
    source, and filled targets whose source is null. One scan, one partial aggregation."""
    tags = []
    for source, target in pairs:
        s, t = F.col(source), F.col(target)
        disagrees = s.isNotNull() & t.isNotNull() & (~convertible(s) | (timestamp_to_epoch(t) != s))
        tags += [
            F.struct(F.lit(source).alias("column_name"), _unit(s).alias("category")),
            F.when(disagrees, F.struct(F.lit(source).alias("column_name"), F.lit("target_disagrees").alias("category"))),
            F.when(
                t.isNotNull() & s.isNull(),
                F.struct(F.lit(source).alias("column_name"), F.lit("target_without_source").alias("category")),
            ),
        ]
    return (
        df.select(F.explode(F.array(*tags)).alias("_t"))
        .where(F.col("_t").isNotNull())
        .groupBy(F.col("_t.column_name").alias("column_name"), F.col("_t.category").alias("category"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def column_statistics(df: DataFrame) -> DataFrame:
    """Per column: nulls, exact distinct non-null values, min and max as text, longest string.

    Each column is first reduced to its distinct values with their counts (a partial
    aggregation on that column alone, so repeated values and hot values combine inside
    each task and only that column is read); the statistics come from those groups. The
    per-column results are unioned into one job. Timestamps render in UTC as
    ``yyyy-MM-dd HH:mm:ss.SSSSSS``; strings compare by UTF-8 bytes.
    """
    parts = []
    for f in df.schema.fields:
        is_str = f.dataType.simpleString() == "string"
        is_ts = f.dataType.simpleString() == "timestamp"

        def text(v, ts=is_ts):
            return utc_text(v) if ts else v.cast("string")

        groups = df.groupBy(F.col(f.name).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            groups.agg(
                F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_count"),
                F.count("_v").cast("long").alias("distinct_count"),
                text(F.min("_v")).alias("min_value"),
                text(F.max("_v")).alias("max_value"),
                (F.max(F.length("_v")).cast("long") if is_str else F.lit(None).cast("long")).alias("max_length"),
            ).select(F.lit(f.name).alias("column_name"), "*")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def check_change(df: DataFrame, pairs: Sequence[tuple[str, str]], convert=None) -> DataFrame:
    """Before a run: prove the fill is idempotent and safe.

    ``once`` is the table filled once and ``twice`` filled again. One row: input rows;
    rows ``once`` changed; rows ``twice`` changed again (expected 0); filled targets whose
    value changed (expected 0); targets with a null source that became non-null
    (expected 0); and input rows missing from ``once`` on their non-target columns, as a
    multiset (expected 0). All row comparisons are null-safe.
    """
    from bulkops.functions import epoch_to_timestamp, fill_target
    from bulkops.operators.backfill import fill_missing

    conv = convert or epoch_to_timestamp
    targets = [t for _, t in pairs]
    once = {t: fill_target(s, t, conv) for s, t in pairs}
    twice = {t: F.coalesce(once[t], conv(F.col(s))) for s, t in pairs}

    def any_of(conds):
        out = None
        for c in conds:
            out = c if out is None else out | c
        return out

    changed_first = any_of([~F.col(t).eqNullSafe(once[t]) for t in targets])
    changed_second = any_of([~once[t].eqNullSafe(twice[t]) for t in targets])
    overwritten = any_of([F.col(t).isNotNull() & ~F.col(t).eqNullSafe(once[t]) for t in targets])
    src_null_filled = None
    for s, t in pairs:
        one = F.when(F.col(s).isNull() & F.col(t).isNull() & once[t].isNotNull(), 1).otherwise(0)
        src_null_filled = one if src_null_filled is None else src_null_filled + one
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(changed_first).cast("long").alias("changed_first"),
        F.count_if(changed_second).cast("long").alias("changed_second"),
        F.count_if(overwritten).cast("long").alias("filled_overwritten"),
        F.coalesce(F.sum(src_null_filled), F.lit(0)).cast("long").alias("source_null_filled"),
    )
    others = [c for c in df.columns if c not in targets]
    lost = multiset_difference(df, fill_missing(df, pairs, conv), others).select(F.col("only_a").alias("rows_lost"))
    return one_row_union(counts, lost)


def one_row_union(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put two one-row frames side by side without a join (numeric columns only)."""
    l_cols, r_cols = left.columns, right.columns
    lpad = left.select(*l_cols, *[F.lit(None).cast("long").alias(c) for c in r_cols])
    rpad = right.select(*[F.lit(None).cast("long").alias(c) for c in l_cols], *r_cols)
    return lpad.unionByName(rpad).agg(*[F.max(c).alias(c) for c in l_cols + r_cols])


def _ns_equal(left: str, right: str, cols: Sequence[str], right_names: Sequence[str] | None = None) -> Column:
    rn = list(right_names) if right_names is not None else list(cols)
    cond = None
    for c, r in zip(cols, rn):
        e = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{r}"))
        cond = e if cond is None else cond & e
    return cond


VALIDATION_CATEGORIES = ("unchanged", "filled", "unexpected", "deleted", "inserted")


def validate_change(
    before: DataFrame, after: DataFrame, pairs: Sequence[tuple[str, str]], convert=None, work_path: str | None = None
) -> DataFrame:
    """After a run: classify every row of ``before`` against ``after``.

    Rows are matched on all columns except the targets, as multisets. Within one such
    identity, equal rows are ``unchanged``; a before row whose null targets were set to
    the converted source is ``filled``; remaining before and after rows pair up as
    ``unexpected``, and what is left is ``deleted`` (before only) or ``inserted`` (after
    only). Also counts the targets filled per pair (``filled_<target>``).

    Everything is aggregated to distinct rows with counts before matching, so repeated
    rows cost one group each. Both tables are shuffled once for that; only the rows that differ are
    written to the shared folder, where the later steps read them.
    """
    import os
    import uuid

    from bulkops.functions import epoch_to_timestamp, fill_target
    from bulkops.session import shared_dir

    spark = before.sparkSession
    conv = convert or epoch_to_timestamp
    root = work_path or os.path.join(shared_dir(spark), "bulkops", "validate", uuid.uuid4().hex)
    targets = [t for _, t in pairs]
    ident = [c for c in before.columns if c not in targets]
    keys = ident + targets
    sides = before.select(*keys, F.lit(1).alias("nb"), F.lit(0).alias("na")).unionByName(
        after.select(*keys, F.lit(0).alias("nb"), F.lit(1).alias("na"))
    )
    counts = sides.groupBy(*keys).agg(F.sum("nb").alias("nb"), F.sum("na").alias("na")).withColumn("same", F.least("nb", "na"))
    same = Observation()
    (
        counts.observe(same, F.sum("same").alias("rows"))
        .select(*keys, (F.col("nb") - F.col("same")).alias("lb"), (F.col("na") - F.col("same")).alias("la"))
        .where("lb > 0 or la > 0")
        .write.parquet(os.path.join(root, "exact"))
    )
    exact = spark.read.parquet(os.path.join(root, "exact"))

    expected = {f"_e_{t}": fill_target(s, t, conv) for s, t in pairs}
    changes = None
    for s, t in pairs:
        one = F.col(t).isNull() & F.col(f"_e_{t}").isNotNull()
        changes = one if changes is None else changes | one
    left_b = exact.where(F.col("lb") > 0).select(*keys, "lb").withColumns(expected)
    fillable = left_b.where(changes)
    e_cols = list(expected)
    w = Window.partitionBy(*ident, *e_cols).orderBy(*[F.col(t).asc_nulls_first() for t in targets]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    fillable = fillable.withColumn("_cum", F.coalesce(F.sum("lb").over(w), F.lit(0)))
    left_a = exact.where(F.col("la") > 0).select(*ident, *[F.col(t).alias(f"_a_{t}") for t in targets], "la")
    matched = (
        fillable.alias("f")
        .join(
            left_a.alias("x"),
            _ns_equal("f", "x", ident + e_cols, ident + [f"_a_{t}" for t in targets]),
            "left",
        )
        .select(
            *[F.col(f"f.{c}").alias(c) for c in keys + e_cols],
            F.col("f.lb").alias("lb"),
            F.greatest(F.lit(0), F.least(F.col("f.lb"), F.coalesce(F.col("x.la"), F.lit(0)) - F.col("f._cum"))).alias("alloc"),
        )
    )
    filled_rows = matched.agg(
        F.coalesce(F.sum("alloc"), F.lit(0)).cast("long").alias("filled"),
        *[
            F.coalesce(F.sum(F.when(F.col(t).isNull() & F.col(f"_e_{t}").isNotNull(), F.col("alloc"))), F.lit(0))
            .cast("long")
            .alias(f"filled_{t}")
            for t in targets
        ],
    )
    used_a = matched.groupBy(*ident, *[F.col(f"_e_{t}").alias(t) for t in targets]).agg(F.sum("alloc").alias("used"))
    # Leftovers per identity after the fill matches.
    before_left = (
        left_b.where(~changes)
        .select(*ident, F.col("lb").alias("rb"))
        .unionByName(matched.where("lb > alloc").select(*ident, (F.col("lb") - F.col("alloc")).alias("rb")))
        .groupBy(*ident)
        .agg(F.sum("rb").alias("rb"))
    )
    after_left = (
        exact.where(F.col("la") > 0)
        .select(*ident, F.col("la").alias("ra"))
        .unionByName(used_a.select(*ident, (-F.col("used")).alias("ra")))
        .groupBy(*ident)
        .agg(F.sum("ra").alias("ra"))
    )
    per_ident = (
        before_left.alias("p")
        .join(after_left.alias("q"), _ns_equal("p", "q", ident), "full_outer")
        .select(F.coalesce(F.col("p.rb"), F.lit(0)).alias("rb"), F.coalesce(F.col("q.ra"), F.lit(0)).alias("ra"))
        .withColumn("unexpected", F.least("rb", "ra"))
    )
    leftovers = per_ident.agg(
        F.coalesce(F.sum("unexpected"), F.lit(0)).cast("long").alias("unexpected"),
        F.coalesce(F.sum(F.col("rb") - F.col("unexpected")), F.lit(0)).cast("long").alias("deleted"),
        F.coalesce(F.sum(F.col("ra") - F.col("unexpected")), F.lit(0)).cast("long").alias("inserted"),
    )
    unchanged = spark.range(1).select(F.lit(same.get["rows"] or 0).cast("long").alias("unchanged"))
    wide = one_row_union(one_row_union(unchanged, filled_rows), leftovers)
    names = ["unchanged", "filled", "unexpected", "deleted", "inserted", *[f"filled_{t}" for t in targets]]
    return wide.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("category"), F.coalesce(F.col(n), F.lit(0)).cast("long").alias("rows")) for n in names])).alias("_c")
    ).select("_c.category", "_c.rows")


def multiset_difference(a: DataFrame, b: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: ``only_a`` and ``only_b``, the rows of each side missing from the other
    as multisets (a row counts as many times as it occurs), compared on ``columns``.

    Rows are first compared by a 64-bit hash with a count per hash, which shuffles a
    few bytes per row. Only rows whose hash counts differ are then compared whole with
    ``exceptAll``, so the result is exact and identical tables cost two narrow
    aggregations.
    """
    cols = list(columns or a.columns)
    ha = a.select(*cols).withColumn("_h", F.xxhash64(*cols))
    hb = b.select(*cols).withColumn("_h", F.xxhash64(*cols))
    ca = ha.groupBy("_h").agg(F.count(F.lit(1)).alias("_na"))
    cb = hb.groupBy("_h").agg(F.count(F.lit(1)).alias("_nb"))
    differ = (
        ca.join(cb, "_h", "full_outer")
        .where(~F.coalesce(F.col("_na"), F.lit(0)).eqNullSafe(F.coalesce(F.col("_nb"), F.lit(0))))
        .select("_h")
    )
    sa = ha.join(differ, "_h", "left_semi").drop("_h")
    sb = hb.join(differ, "_h", "left_semi").drop("_h")
    only_a = sa.exceptAll(sb).agg(F.count(F.lit(1)).cast("long").alias("only_a"))
    only_b = sb.exceptAll(sa).agg(F.count(F.lit(1)).cast("long").alias("only_b"))
    return one_row_union(only_a, only_b)


def sample_changes(
    before: DataFrame, after: DataFrame, key: str, pairs: Sequence[tuple[str, str]], per_mille: int = 10
) -> DataFrame:
    """A reviewable sample of changed targets: ``key``, and per pair the value before and
    after, for rows whose targets differ (null-safe).

    Rows are sampled by a hash of the key (``xxhash64(key) mod 1000 < per_mille``), so
    the same keys are chosen on every run and for both sides; sampling is the purpose
    here. Both sides are filtered by the hash before the join, so only the sampled share
    of the table is shuffled.
    """
    picked = F.pmod(F.xxhash64(F.col(key)), F.lit(1000)) < F.lit(per_mille)
    targets = [t for _, t in pairs]
    b = before.where(picked).select(key, *[F.col(t).alias(f"{t}_before") for t in targets])
    a = after.where(picked).select(key, *[F.col(t).alias(f"{t}_after") for t in targets])
    differs = None
    for t in targets:
        one = ~F.col(f"{t}_before").eqNullSafe(F.col(f"{t}_after"))
        differs = one if differs is None else differs | one
    cols = [key]
    for t in targets:
        cols += [f"{t}_before", f"{t}_after"]
    return b.join(a, key).where(differs).select(*cols)


RETENTION_CATEGORIES = ("kept", "deleted_expired", "deleted_unexpired", "kept_expired", "inserted")


def validate_retention(before: DataFrame, after: DataFrame, time: str, cutoff: Column) -> DataFrame:
    """After a delete: every row of ``before`` against ``after`` as multisets of whole rows.

    ``kept`` rows are in both and not expired; ``deleted_expired`` left and were expired
    (intended); ``deleted_unexpired`` left but were not expired (wrongly deleted);
    ``kept_expired`` stayed although expired (held or not yet reached); ``inserted``
    appear only after. Always five rows. Rows are reduced to distinct rows with counts
    before the one null-safe join, so repeated rows cost one group each.
    """
    from bulkops.functions import expired

    cols = before.columns
    b = before.groupBy(*cols).agg(F.count(F.lit(1)).alias("_nb"))
    a = after.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_na"))
    both = (
        b.alias("b")
        .join(a.alias("a"), _ns_equal("b", "a", cols), "full_outer")
        .select(
            F.coalesce(F.col(f"b.{time}"), F.col(f"a.{time}")).alias(time),
            F.coalesce(F.col("b._nb"), F.lit(0)).alias("_nb"),
            F.coalesce(F.col("a._na"), F.lit(0)).alias("_na"),
        )
        .withColumn("_both", F.least("_nb", "_na"))
        .withColumn("_gone", expired(time, cutoff))
    )
    totals = both.agg(
        F.coalesce(F.sum(F.when(~F.col("_gone"), F.col("_both"))), F.lit(0)).cast("long").alias("kept"),
        F.coalesce(F.sum(F.when(F.col("_gone"), F.col("_nb") - F.col("_both"))), F.lit(0)).cast("long").alias("deleted_expired"),
        F.coalesce(F.sum(F.when(~F.col("_gone"), F.col("_nb") - F.col("_both"))), F.lit(0)).cast("long").alias("deleted_unexpired"),
        F.coalesce(F.sum(F.when(F.col("_gone"), F.col("_both"))), F.lit(0)).cast("long").alias("kept_expired"),
        F.coalesce(F.sum(F.col("_na") - F.col("_both")), F.lit(0)).cast("long").alias("inserted"),
    )
    return totals.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("category"), F.col(n).alias("rows")) for n in RETENTION_CATEGORIES])).alias("_c")
    ).select("_c.category", "_c.rows")


def check_delete_conditions(df: DataFrame, expired: Column, conditions: dict[str, Column]) -> DataFrame:
    """Before a delete: which conditions select only expired rows. One row per condition.

    Columns: condition, selected_rows, fresh_rows (selected though not expired), missed_rows
    (expired but not selected), safe. A condition that is null for a row does not select it.
    """
    old = F.coalesce(expired, F.lit(False))
    hits = {name: F.coalesce(c, F.lit(False)) for name, c in conditions.items()}
    counts = [
        F.struct(
            F.lit(name).alias("condition"),
            F.count_if(hit).cast("long").alias("selected_rows"),
            F.count_if(hit & ~old).cast("long").alias("fresh_rows"),
            F.count_if(old & ~hit).cast("long").alias("missed_rows"),
        )
        for name, hit in hits.items()
    ]
    return df.agg(F.array(*counts).alias("_c")).select(F.inline("_c")).withColumn("safe", F.col("fresh_rows") == 0)


def refuse_unsafe_delete(report: DataFrame, condition: str) -> None:
    """Raise unless ``condition`` is safe in a report of :func:`check_delete_conditions`."""
    row = report.where(F.col("condition") == condition).first()
    if row is None or not row["safe"]:
        raise ValueError(f"delete condition {condition!r} is not known to spare fresh rows")

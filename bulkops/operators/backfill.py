"""Backfill transforms: select pending rows and fill missing targets from their sources.

A backfill works on ``pairs`` of ``(source, target)`` columns. Pairs are independent: a
non-null target is never overwritten, even when it disagrees with its source, and a null
source leaves its target null. ``convert`` maps a source Column to a target Column; the
default turns epoch microseconds into an instant.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bulkops.functions import any_pending, convertible, epoch_to_timestamp, fill_target

Pairs = Sequence[tuple[str, str]]
Convert = Callable[[Column], Column]


def pending_rows(df: DataFrame, pairs: Pairs) -> DataFrame:
    """Rows where some pair has a null target and a non-null source."""
    return df.where(any_pending(pairs))


def changes_row(pairs: Pairs) -> Column:
    """True when filling would turn at least one target of the row from null to non-null."""
    cond = None
    for source, target in pairs:
        one = F.col(target).isNull() & convertible(F.col(source))
        cond = one if cond is None else (cond | one)
    return cond


def fill_missing(df: DataFrame, pairs: Pairs, convert: Convert = epoch_to_timestamp) -> DataFrame:
    """Fill each null target from its own source; filled targets are kept."""
    return df.withColumns({t: fill_target(s, t, convert) for s, t in pairs})


def update_range(
    df: DataFrame, key: str, lo: int, hi: int, pairs: Pairs, convert: Convert = epoch_to_timestamp
) -> DataFrame:
    """One range batch: fill targets of rows with ``lo <= key <= hi``; other rows unchanged.

    A projection only, so it never shuffles.
    """
    inside = F.col(key).between(F.lit(lo), F.lit(hi))
    return df.withColumns(
        {t: F.when(inside, fill_target(s, t, convert)).otherwise(F.col(t)) for s, t in pairs}
    )


def update_by_keys(
    df: DataFrame,
    keys: DataFrame,
    key: str,
    pairs: Pairs,
    key_col: str | None = None,
    changed_col: str | None = "changed",
    convert: Convert = epoch_to_timestamp,
    keys_bounded: bool = False,
) -> DataFrame:
    """Fill the rows whose key is listed in ``keys`` and flag the rows that changed.

    A key listed several times counts once; null keys are ignored. Pass
    ``keys_bounded=True`` when the key list has a known small bound (a claimed batch),
    which broadcasts it; otherwise the optimizer picks the join from its size.
    """
    kc = key_col or key
    listed = (
        keys.where(F.col(kc).isNotNull())
        .select(F.col(kc).alias(key))
        .distinct()
        .withColumn("_listed", F.lit(True))
    )
    if keys_bounded:
        listed = F.broadcast(listed)
    joined = df.join(listed, key, "left")
    hit = F.coalesce(F.col("_listed"), F.lit(False))
    if changed_col:
        # The flag reads the targets before they are filled.
        joined = joined.withColumn(changed_col, hit & changes_row(pairs))
    out = joined.withColumns(
        {t: F.when(hit, fill_target(s, t, convert)).otherwise(F.col(t)) for s, t in pairs}
    )
    return out.select(*df.columns, *([changed_col] if changed_col else []))

def instants(df: DataFrame, key: str, pairs: Pairs, suffix: str = "_instant") -> DataFrame:
    """Each source next to its converted instant (``created_at`` -> ``created_instant``)."""
    cols = [F.col(key)]
    for source, _ in pairs:
        base = source[:-3] if source.endswith("_at") else source
        cols += [F.col(source), epoch_to_timestamp(F.col(source)).alias(base + suffix)]
    return df.select(*cols)

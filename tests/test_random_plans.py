"""Batch plans against brute force on random keys, including the ends of the bigint range."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bulkops.plans.ranges import range_batches
from bulkops.plans.ranking import global_rank

MINL, MAXL = -(2**63), 2**63 - 1
keys = st.one_of(
    st.integers(min_value=-1000, max_value=50_000),
    st.integers(min_value=MAXL - 10, max_value=MAXL),
    st.integers(min_value=MINL, max_value=MINL + 10),
)
SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_ranges(ids, size):
    lo, hi = min(ids), max(ids)
    out = Counter()
    for i in ids:
        out[(i - lo) // size + 1] += 1
    return sorted((n, lo + (n - 1) * size, min(lo + n * size - 1, hi), c) for n, c in out.items())


@SETTINGS
@given(ids=st.lists(keys, min_size=1, max_size=60), size=st.sampled_from([1, 7, 1000, 5000, 2**62]))
def test_range_batches_match_brute_force(spark, ids, size):
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    if (max(ids) - min(ids)) // size + 1 > MAXL:
        # Batch numbers would not fit a bigint: the plan refuses instead of overflowing.
        with pytest.raises(ValueError):
            range_batches(df, "id", F.lit(True), size)
        return
    got = sorted(
        (r["batch_no"], r["from_id"], r["to_id"], r["expected_rows"])
        for r in range_batches(df, "id", F.lit(True), size).collect()
    )
    assert got == brute_ranges(ids, size)


@SETTINGS
@given(ids=st.lists(keys, min_size=1, max_size=80, unique=True), ranges=st.sampled_from([1, 3, 8]))
def test_global_rank_matches_sorting(spark, ids, ranges):
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    got = {r["id"]: r["rank"] for r in global_rank(df, ["id"], ranges=ranges).collect()}
    assert got == {k: n for n, k in enumerate(sorted(ids), start=1)}


def test_range_batches_refuse_batch_numbers_beyond_bigint(spark):
    df = spark.createDataFrame([(0,), (MAXL,)], "id long")
    with pytest.raises(ValueError):
        range_batches(df, "id", F.lit(True), 1)
    assert len(range_batches(df, "id", F.lit(True), 2).collect()) == 2

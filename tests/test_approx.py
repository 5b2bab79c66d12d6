"""Approximate plans checked against exact answers computed by brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from bulkops.functions import any_pending
from bulkops.ledger import backfill
from bulkops.ledger.common import PAIRS, load


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _pending_ids(spark, data_dir):
    return sorted(r[0] for r in load(spark, data_dir, "transaction_log").where(any_pending(PAIRS)).select("id").collect())


def test_approx_rank_batches_cover_and_balance(spark, data_dir):
    ids = _pending_ids(spark, data_dir)
    p = len(ids)
    batches = backfill.approx_rank_batches(spark, data_dir).orderBy("batch_no").collect()
    assert len(batches) <= math.ceil(p / 5000)
    assert [b["batch_no"] for b in batches] == list(range(1, len(batches) + 1))
    pending = set(ids)
    covered = 0
    for i, b in enumerate(batches):
        assert b["from_id"] in pending and b["to_id"] in pending and b["from_id"] <= b["to_id"]
        if i:
            assert b["from_id"] > batches[i - 1]["to_id"]
        inside = sum(1 for x in ids if b["from_id"] <= x <= b["to_id"])
        assert inside == b["rows"]
        covered += inside
        if i < len(batches) - 1:
            assert abs(b["rows"] - 5000) <= 0.02 * p
    assert covered == p


def test_key_quantiles_within_rank_error(spark, data_dir):
    ids = _pending_ids(spark, data_dir)
    p = len(ids)
    for row in backfill.key_quantiles_approx(spark, data_dir).collect():
        target = math.ceil(row["percentile"] * p)
        lo = ids.index(row["id"]) + 1
        hi = len(ids) - ids[::-1].index(row["id"])
        # Any rank the value occupies (repeated ids occupy several) may be the one meant.
        assert min(abs(r - target) for r in (lo, hi, min(max(target, lo), hi))) <= 0.001 * p + 1


def test_distinct_accounts_within_five_percent(spark, data_dir):
    got = backfill.distinct_accounts_approx(spark, data_dir).first()
    rows = load(spark, data_dir, "transaction_log").where(any_pending(PAIRS))
    exact = rows.where(F.col("account_id").isNotNull()).select("account_id").distinct().count()
    assert got["pending_rows"] == rows.count()
    assert abs(got["accounts"] - exact) <= 0.05 * exact


def test_approx_rank_batches_single_batch(spark, small_dir):
    got = backfill.approx_rank_batches(spark, small_dir).collect()
    ids = _pending_ids(spark, small_dir)
    assert [(r["batch_no"], r["from_id"], r["to_id"], r["rows"]) for r in got] == [(1, ids[0], ids[-1], len(ids))]

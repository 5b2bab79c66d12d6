"""SimHash groups against a comparison of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from bulkops.llm.simhash import close_fingerprints, fingerprint, simhash_groups, spanning_links


def groups(members, links):
    root = {m: m for m in members}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        root[max(top(a), top(b))] = min(top(a), top(b))
    return {m: top(m) for m in members}


def all_close_pairs(members):
    return [(a, b) for i, a in enumerate(members) for b in members[:i] if (a ^ b).bit_count() <= 3]


def crowded_fingerprints(n=600):
    """Random values, chains that drift away bit by bit, and a dense crowd."""
    rng = np.random.default_rng(13)
    out = [int(x) for x in rng.integers(0, 1 << 64, n, np.uint64)]
    for start in out[:40]:
        for _ in range(6):
            for bit in rng.integers(0, 64, rng.integers(1, 6)):
                start ^= 1 << int(bit)
            out.append(start)
    for _ in range(n):
        out.append(out[0] ^ sum(1 << int(b) for b in set(rng.integers(0, 20, 6))))
    return sorted(set(out))


def signed(x):
    return x - (1 << 64) if x >> 63 else x


@pytest.mark.parametrize("block", [4096, 50])
def test_links_join_what_all_pairs_join(spark, block):
    members = crowded_fingerprints()
    df = spark.createDataFrame([(signed(m),) for m in members], "fingerprint long")
    found = [(a % (1 << 64), b % (1 << 64)) for a, b in close_fingerprints(df, block).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in found)
    assert groups(members, found) == groups(members, all_close_pairs(members))


def test_a_dense_group_gives_fewer_links_than_members():
    crowd = np.array([1 << k for k in range(64)], np.uint64)
    assert len(spanning_links(crowd)) == 63


def test_fingerprint_agrees_with_the_engine_hash(spark):
    """Majority bits of the hashes that Spark gives for the shingles."""
    text = "The quick\tbrown fox the QUICK brown fox jumps Été"
    words = text.replace("\t", " ").replace("T", "t").replace("QUICK", "quick").split(" ")
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)]
    hashes = [r[0] % (1 << 64) for r in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text.encode()) == expected


def test_odd_rows(spark):
    long_text = "many words in a very long text " * 30_000
    rows = [(5, None, "x"), (3, "", "x"), (4, " \n", None), (None, "one two", "x"), (9, "One\ttwo", "x"), (7, long_text, "x"), (8, long_text + "end", "x"), (8, long_text + "end", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = sorted((r["id"] or 0, r["component_id"]) for r in simhash_groups(spark, df).collect())
    assert found == [(0, 9), (3, 3), (4, 3), (5, 3), (7, 7), (8, 7), (8, 7), (9, 9)]
    assert simhash_groups(spark, df.limit(0)).count() == 0

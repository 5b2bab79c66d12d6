"""The prefix trie against one built in plain Python."""

import hashlib
import random
from collections import defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from bulkops.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def expected(rows, openings=True):
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    built = {}
    for c, own in turns.items():
        h = crc32(str(c).encode()) % 4 if openings else 0
        built[c] = turns.get(c - c % 20, [])[:h] + own[h:]
    members = defaultdict(list)
    for c in sorted(built):
        for d in range(len(built[c]) + 1):
            members[tuple(built[c][:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        words = len(node[-1][1].encode().split()) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[k] for k in children[node])
    return sorted(
        (
            cs[0], len(node), members[node[:-1]][0] if node else -1, len(cs), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(",".join(str(c) for c in cs if len(built[c]) == len(node)).encode()).hexdigest(),
        )
        for node, cs in members.items()
    )


def found(spark, rows, openings=True):
    turns = trie.ordered_turns(spark.createDataFrame(rows, SCHEMA))
    length = F.crc32(F.col("conv").cast("string").cast("binary")) % 4 if openings else F.lit(0)
    items = trie.with_shared_openings(turns, F.col("conv") - F.col("conv") % 20, length)
    return sorted(tuple(-1 if v is None else v for v in r) for r in trie.prefix_trie(spark, items).collect())


def conversations():
    rng = random.Random(12)
    rows = []
    for conv in range(0, 160):
        if conv in (40, 63):
            continue
        for turn in range(rng.choice([1, 2, 3, 4, 6])):
            rows.append((conv, turn, rng.choice(["user", "bot"]), rng.choice(["yes", "no no", " so it  is\n"]), "x"))
    return rows


@pytest.mark.parametrize("piece", [64, 2])
def test_matches_a_plain_trie(spark, monkeypatch, piece):
    """Also with pieces so short that most conversations are cut several times."""
    monkeypatch.setattr(trie, "PIECE", piece)
    monkeypatch.setattr(trie, "IDS_PER_CHUNK", 7)
    assert found(spark, conversations()) == expected(conversations())


def test_odd_rows(spark):
    long_one = [(900, t, "user", f"turn {t % 3}", None) for t in range(300)]
    copy = [(901, t, r, x, d) for _, t, r, x, d in long_one[:150]]
    rows = long_one + copy + [
        (None, 1, "user", "belongs to no conversation", None), (2, None, None, None, None), (2, 1, "user", "x" * 100_000, None),
        (3, None, "", "", None), (3, 1, "user", "again", None), (3, 1, "user", "again", None),
    ]
    assert found(spark, rows, openings=False) == expected(rows, openings=False)
    assert found(spark, []) == []

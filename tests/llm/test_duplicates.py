"""Exact and near duplicates against brute force on small made-up texts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from bulkops.llm.components import connected_components
from bulkops.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, possibly_frequent
from bulkops.llm.near_dedup import drop_near_duplicates, near_duplicates

DOCS = "doc_id long, text string, kept string, digest string, component_id string"


def table(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "k", "d", "c") for i, t in rows], DOCS)


def test_exact_groups(spark):
    rows = [(1, "Same Text"), (2, "same text"), (3, "SAME TEXT"), (4, "É"), (5, "é"), (6, None), (7, ""), (None, "alone"), (8, "x"), (8, "x")]
    found = {(r.id, r.group_size, r.keep_id, r.kept) for r in exact_duplicates(spark, table(spark, rows)).collect()}
    assert found == {
        (1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True), (4, 1, 4, True), (5, 1, 5, True),
        (6, 2, 7, False), (7, 2, 7, True), (None, 1, None, True), (8, 2, 8, True),
    }
    left = drop_exact_duplicates(spark, table(spark, rows))
    assert left.columns == ["doc_id", "text", "kept", "digest", "component_id"]
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, "alone"), (3, "SAME TEXT"), (4, "É"), (5, "é"), (7, ""), (8, "x")]


def test_frequent_texts_take_the_broadcast_path_with_the_same_result(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"text {i // 2}") for i in range(600)]
    split = exact_duplicates(spark, table(spark, rows), frequent_share=0.1)
    whole = exact_duplicates(spark, table(spark, rows), frequent_share=0.9)
    key = lambda df: sorted((r.id, r.keep_id, r.group_size, r.kept, r.n_kept) for r in df.collect())
    assert key(split) == key(whole)
    assert {r.keep_id for r in split.where("group_size = 200").collect()} == {597}


def test_a_hot_digest_is_among_the_frequent_ones(spark):
    text = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    digests = spark.range(0, 200_400, 1, 4).select(F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))
    hot = digests.first()["digest"]
    assert hot in {r["digest"] for r in possibly_frequent(digests, 0.002).collect()}


@pytest.mark.parametrize("find", [exact_duplicates, near_duplicates, drop_exact_duplicates, drop_near_duplicates])
def test_empty_table(spark, find):
    assert find(spark, table(spark, [])).collect() == []


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def brute_force(rows):
    root = {i: i for i, _ in rows}
    sets = {i: shingles(t) for i, t in rows}

    def top(i):
        return i if root[i] == i else top(root[i])

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and sets[i] and sets[j] and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return sorted((i, len(sets[i]), top(i), top(i) == i) for i in sets)


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(6))
    shared = [word() for _ in range(60)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "two words"), (4, "Two  WORDS"), (5, "two words more"), (6, "long " * 50_000)]
    for _ in range(30):
        base = [word() for _ in range(draw.randint(80, 160))] + draw.choice([[], shared])
        for _ in range(draw.randint(1, 5)):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 2, 30])):
                copy[draw.randrange(len(copy))] = word()
            rows.append((len(rows), " ".join(copy)))
    found = near_duplicates(spark, table(spark, rows)).select("id", "n_shingles", "component_id", "kept")
    assert sorted(map(tuple, found.collect())) == brute_force(rows)
    kept = {i for i, _, _, k in brute_force(rows) if k}
    assert {r.doc_id for r in drop_near_duplicates(spark, table(spark, rows)).collect()} == kept


@pytest.mark.parametrize("similarity", [0.60, 0.66, 0.70, 0.74])
def test_near_copies_inside_a_crowd_with_a_common_passage(spark, similarity):
    """Made-up texts that all share a passage; the last ones are near copies (0.78) of the first ones."""
    draw = random.Random(11)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(7))
    common = round(200 * 2 * similarity / (1 + similarity))
    passage = [word() for _ in range(common + 4)]
    texts = [passage + [word() for _ in range(200 - common)] for _ in range(1350)]
    for original in texts[:150]:
        copy = list(original)
        for at in range(draw.randrange(5, 30), 200, 39)[:5]:
            copy[at] = word()
        texts.append(copy)
    found = near_duplicates(spark, table(spark, [(i, " ".join(t)) for i, t in enumerate(texts)]))
    assert {r.id: r.component_id for r in found.collect()} == {i: i if i < 1350 else i - 1350 for i in range(1500)}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = dict(map(tuple, connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}

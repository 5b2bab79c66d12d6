"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of band hashes are computed per text; every pair of one band from each
collection is the key of one table. ``BANDS`` squared tables thus need only
``2 * BANDS * BAND_WIDTH`` minhashes, about the square root of what separate tables need.
Texts that share a key become candidates, and each candidate link is confirmed on the full
shingle sets.

Texts with equal shingle sets form one class first, so copies never meet in a table. Inside
a table key every class is first compared with the key's lowest and highest class only, which
joins groups of similar texts at a cost proportional to the rows, however large a group is.

Classes of a key that are then still in several groups may hide further links: near copies in
a crowd that shares a long passage, say. They are searched again by their rarest shingles (a
prefix filter). Two linked texts share at least one of them, and where the first one they share
stands in each text's order bounds how similar they can be. No link between classes that share
a table key is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkops.llm.common import keep_rows, row_key, staged
from bulkops.llm.components import connected_components
from bulkops.llm.shingles import mix, shingle_sets, small_batches

#: A link at the threshold similarity goes unseen with a probability of about
#: ``2 * (1 - 0.75 ** BAND_WIDTH) ** BANDS``, 0.0005; at a similarity of 0.85, 0.000005.
BANDS = 10
BAND_WIDTH = 2
SIMILARITY_PERCENT = 75
#: Shingles are ordered by how often they occur, counted in this many slots (a power of two).
#: Any fixed order finds all links; putting frequent shingles last keeps the candidates few.
COUNT_BITS = 20

_SIGNATURE = "id long, row_key long, n_shingles long, set_a long, set_b long, left array<long>, right array<long>"


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n = 2 * BANDS * BAND_WIDTH
    rng = np.random.default_rng(75)
    factor, shift = rng.integers(1, 1 << 63, (2, n), dtype=np.uint64)
    factor |= np.uint64(1)
    for batch in small_batches(batches):
        sets = shingle_sets(batch.column("text"))
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        low = np.zeros((len(sets), n), np.uint64)
        total = np.zeros((len(sets), 2), np.uint64)
        for i, s in enumerate(sets):
            if len(s):
                for k in range(n):
                    low[i, k] = ((s * factor[k] + shift[k]) >> np.uint64(16)).min()
                total[i] = mix(s).sum(dtype=np.uint64), mix(s ^ factor[0]).sum(dtype=np.uint64)
        bands = np.zeros((len(sets), 2 * BANDS), np.uint64)
        for k in range(BAND_WIDTH):
            bands = mix(bands * np.uint64(31) + low[:, k :: BAND_WIDTH])
        lists = [
            pa.FixedSizeListArray.from_arrays(pa.array(np.ascontiguousarray(part).view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))
            for part in (bands[:, :BANDS], bands[:, BANDS:])
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("row_key"), pa.array(sizes), *(pa.array(np.ascontiguousarray(total[:, k]).view(np.int64)) for k in (0, 1)), *lists],
            names=["id", "row_key", "n_shingles", "set_a", "set_b", "left", "right"],
        )


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        texts = [batch.column(c).dictionary_encode() for c in ("text_a", "text_b")]
        sets = [shingle_sets(t.dictionary) for t in texts]
        same = np.zeros(len(batch), dtype=bool)
        for i, (x, y) in enumerate(zip(*(t.indices.to_numpy() for t in texts))):
            x, y = sets[0][x], sets[1][y]
            if 100 * min(len(x), len(y)) >= SIMILARITY_PERCENT * max(len(x), len(y)):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                same[i] = 100 * shared >= SIMILARITY_PERCENT * (len(x) + len(y) - shared)
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(same))


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    for batch in small_batches(batches):
        for s in shingle_sets(batch.column("text")):
            np.add.at(counts, _slots(s), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["slot", "n"])


def _rare_shingles(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """The rarest shingles of each text, as many as it takes to share one with every linked text.

    ``rest`` counts the text's shingles from this one on: the most it can share with a text
    whose first common shingle this is. ``before`` is the shingle in front of it, in the same order.
    """
    found = texts.select("text").mapInArrow(_count_shingles, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    shared = spark.sparkContext.broadcast(counts)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = shingle_sets(batch.column("text"))
            sizes = np.array([len(s) for s in sets], np.int64)
            taken = sizes + 1 + (-SIMILARITY_PERCENT * sizes) // 100
            rare = [s[np.lexsort((s, shared.value[_slots(s)]))[:n]] for s, n in zip(sets, taken)]
            row = np.repeat(np.arange(len(sets)), taken)
            place = np.arange(len(row)) - np.repeat(np.cumsum(taken) - taken, taken)
            shingles = np.concatenate([np.empty(0, np.uint64), *rare]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c).take(pa.array(row)) for c in ("node", "root", "weight")),
                    pa.array(sizes[row]),
                    pa.array(sizes[row] - place),
                    pa.array(shingles),
                    pa.array(np.roll(shingles, 1), mask=place == 0),
                ],
                names=["node", "root", "weight", "size", "rest", "shingle", "before"],
            )

    return texts.select("node", "root", "weight", "text").mapInArrow(pick, "node long, root long, weight long, size long, rest long, shingle long, before long")


def _pairs_across_groups(rare: DataFrame) -> DataFrame:
    """Pairs of classes in different groups that can be similar enough, by a rare shingle they share."""
    percent = SIMILARITY_PERCENT
    # The smaller text of a linked pair has their first common shingle this early.
    early = F.col("rest") * (100 + percent) >= F.col("size") * (2 * percent)
    keys = (
        rare.groupBy("shingle")
        .agg(F.min("root").alias("low"), F.max("root").alias("high"), F.max(early).alias("early"), F.max(F.struct("weight", "root")).alias("main"))
        .where("low < high and early")
        .select("shingle", F.col("main.root").alias("main"))
    )
    met = rare.join(keys, "shingle").withColumn("in_main", F.col("root") == F.col("main"))
    # Members of a key's largest group never meet each other, only those outside it.
    x = met.where(early).withColumn("meets_main", F.explode(F.when(F.col("in_main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True))))).alias("x")
    y = met.alias("y")
    total = F.col("x.size") + F.col("y.size")
    return (
        x.join(
            y,
            (F.col("x.shingle") == F.col("y.shingle"))
            & (F.col("x.meets_main") == F.col("y.in_main"))
            & (F.col("x.root") != F.col("y.root"))
            # After a shared shingle this one is not their first, so the pair is already listed.
            & ~F.coalesce(F.col("x.before") == F.col("y.before"), F.lit(False))
            & (F.col("x.size") <= F.col("y.size"))
            & (F.col("x.size") * 100 >= F.col("y.size") * percent)
            & (F.least("x.rest", "y.rest") * (100 + percent) >= total * percent),
        )
        .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
        .distinct()
    )


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough.

    Merge joins at every size, because texts grow with the corpus.
    """
    return (
        pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")).hint("merge"), "b")
        .join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")).hint("merge"), "a")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(_confirm, "a long, b long")
    )


def _merged_groups(spark: SparkSession, pairs: DataFrame, texts: DataFrame, roots: DataFrame) -> DataFrame:
    """Groups (root) that a link between classes of one table key joins to another (merged).

    ``pairs`` hold each class of a key with the key's lowest class as ``a``; ``roots`` name the
    groups found so far.
    """
    others = pairs.join(roots.select(F.col("node").alias("b"), "root"), "b", "left").withColumn("root", F.coalesce("root", "b"))
    spread = others.groupBy("a").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    own = F.coalesce("root", "a")
    split = spread.join(roots.select(F.col("node").alias("a"), "root"), "a", "left").where((F.col("low") != own) | (F.col("high") != own)).select("a")
    nodes = pairs.join(split, "a", "left_semi").select(F.col("b").alias("node")).union(split).distinct()
    groups = staged(spark, nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "split-groups")
    weights = groups.groupBy("root").agg(F.count(F.lit(1)).alias("weight"))
    split_texts = staged(spark, texts.join(groups.join(weights, "root"), "node"), "split-texts")
    found = staged(spark, _pairs_across_groups(_rare_shingles(spark, split_texts)), "rare-candidates")
    links = _links(found, split_texts)
    for end in ("a", "b"):
        links = links.join(groups.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}")), end)
    merged = connected_components(spark, links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    return merged.select(F.col("node").alias("root"), F.col("root").alias("merged"))


def _table_keys(spark: SparkSession, classes: DataFrame) -> DataFrame:
    """The table keys (node, key) of every class that may share one with another class.

    Two classes only meet in a table if they have both of its bands in common. So the bands are
    compared first, and only those that several classes have are combined into keys.
    """
    sides = [F.struct(F.lit(side * BANDS + i).alias("place"), F.col(name)[i].alias("band")) for side, name in enumerate(("left", "right")) for i in range(BANDS)]
    bands = classes.select("node", F.explode(F.array(*sides)).alias("b")).select("node", F.xxhash64("b.place", "b.band").alias("band"), F.col("b.place").alias("place"))
    several = bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("band")
    # A merge join at every size: the shared bands grow with the corpus.
    common = staged(spark, bands.join(several.hint("merge"), "band", "left_semi"), "shared-bands")
    own = common.groupBy("node").agg(F.collect_list(F.struct("place", "band")).alias("bands"))
    left, right = F.filter("bands", lambda b: b["place"] < BANDS), F.filter("bands", lambda b: b["place"] >= BANDS)
    keys = F.flatten(F.transform(left, lambda x: F.transform(right, lambda y: F.xxhash64(x["band"], y["band"]))))
    return staged(spark, own.select("node", F.explode(keys).alias("key")), "table-keys")


def near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the smallest id it is linked to, directly or through others.

    Texts are linked when their sets of five-word shingles have a Jaccard similarity of at
    least 0.75 (A-Z lower-cased; a text of fewer words is one shingle). Null and blank texts
    have no shingles, link with nothing and stay. Rows repeated with their id share one
    result; null ids count as larger than all others. An empty table gives an empty result.

    Columns: id, row_key, n_shingles, component_id, kept.
    """
    rows = docs.select(docs[id_col].cast("long").alias("id"), row_key(docs[id_col], docs[text_col]).alias("row_key"), docs[text_col].alias("text"))
    signed = staged(spark, rows.mapInArrow(_signatures, _SIGNATURE), "signatures")
    set_key = ["n_shingles", "set_a", "set_b"]
    classes = staged(
        spark,
        signed.where("n_shingles > 0")
        .groupBy(*set_key)
        .agg(F.min("id").alias("min_id"), F.min(F.struct("row_key", "left", "right")).alias("own"))
        .select(F.monotonically_increasing_id().alias("node"), *set_key, "min_id", "own.*"),
        "shingle-classes",
    )
    placed = _table_keys(spark, classes)
    shared = placed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    met = placed.join(shared.hint("merge"), "key")
    pairs = staged(
        spark,
        met.select(F.explode(F.array(F.struct(F.col("low").alias("a"), F.col("node").alias("b")), F.struct(F.col("node").alias("a"), F.col("high").alias("b")))).alias("p"))
        .select("p.*")
        .where("a < b")
        .distinct(),
        "candidates",
    )
    involved = staged(spark, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(classes.select("node", "row_key"), "node"), "compared-classes")
    # Copies of one row give equal texts; one of them is enough. All texts are shuffled here, once.
    texts = rows.select("row_key", "text").join(involved.hint("merge"), "row_key").dropDuplicates(["node"]).select("node", "text")
    texts = staged(spark, texts, "compared-texts")
    roots = connected_components(spark, _links(pairs, texts))
    merged = _merged_groups(spark, pairs, texts, roots)
    grouped = classes.select("node", *set_key, "min_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    grouped = grouped.join(merged, "root", "left").withColumn("root", F.coalesce("merged", "root"))
    lowest = grouped.groupBy("root").agg(F.min("min_id").alias("component_id"))
    label = grouped.join(lowest, "root").select(*set_key, "component_id")
    return (
        signed.select("id", "row_key", *set_key)
        .join(label, set_key, "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")))
        .select("id", "row_key", "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Rows that repeat this id, and groups in which no row has an id, are kept whole; remove exact
    duplicates first to avoid the former.
    """
    found = staged(spark, near_duplicates(spark, docs, id_col, text_col).where("kept"), "near-kept")
    return keep_rows(docs, found, id_col, text_col)

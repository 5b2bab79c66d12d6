"""The trie of conversation prefixes, with the tokens that sharing each prefix would save.

Sequences are cut at half their depth, again and again, as in the van Emde Boas layout of a tree.
At each cut the part above gets a name, and the part below hangs on that name: the upper trie and
the forests under it are then tries of half the height that are built side by side. Once they
are at most ``PIECE`` deep, each is built from short, bounded runs of rows. Afterwards totals are
grafted upward over the same cuts. A sequence with very many items is thus spread over tasks.

A node is carried by the smallest sequence that runs through it. The nodes a sequence carries are
the lowest ones on its path, so their total is added once to every node above them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bulkops.llm.common import staged
from bulkops.plans.ranking import global_rank

#: Depth of the pieces whose rows are sorted together.
PIECE = 64
#: Ids that end at one node are joined into texts of at most this many before they meet.
IDS_PER_CHUNK = 8192

NODE, PARENT = ["node_a", "node_b"], ["parent_a", "parent_b"]


def ordered_turns(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Each turn with its place in the conversation, from 0, and a digest instead of its text.

    Turns are ordered by number, null first; equal numbers by role, start of the text and digest.
    Null roles and texts count as empty. Rows without a conversation id belong to none and are
    left out.

    Columns: conv, place, item_a, item_b, words.
    """
    said, by = F.coalesce(turns[text], F.lit("")), F.coalesce(turns[role], F.lit(""))
    rows = turns.where(turns[conv].isNotNull()).select(
        turns[conv].cast("long").alias("conv"),
        turns[turn].alias("turn"),
        by.alias("role"),
        F.substring(said, 1, 64).alias("start"),
        F.xxhash64(by, said).alias("item_a"),
        F.xxhash64(F.lit(1), said, by).alias("item_b"),
        F.regexp_count(said, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    ranked = global_rank(rows, ["conv", F.col("turn").asc_nulls_first(), "role", "start", "item_a", "item_b"])
    first = ranked.groupBy("conv").agg(F.min("rank").alias("first"))
    return ranked.join(first, "conv").select("conv", (F.col("rank") - F.col("first")).alias("place"), "item_a", "item_b", "words")


def _carried(
    spark: SparkSession, pieces: DataFrame, names: Sequence[str], combine: Callable, merge: Callable, down: bool
) -> DataFrame:
    """Replace each piece's values by those of all pieces above it (``down``) or below it, combined.

    The pieces of a sequence are halved until one is left; at each cut one half hands its combined
    values to the pieces of the other. Pieces that get nothing are left out.
    """
    pieces = staged(spark, pieces, "pieces")
    last = pieces.agg(F.max("piece")).first()[0] or 0
    got = None
    half = 1 << max(0, int(last).bit_length() - 1)
    while last and half:
        side = F.floor(F.col("piece") / half) % 2
        pair = F.floor(F.col("piece") / (2 * half)).alias("pair")
        given = pieces.where(side == (0 if down else 1)).groupBy("conv", pair).agg(*[combine(c).alias(c) for c in names])
        takers = pieces.where(side == (1 if down else 0)).select("conv", "piece", pair)
        taken = takers.join(given, ["conv", "pair"]).select("conv", "piece", *names)
        got = taken if got is None else got.unionByName(taken)
        half >>= 1
    if got is None:
        return pieces.limit(0)
    return got.groupBy("conv", "piece").agg(*[merge(c).alias(c) for c in names])


def _named(spark: SparkSession, items: DataFrame) -> DataFrame:
    """Every row with the names of its node and its parent, which stand for all items up to there."""
    root = F.col("depth") == 0
    marks = [F.when(root, F.lit(0)).otherwise(F.xxhash64("depth", *order)).cast("long") for order in (["item_a", "item_b"], ["item_b", "item_a"])]
    rows = staged(
        spark,
        items.select("conv", "depth", F.floor(F.col("depth") / PIECE).cast("long").alias("piece"), marks[0].alias("mark_a"), marks[1].alias("mark_b"), "words"),
        "sequence-items",
    )
    # Only sequences that go on below a cut need names for what is above it.
    longer = rows.where("piece > 0").select("conv").distinct()
    pieces = rows.join(longer, "conv", "left_semi").groupBy("conv", "piece").agg(F.bit_xor("mark_a").alias("above_a"), F.bit_xor("mark_b").alias("above_b"))
    above = _carried(spark, pieces, ["above_a", "above_b"], F.bit_xor, F.bit_xor, down=True)
    so_far = Window.partitionBy("conv", "piece").orderBy("depth")
    named = rows.join(above, ["conv", "piece"], "left")
    for end in "ab":
        node = F.bit_xor(f"mark_{end}").over(so_far).bitwiseXOR(F.coalesce(f"above_{end}", F.lit(0)))
        named = named.withColumn(f"node_{end}", node).withColumn(f"parent_{end}", F.col(f"node_{end}").bitwiseXOR(F.col(f"mark_{end}")))
    return staged(spark, named.select("conv", "depth", "piece", *NODE, *PARENT, "words"), "named-items")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined chunks of each node; rows come sorted by node and chunk."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
            if (a, b) == node:
                digest.update(b"," + ids.encode())
            else:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(ids.encode())
        yield _digest_rows(done)
    if node is not None:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([("node_a", pa.int64()), ("node_b", pa.int64()), ("ends_sha256", pa.string())])
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(schema)], schema=schema)


def _ends(named: DataFrame) -> DataFrame:
    """Per node where sequences end: the digest of their ids, in order."""
    last = named.groupBy("conv").agg(F.max(F.struct("depth", *NODE)).alias("end")).select("conv", "end.*")
    chunks = last.groupBy(*NODE, F.floor(F.col("conv") / IDS_PER_CHUNK).alias("chunk")).agg(
        F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("ids")
    )
    sorted_chunks = chunks.repartition(*NODE).sortWithinPartitions(*NODE, "chunk")
    return sorted_chunks.select(*NODE, "ids").mapInArrow(_digests, "node_a long, node_b long, ends_sha256 string")


def _grafted(spark: SparkSession, named: DataFrame, nodes: DataFrame) -> DataFrame:
    """Leaves and saved tokens in the subtree of every node."""
    totals = ["n_leaves", "saved_tokens"]
    own = nodes.select("conv", "depth", F.floor(F.col("depth") / PIECE).cast("long").alias("piece"), *NODE, *totals)
    longer = own.where("piece > 0").select("conv").distinct()
    pieces = own.join(longer, "conv", "left_semi").groupBy("conv", "piece").agg(*[F.sum(c).alias(c) for c in totals])
    below = _carried(spark, pieces, totals, F.sum, F.sum, down=False)
    renamed = below.select("conv", "piece", *[F.col(c).alias(f"{c}_below") for c in totals])
    onward = Window.partitionBy("conv", "piece").orderBy(F.desc("depth"))
    chain = own.join(renamed, ["conv", "piece"], "left").select(
        "conv", "depth", *NODE, *[(F.sum(c).over(onward) + F.coalesce(f"{c}_below", F.lit(0))).alias(c) for c in totals]
    )
    chain = staged(spark, chain, "carried-nodes")
    tops = chain.groupBy("conv").agg(F.min_by(F.struct(*totals), "depth").alias("top"), F.min("depth").alias("top_depth"))
    grafts = named.join(tops, "conv").where("depth < top_depth").select(*NODE, "top.*")
    return chain.select(*NODE, *totals).unionByName(grafts).groupBy(*NODE).agg(*[F.sum(c).alias(c) for c in totals])


def prefix_trie(spark: SparkSession, items: DataFrame) -> DataFrame:
    """One row per distinct prefix of the sequences in ``items``.

    ``items`` has columns conv, depth, item_a, item_b and words: one row of depth 0 for every
    sequence, empty ones included, and its items from depth 1 on. Two sequences share a node as
    far as their items are equal. Sequences that are equal as a whole share all nodes. Without
    any sequence there is no node.

    Columns: conv_id (the smallest sequence through the node), depth, parent_conv_id (null at the
    root), n_convs, n_children, n_leaves (childless nodes in the subtree), saved_tokens (words of
    each item times the further sequences that share it, over the subtree) and ends_sha256 (of the
    comma-joined ids of the sequences that end here).
    """
    named = _named(spark, items)
    found = named.groupBy(*NODE).agg(
        F.min("conv").alias("conv"), F.first("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
        F.first("words").alias("words"), *[F.first(c).alias(c) for c in PARENT],
    )
    found = staged(spark, found, "trie-nodes")
    children = found.where("depth > 0").groupBy(*[F.col(p).alias(n) for p, n in zip(PARENT, NODE)]).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = staged(
        spark,
        found.join(children, NODE, "left").withColumns(
            {
                "n_children": F.coalesce("n_children", F.lit(0)).cast("long"),
                "n_leaves": F.col("n_children").isNull().cast("long"),
                "saved_tokens": (F.col("n_convs") - 1) * F.col("words"),
            }
        ),
        "trie-values",
    )
    parents = nodes.select(*[F.col(n).alias(p) for p, n in zip(PARENT, NODE)], F.col("conv").alias("parent_conv_id"))
    above = nodes.where("depth > 0").join(parents, PARENT).select(*NODE, "parent_conv_id")
    return (
        nodes.drop("n_leaves", "saved_tokens")
        .join(above, NODE, "left")
        .join(_grafted(spark, named, nodes), NODE)
        .join(_ends(named), NODE, "left")
        .select(
            F.col("conv").alias("conv_id"),
            F.col("depth").cast("long").alias("depth"),
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )


def with_shared_openings(turns: DataFrame, base: Column, length: Column) -> DataFrame:
    """Replace the first ``length`` turns of every conversation by those of conversation ``base``.

    ``turns`` come from :func:`ordered_turns`; ``base`` and ``length`` (at most 3) are made from
    column conv. Where the base has fewer turns all of them are taken, where it is missing none.
    Returns the items of :func:`prefix_trie`.
    """
    item = ["item_a", "item_b", "words"]
    size = turns.groupBy("conv").agg(F.count(F.lit(1)).alias("turns"))
    convs = size.select("conv", base.alias("base"), length.cast("long").alias("cut"))
    convs = convs.join(size.select(F.col("conv").alias("base"), F.col("turns").alias("base_turns")), "base", "left")
    convs = convs.select("conv", "base", "cut", F.least("cut", F.coalesce("base_turns", F.lit(0))).alias("opening"))
    openings = turns.where("place < 3").select(F.col("conv").alias("base"), "place", *item)
    shared = convs.join(openings, "base").where("place < cut").select("conv", (F.col("place") + 1).alias("depth"), *item)
    own = turns.join(convs, "conv").where("place >= cut").select("conv", (F.col("opening") + F.col("place") - F.col("cut") + 1).alias("depth"), *item)
    zero = F.lit(0).cast("long")
    starts = convs.select("conv", zero.alias("depth"), *[zero.alias(c) for c in item])
    return starts.unionByName(shared).unionByName(own)

"""Near-duplicate documents by SimHash fingerprints, with links found by the pigeonring principle.

A fingerprint of 64 bits stands in a ring of eight segments of eight bits. If two fingerprints
differ in at most ``MAX_BITS`` bits, then from some segment on every chain of consecutive
segments stays within its share of that budget: the first two segments are equal and the next
three differ in at most one bit, so one half of those 24 bits is equal too. Each fingerprint is
therefore looked up under two keys of 28 bits per starting segment, and only fingerprints that
share a key are compared in full. No link is missed.

Equal fingerprints are one entry from the start. Inside a key, links are followed from one
fingerprint to the next and each one found is set aside, so a key yields fewer links than it has
members. Keys with very many members are compared block by block in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bulkops.llm.common import staged
from bulkops.llm.components import connected_components

SHINGLE_WORDS = 3
SEED = 42
MAX_BITS = 3
SEGMENT_BITS = 8
#: Members of one key are compared in blocks of about this many.
BLOCK = 4096
#: Shingles hashed at a time, which bounds the memory that a long text takes.
HASHED_AT_ONCE = 1 << 16


def fingerprint(text: bytes) -> int:
    """The SimHash of a text: a bit is set when more than half of its shingle hashes have it.

    Shingles are runs of three words (A-Z lower-cased, split at ASCII white space), repeats
    included; a text of fewer words is one shingle, and one without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    counts = np.zeros(64, np.int64)
    for lo in range(0, n, HASHED_AT_ONCE):
        part = words[lo : lo + HASHED_AT_ONCE + SHINGLE_WORDS - 1]
        shingles = zip(part, part[1:], part[2:]) if len(part) >= SHINGLE_WORDS else [part]
        hashes = np.array([xxh64_intdigest(b" ".join(s), SEED) for s in shingles], np.dtype("<u8"))
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        found = np.array([fingerprint(t.as_py() or b"") for t in texts], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], names=["id", "fingerprint"])


def _near(members: np.ndarray, one: np.uint64) -> np.ndarray:
    return np.bitwise_count(members ^ one) <= MAX_BITS


def spanning_links(members: np.ndarray) -> list[tuple[np.uint64, np.uint64]]:
    """Links that join the fingerprints exactly as all their close pairs would, at most one per member."""
    links, rest = [], members
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = _near(rest, one)
            if near.any():
                found, rest = rest[near], rest[~near]
                links += [(one, other) for other in found]
                reached += list(found)
    return links


def _links_in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside each group of rows with equal key and cell; the rows come sorted by both."""

    def links(keys: np.ndarray, members: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        starts, ends = np.concatenate(([0], edges)), np.concatenate((edges, [len(keys)]))
        twos = starts[ends - starts == 2]
        twos = twos[_near(members[twos], members[twos + 1])]
        found = [np.stack((members[twos], members[twos + 1]), axis=1)]
        for k in np.flatnonzero(ends - starts > 2):
            found.append(np.array(spanning_links(members[starts[k] : ends[k]]), np.uint64).reshape(-1, 2))
        pairs = np.concatenate(found).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], names=["a", "b"])

    keys, members = np.empty((0, 2), np.int64), np.empty(0, np.uint64)
    for batch in batches:
        new = np.stack([batch.column(c).to_numpy() for c in ("key", "cell")], axis=1)
        keys = np.concatenate((keys, new))
        members = np.concatenate((members, batch.column("fingerprint").to_numpy().view(np.uint64)))
        # The last group may go on in the next batch.
        done = len(keys) - int((keys == keys[-1:]).all(axis=1)[::-1].argmin()) if (keys != keys[-1:]).any() else 0
        if done:
            yield links(keys[:done], members[:done])
            keys, members = keys[done:], members[done:]
    if len(keys):
        yield links(keys, members)


def _placed(distinct: DataFrame) -> DataFrame:
    """Each fingerprint under its keys: start segment, two equal segments, and half of the next three."""
    value = F.col("fingerprint")
    keys = []
    for start in range(0, 64, SEGMENT_BITS):
        turned = F.shiftleft(value, start).bitwiseOR(F.shiftrightunsigned(value, 64 - start)) if start else value
        equal = F.shiftleft(F.shiftrightunsigned(turned, 48), 12)
        for half, shift in enumerate((36, 24)):
            part = F.shiftrightunsigned(turned, shift).bitwiseAND(F.lit(0xFFF))
            keys.append(equal.bitwiseOR(part).bitwiseOR(F.lit((2 * start + half) << 28)))
    return distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key"))


def close_fingerprints(distinct: DataFrame, block: int = BLOCK) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join them as all pairs within ``MAX_BITS`` would."""
    placed = _placed(distinct)
    large = placed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block)
    large = large.select("key", F.ceil(F.col("n") / block).cast("long").alias("blocks"))
    # A member of block j belongs to one cell for each other block k, where the two blocks meet.
    own = F.pmod(F.xxhash64("fingerprint"), "blocks")
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.least(k, own) * F.col("blocks") + F.greatest(k, own))
    cells = F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(cells)
    return (
        placed.join(large, "key", "left")
        .select("key", F.explode(cells).alias("cell"), "fingerprint")
        .repartition("key", "cell")
        .sortWithinPartitions("key", "cell")
        .mapInArrow(_links_in_groups, "a long, b long")
    )


def simhash_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its fingerprint and the smallest id it is linked to, directly or through others.

    Documents are linked when their fingerprints differ in at most three bits. Null and blank
    texts have the fingerprint zero and are linked like any other. Repeated rows give repeated
    results, null ids are larger than all others, and an empty table gives an empty result.

    Columns: id, fingerprint (long), component_id.
    """
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    marked = staged(spark, rows.mapInArrow(_fingerprints, "id long, fingerprint long"), "fingerprints")
    distinct = staged(spark, marked.groupBy("fingerprint").agg(F.min("id").alias("min_id")), "distinct-fingerprints")
    roots = connected_components(spark, close_fingerprints(distinct))
    grouped = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = grouped.groupBy("root").agg(F.min("min_id").alias("component_id"))
    return marked.join(grouped.join(lowest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "id", "fingerprint", "component_id"
    )

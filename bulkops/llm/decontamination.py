"""Benchmark passages inside documents, found with the q-gram lemma.

A passage of n bytes that occurs with at most k edits shares at least ``n + 1 - q - k * q``
of its q-grams with the text, all within k diagonals of each other. Shared q-grams are
counted in overlapping diagonal bands; only bands that reach this bound are aligned, inside
the band, to measure the edits exactly. No occurrence within the budget can be missed.

Where one q-gram repeats at adjacent places, as in a line of dashes, the whole run counts at
once: two runs share at most as many q-grams as the shorter one has. Stretches of a text that
read alike are aligned once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkops.llm.shingles import byte_slices, mix

Q = 12
#: Edits allowed per byte of a passage.
EDIT_SHARE = 0.05
#: Benchmarks are searched in blocks of about this many bytes, which bounds what is broadcast.
BLOCK_BYTES = 16_000_000

#: Shared q-grams are counted this many at a time.
COUNTED_AT_ONCE = 1 << 21

_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[9:14] = 32  # white space counts as a blank


def _grams(folded: np.ndarray) -> np.ndarray:
    """A hash of the Q bytes that start at each position."""
    if len(folded) < Q:
        return np.empty(0, np.uint64)
    two = folded[:-1] | (folded[1:] << np.uint64(8))
    four = two[:-2] | (two[2:] << np.uint64(16))
    return mix((four[:-8] | (four[4:-4] << np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + four[8:])


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and sizes of the stretches in which no column changes."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    starts = np.flatnonzero(new)
    return starts, np.diff(np.append(starts, len(new)))


def _chunks(sizes: np.ndarray) -> Iterator[slice]:
    """Consecutive rows whose sizes add up to about ``COUNTED_AT_ONCE``."""
    starts, rows = _runs(np.cumsum(sizes) // COUNTED_AT_ONCE)
    return (slice(a, a + n) for a, n in zip(starts.tolist(), rows.tolist()))


def _spread(times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's number as often as ``times`` says, and a count from 0 within the row."""
    row = np.repeat(np.arange(len(times)), times)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)


def _totals(key: np.ndarray, amount: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns of ``key`` with the sum of their amounts."""
    order = np.lexsort(key)
    key = key[:, order]
    starts, _ = _runs(*key)
    return key[:, starts], np.add.reduceat(amount[order], starts)


class PassageIndex:
    """Runs of equal q-grams of a set of passages; those shorter than Q bytes are left out.

    Passages and searched texts must be lower-cased already.
    """

    def __init__(self, passages: list[tuple[int, str]]):
        self.ids = [i for i, _ in passages]
        self.texts = [_FOLD[np.frombuffer(t.encode(), np.uint8)].astype(np.uint8) for _, t in passages]
        sizes = np.array([len(t) for t in self.texts], dtype=np.int64)
        self.edits = np.minimum((EDIT_SHARE * sizes).astype(np.int64), np.maximum(0, (sizes - Q) // Q))
        self.least = sizes + 1 - Q - self.edits * Q
        grams = [_grams(t.astype(np.uint64)) for t in self.texts]
        codes = np.concatenate([np.empty(0, np.uint64), *grams])
        item, place = _spread(np.array([len(g) for g in grams], dtype=np.int64))
        starts, run = _runs(codes, item)
        order = np.argsort(codes[starts], kind="stable")
        starts, self.run = starts[order], run[order]
        self.item, self.place = item[starts], place[starts]
        self.codes, self.first, self.count = np.unique(codes[starts], return_index=True, return_counts=True)
        self.filter = np.zeros(1 << 22, dtype=bool)
        self.filter[self.codes >> np.uint64(42)] = True

    def search(self, data: np.ndarray, bounds: np.ndarray) -> list[dict[int, int]]:
        """For each text the passages in it and the fewest edits each occurs with."""
        out: list[dict[int, int]] = [{} for _ in bounds[1:]]
        folded = _FOLD[data]
        grams = _grams(folded)
        at = np.flatnonzero(self.filter[grams >> np.uint64(42)])
        slot = np.searchsorted(self.codes, grams[at])
        hit = slot < len(self.codes)
        hit[hit] = self.codes[slot[hit]] == grams[at][hit]
        at, slot = at[hit], slot[hit]
        text = np.searchsorted(bounds, at, side="right") - 1
        inside = at + Q <= bounds[text + 1]
        at, slot, text = at[inside], slot[inside], text[inside]
        if not len(at):
            return out
        starts, run = _runs(slot, text, at - np.arange(len(at)))
        key, shared = self._shared_grams((at - bounds[text])[starts], run, slot[starts], text[starts])
        small, known = folded.astype(np.uint8), {}
        for b, i, t in key[:, shared >= self.least[key[1]]].T.tolist():
            k = int(self.edits[i])
            if out[t].get(self.ids[i], k + 1) == 0:
                continue
            low = b * (k + 1) - k
            stretch = _stretch(small[bounds[t] : bounds[t + 1]], low, len(self.texts[i]) + 4 * k + 2)
            same = (i, stretch.tobytes())
            if same not in known:
                known[same] = _banded_distance(self.texts[i], stretch)
            if known[same] <= k:
                out[t][self.ids[i]] = min(known[same], out[t].get(self.ids[i], k))
        return out

    def _shared_grams(self, at: np.ndarray, run: np.ndarray, slot: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The diagonal bands (band, item, text) that hold shared q-grams, and at most how many.

        Bands are two steps wide and start at every step, so each diagonal lies in two.
        """
        found = []
        for rows in _chunks(self.count[slot]):
            row, nth = _spread(self.count[slot[rows]])
            entry, row = self.first[slot[rows]][row] + nth, row + rows.start
            item, step = self.item[entry], self.edits[self.item[entry]] + 1
            diagonal = at[row] - self.place[entry]
            low = (diagonal - self.run[entry] + 1) // step - 1
            bands = (diagonal + run[row] - 1) // step - low + 1
            most = np.minimum(run[row], self.run[entry])
            for pairs in _chunks(bands):
                pair, nth = _spread(bands[pairs])
                pair += pairs.start
                found.append(_totals(np.stack((low[pair] + nth, item[pair], text[row[pair]])), most[pair]))
        return found[0] if len(found) == 1 else _totals(np.concatenate([k for k, _ in found], axis=1), np.concatenate([n for _, n in found]))


def _stretch(text: np.ndarray, low: int, size: int) -> np.ndarray:
    """``size`` bytes of ``text`` from place ``low`` on, -1 where it has none."""
    out = np.full(size, -1, np.int16)
    first, last = max(0, low), min(len(text), low + size)
    if last > first:
        out[first - low : last - low] = text[first:last]
    return out


def _banded_distance(passage: np.ndarray, stretch: np.ndarray) -> int:
    """Fewest edits between ``passage`` and a part of ``stretch``, on the diagonals that fit into it."""
    n = len(passage)
    width = len(stretch) - n
    steps, row = np.arange(width), np.zeros(width, np.int64)
    for i in range(n):
        change = row + (stretch[i : i + width] != passage[i])
        change[:-1] = np.minimum(change[:-1], row[1:] + 1)
        row = np.minimum.accumulate(change - steps) + steps
    return int(row.min())


def passages_in(spark: SparkSession, benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> Callable[[Column], Column]:
    """A column function that lists the benchmark passages a text holds, with their edits.

    Letters of any alphabet count alike in either case, and so does all ASCII white space.
    Null and empty texts hold nothing, and passages that are null or shorter than 12 bytes are
    found nowhere. Items that repeat are reported once. An empty benchmark gives empty lists.
    """
    items = benchmark.select(benchmark[item_col].cast("long").alias("item"), F.lower(benchmark[text_col]).alias("text")).where(F.octet_length("text") >= Q)
    blocks = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) + 1
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    finders = [_finder(spark, [tuple(r) for r in items.where(block == b).collect()]) for b in range(blocks)]
    return lambda text: F.concat(*[f(F.lower(text)) for f in finders])


def _finder(spark: SparkSession, passages: list[tuple[int, str]]) -> Callable[[Column], Column]:
    shared = spark.sparkContext.broadcast(PassageIndex(passages))

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [x for part in byte_slices(texts) for x in shared.value.search(*part)]
            yield pa.array(
                [[{"item_id": i, "edits": k} for i, k in sorted(x.items(), key=lambda p: (p[0] is None, p[0] or 0))] for x in found],
                pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())])),
            )

    return F.arrow_udf(find, "array<struct<item_id: long, edits: int>>")


def drop_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the texts that hold a benchmark passage."""
    return docs.where(F.size(passages_in(spark, benchmark)(docs[text_col])) == 0)

"""Phrases whose words stand together more often than chance, mined from whole texts.

Phrases are counted length by length. A phrase can only be frequent if both its parts without the
last and without the first word are, so each pass skips the others by a bit filter of fixed size;
its false positives cost time, not correctness.

Inside a task, counts lie in a HAT-trie: hash tables of phrases that burst into one table per slot
of the next word's id once they are full. When the trie outgrows its bound, its largest subtrees
leave as sorted runs, one per phrase head (all words but the last). Runs of the same head meet in
one partition and are merged; a common head has at most one entry per task and following word.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bulkops.llm.common import staged
from bulkops.llm.shingles import mix

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000

#: Entries of one hash table before it bursts, and of a whole trie before subtrees leave it.
BURST = 4096
TRIE_ENTRIES = 400_000
#: Distinct words a task numbers before it starts anew, and bytes of text it splits at a time.
VOCABULARY = 400_000
SLICE_BYTES = 1 << 21
#: Size of the filter of frequent phrases: 16 MB whatever the corpus.
FILTER_BITS = 1 << 27

_SLOTS = 256
_SPREAD = 1 << 12
_ID = 4
_PLACE = np.random.default_rng(11).integers(1, 1 << 63, MAX_WORDS, dtype=np.uint64) | np.uint64(1)
_LOWER = bytes(
    ord(".") if c in b".,;:!?\n\x0b\x0c\r" else c + 32 if 65 <= c <= 90 else c for c in range(256)
)
_RUNS = "lang string, head string, words array<string>, counts array<int>"


class HatTrie:
    """Counts of phrases of one length, each phrase a byte string of word ids."""

    def __init__(self) -> None:
        self._top: list = [{}]

    def add(self, phrase: bytes, n: int) -> None:
        above, slot, at = self._top, 0, 0
        node = above[slot]
        while type(node) is list:
            above, slot, at = node, phrase[at + _ID - 1], at + _ID
            node = above[slot]
        node[phrase] = node.get(phrase, 0) + n
        if len(node) > BURST and at < len(phrase):
            parts: list = [{} for _ in range(_SLOTS)]
            for p, count in node.items():
                parts[p[at + _ID - 1]][p] = count
            above[slot] = parts

    def _subtrees(self) -> list:
        return self._top[0] if type(self._top[0]) is list else self._top

    def __len__(self) -> int:
        return sum(_entries(t) for t in self._subtrees())

    def spill(self, down_to: int) -> Iterator[dict[bytes, int]]:
        """Take out the largest subtrees until at most ``down_to`` entries are left."""
        trees = self._subtrees()
        left = len(self)
        for i in sorted(range(len(trees)), key=lambda i: -_entries(trees[i])):
            if left <= down_to:
                return
            tree, trees[i] = trees[i], {}
            left -= _entries(tree)
            yield _flat(tree)


def _entries(tree) -> int:
    return sum(map(_entries, tree)) if type(tree) is list else len(tree)


def _flat(tree) -> dict[bytes, int]:
    return {p: n for part in tree for p, n in _flat(part).items()} if type(tree) is list else tree


class _Vocabulary(dict):
    """Numbers words as they come; 0 is the end of a piece of text."""

    def __init__(self) -> None:
        super().__init__({b".": 0})
        self.words, self.hashes = [b"."], array("Q", [0])

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self.words)
        self.words.append(word)
        self.hashes.append(xxh64_intdigest(word))
        return n


def _codes(hashes: np.ndarray, length: int, lang: int) -> np.ndarray:
    """A 64-bit code of every run of ``length`` words."""
    n = max(0, len(hashes) - length + 1)
    total = np.full(n, lang, np.uint64)
    for k in range(length):
        total += hashes[k : k + n] * _PLACE[k]
    return mix(total)


def _token_slices(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The words of some texts in bounded lists, with a dot wherever a phrase cannot go on."""
    data = b".".join(texts).translate(_LOWER).replace(b".", b" . ") + b" . "
    lo = 0
    while lo < len(data):
        hi = data.find(b" ", lo + SLICE_BYTES) + 1 or len(data)
        yield data[lo:hi].split()
        lo = hi


class _Counter:
    """Counts the phrases of one length that the filter of shorter ones lets through."""

    def __init__(self, length: int, frequent: np.ndarray | None) -> None:
        self.length, self.frequent = length, frequent
        self.vocabulary, self.tries = _Vocabulary(), {}

    def _starts(self, ids: np.ndarray, lang: int) -> np.ndarray:
        n = max(0, len(ids) - self.length + 1)
        whole = np.ones(n, bool)
        for k in range(self.length):
            whole &= ids[k : k + n] > 0
        if self.frequent is not None:
            hashes = np.array(self.vocabulary.hashes, np.uint64)[ids]
            at = _codes(hashes, self.length - 1, lang) & np.uint64(FILTER_BITS - 1)
            known = (self.frequent[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
            whole &= known[:n] & known[1 : n + 1]
        return np.flatnonzero(whole)

    def count(self, lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        code, total, before = xxh64_intdigest(lang.encode()), 0, []
        for tokens in _token_slices(texts):
            tokens = before + tokens
            ids = np.fromiter(map(self.vocabulary.__getitem__, tokens), np.int64, len(tokens))
            starts = self._starts(ids, code)
            total += len(starts)
            self._add(lang, ids, starts)
            # The next slice goes on with the words that may open a phrase reaching into it.
            before = tokens[max(0, len(tokens) - self.length + 1) :]
            if len(self.vocabulary) > VOCABULARY:
                yield from self.flush()
            elif sum(map(len, self.tries.values())) > TRIE_ENTRIES:
                for name, trie in self.tries.items():
                    for run in trie.spill(len(trie) // 2):
                        yield self._run(name, run)
        if self.length == 1 and total:
            for n in _int_parts(total):
                yield _rows([lang], pa.array([""]), pa.array([0, 1], pa.int32()), pa.array([""]), pa.array([n], pa.int32()))

    def _add(self, lang: str, ids: np.ndarray, starts: np.ndarray) -> None:
        if not len(starts):
            return
        key = ids[starts]
        for k in range(1, self.length):
            if k > 1:
                key = np.unique(key, return_inverse=True)[1]
            key = key << 32 | ids[starts + k]
        _, first, counts = np.unique(key, return_index=True, return_counts=True)
        packed = np.stack([ids[starts[first] + k] for k in range(self.length)], axis=1).astype(">u4").tobytes()
        add, size = self.tries.setdefault(lang, HatTrie()).add, _ID * self.length
        for i, n in enumerate(counts.tolist()):
            add(packed[i * size : (i + 1) * size], n)

    def _run(self, lang: str, run: dict[bytes, int]) -> pa.RecordBatch:
        """A subtree as one row per head, with the words that follow it and their counts."""
        phrases = sorted(run)
        ids = np.frombuffer(b"".join(phrases), ">u4").reshape(-1, self.length).astype(np.int64)
        counts = np.fromiter(map(run.__getitem__, phrases), np.int32, len(phrases))
        words = self.vocabulary.words
        if self.length == 1:
            # Single words have no head; a checksum spreads them over the partitions.
            spread = np.array(self.vocabulary.hashes, np.uint64)[ids[:, 0]] % np.uint64(_SPREAD)
            order = np.argsort(spread, kind="stable")
            ids, counts, spread = ids[order], counts[order], spread[order]
            starts = np.flatnonzero(np.diff(spread, prepend=np.uint64(_SPREAD)))
            heads = [b"%d" % n for n in spread[starts].tolist()]
        else:
            changes = (ids[1:, :-1] != ids[:-1, :-1]).any(axis=1)
            starts = np.concatenate(([0], np.flatnonzero(changes) + 1)) if len(ids) else np.empty(0, np.int64)
            heads = [b" ".join([words[i] for i in p]) for p in ids[starts, :-1].tolist()]
        lasts = pa.array([words[i] for i in ids[:, -1].tolist()], pa.binary()).cast(pa.string())
        offsets = pa.array(np.append(starts, len(ids)), pa.int32())
        return _rows([lang] * len(heads), pa.array(heads, pa.binary()).cast(pa.string()), offsets, lasts, pa.array(counts))

    def flush(self) -> Iterator[pa.RecordBatch]:
        for lang, trie in self.tries.items():
            for run in trie.spill(0):
                yield self._run(lang, run)
        self.vocabulary, self.tries = _Vocabulary(), {}


def _int_parts(total: int) -> Iterator[int]:
    while total > 0:
        yield min(total, 2**31 - 1)
        total -= 2**31 - 1


def _rows(lang: list[str], heads: pa.Array, offsets: pa.Array, words: pa.Array, counts: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(lang, pa.string()), heads, pa.ListArray.from_arrays(offsets, words), pa.ListArray.from_arrays(offsets, counts)],
        names=["lang", "head", "words", "counts"],
    )


def _counted(spark: SparkSession, texts: DataFrame, length: int, frequent: np.ndarray | None) -> DataFrame:
    """Phrases of one length with at least ``MIN_COUNT`` occurrences; for length 1 also each language's total under ''."""
    shared = spark.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _Counter(length, shared.value)
        for batch in batches:
            by_lang: dict[str, list[bytes]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.large_binary()).to_pylist()):
                by_lang.setdefault(lang, []).append(text)
            for lang, group in by_lang.items():
                yield from counter.count(lang, group)
        yield from counter.flush()

    runs = texts.mapInArrow(count, _RUNS).repartition("lang", "head")
    each = runs.select("lang", "head", F.explode(F.arrays_zip("words", "counts")).alias("entry")).select("lang", "head", "entry.*")
    merged = each.groupBy("lang", "head", F.col("words").alias("word")).agg(F.sum("counts").alias("n")).where(F.col("n") >= MIN_COUNT)
    phrase = F.concat_ws(" ", "head", "word") if length > 1 else F.col("word")
    return staged(spark, merged.select("lang", phrase.alias("phrase"), "n"), f"phrases-{length}")


def _phrase_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = []
        for lang, phrase in zip(batch.column("lang").to_pylist(), batch.column("phrase").to_pylist()):
            hashes = np.array([xxh64_intdigest(w) for w in phrase.split(" ")], np.uint64)
            codes.append(int(_codes(hashes, len(hashes), xxh64_intdigest(lang))[0]) % FILTER_BITS)
        yield pa.RecordBatch.from_arrays([pa.array(codes, pa.int64())], names=["code"])


def _filter(frequent: DataFrame) -> np.ndarray:
    """A bit for the code of every frequent phrase, from bitmaps of 4 KB each."""
    codes = frequent.where("phrase <> ''").mapInArrow(_phrase_codes, "code long")
    at = F.col("code") + 1
    maps = codes.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in maps.toArrow().to_pylist():
        bits = np.frombuffer(row["bits"], np.uint8)
        lo = (row["part"] - 1) * len(bits)
        out[lo : lo + len(bits)] = bits
    return out


def _part(words: str, start, length) -> F.Column:
    return F.array_join(F.slice(words, start, length), " ")


def _scored(counts: DataFrame) -> DataFrame:
    """Candidates with their lowest-scoring cut."""
    totals = counts.where("phrase = ''").select("lang", F.col("n").alias("total"))
    known = counts.where("phrase <> ''").select("lang", "phrase", "n")
    words = F.split("phrase", " ")
    candidates = known.withColumn("words", words).where(F.size("words") > 1)
    size = F.size("words")
    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", _part("words", F.lit(1), F.col("cut")).alias("left"), _part("words", F.col("cut") + 1, size).alias("right")
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    whole = "decimal(38,0)"
    score = F.expr(f"(cast(1000 as {whole}) * a * total) div (cast(l as {whole}) * r)")
    best = cuts.join(F.broadcast(totals), "lang").groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")
    )
    inner = candidates.where(size > 2).select("lang", F.col("n").alias("longer"), "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("size"))
    inner = inner.select("lang", "longer", "words", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("start"))
    inside = inner.groupBy("lang", _part("words", F.col("start"), F.col("size")).alias("phrase")).agg(F.max("longer").alias("longer"))
    return best.join(inside, ["lang", "phrase"], "left").where("longer is null or longer < a").select(
        "lang", "phrase", "a", F.col("best.l").alias("l"), F.col("best.r").alias("r"), "n", F.col("best.score").alias("score")
    )


def collocations(spark: SparkSession, docs: DataFrame, text_col: str = "text", lang_col: str = "lang", top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to five words per language that hold together best.

    Texts are lower-cased (A-Z), cut at punctuation and line breaks, and split at blanks. The
    score of a cut is ``1000 * a * n / (l * r)``, rounded down: how much more often the two parts
    stand together than apart. A phrase scores as its weakest cut does. Phrases that only ever
    occur inside one longer phrase are left out. Ties go to the more frequent phrase, then by bytes.

    Null texts are empty, null languages are ``und``, repeated rows count as often as they occur;
    languages without a frequent phrase, and empty tables, give no rows.

    Columns: lang, rank, phrase, a, l, r, n, score.
    """
    texts = docs.select(F.coalesce(docs[lang_col], F.lit("und")).alias("lang"), docs[text_col].alias("text")).where(F.col("text") != "")
    counts = frequent = _counted(spark, texts, 1, None)
    for length in range(2, MAX_WORDS + 1):
        if frequent.isEmpty():
            break
        frequent = _counted(spark, texts, length, _filter(frequent))
        counts = counts.unionByName(frequent)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each part first, so that no task sorts all phrases of a language.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = _scored(counts).withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

"""Language identification by prediction by partial matching (PPM).

Each language has a byte context tree, learnt from a bounded labelled sample and then frozen.
A text's code length under a language is the exact number of bits a PPM coder (escape method
C) would spend: a byte seen after its three predecessors costs its share there; one not seen
costs an escape and is tried after two, one and no predecessors, and last as one of 256. The
language with the shortest code wins.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkops.llm.shingles import byte_slices

#: Whole texts of about this many bytes in total are the training sample, shared evenly
#: between the languages and picked by a hash of the text.
SAMPLE_BYTES = 12_000_000
CONTEXT = 3
UNDETERMINED = "und"
RESULT = "lang string, score double, bits_per_byte double"

#: A-Z count as a-z, digits as one digit and white space as a blank.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] = _FOLD[97:123]
_FOLD[48:58] = 48
_FOLD[9:14] = 32


@dataclass
class ContextTrees:
    """Nodes are byte strings of length 1 to CONTEXT + 1; node 0 of each length is "not seen"."""

    languages: list[str]
    symbols: np.ndarray  # byte -> node of length 1
    children: list[np.ndarray]  # node of length n, symbol -> node of length n + 1
    bits: list[np.ndarray]  # node of length n -> bits of its last byte after the others, per language
    escapes: list[np.ndarray]  # node of length n -> bits of an escape after it, per language

    def code_bits(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Bits of each text under each language."""
        sizes = np.diff(bounds)
        # Each text starts after blanks, whatever text lies before it.
        at = np.arange(len(data)) + np.repeat(CONTEXT * np.arange(1, len(sizes) + 1), sizes)
        padded = np.full(len(data) + CONTEXT * len(sizes), 32, np.uint8)
        padded[at] = _FOLD[data]
        symbol = self.symbols[padded]
        nodes = [symbol]
        for children in self.children:
            nodes.append(np.concatenate((np.zeros(1, children.dtype), children[nodes[-1][:-1], symbol[1:]])))
        out = np.zeros((len(sizes), len(self.languages)))
        full = np.flatnonzero(sizes)
        if not len(full):
            return out
        starts = bounds[:-1] + CONTEXT * np.arange(1, len(sizes) + 1)
        cuts = np.column_stack((starts[full], starts[full] + sizes[full])).ravel()
        missing = np.flatnonzero(nodes[CONTEXT] == 0)
        missing = missing[missing > 0]
        for k in range(len(self.languages)):
            cost = self.bits[CONTEXT][k][nodes[CONTEXT]]
            left = missing
            total = np.zeros(len(padded), np.float32)
            for n in range(CONTEXT - 1, -1, -1):
                total[left] += self.escapes[n][k][nodes[n][left - 1]]
                found = nodes[n][left] > 0 if n else np.ones(len(left), bool)
                total[left[found]] += self.bits[n][k][nodes[n][left[found]]]
                left = left[~found]
            cost[missing] = total[missing]
            out[full, k] = np.add.reduceat(np.append(cost, np.float32(0)), cuts, dtype=np.float64)[::2]
        return out


def fit_context_trees(samples: dict[str, list[bytes]]) -> ContextTrees:
    """Context trees of each language's sample texts."""
    languages = sorted(samples)
    joined = {k: _FOLD[np.frombuffer((b" " * CONTEXT).join([b"", *samples[k]]), np.uint8)] for k in languages}
    seen = np.unique(np.concatenate([np.empty(0, np.uint8), *joined.values()]))
    symbols = np.zeros(256, np.int32)
    symbols[seen] = np.arange(1, len(seen) + 1)
    width = len(seen) + 1
    paths = {k: symbols[x] for k, x in joined.items()}
    counts = [np.stack([np.bincount(paths[k], minlength=width) for k in languages]).astype(float) if languages else np.zeros((0, width))]
    ends = dict(paths)
    children, last_of, context_of, suffix_of = [], [None], [None], [None]
    for n in range(CONTEXT):
        codes = {k: ends[k][:-1].astype(np.int64) * width + paths[k][n + 1 :] for k in languages}
        known = np.unique(np.concatenate([np.empty(0, np.int64), *codes.values()]))
        table = np.zeros((counts[n].shape[1], width), np.int32)
        context, last = np.divmod(known, width)
        table[context, last] = np.arange(1, len(known) + 1)
        ends = {k: table.ravel()[codes[k]] for k in languages}
        counts.append(np.stack([np.bincount(ends[k], minlength=len(known) + 1) for k in languages]).astype(float) if languages else np.zeros((0, 1)))
        context, last = np.append(0, context), np.append(0, last)
        suffix_of.append(last if n == 0 else children[n - 1][suffix_of[n][context], last])
        context_of.append(context)
        last_of.append(last)
        children.append(table)
    escapes, bits = [], []
    for n in range(CONTEXT + 1):
        if n == 0:
            total, kinds = counts[0].sum(1, keepdims=True), (counts[0] > 0).sum(1, keepdims=True)
            shorter = np.full_like(counts[0], 8.0)
            held = np.broadcast_to(total, counts[0].shape), np.broadcast_to(kinds, counts[0].shape)
        else:
            total = np.stack([np.bincount(context_of[n], c, counts[n - 1].shape[1]) for c in counts[n]]) if languages else np.zeros((0, 1))
            kinds = np.stack([np.bincount(context_of[n], c > 0, counts[n - 1].shape[1]) for c in counts[n]]) if languages else np.zeros((0, 1))
            escapes.append(np.where(total > 0, np.log2(np.maximum(total + kinds, 1) / np.maximum(kinds, 1)), 0).astype(np.float32))
            shorter = bits[n - 1][:, suffix_of[n]]
            held = total[:, context_of[n]], kinds[:, context_of[n]]
        every = np.maximum(held[0] + held[1], 1)
        escaped = np.where(held[0] > 0, np.log2(every / np.maximum(held[1], 1)), 0) + shorter
        bits.append(np.where(counts[n] > 0, np.log2(every / np.maximum(counts[n], 1)), escaped).astype(np.float32))
    return ContextTrees(languages, symbols, children, bits, escapes)


def train_language_model(
    spark: SparkSession, labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_bytes: int = SAMPLE_BYTES
) -> ContextTrees:
    """Fit context trees on a sample of ``labelled``; rows without text or language are left out.

    The sample holds whole texts, about ``sample_bytes`` in total, so it and the trees stay
    the same size however large the table is.
    """
    rows = labelled.select(labelled[text_col].alias("text"), labelled[lang_col].alias("lang")).where("text <> '' and lang is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("n")).collect()}
    if not sizes:
        return fit_context_trees({})
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_bytes / len(sizes) / n))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples: dict[str, list[bytes]] = {}
        for batch in batches:
            for lang, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "text"))):
                samples.setdefault(lang, []).append(text.encode())
        trees = fit_context_trees({k: sorted(v) for k, v in samples.items()})
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(trees)], pa.binary())], names=["trees"])

    # Copies of a text count once. One task fits the trees, as the sample is bounded.
    sample = rows.where(drawn).dropDuplicates(["lang", "text"]).repartition(1)
    return pickle.loads(sample.mapInArrow(fit, "trees binary").collect()[0]["trees"])


def language_of(spark: SparkSession, trees: ContextTrees) -> Callable[[Column], Column]:
    """A column function that gives a text's language, its probability and its bits per byte.

    The language is ``und`` with score 0 when the text is null, empty or without a letter, or
    when no language was learnt. Ties go to the language that sorts first.
    """
    shared = spark.sparkContext.broadcast(trees)

    def detect(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        model = shared.value
        for texts, lettered in batches:
            bits = np.concatenate([np.zeros((0, len(model.languages))), *(model.code_bits(*part) for part in byte_slices(texts))])
            known = np.asarray(lettered.fill_null(False).to_numpy(zero_copy_only=False), bool) & bool(model.languages)
            if model.languages:
                best = bits.argmin(1)
                least = bits.min(1)
                score = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
            else:
                best, least, score = np.zeros(len(texts), int), np.zeros(len(texts)), np.zeros(len(texts))
            size = np.maximum(1, [len(x.as_buffer()) if x.is_valid else 0 for x in texts.cast(pa.large_binary())])
            names = [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0)), pa.array(least / size)],
                names=["lang", "score", "bits_per_byte"],
            )

    found = F.arrow_udf(detect, RESULT)
    return lambda text: found(text, text.rlike(r"\p{L}"))


def keep_languages(spark: SparkSession, docs: DataFrame, trees: ContextTrees, text_col: str = "text") -> DataFrame:
    """``docs`` without the texts that no learnt language explains.

    Those have no letter, or need as many bits as raw bytes do under every language.
    """
    found = language_of(spark, trees)(docs[text_col])
    return docs.where((found["lang"] != UNDETERMINED) & (found["bits_per_byte"] < 8))

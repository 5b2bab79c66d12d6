"""SentencePiece encoding and decoding as a shortest path through a finite-state transducer.

The transducer composes the model's normaliser, its pieces and the byte fallback. Composed with
an input it is a lattice over the places between characters. An arc spans a piece, or a single
character outside the vocabulary, which leaves as its UTF-8 bytes. In the tropical semiring
(minimum of sums) an arc weighs nothing when byte-pair merging would leave its piece beside the
one before it, and infinitely much otherwise. One forward pass finds the least sum to every
place; the path to the last place is the sequence that the merges produce.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

SPACE = "▁"
#: Words and pairs remembered per worker; beyond it the memory starts afresh.
REMEMBERED = 600_000
_NORMAL, _UNKNOWN, _BYTE = 1, 2, 6


class PieceTransducer:
    """Encodes and decodes texts with a byte-pair SentencePiece model that has byte fallback."""

    def __init__(self, model: bytes):
        SentencePieceProcessor(model_proto=model)  # rejects a damaged model
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback:
            raise ValueError("only byte-pair models with byte fallback are supported")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that keep characters and white space are supported")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == _NORMAL}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        self.output = [self._bytes_of(p) for p in proto.pieces]
        # Pieces that merging never leaves whole have no arc.
        self.whole = {p: i for p, i in self.ids.items() if self._merged(p) == [p]}
        # Longest piece by its first four characters; shorter pieces are always tried.
        self.longest = {}
        for piece in self.whole:
            self.longest[piece[:4]] = max(len(piece), self.longest.get(piece[:4], 0))
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("pieces must not span words")
        # No piece crosses these places, so the parts between them are encoded alone.
        line = "" if any("\n" in p for p in self.ids) else "\n"
        self.parts = re.compile(f"{SPACE}+[^{SPACE}{line}]*|[^{SPACE}{line}]+" + ("|\n+" if line else ""))
        self.words: dict[str, bytes] = {}
        self.weights: dict[tuple[str, str], float] = {}

    def _bytes_of(self, piece) -> bytes:
        if piece.type == _BYTE:
            return bytes([int(piece.piece[1:-1], 16)])
        return piece.piece.replace(SPACE, " ").encode() if piece.type in (_NORMAL, _UNKNOWN) else b""

    def _merged(self, text: str) -> list[str]:
        """Byte-pair merging of a short string: best score first, leftmost among equals."""
        score, never = self.scores.get, -math.inf
        out = list(text)
        joined = [score(a + b, never) for a, b in zip(out, out[1:])]
        while joined and (best := max(joined)) > never:
            i = joined.index(best)
            out[i : i + 2] = [out[i] + out[i + 1]]
            del joined[i]
            if i:
                joined[i - 1] = score(out[i - 1] + out[i], never)
            if i < len(joined):
                joined[i] = score(out[i] + out[i + 1], never)
        return out

    def _weight(self, before: str, piece: str) -> float:
        """Weight of the arc of ``piece`` after ``before``: 0, or infinite where merging would join or cut them."""
        if len(self.weights) >= REMEMBERED:
            self.weights.clear()
        weight = self.weights[before, piece] = 0.0 if self._merged(before + piece) == [before, piece] else math.inf
        return weight

    def _path(self, part: str) -> list[int]:
        """Ids on the shortest path through the lattice of one part.

        A path with a finite sum to some place is the merged form of the text before it, which is
        unique. So each place needs only its last arc, a sum of 0 cannot be improved, and the pass
        is over once the last place has one.
        """
        ids, weights, longest, last = self.whole, self.weights, self.longest, len(part)
        sums = [0.0] + [math.inf] * last
        arcs = [""] * (last + 1)
        for at, char in enumerate(part):
            if not sums[last]:
                break
            if char not in ids:  # byte fallback, beside which nothing merges
                sums[at + 1], arcs[at + 1] = sums[at], char
                continue
            before = arcs[at] if arcs[at] in ids else ""
            for end in range(min(at + longest.get(part[at : at + 4], 3), last), at, -1):
                if sums[end] and (piece := part[at:end]) in ids:
                    weight = weights.get((before, piece)) if before else 0.0
                    total = sums[at] + (self._weight(before, piece) if weight is None else weight)
                    if total < sums[end]:
                        sums[end], arcs[end] = total, piece
                        if end == last:
                            break
        path, at = [], last
        while at:
            piece = arcs[at]
            if piece in ids:
                path.append(ids[piece])
            else:
                path += [self.bytes[b] for b in reversed(piece.encode())]
            at -= len(piece)
        return path[::-1]

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        out = []
        for part in self.parts.findall(self.prefix + text.replace(" ", SPACE)):
            ids = self.words.get(part)
            if ids is None:
                ids = array("i", self._path(part)).tobytes()
                if len(self.words) >= REMEMBERED:
                    self.words.clear()
                if len(part) <= 64:
                    self.words[part] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        output = self.output
        text = b"".join([output[i] for i in ids.tolist()]).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=2)
def _transducer(model: bytes) -> PieceTransducer:
    """The transducer of a model, kept with its memory by each worker from task to task."""
    return PieceTransducer(model)


def read_model(spark: SparkSession, path: str) -> bytes:
    """The bytes of a model file on any file system that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path if "://" in path else f"file://{path}").first()["content"])


def encoder(spark: SparkSession, model: bytes) -> Callable[[Column], Column]:
    """A column function that gives a text's piece ids and whether they decode to the text.

    Null gives null; an empty text gives no ids. A text that itself holds the model's space
    mark does not decode to itself.
    """
    PieceTransducer(model)
    shared = spark.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = _transducer(shared.value)
        for texts in batches:
            found, exact = [], []
            for text in texts:
                text = text.as_py()
                ids = transducer.encode(text or "")
                found.append(ids)
                exact.append(transducer.decode(ids) == (text or ""))
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *found])))
            yield pa.StructArray.from_arrays([ids, pa.array(exact, pa.bool_())], names=["ids", "exact"], mask=texts.is_null())

    return F.arrow_udf(encode, "ids array<int>, exact boolean")


def decoder(spark: SparkSession, model: bytes) -> Callable[[Column], Column]:
    """A column function that turns piece ids (array of int) back into text; null gives null."""
    shared = spark.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = _transducer(shared.value)
        for lists in batches:
            yield pa.array([None if x is None else transducer.decode(np.array(x, np.int32)) for x in lists.to_pylist()], pa.string())

    return F.arrow_udf(decode, "string")


def encode_documents(spark: SparkSession, docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "doc_id") -> DataFrame:
    """Each document's id, piece ids, their number and whether they decode to the text."""
    found = encoder(spark, model)(docs[text_col])
    return docs.select(docs[ids_col].alias("doc_id"), found.alias("found")).select(
        "doc_id", F.col("found.ids").alias("piece_ids"), F.coalesce(F.size("found.ids"), F.lit(0)).alias("n_pieces"), F.col("found.exact").alias("decodes")
    )

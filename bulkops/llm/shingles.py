"""Hashed word shingles of a batch of texts, computed on the raw UTF-8 bytes with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Texts are hashed in slices of about this many bytes, so memory follows the longest text.
SLICE_BYTES = 1 << 19

_U = np.uint64
_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACE = _rng.integers(1, 1 << 63, SHINGLE_WORDS + 1, dtype=np.uint64) | _U(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _slice_sets(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    n = len(data)
    if n == 0:
        return [np.empty(0, np.uint64)] * (len(bounds) - 1)
    edge = np.zeros(n + 1, dtype=bool)
    edge[bounds] = True
    word = ~_SPACE[data]
    before = np.concatenate(([False], word[:-1])) & ~edge[:-1]
    after = np.concatenate((word[1:], [False])) & ~edge[1:]
    starts, ends = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * _powers(_BASE, n)[:n], dtype=np.uint64)))
    words = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, n)[starts] + (ends - starts).astype(np.uint64))
    runs = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for k in range(SHINGLE_WORDS):
        runs += words[k : k + len(runs)] * _PLACE[k]
    runs = mix(runs)
    first = np.searchsorted(starts, bounds)
    out = []
    for lo, hi in zip(first[:-1], first[1:]):
        if hi - lo >= SHINGLE_WORDS:
            out.append(np.unique(runs[lo : hi - SHINGLE_WORDS + 1]))
        elif hi > lo:  # fewer words: the whole sequence is the only shingle
            length = np.array([hi - lo], dtype=np.uint64) * _PLACE[SHINGLE_WORDS]
            out.append(mix(length + (words[lo:hi] * _PLACE[: hi - lo]).sum(dtype=np.uint64)))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def byte_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of some texts at a time and the bounds of each text in them; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + slice_bytes)) - 1)
        hi = min(hi, len(texts))
        yield data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        lo = hi


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that only the shingles of a few texts are held at once."""
    for batch in batches:
        for lo in range(0, len(batch), rows):
            yield batch.slice(lo, rows)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """For each text its sorted distinct shingle hashes; null and blank texts have none.

    Words are runs of bytes other than ASCII white space, A-Z lower-cased.
    """
    return [s for data, bounds in byte_slices(texts) for s in _slice_sets(data, bounds)]

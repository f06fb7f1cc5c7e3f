"""Vectorised hashes of the words of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Text handled at once, in bytes; of a longer text, the words are hashed in
#: stretches of this size.
BLOCK_BYTES = 1 << 18
#: Bytes of a batch that are turned into Python objects at once.
PORTION_BYTES = 1 << 20
#: Powers of a base that a process keeps; longer runs are worked out anew.
KEPT_POWERS = 1 << 20


@cache
def _kept_powers(base: int) -> np.ndarray:
    return _new_powers(KEPT_POWERS, base)


def _new_powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _powers(size: int, base: int) -> np.ndarray:
    return _kept_powers(base)[:size] if size <= KEPT_POWERS else _new_powers(size, base)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of the ``size`` bytes from each place on, as many as fit."""
    places = max(len(data) - size + 1, 0)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _powers(len(data), int(_BASE)), out=sums[1:])
    return scramble((sums[size:] - sums[:places]) * _powers(places, pow(int(_BASE), -1, 1 << 64)))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end) of ``data``; equal spans
    hash alike wherever they lie. For spans of under a thousand bytes, or
    words: unequal ones collide only by chance."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _powers(len(data), int(_BASE)), out=sums[1:])
    inverse = _powers(len(data), pow(int(_BASE), -1, 1 << 64))
    return scramble((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def portions(batches: Iterator[pa.RecordBatch], most: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in slices of about ``most`` bytes. A worker process
    keeps the memory it once took, so it should never need several copies of a
    whole batch."""
    for batch in batches:
        rows = max(batch.num_rows * most // max(batch.nbytes, 1), 1)
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)


def blocks(texts: list[bytes], most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges [i, j) of texts that together have about ``most`` bytes."""
    begin = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield begin, i
            begin, size = i, 0
        size += len(text) + 1
    if begin < len(texts):
        yield begin, len(texts)


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts as one byte array, each followed by a line feed, and where
    each begins (with the end of all as last entry)."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    return data, np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])


def word_hashes(texts: list[bytes], gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and each text's first word,
    with their total last. Words are runs of bytes that ``gaps`` does not
    mark; by default these are ASCII white space."""
    data, begins = joined(texts)
    edges = np.flatnonzero(np.diff(gaps[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        begin = starts[i]
        j = max(int(np.searchsorted(ends, begin + BLOCK_BYTES, "right")), i + 1)
        out[i:j] = span_hashes(data[begin:ends[j - 1]], starts[i:j] - begin, ends[i:j] - begin)
        i = j
    return out, np.searchsorted(starts, begins)


def lowered(text: str | None) -> bytes:
    """UTF-8 bytes of a text with A to Z in lower case; none for null."""
    return (text or "").encode("utf-8", "replace").lower()

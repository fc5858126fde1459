"""Word boundaries and word hashes of whole Arrow text batches, without a Python loop over words.

A *word class* says which UTF-8 bytes belong to words.  Every byte above 0x7F is a
word byte, so multi-byte characters are never cut.  Hashes are 64 bits wide and the
same in every process, so tasks can compare them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASE = np.uint64(0xD1342543DE82EF95)
_SPAN = 1 << 19
#: Text bytes handled at once inside a task; a longer document is handled alone.
SLICE_BYTES = 4 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def byte_values(kind: str) -> np.ndarray:
    """A random number per byte, 0 for bytes outside words.

    ``exact``: words are runs of anything but ASCII white space.  ``folded``: the same,
    with A-Z read as a-z.  ``alphanumeric``: runs of 0-9, a-z and non-ASCII characters,
    with A-Z read as a-z.
    """
    byte = np.arange(256)
    if kind != "exact":
        byte = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
    if kind == "alphanumeric":
        inside = (byte >= 128) | ((byte >= 97) & (byte <= 122)) | ((byte >= 48) & (byte <= 57))
    else:
        inside = (byte != 32) & ~((byte >= 9) & (byte <= 13))
    values = mixed((byte.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE)) | np.uint64(1)
    return np.where(inside, values, np.uint64(0))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    return _power_run(_BASE, _SPAN), _power_run(pow(_BASE, -1, 1 << 64), _SPAN)


def _power_run(base: int, n: int) -> np.ndarray:
    run = np.full(n, base, np.uint64)
    run[0] = 1
    return np.multiply.accumulate(run)


@dataclass
class Words:
    """The words of a batch of texts: ``hashes[first[d]:first[d + 1]]`` are those of text ``d``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text in the batch."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a batch and where each text begins; a null text is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(data, np.uint8, size, int(offsets[0])) if size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def find_words(texts: pa.Array, kind: str = "exact") -> Words:
    """Words of a batch of texts with a 64-bit polynomial hash each."""
    data, offsets = text_bytes(texts)
    values = byte_values(kind)
    inside = (values != 0)[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    breaks = offsets[(offsets > 0) & (offsets < len(data))]
    opens[breaks] = inside[breaks]
    closes[breaks - 1] = inside[breaks - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.empty(len(start), np.uint64)
    power, inverse = _powers()
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + _SPAN, side="right")))
        low, high = start[at], end[to - 1]
        if high - low > _SPAN:  # one word longer than the stored powers
            up, down = _power_run(_BASE, int(high - low)), inverse
        else:
            up, down = power[: high - low], inverse
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * up, out=sums[1:])
        hashes[at:to] = (sums[end[at:to] - low] - sums[start[at:to] - low]) * down[start[at:to] - low]
        at = to
    first = np.searchsorted(start, offsets).astype(np.int64)
    return Words(mixed(hashes), first, start, end, data)


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hashes of every window of ``length`` neighbouring words, text borders ignored."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, length):
        out *= _WINDOW_BASE
        out += hashes[k : k + n]
    return mixed(out)


def whole(words: Words, length: int) -> np.ndarray:
    """For each window of :func:`windows`, whether it lies inside one text."""
    n = max(0, len(words.hashes) - length + 1)
    last = np.repeat(words.first[1:], words.counts)[:n]
    return np.arange(n) + length <= last


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of at most ``size`` text bytes each, a longer text alone."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to

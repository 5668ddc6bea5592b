"""Vectorised word splitting and hashing over Arrow string columns.

The whole column is treated as one byte array: word boundaries come from a
256-entry byte class, and word hashes from prefix sums, so no Python object is
made per word.  Byte classes are ASCII-only, so UTF-8 text needs no decoding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Small enough for the arrays of a block to stay in a core's cache.
BLOCK_BYTES = 1 << 18

_BYTES = np.arange(256)
#: Anything but ASCII white space.
NON_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: ASCII letters and digits, and every non-ASCII character.
ALNUM = (((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
         | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80))

_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if lower:
        values[0x41:0x5B] = values[0x61:0x7B]
    return values


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


@dataclass
class Words:
    """The words of some consecutive texts.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and ``end``
    are byte positions in ``data``.
    """

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, lower: bool = True) -> np.ndarray:
        """A 64-bit hash of each word; ASCII letters fold to lower case if asked."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        n = max(BLOCK_BYTES, 1 << int(len(self.data)).bit_length())
        up, down = _powers(n)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_byte_values(lower)[self.data] * up[:len(self.data)], out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * down[self.start])


def split(texts: pa.Array, word_bytes: np.ndarray = NON_SPACE) -> Words:
    """Split a string array into words made of ``word_bytes``; NULL has none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = (np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8))
    data = data[offsets[0]:offsets[-1]]
    bounds = offsets - offsets[0]
    inside = word_bytes[data]
    starts, ends = inside.copy(), inside.copy()
    if len(data):
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        full = np.flatnonzero(np.diff(bounds))
        first, last = bounds[full], bounds[full + 1] - 1
        starts[first], ends[last] = inside[first], inside[last]
    start = np.flatnonzero(starts)
    return Words(data, bounds, start, np.flatnonzero(ends) + 1, np.searchsorted(start, bounds))


def windows(words: Words, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` consecutive words of one text, and each window's first word."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = len(hashes) - n + 1
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + hashes[k:k + size]
    text = words.text_of
    at = np.flatnonzero(text[:size] == text[n - 1:])
    return mix(out[at]), at


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column(column).cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def map_blocks(table: DataFrame, run: Callable[[pa.RecordBatch], dict], schema: str, column: str = "text",
               size: int = BLOCK_BYTES) -> DataFrame:
    """Apply ``run`` to blocks of about ``size`` bytes of ``column``; it returns the new columns.

    Texts travel in batches of a few MB, whatever their length, so that neither
    side of the Arrow exchange ever holds ten thousand long texts at once.
    """
    table.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, column, size):
            yield pa.RecordBatch.from_pydict(run(block))

    return table.mapInArrow(apply, schema)

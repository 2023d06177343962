"""Word spans and hashes of whole text columns, computed on Arrow buffers.

A batch of texts is one UTF-8 buffer with offsets. Working on that buffer with
numpy finds and hashes all words of thousands of documents in a few passes,
without creating a Python string for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once in a task; a longer document makes a slice of its own.
SLICE_BYTES = 1_000_000

_ASCII_SPACE = np.zeros(256, bool)
_ASCII_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Words are runs of anything but ASCII white space.
NON_SPACE = ~_ASCII_SPACE
#: Words are runs of ASCII letters and digits and all characters beyond ASCII.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20210831).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


_kept_powers = lru_cache(maxsize=2)(_powers)


def powers(base: np.uint64, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``size``; those for usual slices are kept."""
    usual = 2 * SLICE_BYTES
    return _kept_powers(int(base), usual)[:size] if size <= usual else _powers(int(base), size)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits (one-to-one)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Texts:
    """Texts as one byte buffer; null texts are empty. ``bounds`` has one entry more than there are texts."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def characters(self) -> np.ndarray:
        """For each byte position the number of characters that begin before it, over all texts."""
        return np.concatenate([[0], np.cumsum((self.data & 0xC0) != 0x80)])

    def lower(self) -> np.ndarray:
        """The buffer with A-Z in lower case."""
        return _LOWER[self.data]


@dataclass
class Words:
    """Words of a batch in text order: ``data[starts:ends]``, a hash, and the text each belongs to."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    text: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    def prefixes(self, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of the words; of the whole word, if it is shorter."""
        return span_hashes(self.sums, self.starts, np.minimum(self.starts + size, self.ends))

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    def strings(self, which: np.ndarray) -> pa.Array:
        """The chosen words as an Arrow binary array."""
        data, bounds = gather(self.data, self.starts[which], self.ends[which])
        return pa.Array.from_buffers(pa.binary(), len(which), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])


def gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Copies the pieces ``data[starts:ends]`` behind each other; returns them and their bounds."""
    lengths = ends - starts
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    return data[np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])], bounds


def texts_of(column: pa.Array) -> Texts:
    """Views a string column as bytes and bounds."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary())
    if column.null_count:
        column = column.fill_null(b"")
    width = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return Texts(raw, bounds - bounds[0])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches between rows so that each slice holds about ``size`` bytes of text at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        bounds = texts_of(batch.column(column)).bounds
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each piece of the buffer, from running sums; it does not depend on where the piece lies."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def running_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which :func:`span_hashes` hashes any piece of the buffer."""
    sums = np.zeros(len(data) + 1, np.uint64)
    sums[1:] = _BYTE_VALUES[data]
    sums[1:] *= powers(_BASE, max(1, len(data)))[: len(data)]
    return np.cumsum(sums, out=sums)


def find_words(texts: Texts, kind: np.ndarray, lower: bool = True) -> Words:
    """All words of the texts, in order; ``kind`` marks the bytes that belong to words."""
    data = texts.lower() if lower else texts.data
    inside = np.concatenate([[False], kind[data], [False]])
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    cuts = texts.bounds[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    begins[cuts] = True
    stops[cuts] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    sums = running_sums(data)
    hashes = span_hashes(sums, starts, ends)
    first = np.searchsorted(starts, texts.bounds)
    return Words(data, starts, ends, hashes, np.repeat(np.arange(len(texts)), np.diff(first)), first, sums)

"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into words by the usual split pattern. The distinct words of a
slice of documents are encoded together: in each round every word merges its
leftmost pair of lowest rank, until no pair has a rank. Decoding puts the byte
pieces of the ids behind each other.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rentscope.llm.words import Texts, gather, running_sums, slices, span_hashes, texts_of

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
#: The characters that the pattern's \s stands for.
_SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Endings that the pattern splits off together with their apostrophe.
_ENDINGS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_NO_RANK = np.iinfo(np.int64).max
#: Longer words are merged one by one with a heap.
_LONG = 64


@dataclass
class Vocabulary:
    """Byte pieces by rank, and the rank of every pair of pieces that join to a piece."""

    pieces: np.ndarray
    bounds: np.ndarray
    of_byte: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * (len(self.bounds) - 1) + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], _NO_RANK)


def read_vocabulary(lines: list[str]) -> Vocabulary:
    """Reads ``base64-piece rank`` lines. Ranks run from 0 without gaps and every byte has one."""
    ranks = {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in lines if line.strip())}
    pieces = sorted(ranks, key=ranks.get)
    splits = sorted((ranks[p[:k]] * len(pieces) + ranks[p[k:]], r) for p, r in ranks.items() for k in range(1, len(p)) if p[:k] in ranks and p[k:] in ranks)
    pairs = np.array(splits, np.int64).reshape(-1, 2)
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
    return Vocabulary(np.frombuffer(b"".join(pieces), np.uint8), bounds, np.array([ranks[bytes([b])] for b in range(256)]), pairs[:, 0].copy(), pairs[:, 1].copy())


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Reads a rank file; by default the one for many languages in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")) as lines:
        return read_vocabulary(lines.readlines())


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    kinds = np.full(0x110000, _OTHER, np.uint8)
    for code in range(0x110000):
        category = unicodedata.category(chr(code))[0]
        if category in "LN":
            kinds[code] = _LETTER if category == "L" else _NUMBER
    kinds[_SPACES] = _SPACE
    return kinds


def _kinds(data: np.ndarray) -> np.ndarray:
    """The kind of the character that each byte belongs to."""
    kinds = _character_kinds()[data]
    lead = np.flatnonzero(data >= 0xC0)
    size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
    codes = data[lead] & (0xFF >> (size + 1))
    codes = codes.astype(np.int64)
    for k in range(1, 4):
        more = size > k
        codes[more] = (codes[more] << 6) | (data[lead[more] + k] & 0x3F)
    found = _character_kinds()[codes]
    for k in range(4):
        more = size > k
        kinds[lead[more] + k] = found[more]
    return kinds


def split_words(texts: Texts) -> np.ndarray:
    """Start of every match of the split pattern; the matches cover the buffer without gaps."""
    data, size = texts.data, len(texts.data)
    if not size:
        return np.zeros(0, np.int64)
    kinds = _kinds(data)
    edge = np.zeros(size + 1, bool)
    edge[texts.bounds] = True
    runs = edge[:-1] | np.concatenate([[True], kinds[1:] != kinds[:-1]])
    space = kinds == _SPACE
    starts = runs.copy()
    # The last white space before other text stands alone, or leads that text if it is a plain space.
    follows = np.flatnonzero(runs[1:] & space[:-1] & ~space[1:] & ~edge[1:-1]) + 1
    last = follows - 1
    while (inner := (data[last] & 0xC0) == 0x80).any():
        last = last - inner
    starts[last] = True
    starts[follows[data[follows - 1] == 0x20]] = False

    marks = np.flatnonzero(starts & (data == 0x27))
    marks = marks[marks + 1 < size]
    marks = marks[(kinds[marks + 1] == _LETTER) & ~edge[marks + 1]]
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    for ending in _ENDINGS:
        here = marks
        for k, byte in enumerate(ending, 1):
            here = here[(padded[here + k] == byte) & ~edge[np.minimum(here + k, size)]]
        after = here + len(ending) + 1
        starts[here + 1] = False
        starts[after[after < size]] = True
    return np.flatnonzero(starts)


def _merge_long(symbols: list[int], vocabulary: dict[tuple[int, int], int]) -> list[int]:
    """Merges one long word, lowest rank first and leftmost among equals."""
    after, before = [*range(1, len(symbols)), -1], [-1, *range(len(symbols) - 1)]
    queue = [(r, i, a, b) for i, (a, b) in enumerate(pairwise(symbols)) if (r := vocabulary.get((a, b))) is not None]
    heapify(queue)
    while queue:
        rank, at, left, right = heappop(queue)
        other = after[at]
        if other < 0 or symbols[at] != left or symbols[other] != right:
            continue
        symbols[at], symbols[other] = rank, -1
        after[at] = after[other]
        if after[at] >= 0:
            before[after[at]] = at
        for a, b in ((before[at], at), (at, after[at])):
            if a >= 0 and b >= 0 and (r := vocabulary.get((symbols[a], symbols[b]))) is not None:
                heappush(queue, (r, a, symbols[a], symbols[b]))
    return [s for s in symbols if s >= 0]


def encode_words(data: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the words ``data[bounds[i]:bounds[i + 1]]`` behind each other, and their bounds."""
    count = len(bounds) - 1
    owner = np.repeat(np.arange(count), np.diff(bounds))
    symbols = vocabulary.of_byte[data]
    long = np.flatnonzero(np.diff(bounds) > _LONG)
    done = []
    if len(long):
        table = dict(zip(zip((vocabulary.pairs // (len(vocabulary.bounds) - 1)).tolist(), (vocabulary.pairs % (len(vocabulary.bounds) - 1)).tolist()), vocabulary.merged.tolist()))
        for i in long:
            ids = np.array(_merge_long(symbols[bounds[i] : bounds[i + 1]].tolist(), table))
            done.append((np.full(len(ids), i), ids))
        short = np.diff(bounds)[owner] <= _LONG
        owner, symbols = owner[short], symbols[short]

    ranks = np.full(len(symbols), _NO_RANK)
    inner = np.flatnonzero(owner[1:] == owner[:-1])
    ranks[inner] = vocabulary.ranks(symbols[inner], symbols[inner + 1])
    while len(symbols):
        new = np.concatenate([[True], owner[1:] != owner[:-1]])
        starts = np.flatnonzero(new)
        lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(owner))))
        open_ = lowest < _NO_RANK
        done.append((owner[~open_], symbols[~open_]))
        owner, symbols, ranks, lowest = owner[open_], symbols[open_], ranks[open_], lowest[open_]
        at = np.flatnonzero(ranks == lowest)
        at = at[np.concatenate([[True], owner[at[1:]] != owner[at[:-1]]])[: len(at)]]
        symbols[at] = ranks[at]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        at = at - np.arange(len(at))
        owner, symbols, ranks = owner[keep], symbols[keep], ranks[keep]
        for left in (at - 1, at):
            valid = (left >= 0) & (left + 1 < len(owner))
            ranks[left[~valid & (left >= 0)]] = _NO_RANK
            left = left[valid]
            same = owner[left] == owner[left + 1]
            ranks[left] = np.where(same, vocabulary.ranks(symbols[left], symbols[left + 1]), _NO_RANK)
    owners, ids = (np.concatenate(part) for part in zip(*done)) if done else (np.zeros(0, np.int64),) * 2
    ids = ids[np.argsort(owners, kind="stable")]
    return ids, np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=count))])


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts behind each other, and the bounds of each text."""
    view = texts_of(texts)
    starts = split_words(view)
    ends = np.append(starts[1:], len(view.data))[: len(starts)]
    _, first, word = np.unique(span_hashes(running_sums(view.data), starts, ends), return_index=True, return_inverse=True)
    ids, bounds = encode_words(*gather(view.data, starts[first], ends[first]), vocabulary)
    flat, at = gather(ids, bounds[word], bounds[word + 1])
    return flat, at[np.searchsorted(starts, view.bounds)]


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encodes the column ``text``: ``doc_id``, ``n_tokens`` and ``ids``.

    ``ids`` packs the token ids as little-endian unsigned 32-bit integers. Null and
    empty texts have no tokens. Strings of special tokens are ordinary text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, bounds = encode_texts(batch.column("text"), vocabulary)
            packed = _binary(ids.astype("<u4").view(np.uint8), 4 * bounds)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(bounds)), packed], ["doc_id", "n_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Adds ``decoded``, the UTF-8 bytes of the packed ``ids``, to the columns of :func:`encode`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            packed = texts_of(batch.column("ids"))
            ids = packed.data.view("<u4").astype(np.int64)
            data, bounds = gather(vocabulary.pieces, vocabulary.bounds[ids], vocabulary.bounds[ids + 1])
            yield pa.RecordBatch.from_arrays([*batch.columns, _binary(data, bounds[packed.bounds // 4])], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded binary")

"""Finds and removes training documents that repeat passages of a benchmark.

Each task sorts the word suffixes of its documents into suffix arrays (shards of
a few megabytes) and looks up every suffix of the benchmark in them by binary
search. That gives all places where a window of ten benchmark words occurs, and
how far each match runs on verbatim. Documents never leave their task.

The benchmark goes to the tasks in blocks of bounded size, one pass over the
documents for each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.words import ALPHANUMERIC, find_words, slices, texts_of
from rentscope.sources.tables import materialize

#: Words of a benchmark item that count as a leak when they occur in a row.
WINDOW_WORDS = 10
#: Bytes of documents that one suffix array covers.
SHARD_BYTES = 3_000_000
#: UTF-8 bytes of benchmark text that one pass sends to the tasks.
BLOCK_BYTES = 8_000_000

_END = -1
MATCHES = "n_words long, starts array<long>, ends array<long>, items array<string>, longest_match long, longest_start long"


@dataclass
class TestItems:
    """Words of benchmark items behind each other, an end mark after each item, and the suffixes to search."""

    words: np.ndarray
    known: np.ndarray
    suffixes: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    ids: list[str | None]


def pack_items(ids: list[str | None], texts: pa.Array) -> TestItems:
    """Lays out benchmark items for :func:`search`. Items without words have no suffixes."""
    words = find_words(texts_of(texts), ALPHANUMERIC)
    known, codes = np.unique(words.hashes, return_inverse=True)
    places = np.arange(len(codes)) + words.text
    flat = np.full(len(codes) + len(ids), _END, np.int64)
    flat[places] = codes
    left = words.first[words.text + 1] - np.arange(len(codes))
    total = words.counts()[words.text]
    searched = left >= np.minimum(total, WINDOW_WORDS)
    return TestItems(flat, known, places[searched], np.minimum(left, WINDOW_WORDS)[searched], words.text[searched], ids)


def suffix_array(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of the ``depth`` tokens (at least) that follow, by doubling the sorted length."""
    count = len(tokens)
    rank = tokens - tokens.min(initial=0)
    bits, place = np.uint64(max(count, int(rank.max(initial=0)) + 1).bit_length()), np.arange(count, dtype=np.uint64)
    order, step = np.argsort(rank, kind="stable"), 1
    while step < depth and count > 1:
        after = np.zeros(count, np.uint64)
        after[:-step or None] = rank[step:] + 1 if step < count else 0
        if 3 * int(bits) <= 64:
            keys = np.sort((rank.astype(np.uint64) << (bits + bits)) | (after << bits) | place)
            order = (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
            new = np.diff(keys >> bits) != 0
        else:  # one very long document
            order = np.lexsort((after, rank))
            new = (np.diff(rank[order]) != 0) | (np.diff(after[order]) != 0)
        rank = np.empty(count, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(new)])
        step *= 2
    return order


def _boundary(tokens: np.ndarray, order: np.ndarray, wanted: np.ndarray, compared: np.ndarray, past_equal: bool) -> np.ndarray:
    """Binary search: first suffix not below each wanted word sequence, or the first above it."""
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(order))
    reach, rows = np.arange(wanted.shape[1]), np.arange(len(wanted))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        at = order[np.minimum(middle, len(order) - 1)]
        found = tokens[at[:, None] + reach]
        differs = (found != wanted) & compared
        first = differs.argmax(axis=1)
        unequal = differs[rows, first]
        below = np.where(unequal, found[rows, first] < wanted[rows, first], past_equal)
        low = np.where(open_ & below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


def search(texts: pa.Array, items: TestItems) -> pa.RecordBatch:
    """Matches of the items in every text, by word position: merged hit spans, items hit, longest verbatim match."""
    words = find_words(texts_of(texts), ALPHANUMERIC)
    places = np.arange(len(words.hashes)) + words.text
    # Words that no item has share one code; an end mark follows each text.
    codes = np.searchsorted(items.known, words.hashes)
    codes[codes == len(items.known)] = 0
    codes = np.where(items.known[codes] == words.hashes, codes, len(items.known)) if len(items.known) else codes
    tokens = np.full(len(codes) + len(texts), _END - 1, np.int64)
    tokens[places] = codes
    order = suffix_array(tokens, WINDOW_WORDS)
    tokens = np.concatenate([tokens, np.full(WINDOW_WORDS, _END - 1)])

    reach = np.arange(WINDOW_WORDS)
    wanted = np.concatenate([items.words, np.full(WINDOW_WORDS, _END)])[items.suffixes[:, None] + reach]
    compared = reach < items.lengths[:, None]
    first = _boundary(tokens, order, wanted, compared, past_equal=False)
    counts = _boundary(tokens, order, wanted, compared, past_equal=True) - first
    suffix = np.repeat(np.arange(len(counts)), counts)
    at = order[np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
    length = items.lengths[suffix].copy()
    running = np.arange(len(at))
    while len(running):
        same = tokens[at[running] + length[running]] == items.words[items.suffixes[suffix[running]] + length[running]]
        running = running[same]
        length[running] += 1
    return _by_text(words.counts(), at, length, items.owners[suffix], items.ids)


def _by_text(n_words: np.ndarray, at: np.ndarray, length: np.ndarray, owner: np.ndarray, ids: list[str | None]) -> pa.RecordBatch:
    bounds = np.concatenate([[0], np.cumsum(n_words + 1)])
    order = np.argsort(at, kind="stable")
    at, length, owner = at[order], length[order], owner[order]
    cuts = np.searchsorted(at, bounds)
    none = np.zeros(0, np.int64)
    rows = []
    for text, (a, b) in enumerate(pairwise(cuts)):
        if a == b:
            rows.append((none, none, [], 0, None))
            continue
        begin, end = at[a:b] - bounds[text], np.maximum.accumulate(at[a:b] + length[a:b] - bounds[text])
        new = np.concatenate([[True], begin[1:] > end[:-1]])
        best = int(length[a:b].argmax())
        hit = sorted({ids[i] for i in np.unique(owner[a:b]) if ids[i] is not None})
        rows.append((begin[new], end[np.concatenate([new[1:], [True]])], hit, int(length[a + best]), int(begin[best])))
    columns = list(zip(*rows)) or [[]] * 5
    kinds = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.string()), pa.int64(), pa.int64()]
    arrays = [pa.array(n_words, pa.int64()), *(pa.array(c, k) for c, k in zip(columns, kinds))]
    return pa.RecordBatch.from_arrays(arrays, ["n_words", "starts", "ends", "items", "longest_match", "longest_start"])


def item_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[TestItems]:
    """Reads the benchmark in blocks of at most ``block_bytes`` of text (or one longer item)."""
    ids, texts, size = [], [], 0
    for item_id, text in benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if texts and size + len(text.encode()) > block_bytes:
            yield pack_items(ids, pa.array(texts, pa.string()))
            ids, texts, size = [], [], 0
        ids.append(item_id)
        texts.append(text)
        size += len(text.encode())
    yield pack_items(ids, pa.array(texts, pa.string()))


def _merge_spans(starts: list[int], ends: list[int]) -> tuple[list[int], list[int]]:
    merged: list[list[int]] = []
    for a, b in sorted(zip(starts, ends)):
        if merged and a <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], b)
        else:
            merged.append([a, b])
    return [a for a, _ in merged], [b for _, b in merged]


def _combined(old: dict, new: dict) -> dict:
    """Matches of one document with two blocks of items."""
    if not old["items"] and not old["starts"]:
        return new
    starts, ends = _merge_spans(old["starts"] + new["starts"], old["ends"] + new["ends"])
    longest = max(old, new, key=lambda m: m["longest_match"])
    return longest | {"starts": starts, "ends": ends, "items": sorted({*old["items"], *new["items"]})}


def _matcher(items: TestItems, first: bool, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SHARD_BYTES):
            found = search(batch.column("text"), items)
            if not first:
                earlier = batch.select(found.schema.names).to_pylist()
                found = pa.RecordBatch.from_pylist([_combined(a, b) for a, b in zip(earlier, found.to_pylist())], found.schema)
            kept = ["doc_id"] if last else ["doc_id", "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *found.columns], [*kept, *found.schema.names])

    return run


def find_matches(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Verbatim matches of benchmark items in every document.

    Reads ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of the
    benchmark. Words are runs of letters and digits, A-Z in lower case. A match is a
    window of ten item words, or a whole shorter item.

    Returns one row per document: ``doc_id``, ``n_words``, the merged spans hit as word
    positions (``starts``, ``ends`` exclusive), ``items`` (ids with a match, as sorted
    text), and the length and first word of the longest match (0 and null without one).
    Null texts have no words, items without words match nothing, and items without an
    id mark words but are not listed.
    """
    blocks = item_blocks(benchmark, block_bytes)
    found, items, first = docs.select("doc_id", "text"), next(blocks), True
    while items is not None:
        following = next(blocks, None)
        found = found.mapInArrow(_matcher(items, first, following is None), "doc_id long, " + ("text string, " if following else "") + MATCHES)
        if following:  # one block at a time in the workers
            found = materialize(found)
        items, first = following, False
    return found


def _keeper(items: TestItems) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SHARD_BYTES):
            yield batch.filter(pc.equal(search(batch.column("text"), items).column("longest_match"), 0))

    return run


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents, with all their columns, that have no match with the benchmark (see :func:`find_matches`)."""
    for items in item_blocks(benchmark, block_bytes):
        docs = docs.mapInArrow(_keeper(items), docs.schema)
    return docs

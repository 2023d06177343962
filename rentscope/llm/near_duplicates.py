"""Near-duplicate documents by min-max hashing of word shingles.

Every document becomes the set of its distinct 5-word shingles. Under each
random permutation of the shingle hashes both the smallest and the largest value
are kept, so half the permutations give a signature of full length. Documents
that agree in a whole band of the signature are candidates. Candidates are then
compared on their full sets, and a link needs a Jaccard similarity of 0.75.

Exact copies share one digest and are represented by one document from then on.
Groups of candidates of any size are compared in blocks of bounded size; a block
pair returns only the links that join its clusters, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.components import connected_components
from rentscope.llm.words import NON_SPACE, find_words, mix, slices, texts_of
from rentscope.sources.tables import materialize

SHINGLE_WORDS = 5
#: A link needs 100 * intersection >= MIN_PERCENT * union.
MIN_PERCENT = 75
#: Two values of each permutation, cut into bands of 4: a pair at the threshold shares no band in 1 of 9,000 cases.
PERMUTATIONS = 48
BAND_ROWS = 4
#: Shingles compared in one block; larger candidate groups are spread over several blocks.
BLOCK_SHINGLES = 1_000_000

_RANDOM = np.random.default_rng(7)
_XOR = _RANDOM.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64)
_FACTOR = _RANDOM.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64) | np.uint64(1)
_ORDER = _RANDOM.permutation(2 * PERMUTATIONS)
_PLACE = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(8)], np.uint64)


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of the word sequences of a document, given its word hashes."""
    size = min(len(words), SHINGLE_WORDS)
    if not size:
        return words
    count = len(words) - size + 1
    sums = np.zeros(count, np.uint64)
    for k in range(size):
        sums += words[k : k + count] * _PLACE[k]
    return np.unique(mix(sums))


def set_digest(shingles: np.ndarray) -> int:
    """A 64-bit hash of the whole set."""
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def min_max_signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest and largest value of the set under each permutation."""
    low, high = np.full(PERMUTATIONS, np.iinfo(np.uint64).max), np.zeros(PERMUTATIONS, np.uint64)
    for at in range(0, len(shingles), 2048):
        values = (shingles[at : at + 2048, None] ^ _XOR) * _FACTOR
        np.minimum(low, values.min(axis=0), out=low)
        np.maximum(high, values.max(axis=0), out=high)
    return np.concatenate([low, high])


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One hash for each band of the signature; the band's number is part of it."""
    bands = min_max_signature(shingles)[_ORDER].reshape(-1, BAND_ROWS)
    return mix((bands * _PLACE[:BAND_ROWS]).sum(axis=1, dtype=np.uint64) + np.arange(len(bands), dtype=np.uint64))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = find_words(texts_of(batch.column("text")), NON_SPACE)
        sizes, digests, bands = [], [], []
        for i in range(batch.num_rows):
            shingles = shingle_set(words.hashes[words.first[i] : words.first[i + 1]])
            sizes.append(len(shingles))
            if len(shingles):
                digests.append(set_digest(shingles))
                bands.append(band_keys(shingles).view(np.int64))
            else:
                digests.append(None)
                bands.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "text_key", "n_shingles", "digest", "bands"],
        )


def _linked(table: pa.Table) -> pa.Table:
    """Links that join the documents of one block pair into their clusters.

    Grows each cluster from one document: whatever is similar to it joins and is
    compared in turn with the documents that have no cluster yet.
    """
    texts = texts_of(table.column("text"))
    words = find_words(texts, NON_SPACE)
    sets = [shingle_set(words.hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:]) if a < b]
    if not sets:
        return pa.table({"u": pa.array([], pa.int64()), "v": pa.array([], pa.int64())})
    node = [set_digest(s) for s in sets]
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    present = np.zeros(flat.max(initial=0) + 1, np.int32)
    free = np.arange(len(sets))
    links: list[tuple[int, int]] = []
    while len(free):
        queue, free = [free[0]], free[1:]
        open_flat, open_bounds = _pack(flat, bounds, free)
        while queue and len(free):
            at = queue.pop()
            own = flat[bounds[at] : bounds[at + 1]]
            present[own] = 1
            common = np.add.reduceat(present[open_flat], open_bounds)
            present[own] = 0
            similar = 100 * common >= MIN_PERCENT * (sizes[free] + len(own) - common)
            if similar.any():
                links += [(node[at], node[x]) for x in free[similar]]
                queue += free[similar].tolist()
                free = free[~similar]
                open_flat, open_bounds = _pack(flat, bounds, free)
    found = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"u": found[:, 0], "v": found[:, 1]})


def _pack(flat: np.ndarray, bounds: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = bounds[which + 1] - bounds[which]
    starts = np.cumsum(lengths) - lengths
    return flat[np.repeat(bounds[which] - starts, lengths) + np.arange(lengths.sum())], starts


def _blocked(groups: DataFrame, block_shingles: int) -> DataFrame:
    """Spreads each candidate group over blocks and lists the block pairs that a document takes part in."""
    blocks = groups.groupBy("component").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    other = F.explode(F.expr("sequence(0, greatest(blocks - 1, 0))"))
    return (
        groups.join(blocks, "component")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", other)
        .where("blocks = 1 or other != block")
        .select("doc_id", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )


def near_duplicates(docs: DataFrame, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Groups documents that are linked by similar texts, directly or over others.

    Reads the columns ``doc_id`` and ``text``; others may be present. Returns one
    row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id that
    can be reached) and ``kept`` (whether the row is that document).

    Null and empty texts and texts without words have no shingles and no links.
    Rows without an id have no links either; their component is null and they are
    kept. Rows that repeat an id are judged each by its own text.
    """
    return _classified(docs, block_shingles).drop("text_key")


def remove_near_duplicates(docs: DataFrame, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """One document of each group of :func:`near_duplicates`, with all columns; rows repeated in id and text stay once."""
    found = _classified(docs, block_shingles).where("kept")
    # A null id never equals another, so each of those rows counts as single.
    kept = found.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(F.count("*").alias("_copies"))
    rows = docs.select(F.struct("*").alias("_row"))
    same = F.col("_row.doc_id").eqNullSafe(F.col("_id")) & (_text_key("_row.text") == F.col("_key"))
    single = rows.join(kept.where("_copies = 1 or _id is null"), same, "left_semi")
    repeated = rows.join(kept.where("_copies > 1 and _id is not null"), same).groupBy("_id", "_key").agg(F.min("_row").alias("_row"))
    return single.union(repeated.select("_row")).select("_row.*")


def _text_key(text: str) -> Column:
    """A hash of the text; null and empty texts have one too."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _classified(docs: DataFrame, block_shingles: int) -> DataFrame:
    """The rows of :func:`near_duplicates` with a hash of their text."""
    texts = docs.select("doc_id", "text", _text_key("text").alias("text_key"))
    sketches = materialize(texts.mapInArrow(_sketches, "doc_id long, text_key long, n_shingles long, digest long, bands array<long>"))
    usable = "doc_id is not null and digest is not null"
    # All exact copies become one class; only classes are linked.
    classes = materialize(sketches.where(usable).groupBy("digest").agg(F.min("doc_id").alias("first"), F.min("n_shingles").alias("n_shingles"), F.min_by("bands", "doc_id").alias("bands")))

    buckets = classes.select("digest", F.explode("bands").alias("band"))
    centres = buckets.groupBy("band").agg(F.min("digest").alias("u"), F.count("*").alias("size")).where("size > 1")
    candidates = connected_components(buckets.join(centres, "band").select("u", F.col("digest").alias("v")))
    groups = candidates.join(classes.select(F.col("digest").alias("node"), F.col("first").alias("doc_id"), "n_shingles"), "node")
    similar = (
        docs.select("doc_id", "text")
        .join(_blocked(groups, block_shingles), "doc_id")
        .groupBy("component", "low", "high")
        .applyInArrow(_linked, "u long, v long")
    )
    linked = connected_components(similar).join(classes.select(F.col("digest").alias("node"), "first"), "node")
    lowest = linked.groupBy("component").agg(F.min("first").alias("lowest"))
    linked = linked.join(lowest, "component").select(F.col("node").alias("digest"), "lowest")
    # Written out, so that the join with all rows stands alone and Spark can split the copies of one text.
    of_class = materialize(classes.select("digest", "first").join(linked, "digest", "left").select("digest", F.coalesce("lowest", "first").alias("component_id")))

    alone = sketches.where(f"not ({usable})").select("doc_id", "text_key", "n_shingles", F.col("doc_id").alias("component_id"))
    found = sketches.where(usable).join(of_class, "digest").select("doc_id", "text_key", "n_shingles", "component_id").union(alone)
    return found.withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))

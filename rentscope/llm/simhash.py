"""Near-duplicate documents by SimHash fingerprints and tables of pivot distances.

A fingerprint has 64 bits, each set by the majority of the document's 3-word shingles.
Documents are linked if their fingerprints differ in 3 bits at most. Two such
fingerprints agree in at least two of five blocks of bits, so they meet in one of ten
buckets. There the Hamming distances of each to many reference fingerprints are
known; a pair whose distances to any reference differ by more than 3 cannot be linked
and is discarded. The few that remain are compared bit by bit.

A bucket returns only the links that join its clusters, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.components import connected_components
from rentscope.llm.words import NON_SPACE, find_words, gather, slices, texts_of
from rentscope.sources.tables import materialize

SHINGLE_WORDS = 3
SEED = 42
MAX_BITS = 3
#: Reference fingerprints.
PIVOTS = np.random.default_rng(11).integers(0, 1 << 64, 24, dtype=np.uint64)
#: Bits of each pair of blocks, as signed numbers.
_BLOCKS = [((1 << 13) - 1) << at for at in (0, 13, 26, 39)] + [((1 << 12) - 1) << 52]
_PAIRS = [a | b if a | b < 1 << 63 else (a | b) - (1 << 64) for a, b in combinations(_BLOCKS, 2)]
#: Fingerprints compared in one task; larger buckets are spread over pairs of blocks.
BLOCK_ROWS = 1 << 16
_TASK_ROWS = 1 << 20
#: Shingles whose bits are counted at once, and links that are merged at once.
_AT_ONCE = 1 << 16


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One fingerprint for each text; zero for texts without words."""
    words = find_words(texts_of(texts), NON_SPACE)
    # All words with one space behind each.
    joined, bounds = gather(np.append(words.data, np.uint8(32)), words.starts, words.ends + 1)
    joined[bounds[1:] - 1] = 32
    joined, counts = joined.tobytes(), words.counts()
    sizes = np.where(counts, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(sizes)), sizes)
    first = words.first[text] + np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    last = np.minimum(first + SHINGLE_WORDS, words.first[text + 1])
    ones = np.zeros((len(sizes), 64), np.int64)
    for at in range(0, len(text), _AT_ONCE):
        spans = zip(bounds[first[at : at + _AT_ONCE]].tolist(), bounds[last[at : at + _AT_ONCE]].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in spans], ">u8")
        own, begin = np.unique(text[at : at + _AT_ONCE], return_index=True)
        ones[own] += np.add.reduceat(np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1), begin, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > sizes[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def _fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fingerprints(batch.column("text")).view(np.int64))], ["doc_id", "node"])


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Joins the clusters of a and b; the root of a cluster is its smallest member."""
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def join_clusters(buckets: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the fingerprints (``nodes``) that lie in one bucket and are similar, directly or over others."""
    distances = np.bitwise_count(nodes ^ PIVOTS[:, None]).astype(np.int8)
    order = np.lexsort((distances[0], buckets))
    buckets, distances, nodes = buckets[order], distances[:, order], nodes[order]
    distinct, member = np.unique(nodes, return_inverse=True)
    root = np.arange(len(distinct))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    left, step, waiting = np.arange(len(nodes)), 0, 0
    while len(left):
        # Every row meets the next one, then the one after that, while both are in a bucket and close to the first pivot.
        step += 1
        left = left[: np.searchsorted(left, len(nodes) - step)]
        left = left[(buckets[left + step] == buckets[left]) & (distances[0][left + step] - distances[0][left] <= MAX_BITS)]
        close = left
        for distance in distances[1:]:
            if not len(close):
                break
            close = close[np.abs(distance[close + step] - distance[close]) <= MAX_BITS]
        close = close[np.bitwise_count(nodes[close] ^ nodes[close + step]) <= MAX_BITS]
        if len(close):
            found.append((member[close], member[close + step]))
            waiting += len(close)
        if found and (waiting >= _AT_ONCE or not len(left)):
            root = _merge(root, *(np.concatenate(x) for x in zip(*found)))
            found, waiting = [], 0
    if found:
        root = _merge(root, *(np.concatenate(x) for x in zip(*found)))
    linked = np.flatnonzero(root != np.arange(len(root)))
    return distinct[linked], distinct[root[linked]]


def _linked(table: pa.Table) -> pa.Table:
    u, v = join_clusters(table["bucket"].to_numpy(), table["node"].to_numpy().view(np.uint64))
    return pa.table({"u": u.view(np.int64), "v": v.view(np.int64)})


def similar_fingerprints(nodes: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``u``, ``v`` that join all fingerprints within MAX_BITS of each other; ``nodes`` has distinct ones as ``node``."""
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("node").bitwiseAND(F.lit(mask))) for k, mask in enumerate(_PAIRS)])
    buckets = nodes.select("node", F.explode(keys).alias("bucket"))
    tasks = nodes.count() * len(_PAIRS) // _TASK_ROWS + 1
    large = materialize(buckets.groupBy("bucket").count().where(F.col("count") > block_rows))
    part = F.pmod("bucket", F.lit(tasks)).alias("part")
    if large.isEmpty():
        dealt = buckets.select("node", "bucket", part, F.lit(0).alias("low"), F.lit(0).alias("high"))
    else:
        blocks = F.coalesce(F.ceil(F.col("count") / block_rows).cast("int"), F.lit(1))
        dealt = buckets.join(large, "bucket", "left").select("node", "bucket", F.when(blocks > 1, F.col("bucket")).otherwise(part).alias("part"), blocks.alias("blocks"))
        dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        dealt = dealt.where("blocks = 1 or other != block").withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    return dealt.select("part", "low", "high", "bucket", "node").groupBy("part", "low", "high").applyInArrow(_linked, "u long, v long")


def simhash_duplicates(docs: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Groups documents whose fingerprints differ in few bits, directly or over others.

    Reads ``doc_id`` and ``text``; others may be present. Returns one row per input row:
    ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` (smallest id
    that can be reached).

    Words are runs of anything but ASCII white space, A-Z in lower case; repeated
    shingles count each time. A text of fewer words is one shingle. Null and empty texts
    and texts without words have the fingerprint zero, which is linked like any other.
    Rows without an id take part, but no group is named after them.
    """
    found = materialize(docs.select("doc_id", "text").mapInArrow(_fingerprinted, "doc_id long, node long"))
    nodes = materialize(found.groupBy("node").agg(F.min("doc_id").alias("first")))
    linked = connected_components(similar_fingerprints(nodes.select("node"), block_rows), split_hot=True).join(nodes, "node")
    lowest = linked.groupBy("component").agg(F.min("first").alias("lowest"))
    linked = linked.join(lowest, "component").select("node", "lowest")
    # Written out, so that Spark can split the copies of one text in the join with all rows.
    of_node = materialize(nodes.join(linked, "node", "left").select("node", F.coalesce("lowest", "first").alias("component_id")))
    return found.join(of_node, "node").select("doc_id", F.lpad(F.lower(F.hex("node")), 16, "0").alias("fingerprint"), "component_id")

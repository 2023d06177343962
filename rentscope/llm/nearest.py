"""Nearest neighbours by inner product with collision counting.

Each shard of the vectors keeps one sorted array of values for each of a few dozen
projections. A query opens a window around its own value in every array. Vectors
that lie in enough windows collide with the query often enough to be verified on
the original vectors; all windows widen until a given share of the shard does.

Queries and vectors meet in blocks of bounded size, so no task holds more than one
shard and one block, however many there are.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.sources.tables import materialize

#: Orthogonal projections at most, the share of them that must collide, and the share of a shard that is verified.
PROJECTIONS = 48
COLLISIONS = 0.8
VERIFIED = 0.15
#: Growth of all windows from one step to the next.
WIDEN = 1.1
SHARD_VECTORS = 16_384
BLOCK_QUERIES = 16_384


def usable(embedding: Column) -> Column:
    """Whether a vector has only finite components and is not zero."""
    wrong = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(embedding, wrong) & F.exists(embedding, lambda x: x != 0), F.lit(False))


class CollisionIndex:
    """Sorted projections of distinct vectors of one length.

    Inner products order vectors like distances once each has one more component
    that brings it to the length of the longest.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        squares = (vectors**2).sum(axis=1)
        lifted = np.concatenate([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]], axis=1)
        random = np.random.default_rng(17).normal(size=(lifted.shape[1],) * 2)
        self.directions = np.linalg.qr(random)[0][:, :PROJECTIONS]
        values = (lifted @ self.directions).T
        self.order = np.argsort(values, axis=1)
        self.values = np.take_along_axis(values, self.order, axis=1)
        self.radius = float(values.std()) or 1.0
        self.length = float(np.sqrt(squares.max()))

    def candidates(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """Vectors that collide with the query in enough projections: ``wanted`` of them at least."""
        count = len(self.vectors)
        wanted = min(count, wanted + int(VERIFIED * count))
        if wanted == count:
            return np.arange(count)
        # The query may be scaled freely; at the vectors' length its windows fit theirs.
        centre = (query * (self.length / np.sqrt((query**2).sum()))) @ self.directions[:-1]
        allowed = len(self.values) - int(np.ceil(COLLISIONS * len(self.values)))
        radius = self.radius / WIDEN**2
        while True:
            # Windows hold most of an array, so it is quicker to count those outside.
            outside = []
            for values, order, at in zip(self.values, self.order, centre):
                low, high = np.searchsorted(values, (at - radius, at + radius))
                outside += [order[:low], order[high:]]
            found = np.flatnonzero(np.bincount(np.concatenate(outside), minlength=count) <= allowed)
            if len(found) >= wanted:
                self.radius = radius
                return found
            radius *= WIDEN


def _nearest(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The ``k`` best of one shard for each query of one block."""
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(queries) and len(vectors):
        ids, rows = _matrix(vectors)
        distinct, copy = np.unique(rows, axis=0, return_inverse=True)
        # Of equal vectors only the smallest ids can be among the nearest.
        order = np.lexsort((ids, copy := copy.ravel()))
        starts = np.searchsorted(copy[order], np.arange(len(distinct) + 1))
        index = CollisionIndex(distinct)
        for query_id, query in zip(*_matrix(queries)):
            found = index.candidates(query, k + 1)
            scores = distinct[found] @ query
            if len(found) > k + 1:
                found = found[scores >= np.partition(scores, -k - 1)[-k - 1] - 1e-9 * np.abs(scores).max()]
            scores = (distinct[found] * query).sum(axis=1)  # equal vectors get equal sums in every shard
            members = [ids[order[starts[f] : min(starts[f] + k + 1, starts[f + 1])]] for f in found]
            near, scores = np.concatenate(members), np.repeat(scores, [len(m) for m in members])
            near, scores = near[near != query_id], scores[near != query_id]
            best = np.lexsort((near, -scores))[:k]
            out.append((np.full(len(best), query_id), near[best], scores[best]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["embedding"].combine_chunks()
    vectors = pa.concat_arrays(vectors.chunks) if isinstance(vectors, pa.ChunkedArray) else vectors
    return table["vec_id"].to_numpy(), vectors.flatten().to_numpy().reshape(len(table), -1).astype(np.float64)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, shard_vectors: int = SHARD_VECTORS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    ``vectors`` has the columns ``vec_id`` and ``embedding``; ``is_query`` picks the
    queries among them. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``,
    nearest first and ties by the smaller id; all candidates, if there are fewer.

    A vector without an id, that is null, zero or empty, or that holds a null or
    non-finite component takes no part. Vectors are compared with those of the same
    length. Rows that repeat an id count once, with the smallest of their vectors.
    """
    rows = vectors.select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query")).where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    rows = materialize(rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max("is_query").alias("is_query")).withColumn("size", F.size("embedding")))
    counts = rows.agg(F.count("*").alias("vectors"), F.count_if("is_query").alias("queries")).first()
    shards, blocks = -(-counts["vectors"] // shard_vectors) or 1, -(-counts["queries"] // block_queries) or 1

    part = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = rows.select("vec_id", "embedding", "size", part(shards, 1).alias("shard"), each(blocks).alias("block"))
    asked = rows.where("is_query").select("vec_id", "embedding", "size", each(shards).alias("shard"), part(blocks, 2).alias("block"))
    keys = ("size", "shard", "block")
    found = asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(partial(_nearest, k=k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

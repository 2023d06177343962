"""Neighbours found against a full comparison of all vectors."""

import numpy as np
from pyspark.sql import functions as F

from rentscope.llm.nearest import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>"


def _exact(rows, query, k):
    own = dict(rows)[query]
    scores = sorted((-float(np.dot(np.float64(v), np.float64(own))), i) for i, v in rows if i != query)
    return [i for _, i in scores[:k]]


def test_recall_over_vectors_of_different_length(spark):
    random = np.random.default_rng(8)
    vectors = random.normal(size=(3000, 32)) * random.uniform(0.5, 1.5, size=(3000, 1))
    rows = [(i, np.float32(v).tolist()) for i, v in enumerate(vectors)]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0, 10, shard_vectors=1000, block_queries=20).collect()
    near = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        near.setdefault(r.query_id, []).append(r.vec_id)
    assert len(near) == 60 and all(len(v) == 10 for v in near.values())
    assert np.mean([len({*near[q]} & {*_exact(rows, q, 10)}) / 10 for q in near]) >= 0.9


def test_ties_copies_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0]) for i in range(40)] + [(40, [2.0, 0.0]), (41, None), (42, [0.0, 0.0]), (43, [nan, 1.0]), (44, [inf, 1.0]), (45, [None, 1.0]), (46, []), (47, [1.0, 2.0, 3.0]), (None, [9.0, 9.0]), (3, [1.0, 0.0])]
    table = spark.createDataFrame(rows, SCHEMA)
    found = nearest_neighbours(table, F.col("vec_id").isin(3, 41, 47), 5, shard_vectors=10).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [(3, 40, 2.0), (3, 0, 1.0), (3, 1, 1.0), (3, 2, 1.0), (3, 4, 1.0)]
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0

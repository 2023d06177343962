"""Fingerprint groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from rentscope.llm import queries
from rentscope.llm.simhash import join_clusters, simhash_duplicates


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints):
    """Smallest id reachable over fingerprints that differ in 3 bits at most."""
    low = {i: i for i in prints}
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    for _ in prints:
        for a, b in pairs:
            low[a] = low[b] = min(low[a], low[b])
    return low


@pytest.mark.parametrize("block_rows", [1 << 16, 5])
def test_groups_equal_all_pairs(spark, block_rows):
    rnd = random.Random(8)
    rows = [(1000, None), (1001, " \n "), (1002, "ONE two"), (1003, "one\ttwo"), (1004, "É é ß 日本")]
    for _ in range(12):
        words = [f"W{rnd.randrange(400)}" for _ in range(rnd.choice([4, 60, 400]))]
        for changed in (0, 0, 1, 1, 2, 4, 9):
            own = list(words)
            for _ in range(changed):
                own[rnd.randrange(len(own))] = f"x{rnd.randrange(5000)}"
            rows.append((len(rows), rnd.choice([" ", "\n", "  "]).join(own)))
    found = simhash_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), block_rows).collect()
    prints = {i: _fingerprint(t) for i, t in rows}
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in found} == _components(prints)


def test_dense_bucket():
    """Many fingerprints around a few centres, all in one bucket."""
    rnd = random.Random(2)
    nodes = list({c ^ sum(1 << b for b in rnd.sample(range(38), rnd.randrange(5))) for c in (rnd.getrandbits(64) for _ in range(4)) for _ in range(100)})
    u, v = join_clusters(np.zeros(len(nodes), np.int64), np.array(nodes, np.uint64))
    low = {n: n for n in nodes}
    for _ in nodes:
        for a, b in zip(u.tolist(), v.tolist()):
            low[a] = low[b] = min(low[a], low[b])
    assert low == _components({n: n for n in nodes})


def test_odd_rows(odd_docs, no_docs):
    found = simhash_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert {r.component_id for r in found if r.fingerprint == "0" * 16} == {1}
    assert simhash_duplicates(no_docs).count() == 0


def test_whole_table(spark, small):
    assert queries.fingerprint_groups(spark, small).count() == 200

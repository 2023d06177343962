"""Near-duplicate groups against a comparison of all pairs."""

import random

import pytest

from rentscope.llm.near_duplicates import near_duplicates, remove_near_duplicates


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(rows):
    """Smallest id reachable over pairs with a similarity of 0.75 or more."""
    sets = {i: _shingles(t) for i, t in rows}
    low = {i: i for i in sets}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in pairs:
            low[a] = low[b] = min(low[a], low[b])
    return low


@pytest.fixture(scope="module")
def copies():
    """Texts with exact copies, and copies with more and more words changed."""
    rnd = random.Random(4)
    rows = []
    for group in range(12):
        words = [f"w{rnd.randrange(5000)}" for _ in range(rnd.choice([3, 40, 150]))]
        for changed in (0, 0, 1, 1, 2, 3, 5, 9):
            own = list(words)
            for _ in range(changed):
                own[rnd.randrange(len(own))] = f"x{rnd.randrange(5000)}"
            rows.append((len(rows), " ".join(own)))
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("block_shingles", [1_000_000, 150])
def test_components_equal_all_pairs(spark, copies, block_shingles):
    found = near_duplicates(spark.createDataFrame(copies, "doc_id long, text string"), block_shingles).collect()
    assert {r.doc_id: r.component_id for r in found} == _components(copies)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(_shingles(t)) for i, t in copies}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_one_of_each_group_stays(spark, copies):
    kept = remove_near_duplicates(spark.createDataFrame(copies, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(_components(copies).values()))


def test_odd_rows(odd_docs, no_docs):
    found = near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert all(r.n_shingles == 0 and r.kept for r in found if r.doc_id in (1, 2, 3))
    assert all(r.component_id is None and r.kept for r in found if r.doc_id is None)
    kept = remove_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [(r.doc_id, r.text) for r in kept.collect()]
    assert texts.count((4, "one two")) == 1 and (4, "three") in texts and len(texts) == odd_docs.count() - 1
    assert near_duplicates(no_docs).count() == 0 and remove_near_duplicates(no_docs).count() == 0

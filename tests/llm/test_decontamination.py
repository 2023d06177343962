"""Benchmark matches against a plain search for every window."""

import random
import re

import pytest

from rentscope.llm.decontamination import find_matches, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def tables():
    rnd = random.Random(2)
    word = lambda: rnd.choice(["a", "b", "The", "é", "x1", "zz"])
    items = [(i, " ".join(word() for _ in range(rnd.choice([0, 2, 9, 10, 11, 30])))) for i in range(25)]
    docs = [(i, ", ".join(word() for _ in range(rnd.choice([0, 5, 60])))) for i in range(60)]
    docs += [(100 + i, f"before {t.upper() if i % 2 else t} after it") for i, (_, t) in enumerate(items)]
    return docs, items


def _expected(text, items):
    lower = lambda t: WORD.findall(t.translate({c: c + 32 for c in range(65, 91)}))
    words, hit, found = lower(text), set(), set()
    for item, content in items:
        own = lower(content)
        size = min(10, len(own))
        windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
        for at in range(len(words) - size + 1):
            if size and tuple(words[at : at + size]) in windows:
                hit |= set(range(at, at + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [8_000_000, 200])
def test_matches_equal_plain_search(spark, tables, block_bytes):
    docs, items = tables
    found = find_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), block_bytes).collect()
    assert {r.doc_id: (r.n_words, sum(r.ends) - sum(r.starts), r["items"]) for r in found} == {i: _expected(t, items) for i, t in docs}


def test_longest_match_and_its_place(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, f"so {text[:-8]} or"), (2, "w1 w2 w3")], "doc_id long, text string")
    items = spark.createDataFrame([("q", text)], "item_id string, text string")
    found = {r.doc_id: r for r in find_matches(docs, items).collect()}
    assert (found[1].longest_match, found[1].longest_start, found[2].longest_match) == (38, 1, 0)
    assert [r.doc_id for r in remove_contaminated(docs, items).collect()] == [2]


def test_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, None), (2, ""), (None, "four five"), (3, "three")], "item_id long, text string")
    found = find_matches(odd_docs, items).collect()
    assert len(found) == odd_docs.count()
    assert sorted(x for r in found for x in r["items"]) == ["3"]
    clean = remove_contaminated(odd_docs, items)
    assert clean.columns == odd_docs.columns and clean.count() == odd_docs.count() - 2
    assert find_matches(no_docs, items).count() == 0
    assert remove_contaminated(odd_docs, items.limit(0)).count() == odd_docs.count()

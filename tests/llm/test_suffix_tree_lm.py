"""Frequencies against plain counting, and the gain from contexts on held-out texts."""

import math
import random
import zlib
from collections import Counter

import pytest

from rentscope.llm import suffix_tree_lm
from rentscope.llm.suffix_tree_lm import add_level, score_texts


def test_counts_and_gain(spark):
    rnd = random.Random(3)
    follow = {f"w{i}": [f"w{rnd.randrange(60)}" for _ in range(3)] for i in range(60)}
    texts = []
    for _ in range(400):
        words = ["W0"]
        while len(words) < 50:
            words.append(rnd.choice(follow[words[-1].lower()]) if rnd.random() < 0.9 else f"rare{rnd.randrange(10**6)}" if rnd.random() < 0.2 else "w1")
            if words[-1].startswith("rare"):
                words.append("w2")
        texts.append(" ".join(words))
    found = {r.doc_id: r for r in score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    tokens = {i: [*t.lower().split(), None] for i, t in enumerate(texts)}
    aside = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in tokens}
    counts = Counter(w for i, own in tokens.items() if not aside[i] for w in own)
    total = sum(counts.values())
    for i, own in tokens.items():
        row = found[i]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (aside[i], len(own), sum(w in counts for w in own), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
    unseen = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in unseen) > 0.8 * sum(r.base_score for r in unseen)


def _filler(rnd, size):
    return [f"w{rnd.randrange(3000)}" for _ in range(size)]


def test_rare_contexts_count_in_a_large_corpus(spark):
    """A pair that is repeated some dozen times is learnt, however small its share of the corpus."""
    rnd = random.Random(5)
    texts = [" ".join([*_filler(rnd, 1000), *(["seldom", "together"] if i % 10 == 0 else [])]) for i in range(400)]
    texts += ["seldom together", "together seldom"]
    found = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found[400] > found[401] + 2


def test_contexts_longer_than_two_words(spark):
    """Each further word back tells more about how a phrase ends, up to the third."""
    rnd = random.Random(7)
    phrases = ["a x y c", "b x y d", "k y e", "k y f"]
    texts = [" ".join([*_filler(rnd, 20), phrases[i % 4]]) for i in range(1200)] + ["a x y c", "a x y d"]
    found = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found[1200] > found[1201] + 0.5


def test_odd_rows(odd_docs, no_docs):
    found = score_texts(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert all(r.n_tokens == 1 and r.score < 0 for r in found if r.doc_id in (1, 2, 3))
    assert score_texts(no_docs).count() == 0


def test_levels_joined_in_one_task_or_shuffled(spark, monkeypatch):
    rnd = random.Random(9)
    docs = spark.createDataFrame([(i, " ".join([*_filler(rnd, 30), "a b c d" if i % 2 else "b b c e"])) for i in range(300)], "doc_id long, text string")
    gathered = {r.doc_id: r.score for r in score_texts(docs).collect()}
    monkeypatch.setattr(suffix_tree_lm, "ROWS_IN_ONE_TASK", 0)
    assert {r.doc_id: r.score for r in score_texts(docs).collect()} == pytest.approx(gathered)


def test_no_lists_of_single_documents_are_stored(spark, monkeypatch):
    stored, keep = [], suffix_tree_lm.materialize
    monkeypatch.setattr(suffix_tree_lm, "materialize", lambda table: stored.append(table.dtypes) or keep(table))
    docs = spark.createDataFrame([(i, f"a b c word{i}") for i in range(30)], "doc_id long, text string")
    assert score_texts(docs).count() == 30
    assert stored and not [kind for table in stored for _, kind in table if kind.startswith("array")]


def test_expected_sizes_do_not_multiply_from_level_to_level(spark):
    """The driver plans with these numbers; they must not grow longer with every level."""
    runs = spark.createDataFrame([(1, 1, 1, 10)], "key long, context long, shorter long, n long")
    level = spark.createDataFrame([(1, 10, -0.3)], "key long, n long, chance double")
    for _ in range(4):
        level, _ = add_level(runs, level)
    assert level._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**100


def test_documents_ask_once_for_what_they_share(spark, monkeypatch):
    """Rare words and entries that tasks do not look up travel once for a block of documents, not once for each."""
    docs = spark.createDataFrame([(i, f"a b c d e f {i % 7}") for i in range(2000)], "doc_id long, text string").coalesce(1)
    looked_up = {r.doc_id: r.score for r in score_texts(docs).collect()}
    asked, look_up = [], suffix_tree_lm._look_up
    monkeypatch.setattr(suffix_tree_lm, "_look_up", lambda *given: asked.append(look_up(*given)) or asked[0])
    monkeypatch.setattr(suffix_tree_lm, "LOOKED_UP", 0)
    monkeypatch.setattr(suffix_tree_lm, "FREQUENT_SHARE", 2.0)
    assert {r.doc_id: r.score for r in score_texts(docs).collect()} == pytest.approx(looked_up)
    keys = sum(len(r["keys"] or b"") // 8 for r in asked[0].collect())
    assert 0 < keys < docs.count()

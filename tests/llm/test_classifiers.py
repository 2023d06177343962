"""Toxicity and quality on invented texts: accuracy on documents that no label was learnt from."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from rentscope.llm import line_quality, toxicity


@pytest.fixture(scope="module")
def corpus(spark):
    """Texts of random words; some hold an invented insult, some have lines of repeated words."""
    rnd = random.Random(9)
    word = lambda: "".join(rnd.choices("abcdefghilmnoprstu", k=rnd.randint(2, 8)))
    docs, labels = [], []
    for i in range(1200):
        lines = [" ".join(word() for _ in range(rnd.randint(5, 12))) + "." for _ in range(rnd.randint(2, 6))]
        toxic, bad = int(rnd.random() < 0.2), int(rnd.random() < 0.3)
        if toxic:
            lines[-1] += f" {rnd.choice(['grobbler', 'snirkface'])}{rnd.choice(['', 's'])} {word()}"
        if bad:
            lines[rnd.randrange(len(lines))] = " ".join([word()] * 60)
        docs.append((i, "\n".join(lines)))
        labels.append((i, 1 - bad, toxic))
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize(("module", "score", "label"), [(toxicity, toxicity.score_toxicity, "toxic"), (line_quality, line_quality.score_quality, "quality")])
def test_accuracy_on_held_out_documents(corpus, module, score, label):
    docs, labels = corpus
    found = score(docs, module.learn(docs, labels)).join(labels, "doc_id").where("held_out").collect()
    assert len(found) > 150
    assert sum(r.predicted == r[label] for r in found) / len(found) >= 0.95


def test_toxic_spans_and_removal(corpus):
    docs, labels = corpus
    model = toxicity.learn(docs, labels)
    texts = {r.doc_id: r.text for r in docs.collect()}
    toxic = [r for r in toxicity.score_toxicity(docs, model).collect() if r.predicted]
    assert all(any(w in texts[r.doc_id][a:b] for w in ("grobbler", "snirkface")) for r in toxic for a, b in zip(r.starts, r.ends))
    assert toxicity.remove_toxic(docs, model).count() == len(texts) - len(toxic)


@pytest.mark.parametrize(("module", "score"), [(toxicity, toxicity.score_toxicity), (line_quality, line_quality.score_quality)])
def test_odd_rows_and_no_labels(corpus, odd_docs, no_docs, module, score):
    docs, labels = corpus
    model = module.learn(docs, labels)
    found = score(odd_docs, model).collect()
    assert len(found) == odd_docs.count() and all(0 <= r.score <= 1 for r in found)
    assert score(no_docs, model).count() == 0
    unlearnt = module.learn(docs, labels.limit(0))
    assert all(0 <= r.score <= 1 for r in score(odd_docs, unlearnt).collect())


def test_learning_takes_a_bounded_multiple_of_the_texts():
    rnd = random.Random(3)
    texts = pa.array([" ".join("".join(rnd.choices("abcdefgh", k=5)) for _ in range(1500)) for _ in range(600)])
    tracemalloc.start()
    try:
        toxicity.fit(texts, np.zeros(len(texts), np.int64))
        assert tracemalloc.get_traced_memory()[1] < 32 * texts.nbytes
    finally:
        tracemalloc.stop()

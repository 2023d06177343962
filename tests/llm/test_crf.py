"""The chunked chain algorithms against enumeration of all label sequences."""

from itertools import product

import numpy as np
import pytest

from rentscope.llm.crf import Chain, train


def _enumerate(chain, features):
    emissions = chain.emissions(features)
    paths = list(product(range(emissions.shape[1]), repeat=len(features)))
    scores = []
    for path in paths:
        score = np.log(np.exp(chain.transitions[:, path[0]]).sum())
        score += sum(emissions[t, k] for t, k in enumerate(path)) + sum(chain.transitions[a, b] for a, b in zip(path, path[1:]))
        scores.append(score)
    weights = np.exp(np.array(scores) - max(scores))
    marginals = np.zeros_like(emissions)
    for path, weight in zip(paths, weights / weights.sum()):
        marginals[np.arange(len(path)), path] += weight
    return marginals


def test_marginals_equal_enumeration():
    random = np.random.default_rng(3)
    chain = Chain(random.normal(size=(6, 3)), random.normal(size=(3, 3)))
    features = random.integers(0, 6, (11, 2))
    first = np.array([0, 4, 4, 5, 11])
    found = chain.marginals(features, first)
    for a, b in zip(first[:-1], first[1:]):
        if a < b:
            np.testing.assert_allclose(found[a:b], _enumerate(chain, features[a:b]), atol=1e-9)


@pytest.mark.parametrize("length", [1, 31, 32, 33, 200])
def test_best_labels_equal_plain_viterbi(length):
    random = np.random.default_rng(length)
    chain = Chain(random.normal(size=(5, 3)), 2 * random.normal(size=(3, 3)))
    features = random.integers(0, 5, (length + 7, 1))
    found = chain.best_labels(features, np.array([0, 7, 7 + length]))[7:]
    emissions = chain.emissions(features[7:])
    value, back = chain.transitions.max(axis=0) + emissions[0], []
    for row in emissions[1:]:
        options = value[:, None] + chain.transitions
        back.append(options.argmax(axis=0))
        value = options.max(axis=0) + row
    path = [int(value.argmax())]
    for choice in reversed(back):
        path.append(int(choice[path[-1]]))
    assert found.tolist() == path[::-1]


def test_no_tokens():
    chain = Chain(np.zeros((2, 2)), np.zeros((2, 2)))
    nothing = np.zeros((0, 1), np.int64)
    assert chain.marginals(nothing, np.array([0, 0])).shape == (0, 2)
    assert chain.best_labels(nothing, np.array([0])).tolist() == []


def test_training_learns_emissions_and_persistence():
    random = np.random.default_rng(5)
    labels = np.repeat(random.integers(0, 2, 200), 16)
    noisy = np.where(random.random(len(labels)) < 0.2, 1 - labels, labels)
    first = np.arange(0, len(labels) + 1, 80)
    chain = train(noisy[:, None], labels, first, 2, 2)
    right = (chain.marginals(noisy[:, None], first).argmax(axis=1) == labels).mean()
    assert right > (noisy == labels).mean() + 0.1

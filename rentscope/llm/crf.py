"""Linear-chain conditional random fields in numpy.

Sequences lie behind each other in flat arrays. Each is cut into short chunks;
all chunks of a batch advance together, and only their summaries are chained, so
a sequence of a million tokens costs no more per token than a short one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CHUNK = 32


@dataclass
class Chain:
    """Weights of each categorical feature value for each label, and of each label transition."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Summed label scores of each token; one column of ``features`` for each kind of feature."""
        total = self.weights[features[:, 0]]
        for column in features.T[1:]:
            total = total + self.weights[column]
        return total

    def marginals(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of each label at each token."""
        return _forward_backward(self.emissions(features), self.transitions, first)[0]

    def best_labels(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The most likely label sequence (Viterbi)."""
        return _viterbi(self.emissions(features), self.transitions, first)


@dataclass
class _Chunks:
    """Token positions by chunk (one more than there are tokens where a chunk is not full)."""

    tokens: np.ndarray
    real: np.ndarray
    first: np.ndarray
    by_length: np.ndarray
    counts: np.ndarray

    def levels(self) -> list[np.ndarray]:
        """For each place in a sequence the chunks there, longest sequences first."""
        counts = self.counts[self.by_length]
        return [self.first[self.by_length[: np.searchsorted(-counts, -k, "left")]] + k for k in range(int(counts.max(initial=0)))]


def _chunks(first: np.ndarray) -> _Chunks:
    lengths = np.diff(first)
    counts = -(-lengths // CHUNK)
    starts = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(lengths)), counts)
    tokens = (first[owner] + (np.arange(len(owner)) - starts[owner]) * CHUNK)[:, None] + np.arange(CHUNK)
    real = tokens < first[owner + 1][:, None]
    return _Chunks(np.where(real, tokens, first[-1]), real, starts, np.argsort(-counts, kind="stable"), counts)


def _forward_backward(scores: np.ndarray, transitions: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label marginals of each token and the expected count of each transition."""
    labels = scores.shape[1]
    if not len(scores):
        return scores, np.zeros((labels, labels))
    cut = _chunks(first)
    move = np.exp(transitions - transitions.max())
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    emit = np.concatenate([emit, np.ones((1, labels))])[cut.tokens]

    whole = np.broadcast_to(np.eye(labels), (len(emit), labels, labels))
    for k in range(CHUNK):
        step = (whole @ move) * emit[:, k, None, :]
        step /= step.sum(axis=(1, 2), keepdims=True)
        whole = np.where(cut.real[:, k, None, None], step, whole)

    before, after = np.ones((len(emit), labels)), np.ones((len(emit), labels))
    levels = cut.levels()
    for here, there in zip(levels, levels[1:]):
        value = (before[here[: len(there)], None, :] @ whole[here[: len(there)]])[:, 0]
        before[there] = value / value.sum(axis=1, keepdims=True)
    for here, there in zip(levels[-2::-1], levels[:0:-1]):
        value = (whole[there] @ after[there][:, :, None])[:, :, 0]
        after[here[: len(there)]] = value / value.sum(axis=1, keepdims=True)

    alphas = np.empty((CHUNK + 1, len(emit), labels))
    alphas[0] = before
    for k in range(CHUNK):
        value = (alphas[k] @ move) * emit[:, k]
        alphas[k + 1] = np.where(cut.real[:, k, None], value / value.sum(axis=1, keepdims=True), alphas[k])
    marginals = np.empty((len(scores) + 1, labels))
    moved = np.zeros((labels, labels))
    for k in reversed(range(CHUNK)):
        here = alphas[k + 1] * after
        marginals[cut.tokens[:, k]] = here / here.sum(axis=1, keepdims=True)
        ahead = emit[:, k] * after
        value = ahead @ move.T
        joint = alphas[k] / np.maximum((alphas[k] * value).sum(axis=1, keepdims=True), 1e-300)
        moved += (joint * cut.real[:, k, None]).T @ ahead * move
        after = np.where(cut.real[:, k, None], value / value.sum(axis=1, keepdims=True), after)
    return marginals[:-1], moved


def _viterbi(scores: np.ndarray, transitions: np.ndarray, first: np.ndarray) -> np.ndarray:
    labels = scores.shape[1]
    if not len(scores):
        return np.zeros(0, np.int64)
    cut = _chunks(first)
    emit = np.concatenate([scores, np.zeros((1, labels))])[cut.tokens]
    whole = np.broadcast_to(np.where(np.eye(labels) > 0, 0.0, -np.inf), (len(emit), labels, labels))
    for k in range(CHUNK):
        step = (whole[:, :, :, None] + transitions).max(axis=2) + emit[:, k, None, :]
        whole = np.where(cut.real[:, k, None, None], step, whole)
    before = np.zeros((len(emit), labels))
    levels = cut.levels()
    for here, there in zip(levels, levels[1:]):
        before[there] = (before[here[: len(there)]][:, :, None] + whole[here[: len(there)]]).max(axis=1)

    rows = np.arange(len(emit))
    back = np.empty((CHUNK, len(emit), labels), np.int64)
    value = before
    for k in range(CHUNK):
        options = value[:, :, None] + transitions
        real = cut.real[:, k, None]
        back[k] = np.where(real, options.argmax(axis=1), np.arange(labels))
        value = np.where(real, options.max(axis=1) + emit[:, k], value)
    entry = np.broadcast_to(np.arange(labels), (len(emit), labels))
    for k in reversed(range(CHUNK)):
        entry = np.take_along_axis(back[k], entry, axis=1)
    last = value.argmax(axis=1)
    for here, there in zip(levels[-2::-1], levels[:0:-1]):
        last[here[: len(there)]] = entry[there, last[there]]
    found = np.empty(len(scores) + 1, np.int64)
    for k in reversed(range(CHUNK)):
        found[cut.tokens[:, k]] = last
        last = back[k][rows, last]
    return found[:-1]


def train(features: np.ndarray, labels: np.ndarray, first: np.ndarray, n_values: int, n_labels: int, rounds: int = 60, rate: float = 0.3, penalty: float = 1e-4) -> Chain:
    """Fits the weights to labelled sequences by gradient steps of adaptive size.

    ``features`` holds one column of values below ``n_values`` for each kind of
    feature, ``labels`` the label of each token.
    """
    count = max(1, len(labels))
    seen = np.stack([np.bincount(features[labels == k].ravel(), minlength=n_values) for k in range(n_labels)], axis=1)
    inner = np.ones(len(labels), bool)
    inner[first[:-1][np.diff(first) > 0]] = False
    after = np.flatnonzero(inner)
    moves = np.zeros((n_labels, n_labels))
    np.add.at(moves, (labels[after - 1], labels[after]), 1)
    chain = Chain(np.zeros((n_values, n_labels)), np.zeros((n_labels, n_labels)))
    means = [np.zeros_like(chain.weights), np.zeros_like(chain.transitions)]
    squares = [np.zeros_like(m) for m in means]
    starts = np.bincount(labels[first[:-1][np.diff(first) > 0]], minlength=n_labels)
    for step in range(1, rounds + 1):
        marginals, moved = _forward_backward(chain.emissions(features), chain.transitions, first)
        expected = np.stack([sum(np.bincount(c, marginals[:, k], n_values) for c in features.T) for k in range(n_labels)], axis=1)
        # A sequence starts as if any label might precede it; each start is shared out over those moves.
        share = np.exp(chain.transitions - chain.transitions.max())
        observed = moves + starts * share / share.sum(axis=0)
        slopes = [(expected - seen) / count + penalty * chain.weights, (moved - observed) / count + penalty * chain.transitions]
        for value, slope, mean, square in zip((chain.weights, chain.transitions), slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return chain

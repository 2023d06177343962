"""Document quality from a conditional random field that marks lines good or bad.

Every line is described by a few measures (symbols, capitals, digits, repeated
words, word length, size) and by those of the lines beside it. Labels say only which
documents are good, so the lines of a bad document are first all taken as bad and
then relabelled by the model. The share of text in bad lines, by forward-backward
marginals, gives the quality of the document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.crf import Chain, train
from rentscope.llm.labelled import SAMPLE_DOCUMENTS, calibrate, fit_in_task, held_out, labelled_sample, log_odds
from rentscope.llm.words import ALPHANUMERIC, NON_SPACE, find_words, slices, texts_of

#: A document counts as good from this score on.
THRESHOLD = 0.3

_SHARES = np.array([0.0, 0.01, 0.03, 0.06, 0.1, 0.15, 0.2, 0.3, 0.5, 0.8])
_LENGTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 14, 20, 40])
_SIZES = np.array([1, 20, 60, 150, 400, 1000, 3000])
_LEVELS = 16
#: Measures of a line: shares of symbols, capitals, digits and repeated words, mean word length, size.
_MEASURES = 6
#: Those that the lines beside it are described by.
_BESIDE = 4

_SYMBOL = NON_SPACE & ~ALPHANUMERIC
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True


@dataclass
class QualityModel:
    """The chain over lines (label 1 is bad), and slope and offset of the document score."""

    chain: Chain
    slope: float = -1.0
    offset: float = 0.0

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
        """Quality of each text from 0 to 1, and the chance of each of its lines to be bad."""
        features, first, sizes = describe_lines(texts)
        bad = self.chain.marginals(features, first)[:, 1]
        share = log_odds(bad_share(bad, sizes, first))
        return 1 / (1 + np.exp(-np.clip(self.slope * share + self.offset, -30, 30))), np.split(bad, first[1:-1])


def describe_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines with words, the bounds of each text among them, and their bytes."""
    view = texts_of(texts)
    words = find_words(view, NON_SPACE)
    breaks = np.unique(np.concatenate([np.flatnonzero(view.data == 0x0A), view.bounds]))
    # A line begins at each word that is the first behind a break.
    begins = np.unique(np.searchsorted(words.starts, breaks))
    begins = begins[begins < len(words.starts)]
    ends = np.append(begins[1:], len(words.starts))[: len(begins)]
    start, end = words.starts[begins], words.ends[ends - 1]
    size = end - start

    def share(kind: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(kind[view.data], dtype=np.int64)])
        return np.searchsorted(_SHARES, (sums[end] - sums[start]) / np.maximum(size, 1))

    count = ends - begins
    again = np.concatenate([[0], np.cumsum(np.concatenate([[False], words.hashes[1:] == words.hashes[:-1]])[: len(words.hashes)])])
    repeated = np.searchsorted(_SHARES, np.maximum(again[ends] - again[np.minimum(begins + 1, len(again) - 1)], 0) / np.maximum(count, 1))
    levels = [share(_SYMBOL), share(_CAPITAL), share(_DIGIT), repeated, np.searchsorted(_LENGTHS, size / np.maximum(count, 1)), np.searchsorted(_SIZES, size)]
    first = np.searchsorted(begins, words.first)
    own = np.stack(levels, axis=1) if len(begins) else np.zeros((0, _MEASURES), np.int64)

    edge = np.zeros(len(own) + 1, bool)
    edge[first] = True
    none = np.full((1, _BESIDE), _LEVELS - 1)
    before = np.where(edge[:-1, None], none, np.concatenate([none, own[:-1, :_BESIDE]])[: len(own)])
    after = np.where(edge[1:, None], none, np.concatenate([own[1:, :_BESIDE], none])[: len(own)])
    features = np.concatenate([own, before, after], axis=1)
    return features + np.arange(features.shape[1]) * _LEVELS, first, size


def bad_share(bad: np.ndarray, sizes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Part of each text's bytes that lies in bad lines; a text without words is all bad."""
    weight, part = (np.concatenate([[0.0], np.cumsum(x)])[first] for x in (sizes, sizes * bad))
    total = np.diff(weight)
    return np.where(total > 0, np.diff(part) / np.maximum(total, 1), 1.0)


def fit(texts: pa.Array, labels: np.ndarray) -> QualityModel:
    """Learns from whole texts with label 1 (good) or 0; every fourth only calibrates the score."""
    features, first, sizes = describe_lines(texts)
    values = (_MEASURES + 2 * _BESIDE) * _LEVELS
    if not len(features):
        return QualityModel(Chain(np.zeros((values, 2)), np.zeros((2, 2))))
    learnt = np.arange(len(labels)) % 4 != 3
    of_text = np.repeat(np.arange(len(labels)), np.diff(first))
    keep = learnt[of_text]
    own_first = np.concatenate([[0], np.cumsum(np.diff(first)[learnt])])
    suspect = labels[of_text] == 0
    tags = suspect.copy()
    for _ in range(2):
        chain = train(features[keep], tags[keep].astype(np.int64), own_first, values, 2, penalty=1e-3)
        bad = chain.marginals(features, first)[:, 1]
        worst = np.zeros(len(labels))
        np.maximum.at(worst, of_text, bad)
        tags = suspect & ((bad >= 0.5) | (bad == worst[of_text]))
    share = log_odds(bad_share(bad, sizes, first))
    return QualityModel(chain, *calibrate(share[~learnt], labels[~learnt], rising=False))


def learn(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Fits a model to about ``per_class`` labelled documents of each class (``labels.quality``)."""
    return fit_in_task(labelled_sample(docs, labels, "quality", per_class), fit)


def _scorer(model: QualityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores, lines = model.score(batch.column("text"))
            bad = pa.array([int((x >= 0.5).sum()) for x in lines], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array([len(x) for x in lines], pa.int64()), bad], ["doc_id", "score", "n_lines", "n_bad_lines"])

    return run


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Quality of whole texts from 0 (bad) to 1 (good).

    Returns one row per document: ``doc_id``, ``held_out`` (its label was never used),
    ``score``, ``predicted`` (1 from 0.3 on), ``n_lines`` (lines with words) and
    ``n_bad_lines``. Null texts and texts without words have no lines and the lowest score.
    """
    found = docs.select("doc_id", "text").mapInArrow(_scorer(model), "doc_id long, score double, n_lines long, n_bad_lines long")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "n_lines", "n_bad_lines")

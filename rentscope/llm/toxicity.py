"""Toxic spans and document scores by a conditional random field over words.

Labels say only which documents are toxic. Words and word beginnings that occur
in far more toxic than clean documents are taken as evidence, and the words that
carry such evidence in toxic documents are labelled toxic. A linear chain learns
from these labelled tokens. Its forward-backward marginals give the offending
spans, and the strongest of them, calibrated on documents set aside, the score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.crf import Chain, train
from rentscope.llm.labelled import SAMPLE_DOCUMENTS, calibrate, fit_in_task, held_out, labelled_sample, log_odds
from rentscope.llm.words import ALPHANUMERIC, Words, find_words, slices, texts_of

#: Bytes of the word beginnings that count as features beside the whole word.
PREFIX_BYTES = (4, 5, 6, 7, 8)
#: How much more frequent evidence must be in toxic documents, and how surely (likelihood ratio against chance).
MIN_RATIO = 8.0
MIN_EVIDENCE = 15.0
#: Toxic documents in which a feature must be the surest evidence.
MIN_EXPLAINED = 2
#: The chain knows evidence by the power of two of its ratio only, so a few documents suffice to train it.
LEVELS = 8
CHAIN_DOCUMENTS = 800
#: Documents whose features are counted together; more take more memory.
COUNTED_AT_ONCE = 250
#: A document is toxic from this score on.
THRESHOLD = 0.5


@dataclass
class ToxicityModel:
    """Evidence (sorted hashes) with its level, the chain over levels, and slope and offset of the document score."""

    evidence: np.ndarray
    filter: np.ndarray
    levels: np.ndarray
    chain: Chain
    slope: float
    offset: float

    def token_marginals(self, words: Words) -> np.ndarray:
        """Probability of each word to be part of a toxic span."""
        return self.chain.marginals(_values(_features(words), len(words.hashes), self)[:, None], words.first)[:, 1]

    def scores(self, words: Words, marginals: np.ndarray) -> np.ndarray:
        """Score from 0 to 1 of each document: that of its most toxic word."""
        return self.calibrated(_peak(words.first, marginals))

    def calibrated(self, log_odds: np.ndarray) -> np.ndarray:
        """Chance that a document is toxic whose most toxic word has these log odds."""
        return 1 / (1 + np.exp(-np.clip(self.slope * log_odds + self.offset, -30, 30)))


def _features(words: Words) -> Iterator[np.ndarray]:
    """The hash of every word under each kind of feature; the kind is part of it."""
    yield words.hashes
    for size in PREFIX_BYTES:
        yield words.prefixes(size) ^ np.uint64(size)


@dataclass
class Sample:
    """Words of the texts to learn from: one row of ``features`` for each kind, the text of each word and the bounds of each text."""

    features: np.ndarray
    text: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    def bounds(self, chosen: np.ndarray) -> np.ndarray:
        """Bounds of the chosen texts, if only their words are kept."""
        return np.concatenate([[0], np.cumsum(self.counts()[chosen])])


def _describe(texts: pa.Array) -> Sample:
    """Finds words in slices of the texts, since the hashing needs many times their size."""
    parts, counts = [np.zeros((1 + len(PREFIX_BYTES), 0), np.uint64)], [np.zeros(0, np.int64)]
    for part in slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
        words = find_words(texts_of(part.column("text")), ALPHANUMERIC)
        parts.append(np.stack(list(_features(words))))
        counts.append(words.counts())
    lengths = np.concatenate(counts)
    return Sample(np.concatenate(parts, axis=1), np.repeat(np.arange(len(lengths)), lengths), np.concatenate([[0], np.cumsum(lengths)]))


def _values(features: Iterable[np.ndarray], size: int, model: ToxicityModel) -> np.ndarray:
    """The level of the strongest evidence in each of ``size`` words, or 0."""
    best = np.zeros(size, np.int64)
    for hashes in features if len(model.evidence) else ():
        maybe = np.flatnonzero(model.filter[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
        at = np.searchsorted(model.evidence, hashes[maybe])
        found = model.evidence[np.minimum(at, len(model.evidence) - 1)] == hashes[maybe]
        maybe, at = maybe[found], at[found]
        best[maybe] = np.maximum(best[maybe], model.levels[at])
    return best


def _peak(first: np.ndarray, marginals: np.ndarray) -> np.ndarray:
    """Log odds of the document's most toxic word; a text without words is as clean as can be."""
    peak = np.full(len(first) - 1, 1e-6)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        peak[full] = np.maximum.reduceat(marginals, first[full])
    return log_odds(peak)


def _document_counts(words: Sample, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes of the chosen texts, and in how many of them each occurs."""
    hashes, counts, documents = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.flatnonzero(chosen)
    for at in range(0, len(documents), COUNTED_AT_ONCE):
        found = [np.unique(words.features[:, words.first[i] : words.first[i + 1]]) for i in documents[at : at + COUNTED_AT_ONCE]]
        more, times = np.unique(np.concatenate(found), return_counts=True)
        total = np.union1d(hashes, more)
        summed = np.zeros(len(total), np.int64)
        summed[np.searchsorted(total, hashes)] = counts
        summed[np.searchsorted(total, more)] += times
        hashes, counts = total, summed
    return hashes, counts


def _explaining(words: Sample, toxic: np.ndarray, hashes: np.ndarray, surprise: np.ndarray) -> np.ndarray:
    """Which features are the surest evidence in some toxic documents.

    Others only accompany it, like the rare words of a toxic text that was copied.
    """
    order = np.lexsort((hashes, -surprise))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    best = np.full(len(words.text), len(order))
    for found in words.features if len(hashes) else ():
        at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
        best = np.where(hashes[at] == found, np.minimum(best, place[at]), best)
    documents = np.flatnonzero(toxic & (words.counts() > 0))
    surest = np.array([best[words.first[i] : words.first[i + 1]].min() for i in documents], np.int64)
    return np.bincount(surest, minlength=len(order) + 1)[:-1][place] >= MIN_EXPLAINED


def fit(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Learns from whole texts; every fourth document only calibrates the score."""
    words = _describe(texts)
    learnt = np.arange(len(labels)) % 4 != 3
    toxic, clean = learnt & (labels == 1), learnt & (labels == 0)
    hashes, in_toxic = _document_counts(words, toxic)
    others, counts = _document_counts(words, clean)
    at = np.minimum(np.searchsorted(others, hashes), max(0, len(others) - 1))
    in_clean = np.where(others[at] == hashes, counts[at], 0) if len(others) else np.zeros(len(hashes))
    ratio = (in_toxic / max(1, toxic.sum())) / ((in_clean + 1) / max(1, clean.sum()))
    share = toxic.sum() / max(1, learnt.sum())
    total = in_toxic + in_clean
    surprise = 2 * (in_toxic * np.log(in_toxic / (share * total + 1e-9)) + in_clean * np.log(np.maximum(in_clean, 1e-9) / ((1 - share) * total + 1e-9)))
    strong = (ratio >= MIN_RATIO) & (surprise >= MIN_EVIDENCE)
    strong[strong] = _explaining(words, toxic, hashes[strong], surprise[strong])
    evidence, levels = hashes[strong], np.minimum(LEVELS, 1 + np.log2(ratio[strong] / MIN_RATIO).astype(np.int64))
    table = np.zeros(1 << 16, bool)
    table[(evidence & np.uint64(0xFFFF)).astype(np.int64)] = True
    model = ToxicityModel(evidence, table, levels, Chain(np.zeros((LEVELS + 1, 2)), np.zeros((2, 2))), 0.0, -10.0)
    if not len(evidence):  # nothing tells toxic documents from others, so none is rejected
        return model

    values = _values(words.features, len(words.text), model)
    tagged = (values > 0) & (labels[words.text] == 1)
    used = learnt & (np.cumsum(learnt) <= CHAIN_DOCUMENTS)
    keep = used[words.text]
    model.chain = train(values[keep][:, None], tagged[keep].astype(np.int64), words.bounds(used), LEVELS + 1, 2)
    first = words.bounds(~learnt)
    peak = _peak(first, model.chain.marginals(values[~learnt[words.text]][:, None], first)[:, 1])
    model.slope, model.offset = calibrate(peak, labels[~learnt], rising=True)
    return model


def learn(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Fits a model to about ``per_class`` labelled documents of each class (``labels.toxic``)."""
    return fit_in_task(labelled_sample(docs, labels, "toxic", per_class), fit)


def _toxic_spans(texts: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Score of each text, and begin and end (characters) of its runs of toxic words."""
    view = texts_of(texts)
    words = find_words(view, ALPHANUMERIC)
    marginals = model.token_marginals(words)
    toxic = np.flatnonzero(model.calibrated(log_odds(marginals)) >= THRESHOLD)
    new = np.concatenate([[True], (np.diff(toxic) > 1) | (np.diff(words.text[toxic]) > 0)])[: len(toxic)]
    last = np.concatenate([new[1:], [True]])[: len(toxic)]
    characters = view.characters()
    base = characters[view.bounds[words.text[toxic[new]]]]
    bounds = pa.array(np.searchsorted(words.text[toxic[new]], np.arange(len(texts) + 1)), pa.int32())
    spans = (characters[words.starts[toxic[new]]] - base, characters[words.ends[toxic[last]]] - base)
    return model.scores(words, marginals), *(pa.ListArray.from_arrays(bounds, pa.array(x, pa.int64())) for x in spans)


def _scorer(model: ToxicityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores, starts, ends = _toxic_spans(batch.column("text"), model)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), starts, ends], ["doc_id", "score", "starts", "ends"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Scores whole texts from 0 to 1 and lists their toxic spans.

    Returns one row per document: ``doc_id``, ``held_out`` (its label was never used),
    ``score``, ``predicted`` (1 from 0.5 on), and ``starts`` and ``ends`` of the spans
    in characters. Null and empty texts get the lowest score and no spans.
    """
    found = docs.select("doc_id", "text").mapInArrow(_scorer(model), "doc_id long, score double, starts array<long>, ends array<long>")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "starts", "ends")


def remove_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents, with all their columns, whose score stays below the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(_toxic_spans(batch.column("text"), model)[0] < THRESHOLD))

    return docs.mapInArrow(run, docs.schema)

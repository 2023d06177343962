"""Labelled documents to learn from, and a reproducible part held out."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents of each class that a classifier learns from at most.
SAMPLE_DOCUMENTS = 2_500


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is never learnt from: a fifth, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Columns ``text`` and ``label`` (0 or 1) of about ``per_class`` documents of each class, in one partition and a fixed order.

    Ids are drawn by hash among the labelled ones that are not held out, so the
    sample does not depend on partitions. Only the drawn ids reach the documents.
    """
    known = labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max(label).alias("label")).where("doc_id is not null and label in (0, 1)")
    sizes = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("label") == 1, per_class / max(1, sizes.get(1, 0))).otherwise(per_class / max(1, sizes.get(0, 0)))
    drawn = known.where(draw < share)
    found = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id")
    return found.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "text").select("text", F.col("label").cast("long").alias("label"))


def fit_in_task(sample: DataFrame, fit: Callable[[pa.Array, np.ndarray], Any]) -> Any:
    """Runs ``fit(texts, labels)`` on a bounded sample in one task and returns the model it makes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("label", pa.int64())])).combine_chunks()
        texts = rows["text"].chunk(0) if len(rows) else pa.array([], pa.string())
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(texts, rows["label"].to_numpy()))])], ["model"])

    made = sample.mapInArrow(run, "model binary").collect()
    return pickle.loads(made[0]["model"]) if made else fit(pa.array([], pa.string()), np.zeros(0, np.int64))


def log_odds(chance: np.ndarray) -> np.ndarray:
    """``log(p / (1 - p))``, with chances kept off 0 and 1."""
    chance = np.clip(chance, 1e-6, 1 - 1e-6)
    return np.log(chance / (1 - chance))


def calibrate(x: np.ndarray, y: np.ndarray, rising: bool) -> tuple[float, float]:
    """Slope and offset of a logistic curve from log odds to labels, by Newton steps with a weak pull to 0.

    Three cases at either end stand for the direction that is known beforehand.
    """
    x = np.concatenate([x, log_odds(np.repeat([0.0, 1.0], 3))])
    y = np.concatenate([y, np.repeat([0, 1] if rising else [1, 0], 3)])
    design, w = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (p - y) + 0.1 * w
        w = w - np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), slope)
    return float(w[0]), float(w[1])

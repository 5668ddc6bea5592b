"""Toxicity scores: logistic regression over hashed word n-grams and skip-grams, trained by FTRL-proximal.

Features are the different words, word pairs and pairs with one word between
of a text, hashed to a fixed number of slots.  Follow-the-regularised-leader
keeps a learning rate per slot and leaves most weights at exactly zero, so the
model that every task needs for scoring is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import words as W
from ledgerloom.sources.tables import read_parquet_table

SLOT_BITS = 18
#: Labelled documents that a model is trained on, chosen by the hash of their ids.
TRAINING_ROWS = 15_000
EPOCHS = 4
ALPHA, BETA, L1, L2 = 1.0, 1.0, 12.0, 0.1
THRESHOLD = 0.3


class Model(NamedTuple):
    """Slots with a weight, their weights, and the constant term."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, slot) of every feature occurrence of some texts."""
    words = W.split(texts, W.ALNUM)
    single = words.hashes()
    pairs, at = W.windows(words, single, 2)
    triples = W.windows(words, single, 3)[1]
    skips = W.mix(single[triples] * np.uint64(3) + W.mix(single[triples + 2]))
    text = words.text_of
    slots = np.concatenate([W.mix(single + np.uint64(1)), pairs, skips]) >> np.uint64(64 - SLOT_BITS)
    return np.concatenate([text, text[at], text[triples]]), slots.astype(np.int64)


def _distinct(text: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(text << SLOT_BITS | slots)
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return keys >> SLOT_BITS, keys & ((1 << SLOT_BITS) - 1)


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def ftrl(rows: list[np.ndarray], labels: list[int]) -> Model:
    """Train on documents given as slots; slot 0 beyond the hashed ones is the constant term."""
    z, n = np.zeros((1 << SLOT_BITS) + 1), np.zeros((1 << SLOT_BITS) + 1)
    rows = [np.append(r, 1 << SLOT_BITS) for r in rows]

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for row, label in zip(rows, labels):
            w = weights(row)
            gradient = _sigmoid(w.sum()) - label
            z[row] += gradient - (np.sqrt(n[row] + gradient ** 2) - np.sqrt(n[row])) / ALPHA * w
            n[row] += gradient ** 2
    w = weights(slice(None))
    used = np.flatnonzero(w[:-1])
    return Model(used, w[used], float(w[-1]) if rows else -30.0)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit on at most ``rows`` labelled documents: ``docs`` (doc_id, text), ``labels`` (doc_id, toxic).

    One task learns from the sample in a fixed order, as the method needs.
    NULL labels are left out; without any label every score is near zero.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .select(F.col("doc_id").cast("long").alias("labelled"), F.col("toxic").cast("int"))
              .orderBy(F.xxhash64("labelled"), "toxic").limit(rows))
    sample = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
              .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")))

    def slots(block: pa.RecordBatch) -> dict:
        text, found = _distinct(*features(block["text"]))
        at = np.searchsorted(text, np.arange(len(block) + 1)).astype(np.int32)
        return {"doc_id": block["doc_id"], "toxic": block["toxic"],
                "slots": pa.ListArray.from_arrays(at, found.astype(np.int32))}

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for batch in batches:
            rows += [s.values.to_numpy() for s in batch["slots"]]
            labels += batch["toxic"].to_pylist()
        model = ftrl(rows, labels)
        yield pa.RecordBatch.from_pydict({"slots": [model.slots], "weights": [model.weights], "bias": [model.bias]})

    learned = (W.map_blocks(sample.select("doc_id", "toxic", "text"), slots, "doc_id long, toxic int, slots array<int>")
               .repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "slots")
               .mapInArrow(learn, "slots array<long>, weights array<double>, bias double").collect())
    if not learned:
        return ftrl([], [])
    return Model(np.array(learned[0].slots, np.int64), np.array(learned[0].weights), learned[0].bias)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for whole texts, score being the probability of toxicity.

    NULL and empty texts get the constant term's score; every row gives one.
    """
    table = np.zeros(1 << SLOT_BITS)
    table[model.slots] = model.weights

    def run(block: pa.RecordBatch) -> dict:
        text, slots = features(block["text"])
        weighted = table[slots] != 0
        text, slots = _distinct(text[weighted], slots[weighted])
        total = np.bincount(text, table[slots], minlength=len(block)) + model.bias
        return {"doc_id": block["doc_id"], "score": _sigmoid(total)}

    return W.map_blocks(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run,
                        "doc_id long, score double")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: a quarter of all, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document, trained on those not held out."""
    model = train(docs, labels.where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                     (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every stored document."""
    return toxicity(*(read_parquet_table(spark, folder, t) for t in ("documents", "labels")))

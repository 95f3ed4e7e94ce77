"""Toxicity: logistic regression over hashed word n-grams and skip-grams, trained by FTRL-proximal.

Every word, pair of neighbours and pair with one word between them is hashed to a slot. The
learner keeps a learning rate per slot and an L1 penalty that leaves most weights at exactly zero,
so the model that goes to the executors is a short list of slots.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelhouse.llm.batches import bound_text_batches
from barrelhouse.llm.quality_classifier import learnable
from barrelhouse.llm.words import MARKS, find_words, hash_spans, mix, text_blocks


@dataclass(frozen=True)
class SparseWeights:
    """Slots with a weight other than zero, their weights, and the weight that every text gets."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float
    bits: int


def text_slots(texts: pa.Array, bits: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slots of each text's words, pairs and skip-pairs, in blocks.

    Yields first row, number of rows, and the text number and slot of every occurrence.
    """
    for row, data, offsets in text_blocks(texts):
        starts, ends, docs = find_words(data, offsets, MARKS)
        words = hash_spans(data, starts, ends)
        found, owners = [words], [docs]
        for gap in (1, 2):
            near = docs[gap:] == docs[:-gap]
            found.append(mix(words[:-gap][near] * np.uint64(2 * gap + 1) + words[gap:][near]))
            owners.append(docs[gap:][near])
        yield row, len(offsets) - 1, np.concatenate(owners), (np.concatenate(found) >> np.uint64(64 - bits)).astype(np.int64)


def train_ftrl(texts: list[np.ndarray], labels: np.ndarray, bits: int, epochs: int, alpha: float, l1: float, l2: float) -> SparseWeights:
    """Fit on each text's distinct slots, one text at a time; slot ``2**bits`` is the bias, without L1."""
    z, n = np.zeros(2**bits + 1), np.zeros(2**bits + 1)
    penalty = np.full(2**bits + 1, l1)
    penalty[-1] = 0

    def weights(at):
        own = z[at]
        return -np.sign(own) * np.maximum(np.abs(own) - penalty[at], 0) / ((1 + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for slots, label in zip(texts, labels, strict=True):
            w = weights(slots)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            squared = gradient * gradient
            z[slots] += gradient - (np.sqrt(n[slots] + squared) - np.sqrt(n[slots])) / alpha * w
            n[slots] += squared
    w = weights(np.arange(2**bits + 1))
    kept = np.flatnonzero(w[:-1])
    return SparseWeights(kept, w[kept], float(w[-1]), bits)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, max_rows: int = 12_000,
    bits: int = 20, epochs: int = 3, alpha: float = 2.0, l1: float = 10.0, l2: float = 0.0,
) -> SparseWeights | None:
    """Learn from at most ``max_rows`` labelled documents outside the held-out fold.

    Beyond that bound the sample is the ids with the smallest hashes, so it is the same in every
    run. Slots are computed where the documents are; one task then trains on the bounded sample.
    None if no labelled document is found.
    """
    bound_text_batches(docs.sparkSession)
    sample = learnable(labels, "toxic", folds, held_out).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, n, owners, slots in text_slots(batch["text"], bits):
                pairs = np.unique(owners * np.int64(2**bits) + slots)
                cuts = np.searchsorted(pairs, np.arange(1, n) * np.int64(2**bits))
                own = [x.tobytes() for x in np.split((pairs % 2**bits).astype(np.int32), cuts)]
                yield pa.record_batch({
                    "doc_id": batch["doc_id"][row : row + n], "label": batch["label"][row : row + n],
                    "slots": pa.array(own, pa.binary()),
                })

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [x for b in batches for x in zip(b["doc_id"].to_pylist(), b["label"].to_pylist(), b["slots"].to_pylist(), strict=True)]
        if rows:
            rows.sort(key=lambda r: (hash((r[0], 7)), r[0]))
            texts = [np.append(np.frombuffer(r[2], np.int32), np.int32(2**bits)) for r in rows]
            model = train_ftrl(texts, np.array([r[1] for r in rows], float), bits, epochs, alpha, l1, l2)
            yield pa.record_batch({
                "slots": pa.array([model.slots], pa.list_(pa.int64())),
                "weights": pa.array([model.weights], pa.list_(pa.float64())), "bias": pa.array([model.bias]),
            })

    found = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        .select("doc_id", F.col("label").cast("int").alias("label"), "text")
        .mapInArrow(features, "doc_id long, label int, slots binary")
        .repartition(1)
        .mapInArrow(train, "slots array<long>, weights array<double>, bias double")
        .first()
    )
    return found and SparseWeights(np.array(found["slots"], np.int64), np.array(found["weights"]), found["bias"], bits)


def toxicity_score(model: SparseWeights | None, text: str = "text") -> Column:
    """Probability that a text is toxic; 0 everywhere without a model."""
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        dense = np.zeros(2**model.bits)
        dense[model.slots] = model.weights
        for texts in batches:
            out = np.full(len(texts), model.bias)
            for row, n, owners, slots in text_slots(pa.array(texts, pa.large_string(), from_pandas=True), model.bits):
                known = dense[slots] != 0
                pairs = np.unique(owners[known] * np.int64(2**model.bits) + slots[known])
                out[row : row + n] += np.bincount(pairs >> model.bits, dense[pairs % 2**model.bits], n)
            yield pd.Series(1 / (1 + np.exp(-np.clip(out, -500, 500))))

    return score(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``.

    Labels are read only for documents outside the fold ``crc32(doc_id) mod folds = held_out``.
    A null text counts as empty and scores like a text without known words. Repeated rows get a
    row each. Without usable labels every score is 0.
    """
    model = fit_toxicity(docs, labels, folds, held_out)
    return docs.select("doc_id", toxicity_score(model).alias("score")).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % folds == held_out).alias("held_out"),
        "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    return docs.where(toxicity_score(fit_toxicity(docs, labels)) < threshold)


def run_toxicity(spark, raw_dir: str) -> DataFrame:
    """Toxicity score of every document of ``documents``, learned from ``labels.toxic``."""
    return score_toxicity(spark.read.parquet(f"{raw_dir}/documents.parquet"), spark.read.parquet(f"{raw_dir}/labels.parquet"))

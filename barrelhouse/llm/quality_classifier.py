"""Quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class has a mean and a full covariance over a few dozen statistics of the raw text. The
covariances are shrunk towards their diagonal, factored once (Cholesky), and a document's score is
the probability that follows from the difference of the two log densities.

The fit needs only counts, sums and products of the labelled rows, which every task adds up for
itself, so all labelled rows take part at any size. No label, language or source is ever an input.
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
from barrelhouse.llm.words import SPACES, find_words, hash_spans, text_blocks
from barrelhouse.session import shared_dir

#: Groups of bytes whose share of the text is a statistic.
BYTE_GROUPS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t",
    "newline": b"\n\r",
    "sentence": b".,;:?",
    "exclaim": b"!",
    "symbol": b"#*$%&|<>@^~=+_\\/{}[]()\"'`-",
}
FEATURES = (
    *BYTE_GROUPS, "other", "length", "word_length", "word_spread", "distinct_words",
    "distinct_pairs", "distinct_lines", "line_length", "top_word",
)


@dataclass(frozen=True)
class Discriminant:
    """Per class (0, 1): log prior, mean, inverse Cholesky factor and log determinant of the covariance."""

    log_prior: np.ndarray
    mean: np.ndarray
    whiten: np.ndarray
    log_det: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        density = [
            self.log_prior[c] - 0.5 * self.log_det[c] - 0.5 * (((x - self.mean[c]) @ self.whiten[c].T) ** 2).sum(axis=1)
            for c in (0, 1)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def text_statistics(texts: pa.Array) -> np.ndarray:
    """The transformed statistics of each text: one row per text, columns as in FEATURES."""
    return np.concatenate([np.empty((0, len(FEATURES))), *(_block(data, offsets) for _, data, offsets in text_blocks(texts, lower=False))])


def _block(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    n = len(offsets) - 1
    size = np.diff(offsets).astype(float)
    group = np.full(256, len(BYTE_GROUPS), np.int64)
    for k, chars in enumerate(BYTE_GROUPS.values()):
        group[np.frombuffer(chars, np.uint8)] = k
    width = len(BYTE_GROUPS) + 1
    owner = np.repeat(np.arange(n), np.diff(offsets))
    shares = np.bincount(owner * width + group[data], minlength=n * width).reshape(n, width)
    starts, ends, docs = find_words(data, offsets, SPACES)
    words = np.bincount(docs, minlength=n).astype(float)
    lengths = (ends - starts).astype(float)
    mean = np.bincount(docs, lengths, n) / np.maximum(words, 1)
    spread = np.sqrt(np.bincount(docs, (lengths - mean[docs]) ** 2, n) / np.maximum(words, 1))
    hashes = hash_spans(data, starts, ends)
    distinct, top = _distinct(hashes, docs, n)
    pairs = docs[1:] == docs[:-1]
    mixed = hashes[1:] * np.uint64(31) + hashes[:-1]
    distinct_pairs, _ = _distinct(mixed[pairs], docs[1:][pairs], n)
    line_starts, line_ends, line_docs = find_words(data, offsets, b"\n")
    lines = np.bincount(line_docs, minlength=n).astype(float)
    distinct_lines, _ = _distinct(hash_spans(data, line_starts, line_ends), line_docs, n)
    return np.column_stack([
        np.log((shares + 0.5) / (size[:, None] + 0.5 * width)),
        np.log1p(size), np.log1p(mean), np.log1p(spread),
        _log_odds(distinct, words), _log_odds(distinct_pairs, np.maximum(words - 1, 0)), _log_odds(distinct_lines, lines),
        np.log1p(size / np.maximum(lines, 1)), _log_odds(top, words),
    ])


def _log_odds(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.log((part + 0.5) / (whole - part + 0.5))


def _distinct(hashes: np.ndarray, docs: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """How many different values each text has, and how often its commonest occurs."""
    order = np.lexsort((hashes, docs))
    hashes, docs = hashes[order], docs[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
    at = np.flatnonzero(new)
    top = np.zeros(n)
    np.maximum.at(top, docs[at], np.diff(np.append(at, len(hashes))))
    return np.bincount(docs[at], minlength=n).astype(float), top


def with_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``statistics`` (array<double>) of each document's text."""

    bound_text_batches(docs.sparkSession)

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series(list(text_statistics(pa.array(texts, pa.large_string(), from_pandas=True))))

    return docs.select(*keep, statistics("text").alias("statistics"))


def fit_discriminant(labelled: DataFrame, shrinkage: float = 0.05) -> Discriminant | None:
    """Fit on rows of ``statistics`` and ``label`` (0 or 1; others are ignored).

    ``shrinkage`` is the share of each covariance that is taken from its diagonal and, a tenth of
    it, from the identity. Without a row of each class there is nothing to fit: None.
    """
    d = len(FEATURES)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + d + d * d))
        for batch in batches:
            x = np.asarray(batch["statistics"].flatten()).reshape(-1, d)
            y = np.asarray(batch["label"])
            for c in (0, 1):
                own = x[y == c]
                total[c] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        yield pa.record_batch({"label": pa.array([0, 1]), "sums": pa.array(list(total), pa.list_(pa.float64()))})

    sums = (
        labelled.select("statistics", F.col("label").cast("long").alias("label")).where("label in (0, 1)")
        .mapInArrow(moments, "label long, sums array<double>")
        .select("label", F.posexplode("sums"))
        .groupBy("label", "pos").agg(F.sum("col").alias("value"))
        .toPandas()
    )
    total = np.zeros((2, 1 + d + d * d))
    total[sums["label"].to_numpy(int), sums["pos"].to_numpy(int)] = sums["value"]
    n = total[:, 0]
    if n.min() < 1:
        return None
    mean = total[:, 1 : d + 1] / n[:, None]
    cov = total[:, d + 1 :].reshape(2, d, d) / n[:, None, None] - np.einsum("ci,cj->cij", mean, mean)
    whiten, log_det = [], []
    for c in cov:
        diagonal = np.diag(np.maximum(np.diag(c), 0))
        c = (1 - shrinkage) * c + shrinkage * diagonal + (0.1 * shrinkage * max(np.trace(diagonal) / d, 1e-3)) * np.eye(d)
        factor = np.linalg.cholesky((c + c.T) / 2)
        whiten.append(np.linalg.inv(factor))
        log_det.append(2 * np.log(np.diag(factor)).sum())
    return Discriminant(np.log(n / n.sum()), mean, np.array(whiten), np.array(log_det))


def quality_score(model: Discriminant | None, statistics: str = "statistics") -> Column:
    """Score column from a column of statistics; 0.5 everywhere without a model."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(rows.to_list())) if len(rows) else [], dtype=float)

    return score(statistics)


def learnable(labels: DataFrame, label: str, folds: int, held_out: int) -> DataFrame:
    """``doc_id, label`` of the labelled documents outside the held-out fold; one row per id."""
    fold = F.crc32(F.col("doc_id").cast("string")) % folds
    return labels.where(F.col(label).isin(0, 1) & (fold != held_out)).groupBy("doc_id").agg(F.min(label).alias("label"))


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``.

    Labels are read only for documents outside the fold ``crc32(doc_id) mod folds = held_out``.
    A null text counts as empty and is scored like any other; a null id gives a score and a null
    ``held_out``. Repeated rows get a row each. Without labels of both classes every score is 0.5.
    """
    shared_dir(docs.sparkSession)
    rows = with_statistics(docs, ["doc_id"]).checkpoint()
    model = fit_discriminant(rows.join(learnable(labels, "quality", folds, held_out), "doc_id"))
    score = rows.select("doc_id", quality_score(model).alias("score"))
    return score.select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % folds == held_out).alias("held_out"),
        "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    model = fit_discriminant(
        with_statistics(docs, ["doc_id"]).join(learnable(labels, "quality", 3, 1), "doc_id")
    )
    if model is None:
        return docs

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(text_statistics(pa.array(texts, pa.large_string(), from_pandas=True))), dtype=float)

    return docs.where(score("text") >= threshold)


def run_quality_classifier(spark, raw_dir: str) -> DataFrame:
    """Quality score of every document of ``documents``, learned from ``labels.quality``."""
    return score_quality(spark.read.parquet(f"{raw_dir}/documents.parquet"), spark.read.parquet(f"{raw_dir}/labels.parquet"))

"""Quality rules: plain counts of each text, and perplexity bands of a language model of the corpus itself.

The model is a modified Kneser-Ney model of runs of four characters, one for each language, counted by Spark over all
documents. Characters fall into 64 classes, so a language has at most 64**4 different runs whatever the size
of the corpus, and the model always fits in a broadcast. Its probabilities lie in sorted arrays of packed runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelhouse.llm.batches import bound_text_batches
from barrelhouse.llm.words import SPACES, find_words, hash_spans, mix, text_blocks
from barrelhouse.session import shared_dir

ORDER = 4
SYMBOLS = b"#*$%&|<>"


def _classes() -> np.ndarray:
    """Class of each byte: 0 is before the text, then small letters, capitals in fours, digits, spaces, marks, and the rest."""
    kind = np.zeros(256, np.int32)
    for b in range(256):
        c = chr(b)
        if b >= 128:
            kind[b] = 47 + b % 17
        elif c.islower():
            kind[b] = 1 + b - ord("a")
        elif c.isupper():
            kind[b] = 27 + (b - ord("A")) // 4
        else:
            kind[b] = 34 if c.isdigit() else {" ": 35, "\n": 36, ".": 37, ",": 38}.get(c, 39 + b % 8)
    return kind


CLASSES = _classes()


def packed_runs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The run of ORDER classes that ends at each byte, six bits each; a text starts after class 0."""
    kind = CLASSES[data]
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    runs = kind.copy()
    for back in range(1, ORDER):
        runs[back:] |= np.where(place[back:] >= back, kind[:-back], 0) << (6 * back)
    return runs


@dataclass(frozen=True)
class KneserNey:
    """For each order from 1 on: sorted runs and their probabilities, sorted contexts and their back-off weights."""

    runs: list[np.ndarray]
    chance: list[np.ndarray]
    contexts: list[np.ndarray]
    weight: list[np.ndarray]

    @classmethod
    def fit(cls, runs: np.ndarray, counts: np.ndarray) -> KneserNey:
        """From different runs of the highest order and how often each occurs."""
        order = np.argsort(runs)
        levels = [(runs[order], counts[order])]
        for n in range(ORDER - 1, 0, -1):  # a shorter run counts the different ones that it ends
            levels.insert(0, np.unique(levels[0][0] & (64**n - 1), return_counts=True))
        model = cls([], [], [], [])
        for own, count in levels:
            discount = _discounts(count)[np.minimum(count, 3)]
            contexts, at = np.unique(own >> 6, return_inverse=True)
            total = np.bincount(at, count)
            weight = np.bincount(at, discount) / total
            lower = model.probability(own & (64 ** len(model.runs) - 1), len(model.runs))
            model.runs.append(own)
            model.chance.append((count - discount) / total[at] + weight[at] * lower)
            model.contexts.append(contexts)
            model.weight.append(weight)
        return model

    def probability(self, runs: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Probability of the last class of each run after the others."""
        if order == 0:
            return np.full(len(runs), 1 / 64)
        known, at = _find(self.runs[order - 1], runs)
        out = self.chance[order - 1][at]
        if not known.all():
            new = runs[~known]
            seen, where = _find(self.contexts[order - 1], new >> 6)
            out[~known] = np.where(seen, self.weight[order - 1][where], 1) * self.probability(new & (64 ** (order - 1) - 1), order - 1)
        return out


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return table[at] == keys, at


def _discounts(count: np.ndarray) -> np.ndarray:
    """What to take off a count of 0, 1, 2, and 3 or more."""
    n = [max(1, int((count == k).sum())) for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([0, *(k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3))], [0, 0.1, 0.1, 0.1], [0, 0.9, 1.8, 2.7])


def count_runs(docs: DataFrame) -> DataFrame:
    """``lang, run, n`` over all documents; each task adds up what it reads before anything is shuffled."""
    bound_text_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                own = found.setdefault(lang, [])
                own += [np.unique(packed_runs(data, offsets), return_counts=True) for _, data, offsets in text_blocks(texts, lower=False)]
                if len(own) > 16:
                    found[lang] = [_add_up(own)]
        for lang, own in found.items():
            runs, n = _add_up(own)
            yield pa.record_batch({"lang": pa.array([lang] * len(runs), pa.string()), "run": pa.array(runs, pa.int32()), "n": pa.array(n, pa.int64())})

    named = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), "text")
    return named.mapInArrow(count, "lang string, run int, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))


def _add_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    runs, at = np.unique(np.concatenate([r for r, _ in parts]), return_inverse=True)
    return runs, np.bincount(at, np.concatenate([n for _, n in parts]), len(runs)).astype(np.int64)


def text_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, repeated lines, and words in repeated runs of eight, for each text."""
    n = len(offsets) - 1
    owner = np.repeat(np.arange(n), np.diff(offsets))
    starts, ends, docs = find_words(data, offsets, SPACES)
    blank, symbol = np.zeros(256, bool), np.zeros(256, bool)
    blank[np.frombuffer(SPACES, np.uint8)] = symbol[np.frombuffer(SYMBOLS, np.uint8)] = True
    blank[0x80:0xC0] = True  # the later bytes of a character
    line_starts, line_ends, line_docs = find_words(data, offsets, b"\n")
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    lines = hash_spans(data, line_starts[worded], line_ends[worded])
    line_docs = line_docs[worded]
    words = hash_spans(data, starts, ends)
    runs = words[: max(0, len(words) - 7)].copy()
    for k in range(1, 8):
        runs = mix(runs * np.uint64(0x100000001B3) + words[k : k + len(runs)])
    whole = docs[7:] == docs[: len(runs)] if len(runs) else np.zeros(0, bool)
    again = np.flatnonzero(whole)[_repeated(runs[whole], docs[: len(runs)][whole])]
    cover = np.zeros(len(words) + 8, np.int64)
    cover[again] += 1
    np.subtract.at(cover, again + 8, 1)

    def tally(docs: np.ndarray) -> np.ndarray:
        return np.bincount(docs, minlength=n)

    return {
        "n_words": tally(docs), "word_chars": tally(owner[~blank[data]]), "n_symbols": tally(owner[symbol[data]]),
        "n_dup_lines": tally(line_docs[_repeated(lines, line_docs, later=True)]),
        "n_repeat_words": tally(docs[np.cumsum(cover)[: len(words)] > 0]),
    }


def _repeated(keys: np.ndarray, docs: np.ndarray, later: bool = False) -> np.ndarray:
    """Which keys occur more than once within their text; with ``later`` all but the first of each."""
    order = np.lexsort((keys, docs))
    same = (keys[order][1:] == keys[order][:-1]) & (docs[order][1:] == docs[order][:-1])
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    if not later:
        out[order[:-1][same]] = True
    return out


def best_surprise(data: np.ndarray, offsets: np.ndarray, models: list[KneserNey], stretch: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Mean surprise per byte of each text, and the model that explains most of it.

    Each stretch of bytes is read in the language that explains it best, so a text in two languages is as plain as
    one in either.
    """
    n = len(offsets) - 1
    size = np.diff(offsets)
    per_text = -(-size // stretch)
    first = np.cumsum(per_text) - per_text
    owner = np.repeat(np.arange(n), size)
    piece = first[owner] + (np.arange(len(data)) - offsets[owner]) // stretch
    runs, at = np.unique(packed_runs(data, offsets), return_inverse=True)
    cost = np.stack([np.bincount(piece, -np.log(m.probability(runs.astype(np.int64)))[at], per_text.sum()) for m in models])
    pick, owner = cost.argmin(axis=0), np.repeat(np.arange(n), per_text)
    votes = np.bincount(owner * len(models) + pick, minlength=n * len(models)).reshape(n, -1)
    return np.bincount(owner, cost.min(axis=0), n) / np.maximum(size, 1), votes.argmax(axis=1)


def perplexity_rules(docs: DataFrame, width: float = 8.0) -> DataFrame:
    """Judge every document: the counts, ``base_failed``, ``perplexity`` with its band, and ``kept``.

    A text fails the base rules with fewer than 20 words, or over 30 % of its words in repeated runs of eight. Otherwise
    it is kept if its perplexity lies within its language's band: the median of that language's documents, give or take
    ``width`` times their robust spread, wider for short texts, whose perplexity scatters more. The language is the one
    that the models read in the text; the column ``lang`` only says which documents teach which model.

    A null text has no words and fails; documents without a language teach a model of their own. Every row has its row.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    table = count_runs(docs).toArrow()
    models = {} if len(table) else {"": KneserNey.fit(np.zeros(1, np.int64), np.ones(1, np.int64))}
    for lang in pc.unique(table["lang"]).to_pylist():
        own = table.filter(pc.equal(table["lang"], lang))
        if len(own) > 0:
            models[lang] = KneserNey.fit(own["run"].to_numpy().astype(np.int64), own["n"].to_numpy())

    languages = sorted(models)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"], lower=False):
                surprise, language = best_surprise(data, offsets, [models[k] for k in languages])
                counts = {k: pa.array(v.astype(np.int64)) for k, v in text_counts(data, offsets).items()}
                yield pa.record_batch({
                    "doc_id": batch["doc_id"][row : row + len(surprise)], "lang": pa.array([languages[k] for k in language], pa.string()), **counts,
                    "bytes": pa.array(np.diff(offsets)), "surprise": pa.array(surprise),
                })

    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id long, lang string, {', '.join(f'{n} long' for n in names)}, bytes long, surprise double"
    ).checkpoint()
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = judged.withColumn("base_failed", failed)
    scored = judged.where(~F.col("base_failed"))
    middle = scored.groupBy("lang").agg(F.percentile_approx("surprise", 0.5, 10_000).alias("middle"))
    # One letter's surprise scatters by about 1.5 around its mean, so the mean of a text by that over the root of its length.
    scatter = 1.5 / F.sqrt(F.greatest("bytes", F.lit(1)))
    away = F.abs(F.col("surprise") - F.col("middle")) / (0.02 + scatter)
    spread = scored.join(F.broadcast(middle), "lang").groupBy("lang").agg(F.percentile_approx(away, 0.5, 10_000).alias("spread"))
    reach = width * F.col("spread") * (0.02 + scatter)
    return (
        judged.join(F.broadcast(middle.join(spread, "lang")), "lang", "left")
        .select(
            "doc_id", *names, "base_failed", F.exp("surprise").alias("perplexity"),
            F.exp(F.col("middle") - reach).alias("lower"), F.exp(F.col("middle") + reach).alias("upper"),
        )
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("perplexity").between(F.col("lower"), F.col("upper")), F.lit(False)))
    )


def run_perplexity_rules(spark, raw_dir: str) -> DataFrame:
    """Quality verdict on every document of ``documents``."""
    return perplexity_rules(spark.read.parquet(f"{raw_dir}/documents.parquet"))

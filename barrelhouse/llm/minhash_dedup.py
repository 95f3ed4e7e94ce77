"""Near-duplicate documents by DartMinHash signatures of weighted word shingles.

Each shingle of a text owns a region: one unit of width for each unit of its weight, open-ended in
time. Darts fall on every region at a steady rate, at times and on coordinates that follow from the
shingle alone, so two texts see the same darts wherever they share a region. The earliest dart on
each coordinate is the text's signature, and two texts agree on a coordinate with a probability
equal to their weighted Jaccard similarity. Only about ``k log k`` darts are thrown for a text of any
length, because a heavier text is watched for a shorter time.

Bands of the signature bring candidates together; an exact comparison of the shingle sets decides. Where many
texts share a band, each meets only a few of them at first. What these links leave apart is then searched by
the rarest shingles of each text, which finds every similar pair of such a crowd.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelhouse.llm.batches import bound_text_batches
from barrelhouse.llm.components import connected_components, with_least
from barrelhouse.llm.words import mix, word_shingle_sets
from barrelhouse.operators.joins import small_side
from barrelhouse.session import shared_dir

BANDS, ROWS = 24, 5

#: Shingles are counted by their hash in so many slots. Any order of the shingles finds every pair; a good one finds few others.
SLOTS = 1 << 20


def dart_signatures(owners: np.ndarray, shingles: np.ndarray, weights: np.ndarray, n: int, k: int) -> np.ndarray:
    """Arrival time of the earliest dart on each of ``k`` coordinates for texts 0 to ``n - 1``.

    ``owners`` names the text of each weighted shingle. A text without shingles keeps infinity.
    """
    total = np.bincount(owners, weights, n)
    signature = np.full(n * k, np.inf)
    watched = np.where(total > 0, k * (np.log(k) + 2) / np.maximum(total, 1e-9), 0)
    todo = total > 0
    while todo.any():
        mine = todo[owners]
        _throw(owners[mine], shingles[mine], weights[mine], watched, signature, k)
        todo &= np.isinf(signature.reshape(n, k)).any(axis=1)
        watched *= 2
    return signature.reshape(n, k)


def _throw(owners, shingles, weights, watched, signature, k) -> None:
    units = np.ceil(weights).astype(np.int64)
    at = np.repeat(np.arange(len(owners)), units)
    unit = np.arange(len(at)) - np.repeat(np.cumsum(units) - units, units)
    owner, width = owners[at], np.minimum(weights[at] - unit, 1.0)
    state = mix(shingles[at] + unit.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    time = np.zeros(len(at))
    while len(at):
        state = mix(state + np.uint64(0xD1B54A32D192ED03))
        time = time - np.log(((state >> np.uint64(11)).astype(float) + 0.5) / 2.0**53)
        alive = time < watched[owner]
        owner, width, state, time, at = owner[alive], width[alive], state[alive], time[alive], at[alive]
        spot = mix(state ^ np.uint64(0xA0761D6478BD642F))
        inside = (spot & np.uint64(0xFFFFFFFF)).astype(float) / 2.0**32 < width
        coordinate = ((spot >> np.uint64(32)) % np.uint64(k)).astype(np.int64)
        np.minimum.at(signature, owner[inside] * k + coordinate[inside], time[inside])


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each text and band."""
    bits = signatures.view(np.uint64).reshape(len(signatures), bands, -1)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), bits.shape[:2])
    for r in range(bits.shape[2]):
        keys = mix(keys * np.uint64(0x100000001B3) + bits[:, :, r])
    return keys.view(np.int64)


def signature_table(docs: DataFrame, size: int = 5) -> DataFrame:
    """``doc_id, copy, bands`` of each document.

    ``copy`` is a hash of the whole text, equal for exact copies; ``bands`` is null for a text without words.
    Every shingle weighs the same however often it occurs, as in the comparison that decides, so a text and the same
    text repeated stay alike.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, n, owners, found, _ in word_shingle_sets(batch["text"], size):
                signatures = dart_signatures(owners, found, np.ones(len(found)), n, BANDS * ROWS)
                keys = pa.array(band_keys(signatures, BANDS).ravel())
                offsets = np.arange(n + 1, dtype=np.int32) * BANDS
                bands = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), keys, mask=pa.array(np.isinf(signatures[:, 0])))
                yield pa.record_batch({"doc_id": batch["doc_id"][row : row + n], "copy": batch["copy"][row : row + n], "bands": bands})

    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.unhex(F.md5(text)).alias("copy"), "text").mapInArrow(
        sign, "doc_id long, copy binary, bands array<long>"
    )


def crowded_texts(signed: DataFrame) -> DataFrame:
    """``doc_id`` of the texts that share a band with more than one other text."""
    keys = signed.select("doc_id", F.explode("bands").alias("key"))
    crowds = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 2")
    return keys.join(crowds, "key").select("doc_id").distinct()


def rarest_shingles(texts: DataFrame, similarity: float, size: int) -> DataFrame:
    """``doc_id, component, shingle, place, n``: the shingles of each text that a similar one must share one of.

    ``place`` counts from 0 in an order of all shingles, rare ones first, and ``n`` is the number of the text's shingles.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for _, _, _, found, _ in word_shingle_sets(batch["text"], size):
                np.add.at(total, found % np.uint64(SLOTS), 1)
        slots = np.flatnonzero(total)
        yield pa.record_batch({"slot": pa.array(slots, pa.int64()), "n": pa.array(total[slots])})

    table = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(SLOTS, np.int64)
    often[table["slot"].to_numpy()] = table["n"].to_numpy()

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, n, owners, found, _ in word_shingle_sets(batch["text"], size):
                order = np.lexsort((found, often[found % np.uint64(SLOTS)], owners))
                found, total = found[order], np.bincount(owners, minlength=n)
                place = np.arange(len(found)) - (np.cumsum(total) - total)[owners]
                early = place <= (1 - similarity) * total[owners] + 1e-6
                at = pa.array(row + owners[early])
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].take(at), "component": batch["component"].take(at), "shingle": pa.array(found[early].view(np.int64)),
                    "place": pa.array(place[early]), "n": pa.array(total[owners[early]]),
                })

    return texts.select("doc_id", "component", "text").mapInArrow(pick, "doc_id long, component long, shingle long, place long, n long")


def pairs_between_groups(crowd: DataFrame, docs: DataFrame, similarity: float = 0.8, size: int = 5) -> DataFrame:
    """Pairs ``a, b`` among the texts of ``crowd`` (``doc_id, component``) that may be similar, of different components.

    No similar pair is missed: the first shingle that two such texts share, in one order of all shingles, must leave
    enough shingles after it in both. For the shorter text that is within its first ninth (at a similarity of 0.8).
    """
    texts = docs.where("doc_id is not null").select("doc_id", "text").join(small_side(crowd), "doc_id")
    rows = rarest_shingles(texts, similarity, size).checkpoint()
    mixed = rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    rows = rows.join(small_side(mixed.select("shingle")), "shingle", "left_semi")
    share = similarity / (1 + similarity)
    short = rows.where(F.col("place") <= (1 - 2 * share) * F.col("n") + 1e-6).alias("s")
    left = F.least(F.col("s.n") - F.col("s.place"), F.col("l.n") - F.col("l.place"))
    fits = (F.col("s.n") <= F.col("l.n")) & (left >= share * (F.col("s.n") + F.col("l.n")) - 1e-6)
    both = short.join(rows.alias("l"), (F.col("s.shingle") == F.col("l.shingle")) & (F.col("s.component") != F.col("l.component")) & fits)
    return both.select(F.least("s.doc_id", "l.doc_id").alias("a"), F.greatest("s.doc_id", "l.doc_id").alias("b")).distinct()


def candidate_pairs(signed: DataFrame) -> DataFrame:
    """Pairs ``a, b`` to compare first: each text with two leaders of every band bucket that it shares.

    One leader is the text that shares the most buckets of any size, which finds the original among
    its edited copies; the other is drawn by hash and differs from band to band. A bucket of m texts
    so gives at most 2 m pairs.
    """
    keys = signed.select("doc_id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    crowd = keys.join(shared, "key")
    central = crowd.groupBy("doc_id").agg(F.sum("n").alias("links"))
    crowd = crowd.join(central, "doc_id").select("key", "doc_id", "links")
    leaders = crowd.groupBy("key").agg(
        F.max(F.struct("links", (-F.col("doc_id")).alias("order"), "doc_id")).getField("doc_id").alias("first"),
        F.min(F.struct(F.xxhash64("key", "doc_id").alias("order"), "doc_id")).getField("doc_id").alias("second"),
    )
    return (
        crowd.join(leaders, "key")
        .select(F.col("doc_id").alias("a"), F.explode(F.array("first", "second")).alias("b"))
        .where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )


def similar_pairs(pairs: DataFrame, docs: DataFrame, similarity: float = 0.8, size: int = 5) -> DataFrame:
    """The pairs whose sets of word shingles have a Jaccard similarity of at least ``similarity``."""

    @F.pandas_udf("double")
    def jaccard(left: pd.Series, right: pd.Series) -> pd.Series:
        sets = []
        for side in (left, right):
            own = []
            for _, n, owners, found, _ in word_shingle_sets(pa.array(side, pa.large_string(), from_pandas=True), size):
                own += np.split(found, np.searchsorted(owners, np.arange(1, n)))
            sets.append(own)
        common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets, strict=True)], float)
        either = np.array([len(x) + len(y) for x, y in zip(*sets, strict=True)], float) - common
        return pd.Series(common / np.maximum(either, 1))

    named = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = docs.where("doc_id is not null").select("doc_id", "text").join(small_side(named), "doc_id", "left_semi")
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right"))
    return pairs.join(left, "a").join(right, "b").where(jaccard("left", "right") >= similarity).select("a", "b")


def near_duplicates(docs: DataFrame, similarity: float = 0.8, size: int = 5) -> DataFrame:
    """Group documents whose shingle sets are alike: ``doc_id, component_id, kept``.

    ``component_id`` is the smallest id that links reach, and only that document is kept. Exact
    copies are one group whatever their length, so texts without words (null counts as empty) form
    groups of equal texts and link with nothing else. A text of fewer than ``size`` words is one
    shingle. Rows that share an id are one document with one result row; a null id is left out.
    """
    shared_dir(docs.sparkSession)
    bound_text_batches(docs.sparkSession)
    signed = signature_table(docs.where("doc_id is not null"), size).checkpoint()
    texts = signed.groupBy("copy").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    first = connected_components(similar_pairs(candidate_pairs(texts).checkpoint(), docs, similarity, size)).checkpoint()
    crowd = (
        crowded_texts(texts).join(first.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", F.coalesce("component", "doc_id").alias("component")).checkpoint()
    )
    rest = similar_pairs(pairs_between_groups(crowd, docs, similarity, size).checkpoint(), docs, similarity, size)
    links = first.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(rest)
    copies = (
        with_least(signed.select(F.col("copy").alias("a"), F.col("doc_id").alias("b")))
        .where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    )
    groups = connected_components(links.unionByName(copies))
    component = F.coalesce("component", "doc_id")
    return (
        signed.select("doc_id").distinct().join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    )


def keep_one_of_each(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents without their near-duplicates, with all their columns.

    One row of each id stays; rows without an id all stay.
    """
    extra = near_duplicates(docs, similarity).where("not kept").select("doc_id")
    named = docs.where("doc_id is not null").join(extra, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionByName(docs.where("doc_id is null"))


def run_minhash_dedup(spark, raw_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicates(spark.read.parquet(f"{raw_dir}/documents.parquet"))

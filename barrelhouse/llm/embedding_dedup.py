"""Near-duplicate embeddings through an inverted file with product quantisation.

Vectors lie in the list of their nearest coarse centre, as a short code of what is left after taking the
centre away. A query visits every list that a vector close enough to it can lie in, estimates distances from
tables of its own distances to the code words, and computes the exact cosine where the estimate, give or take
the vector's own coding error, allows a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelhouse.llm.components import connected_components
from barrelhouse.session import shared_dir

#: Most stored vectors, and most queries, that one task compares at a time.
BLOCK = 4096


@dataclass(frozen=True)
class Quantiser:
    """Coarse centres (cells x dimensions) and code words (parts x words x dimensions of a part)."""

    centres: np.ndarray
    words: np.ndarray

    def residual_parts(self, unit: np.ndarray, cell: np.ndarray) -> np.ndarray:
        parts, _, width = self.words.shape
        left = np.zeros((len(unit), parts * width))
        left[:, : unit.shape[1]] = unit - self.centres[cell]
        return left.reshape(len(unit), parts, width)

    def code(self, unit: np.ndarray, cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Code of each vector, and the distance between it and what the code stands for."""
        left = self.residual_parts(unit, cell)
        codes = np.stack([_squares(left[:, p], w).argmin(axis=1) for p, w in enumerate(self.words)], axis=1)
        error = left - self.words[np.arange(len(self.words)), codes]
        return codes.astype(np.uint8), np.sqrt((error**2).sum(axis=(1, 2)))


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1) - 2 * x @ y.T, 0)


def _centres(x: np.ndarray, k: int, rounds: int, rng: np.random.Generator) -> np.ndarray:
    own = x[rng.choice(len(x), min(k, len(x)), replace=False)].copy()
    for _ in range(rounds):
        near = _squares(x, own).argmin(axis=1)
        size = np.bincount(near, minlength=len(own))
        for d in range(x.shape[1]):
            total = np.bincount(near, x[:, d], len(own))
            own[size > 0, d] = total[size > 0] / size[size > 0]
    return own


def fit_quantiser(sample: np.ndarray, cells: int, part_width: int = 4, words: int = 64) -> Quantiser:
    """Fit on unit vectors: k-means for the centres, then for each part of the residuals."""
    rng = np.random.default_rng(7)
    centres = _centres(sample, cells, 8, rng)
    parts = -(-sample.shape[1] // part_width)
    empty = Quantiser(centres, np.zeros((parts, 1, part_width)))
    left = empty.residual_parts(sample, _squares(sample, centres).argmin(axis=1))
    found = [_centres(left[:, p], words, 6, rng) for p in range(parts)]
    return Quantiser(centres, np.stack(found))


def _unit(column: pa.Array, dims: int) -> np.ndarray:
    x = np.asarray(column.flatten()).astype(float).reshape(-1, dims)
    return x / np.sqrt((x**2).sum(axis=1))[:, None]


def near_vectors(vectors: DataFrame, cosine: float = 0.93, sample_rows: int = 20_000, cell_rows: int = 1000) -> DataFrame:
    """Link vectors (``vec_id, embedding, label``) of one label and length whose cosine is at least ``cosine``.

    Returns a row for each vector: ``vec_id, n_links, component_id, kept``. Vectors that are null or zero, hold
    null or non-finite numbers, or have no label link with nothing. Equal vectors are compared once and counted as often
    as they occur. Rows that share an id are one vector, with the links of them all, and each of them has its row.

    Each length has an index of its own. Centres and code words are fitted on ``sample_rows`` vectors, every vector is
    indexed. A query visits each list whose border is no farther than a linked vector can be, so no link is missed.
    """
    shared_dir(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.where(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    # As many lengths as there are models that made the vectors.
    lengths = sorted(r[0] for r in valid.select(F.size("embedding")).distinct().collect())
    found = [_linked(valid.where(F.size("embedding") == n), n, cosine, sample_rows, cell_rows) for n in lengths]
    if not found:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    members = reduce(DataFrame.unionByName, found).groupBy("vec_id").agg(F.max("n").alias("n"), F.min("c").alias("c"))
    result = F.coalesce("c", "vec_id")
    return vectors.select("vec_id").join(members, "vec_id", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), result.alias("component_id"), (result == F.col("vec_id")).alias("kept")
    )


def _linked(vectors: DataFrame, dims: int, cosine: float, sample_rows: int, cell_rows: int) -> DataFrame:
    """``vec_id, n, c``: links and component of vectors of one length."""
    named = vectors.select(
        "vec_id", "label", "embedding", F.xxhash64("label", "embedding").alias("key1"), F.xxhash64(F.lit(1), "label", "embedding").alias("key2")
    )
    distinct = named.groupBy("key1", "key2").agg(
        F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding")
    ).checkpoint()
    n, labels = distinct.agg(F.count("*"), F.count_distinct("label")).first()
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("embedding").toArrow()["embedding"].combine_chunks()
    cells = int(min(1024, max(1, n // (cell_rows * labels) * 4)))
    quantiser = fit_quantiser(_unit(sample, dims), cells)
    reach = np.sqrt(2 - 2 * cosine)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = quantiser.centres
        between = np.sqrt(_squares(centres, centres))
        for batch in batches:
            unit = _unit(batch["embedding"], dims)
            far = _squares(unit, centres)
            home = far.argmin(axis=1)
            border = (far - far.min(axis=1)[:, None]) / np.maximum(2 * between[home], 1e-12)
            codes, error = quantiser.code(unit, home)
            row, cell = np.nonzero(border <= reach + 1e-9)
            for stored, at, cell in ((True, np.arange(len(unit)), home), (False, row, cell)):
                at = pa.array(at)
                yield pa.record_batch({
                    "label": batch["label"].take(at), "cell": pa.array(cell, pa.int32()), "stored": pa.array([stored] * len(at), pa.bool_()),
                    "id": batch["id"].take(at), "copies": batch["copies"].take(at), "embedding": batch["embedding"].take(at),
                    "code": pa.array([c.tobytes() for c in codes] if stored else [None] * len(at), pa.binary()),
                    "error": pa.array(error if stored else np.zeros(len(at))),
                })

    kinds = dict(distinct.dtypes)
    placed = distinct.select("id", "copies", "label", "embedding").mapInArrow(
        place, f"label {kinds['label']}, cell int, stored boolean, id long, copies long, embedding {kinds['embedding']}, code binary, error double"
    ).checkpoint()
    sizes = placed.groupBy("label", "cell").agg(
        F.ceil(F.count_if("stored") / BLOCK).cast("int").alias("blocks"), F.ceil(F.count_if(~F.col("stored")) / BLOCK).cast("int").alias("turns")
    ).where("blocks > 0 and turns > 0")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    dealt = placed.join(sizes, ["label", "cell"])
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    columns = placed.columns
    groups = (
        dealt.where("stored").select(*columns, own("blocks").alias("block"), every("turns").alias("turn"))
        .unionByName(dealt.where("not stored").select(*columns, own("turns").alias("turn"), every("blocks").alias("block")))
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        stored, asked = table.filter(table["stored"]), table.filter(pa.compute.invert(table["stored"]))
        if not len(stored) or not len(asked):
            return pa.table({"id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "other": pa.array([], pa.int64())})
        return _links(stored, asked, quantiser, dims, cosine, reach)

    found = groups.groupBy("label", "cell", "block", "turn").applyInArrow(compare, "id long, links long, other long").checkpoint()
    component = connected_components(found.where("id != other").select(F.col("id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    return named.select("vec_id", "key1", "key2").join(
        distinct.select("key1", "key2", "id", "copies").join(links, "id", "left")
        .join(component.withColumnRenamed("node", "id"), "id", "left"), ["key1", "key2"]
    ).select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("c"))


def _links(stored: pa.Table, asked: pa.Table, quantiser: Quantiser, dims: int, cosine: float, reach: float) -> pa.Table:
    """Links of each query with the stored vectors of one list.

    ``links`` counts them; ``id, other`` pairs connect whatever the links connect, with at most one pair for
    each vector, however many links there are.
    """
    cell = stored["cell"][0].as_py()
    base, query = (_unit(t["embedding"].combine_chunks(), dims) for t in (stored, asked))
    base_id, query_id = (t["id"].to_numpy() for t in (stored, asked))
    copies = stored["copies"].to_numpy()
    codes = np.frombuffer(b"".join(stored["code"].to_pylist()), np.uint8).reshape(len(base), -1)
    limit = (reach + stored["error"].to_numpy() + 1e-9) ** 2
    group = np.arange(len(base))
    count, first = np.zeros(len(query), np.int64), query_id.copy()
    for at in range(0, len(query), 256):
        part = query[at : at + 256]
        left = quantiser.residual_parts(part, np.full(len(part), cell))
        estimate = np.zeros((len(part), len(base)), np.float32)
        for p, words in enumerate(quantiser.words):
            estimate += _squares(left[:, p], words).astype(np.float32)[:, codes[:, p]]
        rows, columns = np.nonzero(estimate <= limit * (1 + 1e-5) + 1e-6)
        exact = np.concatenate([np.empty(0), *(
            np.einsum("ij,ij->i", part[rows[k : k + 50_000]], base[columns[k : k + 50_000]]) for k in range(0, len(rows), 50_000)
        )])
        near = (exact >= cosine) & (query_id[at + rows] != base_id[columns])
        rows, columns = rows[near], columns[near]
        count[at : at + 256] = np.bincount(rows, copies[columns], len(part)).astype(np.int64)
        for own in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(rows)) + 1):
            if len(own):
                met = np.unique(group[columns[own]])
                if len(met) > 1:
                    group[np.isin(group, met)] = met[0]
                first[at + rows[own[0]]] = base_id[columns[own[0]]]
    tied = group != np.arange(len(base))
    return pa.table({
        "id": np.concatenate([query_id, base_id[tied]]), "links": np.concatenate([count, np.zeros(tied.sum(), np.int64)]),
        "other": np.concatenate([first, base_id[group[tied]]]),
    })


def run_embedding_dedup(spark, raw_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings``, label by label."""
    return near_vectors(spark.read.parquet(f"{raw_dir}/embeddings.parquet"))

"""Links and components of embeddings against brute force, odd vectors included."""

import numpy as np

from barrelhouse.llm.components import connected_components
from barrelhouse.llm.embedding_dedup import near_vectors


def test_links_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 16))
    x = np.concatenate([base, base[:30] + 0.1 * rng.normal(size=(30, 16)), base[:10], 3 * base[:5]])
    label = np.arange(len(x)) % 30 % 2
    rows = [(k, v.tolist(), int(c)) for k, (v, c) in enumerate(zip(x, label))]
    odd = [(200, None, 0), (201, [0.0] * 16, 0), (202, [float("nan")] * 16, 0), (203, [None] * 16, 0), (204, x[0].tolist(), None), (205, [1.0], 0)]
    found = near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).toPandas().set_index("vec_id").sort_index()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    assert (found.n_links[: len(x)] == near.sum(axis=1) - 1).all()
    reach = np.linalg.matrix_power(near.astype(float), 8) > 0
    assert (found.component_id[: len(x)] == reach.argmax(axis=1)).all()
    assert all((found.n_links[k], found.component_id[k], found.kept[k]) == (0, k, True) for k, *_ in odd)


def test_links_that_differ_in_one_direction_only(spark):
    angle = np.linspace(0, 2 * np.pi, 200, endpoint=False)
    x = np.zeros((200, 64))
    x[:, 0], x[:, 1] = np.cos(angle), np.sin(angle)
    rows = spark.createDataFrame([(k, v.tolist(), 0) for k, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    found = near_vectors(rows, cell_rows=50).toPandas().set_index("vec_id").sort_index()
    assert (found.n_links == (x @ x.T >= 0.93).sum(axis=1) - 1).all()


def test_repeated_rows_other_lengths_and_empty_tables(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [2.0, 0.1], 0), (3, [1.0, 0.0, 0.0], 0), (4, [3.0, 0.1, 0.0], 0), (5, [0.0, 1.0], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = sorted(map(tuple, near_vectors(vectors).collect()))
    assert found == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 1, 3, True), (4, 1, 3, False), (5, 0, 5, True)]
    assert near_vectors(vectors.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(0, 40)] + [(100, k) for k in range(101, 150)] + [(7, 7), (1, 0)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 150)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0

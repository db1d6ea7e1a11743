"""Linked embeddings against a comparison of all pairs."""

import math

import numpy as np

from ordertide.llm import vector_neighbours
from ordertide.llm.vector_neighbours import near_duplicate_vectors


def all_pairs(vectors, threshold):
    """{vec_id: (links, component)} by comparing everything with everything."""
    ids = list(vectors)
    x = np.array([vectors[i] for i in ids], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= threshold
    component = np.array(ids)
    while True:
        lowest = np.array([component[row].min() for row in near])
        if (lowest == component).all():
            return {i: (int(row.sum()) - 1, int(c)) for i, row, c in zip(ids, near, component)}
        component = lowest


def made_up_vectors():
    draw = np.random.default_rng(5)
    noise = lambda rows, size: draw.standard_normal((rows, 32)) * size / math.sqrt(32)
    centres = draw.standard_normal((300, 32))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    pairs = centres[:100] + noise(100, 0.25)  # some just above the threshold, some below
    crowd = centres[200] + noise(400, 0.2)
    chain = np.cumsum([centres[201], *noise(60, 0.25)], axis=0)
    return dict(enumerate(np.concatenate([centres, pairs, crowd, chain]).astype(np.float32).tolist()))


def test_links_equal_all_pairs(spark, monkeypatch):
    # small cells and blocks, so that few rows take every step
    for name, value in (("CELL_ROWS", 200), ("LEAF_ROWS", 32), ("BLOCK_ROWS", 100)):
        monkeypatch.setattr(vector_neighbours, name, value)
    vectors = made_up_vectors()
    vectors[2000] = [2 * x for x in vectors[7]]  # the same direction
    rows = [(i, v, i % 3) for i, v in vectors.items()]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cell int").repartition(6)
    got = {x.vec_id: x for x in near_duplicate_vectors(df).collect()}
    want = all_pairs(vectors, 0.95)
    links = sum(n for n, _ in want.values())
    assert 0.99 * links <= sum(x.n_links for x in got.values()) <= links
    assert sum((got[i].n_links, got[i].component_id) == want[i] for i in want) >= 0.99 * len(want)
    assert all(x.kept == (x.vec_id == x.component_id) for x in got.values()) and len(got) == len(vectors)


def test_odd_vectors_have_no_links(spark):
    nan = float("nan")
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [3.0, 0.0]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [1.0, nan])]
    rows += [(7, [1.0, None]), (8, [1.0, 0.0, 0.0]), (9, [1e300, 1e300]), (10, [1e-300, 1e-300]), (None, [1.0, 0.0]), (None, None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {x.vec_id: (x.n_links, x.component_id, x.kept) for x in near_duplicate_vectors(df).collect()}
    alone = {i: (0, i, True) for i in (3, 4, 5, 6, 7, 8, None)}
    assert got == alone | {1: (1, 1, True), 2: (1, 1, False), 9: (1, 9, True), 10: (1, 9, False)}
    assert near_duplicate_vectors(df.limit(0)).count() == 0

"""Vector search and hard negatives against brute force in exact whole numbers."""

import math

import numpy as np
import pytest

from seqforge.llm import vector_search
from seqforge.llm.hard_negatives import exact_products, hard_negatives
from seqforge.llm.vector_search import nearest_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, score int"


def rows(count, width=70, seed=1):
    """Random vectors with copies, ties, a shorter vector and, made up for the test, broken rows."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 1, (5, width))
    out = []
    for i in range(count):
        v = (centres[i % 5] + rng.normal(0, 0.7, width)).astype(np.float32).tolist()
        out.append((i, out[i - 3][1] if i % 11 == 10 else v, i % 4, "x", 0))
    out[5] = (5, out[5][1][:9], 1, "x", 0)
    return [*out, (count, None, 1, "x", 0), (count + 1, [None] * width, 1, "x", 0),
            (count + 2, [float("nan")] * width, 1, "x", 0), (None, out[0][1], 1, "x", 0),
            (count + 3, [float("inf")] * width, 1, "x", 0), (count + 4, out[1][1], None, "x", 0),
            (count + 5, [], 1, "x", 0)]


def whole(table):
    return {i: ([math.floor(256 * float(x)) for x in v], label) for i, v, label, *_ in table
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}


def score(a, b):
    return sum(x * y for x, y in zip(a, b))


def test_nearest_vectors(spark, monkeypatch):
    table = rows(700)
    df = spark.createDataFrame(table, SCHEMA)
    got = {}
    for r in nearest_vectors(df, df.where("vec_id % 50 = 0"), k=5).collect():
        got.setdefault(r.query_id, {})[r.rank] = (-r.score, r.vec_id)
    own = whole(table)
    want = {q: dict(enumerate(sorted((-score(own[q][0], v), i) for i, (v, _) in own.items() if i != q)[:5], 1))
            for q in own if q % 50 == 0}
    assert got == want


def test_tree_leaves_out_nodes():
    """Far clusters are not compared with a query once it has its best rows."""
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.integers(-900, 900, (16, 8)), 128, axis=0) + rng.integers(-3, 4, (2048, 8))
    tree = vector_search.ball_tree(np.arange(2048), vectors)
    offered = []

    class Counted(vector_search.BestScores):
        def add(self, scores, *args, **kwargs):
            offered.append(scores.size)
            super().add(scores, *args, **kwargs)

    best = Counted(16, 5, np.int64)
    queries = vectors[::128]
    vector_search._search_tree(tree, queries, np.full(16, -1), best)
    scores = queries @ vectors.T
    for i in range(16):
        assert best.ids[i].tolist() == sorted(range(2048), key=lambda j: (-scores[i, j], j))[:5]
    assert sum(offered) < 0.5 * scores.size


def test_exact_products():
    rng = np.random.default_rng(1)
    for size in (3, 1000, 2 ** 24):
        a, b = (rng.integers(-size, size, (9, 130)) for _ in range(2))
        assert (exact_products(a, b) == a.astype(object) @ b.T.astype(object)).all()
    with pytest.raises(OverflowError):
        exact_products(a << 8, b << 8)


def test_hard_negatives(spark):
    table = rows(300)
    own = {i: x for i, x in whole(table).items() if x[1] is not None}
    want = set()
    for anchor in (i for i in own if i % 10 == 0):
        ranked = sorted((-score(own[anchor][0], v), i) for i, (v, _) in own.items() if i != anchor)
        for p, positive in [x for x in ranked if own[x[1]][1] == own[anchor][1]][:5]:
            fit = [(n, i) for n, i in ranked if own[i][1] != own[anchor][1]
                   and 30 * -p <= 100 * -n <= 90 * -p][:10]
            want |= {(anchor, positive, r, i, -p, -n) for r, (n, i) in enumerate(fit, 1)}
    got = hard_negatives(spark.createDataFrame(table, SCHEMA), "vec_id % 10 = 0").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 500


def test_without_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest_vectors(empty, empty).count() == hard_negatives(empty, "vec_id = 0").count() == 0

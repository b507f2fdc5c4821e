"""Model kernels and the distributed fit: gradients, padding, and learning a toy pattern."""

import math

import numpy as np
import pytest
from helpers import interactions
from pyspark.sql import functions as F
from seqforge.models.gru import NextItemGRU
from seqforge.operators.histories import history_blocks
from seqforge.operators.windows import cut_windows


def _check_gradients(model, batch, seed=0, drops=False):
    def loss_and_grads(p):
        # The same elements are dropped each time.
        return model.loss_and_grads(p, batch, np.random.default_rng(5) if drops else None)

    rng = np.random.default_rng(seed)
    p = model.init(1, np.float64)
    for k in p:
        p[k] = p[k] + rng.normal(0, 0.1, p[k].shape)
    _, g = loss_and_grads(p)
    for k in p:
        for _ in range(2):
            idx = tuple(int(rng.integers(0, s)) for s in p[k].shape)
            old = p[k][idx]
            p[k][idx] = old + 1e-6
            up, _ = loss_and_grads(p)
            p[k][idx] = old - 1e-6
            down, _ = loss_and_grads(p)
            p[k][idx] = old
            assert (up - down) / 2e-6 == pytest.approx(g[k][idx], rel=1e-4, abs=1e-8), k


def test_gru_gradients():
    ids = np.array([[3, 1, 2, 0, 0], [1, 1, 4, 2, 5], [0, 0, 0, 0, 0]])
    mask = (ids > 0).astype(np.int64)
    _check_gradients(NextItemGRU(6, 4), {"input_ids": ids, "input_mask": mask,
                                         "label": np.array([2, 6, 1])})


def _cyclic_windows(spark):
    # Made up for the test: 200 users with 12 events over 20 items; event t of user u is
    # item (u + t) % 20 + 1, so the next item always follows from the previous one.
    hist = {u: [(u + t) % 20 + 1 for t in range(12)] for u in range(200)}
    blocks = history_blocks(interactions(spark, hist), 12)
    return cut_windows(blocks, 12, train_step=1)


def _split(df):
    return df.withColumn("split", F.when(F.col("sample_type") == 0, "train")
                         .when(F.col("sample_type") == 1, "val").otherwise("test"))


def test_gru_keeps_few_scores_in_memory():
    import tracemalloc
    model, rng = NextItemGRU(200_000, hidden=2), np.random.default_rng(3)
    params, ids = model.init(1), rng.integers(1, 200_000, (256, 3))
    batch = {"input_ids": ids, "input_mask": np.ones((256, 3), np.int64), "label": ids[:, 0]}
    tracemalloc.start()
    model.loss_and_grads(params, batch)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # All scores at once take 205 MB.
    assert peak < 120_000_000

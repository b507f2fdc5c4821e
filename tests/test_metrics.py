"""Ranking metrics and the loss on the hand-derived slots."""

import math

import pytest
from pyspark.sql import functions as F

from seqforge.operators import metrics
from seqforge.operators.ranking import top_k_indices, with_log_softmax

SLOTS = [(1, [0.0, 3.0, 2.0, 1.0], 1.0), (2, [0.0, 3.0, 2.0, 1.0], 1.0),
         (3, [0.0, 1.0, 1.0, 1.0], 1.0), (1, [0.0, 9.0, 0.0, 0.0], 0.0)]


def _slots(spark, rows=SLOTS):
    return spark.createDataFrame(rows, "label bigint, logits array<float>, weight float")


def test_top_k_breaks_ties_by_lower_index(spark):
    got = [list(r[0]) for r in _slots(spark).select(top_k_indices(F.col("logits"), 2)).collect()]
    assert got == [[1, 2], [1, 2], [1, 2], [1, 0]]


def test_recall_map_and_loss(spark):
    df = _slots(spark)
    assert metrics.recall_at_k(df, 2).first()[0] == pytest.approx(2 / 3)
    assert metrics.map_at_k(df, 2).first()[0] == pytest.approx(0.5)
    loss = metrics.cross_entropy(df).first()
    assert loss["loss_per_slot"] == pytest.approx(0.773666, abs=1e-6)
    assert loss["loss_per_weight"] == pytest.approx(1.031554, abs=1e-6)
    ev = metrics.evaluate_slots(df, 2).first()
    assert ev["recall_at_2"] == pytest.approx(2 / 3)


def test_zero_weight_gives_zero(spark):
    df = _slots(spark, [(1, [0.0, 1.0], 0.0)])
    assert metrics.recall_at_k(df, 1).first()[0] == 0.0
    assert metrics.map_at_k(df, 1).first()[0] == 0.0
    assert metrics.cross_entropy(df).first()["loss_per_weight"] is None


def test_null_weight_counts_as_one(spark):
    df = _slots(spark, [(1, [0.0, 1.0], None), (0, [0.0, 1.0], 1.0)])
    assert metrics.recall_at_k(df, 1).first()[0] == pytest.approx(0.5)


def test_log_softmax_sums_to_one(spark):
    rows = [(1, [float(x % 7) * 0.5 for x in range(256)], 1.0), (0, [1000.0, -1000.0], 1.0)]
    out = with_log_softmax(_slots(spark, rows)).collect()
    for r in out:
        assert sum(math.exp(v) for v in r["log_probs"]) == pytest.approx(1.0)
        assert len(r["log_probs"]) == len(r["logits"])

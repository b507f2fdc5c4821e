"""Windows over user histories: the two literal cases, forward prefixes and count laws."""

import math

from helpers import interactions, windows_of
from pyspark.sql import functions as F

from seqforge.operators.histories import history_blocks, user_histories
from seqforge.operators.windows import cut_windows, resolve_step


def _windows(spark, items, max_len, **kinds):
    blocks = history_blocks(interactions(spark, {1: items}), max_len)
    return cut_windows(blocks, max_len, **kinds)


def test_proportion_case(spark):
    step = resolve_step(5, proportion=1.0)
    got = windows_of(_windows(spark, list(range(1, 11)), 5, train_step=step))
    assert got == {(2, 10): [6, 7, 8, 9, 10], (1, 9): [5, 6, 7, 8, 9],
                   (0, 8): [4, 5, 6, 7, 8], (0, 3): [1, 2, 3]}


def test_step_override_case(spark):
    step = resolve_step(5, proportion=1.0, override=2)
    got = windows_of(_windows(spark, list(range(1, 11)), 5, train_step=step))
    assert got == {(2, 10): [6, 7, 8, 9, 10], (1, 9): [5, 6, 7, 8, 9],
                   (0, 8): [4, 5, 6, 7, 8], (0, 6): [2, 3, 4, 5, 6],
                   (0, 4): [1, 2, 3, 4], (0, 2): [1, 2]}


def test_forward_prefixes(spark):
    got = windows_of(_windows(spark, list(range(1, 11)), 15, test=False, validation=False,
                              forward_step=1))
    assert got == {(0, e): list(range(1, e + 1)) for e in range(1, 9)}


def test_step_resolution():
    assert resolve_step(200, proportion=0.5) == 100
    assert resolve_step(200, proportion=0, override=0) == 200
    assert resolve_step(200, override=10) == 10
    try:
        resolve_step(5, proportion=0.1)
    except ValueError:
        pass
    else:
        raise AssertionError("a step of 0 must be rejected")


def test_window_counts_and_truncation(spark):
    lengths = [4, 5, 6, 17, 45, 101]
    hist = {u: [(u * 7 + t) % 13 + 1 for t in range(n)] for u, n in enumerate(lengths)}
    max_len, step = 10, 3
    blocks = history_blocks(interactions(spark, hist), max_len)
    w = cut_windows(blocks, max_len, train_step=step).collect()
    for u, items in hist.items():
        n = len(items)
        mine = [r for r in w if r["user_id"] == u]
        if n < 5:
            assert mine == []
            continue
        train = [r for r in mine if r["sample_type"] == 0]
        assert len(train) == math.ceil((n - 2) / step)
        for r in mine:
            e = r["end_idx"]
            assert list(r["input_ids"]) == items[max(0, e - max_len):e]
            if r["sample_type"] == 0:
                assert e <= n - 2


def test_histories_break_ties_by_item_and_keep_repeats(spark):
    rows = [(1, 5, 10), (1, 3, 10), (1, 3, 10), (1, 9, 2), (1, 1, 30), (2, 1, 1)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, ts bigint")
    got = user_histories(df).collect()
    assert len(got) == 1
    assert list(got[0]["items"]) == [9, 3, 3, 5, 1] and got[0]["n"] == 5


def test_blocks_spread_one_long_history(spark):
    items = [(t % 50) + 1 for t in range(1000)]
    blocks = history_blocks(interactions(spark, {7: items}), 100)
    assert blocks.count() == 10
    assert blocks.agg(F.max(F.size("items"))).first()[0] == 100

"""Best candidates that arrive in pieces equal a sort of all of them."""

import numpy as np
import pytest

from seqforge.operators.best_scores import BestScores
from seqforge.sources.shared_tables import keep_table, stored_batches


@pytest.mark.parametrize("dtype", [np.int64, np.float64])
def test_pieces_equal_a_full_sort(dtype):
    rng = np.random.default_rng(3)
    scores = rng.integers(-4, 5, (7, 90)).astype(dtype)
    ids, allowed = rng.permutation(90), rng.random((7, 90)) < 0.8
    allowed[3] = False
    best = BestScores(7, 6, dtype)
    for low in range(0, 90, 11):
        part = slice(low, low + 11)
        for rows in (np.arange(0, 7, 2), np.arange(1, 7, 2)):
            best.add(scores[rows, part], ids[part], rows, allowed[rows, part])
    for row in range(7):
        own = sorted((-s, i) for s, i, a in zip(scores[row], ids, allowed[row]) if a)[:6]
        n = best.found()[row]
        assert [(-s, i) for s, i in zip(best.scores[row][:n], best.ids[row][:n])] == own


def test_kept_table_is_read_in_pieces(spark):
    location = keep_table(spark.range(1000).selectExpr("id", "id * 2 as twice"), "numbers")
    batches = list(stored_batches(location, 64, ["twice"]))
    assert max(b.num_rows for b in batches) <= 64 and batches[0].schema.names == ["twice"]
    assert sorted(x for b in batches for x in b.column(0).to_pylist()) == list(range(0, 2000, 2))

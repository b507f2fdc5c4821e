"""A refreshed dataset version equals one that is built anew from all interactions."""

from helpers import interactions

from seqforge.operators.histories import history_blocks
from seqforge.operators.vocabulary import stored_item_counts, train_item_counts
from seqforge.operators.windows import window_runs
from seqforge.plans import live
from seqforge.plans.live import changed_windows, refresh_next_item
from seqforge.plans.preprocess import prepare_next_item


def _rows(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


def test_nothing_arrived(spark, tmp_path):
    known = interactions(spark, {1: [1, 2, 3, 4, 5]})
    prepare_next_item(known, str(tmp_path))
    before, after = refresh_next_item(str(tmp_path / "v1"), known, known.where("false"))
    assert _rows(before.samples) == _rows(after.samples) and _rows(before.counts) == _rows(after.counts)
    assert changed_windows(before, after, known.where("false")).count() == 0


def test_stored_windows_give_the_counts_of_their_histories(spark):
    histories = interactions(spark, {u: [1 + (u * k) % 7 for k in range(n)]
                                     for u, n in enumerate((5, 6, 11, 12, 13, 40), 1)})
    blocks = history_blocks(histories, 6).cache()
    for step, exclude in ((1, 0), (1, 1), (4, 0), (9, 1)):
        runs = window_runs(blocks, 6, step)
        assert _rows(stored_item_counts(runs, 6, step, exclude)) == _rows(
            train_item_counts(blocks, 6, step, 1, exclude))


def test_a_refresh_builds_histories_once(spark, tmp_path, monkeypatch):
    """What the windows were before is read from the version."""
    everything = interactions(spark, {1: [1, 2, 3, 4, 5, 6], 2: [5, 6, 7, 8, 9]})
    known, arrived = everything.where("ts <> 3 or user_id = 2"), everything.where("ts = 3 and user_id = 1")
    prepare_next_item(known, str(tmp_path))
    built = []

    def blocks(*args):
        built.append(history_blocks(*args))
        return built[-1]

    monkeypatch.setattr(live, "history_blocks", blocks)
    _, after = refresh_next_item(str(tmp_path / "v1"), known, arrived)
    assert len(built) == 1
    assert {r.item_id: r.cnt for r in after.counts.collect()} == {1: 3, 2: 2, 3: 1, 5: 2, 6: 1}

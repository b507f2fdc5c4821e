"""Contexts that follow a stream equal those computed from all interactions at once."""

from seqforge.streaming.contexts import _reduce, current_contexts, follow_contexts

SCHEMA = "user_id bigint, item_id bigint, ts bigint"


def _expected(rows, length):
    users = {}
    for user, item, ts in rows:
        users.setdefault(user, []).append((ts, item))
    return {u: (len(h), [i for _, i in sorted(h)][-length:], max(h)[0]) for u, h in users.items()}


def test_late_and_repeated_interactions_over_several_runs(spark, tmp_path):
    arrivals = [[(1, 5, 50), (1, 6, 60), (2, 1, 10)],
                [(1, 4, 40), (1, 6, 60), (1, 9, 5)],
                [(3, 7, 1), (2, 2, 10), (1, 8, 60), (2, 1, 10)]]
    folder, come = str(tmp_path / "state"), []
    for rows in arrivals:
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(str(tmp_path / "ratings"))
        come += rows
        # The second run finds nothing new and must change nothing.
        for _ in range(2):
            follow_contexts(spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "ratings")), folder, 3)
        got = {r.user_id: (r.n, r["items"], r.last_ts) for r in current_contexts(spark, folder).collect()}
        assert got == _expected(come, 3)


def test_a_task_sends_few_rows_of_a_large_user():
    import pandas as pd

    frames = [pd.DataFrame({"user_id": 1, "item_id": range(k, k + 50_000), "ts": k, "n": 1})
              for k in range(0, 500_000, 50_000)]
    sent = pd.concat(_reduce(199, iter(frames)))
    assert len(sent) == 199 and sent["n"].sum() == 500_000
    assert sent["item_id"].tolist() == list(range(499_801, 500_000))


def test_a_user_is_updated_without_data_frames_of_its_own(monkeypatch):
    import pandas as pd

    from seqforge.streaming import contexts

    class State:
        exists, get = True, (5, [2, 2**60 + 1], [7, 8])

        def update(self, value):
            self.get = value

    new = pd.DataFrame({"user_id": 1, "item_id": [3, 9], "ts": [2**60, 1], "n": [2, 0]})
    state = State()
    monkeypatch.setattr(contexts, "_latest", None)
    row = next(contexts._update(3, (1,), iter([new]), state)).iloc[0]
    assert (row["n"], row["items"], row["last_ts"]) == (7, [7, 3, 8], 2**60 + 1)
    assert state.get == (7, [2, 2**60, 2**60 + 1], [7, 3, 8])

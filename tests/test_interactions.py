"""Users with few interactions are dropped without sorting the rows of all others."""

from seqforge.operators.interactions import filter_min_interactions


def test_rows_stream_past_the_kept_users(spark):
    rows = [(u, i + 1, 3.0, i) for u in range(6) for i in range(u + 2)] + [(None, 1, 1.0, 1)] * 9
    ratings = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, ts bigint")
    kept = filter_min_interactions(ratings)
    assert sorted(map(tuple, kept.collect())) == [r for r in rows[:-9] if r[0] >= 3]
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan

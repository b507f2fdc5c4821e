"""Exact ordinals and group sizes when one group spans many partitions and batches."""

from pyspark.sql import functions as F

from seqforge.operators.positions import ordinal_within


def test_hot_group_over_partitions_and_small_batches(spark):
    rows = [(1, t % 97, t) for t in range(5000)] + [(2, 1, 5), (2, 1, 5), (3, 4, 1)]
    rows += [(u, 1, 1) for u in range(10, 400)]
    df = spark.createDataFrame(rows, "user_id bigint, ts bigint, item bigint")
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    try:
        out = ordinal_within(df, order=["ts", "item"], group="user_id", name="pos",
                             num_partitions=7, size_name="n").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    by_user: dict[int, list] = {}
    for r in out:
        by_user.setdefault(r["user_id"], []).append((r["ts"], r["item"], r["pos"], r["n"]))
    for user, got in by_user.items():
        got.sort(key=lambda x: x[2])
        assert [g[2] for g in got] == list(range(len(got)))
        assert {g[3] for g in got} == {len(got)}
        assert [(g[0], g[1]) for g in got] == sorted((g[0], g[1]) for g in got)
    assert len(by_user[1]) == 5000 and len(by_user[2]) == 2


def test_global_ordinal(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v"))
    out = ordinal_within(df, order=["v"], group=None, name="o", num_partitions=5).collect()
    assert sorted((r["v"], r["o"]) for r in out) == [(i, i) for i in range(1000)]

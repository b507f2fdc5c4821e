"""Masks written into stored records."""

from pyspark.sql import functions as F

from seqforge.operators.records import mask_ids


def test_masks_are_written_at_their_places_only(spark):
    df = spark.createDataFrame([(1, [5, 6, 7], [2, 0, 2]), (2, [5, 6], [-1, 2, None]), (3, [], [0]),
                                (4, [8, None], [0]), (5, None, [0])], "k int, ids array<bigint>, live array<bigint>")
    got = {r["k"]: r["m"] for r in df.coalesce(1).select(
        "k", mask_ids(F.col("ids"), F.col("live"), F.lit(99).cast("long")).alias("m")).collect()}
    assert got == {1: [99, 6, 99], 2: [5, 6], 3: [], 4: [99, None], 5: None}


def test_masks_do_not_search_a_list_for_every_item(spark):
    df = spark.range(1).select(F.array("id").alias("ids"))
    plan = df.select(mask_ids(F.col("ids"), F.col("ids"), F.lit(1).cast("long")))
    assert "array_contains" not in plan._jdf.queryExecution().toString()

"""Jobs on ratings that keep arriving: contexts for scoring, and published datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.operators.histories import history_blocks
from seqforge.operators.interactions import ITEM, TS, USER, select_interactions
from seqforge.plans.preprocess import (next_item_runs, next_item_train_counts, prepare_next_item,
                                       publish_next_item, stored_next_item_counts)
from seqforge.plans.presets import NEXT_ITEM, NextItemPreset
from seqforge.session import checkpoint_dir, fresh_output_path, read_table, stream_table
from seqforge.sources.datasets import DatasetVersion, read_version
from seqforge.streaming.contexts import current_contexts, follow_contexts


def live_user_contexts(spark: SparkSession, root: str) -> DataFrame:
    """Stream all ratings and return every user's last 199 items, which leaves one place of a model's
    200 for the item to predict."""
    folder = fresh_output_path(spark, "live_user_contexts")
    follow_contexts(select_interactions(stream_table(spark, root, "ratings")), folder)
    return current_contexts(spark, folder)


def refresh_dataset_version(spark: SparkSession, root: str) -> DataFrame:
    """Publish a next-item dataset, bring it up to date and return the windows that changed.

    Ratings at times divisible by 100 stand for those that arrive after the first publication.
    """
    path = fresh_output_path(spark, "refresh_dataset_version")
    ratings = select_interactions(read_table(spark, root, "ratings"))
    late = F.col(TS) % 100 == 0
    known, arrived = ratings.where(~late), ratings.where(late)
    prepare_next_item(known, path)
    before, after = refresh_next_item(f"{path}/v1", known, arrived)
    return changed_windows(before, after, arrived)


def refresh_next_item(path: str, known: DataFrame, arrived: DataFrame,
                      preset: NextItemPreset = NEXT_ITEM) -> tuple[DatasetVersion, DatasetVersion]:
    """Publish the next-item dataset at ``path`` anew with ``arrived`` added to the ``known``
    interactions it was made from.  Returns the version before and the new one.

    Only users with new interactions are computed: their samples replace the written ones, and the item
    counts change by what these users' windows hold more or less than the written ones.
    """
    spark = known.sparkSession
    checkpoint_dir(spark)
    before = read_version(spark, path)
    arrived = arrived.select(USER, ITEM, TS).checkpoint()
    users = arrived.select(USER).distinct().checkpoint()
    earlier = known.join(users, USER, "left_semi").select(USER, ITEM, TS)
    # Both windows and counts are made from the blocks.
    blocks = history_blocks(earlier.union(arrived), preset.max_len, preset.min_count).checkpoint()
    runs = next_item_runs(blocks, preset).unionByName(before.runs.join(users, USER, "left_anti"))
    replaced = stored_next_item_counts(before.runs.join(users, USER, "left_semi"), preset)
    counts = (before.counts.unionByName(next_item_train_counts(blocks, preset))
              .unionByName(replaced.withColumn("cnt", -F.col("cnt")))
              .groupBy(ITEM).agg(F.sum("cnt").alias("cnt")).where("cnt > 0"))
    publish_next_item(runs, counts, path, preset)
    return before, read_version(spark, path)


def changed_windows(before: DatasetVersion, after: DatasetVersion, arrived: DataFrame) -> DataFrame:
    """Windows that differ between two versions of a next-item dataset: ``user_id, sample_type, end_idx,
    change, input_ids``, the items as they are now, or as they were if the window was removed.

    Only windows of the users in ``arrived`` are compared.  Both versions are joined run by run, so the
    items of a history are moved once and not with each of its windows.
    """
    key, length = [USER, "sample_type", "block"], int(after.max_len)
    checkpoint_dir(arrived.sparkSession)
    users = arrived.select(USER).distinct().checkpoint()

    def runs(version: DatasetVersion, name: str) -> DataFrame:
        return (version.runs.join(users, USER, "left_semi")
                .select(*key, F.struct("base", "items", "ends").alias(name)))

    def window(name: str) -> Column:
        """Items of the window that ends at ``_end``, or null if the version has no such window."""
        end, base = F.col("_end"), F.col(f"{name}.base")
        start = F.greatest(end - length, F.lit(0))
        return F.when(F.array_contains(f"{name}.ends", end), F.slice(
            f"{name}.items", (start - base + 1).cast("int"), (end - start).cast("int")))

    none = F.array().cast("array<bigint>")
    ends = F.array_union(F.coalesce("old.ends", none), F.coalesce("new.ends", none))
    windows = (runs(after, "new").join(runs(before, "old"), key, "full_outer")
               .select(USER, "sample_type", "old", "new", F.explode(ends).alias("_end"))
               .select(USER, "sample_type", F.col("_end").cast("int").alias("end_idx"),
                       window("old").alias("_was"), window("new").alias("_is")))
    change = (F.when(F.col("_was").isNull(), "added").when(F.col("_is").isNull(), "removed")
              .when(F.col("_was") != F.col("_is"), "changed"))
    return (windows.withColumn("change", change).where("change is not null")
            .select(USER, "sample_type", "end_idx", "change", F.coalesce("_is", "_was").alias("input_ids")))

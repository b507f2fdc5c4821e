"""Preprocessing jobs: ratings table to histories, windows, samples and item counts.

Each job takes a SparkSession and the folder holding the input tables, and returns a
DataFrame.  The chain is: usable interactions -> exact per-user positions (range
partitioned, checkpointed) -> bounded history blocks keyed by (user, block) -> windows
and samples generated block-locally -> item counts from closed-form window coverage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.operators import interactions as inter_ops
from seqforge.operators import samples as sample_ops
from seqforge.operators import vocabulary as vocab_ops
from seqforge.operators.histories import history_blocks
from seqforge.operators.histories import user_histories as histories_of
from seqforge.operators.interactions import ITEM, TS, USER
from seqforge.operators.windows import cut_windows, resolve_step, window_runs
from seqforge.plans.presets import CLOZE, NEXT_ITEM, ClozePreset, NextItemPreset
from seqforge.session import checkpoint_dir, read_table, results_dir
from seqforge.sources.datasets import (publish_version, read_text_lines, read_version, split_name,
                                       write_single_text_shard)

WINDOW_COLUMNS = [USER, "sample_type", "end_idx", "input_ids"]


def _interactions(spark: SparkSession, root: str, threshold: float | None = None) -> DataFrame:
    ratings = read_table(spark, root, "ratings")
    return inter_ops.select_interactions(inter_ops.filter_implicit_positives(ratings, threshold))


def interaction_blocks(spark: SparkSession, root: str, max_len: int, min_count: int = 5,
                       threshold: float | None = None) -> DataFrame:
    """History blocks of ``max_len`` items from the ``ratings`` table of ``root``."""
    return history_blocks(_interactions(spark, root, threshold), max_len, min_count)


def user_histories(spark: SparkSession, root: str) -> DataFrame:
    """One time-ordered item history per user with at least five interactions."""
    return histories_of(_interactions(spark, root)).select(USER, "items", F.col("n").cast("int"))


def implicit_user_histories(spark: SparkSession, root: str) -> DataFrame:
    """Histories of implicit positives only: ratings above 2.0, then at least five per user."""
    return histories_of(_interactions(spark, root, 2.0)).select(USER, "items",
                                                                F.col("n").cast("int"))


def filter_implicit_positives(spark: SparkSession, root: str) -> DataFrame:
    """Ratings strictly above the implicit-positive threshold 2.0, all columns unchanged."""
    return inter_ops.filter_implicit_positives(read_table(spark, root, "ratings"), 2.0)


def filter_min_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Interactions of users with at least five of them."""
    return inter_ops.filter_min_interactions(read_table(spark, root, "ratings"), 5)\
        .select(USER, ITEM, "rating", TS)


def _windows(spark, root, max_len=200, **kinds) -> DataFrame:
    return cut_windows(interaction_blocks(spark, root, max_len), max_len, **kinds)


def holdout_test_windows(spark: SparkSession, root: str) -> DataFrame:
    """Each kept user's test window: the last up to 200 items (sample type 2)."""
    return _windows(spark, root, validation=False).select(*WINDOW_COLUMNS)


def holdout_validation_windows(spark: SparkSession, root: str) -> DataFrame:
    """Each kept user's validation window, ending one item before the end (type 1)."""
    return _windows(spark, root, test=False).select(*WINDOW_COLUMNS)


def sliding_train_windows(spark: SparkSession, root: str) -> DataFrame:
    """Backward sliding train windows of at most 200 items, step 100 (type 0)."""
    step = resolve_step(CLOZE.max_len, CLOZE.proportion)
    return _windows(spark, root, test=False, validation=False, train_step=step)\
        .select(*WINDOW_COLUMNS)


def forward_prefix_windows(spark: SparkSession, root: str) -> DataFrame:
    """Start-anchored train windows ending at 1, 2, ..., n-2 items."""
    return (_windows(spark, root, test=False, validation=False, forward_step=1)
            .select(USER, "end_idx", "input_ids"))


def generate_examples(spark: SparkSession, root: str) -> DataFrame:
    """All test, validation and sliding train windows (step 100) of every kept user."""
    step = resolve_step(CLOZE.max_len, CLOZE.proportion)
    return _windows(spark, root, train_step=step).select(*WINDOW_COLUMNS)


def prepare_cloze_dataset_step_override(spark: SparkSession, root: str) -> DataFrame:
    """Cloze windows with an explicit train step of 10 instead of the proportion."""
    step = resolve_step(CLOZE.max_len, CLOZE.proportion, override=10)
    return _windows(spark, root, train_step=step).select(*WINDOW_COLUMNS)


def _train_windows(spark, root, preset: ClozePreset = CLOZE) -> DataFrame:
    step = resolve_step(preset.max_len, preset.proportion, preset.step_override)
    return _windows(spark, root, preset.max_len, test=False, validation=False, train_step=step)


def random_cloze_masks(spark: SparkSession, root: str) -> DataFrame:
    """Ten randomly masked copies of every sliding train window."""
    p = CLOZE
    return sample_ops.random_cloze_masks(_train_windows(spark, root), p.max_len, p.duplication,
                                         p.max_predictions, p.mask_ratio, p.seed)


def last_position_train_masks(spark: SparkSession, root: str) -> DataFrame:
    """The extra train copy of every sliding window, masking only its last item."""
    p = CLOZE
    return sample_ops.last_position_train_masks(_train_windows(spark, root), p.max_len,
                                                p.max_predictions, p.duplication)


def cloze_eval_samples(spark: SparkSession, root: str) -> DataFrame:
    """Validation and test cloze samples masking the final item, one mask slot."""
    return (sample_ops.cloze_eval_samples(_windows(spark, root, CLOZE.max_len), CLOZE.max_len)
            .drop("end_idx"))


def cloze_train_counts(blocks: DataFrame, preset: ClozePreset = CLOZE) -> DataFrame:
    step = resolve_step(preset.max_len, preset.proportion, preset.step_override)
    return vocab_ops.train_item_counts(blocks, preset.max_len, step, preset.duplication + 1)


def next_item_train_counts(blocks: DataFrame, preset: NextItemPreset = NEXT_ITEM) -> DataFrame:
    step = resolve_step(preset.max_len, preset.proportion, preset.step_override)
    return vocab_ops.train_item_counts(blocks, preset.max_len, step, 1, exclude_last=1)


def stored_next_item_counts(runs: DataFrame, preset: NextItemPreset = NEXT_ITEM) -> DataFrame:
    """What ``next_item_train_counts`` gave for the windows in ``runs``."""
    step = resolve_step(preset.max_len, preset.proportion, preset.step_override)
    return vocab_ops.stored_item_counts(runs, preset.max_len, step, exclude_last=1)


def count_train_items(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each item in the inputs of the prepared cloze train samples."""
    return cloze_train_counts(interaction_blocks(spark, root, CLOZE.max_len))


def count_next_item_train_items(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each item in the contexts of the prepared next-item train samples."""
    return next_item_train_counts(interaction_blocks(spark, root, NEXT_ITEM.max_len))


def build_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Cloze vocabulary from the train counts: [UNK]=0, items 1..N, [MASK]=N+1."""
    return vocab_ops.build_vocabulary(count_train_items(spark, root), with_mask=True)


def build_next_item_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Next-item vocabulary from the train context counts: [UNK]=0, items 1..N."""
    return vocab_ops.build_vocabulary(count_next_item_train_items(spark, root), with_mask=False)


def item_count_lines(counts: DataFrame) -> DataFrame:
    """``(id, count)`` text lines ordered by count descending, then id."""
    return (counts.orderBy(F.col("cnt").desc(), F.col(ITEM))
            .select(F.format_string("(%d, %d)", F.col(ITEM), F.col("cnt")).alias("value")))


def write_item_counts_file(counts: DataFrame, path: str) -> None:
    """Write item counts as exactly one text shard of ``(id, count)`` lines."""
    write_single_text_shard(item_count_lines(counts), path)


def write_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """Write the cloze train item counts as one text shard and read its lines back."""
    path = f"{results_dir(spark)}/write_item_counts/train_item_counts"
    write_item_counts_file(count_train_items(spark, root), path)
    return read_text_lines(spark, path)


def shuffle_order(df: DataFrame, seed: int, key: list[str], num_partitions: int | None = None):
    """Rows redistributed and sorted by a seeded hash of ``key``: a repeatable random
    permutation that depends neither on input order nor on partitioning."""
    from seqforge.functions.hashing import seeded_hash
    from seqforge.session import shuffle_partitions
    parts = num_partitions or shuffle_partitions(df.sparkSession)
    h = seeded_hash(seed, *[F.col(k) for k in key])
    return (df.withColumn("_shuffle", h).repartitionByRange(parts, "_shuffle", *key)
            .sortWithinPartitions("_shuffle", *key).drop("_shuffle"))


def scatter(df: DataFrame, seed: int, key: list[str], num_partitions: int | None = None) -> DataFrame:
    """Rows dealt to partitions at random, by a seeded hash of ``key``.  Unlike ``shuffle_order`` there
    is no sampling pass over the input, so an expensive input is computed once."""
    from seqforge.functions.hashing import seeded_hash
    from seqforge.session import shuffle_partitions
    parts = num_partitions or shuffle_partitions(df.sparkSession)
    return df.repartition(parts, seeded_hash(seed, *[F.col(k) for k in key]))


def scatter_order(df: DataFrame, seed: int, key: list[str], num_partitions: int | None = None,
                  dealt: bool = False) -> DataFrame:
    """Rows redistributed at random for writing, and sorted by ``split`` and a seeded hash of ``key``
    within each partition, the order in which a write by split keeps them.  Rows that are ``dealt``
    already stay in their partition."""
    from seqforge.functions.hashing import seeded_hash
    h = seeded_hash(seed, *[F.col(k) for k in key])
    return ((df if dealt else scatter(df, seed, key, num_partitions)).withColumn("_shuffle", h)
            .sortWithinPartitions("split", "_shuffle", *key).drop("_shuffle"))


CLOZE_SAMPLE_COLUMNS = [USER, "sample_type", "end_idx", "dup_idx", *sample_ops.CLOZE_COLUMNS]
NEXT_ITEM_SAMPLE_COLUMNS = [USER, "sample_type", "end_idx", "input_ids", "input_mask", "label"]


def prepare_cloze(interactions: DataFrame, out: str, preset: ClozePreset = CLOZE,
                  version: str = "v1") -> DataFrame:
    """Cloze pipeline: publishes ``out/version`` with train, val and test samples (train rows in a
    seeded random order), train item counts and the vocabulary.  Returns the samples read back.

    ``interactions`` has ``user_id, item_id, ts`` (see ``select_interactions``).
    """
    spark, path = interactions.sparkSession, f"{out.rstrip('/')}/{version}"
    checkpoint_dir(spark)
    # Both windows and counts are made from the blocks.
    blocks = history_blocks(interactions, preset.max_len, preset.min_count).checkpoint()
    step = resolve_step(preset.max_len, preset.proportion, preset.step_override)
    windows = cut_windows(blocks, preset.max_len, train_step=step).select(*WINDOW_COLUMNS)
    key = ["sample_type", USER, "end_idx"]
    masked = sample_ops.masked_windows(scatter(windows, preset.seed, key), preset.duplication,
                                       preset.max_predictions, preset.mask_ratio, preset.seed)
    # Both the counts file and the vocabulary are made from these few rows.
    counts = cloze_train_counts(blocks, preset).checkpoint()
    publish_version(scatter_order(masked.withColumn("split", split_name()), preset.seed, key, dealt=True),
                    counts, vocab_ops.build_vocabulary(counts, with_mask=True), path,
                    write_item_counts_file, preset.max_len, preset.max_predictions)
    return read_version(spark, path).samples.select(*CLOZE_SAMPLE_COLUMNS)


def prepare_next_item(interactions: DataFrame, out: str, preset: NextItemPreset = NEXT_ITEM,
                      version: str = "v1") -> DataFrame:
    """Next-item pipeline, published like ``prepare_cloze``; returns the samples read back."""
    spark, path = interactions.sparkSession, f"{out.rstrip('/')}/{version}"
    checkpoint_dir(spark)
    # Both windows and counts are made from the blocks.
    blocks = history_blocks(interactions, preset.max_len, preset.min_count).checkpoint()
    publish_next_item(next_item_runs(blocks, preset), next_item_train_counts(blocks, preset), path, preset)
    return read_version(spark, path).samples.select(*NEXT_ITEM_SAMPLE_COLUMNS)


def next_item_runs(blocks: DataFrame, preset: NextItemPreset = NEXT_ITEM) -> DataFrame:
    """Next-item windows as they are stored: runs that share their items, with their ``split``."""
    step = resolve_step(preset.max_len, preset.proportion, preset.step_override)
    return window_runs(blocks, preset.max_len, step).withColumn("split", split_name())


def publish_next_item(runs: DataFrame, counts: DataFrame, path: str, preset: NextItemPreset) -> None:
    """Publish a next-item version.  Its runs are dealt and written at random, and their samples are
    shuffled among those of some thousand runs when they are read."""
    # Both the counts file and the vocabulary are made from these few rows.
    checkpoint_dir(runs.sparkSession)
    counts = counts.checkpoint()
    publish_version(scatter_order(runs, preset.seed, ["sample_type", USER, "block"]), counts,
                    vocab_ops.build_vocabulary(counts, with_mask=False), path, write_item_counts_file,
                    preset.max_len)


def prepare_cloze_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Ratings to cloze train/val/test samples and item counts, with the cloze preset."""
    return prepare_cloze(_interactions(spark, root, CLOZE.rating_threshold),
                         f"{results_dir(spark)}/prepare_cloze_dataset")


def prepare_next_item_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Ratings to next-item train/val/test samples (every prefix) and item counts."""
    return prepare_next_item(_interactions(spark, root, NEXT_ITEM.rating_threshold),
                             f"{results_dir(spark)}/prepare_next_item_dataset")


def prepare_datasets_from_ingested_csv(spark: SparkSession, root: str) -> DataFrame:
    """Raw ratings CSV lines to a published cloze dataset: lines that do not parse go to the
    quarantine, the others through histories, windows and samples.  Returns the samples."""
    from seqforge.plans.storage import ingest_ratings
    out = f"{results_dir(spark)}/prepare_datasets_from_ingested_csv"
    ratings = ingest_ratings(read_table(spark, root, "rating_lines"), out)
    return prepare_cloze(inter_ops.select_interactions(ratings), out)


def load_prepared_next_item_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Publish a next-item dataset from ratings and load it from storage as model inputs, encoded
    with the vocabulary that the version carries."""
    path = f"{results_dir(spark)}/load_prepared_next_item_dataset"
    prepare_next_item(_interactions(spark, root), path)
    return next_item_inputs(spark, f"{path}/v1").select(*NEXT_ITEM_SAMPLE_COLUMNS)


def next_item_inputs(spark: SparkSession, path: str) -> DataFrame:
    """Samples of a published next-item version with items as indices of its own vocabulary."""
    version = read_version(spark, path)
    runs = vocab_ops.encode_ids(version.runs, version.vocabulary, ["items"])
    return sample_ops.next_item_samples_of_runs(runs, version.max_len)


def cloze_training_epochs(spark: SparkSession, root: str, epochs: int = 2) -> DataFrame:
    """Publish a cloze dataset from ratings and load its train samples for several epochs, encoded
    with the version's own vocabulary and masked anew in each."""
    path = f"{results_dir(spark)}/cloze_training_epochs"
    prepare_cloze(_interactions(spark, root), path)
    parts = [cloze_epoch(spark, f"{path}/v1", epoch) for epoch in range(1, epochs + 1)]
    return reduce(DataFrame.unionByName, parts)


def cloze_epoch(spark: SparkSession, path: str, epoch: int) -> DataFrame:
    """Train inputs of a published cloze version for one epoch."""
    from seqforge.plans.records import mask_cloze_records
    version = read_version(spark, path)
    key = [USER, "end_idx", "dup_idx"]
    masked = mask_cloze_records(version.samples.where("split = 'train'"), version.vocabulary, epoch, key)
    return masked.select(*key, F.lit(epoch).alias("epoch"), *sample_ops.CLOZE_COLUMNS)


def purchases(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Bought parts as interactions.  Part keys count from 0, which means padding, so ids are one
    higher; the order's date is the time."""
    known = (orders.where("o_custkey is not null and o_orderdate is not null")
             .select("o_orderkey", F.col("o_custkey").alias(USER), F.col("o_orderdate").alias(TS)))
    return (lineitem.where("l_partkey >= 0").join(known, F.col("l_orderkey") == F.col("o_orderkey"))
            .select(F.col(USER).cast("bigint"), (F.col("l_partkey") + 1).cast("bigint").alias(ITEM), TS))


def purchase_histories(spark: SparkSession, root: str) -> DataFrame:
    """Write each customer's purchase history and return every-prefix windows of them."""
    bought = purchases(read_table(spark, root, "orders"), read_table(spark, root, "lineitem"))
    (histories_of(bought).select(USER, "items", "n").write.mode("overwrite")
     .parquet(f"{results_dir(spark)}/purchase_histories/histories"))
    blocks = history_blocks(bought, NEXT_ITEM.max_len, NEXT_ITEM.min_count)
    return cut_windows(blocks, NEXT_ITEM.max_len, train_step=1).select(*WINDOW_COLUMNS)

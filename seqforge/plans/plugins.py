"""Jobs that run caller-supplied pieces through the shared paths: a caller's sample
builders and serializer, and a caller's model family."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.functions.arrays import ones_then_zeros, pad_ids
from seqforge.models.family import (ModelFamily, MeanItemVectorScorer, evaluate_family,
                                    vocabulary_vectors)
from seqforge.operators.samples import custom_samples
from seqforge.operators.windows import cut_windows, resolve_step
from seqforge.plans.preprocess import interaction_blocks
from seqforge.plans.records import count_lines_vocabulary, load_next_item_inputs
from seqforge.plans.storage import read_record_splits, write_record_dataset
from seqforge.session import checkpoint_dir, fresh_output_path, read_table, results_dir
from seqforge.sources.datasets import split_name

MAX_LEN = 200


def last_two_targets(train_windows: DataFrame) -> DataFrame:
    """A one-to-many train builder: each window gives a sample predicting its last item
    and, when it has at least three items, one predicting the item before it."""
    drops = F.explode(F.when(F.size("input_ids") >= 3, F.array(F.lit(0), F.lit(1)))
                      .otherwise(F.array(F.lit(0))))
    w = train_windows.select("user_id", "sample_type", "end_idx", "input_ids",
                             drops.alias("drop"))
    return _target_sample(w, F.col("drop"))


def final_target(eval_windows: DataFrame) -> DataFrame:
    """The evaluation builder: one sample predicting the window's last item."""
    return _target_sample(eval_windows.withColumn("drop", F.lit(0)), F.col("drop"))


def _target_sample(w: DataFrame, drop) -> DataFrame:
    m = F.size("input_ids") - drop
    context = F.slice("input_ids", 1, m - 1)
    return w.select("user_id", "sample_type", "end_idx", drop.cast("int").alias("drop"),
                    pad_ids(context, MAX_LEN).alias("input_ids"),
                    ones_then_zeros(m - 1, MAX_LEN).alias("input_mask"),
                    F.array(F.element_at("input_ids", m)).alias("label"))


def record_serializer(samples: DataFrame, path: str) -> DataFrame:
    """A caller serializer: record files per split, read back."""
    write_record_dataset(samples.withColumn("split", split_name()), path,
                         ["input_ids", "input_mask", "label"])
    return read_record_splits(spark=samples.sparkSession, path=path,
                              schema="input_ids array<bigint>, input_mask array<bigint>, "
                                     "label array<bigint>")


def build_custom_samples(windows: DataFrame, train_fn, eval_fn, serializer, path: str):
    """Run caller builders over tagged windows and hand the samples to a caller serializer."""
    return serializer(custom_samples(windows, train_fn, eval_fn), path)


def custom_sample_builder(spark: SparkSession, root: str) -> DataFrame:
    """Ratings to windows (L=200, step 100), then caller-supplied builders (two targets
    per train window, one per evaluation window) and a record-file serializer."""
    checkpoint_dir(spark)
    # Each builder reads the blocks anew.
    blocks = interaction_blocks(spark, root, MAX_LEN).checkpoint()
    windows = cut_windows(blocks, MAX_LEN, train_step=resolve_step(MAX_LEN, 0.5))
    return build_custom_samples(windows, last_two_targets, final_target, record_serializer,
                                fresh_output_path(spark, "custom_sample_builder"))


def custom_model_scoring(spark: SparkSession, root: str) -> DataFrame:
    """A caller's family (mean item vector of the context scored against the catalog)
    through the shared path: encoded next-item test inputs, scores, metrics and a
    predictions CSV with decoded tokens."""
    vocab = count_lines_vocabulary(spark, root, with_mask=False)
    family = ModelFamily("mean_item_vector", ["input_ids", "input_mask", "label"], "label",
                         MeanItemVectorScorer())
    params = vocabulary_vectors(vocab, read_table(spark, root, "item_vectors"))
    samples = load_next_item_inputs(spark, root).where(F.col("split") == "test")
    return evaluate_family(family, params, samples, vocab,
                           f"{results_dir(spark)}/custom_model_scoring/predictions")

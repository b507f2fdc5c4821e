"""Jobs that score with published model weights, without a fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.functions.arrays import ones_then_zeros, pad_ids
from seqforge.models import fitting, published
from seqforge.models.family import evaluate_family, next_item_family
from seqforge.operators import vocabulary as vocab_ops
from seqforge.operators.catalog import TASKS_PER_CORE
from seqforge.operators.embeddings import embed_positions
from seqforge.operators.histories import history_tails
from seqforge.operators.interactions import USER, select_interactions
from seqforge.operators.records import next_item_failure
from seqforge.plans.models import CLOZE_COLUMNS, NEXT_ITEM_COLUMNS
from seqforge.session import fresh_output_path, read_table

MAX_LEN = 200


def masked_next_place(contexts: DataFrame, key: str, mask_index: int, label: str | None = None,
                      max_len: int = MAX_LEN) -> DataFrame:
    """Transformer inputs that ask for the item after each context.

    ``contexts`` has ``items``, at most ``max_len - 1`` vocabulary indices; [MASK] follows them.
    """
    m = F.size("items")
    return contexts.select(
        key, pad_ids(F.concat("items", F.array(F.lit(mask_index).cast("bigint"))), max_len).alias("input_ids"),
        ones_then_zeros(m + 1, max_len).alias("input_mask"),
        F.array(m.cast("bigint")).alias("masked_lm_positions"),
        F.array((F.col(label) if label else F.lit(0)).cast("bigint")).alias("masked_lm_ids"),
        F.array(F.lit(1.0).cast("float")).alias("masked_lm_weights"))


def recommend_next_items(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` likeliest next items of every user, from the latest part of the history and the
    published transformer."""
    weights = read_table(spark, root, "model_weights")
    model, params = published.published_transformer(weights)
    vocab = published.published_vocabulary(weights, "cloze")
    # Histories are small before they are scored, so Spark would leave them in few partitions.
    tails = history_tails(select_interactions(read_table(spark, root, "ratings")), MAX_LEN - 1).repartition(
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    inputs = masked_next_place(vocab_ops.encode_ids(tails, vocab, ["items"]), USER, model.vocab_size - 1)
    scores = fitting.score_slots(model, params, inputs, CLOZE_COLUMNS, k, key=USER)
    return (vocab_ops.decode_indices(scores.select("sample_id", "top_k"), vocab, {"top_k": "top_items"})
            .select(F.col("sample_id").alias(USER), "top_items"))


def _test_records(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed next-item records of the test split, with a scalar label."""
    return (read_table(spark, root, "next_item_records")
            .where((F.col("split") == "test") & next_item_failure(MAX_LEN).isNull())
            .withColumn("label", F.element_at("label", 1)))


def evaluate_published_model(spark: SparkSession, root: str) -> DataFrame:
    """Test loss, Recall@10 and MAP@10 of the published recurrent model; its top-10 predictions are
    written as CSV with decoded items."""
    weights = read_table(spark, root, "model_weights")
    model, params = published.published_gru(weights)
    vocab = published.published_vocabulary(weights, "next_item")
    records = _test_records(spark, root).select("sample_id", *NEXT_ITEM_COLUMNS)
    inputs = vocab_ops.encode_ids(records, vocab, ["input_ids", "label"])
    return evaluate_family(next_item_family(model), params, inputs, vocab,
                           fresh_output_path(spark, "evaluate_published_model"))


def compare_published_models(spark: SparkSession, root: str) -> DataFrame:
    """The rank that each published model gives to the true next item of every test record."""
    weights = read_table(spark, root, "model_weights")
    ones = F.aggregate("input_mask", F.lit(0).cast("bigint"), lambda total, x: total + x).cast("int")
    size = F.least(ones, F.lit(MAX_LEN - 1))
    contexts = _test_records(spark, root).select(
        "sample_id", "label", F.slice("input_ids", ones - size + 1, size).alias("items"))

    def ranks(name: str, model, params, columns, inputs) -> DataFrame:
        vocab = published.published_vocabulary(weights, name)
        encoded = inputs(vocab_ops.encode_ids(contexts, vocab, ["items", "label"]))
        return fitting.score_slots(model, params, encoded, columns, 1).select(
            "sample_id", F.col("rank").alias(f"{name}_rank"))

    gru, transformer = published.published_gru(weights), published.published_transformer(weights)
    next_item = ranks("next_item", *gru, NEXT_ITEM_COLUMNS, lambda df: df.select(
        "sample_id", pad_ids(F.col("items"), MAX_LEN).alias("input_ids"),
        ones_then_zeros(F.size("items"), MAX_LEN).alias("input_mask"), "label"))
    cloze = ranks("cloze", *transformer, CLOZE_COLUMNS, lambda df: masked_next_place(
        df, "sample_id", transformer[0].vocab_size - 1, "label"))
    return next_item.join(cloze, "sample_id")


def embed_cloze_inputs(spark: SparkSession, root: str) -> DataFrame:
    """What the published transformer reads at every filled position of stored cloze inputs."""
    weights = read_table(spark, root, "model_weights").where("model = 'cloze'")
    items = weights.where("name = 'embedding'").select(
        "token", F.col("row_no").alias("idx"), F.col("weights").alias("vector"))
    places = weights.where("name = 'position'").select(F.col("row_no").alias("pos"),
                                                       F.col("weights").alias("vector"))
    return embed_positions(read_table(spark, root, "cloze_records"), items, places)

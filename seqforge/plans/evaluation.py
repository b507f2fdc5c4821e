"""Evaluation and export jobs: top-k, metrics, losses, catalog scoring, predictions CSV,
training history and saved weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqforge.operators import catalog as cat
from seqforge.operators import metrics as met
from seqforge.operators import vocabulary as vocab_ops
from seqforge.operators.histories import positioned_interactions
from seqforge.operators.interactions import select_interactions
from seqforge.operators.ranking import top_k_indices, with_log_softmax
from seqforge.plans.records import count_lines_vocabulary
from seqforge.session import read_table, results_dir

HISTORY_METRICS = ["loss", "recall_at_10", "masked_map_at_10", "val_loss", "val_recall_at_10",
                   "val_masked_map_at_10"]


def _slots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "slot_logits")


def top_k_items(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-scoring vocabulary indices of every slot, best first."""
    return _slots(spark, root).select("slot_id", top_k_indices(F.col("logits"), 10).alias("top_k"))


def recall_at_k(spark: SparkSession, root: str) -> DataFrame:
    """Weighted Recall@5 of scored slots."""
    return met.recall_at_k(_slots(spark, root), 5)


def map_at_k(spark: SparkSession, root: str) -> DataFrame:
    """Weighted MAP@20 of scored slots."""
    return met.map_at_k(_slots(spark, root), 20)


def cross_entropy_loss(spark: SparkSession, root: str) -> DataFrame:
    """Weighted softmax cross-entropy per slot and per unit of weight."""
    return met.cross_entropy(_slots(spark, root))


def log_softmax_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probabilities of every slot over the whole vocabulary."""
    return with_log_softmax(_slots(spark, root).select("slot_id", "logits")).select(
        "slot_id", "log_probs")


def decoded_predictions(slots: DataFrame, vocab: DataFrame, k: int = 10) -> DataFrame:
    """``slot_id, label_token, top_tokens`` with indices decoded by ``vocab``."""
    top = slots.select("slot_id", "label", top_k_indices(F.col("logits"), k).alias("_top"))
    return vocab_ops.decode_indices(top, vocab, {"label": "label_token", "_top": "top_tokens"})\
        .select("slot_id", "label_token", "top_tokens")


def decode_items(spark: SparkSession, root: str) -> DataFrame:
    """Scored slots' labels and top-10 indices as item tokens."""
    vocab = count_lines_vocabulary(spark, root, with_mask=False)
    return decoded_predictions(_slots(spark, root), vocab)


def prediction_table(decoded: DataFrame, k: int = 10, label: str = "label_token",
                     top: str = "top_tokens") -> DataFrame:
    """Columns ``label, output_0 .. output_{k-1}`` as strings."""
    return decoded.select(F.col(label).cast("string").alias("label"),
                          *[F.get(F.col(top), i).cast("string").alias(f"output_{i}")
                            for i in range(k)])


def write_predictions_csv(table: DataFrame, path: str) -> DataFrame:
    """Write a predictions table as CSV with a header line and read it back as strings."""
    table.write.mode("overwrite").option("header", True).csv(path)
    spark = table.sparkSession
    schema = ", ".join(f"{c} string" for c in table.columns)
    return spark.read.option("header", True).schema(schema).csv(path)


def write_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Top-10 predictions of every slot as a CSV of decoded item tokens, read back."""
    vocab = count_lines_vocabulary(spark, root, with_mask=False)
    table = prediction_table(decoded_predictions(_slots(spark, root), vocab))
    return write_predictions_csv(table, f"{results_dir(spark)}/write_predictions/predictions")


def evaluate_and_export(spark: SparkSession, root: str) -> DataFrame:
    """Test loss, Recall@10 and MAP@10 of scored slots, plus a top-10 predictions CSV."""
    slots = _slots(spark, root)
    vocab = count_lines_vocabulary(spark, root, with_mask=False)
    write_predictions_csv(prediction_table(decoded_predictions(slots, vocab)),
                          f"{results_dir(spark)}/evaluate_and_export/predictions")
    return met.evaluate_slots(slots, 10)


def _states(spark, root):
    return read_table(spark, root, "slot_states"), read_table(spark, root, "item_vectors")


def score_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Dot product plus bias of every context vector with every catalog item."""
    states, vectors = _states(spark, root)
    return cat.score_catalog(states, vectors)


def catalog_top_k(spark: SparkSession, root: str) -> DataFrame:
    """The ten best catalog items of every context vector."""
    states, vectors = _states(spark, root)
    return cat.catalog_top_k(states, vectors, 10).select("state_id", "top_items")


def similar_items(spark: SparkSession, root: str) -> DataFrame:
    """The ten most similar items of every catalog item, for "more like this" lists."""
    return cat.similar_items(read_table(spark, root, "item_vectors"), 10)


def next_item_catalog_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Weighted Recall@10 and MAP@10 of the true next item over the full catalog."""
    states, vectors = _states(spark, root)
    top = cat.catalog_top_k(states, vectors, 10)
    ranked = (top.join(states.select("state_id", "item_id", "weight"), "state_id")
              .withColumn("rank", F.array_position("top_items", F.col("item_id")).cast("int")))
    return met.rank_metrics(ranked, 10)


def export_catalog_predictions(spark: SparkSession, root: str) -> DataFrame:
    """CSV of the true next item and the ten best catalog items of every context."""
    states, vectors = _states(spark, root)
    top = cat.catalog_top_k(states, vectors, 10)
    table = prediction_table(top.join(states.select("state_id", "item_id"), "state_id"),
                             label="item_id", top="top_items")
    return write_predictions_csv(table, f"{results_dir(spark)}/export_catalog_predictions/csv")


def popularity_baseline(interactions: DataFrame, k: int = 10, min_count: int = 5) -> DataFrame:
    """Recall and mean reciprocal rank of recommending the same ``k`` most popular items to everyone.

    ``interactions`` has ``user_id, item_id, ts``.  The last item of each history is the test target, the
    one before it the validation target, and the others decide what is popular.  Users with fewer than
    ``min_count`` interactions are left out; without any user left, all figures are 0.
    """
    placed = positioned_interactions(interactions, with_length=True).where(F.col("n") >= min_count)
    popular = (placed.where("pos < n - 2").groupBy("item_id").agg(F.count(F.lit(1)).alias("_views"))
               .orderBy(F.desc("_views"), "item_id").limit(k))
    ranks = popular.select("item_id", F.row_number().over(
        Window.orderBy(F.desc("_views"), "item_id")).alias("rank"))
    hits = (placed.where("pos >= n - 2")
            .select("item_id", F.when(F.expr("pos = n - 1"), "test").otherwise("val").alias("split"))
            .join(F.broadcast(ranks), "item_id", "left").groupBy("split")
            .agg(F.count(F.lit(1)).alias("users"), F.count("rank").alias("_found"),
                 F.sum(1 / F.col("rank")).alias("_gain")))
    splits = interactions.sparkSession.createDataFrame([("val",), ("test",)], "split string")

    def share(total):
        return F.coalesce(F.col(total) / F.col("users"), F.lit(0.0))

    return splits.join(hits, "split", "left").select(
        "split", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        share("_found").alias(f"recall_at_{k}"), share("_gain").alias(f"masked_map_at_{k}"))


def evaluate_popularity_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Recall@10 and MAP@10 of the ten most popular items: the bar that a fitted model must clear."""
    return popularity_baseline(select_interactions(read_table(spark, root, "ratings")))


def latest_metrics(history: DataFrame) -> DataFrame:
    """Per run, epoch and metric, the value logged last (restarts win, copies collapse)."""
    return (history.groupBy("run_id", "epoch", "metric")
            .agg(F.max_by("value", "logged_at").alias("value")))


def history_table(history: DataFrame) -> DataFrame:
    """One row per run and epoch with a column per known metric."""
    latest = latest_metrics(history.where(F.col("metric").isin(HISTORY_METRICS)))
    wide = latest.groupBy("run_id", "epoch").pivot("metric", HISTORY_METRICS).agg(F.first("value"))
    return wide.select("run_id", F.col("epoch").cast("int"), *[F.col(m).cast("double")
                                                               for m in HISTORY_METRICS])


def write_history(spark: SparkSession, root: str) -> DataFrame:
    """Per-epoch training and validation metrics persisted as a table, replacing any old one."""
    path = f"{results_dir(spark)}/write_history/history"
    history_table(read_table(spark, root, "train_history")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def best_epochs(history: DataFrame, metric: str = "val_recall_at_10",
                patience: int = 2) -> DataFrame:
    """Early stopping on ``metric`` (higher is better) with ``patience``.

    Returns ``run_id, best_epoch, best_value, stopped_epoch``.  An epoch improves when its
    value is strictly above the best so far; null and NaN never improve.  Evaluation stops
    at the epoch completing ``patience`` consecutive epochs without improvement.
    """
    vals = (latest_metrics(history.where(F.col("metric") == metric))
            .select("run_id", "epoch",
                    F.when(F.isnan("value"), None).otherwise(F.col("value")).alias("v")))
    order = Window.partitionBy("run_id").orderBy("epoch")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    prev_best = F.max("v").over(before)
    improved = F.col("v").isNotNull() & (prev_best.isNull() | (F.col("v") > prev_best))
    steps = vals.withColumn("_imp", improved.cast("int"))
    steps = steps.withColumn("_grp", F.sum("_imp").over(upto))
    grp_order = Window.partitionBy("run_id", "_grp").orderBy("epoch")
    steps = steps.withColumn("_wait", F.row_number().over(grp_order) - F.when(F.col("_grp") > 0, 1)
                             .otherwise(0))
    stops = (steps.groupBy("run_id")
             .agg(F.min(F.when(F.col("_wait") >= patience, F.col("epoch"))).alias("_stop"),
                  F.max("epoch").alias("_last")))
    stops = stops.select("run_id", F.coalesce("_stop", "_last").alias("stopped_epoch"))
    kept = steps.join(stops, "run_id").where(F.col("epoch") <= F.col("stopped_epoch"))
    best = (kept.where(F.col("_imp") == 1).groupBy("run_id")
            .agg(F.max_by("epoch", "v").alias("best_epoch"), F.max("v").alias("best_value")))
    return (stops.join(best, "run_id", "left")
            .select("run_id", F.col("best_epoch").cast("int"), "best_value",
                    F.col("stopped_epoch").cast("int")))


def select_best_epoch(spark: SparkSession, root: str) -> DataFrame:
    """Each run's best epoch by validation Recall@10 under early stopping, patience 2."""
    return best_epochs(read_table(spark, root, "train_history"))


def save_load_model(spark: SparkSession, root: str) -> DataFrame:
    """Publish item weights to the results folder, replacing an earlier save, and reload."""
    from seqforge.models.store import load_weights, save_weights
    path = f"{results_dir(spark)}/save_load_model/model"
    save_weights(read_table(spark, root, "item_vectors"), path,
                 params={"kind": "item_output_layer"})
    return load_weights(spark, path)

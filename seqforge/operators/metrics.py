"""Weighted ranking metrics and cross-entropy as one-pass aggregates.

Each metric is a pair of sums (weighted hits and total weight), so every aggregate is
partial on the map side and merges in a single tiny final stage.

* Recall@k: ``sum(w * hit) / sum(w)``; 0 when the total weight is 0.
* MAP@k: ``sum(w / rank) / sum(w)`` with a miss adding 0 (weighted MRR@k with one label).
* Cross-entropy: ``sum(w * (log_norm - label_logit))`` divided by the number of slots,
  zero-weight slots included, or by the total weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqforge.operators.ranking import label_logit, label_rank, log_norm, slot_weight, top_k_indices


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def recall_sum(rank: Column, w: Column) -> Column:
    return F.sum(F.when(rank > 0, w).otherwise(F.lit(0.0)))


def reciprocal_rank_sum(rank: Column, w: Column) -> Column:
    return F.sum(F.when(rank > 0, w / rank).otherwise(F.lit(0.0)))


def ranked_slots(slots: DataFrame, k: int, logits: str = "logits", label: str = "label",
                 weight: str = "weight") -> DataFrame:
    """Slots with ``_w`` (weight, null as 1) and ``_rank`` (label's place in the top k)."""
    return slots.select("*", slot_weight(weight).alias("_w"),
                        label_rank(top_k_indices(F.col(logits), k), F.col(label)).alias("_rank"))


def recall_at_k(slots: DataFrame, k: int) -> DataFrame:
    r = ranked_slots(slots, k)
    return r.agg(_ratio(recall_sum(F.col("_rank"), F.col("_w")), F.sum("_w"))
                 .alias(f"recall_at_{k}"))


def map_at_k(slots: DataFrame, k: int) -> DataFrame:
    r = ranked_slots(slots, k)
    return r.agg(_ratio(reciprocal_rank_sum(F.col("_rank"), F.col("_w")), F.sum("_w"))
                 .alias(f"masked_map_at_{k}"))


def _ce_term(logits: str = "logits", label: str = "label") -> Column:
    return F.col("_w") * (log_norm(F.col(logits)) - label_logit(F.col(logits), F.col(label)))


def cross_entropy(slots: DataFrame) -> DataFrame:
    """``loss_per_slot`` and ``loss_per_weight`` (null when the total weight is 0)."""
    r = slots.select("*", slot_weight().alias("_w"))
    term = _ce_term()
    return r.agg((F.sum(term) / F.count(F.lit(1))).alias("loss_per_slot"),
                 F.try_divide(F.sum(term), F.sum("_w")).alias("loss_per_weight"))


def evaluate_slots(slots: DataFrame, k: int = 10) -> DataFrame:
    """Loss, Recall@k and MAP@k of scored slots in one pass."""
    r = ranked_slots(slots, k)
    rank, w = F.col("_rank"), F.col("_w")
    return r.agg((F.sum(_ce_term()) / F.count(F.lit(1))).alias("loss"),
                 _ratio(recall_sum(rank, w), F.sum(w)).alias(f"recall_at_{k}"),
                 _ratio(reciprocal_rank_sum(rank, w), F.sum(w)).alias(f"masked_map_at_{k}"))


def rank_metrics(ranked: DataFrame, k: int, rank: str = "rank", weight: str = "weight") -> DataFrame:
    """Recall@k and MAP@k of rows that already carry a label rank (0 for a miss)."""
    w = slot_weight(weight)
    rk = F.col(rank)
    return ranked.agg(_ratio(recall_sum(rk, w), F.sum(w)).alias(f"recall_at_{k}"),
                      _ratio(reciprocal_rank_sum(rk, w), F.sum(w)).alias(f"masked_map_at_{k}"))

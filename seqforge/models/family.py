"""Model families: what a model reads, which special tokens its vocabulary carries, which
column holds its labels, and how it scores.  Every family goes through the same load,
score, evaluate and export path, so a caller's own model plugs in by describing itself
with a ``ModelFamily``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqforge.models import fitting


@dataclass
class ModelFamily:
    """``scorer.slot_logits(params, batch)`` returns ``(logits, labels, weights, row)``
    for a dict of NumPy feature arrays; ``special_tokens`` follow the items in the
    vocabulary; ``label_column`` names the column the labels are read from."""

    name: str
    feature_columns: list[str]
    label_column: str
    scorer: object
    special_tokens: list[str] = field(default_factory=list)


def cloze_family(model) -> ModelFamily:
    return ModelFamily("cloze", ["input_ids", "input_mask", "masked_lm_positions",
                                 "masked_lm_ids", "masked_lm_weights"], "masked_lm_ids", model,
                       ["[MASK]"])


def next_item_family(model) -> ModelFamily:
    return ModelFamily("next_item", ["input_ids", "input_mask", "label"], "label", model)


def evaluate_family(family: ModelFamily, params: dict, samples: DataFrame, vocab: DataFrame,
                    predictions_path: str, k: int = 10) -> DataFrame:
    """Score ``samples`` once (persisted), write decoded top-k predictions as CSV with a
    header, and return ``loss, recall_at_k, masked_map_at_k``."""
    from seqforge.operators.vocabulary import decode_indices
    from seqforge.plans.evaluation import prediction_table, write_predictions_csv
    scores = fitting.score_slots(family.scorer, params, samples, family.feature_columns, k)
    scores = scores.persist()
    decoded = decode_indices(scores.where(F.col("weight") > 0), vocab,
                             {"label": "label_token", "top_k": "top_tokens"})
    write_predictions_csv(prediction_table(decoded, k), predictions_path)
    metrics = fitting.score_metrics(scores, k)
    out = [tuple(r) for r in metrics.collect()]
    scores.unpersist()
    return samples.sparkSession.createDataFrame(out, metrics.schema)


class MeanItemVectorScorer:
    """A caller-style scorer: the context is the mean item vector of the filled positions,
    scored against every vocabulary index by dot product plus bias."""

    def __init__(self, context: str = "input_ids", mask: str = "input_mask",
                 label: str = "label"):
        self.context, self.mask, self.label = context, mask, label

    def slot_logits(self, params, batch):
        vectors, bias = params["vectors"], params["bias"]
        ids, mask = batch[self.context], batch[self.mask].astype(np.float64)
        summed = np.einsum("bt,bth->bh", mask, vectors[ids])
        ctx = summed / np.maximum(mask.sum(axis=1, keepdims=True), 1.0)
        logits = ctx @ vectors.T + bias
        n = logits.shape[0]
        return logits, np.asarray(batch[self.label]), np.ones(n), np.arange(n)


def vocabulary_vectors(vocab: DataFrame, vectors: DataFrame, max_rows: int = 5_000_000) -> dict:
    """Item vectors and biases aligned to vocabulary indices (zeros for tokens without a
    vector).  The vocabulary's size is checked before it is brought to the driver."""
    n = int(vocab.agg(F.max("idx")).first()[0]) + 1
    if n > max_rows:
        raise OverflowError(f"vocabulary of {n} entries exceeds {max_rows}")
    rows = (vocab.where(F.col("token").rlike("^[0-9]+$"))
            .join(vectors.withColumn("token", F.col("item_id").cast("string")), "token")
            .select("idx", "embedding", F.coalesce("bias", F.lit(0.0)).alias("bias"))
            .toArrow())
    idx = rows.column("idx").to_numpy()
    emb = rows.column("embedding").combine_chunks()
    dim = len(emb[0]) if len(emb) else 1
    mat = np.zeros((n, dim))
    mat[idx] = emb.flatten().to_numpy(zero_copy_only=False).reshape(len(idx), dim)
    bias = np.zeros(n)
    bias[idx] = rows.column("bias").to_numpy()
    return {"vectors": mat, "bias": bias}

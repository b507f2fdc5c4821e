"""Ranking and scoring over per-slot logit arrays, all as JVM-side array expressions.

A scored slot carries ``label`` (a vocabulary index), ``weight`` and ``logits`` over the
whole vocabulary.  Top-k sorts ``(-logit, index)`` structs, so equal logits rank the
lower index first.  Ranking covers the full vocabulary, special tokens included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def top_k_indices(logits: Column, k: int) -> Column:
    """The ``k`` 0-based indices with the highest logits, best first, lower index on ties."""
    keyed = F.transform(logits, lambda x, i: F.struct((-x.cast("double")).alias("s"),
                                                      i.cast("long").alias("i")))
    return F.transform(F.slice(F.array_sort(keyed), 1, int(k)), lambda t: t["i"])


def label_rank(top: Column, label: Column) -> Column:
    """1-based place of ``label`` in ``top``, or 0 for a miss."""
    return F.array_position(top, label).cast("int")


def log_norm(logits: Column) -> Column:
    """``ln(sum_j exp(logit_j))`` in one stable pass, in double precision.

    The fold carries the running maximum and the sum of ``exp(x - max)``, rescaling the
    sum when the maximum grows, so no expression outside the lambda is re-evaluated per
    element.  An empty array gives null.
    """
    init = F.struct(F.lit(None).cast("double").alias("m"), F.lit(0.0).cast("double").alias("s"))

    def step(acc, x):
        v = x.cast("double")
        m = F.greatest(acc["m"], v)
        s = F.when(acc["m"].isNull(), F.lit(1.0)).otherwise(
            acc["s"] * F.exp(acc["m"] - m) + F.exp(v - m))
        return F.struct(m.alias("m"), s.alias("s"))

    return F.aggregate(logits, init, step, lambda acc: acc["m"] + F.log(acc["s"]))


def log_softmax(logits: Column) -> Column:
    """Log-probabilities over the whole vocabulary, same length and order as ``logits``.

    The normaliser is computed once per row and repeated into an array that is zipped
    with the logits, so no per-row expression sits inside the element lambda (where it
    would be re-evaluated for every element).
    """
    norm = F.array_repeat(log_norm(logits), F.size(logits))
    return F.zip_with(logits, norm, lambda x, n: x.cast("double") - n)


def with_log_softmax(df, logits: str = "logits", out: str = "log_probs"):
    """``df`` plus ``out``, the log-softmax of ``logits``."""
    return df.withColumn(out, log_softmax(F.col(logits)))


def label_logit(logits: Column, label: Column) -> Column:
    return F.try_element_at(logits, (label + 1).cast("int")).cast("double")


def slot_weight(weight: str = "weight") -> Column:
    """A null weight counts as 1."""
    return F.coalesce(F.col(weight).cast("double"), F.lit(1.0))

"""Split sizes, seeded shuffling and batching of samples.

Batches are assigned from a global ordinal over a seeded hash order, computed by the
distributed ordinal of ``positions`` (range partitioning plus per-partition offsets), so
no step funnels the samples through a single partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqforge.functions.hashing import seeded_hash
from seqforge.operators.positions import ordinal_within


def split_sizes(samples: DataFrame, batch_size: int, split: str = "split") -> DataFrame:
    """``split, rows, batches``: rows per split value and full batches (``rows div B``)."""
    return (samples.groupBy(split).agg(F.count(F.lit(1)).alias("rows"))
            .select(split, "rows", F.expr(f"rows div {int(batch_size)}").alias("batches")))


def assign_batches(samples: DataFrame, key: list[str], batch_size: int, seed: int,
                   drop_remainder: bool = True) -> DataFrame:
    """Number samples in a seeded random order and cut them into batches.

    Adds ``batch_id = ordinal div batch_size``.  With ``drop_remainder`` only the first
    ``rows div batch_size`` batches are kept, so every batch is full.
    """
    h = seeded_hash(seed, *[F.col(k) for k in key])
    ranked = ordinal_within(samples.withColumn("_h", h), order=["_h", *key], group=None,
                            name="_ord")
    batched = ranked.withColumn("batch_id", F.expr(f"_ord div {int(batch_size)}"))
    if drop_remainder:
        total = samples.count()
        batched = batched.where(F.col("batch_id") < total // int(batch_size))
    return batched.drop("_h", "_ord")

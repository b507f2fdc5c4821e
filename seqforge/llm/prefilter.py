"""A filter of fixed size that spares most rows the way through a shuffle.

Before a join that keeps few rows, the keys to keep are marked in a bitmap, which every task tests
before it sends a row.  The bitmap has the same size whatever the data hold, so its broadcast is
bounded.  The more keys it has, the more other rows pass; none that belongs is lost, and the join that
follows stays exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of 4 KB in the bitmap: 16 MB at most.
BLOCKS = 4096
_BITS = 8 * 4096


def _slot(key: list[str | Column]) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(BLOCKS * _BITS))


def with_hits(rows: DataFrame, key: list[str], keys: DataFrame) -> DataFrame:
    """``rows`` with ``_hit``: false if the ``key`` columns are surely not in ``keys``."""
    bitmap = (keys.select(_slot(key).alias("slot"))
              .groupBy(F.floor(F.col("slot") / _BITS).alias("_block"))
              .agg(F.bitmap_construct_agg(F.col("slot") % _BITS).alias("_bits")))
    slotted = rows.withColumn("_slot", _slot(key)).withColumn(
        "_block", F.floor(F.col("_slot") / _BITS)).join(F.broadcast(bitmap), "_block", "left")
    byte = F.conv(F.hex(F.substring("_bits", (F.col("_slot") % _BITS / 8).cast("int") + 1, F.lit(1))),
                  16, 10).cast("int")
    return (slotted.withColumn("_byte", byte)
            .withColumn("_hit", F.expr("coalesce(shiftright(_byte, cast(_slot % 8 as int)) & 1 = 1, false)"))
            .select(*rows.columns, "_hit"))


def likely_in(rows: DataFrame, key: list[str], keys: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` columns are not in ``keys``."""
    return with_hits(rows, key, keys).where("_hit").drop("_hit")


def without(rows: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` is not in the only column of ``dropped``.

    Most rows that stay are known by the bitmap and stay where they are; only the others are joined.
    """
    keys = dropped.toDF(key)
    marked = with_hits(rows, [key], keys)
    doubtful = marked.where("_hit").drop("_hit")
    return marked.where("not _hit").drop("_hit").unionAll(
        doubtful.join(keys.toDF("_dropped"), F.col(key) == F.col("_dropped"), "left_anti"))

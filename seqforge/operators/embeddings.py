"""Item vectors, and the vectors of their places, for sequence positions.

The catalog of item vectors is joined to exploded positions.  Whether it is broadcast is left to
Spark, which measures its bytes at run time; in a shuffle join, adaptive execution splits the
partitions of very popular items.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filled_positions(records: DataFrame, key: str = "sample_id", ids: str = "input_ids",
                     mask: str = "input_mask") -> DataFrame:
    """``key, pos, item_id`` of the positions inside ``ids`` where the mask holds 1."""
    return (records.select(key, ids, F.posexplode(mask).alias("pos", "_m"))
            .where((F.col("_m") == 1) & (F.col("pos") < F.size(ids)))
            .select(key, F.col("pos").cast("int").alias("pos"),
                    F.element_at(ids, F.col("pos") + 1).alias("item_id")))


def attach_item_vectors(records: DataFrame, vectors: DataFrame, key: str = "sample_id",
                        ids: str = "input_ids", mask: str = "input_mask") -> DataFrame:
    """One row per filled position: ``key, pos, item_id, embedding``.

    The embedding is null for id 0 and ids outside the catalog.
    """
    return (filled_positions(records, key, ids, mask)
            .join(vectors.select("item_id", "embedding"), "item_id", "left")
            .select(key, "pos", "item_id", "embedding"))


def embed_positions(records: DataFrame, items: DataFrame, places: DataFrame,
                    key: str = "sample_id") -> DataFrame:
    """``key, pos, embedding``: what a transformer reads at each filled position.

    That is the item's vector times the square root of its width, plus the vector of the place.
    ``items`` has ``token, idx, vector`` and ``places`` has ``pos, vector``.  Ids without a token take
    the vector of index 0, and positions without a place vector are left out.
    """
    unknown = items.where("idx = 0").select("vector").first()["vector"]
    known = (items.where("token rlike '^[1-9][0-9]*$'")
             .select(F.expr("try_cast(token as bigint)").alias("item_id"), F.col("vector").alias("_item")))
    scale = math.sqrt(len(unknown))
    return (filled_positions(records, key).join(known, "item_id", "left")
            .join(places.select("pos", F.col("vector").alias("_place")), "pos")
            .select(key, "pos", F.zip_with(
                F.coalesce("_item", F.lit(unknown).cast("array<float>")), "_place",
                lambda x, y: (x.cast("double") * scale + y).cast("float")).alias("embedding")))

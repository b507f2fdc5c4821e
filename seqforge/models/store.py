"""Model weights as tables: publish (overwriting) and reload.

Weights are rows (one per item, layer row or parameter block) stored as Parquet, which
keeps float bit patterns and nulls exactly; hyper-parameters go beside them as one JSON
line.  Publishing replaces the previous save at the same path.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def save_weights(weights: DataFrame, path: str, params: dict | None = None) -> None:
    spark = weights.sparkSession
    weights.write.mode("overwrite").parquet(f"{path}/weights")
    meta = spark.createDataFrame([(json.dumps(params or {}, sort_keys=True),)], "params string")
    meta.coalesce(1).write.mode("overwrite").text(f"{path}/params")


def load_weights(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/weights")


def load_params(spark: SparkSession, path: str) -> dict:
    row = spark.read.text(f"{path}/params").first()
    return json.loads(row["value"]) if row else {}

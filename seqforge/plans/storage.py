"""Ingest and storage jobs: raw ratings CSV lines, record files and dataset versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.session import fresh_output_path, read_table, results_dir
from seqforge.sources import record_files
from seqforge.sources.datasets import list_children, read_split_folder, write_split_folders
from seqforge.sources.ratings_csv import ingest_rating_lines, read_rating_files

CLOZE_RECORD_SCHEMA = ("input_ids array<bigint>, input_mask array<bigint>, "
                       "masked_lm_positions array<bigint>, masked_lm_ids array<bigint>, "
                       "masked_lm_weights array<float>")
NEXT_ITEM_RECORD_SCHEMA = "input_ids array<bigint>, input_mask array<bigint>, label array<bigint>"
CLOZE_FEATURES = ["input_ids", "input_mask", "masked_lm_positions", "masked_lm_ids",
                  "masked_lm_weights"]
NEXT_ITEM_FEATURES = ["input_ids", "input_mask", "label"]
SPLITS = ("train", "val", "test")


def ingest_ratings(lines: DataFrame, out: str) -> DataFrame:
    """Parse numbered raw lines, write ``out/ratings`` and ``out/quarantine`` as Parquet,
    and return the typed interactions read back."""
    spark = lines.sparkSession
    ratings, quarantine = ingest_rating_lines(lines)
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    ratings.write.mode("overwrite").parquet(f"{out}/ratings")
    return spark.read.parquet(f"{out}/ratings")


def ingest_ratings_csv(spark: SparkSession, root: str) -> DataFrame:
    """Raw ratings CSV lines to typed interactions; bad lines go to the quarantine."""
    return ingest_ratings(read_table(spark, root, "rating_lines"),
                          f"{results_dir(spark)}/ingest_ratings_csv")


def ingest_ratings_folder(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Read a folder of ratings CSV files and write ``out/ratings`` and ``out/quarantine``, both with
    file and line number.  Returns every line but headers; parsed values are null on invalid ones."""
    lines = read_rating_files(spark, folder)
    key = ["file", "line_no"]
    lines.where("not valid").select(*key, "line").write.mode("overwrite").parquet(f"{out}/quarantine")
    (lines.where("valid").select(*key, "user_id", "item_id", "rating", "ts")
     .write.mode("overwrite").parquet(f"{out}/ratings"))
    return lines.select(*key, "valid", "user_id", "item_id", "rating", "ts")


def read_record_splits(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every present split folder of a record-file dataset, with ``split`` from the folder."""
    if not set(SPLITS) & set(list_children(spark, path)):
        return spark.createDataFrame([], f"split string, {schema}")
    return record_files.read_records(spark, path, f"split string, {schema}", SPLITS)


def write_record_dataset(samples: DataFrame, path: str, features: list[str]) -> None:
    """Write samples as record files, one folder per ``split`` value."""
    record_files.write_records(samples.select("split", *features), path, "split")


def write_cloze_records(spark: SparkSession, root: str) -> DataFrame:
    """Stored cloze samples written as gzip record files per split, then read back."""
    path = fresh_output_path(spark, "write_cloze_records")
    write_record_dataset(read_table(spark, root, "cloze_records"), path, CLOZE_FEATURES)
    return read_record_splits(spark, path, CLOZE_RECORD_SCHEMA).select("split", *CLOZE_FEATURES)


def write_next_item_records(spark: SparkSession, root: str) -> DataFrame:
    """Stored next-item samples written as gzip record files per split, then read back."""
    path = fresh_output_path(spark, "write_next_item_records")
    write_record_dataset(read_table(spark, root, "next_item_records"), path, NEXT_ITEM_FEATURES)
    return (read_record_splits(spark, path, NEXT_ITEM_RECORD_SCHEMA)
            .select("split", *NEXT_ITEM_FEATURES))


def read_split_records(spark: SparkSession, path: str, split: str,
                       schema: str = NEXT_ITEM_RECORD_SCHEMA) -> DataFrame:
    """One split folder of a record-file dataset, one input partition per file, with the
    file name and the 0-based record number within the file."""
    return record_files.read_records(spark, f"{path.rstrip('/')}/{split}",
                                     f"file string, record bigint, {schema}")


def publish_split_dataset(samples: DataFrame, root: str, version: str) -> DataFrame:
    """Write samples as ``root/version/{train,val,test}`` (replacing that version) and
    return ``split, rows`` counted from the written folders."""
    spark = samples.sparkSession
    path = f"{root.rstrip('/')}/{version}"
    written = write_split_folders(samples, path)
    frames = [read_split_folder(spark, path, s).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(s).alias("split"), "rows") for s in written]
    out = spark.createDataFrame([], "split string, rows bigint")
    for f in frames:
        out = out.unionByName(f)
    return out


def write_split_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Stored cloze samples published as dataset version v1, one folder per split."""
    samples = read_table(spark, root, "cloze_records").where(F.col("split").isin(*SPLITS))
    return publish_split_dataset(samples, f"{results_dir(spark)}/write_split_dataset", "v1")

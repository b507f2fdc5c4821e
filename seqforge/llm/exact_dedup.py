"""Exact duplicates by progressive refinement: byte length, prefix hash, full hash.

Each step only looks closer at what the step before could not tell apart:

1. one scan gives every text's length and the hash of its first characters;
2. lengths held by one text, then (length, prefix) pairs held by one text, settle those texts;
3. only the remaining texts are hashed in full.

The search shuffles no text.  Which (length, prefix) pairs are shared is handed to the second scan as a
bitmap of fixed size, whatever the corpus holds, so its broadcast is bounded; a chance hit in the
bitmap only costs one more full hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqforge.llm.prefilter import likely_in, with_hits
from seqforge.session import checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Characters of a text that the second step reads.
PREFIX_CHARS = 256


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def _signed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    head = normalised(F.substring(text, 1, PREFIX_CHARS))
    return docs.select(F.col(id_col).alias("id"), F.octet_length(text).alias("bytes"),
                       F.xxhash64(head).alias("prefix"), text.alias("text"))


def _hashed_survivors(signed: DataFrame) -> DataFrame:
    """``id, full_hash`` of the texts that share length and prefix with another one."""
    by_prefix = signed.groupBy("bytes", "prefix").agg(F.count(F.lit(1)).alias("n"))
    lengths = (by_prefix.groupBy("bytes").agg(F.sum("n").alias("same_length"))
               .where("same_length > 1").select("bytes"))
    shared = by_prefix.where("n > 1").join(lengths, "bytes", "left_semi")
    return (likely_in(signed, ["bytes", "prefix"], shared)
            .select("id", F.sha2(normalised(F.col("text")), 256).alias("full_hash")))


def _groups(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of each id in a group of equal texts, and the groups with more than one row."""
    per_id = members.groupBy("full_hash", "id").agg(F.count(F.lit(1)).alias("rows"))
    groups = (per_id.groupBy("full_hash")
              .agg(F.sum("rows").alias("group_size"), F.max("id").alias("keep_id"))
              .where("group_size > 1"))
    # Dealt by another key first, so that both sides of a join get their own exchange and Spark can
    # split the rows of a very large group over tasks.
    return per_id, groups.repartition("keep_id")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``id, keep_id, group_size`` of every row whose text another row has too.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.  Of equal texts
    the row with the largest id stays.  Rows without a copy, and rows with a null id, are left
    out; rows that repeat an id count each in ``group_size`` but give one row.  An empty table
    gives an empty result.
    """
    per_id, groups = _groups(
        _hashed_survivors(_signed(docs, id_col, text_col)).where("id is not null"))
    return per_id.join(groups, "full_hash").select("id", "keep_id", "group_size")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts: the one with the largest id.

    Of rows that repeat both id and text one stays, too.  Rows with a null id stay.  Only rows that
    have a copy, and a few others, go through a shuffle.
    """
    checkpoint_dir(docs.sparkSession)
    per_id, groups = _groups(
        _hashed_survivors(_signed(docs, id_col, text_col)).where("id is not null"))
    # Which rows of a group are more than one too many, by id and text.
    fates = (per_id.join(groups, "full_hash").where("id <> keep_id or rows > 1")
             .select(F.col("id").alias("_id"), F.col("full_hash").alias("_hash"),
                     (F.col("id") == F.col("keep_id")).alias("_stays")).checkpoint())
    marked = with_hits(docs, [id_col], fates.select(F.col("_id").alias(id_col)))
    digest = F.sha2(normalised(F.col(text_col)), 256)
    doubtful = (marked.where("_hit").drop("_hit").withColumn("_digest", digest)
                .join(fates, (F.col(id_col) == F.col("_id")) & (F.col("_digest") == F.col("_hash")), "left"))
    once = doubtful.where("_stays").dropDuplicates([id_col, "_digest"])
    return (marked.where("not _hit").drop("_hit")
            .unionAll(doubtful.where("_stays is null").select(*docs.columns))
            .unionAll(once.select(*docs.columns)))


def duplicate_report(docs: DataFrame) -> DataFrame:
    """One row per document: which row of its group stays, and the digest of its text."""
    copies = exact_duplicates(docs).withColumnRenamed("id", "doc_id")
    digests = docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"))
    return (digests.join(copies, "doc_id", "left")
            .withColumn("keep_id", F.coalesce("keep_id", "doc_id"))
            .withColumn("group_size", F.coalesce("group_size", F.lit(1)).cast("long"))
            .select("doc_id", "keep_id", "group_size",
                    F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
                    "text_sha256"))

"""Jobs over stored samples and imported item counts.

Stored records are validated, encoded with the vocabulary of an imported counts file,
masked for the cloze model, and batched.  Malformed records are written to a quarantine
table under the results folder instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.functions.arrays import array_sum_long, pad_ids
from seqforge.functions.hashing import seeded_hash
from seqforge.operators import records as rec
from seqforge.operators import vocabulary as vocab_ops
from seqforge.plans.presets import BATCH_SIZE
from seqforge.session import read_table, results_dir
from seqforge.sources.datasets import list_children

SEED = 42


def _quarantine(df: DataFrame, name: str) -> str:
    path = f"{results_dir(df.sparkSession)}/{name}/quarantine"
    df.write.mode("overwrite").parquet(path)
    return path


def count_lines_vocabulary(spark: SparkSession, root: str, with_mask: bool = True) -> DataFrame:
    """Vocabulary of the imported counts file, computed once and kept in memory: several
    later steps (mask index, lookup tables, decoding) read it, and it is bounded by the
    catalog.  A lost copy is recomputed from the counts file."""
    vocab = vocab_ops.import_vocabulary(read_table(spark, root, "count_lines"), with_mask)
    vocab = vocab.persist()
    vocab.count()
    return vocab


def stored_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The cloze vocabulary of the imported counts file, built only if no earlier load stored it."""
    lines = read_table(spark, root, "count_lines")
    mark = lines.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("line_no", "line"))).first()
    path = f"{results_dir(spark)}/vocabularies/{mark[0]}-{(mark[1] or 0) & (2 ** 64 - 1):016x}"
    if "_SUCCESS" not in list_children(spark, path):
        vocab_ops.import_vocabulary(lines, with_mask=True).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _mask_index(vocab: DataFrame) -> int:
    row = vocab.where(F.col("token") == vocab_ops.MASK).select("idx").first()
    return int(row["idx"])


def read_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """Parse an imported ``(id, count)`` file; bad lines go to the quarantine."""
    counts, bad = vocab_ops.read_item_counts(read_table(spark, root, "count_lines"))
    _quarantine(bad, "read_item_counts")
    return counts.select("token", "cnt", "first_line")


def import_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Cloze vocabulary from an imported counts file, in first-appearance order."""
    return count_lines_vocabulary(spark, root, with_mask=True)


def parse_cloze_records(spark: SparkSession, root: str) -> DataFrame:
    """Flag cloze records whose feature lengths do not match the fixed widths."""
    records = read_table(spark, root, "cloze_records").withColumn("_fail", rec.cloze_failure())
    _quarantine(records.where(F.col("_fail").isNotNull())
                .select("sample_id", F.col("_fail").alias("feature")), "parse_cloze_records")
    return records.select("sample_id", "split", F.col("_fail").isNull().alias("valid"))


def parse_next_item_records(spark: SparkSession, root: str) -> DataFrame:
    """Valid next-item records with a scalar label; others go to the quarantine."""
    records = read_table(spark, root, "next_item_records").withColumn(
        "_fail", rec.next_item_failure())
    _quarantine(records.where(F.col("_fail").isNotNull())
                .select("sample_id", F.col("_fail").alias("feature")), "parse_next_item_records")
    return (records.where(F.col("_fail").isNull())
            .select("sample_id", "split", "input_ids", "input_mask",
                    F.element_at("label", 1).alias("label")))


def encode_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Stored cloze inputs with every item id replaced by its vocabulary index."""
    vocab = count_lines_vocabulary(spark, root, with_mask=False)
    records = read_table(spark, root, "cloze_records").select("sample_id", "input_ids")
    return vocab_ops.encode_ids(records, vocab, ["input_ids"])


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Next-item labels as vocabulary indices; unknown labels give 0 and stay."""
    vocab = count_lines_vocabulary(spark, root, with_mask=False)
    records = (read_table(spark, root, "next_item_records").where(F.size("label") == 1)
               .select("sample_id", F.element_at("label", 1).alias("label_idx")))
    return vocab_ops.encode_ids(records, vocab, ["label_idx"])


def apply_mask_token(spark: SparkSession, root: str) -> DataFrame:
    """Encode well-formed cloze records and write [MASK] at their stored live positions."""
    vocab = count_lines_vocabulary(spark, root, with_mask=True)
    mask_idx = _mask_index(vocab)
    records = (read_table(spark, root, "cloze_records")
               .where(rec.cloze_failure(check_values=False).isNull()
                      & F.forall("masked_lm_positions", lambda p: (p >= 0) & (p < 200))))
    # The live positions are materialised by the encoding step, so the masking lambda
    # reads a column instead of re-evaluating the slice for every element.
    live = F.slice("masked_lm_positions", 1, rec.positive_weights())
    encoded = vocab_ops.encode_ids(
        records.select("sample_id", "input_ids", "masked_lm_positions", "masked_lm_weights",
                       live.alias("_live")),
        vocab, ["input_ids"])
    labelled = encoded.withColumn(
        "_labels", rec.gather_labels(F.col("input_ids"), F.col("masked_lm_positions")))
    return labelled.select(
        "sample_id",
        rec.mask_ids(F.col("input_ids"), F.col("_live"), F.lit(mask_idx).cast("long"))
        .alias("input_ids"),
        "masked_lm_positions",
        F.col("_labels").alias("masked_lm_ids"),
        "masked_lm_weights")


def dynamic_remask(spark: SparkSession, root: str, epoch: int = 1) -> DataFrame:
    """Fresh mask positions for one training epoch; single-mask records keep theirs."""
    records = read_table(spark, root, "cloze_records")
    c = rec.live_count()
    m = F.least(array_sum_long(F.col("input_mask")), F.lit(200).cast("long"))
    m = F.greatest(m, F.lit(0).cast("long"))
    fresh = rec.redraw_positions(c, m, SEED, epoch, F.col("sample_id"))
    return records.select(
        "sample_id",
        F.when(c > 1, F.least(c, m.cast("int"))).otherwise(c).alias("c"),
        F.when(c > 1, fresh).otherwise(F.col("masked_lm_positions")).alias("positions"))


def load_cloze_inputs(spark: SparkSession, root: str, epoch: int = 1,
                      vocab: DataFrame | None = None) -> DataFrame:
    """Stored cloze records to encoded, masked model inputs.

    The vocabulary is built once for each content of the counts file and stored; later loads read
    it.  Malformed records are quarantined.
    """
    if vocab is None:
        vocab = stored_vocabulary(spark, root)
    records = (read_table(spark, root, "cloze_records")
               .withColumn("_fail", rec.cloze_failure(check_values=True)))
    _quarantine(records.where(F.col("_fail").isNotNull())
                .select("sample_id", F.col("_fail").alias("feature")), "load_cloze_inputs")
    return mask_cloze_records(records.where(F.col("_fail").isNull()).drop("_fail"), vocab, epoch)


def mask_cloze_records(good: DataFrame, vocab: DataFrame, epoch: int,
                       key: list[str] | None = None) -> DataFrame:
    """Encoded model inputs of well-formed cloze records, with the masks of one epoch.

    Records with several masks get new positions in each epoch; those with one keep theirs.  The
    columns ``key`` (``sample_id`` unless given) tell records apart.
    """
    key = key or ["sample_id"]
    mask_idx = _mask_index(vocab)
    slots = rec.cloze_slots(F.col("split"))
    # Columns of their own, so that each sum over a record's lists is made once.  The mask of a
    # well-formed record has ones and zeros only.
    good = (good.withColumn("_c", rec.live_count())
            .withColumn("_m", F.size(F.array_remove("input_mask", F.lit(0).cast("long")))))
    c = F.col("_c")
    fresh = rec.redraw_positions(F.when(c > 1, c).otherwise(0), F.col("_m"), SEED, epoch, *map(F.col, key))
    good = good.withColumn("_fresh", fresh)
    good = good.withColumn("_live", F.when(c > 1, F.col("_fresh")).otherwise(
        F.slice("masked_lm_positions", 1, F.greatest(c, F.lit(0)))))
    good = (good.withColumn("_pos", F.when(c > 1, pad_ids(F.col("_live"), slots))
                            .otherwise(F.col("masked_lm_positions")))
            .select(*key, "split", "input_ids", "input_mask", "masked_lm_weights", "_live", "_pos"))
    encoded = vocab_ops.encode_ids(good, vocab, ["input_ids"])
    labelled = encoded.withColumn("_labels", rec.gather_labels(F.col("input_ids"), F.col("_pos")))
    return labelled.select(
        *key, "split",
        rec.mask_ids(F.col("input_ids"), F.col("_live"), F.lit(mask_idx).cast("long"))
        .alias("input_ids"),
        "input_mask",
        F.col("_pos").alias("masked_lm_positions"),
        F.col("_labels").alias("masked_lm_ids"),
        "masked_lm_weights")


def load_next_item_inputs(spark: SparkSession, root: str,
                          vocab: DataFrame | None = None) -> DataFrame:
    """Stored next-item records to encoded inputs; malformed records are quarantined."""
    if vocab is None:
        vocab = count_lines_vocabulary(spark, root, with_mask=False)
    records = read_table(spark, root, "next_item_records").withColumn(
        "_fail", rec.next_item_failure())
    _quarantine(records.where(F.col("_fail").isNotNull())
                .select("sample_id", F.col("_fail").alias("feature")), "load_next_item_inputs")
    good = (records.where(F.col("_fail").isNull())
            .select("sample_id", "split", "input_ids", "input_mask",
                    F.element_at("label", 1).alias("label")))
    return vocab_ops.encode_ids(good, vocab, ["input_ids", "label"])


def attach_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Item vector of every filled position of stored cloze inputs (null when unknown)."""
    from seqforge.operators.embeddings import attach_item_vectors
    records = read_table(spark, root, "cloze_records")
    vectors = read_table(spark, root, "item_vectors")
    return attach_item_vectors(records, vectors)


def split_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Stored cloze records per split and the number of full batches of 256."""
    from seqforge.operators.batching import split_sizes as sizes
    return sizes(read_table(spark, root, "cloze_records"), BATCH_SIZE)


def batch_samples(spark: SparkSession, root: str) -> DataFrame:
    """Train records in a seeded order, numbered into full batches of 256."""
    from seqforge.operators.batching import assign_batches
    train = read_table(spark, root, "cloze_records").where(F.col("split") == "train")
    return assign_batches(train.select("sample_id"), ["sample_id"], BATCH_SIZE, SEED)


def shuffle_train_samples(spark: SparkSession, root: str) -> DataFrame:
    """Train next-item records written in a seeded random order and read back in it."""
    from seqforge.plans.preprocess import shuffle_order
    train = (read_table(spark, root, "next_item_records").where(F.col("split") == "train")
             .select("sample_id", "shard", "input_ids", "input_mask", "label"))
    path = f"{results_dir(spark)}/shuffle_train_samples/train"
    shuffle_order(train, SEED, ["sample_id"]).write.mode("overwrite").parquet(path)
    back = spark.read.parquet(path)
    return (back.withColumn("_h", seeded_hash(SEED, F.col("sample_id")))
            .orderBy("_h", "sample_id").drop("_h"))


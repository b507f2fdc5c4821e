"""Jobs whose draws are seeded hashes: laws that hold for any seed and partitioning."""

import os

from pyspark.sql import functions as F

from seqforge.operators.records import cloze_failure
from seqforge.plans import preprocess, records
from seqforge.session import read_table


def _root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_batches_are_full_and_unique(spark):
    root = _root()
    got = records.batch_samples(spark, root).collect()
    train = spark.read.parquet(f"{root}/cloze_records.parquet").where("split = 'train'").count()
    full = train // 256
    ids = [r["sample_id"] for r in got]
    assert len(ids) == len(set(ids)) == full * 256
    sizes = {}
    for r in got:
        sizes[r["batch_id"]] = sizes.get(r["batch_id"], 0) + 1
    assert sorted(sizes) == list(range(full)) and set(sizes.values()) <= {256}


def test_shuffle_keeps_train_rows_in_a_seeded_order(spark):
    root = _root()
    first = [r["sample_id"] for r in records.shuffle_train_samples(spark, root).collect()]
    again = [r["sample_id"] for r in records.shuffle_train_samples(spark, root).collect()]
    train = [r["sample_id"] for r in spark.read.parquet(f"{root}/next_item_records.parquet")
             .where("split = 'train'").collect()]
    assert first == again
    assert sorted(first) == sorted(train)
    assert first != sorted(first)


def test_dynamic_remask_draws(spark):
    root = _root()
    stored = {r["sample_id"]: r for r in
              spark.read.parquet(f"{root}/cloze_records.parquet").collect()}
    for r in records.dynamic_remask(spark, root).collect():
        s = stored[r["sample_id"]]
        c = int(round(sum(s["masked_lm_weights"])))
        m = min(sum(s["input_mask"]), 200)
        if c > 1:
            assert r["c"] == min(c, m)
            assert len(set(r["positions"])) == len(r["positions"]) == min(c, m)
            assert all(0 <= p < m for p in r["positions"])
        else:
            assert list(r["positions"]) == list(s["masked_lm_positions"])


def test_cloze_dataset_samples(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = preprocess.prepare_cloze_dataset(spark, root)
    windows = preprocess.generate_examples(spark, root)
    n_train = windows.where("sample_type = 0").count()
    n_eval = windows.where("sample_type != 0").count()
    assert out.where("sample_type = 0").count() == 11 * n_train
    assert out.where("sample_type != 0").count() == n_eval
    for r in out.where(F.col("sample_type") == 0).collect():
        m = sum(r["input_mask"])
        c = int(sum(r["masked_lm_weights"]))
        live = list(r["masked_lm_positions"])[:c]
        if r["dup_idx"] == 10:
            assert live == [m - 1]
        else:
            assert c == min(40, max(1, int(m * 0.2)))
        assert len(set(live)) == c and all(0 <= p < m for p in live)
        assert list(r["masked_lm_ids"])[:c] == [r["input_ids"][p] for p in live]


def test_train_masks_change_with_the_epoch(spark):
    root = _root()
    vocab = records.count_lines_vocabulary(spark, root, with_mask=True)
    stored = read_table(spark, root, "cloze_records").where(
        cloze_failure(check_values=True).isNull())
    first, again, second = (
        {r["sample_id"]: r for r in records.mask_cloze_records(stored, vocab, epoch).collect()}
        for epoch in (1, 1, 2))
    assert first == again
    several = {i for i, r in first.items() if sum(w > 0 for w in r["masked_lm_weights"]) > 1}
    moved = {i for i in first if first[i]["input_ids"] != second[i]["input_ids"]}
    assert moved and moved <= several

"""Encoding and decoding give the same values whether the vocabulary is broadcast or joined."""

import numpy as np
import pyarrow as pa
import pytest

from seqforge.operators import vocabulary
from seqforge.operators.vocabulary import UNK, decode_indices, encode_ids
from seqforge.plans.storage import publish_split_dataset

#: Larger than a double can hold exactly.
LARGE = 2**53 + 1


@pytest.fixture(scope="module")
def vocab(spark):
    return spark.createDataFrame([(UNK, 0), ("7", 1), (str(LARGE), 2), ("9", 3), ("007", 4)],
                                 "token string, idx bigint")


@pytest.mark.parametrize("max_entries", [1, 100])
def test_encode(spark, vocab, max_entries):
    rows = [(1, [7, 0, None, LARGE, LARGE - 1, 9, 7], LARGE), (2, None, None), (3, [], 0),
            (4, [0, 0], 5), (4, [9], 9)]
    df = spark.createDataFrame(rows, "id int, items array<bigint>, label bigint")
    out = encode_ids(df, vocab, ["items", "label"], max_entries=max_entries)
    assert out.columns == df.columns
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [(1, [1, 0, 0, 2, 0, 3, 1], 2), (2, None, 0), (3, [], 0), (4, [0, 0], 0), (4, [3], 3)],
        key=str)


@pytest.mark.parametrize("max_entries", [1, 100])
def test_decode(spark, vocab, max_entries):
    rows = [(1, [3, 0, None, 99, -1, 2], 1), (2, None, None), (3, [], 0)]
    df = spark.createDataFrame(rows, "id int, top array<bigint>, label bigint")
    out = decode_indices(df, vocab, {"top": "top_tokens", "label": "token"}, max_entries)
    assert out.columns == ["id", "top", "label", "top_tokens", "token"]
    assert {r["id"]: (r["top_tokens"], r["token"]) for r in out.collect()} == {
        1: (["9", UNK, UNK, UNK, UNK, str(LARGE)], "7"), 2: (None, UNK), 3: ([], UNK)}


def test_publishing_no_samples_reports_no_split(spark, tmp_path):
    empty = spark.createDataFrame([], "sample_id bigint, split string")
    assert publish_split_dataset(empty, str(tmp_path), "v1").collect() == []


def test_encoding_a_large_batch_needs_little_memory():
    import tracemalloc
    from types import SimpleNamespace
    ids = np.random.default_rng(1).integers(0, 900, (20_000, 100))
    lists = pa.ListArray.from_arrays(pa.array(np.arange(20_001) * 100, pa.int32()), pa.array(ids.ravel()))
    batch = pa.RecordBatch.from_arrays([lists, pa.array(ids[:, 0])], names=["items", "label"])
    known = SimpleNamespace(value=(np.arange(1, 800), np.arange(1, 800) + 5))
    tracemalloc.start()
    parts = list(vocabulary._encode_batches(["items", "label"], known, {"items"})(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    want = np.where((ids > 0) & (ids < 800), ids + 5, 0)
    assert (np.concatenate([p.column("items").flatten().to_numpy() for p in parts]) == want.ravel()).all()
    assert (np.concatenate([p.column("label").to_numpy() for p in parts]) == want[:, 0]).all()
    # The encoded ids take 16 MB.
    assert peak < 32_000_000

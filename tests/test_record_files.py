"""Record files: checksum vector, message round trips and damaged files."""

import gzip
import io
import os
import tempfile

import numpy as np
import pytest

from seqforge.sources import example_codec as codec
from seqforge.sources import record_files


def test_crc32c_known_vectors():
    assert int(codec.crc32c_many([b"123456789"])[0]) == 0xE3069283
    assert int(codec.crc32c_many([b""])[0]) == 0
    assert int(codec.crc32c_many([bytes(32)])[0]) == 0x8A9136AA


def test_varints_round_trip():
    v = np.array([0, 1, 127, 128, 300, 2**40, -1, -(2**63), 2**63 - 1], dtype=np.int64)
    assert codec.decode_varints(np.frombuffer(codec.encode_varints(v), np.uint8)).tolist() == v.tolist()


def test_example_round_trip():
    msg = codec.encode_example([("ids", codec.INT64, [5, 0, -2]), ("w", codec.FLOAT, [0.5]),
                                ("none", codec.INT64, [])])
    out = codec.decode_example(msg)
    assert out["ids"][1].tolist() == [5, 0, -2]
    assert out["w"][1].tolist() == [0.5]
    assert out["none"][1].tolist() == []


def test_damaged_frames_fail():
    data = codec.frame_records([b"abc", b"defg"])
    assert codec.split_records(data) == [b"abc", b"defg"]
    with pytest.raises(ValueError):
        codec.split_records(data[:-3])
    broken = bytearray(data)
    broken[13] ^= 0xFF
    with pytest.raises(ValueError):
        codec.split_records(bytes(broken))


def test_blocks_hold_few_bytes_and_all_records():
    records = [bytes([i]) * (i % 7 * 10) for i in range(200)]
    blocks = list(codec.record_blocks(io.BytesIO(codec.frame_records(records)), size=100))
    assert [r for block in blocks for r in block] == records
    assert max(sum(16 + len(r) for r in block) for block in blocks) < 100 + 16 + 60


def test_only_files_of_wanted_splits_are_opened(spark, tmp_path):
    df = spark.createDataFrame([("train", [1]), ("val", [2]), ("test", [3])],
                               "split string, label array<bigint>")
    path, schema = str(tmp_path / "records"), "split string, label array<bigint>"
    record_files.write_records(df, path)
    back = record_files.read_records(spark, path, schema)
    assert [r.label[0] for r in back.where("split = 'val'").collect()] == [2]
    assert back.count() == 3
    # Made up for the test: a damaged file that any read of the train split stumbles over.
    (tmp_path / "records/train/part-damaged.gz").write_bytes(b"no gzip")
    some = record_files.read_records(spark, path, schema, ["val", "test"])
    assert sorted((r.split, r.label[0]) for r in some.collect()) == [("test", 3), ("val", 2)]
    with pytest.raises(Exception, match="gzip"):
        record_files.read_records(spark, path, schema).collect()


def test_spark_round_trip_per_split(spark):
    rows = [("train", [1, 2, 0], [1, 1, 0], [7]), ("val", [3, 0, 0], [1, 0, 0], [8]),
            ("train", [], [], [9]), ("test", [5, 5, 5], [1, 1, 1], [10])]
    df = spark.createDataFrame(rows, "split string, input_ids array<bigint>, "
                                     "input_mask array<bigint>, label array<bigint>")
    path = tempfile.mkdtemp(prefix="records-")
    record_files.write_records(df.repartition(3), path)
    assert sorted(os.listdir(path)) == ["test", "train", "val"]
    back = record_files.read_records(
        spark, f"{path}/train", "file string, record bigint, input_ids array<bigint>, "
                                "input_mask array<bigint>, label array<bigint>").collect()
    assert sorted((list(r["input_ids"]), list(r["label"])) for r in back) == [([], [9]),
                                                                             ([1, 2, 0], [7])]
    assert len({(r["file"], r["record"]) for r in back}) == 2
    some = [f for f in os.listdir(f"{path}/val") if f.endswith(".gz")][0]
    with gzip.open(f"{path}/val/{some}", "rb") as f:
        payload = codec.split_records(f.read())[0]
    assert codec.decode_example(payload)["label"][1].tolist() == [8]

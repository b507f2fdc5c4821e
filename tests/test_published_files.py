"""Published datasets: record files under a URI, and train samples in shuffled order."""

import pytest
from seqforge.sources import record_files
from seqforge.sources.filesystem import open_folder

SCHEMA = "input_ids array<bigint>, label bigint"


def test_record_files_under_a_uri(spark, tmp_path):
    rows = spark.range(100).selectExpr("if(id % 10 = 0, 'val', 'train') split",
                                       "array(id, id + 1) input_ids", "id label")
    folder = f"file://{tmp_path}/records"
    record_files.write_records(rows, folder)
    got = [record_files.read_split(spark, folder, s, SCHEMA) for s in ("train", "val")]
    assert [df.count() for df in got] == [90, 10]
    assert not [p for p in (tmp_path / "records").rglob("*") if p.name.startswith(".")]


def test_unknown_scheme_is_an_error():
    with pytest.raises(Exception):
        open_folder("nowhere://bucket/folder")


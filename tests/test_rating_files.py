"""Ratings files divided among many readers keep exact file names and line numbers."""

import pytest

from seqforge.sources.numbered_lines import read_numbered_lines
from seqforge.sources.ratings_csv import HEADER, read_rating_files


@pytest.fixture
def small_blocks(spark):
    """Blocks of 100 bytes, so that even small files span several readers."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    spark.conf.set(names[0], "100")
    spark.conf.set(names[1], "1")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_line_numbers_over_many_blocks(spark, small_blocks, tmp_path):
    # Made-up texts: blank lines, a carriage return, a line longer than a block, no last line feed.
    files = {"a b+c%.csv": "\n".join(f"line {i}" * (i % 5) for i in range(400)),
             "deep/b.csv": "x\r\n\n" + "long" * 200 + "\ny\n", "deep/ü.csv": "ä b\nc\n", "empty.csv": ""}
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    read = read_numbered_lines(spark, str(tmp_path))
    want = {(name, i): line for name, text in files.items()
            for i, line in enumerate(text.removesuffix("\n").split("\n") if text else [], 1)}
    rows = read.collect()
    assert {(r["file"], r["line_no"]): r["line"] for r in rows} == want
    assert len(rows) == len(want)


def test_headers_and_invalid_lines(spark, small_blocks, tmp_path):
    body = [f"{i},{i + 1},3.5,{i + 2}" for i in range(100)]
    (tmp_path / "one.csv").write_text("\n".join([HEADER, *body, HEADER, "7;8;9;10"]) + "\n")
    (tmp_path / "two.csv").write_text("\n".join(body) + "\n")
    rows = read_rating_files(spark, str(tmp_path)).collect()
    bad = {(r["file"], r["line_no"]): r["line"] for r in rows if not r["valid"]}
    assert bad == {("one.csv", 102): HEADER, ("one.csv", 103): "7;8;9;10"}
    good = {(r["file"], r["line_no"]): r["user_id"] for r in rows if r["valid"]}
    assert good == {("one.csv", i + 2): i for i in range(100)} | {("two.csv", i + 1): i for i in range(100)}


def test_folder_without_files(spark, tmp_path):
    assert read_rating_files(spark, str(tmp_path)).count() == 0

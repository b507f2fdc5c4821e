"""Raw ratings lines: the Spark parser against a plain Python parser, line by line."""

import os
import re
import unicodedata

from seqforge.sources.ratings_csv import HEADER, ingest_rating_lines

INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _ascii(text: str) -> str:
    return "".join(str(unicodedata.decimal(c)) if unicodedata.decimal(c, None) is not None
                   and ord(c) > 127 else c for c in text)


def parse(line: str):
    """Brute-force reading of one line: the four typed cells or None."""
    cells = line.split(",")
    if len(cells) < 4:
        return None
    c = [_ascii(x.strip()) for x in cells[:4]]
    if not all(INT.fullmatch(c[i]) for i in (0, 1, 3)) or not DEC.fullmatch(c[2]):
        return None
    ints = [int(c[i]) for i in (0, 1, 3)]
    if any(not -2**63 <= v < 2**63 for v in ints):
        return None
    return ints[0], ints[1], float(c[2]), ints[2]


# Made-up lines covering the dirty shapes: spaces, carriage return, full-width digits,
# an extra cell, empty cells, semicolons, exponent timestamp, symbol after the rating,
# a number beyond 64 bits, a header on line 1 and the same text later.
ODD = [
    (1, HEADER), (2, " 7 , 12 , 4.0 , 1500000000\r"), (3, "7,１２,4,1500000001"),
    (4, "7,13,3.5,1500000002,imported"), (5, "7,14,,1500000003"), (6, "7;15;3;1500000004"),
    (7, "7,16,2.0,1.5e9"), (8, "7,17,2.5★,1500000005"), (9, ""), (10, HEADER),
    (11, "7,99999999999999999999,1,1"), (12, "-3,+4,.5,0"), (13, "7,18,1e0,1500000006"),
]


def test_made_up_lines(spark):
    lines = spark.createDataFrame([(i, "f.csv", n, t) for i, (n, t) in enumerate(ODD)],
                                  "line_id bigint, file string, line_no int, line string")
    ratings, quarantine = ingest_rating_lines(lines)
    got = {r["line_id"]: (r["user_id"], r["item_id"], r["rating"], r["ts"])
           for r in ratings.collect()}
    assert got == {1: (7, 12, 4.0, 1500000000), 2: (7, 12, 4.0, 1500000001),
                   3: (7, 13, 3.5, 1500000002), 11: (-3, 4, 0.5, 0), 12: (7, 18, 1.0, 1500000006)}
    assert sorted(r["line_no"] for r in quarantine.collect()) == [5, 6, 7, 8, 9, 10, 11]


def test_matches_python_on_table(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    lines = spark.read.parquet(f"{root}/rating_lines.parquet")
    ratings, quarantine = ingest_rating_lines(lines)
    got = {r["line_id"]: (r["user_id"], r["item_id"], r["rating"], r["ts"])
           for r in ratings.collect()}
    bad = {r["line_id"] for r in quarantine.collect()}
    for r in lines.collect():
        want = parse(r["line"])
        if r["line_no"] == 1 and r["line"] == HEADER:
            assert r["line_id"] not in got and r["line_id"] not in bad
        elif want is None:
            assert r["line_id"] in bad, r["line"]
        else:
            assert got[r["line_id"]] == want, r["line"]

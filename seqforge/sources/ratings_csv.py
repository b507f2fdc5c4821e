"""Raw ratings CSV lines to typed interactions.

A ratings file is headerless ``userId,movieId,rating,timestamp`` text.  A line is split on
commas and is valid when it has at least four cells and, each cell stripped of
surrounding white space, cells 1, 2 and 4 are integers (optional sign, decimal digits of
any script, within 64 bits) and cell 3 is a decimal number, exponent allowed.  Cells after
the fourth are ignored.  A header line (``userId,movieId,rating,timestamp`` as line 1 of
its file) is skipped; every other invalid line is kept aside in a quarantine table with
its file and line number so a bad line never fails the whole job.

All parsing is column expressions: digits of other scripts (full-width digits, for
example) are mapped to ASCII with one ``translate`` whose table is generated from the
Unicode database, so no Python runs per row.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.sources.numbered_lines import read_numbered_lines

HEADER = "userId,movieId,rating,timestamp"

# Python's str.strip() white space that Java's \s and \p{Z} do not cover.
_EXTRA_SPACE = "\u001c\u001d\u001e\u001f\u0085"
_STRIP = f"^[\\s\\p{{Z}}{_EXTRA_SPACE}]+|[\\s\\p{{Z}}{_EXTRA_SPACE}]+$"
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _digit_table() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII value, as translate strings."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        value = unicodedata.decimal(ch, None)
        if value is not None:
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _digit_table()


def strip_cell(cell: Column) -> Column:
    """``cell`` without surrounding white space (carriage returns included)."""
    return F.regexp_replace(cell, _STRIP, "")


def ascii_digits(text: Column) -> Column:
    """``text`` with decimal digits of every script replaced by ASCII digits."""
    return F.translate(text, _DIGITS_FROM, _DIGITS_TO)


def parse_integer(cell: Column) -> Column:
    """The cell as a bigint, or null when it is not a 64-bit decimal integer."""
    t = ascii_digits(strip_cell(cell))
    return F.when(t.rlike(_INTEGER), t.try_cast("bigint"))


def parse_decimal(cell: Column) -> Column:
    """The cell as a double, or null when it is not a decimal number."""
    t = ascii_digits(strip_cell(cell))
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def parse_rating_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """``lines`` plus ``user_id, item_id, rating, ts`` and ``valid``.

    Parsed values are null on invalid lines.
    """
    cells = F.split(F.col(line), ",", -1)
    n = F.size(cells)
    user = parse_integer(F.get(cells, 0))
    item = parse_integer(F.get(cells, 1))
    rating = parse_decimal(F.get(cells, 2))
    ts = parse_integer(F.get(cells, 3))
    valid = (F.coalesce(n >= 4, F.lit(False)) & user.isNotNull() & item.isNotNull()
             & rating.isNotNull() & ts.isNotNull())
    return (lines.withColumn("_cells", cells)
            .select("*", valid.alias("valid"),
                    F.when(valid, user).alias("user_id"), F.when(valid, item).alias("item_id"),
                    F.when(valid, rating).alias("rating"), F.when(valid, ts).alias("ts"))
            .drop("_cells"))


def is_header(line_no: str = "line_no", line: str = "line") -> Column:
    return (F.col(line_no) == 1) & (F.col(line) == F.lit(HEADER))


def ingest_rating_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split numbered raw lines into ``(ratings, quarantine)``.

    ``lines`` has ``line_id, file, line_no, line``.  ratings: ``line_id, user_id, item_id,
    rating, ts`` for every valid line; quarantine: ``line_id, file, line_no, line`` for
    every invalid line that is not a header.
    """
    parsed = parse_rating_lines(lines.where(~is_header()))
    ratings = parsed.where("valid").select("line_id", "user_id", "item_id", "rating", "ts")
    quarantine = parsed.where(~F.col("valid")).select("line_id", "file", "line_no", "line")
    return ratings, quarantine


def read_rating_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line but headers of the ratings CSV files in ``folder``.

    Returns ``file, line_no, line, valid, user_id, item_id, rating, ts``.  ``line`` is kept for invalid
    lines only.  See ``read_numbered_lines`` for file names and line numbers.
    """
    def parse(lines: DataFrame) -> DataFrame:
        # A header is known by its place, so its text is still needed.
        return parse_rating_lines(lines).withColumn("line", F.when(~F.col("valid"), F.col("line")))

    numbered = read_numbered_lines(spark, folder, parse)
    return numbered.where(~F.coalesce(is_header(), F.lit(False)))

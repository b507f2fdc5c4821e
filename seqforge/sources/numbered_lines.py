"""Lines of text files with their exact line numbers, while large files stay split among tasks.

A line knows the block of its file and its place within that block.  Only the number of lines of each
block is added up over a file, and never the lines themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqforge.session import checkpoint_dir

_FILE, _BLOCK, _PLACE = "_file", "_block", "_place"


def read_numbered_lines(spark: SparkSession, folder: str,
                        parse: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``file, line_no, line`` of all text files in ``folder`` and the folders below it.

    ``file`` is the path within ``folder`` and ``line_no`` counts from 1.  Only a line feed ends a line.
    Files whose names start with ``.`` or ``_`` are left out, as Spark does everywhere.  ``parse`` may add
    columns or replace ``line``, but must keep each row; what it returns is stored once, so that all uses
    see the same division into blocks.
    """
    checkpoint_dir(spark)
    lines = (spark.read.option("recursiveFileLookup", True).text(folder, lineSep="\n")
             .select(F.col("_metadata.file_path").alias(_FILE),
                     F.col("_metadata.file_block_start").alias(_BLOCK),
                     F.monotonically_increasing_id().alias(_PLACE), F.col("value").alias("line")))
    kept = (parse(lines) if parse else lines).checkpoint()
    sizes = kept.groupBy(_FILE, _BLOCK).agg(F.count(F.lit(1)).alias("_lines"),
                                            F.min(_PLACE).alias("_first"))
    before = Window.partitionBy(_FILE).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(_FILE, _BLOCK, (F.coalesce(F.sum("_lines").over(before), F.lit(0))
                                          - F.col("_first") + 1).alias("_start"))
    columns = [c for c in kept.columns if c not in (_FILE, _BLOCK, _PLACE)]
    return (kept.join(starts, [_FILE, _BLOCK])
            .select(_name_within(spark, folder).alias("file"),
                    (F.col(_PLACE) + F.col("_start")).alias("line_no"), *columns))


def _name_within(spark: SparkSession, folder: str):
    """The file's path below ``folder``; Spark gives it as a URI."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = system.makeQualified(path).toUri().getPath().rstrip("/")
    plain = F.url_decode(F.replace(F.col(_FILE), F.lit("+"), F.lit("%2B")))
    return F.substring(F.regexp_replace(plain, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""),
                       len(root.encode("utf-16-le")) // 2 + 2, 1 << 30)

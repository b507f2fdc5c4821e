"""Session-level settings: checkpoint and results folders, table loading.

On a cluster, ``spark.checkpoint.dir`` names a shared folder that every executor can
reach; the library reads it from the session and never invents a machine-local folder
there.  Only when the setting is missing and Spark runs in local mode (tests, laptops)
does it fall back to a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RESULTS_DIR_CONF = "seqforge.results.dir"
# spark-submit passes on only keys that start with "spark.", so this form is read first.
SUBMIT_RESULTS_DIR_CONF = "spark.seqforge.results.dir"
_local_fallback: dict[str, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _local_root(spark: SparkSession) -> str:
    app = spark.sparkContext.applicationId
    if app not in _local_fallback:
        _local_fallback[app] = tempfile.mkdtemp(prefix="seqforge-")
    return _local_fallback[app]


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
            )
        configured = os.path.join(_local_root(spark), "checkpoints")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def results_dir(spark: SparkSession) -> str:
    """Folder under which jobs publish their outputs (predictions, datasets, weights)."""
    configured = (spark.conf.get(SUBMIT_RESULTS_DIR_CONF, None)
                  or spark.conf.get(RESULTS_DIR_CONF, None))
    if configured:
        return configured.rstrip("/")
    ck = spark.conf.get("spark.checkpoint.dir", None)
    if ck:
        return ck.rstrip("/") + "/seqforge-results"
    if not _is_local(spark):
        raise RuntimeError(f"set {RESULTS_DIR_CONF} or spark.checkpoint.dir to a shared folder")
    return os.path.join(_local_root(spark), "results")


def fresh_output_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the results folder, for outputs of a single run."""
    return f"{results_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``seqforge`` importable in Python workers (once per application).

    Functions run by ``mapInArrow`` refer to library helpers, so workers must import the
    package.  When the workers' path does not already provide it, a zip of the package is
    distributed with ``addPyFile``.
    """
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="seqforge-pkg-"), "seqforge.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    spark.sparkContext.addPyFile(out)
    _shipped.add(app)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load table ``name`` stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` as a stream of its files, those that arrive later included.

    The table may be one file or a folder; only as a pattern does Spark's file stream take both.
    """
    return (spark.readStream.schema(read_table(spark, root, name).schema)
            .parquet(f"{root.rstrip('/')}/{name}.{{parquet}}"))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))

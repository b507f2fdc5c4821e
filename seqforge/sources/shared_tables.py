"""Tables in the shared folder that tasks read by themselves, a bounded piece at a time.

Some work compares every row of a task with a whole other table: scoring all items for a context, or
searching all vectors for a query.  The other table is written once, and each task streams it from
storage, so it never passes through the driver and its size is no limit.  A task that is run again
reads the same files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from seqforge.session import checkpoint_dir
from seqforge.sources.filesystem import list_files, open_folder


def keep_table(df: DataFrame, name: str) -> str:
    """Write ``df`` as Parquet into a new folder beside the checkpoints and return its location."""
    location = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(location)
    return location


def stored_batches(location: str, rows: int, columns: list[str] | None = None,
                   ) -> Iterator[pa.RecordBatch]:
    """The rows of a kept table in file order, at most ``rows`` at once."""
    filesystem, path = open_folder(location)
    for file in list_files(filesystem, path, ".parquet"):
        with filesystem.open_input_file(file.path) as source:
            yield from pq.ParquetFile(source).iter_batches(batch_size=rows, columns=columns)

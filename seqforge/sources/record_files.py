"""Spark data source for gzip record files of examples (see ``example_codec``).

Writing: ``df.write.format("seqforge_records").option("path", p).option("splitColumn",
"split").mode("append").save()``.  Every task writes one gzip file per split value it
holds, under ``p/<split>/``; list columns of bigint or float become 64-bit integer or
32-bit float features, a bigint column a one-element integer feature and a string column
a bytes feature.  A task first writes a hidden temporary file and renames it when done;
on commit, files of the same job left by failed or duplicate task attempts are removed,
so a lost executor never leaves a partial or doubled file behind.

Reading: ``spark.read.format("seqforge_records").schema(s).load(p)`` with one input
partition per ``*.gz`` file, so files are read in parallel, each a few MB at a time.  Besides the
features named in the schema, a ``file`` column gives the file name, ``record`` the 0-based record
number within the file and ``split`` the folder that holds the file.  The option ``splits`` (names
with commas between them) leaves the files of other folders unopened.  It is an option because Spark
keeps one read plan per loaded DataFrame: pushed down, a filter would also hold for later queries.  A missing feature, a wrong kind, a truncated file or a bad
checksum fails the read.

Folders are paths or URIs; writing, listing and reading go through the same file system, which
every executor must reach.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader,
                                    InputPartition, WriterCommitMessage)
from pyspark.sql.types import ArrayType, FloatType, LongType, StringType, StructType

from seqforge.sources import example_codec as codec
from seqforge.sources.filesystem import list_files, open_folder

FORMAT = "seqforge_records"
SUFFIX = ".tfrecord.gz"


def _kind_of_arrow(t: pa.DataType) -> str:
    if pa.types.is_list(t) or pa.types.is_large_list(t):
        t = t.value_type
        if pa.types.is_floating(t):
            return codec.FLOAT
        if pa.types.is_integer(t):
            return codec.INT64
    elif pa.types.is_integer(t):
        return codec.INT64
    elif pa.types.is_string(t) or pa.types.is_binary(t):
        return codec.BYTES
    raise TypeError(f"column type {t} cannot be stored as a feature")


def _values(kind: str, value):
    if value is None:
        return []
    if kind == codec.BYTES:
        return [value.encode() if isinstance(value, str) else value]
    if isinstance(value, (list, tuple)):
        return value
    return [value]


def _encode_batch(batch: pa.RecordBatch, names: list[str]) -> list[bytes]:
    """Examples of every row of an Arrow batch; numeric columns are encoded column-wise."""
    kinds = {n: _kind_of_arrow(batch.schema.field(n).type) for n in names}
    if any(k == codec.BYTES for k in kinds.values()):
        cols = {n: batch.column(n).to_pylist() for n in names}
        return [codec.encode_example([(n, kinds[n], _values(kinds[n], cols[n][i]))
                                      for n in names]) for i in range(batch.num_rows)]
    features = []
    for n in names:
        col = batch.column(n)
        if pa.types.is_list(col.type) or pa.types.is_large_list(col.type):
            raw = col.offsets.to_numpy()
            offsets = raw - raw[0]
            flat = col.flatten().fill_null(0).to_numpy(zero_copy_only=False)
            nulls = col.is_null().to_numpy(zero_copy_only=False)
            if nulls.any():
                lengths = np.diff(offsets)
                lengths[nulls] = 0
                offsets = np.concatenate([[0], np.cumsum(lengths)])
        else:
            flat = col.fill_null(0).to_numpy(zero_copy_only=False)
            offsets = np.arange(batch.num_rows + 1)
        features.append((n, kinds[n], flat, offsets))
    return codec.encode_examples(features)


@dataclass
class _Written(WriterCommitMessage):
    files: list


class _Writer(DataSourceArrowWriter):
    def __init__(self, options, schema: StructType):
        self.path = options["path"].rstrip("/")
        self.split = options.get("splitColumn")
        self.job = uuid.uuid4().hex[:12]
        self.features = [f.name for f in schema.fields if f.name != self.split]

    def _remove_all_but(self, kept: set[str]) -> None:
        """Delete the job's files, hidden ones of failed attempts included, except ``kept``."""
        filesystem, path = open_folder(self.path)
        filesystem.create_dir(path, recursive=True)
        for file in list_files(filesystem, path, hidden=True):
            if f"part-{self.job}-" in file.base_name and file.path not in kept:
                filesystem.delete_file(file.path)

    def write(self, iterator) -> _Written:
        filesystem, path = open_folder(self.path)
        task = uuid.uuid4().hex[:8]
        payloads: dict[str, list[bytes]] = {}
        streams: dict[str, tuple] = {}

        def flush(split: str) -> None:
            if not payloads.get(split):
                return
            if split not in streams:
                folder = f"{path}/{split}" if split else path
                filesystem.create_dir(folder, recursive=True)
                name = f"part-{self.job}-{task}{SUFFIX}"
                tmp = f"{folder}/.{name}.tmp"
                sink = filesystem.open_output_stream(tmp, compression=None)
                streams[split] = (tmp, f"{folder}/{name}", sink,
                                  gzip.GzipFile(fileobj=sink, mode="wb", compresslevel=6))
            streams[split][3].write(codec.frame_records(payloads[split]))
            payloads[split] = []

        for batch in iterator:
            splits = (batch.column(self.split).to_pylist() if self.split
                      else [""] * batch.num_rows)
            examples = _encode_batch(batch, self.features)
            for i in range(batch.num_rows):
                payloads.setdefault(splits[i] or "", []).append(examples[i])
            for split in list(payloads):
                flush(split)
        done = []
        for tmp, final, sink, stream in streams.values():
            stream.close()
            sink.close()
            filesystem.move(tmp, final)
            done.append(final)
        return _Written(done)

    def commit(self, messages) -> None:
        self._remove_all_but({f for m in messages if m is not None for f in m.files})

    def abort(self, messages) -> None:
        self._remove_all_but(set())


class _Reader(DataSourceReader):
    def __init__(self, options, schema: StructType):
        self.path = options["path"].rstrip("/")
        self.schema = schema
        self.verify = options.get("verifyChecksums", "true").lower() == "true"
        self.splits = set(filter(None, options.get("splits", "").split(",")))

    def partitions(self):
        filesystem, path = open_folder(self.path)
        return [InputPartition(f.path) for f in list_files(filesystem, path, ".gz")
                if not self.splits or _folder(f.path) in self.splits]

    def read(self, partition):
        path = partition.value
        name = path.rpartition("/")[2]
        filesystem, _ = open_folder(self.path)
        start = 0
        with filesystem.open_input_file(path) as f, gzip.GzipFile(fileobj=f) as plain:
            for block in codec.record_blocks(plain, self.verify):
                for at in range(0, len(block), _READ_BATCH):
                    chunk = block[at:at + _READ_BATCH]
                    yield self._batch([codec.decode_example(p) for p in chunk], path, name, start)
                    start += len(chunk)

    def _batch(self, decoded, path: str, name: str, start: int) -> pa.RecordBatch:
        """Decoded examples, of which the first is record ``start`` of its file, as an Arrow batch."""
        arrays = []
        for field in self.schema.fields:
            if field.name == "split":
                arrays.append(pa.array([_folder(path)] * len(decoded), pa.string()))
            elif field.name == "file" and "file" not in decoded[0]:
                arrays.append(pa.array([name] * len(decoded), pa.string()))
            elif field.name == "record" and "record" not in decoded[0]:
                arrays.append(pa.array(np.arange(start, start + len(decoded)), pa.int64()))
            else:
                arrays.append(_column(field, decoded, path, start))
        return pa.RecordBatch.from_arrays(arrays, names=[f.name for f in self.schema.fields])


def _folder(path: str) -> str:
    """Name of the folder that holds a file."""
    return path.rpartition("/")[0].rpartition("/")[2]


_READ_BATCH = 4096


def _column(field, decoded, path, start) -> pa.Array:
    """One schema column of decoded examples as an Arrow array."""
    values = [_typed(field, feats, path, start + i) for i, feats in enumerate(decoded)]
    t = field.dataType
    if isinstance(t, ArrayType):
        item = pa.float32() if isinstance(t.elementType, FloatType) else pa.int64()
        lengths = np.array([len(v) for v in values], dtype=np.int64)
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        flat = (np.concatenate(values) if values else np.zeros(0)).astype(
            np.float32 if item == pa.float32() else np.int64)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, item))
    if isinstance(t, LongType):
        return pa.array(values, pa.int64())
    return pa.array(values, pa.string())


def _typed(field, feats, path, i):
    """Values of one feature, checked against the schema: an array for list columns, a
    scalar for bigint and string columns."""
    if field.name not in feats:
        raise ValueError(f"{path} record {i}: feature {field.name} is missing")
    kind, values = feats[field.name]
    t = field.dataType
    if isinstance(t, ArrayType):
        want = codec.FLOAT if isinstance(t.elementType, FloatType) else codec.INT64
        if kind != want and len(values):
            raise ValueError(f"{path} record {i}: feature {field.name} is {kind}, not {want}")
        return np.asarray(values, dtype=np.float32 if want == codec.FLOAT else np.int64)
    if isinstance(t, LongType):
        if len(values) != 1:
            raise ValueError(f"{path} record {i}: feature {field.name} has {len(values)} values")
        return int(values[0])
    if isinstance(t, StringType):
        return b"".join(values).decode() if kind == codec.BYTES else None
    raise TypeError(f"unsupported column type {t}")


class RecordFiles(DataSource):
    """gzip record files of examples, one folder per split."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        raise ValueError("give the read schema with .schema(...)")

    def reader(self, schema: StructType) -> _Reader:
        return _Reader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> _Writer:
        if overwrite:
            raise ValueError("record files are written once to a fresh folder; use append")
        return _Writer(self.options, schema)


def register(spark) -> None:
    """Register the data source with the session and ship the package to workers."""
    from seqforge.session import ship_package
    ship_package(spark)
    spark.dataSource.register(RecordFiles)


def write_records(df, path: str, split_column: str | None = "split") -> None:
    """Write ``df`` as record files under ``path`` (one folder per split value)."""
    register(df.sparkSession)
    w = df.write.format(FORMAT).mode("append").option("path", path)
    if split_column:
        w = w.option("splitColumn", split_column)
    w.save()


def read_records(spark, path: str, schema: str | StructType, splits: Sequence[str] = ()):
    """Read the record files under ``path``, or only those of ``splits``, with the given feature schema."""
    register(spark)
    return spark.read.format(FORMAT).schema(schema).option("splits", ",".join(splits)).load(path)


def read_split(spark, path: str, split: str, schema: str):
    """Records of one split with its name as a column; the files of other splits stay unopened."""
    return read_records(spark, path, f"{schema}, split string", [split])

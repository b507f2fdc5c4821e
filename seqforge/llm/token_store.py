"""Token files: every document's ids compressed on their own with one shared dictionary.

A store is a folder of two Parquet tables.

``dictionary``: one row with the zstandard dictionary, its SHA-256 and the byte width of an id.
``shards``: documents in ascending id order.  A row holds a run of documents: their ids, the end of
each one's frame in ``payload``, their token counts, and the hash of the dictionary that the frames
need.  A single short document is read by its shard's id range and its frame's offsets; no other
frame is decompressed.

Small documents compress badly alone; the dictionary gives them the common id sequences.  It is
trained on a bounded sample of documents; all documents are stored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqforge.llm.tokens import encoder
from seqforge.session import ship_package, shuffle_partitions

#: Documents, and characters of the longest one, that the dictionary is trained on.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 2000, 20_000
DICTIONARY_BYTES = 112_640
LEVEL = 3
#: A shard is closed when its frames hold so many bytes.
SHARD_BYTES = 4 << 20
_BATCH_BYTES = 8 << 20
_SHARD = ("part int, shard int, start bigint, dictionary_hash string, first_doc bigint, "
          "last_doc bigint, doc_ids array<bigint>, frame_ends array<bigint>, "
          "token_counts array<bigint>, payload binary")


def _encode(path: str, dtype: str, end: int, batches: Iterator[pa.RecordBatch]):
    encode, last = encoder(path, dtype).encode, np.asarray([end], dtype).tobytes()
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [pa.array([encode(t.as_py() or "") + last for t in batch.column(0)], pa.binary())],
            ["ids"])


def _train(docs: DataFrame, path: str, dtype: str, end: int) -> bytes:
    """A dictionary from a bounded sample, or none if the sample is too small to train on."""
    chosen = (docs.where(F.coalesce(F.length("text"), F.lit(0)) <= SAMPLE_CHARS)
              .select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS))
    ids = [r[0] for r in chosen.collect() if r[0] is not None]
    sample = (docs.where(F.col("doc_id").isin(ids)).where(F.length("text") <= SAMPLE_CHARS)
              .select("text").limit(SAMPLE_DOCUMENTS)
              .mapInArrow(partial(_encode, path, dtype, end), "ids binary"))
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, [bytes(r[0]) for r in sample.collect()]).as_bytes()
    except zstandard.ZstdError:
        return b""


def _codec(dictionary: bytes) -> dict:
    if not dictionary:
        return {}
    shared = zstandard.ZstdCompressionDict(dictionary)
    shared.precompute_compress(level=LEVEL)  # else every document would digest it anew
    return {"dict_data": shared}


def _compress(path: str, dtype: str, end: int, dictionary: bytes, bounds: np.ndarray,
              batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, text`` to ``part, doc_id, tokens, frame``; parts are ranges of ids."""
    encode, last = encoder(path, dtype).encode, np.asarray([end], dtype).tobytes()
    compress = zstandard.ZstdCompressor(level=LEVEL, **_codec(dictionary)).compress
    width = np.dtype(dtype).itemsize
    for batch in batches:
        counts, frames = [], []
        for text in batch.column(1):
            ids = encode(text.as_py() or "") + last
            counts.append(len(ids) // width)
            frames.append(compress(ids))
        low = np.iinfo(np.int64).min
        parts = np.searchsorted(bounds, batch.column(0).fill_null(low).to_numpy(), side="right")
        yield pa.RecordBatch.from_arrays(
            [pa.array(parts, pa.int32()), batch.column(0), pa.array(counts, pa.int64()),
             pa.array(frames, pa.binary())], ["part", "doc_id", "tokens", "frame"])


def _shards(dictionary_hash: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted documents of one part to shard rows; ``start`` counts the part's tokens before."""
    schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("start", pa.int64()),
                        ("dictionary_hash", pa.string()), ("first_doc", pa.int64()),
                        ("last_doc", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("frame_ends", pa.list_(pa.int64())),
                        ("token_counts", pa.list_(pa.int64())), ("payload", pa.binary())])
    shard, start, part = 0, 0, None
    docs, ends, counts, frames = [], [], [], []

    def close() -> pa.RecordBatch:
        known = [d for d in docs if d is not None]
        row = {"part": part, "shard": shard, "start": start, "dictionary_hash": dictionary_hash,
               "first_doc": known[0] if known else None, "last_doc": known[-1] if known else None,
               "doc_ids": docs, "frame_ends": ends, "token_counts": counts,
               "payload": b"".join(frames)}
        return pa.RecordBatch.from_pylist([row], schema)

    for batch in batches:
        for p, doc, tokens, frame in zip(*(c.to_pylist() for c in batch.columns)):
            part = p
            docs.append(doc)
            counts.append(tokens)
            frames.append(frame)
            ends.append((ends[-1] if ends else 0) + len(frame))
            if ends[-1] >= SHARD_BYTES:
                yield close()
                shard, start = shard + 1, start + sum(counts)
                docs, ends, counts, frames = [], [], [], []
    if docs:
        yield close()


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1,
                 vocabulary: int = 1 << 16) -> None:
    """Encode every whole text of ``docs`` and write the store to the fresh ``folder``.

    A null text counts as empty.  ``end_id`` ends each document.  Rows with a null id come first;
    rows that repeat an id follow each other.  An empty table writes a store without shards.
    """
    spark = docs.sparkSession
    ship_package(spark)
    dtype = "<u2" if vocabulary <= 1 << 16 else "<u4"
    dictionary = _train(docs, tokenizer, dtype, end_id)
    key = hashlib.sha256(dictionary).hexdigest()
    parts = shuffle_partitions(spark)
    bounds = np.unique(np.asarray(docs.approxQuantile(
        "doc_id", [i / parts for i in range(1, parts)], 0.1 / parts), dtype=np.int64))
    frames = docs.select("doc_id", "text").mapInArrow(
        partial(_compress, tokenizer, dtype, end_id, dictionary, bounds),
        "part int, doc_id bigint, tokens bigint, frame binary")
    (frames.repartitionById(parts, "part").sortWithinPartitions("doc_id", "tokens", "frame")
     .mapInArrow(partial(_shards, key), _SHARD).write.parquet(f"{folder}/shards"))
    spark.createDataFrame([(key, bytearray(dictionary), dtype)],
                          "hash string, dictionary binary, dtype string"
                          ).coalesce(1).write.parquet(f"{folder}/dictionary")


def _decode(dictionary: bytes, key: str, dtype: str, wanted: frozenset | None,
            batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor(**_codec(dictionary)).decompress
    names = ["part", "doc_id", "start", "ids"]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    for batch in batches:
        for i in range(batch.num_rows):
            row = {n: batch.column(n)[i] for n in batch.schema.names}
            if row["dictionary_hash"].as_py() != key:
                raise ValueError("a shard was written with another dictionary")
            payload, start, low = row["payload"].as_buffer(), row["start"].as_py(), 0
            out, held = [], 0
            for doc, end, count in zip(*(row[c].as_py() for c in
                                         ("doc_ids", "frame_ends", "token_counts"))):
                if wanted is None or doc in wanted:
                    ids = np.frombuffer(decompress(payload[low:end]), dtype).astype("<u4")
                    out.append((row["part"].as_py(), doc, start, ids.tobytes()))
                    held += ids.nbytes
                low, start = end, start + count
                if held >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(list(c), t) for c, t in zip(zip(*out), types)], names)
                    out, held = [], 0
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), t) for c, t in zip(zip(*out), types)], names)


def read_tokens(spark: SparkSession, folder: str,
                doc_ids: Iterable[int] | None = None) -> DataFrame:
    """``doc_id, start, ids`` of all documents, or of the given ones only.

    ``start`` counts the ids of all documents before this one; ``ids`` holds little-endian unsigned
    32-bit ids.  With ``doc_ids``, shards whose range holds none of them are not read.
    """
    ship_package(spark)
    stored = spark.read.parquet(f"{folder}/dictionary").first()
    shards = spark.read.parquet(f"{folder}/shards")
    # One row per part, so as many as the store was written with partitions.
    tokens = shards.groupBy("part").agg(F.sum(F.expr(
        "aggregate(token_counts, 0L, (a, b) -> a + b)")).alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tokens.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0))
                            .alias("before"))
    wanted = None
    if doc_ids is not None:
        wanted = frozenset(doc_ids)
        if not wanted:
            shards = shards.limit(0)
        else:
            shards = shards.where((F.col("last_doc") >= min(wanted))
                                  & (F.col("first_doc") <= max(wanted)))
    decoded = shards.mapInArrow(
        partial(_decode, bytes(stored["dictionary"]), stored["hash"], stored["dtype"], wanted),
        "part int, doc_id bigint, start bigint, ids binary")
    return decoded.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document: its place among all ids, its length and its checksum."""
    return read_tokens(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))

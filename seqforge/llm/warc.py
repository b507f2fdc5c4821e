"""Web archives (WARC 1.1) as a Spark data source, and an archive writer without repeated payloads.

Reading: ``read_archives(spark, folder, record_type="response")``.  Files are the input partitions.  A
reader parses a record's headers first.  Predicates given there on ``record_type``, ``record_id``, ``target_uri``,
``payload_digest`` and ``refers_to`` are pushed down and tested on the headers, and the content of a
record that fails them is not decoded: compressed records written here carry their length in the
gzip header (the skip-length field of the format), so the reader jumps over them; those of other
writers are inflated and thrown away.  With ``payload=False`` no content is decoded at all.

Writing: ``write_archives(pages, folder)``.  Of pages with equal payloads the one with the smallest
id is stored as a response; the others become revisit records that refer to it.

A task writes to a hidden file and moves it into place when it ends.  Files of attempts that did
not count are removed at the end of the job, so a lost executor leaves nothing behind.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo,
                                    In, InputPartition, WriterCommitMessage)

from seqforge.session import ship_package
from seqforge.sources.filesystem import list_files, open_folder

FORMAT = "web_archive"
SUFFIX = ".warc.gz"
SCHEMA = ("record_id string, record_type string, target_uri string, record_date string, "
          "refers_to string, payload_digest string, payload_bytes bigint, payload binary")
#: Columns that predicates can be pushed down on, and their headers.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type",
           "target_uri": "warc-target-uri", "record_date": "warc-date",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A task starts a new file when its current one holds so many bytes.
FILE_BYTES = 256 << 20
_READ_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20


def base32_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _member(record: bytes) -> bytes:
    """One gzip member with the compressed and plain length in its header."""
    deflate = zlib.compressobj(6, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = deflate.compress(record) + deflate.flush()
    total = 10 + 2 + 12 + len(body) + 8
    return b"".join((b"\x1f\x8b\x08\x04\0\0\0\0\0\xff", struct.pack("<H", 12), b"sl",
                     struct.pack("<HII", 8, total, len(record) & 0xFFFFFFFF), body,
                     struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)))


def _record(row: dict) -> bytes:
    """A WARC record of a page: with its payload, or a revisit if ``refers_to`` is set."""
    payload = (row["payload"] or "").encode()
    revisit = row["refers_to"] is not None
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
               f"WARC-Record-ID: <{row['record_id']}>", f"WARC-Date: {row['record_date']}"]
    if row["target_uri"] is not None:
        headers.append("WARC-Target-URI: " + urllib.parse.quote(
            row["target_uri"], safe="".join(map(chr, range(0x21, 0x7F)))))
    headers.append(f"WARC-Payload-Digest: sha1:{base32_digest(payload)}")
    if revisit:
        headers += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <{row['refers_to']}>"]
    headers += ["Content-Type: application/http; msgtype=response",
                f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@dataclass
class _Written(WriterCommitMessage):
    files: list[str] = field(default_factory=list)


class _Writer(DataSourceArrowWriter):
    def __init__(self, location: str):
        self.location, self.job = location, uuid.uuid4().hex[:12]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        filesystem, path = open_folder(self.location)
        filesystem.create_dir(path, recursive=True)
        done, sink, hidden, size = _Written(), None, "", 0

        def close() -> None:
            sink.close()
            filesystem.move(hidden, hidden.replace("/.part-", "/part-"))
            done.files.append(hidden.rpartition("/.")[2])

        for batch in iterator:
            for i in range(batch.num_rows):
                if sink is None:
                    hidden = f"{path}/.part-{self.job}-{uuid.uuid4().hex[:12]}{SUFFIX}"
                    sink, size = filesystem.open_output_stream(hidden, compression=None), 0
                member = _member(_record(batch.slice(i, 1).to_pylist()[0]))
                sink.write(member)
                size += len(member)
                if size >= FILE_BYTES:
                    close()
                    sink = None
        if sink is not None:
            close()
        return done

    def _remove_all_but(self, kept: set[str]) -> None:
        filesystem, path = open_folder(self.location)
        filesystem.create_dir(path, recursive=True)
        for file in list_files(filesystem, path, SUFFIX, hidden=True):
            if f"part-{self.job}-" in file.base_name and file.base_name not in kept:
                filesystem.delete_file(file.path)

    def commit(self, messages) -> None:
        self._remove_all_but({name for m in messages if m is not None for name in m.files})

    def abort(self, messages) -> None:
        self._remove_all_but(set())


class _Member:
    """A gzip member that is inflated only as far as it is read."""

    def __init__(self, source, head: bytes):
        self.source, self.pending = source, head
        self.length = 0
        if len(head) >= 24 and head[3] & 4 and head[12:14] == b"sl":
            self.length = struct.unpack("<I", head[16:20])[0]
        self.inflate, self.taken, self.plain = zlib.decompressobj(31), 0, b""

    def fill(self, size: int) -> None:
        """Inflate until ``plain`` holds ``size`` bytes or the member ends."""
        parts, held = [self.plain], len(self.plain)
        while held < size and not self.inflate.eof:
            if not self.pending:
                self.pending = self.source.read(_READ_BYTES)
                if not self.pending:
                    raise ValueError("the archive ends within a record")
            before = len(self.pending)
            parts.append(self.inflate.decompress(self.pending, size - held))
            held += len(parts[-1])
            self.pending = self.inflate.unconsumed_tail or self.inflate.unused_data
            self.taken += before - len(self.pending)
        self.plain = b"".join(parts)

    def rest(self) -> bytes:
        """Go past the member; returns what was already read of the next ones."""
        if self.length and not self.inflate.eof:
            left = self.length - self.taken
            if left <= len(self.pending):
                return self.pending[left:]
            self.source.seek(left - len(self.pending), 1)
            return b""
        while not self.inflate.eof:
            self.plain = b""
            self.fill(_READ_BYTES)
        return self.pending


def _parse(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    pairs = (line.partition(":") for line in lines[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _value(headers: dict[str, str], column: str) -> str | None:
    value = headers.get(HEADERS[column])
    if value is None:
        return None
    if column == "payload_digest":
        return value.removeprefix("sha1:")
    return value.removeprefix("<").removesuffix(">")


class _Source:
    """A file read forward, with seeks relative to the current place."""

    def __init__(self, file):
        self.file = file

    def read(self, size: int) -> bytes:
        return self.file.read(size)

    def seek(self, offset: int, whence: int) -> None:
        self.file.seek(offset, whence)


class _Reader(DataSourceReader):
    def __init__(self, location: str, with_payload: bool, lasting: dict[str, list[str]]):
        self.location, self.with_payload, self.lasting = location, with_payload, lasting
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters):
        """Take up predicates that hold for every use of the DataFrame.

        Spark keeps one read plan per loaded DataFrame, so a predicate of one query would also hold for
        the next.  Spark applies all of them again.
        """
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1:
                values = frozenset(f.value if isinstance(f, In) else [f.value])
                if values == frozenset(self.lasting.get(f.attribute[0], ())):
                    self.wanted.append((f.attribute[0], values))
            yield f

    def partitions(self):
        filesystem, path = open_folder(self.location)
        return [InputPartition(f.path) for f in list_files(filesystem, path, SUFFIX)]

    def read(self, partition):
        if partition is None:
            return
        filesystem, _ = open_folder(self.location)
        schema = pa.schema([(c, pa.string()) for c in
                            ("record_id", "record_type", "target_uri", "record_date", "refers_to",
                             "payload_digest")]
                           + [("payload_bytes", pa.int64()), ("payload", pa.binary())])
        rows, held = [], 0
        with filesystem.open_input_file(partition.value) as file:
            for row in self._records(_Source(file)):
                rows.append(row)
                held += 1000 + len(row["payload"] or b"")
                if held >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _records(self, source: _Source) -> Iterator[dict]:
        pending = source.read(_READ_BYTES)
        while pending:
            if len(pending) < 24:
                pending += source.read(_READ_BYTES)
            member = _Member(source, pending)
            want, end = 4096, -1
            while end < 0:
                member.fill(want)
                end = member.plain.find(b"\r\n\r\n")
                if end < 0 and member.inflate.eof:
                    raise ValueError("a record has no end of headers")
                want *= 2
            headers = _parse(member.plain[:end])
            if all(_value(headers, c) in values for c, values in self.wanted):
                yield self._row(headers, member, end + 4)
            pending = member.rest() or source.read(_READ_BYTES)

    def _row(self, headers: dict[str, str], member: _Member, start: int) -> dict:
        row = {c: _value(headers, c) for c in HEADERS} | {"payload_bytes": None, "payload": None}
        length = int(headers["content-length"])
        if "application/http" not in headers.get("content-type", ""):
            return row
        want, end = 4096, -1
        while end < 0 and want < 2 * (length + 4096):
            member.fill(start + min(want, length))
            end = member.plain.find(b"\r\n\r\n", start)
            want *= 2
        if end < 0:
            return row
        http = _parse(member.plain[start:end])
        is_whole = row["record_type"] != "revisit"
        stored = length - (end + 4 - start)
        row["payload_bytes"] = stored if is_whole else int(http.get("content-length", 0))
        if self.with_payload and is_whole:
            member.fill(start + length)
            row["payload"] = member.plain[end + 4:start + length]
            if row["payload_digest"] not in (None, base32_digest(row["payload"])):
                raise ValueError(f"record {row['record_id']}: the payload differs from its digest")
        return row


class WebArchive(DataSource):
    """Compressed WARC files of a folder."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> _Reader:
        return _Reader(self.options["path"], self.options.get("payload", "true") == "true",
                       json.loads(self.options.get("wanted", "{}")))

    def writer(self, schema, overwrite: bool) -> _Writer:
        if overwrite:
            raise ValueError("archives are written once to a fresh folder; use append")
        return _Writer(self.options["path"])


def _register(spark: SparkSession) -> None:
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WebArchive)


def read_archives(spark: SparkSession, folder: str, payload: bool = True,
                  **wanted: str | list[str]) -> DataFrame:
    """The records of the archives below ``folder``; payloads are checked against their digests.

    ``wanted`` gives the allowed values of header columns, as in ``record_type="response"``.  These
    predicates are pushed down: of other records only the headers are read.
    """
    _register(spark)
    allowed = {c: [v] if isinstance(v, str) else list(v) for c, v in wanted.items()}
    if not allowed.keys() <= HEADERS.keys():
        raise ValueError(f"only {', '.join(HEADERS)} can be chosen by")
    records = (spark.read.format(FORMAT).option("payload", str(payload).lower())
               .option("wanted", json.dumps(allowed)).load(folder))
    for column, values in allowed.items():
        records = records.where(F.col(column).isin(values))
    return records


def first_copies(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: of pages with equal html, the smallest id, null on that page itself.

    Null html counts as empty.  Payloads under ``min_bytes`` never refer to another page.  Rows that
    repeat the smallest id count as first copies too.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    digests = (pages.select("page_id", F.sha2(html, 256).alias("digest"),
                            F.octet_length(html).alias("bytes"))
               .where((F.col("bytes") >= min_bytes) & F.col("page_id").isNotNull()))
    first = (digests.groupBy("digest").agg(F.min("page_id").alias("first_id"),
                                           F.count(F.lit(1)).alias("n")).where("n > 1"))
    # Dealt by another key first, so that Spark can split the join's largest groups over tasks.
    later = (digests.join(first.repartition("first_id"), "digest")
             .where("page_id <> first_id")
             .select(F.col("page_id").alias("_page"), F.col("first_id").alias("refers_to"))
             .distinct())
    return pages.drop("refers_to").join(later, pages["page_id"] == later["_page"], "left").drop("_page")


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``page_id, url, html`` rows as archives; record ids are ``urn:page:<page_id>``.

    A null url leaves out the target header.  Characters outside printable ASCII in a url are
    percent-encoded.  An empty table writes an empty folder.
    """
    _register(pages.sparkSession)
    urn = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    rows = first_copies(pages, min_bytes).select(
        F.coalesce(urn("page_id"), F.lit("urn:page:")).alias("record_id"),
        F.lit(date).alias("record_date"), F.col("url").alias("target_uri"),
        urn("refers_to").alias("refers_to"), F.col("html").alias("payload"))
    rows.write.format(FORMAT).mode("append").option("path", folder).save()


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per archived page, read back: size and digest of its payload, and what it repeats."""
    records = read_archives(spark, folder)
    page = lambda c: F.nullif(F.replace(F.col(c), F.lit("urn:page:")), F.lit("")).cast("long")
    return records.where(F.col("record_type").isin("response", "revisit")).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        "payload_digest", "record_type", page("refers_to").alias("refers_to"))

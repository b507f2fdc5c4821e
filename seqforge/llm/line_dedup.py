"""Repeated passages: runs of lines that occur in more than one place, found through chunks.

A chunk starts at lines that a rolling hash over line hashes chooses, and ends at the first line with
which it has more than ``PASSAGE_WORDS`` words.  Both depend only on lines inside the chunk, so a
passage gives the same chunks whatever stands around it.  Several bits of the hash, each like a hash
with another seed, may choose a line; so hardly any passage is without a chunk of its own.

Chunks that occur twice are compared byte for byte.  Then each copy grows line by line in both
directions, as long as its neighbours equal those of the first place.  Short lines that many texts
share, such as closing braces in source code, are no passage by themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqforge.llm.prefilter import likely_in, with_hits
from seqforge.session import checkpoint_dir, ship_package

#: A passage has more words than this, in one line or several.
PASSAGE_WORDS = 50
#: Bits of the rolling hash, any of which makes a line the start of a chunk.
SEEDS = 4
#: Lines on each side by which a copy may grow beyond a chunk; the next chunk takes over from there.
GROWTH = 8
#: Characters of passages after which a task sends on what it has.
_SEND = 16 << 20
_FACTOR, _MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1
_FIELDS = {"chunk": ("digest binary, doc_id bigint, line int, lines int",
                     [pa.binary(), pa.int64(), pa.int32(), pa.int32()])}
_FIELDS["text"] = "digest binary, passage string", [pa.binary(), pa.string()]
_FIELDS["around"] = (
    _FIELDS["chunk"][0] + ", before array<bigint>, before_lines array<int>, after array<bigint>, "
    "after_lines array<int>",
    _FIELDS["chunk"][1] + [pa.list_(pa.int64()), pa.list_(pa.int32())] * 2)


def chunks(lines: list[str]) -> Iterator[tuple[int, int, list[int], list[int], bytes]]:
    """First and last place of every chunk among the lines with text, these lines' places and hashes,
    and the chunk's digest, which covers blank lines inside it too."""
    places = [i for i, line in enumerate(lines) if line and not line.isspace()]
    digests = [xxhash.xxh128_digest(lines[i].encode()) for i in places]
    hashes = [int.from_bytes(d[:8], "little", signed=True) for d in digests]
    words = [len(lines[i].split()) for i in places]
    last, held = -1, 0
    for first, own in enumerate(words):
        while held <= PASSAGE_WORDS and last + 1 < len(words):
            last += 1
            held += words[last]
        if held <= PASSAGE_WORDS:
            return
        if first < last:
            rolling = (hashes[first] * _FACTOR + hashes[first + 1]) * _FACTOR & _MASK
        # A long line is a passage by itself, whatever follows.
        if first == last or rolling >> (64 - SEEDS):
            blank = [b - a for a, b in zip(places[first:last], places[first + 1:last + 1])]
            yield first, last, places, hashes, xxhash.xxh128_digest(
                b"".join(digests[first:last + 1]) + repr(blank).encode())
        held -= own


def _find(kind: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, text`` to chunks, with their text or the lines around them if ``kind`` asks for it."""
    types = _FIELDS[kind][1]
    names = [field.split()[0] for field in _FIELDS[kind][0].split(", ")]

    def send(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(c), t) for c, t in zip(zip(*rows) if rows else [[]] * len(types), types)], names)

    for batch in batches:
        rows, size = [], 0
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            lines = (text.as_py() or "").split("\n")
            for first, last, places, hashes, digest in chunks(lines):
                low, high = places[first], places[last] + 1
                if kind == "text":
                    rows.append((digest, "\n".join(lines[low:high])))
                    size += len(rows[-1][1])
                elif kind == "chunk":
                    rows.append((digest, doc, low, high - low))
                else:
                    before = slice(first - 1, first - 1 - GROWTH if first > GROWTH else None, -1)
                    before = slice(0, 0) if first == 0 else before
                    after = slice(last + 1, last + 1 + GROWTH)
                    rows.append((digest, doc, low, high - low, hashes[before], places[before],
                                 hashes[after], places[after]))
                if size > _SEND:
                    yield send(rows)
                    rows, size = [], 0
        yield send(rows)


def _grown(side: str, line: Column) -> Column:
    """The farthest place to which a copy grows on one side, or ``line`` if it does not grow."""
    same = F.zip_with(f"{side}", f"first_{side}", lambda x, y: F.coalesce(x == y, F.lit(False)))
    until = F.array_position(same, F.lit(False))
    steps = F.when(until > 0, until - 1).otherwise(F.size(same)).cast("int")
    return F.coalesce(F.get(f"{side}_lines", steps - 1), line)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, line, lines`` of passages that an earlier place (by document and line) has too.

    Only chunks whose digest occurs twice send their text through a shuffle, and each task sends equal
    texts once.  Should different texts share a digest, all of them stay.  Neighbouring lines are
    compared by 64-bit hashes.  A chunk that overlaps its own first place, as in a run of equal lines,
    is no copy of it.
    """
    checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    own = docs.where("doc_id is not null").select("doc_id", "text")
    find = lambda kind: own.mapInArrow(partial(_find, kind), _FIELDS[kind][0])
    place = F.struct("doc_id", "line")
    several = (find("chunk").groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
               .where("first < last").select("digest", "first").checkpoint())
    texts = likely_in(find("text"), ["digest"], several).distinct()
    equal = texts.groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).where("texts = 1")
    # Checkpointed, so that both sides are dealt anew and Spark can split the largest groups.
    first = several.join(equal.select("digest"), "digest").checkpoint()
    rows = likely_in(find("around"), ["digest"], first).join(first, "digest").checkpoint()
    origin = (rows.where("doc_id = first.doc_id and line = first.line")
              .select("digest", F.col("before").alias("first_before"), F.col("after").alias("first_after"))
              .dropDuplicates(["digest"]))
    copies = (rows.where("doc_id > first.doc_id or line >= first.line + lines").join(origin, "digest")
              .withColumn("end", F.col("line") + F.col("lines") - 1))
    inside = F.col("doc_id") == F.col("first.doc_id")
    return copies.select(
        "doc_id", F.when(inside, F.col("line")).otherwise(_grown("before", F.col("line"))).alias("line"),
        F.when(inside, F.col("end")).otherwise(_grown("after", F.col("end"))).alias("end")
    ).select("doc_id", "line", (F.col("end") - F.col("line") + 1).alias("lines"))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and how many lines went from each.

    Of equal passages the first one stays, by document and line; of passages that overlap, each line
    stays where it occurs first.  A null text stays null.  A text that consists of repeated passages only
    becomes empty.  Rows that repeat an id are treated alike.  The count is named ``removed_lines``, with
    underscores after it if ``docs`` has such a column.
    """
    count = "removed_lines"
    while count in docs.columns:
        count += "_"
    spans = (repeated_passages(docs).groupBy(F.col("doc_id").alias("_doc"))
             .agg(F.collect_set(F.struct("line", "lines")).alias("_spans")).checkpoint())
    marked = with_hits(docs, ["doc_id"], spans.select(F.col("_doc").alias("doc_id")))
    joined = marked.where("_hit").join(spans, F.col("doc_id") == F.col("_doc"), "left")
    every = F.sequence(F.lit(0), F.size(F.split("text", "\n", -1)) - 1)
    gone = F.flatten(F.transform("_spans", lambda s: F.sequence(
        s["line"], s["line"] + s["lines"] - 1)))
    # The lines stand in an array of their own, so that the text is split once and not per line.
    left = F.transform(F.array(F.split("text", "\n", -1)), lambda lines: F.array_join(
        F.transform(F.array_except(every, gone), lambda i: F.get(lines, i)), "\n"))[0]
    cut = F.col("_spans").isNotNull() & F.col("text").isNotNull()
    changed = (joined.withColumn(count, F.when(cut, F.size(F.array_intersect(every, gone))).otherwise(0))
               .withColumn("text", F.when(cut, left).otherwise(F.col("text"))))
    return (marked.where("not _hit").withColumn(count, F.lit(0)).select(*docs.columns, count)
            .unionAll(changed.select(*docs.columns, count)))

"""Which tokens of two tokenizers stand for the same bytes, and how usual each pairing is.

Both tokenizers cut the same bytes, a space and the text.  Where tokens of both end, a group ends;
inside a group, two tokens are linked if their bytes overlap.  How many documents hold a link between
two given tokens says how far one can stand for the other.  Those counts come from inverted bitmaps:

1. Documents are numbered within segments.  For each pair of tokens and segment, a bitmap marks the
   documents that link them.  A document that has the link several times is marked in further planes,
   one for each binary digit of the repetitions.
2. Together, the bitmaps of all segments are the pair's bitmap.  No document lies in two segments, so
   the bits set in the parts add up to the number of documents, and those of all planes, by their
   weight, to the number of links.
3. Every segment gets the counts of its own pairs back and adds them up for its documents.

A word's tokens do not depend on its neighbours, so each worker keeps what it found for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqforge.session import checkpoint_dir, ship_package

#: Documents of a segment at most, and bytes of a bitmap over them.
SEGMENT, BITMAP = 8192, 1024
#: Links after which a segment ends early.
SEGMENT_LINKS = 8_000_000
#: Words that a worker remembers before it starts anew, and characters aligned at once.
CACHE_WORDS, STRETCH = 500_000, 2 << 20
_PLACE_BITS = SEGMENT.bit_length() - 1
#: White space other than the space and the line break.
_ODD_SPACE = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]
_COLUMNS = pa.schema([
    ("segment", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()),
    ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string()),
    ("a", pa.int32()), ("b", pa.int32()), ("plane", pa.int32()), ("bits", pa.binary())])
_SCHEMA = ("segment bigint, place int, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, "
           "n_links bigint, groups string, a int, b int, plane int, bits binary")


def _byte_level() -> dict[str, int]:
    """The byte that each character of a byte-level token stands for: printable characters of
    Latin-1 for themselves, then U+0100 and on for the other bytes in ascending order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class TokenizerPair:
    """Token ids of both tokenizers for a text, special strings being ordinary text, and the bytes
    that each id stands for."""

    def __init__(self, byte_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(byte_file)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=piece_file)
        level = _byte_level()
        tokens = [self._a.id_to_token(i) or "" for i in range(self._a.get_vocab_size())]
        self.bytes_a = [bytes(map(level.get, t)) if all(c in level for c in t) else t.encode()
                        for t in tokens]
        pieces = range(self._b.get_piece_size())
        self.bytes_b = [bytes([int(p[3:-1], 16)]) if self._b.is_byte(i)
                        else p.replace("▁", " ").encode()
                        for i, p in zip(pieces, map(self._b.id_to_piece, pieces))]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``text``, which starts with a space that the second tokenizer adds itself."""
        a = self._a.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return np.array(a, np.int64), np.array(self._b.encode(text[1:]), np.int64)


@dataclass
class Aligned:
    """What some parts of a text have: numbers of tokens and groups, groups as text, and links."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[str]
    #: Where each part's links start, one more for the end, and the links as ``a << b_bits | b``.
    starts: np.ndarray
    links: np.ndarray


class Aligner:
    """Aligns words and whole texts, and remembers the words."""

    def __init__(self, byte_file: str, piece_file: str):
        self.pair = TokenizerPair(byte_file, piece_file)
        self.sizes = [np.array([len(t) for t in table], np.int64)
                      for table in (self.pair.bytes_a, self.pair.bytes_b)]
        self.names = np.array([str(i) for i in range(max(map(len, self.sizes)))], dtype=object)
        self.b_bits = len(self.pair.bytes_b).bit_length()
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.texts: list[str] = []
        self.table: Aligned | None = None

    def align(self, parts: list[str]) -> Aligned | None:
        """Align ``parts``, whose borders are borders of tokens too; none if any bytes get lost."""
        text = "".join(parts)
        a, b = self.pair.encode(text)
        raw = text.encode()
        for ids, table in ((a, self.pair.bytes_a), (b, self.pair.bytes_b)):
            if b"".join(map(table.__getitem__, ids.tolist())) != raw:
                return None
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        twice = ends[1:] == ends[:-1]
        both, ends = ends[1:][twice], ends[np.append(True, ~twice)]
        # Every stretch between two ends lies in one token of each side: it is their one link.
        links = (a[np.searchsorted(ends_a, ends)] << self.b_bits) | b[np.searchsorted(ends_b, ends)]
        group_a, group_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
        borders = np.cumsum([len(p.encode()) for p in parts])
        upto = [np.searchsorted(x, borders, "right") for x in (ends_a, ends_b, both, ends)]
        # Each token's name and the sign after it, those of the first tokenizer first in a group.
        last_a, last_b = (np.append(g[1:] != g[:-1], True) for g in (group_a, group_b))
        names = np.concatenate([self.names[a] + np.where(last_a, "|", ",").astype(object),
                                self.names[b] + np.where(last_b, ";", ",").astype(object)])
        # A line break after its last sign cuts the joined names into those of each part.
        names[len(a) + upto[1] - 1] += "\n"
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        n_a, n_b, n_groups = (np.diff(x, prepend=0) for x in upto[:3])
        return Aligned(n_a, n_b, n_groups, "".join(names[order].tolist()).split("\n")[:-1],
                       np.append(0, upto[3]), links)

    def _learn(self, words: list[str]) -> None:
        """Align words, each after a space or with its own line break.  A text cannot start with a line
        break, so a known word is put before one."""
        whole = ["a", *words] if words[0][0] == "\n" else words
        found = self.align([w if w[0] == "\n" else " " + w for w in whole])
        if found is None and len(words) == 1:
            self.known[words[0]] = -1
        elif found is None:
            # Some word loses bytes: look for it in both halves.
            half = len(words) // 2
            self._learn(words[:half])
            self._learn(words[half:])
        else:
            self.known.update(zip(whole, range(len(self.texts), len(self.texts) + len(whole))))
            self.texts += found.groups
            old, self.table = self.table, found
            if old is not None:
                joined = {name: np.concatenate([getattr(old, name), getattr(found, name)])
                          for name in ("n_a", "n_b", "n_groups", "links")}
                self.table = Aligned(**joined, groups=[], starts=np.append(
                    old.starts, found.starts[1:] + old.starts[-1]))

    @staticmethod
    def words(text: str | None) -> list[str] | None:
        """The words of a text, each with the line break before it; none if there is white space on
        which a tokenizer may look at more than one word."""
        if (not text or "  " in text or "\n\n" in text or " \n" in text or "\n " in text
                or text[0] in " \n" or text[-1] in " \n" or "\0" in text
                or any(c in text for c in _ODD_SPACE)):
            return None
        return text.replace("\n", " \n").split(" ")

    def documents(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """For each text its numbers of tokens and groups, its groups as text, and its links.

        A text that is null, empty or changed by a tokenizer has none."""
        if len(self.texts) > CACHE_WORDS:
            self.forget()
        cut = list(map(self.words, texts))
        new = dict.fromkeys(w for words in cut if words for w in words if w not in self.known)
        if new:
            self._learn(["a", *new])
        table = self.table
        for text, words in zip(texts, cut):
            own = np.fromiter(map(self.known.get, words), np.int64, len(words)) if words else None
            if own is not None and own.min() >= 0:
                start, size = table.starts[own], table.starts[own + 1] - table.starts[own]
                places = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
                yield (int(table.n_a[own].sum()), int(table.n_b[own].sum()),
                       int(table.n_groups[own].sum()),
                       "".join(map(self.texts.__getitem__, own.tolist()))[:-1], table.links[places])
                continue
            whole = self.align([" " + text]) if text else None
            yield ((int(whole.n_a[0]), int(whole.n_b[0]), int(whole.n_groups[0]),
                    whole.groups[0][:-1], whole.links) if whole
                   else (0, 0, 0, "", np.zeros(0, np.int64)))


_aligners: dict[tuple[str, str], Aligner] = {}


def _rows(columns: dict[str, list]) -> pa.RecordBatch:
    """A batch with the given columns; all others are null."""
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type)
         for f in _COLUMNS], schema=_COLUMNS)


def _postings(segment: int, keys: np.ndarray, b_bits: int) -> Iterator[pa.RecordBatch]:
    """The bitmaps of a segment from its links, given as ``link << _PLACE_BITS | place``.

    Plane 0 marks the documents with a link.  Plane ``i`` marks those where binary digit ``i - 1`` of
    the number of further such links is 1.  Few documents are listed as 16-bit places instead.
    """
    if not len(keys):
        return
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    further = np.diff(first, append=len(keys)) - 1
    keys = keys[first]
    for plane in range(int(further.max()).bit_length() + 1):
        marked = keys if plane == 0 else keys[(further >> (plane - 1)) & 1 == 1]
        if not len(marked):
            continue
        links, places = marked >> _PLACE_BITS, (marked & (SEGMENT - 1)).astype("<u2")
        cuts = [0, *(np.flatnonzero(links[1:] != links[:-1]) + 1).tolist(), len(links)]
        bits = [places[low:high].tobytes() for low, high in zip(cuts, cuts[1:])]
        for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
            if 2 * (high - low) >= BITMAP:
                bitmap = np.zeros(SEGMENT, bool)
                bitmap[places[low:high]] = True
                bits[i] = np.packbits(bitmap).tobytes()
        own = links[cuts[:-1]]
        yield _rows({"segment": [segment] * len(own), "a": own >> b_bits,
                     "b": own & ((1 << b_bits) - 1), "plane": [plane] * len(own), "bits": bits})


def _align(files: tuple[str, str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, text`` to one row for each document and one for each bitmap."""
    from pyspark import TaskContext

    if files not in _aligners:
        _aligners[files] = Aligner(*files)
    aligner = _aligners[files]
    segment = TaskContext.get().partitionId() << 32
    place, held, links = 0, [], 0
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        sizes = np.cumsum(pc.binary_length(texts.fill_null("")).to_numpy().astype(np.int64))
        low = 0
        while low < batch.num_rows:
            if place == SEGMENT or links > SEGMENT_LINKS:
                yield from _postings(segment, np.concatenate(held), aligner.b_bits)
                segment, place, held, links = segment + 1, 0, [], 0
            limit = int(np.searchsorted(sizes, (sizes[low - 1] if low else 0) + STRETCH))
            high = min(max(low + 1, limit), low + SEGMENT - place, batch.num_rows)
            found = list(aligner.documents(texts[low:high].to_pylist()))
            held += [(own << _PLACE_BITS) | i for i, (*_, own) in enumerate(found, place)]
            n_links = [len(f[4]) for f in found]
            yield _rows({"segment": [segment] * len(found),
                         "place": list(range(place, place + len(found))),
                         "doc_id": ids[low:high], "n_links": n_links,
                         **{name: [f[i] for f in found]
                            for i, name in enumerate(("n_a", "n_b", "n_groups", "groups"))}})
            place, links, low = place + len(found), links + sum(n_links), high
    if held:
        yield from _postings(segment, np.concatenate(held), aligner.b_bits)


def align(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Alignment of every text of ``docs`` (``doc_id, text``), with its inverted bitmaps.

    ``byte_file`` is a byte-level tokenizer of the ``tokenizers`` library, ``piece_file`` one of
    ``sentencepiece`` that puts a space before each text.  Rows with a null ``plane`` are documents:
    ``segment, place, doc_id, n_a, n_b, n_groups, n_links, groups``, where ``groups`` names the ids as
    ``a1,a2|b1;a3|b2,b3``.  The other rows are bitmaps: ``segment, a, b, plane, bits``.

    A text that is null or empty, or whose tokens do not give back its bytes, has no tokens: its
    counts are 0 and ``groups`` is empty.  Repeated rows count each.  Read the result more than once
    only from a checkpoint or a table, as segments depend on how the rows are dealt.
    """
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        partial(_align, (byte_file, piece_file)), _SCHEMA)


def _marked() -> Column:
    """How many documents ``bits`` marks."""
    size = F.octet_length("bits")
    return F.when(size == BITMAP, F.bitmap_count("bits")).otherwise((size / 2).cast("bigint"))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, documents, links``: how many documents link two tokens, and how often in all."""
    weight = F.expr("shiftleft(1L, greatest(plane - 1, 0))")
    return (aligned.where("plane is not null").groupBy("a", "b")
            .agg(F.sum(F.when(F.col("plane") == 0, _marked()).otherwise(0)).alias("documents"),
                 F.sum(weight * _marked()).alias("links")))


def _add_up(group: pa.Table) -> pa.Table:
    """The counts and best links of a segment's documents, from its bitmaps and their counts."""
    count_sum, n_best = np.zeros(SEGMENT, np.int64), np.zeros(SEGMENT, np.int64)
    for bits, plane, count, best in zip(*(group.column(name).to_pylist()
                                          for name in ("bits", "plane", "documents", "best"))):
        places = (np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8)))
                  if len(bits) == BITMAP else np.frombuffer(bits, "<u2"))
        times = 1 << max(plane - 1, 0)
        count_sum[places] += times * count
        if best:
            n_best[places] += times
    places = np.flatnonzero(count_sum)
    return pa.table({"segment": pa.array(np.full(len(places), group.column("segment")[0].as_py())),
                     "place": pa.array(places, pa.int32()), "n_best": n_best[places],
                     "count_sum": count_sum[places]})


def alignment_report(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How well each text's tokens match, measured by the whole corpus.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.  A link's count
    is the number of documents that link the same two tokens; ``count_sum`` adds them up, and
    ``n_best`` counts the links that are the most usual ones, or among them, for their first token.
    Texts without tokens (see ``align``) have zeros and an empty digest.
    """
    checkpoint_dir(docs.sparkSession)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = (align(docs, byte_file, piece_file).withColumn("groups_sha256", digest).drop("groups")
               .checkpoint())
    counts = pair_counts(aligned).select("a", "b", "documents").checkpoint()
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    scores = counts.join(most, "a").select("a", "b", "documents",
                                           (F.col("documents") == F.col("most")).alias("best"))
    sums = (aligned.where("plane is not null").select("segment", "a", "b", "plane", "bits")
            .join(scores, ["a", "b"]).select("segment", "plane", "bits", "documents", "best")
            .groupBy("segment").applyInArrow(
                _add_up, "segment bigint, place int, n_best bigint, count_sum bigint"))
    return (aligned.where("plane is null").join(sums, ["segment", "place"], "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links",
                    F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))

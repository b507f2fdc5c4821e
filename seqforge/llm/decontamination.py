"""Benchmark leaks: short test items found inside long documents by MinHash containment.

An item of a few dozen shingles hardly changes the MinHash of a long document.  So items are
partitioned by size, and for each size class a document is cut into overlapping windows about four
times as long: any passage of that size lies whole in one of them, and the window's signature then
agrees with the item's in some of its ``HASHES`` values with near certainty.  Every candidate is
verified by exact shingle containment in the whole document.

The items are the stated query set: they are taken in blocks of bounded size, each block's signatures
go to all tasks, and the documents are scanned once for each block without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqforge.llm.prefilter import without
from seqforge.llm.shingles import mix, shingle_sequences, shingle_sets
from seqforge.session import checkpoint_dir, ship_package

HASHES = 64
#: Items whose signatures are held at once, as expected number.
BLOCK_ITEMS = 20_000
#: Shingles of a document that are hashed at once.
_STRETCH = 1 << 15
_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


@dataclass
class ItemIndex:
    """A block of test items: their shingles, and per size class their signatures."""

    item_ids: list[int]
    shingles: list[np.ndarray]
    #: Size class to sorted signature values, the item of each, and a table of their leading bits.
    classes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    shift: int


def index_items(item_ids: list[int], texts: pa.Array, words: int) -> ItemIndex:
    """Index test items; those without words are left out, as no document can contain them."""
    sets = [(i, s) for i, s in zip(item_ids, shingle_sets(texts, words)) if len(s)]
    shingles = [s for _, s in sets]
    bits = max(16, math.ceil(math.log2(16 * HASHES * (len(sets) + 1))))
    classes = {}
    for size in sorted({1 << (len(s).bit_length() - 1) for s in shingles}):
        own = [i for i, s in enumerate(shingles) if size <= len(s) < 2 * size]
        values = np.concatenate([(shingles[i][:, None] * _FACTORS).min(axis=0) for i in own])
        order = np.argsort(values)
        table = np.zeros(1 << bits, dtype=bool)
        table[values >> np.uint64(64 - bits)] = True
        classes[size] = values[order], np.repeat(own, HASHES)[order], table
    return ItemIndex([i for i, _ in sets], shingles, classes, 64 - bits)


def _candidates(index: ItemIndex, sequence: np.ndarray) -> set[int]:
    """Items whose signature agrees with that of a window of the document."""
    found: set[int] = set()
    step = 2 * min(index.classes)
    parts = []
    for low in range(0, len(sequence), _STRETCH):
        part = sequence[low:low + _STRETCH]
        parts.append(np.minimum.reduceat(part[:, None] * _FACTORS,
                                         np.arange(0, len(part), step), axis=0))
    steps = np.concatenate(parts)
    for size, (values, items, table) in index.classes.items():
        while step < 2 * size:
            steps = np.minimum.reduceat(steps, np.arange(0, len(steps), 2), axis=0)
            step *= 2
        windows = np.minimum(steps[:-1], steps[1:]) if len(steps) > 1 else steps
        hits = np.unique(windows[table[windows >> np.uint64(index.shift)]])
        first, last = np.searchsorted(values, hits), np.searchsorted(values, hits, side="right")
        for a, b in zip(first.tolist(), last.tolist()):
            found.update(items[a:b].tolist())
    return found


def _search(words: int, percent: int, shared, batches: Iterator[pa.RecordBatch]):
    """``doc_id, text`` to ``doc_id, item_id, contained``."""
    index: ItemIndex = shared.value
    for batch in batches:
        rows = []
        for doc, sequence in zip(batch.column(0).to_pylist(),
                                 shingle_sequences(batch.column(1), words)):
            if not len(sequence) or not index.classes:
                continue
            for item in sorted(_candidates(index, sequence)):
                own = index.shingles[item]
                common = int(np.isin(own, sequence).sum())
                if 100 * common >= percent * len(own):
                    rows.append((doc, index.item_ids[item], common / len(own)))
        columns = zip(*rows) if rows else [[]] * 3
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.float64()])],
            ["doc_id", "item_id", "contained"])


def find_leaks(docs: DataFrame, items: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, item_id, contained``: documents that hold ``percent`` of an item's shingles or more.

    ``items`` has ``item_id, text``.  An item with fewer than ``words`` words matches only a document
    that consists of just these words.  Null texts match nothing; repeated rows are reported each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    blocks = max(1, math.ceil(items.count() / BLOCK_ITEMS))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = []
    for i in range(blocks):
        rows = items.where(block == i).select("item_id", "text").collect()
        index = index_items([r["item_id"] for r in rows],
                            pa.array([r["text"] for r in rows], pa.string()), words)
        shared = spark.sparkContext.broadcast(index)
        own = docs.select("doc_id", "text").mapInArrow(
            partial(_search, words, percent, shared), "doc_id bigint, item_id bigint, contained double")
        if blocks > 1:
            # Each block is searched and released before the next one is read.
            checkpoint_dir(spark)
            own = own.checkpoint()
            shared.unpersist()
        found.append(own)
    return reduce(DataFrame.unionAll, found)


def drop_leaks(docs: DataFrame, items: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that contain a test item."""
    checkpoint_dir(docs.sparkSession)
    leaks = find_leaks(docs, items, words, percent).select("doc_id").distinct().checkpoint()
    return without(docs, "doc_id", leaks)

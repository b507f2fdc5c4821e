"""Similarity join on word shingles: every link between documents, found through rare shingles.

Two texts whose Jaccard similarity reaches the threshold share a shingle among the first few of
each, whatever the common order of all shingles is.  With rare shingles first, few texts meet:

1. A table of fixed size counts all shingles of the corpus by hash; it orders them.
2. Each text keeps its prefix in that order.  Texts with equal shingle sets stand as one.
3. Texts that share a prefix shingle are candidates.  Their sizes, the places of the shingle and a
   parity bitmap of each set (a suffix filter: every odd difference is a shingle that only one has)
   rule out most pairs without the sets.
4. Each remaining pair is verified once on the whole sets.

Large groups of near copies must not be compared pair by pair.  So every prefix shingle first links
its texts to one central text only; later only pairs of different components are left to compare.
All links between components are found that way, and none inside them is needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqforge.llm.components import connected_components
from seqforge.llm.prefilter import likely_in
from seqforge.llm.shingles import shingle_sets
from seqforge.session import checkpoint_dir, ship_package

#: Counters of the table that orders shingles, and how many of them travel together.
COUNTERS, BLOCK = 1 << 20, 1 << 12
#: Pairs of one text that are verified together.
GROUP = 64
#: 64-bit words of a parity bitmap.
PARITY_WORDS = 32


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(40)).astype(np.int64) % COUNTERS


def _count(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All shingle sets of a task to its non-zero counters, by block."""
    from pyspark import TaskContext

    counts = np.zeros(COUNTERS, dtype=np.int64)
    for batch in batches:
        held, size = [], 0
        for shingles in shingle_sets(batch.column(0), words):
            held.append(_slots(shingles))
            size += len(shingles)
            if size >= COUNTERS:
                counts += np.bincount(np.concatenate(held), minlength=COUNTERS)
                held, size = [], 0
        if held:
            counts += np.bincount(np.concatenate(held), minlength=COUNTERS)
    used = np.flatnonzero(counts)
    cuts = np.searchsorted(used, np.arange(0, COUNTERS + 1, BLOCK))
    rows = [(i, TaskContext.get().partitionId() // 1000,
             (used[a:b] % BLOCK).astype(np.uint16).tobytes(),
             np.minimum(counts[used[a:b]], 0xFFFF).astype(np.uint16).tobytes())
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    if rows:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), t) for c, t in zip(
                zip(*rows), [pa.int32(), pa.int32(), pa.binary(), pa.binary()])],
            ["block", "share", "slots", "counts"])


def _add(group: pa.Table) -> pa.Table:
    """The sum of one block's counters over some tasks.

    A task counts up to 65,535; which of two shingles beyond that is rarer matters little.
    """
    total = np.zeros(BLOCK, dtype=np.uint64)
    for slots, counts in zip(group.column("slots").to_pylist(), group.column("counts").to_pylist()):
        width = np.uint16 if len(counts) == len(slots) else np.uint64
        total[np.frombuffer(slots, np.uint16)] += np.frombuffer(counts, width)
    return pa.table({"block": group.column("block")[:1],
                     "slots": pa.array([np.arange(BLOCK, dtype=np.uint16).tobytes()], pa.binary()),
                     "counts": pa.array([total.tobytes()], pa.binary())})


def shingle_counts(docs: DataFrame, words: int) -> np.ndarray:
    """How many texts hold the shingles of each counter: 8 MB, whatever the corpus holds."""
    schema = "block int, slots binary, counts binary"
    summed = (docs.select("text")
              .mapInArrow(partial(_count, words), "block int, share int, slots binary, counts binary")
              .groupBy("block", "share").applyInArrow(_add, schema)
              .groupBy("block").applyInArrow(_add, schema))
    counts = np.zeros(COUNTERS, dtype=np.uint64)
    for row in summed.select("block", "counts").collect():
        counts[row["block"] * BLOCK:(row["block"] + 1) * BLOCK] = np.frombuffer(
            row["counts"], np.uint64)
    return counts


def _profile(words: int, percent: int, order, batches: Iterator[pa.RecordBatch]):
    """``doc_id, text`` to set size, set digest, parity bitmap and prefix.

    A task leaves out the prefix of a set that it has already given for another text.
    """
    seen: set[bytes] = set()
    counts = order.value
    for batch in batches:
        sizes, digests, parities, prefixes = [], [], [], []
        for shingles in shingle_sets(batch.column(1), words):
            n = len(shingles)
            digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
            sizes.append(n)
            digests.append(digest if n else None)
            bits = np.bincount((shingles & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64),
                               minlength=64 * PARITY_WORDS) & 1
            parities.append(np.packbits(bits.astype(np.uint8)).view(np.int64).tolist())
            if n == 0 or digest in seen:
                prefixes.append(np.zeros(0, np.int64))
                continue
            seen.add(digest)
            rare = np.argsort(counts[_slots(shingles)], kind="stable")
            prefixes.append(shingles[rare[:n + percent * -n // 100 + 1]].view(np.int64))
        ends = np.cumsum([0, *map(len, prefixes)])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(parities, pa.list_(pa.int64())),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                      pa.array(np.concatenate([*prefixes, np.zeros(0, np.int64)])))],
            ["doc_id", "n", "digest", "parity", "prefix"])


def _compare(words: int, percent: int, group: pa.Table) -> pa.Table:
    """Links ``a, b`` of one text to all others of its group, from their whole sets."""
    centre, docs = group.column("a")[0].as_py(), group.column("doc").to_pylist()
    sets = list(shingle_sets(group.column("text").combine_chunks(), words))
    own = [s for doc, s in zip(docs, sets) if doc == centre]
    linked = []
    for doc, other in zip(docs, sets):
        common = [(len(np.intersect1d(s, other, assume_unique=True)), len(s)) for s in own if doc != centre]
        if any(100 * n >= percent * (size + len(other) - n) for n, size in common):
            linked.append(doc)
    return pa.table({"a": pa.array([centre] * len(linked), pa.int64()), "b": pa.array(linked, pa.int64())})


def _may_link(x: str, y: str, percent: int) -> Column:
    """Length and suffix filter for the profiles ``x`` and ``y``."""
    nx, ny = F.col(f"{x}.n"), F.col(f"{y}.n")
    apart = sum((F.bit_count(F.col(f"{x}.parity")[i].bitwiseXOR(F.col(f"{y}.parity")[i]))
                 for i in range(PARITY_WORDS)), F.lit(0))
    # Sets with a common part c differ in nx + ny - 2c shingles, and 100 c >= percent (nx + ny - c).
    return ((100 * nx >= percent * ny) & (100 * ny >= percent * nx)
            & ((100 + percent) * apart <= (100 - percent) * (nx + ny)))


def _verify(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole sets reach the threshold.

    The text ``a`` is sent once for up to about ``GROUP`` of its pairs, and ``b`` once for each pair.
    """
    shares = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("shares"))
    dealt = pairs.join(shares, "a").select(
        "a", "b", F.pmod(F.xxhash64("b"), F.col("shares")).alias("share")).checkpoint()
    members = (dealt.select(F.col("b").alias("doc"), "a", "share")
               .union(dealt.select(F.col("a").alias("doc"), "a", "share").distinct()))
    return (likely_in(docs.withColumnRenamed("doc_id", "doc"), ["doc"], members)
            .join(members, "doc").groupBy("a", "share")
            .applyInArrow(lambda group: _compare(words, percent, group), "a bigint, b bigint")
            .distinct().checkpoint())


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs`` (``doc_id, text``).

    Documents link when 100 * common >= ``percent`` * union of their sets of ``words``-word
    shingles; ``component_id`` is the smallest id reachable by links, the document itself included.
    A text with fewer words is one shingle; a null text or one without words links with nothing.
    Rows that repeat an id are reported each.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    docs = docs.select("doc_id", "text")
    order = spark.sparkContext.broadcast(shingle_counts(docs, words))
    profiles = docs.mapInArrow(
        partial(_profile, words, percent, order),
        "doc_id bigint, n bigint, digest binary, parity array<bigint>, prefix array<bigint>"
    ).checkpoint()
    known = profiles.where("digest is not null and doc_id is not null")
    classes = known.groupBy("digest").agg(F.min("doc_id").alias("first"),
                                          F.count(F.lit(1)).alias("copies")).checkpoint()
    links = _links(docs, known, classes, words, percent)
    found = connected_components(links).withColumnRenamed("node", "first")
    whole = (classes.join(found, "first", "left")
             .select("digest", F.coalesce("component", "first").alias("component"), "copies")
             .where("component is not null"))
    # Dealt by another key first, so that Spark can split the join's largest groups over tasks.
    return (profiles.select("doc_id", "n", "digest")
            .join(whole.repartition("component"), "digest", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.coalesce("component", "doc_id").alias("component_id")))


def _links(docs: DataFrame, known: DataFrame, classes: DataFrame, words: int,
           percent: int) -> DataFrame:
    """Links between sets that connect all similar ones, as pairs ``a, b`` of their first texts."""
    entries = known.select("doc_id", F.posexplode("prefix").alias("place", "shingle"))
    shared = (entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts"))
              .where("texts > 1").select("shingle").checkpoint())
    firsts = known.join(classes.where("copies > 1"), "digest").where("doc_id <> first")
    met = (likely_in(entries, ["shingle"], shared).join(shared, "shingle")
           .join(firsts.select("doc_id", "first"), "doc_id", "left")
           .select("shingle", F.coalesce("first", "doc_id").alias("doc"), "place")
           .distinct().checkpoint())
    # A passage in the same texts gives many shingles with the same texts; one of them is enough.
    alike = (met.groupBy("shingle")
             .agg(F.count(F.lit(1)).alias("texts"), F.bit_xor(F.xxhash64("doc")).alias("h1"),
                  F.bit_xor(F.xxhash64("doc", F.lit(1))).alias("h2")).where("texts > 1")
             .groupBy("texts", "h1", "h2").agg(F.min("shingle").alias("shingle")))
    lists = met.join(alike.select("shingle"), "shingle").checkpoint()
    # A text whose rare shingles are shared the most is the likeliest centre of its near copies.
    weights = lists.groupBy("doc").agg(F.count(F.lit(1)).alias("weight"))
    texts = (known.select(F.col("doc_id").alias("doc"), "n", "parity").dropDuplicates(["doc"])
             .join(weights, "doc").checkpoint())
    centres = (lists.join(texts.select("doc", "weight"), "doc").groupBy("shingle")
               .agg(F.max(F.struct("weight", (-F.col("doc")).alias("low"))).alias("top"))
               .select("shingle", (-F.col("top.low")).alias("centre")))
    spokes = (lists.join(centres, "shingle").where("doc <> centre")
              .select(F.col("centre").alias("a"), F.col("doc").alias("b")).distinct())
    pairs = (spokes.join(texts.alias("x"), F.col("a") == F.col("x.doc"))
             .join(texts.alias("y"), F.col("b") == F.col("y.doc"))
             .where(_may_link("x", "y", percent)).select("a", "b").checkpoint())
    first = _verify(pairs, docs, words, percent)

    groups = connected_components(first).withColumnRenamed("node", "doc")
    marked = lists.join(groups, "doc", "left").withColumn(
        "component", F.coalesce("component", "doc"))
    open_lists = (marked.groupBy("shingle")
                  .agg(F.min("component").alias("low"), F.max("component").alias("high"))
                  .where("low < high").select("shingle"))
    rest = marked.join(open_lists, "shingle").checkpoint()
    own = rest.groupBy("doc").agg(F.sort_array(F.collect_set("shingle")).alias("own"))
    rest = rest.join(texts.join(own, "doc"), "doc")
    x, y = rest.alias("x"), rest.alias("y")
    # A pair meets at every shingle that both prefixes hold and is taken at one of them.
    meets_here = F.array_intersect("x.own", "y.own")[0] == F.col("x.shingle")
    # At most the places before the shingle and the shorter remainder from it on are common.
    bound = (F.least("x.place", "y.place")
             + F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place")))
    by_place = (100 + percent) * bound >= percent * (F.col("x.n") + F.col("y.n"))
    later = (x.join(y, (F.col("x.shingle") == F.col("y.shingle"))
                    & (F.col("x.doc") < F.col("y.doc"))
                    & (F.col("x.component") != F.col("y.component"))
                    & _may_link("x", "y", percent) & by_place & meets_here)
             .select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b")))
    # No pair is verified twice.
    checked = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    # The pairs are counted and then dealt, so they are kept; the join that finds them is the costliest.
    unchecked = later.join(checked, ["a", "b"], "left_anti").checkpoint()
    return first.union(_verify(unchecked, docs, words, percent))

"""Exact search for the highest inner products with ball trees.

The rows are cut into shards of bounded size, and each shard gets a ball tree: every node has a centre
and a radius around all vectors below it.  For a query ``q`` no vector of a node scores more than
``q * centre + |q| * radius``.  A task takes some queries and goes through the shards one by one.  In
each tree it opens the node with the highest bound first, and leaves out queries whose ``k``-th best
score so far, from whatever shard, is above the bound.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seqforge.llm.vectors import matrix, same_width, whole_vectors
from seqforge.operators.best_scores import BestScores
from seqforge.session import ship_package, shuffle_partitions
from seqforge.sources.shared_tables import keep_table, stored_batches

#: Vectors of a shard and of a leaf, and queries that search together.
SHARD, LEAF, QUERIES = 16_384, 128, 512
_TREE = "ids binary, vectors binary, low binary, high binary, centres binary, radii binary"
_TYPES = {"ids": np.int64, "vectors": np.int64, "low": np.int64, "high": np.int64,
          "centres": np.float64, "radii": np.float64}


def ball_tree(ids: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
    """A balanced ball tree; the children of node ``i`` are ``2 i + 1`` and ``2 i + 2``.

    Node ``i`` holds the vectors from ``low[i]`` to ``high[i]`` of the reordered table.
    """
    order, points = np.arange(len(ids)), vectors.astype(np.float64)
    depth = max(0, int(np.ceil(np.log2(max(1, len(ids) / LEAF)))))
    low, high = np.zeros((2, 2 ** (depth + 1) - 1), np.int64)
    centres, radii = np.zeros((len(low), vectors.shape[1])), np.zeros(len(low))
    high[0] = len(ids)
    for node in range(len(low)):
        own = order[low[node]:high[node]]
        if len(own):
            centres[node] = points[own].mean(axis=0)
            far = np.linalg.norm(points[own] - centres[node], axis=1)
            radii[node] = far.max()
        if 2 * node + 2 < len(low):
            middle = (low[node] + high[node]) // 2
            if len(own):
                # Halves on both sides of a plane between two vectors that are far apart.
                one = points[own[far.argmax()]]
                other = points[own[np.linalg.norm(points[own] - one, axis=1).argmax()]]
                side = np.argsort(points[own] @ (other - one), kind="stable")
                order[low[node]:high[node]] = own[side]
            low[2 * node + 1], high[2 * node + 1] = low[node], middle
            low[2 * node + 2], high[2 * node + 2] = middle, high[node]
    return {"ids": ids[order], "vectors": vectors[order], "low": low, "high": high,
            "centres": centres, "radii": radii}


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, vector`` to one ball tree for every shard of the task."""
    held, size = [], 0

    def tree() -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        grown = ball_tree(table.column(0).to_numpy(), matrix(table.column(1).chunk(0)))
        return pa.RecordBatch.from_arrays(
            [pa.array([np.ascontiguousarray(grown[name], t).tobytes()], pa.binary())
             for name, t in _TYPES.items()], list(_TYPES))

    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, SHARD - size)
            batch, size = batch.slice(part.num_rows), size + part.num_rows
            held.append(part)
            if size == SHARD:
                yield tree()
                held, size = [], 0
    if size:
        yield tree()


def _search_tree(tree: dict[str, np.ndarray], queries: np.ndarray, own: np.ndarray,
                 best: BestScores) -> None:
    """Offer the vectors of a tree to all queries whose bound they may pass."""
    vectors, queries = same_width(tree["vectors"], queries)
    centres, _ = same_width(tree["centres"], queries)
    lengths = np.linalg.norm(queries.astype(np.float64), axis=1)
    most = float(lengths.max()) * float(np.linalg.norm(vectors.astype(np.float64), axis=1).max())
    if most >= 1 << 61:
        raise OverflowError("vector components are too large for exact scores")
    # Sums below 2^53 are exact as floating-point numbers, which multiply much faster.
    exact = np.float64 if most < 1 << 53 else np.int64
    vectors, queries = vectors.astype(exact), queries.astype(exact)
    bounds = queries @ centres.T + lengths[:, None] * tree["radii"]
    bounds += 1e-9 * np.abs(bounds) + 1e-9 * most + 1e-6
    turn = count()
    nodes = [(0.0, next(turn), 0, np.arange(len(queries)))]
    while nodes:
        _, _, node, rows = heapq.heappop(nodes)
        rows = rows[bounds[rows, node] >= best.least(rows)]
        low, high = tree["low"][node], tree["high"][node]
        if not len(rows) or low == high:
            continue
        if 2 * node + 2 < len(tree["low"]):
            for child in (2 * node + 1, 2 * node + 2):
                heapq.heappush(nodes, (-bounds[rows, child].max(), next(turn), child, rows))
            continue
        ids = tree["ids"][low:high]
        scores = (queries[rows] @ vectors[low:high].T).astype(np.int64)
        best.add(scores, ids, rows, allowed=ids != own[rows, None])


def _search(location: str, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Queries as ``id, vector`` to their best rows."""
    for batch in (b.slice(i, QUERIES) for b in batches for i in range(0, b.num_rows, QUERIES)):
        own, queries = batch.column(0).to_numpy(), matrix(batch.column(1))
        best = BestScores(len(own), k, np.int64)
        for shard in stored_batches(location, 1):
            tree = {name: np.frombuffer(shard.column(name)[0].as_py(), t) for name, t in _TYPES.items()}
            tree["vectors"] = tree["vectors"].reshape(len(tree["ids"]), -1)
            tree["centres"] = tree["centres"].reshape(len(tree["low"]), -1)
            _search_tree(tree, queries, own, best)
        found = best.found()
        held = np.arange(k) < found[:, None]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(own, found)), pa.array(np.nonzero(held)[1] + 1, pa.int32()),
             pa.array(best.ids[held]), pa.array(best.scores[held])],
            ["query_id", "rank", "vec_id", "score"])


def nearest_vectors(rows: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the highest inner products.

    Both tables have ``vec_id, embedding``.  A score is the inner product after each component became
    ``floor(scale * x)``; the smaller id comes first on ties, and a row with the query's id is left out.

    Rows with a null id or without a finite vector take no part; a shorter vector counts as ending in
    zeros.  Rows that repeat an id are rows of their own.  Without rows the result is empty.
    """
    spark = rows.sparkSession
    ship_package(spark)
    location = keep_table(whole_vectors(rows, scale).mapInArrow(_grow, _TREE), "trees")
    return (whole_vectors(queries, scale).repartition(shuffle_partitions(spark), "id")
            .mapInArrow(partial(_search, location, k),
                        "query_id bigint, rank int, vec_id bigint, score bigint"))

"""Hard negatives: rows of another label that score almost as high as an anchor's own kind.

Scores are inner products of whole-number vectors and have to be exact, as a window of scores decides
which rows count.  They come from products of float32 matrices, which hold whole numbers only up to
2^24.  So both matrices are reduced modulo a few small primes; each product of residues stays exact,
and the scores follow from their remainders (Chinese remainder theorem).

Each task takes some anchors and streams all rows from shared storage twice: once for the anchors'
positives, and once for the negatives within the window that each positive opens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seqforge.llm.vectors import matrix, same_width, whole_vectors
from seqforge.operators.best_scores import BestScores
from seqforge.session import shuffle_partitions, ship_package
from seqforge.sources.shared_tables import keep_table, stored_batches

#: Primes below 1024, so that 64 products of two residues between -510 and 510 stay below 2^24.
PRIMES, INNER = (1021, 1019, 1013, 1009, 997, 991), 64
#: Anchors and rows that are multiplied at once.
ANCHORS, ROWS = 256, 4096
_SCHEMA = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
           "positive_score bigint, negative_score bigint")


def _residues(numbers: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between ``-prime / 2`` and ``prime / 2`` as float32."""
    rest = numbers % prime
    return (rest - prime * (rest > prime // 2)).astype(np.float32)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` with all rows of ``b``, whole numbers below 2^58."""
    longest = [math.sqrt(float((m.astype(np.float64) ** 2).sum(axis=1).max(initial=0))) for m in (a, b)]
    bound = 2 * (longest[0] * longest[1] * (1 + 1e-9) + 1)
    total, modulus = np.zeros((len(a), len(b)), np.int64), 1
    for prime in PRIMES:
        if modulus > bound:
            break
        own_a, own_b = _residues(a, prime), _residues(b, prime)
        rest = np.zeros_like(total)
        for low in range(0, a.shape[1], INNER):
            part = slice(low, low + INNER)
            rest += (own_a[:, part] @ own_b[:, part].T).astype(np.int64)
        # The smallest number with the remainders so far, raised to have this one too.
        total += modulus * ((rest - total) * pow(modulus, -1, prime) % prime)
        modulus *= prime
    if modulus <= bound:
        raise OverflowError("vector components are too large for exact scores")
    return total - modulus * (total > modulus // 2)


def _mine(location: str, positives: int, negatives: int, window: tuple[int, int],
          batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors as ``id, vector, label`` to their positives and hard negatives."""
    low, high = window
    for batch in (b.slice(i, ANCHORS) for b in batches for i in range(0, b.num_rows, ANCHORS)):
        ids, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 2))
        anchors = matrix(batch.column(1))

        def scored():
            for rows in stored_batches(location, ROWS):
                own, label = (rows.column(i).to_numpy(zero_copy_only=False) for i in (0, 2))
                yield (exact_products(*same_width(anchors, matrix(rows.column(1)))), own,
                       label == labels[:, None])

        near = BestScores(len(ids), positives, np.int64)
        for scores, own, same in scored():
            near.add(scores, own, allowed=same & (own != ids[:, None]))
        hard = [BestScores(len(ids), negatives, np.int64) for _ in range(positives)]
        found = near.found()
        for scores, own, same in scored():
            for place, best in enumerate(hard):
                score = near.scores[:, place, None]
                best.add(scores, own, allowed=~same & (found > place)[:, None]
                         & (low * score <= 100 * scores) & (100 * scores <= high * score))
        out = [(int(ids[i]), int(near.ids[i, place]), rank + 1, int(best.ids[i, rank]),
                int(near.scores[i, place]), int(best.scores[i, rank]))
               for place, best in enumerate(hard) for i, n in enumerate(best.found())
               for rank in range(n)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 6, [
                pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()])],
            ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])


def hard_negatives(rows: DataFrame, anchors: str, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """For each anchor and positive, the best negatives within a window of scores.

    ``rows`` has ``vec_id, embedding, label``; ``anchors`` is a condition on them.  A score is the inner
    product after each component became ``floor(scale * x)``.  An anchor's positives are the
    ``positives`` best other rows of its label.  Its negatives for a positive are the ``negatives`` best
    rows of other labels whose score is between ``window`` percent of the positive's.  The smaller id
    comes first on ties.

    Rows with a null id or label, or without a finite vector, take no part; a shorter vector counts as
    ending in zeros.  Rows that repeat an id are rows of their own, but none is a candidate for its own
    id.  Anchors without positives or negatives have no rows in the result.
    """
    spark = rows.sparkSession
    ship_package(spark)
    location = keep_table(whole_vectors(rows.where("label is not null"), scale, "label"), "vectors")
    return (whole_vectors(rows.where(f"label is not null and ({anchors})"), scale, "label")
            .repartition(shuffle_partitions(spark), "id")
            .mapInArrow(partial(_mine, location, positives, negatives, window), _SCHEMA))

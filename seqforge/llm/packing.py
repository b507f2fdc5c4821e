"""Packing of tokenised documents into sequences of fixed length by bin completion.

Every task packs a large random share of the pieces.  Only how many pieces of each length there are
matters, so the search works on at most ``capacity`` length classes and places equal fillings at
once, however many pieces there are:

* the fillings around the largest piece left are enumerated without those that another one
  dominates, that is, without any to which a remaining piece could still be added or whose smaller
  piece could be exchanged for a larger one;
* branches are cut as soon as their waste exceeds what the best solution so far allows;
* a best-fit packing is the first such solution, and the search ends when the lower bound is met.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqforge.llm.tokens import encoder
from seqforge.session import checkpoint_dir, ship_package

#: Pieces that one task packs: enough that the last, half-filled sequence of a task is no loss.
TASK_PIECES = 100_000
#: Steps that a task takes in the search for a better solution than best fit.
SEARCH_STEPS = 20_000

Packing = list[tuple[tuple[int, ...], int]]

_PIECES = ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit(sizes: Counter, capacity: int) -> Packing:
    """Best-fit decreasing: each size, largest first, goes where it leaves the least room."""
    open_bins: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    for size in sorted(sizes, reverse=True):
        left = sizes[size]
        for room in [r for r in range(size, capacity) if open_bins.get(r)]:
            fits = room // size
            for filling, count in list(open_bins[room].items()):
                if left < 1:
                    break
                used = min(count, math.ceil(left / fits))
                whole, extra = (used, 0) if used * fits <= left else (used - 1, left % fits)
                del open_bins[room][filling]
                for n, bins in ((0, count - used), (fits, whole), (extra, int(extra > 0))):
                    if bins:
                        target = open_bins[room - n * size]
                        key = filling + (size,) * n
                        target[key] = target.get(key, 0) + bins
                left -= whole * fits + extra
        per_bin = capacity // size
        for n, bins in ((per_bin, left // per_bin), (left % per_bin, int(left % per_bin > 0))):
            if bins:
                open_bins[capacity - n * size][(size,) * n] = bins
    return [(filling, n) for fillings in open_bins.values() for filling, n in fillings.items()]


def lower_bound(sizes: Counter, capacity: int) -> int:
    """No packing has fewer bins: pieces over half a bin need one each, and the sum must fit."""
    best = math.ceil(sum(s * n for s, n in sizes.items()) / capacity)
    for cut in {0, *(s for s in sizes if 2 * s <= capacity)}:
        large = sum(n for s, n in sizes.items() if s > capacity - cut)
        middle = [(s, n) for s, n in sizes.items() if capacity - cut >= s > capacity / 2]
        small = sum(s * n for s, n in sizes.items() if cut <= s <= capacity / 2)
        spare = sum((capacity - s) * n for s, n in middle)
        best = max(best, large + sum(n for _, n in middle)
                   + max(0, math.ceil((small - spare) / capacity)))
    return best


def dominated(chosen: tuple[int, ...], room: int, sizes: Counter) -> bool:
    """Whether a piece that is left over could join ``chosen`` or take the place of smaller ones.

    ``room`` is what the chosen pieces leave.  A filling with the larger piece instead is no worse, as
    the smaller ones are easier to place elsewhere.
    """
    taken, smaller = Counter(chosen), sorted(chosen, reverse=True)
    sums = 1  # bit t: some of the chosen pieces smaller than the one looked at add up to t
    for size in sorted(s for s, n in sizes.items() if n > taken[s]):
        while smaller and smaller[-1] < size:
            sums |= sums << smaller.pop()
        low = max(0, size - room)
        if (sums >> low) & ((1 << (size - low + 1)) - 1):
            return True
    return False


def completions(room: int, sizes: Counter, most: int) -> Iterator[tuple[int, ...] | None]:
    """Undominated fillings of ``room`` that waste at most ``most``, those of large pieces first.

    Yields None for every step that leads to no filling, so that the caller can count the effort.
    """
    present = sorted((s for s, n in sizes.items() if n and s <= room), reverse=True)
    fitting = Counter({s: sizes[s] for s in present})
    stack = [(0, room, ())]
    while stack:
        at, left, chosen = stack.pop()
        following = [i for i in range(at, len(present)) if present[i] <= left
                     and chosen.count(present[i]) < sizes[present[i]]]
        stack += [(i, left - present[i], (*chosen, present[i])) for i in reversed(following)]
        yield (chosen if not following and left <= most and not dominated(chosen, left, fitting)
               else None)


def _options(room: int, sizes: Counter, most: int, steps: int) -> Iterator[tuple[int, ...] | None]:
    """Fillings of ``room``: those without waste as they are found, then the others by their waste.

    Yields None for every other step; after ``steps`` of them only what was found remains.
    """
    others = []
    for taken, chosen in enumerate(completions(room, sizes, most)):
        waste = room - sum(chosen) if chosen is not None else None
        if waste:
            others.append((waste, len(chosen), chosen))
        yield chosen if waste == 0 else None
        if taken >= steps:
            break
    yield from (chosen for _, _, chosen in sorted(others))


def complete_bins(sizes: Counter, capacity: int, steps: int = SEARCH_STEPS) -> Packing:
    """A packing of the counted sizes with as few bins as ``steps`` steps of search find.

    Starts from best fit; whenever the search finds a packing with fewer bins, that one becomes the
    solution to beat and tightens the waste allowed.
    """
    incumbent = best_fit(sizes, capacity)
    bins, least = sum(n for _, n in incumbent), lower_bound(sizes, capacity)
    total = sum(s * n for s, n in sizes.items())
    while bins > least and steps > 0:
        spare_total = (bins - 1) * capacity - total
        made: Packing = []
        left, waste = +sizes, 0

        def around_largest():
            return _options(capacity - max(left), left - Counter([max(left)]), spare_total - waste,
                            steps // 10 + 1)

        trail = [(left, waste, around_largest())]
        while trail and left and steps > 0:
            left, waste, options = trail[-1]
            del made[len(trail) - 1:]
            steps -= 1
            chosen = next(options, "none")
            if chosen == "none":
                trail.pop()
            if chosen is None or chosen == "none":
                continue
            filling = (max(left), *chosen)
            need, spare = Counter(filling), capacity - sum(filling)
            times = min(left[s] // n for s, n in need.items())
            if spare:
                times = min(times, (spare_total - waste) // spare)
            if times < 1:
                continue
            made.append((filling, times))
            left = left - Counter({s: n * times for s, n in need.items()})
            waste += spare * times
            if left:
                trail.append((left, waste, around_largest()))
        if left or not trail:
            break
        incumbent, bins = made, sum(n for _, n in made)
    return incumbent


def cut_pieces(path: str, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]):
    """Arrow function: texts to pieces of their ids; only the first piece may be shorter."""
    import zlib

    encode, end = encoder(path).encode, np.uint32(end_id).tobytes()
    for batch in batches:
        rows = []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encode(text.as_py() or "") + end
            count = len(ids) // 4
            first = count % capacity or capacity
            cuts = [0, *range(first, count + 1, capacity)]
            rows += [(doc, i, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                     for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        columns = zip(*rows) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), t) for c, t in zip(columns, types)], names)


def place_pieces(capacity: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: packs all pieces of a task and adds ``sequence_id`` and ``offset``."""
    from pyspark import TaskContext

    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    lengths = table.column("length").to_numpy()
    order = np.argsort(lengths, kind="stable")
    sizes, starts, counts = np.unique(lengths[order], return_index=True, return_counts=True)
    packing = complete_bins(Counter(dict(zip(sizes.tolist(), counts.tolist()))), capacity)
    next_of = dict(zip(sizes.tolist(), starts.tolist()))
    sequence, offset = (np.empty(len(lengths), np.int64) for _ in range(2))
    made = TaskContext.get().partitionId() << 33
    for filling, times in packing:
        place = 0
        for size in filling:
            rows = order[next_of[size]:next_of[size] + times]
            next_of[size] += times
            sequence[rows] = np.arange(made, made + times)
            offset[rows] = place
            place += size
        made += times
    table = (table.append_column("sequence_id", pa.array(sequence))
             .append_column("offset", pa.array(offset)))
    yield from table.to_batches(max_chunksize=10_000)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024,
                   end_id: int = 2) -> DataFrame:
    """Pieces of all documents with their places in sequences of at most ``capacity`` tokens.

    Columns: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.  A null text counts
    as empty and gives a piece with the end id alone.  Documents longer than a sequence are cut;
    only their first piece may be shorter.  Repeated rows are packed each on their own, and an empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    # Kept, since counting and packing both need the pieces and encoding is the costly part.
    pieces = docs.select("doc_id", "text").mapInArrow(
        partial(cut_pieces, tokenizer, capacity, end_id), _PIECES).checkpoint()
    tasks = max(1, round(pieces.count() / TASK_PIECES))
    return pieces.repartition(tasks).mapInArrow(
        partial(place_pieces, capacity), _PIECES + ", sequence_id bigint, offset bigint")

"""Stored sample records: validation against fixed widths, masking and re-masking.

Stored cloze records carry ``input_ids, input_mask`` of width ``L`` and three mask
arrays of width ``P`` (the train width for ``train`` rows, one slot otherwise).  Next-item
records carry ``input_ids, input_mask`` of width ``L`` and a one-element ``label``.
Malformed rows are flagged with the first failing feature so they can be quarantined
instead of failing a whole job.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from seqforge.functions.arrays import array_sum, array_sum_long, gather
from seqforge.functions.hashing import random_distinct_positions
from seqforge.session import ship_package

CLOZE_FEATURES = ["input_ids", "input_mask", "masked_lm_positions", "masked_lm_ids",
                  "masked_lm_weights"]
SPLITS = ("train", "val", "test")


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    out = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        out = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def cloze_slots(split: Column, train_slots: int = 40, eval_slots: int = 1) -> Column:
    return F.when(split == "train", F.lit(int(train_slots))).otherwise(F.lit(int(eval_slots)))


def cloze_failure(max_len: int = 200, train_slots: int = 40, eval_slots: int = 1,
                  check_values: bool = False) -> Column:
    """First failing feature of a cloze record, or null when it is well formed.

    Lengths are checked in feature order, then the split name.  ``check_values`` also
    requires a ones-then-zeros ``input_mask`` and positions inside ``0 .. L-1``.
    """
    p = cloze_slots(F.col("split"), train_slots, eval_slots)
    checks = [("input_ids", F.size("input_ids") == max_len),
              ("input_mask", F.size("input_mask") == max_len)]
    if check_values:
        ones = array_sum_long("input_mask")
        prefix = F.forall(F.col("input_mask"),
                          lambda x: (x == 0) | (x == 1))
        sorted_desc = F.col("input_mask") == F.sort_array("input_mask", asc=False)
        checks[1] = ("input_mask", (F.size("input_mask") == max_len) & prefix & sorted_desc
                     & (ones >= 0))
    checks += [("masked_lm_positions", F.size("masked_lm_positions") == p),
               ("masked_lm_ids", F.size("masked_lm_ids") == p),
               ("masked_lm_weights", F.size("masked_lm_weights") == p)]
    if check_values:
        checks[2] = ("masked_lm_positions", (F.size("masked_lm_positions") == p) & F.forall(
            "masked_lm_positions", lambda x: (x >= 0) & (x < max_len)))
    checks.append(("split", F.col("split").isin(*SPLITS)))
    return _first_failure(checks)


def next_item_failure(max_len: int = 200) -> Column:
    """First failing feature of a next-item record (input_ids, input_mask, label), or null."""
    return _first_failure([("input_ids", F.size("input_ids") == max_len),
                           ("input_mask", F.size("input_mask") == max_len),
                           ("label", F.size("label") == 1)])


def live_count(weights: str = "masked_lm_weights") -> Column:
    """Number of live mask slots: the sum of the weights rounded to an integer."""
    return F.round(array_sum(F.col(weights))).cast("int")


def positive_weights(weights: str = "masked_lm_weights") -> Column:
    return F.size(F.filter(F.col(weights), lambda w: w > 0)).cast("int")


def redraw_positions(c: Column, m: Column, seed: int, epoch: int, *key: Column) -> Column:
    """``c`` fresh distinct positions in ``0 .. m-1`` for record ``key`` and ``epoch``."""
    return random_distinct_positions(c, m, seed, *key, F.lit(int(epoch)))


def _write_mask(ids: pa.Array, live: pa.Array, mask: pa.Array) -> pa.Array:
    """Lists ``ids`` with the row's ``mask`` at its places ``live``; places outside a list are ignored."""
    starts, lengths = ids.offsets.to_numpy()[:-1], pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
    rows, places = pc.list_parent_indices(live).to_numpy(), live.flatten()
    inside = pc.fill_null(places, -1).to_numpy()
    kept = (inside >= 0) & (inside < lengths[rows])
    rows, inside = rows[kept], inside[kept]
    masked = np.zeros(len(ids.values), bool)
    masked[starts[rows] + inside] = True
    # One replacement for each marked place, in the order of the places.
    order = np.argsort(starts[rows] + inside, kind="stable")
    at, first = np.unique((starts[rows] + inside)[order], return_index=True)
    values = pc.replace_with_mask(ids.values, pa.array(masked), mask.take(pa.array(rows[order][first])))
    return pa.ListArray.from_arrays(ids.offsets, values, mask=ids.is_null())


def mask_ids(ids: Column, live: Column, mask_idx: Column) -> Column:
    """``ids`` with ``mask_idx`` written at every 0-based position in ``live``."""
    ship_package(SparkSession.active())
    return F.arrow_udf(_write_mask, "array<bigint>")(ids, live, mask_idx)


def gather_labels(ids: Column, positions: Column) -> Column:
    """Ids at each position, 0 where a position falls outside the array."""
    return F.transform(gather(ids, positions), lambda x: F.coalesce(x, F.lit(0).cast("long")))

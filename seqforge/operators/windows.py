"""Count-based windows over user histories.

A window with exclusive end ``e`` holds history positions ``max(0, e-L) .. e-1``.
Per kept user of history length ``n``:

* test window (sample type 2): ``e = n``;
* validation window (sample type 1): ``e = n - 1``;
* sliding train windows (sample type 0): ``e = n-2, n-2-s, ...`` while ``e >= 1``, giving
  ``ceil((n-2)/s)`` windows; short windows near the start are kept;
* forward prefix windows: ``e = 1, 1+s, ...`` up to ``n-2``.

Windows are cut from ``history_blocks`` output: the ends falling in each block are
computed arithmetically, exploded, and sliced out of the block and its predecessor.  All
of it is JVM-side column expressions; nothing per user is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqforge.operators.interactions import USER

TRAIN, VALIDATION, TEST = 0, 1, 2


def resolve_step(max_len: int, proportion: float | None = None,
                 override: int | None = None) -> int:
    """Sliding step: the override if set, else ``int(proportion * max_len)``, else ``max_len``.

    Zero counts as unset for both settings.  A resolved step below 1 is rejected.
    """
    if override:
        step = int(override)
    elif proportion:
        step = int(proportion * max_len)
    else:
        step = int(max_len)
    if step < 1:
        raise ValueError(f"sliding window step resolves to {step}; it must be at least 1")
    return step


def _empty_longs() -> Column:
    return F.array().cast("array<bigint>")


def _backward_ends(anchor: Column, step: int, lo: Column, hi: Column) -> Column:
    """Ends ``anchor - k*step`` (k >= 0) inside ``[max(lo, 1), min(hi, anchor)]``, descending."""
    s = F.lit(int(step)).cast("long")
    hi2 = F.least(hi, anchor)
    lo2 = F.greatest(lo, F.lit(1).cast("long"))
    k_min = F.floor((anchor - hi2 + s - 1) / s).cast("long")
    k_max = F.floor((anchor - lo2) / s).cast("long")
    valid = (hi2 >= lo2) & (k_min <= k_max)
    return F.when(valid, F.sequence(anchor - k_min * s, anchor - k_max * s, -s)).otherwise(_empty_longs())


def _forward_ends(limit: Column, step: int, lo: Column, hi: Column) -> Column:
    """Ends ``1 + k*step`` (k >= 0) inside ``[max(lo, 1), min(hi, limit)]``, ascending."""
    s = F.lit(int(step)).cast("long")
    hi2 = F.least(hi, limit)
    lo2 = F.greatest(lo, F.lit(1).cast("long"))
    k_min = F.floor((lo2 - 1 + s - 1) / s).cast("long")
    k_max = F.floor((hi2 - 1) / s).cast("long")
    valid = (hi2 >= lo2) & (k_min <= k_max)
    return F.when(valid, F.sequence(1 + k_min * s, 1 + k_max * s, s)).otherwise(_empty_longs())


def _single_end(e: Column, lo: Column, hi: Column) -> Column:
    return F.when((e >= 1) & (e >= lo) & (e <= hi), F.array(e)).otherwise(_empty_longs())


def _tagged(ends: Column, sample_type: int) -> Column:
    return F.transform(ends, lambda e: F.struct(F.lit(sample_type).alias("t"), e.alias("e")))


def window_runs(blocks: DataFrame, max_len: int, train_step: int) -> DataFrame:
    """The windows that ``cut_windows`` gives, as runs that share their items.

    Neighbouring windows have nearly all items in common, so a run holds the items of a history block
    and the one before it once, with the ends of its windows: ``user_id, sample_type int, block bigint,
    base bigint, items array<bigint>, ends array<bigint>``.  ``base`` is the history position of the
    first item.  A user's test and validation windows are runs of one window.
    """
    L, n, b = int(max_len), F.col("n"), F.col("block")
    lo, hi = b * L + 1, b * L + F.size("items")
    kinds = F.array(*[F.struct(F.lit(kind).alias("t"), ends.alias("ends")) for kind, ends in (
        (TRAIN, _backward_ends(n - 2, train_step, lo, hi)), (VALIDATION, _single_end(n - 1, lo, hi)),
        (TEST, _single_end(n, lo, hi)))])
    before = F.when(F.col("prev_items").isNull(), 0).otherwise(F.size("prev_items"))
    runs = (blocks.withColumn("_before", before)
            .select(USER, "block", "_before",
                    F.concat(F.coalesce("prev_items", _empty_longs()), "items").alias("_all"),
                    F.explode(F.filter(kinds, lambda k: F.size(k["ends"]) > 0)).alias("_k")))
    start = b * L - F.col("_before")
    first = F.greatest(F.array_min("_k.ends") - L, start)
    return runs.select(USER, F.col("_k.t").cast("int").alias("sample_type"), "block", first.alias("base"),
                       F.slice("_all", (first - start + 1).cast("int"),
                               (F.array_max("_k.ends") - first).cast("int")).alias("items"),
                       F.col("_k.ends").alias("ends"))


def cut_windows(blocks: DataFrame, max_len: int, *, test: bool = True, validation: bool = True,
                train_step: int | None = None, forward_step: int | None = None) -> DataFrame:
    """Windows of at most ``max_len`` items from ``history_blocks(..., block_len=max_len)``.

    Returns ``user_id, sample_type int, end_idx int, n bigint, input_ids array<bigint>``.
    ``train_step`` adds backward sliding train windows, ``forward_step`` start-anchored
    train windows (both tagged sample type 0).
    """
    L = int(max_len)
    n = F.col("n")
    b = F.col("block")
    lo = b * L + 1
    hi = b * L + F.size("items")
    parts = []
    if test:
        parts.append(_tagged(_single_end(n, lo, hi), TEST))
    if validation:
        parts.append(_tagged(_single_end(n - 1, lo, hi), VALIDATION))
    if train_step is not None:
        parts.append(_tagged(_backward_ends(n - 2, train_step, lo, hi), TRAIN))
    if forward_step is not None:
        parts.append(_tagged(_forward_ends(n - 2, forward_step, lo, hi), TRAIN))
    if not parts:
        raise ValueError("no window kind selected")
    tags = parts[0] if len(parts) == 1 else F.concat(*parts)
    combined = F.concat(F.coalesce(F.col("prev_items"), _empty_longs()), F.col("items"))
    base = F.when(b > 0, (b - 1) * L).otherwise(F.lit(0).cast("long"))
    e = F.col("_w.e")
    start = F.greatest(e - L, F.lit(0).cast("long"))
    return (blocks.select(USER, "block", "n", "items", "prev_items", F.explode(tags).alias("_w"))
            .select(USER,
                    F.col("_w.t").cast("int").alias("sample_type"),
                    e.cast("int").alias("end_idx"),
                    "n",
                    F.slice(combined, (start - base + 1).cast("int"), (e - start).cast("int"))
                    .alias("input_ids")))

"""User histories: each user's items in time order.

Two shapes are offered.  ``user_histories`` returns one row per user holding the whole
history, which is what callers that want a history table ask for; that row necessarily
lives in one task.  ``history_blocks`` is what the window and sample builders use: the
history cut into consecutive blocks of at most ``block_len`` items keyed by
``(user_id, block)``, so no task ever holds more than one block of one user, and a user
with a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqforge.operators.interactions import ITEM, TS, USER
from seqforge.operators.positions import ordinal_within


def user_histories(interactions: DataFrame, min_count: int = 5) -> DataFrame:
    """One row per user with at least ``min_count`` interactions: ``user_id, items, n``.

    Items are ordered by time, then item id; equal (time, item) pairs simply repeat.
    ``interactions`` has ``user_id, item_id, ts`` (see ``select_interactions``).  The
    collection is partially aggregated per task before the shuffle.
    """
    views = (interactions.groupBy(USER)
             .agg(F.sort_array(F.collect_list(F.struct(F.col(TS), F.col(ITEM)))).alias("_v")))
    return (views.select(USER, F.transform("_v", lambda v: v[ITEM]).alias("items"))
            .withColumn("n", F.size("items"))
            .where(F.col("n") >= min_count))


def positioned_interactions(interactions: DataFrame, with_length: bool = False) -> DataFrame:
    """``user_id, item_id, pos`` (and ``n`` with ``with_length``): each interaction's
    0-based place in its user's history and the history's length."""
    cols = [USER, ITEM, "pos"] + (["n"] if with_length else [])
    return ordinal_within(interactions.select(USER, ITEM, TS), order=[TS, ITEM], group=USER,
                          name="pos", size_name="n" if with_length else None).select(*cols)


def history_blocks(interactions: DataFrame, block_len: int, min_count: int = 5) -> DataFrame:
    """Histories as bounded blocks, each paired with the block before it.

    Returns ``user_id, block, n, items, prev_items``: ``items`` holds history positions
    ``block*block_len .. (block+1)*block_len - 1`` in order, ``prev_items`` the previous
    (always full) block or null for block 0, and ``n`` the user's history length.  Users
    with fewer than ``min_count`` interactions are dropped.  Any window of at most
    ``block_len`` items ending in a block lies inside ``prev_items ++ items``.

    Every interaction is sent to its own block and, as context, to the next block (when
    that block exists), so one group-by on ``(user_id, block)`` builds both arrays: a
    single shuffle, no join, and no task holding more than two blocks of one user.
    """
    if block_len < 1:
        raise ValueError("block_len must be at least 1")
    L = int(block_len)
    pos = positioned_interactions(interactions, with_length=True).where(
        F.col("n") >= min_count)
    own = F.expr(f"pos div {L}")
    targets = F.when((own + 1) * L < F.col("n"),
                     F.array(F.struct(own.alias("block"), F.lit(0).alias("role")),
                             F.struct((own + 1).alias("block"), F.lit(1).alias("role"))))\
        .otherwise(F.array(F.struct(own.alias("block"), F.lit(0).alias("role"))))
    routed = pos.select(USER, "n", ITEM, "pos", F.explode(targets).alias("_t"))
    grouped = (routed.groupBy(USER, F.col("_t.block").alias("block"), "n")
               .agg(F.array_sort(F.collect_list(
                   F.struct(F.col("_t.role").alias("role"), "pos", ITEM))).alias("_s")))

    def part(role):
        return F.transform(F.filter("_s", lambda x: x["role"] == role), lambda x: x[ITEM])

    return grouped.select(USER, "block", F.col("n").cast("long").alias("n"),
                          part(0).alias("items"),
                          F.when(F.col("block") > 0, part(1)).alias("prev_items"))


def history_tails(interactions: DataFrame, length: int) -> DataFrame:
    """``user_id, items``: the last ``length`` items of every user's history, in order.

    The rank limit is applied to each task's rows before the shuffle, so no task gets more of a user
    than ``length`` rows from each other task, however long the history is.
    """
    latest = Window.partitionBy(USER).orderBy(F.col(TS).desc(), F.col(ITEM).desc())
    kept = (interactions.withColumn("_back", F.row_number().over(latest))
            .where(F.col("_back") <= int(length)))
    return (kept.groupBy(USER).agg(F.sort_array(F.collect_list(F.struct("_back", ITEM)), asc=False)
                                   .alias("_v"))
            .select(USER, F.transform("_v", lambda v: v[ITEM]).alias("items")))

"""Exact ordinals within groups, safe for hot groups.

A history needs each interaction's 0-based position in its user's time order.  The
obvious plan (one window partition or one ``collect_list`` per user) puts a whole user in
one task, which breaks when one user holds a large share of the rows.  Here the rows are
range-partitioned on (group, order, tie-breaker), so a hot group - even one made of
identical copies - is spread over many partitions.  Each partition numbers its rows per
group run in a vectorised Arrow pass; a group can only continue across partitions at a
partition's first or last run, so the cross-partition offsets come from a table of at most
two rows per partition, which is broadcast with that proven bound.

The numbered rows are checkpointed into ``spark.checkpoint.dir``: this fixes the sampled
range bounds (and so the partition ids) for every later use and cuts the lineage, so a
lost executor re-reads the checkpoint instead of re-sorting.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqforge.session import checkpoint_dir, ship_package, shuffle_partitions

_PID, _LOCAL, _TIE, _OFFSET, _CNT = "_pid", "_local", "_tie", "_offset", "_cnt"
_SIZE, _TOTAL = "_size", "_total"


def _run_ordinals(group: str | None):
    """Arrow batch function numbering rows within consecutive runs of ``group``."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_key = None
        carry = 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                yield batch.append_column(_LOCAL, pa.array([], pa.int64()))
                continue
            idx = np.arange(n, dtype=np.int64)
            if group is None:
                local = idx + carry
                carry += n
            else:
                keys = batch.column(group).to_numpy(zero_copy_only=False)
                starts = np.empty(n, dtype=bool)
                starts[0] = prev_key is None or keys[0] != prev_key
                starts[1:] = keys[1:] != keys[:-1]
                start_at = np.maximum.accumulate(np.where(starts, idx, 0))
                local = idx - start_at
                if not starts[0]:
                    first_new = int(np.argmax(starts)) if starts.any() else n
                    local[:first_new] += carry
                last_start = int(start_at[-1])
                if starts[last_start]:
                    carry = n - last_start
                else:
                    carry += n
                prev_key = keys[-1]
            yield batch.append_column(_LOCAL, pa.array(local, pa.int64()))

    return number


def _with_run_sizes(group: str, number):
    """Wrap ``number`` so each row also gets ``_size``: the length of its run of ``group``
    within this partition.  Rows are held back only until their run ends, so at most one
    run (bounded by the partition) is buffered."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []

        def emit(table: pa.Table, complete_upto: int):
            keys = table.column(group).to_numpy(zero_copy_only=False)[:complete_upto]
            local = table.column(_LOCAL).to_numpy()[:complete_upto]
            if complete_upto == 0:
                return
            starts = np.ones(complete_upto, dtype=bool)
            starts[1:] = keys[1:] != keys[:-1]
            run_id = np.cumsum(starts) - 1
            ends = np.r_[np.nonzero(starts)[0][1:] - 1, complete_upto - 1]
            size = (local[ends] + 1)[run_id]
            head = table.slice(0, complete_upto)
            for batch in head.to_batches():
                n = batch.num_rows
                yield batch.append_column(_SIZE, pa.array(size[:n], pa.int64()))
                size = size[n:]

        pending_key = None
        for batch in number(batches):
            if batch.num_rows == 0:
                continue
            bkeys = batch.column(group).to_numpy(zero_copy_only=False)
            if pending and bkeys[0] == pending_key and bkeys[-1] == pending_key \
                    and (bkeys == pending_key).all():
                pending.append(batch)
                continue
            pending.append(batch)
            pending_key = bkeys[-1]
            table = pa.Table.from_batches(pending)
            keys = table.column(group).to_numpy(zero_copy_only=False)
            last = keys[-1]
            differ = np.nonzero(keys != last)[0]
            open_from = int(differ[-1]) + 1 if differ.size else 0
            if open_from > 0:
                yield from emit(table, open_from)
                rest = table.slice(open_from)
                pending = rest.to_batches() if rest.num_rows else []
        if pending:
            table = pa.Table.from_batches(pending)
            yield from emit(table, table.num_rows)

    return run


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ordinal_within(df: DataFrame, order: Sequence[str | Column], group: str | None = None,
                   name: str = "pos", num_partitions: int | None = None,
                   size_name: str | None = None) -> DataFrame:
    """Add ``name``: the exact 0-based rank of each row within ``group`` by ``order``.

    ``size_name`` also adds the number of rows of the row's group; groups that span
    partitions get their total from the same small table of edge runs, so no per-group
    aggregate is joined back.  ``group=None`` ranks the whole table.
    Rows equal in group and order get distinct, consecutive ordinals in an unspecified
    order (give a unique order for repeatable ranks).  The group column must not be null.
    """
    spark = df.sparkSession
    parts = num_partitions or shuffle_partitions(spark)
    keys = ([F.col(group)] if group else []) + [_as_col(o) for o in order] + [F.col(_TIE)]
    ranged = (df.withColumn(_TIE, F.monotonically_increasing_id())
              .repartitionByRange(parts, *keys)
              .sortWithinPartitions(*keys)
              .withColumn(_PID, F.spark_partition_id()))
    fields = ranged.schema.fields + [T.StructField(_LOCAL, T.LongType(), False)]
    number = _run_ordinals(group)
    if size_name:
        if group is None:
            raise ValueError("size_name needs a group")
        fields = fields + [T.StructField(_SIZE, T.LongType(), False)]
        number = _with_run_sizes(group, number)
    checkpoint_dir(spark)
    ship_package(spark)
    local = ranged.mapInArrow(number, T.StructType(fields)).drop(_TIE).checkpoint(eager=True)

    if group is None:
        counts = local.groupBy(_PID).agg(F.count(F.lit(1)).alias(_CNT))
        before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.select(_PID, F.sum(_CNT).over(before).alias(_OFFSET))
        joined = local.join(F.broadcast(offsets), _PID, "left")
    else:
        edges = local.groupBy(_PID).agg(F.min(group).alias("_first"), F.max(group).alias("_last"))
        edge_keys = (edges.select(_PID, F.col("_first").alias(group))
                     .union(edges.select(_PID, F.col("_last").alias(group))).distinct())
        runs = (local.join(F.broadcast(edge_keys), [_PID, group], "left_semi")
                .groupBy(_PID, group).agg(F.count(F.lit(1)).alias(_CNT)))
        before = Window.partitionBy(group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
        offsets = (runs.select(_PID, group, F.sum(_CNT).over(before).alias(_OFFSET),
                               F.sum(_CNT).over(Window.partitionBy(group)).alias(_TOTAL)))
        joined = local.join(F.broadcast(offsets), [_PID, group], "left")
    out = joined.withColumn(name, F.col(_LOCAL) + F.coalesce(F.col(_OFFSET), F.lit(0)))
    if size_name:
        out = out.withColumn(size_name, F.coalesce(F.col(_TOTAL), F.col(_SIZE)))
    return out.drop(_PID, _LOCAL, _OFFSET, _TOTAL, _SIZE)

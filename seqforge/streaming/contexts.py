"""Every user's latest items, kept up to date while interactions stream in.

Each task first reduces its own rows to what can still matter: the last items of every user and a count
of all others.  So a user with a large share of the rows sends a few hundred rows per task, not all.  Per
user, Spark's state store then holds the length of the history and its last items by time, whatever the
order of arrival.  Every change appends one row to a Parquet table.  As histories only grow, a user's
longest one is the current one.

Progress, state and files are committed together under ``folder``.  A run that starts there again goes
on where the last one stopped, and no interaction is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from seqforge.operators.interactions import ITEM, TS, USER
from seqforge.session import ship_package

#: Rows of a task that are reduced together.
ROWS_AT_ONCE = 200_000
CONTEXT_SCHEMA = f"{USER} bigint, n bigint, items array<bigint>, last_ts bigint"


def _latest(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """The last ``length`` rows of every user, in order; the newest one carries the sum of ``n``."""
    rows = rows.sort_values([USER, TS, ITEM], ignore_index=True)
    users = rows.groupby(USER, sort=False)
    back = users.cumcount(ascending=False)
    rows["n"] = users["n"].transform("sum").where(back == 0, 0)
    return rows[back < length]


def _reduce(length: int, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All rows of a task to the last ones of every user, a bounded number of rows at a time."""
    held, size = [], 0
    for frame in frames:
        held.append(frame)
        size += len(frame)
        if size >= ROWS_AT_ONCE:
            held = [_latest(pd.concat(held), length)]
            size = len(held[0])
            if size > ROWS_AT_ONCE // 2:
                yield held[0]
                held, size = [], 0
    if held:
        yield _latest(pd.concat(held), length)


def _update(length: int, key: tuple, frames: Iterator[pd.DataFrame],
            state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a user's new rows to the state and return the new context."""
    n, times, items = state.get if state.exists else (0, [], [])
    times, items = np.array(times, np.int64), np.array(items, np.int64)
    # Plain arrays, as building data frames would take most of the time of a user with few rows.
    for frame in frames:
        n += int(frame["n"].to_numpy().sum())
        times = np.concatenate([times, frame[TS].to_numpy()])
        items = np.concatenate([items, frame[ITEM].to_numpy()])
        last = np.lexsort((items, times))[-length:]
        times, items = times[last], items[last]
    times, items = times.tolist(), items.tolist()
    state.update((n, times, items))
    yield pd.DataFrame({USER: [key[0]], "n": [n], "items": [items], "last_ts": [times[-1]]})


def follow_contexts(interactions: DataFrame, folder: str, length: int = 199) -> None:
    """Take up all interactions that have arrived since the last run with the same ``folder``.

    ``interactions`` is a stream of ``user_id, item_id, ts`` without nulls.
    """
    ship_package(interactions.sparkSession)
    rows = interactions.select(F.col(USER).cast("bigint"), F.col(ITEM).cast("bigint"),
                               F.col(TS).cast("bigint"), F.lit(1).cast("bigint").alias("n"))
    contexts = (rows.mapInPandas(partial(_reduce, length), rows.schema).groupBy(USER)
                .applyInPandasWithState(partial(_update, length), CONTEXT_SCHEMA,
                                        "n bigint, times array<bigint>, items array<bigint>", "append",
                                        GroupStateTimeout.NoTimeout))
    (contexts.writeStream.format("parquet").outputMode("append").trigger(availableNow=True)
     .option("checkpointLocation", f"{folder}/progress").start(f"{folder}/contexts").awaitTermination())


def current_contexts(spark: SparkSession, folder: str) -> DataFrame:
    """``user_id, n, items, last_ts``: the latest context of every user."""
    return (spark.read.schema(CONTEXT_SCHEMA).parquet(f"{folder}/contexts").groupBy(USER)
            .agg(F.max_by(F.struct("n", "items", "last_ts"), "n").alias("latest"))
            .select(USER, "latest.*"))

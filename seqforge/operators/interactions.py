"""Interaction filters: what counts as an interaction, implicit positives, minimum history.

An interaction is a rating row with a positive item id and a known time; item id 0 is
the padding value of every sample, so it can never be a real item.  Repeated rows are
kept: watching an item twice is two events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USER, ITEM, RATING, TS = "user_id", "item_id", "rating", "ts"


def is_interaction(item: str = ITEM, ts: str = TS) -> Column:
    """Predicate of a usable interaction: non-null positive item id and non-null time."""
    return F.col(item).isNotNull() & (F.col(item) > 0) & F.col(ts).isNotNull()


def select_interactions(ratings: DataFrame, user: str = USER, item: str = ITEM,
                        ts: str = TS) -> DataFrame:
    """Usable interactions keyed by user, with item and time; the rating is dropped.

    The filter and projection reach the Parquet scan as pushed filters and a pruned
    read schema.
    """
    return (ratings.where(is_interaction(item, ts) & F.col(user).isNotNull())
            .select(F.col(user).alias(USER), F.col(item).alias(ITEM), F.col(ts).alias(TS)))


def filter_implicit_positives(ratings: DataFrame, threshold: float | None = 2.0,
                              rating: str = RATING) -> DataFrame:
    """Rows whose rating is strictly above ``threshold``; ``None`` keeps every row."""
    if threshold is None:
        return ratings
    return ratings.where(F.col(rating).isNotNull() & (F.col(rating) > F.lit(float(threshold))))


def filter_min_interactions(ratings: DataFrame, min_count: int = 5, user: str = USER,
                            item: str = ITEM, ts: str = TS) -> DataFrame:
    """All interactions of users with at least ``min_count`` of them (repeats count).

    Per-user counts are a partially aggregated group-by, so a user holding a large share
    of the rows costs one small partial count per task.  The semi-join back to the rows
    holds only the kept users of a partition in memory and streams the rows past them; a
    sort-merge join would hold and sort all rows of a partition.
    """
    inter = ratings.where(is_interaction(item, ts) & F.col(user).isNotNull())
    kept = (inter.groupBy(user).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= min_count).select(user))
    return inter.join(kept.hint("shuffle_hash"), on=user, how="left_semi")

"""Small builders of interaction tables for tests."""

from __future__ import annotations


def interactions(spark, histories: dict[int, list[int]]):
    """``user_id, item_id, ts`` rows where each user's items arrive at times 1, 2, ..."""
    rows = [(u, item, t + 1) for u, items in histories.items() for t, item in enumerate(items)]
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint, ts bigint")


def windows_of(df) -> dict[tuple[int, int], list[int]]:
    """``(sample_type, end_idx) -> input_ids`` of a single user's windows."""
    return {(r["sample_type"], r["end_idx"]): list(r["input_ids"]) for r in df.collect()}

"""Helpers comparing a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "seqforge" / "plans" / "sql"
TABLES = ["ratings", "rating_lines", "count_lines", "item_vectors", "cloze_records",
          "next_item_records", "slot_logits", "slot_states", "train_history", "orders", "lineitem"]


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(root: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone='UTC'")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return [dict(zip(cols, r)) for r in res.fetchall()]


def _norm(v, places=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    return v


def normalized(rows: list[dict], columns: list[str], places=6) -> Counter:
    return Counter(tuple(_norm(r[c], places) for c in columns) for r in rows)


def spark_rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def assert_same(df, root: str, sql: str, places: int = 6):
    columns = df.columns
    got = normalized(spark_rows(df), columns, places)
    want = normalized(duckdb_rows(root, sql), columns, places)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}")

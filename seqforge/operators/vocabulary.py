"""Item counts, vocabularies, and encoding / decoding of item ids.

Train item counts are occurrences in the prepared train samples' inputs.  They are
computed from history blocks without materialising any window: a history position ``p``
lies in every window whose end ``e`` satisfies ``p + 1 + exclude_last <= e <= p + L``, and
the train ends form an arithmetic progression, so each interaction contributes a closed
form number of windows.  The per-item sum is a partially aggregated group-by, so one very
popular item costs one partial sum per task.

A vocabulary maps the decimal token of an item id to a dense index: ``[UNK]`` is 0, items
are ``1..N`` and, for cloze models, ``[MASK]`` is ``N+1``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqforge.operators.interactions import ITEM
from seqforge.operators.positions import ordinal_within
from seqforge.session import checkpoint_dir, ship_package

UNK, MASK = "[UNK]", "[MASK]"
MAX_BROADCAST_VOCAB = 20_000_000
#: Rows whose ids are encoded at once.
ENCODED_ROWS = 1024


def window_coverage(p: Column, anchor: Column, step: int, max_len: int,
                    exclude_last: int = 0) -> Column:
    """Number of windows ``e = anchor - k*step`` (k >= 0, e >= 1) whose first
    ``len - exclude_last`` positions include position ``p``."""
    s = F.lit(int(step)).cast("long")
    lo = p + 1 + int(exclude_last)
    hi = F.least(p + int(max_len), anchor)
    k_min = F.floor((anchor - hi + s - 1) / s).cast("long")
    k_max = F.floor((anchor - lo) / s).cast("long")
    return F.when((hi >= lo) & (anchor >= lo), F.greatest(k_max - k_min + 1, F.lit(0)))\
        .otherwise(F.lit(0).cast("long"))


def train_item_counts(blocks: DataFrame, max_len: int, step: int, copies: int = 1,
                      exclude_last: int = 0) -> DataFrame:
    """``item_id, cnt``: occurrences over the sliding train windows' inputs, times ``copies``.

    ``blocks`` comes from ``history_blocks(block_len=max_len)``.  ``exclude_last=1``
    counts next-item contexts (the window without its label).  Ids 0 never occur.
    """
    exploded = blocks.select("n", F.col("block"), F.posexplode("items").alias("_i", ITEM))
    p = F.col("block") * int(max_len) + F.col("_i")
    cover = window_coverage(p, F.col("n") - 2, step, max_len, exclude_last)
    return (exploded.select(ITEM, cover.alias("_c")).where(F.col("_c") > 0)
            .groupBy(ITEM).agg((F.sum("_c") * int(copies)).cast("long").alias("cnt")))


def stored_item_counts(runs: DataFrame, max_len: int, step: int, exclude_last: int = 0) -> DataFrame:
    """``item_id, cnt`` like ``train_item_counts``, from the train windows that ``window_runs`` gave."""
    # The bounds are taken before the items are exploded, so once for each run.
    exploded = (runs.where("sample_type = 0")
                .select("base", F.array_max("ends").alias("_last"), F.array_min("ends").alias("_first"), "items")
                .select("base", "_last", "_first", F.posexplode("items").alias("_i", ITEM)))
    p = F.col("base") + F.col("_i")
    # The ends of a run are those up to its last one without those before its first one.
    cover = (window_coverage(p, F.col("_last"), step, max_len, exclude_last)
             - window_coverage(p, F.col("_first") - int(step), step, max_len, exclude_last))
    return (exploded.select(ITEM, cover.alias("_c")).where(F.col("_c") > 0)
            .groupBy(ITEM).agg(F.sum("_c").cast("long").alias("cnt")))


def build_vocabulary(counts: DataFrame, with_mask: bool = True) -> DataFrame:
    """``token, idx`` from item counts: items by count descending then id get ``1..N``."""
    ranked = ordinal_within(counts.select(ITEM, "cnt"), order=[F.col("cnt").desc(), F.col(ITEM)],
                            group=None, name="_o")
    items = ranked.select(F.col(ITEM).cast("string").alias("token"),
                          (F.col("_o") + 1).alias("idx"))
    return _with_specials(items, with_mask)


def _with_specials(items: DataFrame, with_mask: bool) -> DataFrame:
    spark = items.sparkSession
    unk = spark.createDataFrame([(UNK, 0)], "token string, idx bigint")
    out = unk.unionByName(items)
    if with_mask:
        mask = items.agg((F.coalesce(F.max("idx"), F.lit(0)) + 1).cast("long").alias("idx"))
        out = out.unionByName(mask.select(F.lit(MASK).alias("token"), "idx"))
    return out


COUNT_LINE_PATTERN = r"^\(([0-9]+), ([0-9]+)\)$"


def parse_count_lines(lines: DataFrame, line_no: str = "line_no", line: str = "line") -> DataFrame:
    """Classify item-count lines: ``line_no, line, valid, token, cnt``.

    A valid line, stripped of surrounding white space, is ``(digits, digits)`` with ASCII
    digits and exactly one space after the comma.  The token is the id as written.
    """
    text = F.trim(F.col(line), F.lit(" \t\r\n\f\u000b"))
    valid = F.coalesce(text.rlike(COUNT_LINE_PATTERN), F.lit(False))
    return lines.select(
        F.col(line_no).cast("long").alias("line_no"), F.col(line).alias("line"),
        valid.alias("valid"),
        F.when(valid, F.regexp_extract(text, COUNT_LINE_PATTERN, 1)).alias("token"),
        F.when(valid, F.regexp_extract(text, COUNT_LINE_PATTERN, 2).try_cast("long")).alias("cnt"))


def read_item_counts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse imported count lines.

    Returns ``(counts, quarantine)``: counts has one row per id token with the count of
    its last valid line and ``first_line``, the line number of its first valid line;
    quarantine holds ``line_no, line`` of every other line.
    """
    parsed = parse_count_lines(lines)
    good = parsed.where("valid")
    counts = good.groupBy("token").agg(F.max_by("cnt", "line_no").alias("cnt"),
                                       F.min("line_no").alias("first_line"))
    quarantine = parsed.where(~F.col("valid")).select("line_no", "line")
    return counts, quarantine


def import_vocabulary(lines: DataFrame, with_mask: bool = True) -> DataFrame:
    """Vocabulary of an imported counts file: tokens in order of first valid line.

    Token ``0`` (padding) is left out; counts play no part.
    """
    counts, _ = read_item_counts(lines)
    tokens = counts.where(F.col("token").rlike("^0+$") == F.lit(False)).select("token", "first_line")
    ranked = ordinal_within(tokens, order=["first_line"], group=None, name="_o")
    return _with_specials(ranked.select("token", (F.col("_o") + 1).alias("idx")), with_mask)


def _numeric_ids(vocab: DataFrame) -> DataFrame:
    """``id, idx`` of the tokens that are canonical decimals."""
    return (vocab.where(F.col("token").rlike("^[1-9][0-9]{0,18}$"))
            .select(F.expr("try_cast(token AS BIGINT)").alias("id"), "idx").where("id is not null"))


def _lookup_tables(ids: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their indices."""
    rows = ids.toArrow()
    keys, idx = rows.column("id").to_numpy(), rows.column("idx").to_numpy()
    order = np.argsort(keys, kind="stable")
    return keys[order].astype(np.int64), idx[order].astype(np.int64)


def _whole_numbers(col: pa.Array) -> np.ndarray:
    """Values as int64, with -1 for null; filled in Arrow, as NumPy would round large ids."""
    return pc.fill_null(col.cast(pa.int64()), -1).to_numpy(zero_copy_only=False)


def _zero_based(offsets: pa.Array) -> pa.Array:
    """List offsets shifted to start at 0, matching the values of ``flatten()``."""
    raw = offsets.to_numpy()
    return pa.array(raw - raw[0], pa.int32())


def _encode_batches(columns: list[str], bc, list_columns: set[str]):
    def run(batches):
        ids, idx = bc.value
        # A few rows at a time, as an id takes several numbers until it is encoded.
        for batch in (b.slice(i, ENCODED_ROWS) for b in batches for i in range(0, b.num_rows, ENCODED_ROWS)):
            arrays = []
            for name in batch.schema.names:
                col = batch.column(name)
                if name in columns:
                    is_list = name in list_columns
                    v = _whole_numbers(col.flatten() if is_list else col)
                    pos = np.searchsorted(ids, v)
                    pos_c = np.minimum(pos, max(len(ids) - 1, 0))
                    hit = (len(ids) > 0) & (ids[pos_c] == v) if len(ids) else np.zeros(len(v), bool)
                    enc = np.where(hit, idx[pos_c] if len(ids) else 0, 0).astype(np.int64)
                    enc_arr = pa.array(enc, pa.int64())
                    if is_list:
                        col = pa.ListArray.from_arrays(_zero_based(col.offsets), enc_arr,
                                                       mask=col.is_null())
                    else:
                        col = enc_arr
                arrays.append(col)
            yield pa.RecordBatch.from_arrays(arrays, names=batch.schema.names)
    return run


def encode_ids(df: DataFrame, vocab: DataFrame, columns: list[str],
               max_entries: int = MAX_BROADCAST_VOCAB) -> DataFrame:
    """Replace item ids in ``columns`` (bigint or array<bigint>) by vocabulary indices.

    Padding 0 and ids outside the vocabulary become 0; order and length are kept.  The
    vocabulary is broadcast as two sorted arrays if it has at most ``max_entries`` ids; a
    larger one is joined.
    """
    ids = _numeric_ids(vocab)
    if ids.count() > max_entries:
        return _replace_by_join(df, ids.toDF("_key", "_value"), {c: c for c in columns},
                                F.lit(0).cast("long"))
    tables = _lookup_tables(ids)
    schema = T.StructType([
        T.StructField(f.name, (T.ArrayType(T.LongType()) if isinstance(f.dataType, T.ArrayType)
                               else T.LongType()) if f.name in columns else f.dataType, f.nullable)
        for f in df.schema.fields])
    lists = {f.name for f in df.schema.fields
             if f.name in columns and isinstance(f.dataType, T.ArrayType)}
    ship_package(df.sparkSession)
    bc = df.sparkSession.sparkContext.broadcast(tables)
    return df.mapInArrow(_encode_batches(columns, bc, lists), schema)


def _replace_by_join(df: DataFrame, pairs: DataFrame, columns: dict[str, str],
                     missing: Column) -> DataFrame:
    """Replace numbers by the ``_value`` that ``pairs`` has for them as ``_key``.

    ``columns`` maps a column (bigint or array<bigint>) to the one that takes its values.
    Padding 0, nulls and unknown numbers become ``missing``; they are the most frequent ones,
    so the first two take no part in the join.  A null array stays null.
    """
    checkpoint_dir(df.sparkSession)
    # Row numbers must not change between the uses of the table.
    out = df.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    for source, target in columns.items():
        is_list = isinstance(df.schema[source].dataType, T.ArrayType)
        cells = out.select("_row", F.posexplode(source if is_list else F.array(source))
                           .alias("_place", "_key"))
        known = cells.where("_key <> 0").join(pairs, "_key", "left")
        padding = cells.where("_key is null or _key = 0")
        values = (known.select("_row", "_place", F.coalesce("_value", missing).alias("_value"))
                  .unionByName(padding.select("_row", "_place", missing.alias("_value")))
                  .groupBy("_row")
                  .agg(F.array_sort(F.collect_list(F.struct("_place", "_value"))).alias("_cells")))
        found_type = T.ArrayType(pairs.schema["_value"].dataType)
        found = F.transform("_cells", lambda cell: cell["_value"])
        out = (out.join(values, "_row", "left")
               .withColumn(target, F.when(F.size(source) == 0, F.array().cast(found_type))
                           .otherwise(found) if is_list
                           else F.col("_cells")[0]["_value"])
               .drop("_cells"))
    return out.drop("_row")


def decode_indices(df: DataFrame, vocab: DataFrame, columns: dict[str, str],
                   max_entries: int = MAX_BROADCAST_VOCAB) -> DataFrame:
    """Add token columns for index columns (bigint or array<bigint>).

    ``columns`` maps an index column to the name of its token column.  Index 0, and any
    index without a token, decode to ``[UNK]``.  The index-to-token table is broadcast as a
    dense array if it has at most ``max_entries`` entries; a larger one is joined.
    """
    tokens = vocab.where("idx >= 0").select("idx", "token")
    if tokens.count() > max_entries:
        return _replace_by_join(df, tokens.toDF("_key", "_value"), columns, F.lit(UNK))
    rows = tokens.toArrow()
    idx = rows.column("idx").to_numpy()
    size = int(idx.max()) + 1 if len(idx) else 1
    table = np.full(size, UNK, dtype=object)
    table[idx] = np.asarray(rows.column("token").to_pylist(), dtype=object)
    table[0] = UNK
    ship_package(df.sparkSession)
    bc = df.sparkSession.sparkContext.broadcast(table)
    fields = list(df.schema.fields)
    for src, dst in columns.items():
        is_list = isinstance(df.schema[src].dataType, T.ArrayType)
        fields.append(T.StructField(dst, T.ArrayType(T.StringType()) if is_list else T.StringType()))
    schema = T.StructType(fields)

    def run(batches):
        tab = bc.value
        for batch in batches:
            arrays = [batch.column(i) for i in range(batch.num_columns)]
            names = list(batch.schema.names)
            for src, dst in columns.items():
                col = batch.column(src)
                is_list = pa.types.is_list(col.type) or pa.types.is_large_list(col.type)
                vals = _whole_numbers(col.flatten() if is_list else col)
                ok = (vals >= 0) & (vals < len(tab))
                safe = np.where(ok, vals, 0)
                toks = np.where(ok, tab[safe], UNK)
                tok_arr = pa.array(list(toks), pa.string())
                if is_list:
                    tok_arr = pa.ListArray.from_arrays(_zero_based(col.offsets), tok_arr,
                                                       mask=col.is_null())
                arrays.append(tok_arr)
                names.append(dst)
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return df.mapInArrow(run, schema)

"""Models from published weight matrices, ready to score without a fit.

A published model is a table of named matrices: ``model, name, row_no, token, weights``, one row per
matrix row.  ``token`` names the vocabulary entry of each row of ``embedding``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqforge.models.gru import NextItemGRU
from seqforge.models.transformer import ClozeTransformer
from seqforge.operators.vocabulary import MASK, UNK


def named_matrices(weights: DataFrame, model: str) -> dict[str, np.ndarray]:
    """The matrices of ``model`` by name; those of one row as vectors."""
    rows = (weights.where(F.col("model") == model).select("name", "row_no", "weights")
            .orderBy("name", "row_no").toArrow())
    if not rows.num_rows:
        raise ValueError(f"no weights of a model named {model}")
    names, out = rows.column("name").to_numpy(), {}
    starts = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
    for low, high in zip(starts, [*starts[1:], len(names)]):
        own = rows.column("weights").slice(int(low), int(high - low)).combine_chunks()
        matrix = own.flatten().to_numpy(zero_copy_only=False).reshape(int(high - low), -1)
        out[str(names[low])] = matrix if len(matrix) > 1 else matrix[0]
    return out


def published_vocabulary(weights: DataFrame, model: str) -> DataFrame:
    """``token, idx`` of a published model's vocabulary."""
    return (weights.where((F.col("model") == model) & (F.col("name") == "embedding"))
            .select("token", F.col("row_no").cast("bigint").alias("idx")))


def published_gru(weights: DataFrame, model: str = "next_item") -> tuple[NextItemGRU, dict]:
    """The recurrent next-item model and its weights, in double precision."""
    found = {k: v.astype(np.float64) for k, v in named_matrices(weights, model).items()}
    rows, hidden = found["embedding"].shape
    return NextItemGRU(rows - 1, hidden), {
        "embedding": found["embedding"], "kernel": found["kernel"],
        "recurrent": found["recurrent_kernel"], "bias": found["bias"][0],
        "recurrent_bias": found["bias"][1]}


def cloze_names(layers: int) -> dict[str, str]:
    """The transformer's own name of each published matrix."""
    names = {"embedding": "word_embeddings", "position": "position_embeddings",
             "output_bias": "out_bias", "head_kernel": "head_w", "head_bias": "head_b"}
    norms = {"input_norm": "emb_ln", "head_norm": "head_ln"}
    for k in range(layers):
        for published, own in (("query", "q"), ("key", "k"), ("value", "v"), ("attention", "o"),
                               ("inner", "1"), ("outer", "2")):
            names |= {f"{published}_{k}_kernel": f"l{k}_w{own}", f"{published}_{k}_bias": f"l{k}_b{own}"}
        norms |= {f"attention_norm_{k}": f"l{k}_ln1", f"outer_norm_{k}": f"l{k}_ln2"}
    return names | {f"{p}_{side}": f"{own}_{side[0]}" for p, own in norms.items()
                    for side in ("gamma", "beta")}


def published_transformer(weights: DataFrame, model: str = "cloze", heads: int = 2,
                          dropout: float = 0.0) -> tuple[ClozeTransformer, dict]:
    """The masked-item transformer and its weights."""
    found = named_matrices(weights, model)
    layers = sum(name.startswith("query_") and name.endswith("_kernel") for name in found)
    vocab, hidden = found["embedding"].shape
    net = ClozeTransformer(vocab, len(found["position"]), hidden, layers, heads,
                           found["inner_0_bias"].shape[-1], dropout=dropout)
    return net, {own: found[name].astype(np.float32) for name, own in cloze_names(layers).items()}


__all__ = ["MASK", "UNK", "cloze_names", "named_matrices", "published_gru", "published_transformer",
           "published_vocabulary"]

"""Embedding vectors as whole numbers, so that scores are exact and ties are real ties."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, scale: int, *others: str, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> DataFrame:
    """``id, vector`` and the columns ``others``: each component ``x`` becomes ``floor(scale * x)``.

    Rows with a null id, a null vector or a component that is null or not finite are left out.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return (rows.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
            .select(F.col(id_col).cast("bigint").alias("id"),
                    F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
                    .alias("vector"), *others))


def matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """The vectors as rows of a matrix of at least ``width`` columns; shorter ones end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    width = max(width, int(sizes.max(initial=0)))
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    if len(flat) == len(sizes) * width:
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with the columns of the wider one."""
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) if m.shape[1] < width else m
                 for m in (a, b))

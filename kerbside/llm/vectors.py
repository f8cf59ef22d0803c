"""Embedding tables as blocks of vectors that tasks can multiply."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.common import id_or_last

BLOCK_ROWS = 8192


def usable(embedding: str = "embedding"):
    """Whether a vector has a direction: no null, NaN or infinite component and
    not only zeros."""
    values = F.col(embedding)
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(values, lambda x: x != 0), F.lit(False))


def matrix(vectors: pd.Series) -> np.ndarray:
    """Arrays of equal length as rows of a matrix in double precision."""
    return np.stack(vectors.to_numpy()).astype(np.float64)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, safe from overflow and underflow."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def packed(rows: np.ndarray) -> bytes:
    """Rows as bytes, in single precision where that keeps every value; the
    first byte tells which."""
    with np.errstate(over="ignore"):
        short = rows.astype(np.float32)
    exact = bool((short == rows).all())
    return (b"4" if exact else b"8").ljust(8) + (short if exact else rows).tobytes()


def unpacked(data: bytes, n: int) -> np.ndarray:
    """The ``n`` rows that ``packed`` was given, in double precision."""
    return np.frombuffer(data, np.float32 if data[:1] == b"4" else np.float64, offset=8).reshape(n, -1).astype(np.float64)


def numbered(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding, dim) of the usable vectors, in double precision."""
    rows = vectors.where(usable()).select(id_or_last(F.col("vec_id")).alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    return rows.withColumn("dim", F.size("embedding"))

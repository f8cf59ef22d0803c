"""Choosing features by dropping the weakest one again and again.

Ridge fits need no more than the sums of products of all columns, which Spark
adds up in one aggregate. Categories enter as mean labels, so the number of
columns is that of the source table.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_sums(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Sums of products of a constant 1 and the columns, the label last. Rows
    with a missing value count as 0 there."""
    x = [F.lit(1.0), *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns)]
    pairs = [(i, j) for i in range(len(x)) for j in range(i, len(x))]
    row = df.agg(*(F.sum(x[i] * x[j]).alias(f"{i}_{j}") for i, j in pairs)).first()
    found = np.zeros((len(x), len(x)))
    for i, j in pairs:
        found[i, j] = found[j, i] = row[f"{i}_{j}"] or 0.0
    return found


def ridge_weights(sums: np.ndarray, keep: Sequence[int], alpha: float) -> tuple[np.ndarray, np.ndarray]:
    """Weights of a ridge fit on standardised columns, and the same fit as
    factors of (1, columns) with those not in ``keep`` at 0."""
    n = max(sums[0, 0], 1.0)
    mean = sums[0] / n
    spread = sums - n * np.outer(mean, mean)
    scale = np.sqrt(np.diag(spread).clip(0) / n)
    scale[scale == 0] = 1.0
    at = np.asarray(keep)
    within = spread[np.ix_(at, at)] / np.outer(scale[at], scale[at])
    weights = np.linalg.solve(within + alpha * np.eye(len(at)), spread[at, -1] / scale[at])
    factors = np.zeros(len(sums) - 1)
    factors[at] = weights / scale[at]
    factors[0] = mean[-1] - factors[1:] @ mean[1:-1]
    return weights, factors


def rmse(sums: np.ndarray, factors: np.ndarray) -> float:
    """Root mean squared error of a fit on the rows behind ``sums``."""
    residual = np.array([*-factors, 1.0])
    return float(np.sqrt(max(residual @ sums @ residual, 0.0) / max(sums[0, 0], 1.0)))


def eliminate(total: np.ndarray, folds: Sequence[tuple[np.ndarray, np.ndarray]], names: Sequence[str], alpha: float) -> list[tuple[int, float, str]]:
    """(number of features, mean RMSE over the folds, feature dropped next) for
    every size. ``folds`` holds the sums of fitted and of held-out rows."""
    keep, found = list(range(1, len(names) + 1)), []
    while keep:
        error = np.mean([rmse(held_out, ridge_weights(fitted, keep, alpha)[1]) for fitted, held_out in folds])
        weakest = keep[int(np.abs(ridge_weights(total, keep, alpha)[0]).argmin())]
        found.append((len(keep), float(error), names[weakest - 1]))
        keep.remove(weakest)
    return found

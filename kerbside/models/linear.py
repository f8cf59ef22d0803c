"""Least-squares price models on numeric and categorical features.

Every category value has a weight of its own. For one column, that with most
values, there may be any number of them: given all other weights, the best
weight of such a value follows from the sums over its rows, so these values are
eliminated from the equations and their weights stay in a table. What reaches
the driver is as wide as the other features.

Where several solutions fit equally well, the one with the smallest weights is
taken. It is found in steps, each of which may move away from the last one only
at a small cost; from zero on, such steps add nothing that the data don't ask
for, and they shrink fast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators.encode import ordinal_code, vocabularies
from kerbside.session import checkpoint, ship_package

# Cost of moving a weight by 1 in one step, in units of a squared error; the
# change, as a share of all weights, at which the steps end; and their number.
STEP_COST = 0.01
LEAST_CHANGE = 1e-10
MOST_STEPS = 60


@dataclass
class LinearModel:
    """``weights`` starts with the intercept; ``values`` is the table (value,
    weight) of the ``wide`` column."""

    numeric: list[str]
    vocab: dict[str, list[str]]
    weights: np.ndarray
    wide: str
    values: DataFrame
    target: str = "raw"

    def transform(self, df: DataFrame, prediction_col: str = "prediction") -> DataFrame:
        """Add the prediction; values that training didn't have weigh nothing."""
        values = self.values.select(F.col("value").alias("__value"), F.col("weight").alias("__weight"))
        found = df.join(values, F.col(self.wide).cast("string") == F.col("__value"), "left")
        total = F.coalesce("__weight", F.lit(0.0)) + float(self.weights[0])
        for c, w in zip(self.numeric, self.weights[1:]):
            total += F.coalesce(F.col(c).cast("double"), F.lit(0.0)) * float(w)
        at = 1 + len(self.numeric)
        for c, values in self.vocab.items():
            if values:
                weights = F.array(*(F.lit(float(w)) for w in self.weights[at : at + len(values)]))
                total += F.coalesce(F.get(weights, ordinal_code(c, values)), F.lit(0.0))
            at += len(values)
        return found.withColumn(prediction_col, F.expm1(total) if self.target == "log" else total).drop("__value", "__weight")

    def coefficients(self) -> DataFrame:
        """(feature, coefficient) with the intercept."""
        names = ["intercept", *(f"num__{c}" for c in self.numeric), *(f"cat__{c}_{v}" for c, vs in self.vocab.items() for v in vs)]
        rows = self.values.sparkSession.createDataFrame(list(zip(names, map(float, self.weights))), "feature string, coefficient double")
        return rows.unionByName(self.values.select(F.concat(F.lit(f"cat__{self.wide}_"), "value").alias("feature"), F.col("weight").alias("coefficient")))


def _matrix(batch: pd.DataFrame, width: int) -> np.ndarray:
    """One row of sums for each value, from its places and sums that aren't 0."""
    found = np.zeros((len(batch), width))
    lengths = batch["places"].map(len).to_numpy()
    if len(batch):
        found[np.repeat(np.arange(len(batch)), lengths), np.concatenate(batch["places"].to_numpy())] = np.concatenate(batch["sums"].to_numpy())
    return found


def _added_up(df: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over batches of rows, added up in each task first and
    then by Spark, place by place."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for batch in batches:
            total = total + part(_matrix(batch, width)).ravel()
        if not np.isscalar(total):
            place = np.flatnonzero(total)
            yield pd.DataFrame({"place": place, "v": total[place]})

    ship_package(df.sparkSession)
    found = df.select("places", "sums").mapInPandas(partial, "place long, v double").groupBy("place").agg(F.sum("v").alias("v")).toPandas()
    size = part(np.zeros((0, width))).size
    return np.bincount(found["place"].to_numpy(np.int64), found["v"].to_numpy(float), size)


def _entries(df: DataFrame, numeric: Sequence[str], vocab: dict[str, list[str]], y: Column) -> Column:
    """(place, value) of each feature of a row that isn't 0: the intercept,
    numbers, categories and, in the last place, the target."""
    found, at = [(F.lit(0), F.lit(1.0))], 1
    for c in numeric:
        found.append((F.lit(at), F.coalesce(F.col(c).cast("double"), F.lit(0.0))))
        at += 1
    for c, values in vocab.items():
        code = ordinal_code(c, values)
        found.append((F.when(code >= 0, code + at), F.lit(1.0)))
        at += len(values)
    found.append((F.lit(at), y))
    return F.array(*(F.struct(place.cast("int").alias("place"), value.alias("v")) for place, value in found))


def fit_least_squares(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], label: str, target: str = "raw") -> LinearModel:
    """Least squares with an intercept on the rows that have a label, or on the
    logarithm of 1 + label. Missing numbers count as 0, missing categories as
    none. Raises ValueError if no row has a label."""
    y = F.col(label).cast("double")
    rows = df.where(y.isNotNull()).withColumns({c: F.col(c).cast("string") for c in categorical})
    sizes = rows.agg(F.count(F.lit(1)).alias("n"), *(F.approx_count_distinct(c).alias(c) for c in categorical)).first()
    if not sizes["n"]:
        raise ValueError("no labelled rows to fit")
    wide = max(categorical, key=lambda c: sizes[c])
    vocab = vocabularies(rows, [c for c in categorical if c != wide])
    width = 1 + len(numeric) + sum(map(len, vocab.values()))
    row = _entries(rows, numeric, vocab, F.log1p(y) if target == "log" else y)

    # Products of the other features over all rows, and sums for each value of the wide column.
    in_order = F.filter(row, lambda e: e["place"].isNotNull())
    each = rows.select(in_order["place"].alias("places"), in_order["v"].alias("sums"))
    products = _added_up(each, width + 1, lambda x: x.T @ x).reshape(width + 1, width + 1)
    cells = rows.where(F.col(wide).isNotNull()).select(F.col(wide).alias("value"), F.inline(row)).where("place is not null")
    cells = cells.groupBy("value", "place").agg(F.sum("v").alias("v"))
    blocks = checkpoint(cells.groupBy("value").agg(F.collect_list("place").alias("places"), F.collect_list("v").alias("sums")))

    cost = np.full(width, STEP_COST)
    cost[0] = 0.0
    shared = _added_up(blocks, width + 1, lambda s: s[:, :width].T @ (s[:, :width] / (s[:, :1] + STEP_COST))).reshape(width, width)
    matrix = products[:width, :width] + np.diag(cost) - shared
    history: list[np.ndarray] = []

    def weights_of(s: np.ndarray, steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Weights of the values after these steps, and after all but the last."""
        before = now = np.zeros(len(s))
        for others in steps:
            before, now = now, (s[:, width] + STEP_COST * now - s[:, :width] @ others) / (s[:, 0] + STEP_COST)
        return now, before

    def step_sums(s: np.ndarray) -> np.ndarray:
        now, before = weights_of(s, history)
        pulled = s[:, :width].T @ ((s[:, width] + STEP_COST * now) / (s[:, 0] + STEP_COST))
        return np.array([*pulled, ((now - before) ** 2).sum(), (now**2).sum()])

    others = np.zeros(width)
    for _ in range(MOST_STEPS):
        *pulled, change, size = _added_up(blocks, width + 1, step_sums)
        moved = others - history[-2] if len(history) > 1 else others
        if history and change + moved @ moved <= LEAST_CHANGE**2 * (size + others @ others):
            break
        others = np.linalg.lstsq(matrix, products[:width, width] + cost * others - np.array(pulled), rcond=None)[0]
        history.append(others)

    def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["value"]].assign(weight=weights_of(_matrix(batch, width + 1), history)[0])

    values = checkpoint(blocks.mapInPandas(solved, "value string, weight double"))
    return LinearModel(list(numeric), vocab, others, wide, values, target)

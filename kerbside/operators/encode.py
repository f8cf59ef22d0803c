"""Feature encoders fitted on training rows.

Statistics (means, deviations, quartiles, vocabularies) are computed by one
aggregate each and are small: a number per column or one entry per category.
The encoders join to a table of the vocabulary, which may have any size; models
whose weights lie on the driver read theirs with a checked size instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.config import SPLIT_SEED
from kerbside.functions.ranking import with_positions
from kerbside.functions.sizing import broadcast_if_small
from kerbside.session import checkpoint, ship_package

# Largest vocabulary of a model whose weights lie on the driver.
MAX_VOCABULARY = 100_000
# Rows that lie together by category in a one-hot table.
BLOCK_ROWS = 256


def standard_stats(train: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float]]:
    """Mean and population deviation (0 replaced by 1) of each column."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__m"), F.stddev_pop(x).alias(f"{c}__s")]
    row = train.agg(*aggs).first()
    out = {}
    for c in columns:
        sd = row[f"{c}__s"]
        out[c] = (row[f"{c}__m"], 1.0 if not sd else sd)
    return out


def standard_scale(df: DataFrame, stats: dict[str, tuple[float | None, float]]) -> DataFrame:
    return df.withColumns({c: (F.col(c).cast("double") - F.lit(m)) / F.lit(s) for c, (m, s) in stats.items()})


def robust_stats(train: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float]]:
    """Median and interquartile range (0 replaced by 1) of each column."""
    row = train.agg(*[F.percentile(F.col(c).cast("double"), [0.25, 0.5, 0.75]).alias(c) for c in columns]).first()
    out = {}
    for c in columns:
        q = row[c]
        if q is None:
            out[c] = (None, 1.0)
        else:
            iqr = q[2] - q[0]
            out[c] = (q[1], 1.0 if iqr == 0 else iqr)
    return out


def vocabularies(train: DataFrame, columns: Sequence[str], max_size: int = MAX_VOCABULARY) -> dict[str, list[str]]:
    """Distinct non-null training values per column, in code-point order.
    One pass over the unpivoted columns; fails past ``max_size`` values."""
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in columns])
    vals = train.select(F.inline(pairs)).filter(F.col("v").isNotNull()).distinct()
    rows = vals.limit(max_size + 1).collect()
    if len(rows) > max_size:
        raise ValueError(f"vocabulary exceeds {max_size} values")
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in rows:
        out[r["c"]].append(r["v"])
    return {c: sorted(v, key=lambda s: s.encode("utf-8")) for c, v in out.items()}


def vocabulary(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, category, slot): the distinct non-null training values of
    each column with their place in code-point order, whatever their number."""
    values = column_values(train, columns).filter(F.col("value").isNotNull()).select("column_name", F.col("value").alias("category")).distinct()
    placed = with_positions(values, ["column_name"], ["category"], F.substring("category", 1, 2))
    return checkpoint(placed.select("column_name", "category", (F.col("position") - 1).cast("int").alias("slot")))


def column_values(df: DataFrame, columns: Sequence[str], *keys: str) -> DataFrame:
    """The keys, column_name and value (as text) of each row and column."""
    return df.select(*keys, F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])))


def one_hot_long(df: DataFrame, columns: Sequence[str], vocab: DataFrame) -> DataFrame:
    """One row per (row, column, vocabulary value) with a 0/1 indicator and
    the value's slot in code-point order.

    Of each block of rows, those with the same category come one after another.
    In files, categories and slots then take next to no space."""
    ship_package(df.sparkSession)
    keyed = df.select("row_id", *(F.col(c).cast("string").alias(f"c{i}") for i, c in enumerate(columns)))
    lists = ", ".join(f"{f.name} array<{f.dataType.simpleString()}>" for f in keyed.schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = pa.array([*range(0, len(batch), BLOCK_ROWS), len(batch)], pa.int32())
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, x) for x in batch.columns], names=batch.schema.names)

    sides = [F.struct(F.lit(c).alias("column_name"), F.arrays_zip("row_id", F.col(f"c{i}").alias("value")).alias("rows")) for i, c in enumerate(columns)]
    blocks = keyed.mapInArrow(pack, lists).select(F.inline(F.array(*sides)))
    pairs = blocks.join(broadcast_if_small(vocab), "column_name").select("column_name", "category", "slot", F.inline("rows"))
    indicator = F.coalesce((F.col("value") == F.col("category")).cast("int"), F.lit(0))
    return pairs.select("row_id", "column_name", "category", "slot", indicator.alias("indicator"))


def ordinal_long(df: DataFrame, columns: Sequence[str], vocab: DataFrame) -> DataFrame:
    """One row per (row, column) with the value's slot; -1 when unseen or null."""
    slots = broadcast_if_small(vocab.withColumnRenamed("category", "value"))
    found = column_values(df, columns, "row_id").join(slots, ["column_name", "value"], "left")
    return found.select("row_id", "column_name", F.coalesce("slot", F.lit(-1)).alias("code"))


def with_codes(df: DataFrame, columns: Sequence[str], vocab: DataFrame) -> DataFrame:
    """Add ``<column>__code``: the value's slot, or -1 when unseen or null."""
    for c in columns:
        slots = vocab.where(F.col("column_name") == c).select(F.col("category").alias("__value"), F.col("slot").alias("__slot"))
        found = df.join(broadcast_if_small(slots), F.col(c) == F.col("__value"), "left")
        df = found.withColumn(f"{c}__code", F.coalesce("__slot", F.lit(-1))).drop("__value", "__slot")
    return df


def ordinal_code(col: str, values: Sequence[str]) -> Column:
    """Zero-based index in the sorted vocabulary; -1 when unseen or null."""
    if not values:
        return F.lit(-1)
    m = F.create_map(*[x for i, v in enumerate(values) for x in (F.lit(v), F.lit(i))])
    return F.coalesce(F.try_element_at(m, F.col(col)), F.lit(-1)).cast("int")


def sigmoid_target_encoding(train: DataFrame, col: str, label: str, k: float = 20.0, f: float = 10.0) -> tuple[DataFrame, float]:
    """Per category: prior*(1-w) + mean*w with w = 1/(1 + exp(-(n-k)/f))."""
    rows = train.filter(F.col(label).isNotNull())
    prior = rows.agg(F.avg(label)).first()[0]
    stats = rows.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("__n"), F.avg(label).alias("__m"))
    w = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.col("__n") - F.lit(k)) / F.lit(f)))
    enc = stats.select(col, (F.lit(prior) * (F.lit(1.0) - w) + F.col("__m") * w).alias("__enc"))
    return enc, prior


def shrunk_mean(n: Column, s: Column, ss: Column, tn: Column, ts: Column, tss: Column) -> Column:
    """Blend of a category mean and the overall mean with weight
    n*v / (n*v + v_c) (1 when both variances are 0), from the count, sum and
    sum of squares of the category (n, s, ss) and of the whole set (tn, ts,
    tss). An empty category gives the overall mean."""
    m = ts / tn
    v = F.greatest(tss / tn - m * m, F.lit(0.0))
    mc = s / n
    vc = F.greatest(ss / n - mc * mc, F.lit(0.0))
    denom = n * v + vc
    w = F.when(denom == 0, F.lit(1.0)).otherwise(n * v / denom)
    return F.when(F.coalesce(n, F.lit(0)) > 0, w * mc + (F.lit(1.0) - w) * m).otherwise(m)


def normal_noise(seed: int, parts: Sequence[Column | str], position: int, sd: float) -> Column:
    """A reproducible N(0, sd) draw from the hash of (seed, parts, position),
    by the Box-Muller transform of two uniform numbers taken from the hash."""
    key = F.concat_ws("\u0001", F.lit(str(seed)), *[F.col(p) if isinstance(p, str) else p for p in parts], F.lit(str(position)))
    h = F.md5(key)
    scale = float(16**13)
    u1 = (F.conv(F.substring(h, 1, 13), 16, 10).cast("double") + F.lit(1.0)) / F.lit(scale + 1.0)
    u2 = F.conv(F.substring(h, 14, 13), 16, 10).cast("double") / F.lit(scale)
    return F.lit(sd) * F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def category_embedding(train: DataFrame, columns: Sequence[str], label: str, noise_dims: int = 5, noise_sd: float = 0.1, seed: int = SPLIT_SEED) -> DataFrame:
    """Target-guided vectors per (column, value): mean/1e5, ln(1+n)/10 and
    population deviation/5e4 (deviation 1 for a single row), plus seeded
    normal noise. One grouped aggregate over the unpivoted columns."""
    rows = train.filter(F.col(label).isNotNull())
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    long = rows.select(F.col(label).cast("double").alias("__y"), F.inline(pairs)).filter(F.col("value").isNotNull())
    stats = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("__n"), F.avg("__y").alias("__m"), F.stddev_pop("__y").alias("__s")
    )
    noise = F.array(*[normal_noise(seed, ["column_name", "value"], i, noise_sd) for i in range(noise_dims)])
    return stats.select(
        "column_name",
        "value",
        (F.col("__m") / 100000.0).alias("c0"),
        (F.log1p(F.col("__n")) / 10.0).alias("c1"),
        (F.when(F.col("__n") == 1, F.lit(1.0)).otherwise(F.col("__s")) / 50000.0).alias("c2"),
        noise.alias("noise"),
    )


def covariance_matrix(train: DataFrame, columns: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Means and sample covariance of the columns from one aggregate."""
    aggs = [F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)]
    for i, a in enumerate(columns):
        for j in range(i, len(columns)):
            aggs.append(F.covar_samp(F.col(a).cast("double"), F.col(columns[j]).cast("double")).alias(f"c{i}_{j}"))
    row = train.agg(*aggs).first()
    d = len(columns)
    mean = np.array([row[f"m{i}"] for i in range(d)], dtype=float)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    return mean, cov


def principal_components(cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors as rows, each signed so
    that its largest-magnitude entry (the first on ties) is positive."""
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals, kind="stable")
    vals, vecs = vals[order], vecs[:, order].T
    for k in range(vecs.shape[0]):
        i = int(np.argmax(np.abs(vecs[k])))
        if vecs[k, i] < 0:
            vecs[k] = -vecs[k]
    return vals, vecs


def projection(mean: np.ndarray, component: np.ndarray, columns: Sequence[str]) -> Column:
    """Centred features dotted with one component, as a column expression."""
    expr = F.lit(0.0)
    for c, m, w in zip(columns, mean, component):
        expr = expr + (F.col(c).cast("double") - F.lit(float(m))) * F.lit(float(w))
    return expr

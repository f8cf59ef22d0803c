"""Reproducible splits, samples and folds.

Rows are ordered by ``h = md5('<seed>:<row_id>')`` with ``row_id`` breaking
ties, an order that is independent of partitioning and identical in any SQL
engine. Exact sizes come from skew-safe positions (hash-prefix chunks), so no
stratum, however large, is ranked inside a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.config import SPLIT_SEED
from kerbside.functions.columns import seeded_hash
from kerbside.functions.ranking import hash_chunk, with_positions
from kerbside.functions.sizing import is_small


def _hashed(df: DataFrame, seed: int, id_col: str) -> DataFrame:
    return df.withColumn("__h", seeded_hash(id_col, seed))


def hash_positions(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    seed: int = SPLIT_SEED,
    id_col: str = "row_id",
    position_col: str = "__pos",
    size_col: str = "__n",
) -> DataFrame:
    """Add the 1-based position in (h, row_id) order within each group and the
    group size."""
    hashed = _hashed(df, seed, id_col)
    out = with_positions(
        hashed, list(group_cols), [F.col("__h"), F.col(id_col)], hash_chunk(F.col("__h")), position_col, size_col
    )
    return out.drop("__h")


def holdout_split(df: DataFrame, test_fraction: float = 0.2, seed: int = SPLIT_SEED, id_col: str = "row_id") -> DataFrame:
    """Add ``split``: the first ceil(test_fraction * n) rows in hash order are
    'test', the rest 'train'."""
    pos = hash_positions(df, (), seed, id_col)
    quota = F.ceil(F.col("__n") * F.lit(test_fraction))
    return pos.withColumn("split", F.when(F.col("__pos") <= quota, "test").otherwise("train")).drop("__pos", "__n")


def stratified_split(
    df: DataFrame,
    strata: Sequence[str] = ("model",),
    test_fraction: float = 0.2,
    seed: int = SPLIT_SEED,
    id_col: str = "row_id",
    source: DataFrame | None = None,
) -> DataFrame:
    """Add ``split`` per stratum (null is its own stratum): in a stratum of n
    rows with n >= 2 the first ceil(test_fraction * n) rows in hash order are
    'test'; single-row strata go to training. Ids are unique.

    Only the last test row of each stratum is looked for, so whole rows needn't
    move. ``source`` is a table that has all strata of ``df`` and is faster to
    read; it tells whether they are few enough to be sent to every task."""
    send = F.broadcast if is_small((df if source is None else source).select(*strata).distinct()) else lambda x: x
    place = F.struct(F.unhex(seeded_hash(id_col, seed)).alias("h"), F.col(id_col).alias("id"))
    # A struct is never null, so a null stratum is found like any other.
    placed = df.withColumns({"__stratum": F.struct(*strata), "__place": place})
    narrow = placed.select("__stratum", "__place", F.substring("__place.h", 1, 2).alias("__chunk"))
    counts = narrow.groupBy("__stratum", "__chunk").agg(F.count(F.lit(1)).alias("__in_chunk"))
    whole = Window.partitionBy("__stratum")
    up_to = F.sum("__in_chunk").over(whole.orderBy("__chunk").rowsBetween(Window.unboundedPreceding, 0))
    sums = counts.withColumns({"__up_to": up_to, "__n": F.sum("__in_chunk").over(whole)})
    left = F.ceil(F.col("__n") * F.lit(test_fraction)) - (F.col("__up_to") - F.col("__in_chunk"))
    last_chunks = sums.withColumn("__left", left).where("__n >= 2 AND __left BETWEEN 1 AND __in_chunk").select("__stratum", "__chunk", "__left")
    in_chunk = Window.partitionBy("__stratum").orderBy("__place")
    near = narrow.join(send(last_chunks), ["__stratum", "__chunk"]).withColumn("__at", F.row_number().over(in_chunk))
    last = near.where("__at = __left").select("__stratum", F.col("__place").alias("__last"))
    is_test = F.col("__place") <= F.col("__last")
    return placed.join(send(last), "__stratum", "left").select(*df.columns, F.when(is_test, "test").otherwise("train").alias("split"))


def sample_n(df: DataFrame, n: int = 10000, seed: int = SPLIT_SEED, id_col: str = "row_id") -> DataFrame:
    """Exactly ``n`` rows (or all) without replacement: the smallest (h, row_id).
    ``draw`` numbers them from 1. Top-n runs per partition before merging."""
    hashed = _hashed(df, seed, id_col)
    top = hashed.orderBy("__h", id_col).limit(n)
    return top.withColumn("draw", F.row_number().over(Window.orderBy("__h", id_col)).cast("long")).drop("__h")


def assign_folds(df: DataFrame, k: int = 5, seed: int = SPLIT_SEED, id_col: str = "row_id", fold_col: str = "fold") -> DataFrame:
    """Folds 0..k-1 of consecutive runs in hash order; the first n mod k folds
    get one row more."""
    pos = hash_positions(df, (), seed, id_col)
    n, p = F.col("__n"), F.col("__pos") - 1
    q, r = F.floor(n / k), n % k
    big = r * (q + 1)
    fold = F.when(p < big, F.floor(p / (q + 1))).otherwise(r + F.floor((p - big) / F.greatest(q, F.lit(1))))
    return pos.withColumn(fold_col, fold.cast("int")).drop("__pos", "__n")

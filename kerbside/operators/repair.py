"""Record repair: placeholder models, back-fills and outlier handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.config import LITRES_PER_G_KM
from kerbside.functions.columns import name_key

RECOVERY_CONTEXT = ("brand", "power_ps", "fuel_consumption_g_km", "transmission_type", "fuel_type")


def is_placeholder(brand_col: str = "brand", model_col: str = "model"):
    """The model names only the brand (equal matching keys; two nulls match)."""
    return name_key(brand_col) == name_key(model_col)


def drop_placeholder(df: DataFrame, brand_col: str = "brand", model_col: str = "model") -> DataFrame:
    return df.filter(~is_placeholder(brand_col, model_col))


def flag_placeholder(df: DataFrame, brand_col: str = "brand", model_col: str = "model", unknown: str = "unknown_model") -> DataFrame:
    """Keep placeholder rows, mark them with brand_eq_model = 1 and replace
    their model with ``unknown``."""
    ph = is_placeholder(brand_col, model_col)
    return df.withColumns(
        {
            "brand_eq_model": ph.cast("int"),
            "model_out": F.when(ph, F.lit(unknown)).otherwise(F.col(model_col)),
        }
    )


def recover_placeholder(
    df: DataFrame, context: Sequence[str] = RECOVERY_CONTEXT, brand_col: str = "brand", model_col: str = "model"
) -> DataFrame:
    """Give placeholder rows the model that is unique in their technical
    context among good rows; drop those without one. Adds ``recovered``.

    The unique-model table is one grouped aggregate over the good rows; it is
    joined back to the (few) placeholder rows only.
    """
    ctx = list(context)
    ph = is_placeholder(brand_col, model_col)
    good = df.filter(~ph)
    bad = df.filter(ph)
    not_null_ctx = F.lit(True)
    for c in ctx:
        not_null_ctx = not_null_ctx & F.col(c).isNotNull()
    unique = (
        good.filter(not_null_ctx)
        .groupBy(*ctx)
        .agg(
            F.min(model_col).alias("__m_min"),
            F.max(model_col).alias("__m_max"),
            F.count_if(F.col(model_col).isNull()).alias("__m_null"),
        )
        .filter((F.col("__m_min") == F.col("__m_max")) & (F.col("__m_null") == 0))
        .select(*ctx, F.col("__m_min").alias("__model"))
    )
    fixed = (
        bad.join(unique, on=ctx, how="inner")
        .withColumn(model_col, F.col("__model"))
        .drop("__model")
        .withColumn("recovered", F.lit(True))
    )
    return good.withColumn("recovered", F.lit(False)).unionByName(fixed.select(*df.columns, "recovered"))


def backfill_from_proxy(
    df: DataFrame,
    target: str = "fuel_consumption_l_100km",
    proxy: str = "fuel_consumption_g_km",
    factor: float = LITRES_PER_G_KM,
) -> DataFrame:
    """Null or zero ``target`` becomes ``proxy * factor`` when the proxy is
    non-null and non-zero, else null."""
    t, p = F.col(target), F.col(proxy)
    filled = F.when(p.isNotNull() & (p != 0), p * F.lit(factor))
    return df.withColumn(target, F.when(t.isNull() | (t == 0), filled).otherwise(t))


def quantiles(df: DataFrame, col: str, qs: Sequence[float]) -> list[float | None]:
    """Exact quantiles (linear interpolation between order statistics) of the
    non-null values; a single one-row aggregate."""
    row = df.agg(F.percentile(F.col(col), list(qs)).alias("q")).first()
    return list(row["q"]) if row and row["q"] is not None else [None] * len(qs)


def global_fence(
    df: DataFrame,
    col: str,
    q_lo: float = 0.25,
    q_hi: float = 0.75,
    k: float = 1.5,
    upper: float | None = None,
    lower_bound: bool = True,
    upper_from_quantiles: bool = False,
) -> DataFrame:
    """Keep rows with lower <= value <= upper; nulls go.

    lower = Q(q_lo) - k * (Q(q_hi) - Q(q_lo)); the upper bound is the fixed
    cap ``upper`` or, with ``upper_from_quantiles``, Q(q_hi) + k * spread.
    """
    lo_q, hi_q = quantiles(df, col, [q_lo, q_hi])
    if lo_q is None:
        return df.filter(F.lit(False))
    spread = hi_q - lo_q
    cond = F.col(col).isNotNull()
    if lower_bound:
        cond = cond & (F.col(col) >= F.lit(lo_q - k * spread))
    hi = hi_q + k * spread if upper_from_quantiles else upper
    if hi is not None:
        cond = cond & (F.col(col) <= F.lit(hi))
    return df.filter(cond)


def group_iqr_flags(
    df: DataFrame,
    group_cols: Sequence[str] = ("brand", "model"),
    targets: Sequence[str] = ("price_in_euro", "mileage_in_km"),
    k: float = 1.5,
    flag_suffix: str = "_outlier",
) -> DataFrame:
    """Flag values strictly outside the k*IQR fences of their group.

    One grouped aggregate computes exact quartiles for every target; rows with
    a null group key or a null value are never flagged. Adds one boolean per
    target.
    """
    groups = list(group_cols)
    aggs = []
    for t in targets:
        aggs.append(F.percentile(F.col(t), [0.25, 0.75]).alias(f"__q_{t}"))
    keyed = df.filter(F.lit(True))
    stats = keyed.groupBy(*groups).agg(*aggs)
    for c in groups:
        stats = stats.filter(F.col(c).isNotNull())
    joined = df.join(stats, on=groups, how="left")
    flags = {}
    for t in targets:
        q = F.col(f"__q_{t}")
        q1, q3 = F.get(q, 0), F.get(q, 1)
        iqr = q3 - q1
        out = (F.col(t) < q1 - F.lit(k) * iqr) | (F.col(t) > q3 + F.lit(k) * iqr)
        flags[f"{_short(t)}{flag_suffix}"] = F.coalesce(out, F.lit(False))
    return joined.withColumns(flags).drop(*[f"__q_{t}" for t in targets])


def _short(col: str) -> str:
    return {"price_in_euro": "price", "mileage_in_km": "mileage"}.get(col, col)


def drop_group_outliers(
    df: DataFrame,
    group_cols: Sequence[str] = ("brand", "model"),
    targets: Sequence[str] = ("price_in_euro", "mileage_in_km"),
    k: float = 1.5,
) -> DataFrame:
    """Remove rows flagged as an outlier for any target."""
    flagged = group_iqr_flags(df, group_cols, targets, k)
    names = [f"{_short(t)}_outlier" for t in targets]
    cond = F.lit(False)
    for n in names:
        cond = cond | F.col(n)
    return flagged.filter(~cond).drop(*names)

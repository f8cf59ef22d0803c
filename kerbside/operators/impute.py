"""Imputation from similar rows.

Context imputation learns three lookup levels from training rows and fills
a missing value from the first level whose key matches. Only rows whose
target is null are joined to the lookups; rows with a value pass through
untouched, so the joins carry a small fraction of the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.ranking import exact_percentiles
from kerbside.session import checkpoint

# Lookup levels: the full technical context, the context without the year,
# and the model with its fuel.
CONTEXT_LEVELS = (
    ("brand", "model", "year", "power_ps", "fuel_type", "transmission_type"),
    ("brand", "model", "power_ps", "fuel_type", "transmission_type"),
    ("model", "fuel_type"),
)
ALL_CONTEXT_COLUMNS = ("brand", "model", "year", "power_ps", "fuel_type", "transmission_type")


def cent_mean(col: str) -> tuple[Column, Column]:
    """Aggregates for an exact mean rounded to cents: the sum of the values in
    whole cents and their count. Summing integers makes the result independent
    of the order of addition, so a tie can never flip between runs."""
    x = F.col(col).cast("double")
    return F.sum(F.rint(x * 100.0).cast("long")), F.count(x)


def rounded_cent_mean(cents_sum: Column, n: Column) -> Column:
    """Mean of ``n`` values summing to ``cents_sum`` cents, rounded half to
    even to whole cents, as a double."""
    q = F.floor(cents_sum / n).cast("long")
    r = cents_sum - q * n
    up = F.when(2 * r > n, 1).when((2 * r == n) & (q % 2 != 0), 1).otherwise(0)
    return ((q + up) / 100.0).cast("double")


def context_maps(train: DataFrame, target: str, levels: Sequence[Sequence[str]] = CONTEXT_LEVELS) -> DataFrame:
    """All lookup levels of ``target`` from one grouping-sets aggregation.

    Level 1 holds the value when the context's non-null targets agree on one
    value; later levels hold their mean rounded to two places. Keys with a
    null part and contexts without a non-null target give no entry. Key
    columns a level does not use are null.
    """
    all_cols = list(dict.fromkeys(c for lvl in levels for c in lvl))
    rows = train.filter(F.col(target).isNotNull())
    cents, count = cent_mean(target)
    agg = rows.groupingSets([list(lvl) for lvl in levels], *all_cols).agg(
        F.grouping_id(*all_cols).alias("__gid"),
        F.min(target).alias("__min"),
        F.max(target).alias("__max"),
        cents.alias("__cents"),
        count.alias("__n"),
    )
    parts = []
    for i, lvl in enumerate(levels, start=1):
        gid = sum(1 << (len(all_cols) - 1 - j) for j, c in enumerate(all_cols) if c not in lvl)
        cond = F.col("__gid") == gid
        for c in lvl:
            cond = cond & F.col(c).isNotNull()
        if i == 1:
            value = F.when(F.col("__min") == F.col("__max"), F.col("__min"))
        else:
            value = rounded_cent_mean(F.col("__cents"), F.col("__n"))
        part = agg.filter(cond).select(F.lit(i).alias("level"), *[F.col(c) for c in all_cols], value.alias("value"))
        parts.append(part.filter(F.col("value").isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class ContextImputerModel:
    """Fitted lookups of one target."""

    target: str
    levels: tuple
    maps: DataFrame

    def transform(self, df: DataFrame) -> DataFrame:
        missing = df.filter(F.col(self.target).isNull())
        known = df.filter(F.col(self.target).isNotNull())
        filled = missing
        cols = []
        for i, lvl in enumerate(self.levels, start=1):
            m = self.maps.filter(F.col("level") == i).select(*[F.col(c).alias(f"__k{i}_{c}") for c in lvl], F.col("value").alias(f"__v{i}"))
            cond = None
            for c in lvl:
                e = filled[c] == m[f"__k{i}_{c}"]
                cond = e if cond is None else cond & e
            filled = filled.join(m, cond, "left").drop(*[f"__k{i}_{c}" for c in lvl])
            cols.append(f"__v{i}")
        filled = filled.withColumn(self.target, F.coalesce(*[F.col(c) for c in cols]).cast(df.schema[self.target].dataType)).drop(*cols)
        return known.unionByName(filled.select(*df.columns))


def fit_context_imputer(train: DataFrame, target: str, levels=CONTEXT_LEVELS) -> ContextImputerModel:
    """Learn the lookups of ``target``; they are materialised in the
    checkpoint folder so every later use reads them instead of re-planning
    the aggregation."""
    maps = checkpoint(context_maps(train, target, levels))
    return ContextImputerModel(target, tuple(tuple(lvl) for lvl in levels), maps)


@dataclass
class ContextImputeChain:
    """Imputers fitted in turn, each on the training rows filled by the
    previous ones."""

    models: list = field(default_factory=list)

    def transform(self, df: DataFrame) -> DataFrame:
        for m in self.models:
            df = m.transform(df)
        return df


def fit_transform_chain(
    df: DataFrame,
    targets: Sequence[str] = ("fuel_consumption_l_100km", "power_ps", "electric_range"),
    split_col: str = "split",
    levels=CONTEXT_LEVELS,
) -> tuple[DataFrame, ContextImputeChain]:
    """Fill each target in train and test rows from lookups learned on the
    current training rows; the next target learns from the filled rows.
    Each stage is checkpointed, which cuts its lineage: the chain neither
    replays earlier joins nor grows its plan with every target."""
    chain = ContextImputeChain()
    current = checkpoint(df)
    for t in targets:
        model = fit_context_imputer(current.filter(F.col(split_col) == "train"), t, levels)
        chain.models.append(model)
        current = checkpoint(model.transform(current))
    return current, chain


def hierarchical_mean_fill(
    df: DataFrame,
    target: str = "fuel_consumption_l_100km",
    levels: Sequence[tuple[str, Sequence[str]]] = (("model_year", ("model", "year")), ("model", ("model",)), ("brand_fuel", ("brand", "fuel_type"))),
    valid_min: float = 1.0,
) -> DataFrame:
    """Values below ``valid_min`` take the unrounded mean of valid values at
    the finest matching level, else the overall mean; adds ``filled`` and
    ``level``."""
    valid = df.filter(F.col(target) >= valid_min)
    overall = valid.agg(F.avg(target)).first()[0]
    low = F.col(target) < valid_min
    bad = df.filter(F.coalesce(low, F.lit(False)))
    good = df.filter(~F.coalesce(low, F.lit(False)))
    means = []
    for i, (_, keys) in enumerate(levels):
        m = valid.groupBy(*keys).agg(F.avg(target).alias(f"__m{i}"))
        for k in keys:
            m = m.filter(F.col(k).isNotNull())
        bad = bad.join(m, list(keys), "left")
        means.append(f"__m{i}")
    level = F.lit("all")
    for i in reversed(range(len(levels))):
        level = F.when(F.col(means[i]).isNotNull(), F.lit(levels[i][0])).otherwise(level)
    filled = F.coalesce(*[F.col(m) for m in means], F.lit(overall).cast("double"))
    bad = bad.withColumns({"filled": filled, "level": level}).drop(*means)
    good = good.withColumns({"filled": F.col(target), "level": F.lit("kept")})
    return good.unionByName(bad.select(*good.columns))


def simple_impute_values(
    train: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> dict[str, object]:
    """Training medians of numeric columns and modes of text columns (ties to
    the smallest value). Equal values are counted first, and the counts of a
    column are spread over tasks."""
    found: dict[str, object] = dict.fromkeys([*numeric, *categorical])
    if numeric:
        pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in numeric))
        size = F.floor(F.signum("value") * F.log2(1 + F.abs("value")) * 8)
        medians = exact_percentiles(train.select(F.inline(pairs)), "column_name", "value", {"median": 0.5}, size)
        found |= {r["column_name"]: r["median"] for r in medians.collect()}
    if categorical:
        pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in categorical))
        counts = train.select(F.inline(pairs)).where("value IS NOT NULL").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        modes = counts.groupBy("column_name").agg(F.min(F.struct(-F.col("n"), "value"))["value"].alias("mode"))
        found |= {r["column_name"]: r["mode"] for r in modes.collect()}
    return found


def simple_impute(df: DataFrame, values: dict[str, object], numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    cols = {c: F.coalesce(F.col(c).cast("double"), F.lit(values[c]).cast("double")) for c in numeric}
    cols.update({c: F.coalesce(F.col(c), F.lit(values[c]).cast("string")) for c in categorical})
    return df.withColumns(cols)

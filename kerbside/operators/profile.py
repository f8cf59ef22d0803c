"""Profiling reports: null and zero counts, frequencies, summaries, unit
coverage, correlations, histograms, box plots, density and trend lines.

Charts of the original analysis are re-aimed as the tables behind them.
Every report is one or two aggregations over the table; only fixed-size
scalars (bounds, bandwidths) ever reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.columns import name_key
from kerbside.session import checkpoint


def missing_profile(df: DataFrame, columns: Sequence[str], zero_text: str = "0") -> DataFrame:
    """Per column: rows, nulls, exact-zero texts and their shares (percent)."""
    aggs = [F.count(F.lit(1)).alias("__n")]
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"__null_{c}"))
        aggs.append(F.count_if(F.col(c) == zero_text).alias(f"__zero_{c}"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"__null_{c}").alias("n_null"), F.col(f"__zero_{c}").alias("n_zero"))
            for c in columns
        ]
    )
    long = wide.select(F.col("__n").alias("n_rows"), F.inline(rows))
    return long.select(
        "column_name",
        F.col("n_rows").cast("long"),
        F.col("n_null").cast("long"),
        F.col("n_zero").cast("long"),
        (F.lit(100.0) * F.col("n_null") / F.col("n_rows")).alias("null_share"),
        (F.lit(100.0) * F.col("n_zero") / F.col("n_rows")).alias("zero_share"),
    )


def value_counts(df: DataFrame, columns: Sequence[str], rare_below: int = 5) -> DataFrame:
    """Frequencies of the non-null values of several columns in one pass:
    the columns are unpivoted into (column, value) pairs and counted together."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    long = df.select(F.inline(pairs)).filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value"))
    return counts.select(
        "column_name",
        "value",
        F.col("n").cast("long"),
        F.row_number().over(w).cast("int").alias("rank"),
        (F.col("n") < rare_below).alias("is_rare"),
    )


def distinct_per_group(df: DataFrame, group: str = "brand", child: str = "model") -> DataFrame:
    """Per non-null group: distinct non-null children, rows, and the commonest
    child (ties to the smallest). Two partial aggregations, no window."""
    pairs = df.filter(F.col(group).isNotNull()).groupBy(group, child).agg(F.count(F.lit(1)).alias("__n"))
    top = F.min(F.when(F.col(child).isNotNull(), F.struct((-F.col("__n")).alias("neg"), F.col(child).alias("v"))))
    return pairs.groupBy(group).agg(
        F.count(child).cast("long").alias("n_models"),
        F.sum("__n").cast("long").alias("n_rows"),
        top.getField("v").alias("top_model"),
    )


def group_price_stats(df: DataFrame, col: str = "price_in_euro") -> DataFrame:
    """Min, max and mean price by brand and by (year, fuel_type), as two
    grouping sets of one aggregation."""
    out = df.groupingSets([["brand"], ["year", "fuel_type"]], "brand", "year", "fuel_type").agg(
        F.grouping_id().alias("__gid"),
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count(col).cast("long").alias("n_price"),
        F.min(col).cast("double").alias("min_price"),
        F.max(col).cast("double").alias("max_price"),
        F.avg(col).alias("mean_price"),
    )
    return out.select(
        F.when(F.col("__gid") == 3, "brand").otherwise("year_fuel").alias("grouping"),
        "brand",
        "year",
        "fuel_type",
        "n",
        "n_price",
        "min_price",
        "max_price",
        "mean_price",
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """n, mean, sample std, min, exact quartiles, max and IQR per column, from
    one wide aggregate unpivoted into rows."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.percentile(x, [0.25, 0.5, 0.75]).alias(f"{c}__q"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = []
    for c in columns:
        q = F.col(f"{c}__q")
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__n").cast("long").alias("n"),
                F.col(f"{c}__mean").alias("mean"),
                F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__std")).alias("std"),
                F.col(f"{c}__min").alias("min"),
                F.get(q, 0).alias("q25"),
                F.get(q, 1).alias("q50"),
                F.get(q, 2).alias("q75"),
                F.col(f"{c}__max").alias("max"),
                (F.get(q, 2) - F.get(q, 0)).alias("iqr"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))


def unit_coverage(df: DataFrame, group: str, col: str, units: Sequence[str]) -> DataFrame:
    """Per group: rows carrying each unit (case-sensitive substring), rows with
    a text carrying none, and null texts; shares over all rows of the group."""
    c = F.col(col)
    any_unit = F.lit(False)
    for u in units:
        any_unit = any_unit | c.contains(u)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, u in enumerate(units):
        aggs.append(F.count_if(c.contains(u)).alias(f"__u{i}"))
    aggs.append(F.count_if(c.isNotNull() & ~any_unit).alias("__none"))
    aggs.append(F.count_if(c.isNull()).alias("__null"))
    wide = df.groupBy(group).agg(*aggs)
    labels = list(units) + ["none", "null"]
    cols = [f"__u{i}" for i in range(len(units))] + ["__none", "__null"]
    rows = F.array(*[F.struct(F.lit(lab).alias("unit"), F.col(cn).alias("n_match")) for lab, cn in zip(labels, cols)])
    long = wide.select(group, "n_rows", F.inline(rows))
    return long.select(
        group,
        "unit",
        F.col("n_rows").cast("long"),
        F.col("n_match").cast("long"),
        (F.lit(100.0) * F.col("n_match") / F.col("n_rows")).alias("share"),
    )


def name_quality(df: DataFrame, parent: str = "brand", child: str = "model") -> DataFrame:
    """Per parent: children missing, empty after keying, equal to the parent,
    or containing it."""
    pk, ck = name_key(parent), name_key(child)
    present = F.col(child).isNotNull()
    return df.groupBy(parent).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_if(~present).cast("long").alias("n_null_model"),
        F.count_if(present & (ck == "")).cast("long").alias("n_empty_model"),
        F.count_if(present & (ck == pk)).cast("long").alias("n_equal_brand"),
        F.count_if(present & (pk != "") & ck.contains(pk)).cast("long").alias("n_contains_brand"),
    )


def conditional_share(df: DataFrame, group: str, condition: Column) -> DataFrame:
    """Per group: rows, rows meeting ``condition`` (unknown counts as not),
    and their percentage."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count_if(F.coalesce(condition, F.lit(False))).cast("long").alias("n_low"),
    ).withColumn("pct_low", F.lit(100.0) * F.col("n_low") / F.col("n"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair (a before b) with pairwise deletion;
    null when fewer than two rows or a constant column. One aggregate."""
    aggs, pairs = [], []
    for i, a in enumerate(columns):
        for b in columns[i + 1 :]:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            k = f"{a}__{b}"
            aggs += [
                F.regr_count(y, x).alias(f"{k}__n"),
                F.regr_sxy(y, x).alias(f"{k}__sxy"),
                F.regr_sxx(y, x).alias(f"{k}__sxx"),
                F.regr_syy(y, x).alias(f"{k}__syy"),
            ]
            pairs.append((a, b, k))
    wide = df.agg(*aggs)
    rows = []
    for a, b, k in pairs:
        n, sxy, sxx, syy = (F.col(f"{k}__{s}") for s in ("n", "sxy", "sxx", "syy"))
        r = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), n.cast("long").alias("n"), r.alias("r")))
    return wide.select(F.inline(F.array(*rows)))


def histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram from min to max, the last bin closed, empty bins
    included. Bounds are a one-row aggregate joined to the bin list."""
    x = F.col(col).cast("double")
    vals = df.select(x.alias("x")).filter(F.col("x").isNotNull())
    bounds = vals.agg(F.min("x").alias("lo0"), F.max("x").alias("hi0")).filter(F.col("lo0").isNotNull())
    bounds = bounds.select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    b = bounds.first()
    if b is None:
        return df.sparkSession.createDataFrame([], "bin int, lower double, upper double, count bigint")
    lo, w = b["lo"], b["w"]
    binned = vals.select(F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(w)) + 1, F.lit(bins)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(F.broadcast(counts), "bin", "left")
    return out.select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def box_stats(df: DataFrame, group: str, col: str, k: float = 1.5) -> DataFrame:
    """Per group: exact quartiles, whiskers at the furthest values within
    k*IQR and the count of values beyond them. Three aggregations; the small
    per-group tables are joined back by the group key (null is a group)."""
    vals = df.select(F.col(group).alias("__g"), F.col(col).alias("__v")).filter(F.col("__v").isNotNull())
    q = vals.groupBy("__g").agg(F.count(F.lit(1)).alias("n"), F.percentile(F.col("__v"), [0.25, 0.5, 0.75]).alias("__q"))
    q = q.select(F.col("__g").alias("__k"), "n", F.get("__q", 0).alias("q1"), F.get("__q", 1).alias("median"), F.get("__q", 2).alias("q3"))
    joined = vals.join(q, vals["__g"].eqNullSafe(q["__k"]), "inner")
    lo = F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))
    v = F.col("__v")
    joined = joined.withColumns({"__in_lo": F.when(v >= lo, v), "__in_hi": F.when(v <= hi, v)})
    whisk = joined.groupBy("__k").agg(F.min("__in_lo").alias("whisker_low"), F.max("__in_hi").alias("whisker_high"))
    stats = q.join(whisk, q["__k"].eqNullSafe(whisk["__k"]), "inner").drop(whisk["__k"])
    rows = vals.join(stats, vals["__g"].eqNullSafe(stats["__k"]), "inner")
    out = rows.groupBy("__k", "n", "q1", "median", "q3", "whisker_low", "whisker_high").agg(
        F.count_if((v < F.col("whisker_low")) | (v > F.col("whisker_high"))).cast("long").alias("n_outliers")
    )
    return out.select(
        F.col("__k").alias(group), F.col("n").cast("long"), "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"
    )


def kernel_density(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of the positive values with Scott's bandwidth,
    evaluated on an even grid from min to max. The grid sums are ``points``
    aggregate expressions of a single pass, combined map-side."""
    spark = df.sparkSession
    x = F.col(col).cast("double")
    vals = df.select(x.alias("x")).filter(F.col("x") > 0)
    s = vals.agg(F.count("x").alias("n"), F.stddev_samp("x").alias("s"), F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    empty = spark.createDataFrame([], "point int, x double, density double")
    if s is None or s["n"] is None or s["n"] < 2 or not s["s"]:
        return empty
    n, sd, lo, hi = s["n"], s["s"], s["lo"], s["hi"]
    h = sd * n ** (-0.2)
    step = (hi - lo) / (points - 1)
    grid = [lo + i * step for i in range(points)]
    grid[-1] = hi
    counts = vals.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    two_h2 = 2.0 * h * h
    sums = counts.agg(
        *[F.sum(F.col("c") * F.exp(-((F.lit(g) - F.col("x")) ** 2) / F.lit(two_h2))).alias(f"p{i}") for i, g in enumerate(grid)]
    )
    norm = n * h * math.sqrt(2.0 * math.pi)
    rows = F.array(
        *[F.struct(F.lit(i + 1).alias("point"), F.lit(g).alias("x"), (F.col(f"p{i}") / F.lit(norm)).alias("density")) for i, g in enumerate(grid)]
    )
    return sums.select(F.inline(rows))


def trend_line(df: DataFrame, x_col: str, y_col: str, points: int = 100) -> DataFrame:
    """One-variable least-squares line evaluated on an even grid from the
    minimum to the maximum of x; no rows if x is constant."""
    x, y = F.col(x_col).cast("double"), F.col(y_col).cast("double")
    both = df.filter(x.isNotNull() & y.isNotNull())
    fit = both.agg(
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.min(x).alias("lo"),
        F.max(x).alias("hi"),
    ).filter(F.col("hi") > F.col("lo"))
    grid = fit.select("slope", "intercept", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    xv = F.when(F.col("point") == points, F.col("hi")).otherwise(
        F.col("lo") + (F.col("point") - 1) * (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    )
    return grid.select(
        F.col("point").cast("int"), xv.alias("x"), "slope", "intercept"
    ).select("point", "x", (F.col("intercept") + F.col("slope") * F.col("x")).alias("fitted"), "slope", "intercept")


def top_rows(df: DataFrame, col: str, k: int, descending: bool, tie: str = "row_id") -> DataFrame:
    """The k rows with the largest (or smallest) non-null value, ties by
    ``tie``; top-k is taken per partition before the merge."""
    vals = df.filter(F.col(col).isNotNull())
    order = [F.col(col).desc() if descending else F.col(col).asc(), F.col(tie).asc()]
    top = vals.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def extreme_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows attaining the maximum and the smallest positive value."""
    b = df.agg(F.max(col).alias("mx"), F.min(F.when(F.col(col) > 0, F.col(col))).alias("mn")).first()
    parts = []
    if b["mx"] is not None:
        parts.append(df.filter(F.col(col) == F.lit(b["mx"])).withColumn("which", F.lit("max")))
    if b["mn"] is not None:
        parts.append(df.filter(F.col(col) == F.lit(b["mn"])).withColumn("which", F.lit("min_positive")))
    if not parts:
        return df.limit(0).withColumn("which", F.lit(None).cast("string"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def global_positions(df: DataFrame, order_cols: Sequence[Column | str], position_col: str = "position") -> DataFrame:
    """1-based position of every row in a total order, computed without a
    single-partition window: a range-partitioned sort (which splits even a
    hot value, since the order is total), ids that count rows inside each
    sorted partition, a checkpoint that fixes those ids, and offsets from
    the per-partition counts (one row per partition)."""
    sorted_df = df.orderBy(*order_cols).withColumn("__mid", F.monotonically_increasing_id())
    fixed = checkpoint(sorted_df)
    part = F.shiftright(F.col("__mid"), 33)
    counts = fixed.groupBy(part.alias("__p")).agg(F.count(F.lit(1)).alias("__c"))
    offsets = counts.withColumn(
        "__off", F.coalesce(F.sum("__c").over(Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("__c")
    joined = fixed.withColumn("__p", part).join(F.broadcast(offsets), "__p")
    local = F.col("__mid") - F.shiftleft(F.col("__p"), 33)
    return joined.withColumn(position_col, (F.col("__off") + local + 1).cast("long")).drop("__p", "__off", "__mid")


def top_group_trend(df: DataFrame, group: str, x: str, y: str, k: int = 5) -> DataFrame:
    """Mean of ``y`` by ``x`` for the k groups with most rows (ties by name)."""
    counts = df.filter(F.col(group).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("__n"))
    top = counts.orderBy(F.col("__n").desc(), F.col(group)).limit(k)
    top = top.withColumn("brand_rank", F.row_number().over(Window.orderBy(F.col("__n").desc(), F.col(group))).cast("int")).drop("__n")
    rows = df.join(F.broadcast(top), group, "inner").filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    return rows.groupBy(group, x, "brand_rank").agg(F.count(F.lit(1)).cast("long").alias("n"), F.avg(y).alias("mean_price"))

"""Scoring stored price predictions against listing prices.

Re-delivered copies are removed by valuation_id with a partial aggregate;
the scored set is one equi-join of valuations to listings on row_id (both
sides shuffled by the key; row_id is unique in listings, so no key is hot).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.columns import to_number
from kerbside.functions.ranking import exact_percentiles


def distinct_valuations(valuations: DataFrame) -> DataFrame:
    """One row per valuation_id (copies are identical; the first by content
    is kept deterministically)."""
    cols = [c for c in valuations.columns if c != "valuation_id"]
    best = F.min(F.struct(*[F.col(c) for c in cols])).alias("__v")
    return valuations.groupBy("valuation_id").agg(best).select("valuation_id", *[F.col(f"__v.{c}").alias(c) for c in cols])


def listing_truth(listings: DataFrame) -> DataFrame:
    """row_id, the true price read whole as a number, and raw descriptors."""
    return listings.select(
        "row_id", to_number("price_in_euro").alias("y"), "brand", "model", "fuel_type"
    )


def scored_valuations(valuations: DataFrame, listings: DataFrame) -> DataFrame:
    """Valuations counted once, with a prediction, for an existing listing
    with a readable price: adds y (actual), p (prediction), residual y - p
    and the listing's brand, model and fuel type."""
    v = distinct_valuations(valuations).filter(F.col("predicted_price").isNotNull())
    joined = v.join(listing_truth(listings), "row_id", "inner").filter(F.col("y").isNotNull())
    return joined.withColumns({"p": F.col("predicted_price"), "residual": F.col("y") - F.col("predicted_price")})


def metric_aggs(include=("n", "mae", "mse", "rmse", "r2", "mape")):
    from kerbside.functions.metrics import regression_aggs

    return regression_aggs("y", "p", include)


def band_metrics(scored: DataFrame) -> DataFrame:
    from kerbside.operators.normalise import price_band_index, price_band_label

    banded = scored.withColumns({"band": price_band_label("y"), "__bi": price_band_index("y")}).filter(F.col("band").isNotNull())
    out = banded.groupBy("run_name", "band", "__bi").agg(*metric_aggs(("n", "mae", "rmse", "mape")))
    w = Window.partitionBy("run_name").orderBy(F.col("mape").asc_nulls_last(), F.col("__bi"))
    return out.withColumn("order", F.row_number().over(w).cast("int")).drop("__bi")


def residual_tails(scored: DataFrame, k: float = 3.0) -> DataFrame:
    """Per run: residual percentiles, the share outside the open k*IQR fences
    and the share outside the closed 5th to 95th percentile interval."""
    shares = {"q05": 0.05, "q25": 0.25, "q75": 0.75, "q95": 0.95}
    qs = exact_percentiles(scored, "run_name", "residual", shares, F.floor("residual"))
    qs = scored.groupBy("run_name").agg(F.count(F.lit(1)).cast("long").alias("n")).join(qs, "run_name", "left")
    joined = scored.select("run_name", "residual").join(qs, "run_name")
    r = F.col("residual")
    iqr = F.col("q75") - F.col("q25")
    out_iqr = (r < F.col("q25") - F.lit(k) * iqr) | (r > F.col("q75") + F.lit(k) * iqr)
    out_90 = (r < F.col("q05")) | (r > F.col("q95"))
    return joined.groupBy("run_name", "n", "q05", "q25", "q75", "q95").agg(
        (F.lit(100.0) * F.count_if(out_iqr) / F.count(F.lit(1))).alias("share_iqr"),
        (F.lit(100.0) * F.count_if(out_90) / F.count(F.lit(1))).alias("share_outside_90"),
    )


def coverage(valuations: DataFrame, listings: DataFrame) -> DataFrame:
    """Per run: rows delivered, distinct valuations, copies, null and negative
    predictions, orphans, listings valued, scored valuations and the first
    and last valuation time."""
    delivered = valuations.groupBy("run_name").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    v = distinct_valuations(valuations)
    truth = listing_truth(listings).select("row_id", "y", F.lit(True).alias("__exists"))
    j = v.join(truth, "row_id", "left")
    exists = F.coalesce(F.col("__exists"), F.lit(False))
    per_run = j.groupBy("run_name").agg(
        F.count(F.lit(1)).cast("long").alias("n_valuations"),
        F.count_if(F.col("predicted_price").isNull()).cast("long").alias("n_null_prediction"),
        F.count_if(F.col("predicted_price") < 0).cast("long").alias("n_negative"),
        F.count_if(~exists).cast("long").alias("n_orphan"),
        F.count_distinct(F.when(exists, F.col("row_id"))).cast("long").alias("n_listings"),
        F.count_if(exists & F.col("predicted_price").isNotNull() & F.col("y").isNotNull()).cast("long").alias("n_scored"),
        F.min("valued_at").alias("first_valued_at"),
        F.max("valued_at").alias("last_valued_at"),
    )
    out = delivered.join(per_run, "run_name", "inner")
    return out.select(
        "run_name",
        "n_rows",
        "n_valuations",
        (F.col("n_rows") - F.col("n_valuations")).alias("n_redelivered"),
        "n_null_prediction",
        "n_negative",
        "n_orphan",
        "n_listings",
        "n_scored",
        "first_valued_at",
        "last_valued_at",
    )


def worst_per_run(scored: DataFrame, k: int = 20) -> DataFrame:
    """Per run the k valuations with the largest absolute error, ties by
    valuation_id. The rank filter lets Spark keep only k rows per run in each
    task before the shuffle, so a huge run never meets in one task whole."""
    w = Window.partitionBy("run_name").orderBy(F.abs(F.col("residual")).desc(), F.col("valuation_id"))
    ranked = scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "run_name",
        F.col("rank").cast("int"),
        "valuation_id",
        "row_id",
        F.col("y").alias("actual"),
        F.col("p").alias("prediction"),
        "residual",
        "brand",
        "model",
    )

"""Price-model jobs on the assembled features: least squares (raw or log
price), boosted trees with their importances and explanations, random
search, feature elimination and consumption repair by regression."""

from __future__ import annotations

import os
import random
import tempfile
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.config import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES
from kerbside.functions.metrics import regression_aggs
from kerbside.models import boosted as B
from kerbside.models.elimination import eliminate, product_sums
from kerbside.models.linear import fit_least_squares
from kerbside.operators import encode as E
from kerbside.operators.enrich import segment_of_listing
from kerbside.operators.filters import filter_values
from kerbside.operators.impute import fit_transform_chain
from kerbside.operators.normalise import add_age, price_band_index, price_band_label
from kerbside.operators.repair import drop_group_outliers, global_fence, recover_placeholder
from kerbside.operators.split import assign_folds, holdout_split
from kerbside.plans.cleaning import (
    clean_listings_for_imputation,
    minimal_recipe,
    train_test_listings,
)
from kerbside.plans.feature_jobs import CHAIN_TARGETS, filled_and_scaled
from kerbside.session import checkpoint, ensure_checkpoint_dir, ship_package
from kerbside.sources.published import publish
from kerbside.sources.tables import read_listings, read_segments

# Models of a search that are fitted at the same time.
PARALLEL_FITS = 8
ROWS_PER_TASK = 50_000


def _scratch(spark: SparkSession, name: str) -> str:
    """A fresh folder for model files under the session's checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:") :]
    if "://" in base:
        return f"{base.rstrip('/')}/{name}-{random.getrandbits(48):012x}"
    return tempfile.mkdtemp(prefix=f"{name}-", dir=base)


def _scaled_features(spark: SparkSession, data_dir: str, impute_context: bool = False) -> DataFrame:
    """Listings with their split, filled features and scaled numeric ones."""
    split = train_test_listings(spark, data_dir)
    if impute_context:
        split, _ = fit_transform_chain(split, CHAIN_TARGETS)
    return checkpoint(filled_and_scaled(checkpoint(split))[0])


def _features(spark: SparkSession, data_dir: str):
    """As above, with the vocabulary for models whose weights lie on the driver."""
    scaled = _scaled_features(spark, data_dir)
    return scaled, {"vocab": E.vocabularies(scaled.filter(F.col("split") == "train"), CATEGORICAL_FEATURES)}


def _report(pred: DataFrame) -> DataFrame:
    scored = pred.filter(F.col("actual").isNotNull())
    out = scored.groupingSets([["fuel_type"], []], "fuel_type").agg(F.grouping_id().alias("__g"), *regression_aggs("actual", "prediction"))
    return out.select(F.when(F.col("__g") == 1, "overall").otherwise("fuel").alias("scope"), "fuel_type", "n", "mae", "mse", "rmse", "r2", "mape")


# ---- least squares ------------------------------------------------------------------


def linear_price(spark: SparkSession, data_dir: str, target: str = "log") -> DataFrame:
    """Least squares with intercept on the assembled features, fitted on the
    priced training rows, raw or on log price; predictions for test rows. The
    coefficients are published as ``linear_price_coefficients``."""
    scaled = _scaled_features(spark, data_dir)
    model = fit_least_squares(scaled.filter(F.col("split") == "train"), NUMERIC_FEATURES, CATEGORICAL_FEATURES, LABEL, target)
    publish(model.coefficients(), "linear_price_coefficients")
    test = scaled.filter(F.col("split") == "test")
    return model.transform(test).select("row_id", F.col(LABEL).alias("actual"), "prediction")


def price_log_linear_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, context imputation, imputation, scaling and one-hot encoding,
    least squares on log price, test errors overall and by fuel type."""
    scaled = _scaled_features(spark, data_dir, impute_context=True)
    model = fit_least_squares(scaled.filter(F.col("split") == "train"), NUMERIC_FEATURES, CATEGORICAL_FEATURES, LABEL, "log")
    test = scaled.filter(F.col("split") == "test")
    pred = model.transform(test).select(F.col(LABEL).alias("actual"), "prediction", "fuel_type")
    return _report(pred)


def regression_repair(
    df: DataFrame, target: str, numeric: list[str], categorical: list[str], threshold: float = 3.0
) -> DataFrame:
    """Least squares of ``target`` on numeric columns and one indicator per
    category value; where a fit row's residual exceeds ``threshold`` sample
    deviations, the fitted value replaces it. Adds ``repaired``, ``changed``."""
    cond = F.col(target).isNotNull()
    for c in numeric + categorical:
        cond = cond & F.col(c).isNotNull()
    keyed = df.withColumn("__fit", cond).withColumns({c: F.col(c).cast("string") for c in categorical})
    fit_rows = keyed.filter("__fit")
    model = fit_least_squares(fit_rows, numeric, categorical, target)
    with_fit = model.transform(keyed, "__fitted").withColumn("__res", F.col(target) - F.col("__fitted"))
    s = with_fit.filter("__fit").agg(F.stddev_samp("__res")).first()[0] or 0.0
    big = F.col("__fit") & (F.abs(F.col("__res")) > F.lit(threshold * s))
    out = with_fit.withColumns(
        {"repaired": F.when(big, F.col("__fitted")).otherwise(F.col(target)), "changed": F.coalesce(big, F.lit(False))}
    )
    return out.drop("__fit", "__fitted", "__res")


def regression_repair_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumption fitted on power and brand, model, fuel and year dummies;
    values more than three residual deviations off replaced by the fit."""
    df = checkpoint(clean_listings_for_imputation(spark, data_dir))
    out = regression_repair(df, "fuel_consumption_l_100km", ["power_ps"], ["brand", "model", "fuel_type", "year"])
    return out.select("row_id", "fuel_consumption_l_100km", "repaired", "changed")


def repair_training_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """On training rows of the minimal cleaner (with age, random 80/20
    split): recover placeholders, drop missing or zero power, zero missing
    consumption, fence it (15/85% quantiles, cap 25), drop per-model mileage
    outliers, and replace regression outliers of consumption by the fit."""
    df = add_age(minimal_recipe(read_listings(spark, data_dir)))
    df = holdout_split(df, 0.2).filter(F.col("split") == "train").drop("split")
    df = recover_placeholder(df)
    df = df.drop("fuel_consumption_g_km", "power_kw", "registration_month", "offer_description", "year")
    df = filter_values(df, F.col("power_ps") != 0)
    df = df.withColumn("fuel_consumption_l_100km", F.coalesce(F.col("fuel_consumption_l_100km"), F.lit(0.0)))
    df = checkpoint(df)
    df = global_fence(df, "fuel_consumption_l_100km", 0.15, 0.85, 1.5, upper=25.0)
    df = checkpoint(drop_group_outliers(df, ("brand", "model"), ("mileage_in_km",)))
    out = regression_repair(df, "fuel_consumption_l_100km", ["power_ps"], ["brand", "model", "fuel_type", "age"])
    return out.withColumn("fuel_consumption_l_100km", F.col("repaired")).drop("repaired")


# ---- boosted trees -------------------------------------------------------------------


def _boosted(spark: SparkSession, data_dir: str, with_segment: bool = False, params: dict | None = None):
    scaled = _scaled_features(spark, data_dir)
    cats = list(CATEGORICAL_FEATURES)
    if with_segment:
        scaled = segment_of_listing(scaled, read_segments(spark, data_dir))
        cats.append("segment")
    model = B.fit_boosted(scaled.filter(F.col("split") == "train"), NUMERIC_FEATURES, cats, LABEL, params)
    return scaled, model


def boosted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (200 trees, rate 0.1, depth 7, row and column sampling
    0.8) on the assembled features; predictions for test rows."""
    scaled, model = _boosted(spark, data_dir)
    test = scaled.filter(F.col("split") == "test")
    return model.transform(test).select("row_id", F.col(LABEL).alias("actual"), "prediction")


def price_boosted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees with the vehicle segment as a feature: test errors
    overall and per band of the true price."""
    scaled, model = _boosted(spark, data_dir, with_segment=True)
    test = scaled.filter((F.col("split") == "test") & F.col(LABEL).isNotNull())
    pred = model.transform(test).select(F.col(LABEL).alias("actual"), "prediction")
    banded = pred.withColumns({"band": price_band_label("actual"), "band_index": price_band_index("actual")})
    out = banded.groupingSets([["band", "band_index"], []], "band", "band_index").agg(
        F.grouping_id().alias("__g"), *regression_aggs("actual", "prediction")
    )
    out = out.filter((F.col("__g") != 0) | F.col("band").isNotNull())
    return out.select(F.when(F.col("__g") != 0, "overall").otherwise("band").alias("scope"), "band", "band_index", "n", "mae", "mse", "rmse", "r2", "mape")


def feature_importance(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Top 20 features of the boosted model by normalised gain, with the
    number of splits on each."""
    _, model = _boosted(spark, data_dir)
    gains = model.trees.featureImportances.toArray()
    nodes = B.tree_nodes(model, spark, _scratch(spark, "gbt"))
    splits = {r["feature"]: r["splits"] for r in nodes.filter(F.col("left") != -1).groupBy("feature").agg(F.count(F.lit(1)).alias("splits")).collect()}
    rows = [(name, float(gains[i]) if i < len(gains) else 0.0, splits.get(i, 0)) for i, name in enumerate(model.names)]
    rows.sort(key=lambda r: (-r[1], r[0]))
    ranked = [(*r, i + 1) for i, r in enumerate(rows[:top])]
    return spark.createDataFrame(ranked, "feature string, gain double, splits bigint, rank int")


def explain_predictions(spark: SparkSession, data_dir: str, params: dict | None = None) -> DataFrame:
    """Per-feature additive contributions of the boosted model for every
    test prediction (contributions plus the base value equal the prediction),
    in long form with the mean absolute contribution per feature.

    The tree table is small (trees x nodes) and is shipped to every task;
    test rows are explained in Arrow batches, all rows of a batch at once."""
    from pyspark.ml.functions import vector_to_array

    scaled, model = _boosted(spark, data_dir, params=params)
    nodes = B.tree_nodes(model, spark, _scratch(spark, "gbt")).toPandas()
    weights, names = np.array(model.trees.treeWeights), np.array(model.names)
    test = model.transform(scaled.filter(F.col("split") == "test"))
    rows = test.select("row_id", vector_to_array("features").alias("f"), "prediction")

    def explain(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            contrib, base = B.path_contributions(nodes, weights, np.stack(pdf["f"].to_numpy()), len(names))
            yield pd.DataFrame(
                {
                    "row_id": np.repeat(pdf["row_id"].to_numpy(), len(names)),
                    "feature": np.tile(names, len(pdf)),
                    "contribution": contrib.ravel(),
                    "base": base,
                    "prediction": np.repeat(pdf["prediction"].to_numpy(), len(names)),
                }
            )

    ship_package(spark)
    long = checkpoint(rows.mapInPandas(explain, "row_id long, feature string, contribution double, base double, prediction double"))
    mean_abs = long.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
    return long.join(mean_abs, "feature").select("row_id", "feature", "contribution", "base", "prediction", "mean_abs_contribution")


def boosted_random_search(spark: SparkSession, data_dir: str, n_iter: int = 20, folds: int = 3, seed: int = 42, max_trees: int = 100) -> DataFrame:
    """Seeded random draws of boosting settings scored by cross-validated MAE
    on the training rows; ``best`` marks the winner. The number of trees is
    drawn up to ``max_trees``. Each fold is encoded once, and models are fitted
    side by side."""
    rng = random.Random(seed)
    draws = []
    for _ in range(n_iter):
        draws.append(
            {
                "n_estimators": rng.randrange(50, max_trees + 1),
                "learning_rate": round(rng.uniform(0.01, 0.3), 4),
                "max_depth": rng.randrange(3, 10),
                "subsample": round(rng.uniform(0.6, 1.0), 4),
                "colsample_bytree": round(rng.uniform(0.6, 1.0), 4),
            }
        )
    scaled = _scaled_features(spark, data_dir)
    train = checkpoint(assign_folds(scaled.filter((F.col("split") == "train") & F.col(LABEL).isNotNull()), folds))
    parts = train.count() // ROWS_PER_TASK + 1  # every level of every tree is a job, so tiny tasks would cost most
    prepared = []
    for f in range(folds):
        rest = train.filter(F.col("fold") != f)
        encoder = B.TargetEncoder(rest, CATEGORICAL_FEATURES, LABEL)
        own = B.assemble(encoder.transform(train.filter(F.col("fold") == f)), NUMERIC_FEATURES, CATEGORICAL_FEATURES)
        prepared.append([checkpoint(x.select("features", F.col(LABEL).cast("double").alias(LABEL)).repartition(parts)) for x in (B.assemble(encoder.transform(rest, True), NUMERIC_FEATURES, CATEGORICAL_FEATURES), own)])

    def score(job: tuple[int, int]) -> float:
        fit_rows, own = prepared[job[1]]
        pred = B.fit_trees(fit_rows, LABEL, draws[job[0]], seed).transform(own)
        return pred.agg(F.avg(F.abs(F.col(LABEL) - F.col("prediction")))).first()[0]

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        maes = list(pool.map(score, [(i, f) for i in range(n_iter) for f in range(folds)]))
    results = [(i, *p.values(), float(np.mean(maes[i * folds : (i + 1) * folds]))) for i, p in enumerate(draws)]
    best = min(results, key=lambda r: (r[-1], r[0]))[0]
    return spark.createDataFrame(
        [r + (r[0] == best,) for r in results],
        "draw int, n_estimators int, learning_rate double, max_depth int, subsample double, colsample_bytree double, cv_mae double, best boolean",
    )


def recursive_feature_elimination(spark: SparkSession, data_dir: str, alpha: float = 1.0, folds: int = 3) -> DataFrame:
    """Drop, one at a time, the column with the smallest ridge weight on all
    training rows, and score every number of columns by three-fold RMSE.
    ``best`` marks the number with the lowest. Categories enter as mean prices,
    learned without the fold that is scored."""
    scaled = _scaled_features(spark, data_dir)
    train = checkpoint(assign_folds(scaled.filter((F.col("split") == "train") & F.col(LABEL).isNotNull()), folds))
    columns = [*NUMERIC_FEATURES, *(f"{c}__mean" for c in CATEGORICAL_FEATURES), LABEL]

    def fitted_and_held_out(rest: DataFrame, own: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        encoder = B.TargetEncoder(rest, CATEGORICAL_FEATURES, LABEL)
        return product_sums(encoder.transform(rest, True), columns), product_sums(encoder.transform(own), columns)

    total, _ = fitted_and_held_out(train, train.limit(0))
    parts = [fitted_and_held_out(train.filter(F.col("fold") != f), train.filter(F.col("fold") == f)) for f in range(folds)]
    rows = eliminate(total, parts, [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES], alpha)
    best = min(rows, key=lambda r: (r[1], r[0]))[0]
    return spark.createDataFrame([(*r, r[0] == best) for r in rows], "n_features int, cv_rmse double, dropped_next string, best boolean")


# ---- neural network and neighbour report ---------------------------------------------

LAYOUTS = ((50,), (100,), (50, 25), (100, 50), (100, 50, 25))


def _mlp_fit(spark: SparkSession, data_dir: str, hidden, max_epochs: int):
    from kerbside.models.mlp import fit_mlp

    scaled, fit = _features(spark, data_dir)
    model = fit_mlp(scaled.filter(F.col("split") == "train"), NUMERIC_FEATURES, fit["vocab"], LABEL, hidden=hidden, max_epochs=max_epochs)
    return scaled, model


def mlp_price(spark: SparkSession, data_dir: str, hidden=(100,), max_epochs: int = 500) -> DataFrame:
    """ReLU network (Adam, L2 1e-4, batch 200, early stopping after 20 epochs
    without gain on a tenth of the rows): test predictions. The loss curve is
    published as ``network_loss_curve``."""
    scaled, model = _mlp_fit(spark, data_dir, hidden, max_epochs)
    publish(_loss_curve(spark, model), "network_loss_curve")
    test = scaled.filter(F.col("split") == "test")
    return model.transform(test).select("row_id", F.col(LABEL).alias("actual"), "prediction")


def _loss_curve(spark: SparkSession, model) -> DataFrame:
    rows = [(*c, c[0] == model.best_epoch) for c in model.loss_curve]
    return spark.createDataFrame(rows, "epoch int, training_loss double, validation_r2 double, is_best boolean")


def network_loss_curve(spark: SparkSession, data_dir: str, hidden=(100,), max_epochs: int = 500) -> DataFrame:
    """Per epoch of the network's training: the loss, and R squared on the rows
    held back."""
    return _loss_curve(spark, _mlp_fit(spark, data_dir, hidden, max_epochs)[1])


def mlp_architecture_search(spark: SparkSession, data_dir: str, max_epochs: int = 300) -> DataFrame:
    """The five candidate layouts with their best R squared on the rows held
    back from training; ``best`` marks the chosen layout."""
    from kerbside.models.mlp import fit_mlp

    scaled, fit = _features(spark, data_dir)
    train = scaled.filter(F.col("split") == "train")
    rows = []
    for layout in LAYOUTS:
        model = fit_mlp(train, NUMERIC_FEATURES, fit["vocab"], LABEL, hidden=layout, max_epochs=max_epochs)
        rows.append(("-".join(map(str, layout)), max((c[2] for c in model.loss_curve), default=None), len(model.loss_curve)))
    best = min(rows, key=lambda r: (np.inf if r[1] is None else -r[1], r[0]))[0]
    return spark.createDataFrame([r + (r[0] == best,) for r in rows], "layout string, validation_r2 double, epochs int, best boolean")


def price_knn_report(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Neighbour price model on the imputed, scaled and one-hot encoded
    listings (distance weights, k = 6), test errors overall and by fuel.
    One-hot distances are computed from category codes: two different known
    categories add 2 to the squared distance, an unseen one 1."""
    from kerbside.operators import neighbours as N

    scaled = _scaled_features(spark, data_dir, impute_context=True)
    coded = E.with_codes(scaled, CATEGORICAL_FEATURES, E.vocabulary(scaled.filter(F.col("split") == "train"), CATEGORICAL_FEATURES))
    vec = F.array(*[F.col(c).cast("double") for c in NUMERIC_FEATURES], *[F.col(f"{c}__code").cast("double") for c in CATEGORICAL_FEATURES])
    rows = coded.select("row_id", "split", "fuel_type", F.col(LABEL).cast("double").alias(LABEL), vec.alias("x"))
    train = checkpoint(rows.filter((F.col("split") == "train") & F.col(LABEL).isNotNull()))
    test = checkpoint(rows.filter(F.col("split") == "test"))
    nb = N.knn_join(test, train, k, label_col=LABEL, n_codes=len(CATEGORICAL_FEATURES), vectors=False)
    pred = N.neighbour_price(nb, "distance").withColumnRenamed("query_row_id", "row_id")
    out = test.select("row_id", F.col(LABEL).alias("actual"), "fuel_type").join(pred, "row_id")
    return _report(out)

"""Model jobs against brute-force NumPy versions, error bounds of the
approximate jobs, and invariants of the trained models."""

import math
import os
import tempfile

import numpy as np
import pytest
from helpers import design_matrix
from pyspark.sql import functions as F

from kerbside.config import CATEGORICAL_FEATURES, LABEL, NEIGHBOUR_FEATURES, NUMERIC_FEATURES
from kerbside.models.elimination import eliminate
from kerbside.models.linear import fit_least_squares
from kerbside.operators import encode as E
from kerbside.plans import feature_jobs, model_jobs, validation
from kerbside.plans.cleaning import split_listings_train_test


@pytest.fixture(scope="module")
def features(spark, small_dir):
    scaled, fit = feature_jobs.assembled_features(split_listings_train_test(spark, small_dir).persist())
    pdf = scaled.toPandas()
    return scaled, fit, pdf


def _min_norm_predict(x_train, y_train, x_test):
    xm, ym = x_train.mean(axis=0), y_train.mean()
    w = np.linalg.pinv(x_train - xm) @ (y_train - ym)
    return ym + (x_test - xm) @ w


def test_linear_matches_minimum_norm_least_squares(spark, features):
    scaled, fit, pdf = features
    for target in ("raw", "log"):
        model = fit_least_squares(scaled.filter(F.col("split") == "train"), NUMERIC_FEATURES, CATEGORICAL_FEATURES, LABEL, target)
        got = model.transform(scaled.filter(F.col("split") == "test")).select("row_id", "prediction").toPandas().set_index("row_id")
        tr = pdf[(pdf.split == "train") & pdf[LABEL].notna()]
        te = pdf[pdf.split == "test"]
        y = tr[LABEL].to_numpy(float)
        y = np.log1p(y) if target == "log" else y
        p = _min_norm_predict(design_matrix(tr, NUMERIC_FEATURES, fit["vocab"]), y, design_matrix(te, NUMERIC_FEATURES, fit["vocab"]))
        p = np.expm1(p) if target == "log" else p
        np.testing.assert_allclose(got.loc[te.row_id, "prediction"].to_numpy(), p, rtol=1e-5, atol=1e-3)


def test_elimination_matches_plain_ridge_fits():
    rng = np.random.default_rng(8)
    x = rng.normal(size=(300, 4)) * [1, 5, 0.1, 0]
    y = x @ [3, 0.2, 0.5, 1] + rng.normal(size=300) + 7
    sums = np.c_[np.ones(300), x, y]
    parts = [(sums[k % 3 != 0], sums[k % 3 == 0]) for k in [np.arange(300)]]
    found = eliminate(sums.T @ sums, [(a.T @ a, b.T @ b) for a, b in parts], ["a", "b", "c", "d"], 1.0)
    assert [r[2] for r in found] == ["d", "c", "b", "a"]
    (fitted, held_out), keep = parts[0], [0, 1]
    scale = fitted[:, 1:3].std(axis=0)
    z = (fitted[:, 1:3] - fitted[:, 1:3].mean(axis=0)) / scale
    w = np.linalg.solve(z.T @ z + np.eye(2), z.T @ (fitted[:, -1] - fitted[:, -1].mean()))
    predicted = fitted[:, -1].mean() + (held_out[:, 1:3] - fitted[:, 1:3].mean(axis=0)) / scale @ w
    assert found[2][0] == len(keep)
    assert math.isclose(found[2][1], np.sqrt(((held_out[:, -1] - predicted) ** 2).mean()), rel_tol=1e-9)


def test_regression_repair_matches_numpy(spark, small_dir):
    from kerbside.plans.cleaning import clean_listings_for_imputation

    df = clean_listings_for_imputation(spark, small_dir).persist()
    out = model_jobs.regression_repair(df, "fuel_consumption_l_100km", ["power_ps"], ["brand", "model", "fuel_type", "year"])
    got = out.select("row_id", "repaired", "changed").toPandas().set_index("row_id")
    pdf = df.toPandas()
    cols = ["fuel_consumption_l_100km", "power_ps", "brand", "model", "fuel_type", "year"]
    fit_rows = pdf.dropna(subset=cols).copy()
    fit_rows["year"] = fit_rows["year"].astype(int).astype(str)
    vocab = {c: sorted(fit_rows[c].unique()) for c in ["brand", "model", "fuel_type", "year"]}
    x = design_matrix(fit_rows, ["power_ps"], vocab)
    y = fit_rows["fuel_consumption_l_100km"].to_numpy(float)
    fitted = _min_norm_predict(x, y, x)
    res = y - fitted
    s = res.std(ddof=1)
    expect = np.where(np.abs(res) > 3 * s, fitted, y)
    np.testing.assert_allclose(got.loc[fit_rows.row_id, "repaired"].to_numpy(), expect, rtol=1e-6, atol=1e-6)
    assert got["changed"].sum() == int((np.abs(res) > 3 * s).sum())


def test_pca_matches_numpy(spark, small_dir, features):
    _, _, pdf = features
    proj = feature_jobs.pca_project(spark, small_dir).toPandas().set_index("row_id")
    tr = pdf[pdf.split == "train"][list(NUMERIC_FEATURES)].to_numpy(float)
    vals, vecs = np.linalg.eigh(np.cov(tr, rowvar=False))
    order = np.argsort(-vals)
    vecs = vecs[:, order].T
    for k in range(2):
        if vecs[k, np.argmax(np.abs(vecs[k]))] < 0:
            vecs[k] = -vecs[k]
    allx = pdf[list(NUMERIC_FEATURES)].to_numpy(float)
    expect = (allx - tr.mean(axis=0)) @ vecs[:2].T
    np.testing.assert_allclose(proj.loc[pdf.row_id, ["pc1", "pc2"]].to_numpy(), expect, rtol=1e-6, atol=1e-8)
    load = feature_jobs.pca_loadings(spark, small_dir).toPandas()
    assert list(load["rank"]) == list(range(1, 7))
    assert math.isclose(load["explained1"].iloc[0], vals[order][0] / vals.sum(), rel_tol=1e-6)


def test_approx_quartiles_rank_error(spark, small_dir):
    from kerbside.plans.cleaning import clean_listings_all_fuels

    got = validation.approx_model_price_quartiles(spark, small_dir).toPandas()
    clean = clean_listings_all_fuels(spark, small_dir).toPandas().dropna(subset=["brand", "model", LABEL])
    for _, r in got.iterrows():
        v = np.sort(clean[(clean.brand == r.brand) & (clean.model == r.model)][LABEL].to_numpy())
        assert len(v) == r.n
        for q, val in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            ranks = np.nonzero(v == val)[0] + 1
            target = q * (len(v) - 1) + 1
            assert len(ranks) and np.min(np.abs(ranks - target)) <= 0.01 * len(v) + 1


def test_approx_distinct_bound(spark, mid_dir):
    got = validation.approx_distinct_models_per_brand(spark, mid_dir).toPandas().set_index("brand")
    raw = spark.read.parquet(os.path.join(mid_dir, "listings.parquet")).groupBy("brand").agg(F.count_distinct("model").alias("e")).toPandas()
    for _, r in raw.iterrows():
        a = got.loc[r.brand, "approx_models"]
        assert abs(a - r.e) <= (2 if r.e < 40 else 0.05 * r.e)


def test_boosted_contributions_add_up(spark, small_dir):
    out = model_jobs.explain_predictions(spark, small_dir, {"n_estimators": 12, "max_depth": 7}).toPandas()
    per_row = out.groupby("row_id").agg(total=("contribution", "sum"), base=("base", "first"), prediction=("prediction", "first"), n=("feature", "nunique"))
    assert len(per_row) > 200
    assert (per_row.n == len(NUMERIC_FEATURES) + len(CATEGORICAL_FEATURES)).all()
    np.testing.assert_allclose(per_row.total + per_row.base, per_row.prediction, rtol=1e-9, atol=1e-6)


def test_models_beat_the_group_mean_baseline(spark, small_dir):
    from kerbside.plans.baseline import group_mean_price

    def mae(df):
        return df.filter(F.col("actual").isNotNull()).agg(F.avg(F.abs(F.col("actual") - F.col("prediction")))).first()[0]

    base = mae(group_mean_price(spark, small_dir))
    assert mae(model_jobs.linear_price(spark, small_dir)) < base
    assert mae(model_jobs.mlp_price(spark, small_dir, max_epochs=60)) < base


def _network_rows(spark, n=900):
    rng = np.random.default_rng(3)
    x, kind = rng.normal(size=n), rng.integers(0, 6, n)
    y = 1000 + 300 * np.abs(x) + 200 * kind + rng.normal(size=n)
    return spark.createDataFrame([(i, float(a), f"k{k}", float(b)) for i, (a, k, b) in enumerate(zip(x, kind, y))], "row_id long, x double, kind string, y double")

"""Properties of the jobs without reference SQL: labelling, imputation,
recipes with outlier removal, reports and tuning tables."""

import glob

import numpy as np
from pyspark.sql import functions as F

from kerbside.config import SEGMENTS
from kerbside.plans import cleaning, feature_jobs, labelling_jobs, model_jobs


def test_every_listing_gets_the_segment_of_its_pair(spark, small_dir):
    found = labelling_jobs.label_segments(spark, small_dir).toPandas()
    assert len(found) == cleaning.clean_listings_all_fuels(spark, small_dir).count()
    assert found["segment"].isin(SEGMENTS).all()
    assert found.fillna("").groupby(["brand", "model"])["segment"].nunique().max() == 1


def test_power_segments_promote_by_power(spark, small_dir):
    out = labelling_jobs.label_power_segments(spark, small_dir).toPandas()
    assert out.power_segment.notna().all()
    small_fast = out[(out.power_segment == "Kleinwagen") & (out.power_ps > 180)]
    assert small_fast.empty


def test_context_chain_never_changes_known_values(spark, small_dir):
    audit = feature_jobs.imputation_audit(spark, small_dir).toPandas()
    assert (audit.n_changed == 0).all()
    assert (audit.null_after <= audit.null_before).all()


def test_strict_recipe_has_no_rare_models(spark, mid_dir):
    df = cleaning.clean_listings_strict(spark, mid_dir, min_count=20)
    counts = df.groupBy("model").count().agg(F.min("count")).first()[0]
    assert counts >= 20
    assert df.filter(F.col("model").isNull()).count() == 0
    assert set(r[0] for r in df.select("split").distinct().collect()) <= {"train", "test"}


def test_repair_training_consumption_within_fence(spark, small_dir):
    df = model_jobs.repair_training_consumption(spark, small_dir)
    assert df.filter(F.col("power_ps").isNull() | (F.col("power_ps") == 0)).count() == 0
    assert df.filter(F.col("fuel_consumption_l_100km").isNull()).count() == 0


def test_feature_elimination_scores_every_size(spark, small_dir):
    out = model_jobs.recursive_feature_elimination(spark, small_dir).toPandas()
    assert out.n_features.max() == len(out) and out.best.sum() == 1


def test_assembled_features_name_every_slot(spark, small_dir):
    scaled, fit = feature_jobs.assembled_features(feature_jobs._split(spark, small_dir))
    found = feature_jobs.assemble_features(spark, small_dir).toPandas()
    rows = scaled.toPandas().set_index("row_id")
    slots = found.drop_duplicates("slot").sort_values("slot")
    assert slots["feature"].tolist() == fit["names"] and slots["slot"].tolist() == list(range(len(slots)))
    assert len(found) == len(rows) * len(slots) and not found.duplicated(["row_id", "slot"]).any()
    numeric = found[found["slot"] < len(feature_jobs.NUMERIC_FEATURES)]
    for name, part in numeric.groupby("feature"):
        want = rows.loc[part["row_id"], name.removeprefix("num__")].to_numpy(float)
        assert np.allclose(part["value"].to_numpy(float), want, equal_nan=True)
    ones = found[(found["slot"] >= len(feature_jobs.NUMERIC_FEATURES)) & (found["value"] == 1)]
    known = sum(rows[c].isin(fit["vocab"][c]).sum() for c in feature_jobs.CATEGORICAL_FEATURES)
    assert len(ones) == known
    assert all(rows.at[r, c] == v for r, c, v in ((r, c, f.removeprefix(f"cat__{c}_")) for r, f in zip(ones["row_id"], ones["feature"]) for c in feature_jobs.CATEGORICAL_FEATURES if f.startswith(f"cat__{c}_")))


def test_jobs_get_the_same_rows_with_fewer_columns(spark, small_dir):
    whole = cleaning.train_test_listings(spark, small_dir)
    narrow = cleaning.train_test_listings(spark, small_dir, ["price_in_euro"])
    assert narrow.columns == ["row_id", "model", "price_in_euro", "split"]
    assert sorted(narrow.collect(), key=repr) == sorted(whole.select(narrow.columns).collect(), key=repr)

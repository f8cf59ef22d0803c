"""Hand-built edge cases of the parsing, repair, imputation, text, split,
encoding and metric operators."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import listings
from kerbside.functions.ranking import exact_percentiles
from kerbside.functions.columns import clean_text, first_token_number, german_number, registration_month, title_case
from kerbside.operators import dedupe as D
from kerbside.operators import encode as E
from kerbside.operators import filters as Fi
from kerbside.operators import impute as I
from kerbside.operators import normalise as No
from kerbside.operators import repair as R
from kerbside.operators import split as S
from kerbside.operators import text as T


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_first_token_numbers(spark):
    df = one_col(spark, ["6,5 l/100 km", "17,8 kWh/100 km", "148 g/km", "12,5 g/km", "- (g/km)", None])
    got = [r[0] for r in df.select(first_token_number("v")).collect()]
    assert got == [6.5, 17.8, 148.0, 12.5, None, None]
    checked = df.select(No.litres_unit_checked("v"), No.g_km_unit_checked("v")).collect()
    assert [r[0] for r in checked] == [6.5, None, None, None, None, None]
    assert [r[1] for r in checked] == [None, None, 148.0, None, None, None]


def test_harmonised_litres_and_range(spark):
    rows = [
        ("CNG", "3,6 kg/100 km", "x"),
        ("CNG", "5,0 l/100 km", "x"),
        ("Hydrogen", "1,0 kg/100 km", "x"),
        ("Hydrogen", "1,0 l/100 km", "x"),
        ("Diesel", "6,0 kWh/100 km", "x"),
        ("Electric", None, "420 km Reichweite"),
        ("Electric", "17,8 kWh/100 km", "0 g/km"),
        ("Hybrid", "1,1 l/100 km", "50 km Reichweite"),
    ]
    df = spark.createDataFrame(rows, "fuel_type string, fuel_consumption_l_100km string, fuel_consumption_g_km string")
    got = df.select(No.harmonised_litres().alias("l"), No.electric_range().alias("r")).collect()
    assert [r["l"] for r in got] == [20.0, 5.0, 3.88, None, None, 0.0, 0.0, 1.1]
    assert [r["r"] for r in got] == [0.0, 0.0, 0.0, 0.0, 0.0, 420.0, None, 0.0]


def test_german_number_and_month(spark):
    df = one_col(spark, ["1.234,5 g/km", "03/2019", "3/2019", "13/2019", "00/2019", "k. A."])
    got = df.select(german_number("v").alias("g"), registration_month("v").alias("m")).collect()
    assert got[0]["g"] == 1234.5
    assert [r["m"] for r in got[1:]] == [3, 3, None, None, None]


def test_keys_placeholders_and_display(spark):
    df = listings(
        spark,
        [
            {"brand": "alfa-romeo", "model": "Alfa Romeo"},
            {"brand": "audi", "model": "Audi A4"},
            {"brand": "audi", "model": "Audi"},
            {"brand": "mont-caron", "model": None},
        ],
    )
    keys = No.brand_model_keys(df).orderBy("row_id").collect()
    assert [k["brand_key"] for k in keys] == ["alfaromeo", "audi", "audi", "montcaron"]
    assert [k["model_short"] for k in keys] == ["alfaromeo", "a4", "audi", ""]
    assert [k["is_placeholder"] for k in keys] == [True, False, True, False]
    assert keys[3]["brand_display"] == "Mont-Caron"
    kept = R.drop_placeholder(df).select("row_id").collect()
    assert sorted(r[0] for r in kept) == [2, 4]


def test_title_case_matches_python(spark):
    words = ["mont-caron", "ČERNY auto", "a4b", "they're", "", "x"]
    got = [r[0] for r in one_col(spark, words).select(title_case("v")).collect()]
    assert got == [w.title() for w in words]


def test_price_bands_right_closed(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 20000.0), (3, 20001.0), (4, None), (5, 150000.0)], "row_id long, price_in_euro double")
    got = {r["row_id"]: (r["band"], r["band_index"]) for r in No.price_bands(df).collect()}
    assert got == {1: (None, None), 2: ("<20k", 0), 3: ("20k-40k", 1), 4: (None, None), 5: (">100k", 4)}


def test_first_seen_keeps_first_values_in_file_order(spark):
    df = listings(spark, [{"year": "2019"}, {"year": "x"}, {"year": "2020"}, {"year": "2019"}, {"year": None}])
    kept = Fi.filter_first_seen(df, "year", n=2).select("row_id").collect()
    assert sorted(r[0] for r in kept) == [1, 2, 4]
    with_null = Fi.filter_first_seen(df, "year", n=4).select("row_id").collect()
    assert sorted(r[0] for r in with_null) == [1, 2, 3, 4, 5]


def test_dedupe_keys(spark):
    df = listings(spark, [{"price_in_euro": "100"}, {"price_in_euro": "200"}, {"price_in_euro": "100"}, {"color": None}, {"color": None}])
    full = D.dedupe(df).select("row_id").collect()
    assert sorted(r[0] for r in full) == [1, 2, 4]
    from kerbside.config import BUSINESS_COLUMNS_WITHOUT_PRICE

    no_price = D.dedupe(df, BUSINESS_COLUMNS_WITHOUT_PRICE).select("row_id", "price_in_euro").collect()
    assert sorted((r[0], r[1]) for r in no_price) == [(1, "100"), (4, "20000")]
    rep = {r["row_id"]: (r["first_row_id"], r["occurrence"], r["group_size"]) for r in D.duplicate_report(df).collect()}
    assert rep == {3: (1, 2, 2), 5: (4, 2, 2)}
    twice = D.dedupe(D.dedupe(df)).select("row_id").collect()
    assert sorted(r[0] for r in twice) == [1, 2, 4]


def test_recover_placeholder(spark):
    base = {"brand": "alto", "transmission_type": "Manual", "fuel_type": "Diesel"}
    rows = [
        {**base, "model": "Alto One", "power_ps": 100.0, "fuel_consumption_g_km": 120.0},
        {**base, "model": "Alto", "power_ps": 100.0, "fuel_consumption_g_km": 120.0},
        {**base, "model": "Alto Two", "power_ps": 150.0, "fuel_consumption_g_km": 140.0},
        {**base, "model": "Alto Three", "power_ps": 150.0, "fuel_consumption_g_km": 140.0},
        {**base, "model": "Alto", "power_ps": 150.0, "fuel_consumption_g_km": 140.0},
        {**base, "model": "Alto", "power_ps": None, "fuel_consumption_g_km": 140.0},
    ]
    df = spark.createDataFrame(
        [(i, r["brand"], r["model"], r["power_ps"], r["fuel_consumption_g_km"], r["transmission_type"], r["fuel_type"]) for i, r in enumerate(rows, 1)],
        "row_id long, brand string, model string, power_ps double, fuel_consumption_g_km double, transmission_type string, fuel_type string",
    )
    out = {r["row_id"]: (r["model"], r["recovered"]) for r in R.recover_placeholder(df).collect()}
    assert out == {1: ("Alto One", False), 2: ("Alto One", True), 3: ("Alto Two", False), 4: ("Alto Three", False)}


def test_group_iqr_flags(spark):
    rows = [(i, "a", "m", float(v), 1.0) for i, v in enumerate([1, 2, 3, 10], 1)] + [(5, "b", "m", 99.0, 1.0), (6, None, "m", 1e9, 1.0)]
    df = spark.createDataFrame(rows, "row_id long, brand string, model string, price_in_euro double, mileage_in_km double")
    flags = {r["row_id"]: r["price_outlier"] for r in R.group_iqr_flags(df).collect()}
    assert flags == {1: False, 2: False, 3: False, 4: True, 5: False, 6: False}


def test_backfill_from_proxy(spark):
    df = spark.createDataFrame([(None, 116.0), (0.0, 0.0), (6.0, 116.0)], "fuel_consumption_l_100km double, fuel_consumption_g_km double")
    got = [r[0] for r in R.backfill_from_proxy(df).collect()]
    assert math.isclose(got[0], 116 * 0.043103448275862) and got[1] is None and got[2] == 6.0


def test_context_imputation_levels(spark):
    cols = "row_id long, split string, brand string, model string, year int, power_ps double, fuel_type string, transmission_type string, fuel_consumption_l_100km double"
    train = [
        (1, "train", "a", "m", 2018, 100.0, "Diesel", "Manual", 5.0),
        (2, "train", "a", "m", 2018, 100.0, "Diesel", "Manual", 5.0),
        (3, "train", "a", "m", 2019, 100.0, "Diesel", "Manual", 6.0),
        (4, "train", "a", "m", 2019, 100.0, "Diesel", "Manual", 7.0),
    ]
    test = [
        (10, "test", "a", "m", 2018, 100.0, "Diesel", "Manual", None),
        (11, "test", "a", "m", 2019, 100.0, "Diesel", "Manual", None),
        (12, "test", "a", "m", 2019, 150.0, "Diesel", "Manual", None),
        (13, "test", "a", "other", 2019, 100.0, "Diesel", "Manual", None),
        (14, "test", "a", "m", 2019, 100.0, "Diesel", "Manual", 9.0),
    ]
    df = spark.createDataFrame(train + test, cols)
    filled, _ = I.fit_transform_chain(df, ["fuel_consumption_l_100km"])
    got = {r["row_id"]: r["fuel_consumption_l_100km"] for r in filled.collect()}
    assert got[10] == 5.0 and got[11] == 5.75 and got[12] == 5.75 and got[13] is None and got[14] == 9.0


def test_cent_mean_rounds_ties_to_even(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.05), ("b", 1.0), ("b", 1.07)], "k string, v double")
    cents, n = I.cent_mean("v")
    got = {r["k"]: r["m"] for r in df.groupBy("k").agg(I.rounded_cent_mean(cents, n).alias("m")).collect()}
    assert got == {"a": 1.02, "b": 1.04}


def test_simple_impute_values(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "b"), (10.0, "a"), (None, None)], "x double, s string")
    vals = I.simple_impute_values(df, ["x"], ["s"])
    assert vals == {"x": 2.5, "s": "a"}


def test_clean_text_and_terms(spark):
    df = spark.createDataFrame([(1, "2.0 TDI Navi/LED TÜV!"), (2, ""), (3, None)], "row_id long, offer_description string")
    got = {r["row_id"]: r["clean_text"] for r in T.clean_descriptions(df).collect()}
    assert got == {1: " tdi naviled tüv", 2: ""}
    stops = spark.createDataFrame([("tdi",)], "word string")
    terms = {r["term"]: r["occurrences"] for r in T.term_counts(T.clean_descriptions(df), stops).collect()}
    assert terms == {"naviled": 1, "tüv": 1}


def test_keyword_flags_substrings_and_case(spark):
    df = spark.createDataFrame([(1, "KLIMA und Alufelgen"), (2, None), (3, "")], "row_id long, offer_description string")
    kw = spark.createDataFrame(
        [("klima", 1, "climate"), ("lim", 2, "other"), ("ALU", None, "wheels"), ("x", None, None)], "keyword string, occurrences long, category string"
    )
    got = {(r["row_id"], r["category"]): r["present"] for r in T.keyword_flags(df, kw).collect()}
    assert got[(1, "climate")] and got[(1, "other")] and got[(1, "wheels")]
    assert not any(got[(i, c)] for i in (2, 3) for c in ("climate", "other", "wheels"))


def test_stratified_split_quotas(spark):
    rows = [(i, "m10") for i in range(10)] + [(100 + i, "m5") for i in range(5)] + [(200, "m1"), (300, None), (301, None)]
    df = spark.createDataFrame(rows, "row_id long, model string")
    out = S.stratified_split(df, ["model"]).groupBy("model").agg(F.count_if(F.col("split") == "test").alias("t")).collect()
    assert {r["model"]: r["t"] for r in out} == {"m10": 2, "m5": 1, "m1": 0, None: 1}


def test_split_is_partition_independent(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "row_id").withColumn("model", (F.col("row_id") % 7).cast("string"))
    a = {r[0]: r[1] for r in S.stratified_split(df, ["model"]).select("row_id", "split").collect()}
    b = {r[0]: r[1] for r in S.stratified_split(df.repartition(13), ["model"]).select("row_id", "split").collect()}
    assert a == b and len(a) == 2000
    folds = S.assign_folds(df, 5).groupBy("fold").count().collect()
    assert sorted(r["count"] for r in folds) == [400] * 5


def test_one_hot_and_ordinal(spark):
    train = spark.createDataFrame([("b",), ("a",)], "c string")
    assert E.vocabularies(train, ["c"]) == {"c": ["a", "b"]}
    vocab = E.vocabulary(train, ["c"])
    assert sorted(map(tuple, vocab.collect())) == [("c", "a", 0), ("c", "b", 1)]
    q = spark.createDataFrame([(1, "a"), (2, "b"), (3, "z"), (4, None)], "row_id long, c string")
    onehot = {(r["row_id"], r["category"]): r["indicator"] for r in E.one_hot_long(q, ["c"], vocab).collect()}
    assert [onehot[(i, "a")] for i in (1, 2, 3, 4)] == [1, 0, 0, 0]
    assert [onehot[(i, "b")] for i in (1, 2, 3, 4)] == [0, 1, 0, 0]
    codes = [r["code"] for r in E.ordinal_long(q, ["c"], vocab).orderBy("row_id").collect()]
    assert codes == [0, 1, -1, -1]
    assert [r[0] for r in q.orderBy("row_id").select(E.ordinal_code("c", ["a", "b"])).collect()] == codes


def test_category_embedding_single_row(spark):
    train = spark.createDataFrame([("x", 20000.0)], "brand string, price_in_euro double")
    r = E.category_embedding(train, ["brand"], "price_in_euro").collect()[0]
    assert math.isclose(r["c0"], 0.2) and math.isclose(r["c1"], math.log(2) / 10) and math.isclose(r["c2"], 0.00002)
    again = E.category_embedding(train, ["brand"], "price_in_euro").collect()[0]
    assert list(r["noise"]) == list(again["noise"]) and len(r["noise"]) == 5


def test_global_fence(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 10, 30]] + [(None,)], "c double")
    kept = sorted(r[0] for r in R.global_fence(df, "c", 0.25, 0.75, 1.5, upper=22.0).collect())
    assert kept == [1.0, 2.0, 3.0, 10.0]


def test_exact_percentiles_of_tied_and_spread_values(spark):
    rng = np.random.default_rng(5)
    groups = {"a": [0.0] * 70 + rng.normal(0, 9, 31).tolist(), "b": [4.5], None: [-1.0, 2.0, 2.0, 10.0]}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in [*vs, None]], "g string, v double")
    got = {r["g"]: r for r in exact_percentiles(df, "g", "v", {"low": 0.05, "mid": 0.5, "high": 0.99}, F.floor("v")).collect()}
    assert set(got) == set(groups)
    for g, vs in groups.items():
        assert np.allclose([got[g]["low"], got[g]["mid"], got[g]["high"]], np.quantile(vs, [0.05, 0.5, 0.99]))


def test_an_offer_with_very_many_captures_is_followed_across_days(spark):
    """A third of all captures show one offer, whose price changes at every
    other capture; days border on each other in the middle of a price."""
    from kerbside.functions.ranking import with_previous

    rows = [("hot", i, float(i // 2 % 3)) for i in range(500)] + [(f"o{i % 300}", i, 1.0) for i in range(1000)] + [(None, 7, 1.0), (None, 9, 2.0)]
    df = spark.createDataFrame(rows, "offer string, at int, price double").repartition(5)
    found = with_previous(df, ["offer"], ["at"], ["at", "price"], F.floor(F.col("at") / 7)).collect()
    assert len(found) == len(rows)
    per_offer = {}
    for offer, at, price in sorted(rows, key=lambda r: r[1]):
        per_offer.setdefault(offer, []).append((at, price))
    for r in found:
        own = per_offer[r["offer"]]
        place = own.index((r["at"], r["price"]))
        assert (r["previous_at"], r["previous_price"]) == (own[place - 1] if place else (None, None))


def test_any_number_of_keywords(spark, monkeypatch):
    """50,000 keywords, in one pass and in several, some of them part of others."""
    words = [(f"k{i}x", f"c{i % 3}") for i in range(50_000)] + [("K7", "c1"), ("aa", "c2"), (None, "c3"), ("aa", None), ("", "c4")]
    keywords = spark.createDataFrame(words, "keyword string, category string")
    texts = ["say k49999X!", "xk7", "aAa", "none", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "row_id long, offer_description string")
    want = {(i, c): bool(t) and any(w is not None and w.lower() in t.lower() for w, own in words if own == c) for i, t in enumerate(texts) for c in ("c0", "c1", "c2", "c3", "c4")}
    for size in (100_000, 9_000):
        monkeypatch.setattr(T, "KEYWORDS_PER_PASS", size)
        assert {(r["row_id"], r["category"]): r["present"] for r in T.keyword_flags(rows, keywords).collect()} == want


def test_one_hot_rows_store_in_little_space(spark, tmp_path):
    rows = spark.range(3000).select(F.col("id").alias("row_id"), F.format_string("kind%04d", F.pmod("id", F.lit(1501))).alias("c"))
    table = E.one_hot_long(rows.repartition(1), ["c"], E.vocabulary(rows, ["c"]))
    table.write.parquet(str(tmp_path / "table"))
    assert spark.read.parquet(str(tmp_path / "table")).where("indicator = 1").count() == 3000
    size = sum(f.stat().st_size for f in (tmp_path / "table").glob("*.parquet"))
    assert size < 0.3 * 3000 * 1501


def test_assembled_features_store_in_little_space(spark, mid_dir, tmp_path):
    from kerbside.plans.feature_jobs import assemble_features

    assemble_features(spark, mid_dir).write.parquet(str(tmp_path / "table"))
    size = sum(f.stat().st_size for f in (tmp_path / "table").glob("*.parquet"))
    assert size < 0.4 * spark.read.parquet(str(tmp_path / "table")).count()

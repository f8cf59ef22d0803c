"""Imputation and encoding jobs over the train/test split of cleaned
listings. Statistics always come from training rows only; test rows are
transformed with them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.config import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES
from kerbside.functions import sqltext as q
from kerbside.operators import encode as E
from kerbside.operators import impute as I
from kerbside.operators.split import assign_folds
from kerbside.plans.cleaning import (
    CLEAN_COLUMNS,
    CLEAN_LISTINGS_COMPLETE_CASES_SQL,
    clean_listings_complete_cases,
    train_test_listings,
)
from kerbside.session import checkpoint
from kerbside.sources.published import publish

CHAIN_TARGETS = ("fuel_consumption_l_100km", "power_ps", "electric_range")


def _split(spark: SparkSession, data_dir: str, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    return train_test_listings(spark, data_dir, columns).persist()


def _train(split: DataFrame) -> DataFrame:
    return split.filter(F.col("split") == "train")


# ---- context imputation ---------------------------------------------------------


def context_imputation_maps(spark: SparkSession, data_dir: str, target: str = "fuel_consumption_l_100km") -> DataFrame:
    """The three lookup levels of consumption learned from training rows."""
    return I.context_maps(_train(_split(spark, data_dir)), target)


def _cents(_prefix: str, t: str) -> str:
    sc = f"sum(round_even({t} * 100, 0)::BIGINT)"
    n = f"count({t})"
    qq = f"floor({sc} / {n})::BIGINT"
    r = f"({sc} - {qq} * {n})"
    return f"(({qq} + CASE WHEN 2 * {r} > {n} THEN 1 WHEN 2 * {r} = {n} AND {qq} % 2 <> 0 THEN 1 ELSE 0 END) / 100.0)::DOUBLE"


def _maps_sql(source: str, t: str) -> str:
    l1 = ["brand", "model", "year", "power_ps", "fuel_type", "transmission_type"]
    l2 = ["brand", "model", "power_ps", "fuel_type", "transmission_type"]
    l3 = ["model", "fuel_type"]

    def nn(keys):
        return " AND ".join(f"{k} IS NOT NULL" for k in keys)

    def sel(keys):
        return ", ".join(
            k if k in keys else f"NULL::{'INTEGER' if k == 'year' else 'DOUBLE' if k == 'power_ps' else 'VARCHAR'} AS {k}" for k in l1
        )

    return f"""SELECT 1 AS level, {sel(l1)}, min({t}) AS value FROM {source} WHERE {t} IS NOT NULL AND {nn(l1)}
  GROUP BY {', '.join(l1)} HAVING min({t}) = max({t})
UNION ALL SELECT 2 AS level, {sel(l2)}, {_cents('t_', t)} AS value FROM {source} WHERE {t} IS NOT NULL AND {nn(l2)}
  GROUP BY {', '.join(l2)}
UNION ALL SELECT 3 AS level, {sel(l3)}, {_cents('t_', t)} AS value FROM {source} WHERE {t} IS NOT NULL AND {nn(l3)}
  GROUP BY {', '.join(l3)}"""


CONTEXT_IMPUTATION_MAPS_SQL = q.with_clean(
    ", tr AS (SELECT * FROM split WHERE split = 'train')\n" + _maps_sql("tr", "fuel_consumption_l_100km"), split=True
)


def _fill_sql(prev: str, maps: str, t: str) -> str:
    return f"""SELECT p.* REPLACE (coalesce(p.{t},
    (SELECT value FROM {maps} m WHERE m.level = 1 AND m.brand = p.brand AND m.model = p.model AND m.year = p.year AND m.power_ps = p.power_ps
       AND m.fuel_type = p.fuel_type AND m.transmission_type = p.transmission_type),
    (SELECT value FROM {maps} m WHERE m.level = 2 AND m.brand = p.brand AND m.model = p.model AND m.power_ps = p.power_ps
       AND m.fuel_type = p.fuel_type AND m.transmission_type = p.transmission_type),
    (SELECT value FROM {maps} m WHERE m.level = 3 AND m.model = p.model AND m.fuel_type = p.fuel_type)) AS {t})
  FROM {prev} p"""


def _chain_ctes() -> str:
    parts = []
    prev = "split"
    for i, t in enumerate(CHAIN_TARGETS):
        parts.append(f"m{i} AS ({_maps_sql(f'(SELECT * FROM {prev} WHERE split = ' + chr(39) + 'train' + chr(39) + ')', t)})")
        parts.append(f"f{i} AS ({_fill_sql(prev, f'm{i}', t)})")
        prev = f"f{i}"
    return ", " + ",\n".join(parts) + "\n"


def context_impute_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumption, then power, then electric range filled from training-set
    context lookups. The nine lookups, three levels for each target, are
    published as ``context_lookup_<target>``."""
    filled, chain = I.fit_transform_chain(_split(spark, data_dir), CHAIN_TARGETS)
    for model in chain.models:
        publish(model.maps, f"context_lookup_{model.target}")
    return filled.select("row_id", "split", *CHAIN_TARGETS)


CONTEXT_IMPUTE_CHAIN_SQL = q.with_clean(
    _chain_ctes() + "SELECT row_id, split, fuel_consumption_l_100km, power_ps, electric_range FROM f2", split=True
)


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per split and column before and after context imputation."""
    before = _split(spark, data_dir)
    after, _ = I.fit_transform_chain(before, CHAIN_TARGETS)
    b = before.select("row_id", "split", *[F.col(c).alias(f"b_{c}") for c in CHAIN_TARGETS])
    a = after.select("row_id", *[F.col(c).alias(f"a_{c}") for c in CHAIN_TARGETS])
    j = b.join(a, "row_id")
    structs = []
    for c in CHAIN_TARGETS:
        bc, ac = F.col(f"b_{c}"), F.col(f"a_{c}")
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                bc.isNull().alias("nb"),
                ac.isNull().alias("na"),
                (bc.isNull() & ac.isNotNull()).alias("nf"),
                (bc.isNotNull() & ~bc.eqNullSafe(ac)).alias("nc"),
            )
        )
    long = j.select("split", F.inline(F.array(*structs)))
    return long.groupBy("split", "column_name").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_if("nb").cast("long").alias("null_before"),
        F.count_if("na").cast("long").alias("null_after"),
        F.count_if("nf").cast("long").alias("n_filled"),
        F.count_if("nc").cast("long").alias("n_changed"),
    )


IMPUTATION_AUDIT_SQL = q.with_clean(
    _chain_ctes()
    + ", j AS (SELECT s.split, "
    + ", ".join(f"s.{c} AS b_{c}, f.{c} AS a_{c}" for c in CHAIN_TARGETS)
    + " FROM split s JOIN f2 f ON s.row_id = f.row_id)\n"
    + " UNION ALL ".join(
        f"SELECT split, '{c}' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE b_{c} IS NULL)::BIGINT AS null_before, "
        f"count(*) FILTER (WHERE a_{c} IS NULL)::BIGINT AS null_after, count(*) FILTER (WHERE b_{c} IS NULL AND a_{c} IS NOT NULL)::BIGINT AS n_filled, "
        f"count(*) FILTER (WHERE b_{c} IS NOT NULL AND b_{c} IS DISTINCT FROM a_{c})::BIGINT AS n_changed FROM j GROUP BY split"
        for c in CHAIN_TARGETS
    ),
    split=True,
)


def hierarchical_mean_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumption below 1 replaced by the mean of valid values at the finest
    matching level."""
    df = clean_listings_complete_cases(spark, data_dir).persist()
    out = I.hierarchical_mean_fill(df)
    return out.select("row_id", "fuel_consumption_l_100km", "filled", "level")


HIERARCHICAL_MEAN_FILL_SQL = f"""
WITH cc AS ({CLEAN_LISTINGS_COMPLETE_CASES_SQL}),
v AS (SELECT * FROM cc WHERE fuel_consumption_l_100km >= 1),
my AS (SELECT model, year, avg(fuel_consumption_l_100km) AS m FROM v WHERE model IS NOT NULL AND year IS NOT NULL GROUP BY ALL),
mo AS (SELECT model, avg(fuel_consumption_l_100km) AS m FROM v WHERE model IS NOT NULL GROUP BY ALL),
bf AS (SELECT brand, fuel_type, avg(fuel_consumption_l_100km) AS m FROM v WHERE brand IS NOT NULL AND fuel_type IS NOT NULL GROUP BY ALL),
al AS (SELECT avg(fuel_consumption_l_100km) AS m FROM v)
SELECT c.row_id, c.fuel_consumption_l_100km,
  CASE WHEN c.fuel_consumption_l_100km < 1 THEN coalesce(my.m, mo.m, bf.m, (SELECT m FROM al)) ELSE c.fuel_consumption_l_100km END AS filled,
  CASE WHEN NOT coalesce(c.fuel_consumption_l_100km < 1, false) THEN 'kept' WHEN my.m IS NOT NULL THEN 'model_year'
       WHEN mo.m IS NOT NULL THEN 'model' WHEN bf.m IS NOT NULL THEN 'brand_fuel' ELSE 'all' END AS level
FROM cc c LEFT JOIN my ON c.model = my.model AND c.year = my.year LEFT JOIN mo ON c.model = mo.model
  LEFT JOIN bf ON c.brand = bf.brand AND c.fuel_type = bf.fuel_type
"""


# ---- simple imputation and scaling ------------------------------------------------


def simple_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls filled with training medians (numbers) and modes (text)."""
    split = _split(spark, data_dir)
    values = I.simple_impute_values(_train(split), NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    out = I.simple_impute(split, values, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    return out.select("row_id", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES)


def _impute_sql_expr() -> str:
    num = ", ".join(
        f"coalesce(s.{c}::DOUBLE, (SELECT quantile_cont({c}::DOUBLE, 0.5) FROM split WHERE split = 'train')) AS {c}" for c in NUMERIC_FEATURES
    )
    cat = ", ".join(
        f"coalesce(s.{c}, (SELECT {c} FROM split WHERE split = 'train' AND {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)) AS {c}"
        for c in CATEGORICAL_FEATURES
    )
    return f"SELECT s.row_id, s.split, s.price_in_euro, {num}, {cat} FROM split s"


SIMPLE_IMPUTE_SQL = q.with_clean(
    f", imp AS ({_impute_sql_expr()})\nSELECT row_id, {', '.join(NUMERIC_FEATURES)}, {', '.join(CATEGORICAL_FEATURES)} FROM imp", split=True
)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features standardised with training mean and population deviation."""
    split = _split(spark, data_dir)
    stats = E.standard_stats(_train(split), NUMERIC_FEATURES)
    return E.standard_scale(split, stats).select("row_id", *NUMERIC_FEATURES)


STANDARD_SCALE_SQL = q.with_clean(
    ", st AS (SELECT "
    + ", ".join(f"avg({c}::DOUBLE) AS m_{c}, CASE WHEN coalesce(stddev_pop({c}::DOUBLE), 0) = 0 THEN 1 ELSE stddev_pop({c}::DOUBLE) END AS s_{c}" for c in NUMERIC_FEATURES)
    + " FROM split WHERE split = 'train')\nSELECT row_id, "
    + ", ".join(f"({c} - m_{c}) / s_{c} AS {c}" for c in NUMERIC_FEATURES)
    + " FROM split, st",
    split=True,
)


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features scaled by training median and interquartile range."""
    split = _split(spark, data_dir)
    stats = E.robust_stats(_train(split), NUMERIC_FEATURES)
    return E.standard_scale(split, stats).select("row_id", *NUMERIC_FEATURES)


ROBUST_SCALE_SQL = q.with_clean(
    ", st AS (SELECT "
    + ", ".join(
        f"quantile_cont({c}::DOUBLE, 0.5) AS m_{c}, CASE WHEN coalesce(quantile_cont({c}::DOUBLE, 0.75) - quantile_cont({c}::DOUBLE, 0.25), 0) = 0 "
        f"THEN 1 ELSE quantile_cont({c}::DOUBLE, 0.75) - quantile_cont({c}::DOUBLE, 0.25) END AS s_{c}"
        for c in NUMERIC_FEATURES
    )
    + " FROM split WHERE split = 'train')\nSELECT row_id, "
    + ", ".join(f"({c} - m_{c}) / s_{c} AS {c}" for c in NUMERIC_FEATURES)
    + " FROM split, st",
    split=True,
)


# ---- categorical encoders -----------------------------------------------------------


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One indicator per training category of each categorical column."""
    split = _split(spark, data_dir)
    return E.one_hot_long(split, CATEGORICAL_FEATURES, E.vocabulary(_train(split), CATEGORICAL_FEATURES))


def _vocab_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS category, (row_number() OVER (ORDER BY {c}) - 1)::INTEGER AS slot FROM "
        f"(SELECT DISTINCT {c} FROM split WHERE split = 'train' AND {c} IS NOT NULL)"
        for c in CATEGORICAL_FEATURES
    )


ONE_HOT_ENCODE_SQL = q.with_clean(
    f", vocab AS ({_vocab_sql()})\n"
    + "SELECT s.row_id, v.column_name, v.category, v.slot, (CASE "
    + " ".join(f"WHEN v.column_name = '{c}' THEN coalesce(s.{c} = v.category, false)" for c in CATEGORICAL_FEATURES)
    + " END)::INTEGER AS indicator FROM split s CROSS JOIN vocab v",
    split=True,
)


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based index in sorted training order per categorical column."""
    split = _split(spark, data_dir)
    return E.ordinal_long(split, CATEGORICAL_FEATURES, E.vocabulary(_train(split), CATEGORICAL_FEATURES))


ORDINAL_ENCODE_SQL = q.with_clean(
    f", vocab AS ({_vocab_sql()})\n"
    + " UNION ALL ".join(
        f"SELECT s.row_id, '{c}' AS column_name, coalesce(v.slot, -1)::INTEGER AS code FROM split s "
        f"LEFT JOIN vocab v ON v.column_name = '{c}' AND v.category = s.{c}"
        for c in CATEGORICAL_FEATURES
    ),
    split=True,
)


def target_encode_sigmoid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model encoded by a sigmoid-weighted blend of its mean price and the
    overall mean."""
    split = _split(spark, data_dir)
    enc, prior = E.sigmoid_target_encoding(_train(split), "model", LABEL)
    j = split.select("row_id", "model").join(enc, "model", "left")
    return j.select("row_id", "model", F.coalesce(F.col("__enc"), F.lit(prior)).alias("model_encoded"))


TARGET_ENCODE_SIGMOID_SQL = q.with_clean(
    """, tr AS (SELECT * FROM split WHERE split = 'train' AND price_in_euro IS NOT NULL),
pr AS (SELECT avg(price_in_euro) AS prior FROM tr),
st AS (SELECT model, count(*) AS n, avg(price_in_euro) AS m FROM tr WHERE model IS NOT NULL GROUP BY model),
en AS (SELECT model, prior * (1 - 1 / (1 + exp(-(n - 20) / 10.0))) + m * (1 / (1 + exp(-(n - 20) / 10.0))) AS e FROM st, pr)
SELECT s.row_id, s.model, coalesce(en.e, (SELECT prior FROM pr)) AS model_encoded FROM split s LEFT JOIN en ON s.model = en.model""",
    split=True,
)


def target_encode_crossfit(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Model encoded by a shrunk mean price: training rows out of fold, test
    rows from all training rows. Per-(model, fold) sums are the only state;
    out-of-fold statistics are totals minus the fold's own sums."""
    split = _split(spark, data_dir)
    folds = assign_folds(_train(split).select("row_id"), k)
    rows = split.join(folds, "row_id", "left")
    priced = rows.filter((F.col("split") == "train") & F.col(LABEL).isNotNull())
    y = F.col(LABEL).cast("double")
    fm = priced.filter(F.col("model").isNotNull()).groupBy("model", "fold").agg(
        F.count(F.lit(1)).alias("f_n"), F.sum(y).alias("f_s"), F.sum(y * y).alias("f_ss")
    )
    mt = fm.groupBy("model").agg(F.sum("f_n").alias("m_n"), F.sum("f_s").alias("m_s"), F.sum("f_ss").alias("m_ss"))
    ft = {r["fold"]: (r["n"], r["s"], r["ss"]) for r in priced.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("s"), F.sum(y * y).alias("ss")).collect()}
    TN = sum(v[0] for v in ft.values())
    TS = sum(v[1] for v in ft.values())
    TSS = sum(v[2] for v in ft.values())

    def fold_total(i):
        expr = F.lit(None).cast("double")
        for f, v in ft.items():
            expr = F.when(F.col("fold") == f, F.lit(float(v[i]))).otherwise(expr)
        return expr

    j = rows.join(fm, ["model", "fold"], "left").join(mt, "model", "left")
    is_train = F.col("split") == "train"
    z = F.lit(0.0)
    n = F.when(is_train, F.coalesce(F.col("m_n"), z) - F.coalesce(F.col("f_n"), z)).otherwise(F.coalesce(F.col("m_n"), z))
    s = F.when(is_train, F.coalesce(F.col("m_s"), z) - F.coalesce(F.col("f_s"), z)).otherwise(F.coalesce(F.col("m_s"), z))
    ss = F.when(is_train, F.coalesce(F.col("m_ss"), z) - F.coalesce(F.col("f_ss"), z)).otherwise(F.coalesce(F.col("m_ss"), z))
    tn = F.when(is_train, F.lit(float(TN)) - F.coalesce(fold_total(0), z)).otherwise(F.lit(float(TN)))
    ts = F.when(is_train, F.lit(float(TS)) - F.coalesce(fold_total(1), z)).otherwise(F.lit(float(TS)))
    tss = F.when(is_train, F.lit(float(TSS)) - F.coalesce(fold_total(2), z)).otherwise(F.lit(float(TSS)))
    return j.select("row_id", "model", E.shrunk_mean(n, s, ss, tn, ts, tss).alias("model_encoded"))


def _crossfit_sql() -> str:
    from kerbside.plans.profiling import folds_sql

    return q.with_clean(
        ", tr AS (SELECT row_id FROM split WHERE split = 'train'),\nfo AS ("
        + folds_sql("tr", 5)
        + """),
r AS (SELECT s.*, fo.fold FROM split s LEFT JOIN fo ON s.row_id = fo.row_id),
p AS (SELECT * FROM r WHERE split = 'train' AND price_in_euro IS NOT NULL),
enc AS (
  SELECT r.row_id, r.model,
    CASE WHEN r.split = 'train' THEN (SELECT avg(price_in_euro) FROM p WHERE p.fold <> r.fold) ELSE (SELECT avg(price_in_euro) FROM p) END AS m,
    CASE WHEN r.split = 'train' THEN (SELECT var_pop(price_in_euro) FROM p WHERE p.fold <> r.fold) ELSE (SELECT var_pop(price_in_euro) FROM p) END AS v,
    CASE WHEN r.split = 'train' THEN (SELECT count(*) FROM p WHERE p.fold <> r.fold AND p.model = r.model) ELSE (SELECT count(*) FROM p WHERE p.model = r.model) END AS nc,
    CASE WHEN r.split = 'train' THEN (SELECT avg(price_in_euro) FROM p WHERE p.fold <> r.fold AND p.model = r.model) ELSE (SELECT avg(price_in_euro) FROM p WHERE p.model = r.model) END AS mc,
    CASE WHEN r.split = 'train' THEN (SELECT var_pop(price_in_euro) FROM p WHERE p.fold <> r.fold AND p.model = r.model) ELSE (SELECT var_pop(price_in_euro) FROM p WHERE p.model = r.model) END AS vc
  FROM r)
SELECT row_id, model, CASE WHEN nc = 0 THEN m ELSE
  (CASE WHEN nc * v + vc = 0 THEN 1 ELSE nc * v / (nc * v + vc) END) * mc + (1 - (CASE WHEN nc * v + vc = 0 THEN 1 ELSE nc * v / (nc * v + vc) END)) * m END AS model_encoded
FROM enc""",
        split=True,
    )


TARGET_ENCODE_CROSSFIT_SQL = _crossfit_sql()


def category_embedding(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Target-guided embeddings of every training category value."""
    split = _split(spark, data_dir)
    return E.category_embedding(_train(split), ("brand", "model", "fuel_type", "transmission_type", "color"), LABEL, seed=seed)


# ---- assembled features and principal components ----------------------------------


def filled_and_scaled(split: DataFrame, categorical: Sequence[str] = CATEGORICAL_FEATURES) -> tuple[DataFrame, dict]:
    """Rows with imputed features and scaled numeric ones, with the values used."""
    values = I.simple_impute_values(_train(split), NUMERIC_FEATURES, categorical)
    filled = I.simple_impute(split, values, NUMERIC_FEATURES, categorical)
    stats = E.standard_stats(_train(filled), NUMERIC_FEATURES)
    return E.standard_scale(filled, stats), {"impute": values, "scale": stats}


def assembled_features(split: DataFrame) -> tuple[DataFrame, dict]:
    """``filled_and_scaled`` rows for models whose weights lie on the driver,
    with the fitted vocabulary and the feature names as well."""
    scaled, fit = filled_and_scaled(split)
    vocab = E.vocabularies(_train(scaled), CATEGORICAL_FEATURES)
    names = [f"num__{c}" for c in NUMERIC_FEATURES] + [f"cat__{c}_{v}" for c in CATEGORICAL_FEATURES for v in vocab[c]]
    return scaled, {**fit, "vocab": vocab, "names": names}


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long feature table: one row per (listing, feature) with slot and value.
    Numeric features come first, then the categories of each column in turn."""
    scaled = checkpoint(filled_and_scaled(_split(spark, data_dir))[0])
    vocab = E.vocabulary(_train(scaled), CATEGORICAL_FEATURES)
    sizes = {r["column_name"]: r["count"] for r in vocab.groupBy("column_name").count().collect()}
    first, before = F.lit(None).cast("int"), len(NUMERIC_FEATURES)
    for c in CATEGORICAL_FEATURES:
        first = F.when(F.col("column_name") == c, F.lit(before)).otherwise(first)
        before += sizes.get(c, 0)
    numbers = [F.struct(F.lit(f"num__{c}").alias("feature"), F.lit(i).alias("slot"), F.col(c).alias("value")) for i, c in enumerate(NUMERIC_FEATURES)]
    categories = E.one_hot_long(scaled, CATEGORICAL_FEATURES, vocab).select(
        "row_id",
        F.concat(F.lit("cat__"), "column_name", F.lit("_"), "category").alias("feature"),
        (F.col("slot") + first).alias("slot"),
        F.col("indicator").cast("double").alias("value"),
    )
    return scaled.select("row_id", F.inline(F.array(*numbers))).unionByName(categories)


def _pca_fit(spark: SparkSession, data_dir: str):
    split = _split(spark, data_dir, NUMERIC_FEATURES).drop("model")
    scaled = checkpoint(filled_and_scaled(split, categorical=())[0])
    mean, cov = E.covariance_matrix(_train(scaled), NUMERIC_FEATURES)
    vals, vecs = E.principal_components(cov)
    return scaled, mean, vals, vecs


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings projected onto the first two principal components."""
    scaled, mean, _, vecs = _pca_fit(spark, data_dir)
    return scaled.select(
        "row_id",
        E.projection(mean, vecs[0], NUMERIC_FEATURES).alias("pc1"),
        E.projection(mean, vecs[1], NUMERIC_FEATURES).alias("pc2"),
    )


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature loadings on the first two components, ranked by |loading1|."""
    _, _, vals, vecs = _pca_fit(spark, data_dir)
    total = float(vals.sum())
    rows = [(f"num__{c}", float(vecs[0][i]), float(vecs[1][i]), float(vals[0] / total), float(vals[1] / total)) for i, c in enumerate(NUMERIC_FEATURES)]
    ranked = sorted(rows, key=lambda r: (-abs(r[1]), r[0]))
    out = [r + (i + 1,) for i, r in enumerate(ranked)]
    return spark.createDataFrame(out, "feature string, loading1 double, loading2 double, explained1 double, explained2 double, rank int")


def pca_components_for_variance(spark: SparkSession, data_dir: str, share: float = 0.90) -> DataFrame:
    """Scores on the fewest leading components explaining at least 90% of variance."""
    scaled, mean, vals, vecs = _pca_fit(spark, data_dir)
    ratios = vals / vals.sum()
    k = int(next(i + 1 for i, c in enumerate(ratios.cumsum()) if c >= share - 1e-12))
    structs = [F.struct(F.lit(i + 1).alias("component"), E.projection(mean, vecs[i], NUMERIC_FEATURES).alias("score")) for i in range(k)]
    return scaled.select("row_id", F.inline(F.array(*structs)))

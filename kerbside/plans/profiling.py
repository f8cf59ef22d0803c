"""Profiling jobs over raw and cleaned listings, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.config import BUSINESS_COLUMNS, NUMERIC_FEATURES, UNIT_CITY, UNIT_KG, UNIT_KWH, UNIT_LITRES
from kerbside.functions import sqltext as q
from kerbside.operators import profile as P
from kerbside.operators.split import assign_folds as folds_of, holdout_split as holdout_of, sample_n
from kerbside.plans.cleaning import all_fuels_listings, train_test_listings
from kerbside.sources.tables import read_listings

MILEAGE_BAND_KM = 25_000
CORRELATION_COLUMNS = (
    "price_in_euro",
    "year",
    "power_ps",
    "fuel_consumption_l_100km",
    "mileage_in_km",
    "electric_range",
    "registration_month",
)
DESCRIBE_COLUMNS = (
    "year",
    "price_in_euro",
    "power_ps",
    "fuel_consumption_l_100km",
    "mileage_in_km",
    "electric_range",
    "registration_month",
)
VALUE_COUNT_COLUMNS = ("brand", "fuel_type", "transmission_type", "color")
CONSUMPTION_UNITS = (UNIT_LITRES, UNIT_KG, UNIT_KWH, UNIT_CITY)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and exact '0' texts per raw business column, with shares."""
    return P.missing_profile(read_listings(spark, data_dir), BUSINESS_COLUMNS)


MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null, "
    f"count(*) FILTER (WHERE {c} = '0')::BIGINT AS n_zero, 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_share, "
    f"100.0 * count(*) FILTER (WHERE {c} = '0') / count(*) AS zero_share FROM listings"
    for c in BUSINESS_COLUMNS
)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies of raw brand, fuel, transmission and colour values."""
    return P.value_counts(read_listings(spark, data_dir), VALUE_COUNT_COLUMNS)


VALUE_COUNTS_SQL = (
    "WITH v AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM listings WHERE {c} IS NOT NULL" for c in VALUE_COUNT_COLUMNS)
    + "), c AS (SELECT column_name, value, count(*)::BIGINT AS n FROM v GROUP BY ALL)\n"
    + "SELECT column_name, value, n, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value)::INTEGER AS rank, n < 5 AS is_rare FROM c"
)


def models_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct models, rows and the commonest model per brand."""
    return P.distinct_per_group(all_fuels_listings(spark, data_dir), "brand", "model")


MODELS_PER_BRAND_SQL = q.with_clean(
    """, bm AS (SELECT brand, model, count(*) AS n FROM clean WHERE brand IS NOT NULL GROUP BY ALL)
SELECT brand, count(model)::BIGINT AS n_models, sum(n)::BIGINT AS n_rows,
  (SELECT model FROM bm b2 WHERE b2.brand = bm.brand AND b2.model IS NOT NULL ORDER BY n DESC, model LIMIT 1) AS top_model
FROM bm GROUP BY brand"""
)


def price_stats_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price minimum, maximum and mean by brand and by (year, fuel)."""
    return P.group_price_stats(all_fuels_listings(spark, data_dir))


PRICE_STATS_BY_GROUP_SQL = q.with_clean(
    """SELECT 'brand' AS grouping, brand, NULL::INTEGER AS year, NULL::VARCHAR AS fuel_type, count(*)::BIGINT AS n,
  count(price_in_euro)::BIGINT AS n_price, min(price_in_euro) AS min_price, max(price_in_euro) AS max_price, avg(price_in_euro) AS mean_price
FROM clean GROUP BY brand
UNION ALL
SELECT 'year_fuel', NULL, year, fuel_type, count(*)::BIGINT, count(price_in_euro)::BIGINT, min(price_in_euro), max(price_in_euro), avg(price_in_euro)
FROM clean GROUP BY year, fuel_type"""
)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes, quartiles and IQR per numeric column."""
    return P.describe(all_fuels_listings(spark, data_dir), DESCRIBE_COLUMNS)


DESCRIBE_NUMERIC_SQL = q.with_clean(
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count({c})::BIGINT AS n, avg({c}::DOUBLE) AS mean, "
        f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}::DOUBLE) END AS std, min({c})::DOUBLE AS min, "
        f"quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50, quantile_cont({c}::DOUBLE, 0.75) AS q75, "
        f"max({c})::DOUBLE AS max, quantile_cont({c}::DOUBLE, 0.75) - quantile_cont({c}::DOUBLE, 0.25) AS iqr FROM clean"
        for c in DESCRIBE_COLUMNS
    )
)


def unit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw fuel type: consumption texts by unit form, none, and null."""
    return P.unit_coverage(read_listings(spark, data_dir), "fuel_type", "fuel_consumption_l_100km", CONSUMPTION_UNITS)


UNIT_COVERAGE_SQL = (
    "WITH g AS (SELECT fuel_type, count(*) AS n_rows, "
    + ", ".join(f"count(*) FILTER (WHERE contains(fuel_consumption_l_100km, '{u}')) AS u{i}" for i, u in enumerate(CONSUMPTION_UNITS))
    + ", count(*) FILTER (WHERE fuel_consumption_l_100km IS NOT NULL AND NOT ("
    + " OR ".join(f"contains(fuel_consumption_l_100km, '{u}')" for u in CONSUMPTION_UNITS)
    + ")) AS unone, count(*) FILTER (WHERE fuel_consumption_l_100km IS NULL) AS unull FROM listings GROUP BY fuel_type)\n"
    + " UNION ALL ".join(
        f"SELECT fuel_type, '{lab}' AS unit, n_rows::BIGINT AS n_rows, {col}::BIGINT AS n_match, 100.0 * {col} / n_rows AS share FROM g"
        for lab, col in list(zip(CONSUMPTION_UNITS, [f"u{i}" for i in range(4)])) + [("none", "unone"), ("null", "unull")]
    )
)


def name_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw brand: model names missing, empty, equal to or containing it."""
    return P.name_quality(read_listings(spark, data_dir))


NAME_QUALITY_SQL = f"""
SELECT brand, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE model IS NULL)::BIGINT AS n_null_model,
  count(*) FILTER (WHERE model IS NOT NULL AND mk = '')::BIGINT AS n_empty_model,
  count(*) FILTER (WHERE model IS NOT NULL AND mk = bk)::BIGINT AS n_equal_brand,
  count(*) FILTER (WHERE model IS NOT NULL AND bk <> '' AND contains(mk, bk))::BIGINT AS n_contains_brand
FROM (SELECT brand, model, {q.key('brand')} AS bk, {q.key('model')} AS mk FROM listings) GROUP BY brand
"""


def low_mileage_share(spark: SparkSession, data_dir: str, limit_km: float = 100000) -> DataFrame:
    """Per fuel type, the share of cleaned listings with at most 100,000 km."""
    df = all_fuels_listings(spark, data_dir)
    return P.conditional_share(df, "fuel_type", F.col("mileage_in_km") <= limit_km)


LOW_MILEAGE_SHARE_SQL = q.with_clean(
    """SELECT fuel_type, count(*)::BIGINT AS n, count(*) FILTER (WHERE mileage_in_km <= 100000)::BIGINT AS n_low,
  100.0 * count(*) FILTER (WHERE mileage_in_km <= 100000) / count(*) AS pct_low FROM clean GROUP BY fuel_type"""
)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of the cleaned numeric columns."""
    return P.correlation_matrix(all_fuels_listings(spark, data_dir), CORRELATION_COLUMNS)


def _corr_sql() -> str:
    parts = []
    for i, a in enumerate(CORRELATION_COLUMNS):
        for b in CORRELATION_COLUMNS[i + 1 :]:
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({b}::DOUBLE, {a}::DOUBLE)::BIGINT AS n, "
                f"CASE WHEN regr_count({b}::DOUBLE, {a}::DOUBLE) >= 2 AND regr_sxx({b}::DOUBLE, {a}::DOUBLE) > 0 AND regr_syy({b}::DOUBLE, {a}::DOUBLE) > 0 "
                f"THEN regr_sxy({b}::DOUBLE, {a}::DOUBLE) / sqrt(regr_sxx({b}::DOUBLE, {a}::DOUBLE) * regr_syy({b}::DOUBLE, {a}::DOUBLE)) END AS r FROM clean"
            )
    return " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = q.with_clean(_corr_sql())


def price_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width price histogram with 50 bins, empty bins included."""
    return P.histogram(all_fuels_listings(spark, data_dir), "price_in_euro", bins)


PRICE_HISTOGRAM_SQL = q.with_clean(
    """, v AS (SELECT price_in_euro AS x FROM clean WHERE price_in_euro IS NOT NULL),
b0 AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM v),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0 WHERE lo0 IS NOT NULL),
bw AS (SELECT lo, hi, (hi - lo) / 50 AS w FROM b),
c AS (SELECT least(floor((x - lo) / w) + 1, 50)::INTEGER AS bin, count(*) AS cnt FROM v, bw GROUP BY 1)
SELECT g.bin::INTEGER AS bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper, coalesce(c.cnt, 0)::BIGINT AS count
FROM bw, (SELECT range AS bin FROM range(1, 51)) g LEFT JOIN c ON c.bin = g.bin"""
)


def listings_price_by_mileage_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price quartiles per brand, model and mileage band: a depreciation curve
    for every model. Bands are 25,000 km wide and include their upper edge."""
    band = F.greatest(F.ceil(F.col("mileage_in_km") / MILEAGE_BAND_KM), F.lit(1)) * F.lit(float(MILEAGE_BAND_KM))
    rows = all_fuels_listings(spark, data_dir).where("price_in_euro IS NOT NULL AND mileage_in_km IS NOT NULL")
    stats = rows.groupBy("brand", "model", band.alias("mileage_up_to")).agg(
        F.count(F.lit(1)).alias("n"), F.percentile("price_in_euro", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q")
    )
    quartiles = (F.col("q")[i].alias(name) for i, name in enumerate(("q1_price", "median_price", "q3_price")))
    return stats.select("brand", "model", "mileage_up_to", "n", *quartiles)


LISTINGS_PRICE_BY_MILEAGE_BAND_SQL = q.with_clean(
    """
SELECT brand, model, (greatest(ceil(mileage_in_km / 25000), 1) * 25000)::DOUBLE AS mileage_up_to, count(*) AS n,
  quantile_cont(price_in_euro, 0.25) AS q1_price, quantile_cont(price_in_euro, 0.5) AS median_price, quantile_cont(price_in_euro, 0.75) AS q3_price
FROM clean WHERE price_in_euro IS NOT NULL AND mileage_in_km IS NOT NULL GROUP BY 1, 2, 3"""
)


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of price per fuel type."""
    return P.box_stats(all_fuels_listings(spark, data_dir), "fuel_type", "price_in_euro")


PRICE_BOX_STATS_SQL = q.with_clean(
    """, v AS (SELECT fuel_type, price_in_euro AS p FROM clean WHERE price_in_euro IS NOT NULL),
s AS (SELECT fuel_type, count(*) AS n, quantile_cont(p, 0.25) AS q1, quantile_cont(p, 0.5) AS median, quantile_cont(p, 0.75) AS q3 FROM v GROUP BY fuel_type),
w AS (SELECT s.fuel_type, min(p) FILTER (WHERE p >= q1 - 1.5 * (q3 - q1)) AS whisker_low, max(p) FILTER (WHERE p <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM v JOIN s ON v.fuel_type IS NOT DISTINCT FROM s.fuel_type GROUP BY s.fuel_type)
SELECT s.fuel_type, s.n::BIGINT AS n, q1, median, q3, whisker_low, whisker_high,
  (SELECT count(*) FROM v WHERE v.fuel_type IS NOT DISTINCT FROM s.fuel_type AND (p < whisker_low OR p > whisker_high))::BIGINT AS n_outliers
FROM s JOIN w ON s.fuel_type IS NOT DISTINCT FROM w.fuel_type"""
)


def consumption_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of positive consumption (Scott's bandwidth)."""
    return P.kernel_density(all_fuels_listings(spark, data_dir), "fuel_consumption_l_100km", points)


CONSUMPTION_DENSITY_SQL = q.with_clean(
    """, v AS (SELECT fuel_consumption_l_100km AS x FROM clean WHERE fuel_consumption_l_100km > 0),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
p AS (SELECT s.*, sd * pow(n, -0.2) AS h FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT range + 1 AS point, CASE WHEN range = 199 THEN hi ELSE lo + range * ((hi - lo) / 199) END AS gx, n, h FROM p, range(0, 200))
SELECT point::INTEGER AS point, gx AS x, sum(exp(-((gx - x) * (gx - x)) / (2 * h * h))) / (n * h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY point, gx, n, h"""
)


def consumption_trend_line(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """Least-squares line of consumption on power on a 100-point grid."""
    return P.trend_line(all_fuels_listings(spark, data_dir), "power_ps", "fuel_consumption_l_100km", points)


CONSUMPTION_TREND_LINE_SQL = q.with_clean(
    """, f AS (SELECT regr_slope(fuel_consumption_l_100km, power_ps) AS slope, regr_intercept(fuel_consumption_l_100km, power_ps) AS intercept,
  min(power_ps) AS lo, max(power_ps) AS hi FROM clean WHERE power_ps IS NOT NULL AND fuel_consumption_l_100km IS NOT NULL)
SELECT point::INTEGER AS point, x, intercept + slope * x AS fitted, slope, intercept FROM (
  SELECT range AS point, CASE WHEN range = 100 THEN hi ELSE lo + (range - 1) * (hi - lo) / 99 END AS x, slope, intercept
  FROM f, range(1, 101) WHERE hi > lo)"""
)


def top_consumption_rows(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The 20 highest and the 20 lowest consumption listings."""
    df = all_fuels_listings(spark, data_dir)
    cols = ["rank", "row_id", "fuel_consumption_l_100km", "brand", "model", "fuel_type"]
    high = P.top_rows(df, "fuel_consumption_l_100km", k, True).select(F.lit("high").alias("end"), *cols)
    low = P.top_rows(df, "fuel_consumption_l_100km", k, False).select(F.lit("low").alias("end"), *cols)
    return high.unionByName(low)


TOP_CONSUMPTION_ROWS_SQL = q.with_clean(
    """, v AS (SELECT * FROM clean WHERE fuel_consumption_l_100km IS NOT NULL)
SELECT 'high' AS "end", rank::INTEGER AS rank, row_id, fuel_consumption_l_100km, brand, model, fuel_type FROM (
  SELECT *, row_number() OVER (ORDER BY fuel_consumption_l_100km DESC, row_id) AS rank FROM v) WHERE rank <= 20
UNION ALL
SELECT 'low', rank::INTEGER, row_id, fuel_consumption_l_100km, brand, model, fuel_type FROM (
  SELECT *, row_number() OVER (ORDER BY fuel_consumption_l_100km, row_id) AS rank FROM v) WHERE rank <= 20"""
)


def extreme_consumption_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings at the maximum or the smallest positive consumption."""
    df = all_fuels_listings(spark, data_dir).persist()
    out = P.extreme_rows(df, "fuel_consumption_l_100km")
    return out.select("which", "row_id", "fuel_consumption_l_100km", "brand", "model")


EXTREME_CONSUMPTION_ROWS_SQL = q.with_clean(
    """SELECT 'max' AS which, row_id, fuel_consumption_l_100km, brand, model FROM clean
WHERE fuel_consumption_l_100km = (SELECT max(fuel_consumption_l_100km) FROM clean)
UNION ALL
SELECT 'min_positive', row_id, fuel_consumption_l_100km, brand, model FROM clean
WHERE fuel_consumption_l_100km = (SELECT min(fuel_consumption_l_100km) FROM clean WHERE fuel_consumption_l_100km > 0)"""
)


def top_brand_year_trend(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Mean price by year for the five brands with most cleaned listings."""
    out = P.top_group_trend(all_fuels_listings(spark, data_dir), "brand", "year", "price_in_euro", k)
    return out.select("brand", "year", "brand_rank", "n", "mean_price")


TOP_BRAND_YEAR_TREND_SQL = q.with_clean(
    """, tb AS (SELECT brand, row_number() OVER (ORDER BY count(*) DESC, brand)::INTEGER AS brand_rank FROM clean
  WHERE brand IS NOT NULL GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 5)
SELECT c.brand, c.year, tb.brand_rank, count(*)::BIGINT AS n, avg(price_in_euro) AS mean_price
FROM clean c JOIN tb ON c.brand = tb.brand WHERE c.year IS NOT NULL AND c.price_in_euro IS NOT NULL
GROUP BY c.brand, c.year, tb.brand_rank"""
)


def every_nth_row(spark: SparkSession, data_dir: str, step: int = 5) -> DataFrame:
    """Every fifth cleaned listing by price (then row_id), from the cheapest."""
    df = all_fuels_listings(spark, data_dir).filter(F.col("price_in_euro").isNotNull())
    pos = P.global_positions(df.select("row_id", "price_in_euro", "model"), ["price_in_euro", "row_id"])
    return pos.filter((F.col("position") - 1) % step == 0).select("position", "row_id", "price_in_euro", "model")


EVERY_NTH_ROW_SQL = q.with_clean(
    """SELECT position, row_id, price_in_euro, model FROM (
  SELECT row_number() OVER (ORDER BY price_in_euro, row_id)::BIGINT AS position, row_id, price_in_euro, model
  FROM clean WHERE price_in_euro IS NOT NULL) WHERE position % 5 = 1"""
)


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Reproducible 80/20 split of cleaned listings with an exact test size."""
    return holdout_of(all_fuels_listings(spark, data_dir).select("row_id"), 0.2, seed)


HOLDOUT_SPLIT_SQL = q.with_clean(
    """SELECT row_id, CASE WHEN pos <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM (
  SELECT row_id, row_number() OVER (ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id) AS pos, count(*) OVER () AS n FROM clean)"""
)


def sample_listings(spark: SparkSession, data_dir: str, n: int = 10000, seed: int = 42) -> DataFrame:
    """Exactly 10,000 cleaned listings drawn reproducibly without replacement."""
    df = all_fuels_listings(spark, data_dir).select("row_id", "price_in_euro", "model")
    return sample_n(df, n, seed).select("draw", "row_id", "price_in_euro", "model")


SAMPLE_LISTINGS_SQL = q.with_clean(
    """SELECT draw, row_id, price_in_euro, model FROM (
  SELECT row_number() OVER (ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id)::BIGINT AS draw, row_id, price_in_euro, model FROM clean)
WHERE draw <= 10000"""
)


def assign_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five near-equal reproducible folds of the training listings."""
    train = train_test_listings(spark, data_dir).filter(F.col("split") == "train").select("row_id")
    return folds_of(train, k, seed)


def folds_sql(source: str, k: int) -> str:
    return f"""SELECT row_id, (CASE WHEN p < (n % {k}) * (n // {k} + 1) THEN p // (n // {k} + 1)
  ELSE (n % {k}) + (p - (n % {k}) * (n // {k} + 1)) // greatest(n // {k}, 1) END)::INTEGER AS fold FROM (
  SELECT row_id, row_number() OVER (ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id) - 1 AS p, count(*) OVER () AS n FROM {source})"""


ASSIGN_FOLDS_SQL = q.with_clean(", tr AS (SELECT row_id FROM split WHERE split = 'train')\n" + folds_sql("tr", 5), split=True)

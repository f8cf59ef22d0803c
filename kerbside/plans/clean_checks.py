"""Jobs over cleaned listings: support filters, bands, placeholder recovery,
fences, per-model outliers and segment enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions import sqltext as q
from kerbside.operators.enrich import enrich_segments as enrich, segment_lookup_report
from kerbside.operators.filters import filter_min_support
from kerbside.operators.normalise import price_bands as bands_of, segment_group
from kerbside.operators.repair import global_fence, group_iqr_flags, recover_placeholder
from kerbside.plans.cleaning import (
    CLEAN_LISTINGS_COMPLETE_CASES_SQL,
    CLEAN_LISTINGS_MINIMAL_SQL,
    all_fuels_listings,
    clean_listings_complete_cases,
    clean_listings_minimal,
)
from kerbside.session import checkpoint
from kerbside.sources.published import publish
from kerbside.sources.tables import read_segments


def _with(cte_name: str, cte_sql: str, body: str) -> str:
    return f"WITH {cte_name} AS ({cte_sql})\n{body}"


def min_support_models(spark: SparkSession, data_dir: str, min_count: int = 100) -> DataFrame:
    """Cleaned listings whose model has at least ``min_count`` rows."""
    df = filter_min_support(all_fuels_listings(spark, data_dir), "model", min_count)
    return df.select("row_id", "model", "price_in_euro", "fuel_type")


MIN_SUPPORT_MODELS_SQL = q.with_clean(
    """SELECT row_id, model, price_in_euro, fuel_type FROM clean
WHERE model IN (SELECT model FROM clean WHERE model IS NOT NULL GROUP BY model HAVING count(*) >= 100)"""
)


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right-closed price band of every cleaned listing."""
    return bands_of(all_fuels_listings(spark, data_dir))


PRICE_BANDS_SQL = q.with_clean(
    """SELECT row_id, price_in_euro, band, band_index::INTEGER AS band_index FROM (
  SELECT row_id, price_in_euro,
    CASE WHEN price_in_euro > 0 AND price_in_euro <= 20000 THEN '<20k' WHEN price_in_euro > 20000 AND price_in_euro <= 40000 THEN '20k-40k'
         WHEN price_in_euro > 40000 AND price_in_euro <= 60000 THEN '40k-60k' WHEN price_in_euro > 60000 AND price_in_euro <= 100000 THEN '60k-100k'
         WHEN price_in_euro > 100000 THEN '>100k' END AS band,
    CASE WHEN price_in_euro > 0 AND price_in_euro <= 20000 THEN 0 WHEN price_in_euro > 20000 AND price_in_euro <= 40000 THEN 1
         WHEN price_in_euro > 40000 AND price_in_euro <= 60000 THEN 2 WHEN price_in_euro > 60000 AND price_in_euro <= 100000 THEN 3
         WHEN price_in_euro > 100000 THEN 4 END AS band_index
  FROM clean)"""
)


def recover_placeholder_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder listings given the model unique in their technical context."""
    df = recover_placeholder(clean_listings_minimal(spark, data_dir))
    return df.select("row_id", "brand", "model", "power_ps", "fuel_type", "recovered")


RECOVER_PLACEHOLDER_MODELS_SQL = _with(
    "m",
    CLEAN_LISTINGS_MINIMAL_SQL,
    f"""
, flagged AS (SELECT *, {q.key('brand')} = {q.key('model')} AS ph FROM m),
ctx AS (
  SELECT brand, power_ps, fuel_consumption_g_km, transmission_type, fuel_type, min(model) AS um
  FROM flagged WHERE NOT ph AND brand IS NOT NULL AND power_ps IS NOT NULL AND fuel_consumption_g_km IS NOT NULL
    AND transmission_type IS NOT NULL AND fuel_type IS NOT NULL
  GROUP BY ALL HAVING min(model) = max(model) AND count(*) FILTER (WHERE model IS NULL) = 0
)
SELECT row_id, brand, model, power_ps, fuel_type, false AS recovered FROM flagged WHERE NOT ph
UNION ALL
SELECT f.row_id, f.brand, c.um AS model, f.power_ps, f.fuel_type, true AS recovered
FROM flagged f JOIN ctx c ON f.brand = c.brand AND f.power_ps = c.power_ps AND f.fuel_consumption_g_km = c.fuel_consumption_g_km
  AND f.transmission_type = c.transmission_type AND f.fuel_type = c.fuel_type
WHERE f.ph
""".replace("\n, flagged", " , flagged", 1),
)
RECOVER_PLACEHOLDER_MODELS_SQL = RECOVER_PLACEHOLDER_MODELS_SQL.replace(")\n , flagged", "), flagged")


def consumption_fence(
    spark: SparkSession, data_dir: str, q_lo: float = 0.25, q_hi: float = 0.75, k: float = 1.5, cap: float = 22.0
) -> DataFrame:
    """Complete-case listings whose consumption lies within the lower IQR
    fence and the fixed cap."""
    df = clean_listings_complete_cases(spark, data_dir).persist()
    out = global_fence(df, "fuel_consumption_l_100km", q_lo, q_hi, k, upper=cap)
    return out.select("row_id", "fuel_consumption_l_100km", "fuel_type", "price_in_euro")


CONSUMPTION_FENCE_SQL = f"""
WITH cc AS ({CLEAN_LISTINGS_COMPLETE_CASES_SQL}),
qs AS (SELECT quantile_cont(fuel_consumption_l_100km, 0.25) AS q1, quantile_cont(fuel_consumption_l_100km, 0.75) AS q3 FROM cc)
SELECT row_id, fuel_consumption_l_100km, fuel_type, price_in_euro FROM cc, qs
WHERE fuel_consumption_l_100km >= q1 - 1.5 * (q3 - q1) AND fuel_consumption_l_100km <= 22
"""


def model_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and mileage outliers against the 1.5 IQR fences of their brand
    and model. The cleaned rows without outliers are published as
    ``listings_without_outliers``."""
    flagged = checkpoint(group_iqr_flags(all_fuels_listings(spark, data_dir)))
    outlier = F.col("price_outlier") | F.col("mileage_outlier")
    publish(flagged.filter(~outlier).drop("price_outlier", "mileage_outlier"), "listings_without_outliers")
    return flagged.select("row_id", "price_outlier", "mileage_outlier", outlier.alias("outlier"))


MODEL_IQR_OUTLIERS_SQL = q.with_clean(
    """, st AS (
  SELECT brand, model,
    quantile_cont(price_in_euro, 0.25) AS p1, quantile_cont(price_in_euro, 0.75) AS p3,
    quantile_cont(mileage_in_km, 0.25) AS m1, quantile_cont(mileage_in_km, 0.75) AS m3
  FROM clean WHERE brand IS NOT NULL AND model IS NOT NULL GROUP BY brand, model
), fl AS (
  SELECT c.row_id,
    coalesce(c.price_in_euro < p1 - 1.5 * (p3 - p1) OR c.price_in_euro > p3 + 1.5 * (p3 - p1), false) AS price_outlier,
    coalesce(c.mileage_in_km < m1 - 1.5 * (m3 - m1) OR c.mileage_in_km > m3 + 1.5 * (m3 - m1), false) AS mileage_outlier
  FROM clean c LEFT JOIN st s ON c.brand = s.brand AND c.model = s.model
)
SELECT row_id, price_outlier, mileage_outlier, price_outlier OR mileage_outlier AS outlier FROM fl"""
)


def enrich_segments(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Cleaned listings with their vehicle segment (one row per match)."""
    clean = all_fuels_listings(spark, data_dir).select("row_id", "brand", "model")
    return enrich(clean, read_segments(spark, data_dir), strict=strict).select("row_id", "brand", "model", "segment")


ENRICH_SEGMENTS_SQL = q.with_clean(
    """SELECT c.row_id, c.brand, c.model, s.segment FROM clean c
LEFT JOIN segments s ON c.brand IS NOT DISTINCT FROM s.brand AND c.model IS NOT DISTINCT FROM s.model"""
)


def segment_lookup_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys with several segments, error labels and listing keys the lookup lacks."""
    clean = all_fuels_listings(spark, data_dir)
    return segment_lookup_report(clean, read_segments(spark, data_dir))


SEGMENT_LOOKUP_CONSISTENCY_SQL = q.with_clean(
    """, sg AS (SELECT brand, model, count(DISTINCT segment) AS n_segments, bool_or(starts_with(segment, 'Error')) AS has_error
  FROM segments GROUP BY brand, model),
li AS (SELECT brand, model, count(*) AS n_listings FROM clean GROUP BY brand, model),
k AS (SELECT brand, model FROM sg UNION SELECT brand, model FROM li)
SELECT k.brand, k.model, coalesce(sg.n_segments, 0)::BIGINT AS n_segments, coalesce(sg.has_error, false) AS has_error,
  coalesce(li.n_listings, 0)::BIGINT AS n_listings,
  CASE WHEN coalesce(sg.n_segments, 0) = 0 THEN 'missing' WHEN sg.n_segments > 1 THEN 'conflict'
       WHEN coalesce(sg.has_error, false) THEN 'error' END AS problem
FROM k LEFT JOIN sg ON k.brand IS NOT DISTINCT FROM sg.brand AND k.model IS NOT DISTINCT FROM sg.model
LEFT JOIN li ON k.brand IS NOT DISTINCT FROM li.brand AND k.model IS NOT DISTINCT FROM li.model"""
)


def luxury_segment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments collapsed into 'luxury' versus 'other'."""
    seg = read_segments(spark, data_dir)
    return seg.select("brand", "model", "segment", segment_group().alias("segment_group"))


LUXURY_SEGMENT_GROUPS_SQL = """
SELECT brand, model, segment, CASE WHEN segment IN ('Luxusklasse', 'Supersportwagen') THEN 'luxury' ELSE 'other' END AS segment_group
FROM segments
"""

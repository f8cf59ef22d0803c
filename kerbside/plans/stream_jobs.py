"""Streaming jobs run to completion over the files present in a data folder
(trigger available-now), returning the resulting tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions import sqltext as q
from kerbside.plans.model_jobs import _scratch
from kerbside.sources.tables import read_listings
from kerbside.streaming.ingest import ListingIngest
from kerbside.streaming.valuations import ValuationMetricsStream


def table_glob(data_dir: str, name: str) -> str:
    """A file pattern matching exactly the named table's Parquet file (a
    stream source needs a pattern or folder, not a single file)."""
    return os.path.join(data_dir, f"{name[:-1]}[{name[-1]}].parquet")


def stream_ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw listings through validation, quarantine and the keyed
    upsert; return the clean table."""
    base = _scratch(spark, "ingest")
    job = ListingIngest(
        source=table_glob(data_dir, "listings"),
        table=os.path.join(base, "clean"),
        quarantine=os.path.join(base, "quarantine"),
        checkpoint_location=os.path.join(base, "checkpoint"),
    )
    job.start(spark).awaitTermination()
    return job.clean_table(spark)


STREAM_INGEST_LISTINGS_SQL = f"""
WITH v AS (SELECT * FROM listings WHERE coalesce(regexp_matches(year, '^[0-9]{{4}}$') AND TRY_CAST(year AS INTEGER) BETWEEN 1995 AND 2023, false)
  AND fuel_type IN {q.FUELS_11}),
d AS {q.dedupe('v')}
SELECT row_id, brand, model, color, {q.integer('year')} AS year, {q.num('price_in_euro')} AS price_in_euro, {q.num('power_ps')} AS power_ps,
  transmission_type, fuel_type, {q.harmonised_litres()} AS fuel_consumption_l_100km, {q.num('mileage_in_km')} AS mileage_in_km,
  {q.electric_range()} AS electric_range, {q.month('registration_date')} AS registration_month
FROM d
"""


def stream_valuation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the valuations into running error sums per run and model;
    return the metrics."""
    base = _scratch(spark, "valuation-metrics")
    job = ValuationMetricsStream(
        source=table_glob(data_dir, "valuations"),
        sums_table=os.path.join(base, "sums"),
        checkpoint_location=os.path.join(base, "checkpoint"),
    )
    job.start(spark, read_listings(spark, data_dir)).awaitTermination()
    return job.metrics(spark)


STREAM_VALUATION_METRICS_SQL = f"""
WITH v AS (SELECT DISTINCT ON (valuation_id) * FROM valuations ORDER BY valuation_id),
s AS (SELECT v.run_name, v.model_name, v.predicted_price AS p, {q.num('l.price_in_euro')} AS y FROM v JOIN listings l ON v.row_id = l.row_id
  WHERE v.predicted_price IS NOT NULL)
SELECT run_name, model_name, count(*)::BIGINT AS n, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
  100 * avg(CASE WHEN y <> 0 THEN abs(y - p) / abs(y) END) AS mape
FROM s WHERE y IS NOT NULL GROUP BY run_name, model_name
"""

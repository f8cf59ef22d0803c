"""Jobs over raw listings: landing, validation, year filter, duplicates and
per-column normalisations. Each job has a reference SQL statement beside it
that states its result over the ``listings`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.config import BUSINESS_COLUMNS, BUSINESS_COLUMNS_WITHOUT_PRICE
from kerbside.functions import sqltext as q
from kerbside.operators.dedupe import dedupe, duplicate_report as duplicate_rows
from kerbside.operators.filters import filter_first_seen, split_valid, validation_flags
from kerbside.operators.normalise import (
    brand_model_keys as keys_of,
    normalise_locale_numbers as locale_numbers,
    null_sentinels,
    split_range_column as range_split,
)
from kerbside.operators.repair import flag_placeholder
from kerbside.sources.csv_files import read_listings_csv
from kerbside.sources.published import publish
from kerbside.sources.tables import read_listings

ALL_RAW = "row_id, " + q.BUSINESS + ", scraped_at"


def ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listings under the fixed all-text schema, unchanged; published as
    ``raw_listings``."""
    return publish(read_listings(spark, data_dir), "raw_listings")


def load_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Listings from the comma-separated files that crawls deliver, as text;
    published as ``raw_listings_from_csv``."""
    return publish(read_listings_csv(spark, path), "raw_listings_from_csv")


INGEST_LISTINGS_SQL = f"SELECT {ALL_RAW} FROM listings"


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: year_ok, fuel_ok, price_ok and valid. Invalid listings are
    published, unchanged, as ``quarantined_listings``, and the number of valid
    and invalid ones as ``validation_counts``."""
    raw = read_listings(spark, data_dir)
    publish(split_valid(raw)[1], "quarantined_listings")
    flags = validation_flags(raw)
    publish(flags.groupBy("valid").agg(F.count(F.lit(1)).alias("n")), "validation_counts")
    return flags


VALIDATE_LISTINGS_SQL = f"""
SELECT row_id, year_ok, fuel_ok, price_ok, year_ok AND fuel_ok AND price_ok AS valid FROM (
  SELECT row_id,
    coalesce(regexp_matches(year, '^[0-9]{{4}}$') AND TRY_CAST(year AS INTEGER) BETWEEN 1995 AND 2023, false) AS year_ok,
    coalesce(fuel_type IN {q.FUELS_11}, false) AS fuel_ok,
    coalesce(regexp_matches(price_in_euro, '^[0-9]+(\\.[0-9]+)?$'), false) AS price_ok
  FROM listings)
"""


def filter_first_seen_years(spark: SparkSession, data_dir: str, n: int = 29) -> DataFrame:
    """Listings whose raw year is among the first ``n`` distinct raw years met
    in row_id order."""
    df = filter_first_seen(read_listings(spark, data_dir), "year", n)
    return df.select("row_id", "year", "brand", "model", "price_in_euro", "fuel_type")


FILTER_FIRST_SEEN_YEARS_SQL = f"SELECT row_id, year, brand, model, price_in_euro, fuel_type FROM {q.first_seen('listings')}"


def dedupe_listings_without_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per 13-column key (all business columns but price): the
    earliest capture."""
    df = dedupe(read_listings(spark, data_dir), BUSINESS_COLUMNS_WITHOUT_PRICE)
    return df.select("row_id", "brand", "model", "price_in_euro", "fuel_type", "offer_description")


_KEY13 = ", ".join(BUSINESS_COLUMNS_WITHOUT_PRICE)
DEDUPE_LISTINGS_WITHOUT_PRICE_SQL = (
    f"SELECT row_id, brand, model, price_in_euro, fuel_type, offer_description FROM {q.dedupe('listings', _KEY13)}"
)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second and later captures under the 14-column key."""
    return duplicate_rows(read_listings(spark, data_dir), BUSINESS_COLUMNS)


DUPLICATE_REPORT_SQL = f"""
SELECT row_id, first_row_id, occurrence::INTEGER AS occurrence, group_size::BIGINT AS group_size FROM (
  SELECT row_id,
    min(row_id) OVER (PARTITION BY {q.BUSINESS}) AS first_row_id,
    row_number() OVER (PARTITION BY {q.BUSINESS} ORDER BY row_id) AS occurrence,
    count(*) OVER (PARTITION BY {q.BUSINESS}) AS group_size
  FROM listings) WHERE occurrence > 1
"""


def split_range_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range values stored in the CO2 column moved to ``range_km``."""
    return range_split(read_listings(spark, data_dir))


SPLIT_RANGE_COLUMN_SQL = f"""
SELECT row_id,
  CASE WHEN fuel_consumption_g_km IS NOT NULL AND NOT contains(fuel_consumption_g_km, 'g/km') THEN NULL ELSE fuel_consumption_g_km END AS g_km_text,
  CASE WHEN fuel_consumption_g_km IS NOT NULL AND NOT contains(fuel_consumption_g_km, 'g/km') THEN {q.tok_num('fuel_consumption_g_km', False)} END AS range_km
FROM listings
"""


def null_consumption_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CO2 text with the placeholder texts for a missing value nulled."""
    return read_listings(spark, data_dir).select("row_id", null_sentinels().alias("g_km_text"))


NULL_CONSUMPTION_SENTINELS_SQL = """
SELECT row_id, CASE WHEN fuel_consumption_g_km IN ('-/-', '0 g/km', '- (g/km)') THEN NULL ELSE fuel_consumption_g_km END AS g_km_text
FROM listings
"""


def normalise_locale_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """German-formatted consumption figures and a scrubbed price as numbers."""
    return locale_numbers(read_listings(spark, data_dir))


def _german_sql(x: str) -> str:
    return q.num(q.first_tok(f"replace(replace({x}, '.', ''), ',', '.')"))


NORMALISE_LOCALE_NUMBERS_SQL = f"""
SELECT row_id,
  {_german_sql('fuel_consumption_l_100km')} AS l_100km_de,
  {_german_sql('fuel_consumption_g_km')} AS g_km_de,
  {q.num("replace(regexp_replace(price_in_euro, '[^0-9,.\\-]', '', 'g'), ',', '.')")} AS price_scrub
FROM listings
"""


def brand_model_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching keys, model key without the brand, placeholder flag, display brand."""
    return keys_of(read_listings(spark, data_dir))


BRAND_MODEL_KEYS_SQL = f"""
SELECT row_id, bk AS brand_key, mk AS model_key,
  CASE WHEN bk = '' OR replace(mk, bk, '') = '' THEN mk ELSE replace(mk, bk, '') END AS model_short,
  bk = mk AS is_placeholder,
  CASE WHEN brand IS NULL THEN NULL ELSE
    array_to_string(list_transform(range(1, length(brand) + 1), lambda i:
      CASE WHEN regexp_matches(substr(brand, i, 1), '^\\p{{L}}$')
            AND (i = 1 OR NOT regexp_matches(substr(brand, i - 1, 1), '^\\p{{L}}$'))
      THEN upper(substr(brand, i, 1)) ELSE lower(substr(brand, i, 1)) END), '') END AS brand_display
FROM (SELECT row_id, brand, {q.key('brand')} AS bk, {q.key('model')} AS mk FROM listings)
"""


def flag_placeholder_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder listings kept, marked and given the model 'unknown_model'."""
    df = flag_placeholder(read_listings(spark, data_dir))
    return df.select("row_id", "brand", "model_out", "brand_eq_model")


FLAG_PLACEHOLDER_MODELS_SQL = f"""
SELECT row_id, brand, CASE WHEN {q.key('brand')} = {q.key('model')} THEN 'unknown_model' ELSE model END AS model_out,
  CASE WHEN {q.key('brand')} = {q.key('model')} THEN 1 ELSE 0 END::INTEGER AS brand_eq_model
FROM listings
"""

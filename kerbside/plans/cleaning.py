"""Cleaning recipes: ordered chains of operators from raw listings to typed
tables. Step order changes results, so each recipe keeps its own order.

Each ``*_recipe`` maps a raw listings DataFrame to a cleaned one; the
matching job function reads the raw table from a data folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.config import (
    BUSINESS_COLUMNS,
    BUSINESS_COLUMNS_WITHOUT_PRICE,
    DIESEL_PETROL,
    FIVE_FUELS,
    IMPLAUSIBLE_LITRES,
    UNIT_G_KM,
    VALID_FUELS,
)
from kerbside.functions import sqltext as _q
from kerbside.functions.columns import first_token_number, registration_month, to_integer, to_number
from kerbside.operators.dedupe import dedupe
from kerbside.operators.features import feature_roles
from kerbside.operators.filters import drop_incomplete, filter_categories, filter_contains, filter_first_seen
from kerbside.operators.normalise import (
    add_age,
    add_registration_month,
    electric_range,
    g_km_unit_checked,
    harmonised_litres,
    litres_unit_checked,
    null_implausible,
    type_columns,
)
from kerbside.operators.repair import (
    backfill_from_proxy,
    drop_group_outliers,
    drop_placeholder,
    global_fence,
    recover_placeholder,
)
from kerbside.operators.split import holdout_split, stratified_split
from kerbside.session import checkpoint
from kerbside.sources.published import publish
from kerbside.sources.tables import read_listings

CLEAN_COLUMNS = (
    "row_id",
    "brand",
    "model",
    "color",
    "year",
    "price_in_euro",
    "power_ps",
    "transmission_type",
    "fuel_type",
    "fuel_consumption_l_100km",
    "mileage_in_km",
    "electric_range",
    "registration_month",
)

STRICT_COLUMNS = (
    "brand",
    "model",
    "color",
    "year",
    "price_in_euro",
    "power_ps",
    "transmission_type",
    "fuel_type",
    "fuel_consumption_l_100km",
    "fuel_consumption_g_km",
    "mileage_in_km",
    "registration_month",
)

# Columns every Diesel/Petrol recipe drops once they are spent.
SPENT_COLUMNS = ("registration_date", "power_kw", "offer_description", "fuel_consumption_g_km")


def all_fuels_recipe(raw: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """The main cleaner: first-seen years, the 11 fuels, 14-column
    de-duplication, litre equivalents, electric range, typing and month.

    The rows are the same whatever ``columns`` a job needs besides row_id, but
    the de-duplication moves and holds only these."""
    df = filter_first_seen(raw, "year")
    df = filter_categories(df, "fuel_type", VALID_FUELS)
    return dedupe(df, BUSINESS_COLUMNS, keep=_clean_columns(columns))


def clean_projection(df: DataFrame) -> DataFrame:
    """The typed columns of a clean listing, computed from its raw text."""
    return df.select("row_id", *_clean_columns())


def _clean_columns(columns: Sequence[str] = CLEAN_COLUMNS) -> list[Column | str]:
    typed = [
        "brand",
        "model",
        "color",
        to_integer("year").alias("year"),
        to_number("price_in_euro").alias("price_in_euro"),
        to_number("power_ps").alias("power_ps"),
        "transmission_type",
        "fuel_type",
        harmonised_litres().alias("fuel_consumption_l_100km"),
        to_number("mileage_in_km").alias("mileage_in_km"),
        electric_range().alias("electric_range"),
        registration_month("registration_date").alias("registration_month"),
    ]
    return [column for name, column in zip(CLEAN_COLUMNS[1:], typed) if name in columns]


def train_test_recipe(raw: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """All-fuels cleaning plus an 80/20 split stratified by raw model text."""
    return stratified_split(all_fuels_recipe(raw, ["model", *columns]), ["model"], source=raw)


def legacy_recipe(raw: DataFrame) -> DataFrame:
    """Year filter, unit-blind parsing, typing, complete rows, random split."""
    df = filter_first_seen(raw, "year")
    df = df.select(
        "row_id",
        "brand",
        "model",
        "color",
        to_integer("year").alias("year"),
        to_number("price_in_euro").alias("price_in_euro"),
        to_number("power_kw").alias("power_kw"),
        to_number("power_ps").alias("power_ps"),
        "transmission_type",
        "fuel_type",
        first_token_number("fuel_consumption_l_100km").alias("fuel_consumption_l_100km"),
        first_token_number("fuel_consumption_g_km", decimal_comma=False).alias("fuel_consumption_g_km"),
        to_number("mileage_in_km").alias("mileage_in_km"),
        registration_month("registration_date").alias("registration_month"),
        F.col("registration_date"),
    )
    from kerbside.functions.columns import registration_year

    df = df.withColumn("registration_year", registration_year("registration_date")).drop("registration_date")
    df = drop_incomplete(df)
    return holdout_split(df, 0.2)


def minimal_recipe(raw: DataFrame) -> DataFrame:
    """Diesel and Petrol, year filter over them, unit-checked parsing; no
    de-duplication; every business column kept."""
    df = filter_categories(raw, "fuel_type", DIESEL_PETROL)
    df = filter_first_seen(df, "year")
    return df.select(
        "row_id",
        "brand",
        "model",
        "color",
        to_integer("year").alias("year"),
        to_number("price_in_euro").alias("price_in_euro"),
        to_number("power_kw").alias("power_kw"),
        to_number("power_ps").alias("power_ps"),
        "transmission_type",
        "fuel_type",
        litres_unit_checked().alias("fuel_consumption_l_100km"),
        g_km_unit_checked().alias("fuel_consumption_g_km"),
        to_number("mileage_in_km").alias("mileage_in_km"),
        "offer_description",
        registration_month("registration_date").alias("registration_month"),
    )


def _diesel_petrol_start(raw: DataFrame) -> DataFrame:
    """Diesel/Petrol, a g/km text, year filter, de-duplication, unit-checked
    parsing of both consumption columns.

    The filters look at columns of the business key, and each key keeps its first
    row, so they find the same years and rows before de-duplication as after it."""
    df = filter_categories(raw, "fuel_type", DIESEL_PETROL)
    df = filter_contains(df, "fuel_consumption_g_km", UNIT_G_KM)
    df = filter_first_seen(df, "year")
    df = dedupe(df, BUSINESS_COLUMNS, keep=[c for c in BUSINESS_COLUMNS if c != "offer_description"])
    return df.withColumns(
        {
            "fuel_consumption_l_100km": litres_unit_checked(),
            "fuel_consumption_g_km": g_km_unit_checked(),
        }
    )


def _type_and_finish(df: DataFrame) -> DataFrame:
    df = type_columns(df)
    df = add_registration_month(df)
    return df.drop(*SPENT_COLUMNS)


DP_COLUMNS = (
    "row_id",
    "brand",
    "model",
    "color",
    "year",
    "price_in_euro",
    "power_ps",
    "transmission_type",
    "fuel_type",
    "fuel_consumption_l_100km",
    "mileage_in_km",
    "registration_month",
)


def complete_cases_recipe(raw: DataFrame) -> DataFrame:
    """Diesel/Petrol rows back-filled from CO2, without placeholders, complete."""
    df = _diesel_petrol_start(raw)
    df = backfill_from_proxy(df)
    df = drop_placeholder(df)
    df = _type_and_finish(df)
    return drop_incomplete(df.select(*DP_COLUMNS))


def for_imputation_recipe(raw: DataFrame) -> DataFrame:
    """As complete cases, without back-fill or null dropping; implausible
    consumption (above 23 l) is nulled and the row kept."""
    df = _diesel_petrol_start(raw)
    df = null_implausible(df, "fuel_consumption_l_100km", IMPLAUSIBLE_LITRES)
    df = drop_placeholder(df)
    df = _type_and_finish(df)
    return df.select(*DP_COLUMNS)


def five_fuels_recipe(raw: DataFrame) -> DataFrame:
    """Diesel, Petrol, Hybrid, LPG and Electric; implausible litres nulled for
    combustion fuels; electric range extracted."""
    df = dedupe(raw.drop("scraped_at"), BUSINESS_COLUMNS)
    df = filter_categories(df, "fuel_type", FIVE_FUELS)
    df = filter_first_seen(df, "year")
    df = df.withColumn("__litres", litres_unit_checked())
    df = null_implausible(df, "__litres", IMPLAUSIBLE_LITRES, "fuel_type", ("Diesel", "Petrol", "Hybrid", "LPG"))
    df = drop_placeholder(df)
    df = df.withColumns(
        {
            "fuel_consumption_l_100km": F.when(F.col("fuel_type") == "Electric", F.lit(0.0)).otherwise(F.col("__litres")),
            "electric_range": electric_range(),
        }
    ).drop("__litres")
    df = _type_and_finish(df)
    return df.select(*CLEAN_COLUMNS)


def strict_recipe(raw: DataFrame, min_count: int = 100, cap: float = 22.0) -> DataFrame:
    """Strict Diesel/Petrol cleaner: back-fill, placeholder recovery, complete
    rows, consumption fence, per-model price and mileage outliers, rare
    models, then a split stratified by model. Outliers are removed before
    the split, as in the original flow."""
    df = _diesel_petrol_start(raw)
    df = backfill_from_proxy(df)
    df = type_columns(df)
    df = recover_placeholder(df).drop("recovered")
    df = add_registration_month(df)
    df = df.drop("registration_date", "power_kw", "offer_description")
    df = drop_incomplete(df).persist()
    df = global_fence(df, "fuel_consumption_l_100km", 0.25, 0.75, 1.5, upper=cap)
    df = drop_group_outliers(df, ("brand", "model"), ("price_in_euro", "mileage_in_km"))
    from kerbside.operators.filters import filter_min_support

    df = filter_min_support(df, "model", min_count)
    out = stratified_split(df, ["model"], source=raw)
    return out.select("row_id", *[c for c in STRICT_COLUMNS if c in out.columns], "split")


def drop_all_recipe(raw: DataFrame, cap: float = 25.0) -> DataFrame:
    """Train-mode Diesel/Petrol cleaner: 13-column de-duplication, placeholder
    recovery, age, complete rows, consumption fence and mileage outliers."""
    df = dedupe(raw.drop("scraped_at"), BUSINESS_COLUMNS_WITHOUT_PRICE)
    df = filter_categories(df, "fuel_type", DIESEL_PETROL)
    df = filter_contains(df, "fuel_consumption_g_km", UNIT_G_KM)
    df = filter_first_seen(df, "year")
    df = df.withColumns({"fuel_consumption_l_100km": litres_unit_checked(), "fuel_consumption_g_km": g_km_unit_checked()})
    df = type_columns(df)
    df = recover_placeholder(df).drop("recovered")
    df = add_age(df)
    df = df.drop(*SPENT_COLUMNS, "year")
    df = drop_incomplete(df).persist()
    df = global_fence(df, "fuel_consumption_l_100km", 0.25, 0.75, 1.5, upper=cap)
    out = drop_group_outliers(df, ("brand", "model"), ("mileage_in_km",))
    return out.select("row_id", *[c for c in STRICT_COLUMNS + ("age",) if c in out.columns])


# ---- jobs over a data folder -------------------------------------------------


def all_fuels_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings of all fuels, for other jobs to build on."""
    return all_fuels_recipe(read_listings(spark, data_dir))


def train_test_listings(spark: SparkSession, data_dir: str, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """Cleaned listings with their split, for other jobs to build on: row_id,
    model and the ``columns`` that the job needs."""
    return train_test_recipe(read_listings(spark, data_dir), columns)


def clean_listings_all_fuels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all fuels and publish the table ``clean_listings``."""
    return publish(all_fuels_listings(spark, data_dir), "clean_listings")


def split_listings_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all fuels and split 80/20 by model. Published are ``train_listings``,
    ``test_listings`` and ``feature_columns`` (column_name, role)."""
    split = checkpoint(train_test_listings(spark, data_dir))
    for part in ("train", "test"):
        publish(split.filter(F.col("split") == part).drop("split"), f"{part}_listings")
    roles = zip(("numeric", "categorical"), feature_roles(split.drop("split"), label="price_in_euro", drop=("row_id",)))
    columns = [(c, role) for role, names in roles for c in names]
    publish(spark.createDataFrame(columns, "column_name string, role string"), "feature_columns")
    return split


def clean_listings_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return legacy_recipe(read_listings(spark, data_dir))


def clean_listings_minimal(spark: SparkSession, data_dir: str) -> DataFrame:
    return minimal_recipe(read_listings(spark, data_dir))


def clean_listings_complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_cases_recipe(read_listings(spark, data_dir))


def clean_listings_for_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    return for_imputation_recipe(read_listings(spark, data_dir))


def clean_listings_five_fuels(spark: SparkSession, data_dir: str) -> DataFrame:
    return five_fuels_recipe(read_listings(spark, data_dir))


def clean_listings_strict(spark: SparkSession, data_dir: str, min_count: int = 100) -> DataFrame:
    return strict_recipe(read_listings(spark, data_dir), min_count=min_count)


def clean_listings_drop_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_all_recipe(read_listings(spark, data_dir))


# ---- reference SQL ------------------------------------------------------------


CLEAN_LISTINGS_ALL_FUELS_SQL = _q.with_clean("SELECT * FROM clean")
SPLIT_LISTINGS_TRAIN_TEST_SQL = _q.with_clean("SELECT * FROM split", split=True)

_LEGACY_BASE = f"""
SELECT * FROM (
  SELECT row_id, brand, model, color, {_q.integer('year')} AS year, {_q.num('price_in_euro')} AS price_in_euro,
    {_q.num('power_kw')} AS power_kw, {_q.num('power_ps')} AS power_ps, transmission_type, fuel_type,
    {_q.tok_num('fuel_consumption_l_100km')} AS fuel_consumption_l_100km,
    {_q.tok_num('fuel_consumption_g_km', False)} AS fuel_consumption_g_km,
    {_q.num('mileage_in_km')} AS mileage_in_km,
    {_q.month('registration_date')} AS registration_month, {_q.reg_year('registration_date')} AS registration_year
  FROM {_q.first_seen('listings')})
WHERE COLUMNS(*) IS NOT NULL
"""

CLEAN_LISTINGS_LEGACY_SQL = f"""
WITH base AS ({_LEGACY_BASE}),
ranked AS (SELECT *, row_number() OVER (ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id) AS __pos, count(*) OVER () AS __n FROM base)
SELECT * EXCLUDE (__pos, __n), CASE WHEN __pos <= ceil(0.2 * __n) THEN 'test' ELSE 'train' END AS split FROM ranked
"""

_LITRES_CHECKED = f"(CASE WHEN contains(fuel_consumption_l_100km, 'l/100 km') THEN {_q.tok_num('fuel_consumption_l_100km')} END)"
_G_CHECKED = f"(CASE WHEN contains(fuel_consumption_g_km, 'g/km') THEN {_q.tok_num('fuel_consumption_g_km', False)} END)"

CLEAN_LISTINGS_MINIMAL_SQL = f"""
WITH dp AS (SELECT * FROM listings WHERE fuel_type IN ('Diesel', 'Petrol'))
SELECT row_id, brand, model, color, {_q.integer('year')} AS year, {_q.num('price_in_euro')} AS price_in_euro,
  {_q.num('power_kw')} AS power_kw, {_q.num('power_ps')} AS power_ps, transmission_type, fuel_type,
  {_LITRES_CHECKED} AS fuel_consumption_l_100km, {_G_CHECKED} AS fuel_consumption_g_km,
  {_q.num('mileage_in_km')} AS mileage_in_km, offer_description, {_q.month('registration_date')} AS registration_month
FROM {_q.first_seen('dp')}
"""

_DP_START = f"""
d AS {_q.dedupe('listings')},
dp AS (SELECT * FROM d WHERE fuel_type IN ('Diesel', 'Petrol') AND coalesce(contains(fuel_consumption_g_km, 'g/km'), false)),
fy AS {_q.first_seen('dp')},
parsed AS (SELECT * REPLACE ({_LITRES_CHECKED} AS fuel_consumption_l_100km, {_G_CHECKED} AS fuel_consumption_g_km) FROM fy)
"""

_DP_SELECT = f"""SELECT row_id, brand, model, color, {_q.integer('year')} AS year, {_q.num('price_in_euro')} AS price_in_euro,
  {_q.num('power_ps')} AS power_ps, transmission_type, fuel_type, fuel_consumption_l_100km,
  {_q.num('mileage_in_km')} AS mileage_in_km, {_q.month('registration_date')} AS registration_month"""

CLEAN_LISTINGS_COMPLETE_CASES_SQL = f"""
WITH {_DP_START},
filled AS (SELECT * REPLACE (CASE WHEN fuel_consumption_l_100km IS NULL OR fuel_consumption_l_100km = 0 THEN
    (CASE WHEN fuel_consumption_g_km IS NOT NULL AND fuel_consumption_g_km <> 0 THEN fuel_consumption_g_km * 0.043103448275862 END)
    ELSE fuel_consumption_l_100km END AS fuel_consumption_l_100km) FROM parsed),
kept AS (SELECT * FROM filled WHERE {_q.key('brand')} <> {_q.key('model')}),
typed AS ({_DP_SELECT} FROM kept)
SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL
"""

CLEAN_LISTINGS_FOR_IMPUTATION_SQL = f"""
WITH {_DP_START},
capped AS (SELECT * REPLACE (CASE WHEN fuel_consumption_l_100km > 23 THEN NULL ELSE fuel_consumption_l_100km END AS fuel_consumption_l_100km) FROM parsed),
kept AS (SELECT * FROM capped WHERE {_q.key('brand')} <> {_q.key('model')})
{_DP_SELECT} FROM kept
"""

CLEAN_LISTINGS_FIVE_FUELS_SQL = f"""
WITH d AS {_q.dedupe('listings')},
f5 AS (SELECT * FROM d WHERE fuel_type IN ('Diesel', 'Petrol', 'Hybrid', 'LPG', 'Electric')),
fy AS {_q.first_seen('f5')},
parsed AS (SELECT *, CASE WHEN fuel_type IN ('Diesel', 'Petrol', 'Hybrid', 'LPG') AND {_LITRES_CHECKED} > 23 THEN NULL ELSE {_LITRES_CHECKED} END AS litres FROM fy),
kept AS (SELECT * FROM parsed WHERE {_q.key('brand')} <> {_q.key('model')})
SELECT row_id, brand, model, color, {_q.integer('year')} AS year, {_q.num('price_in_euro')} AS price_in_euro,
  {_q.num('power_ps')} AS power_ps, transmission_type, fuel_type,
  CASE WHEN fuel_type = 'Electric' THEN 0.0 ELSE litres END AS fuel_consumption_l_100km,
  {_q.num('mileage_in_km')} AS mileage_in_km, {_q.electric_range()} AS electric_range,
  {_q.month('registration_date')} AS registration_month
FROM kept
"""

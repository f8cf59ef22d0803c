"""Unit, number, date and name normalisation jobs.

Every function maps a table to a table with built-in column expressions, so
a whole cleaning recipe compiles into one code-generated projection per stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.config import (
    CNG_KG_DIVISOR,
    G_KM_SENTINELS,
    HYDROGEN_KG_DIVISOR,
    HYDROGEN_KG_FACTOR,
    LUXURY_SEGMENTS,
    PRICE_BANDS,
    RANGE_MARKER,
    REFERENCE_YEAR,
    UNIT_G_KM,
    UNIT_KG,
    UNIT_LITRES,
)
from kerbside.functions.columns import (
    first_token_number,
    german_number,
    name_key,
    registration_month,
    registration_year,
    scrubbed_number,
    strip_parent_key,
    title_case,
    to_integer,
    to_number,
)

# Litre-equivalent rules: (fuel, unit marker, multiplier, divisor). Fuels not
# named here take the litre figure as it is when the text is in l/100 km.
GAS_RULES = (
    ("CNG", UNIT_KG, 1.0, CNG_KG_DIVISOR),
    ("Hydrogen", UNIT_KG, HYDROGEN_KG_FACTOR, HYDROGEN_KG_DIVISOR),
)


def litres_unit_checked(col: str = "fuel_consumption_l_100km") -> Column:
    """First token with a decimal comma, only when the text is in l/100 km."""
    return F.when(F.col(col).contains(UNIT_LITRES), first_token_number(col))


def g_km_unit_checked(col: str = "fuel_consumption_g_km") -> Column:
    """First token (no decimal comma), only when the text is in g/km."""
    return F.when(F.col(col).contains(UNIT_G_KM), first_token_number(col, decimal_comma=False))


def harmonised_litres(
    fuel_col: str = "fuel_type",
    text_col: str = "fuel_consumption_l_100km",
    rules: Sequence[tuple[str, str, float, float]] = GAS_RULES,
    electric_zero: bool = True,
) -> Column:
    """Consumption in litre equivalents per 100 km.

    Gas fuels measured in kg are converted by their rule and rounded to two
    places; Hydrogen in litres is unreadable; every other fuel (and CNG)
    in l/100 km keeps its figure; anything else is null. Electric cars
    consume 0 litres.
    """
    fuel, text = F.col(fuel_col), F.col(text_col)
    num = first_token_number(text_col)
    expr = None
    if electric_zero:
        expr = F.when(fuel == "Electric", F.lit(0.0))
    for name, unit, mult, div in rules:
        value = num if mult == 1.0 else num * F.lit(mult)
        cond = (fuel == name) & text.contains(unit)
        conv = F.round(value / F.lit(div), 2)
        expr = F.when(cond, conv) if expr is None else expr.when(cond, conv)
    kg_only = [name for name, unit, _, _ in rules if name != "CNG"]
    cond = text.contains(UNIT_LITRES) & ~fuel.isin(kg_only)
    expr = expr.when(cond, num)
    return expr.otherwise(F.lit(None).cast("double"))


def electric_range(fuel_col: str = "fuel_type", g_km_col: str = "fuel_consumption_g_km") -> Column:
    """Electric: the first digit run of a ``km Reichweite`` text, else null.
    Any other fuel: 0."""
    g = F.col(g_km_col)
    digits = F.regexp_extract(g, r"(\d+)", 1)
    rng = F.when(g.contains(RANGE_MARKER) & (digits != ""), digits.try_cast("double"))
    return F.when(F.col(fuel_col) == "Electric", rng).otherwise(F.lit(0.0))


def null_implausible(
    df: DataFrame, col: str, limit: float, fuel_col: str | None = None, fuels: Sequence[str] | None = None
) -> DataFrame:
    """Null values above ``limit`` (only for ``fuels`` when given); rows stay."""
    cond = F.col(col) > limit
    if fuel_col and fuels:
        cond = cond & F.col(fuel_col).isin(list(fuels))
    return df.withColumn(col, F.when(F.coalesce(cond, F.lit(False)), F.lit(None).cast("double")).otherwise(F.col(col)))


def null_sentinels(col: str = "fuel_consumption_g_km", sentinels: Sequence[str] = G_KM_SENTINELS) -> Column:
    """The text with every exact sentinel turned into null."""
    c = F.col(col)
    return F.when(~F.coalesce(c.isin(list(sentinels)), F.lit(False)), c)


def split_range_column(df: DataFrame, col: str = "fuel_consumption_g_km", unit: str = UNIT_G_KM) -> DataFrame:
    """Move texts lacking ``unit`` into a numeric ``range_km`` (first token)
    and clear them from ``g_km_text``."""
    c = F.col(col)
    moved = c.isNotNull() & ~c.contains(unit)
    return df.select(
        "row_id",
        F.when(moved, F.lit(None).cast("string")).otherwise(c).alias("g_km_text"),
        F.when(moved, first_token_number(col, decimal_comma=False)).alias("range_km"),
    )


def normalise_locale_numbers(df: DataFrame) -> DataFrame:
    """German-mode consumption figures and a scrubbed price."""
    return df.select(
        "row_id",
        german_number("fuel_consumption_l_100km").alias("l_100km_de"),
        german_number("fuel_consumption_g_km").alias("g_km_de"),
        scrubbed_number("price_in_euro").alias("price_scrub"),
    )


def type_columns(df: DataFrame, numbers: Sequence[str] = ("price_in_euro", "mileage_in_km", "power_ps"), year_col: str | None = "year") -> DataFrame:
    """Whole-text numbers as doubles and the year as an integer, null when
    unreadable."""
    cols = {c: to_number(c) for c in numbers}
    if year_col:
        cols[year_col] = to_integer(year_col)
    return df.withColumns(cols)


def add_registration_month(df: DataFrame, date_col: str = "registration_date", with_year: bool = False) -> DataFrame:
    cols = {"registration_month": registration_month(date_col)}
    if with_year:
        cols["registration_year"] = registration_year(date_col)
    return df.withColumns(cols)


def add_age(df: DataFrame, year_col: str = "year", ref_year: int = REFERENCE_YEAR) -> DataFrame:
    return df.withColumn("age", F.lit(ref_year) - F.col(year_col))


def brand_model_keys(df: DataFrame, brand_col: str = "brand", model_col: str = "model") -> DataFrame:
    """Matching keys, the model key without the brand, the placeholder test
    and the display form of the brand."""
    bk, mk = name_key(brand_col), name_key(model_col)
    return df.select(
        "row_id",
        bk.alias("brand_key"),
        mk.alias("model_key"),
        strip_parent_key(mk, bk).alias("model_short"),
        (bk == mk).alias("is_placeholder"),
        title_case(brand_col).alias("brand_display"),
    )


def price_band_index(col: str = "price_in_euro", bands=PRICE_BANDS) -> Column:
    """0-based right-closed band of a positive price; null for <= 0 or null."""
    c = F.col(col)
    expr = None
    for i, (_, upper) in enumerate(bands):
        cond = c > 0 if upper is None else (c > 0) & (c <= upper)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def price_band_label(col: str = "price_in_euro", bands=PRICE_BANDS) -> Column:
    c = F.col(col)
    expr = None
    for label, upper in bands:
        cond = c > 0 if upper is None else (c > 0) & (c <= upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def price_bands(df: DataFrame, col: str = "price_in_euro") -> DataFrame:
    return df.select(
        "row_id",
        F.col(col).alias("price_in_euro"),
        price_band_label(col).alias("band"),
        price_band_index(col).cast("int").alias("band_index"),
    )


def segment_group(col: str = "segment", luxury: Sequence[str] = LUXURY_SEGMENTS) -> Column:
    """'luxury' for the luxury segments (exact text), else 'other'."""
    return F.when(F.coalesce(F.col(col).isin(list(luxury)), F.lit(False)), F.lit("luxury")).otherwise(F.lit("other"))

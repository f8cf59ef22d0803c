"""Defaults for the used-car listings domain.

Every operator takes its column names, category lists and thresholds as
parameters; the values below are the defaults used by the recipes and jobs.
"""

from __future__ import annotations

# The 14 business columns of a raw listing, in file order. Together they form
# the de-duplication key for repeated captures.
BUSINESS_COLUMNS = (
    "brand",
    "model",
    "color",
    "registration_date",
    "year",
    "price_in_euro",
    "power_kw",
    "power_ps",
    "transmission_type",
    "fuel_type",
    "fuel_consumption_l_100km",
    "fuel_consumption_g_km",
    "mileage_in_km",
    "offer_description",
)

# The 13-column key: every business column except the price.
BUSINESS_COLUMNS_WITHOUT_PRICE = tuple(c for c in BUSINESS_COLUMNS if c != "price_in_euro")

# All fuel types a listing may carry (exact text).
VALID_FUELS = (
    "Diesel",
    "Petrol",
    "Hybrid",
    "LPG",
    "Electric",
    "Diesel Hybrid",
    "Other",
    "Unknown",
    "Ethanol",
    "CNG",
    "Hydrogen",
)

DIESEL_PETROL = ("Diesel", "Petrol")
FIVE_FUELS = ("Diesel", "Petrol", "Hybrid", "LPG", "Electric")

# Plausible registration years; a well-formed year lies in this range.
YEAR_MIN, YEAR_MAX = 1995, 2023

# How many distinct raw year values, met first in file order, the year filter keeps.
FIRST_SEEN_YEARS = 29

# Consumption unit markers as they appear in the scraped text.
UNIT_LITRES = "l/100 km"
UNIT_KG = "kg/100 km"
UNIT_KWH = "kWh/100 km"
UNIT_CITY = "km (Ort)"
UNIT_G_KM = "g/km"
RANGE_MARKER = "km Reichweite"

# Litre equivalents of gas fuels measured in kg per 100 km:
# CNG divides by 0.18; Hydrogen multiplies by 33.33 and divides by 8.6.
CNG_KG_DIVISOR = 0.18
HYDROGEN_KG_FACTOR = 33.33
HYDROGEN_KG_DIVISOR = 8.6

# Litres per 100 km for one g/km of CO2, used to back-fill missing consumption.
LITRES_PER_G_KM = 0.043103448275862

# Consumption above this many litres is implausible for combustion fuels.
IMPLAUSIBLE_LITRES = 23.0

# Texts that stand for a missing CO2 value.
G_KM_SENTINELS = ("-/-", "0 g/km", "- (g/km)")

# Reference year for the age of a car.
REFERENCE_YEAR = 2023

# Seed of the reproducible hash order used by splits, samples and folds.
SPLIT_SEED = 42

# Right-closed price bands: (label, upper edge); the last band is open.
PRICE_BANDS = (
    ("<20k", 20000.0),
    ("20k-40k", 40000.0),
    ("40k-60k", 60000.0),
    ("60k-100k", 100000.0),
    (">100k", None),
)

# The nine vehicle segments of the segment lookup.
SEGMENTS = (
    "Kleinwagen",
    "Kompaktklasse",
    "Mittelklasse",
    "Obere Mittelklasse",
    "Luxusklasse",
    "SUV",
    "Van",
    "Sportwagen",
    "Supersportwagen",
)

# Segments collapsed into the luxury group.
LUXURY_SEGMENTS = ("Luxusklasse", "Supersportwagen")

# Numeric and categorical feature columns of a cleaned listing.
NUMERIC_FEATURES = (
    "year",
    "power_ps",
    "fuel_consumption_l_100km",
    "mileage_in_km",
    "electric_range",
    "registration_month",
)
CATEGORICAL_FEATURES = ("brand", "model", "color", "transmission_type", "fuel_type")

# Features of the neighbour models.
NEIGHBOUR_FEATURES = ("year", "power_ps", "mileage_in_km", "fuel_consumption_l_100km")

LABEL = "price_in_euro"

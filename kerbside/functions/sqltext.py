"""Plain-SQL forms of the parsing rules, for reference queries that state a
job's result in any SQL engine with regular expressions (written for
DuckDB's dialect). They spell out the same rules as the column expressions in
:mod:`kerbside.functions.columns`.
"""

from __future__ import annotations

NUMBER_RE = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
INTEGER_RE = r"^\s*[+-]?\d+\s*$"
MONTH_YEAR_RE = r"^(\d{1,2})/(\d{4})$"

BUSINESS = (
    "brand, model, color, registration_date, year, price_in_euro, power_kw, power_ps, "
    "transmission_type, fuel_type, fuel_consumption_l_100km, fuel_consumption_g_km, "
    "mileage_in_km, offer_description"
)

FUELS_11 = "('Diesel','Petrol','Hybrid','LPG','Electric','Diesel Hybrid','Other','Unknown','Ethanol','CNG','Hydrogen')"


def num(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '{NUMBER_RE}') THEN TRY_CAST(trim({x}) AS DOUBLE) END)"


def integer(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '{INTEGER_RE}') THEN TRY_CAST(trim({x}) AS INTEGER) END)"


def first_tok(x: str) -> str:
    return f"split_part({x}, ' ', 1)"


def tok_num(x: str, comma: bool = True) -> str:
    t = first_tok(x)
    if comma:
        t = f"replace({t}, ',', '.')"
    return num(t)


def month(x: str) -> str:
    m = f"TRY_CAST(regexp_extract({x}, '{MONTH_YEAR_RE}', 1) AS INTEGER)"
    return f"(CASE WHEN regexp_matches({x}, '{MONTH_YEAR_RE}') AND {m} BETWEEN 1 AND 12 THEN {m} END)"


def reg_year(x: str) -> str:
    m = f"TRY_CAST(regexp_extract({x}, '{MONTH_YEAR_RE}', 1) AS INTEGER)"
    y = f"TRY_CAST(regexp_extract({x}, '{MONTH_YEAR_RE}', 2) AS INTEGER)"
    return f"(CASE WHEN regexp_matches({x}, '{MONTH_YEAR_RE}') AND {m} BETWEEN 1 AND 12 THEN {y} END)"


def key(x: str) -> str:
    return f"coalesce(regexp_replace(lower({x}), '[^a-z0-9]', '', 'g'), '')"


def first_seen(source: str, n: int = 29) -> str:
    """Rows of ``source`` whose raw year is among the first n met by row_id."""
    return (
        f"(SELECT s.* FROM {source} s WHERE EXISTS (SELECT 1 FROM "
        f"(SELECT year FROM (SELECT year, min(row_id) AS f FROM {source} GROUP BY year) ORDER BY f LIMIT {n}) fy "
        f"WHERE fy.year IS NOT DISTINCT FROM s.year))"
    )


def dedupe(source: str, keys: str = BUSINESS) -> str:
    return (
        f"(SELECT * EXCLUDE (__rn) FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY row_id) AS __rn "
        f"FROM {source}) WHERE __rn = 1)"
    )


def harmonised_litres(fuel: str = "fuel_type", t: str = "fuel_consumption_l_100km") -> str:
    n = tok_num(t)
    return (
        f"(CASE WHEN {fuel} = 'Electric' THEN 0.0 "
        f"WHEN {fuel} = 'CNG' AND contains({t}, 'kg/100 km') THEN round({n} / 0.18, 2) "
        f"WHEN {fuel} = 'Hydrogen' AND contains({t}, 'kg/100 km') THEN round({n} * 33.33 / 8.6, 2) "
        f"WHEN contains({t}, 'l/100 km') AND {fuel} <> 'Hydrogen' THEN {n} ELSE NULL END)"
    )


def electric_range(fuel: str = "fuel_type", g: str = "fuel_consumption_g_km") -> str:
    d = f"regexp_extract({g}, '(\\d+)', 1)"
    return (
        f"(CASE WHEN {fuel} = 'Electric' THEN (CASE WHEN contains({g}, 'km Reichweite') AND {d} <> '' "
        f"THEN TRY_CAST({d} AS DOUBLE) END) ELSE 0.0 END)"
    )


def clean_all_fuels_cte() -> str:
    """CTE body: the main cleaner over the ``listings`` table."""
    fy = first_seen("listings")
    src = f"(SELECT * FROM {fy} WHERE fuel_type IN {FUELS_11})"
    d = dedupe(src)
    return (
        "SELECT row_id, brand, model, color, "
        f"{integer('year')} AS year, {num('price_in_euro')} AS price_in_euro, {num('power_ps')} AS power_ps, "
        "transmission_type, fuel_type, "
        f"{harmonised_litres()} AS fuel_consumption_l_100km, {num('mileage_in_km')} AS mileage_in_km, "
        f"{electric_range()} AS electric_range, {month('registration_date')} AS registration_month "
        f"FROM {d}"
    )


def split_cte(source: str = "clean", strata: str = "model", seed: int = 42) -> str:
    """CTE body: ``source`` plus the stratified 80/20 split."""
    return (
        "SELECT * EXCLUDE (__h, __pos, __n), CASE WHEN __n >= 2 AND __pos <= ceil(__n / 5.0) THEN 'test' ELSE 'train' END AS split "
        f"FROM (SELECT *, row_number() OVER (PARTITION BY {strata} ORDER BY __h, row_id) AS __pos, "
        f"count(*) OVER (PARTITION BY {strata}) AS __n FROM (SELECT *, md5('{seed}:' || CAST(row_id AS VARCHAR)) AS __h FROM {source}))"
    )


def with_clean(body: str, split: bool = False) -> str:
    """Prefix ``body`` with the clean (and split) CTEs."""
    ctes = [f"clean AS ({clean_all_fuels_cte()})"]
    if split:
        ctes.append(f"split AS ({split_cte()})")
    return "WITH " + ", ".join(ctes) + ("\n" + body if not body.lstrip().startswith(",") else body)

"""Builders of small listing tables for tests."""

import numpy as np

from kerbside.config import BUSINESS_COLUMNS
from kerbside.sources.tables import LISTINGS_SCHEMA

DEFAULTS = {
    "brand": "alto",
    "model": "Alto A4",
    "color": "black",
    "registration_date": "03/2019",
    "year": "2019",
    "price_in_euro": "20000",
    "power_kw": "110",
    "power_ps": "150",
    "transmission_type": "Manual",
    "fuel_type": "Diesel",
    "fuel_consumption_l_100km": "5,0 l/100 km",
    "fuel_consumption_g_km": "130 g/km",
    "mileage_in_km": "50000",
    "offer_description": "Navi Klima",
}


def listings(spark, rows):
    """A raw listings table from dicts; unspecified columns take defaults and
    row_id counts from 1."""
    out = []
    for i, r in enumerate(rows, start=1):
        full = {**DEFAULTS, **r}
        out.append(tuple([full.get("row_id", i)] + [full[c] for c in BUSINESS_COLUMNS] + [None]))
    return spark.createDataFrame(out, LISTINGS_SCHEMA)


def design_matrix(pdf, numeric, vocab):
    """Dense numeric + one-hot matrix of a pandas batch (unseen categories
    give all zeros)."""
    d = len(numeric) + sum(len(v) for v in vocab.values())
    x = np.zeros((len(pdf), d))
    for i, c in enumerate(numeric):
        x[:, i] = pdf[c].to_numpy(dtype=float, na_value=0.0)
    pos = len(numeric)
    for c, values in vocab.items():
        index = {v: j for j, v in enumerate(values)}
        codes = pdf[c].map(index).to_numpy(dtype=float, na_value=np.nan)
        ok = ~np.isnan(codes)
        x[np.nonzero(ok)[0], pos + codes[ok].astype(int)] = 1.0
        pos += len(values)
    return x

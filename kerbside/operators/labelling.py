"""Label each distinct key once with a pluggable classifier and map the
labels back to the rows.

The classifier is any function from a pandas DataFrame of keys (plus the
context columns it asks for) to a DataFrame with ``label`` and ``error``
columns; it may call an external service. It runs inside ``mapInPandas``
over the distinct keys only, and its output is materialised in the
checkpoint folder before the join, so a re-evaluated plan never calls the
classifier twice for a key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.session import checkpoint, ship_package

Classifier = Callable[[pd.DataFrame], pd.DataFrame]


def label_distinct_keys(
    df: DataFrame,
    key_cols: Sequence[str],
    classifier: Classifier,
    context: DataFrame | None = None,
    label_col: str = "label",
    default: str | None = None,
    context_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Attach ``label_col`` and ``label_error`` to every row of ``df``.

    ``context`` (optional) is joined to the distinct keys before
    classification, e.g. earlier labels or statistics of the key."""
    keys = list(key_cols)
    ship_package(df.sparkSession)
    distinct = df.select(*keys).distinct()
    if context is not None:
        distinct = distinct.join(context, list(context_keys or keys), "left")
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in distinct.schema.fields if f.name in keys)

    def run(batches):
        for pdf in batches:
            res = classifier(pdf)
            out = pdf[keys].copy()
            out["label"] = res["label"].to_numpy()
            out["error"] = res["error"].to_numpy()
            yield out

    labels = checkpoint(distinct.mapInPandas(run, f"{key_schema}, label string, error string"))
    renamed = labels.select(*[F.col(k).alias(f"__k_{k}") for k in keys], "label", "error")
    cond = None
    for k in keys:
        e = df[k].eqNullSafe(renamed[f"__k_{k}"])
        cond = e if cond is None else cond & e
    out = df.join(renamed, cond, "left").drop(*[f"__k_{k}" for k in keys])
    label = F.col("label") if default is None else F.coalesce(F.col("label"), F.lit(default))
    out = out.withColumnRenamed("error", "label_error")
    if label_col == "label":
        return out.withColumn("label", label)
    return out.withColumn(label_col, label).drop("label")


# Seven power-aware segments: the class of the model, promoted by engine
# power. A small car above 180 PS counts as a sports car; a mid-size car
# above 250 PS as a sports car and above 480 PS as a supercar; an off-roader
# above 260 PS as a luxury off-roader; a sports car above 480 PS as a supercar.
POWER_SEGMENTS = (
    "Kleinwagen",
    "Mittelklasse",
    "Geländewagen",
    "Sportwagen",
    "Luxusklasse",
    "Luxus Geländewagen",
    "Supersportwagen",
)
BASE_CLASS = {
    "Kleinwagen": "Kleinwagen",
    "Kompaktklasse": "Mittelklasse",
    "Mittelklasse": "Mittelklasse",
    "Obere Mittelklasse": "Mittelklasse",
    "Van": "Mittelklasse",
    "SUV": "Geländewagen",
    "Sportwagen": "Sportwagen",
    "Luxusklasse": "Luxusklasse",
    "Supersportwagen": "Supersportwagen",
}
POWER_PROMOTIONS = (
    ("Kleinwagen", 180.0, "Sportwagen"),
    ("Mittelklasse", 480.0, "Supersportwagen"),
    ("Mittelklasse", 250.0, "Sportwagen"),
    ("Geländewagen", 260.0, "Luxus Geländewagen"),
    ("Sportwagen", 480.0, "Supersportwagen"),
)


def power_segment_classifier() -> Classifier:
    """Classify (model, power_ps) from the model's single earlier segment
    (column ``prior``) and the engine power; unmatched keys stay unlabelled."""

    def classify(pdf: pd.DataFrame) -> pd.DataFrame:
        out_l, out_e = [], []
        for prior, ps in zip(pdf["prior"], pdf["power_ps"]):
            labels = sorted({p for p in (prior if prior is not None else []) if p in BASE_CLASS})
            if len(labels) != 1:
                out_l.append(None)
                out_e.append("no single segment for the model")
                continue
            base = BASE_CLASS[labels[0]]
            label = base
            if ps is not None and not pd.isna(ps):
                for cls, limit, promoted in POWER_PROMOTIONS:
                    if base == cls and ps > limit:
                        label = promoted
                        break
            out_l.append(label)
            out_e.append(None)
        return pd.DataFrame({"label": out_l, "error": out_e})

    return classify

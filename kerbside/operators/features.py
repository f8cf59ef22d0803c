"""Feature roles: which columns are numeric and which categorical."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType, T.BooleanType)


def feature_roles(df: DataFrame, label: str = "price_in_euro", drop: Sequence[str] = ()) -> tuple[list[str], list[str]]:
    """Split the columns other than the label and ``drop`` into numeric
    (every numeric type, flags included) and categorical (text) lists."""
    numeric, categorical = [], []
    for f in df.schema.fields:
        if f.name == label or f.name in drop:
            continue
        if isinstance(f.dataType, _NUMERIC):
            numeric.append(f.name)
        elif isinstance(f.dataType, T.StringType):
            categorical.append(f.name)
    return numeric, categorical

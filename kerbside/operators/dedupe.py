"""De-duplication of repeated captures.

Repeated captures are found by grouping on the raw business key. Keeping the
earliest row is a ``min`` over a struct led by ``row_id``: a partial
aggregate combines copies map-side, so a key repeated a billion times costs
one row per task before the shuffle, instead of a window that would gather
the whole key into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.config import BUSINESS_COLUMNS
from kerbside.functions.ranking import row_id_chunk, with_positions


def _digest(columns: Sequence[str]) -> Column:
    """128 bits that tell rows of texts apart. Each text comes with its length,
    so none can run into the next one, and a null differs from every text."""
    parts = (F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in columns)
    return F.unhex(F.md5(F.concat(*parts)))


def dedupe(
    df: DataFrame, key_cols: Sequence[str] = BUSINESS_COLUMNS, order_col: str = "row_id", keep: Sequence[Column | str] | None = None
) -> DataFrame:
    """One row per key (raw values, nulls equal): the row with the lowest
    ``order_col``, all columns unchanged.

    ``keep`` names the columns that are needed afterwards, or gives expressions
    for them; they must follow from the key, whose columns are texts. Then only
    these travel between tasks, with a digest of the key in its place."""
    keys = list(key_cols)
    if keep is not None:
        rows = df.select(F.col(order_col), _digest(keys).alias("__key"), *keep)
        kept = rows.columns[2:]
        # Grouping by what follows from the key changes no group.
        return rows.groupBy("__key", *kept).agg(F.min(order_col).alias(order_col)).select(order_col, *kept)
    rest = [c for c in df.columns if c not in keys and c != order_col]
    best = F.min(F.struct(F.col(order_col), *[F.col(c) for c in rest])).alias("__best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(f"__best.{c}").alias(c) if c in rest or c == order_col else F.col(c) for c in df.columns])


def duplicate_report(df: DataFrame, key_cols: Sequence[str] = BUSINESS_COLUMNS, order_col: str = "row_id") -> DataFrame:
    """Second and later rows of each key: row_id, first_row_id, occurrence
    (2, 3, ... in row_id order) and group_size."""
    keyed = df.select(order_col, F.struct(*[F.col(c) for c in key_cols]).alias("__key"))
    groups = keyed.groupBy("__key").agg(
        F.min(order_col).alias("first_row_id"), F.count(F.lit(1)).alias("group_size")
    )
    repeated = groups.filter(F.col("group_size") > 1)
    rows = keyed.join(repeated, on="__key", how="inner")
    ranked = with_positions(rows, ["__key"], [F.col(order_col)], row_id_chunk(F.col(order_col)), "occurrence")
    return ranked.filter(F.col("occurrence") > 1).select(
        F.col(order_col).alias("row_id"),
        "first_row_id",
        F.col("occurrence").cast("int").alias("occurrence"),
        F.col("group_size").cast("long").alias("group_size"),
    )

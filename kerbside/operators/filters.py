"""Row filters and validation checks over listing tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.config import FIRST_SEEN_YEARS, VALID_FUELS, YEAR_MAX, YEAR_MIN
from kerbside.functions.columns import NUMBER_PATTERN


def first_seen_values(df: DataFrame, col: str, n: int = FIRST_SEEN_YEARS, order_col: str = "row_id") -> DataFrame:
    """The first ``n`` distinct values of ``col`` met in ``order_col`` order
    (null counts as a value), with the position where each was first met.

    One partial aggregate per distinct value, then a top-n: the result has at
    most ``n`` rows whatever the input size.
    """
    firsts = df.groupBy(col).agg(F.min(order_col).alias("first_seen"))
    return firsts.orderBy("first_seen").limit(n)


def filter_first_seen(df: DataFrame, col: str = "year", n: int = FIRST_SEEN_YEARS, order_col: str = "row_id") -> DataFrame:
    """Keep rows whose raw ``col`` is among the first ``n`` distinct values met
    in file order. Values are compared exactly, null being one value."""
    keep = F.broadcast(first_seen_values(df, col, n, order_col).select(F.col(col).alias("__v")))
    return df.join(keep, df[col].eqNullSafe(keep["__v"]), "left_semi")


def filter_categories(df: DataFrame, col: str, allowed: Sequence[str]) -> DataFrame:
    """Keep rows whose ``col`` equals one of ``allowed`` exactly; null fails."""
    return df.filter(F.col(col).isin(list(allowed)))


def filter_contains(
    df: DataFrame, col: str, text: str, case: bool = True, na: bool = False, negate: bool = False
) -> DataFrame:
    """Keep rows whose ``col`` contains ``text`` (``na`` decides for nulls)."""
    c = F.col(col)
    if not case:
        c, text = F.lower(c), text.lower()
    pred = F.coalesce(c.contains(text), F.lit(na))
    return df.filter(~pred if negate else pred)


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any column, or in the named columns."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def filter_values(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep rows where ``predicate`` is true; an unknown (null) result drops
    the row, so negated predicates should be wrapped in ``coalesce``."""
    return df.filter(F.coalesce(predicate, F.lit(False)))


def model_support(df: DataFrame, col: str = "model") -> DataFrame:
    """Rows per non-null value of ``col`` (a partial aggregate)."""
    return df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def filter_min_support(df: DataFrame, col: str = "model", min_count: int = 100) -> DataFrame:
    """Keep rows whose ``col`` is not null and has at least ``min_count`` rows."""
    keep = model_support(df, col).filter(F.col("n") >= min_count).select(col)
    return df.join(keep, on=col, how="left_semi")


def year_ok(col: str = "year", lo: int = YEAR_MIN, hi: int = YEAR_MAX) -> Column:
    """Exactly four ASCII digits with a value in [lo, hi]; null fails."""
    c = F.col(col)
    return F.coalesce(c.rlike(r"^[0-9]{4}\z") & c.try_cast("int").between(lo, hi), F.lit(False))


def fuel_ok(col: str = "fuel_type", allowed: Sequence[str] = VALID_FUELS) -> Column:
    return F.coalesce(F.col(col).isin(list(allowed)), F.lit(False))


def price_ok(col: str = "price_in_euro") -> Column:
    """One or more ASCII digits, optionally a dot and digits; null fails."""
    return F.coalesce(F.col(col).rlike(r"^[0-9]+(\.[0-9]+)?\z"), F.lit(False))


def validation_flags(df: DataFrame) -> DataFrame:
    """Per listing: year_ok, fuel_ok, price_ok and valid (all three)."""
    return df.select(
        "row_id",
        year_ok().alias("year_ok"),
        fuel_ok().alias("fuel_ok"),
        price_ok().alias("price_ok"),
    ).withColumn("valid", F.col("year_ok") & F.col("fuel_ok") & F.col("price_ok"))


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw listings into valid rows and quarantined rows, both unchanged."""
    ok = year_ok() & fuel_ok() & price_ok()
    return df.filter(ok), df.filter(~ok)


def is_number(col: str) -> Column:
    return F.coalesce(F.col(col).rlike(NUMBER_PATTERN), F.lit(False))

"""Skew-safe positions within ordered groups.

A plain ``row_number()`` window over a group sends the whole group to one
task; a single brand or a set of repeated captures can hold a third of all
rows. These helpers cut every group into chunks of a column that is monotone
in the sort order, count rows per (group, chunk) with a partial aggregate,
turn the counts into offsets with a window over the small count table, and
number rows only inside their chunk. No task ever sees more than one chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of consecutive row_id that form one chunk when ordering by row_id.
ROW_ID_CHUNK = 1 << 20
# Hex digits of a hash order that form one chunk (16**3 = 4096 chunks).
HASH_CHUNK_DIGITS = 3


def hash_chunk(h: Column, digits: int = HASH_CHUNK_DIGITS) -> Column:
    """Chunk of a hex hash order: its first digits (lexicographic order of the
    prefix equals the order of the hash)."""
    return F.substring(h, 1, digits)


def row_id_chunk(row_id: Column, size: int = ROW_ID_CHUNK) -> Column:
    return F.floor(row_id / F.lit(size))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    r = right
    renamed = {}
    for k in keys:
        renamed[k] = f"__r_{k}"
        r = r.withColumnRenamed(k, renamed[k])
    cond = [left[k].eqNullSafe(r[renamed[k]]) for k in keys]
    out = left.join(r, on=cond, how="inner")
    return out.drop(*renamed.values())


def with_positions(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column | str],
    chunk: Column,
    position_col: str = "position",
    size_col: str | None = None,
) -> DataFrame:
    """Add the 1-based position of each row within its group in ``order_cols``
    order, and optionally the group size.

    ``chunk`` must be non-decreasing in ``order_cols`` within a group (for
    example the hash prefix of a hash order). Null group values form their
    own group. With no group columns the position is global.
    """
    # A struct is never null and equals another one with nulls in the same places,
    # so rows numbered by it can be joined by it where they lie.
    chunked = df.withColumn("__key", F.struct(*(F.col(c).alias(f"g{i}") for i, c in enumerate(group_cols)), chunk.alias("chunk")))
    counts = chunked.groupBy("__key").agg(F.count(F.lit(1)).alias("__cnt"))
    if group_cols:
        groups = [F.col(f"__key.g{i}") for i in range(len(group_cols))]
        w_before = Window.partitionBy(*groups).orderBy("__key.chunk").rowsBetween(Window.unboundedPreceding, -1)
        w_all = Window.partitionBy(*groups)
    else:
        w_before = Window.orderBy("__key.chunk").rowsBetween(Window.unboundedPreceding, -1)
        w_all = Window.partitionBy()
    offsets = counts.withColumn("__before", F.coalesce(F.sum("__cnt").over(w_before), F.lit(0)))
    if size_col:
        offsets = offsets.withColumn(size_col, F.sum("__cnt").over(w_all))
    offsets = offsets.drop("__cnt")
    local = Window.partitionBy("__key").orderBy(*order_cols)
    numbered = chunked.withColumn("__local", F.row_number().over(local))
    joined = numbered.join(offsets, "__key")
    return joined.withColumn(position_col, (F.col("__before") + F.col("__local")).cast("long")).drop("__key", "__before", "__local")


def with_previous(
    df: DataFrame, group_cols: list[str], order_cols: list[str], values: list[str], chunk: Column, prefix: str = "previous_"
) -> DataFrame:
    """Add ``previous_<value>`` columns: the values of the row before, within the
    group and in ``order_cols`` order; null on a group's first row.

    ``chunk`` must be non-decreasing in ``order_cols`` within a group. Inside a
    chunk the row before is looked up directly; across the border it is the last
    row of the group's chunk before, taken from a table of chunks."""
    chunked = df.withColumn("__chunk", chunk)
    keys = [*group_cols, "__chunk"]
    row = F.struct(*values)
    last = chunked.groupBy(*keys).agg(F.max_by(row, F.struct(*order_cols)).alias("__last"))
    before = last.withColumn("__before", F.lag("__last").over(Window.partitionBy(*group_cols).orderBy("__chunk")))
    before = before.where(F.col("__before").isNotNull()).select(*(F.col(k).alias(f"__b_{k}") for k in keys), "__before")
    own = chunked.withColumn("__own", F.lag(row).over(Window.partitionBy(*keys).orderBy(*order_cols)))
    found = own.join(before, [F.col(k).eqNullSafe(F.col(f"__b_{k}")) for k in keys], "left")
    previous = F.coalesce("__own", "__before")
    return found.select(*df.columns, *(previous[v].alias(f"{prefix}{v}") for v in values))


def exact_percentiles(df: DataFrame, group: str, value: str, shares: dict[str, float], chunk: Column, weight: str | None = None) -> DataFrame:
    """One row per group with an exact, interpolated percentile of the non-null
    values for each name and share; no task holds all values of a group.

    Equal values are counted first, so a value that most rows have costs no
    more than a rare one. ``chunk`` must be non-decreasing in ``value``.
    ``weight`` names a column of counts, for rows that stand for several.
    """
    copies = F.sum(weight) if weight else F.count(F.lit(1))
    counts = df.filter(F.col(value).isNotNull()).groupBy(group, value).agg(copies.alias("__n")).withColumn("__chunk", chunk)
    chunks = counts.groupBy(group, "__chunk").agg(F.sum("__n").alias("__rows"))
    earlier = Window.partitionBy(group).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(
        group,
        "__chunk",
        F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"),
        F.sum("__rows").over(Window.partitionBy(group)).alias("__size"),
    )
    local = Window.partitionBy(group, "__chunk").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    placed = _null_safe_join(counts.withColumn("__local", F.sum("__n").over(local)), offsets, [group, "__chunk"])
    last = F.col("__before") + F.col("__local")  # place of a value's last copy in the group
    found = []
    for name, share in shares.items():
        at = F.lit(share) * (F.col("__size") - 1) + 1
        low, high = (F.max(F.when((last - F.col("__n") < place) & (place <= last), F.col(value))) for place in (F.floor(at), F.ceil(at)))
        found.append((low + F.max(at - F.floor(at)) * (high - low)).alias(name))
    return placed.groupBy(group).agg(*found)

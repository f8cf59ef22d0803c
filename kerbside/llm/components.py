"""Connected components of large link tables."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.common import save
from kerbside.session import ship_package


def spanning_links(pairs: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """Links that join the same nodes as ``pairs``: each node to the smallest
    one that it reaches."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        path = []
        while (up := above.setdefault(node, node)) != node:
            path.append(node)
            node = up
        for below in path:
            above[below] = node
        return node

    for a, b in pairs:
        a, b = top(a), top(b)
        if a != b:
            above[max(a, b)] = min(a, b)
    return [(node, up) for node in list(above) if (up := top(node)) != node]


def _shrunk(links: DataFrame) -> DataFrame:
    """(high, low) links that join the same nodes, fewer of them."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(spanning_links(zip(batch["high"].tolist(), batch["low"].tolist())), columns=["high", "low"]).astype("int64")

    return links.mapInPandas(rows, "high long, low long")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node of a link, root being the smallest node that
    links lead to. ``links`` has two long columns; nodes without a link to
    another node are left out.

    Links are turned into stars around ever smaller nodes until each component
    is one star, so a component of any size takes few rounds and no node's
    links ever meet in one place: minima are combined before each shuffle.
    """
    ship_package(links.sparkSession)
    a, b = links.columns
    ordered = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low")
    stars, before = save(_shrunk(ordered).distinct(), "links"), None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = now
        both = stars.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            stars.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("x"))
        stars = save(small.select("x.*").where("high > low").distinct(), "stars")

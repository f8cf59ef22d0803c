"""Nearest vectors by counting collisions of projections.

Every block of vectors is projected on random lines and sorted along each. A
query opens a window around its own place on every line and widens all windows
step by step. A vector that lies in enough windows at once is verified by its
exact inner product, and widening stops when enough vectors have been.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.llm.common import read_embeddings, save
from kerbside.llm.vectors import BLOCK_ROWS, matrix, numbered, packed, unpacked
from kerbside.session import ship_package

NEAREST = 20
LINES = 64
COLLISIONS = 0.55
VERIFIED_SHARE = 0.3
FIRST_WINDOW, WIDENING, STEPS = 0.35, 1.25, 14
QUERY_ROWS = 1024
SEED = 11


def search_block(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, longest: float, k: int) -> pd.DataFrame:
    """The up to ``k`` vectors found nearest to each query in one block.

    One more coordinate brings all vectors to the length ``longest``, so the
    largest inner product belongs to the smallest distance."""
    dim, n = x.shape[1], len(x)
    lines = np.random.default_rng(SEED).standard_normal((dim + 1, LINES))
    scaled = x / longest
    filled = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
    places = scaled @ lines[:dim] + filled[:, None] * lines[dim]
    order = np.argsort(places, axis=0, kind="stable")
    places = np.take_along_axis(places, order, axis=0)
    own = (q / np.linalg.norm(q, axis=1, keepdims=True)) @ lines[:dim]
    reach = FIRST_WINDOW * WIDENING ** np.arange(STEPS)
    reach[-1] = np.inf
    lows = np.stack([np.searchsorted(places[:, j], own[:, j, None] - reach, "left") for j in range(LINES)], axis=1)
    highs = np.stack([np.searchsorted(places[:, j], own[:, j, None] + reach, "right") for j in range(LINES)], axis=1)
    columns = [np.ascontiguousarray(order[:, j]) for j in range(LINES)]
    enough = min(n, k + 1 + int(VERIFIED_SHARE * n))
    found = []
    for i in range(len(q)):
        counts, low, high = np.zeros(n, np.int64), lows[i, :, 0], lows[i, :, 0]
        for step in range(STEPS):
            wider_low, wider_high = lows[i, :, step], highs[i, :, step]
            new = [columns[j][a:b] for j, bounds in enumerate(zip(wider_low.tolist(), low.tolist(), high.tolist(), wider_high.tolist())) for a, b in (bounds[:2], bounds[2:]) if a < b]
            if new:
                counts += np.bincount(np.concatenate(new), minlength=n)
            low, high = wider_low, wider_high
            hits = np.flatnonzero(counts >= COLLISIONS * LINES)
            if len(hits) >= enough:
                break
        hits = hits[ids[hits] != query_ids[i]]
        scores = x[hits] @ q[i]
        if len(hits) > k:
            best = scores >= np.partition(scores, -k)[-k]
            hits, scores = hits[best], scores[best]
        first = np.lexsort((ids[hits], -scores))[:k]
        found.append((np.full(len(first), query_ids[i]), ids[hits[first]], scores[first]))
    columns = ["query_id", "vec_id", "score"]
    return pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*found)))))


def _packed(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Vectors in blocks of about ``rows``, one row each."""
    parts = max(1, -(-vectors.count() // rows))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        row = (int(group["dim"].iloc[0]), int(group["part"].iloc[0]), group["vec_id"].to_numpy(np.int64).tobytes(), packed(matrix(group["embedding"])))
        return pd.DataFrame([row], columns=["dim", "part", "ids", "vectors"])

    dealt = vectors.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
    return save(dealt.groupBy("dim", "part").applyInPandas(pack, "dim int, part int, ids binary, vectors binary"), name)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = NEAREST) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors found with the largest
    inner product with each query, nearest first, ties to the smaller vec_id.

    Queries are the rows where ``is_query`` holds, candidates all rows with
    another vec_id; every block of queries meets every block of vectors. Scores
    are inner products of the original vectors in double precision. Null or
    zero vectors and those with a null or non-finite component take no part;
    vectors are compared with those of equal length; rows that repeat a vec_id
    are candidates of their own, and query rows that share a vec_id share one
    list. Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    rows = numbered(vectors)
    data = _packed(rows, BLOCK_ROWS, "vectors")
    queries = _packed(numbered(vectors.where(is_query)), QUERY_ROWS, "queries")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    longest = (rows.agg(F.max(length)).first()[0] or 1.0) * (1 + 1e-9)

    def search(group: pd.DataFrame) -> pd.DataFrame:
        sides = {s["side"]: (np.frombuffer(s["ids"], np.int64), unpacked(s["vectors"], len(s["ids"]) // 8)) for s in group.to_dict("records")}
        return search_block(*sides["data"], *sides["query"], longest, k)

    pairs = data.select("dim", F.col("part").alias("of")).join(queries.select("dim", F.col("part").alias("by")), "dim")
    sides = data.join(pairs.withColumnRenamed("of", "part").withColumn("of", F.col("part")), ["dim", "part"]).withColumn("side", F.lit("data")).unionByName(
        queries.join(pairs.withColumnRenamed("by", "part").withColumn("by", F.col("part")), ["dim", "part"]).withColumn("side", F.lit("query"))
    )
    found = sides.select("dim", "of", "by", "side", "ids", "vectors").groupBy("dim", "of", "by").applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest embeddings found for every twentieth embedding."""
    return nearest_vectors(read_embeddings(spark, data_dir), F.col("vec_id") % 20 == 0)

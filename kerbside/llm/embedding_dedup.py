"""Near-duplicate embeddings by a dual traversal of cover trees.

Every node of a cover tree has a centre, and the centres of its children lie
half as far apart. Two nodes can hold linked vectors only if their centres are
no further apart than their radii and the longest link together. Spark compares
the top nodes, which are also the unit of distribution, and each surviving pair
of blocks is traversed downwards in one task.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.common import id_or_last, read_embeddings, save
from kerbside.llm.components import smallest_reachable
from kerbside.llm.vectors import BLOCK_ROWS, matrix, numbered, packed, unit, unpacked, usable
from kerbside.session import ship_package

MIN_COSINE = 0.95
TOP_NODES = 256
LEAF_ROWS = 64
SLACK = 1e-4  # more than rounding in single precision can shift a distance or cosine


@dataclass
class Node:
    """Rows [start, end) of a block lie within ``radius`` of ``centre``."""

    centre: np.ndarray
    radius: float
    start: int
    end: int
    children: list[Node] = field(default_factory=list)


def cover_tree(x: np.ndarray) -> tuple[np.ndarray, Node]:
    """An order of the unit vectors ``x`` and a tree over them in that order.

    Children cover what lies within half their parent's reach of a centre.
    Centres that cover fewer than LEAF_ROWS vectors share one leaf."""
    order: list[np.ndarray] = []

    def node(centre: np.ndarray, rows: np.ndarray, start: int, children: list[Node]) -> Node:
        away = np.sqrt(np.maximum(0, 2 - 2 * (x[rows] @ centre)))
        return Node(centre, float(away.max(initial=0)) + SLACK, start, start + len(rows), children)

    def grow(rows: np.ndarray, reach: float, start: int) -> Node:
        centre, reach, whole = x[rows[0]], reach / 2, rows
        if len(rows) <= LEAF_ROWS or reach < 0.02:
            order.append(rows)
            return node(centre, rows, start, [])
        children, loose, at = [], [], start
        while len(rows):
            heads = rows[:128]
            near = x[rows] @ x[heads].T >= 1 - reach * reach / 2
            free = np.ones(len(rows), bool)
            for k in range(len(heads)):
                if free[k]:
                    own = near[:, k] & free
                    own[k] = True
                    free &= ~own
                    if own.sum() >= LEAF_ROWS:
                        children.append(grow(rows[own], reach, at))
                        at = children[-1].end
                    else:
                        loose.append(rows[own])
            rows = rows[free]
        if loose:
            rest = np.concatenate(loose)
            order.append(rest)
            children.append(node(centre, rest, at, []))
        return node(centre, whole, start, children)

    root = grow(np.arange(len(x)), 4.0, 0)
    return np.concatenate(order), root


def near_leaves(a: Node, b: Node, reach: float, same: bool) -> Iterator[tuple[Node, Node]]:
    """Pairs of leaves that may hold vectors within ``reach`` of each other."""
    if not same and np.linalg.norm(a.centre - b.centre) > a.radius + b.radius + reach:
        return
    if same and a.children:
        for i, child in enumerate(a.children):
            yield from near_leaves(child, child, reach, True)
            for other in a.children[i + 1 :]:
                yield from near_leaves(child, other, reach, False)
    elif a.children and (a.radius >= b.radius or not b.children):
        for child in a.children:
            yield from near_leaves(child, b, reach, False)
    elif b.children:
        for child in b.children:
            yield from near_leaves(a, child, reach, False)
    else:
        yield a, b


def _linked(raw_a: np.ndarray, raw_b: np.ndarray, a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Which rows of two blocks have a cosine of at least ``least``; what single
    precision can't decide is computed again in double precision."""
    cosines = a @ b.T
    links = cosines >= least
    i, j = np.nonzero(np.abs(cosines - least) < SLACK)
    links[i, j] = (unit(raw_a[i]) * unit(raw_b[j])).sum(axis=1) >= least if len(i) else False
    return links


def _joined(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For linked rows and columns, the first column that each is joined to."""
    columns, none = np.arange(links.shape[1]), links.shape[1]
    while True:
        rows = np.where(links, columns, none).min(axis=1)
        now = np.minimum(columns, np.where(links, rows[:, None], none).min(axis=0))
        if (now == columns).all():
            return rows, columns
        columns = now


def _compare(first: dict, second: dict, least: float) -> pd.DataFrame:
    """Number of links of each vector of two blocks, and links that span them."""
    same = first["block"] == second["block"]
    sides = []
    for s in (first, second):
        raw = unpacked(s["vectors"], len(s["ids"]) // 8)
        sides.append((np.frombuffer(s["ids"], np.int64), np.frombuffer(s["copies"], np.int64), raw, unit(raw).astype(np.float32), pickle.loads(s["tree"])))
    (ids_a, copies_a, raw_a, a, tree_a), (ids_b, copies_b, raw_b, b, tree_b) = sides
    counts_a, counts_b, spans = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64), []
    reach = float(np.sqrt(2 - 2 * least))
    for p, q in near_leaves(tree_a, tree_b, reach, same):
        for low in range(p.start, p.end, 1024):
            i, j = slice(low, min(low + 1024, p.end)), slice(q.start, q.end)
            links = _linked(raw_a[i], raw_b[j], a[i], b[j], least)
            inside = same and p.start == q.start
            if inside:
                links[np.arange(i.stop - low), np.arange(i.stop - low) + low - p.start] = False
            rows, columns = np.flatnonzero(links.any(axis=1)), np.flatnonzero(links.any(axis=0))
            if not len(rows):
                continue
            links = links[np.ix_(rows, columns)]
            counts_a[low + rows] += links @ copies_b[j][columns]
            if not inside:
                counts_b[q.start + columns] += links.T @ copies_a[i][rows]
            row_to, column_to = _joined(links)
            heads = ids_b[j][columns]
            spans += [np.stack([ids_a[i][rows], heads[row_to]]), np.stack([heads, heads[column_to]])]
    found = [pd.DataFrame({"vec_id": ids[n > 0], "n": n[n > 0]}) for ids, n in ((ids_a, counts_a), (ids_b, counts_b))]
    if spans:
        pairs = np.unique(np.concatenate(spans, axis=1), axis=1)
        found.append(pd.DataFrame({"vec_id": pairs[0], "other": pairs[1]})[pairs[0] != pairs[1]])
    return pd.concat(found).reindex(columns=["vec_id", "n", "other"]).astype("Int64")


def _blocks(distinct: DataFrame) -> DataFrame:
    """Distinct vectors in blocks below the top nodes, each with its own tree.

    A top node that holds more than a block is dealt over several blocks."""
    total = distinct.count()
    wanted = min(TOP_NODES, total // BLOCK_ROWS + 1)
    heads = distinct.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(1, total // (4 * wanted)))) == 0).select("dim", "embedding").limit(wanted).collect()
    centres = {d: unit(np.array([h["embedding"] for h in heads if h["dim"] == d])) for d in {h["dim"] for h in heads}}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, part in batch.groupby("dim"):
                nearest = (unit(matrix(part["embedding"])) @ centres[dim].T).argmax(axis=1) if dim in centres else 0
                yield part.assign(cell=nearest)

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        raw = matrix(rows["embedding"])
        order, tree = cover_tree(unit(raw).astype(np.float32))
        ids, copies = (rows[c].to_numpy(np.int64)[order].tobytes() for c in ("vec_id", "copies"))
        head = rows.iloc[0]
        return pd.DataFrame(
            [(f"{head['dim']}-{head['cell']}-{head['part']}", head["dim"], tree.centre.tolist(), tree.radius, ids, copies, packed(raw[order]), pickle.dumps(tree))],
            columns=["block", "dim", "centre", "radius", "ids", "copies", "vectors", "tree"],
        )

    placed = save(distinct.mapInPandas(place, "vec_id long, embedding array<double>, dim int, copies long, cell int"), "placed-vectors")
    sizes = placed.groupBy("dim", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    dealt = placed.join(sizes, ["dim", "cell"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")))
    schema = "block string, dim int, centre array<double>, radius double, ids binary, copies binary, vectors binary, tree binary"
    return save(dealt.groupBy("dim", "cell", "part").applyInPandas(pack, schema), "vector-blocks")


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Vectors link if their cosine, in double precision, is at least
    ``min_cosine``. ``n_links`` counts the rows linked directly,
    ``component_id`` is the smallest vec_id that links lead to, and ``kept`` is
    true for that row. Equal vectors are compared once and counted as often as
    they occur. Null or zero vectors and those with a null or non-finite
    component link with nothing; vectors of different length never link. A null
    vec_id counts as the largest id. Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    rows = numbered(vectors)
    # Numbered anew, since different vectors may share an id.
    distinct = rows.groupBy("embedding", "dim").agg(F.min("vec_id").alias("low"), F.count("*").alias("copies"))
    distinct = save(distinct.select(F.monotonically_increasing_id().alias("vec_id"), "embedding", "dim", "copies", "low"), "distinct-vectors")
    blocks = _blocks(distinct.drop("low"))
    reach = float(np.sqrt(2 - 2 * min_cosine)) + SLACK
    nodes = blocks.select("dim", "block", "centre", "radius")
    first, second = (nodes.toDF("dim", *(f"{c}_{side}" for c in nodes.columns[1:])) for side in "ab")
    apart = F.sqrt(F.aggregate(F.zip_with("centre_a", "centre_b", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x))
    near = (F.col("block_a") == F.col("block_b")) | ((F.col("block_a") < F.col("block_b")) & (apart <= F.col("radius_a") + F.col("radius_b") + reach))
    pairs = save(first.join(second, "dim").where(near).select("block_a", "block_b"), "node-pairs")
    sides = pairs.select("block_a", "block_b", F.explode(F.array_distinct(F.array("block_a", "block_b"))).alias("block"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = rows.sort_values("block").to_dict("records")
        return _compare(found[0], found[-1], min_cosine)

    columns = ["block_a", "block_b", "block", "dim", "ids", "copies", "vectors", "tree"]
    found = save(blocks.join(sides, "block").select(columns).groupBy("block_a", "block_b").applyInPandas(compare, "vec_id long, n long, other long"), "vector-links")
    counts = found.where("n IS NOT NULL").groupBy("vec_id").agg(F.sum("n").alias("n"))
    roots = smallest_reachable(found.where("other IS NOT NULL").select("vec_id", "other")).withColumnRenamed("node", "vec_id")
    placed = distinct.join(counts, "vec_id", "left").join(roots, "vec_id", "left").select(
        "embedding", "low", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "vec_id").alias("root")
    )
    lowest = save(placed.groupBy("root").agg(F.min("low").alias("component_id")), "smallest-ids")
    placed = placed.join(lowest, "root").drop("root", "low")
    linked = rows.join(placed, "embedding").select("vec_id", "n_links", "component_id")
    alone = vectors.where(~usable()).select(id_or_last(F.col("vec_id")).alias("vec_id"))
    result = linked.unionByName(alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_vector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_vectors(read_embeddings(spark, data_dir))

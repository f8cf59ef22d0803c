"""Mixing sources to target weights by systematic sampling.

Each document of a source is worth the same expected number of copies. Their
running sum over the source, started at one random offset, is cut at whole
numbers, and a document is taken once for each cut it crosses. Documents run by
size, so the words taken stay near the target as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.llm.common import WORD_PATTERN, read_documents, save

WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
CHUNK_ROWS = 500
MAX_CHUNKS = 4096
DRAWS = 32


def word_count(text: Column) -> Column:
    """Words between ASCII white space; zero for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """(source, n, source_size, target, copies) for a table (source, size).

    Sources in code-point order, null last, get the weights in turn. Together
    the targets equal all sizes. No target exceeds ``max_repeats`` times its
    source's size: what is above goes to the other sources by weight. In order
    of room per weight the full sources come first, so the share of one unit
    of weight is the largest that any starting point of the rest gives.
    """
    table = sizes.groupBy("source").agg(F.count("*").alias("n"), F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    table = table.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    table = table.withColumn("room", F.col("source_size") * F.lit(float(max_repeats)))
    rest = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(0, Window.unboundedFollowing)
    before = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    table = table.withColumn("unit", left / F.sum("weight").over(rest)).withColumn("unit", F.max("unit").over(everything))
    target = F.least(F.col("weight") * F.col("unit"), F.col("room"))
    copies = F.when(F.col("source_size") > 0, F.least(target / F.col("source_size"), F.lit(float(max_repeats)))).otherwise(0.0)
    return table.select("source", "n", "source_size", target.alias("target"), copies.alias("copies"))


def copies_to_take(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS, seed: int = 42
) -> DataFrame:
    """(row, size, source_size, target, n_copies): each row of ``docs`` as a
    struct and how often the mix takes it.

    A source is dealt into chunks by document hash, and its running sum goes
    through them one after the other. Chunks are ordered by doubling size, up and down in
    turn, so large documents stand next to each other. The offset is the one of
    DRAWS random offsets that brings the words taken nearest to the target; it
    depends on the rows and ``seed`` only, so reruns agree.

    A null text has size zero, a null source is a source of its own, repeated
    rows are taken each on its own account, and a source without words has
    target zero.
    """
    sized = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        "doc_id",
        F.col("source").alias("of"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64("text").alias("text_hash"),
    )
    targets = source_targets(sized.select(F.col("of").alias("source"), "size"), weights, max_repeats)
    targets = save(targets.withColumn("chunks", F.least(F.ceil(F.col("n") / CHUNK_ROWS), F.lit(MAX_CHUNKS))), "source-targets")

    def dealt(rows: DataFrame) -> DataFrame:
        joined = rows.join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source")
        return joined.withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("chunks")))

    earlier = Window.partitionBy("source").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt(sized.select("of", "doc_id")).groupBy(F.col("of").alias("source"), F.col("chunk").alias("at")).agg(F.count("*").alias("n_chunk"))
    bases = save(counts.select("source", "at", F.coalesce(F.sum("n_chunk").over(earlier), F.lit(0)).alias("base")), "chunk-bases")

    def placed(rows: DataFrame) -> DataFrame:
        band = F.floor(F.log2(F.col("size") + 1))
        band = F.when(F.col("chunk") % 2 == 0, band).otherwise(-band)
        rank = F.row_number().over(Window.partitionBy("of", "chunk").orderBy(band, F.xxhash64("doc_id"), "doc_id", "size", "text_hash"))
        ranked = dealt(rows).withColumn("rank", rank)
        ranked = ranked.join(bases, F.col("of").eqNullSafe(F.col("source")) & (F.col("chunk") == F.col("at"))).drop("source", "at")
        return ranked.withColumn("end", F.col("base") + F.col("rank"))

    def crossed(offset: Column) -> Column:
        return (F.floor(F.col("end") * F.col("copies") + offset) - F.floor((F.col("end") - 1) * F.col("copies") + offset)).cast("int")

    offsets = [F.pmod(F.xxhash64(F.coalesce("of", F.lit("")), F.lit(seed + k)), F.lit(1 << 20)) / float(1 << 20) for k in range(DRAWS)]
    misses = placed(sized.select("of", "doc_id", "size", "text_hash")).groupBy(F.col("of").alias("source")).agg(
        *(F.abs(F.sum(F.col("size") * crossed(o)) - F.first("target")).alias(f"miss_{k}") for k, o in enumerate(offsets))
    )
    missed = F.array(*(F.col(f"miss_{k}") for k in range(DRAWS)))
    chosen = save(misses.select("source", F.array_position(missed, F.array_min(missed)).cast("int").alias("draw")), "offsets")
    taken = placed(sized).join(chosen, F.col("of").eqNullSafe(F.col("source")))
    n_copies = crossed(F.element_at(F.array(*offsets), F.col("draw")))
    return taken.select("row", "size", "source_size", "target", n_copies.alias("n_copies"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS, seed: int = 42) -> DataFrame:
    """``docs`` as the mix takes it: rows left out, kept or repeated so that the
    words of each source come near its target (see ``copies_to_take``)."""
    taken = copies_to_take(docs, weights, max_repeats, seed).where("n_copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "n_copies"))).select("row.*")


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document, with its source's target."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    taken = copies_to_take(docs).select(F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("n_copies")).alias("taken"))
    return taken

"""How far the vocabulary of each source departs from its language and from the
other sources of that language.

Terms are counted in columnar form inside the tasks. The counts are merged into
shards of some thousand terms, each with one column per source, and every shard
adds its part to the divergences. All numbers are whole, so the result depends
neither on the order of the rows nor on how they are spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.llm.common import read_documents, save
from kerbside.session import ship_package

# Everything in ASCII that is no letter separates terms.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCUMENTS = 3
TOP_TERMS = 200
UNIT = 1_000_000_000
SHARD_TERMS = 4096
SLICE_BYTES = 16 << 20
HELD_ROWS = 500_000
NO_ROWS = {"source": pa.array([], pa.string()), "part": pa.array([], pa.string()), "item": pa.array([], pa.string()), "value": pa.array([], pa.int64())}
COUNTS = "lang string, source string, term string, n long, n_docs long"


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about SLICE_BYTES of text each, at least one row."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(sizes)]):
        yield batch.slice(start, end - start)


def count_terms(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents of each term by language and source. A null
    term counts the documents of each group, those without terms included."""
    groups = pa.table({c: pc.fill_null(batch[c], "") for c in ("lang", "source")})
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(batch["text"], "")), SEPARATORS)
    terms = pc.list_flatten(split).dictionary_encode()
    rows = pa.table({"row": pc.list_parent_indices(split), "code": terms.indices})
    by_row = rows.group_by(["row", "code"]).aggregate([([], "count_all")])
    found = groups.take(by_row["row"]).append_column("term", terms.dictionary.take(by_row["code"].combine_chunks()))
    found = found.append_column("n", by_row["count_all"]).filter(pc.not_equal(found["term"], ""))
    documents = groups.append_column("term", pa.nulls(len(groups), pa.string())).append_column("n", pa.repeat(pa.scalar(0, pa.int64()), len(groups)))
    return pa.concat_tables([found, documents]).group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ([], "count_all")])


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merged(tables: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(tables).group_by(["lang", "source", "term"]).aggregate([("n_sum", "sum"), ("count_all", "sum")]).rename_columns(
            {"n_sum_sum": "n_sum", "count_all_sum": "count_all"}
        )

    held: list[pa.Table] = []
    for batch in batches:
        for part in slices(batch):
            held.append(count_terms(part))
            if sum(map(len, held)) > HELD_ROWS:
                held = [merged(held)]
                if len(held[0]) > HELD_ROWS // 2:
                    yield from held.pop().rename_columns(["lang", "source", "term", "n", "n_docs"]).to_batches()
    if held:
        yield from merged(held).rename_columns(["lang", "source", "term", "n", "n_docs"]).to_batches()


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * (counts + 1) / totals), by long division in steps that
    64-bit integers hold."""
    rest, found = counts + 1, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        found = found * 1000 + rest // totals
        rest %= totals
    return found + 1


def excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _shard_divergences(shard: dict, top: int) -> pa.Table:
    """What one shard adds to the divergence of each pair of sources, and its
    terms that stand out most in each source."""
    sources, terms, cells = shard["sources"].values, shard["terms"].values.to_pylist(), shard["cells"].values
    counts = np.zeros((len(sources), len(terms)), np.int64)
    filled = pc.list_flatten(cells)
    counts[pc.index_in(filled.field("source"), sources), pc.list_parent_indices(cells)] = filled.field("n")
    totals, n_terms = np.asarray(shard["totals"].values), shard["n_terms"].as_py()
    p = shares(counts, totals[:, None] + n_terms)
    q = shares(np.asarray(shard["lang_n"].values), totals.sum() + n_terms)
    names, out = sources.to_pylist(), []
    for i, source in enumerate(names):
        out += [(source, "pair", other, int(excess(p[i], p[k]).sum())) for k, other in enumerate(names) if k != i]
        high = np.flatnonzero((counts[i] > 0) & (p[i] > q))
        ranked = sorted(zip((-excess(p[i, high], q[high])).tolist(), [terms[j] for j in high]))
        out += [(source, "term", term, -value) for value, term in ranked[:top]]
    found = pa.table(dict(zip(["source", "part", "item", "value"], map(list, zip(*out)))) if out else NO_ROWS)
    return found.add_column(0, "lang", pa.repeat(shard["lang"], len(found)))


def source_divergences(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) of every source of a language.

    Terms are runs of letters, where every character beyond ASCII counts as one;
    those in at least ``min_documents`` documents of a language are compared.
    p is a term's smoothed share in parts of UNIT, and (p - q)² / q, rounded
    down, is how far it lies from q. Part ``pair`` adds this up over all terms
    for every other source of the language. Part ``term`` lists the ``top``
    terms that a source has more often than its language.

    Null texts, languages and sources count as empty strings. Repeated rows
    count as often as they stand in the table; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    partial = docs.select("lang", "source", "text").mapInArrow(_partial_counts, COUNTS)
    by_source = save(partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")), "term-counts")
    cells = F.collect_list(F.struct("source", "n")).alias("cells")
    merged = by_source.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("n_docs"), cells)
    kept = save(merged.where(F.col("n_docs") >= min_documents).drop("n_docs"), "kept-terms")

    totals = kept.select("lang", F.explode("cells").alias("cell")).groupBy("lang", "cell.source").agg(F.sum("cell.n").alias("n"))
    groups = by_source.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").fillna(0, ["n"])
    per_lang = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("groups"))
    n_terms = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"))
    langs = save(per_lang.join(n_terms, "lang").select("lang", "n_terms", F.col("groups.source").alias("sources"), F.col("groups.n").alias("totals")), "language-totals")

    shard = F.pmod(F.xxhash64("term"), F.ceil(F.col("n_terms") / SHARD_TERMS))
    placed = kept.join(langs.select("lang", "n_terms"), "lang").withColumn("shard", shard)
    columns = [F.collect_list(F.struct("term", "lang_n", "cells")).alias("x")]
    shards = placed.groupBy("lang", "shard").agg(*columns).join(langs, "lang")
    shards = shards.select("lang", "n_terms", "sources", "totals", F.col("x.term").alias("terms"), F.col("x.lang_n").alias("lang_n"), F.col("x.cells").alias("cells"))

    def divergences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from _shard_divergences({name: batch[name][i] for name in batch.schema.names}, top).to_batches()

    parts = shards.mapInArrow(divergences, "lang string, source string, part string, item string, value long")
    # Languages without any kept term have no shards; their sources don't differ.
    others = groups.select("lang", F.col("source").alias("item"))
    even = groups.join(n_terms, "lang", "left_anti").join(others, "lang").where("source != item")
    even = even.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    summed = parts.unionByName(even).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))


def source_divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergences between the sources of each language of a corpus."""
    return source_divergences(read_documents(spark, data_dir))

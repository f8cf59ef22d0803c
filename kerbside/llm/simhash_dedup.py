"""Near-duplicate documents by SimHash, whatever the size of their groups.

Two fingerprints that differ in at most three of 64 bits differ in at most one
bit of their first or of their second half. Each half is therefore indexed 32
times, each time with one bit left out: fingerprints within reach of each
other share at least one such variant, and an equality join finds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.common import LAST_ID, id_or_last, read_documents, save
from kerbside.llm.components import smallest_reachable, spanning_links
from kerbside.session import default_parallelism, ship_package

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
LARGE_GROUP = 64
TILE = 2048


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text: bit b is set if more than half of the hashes
    of its word shingles have it. A text without words has fingerprint zero."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1 :].tolist())], "<u8")
    set_in = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        set_in += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_in * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, fingerprint) of every row."""
    ship_package(docs.sparkSession)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"key": batch["key"], "text_hash": batch["text_hash"], "fingerprint": prints.view(np.int64)})

    known = docs.select(id_or_last(F.col("doc_id")).alias("key"), F.xxhash64("text").alias("text_hash"), "text")
    found = known.mapInPandas(rows, "key long, text_hash long, fingerprint long")
    return found.select(F.nullif("key", F.lit(LAST_ID)).alias("doc_id"), "text_hash", "fingerprint")


def _variants(prints: DataFrame) -> DataFrame:
    """64 rows for each fingerprint: half and bit left out, and what remains."""
    half = "if(b < 32, fingerprint & 4294967295L, shiftrightunsigned(fingerprint, 32))"
    return prints.selectExpr("fingerprint", "explode(sequence(0, 63)) AS b").selectExpr(
        "fingerprint", f"shiftleft(cast(b AS long), 32) | ({half} & ~shiftleft(1L, b % 32)) AS variant"
    )


def _finer(crowded: DataFrame) -> DataFrame:
    """Members of a crowded variant again, by the quarters of their other half.

    The other halves differ in at most three bits too, so one of their quarters
    differs in at most one. At most 2 ** 18 fingerprints share a finer variant.
    """
    other = "if(shiftright(variant, 32) < 32, shiftrightunsigned(fingerprint, 32), fingerprint & 4294967295L)"
    quarter = f"if(q < 16, {other} & 65535L, shiftright({other}, 16))"
    return crowded.selectExpr("fingerprint", "variant", "explode(sequence(0, 31)) AS q").selectExpr(
        "fingerprint", f"struct(variant, q, {quarter} & ~shiftleft(1L, q % 16) AS rest) AS variant"
    )


def _group_links(groups: DataFrame, max_bits: int) -> DataFrame:
    """Links that span the near fingerprints of each group, never all pairs."""

    def links(members: np.ndarray) -> Iterator[tuple[int, int]]:
        for low in range(0, len(members), TILE):
            for other in range(low, len(members), TILE):
                a, b = members[low : low + TILE], members[other : other + TILE]
                i, j = np.nonzero(np.bitwise_count(a[:, None] ^ b[None, :]) <= max_bits)
                yield from zip(a[i].tolist(), b[j].tolist())

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [x for g in batch["members"] for x in spanning_links(links(np.asarray(g)))]
            yield pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    return groups.select("members").mapInPandas(rows, "a long, b long")


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links that join all distinct fingerprints within ``max_bits`` (at
    most 3) of each other, directly or through others."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3: a half may differ in one bit only")
    variants = _variants(prints.repartition(default_parallelism(prints.sparkSession), "fingerprint"))
    shared = save(
        variants.groupBy("variant")
        .agg(F.count("*").alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
        .where(f"n > 2 OR n = 2 AND bit_count(a ^ b) <= {max_bits}"),
        "shared-variants",
    )
    members = save(variants.join(shared.where("n > 2").select("variant", "n"), "variant"), "variant-members")
    usual = members.where(F.col("n") <= LARGE_GROUP).groupBy("variant").agg(F.collect_list("fingerprint").alias("members"))
    finer = _finer(members.where(F.col("n") > LARGE_GROUP)).groupBy("variant").agg(F.collect_list("fingerprint").alias("members"))
    groups = usual.select("members").unionByName(finer.where("size(members) > 1").select("members"))
    return shared.where("n = 2").select("a", "b").unionByName(_group_links(groups, max_bits))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component_id, root) of every row.

    ``component_id`` is the smallest doc_id that links reach, the document's own
    included, and ``root`` a fingerprint that names the group; documents link if
    their fingerprints differ in at most ``max_bits`` bits. Texts are compared
    without the case of A-Z, by words between ASCII white space. Null, empty and
    blank texts have fingerprint zero and link like any other. A null doc_id
    stays null and is never the smallest, unless its whole group has none.
    Other columns are ignored.
    """
    prints = save(fingerprints(docs, shingle_words), "fingerprints")
    distinct = save(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low")), "distinct-fingerprints")
    roots = smallest_reachable(fingerprint_links(distinct.select("fingerprint"), max_bits))
    placed = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = placed.groupBy("root").agg(F.min("low").alias("component_id"))
    placed = placed.join(lowest, "root").select("fingerprint", "root", "component_id")
    return prints.join(placed, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id", "root")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row for each near-duplicate group, that of its smallest
    doc_id; if several rows share that id, the one with the smallest text hash,
    and one of rows that are equal in both."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits).select("root", id_or_last(F.col("doc_id")).alias("key"), "text_hash")
    first = groups.groupBy("root").agg(F.min(F.struct("key", "text_hash")).alias("first")).select("first.*")
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), id_or_last(F.col("doc_id")).alias("key"), F.xxhash64("text").alias("text_hash"))
    return keyed.join(first, ["key", "text_hash"]).dropDuplicates(["key", "text_hash"]).select("row.*")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicate_groups(read_documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

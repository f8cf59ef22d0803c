"""Removal of lines that many documents share, such as menus and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.common import keyed_texts, read_documents, save

BLANKS = " \t\n\x0b\x0c\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_CHARS = 20
MIN_DOCUMENTS = 3


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without ASCII white space around it
    and without regard to the case of ASCII letters."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), CAPITALS, SMALL)


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the ascending positions in ``dropped``: the
    stretches between them, joined again."""
    ends = F.array_append(dropped, F.size(lines))
    before = F.array_prepend(dropped, F.lit(-1))
    return F.flatten(F.transform(ends, lambda end, i: F.slice(lines, F.get(before, i) + 2, end - F.get(before, i) - 1)))


def drop_common_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Drop lines that occur in at least ``min_documents`` documents, except in
    the document with the largest doc_id among them.

    Only lines whose key has ``min_chars`` characters or more are compared.
    Returns text (what is left, joined by line breaks), n_lines and n_dropped,
    and the other columns in ``row``.

    A null or empty text is one empty line. Rows equal in doc_id and text count
    as one document. A missing doc_id counts as the largest, and all documents
    that share the largest one keep the line.
    """
    texts = keyed_texts(docs)
    lines = texts.select("key_id", "key_hash", F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
    keyed = lines.withColumn("key", line_key(F.col("line"))).where(F.length("key") >= min_chars)
    keyed = save(keyed.select("key_id", "key_hash", "position", F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b")), "lines")
    once = keyed.select("a", "b", "key_id", "key_hash").distinct()
    common = once.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.max("key_id").alias("keeper"))
    # Saved first, so that Spark can split the join where one line is very common.
    common = save(common.where(F.col("n") >= min_documents).select("a", "b", "keeper"), "common-lines")
    dropped = keyed.join(common, ["a", "b"]).where("key_id != keeper")
    dropped = save(dropped.groupBy("key_id", "key_hash").agg(F.sort_array(F.collect_set("position")).alias("dropped")), "dropped-lines")
    found = texts.join(dropped.hint("merge"), ["key_id", "key_hash"], "left").withColumn("lines", F.split("text", "\n", -1))
    return found.select(
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(_without(F.col("lines"), F.col("dropped")), "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        "row",
    )


def common_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses, and a digest of what is left."""
    found = drop_common_lines(read_documents(spark, data_dir))
    return found.select("row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

"""Removal of long word passages that an earlier document already has.

The windows of ``length`` words are the edges of a de Bruijn graph whose nodes
are the windows one word shorter. Edges that follow each other and share an
anchor (see ``windows``) are compacted into one path. A join brings all
occurrences of a path together: while every occurrence of its anchor reads the
same, the path does not branch and is decided as a whole. Where paths branch,
their source coordinates (document and first word) lead back to the text, and
each edge is compared on its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.common import keyed_texts, read_documents, save
from kerbside.llm.windows import covered, run_table, with_spans, word_bounds

LENGTH = 50
ANCHOR = 16


def repeated_passages(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """(key_id, key_hash, first, count): runs of windows, each of which also
    starts in a document with a smaller id."""
    texts = keyed_texts(docs)
    paths = save(run_table(texts, word_bounds, length, anchor).drop("place"), "paths")
    anchors = (
        paths.groupBy("anchor")
        .agg(F.min("key_id").alias("low"), F.max("key_id").alias("high"), (F.min("print") != F.max("print")).alias("branches"))
        .where("low < high")
        .select("anchor", "branches")
    )
    shared = save(paths.join(anchors, "anchor"), "shared-paths")
    earliest = shared.groupBy("anchor", "print").agg(F.min("key_id").alias("low"))
    placed = save(shared.join(earliest, ["anchor", "print"]), "placed-paths")
    whole = placed.where("key_id > low").select("key_id", "key_hash", "first", "count")
    edges = save(_edges(texts, placed.where("key_id = low and branches"), length), "edges")
    sources = edges.groupBy("print", "check").agg(F.min("key_id").alias("low"), F.max("key_id").alias("high")).where("low < high")
    single = edges.join(sources, ["print", "check"]).where("key_id > low")
    return whole.unionByName(single.select("key_id", "key_hash", "first", F.lit(1).alias("count")))


def _edges(texts: DataFrame, paths: DataFrame, length: int) -> DataFrame:
    """The single windows of some paths, read from the texts: their first word
    and two fingerprints of their words."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, h, text, firsts, counts in batch[["key_id", "key_hash", "text", "first", "count"]].itertuples(index=False):
                data, starts, ends = word_bounds(text)
                at = np.unique(np.concatenate([np.arange(f, f + c) for f, c in zip(firsts, counts)]))
                words = [data[a:b] for a, b in zip(starts[at].tolist(), ends[at + length - 1].tolist())]
                halves = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.int64).reshape(-1, 2)
                yield pd.DataFrame({"key_id": i, "key_hash": h, "print": halves[:, 0], "check": halves[:, 1], "first": at})

    return with_spans(texts, paths, "inner").mapInPandas(rows, "key_id long, key_hash long, print long, check long, first int")


def remove_passages(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """Every document without the passages that an earlier document has.

    Words are runs of characters other than ASCII white space. Each word that
    lies in a window of ``length`` words whose word sequence also starts in a
    document with a smaller ``doc_id`` is removed; windows are judged on the
    input. Returns (row, text, n_words, n_removed, kept_sha256), one row for
    each input row: ``row`` holds the other columns as they were, ``text`` the
    kept words joined by one space, or the text as it was if nothing goes.

    A null text has no words and becomes empty; texts shorter than a window
    stay whole; a null id counts as the largest id; rows with the same id never
    remove each other.
    """

    @F.pandas_udf("text string, n_words long, n_removed long, kept_sha256 string")
    def kept(texts: pd.Series, firsts: pd.Series, counts: pd.Series) -> pd.DataFrame:
        out = []
        for text, first, count in zip(texts, firsts, counts):
            words = text.encode("utf-8", "surrogatepass").split()
            n = len(words)
            if first is not None:
                gone = covered(n, first, count, length)
                words = [w for w, g in zip(words, gone.tolist()) if not g]
            left = b" ".join(words)
            out.append((text if len(words) == n else left.decode("utf-8", "replace"), n, n - len(words), hashlib.sha256(left).hexdigest()))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed", "kept_sha256"])

    found = with_spans(keyed_texts(docs), repeated_passages(docs, length, anchor), "left")
    return found.select("row", kept("text", "first", "count").alias("kept")).select("row", "kept.*")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document as repeats of earlier documents."""
    return remove_passages(read_documents(spark, data_dir)).select("row.doc_id", "n_words", "n_removed", "kept_sha256")

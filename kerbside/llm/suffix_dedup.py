"""Removal of byte strings that occur more than once in a corpus.

Runs of windows that share an anchor (see ``windows``) send equal strings to
the same place. Runs that read the same throughout are repeats as they stand.
Where an anchor has runs that differ, one of each kind goes to a bucket, and a
Burrows-Wheeler transform of the bucket's strings shows which windows agree.
The transform is built column by column: each round puts one more symbol of
every string, from its right end, at its place among those before, in files
that are read and written from front to back.

An anchor with very many runs, such as that of a passage many documents quote,
would overfill a bucket. Fingerprints of its runs' windows are counted instead,
block by block and, where blocks differ, one by one.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest
from xxhash import xxh3_64_intdigest as digest

from kerbside.llm.common import keyed_texts, read_documents, save
from kerbside.llm.windows import byte_bounds, covered, run_table, with_spans

LENGTH = 200
ANCHOR = 100
BUCKET_STRINGS = 1500
BUCKET_WINDOWS = 100_000
CROWDED = 1500
BLOCK = 8
PRINT = 16
END = 0xFF  # no byte of UTF-8 text


def repeated_windows(strings: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """(string number, start) of every ``length``-byte window that some other
    place of the strings has too.

    Rows stand for suffixes in sorted order, in two files. ``links`` holds a
    suffix's first byte and, in its low bits, the row of the suffix without it:
    the transform seen from the other side. Both together rise from row to row.
    ``common`` is the number of bytes shared with the row before. A round puts
    one symbol in front of the newest suffix of each unfinished string, finds
    its place by ``links``, and renews ``common`` where rows have a new neighbour.
    """
    m = len(strings)
    sizes = np.fromiter(map(len, strings), np.int64, m)
    width = int(sizes.max())
    text = np.full((width + 1, m), END, np.uint8)
    for i, s in enumerate(strings):
        text[width + 1 - len(s) :, i] = np.frombuffer(s, np.uint8)
    total = int(sizes.sum()) + m
    bits = total.bit_length()
    kind = np.int32 if bits < 24 else np.int64
    with tempfile.TemporaryDirectory() as folder:
        files, spare = ([np.memmap(os.path.join(folder, f"{name}-{k}"), kind, "w+", shape=total + 1) for name in ("links", "common")] for k in range(2))
        files[0][:m], files[1][: m + 1] = -1, 0
        n, rows, who = m, np.arange(m), np.arange(m)
        for column in range(width, -1, -1):
            symbols = text[column, who]
            order = np.argsort(symbols, kind="stable")
            order = order[: np.searchsorted(symbols[order], END)]
            if not len(order):
                break
            who = who[order]
            link = (symbols[order].astype(kind) << bits) | rows[order].astype(kind)
            (links, common), (new_links, new_common) = files, spare
            places = np.searchsorted(links[:n], link)
            new = places + np.arange(len(link))
            old = np.ones(n + len(new), bool)
            old[new] = False
            new_links[: len(old)][old], new_links[new] = links[:n], link
            new_common[: len(old)][old] = common[:n]
            _renew_common(new_links[: len(old)], common, new_common, new, bits)
            moved = np.repeat(np.arange(len(new) + 1, dtype=kind), np.diff(places, prepend=0, append=n))
            new_links[m : len(old)] += moved.take(new_links[m : len(old)] & ((1 << bits) - 1), mode="clip")
            n, files, spare, rows = len(old), spare, files, new
        same = files[1][: n + 1] >= length
        string, size = _suffixes(files[0][:n], m, bits)
        hits = np.flatnonzero(same[:-1] | same[1:])
        return string[hits], sizes[string[hits]] - size[hits]


def _renew_common(links: np.ndarray, before: np.ndarray, common: np.ndarray, new: np.ndarray, bits: int) -> None:
    """Set ``common`` for new rows and the rows after them.

    Two suffixes with the same first byte share one byte more than the suffixes
    that follow it, and those share the least of ``before`` between their rows.
    """
    after = new[np.diff(new, append=len(links)) > 1] + 1
    rows = np.concatenate((new, after))
    low, high = links[rows - 1], links[rows]
    alike = low >> bits == high >> bits
    common[rows] = 0
    common[len(links)] = 0
    rows, low, high = rows[alike], low[alike], high[alike]
    if len(rows):
        bounds = np.stack((low, high), axis=1) & ((1 << bits) - 1)
        order = np.argsort(-bounds[:, 1])  # so that only the ranges themselves are read
        common[rows[order]] = np.minimum.reduceat(before, bounds[order].ravel() + 1)[::2] + 1


def _suffixes(links: np.ndarray, m: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """String number and size of each row's suffix, from the empty ones upwards."""
    longer = np.full(len(links), -1)
    longer[links[m:] & ((1 << bits) - 1)] = np.arange(m, len(links))
    string, size = np.zeros((2, len(links)), np.int64)
    who, rows, n = np.arange(m), np.arange(m), 0
    while len(rows):
        string[rows], size[rows] = who, n
        rows, n = longer[rows], n + 1
        who, rows = who[rows >= 0], rows[rows >= 0]
    return string, size


def _sides(string: bytes, place: int, anchor: int, length: int) -> tuple[int | None, int | None]:
    """Fingerprints of the bytes left and right of a string's anchor.

    A window holds the anchor and, on one side of it at least, half of its other
    bytes. Strings that agree on neither side share no window."""
    side, end = (length - anchor + 1) // 2, place + anchor
    left = digest(string[place - side : place]) >> 1 if place >= side else None
    return left, digest(string[end : end + side]) >> 1 if end + side <= len(string) else None


def _blocks(string: bytes, count: int, place: int, length: int, size: int) -> Iterator[tuple[int, int, bytes]]:
    """(first window, number of windows, fingerprints) of the blocks of a run.

    Blocks are ``size`` windows long and aligned to the anchor, so equal windows
    lie in blocks that match. The fingerprints, PRINT bytes each, are those of
    the block's bytes, of the bytes that all windows of a full block share, and
    of each window."""
    k = 0
    while k < count:
        last = place - (place - k) // size * size  # the last window of a full block
        n = min(last + 1, count) - k
        parts = [string[k : k + n + length - 1], string[last : last + length - size + 1], *(string[j : j + length] for j in range(k, k + n))]
        yield k, n, b"".join(map(xxh3_128_digest, parts))
        k += n


def _strings(texts: DataFrame, kinds: DataFrame, length: int, anchor: int) -> DataFrame:
    """The strings of runs to compare, each with its anchor as the route that
    equal windows share.

    A crowded anchor has too many runs for one bucket. Its runs become blocks
    of windows, with fingerprints instead of a string (see ``_blocks``).
    """

    def frame(out: list[tuple]) -> pd.DataFrame:
        found = pd.DataFrame(out, columns=["key_id", "key_hash", "route", "first", "count", "single", "string", "left", "right", "prints"])
        return found.astype({"left": "Int64", "right": "Int64"})

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for i, h, text, spans in batch[["key_id", "key_hash", "text", "runs"]].itertuples(index=False):
                data = text.encode("utf-8", "surrogatepass")
                for r in spans:
                    first, single = r["first"], r["single"]
                    string = data[first : first + r["count"] + length - 1]
                    if not r["crowded"]:
                        out.append((i, h, r["anchor"], first, r["count"], single, string, *_sides(string, r["place"], anchor, length), None))
                        continue
                    for k, n, prints in _blocks(string, r["count"], r["place"], length, min(BLOCK, length)):
                        out.append((i, h, h ^ (first + k), first + k, n, single, None, None, None, prints))
                    if len(out) >= BUCKET_WINDOWS:
                        yield frame(out)
                        out = []
            yield frame(out)

    lists = kinds.groupBy("key_id", "key_hash").agg(F.collect_list(F.struct("anchor", "first", "count", "place", "single", "crowded")).alias("runs"))
    schema = "key_id long, key_hash long, route long, first int, count int, single boolean, string binary, left long, right long, prints binary"
    return texts.join(lists, ["key_id", "key_hash"]).select("key_id", "key_hash", "text", "runs").mapInPandas(rows, schema)


def _matches(strings: DataFrame, length: int, buckets: int) -> DataFrame:
    """Repeated windows among strings that share a route, as runs of windows.

    Blocks of crowded anchors pass through undecided, with their fingerprints."""
    names = ["key_id", "key_hash", "first", "count", "prints"]

    def bucket(rows: pd.DataFrame) -> pd.DataFrame:
        undecided = rows["prints"].notna()
        return pd.concat([rows.loc[undecided, names], compared(rows[~undecided]).reindex(columns=names)])

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        alike = [rows[side].notna() & rows.duplicated(["route", side], keep=False) for side in ("left", "right")]
        rows = rows[alike[0] | alike[1]].reset_index(drop=True)
        if not len(rows):
            return pd.DataFrame({c: [] for c in ("key_id", "key_hash", "first", "count")})
        string, start = repeated_windows(rows["string"].tolist(), length)
        order = np.lexsort((start, string))
        string, start = string[order], start[order]
        first = np.flatnonzero(np.diff(string, prepend=-1) | (np.diff(start, prepend=-1) != 1))
        owner = rows.iloc[string[first]]
        count = np.diff(np.append(first, len(string)))
        found = pd.DataFrame({"key_id": owner["key_id"], "key_hash": owner["key_hash"], "first": owner["first"] + start[first], "count": count})
        return found[owner["single"].to_numpy(bool)]

    return (
        strings.withColumn("bucket", F.pmod(F.xxhash64("route"), F.lit(buckets)))
        .groupBy("bucket")
        .applyInPandas(bucket, "key_id long, key_hash long, first int, count int, prints binary")
    )


def _repeated_blocks(blocks: DataFrame) -> DataFrame:
    """Repeated windows among blocks of crowded anchors, as runs of windows.

    Equal blocks are repeats as they stand. One of each kind is compared window
    by window with the others that have the same bytes in common."""

    def print_at(place: int | Column) -> Column:
        return F.substring("prints", place * PRINT + 1, PRINT)

    def repeated(rows: DataFrame, name: str) -> DataFrame:
        return rows.join(rows.groupBy(name).agg(F.count("*").alias("n")).where("n > 1"), name)

    names = ["key_id", "key_hash", "first", "count"]
    blocks = blocks.withColumn("block", print_at(0))
    kinds = save(blocks.groupBy("block").agg(*(F.first(c).alias(c) for c in (*names, "prints"))), "byte-block-kinds")
    near = repeated(kinds.withColumn("core", print_at(1)), "core").withColumn("k", F.explode(F.sequence(F.lit(0), F.col("count") - 1)))
    single = near.select("key_id", "key_hash", (F.col("first") + F.col("k")).alias("first"), F.lit(1).alias("count"), print_at(F.col("k") + 2).alias("window"))
    return repeated(blocks, "block").select(names).unionByName(repeated(save(single, "byte-windows"), "window").select(names))


def repeated_strings(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """(key_id, key_hash, first, count): runs of windows that occur elsewhere too."""
    texts = keyed_texts(docs)
    found = save(run_table(texts, byte_bounds, length, anchor), "byte-runs")
    anchors = (
        found.groupBy("anchor")
        .agg(F.count("*").alias("n"), (F.min("print") != F.max("print")).alias("branches"))
        .where("n > 1")
        .select("anchor", "branches", (F.col("n") > CROWDED).alias("crowded"))
    )
    shared = save(found.join(anchors, "anchor"), "shared-byte-runs")
    kinds = save(
        shared.groupBy("anchor", "print").agg(
            F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("branches", "crowded", "key_id", "key_hash", "first", "count", "place"))
        ),
        "byte-run-kinds",
    )
    repeated = kinds.where("copies > 1").select("anchor", "print")
    whole = shared.join(repeated, ["anchor", "print"]).select("key_id", "key_hash", "first", "count")
    branching = kinds.where("branches").withColumn("single", F.col("copies") == 1)
    strings, windows = branching.agg(F.count_if(~F.col("crowded")), F.sum(F.when(F.col("crowded"), F.col("count")))).first()
    buckets = max(1, strings // BUCKET_STRINGS + (windows or 0) // BUCKET_WINDOWS)
    matches = save(_matches(_strings(texts, branching, length, anchor), length, buckets), "byte-run-matches")
    decided = matches.where("prints IS NULL").select(whole.columns)
    return whole.unionByName(decided).unionByName(_repeated_blocks(matches.where("prints IS NOT NULL")))


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """Every document without the byte strings that occur more than once.

    Texts are UTF-8 bytes. Each byte that lies in a ``length``-byte string that
    starts anywhere else too, in the same or another document, is removed;
    strings never cross documents, may overlap, and are judged on the input.
    Returns (row, kept, n_bytes, n_removed, n_spans, kept_sha256), one row for
    each input row: ``row`` holds the other columns, ``kept`` the remaining
    bytes, and ``n_spans`` counts the removed stretches.

    A null text is empty, and shorter texts stay whole. Null and repeated ids
    are no obstacle: every row counts as a document of its own.
    """

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def kept(texts: pd.Series, firsts: pd.Series, counts: pd.Series) -> pd.DataFrame:
        out = []
        for text, first, count in zip(texts, firsts, counts):
            data = text.encode("utf-8", "surrogatepass")
            gone = np.zeros(len(data), bool) if first is None else covered(len(data), first, count, length)
            left = np.frombuffer(data, np.uint8)[~gone].tobytes()
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
            out.append((left, len(data), len(data) - len(left), spans, hashlib.sha256(left).hexdigest()))
        return pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    found = with_spans(keyed_texts(docs), repeated_strings(docs, length, anchor), "left")
    return found.select("row", kept("text", "first", "count").alias("found")).select("row", "found.*")


def repeated_string_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from each document as strings that occur elsewhere too."""
    found = remove_repeated_strings(read_documents(spark, data_dir))
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")

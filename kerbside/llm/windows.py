"""Fixed-length windows of texts, grouped into runs that share an anchor.

Every window of ``length`` units (words or bytes) has one anchor: the short
string inside it with the smallest hash, the leftmost if several tie. The
anchor depends on the window's content alone, so equal windows have equal
anchors at the same place. Neighbouring windows mostly share their anchor and
form one run. A table of runs is about twenty times shorter than a table of
windows, yet says everything about which windows can be equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = 0x9E3779B97F4A7C15 | 1
CHUNK = 1 << 20
POSITION_BITS = 22


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE and its inverse modulo 2**64, to the powers 0 to size - 1."""
    inverse = pow(BASE, -1, 1 << 64)
    up, down = np.full(size, BASE, np.uint64), np.full(size, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each stretch of ``width`` values, by doubling."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def word_bounds(text: str) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The words of a text joined by single spaces, with each word's start and end."""
    words = text.encode("utf-8", "surrogatepass").split()
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)) if len(words) else ends
    return b" ".join(words), starts, ends


def byte_bounds(text: str) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text, each a unit of its own."""
    data = text.encode("utf-8", "surrogatepass")
    starts = np.arange(len(data), dtype=np.int64)
    return data, starts, starts + 1


def runs(data: bytes, starts: np.ndarray, ends: np.ndarray, length: int, anchor: int) -> Iterator[tuple]:
    """Yield arrays (anchor hash, run fingerprint, first window, number of
    windows, units between the first window's start and the anchor).

    ``anchor`` is the number of units of the anchor string. A long text is
    handled in overlapping stretches, so memory stays bounded by CHUNK units.
    """
    for low in range(0, max(0, len(starts) - length + 1), CHUNK):
        s, e = starts[low : low + CHUNK + length - 1], ends[low : low + CHUNK + length - 1]
        begin = s[0]
        raw = np.frombuffer(data, np.uint8, int(e[-1] - begin), int(begin))
        up, down = _powers(1 << max(16, int(len(raw)).bit_length()))
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[: len(raw)], out=sums[1:])
        grams = len(s) - anchor + 1
        at = s[:grams] - begin
        hashes = _mixed((sums[e[anchor - 1 :] - begin] - sums[at]) * down[at])
        low_bits = np.uint64((1 << POSITION_BITS) - 1)
        lowest = _sliding_min((hashes & ~low_bits) | np.arange(grams, dtype=np.uint64), length - anchor + 1)
        place = (lowest & low_bits).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(place[1:] != place[:-1]) + 1))
        last = np.concatenate((first[1:], [len(place)])) - 1
        digest = xxhash.xxh3_64_intdigest
        prints = [digest(data[a:b]) for a, b in zip(s[first].tolist(), e[last + length - 1].tolist())]
        yield hashes[place[first]].view(np.int64), np.array(prints, np.uint64).view(np.int64), first + low, last - first + 1, place[first] - first


def covered(n: int, first: np.ndarray, count: np.ndarray, length: int) -> np.ndarray:
    """Which of n units lie in a window that starts in [first, first + count)."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, first, 1)
    np.add.at(steps, first + count + length - 1, -1)
    return np.cumsum(steps[:-1]) > 0


RUNS_SCHEMA = "key_id long, key_hash long, anchor long, print long, first int, count int, place int"


def run_table(texts: DataFrame, bounds: Callable, length: int, anchor: int) -> DataFrame:
    """One row for each run of windows of each text of ``keyed_texts``."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _pieces(batch):
                found = [
                    (np.full(len(r[0]), i), np.full(len(r[0]), h), *r)
                    for i, h, text in part
                    for r in runs(*bounds(text), length, anchor)
                ]
                if found:
                    yield pd.DataFrame(dict(zip(RUN_COLUMNS, map(np.concatenate, zip(*found)))))

    return texts.select("key_id", "key_hash", "text").mapInPandas(rows, RUNS_SCHEMA)


RUN_COLUMNS = ["key_id", "key_hash", "anchor", "print", "first", "count", "place"]


def _pieces(batch: pd.DataFrame, size: int = 4 << 20) -> Iterator[list]:
    """Rows of a batch, in lists of about ``size`` characters."""
    part, held = [], 0
    for row in zip(batch["key_id"], batch["key_hash"], batch["text"]):
        part.append(row)
        held += len(row[2])
        if held > size:
            yield part
            part, held = [], 0
    if part:
        yield part


def with_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Texts with their spans as arrays; a text's spans are no more than its units."""
    lists = spans.groupBy("key_id", "key_hash").agg(F.collect_list(F.struct("first", "count")).alias("spans"))
    return texts.join(lists, ["key_id", "key_hash"], how).select(
        *texts.columns, F.col("spans.first").alias("first"), F.col("spans.count").alias("count")
    )

"""Token ids of a corpus in compressed files that decode in parallel.

The container is Parquet, so any storage that Spark reaches can hold it. Each
row is a segment of whole documents in ascending order of doc_id, those without
one last:

- doc_ids, doc_lengths: its documents and their number of ids;
- without_id: how many of them, at the end, have no doc_id; a hash of the text
  stands in its place;
- symbols, frequencies: the ids in use and how often each counts out of
  2 ** SCALE_BITS, shared by all blocks of the segment;
- blocks: each an independent stream of an asymmetric numeral system with
  LANES interleaved coders, with its number of ids, the coders' final states,
  the coded words and a checksum of the ids;
- file, segment: the place in the order, a checkpoint to start reading from.

Binary fields are little-endian.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.llm.common import read_documents
from kerbside.llm.tokens import encoder, tokenizer_path
from kerbside.session import ensure_checkpoint_dir, ship_package

END_ID = 2
SCALE_BITS = 20
LANES = 4096
BLOCK_IDS = 1 << 20
SEGMENT_IDS = 1 << 22
LOWEST_STATE = 1 << 31
SCHEMA = (
    "file int, segment int, n_ids long, doc_ids binary, doc_lengths binary, without_id int, symbols binary, frequencies binary, "
    "block_ids array<int>, block_states array<binary>, block_words array<binary>, block_checks array<long>"
)
COLUMNS = [field.split()[0] for field in SCHEMA.split(", ")]


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Positive frequencies in proportion to ``counts`` that sum to 2 ** SCALE_BITS."""
    scale = 1 << SCALE_BITS
    found = np.maximum(1, counts * (scale - len(counts)) // counts.sum())
    found[counts.argmax()] += scale - found.sum()
    return found


def encode_block(places: np.ndarray, frequencies: np.ndarray) -> tuple[bytes, bytes]:
    """Final states and coded words of a block, given as places in the table."""
    lows = (np.cumsum(frequencies) - frequencies).astype(np.uint64)
    frequencies = frequencies.astype(np.uint64)
    states, words = np.full(LANES, LOWEST_STATE, np.uint64), []
    for start in range((len(places) - 1) // LANES * LANES, -1, -LANES):
        now = places[start : start + LANES]
        state, f = states[: len(now)], frequencies[now]
        full = state >= f << np.uint64(63 - SCALE_BITS)
        words.append(state[full].astype("<u4"))
        state[full] >>= np.uint64(32)
        whole = state // f
        state[:] = (whole << np.uint64(SCALE_BITS)) + (state - whole * f) + lows[now]
    return states.astype("<u8").tobytes(), b"".join(w.tobytes() for w in reversed(words))


def decode_block(n: int, states: bytes, words: bytes, frequencies: np.ndarray) -> np.ndarray:
    """Places in the table of the ``n`` ids of a block."""
    owner = np.repeat(np.arange(len(frequencies), dtype=np.int32), frequencies)
    lows = (np.cumsum(frequencies) - frequencies).astype(np.uint64)
    frequencies = frequencies.astype(np.uint64)
    lanes, coded, at = np.frombuffer(states, "<u8").astype(np.uint64), np.frombuffer(words, "<u4"), 0
    places = np.empty(n, np.int32)
    for start in range(0, n, LANES):
        state = lanes[: min(LANES, n - start)]
        slot = state & np.uint64((1 << SCALE_BITS) - 1)
        now = places[start : start + LANES] = owner[slot]
        state[:] = frequencies[now] * (state >> np.uint64(SCALE_BITS)) + slot - lows[now]
        empty = np.flatnonzero(state < LOWEST_STATE)
        state[empty] = (state[empty] << np.uint64(32)) | coded[at : at + len(empty)]
        at += len(empty)
    return places


def _segment(file: int, segment: int, docs: list[tuple[int, bytes, bool]]) -> tuple:
    ids = np.frombuffer(b"".join(d[1] for d in docs), "<u4")
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    place = np.zeros(len(counts), np.int32)
    place[symbols] = np.arange(len(symbols))
    frequencies = scaled_frequencies(counts[symbols])
    parts = range(0, len(ids), BLOCK_IDS)
    coded = [encode_block(place[ids[k : k + BLOCK_IDS]], frequencies) for k in parts]
    return (
        file, segment, len(ids),
        np.array([d[0] for d in docs], "<i8").tobytes(), np.array([len(d[1]) // 4 for d in docs], "<i8").tobytes(), sum(d[2] for d in docs),
        symbols.astype("<u4").tobytes(), frequencies.astype("<u4").tobytes(),
        [len(ids[k : k + BLOCK_IDS]) for k in parts], [c[0] for c in coded], [c[1] for c in coded],
        [zlib.crc32(ids[k : k + BLOCK_IDS].tobytes()) for k in parts],
    )


def write_tokens(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode every whole text, add an end id, and write all ids below ``path``.

    Null texts yield the end id alone. Repeated doc_ids are kept as rows of
    their own, next to each other; rows without a doc_id come last, in the order
    of a hash of their text. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    end = np.array([END_ID], "<u4").tobytes()

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, file, segment, held, size = encoder(tokenizer).encode_each, TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for doc_id, ids, nameless in zip(batch["doc_id"].tolist(), encode(batch["text"]), batch["nameless"].tolist()):
                held.append((doc_id, ids + end, nameless))
                size += len(held[-1][1]) // 4
                if size >= SEGMENT_IDS:
                    yield pd.DataFrame([_segment(file, segment, held)], columns=COLUMNS)
                    segment, held, size = segment + 1, [], 0
        if held:
            yield pd.DataFrame([_segment(file, segment, held)], columns=COLUMNS)

    doc_id = F.col("doc_id").cast("long")
    placed = docs.select(doc_id.isNull().alias("nameless"), F.coalesce(doc_id, F.xxhash64("text")).alias("doc_id"), "text")
    ordered = placed.repartitionByRange("nameless", "doc_id").sortWithinPartitions("nameless", "doc_id")
    ordered.mapInPandas(rows, SCHEMA).write.option("compression", "uncompressed").parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of a token store: doc_id, start (ids before it in the whole
    store), n_tokens, ids_crc32 and, unless left out, ids as little-endian
    unsigned 32-bit integers. A block whose checksum differs raises an error."""
    ship_package(spark)
    store = spark.read.schema(SCHEMA).parquet(path).fillna(0, ["without_id"])  # older stores lack it
    names = ["doc_id", "file", "segment", "within", "n_tokens", "ids_crc32"] + ["ids"] * with_ids

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples(index=False):
                symbols, frequencies = np.frombuffer(s.symbols, "<u4"), np.frombuffer(s.frequencies, "<u4").astype(np.int64)
                parts = []
                for n, states, words, check in zip(s.block_ids, s.block_states, s.block_words, s.block_checks):
                    parts.append(symbols[decode_block(n, states, words, frequencies)].astype("<u4").tobytes())
                    if zlib.crc32(parts[-1]) != check:
                        raise ValueError(f"file {s.file}, segment {s.segment}: a block is damaged")
                data, lengths = b"".join(parts), np.frombuffer(s.doc_lengths, "<i8")
                ends = np.cumsum(lengths)
                found = [data[4 * a : 4 * b] for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                nameless = np.arange(len(lengths)) >= len(lengths) - s.without_id
                out = {
                    "doc_id": pd.arrays.IntegerArray(np.frombuffer(s.doc_ids, "<i8"), nameless), "file": s.file, "segment": s.segment,
                    "within": ends - lengths, "n_tokens": lengths, "ids_crc32": [zlib.crc32(x) for x in found], "ids": found,
                }
                yield pd.DataFrame(out)[names]

    schema = "doc_id long, file int, segment int, within long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids
    totals = store.groupBy("file").agg(F.sum("n_ids").alias("n"))
    earlier_files = totals.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("base"))
    in_file = F.sum("n_ids").over(Window.partitionBy("file").orderBy("segment")) - F.col("n_ids")
    bases = store.select("file", "segment", in_file.alias("before")).join(earlier_files, "file")
    bases = bases.select("file", "segment", (F.col("base") + F.col("before")).alias("base"))
    found = store.mapInPandas(rows, schema).join(bases, ["file", "segment"])
    return found.select("doc_id", (F.col("base") + F.col("within")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)


def token_store_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from a new
    token store in the shared scratch folder."""
    path = f"{ensure_checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(read_documents(spark, data_dir), path, tokenizer_path())
    return read_tokens(spark, path, with_ids=False)

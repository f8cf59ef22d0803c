"""Packing documents into token sequences of one length.

Windows that are partly filled are counted by fill level. A document goes to
the level for which the sum of the squared counts is smallest afterwards: that
keeps few windows open and their levels apart, so that later documents fill
them up. What is still open in the end is cut and joined, so nothing is padded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.common import read_documents
from kerbside.llm.tokens import encoder, tokenizer_path
from kerbside.session import ship_package

LENGTH = 2048
MOST_OPEN = 1024
END_ID = 1
FIELDS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class LevelPacker:
    """Packs pieces (doc_id, start, ids as bytes, doc_tokens) one by one.

    ``sequences`` are finished lists of pieces. At most MOST_OPEN windows are
    open at a time; then their pieces are joined into full ones.
    """

    def __init__(self, length: int = LENGTH):
        self.length = length
        self.levels: list[list[list]] = [[] for _ in range(length)]
        self.counts = np.zeros(length + 1, np.int64)
        self.sequences: list[list] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Place a document: full windows of its own, and its rest."""
        total, step = len(ids) // 4, self.length
        for start in range(0, total, step):
            piece = (doc_id, start, ids[4 * start : 4 * (start + step)], total)
            if start + step <= total:
                self.sequences.append([piece])
            else:
                self._place(piece)

    def _place(self, piece: tuple) -> None:
        size = len(piece[2]) // 4
        level = self.counts[: self.length - size + 1]
        change = 2 * (self.counts[size:] - level) + 2
        change[-1] -= 2 * self.counts[-1] + 1
        change[level == 0] = np.iinfo(np.int64).max
        change[0] = 2 * self.counts[size] + 1
        at = int(change.argmin())
        window = self.levels[at].pop() if at else []
        window.append(piece)
        if at:
            self.counts[at] -= 1
        if at + size == self.length:
            self.sequences.append(window)
            return
        self.levels[at + size].append(window)
        self.counts[at + size] += 1
        if self.counts.sum() > MOST_OPEN:
            self._join_open()

    def _join_open(self) -> None:
        """Cut the pieces of all open windows into full ones; one stays open."""
        pieces = [p for level in reversed(self.levels) for window in level for p in window]
        self.levels = [[] for _ in range(self.length)]
        self.counts[:] = 0
        window, held = [], 0
        for doc_id, start, ids, total in pieces:
            while ids:
                part = ids[: 4 * (self.length - held)]
                window.append((doc_id, start, part, total))
                held += len(part) // 4
                start, ids = start + len(part) // 4, ids[len(part) :]
                if held == self.length:
                    self.sequences.append(window)
                    window, held = [], 0
        if window:
            self.levels[held].append(window)
            self.counts[held] = 1

    def finish(self) -> None:
        """Close everything; the last pieces fill sequences whose lengths are
        powers of two, which need no padding either."""
        self._join_open()
        rest = [p for level in self.levels for window in level for p in window]
        left = sum(len(p[2]) // 4 for p in rest)
        while left:
            room = 1 << (left.bit_length() - 1)
            left, sequence = left - room, []
            while room:
                doc_id, start, ids, total = rest.pop(0)
                part = ids[: 4 * room]
                sequence.append((doc_id, start, part, total))
                room -= len(part) // 4
                if len(part) < len(ids):
                    rest.insert(0, (doc_id, start + len(part) // 4, ids[len(part) :], total))
            self.sequences.append(sequence)
        self.levels = [[] for _ in range(self.length)]
        self.counts[:] = 0


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, with_ids: bool = True) -> DataFrame:
    """One row for each piece of a document in a sequence.

    Each text is encoded as a whole with the tokenizer file, an end id follows,
    and every id lies in exactly one piece: ``start`` counts the document's ids
    before it, ``offset`` the sequence's. Sequences have ``length`` ids but for
    a few whose lengths are smaller powers of two. ``ids`` (unless left out)
    are little-endian unsigned 32-bit integers, ``ids_crc32`` is their checksum.
    Every input partition is packed on its own, without a shuffle.

    A null text is empty and yields the end id alone; null and repeated doc_ids
    are packed like others, row by row. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    end = np.array([END_ID], "<u4").tobytes()
    names = [f.split()[0] for f in FIELDS.split(", ")] + ["ids"] * with_ids

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer, encode = LevelPacker(length), encoder(tokenizer).encode_each
        sequence_id = TaskContext.get().partitionId() << 36

        def finished() -> pd.DataFrame:
            nonlocal sequence_id
            out = []
            for sequence in packer.sequences:
                offset = 0
                for doc_id, start, ids, total in sequence:
                    n = len(ids) // 4
                    out.append((doc_id, start, n, zlib.crc32(ids), total, sequence_id, offset, *[ids] * with_ids))
                    offset += n
                sequence_id += 1
            packer.sequences.clear()
            columns = dict(zip(names, zip(*out))) if out else dict.fromkeys(names, ())
            return pd.DataFrame({**columns, "doc_id": pd.array(columns["doc_id"], "Int64")})

        for batch in batches:
            for doc_id, nameless, ids in zip(batch["doc_id"].tolist(), batch["nameless"].tolist(), encode(batch["text"])):
                packer.add(None if nameless else doc_id, ids + end)
                if len(packer.sequences) >= 512:
                    yield finished()
        packer.finish()
        yield finished()

    doc_id = F.col("doc_id").cast("long")
    rows_in = docs.select(F.coalesce(doc_id, F.lit(0)).alias("doc_id"), doc_id.isNull().alias("nameless"), "text")
    return rows_in.mapInPandas(rows, FIELDS + ", ids binary" * with_ids)


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie in the packed sequences."""
    return pack_documents(read_documents(spark, data_dir), tokenizer_path(), with_ids=False)

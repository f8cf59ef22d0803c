"""Comma-separated files whose quoted fields may hold line breaks.

Spark reads lines in parallel, but a record may span several of them, and a
task's share of a file may begin inside quotes. Whether it does follows from the
number of quotes before it, so these are counted first. Each task then puts its
own records together; only those cut by a border between two tasks are joined
afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.config import BUSINESS_COLUMNS
from kerbside.session import ship_package

# Texts that stand for a missing value, besides the empty field.
MISSING = ("#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
RECORDS = "file string, start long, place int, part string, text string"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, start, value): lines with the place where their task's share of the
    file starts. A share's lines follow each other in one partition."""
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")]
    return spark.read.option("lineSep", "\n").text(path).select(*place, "value")


def records(spark: SparkSession, path: str) -> DataFrame:
    """(text) of every record but the headers, line breaks in quotes included."""
    ship_package(spark)
    lines = _lines(spark, path)
    quotes = lines.groupBy("file", "start").agg(F.sum(F.length(F.regexp_replace("value", '[^"]', ""))).alias("n"))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    inside = quotes.withColumn("before", F.sum("n").over(earlier)).where("before % 2 = 1").select("file", "start")
    starts_inside = {tuple(r) for r in inside.collect()}  # at most one for each share of a file, and few are

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share, held, part, place, is_open = None, [], "", 0, False

        def row(kind: str) -> tuple:
            return (*share, place, kind, "\n".join(held))

        for batch in batches:
            out = []
            odd = (pc.count_substring(batch["value"], '"').to_numpy() % 2).astype(bool)
            shares = zip(batch["file"].to_pylist(), batch["start"].to_pylist())
            for now, line, turns in zip(shares, batch["value"].to_pylist(), odd.tolist()):
                if now != share:
                    if held:
                        out.append(row("rest" if part == "rest" else "open"))
                    is_open = now in starts_inside
                    share, held, place = now, [], 0
                    part = "rest" if is_open else "header" if now[1] == 0 else "whole"
                held.append(line)
                is_open ^= turns
                if not is_open:
                    out.append(row("end" if part == "rest" else part))
                    held, part, place = [], "whole", place + 1
            yield _batch([r for r in out if r[3] != "header"])
        if held:
            yield _batch([row("rest" if part == "rest" else "open")])

    found = lines.mapInArrow(put_together, RECORDS)
    cut = found.where("part != 'whole'")
    in_file = Window.partitionBy("file").orderBy("start", "place")
    cut = cut.withColumn("record", F.sum((F.col("part") == "open").cast("int")).over(in_file))
    pieces = F.sort_array(F.collect_list(F.struct("start", "place", "text")))
    joined = cut.groupBy("file", "record").agg(F.array_join(pieces["text"], "\n").alias("text"))
    return found.where("part = 'whole'").select("text").unionByName(joined.select("text"))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), pa.int32(), pa.string(), pa.string()]
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], [f.split()[0] for f in RECORDS.split(", ")])


def read_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Listings from comma-separated UTF-8 files with a header each.

    The first column is the saved row number, whatever its name; the business
    columns are found by name and stay text as delivered, null if the file lacks
    them. Empty fields and those that read like one of MISSING are null."""
    names = spark.read.option("header", True).option("escape", '"').csv(path).columns
    fields = ", ".join(f"c{i} string" for i in range(len(names)))
    options = {"escape": '"', "multiLine": "true", "nullValue": "", "emptyValue": "", "mode": "PERMISSIVE", "maxCharsPerColumn": "-1"}
    parsed = records(spark, path).where(F.length(F.rtrim("text")) > 0).select(F.from_csv(F.regexp_replace("text", r"\r\z", ""), F.lit(fields), options).alias("r"))

    def field(name: str):
        if name not in names:
            return F.lit(None).cast("string")
        value = F.col(f"r.c{names.index(name)}")
        return F.when((value != "") & ~value.isin(*MISSING), value)

    return parsed.select(F.col("r.c0").cast("long").alias("row_id"), *(field(c).alias(c) for c in BUSINESS_COLUMNS))

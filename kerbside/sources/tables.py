"""Readers and writers for the listings domain tables.

Raw listings are always read under a fixed schema in which every business
column is text, so that dirty values (shifted fields, units, sentinels) reach
the cleaning operators exactly as delivered and are parsed there with
failure-tolerant casts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.config import BUSINESS_COLUMNS

LISTINGS_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in BUSINESS_COLUMNS]
    + [T.StructField("scraped_at", T.TimestampType(), True)]
)

VALUATIONS_SCHEMA = T.StructType(
    [
        T.StructField("valuation_id", T.LongType(), True),
        T.StructField("row_id", T.LongType(), True),
        T.StructField("run_name", T.StringType(), True),
        T.StructField("model_name", T.StringType(), True),
        T.StructField("predicted_price", T.DoubleType(), True),
        T.StructField("valued_at", T.TimestampType(), True),
    ]
)

SEGMENTS_SCHEMA = T.StructType(
    [
        T.StructField("brand", T.StringType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("segment", T.StringType(), True),
    ]
)

KEYWORDS_SCHEMA = T.StructType(
    [
        T.StructField("keyword", T.StringType(), True),
        T.StructField("occurrences", T.LongType(), True),
        T.StructField("category", T.StringType(), True),
    ]
)

STOP_WORDS_SCHEMA = T.StructType([T.StructField("word", T.StringType(), True)])

_SCHEMAS = {
    "listings": LISTINGS_SCHEMA,
    "valuations": VALUATIONS_SCHEMA,
    "segments": SEGMENTS_SCHEMA,
    "keywords": KEYWORDS_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the domain tables under its fixed schema."""
    schema = _SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listings: row_id, the 14 business columns as text, scraped_at."""
    return read_table(spark, data_dir, "listings")


def read_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "valuations")


def read_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segments")


def read_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "keywords")


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def read_keywords_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read the semicolon-separated keyword list (keyword; count; category)."""
    raw = spark.read.option("header", True).option("sep", sep).option("encoding", "UTF-8").csv(path)
    c = raw.columns
    return raw.select(
        F.col(f"`{c[0]}`").alias("keyword"),
        F.col(f"`{c[1]}`").try_cast("bigint").alias("occurrences"),
        F.col(f"`{c[2]}`").alias("category"),
    )

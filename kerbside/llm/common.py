"""Helpers shared by the training-data operators: tables in the shared
scratch folder, document keys and word rules."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.session import ensure_checkpoint_dir, ship_package
from kerbside.sources.tables import table_path

# ASCII white space separates words; every other character belongs to one.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
LAST_ID = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings table of a data folder."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def save(df: DataFrame, name: str) -> DataFrame:
    """Write a table once below the shared checkpoint folder and read it back.

    Later jobs start from the files, so a lost executor costs no recomputation
    of what came before, and a table used twice is computed once.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_or_last(column: Column) -> Column:
    """A document id to compare by; a null id counts as the largest one."""
    return F.coalesce(column.cast("long"), F.lit(LAST_ID))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """(key_id, key_hash, text, row): the two keys tell documents apart even if
    an id is null or given twice; rows equal in id and text share their keys and
    have equal results. ``row`` holds the other columns."""
    ship_package(docs.sparkSession)
    return docs.select(
        id_or_last(F.col("doc_id")).alias("key_id"),
        F.xxhash64("text").alias("key_hash"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
        F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"),
    )

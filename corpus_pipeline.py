"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, data_dir). Its result is written as
Parquet in the shared scratch folder and read again as the next stage's docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.common import read_documents, save
from kerbside.llm.language_id import UNKNOWN, fit_language_model, language_of
from kerbside.llm.mixing import mix_sources
from kerbside.llm.packing import pack_documents
from kerbside.llm.simhash_dedup import keep_one_of_each_group
from kerbside.llm.substring_dedup import remove_passages
from kerbside.llm.tokens import tokenizer_path
from kerbside.session import ship_package

# A text whose likeliest language is less sure than this is no running text.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter or without a clear language.

    If no document has a language label, there is nothing to learn languages
    from, and every document with a letter stays."""
    model = fit_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    ship_package(spark)
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    found = docs.select(row, language_of(model)("text").alias("found"))
    return found.where((F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= MIN_LANGUAGE_SCORE)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a text may become empty."""
    found = remove_passages(docs)
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return found.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source as often as its weight asks for."""
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of one length."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("source_mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), name)
    return docs

"""Text features of offer descriptions: normalised text, frequent terms and
equipment keyword flags."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.columns import clean_text
from kerbside.functions.sizing import broadcast_if_small

# A term: a run of two or more letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Keywords that are looked for at the same time; their table goes to every task.
KEYWORDS_PER_PASS = 100_000


def clean_descriptions(df: DataFrame, col: str = "offer_description") -> DataFrame:
    """row_id and the normalised text of every non-null description."""
    return df.filter(F.col(col).isNotNull()).select("row_id", clean_text(col).alias("clean_text"))


def term_counts(clean: DataFrame, stop_words: DataFrame, text_col: str = "clean_text", word_col: str = "word") -> DataFrame:
    """Occurrences of every term not in the stop-word list, counted with a
    partial aggregate so frequent terms are combined map-side."""
    terms = clean.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(TERM_PATTERN), 0)).alias("term"))
    stops = broadcast_if_small(stop_words.select(F.col(word_col).alias("term")).distinct())
    kept = terms.join(stops, "term", "left_anti")
    return kept.groupBy("term").agg(F.count(F.lit(1)).cast("long").alias("occurrences"))


def top_terms(clean: DataFrame, stop_words: DataFrame, k: int = 50) -> DataFrame:
    """The k most frequent terms, ties by term; rank 1..k."""
    from pyspark.sql import Window

    counts = term_counts(clean, stop_words)
    order = [F.col("occurrences").desc(), F.col("term")]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def keyword_lookup(keywords: DataFrame) -> DataFrame:
    """Per category (null categories dropped): its distinct keywords sorted by
    code point, their number and the summed occurrences."""
    kw = keywords.filter(F.col("category").isNotNull())
    return kw.groupBy("category").agg(
        F.array_sort(F.collect_set("keyword")).alias("keywords"),
        F.sum("occurrences").cast("long").alias("total_occurrences"),
    ).select("category", "keywords", F.size("keywords").cast("int").alias("n_keywords"), "total_occurrences")


def _matcher(words: dict[str, list[str]]) -> Callable[[Column], Column]:
    """Function from a text column to the categories whose keywords it holds.
    All keywords are looked for in one pass over the text."""

    @F.pandas_udf("array<string>")
    def found(texts: pd.Series) -> pd.Series:
        automaton = Automaton()
        for word, categories in words.items():
            automaton.add_word(word, categories)
        automaton.make_automaton()
        return pd.Series([sorted({c for _, hit in automaton.iter(t) for c in hit}) if t else [] for t in texts], dtype=object)

    return found


def keyword_flags(df: DataFrame, keywords: DataFrame, col: str = "offer_description") -> DataFrame:
    """One row per (listing, category): present when any keyword of the category
    is a substring of the description, whatever the case of either. There may be
    any number of keywords; each pass over the texts looks for KEYWORDS_PER_PASS
    of them. An empty keyword is in every text that isn't empty."""
    kw = keywords.filter(F.col("category").isNotNull())
    categories = sorted(r["category"] for r in kw.select("category").distinct().collect())
    words = kw.filter(F.col("keyword").isNotNull()).groupBy(F.lower("keyword").alias("word")).agg(F.collect_set("category").alias("categories"))
    n_passes = words.count() // KEYWORDS_PER_PASS + 1
    text, found = F.lower(F.col(col)), []
    for i in range(n_passes):
        part = {r["word"]: r["categories"] for r in words.where(F.pmod(F.xxhash64("word"), F.lit(n_passes)) == i).collect()}
        everywhere = part.pop("", [])
        if part:
            found.append(_matcher(part)(text))
        if everywhere:
            found.append(F.when(text != "", F.array(*map(F.lit, everywhere))).otherwise(F.array().cast("array<string>")))
    present = F.flatten(F.array(*found)) if found else F.array().cast("array<string>")
    matched = df.select("row_id", present.alias("__found"))
    each = F.transform(F.array(*map(F.lit, categories)).cast("array<string>"), lambda c: F.struct(c.alias("category"), F.array_contains("__found", c).alias("present")))
    return matched.select("row_id", F.inline(each))

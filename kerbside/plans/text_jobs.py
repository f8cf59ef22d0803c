"""Offer-description jobs: normalised text, frequent terms, keyword flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions import sqltext as q
from kerbside.operators import text as T
from kerbside.plans.cleaning import all_fuels_listings
from kerbside.sources.tables import read_keywords, read_listings, read_stop_words


def clean_offer_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions without digits and punctuation, lower-cased."""
    return T.clean_descriptions(read_listings(spark, data_dir))


_CLEAN_TEXT_SQL = (
    "lower(regexp_replace(regexp_replace(offer_description, '\\p{Nd}', '', 'g'), "
    "'[^\\p{L}\\p{N}_\\s\\p{Z}\\x{0B}\\x{85}]', '', 'g'))"
)

CLEAN_OFFER_TEXT_SQL = f"SELECT row_id, {_CLEAN_TEXT_SQL} AS clean_text FROM listings WHERE offer_description IS NOT NULL"


def top_offer_terms(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The 50 most frequent description terms outside the stop-word list."""
    clean = clean_offer_text(spark, data_dir)
    return T.top_terms(clean, read_stop_words(spark, data_dir), k).select("term", "occurrences", "rank")


TOP_OFFER_TERMS_SQL = f"""
WITH c AS ({CLEAN_OFFER_TEXT_SQL}),
t AS (SELECT unnest(regexp_extract_all(clean_text, '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term FROM c),
k AS (SELECT term, count(*)::BIGINT AS occurrences FROM t WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY term)
SELECT term, occurrences, rank::INTEGER AS rank FROM (
  SELECT term, occurrences, row_number() OVER (ORDER BY occurrences DESC, term) AS rank FROM k) WHERE rank <= 50
"""


def keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equipment categories present in each raw description."""
    return T.keyword_flags(read_listings(spark, data_dir), read_keywords(spark, data_dir))


KEYWORD_FLAGS_SQL = """
WITH cats AS (SELECT DISTINCT category FROM keywords WHERE category IS NOT NULL)
SELECT l.row_id, c.category, coalesce(bool_or(contains(lower(l.offer_description), lower(k.keyword))), false) AS present
FROM listings l CROSS JOIN cats c LEFT JOIN keywords k ON k.category = c.category AND k.keyword IS NOT NULL
GROUP BY l.row_id, c.category
"""


def keyword_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords grouped by category."""
    return T.keyword_lookup(read_keywords(spark, data_dir))


KEYWORD_LOOKUP_SQL = """
SELECT category, list_sort(list_distinct(list(keyword))) AS keywords, len(list_distinct(list(keyword)))::INTEGER AS n_keywords,
  sum(occurrences)::BIGINT AS total_occurrences
FROM keywords WHERE category IS NOT NULL GROUP BY category
"""


def keyword_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 equipment features beside every cleaned listing, without the text."""
    clean = all_fuels_listings(spark, data_dir).select("row_id")
    raw = read_listings(spark, data_dir).select("row_id", "offer_description")
    rows = raw.join(clean, "row_id", "left_semi")
    flags = T.keyword_flags(rows, read_keywords(spark, data_dir))
    return flags.select("row_id", "category", F.col("present").cast("int").alias("value"))


KEYWORD_FEATURE_TABLE_SQL = q.with_clean(
    f""", f AS ({KEYWORD_FLAGS_SQL})
SELECT f.row_id, f.category, CASE WHEN f.present THEN 1 ELSE 0 END::INTEGER AS value FROM f WHERE f.row_id IN (SELECT row_id FROM clean)"""
)

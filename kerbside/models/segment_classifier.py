"""Vehicle segments learned from labelled brands and models.

A naive Bayes classifier: the words of a model name count how often each
segment has them, and engine power, price level and consumption are compared
with the mean and deviation of each segment. Everything that grows with the
data is a grouped aggregate or a join; only a few numbers for each segment
reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.config import SEGMENTS

# Counts that every word starts with in every segment, and the least deviation
# of a figure within a segment.
SMOOTHING = 0.1
LEAST_DEVIATION = 0.05
FIGURES = ("power", "price_level", "consumption")


def pair_key(column: str) -> Column:
    """Brands and models match without regard to case and surrounding spaces."""
    return F.lower(F.trim(F.col(column)))


def describe_pairs(listings: DataFrame) -> DataFrame:
    """(brand_key, model_key, n_listings, figures, words) of each brand and model.

    price_level compares each price with the mean price of its year, so that a
    model that is mostly offered old doesn't look cheap."""
    price = F.when(F.col("price_in_euro") > 0, F.ln("price_in_euro"))
    by_year = listings.groupBy(F.col("year").alias("of_year")).agg(F.avg(price).alias("year_price"))
    rows = listings.join(by_year, F.col("year").eqNullSafe(F.col("of_year")), "left")
    pairs = rows.groupBy(pair_key("brand").alias("brand_key"), pair_key("model").alias("model_key")).agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.avg(F.when(F.col("power_ps") > 0, F.ln("power_ps"))).alias("power"),
        F.avg(price - F.col("year_price")).alias("price_level"),
        F.avg(F.when(F.col("fuel_consumption_l_100km") > 0, F.ln("fuel_consumption_l_100km"))).alias("consumption"),
    )
    names = F.regexp_extract_all(F.coalesce("model_key", F.lit("")), F.lit(r"([\p{L}\p{N}]+)"), 1)
    with_brand = F.transform(names, lambda word: F.concat_ws("|", F.col("brand_key"), word))
    return pairs.withColumn("words", F.array_distinct(F.concat(names, with_brand)))


class SegmentClassifier:
    """Fitted on pairs that carry a ``segment``; ``predict`` adds one to any pairs."""

    def __init__(self, labelled: DataFrame, segments: Sequence[str] = SEGMENTS):
        stats = [f(F.col(c)).alias(f"{c}_{n}") for c in FIGURES for n, f in (("mean", F.avg), ("dev", F.stddev_pop))]
        rows = labelled.groupBy("segment").agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("words")).alias("n_words"), *stats)
        self.stats = {r["segment"]: r.asDict() for r in rows.where(F.col("segment").isin(*segments)).collect()}
        self.segments = [s for s in segments if s in self.stats]
        counts = [F.count_if(F.col("segment") == s).alias(f"n{i}") for i, s in enumerate(self.segments)]
        # One row for each word, with its count in each of the segments.
        self.words = labelled.select("segment", F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"), *counts)

    def _from_figures(self, segment: str) -> Column:
        """Log-likelihood of a pair's figures; a missing one says nothing."""
        here = self.stats[segment]
        score = F.lit(math.log(here["n"]))
        for c in FIGURES:
            if here[f"{c}_mean"] is not None:
                dev = max(here[f"{c}_dev"], LEAST_DEVIATION)
                score += F.coalesce(-((F.col(c) - here[f"{c}_mean"]) ** 2) / (2 * dev**2) - math.log(dev), F.lit(0.0))
        return score

    def predict(self, pairs: DataFrame) -> DataFrame:
        """(brand_key, model_key, segment): the likeliest segment of each pair;
        equally likely ones are decided by the order of the segments."""
        words = pairs.select("brand_key", "model_key", F.explode("words").alias("word")).join(self.words, "word")
        sums = []
        for i, s in enumerate(self.segments):
            # Relative to a word never seen in the segment, so that unknown words say nothing.
            base = self.stats[s]["n_words"] / sum(r["n_words"] for r in self.stats.values())
            sums.append(F.sum(F.ln((F.col(f"n{i}") + SMOOTHING) / (F.col("n") * base + SMOOTHING))).alias(f"w{i}"))
        from_words = words.groupBy(F.col("brand_key").alias("b"), F.col("model_key").alias("m")).agg(*sums)
        found = pairs.join(from_words, F.col("brand_key").eqNullSafe(F.col("b")) & F.col("model_key").eqNullSafe(F.col("m")), "left")
        scores = [
            F.struct((self._from_figures(s) + F.coalesce(F.col(f"w{i}"), F.lit(0.0))).alias("score"), F.lit(-i).alias("order"), F.lit(s).alias("segment"))
            for i, s in enumerate(self.segments)
        ]
        return found.select("brand_key", "model_key", F.array_max(F.array(*scores))["segment"].alias("segment"))

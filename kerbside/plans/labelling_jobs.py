"""Segment labelling: classify each distinct key once, map the labels back
to the listings and export the lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.config import SEGMENTS
from kerbside.models.segment_classifier import SegmentClassifier, describe_pairs, pair_key
from kerbside.operators.labelling import label_distinct_keys, power_segment_classifier
from kerbside.plans.cleaning import all_fuels_listings
from kerbside.session import checkpoint
from kerbside.sources.published import publish, publish_csv
from kerbside.sources.tables import read_segments

PAIR = ["brand_key", "model_key"]


def _with_pairs(df: DataFrame, pairs: DataFrame, how: str = "left") -> DataFrame:
    """Join on brand_key and model_key, where a missing model is a value."""
    other = pairs.withColumnsRenamed({c: f"other_{c}" for c in PAIR})
    return df.join(other, [df[c].eqNullSafe(other[f"other_{c}"]) for c in PAIR], how).drop(*(f"other_{c}" for c in PAIR))


def _stored_labels(segments: DataFrame) -> DataFrame:
    """Pairs whose stored rows hold exactly one distinct valid segment."""
    valid = segments.where(F.col("segment").isin(*SEGMENTS))
    labels = valid.groupBy(pair_key("brand").alias("brand_key"), pair_key("model").alias("model_key")).agg(
        F.min("segment").alias("segment"), F.max("segment").alias("last")
    )
    return labels.where("segment = last").drop("last")


def held_out_accuracy(labelled: DataFrame, parts: int = 10) -> DataFrame:
    """(n, right, commonest): of a hidden tenth of the labelled pairs, how many
    the classifier gets right, and how many the commonest label would."""
    hidden = F.pmod(F.xxhash64(*PAIR), F.lit(parts)) == 0
    known = labelled.where(~hidden)
    commonest = known.groupBy("segment").count().orderBy(F.desc("count"), "segment").limit(1).select(F.col("segment").alias("most"))
    truth = labelled.where(hidden).withColumnRenamed("segment", "truth")
    found = _with_pairs(truth, SegmentClassifier(known).predict(truth)).join(commonest, how="left")
    right, most = (F.count_if(F.col("truth") == F.col(c)) for c in ("segment", "most"))
    return found.agg(F.count(F.lit(1)).alias("n"), right.alias("right"), most.alias("commonest"))


def segment_lookup(listings: DataFrame, segments: DataFrame) -> DataFrame:
    """(brand_key, model_key, n_listings, segment, source) of each pair in
    ``listings``: its stored label where there is exactly one valid one, and a
    predicted segment elsewhere. The accuracy on hidden labels is published as
    ``segment_lookup_accuracy``.

    Without any labelled pair there is nothing to learn from, and the segment
    of the other pairs stays null."""
    pairs = checkpoint(_with_pairs(describe_pairs(listings), _stored_labels(segments)))
    labelled = pairs.where("segment is not null")
    publish(held_out_accuracy(labelled), "segment_lookup_accuracy")
    unlabelled = pairs.where("segment is null").drop("segment")
    predicted = _with_pairs(unlabelled, SegmentClassifier(labelled).predict(unlabelled)).withColumn("source", F.lit("predicted"))
    return labelled.withColumn("source", F.lit("stored")).unionByName(predicted).select(*PAIR, "segment", "source")


def complete_segment_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """A segment for every brand and model of the cleaned listings, also
    published as CSV (``segment_lookup``: brand, model, segment)."""
    clean = all_fuels_listings(spark, data_dir)
    names = clean.groupBy("brand", "model").agg(F.count(F.lit(1)).alias("n_listings"))
    keyed = names.withColumns({"brand_key": pair_key("brand"), "model_key": pair_key("model")})
    lookup = _with_pairs(keyed, segment_lookup(clean, read_segments(spark, data_dir)))
    lookup = checkpoint(lookup.select("brand", "model", "segment", "source", "n_listings"))
    publish_csv(lookup.select("brand", "model", "segment"), "segment_lookup")
    return lookup


def label_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned listing with the segment of its brand and model; each
    distinct pair is classified once, and the lookup is published as CSV."""
    lookup = complete_segment_lookup(spark, data_dir)
    clean = all_fuels_listings(spark, data_dir).select("row_id", "brand", "model")
    labels = lookup.select(F.col("brand").alias("b"), F.col("model").alias("m"), "segment", "source")
    found = clean.join(labels, F.col("brand").eqNullSafe(F.col("b")) & F.col("model").eqNullSafe(F.col("m")), "left")
    return found.select("row_id", "brand", "model", "segment", "source")


def label_power_segments(spark: SparkSession, data_dir: str, classifier=None) -> DataFrame:
    """Every cleaned listing with a power-aware segment of its (model,
    power_ps) pair, each pair classified once; 'unknown' when unmatched."""
    clean = all_fuels_listings(spark, data_dir).select("row_id", "model", "power_ps")
    prior = read_segments(spark, data_dir).groupBy("model").agg(F.collect_set("segment").alias("prior"))
    out = label_distinct_keys(clean, ["model", "power_ps"], classifier or power_segment_classifier(), prior, "power_segment", default="unknown", context_keys=["model"])
    return out.select("row_id", "model", "power_ps", "power_segment", "label_error")

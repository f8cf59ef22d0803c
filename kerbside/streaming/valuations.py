"""Streaming error metrics of stored model runs.

Valuations arrive as a stream and may be delivered more than once. The
stream drops copies by valuation_id (Spark keeps the ids in its state store,
which is checkpointed with the stream's progress, so a restart neither loses
nor recounts rows), joins each valuation to the static listing prices, and
keeps running sums per (run, model). Each trigger rewrites the complete sums
table, so the sink is idempotent; the metrics are read from the sums.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators.valuations import listing_truth
from kerbside.sources.tables import VALUATIONS_SCHEMA

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass
class ValuationMetricsStream:
    source: str
    sums_table: str
    checkpoint_location: str
    max_files_per_trigger: int | None = None

    def running_sums(self, stream: DataFrame, listings: DataFrame) -> DataFrame:
        once = stream.dropDuplicates(["valuation_id"]).filter(F.col("predicted_price").isNotNull())
        truth = listing_truth(listings).select("row_id", "y")
        scored = once.join(truth, "row_id", "inner").filter(F.col("y").isNotNull())
        err = F.col("y") - F.col("predicted_price")
        return scored.groupBy("run_name", "model_name").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.abs(err)).alias("sum_abs"),
            F.sum(err * err).alias("sum_sq"),
            F.sum(F.when(F.col("y") != 0, F.abs(err) / F.abs(F.col("y")))).alias("sum_ape"),
            F.count_if(F.col("y") != 0).alias("n_ape"),
        )

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(self.sums_table)

    def start(self, spark: SparkSession, listings: DataFrame, available_now: bool = True):
        if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "").endswith("HDFSBackedStateStoreProvider"):
            spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
        reader = spark.readStream.schema(VALUATIONS_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        sums = self.running_sums(reader.parquet(self.source), listings)
        writer = sums.writeStream.outputMode("complete").foreachBatch(self._write).option("checkpointLocation", self.checkpoint_location)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def metrics(self, spark: SparkSession) -> DataFrame:
        s = spark.read.parquet(self.sums_table)
        return s.select(
            "run_name",
            "model_name",
            F.col("n").cast("long"),
            (F.col("sum_abs") / F.col("n")).alias("mae"),
            F.sqrt(F.col("sum_sq") / F.col("n")).alias("rmse"),
            (F.lit(100.0) * F.col("sum_ape") / F.col("n_ape")).alias("mape"),
        )

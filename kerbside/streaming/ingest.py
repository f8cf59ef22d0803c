"""Streaming ingestion of raw listings into the clean table.

Files landing in the source folder are read as a stream. Every micro-batch is
validated; failing rows go, unchanged, to a quarantine table, and valid rows to
a folder of their own in the table, one row for each 14-column business key. A
batch never reads or changes what others wrote, so a failed read or a crash
costs at most its own folder, which the replay after a restart writes again.
Reading the table keeps the lowest row_id of each key: the surviving row is the
same whatever the arrival order or batch sizes.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.config import BUSINESS_COLUMNS
from kerbside.operators.dedupe import dedupe
from kerbside.operators.filters import fuel_ok, year_ok
from kerbside.plans.cleaning import clean_projection
from kerbside.session import checkpoint
from kerbside.sources.tables import LISTINGS_SCHEMA

@dataclass
class ListingIngest:
    """Paths and settings of one ingestion stream."""

    source: str
    table: str
    quarantine: str
    checkpoint_location: str
    max_files_per_trigger: int | None = None

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ok = year_ok() & fuel_ok()
        rows = checkpoint(batch)
        rows.filter(~ok).write.mode("overwrite").parquet(os.path.join(self.quarantine, f"batch_id={batch_id}"))
        valid = dedupe(rows.filter(ok).drop("scraped_at"), BUSINESS_COLUMNS)
        valid.write.mode("overwrite").parquet(os.path.join(self.table, f"batch_id={batch_id}"))

    def start(self, spark: SparkSession, available_now: bool = True):
        reader = spark.readStream.schema(LISTINGS_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        stream = reader.parquet(self.source)
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint_location)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def clean_table(self, spark: SparkSession) -> DataFrame:
        """The clean listings: the typed columns of every surviving row."""
        batches = spark.read.option("basePath", self.table).parquet(self.table).drop("batch_id")
        return clean_projection(dedupe(batches, BUSINESS_COLUMNS))

"""Group-mean price baseline.

Fitting is one grouped aggregate (partial then final) plus the overall mean;
prediction is a left join of the small means table, which adaptive execution
broadcasts when it is small and otherwise joins with skew splitting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class GroupMeanModel:
    """Fitted means per value of ``key`` (null is its own value) and overall."""

    key: str
    label: str
    means: DataFrame
    overall: float | None

    def transform(self, df: DataFrame, prediction_col: str = "prediction") -> DataFrame:
        m = self.means.withColumnRenamed(self.key, "__key")
        joined = df.join(m, df[self.key].eqNullSafe(m["__key"]), "left").drop("__key")
        pred = F.coalesce(F.col("__mean"), F.lit(self.overall).cast("double"))
        return joined.withColumn(prediction_col, pred).drop("__mean")

    def table(self) -> DataFrame:
        """The means as one table (key, mean, is_overall), so that predictions
        can be repeated; the overall mean has a row of its own."""
        means = self.means.select(F.col(self.key).cast("string"), F.col("__mean").alias("mean"), F.lit(False).alias("is_overall"))
        overall = self.means.sparkSession.createDataFrame([(None, self.overall, True)], means.schema)
        return means.unionByName(overall)

    @classmethod
    def from_table(cls, table: DataFrame, label: str = "price_in_euro") -> GroupMeanModel:
        overall = table.filter("is_overall").first()
        means = table.filter("NOT is_overall").select(table.columns[0], F.col("mean").alias("__mean"))
        return cls(table.columns[0], label, means, overall["mean"] if overall else None)


def fit_group_mean(train: DataFrame, key: str = "model", label: str = "price_in_euro") -> GroupMeanModel:
    """Mean label per key over rows with a non-null label, and overall."""
    rows = train.filter(F.col(label).isNotNull())
    means = rows.groupBy(key).agg(F.avg(label).alias("__mean"))
    overall = rows.agg(F.avg(label)).first()[0]
    return GroupMeanModel(key, label, means, overall)

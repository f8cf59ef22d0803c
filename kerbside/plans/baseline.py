"""Group-mean baseline jobs: how far is a price estimate from the average of
the listing's model?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.metrics import regression_aggs
from kerbside.functions.sqltext import with_clean
from kerbside.models.group_mean import fit_group_mean
from kerbside.operators.enrich import segment_of_listing
from kerbside.plans.cleaning import train_test_listings
from kerbside.sources.published import publish
from kerbside.sources.tables import read_segments


def baseline_predictions(split: DataFrame, key: str = "model") -> DataFrame:
    """Scored test rows (non-null price) with the train mean of their model,
    falling back to the overall train mean."""
    train = split.filter(F.col("split") == "train")
    test = split.filter((F.col("split") == "test") & F.col("price_in_euro").isNotNull())
    return fit_group_mean(train, key).transform(test)


def baseline_fuel_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the model-mean baseline per fuel type on the test split."""
    split = train_test_listings(spark, data_dir, ["fuel_type", "price_in_euro"]).persist()
    scored = baseline_predictions(split)
    return scored.groupBy("fuel_type").agg(*regression_aggs("price_in_euro", "prediction", ("n", "mae", "rmse", "r2", "mape")))


BASELINE_PREDICTIONS_SQL_BODY = """
, train AS (SELECT * FROM split WHERE split = 'train' AND price_in_euro IS NOT NULL),
means AS (SELECT model, avg(price_in_euro) AS m FROM train GROUP BY model),
overall AS (SELECT avg(price_in_euro) AS o FROM train),
scored AS (
  SELECT t.*, coalesce(m.m, (SELECT o FROM overall)) AS prediction
  FROM split t LEFT JOIN means m ON t.model IS NOT DISTINCT FROM m.model
  WHERE t.split = 'test' AND t.price_in_euro IS NOT NULL
)
"""

_METRICS_SQL = """
  count(*)::BIGINT AS n,
  avg(abs(price_in_euro - prediction)) AS mae,
  sqrt(avg((price_in_euro - prediction) * (price_in_euro - prediction))) AS rmse,
  CASE WHEN var_pop(price_in_euro) * count(*) > 0 THEN
    1 - sum((price_in_euro - prediction) * (price_in_euro - prediction)) / (var_pop(price_in_euro) * count(*)) END AS r2,
  100 * avg(CASE WHEN price_in_euro <> 0 THEN abs(price_in_euro - prediction) / abs(price_in_euro) END) AS mape
"""

BASELINE_FUEL_ERROR_REPORT_SQL = with_clean(
    BASELINE_PREDICTIONS_SQL_BODY + f"SELECT fuel_type, {_METRICS_SQL} FROM scored GROUP BY fuel_type", split=True
)


def baseline_segment_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the model-mean baseline per vehicle segment ('unknown' when
    the lookup has no single segment for the listing's brand and model)."""
    split = train_test_listings(spark, data_dir, ["brand", "price_in_euro"]).persist()
    scored = baseline_predictions(split)
    seg = segment_of_listing(scored, read_segments(spark, data_dir))
    return seg.groupBy("segment").agg(*regression_aggs("price_in_euro", "prediction", ("n", "mae", "rmse", "r2", "mape")))


SEGMENT_OF_SQL = """
, seg AS (
  SELECT brand, model, CASE WHEN count(DISTINCT segment) = 1 THEN min(segment) ELSE 'unknown' END AS segment
  FROM segments GROUP BY brand, model
)
"""

BASELINE_SEGMENT_ERROR_REPORT_SQL = with_clean(
    BASELINE_PREDICTIONS_SQL_BODY
    + SEGMENT_OF_SQL
    + f"""SELECT coalesce(g.segment, 'unknown') AS segment, {_METRICS_SQL.replace('price_in_euro', 's.price_in_euro').replace('prediction', 's.prediction')}
FROM scored s LEFT JOIN seg g ON s.brand = g.brand AND s.model = g.model
GROUP BY coalesce(g.segment, 'unknown')""",
    split=True,
)


def group_mean_price(spark: SparkSession, data_dir: str, level: str = "model") -> DataFrame:
    """Baseline predictions for every test row: the train mean price of its
    model (or brand), else the overall train mean."""
    split = train_test_listings(spark, data_dir, [level, "price_in_euro"]).persist()
    model = fit_group_mean(split.filter(F.col("split") == "train"), level)
    publish(model.table(), "group_mean_prices")
    test = split.filter(F.col("split") == "test")
    return model.transform(test).select("row_id", F.col("price_in_euro").alias("actual"), "prediction")


GROUP_MEAN_PRICE_SQL = with_clean(
    """
, train AS (SELECT * FROM split WHERE split = 'train' AND price_in_euro IS NOT NULL),
means AS (SELECT model, avg(price_in_euro) AS m FROM train GROUP BY model),
overall AS (SELECT avg(price_in_euro) AS o FROM train)
SELECT t.row_id, t.price_in_euro AS actual, coalesce(m.m, (SELECT o FROM overall)) AS prediction
FROM split t LEFT JOIN means m ON t.model IS NOT DISTINCT FROM m.model WHERE t.split = 'test'
""",
    split=True,
)

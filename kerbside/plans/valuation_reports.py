"""Reports over stored model runs: error metrics overall, by segment and by
price band, residual bias and tails, coverage, worst cases and the best run
per segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions import sqltext as q
from kerbside.operators import valuations as V
from kerbside.operators.enrich import segment_of_listing
from kerbside.sources.published import publish
from kerbside.sources.tables import read_listings, read_segments, read_valuations


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.scored_valuations(read_valuations(spark, data_dir), read_listings(spark, data_dir))


def _scored_with_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_of_listing(_scored(spark, data_dir), read_segments(spark, data_dir))


SCORED_SQL = f"""
WITH v AS (SELECT DISTINCT ON (valuation_id) * FROM valuations ORDER BY valuation_id),
s AS (
  SELECT v.valuation_id, v.row_id, v.run_name, v.model_name, v.predicted_price AS p, {q.num('l.price_in_euro')} AS y,
    l.brand, l.model, l.fuel_type
  FROM v JOIN listings l ON v.row_id = l.row_id WHERE v.predicted_price IS NOT NULL
),
scored AS (SELECT *, y - p AS residual FROM s WHERE y IS NOT NULL),
seg AS (SELECT brand, model, CASE WHEN count(DISTINCT segment) = 1 THEN min(segment) ELSE 'unknown' END AS segment FROM segments GROUP BY brand, model),
scored_seg AS (SELECT s.*, coalesce(g.segment, 'unknown') AS segment FROM scored s LEFT JOIN seg g ON s.brand = g.brand AND s.model = g.model)
"""

_M = """count(*)::BIGINT AS n, avg(abs(y - p)) AS mae, avg((y - p) * (y - p)) AS mse, sqrt(avg((y - p) * (y - p))) AS rmse,
  CASE WHEN var_pop(y) * count(*) > 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2,
  100 * avg(CASE WHEN y <> 0 THEN abs(y - p) / abs(y) END) AS mape"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, MSE, RMSE, R squared and MAPE of every stored run."""
    return _scored(spark, data_dir).groupBy("run_name").agg(*V.metric_aggs())


REGRESSION_METRICS_SQL = SCORED_SQL + f"SELECT run_name, {_M} FROM scored GROUP BY run_name"


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, metrics by vehicle segment plus an overall row (segment null)."""
    s = _scored_with_segment(spark, data_dir)
    out = s.groupingSets([["run_name", "segment"], ["run_name"]], "run_name", "segment").agg(*V.metric_aggs())
    return out.select("run_name", "segment", "n", "mae", "mse", "rmse", "r2", "mape")


METRICS_BY_SEGMENT_SQL = (
    SCORED_SQL
    + f"SELECT run_name, segment, {_M} FROM scored_seg GROUP BY run_name, segment "
    + f"UNION ALL SELECT run_name, NULL AS segment, {_M} FROM scored_seg GROUP BY run_name"
)


def metrics_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, MAE, RMSE and MAPE by band of the true price."""
    return V.band_metrics(_scored(spark, data_dir)).select("run_name", "band", "n", "mae", "rmse", "mape", "order")


METRICS_BY_PRICE_BAND_SQL = (
    SCORED_SQL
    + """, b AS (SELECT *, CASE WHEN y > 0 AND y <= 20000 THEN 0 WHEN y > 20000 AND y <= 40000 THEN 1 WHEN y > 40000 AND y <= 60000 THEN 2
  WHEN y > 60000 AND y <= 100000 THEN 3 WHEN y > 100000 THEN 4 END AS bi FROM scored),
m AS (SELECT run_name, bi, count(*)::BIGINT AS n, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
  100 * avg(CASE WHEN y <> 0 THEN abs(y - p) / abs(y) END) AS mape FROM b WHERE bi IS NOT NULL GROUP BY run_name, bi)
SELECT run_name, ['<20k', '20k-40k', '40k-60k', '60k-100k', '>100k'][bi + 1] AS band, n, mae, rmse, mape,
  row_number() OVER (PARTITION BY run_name ORDER BY mape NULLS LAST, bi)::INTEGER AS "order" FROM m"""
)


def residual_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and segment: mean residual, mean absolute residual and the
    share of over-estimates. Each valuation with its true price, residual, fuel,
    brand, model and segment is published as ``valuation_residuals``."""
    columns = ["valuation_id", "run_name", F.col("y").alias("y_true"), F.col("p").alias("y_pred"), "residual", F.col("fuel_type").alias("fuel"), "brand", "model", "segment"]
    s = publish(_scored_with_segment(spark, data_dir).select(*columns), "valuation_residuals")
    return s.groupBy("run_name", "segment").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg("residual").alias("mean_residual"),
        F.avg(F.abs("residual")).alias("mean_abs_residual"),
        (F.lit(100.0) * F.count_if(F.col("y_pred") > F.col("y_true")) / F.count(F.lit(1))).alias("share_over"),
    )


RESIDUAL_BIAS_SQL = (
    SCORED_SQL
    + """SELECT run_name, segment, count(*)::BIGINT AS n, avg(residual) AS mean_residual, avg(abs(residual)) AS mean_abs_residual,
  100.0 * count(*) FILTER (WHERE p > y) / count(*) AS share_over FROM scored_seg GROUP BY run_name, segment"""
)


def residual_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: residual quantiles and the shares in the tails."""
    return V.residual_tails(_scored(spark, data_dir))


RESIDUAL_TAILS_SQL = (
    SCORED_SQL
    + """, qs AS (SELECT run_name, count(*)::BIGINT AS n, quantile_cont(residual, 0.05) AS q05, quantile_cont(residual, 0.25) AS q25,
  quantile_cont(residual, 0.75) AS q75, quantile_cont(residual, 0.95) AS q95 FROM scored GROUP BY run_name)
SELECT qs.run_name, n, q05, q25, q75, q95,
  100.0 * count(*) FILTER (WHERE residual < q25 - 3 * (q75 - q25) OR residual > q75 + 3 * (q75 - q25)) / count(*) AS share_iqr,
  100.0 * count(*) FILTER (WHERE residual < q05 OR residual > q95) / count(*) AS share_outside_90
FROM scored s JOIN qs ON s.run_name = qs.run_name GROUP BY qs.run_name, n, q05, q25, q75, q95"""
)


def valuation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: what arrived, what is usable and what is wrong with the rest."""
    return V.coverage(read_valuations(spark, data_dir), read_listings(spark, data_dir))


VALUATION_COVERAGE_SQL = f"""
WITH d AS (SELECT run_name, count(*) AS n_rows FROM valuations GROUP BY run_name),
v AS (SELECT DISTINCT ON (valuation_id) * FROM valuations ORDER BY valuation_id),
j AS (SELECT v.*, l.row_id IS NOT NULL AS ex, {q.num('l.price_in_euro')} AS y FROM v LEFT JOIN listings l ON v.row_id = l.row_id)
SELECT j.run_name, any_value(d.n_rows)::BIGINT AS n_rows, count(*)::BIGINT AS n_valuations, (any_value(d.n_rows) - count(*))::BIGINT AS n_redelivered,
  count(*) FILTER (WHERE predicted_price IS NULL)::BIGINT AS n_null_prediction,
  count(*) FILTER (WHERE predicted_price < 0)::BIGINT AS n_negative,
  count(*) FILTER (WHERE NOT ex)::BIGINT AS n_orphan,
  count(DISTINCT CASE WHEN ex THEN j.row_id END)::BIGINT AS n_listings,
  count(*) FILTER (WHERE ex AND predicted_price IS NOT NULL AND y IS NOT NULL)::BIGINT AS n_scored,
  min(valued_at) AS first_valued_at, max(valued_at) AS last_valued_at
FROM j JOIN d ON j.run_name = d.run_name GROUP BY j.run_name
"""


def worst_valuations(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per run, the 20 valuations with the largest absolute error."""
    return V.worst_per_run(_scored(spark, data_dir), k)


WORST_VALUATIONS_SQL = (
    SCORED_SQL
    + """SELECT run_name, rank::INTEGER AS rank, valuation_id, row_id, y AS actual, p AS prediction, residual, brand, model FROM (
  SELECT *, row_number() OVER (PARTITION BY run_name ORDER BY abs(residual) DESC, valuation_id) AS rank FROM scored) WHERE rank <= 20"""
)


def best_run_by_segment(spark: SparkSession, data_dir: str, min_rows: int = 30) -> DataFrame:
    """Per segment, the run with the lowest MAE among runs with 30+ rows."""
    s = _scored_with_segment(spark, data_dir)
    per = s.groupBy("segment", "run_name").agg(*V.metric_aggs(("n", "mae"))).filter(F.col("n") >= min_rows)
    best = F.min(F.struct(F.col("mae"), F.col("run_name"), F.col("n"))).alias("__b")
    out = per.groupBy("segment").agg(best, F.count(F.lit(1)).cast("long").alias("runs_compared"))
    return out.select(
        "segment",
        F.col("__b.run_name").alias("best_run"),
        F.col("__b.mae").alias("best_mae"),
        F.col("__b.n").alias("best_n"),
        "runs_compared",
    )


BEST_RUN_BY_SEGMENT_SQL = (
    SCORED_SQL
    + """, per AS (SELECT segment, run_name, count(*)::BIGINT AS n, avg(abs(y - p)) AS mae FROM scored_seg GROUP BY segment, run_name HAVING count(*) >= 30)
SELECT segment, arg_min(run_name, (mae, run_name)) AS best_run, min(mae) AS best_mae, arg_min(n, (mae, run_name)) AS best_n, count(*)::BIGINT AS runs_compared
FROM per GROUP BY segment"""
)


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """(run_name, row_id, y, p): what each run said last about a listing."""
    last = F.max_by("p", F.struct("valued_at", "valuation_id")).alias("p")
    return _scored(spark, data_dir).groupBy("run_name", "row_id").agg(F.max("y").alias("y"), last)


LATEST_SQL = (
    SCORED_SQL
    + """, said AS (SELECT s.*, v.valued_at FROM scored s JOIN v ON s.valuation_id = v.valuation_id),
latest AS (SELECT DISTINCT ON (run_name, row_id) * FROM said ORDER BY run_name, row_id, valued_at DESC, valuation_id DESC)
"""
)


def offer_value_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asking price of each listing against the median of what the stored runs
    estimate, and whether it lies below or above all of them."""
    y = F.col("asking_price")
    offers = _latest(spark, data_dir).groupBy("row_id").agg(
        F.max("y").alias("asking_price"),
        F.count(F.lit(1)).alias("n_runs"),
        F.median("p").alias("estimate"),
        F.min("p").alias("lowest"),
        F.max("p").alias("highest"),
    )
    verdict = F.when(y < F.col("lowest"), "below").when(y > F.col("highest"), "above").otherwise("within")
    return offers.withColumns({"gap_pct": F.try_divide(100 * (F.col("estimate") - y), y), "verdict": verdict})


OFFER_VALUE_GAP_SQL = (
    LATEST_SQL
    + """SELECT row_id, y AS asking_price, count(*)::BIGINT AS n_runs, median(p) AS estimate, min(p) AS lowest, max(p) AS highest,
  CASE WHEN y <> 0 THEN 100 * (median(p) - y) / y END AS gap_pct,
  CASE WHEN y < min(p) THEN 'below' WHEN y > max(p) THEN 'above' ELSE 'within' END AS verdict
FROM latest GROUP BY row_id, y"""
)


def paired_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two runs on the listings that both valued: their errors, and how
    often each was closer."""
    errors = _latest(spark, data_dir).select("row_id", "run_name", F.abs(F.col("y") - F.col("p")).alias("error"))
    # A listing has one row for each run, so the pairs are as few as the runs.
    runs = errors.groupBy("row_id").agg(F.sort_array(F.collect_list(F.struct("run_name", "error"))).alias("runs"))
    pairs = F.flatten(F.transform("runs", lambda a, i: F.transform(F.slice("runs", i + 2, F.size("runs")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    both = runs.select(F.explode(pairs).alias("x")).select("x.a", "x.b")
    a, b = F.col("a.error"), F.col("b.error")
    return both.groupBy(F.col("a.run_name").alias("run_a"), F.col("b.run_name").alias("run_b")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(a).alias("mae_a"),
        F.avg(b).alias("mae_b"),
        (100 * F.avg((a < b).cast("int"))).alias("a_closer_pct"),
        (100 * F.avg((b < a).cast("int"))).alias("b_closer_pct"),
        (F.stddev_samp(a - b) / F.sqrt(F.count(F.lit(1)))).alias("gap_se"),
    )


PAIRED_RUN_COMPARISON_SQL = (
    LATEST_SQL
    + """, e AS (SELECT row_id, run_name, abs(y - p) AS error FROM latest)
SELECT a.run_name AS run_a, b.run_name AS run_b, count(*)::BIGINT AS n, avg(a.error) AS mae_a, avg(b.error) AS mae_b,
  100 * avg((a.error < b.error)::INTEGER) AS a_closer_pct, 100 * avg((b.error < a.error)::INTEGER) AS b_closer_pct,
  stddev_samp(a.error - b.error) / sqrt(count(*)) AS gap_se
FROM e a JOIN e b ON a.row_id = b.row_id AND a.run_name < b.run_name GROUP BY ALL"""
)

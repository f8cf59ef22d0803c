"""Cross-validation of the model-mean baseline, approximate group
statistics for very large groups, and the late-capture report.

Cross-validation fits all folds in one pass: per (model, fold) sums are
aggregated once, and the out-of-fold mean of a model is its total minus the
fold's own share. No fold loop replays the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.config import LABEL
from kerbside.functions import sqltext as q
from kerbside.functions.metrics import regression_aggs
from kerbside.functions.ranking import exact_percentiles, row_id_chunk
from kerbside.operators.split import assign_folds
from kerbside.plans.cleaning import all_fuels_listings, train_test_listings
from kerbside.plans.profiling import folds_sql
from kerbside.session import checkpoint
from kerbside.sources.tables import read_listings


def out_of_fold_group_means(df: DataFrame, key: str = "model", label: str = LABEL, fold_col: str = "fold") -> DataFrame:
    """Adds ``prediction``: the mean label of the row's key over rows in other
    folds (null keys form their own group), else the mean of all rows in
    other folds."""
    y = F.col(label).cast("double")
    kf = df.groupBy(key, fold_col).agg(F.count(F.lit(1)).alias("__kf_n"), F.sum(y).alias("__kf_s"))
    kt = kf.groupBy(key).agg(F.sum("__kf_n").alias("__k_n"), F.sum("__kf_s").alias("__k_s"))
    ft = df.groupBy(fold_col).agg(F.count(F.lit(1)).alias("__f_n"), F.sum(y).alias("__f_s"))
    tot = ft.agg(F.sum("__f_n").alias("__t_n"), F.sum("__f_s").alias("__t_s")).first()
    kf2 = kf.withColumnRenamed(key, "__key").withColumnRenamed(fold_col, "__fold")
    kt2 = kt.withColumnRenamed(key, "__key2")
    j = df.join(kf2, df[key].eqNullSafe(kf2["__key"]) & (df[fold_col] == kf2["__fold"]), "left").drop("__key", "__fold")
    j = j.join(kt2, j[key].eqNullSafe(kt2["__key2"]), "left").drop("__key2")
    j = j.join(F.broadcast(ft), fold_col, "left")
    n_in = F.coalesce(F.col("__k_n"), F.lit(0)) - F.coalesce(F.col("__kf_n"), F.lit(0))
    s_in = F.coalesce(F.col("__k_s"), F.lit(0.0)) - F.coalesce(F.col("__kf_s"), F.lit(0.0))
    overall = (F.lit(float(tot["__t_s"] or 0.0)) - F.col("__f_s")) / (F.lit(int(tot["__t_n"] or 0)) - F.col("__f_n"))
    pred = F.when(n_in > 0, s_in / n_in).otherwise(overall)
    return j.withColumn("prediction", pred).drop("__kf_n", "__kf_s", "__k_n", "__k_s", "__f_n", "__f_s")


def _priced_train(spark: SparkSession, data_dir: str) -> DataFrame:
    split = train_test_listings(spark, data_dir)
    return split.filter((F.col("split") == "train") & F.col(LABEL).isNotNull()).select("row_id", "model", LABEL)


def cross_validate_group_mean(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per-fold errors of the model-mean baseline and their means."""
    rows = checkpoint(assign_folds(_priced_train(spark, data_dir), k))
    pred = out_of_fold_group_means(rows).persist()
    per_fold = pred.groupBy("fold").agg(*regression_aggs(LABEL, "prediction", ("n", "mae", "mse", "rmse", "r2")))
    per_fold = per_fold.withColumn("mae_std", F.lit(None).cast("double")).persist()
    summary = per_fold.agg(
        F.lit(-1).alias("fold"),
        F.sum("n").cast("long").alias("n"),
        F.avg("mae").alias("mae"),
        F.avg("mse").alias("mse"),
        F.avg("rmse").alias("rmse"),
        F.avg("r2").alias("r2"),
        F.stddev_pop("mae").alias("mae_std"),
    )
    return per_fold.select(F.col("fold").cast("int"), "n", "mae", "mse", "rmse", "r2", "mae_std").unionByName(
        summary.select(F.col("fold").cast("int"), "n", "mae", "mse", "rmse", "r2", "mae_std")
    )


def _oof_sql(k: int) -> str:
    return (
        ", tr AS (SELECT * FROM split WHERE split = 'train' AND price_in_euro IS NOT NULL),\nfo AS ("
        + folds_sql("tr", k)
        + """),
r AS (SELECT tr.*, fo.fold FROM tr JOIN fo ON tr.row_id = fo.row_id),
p AS (SELECT a.row_id, a.fold, a.price_in_euro AS actual,
  coalesce((SELECT avg(b.price_in_euro) FROM r b WHERE b.fold <> a.fold AND b.model IS NOT DISTINCT FROM a.model),
           (SELECT avg(b.price_in_euro) FROM r b WHERE b.fold <> a.fold)) AS prediction FROM r a)
"""
    )


_FOLD_M = """count(*)::BIGINT AS n, avg(abs(actual - prediction)) AS mae, avg((actual - prediction) * (actual - prediction)) AS mse,
  sqrt(avg((actual - prediction) * (actual - prediction))) AS rmse,
  CASE WHEN var_pop(actual) * count(*) > 0 THEN 1 - sum((actual - prediction) * (actual - prediction)) / (var_pop(actual) * count(*)) END AS r2"""

CROSS_VALIDATE_GROUP_MEAN_SQL = q.with_clean(
    _oof_sql(5)
    + f", pf AS (SELECT fold::INTEGER AS fold, {_FOLD_M} FROM p GROUP BY fold)\n"
    + "SELECT fold, n, mae, mse, rmse, r2, NULL::DOUBLE AS mae_std FROM pf UNION ALL "
    + "SELECT -1, sum(n)::BIGINT, avg(mae), avg(mse), avg(rmse), avg(r2), stddev_pop(mae) FROM pf",
    split=True,
)


def cross_val_predict_group_mean(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """One out-of-fold model-mean prediction per priced training listing."""
    rows = assign_folds(_priced_train(spark, data_dir), k)
    pred = out_of_fold_group_means(rows)
    return pred.select("row_id", "fold", F.col(LABEL).alias("actual"), "prediction")


CROSS_VAL_PREDICT_GROUP_MEAN_SQL = q.with_clean(_oof_sql(10) + "SELECT row_id, fold, actual, prediction FROM p", split=True)


def approx_model_price_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate price quartiles and fences per (brand, model). A quantile
    sketch per group keeps memory bounded for groups of any size; its rank
    error is at most 1/accuracy of the group."""
    clean = all_fuels_listings(spark, data_dir)
    rows = clean.filter(F.col(LABEL).isNotNull() & F.col("brand").isNotNull() & F.col("model").isNotNull())
    agg = rows.groupBy("brand", "model").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.percentile_approx(LABEL, [0.25, 0.5, 0.75], accuracy).alias("__q")
    )
    q1, med, q3 = F.get("__q", 0), F.get("__q", 1), F.get("__q", 2)
    return agg.select(
        "brand",
        "model",
        "n",
        q1.alias("q1"),
        med.alias("median"),
        q3.alias("q3"),
        (q1 - 1.5 * (q3 - q1)).alias("low_fence"),
        (q3 + 1.5 * (q3 - q1)).alias("high_fence"),
    )


def approx_distinct_models_per_brand(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and an approximate distinct count of raw model texts per brand
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    raw = read_listings(spark, data_dir)
    return raw.groupBy("brand").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), F.approx_count_distinct("model", rsd).cast("long").alias("approx_models")
    )


def late_capture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC capture day: rows, rows that arrived after a row with a larger
    row_id had already been captured, and how late they were.

    The running maximum of capture time in row_id order is computed in
    chunks of consecutive row_ids: a maximum per chunk, a prefix maximum over
    the (few) chunks, and a running maximum inside each chunk."""
    raw = read_listings(spark, data_dir).select("row_id", "scraped_at")
    ts = F.unix_micros("scraped_at")
    rows = raw.withColumns({"__chunk": row_id_chunk(F.col("row_id")), "__t": ts})
    chunk_max = rows.groupBy("__chunk").agg(F.max("__t").alias("__cmax"))
    prefix = chunk_max.withColumn(
        "__before", F.max("__cmax").over(Window.orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1))
    ).drop("__cmax")
    w = Window.partitionBy("__chunk").orderBy("row_id").rowsBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("__inside", F.max("__t").over(w))
    j = within.join(prefix, "__chunk", "left")
    prev = F.greatest(F.col("__inside"), F.col("__before"))
    late = F.coalesce(prev > F.col("__t"), F.lit(False))
    lateness = F.when(late, (prev - F.col("__t")) / 1e6).otherwise(F.lit(0.0))
    day = F.date_from_unix_date(F.floor(F.col("__t") / F.lit(86_400_000_000)).cast("int"))
    per_row = j.select(day.alias("day"), late.alias("__late"), lateness.alias("__lateness"))
    counts = checkpoint(per_row.groupBy("day", "__late", "__lateness").agg(F.count(F.lit(1)).alias("__rows")))
    tails = exact_percentiles(counts, "day", "__lateness", {"p99_lateness_s": 0.99}, F.floor("__lateness"), "__rows")
    days = counts.groupBy(F.col("day").alias("__day")).agg(
        F.sum("__rows").cast("long").alias("n_rows"),
        F.sum(F.when(F.col("__late"), F.col("__rows")).otherwise(0)).cast("long").alias("n_late"),
        F.max("__lateness").cast("double").alias("max_lateness_s"),
    )
    joined = days.join(tails, F.col("__day").eqNullSafe(F.col("day")))
    return joined.select("day", "n_rows", "n_late", "max_lateness_s", "p99_lateness_s")


LATE_CAPTURE_REPORT_SQL = """
WITH r AS (SELECT row_id, scraped_at, max(scraped_at) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM listings),
l AS (SELECT CAST(scraped_at AS DATE) AS day, coalesce(prev > scraped_at, false) AS late,
  CASE WHEN prev > scraped_at THEN (epoch_us(prev) - epoch_us(scraped_at)) / 1e6 ELSE 0.0 END AS lateness FROM r)
SELECT day, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE late)::BIGINT AS n_late, max(lateness)::DOUBLE AS max_lateness_s,
  quantile_cont(lateness, 0.99) AS p99_lateness_s FROM l GROUP BY day
"""

"""Accuracy of height predictions: metrics, classes, grades, residuals, folds, calibration.

Every operator takes a predictions table ``shot_id, model_name, observed, predicted`` and
groups by model (and class, fold or bin). All metrics are partial aggregates, so a model
holding most rows never sends them to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylva.functions import draws
from sylva.functions.stats import bin_index, edge, finish_regression, regression_aggs, widened_bounds
from sylva.session import cut_lineage

# Observed-height classes, metres: (name, lower inclusive, upper exclusive).
HEIGHT_CLASSES = [("0-5", 0.0, 5.0), ("5-10", 5.0, 10.0), ("10-20", 10.0, 20.0), ("20-50", 20.0, 50.0)]
# Grade thresholds: R² above 0.8 / 0.6 / 0.4; |bias| below 1 / 3; RMSE below 5 / 10.
R2_GRADES = [(0.8, "excellent"), (0.6, "good"), (0.4, "moderate")]
BIAS_GRADES = [(1.0, "low"), (3.0, "moderate")]
RMSE_GRADES = [(5.0, "low"), (10.0, "moderate")]


def counted(preds: DataFrame) -> DataFrame:
    """Rows whose observed and predicted values are both present and not NaN."""
    ok = (F.col("observed").isNotNull() & ~F.isnan("observed")
          & F.col("predicted").isNotNull() & ~F.isnan("predicted"))
    return preds.where(ok)


def regression_metrics(preds: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """n, R², RMSE, MAE, explained variance, max error, bias and MAPE per group."""
    keys = keys or ["model_name"]
    agg = counted(preds).groupBy(*keys).agg(*regression_aggs())
    return finish_regression(agg, keys)


def height_class(observed: str = "observed"):
    y = F.col(observed)
    out = None
    for name, lo, hi in HEIGHT_CLASSES:
        cond = (y >= lo) & (y < hi)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def height_class_metrics(preds: DataFrame) -> DataFrame:
    """n, R², RMSE, MAE and bias per model within observed-height classes."""
    df = counted(preds).withColumn("height_class", height_class()).where(F.col("height_class").isNotNull())
    agg = df.groupBy("model_name", "height_class").agg(*regression_aggs())
    return finish_regression(agg, ["model_name", "height_class"], extra=False)


def _grade(c, rules, last):
    out = None
    for threshold, name in rules:
        out = F.when(c < threshold, name) if out is None else out.when(c < threshold, name)
    return out.otherwise(last)


def metric_grades(preds: DataFrame) -> DataFrame:
    """Words for each model's fit, bias and error."""
    m = regression_metrics(preds)
    r2 = F.col("r2")
    r2_grade = F.when(r2.isNull(), "poor")
    for threshold, name in R2_GRADES:
        r2_grade = r2_grade.when(r2 > threshold, name)
    return m.select("model_name", r2_grade.otherwise("poor").alias("r2_grade"),
                    _grade(F.abs("bias"), BIAS_GRADES, "high").alias("bias_grade"),
                    _grade(F.col("rmse"), RMSE_GRADES, "high").alias("rmse_grade"))


def residual_histogram(predictions: DataFrame, n_bins: int = 50) -> DataFrame:
    """Residuals of each model in ``n_bins`` equal bins from its smallest to its largest, empty ones included.

    Rows are counted by exact residual first, so a model's rows are never gathered under its name.
    """
    residual = F.nanvl(F.col("predicted") - F.col("observed"), F.lit(None).cast("double"))
    counts = predictions.select("model_name", residual.alias("residual")).where("residual is not null").groupBy("model_name", "residual").count()
    ends = counts.groupBy("model_name").agg(F.min("residual").alias("low"), F.max("residual").alias("high"))
    wide = F.when(F.col("low") == F.col("high"), 0.5).otherwise(0.0)
    ends = ends.select("model_name", (F.col("low") - wide).alias("low"), (F.col("high") + wide).alias("high"))
    place = F.least(F.floor(F.lit(n_bins) * (F.col("residual") - F.col("low")) / (F.col("high") - F.col("low"))), F.lit(n_bins - 1)).cast("int")
    filled = counts.join(ends, "model_name").groupBy("model_name", place.alias("bin")).agg(F.sum("count").alias("count"))
    border = lambda i: F.col("low") + i * (F.col("high") - F.col("low")) / n_bins
    bins = ends.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))))
    return bins.join(filled, ["model_name", "bin"], "left").select(
        "model_name", "bin", border(F.col("bin")).alias("lo"), border(F.col("bin") + 1).alias("hi"), F.coalesce("count", F.lit(0)).alias("count"))


def residuals(preds: DataFrame) -> DataFrame:
    """Per-row residual and absolute error."""
    e = F.col("predicted") - F.col("observed")
    return counted(preds).select("shot_id", "model_name", "observed", "predicted",
                                 e.alias("residual"), F.abs(e).alias("abs_error"))


def with_folds(df: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Fold 0..k-1 from a draw fixed by (shot_id, seed)."""
    return df.withColumn("fold", draws.fold(k, "shot_id", F.lit(str(seed))))


def cv_summary(preds: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Unweighted mean and population spread over folds of per-fold R², RMSE and MAE."""
    folds = finish_regression(
        with_folds(counted(preds), k, seed).groupBy("model_name", "fold").agg(*regression_aggs()),
        ["model_name", "fold"], extra=False)
    return folds.groupBy("model_name").agg(
        F.avg("r2").alias("r2_mean"), F.stddev_pop("r2").alias("r2_std"),
        F.avg("rmse").alias("rmse_mean"), F.stddev_pop("rmse").alias("rmse_std"),
        F.avg("mae").alias("mae_mean"), F.stddev_pop("mae").alias("mae_std"))


def compare_models(preds: DataFrame) -> DataFrame:
    """Metrics of every model on the shots all models predicted, ranked by RMSE."""
    rows = counted(preds)
    n_models = rows.select("model_name").distinct().count()
    common = (rows.groupBy("shot_id").agg(F.countDistinct("model_name").alias("_m"))
              .where(F.col("_m") == n_models).select("shot_id"))
    m = regression_metrics(rows.join(common, "shot_id", "left_semi"))
    w = Window.orderBy("rmse", "model_name")
    return m.select("model_name", "n", "r2", "rmse", "mae", "bias",
                    F.row_number().over(w).cast("int").alias("rank"))


def calibration_line(preds: DataFrame) -> DataFrame:
    """Least-squares line of predicted on observed and squared Pearson correlation."""
    df = counted(preds)
    agg = df.groupBy("model_name").agg(
        F.regr_count("predicted", "observed").alias("n"),
        F.regr_sxx("predicted", "observed").alias("sxx"), F.regr_syy("predicted", "observed").alias("syy"),
        F.regr_sxy("predicted", "observed").alias("sxy"),
        F.regr_avgx("predicted", "observed").alias("mx"), F.regr_avgy("predicted", "observed").alias("my"))
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    slope = F.col("sxy") / F.col("sxx")
    return agg.select("model_name", F.when(ok, slope).alias("slope"),
                      F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
                      F.when(ok, F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).alias("pearson_r2"))


def _bounds(df: DataFrame, value: str = "observed") -> DataFrame:
    """Range of ``value`` per model, written as a table so that the planner knows its size."""
    return cut_lineage(df.groupBy("model_name").agg(F.min(value).alias("_lo"), F.max(value).alias("_hi")), "bounds")


def binned_predictions(preds: DataFrame, n_bins: int = 10) -> DataFrame:
    """Mean predicted against mean observed in half-open observed-height bins (the maximum
    falls in no bin); empty bins are left out."""
    df = counted(preds)
    b = bin_index(F.col("observed"), F.col("_lo"), F.col("_hi"), n_bins, last_closed=False)
    binned = df.join(_bounds(df), "model_name").withColumn("bin", b).where(F.col("bin").isNotNull())
    agg = binned.groupBy("model_name", "bin").agg(
        F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"), F.count(F.lit(1)).alias("n"),
        F.avg("observed").alias("mean_observed"), F.avg("predicted").alias("mean_predicted"),
        F.stddev_pop("predicted").alias("std_predicted"))
    centre = (edge(F.col("_lo"), F.col("_hi"), F.col("bin"), n_bins)
              + edge(F.col("_lo"), F.col("_hi"), F.col("bin") + 1, n_bins)) / 2
    return agg.select("model_name", F.col("bin").cast("int"), centre.alias("centre"), "n",
                      "mean_observed", "mean_predicted", "std_predicted")


def error_by_height(preds: DataFrame, n_bins: int = 15) -> DataFrame:
    """Mean absolute error in equal observed-height bins, last bin closed, all bins kept."""
    df = counted(preds)
    bounds = df.groupBy("model_name").agg(F.min("observed").alias("_lo"), F.max("observed").alias("_hi"))
    lo, hi = widened_bounds(F.col("_lo"), F.col("_hi"))
    bounds = bounds.select("model_name", lo.alias("_lo"), hi.alias("_hi"))
    b = bin_index(F.col("observed"), F.col("_lo"), F.col("_hi"), n_bins)
    agg = (df.join(bounds, "model_name").withColumn("bin", b)
           .groupBy("model_name", "bin").agg(
               F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("predicted") - F.col("observed"))).alias("mae")))
    spine = bounds.select("model_name", "_lo", "_hi",
                          F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))
    out = spine.join(agg, ["model_name", "bin"], "left")
    return out.select("model_name", F.col("bin").cast("int"),
                      edge(F.col("_lo"), F.col("_hi"), F.col("bin"), n_bins).alias("lo"),
                      edge(F.col("_lo"), F.col("_hi"), F.col("bin") + 1, n_bins).alias("hi"),
                      F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mae")


def longitude_strips(shots: DataFrame, k: int = 5, keys: list[str] | None = None) -> DataFrame:
    """Add ``fold``: equal-width, right-closed longitude strips from the minimum to the
    maximum longitude (per group of ``keys``); the minimum goes to strip 0."""
    keys = keys or []
    if keys:
        bounds = shots.groupBy(*keys).agg(F.min("longitude").alias("_lo"), F.max("longitude").alias("_hi"))
        df = shots.join(bounds, keys)
    else:
        b = shots.agg(F.min("longitude").alias("_lo"), F.max("longitude").alias("_hi")).first()
        df = shots.withColumn("_lo", F.lit(b["_lo"])).withColumn("_hi", F.lit(b["_hi"]))
    lo, hi, x = F.col("_lo"), F.col("_hi"), F.col("longitude")
    width = (hi - lo) / k
    # Right-closed strips: strip i holds (lo + i w, lo + (i + 1) w].
    raw = F.ceil((x - lo) / width).cast("int") - 1
    fold = F.when(width == 0, 0).otherwise(F.least(F.greatest(raw, F.lit(0)), F.lit(k - 1)))
    return df.withColumn("fold", fold.cast("int")).drop("_lo", "_hi")


def spatial_folds(shots: DataFrame, k: int = 5) -> DataFrame:
    """Train and test counts and longitude range per strip."""
    folded = longitude_strips(shots, k)
    total = folded.count()
    agg = folded.groupBy("fold").agg(F.count(F.lit(1)).alias("n_test"),
                                     F.min("longitude").alias("lon_min"), F.max("longitude").alias("lon_max"))
    spine = shots.sparkSession.range(k).select(F.col("id").cast("int").alias("fold"))
    out = spine.join(agg, "fold", "left")
    n_test = F.coalesce("n_test", F.lit(0)).cast("bigint")
    return out.select("fold", (F.lit(total) - n_test).cast("bigint").alias("n_train"), n_test.alias("n_test"),
                      "lon_min", "lon_max")


# Reference SQL over height_predictions.
_COUNTED = """(SELECT *, predicted - observed AS e FROM height_predictions
  WHERE observed IS NOT NULL AND predicted IS NOT NULL
    AND CAST(observed AS VARCHAR) NOT ILIKE '%nan%' AND CAST(predicted AS VARCHAR) NOT ILIKE '%nan%')"""

_R2 = """CASE WHEN count(*) < 2 THEN NULL WHEN var_pop(observed) = 0 THEN
  CASE WHEN sum(e * e) = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sum(e * e) / (var_pop(observed) * count(*)) END"""

REGRESSION_METRICS_SQL = """
SELECT model_name, count(*) AS n, """ + _R2 + """ AS r2, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
  CASE WHEN var_pop(observed) = 0 THEN CASE WHEN sum(e * e) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - var_pop(e) / var_pop(observed) END AS explained_variance,
  max(abs(e)) AS max_error, avg(e) AS bias, 100 * avg(abs(e / (observed + 1e-10))) AS mape
FROM """ + _COUNTED + " GROUP BY model_name"

HEIGHT_CLASS_METRICS_SQL = """
SELECT model_name, height_class, count(*) AS n, """ + _R2 + """ AS r2, sqrt(avg(e * e)) AS rmse,
  avg(abs(e)) AS mae, avg(e) AS bias
FROM (SELECT *, CASE WHEN observed >= 0 AND observed < 5 THEN '0-5' WHEN observed >= 5 AND observed < 10 THEN '5-10'
  WHEN observed >= 10 AND observed < 20 THEN '10-20' WHEN observed >= 20 AND observed < 50 THEN '20-50' END
  AS height_class FROM """ + _COUNTED + """) WHERE height_class IS NOT NULL GROUP BY model_name, height_class
"""

METRIC_GRADES_SQL = """
WITH m AS (SELECT model_name, """ + _R2 + """ AS r2, avg(e) AS bias, sqrt(avg(e * e)) AS rmse
           FROM """ + _COUNTED + """ GROUP BY model_name)
SELECT model_name,
  CASE WHEN r2 > 0.8 THEN 'excellent' WHEN r2 > 0.6 THEN 'good' WHEN r2 > 0.4 THEN 'moderate' ELSE 'poor' END AS r2_grade,
  CASE WHEN abs(bias) < 1 THEN 'low' WHEN abs(bias) < 3 THEN 'moderate' ELSE 'high' END AS bias_grade,
  CASE WHEN rmse < 5 THEN 'low' WHEN rmse < 10 THEN 'moderate' ELSE 'high' END AS rmse_grade
FROM m
"""

RESIDUALS_SQL = """
SELECT shot_id, model_name, observed, predicted, e AS residual, abs(e) AS abs_error FROM """ + _COUNTED

CV_SUMMARY_SQL = """
WITH f AS (SELECT *, CAST(least(floor(('0x' || substr(md5(CAST(shot_id AS VARCHAR) || ':42'), 1, 8))::BIGINT
                  / 4294967296.0 * 5), 4) AS INTEGER) AS fold FROM """ + _COUNTED + """),
s AS (SELECT model_name, fold, """ + _R2 + """ AS r2, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae
      FROM f GROUP BY model_name, fold)
SELECT model_name, avg(r2) AS r2_mean, stddev_pop(r2) AS r2_std, avg(rmse) AS rmse_mean,
       stddev_pop(rmse) AS rmse_std, avg(mae) AS mae_mean, stddev_pop(mae) AS mae_std
FROM s GROUP BY model_name
"""

COMPARE_MODELS_SQL = """
WITH c AS """ + _COUNTED + """,
common AS (SELECT shot_id FROM c GROUP BY shot_id
           HAVING count(DISTINCT model_name) = (SELECT count(DISTINCT model_name) FROM c)),
m AS (SELECT model_name, count(*) AS n, """ + _R2 + """ AS r2, sqrt(avg(e * e)) AS rmse,
             avg(abs(e)) AS mae, avg(e) AS bias
      FROM c WHERE shot_id IN (SELECT shot_id FROM common) GROUP BY model_name)
SELECT *, CAST(row_number() OVER (ORDER BY rmse, model_name) AS INTEGER) AS rank FROM m
"""

CALIBRATION_LINE_SQL = """
SELECT model_name,
  CASE WHEN count(*) >= 2 AND var_pop(observed) > 0 AND var_pop(predicted) > 0 THEN regr_slope(predicted, observed) END AS slope,
  CASE WHEN count(*) >= 2 AND var_pop(observed) > 0 AND var_pop(predicted) > 0 THEN regr_intercept(predicted, observed) END AS intercept,
  CASE WHEN count(*) >= 2 AND var_pop(observed) > 0 AND var_pop(predicted) > 0 THEN corr(predicted, observed) ^ 2 END AS pearson_r2
FROM """ + _COUNTED + " GROUP BY model_name"

BINNED_PREDICTIONS_SQL = """
WITH c AS """ + _COUNTED + """,
b AS (SELECT model_name, min(observed) AS lo, max(observed) AS hi FROM c GROUP BY model_name),
x AS (SELECT c.*, b.lo, b.hi, CAST(floor((observed - lo) / ((hi - lo) / 10)) AS INTEGER) AS bin
      FROM c JOIN b USING (model_name) WHERE observed < hi)
SELECT model_name, bin, any_value(lo) + (bin + 0.5) * (any_value(hi) - any_value(lo)) / 10 AS centre,
       count(*) AS n, avg(observed) AS mean_observed, avg(predicted) AS mean_predicted,
       stddev_pop(predicted) AS std_predicted
FROM x GROUP BY model_name, bin
"""

ERROR_BY_HEIGHT_SQL = """
WITH c AS """ + _COUNTED + """,
b0 AS (SELECT model_name, min(observed) AS lo, max(observed) AS hi FROM c GROUP BY model_name),
b AS (SELECT model_name, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
             CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM b0),
x AS (SELECT c.model_name, abs(e) AS ae,
             least(CAST(floor((observed - lo) / ((hi - lo) / 15)) AS INTEGER), 14) AS bin FROM c JOIN b USING (model_name)),
g AS (SELECT model_name, bin, count(*) AS n, avg(ae) AS mae FROM x GROUP BY model_name, bin),
s AS (SELECT model_name, lo, hi, unnest(range(15)) AS bin FROM b)
SELECT s.model_name, CAST(s.bin AS INTEGER) AS bin, lo + s.bin * (hi - lo) / 15 AS lo,
       CASE WHEN s.bin = 14 THEN hi ELSE lo + (s.bin + 1) * (hi - lo) / 15 END AS hi,
       coalesce(g.n, 0) AS n, g.mae
FROM s LEFT JOIN g ON s.model_name = g.model_name AND s.bin = g.bin
"""

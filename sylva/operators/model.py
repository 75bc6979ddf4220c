"""Tree-ensemble height models of Spark ML: fitting per study area, scoring, member spread.

Features stay named columns until a model scores them, where one VectorAssembler builds the
vector in the shared feature order. Each study area gets its own distributed fit; the
driver only handles the list of area ids, never shots or pixels. Fits of different areas
(and folds) are submitted from a small thread pool, so many small areas share the cluster
instead of queueing one after another.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.functions.columns import clip
from sylva.functions.stats import finish_regression, regression_aggs
from sylva.operators.features import FEATURES, features_valid
from sylva.operators.trees import SHOT_KEYS, fit_trees, fits_here, predict_held_out
from sylva.session import run_folder

# Forest: 100 trees, depth up to 20, at least 20 shots per leaf, every feature at each split.
# Node ids are cached between levels because the trees are deep.
FOREST_PARAMS = dict(numTrees=100, maxDepth=20, minInstancesPerNode=20, featureSubsetStrategy="all",
                     maxBins=128, cacheNodeIds=True, seed=42)
# Forest per spatial fold: 50 trees, depth up to 15.
FOLD_FOREST_PARAMS = dict(FOREST_PARAMS, numTrees=50, maxDepth=15)
# Boosting: 300 rounds at rate 0.1, at least 20 shots per leaf, shallow trees. Node ids are
# not cached (for depth-5 trees the cache costs more than it saves, about 15 % per round);
# the prediction lineage is checkpointed every 25 rounds.
BOOSTED_PARAMS = dict(maxIter=300, stepSize=0.1, maxDepth=5, minInstancesPerNode=20, maxBins=255,
                      cacheNodeIds=False, checkpointInterval=25, seed=42)
HEIGHT_RANGE = (0.0, 100.0)
MIN_TRAINING_SHOTS = 50
# Upper bound on Spark jobs submitted at once by concurrent fits.
MAX_CONCURRENT_FITS = 16
# Every task of a fit hands over statistics of every tree node, and the nodes grow with the rows. So a fit
# takes two tasks, and more only where the rows would fill a task's memory. Few rows stay in one task.
FEW_FIT_ROWS = 2000
FIT_ROWS_PER_TASK = 50_000
MAX_FIT_TASKS = 256
# Heights are fitted in steps of 1/128 m, far below the precision of a shot. Sums of such steps
# and of their squares are exact, so they do not depend on the order in which tasks end.
HEIGHT_STEPS = 128


def assembler(features: list[str] = FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")


def forest(params: dict | None = None, label: str = "rh98") -> RandomForestRegressor:
    return RandomForestRegressor(featuresCol="features", labelCol=label, **(params or FOREST_PARAMS))


def boosted(params: dict | None = None, label: str = "rh98") -> GBTRegressor:
    return GBTRegressor(featuresCol="features", labelCol=label, **(params or BOOSTED_PARAMS))


def estimator_for(algorithm: str):
    """MLlib estimator for a request's algorithm name: RFR or HGB."""
    if algorithm == "RFR":
        return forest()
    if algorithm == "HGB":
        return boosted()
    raise ValueError(f"unknown algorithm {algorithm!r}")


def fit(train: DataFrame, estimator=None, features: list[str] = FEATURES, n_rows: int | None = None) -> PipelineModel:
    """Fit assembler plus estimator on rows whose features are all valid.

    With ``n_rows`` (the rows of ``train``, when known) the same rows give the same model however
    they come: its trees are grown side by side, each on all rows. Only for very many rows they are
    dealt to ``fit_tasks(n_rows)`` tasks, put in order and fitted by MLlib.
    """
    rows, estimator = train.where(features_valid(features)), estimator or forest()
    if n_rows and fits_here(estimator, n_rows):
        return PipelineModel([assembler(features), fit_trees(steady(rows, features), estimator, features, n_rows)])
    if n_rows:
        rows = in_fixed_order(rows, fit_tasks(n_rows), features)
    return Pipeline(stages=[assembler(features), estimator]).fit(rows)


def fit_tasks(n_rows: int) -> int:
    """Tasks of a fit on ``n_rows`` rows. The number depends on the rows alone, as each task draws its own samples."""
    return 1 if n_rows <= FEW_FIT_ROWS else min(MAX_FIT_TASKS, max(2, -(-n_rows // FIT_ROWS_PER_TASK)))


def in_steps(label: str) -> Column:
    """The label without what is below ``HEIGHT_STEPS``."""
    return F.round(F.col(label) * HEIGHT_STEPS) / HEIGHT_STEPS


def steady(rows: DataFrame, features: list[str] = FEATURES, label: str = "rh98") -> DataFrame:
    """Ids, label and features of shots without rounding noise.

    Features lose what is beyond single precision, the label what is below ``HEIGHT_STEPS``.
    """
    return rows.select(*[c for c in SHOT_KEYS if c in rows.columns], in_steps(label).alias(label),
                       *[F.col(c).cast("float").cast("double").alias(c) for c in features])


def in_fixed_order(rows: DataFrame, tasks: int, features: list[str] = FEATURES, label: str = "rh98") -> DataFrame:
    """Shots without rounding noise, dealt to ``tasks`` partitions and sorted by their ids."""
    keys = [c for c in SHOT_KEYS if c in rows.columns]
    return steady(rows, features, label).repartition(tasks, *keys).sortWithinPartitions(*keys)


def predict(model: PipelineModel, df: DataFrame, out: str = "predicted") -> DataFrame:
    """Add ``out``; rows with an invalid feature are scored on zeros and then set to NULL."""
    valid = features_valid()
    filled = df.withColumn("_valid", valid)
    for c in FEATURES:
        filled = filled.withColumn(c, F.when(F.col("_valid"), F.col(c).cast("double")).otherwise(F.lit(0.0)))
    scored = model.transform(filled)
    res = scored.withColumn(out, F.when(F.col("_valid"), F.col("prediction")))
    return res.drop("features", "prediction", "_valid")


def cross_predict(rows: DataFrame, fold: str, estimator, areas: dict[int, tuple[int, int]], label: str = "rh98") -> DataFrame:
    """``rows`` of the given areas, without their features, each predicted by a forest that learned from its area's other folds.

    ``areas`` holds the rows and folds of each area. Rows with an invalid feature are not learned from, and predicted as NULL.
    """
    rows = rows.where(F.col("aoi_id").isin(list(areas)))
    usable = rows.where(features_valid()).withColumns({c: F.col(c).cast("double") for c in FEATURES} | {"learned": in_steps(label)})
    unusable = rows.where(~features_valid()).drop(*FEATURES).withColumn("predicted", F.lit(None).cast("double"))
    return predict_held_out(usable, estimator, FEATURES, fold, areas).unionByName(unusable)


def clip_height(c: Column) -> Column:
    return clip(c, *HEIGHT_RANGE)


def area_counts(df: DataFrame, min_rows: int = 0) -> dict[int, int]:
    """Rows per study area with at least ``min_rows`` rows (a small driver-side map)."""
    counts = df.groupBy("aoi_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_rows)
    return {r.aoi_id: r.n for r in sorted(counts.collect())}


def area_ids(df: DataFrame, min_rows: int = 0) -> list[int]:
    """Study areas with at least ``min_rows`` rows (a small driver-side list)."""
    return sorted(area_counts(df, min_rows))


def _local_heap_slots(spark) -> int:
    """In local mode every fit shares one JVM heap: allow one concurrent fit per GiB.

    Executors of a ``local-cluster`` have heaps of their own, as on any cluster.
    """
    sc = spark.sparkContext
    if sc.master != "local" and not sc.master.startswith("local["):
        return MAX_CONCURRENT_FITS
    heap = sc._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return max(1, int(heap // (1 << 30)))


def run_concurrently(spark, fn, items: list) -> list:
    """``[fn(item) for item in items]`` with the calls made from a thread pool, so their
    Spark jobs run side by side. The pool is sized by the session's default parallelism
    (and, in local mode, by the heap every fit shares)."""
    workers = min(len(items), MAX_CONCURRENT_FITS, max(2, spark.sparkContext.defaultParallelism),
                  _local_heap_slots(spark))
    if workers <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(fn, items))


def large_areas(df: DataFrame, min_rows: int = MIN_TRAINING_SHOTS) -> DataFrame:
    """The rows of study areas that have at least ``min_rows`` of them."""
    counts = df.groupBy("aoi_id").agg(F.count(F.lit(1)).alias("n"))
    return df.join(counts.where(F.col("n") >= min_rows), "aoi_id", "left_semi")


def fit_per_area(df: DataFrame, estimator_fn) -> dict[int, PipelineModel]:
    """One model per area, fitted concurrently."""
    counts = area_counts(df)
    ids = sorted(counts)
    models = run_concurrently(
        df.sparkSession, lambda a: fit(df.where(F.col("aoi_id") == a), estimator_fn(), n_rows=counts[a]), ids)
    return dict(zip(ids, models))


def per_area(areas: list[int], rows: DataFrame, of_area, schema: str, folder: str | None = None) -> DataFrame:
    """The rows that ``of_area(aoi_id, its rows)`` returns for each area, with the columns of ``schema``.

    Every area is its own job, which writes its own files; the result reads them as one table. So
    no plan grows with the number of areas. Where ``rows`` was written by ``aoi_id``, each job
    reads only its area's files.
    """
    spark = rows.sparkSession
    folder = folder or run_folder(spark, "stages/per_area")
    if not areas:
        return spark.createDataFrame([], schema)

    def write(area: int) -> None:
        result = of_area(area, rows.where(F.col("aoi_id") == area))
        result.drop("aoi_id").write.parquet(f"{folder}/aoi_id={area}")

    run_concurrently(spark, write, areas)
    read = spark.read.schema(schema).parquet(folder)
    return read.select(spark.createDataFrame([], schema).columns)


def score_per_area(models: dict[int, PipelineModel], df: DataFrame, out: str = "predicted") -> DataFrame:
    """Each area's rows scored by that area's model; no rows without models."""
    kinds = {n: "double" if n in FEATURES else t for n, t in df.dtypes} | {out: "double"}
    columns = ", ".join(f"`{n}` {t}" for n, t in kinds.items())
    return per_area(sorted(models), df, lambda a, rows: predict(models[a], rows, out), columns)


def holdout_metrics(scored: DataFrame, keys: list[str], label: str = "rh98", pred: str = "predicted") -> DataFrame:
    """n, R², RMSE, MAE and bias of predictions against labels per group."""
    df = scored.select(*keys, F.col(label).alias("observed"), F.col(pred).alias("predicted")).where(
        F.col("predicted").isNotNull())
    return finish_regression(df.groupBy(*keys).agg(*regression_aggs()), keys, extra=False)


def tree_models(model: PipelineModel):
    return model.stages[-1].trees


def member_array(model: PipelineModel, df: DataFrame, out: str = "members") -> DataFrame:
    """Add an array of every tree's prediction (the forest's members) for each row.

    Each tree scores the same assembled vector in turn, which is one projection chain with
    no shuffle; the forest prediction is the mean of these members.
    """
    assembled = model.stages[0].transform(df)
    names = []
    for i, tree in enumerate(tree_models(model)):
        name = f"_m{i}"
        t = tree.copy()
        t.setPredictionCol(name)
        assembled = t.transform(assembled)
        names.append(name)
    return assembled.withColumn(out, F.array(*[F.col(n) for n in names])).drop("features", *names)


def sorted_percentile(arr: Column, q: float) -> Column:
    """Percentile q (0-100) of a numeric array with linear interpolation between order
    statistics, as NumPy's default."""
    s = F.array_sort(arr)
    n = F.size(s)
    pos = (n - 1) * (q / 100.0)
    lo = F.floor(pos).cast("int")
    hi = F.least(lo + 1, n - 1)
    frac = pos - lo
    vlo = F.get(s, lo)
    vhi = F.get(s, hi)
    return vlo + (vhi - vlo) * frac


def array_mean(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x) / F.size(arr)


def array_std_pop(arr: Column) -> Column:
    m = array_mean(arr)
    return F.sqrt(F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + (x - m) * (x - m)) / F.size(arr))


def interval_columns(members: str, p: float = 95.0) -> list[Column]:
    arr = F.col(members)
    return [array_mean(arr).alias("mean"), sorted_percentile(arr, (100 - p) / 2).alias("lower"),
            sorted_percentile(arr, 100 - (100 - p) / 2).alias("upper")]


def importance_rows(model: PipelineModel, aoi_id: int, features: list[str] = FEATURES) -> list[tuple]:
    """(aoi_id, feature, importance) for every feature of a fitted ensemble."""
    imp = model.stages[-1].featureImportances.toArray()
    return [(int(aoi_id), f, float(v)) for f, v in zip(features, imp)]

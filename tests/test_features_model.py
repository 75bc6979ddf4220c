"""Label rules, feature validity, scoring clip, member statistics and model properties."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sylva.operators import features as FE
from sylva.operators import metrics as M
from sylva.operators import model as MO

GRID_SCHEMA = ("grid_id string, aoi_id long, product string, epsg int, a double, b double, c double, "
               "d double, e double, f double, height int, width int, nodata double")


def _cover_case(spark):
    # One impervious grid of 1 x 4 pixels at 0.1 degree over lon [0, 0.4), lat (0.9, 1.0].
    grids = spark.createDataFrame([("imp", 1, "impervious", 4326, 0.1, 0.0, 0.0, 0.0, -0.1, 1.0, 1, 4, None),
                                   ("wc", 1, "landcover", 4326, 0.1, 0.0, 0.0, 0.0, -0.1, 1.0, 1, 4, 0.0)],
                                  GRID_SCHEMA)
    cover = spark.createDataFrame([("imp", 0, 0, 10), ("imp", 0, 1, 11), ("imp", 0, 2, 100), ("imp", 0, 3, 127),
                                   ("wc", 0, 0, 10), ("wc", 0, 1, 50), ("wc", 0, 2, 30), ("wc", 0, 3, 50)],
                                  "grid_id string, px_row int, px_col int, class_value int")
    shots = spark.createDataFrame([(1, i, 0.05 + 0.1 * i, 0.95, 10.0) for i in range(4)] + [(1, 4, 5.0, 5.0, 10.0)],
                                  "aoi_id long, shot_id long, longitude double, latitude double, rh98 double")
    return grids, cover, shots


def test_impervious_rule_cases(spark):
    grids, cover, shots = _cover_case(spark)
    out = {r.shot_id: r.keep for r in FE.impervious_rule(shots, grids, cover).collect()}
    assert out == {0: True, 1: False, 2: False, 3: True, 4: True}


def test_builtup_rule_cases(spark):
    grids, cover, shots = _cover_case(spark)
    out = {r.shot_id: (r.wc_class, r.keep) for r in FE.builtup_rule(shots, grids, cover).collect()}
    assert out == {0: (10, True), 1: (50, False), 2: (30, True), 3: (50, False), 4: (0, True)}


def test_conus_touching_is_not_inside(spark):
    boxes = spark.createDataFrame([(1, -126.0, 30.0, -125.0, 31.0), (2, -117.3, 32.5, -116.4, 33.5)],
                                  "aoi_id long, min_lon double, min_lat double, max_lon double, max_lat double")
    assert {r.aoi_id: r.conus for r in FE.conus_flag(boxes).collect()} == {1: False, 2: True}


def test_clip_and_validity(spark):
    df = spark.createDataFrame([(-3.0,), (42.0,), (140.0,), (None,)], "p double")
    assert [r[0] for r in df.select(MO.clip_height(F.col("p"))).collect()] == [0.0, 42.0, 100.0, None]
    vals = spark.createDataFrame([(1.0,), (float("nan"),), (float("inf"),), (1e10,), (None,)], "x double")
    assert [r[0] for r in vals.select(FE.features_valid(["x"])).collect()] == [True, False, False, False, False]


def test_sorted_percentile_matches_numpy(spark):
    arrays = [[3.0, 1.0, 2.0], [5.0], [1.0, 2.0, 4.0, 8.0]]
    df = spark.createDataFrame([(a,) for a in arrays], "a array<double>")
    got = df.select(MO.sorted_percentile(F.col("a"), 2.5).alias("lo"), MO.sorted_percentile(F.col("a"), 97.5).alias("hi"),
                    MO.array_std_pop(F.col("a")).alias("sd")).collect()
    for a, r in zip(arrays, got):
        assert r.lo == pytest.approx(np.percentile(a, 2.5)) and r.hi == pytest.approx(np.percentile(a, 97.5))
        assert r.sd == pytest.approx(np.std(a))


def test_split_is_stable_and_near_fifths(spark):
    df = spark.range(20000).withColumnRenamed("id", "shot_id")
    a = FE.with_split(df).where("is_test").count()
    b = FE.with_split(df.repartition(7)).where("is_test").count()
    assert a == b and 0.18 < a / 20000 < 0.22


def test_folds_cover_each_shot_once(spark):
    df = spark.range(5000).withColumnRenamed("id", "shot_id")
    folds = M.with_folds(df).groupBy("fold").count().collect()
    assert sum(r["count"] for r in folds) == 5000 and {r.fold for r in folds} == set(range(5))


@pytest.fixture(scope="module")
def small_forest(spark, sf001):
    from sylva.plans.model import Workspace
    w = Workspace(spark, sf001)
    feats = w.features
    params = dict(MO.FOREST_PARAMS, numTrees=8, maxDepth=6)
    models = MO.fit_per_area(feats, lambda: MO.forest(params))
    return w, feats, models


def test_model_properties(spark, small_forest, tmp_path):
    from pyspark.ml import PipelineModel
    w, feats, models = small_forest
    assert models
    for a, m in models.items():
        imp = m.stages[-1].featureImportances.toArray()
        assert imp.sum() == pytest.approx(1.0)
        path = str(tmp_path / f"m{a}")
        m.write().overwrite().save(path)
        rows = feats.where(F.col("aoi_id") == a)
        before = MO.predict(m, rows, "p").select("shot_id", "p")
        after = MO.predict(PipelineModel.load(path), rows, "q").select("shot_id", "q")
        assert before.join(after, "shot_id").where(F.col("p") != F.col("q")).count() == 0
        mem = MO.member_array(m, rows).select(*MO.interval_columns("members", 95.0)).collect()
        assert all(r.lower <= r.mean + 1e-9 and r.mean <= r.upper + 1e-9 for r in mem)
        hmap = MO.score_per_area({a: m}, w.stack).select(MO.clip_height(F.col("predicted")).alias("h"))
        lo, hi = hmap.agg(F.min("h"), F.max("h")).first()
        assert 0.0 <= lo and hi <= 100.0


def test_model_beats_mean_on_planted_signal(spark):
    rng = np.random.default_rng(3)
    n = 600
    x = rng.uniform(0, 1, size=(n, len(FE.FEATURES)))
    y = 30 * x[:, FE.FEATURES.index("ndvi")] + 5 * x[:, FE.FEATURES.index("elevation")] + rng.normal(0, 1, n)
    rows = [(1, i, float(y[i]), *map(float, x[i])) for i in range(n)]
    df = spark.createDataFrame(rows, ["aoi_id", "shot_id", "rh98", *FE.FEATURES])
    split = FE.with_split(df)
    model = MO.fit(split.where(~F.col("is_test")), MO.forest(dict(MO.FOREST_PARAMS, numTrees=20)))
    m = MO.holdout_metrics(MO.predict(model, split.where("is_test")), ["aoi_id"]).first()
    assert m.r2 > 0.8

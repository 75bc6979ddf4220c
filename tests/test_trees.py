"""Trees grown in tasks: the same method as Spark ML's, whatever the order of shots and the number of tasks."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sylva.operators import features as FE
from sylva.operators import model as MO
from sylva.operators import trees
from sylva.plans import model as plans


@pytest.fixture(scope="module")
def shots(spark):
    """Invented shots of one area; heights follow three of the features."""
    draw = np.random.default_rng(5)
    x = draw.random((900, len(FE.FEATURES)))
    height = 5 + 30 * x[:, 0] + 10 * (x[:, 3] > 0.5) + 5 * x[:, 5] + draw.normal(0, 2, 900)
    return spark.createDataFrame(pd.DataFrame(x, columns=FE.FEATURES).assign(aoi_id=1, shot_id=range(900), rh98=height))


def heights(model, rows):
    return np.array([r.predicted for r in MO.predict(model, rows).orderBy("shot_id").select("predicted").collect()])


def test_boosted_trees_equal_those_of_spark_ml(shots, monkeypatch):
    boosted = lambda: MO.boosted(dict(MO.BOOSTED_PARAMS, maxIter=4))
    here = MO.fit(shots, boosted(), n_rows=900)
    monkeypatch.setattr(MO, "fits_here", lambda *_: False)
    there = MO.fit(shots, boosted(), n_rows=900)
    assert here.stages[-1].totalNumNodes == there.stages[-1].totalNumNodes
    np.testing.assert_allclose(heights(here, shots), heights(there, shots), rtol=1e-9)


def test_forest_does_not_depend_on_order_or_tasks(shots, monkeypatch):
    forest = lambda: MO.forest(dict(MO.FOREST_PARAMS, numTrees=6))
    found = heights(MO.fit(shots, forest(), n_rows=900), shots)
    monkeypatch.setattr(trees, "SHOTS_AND_TREES", 1000)
    assert (heights(MO.fit(shots.orderBy(F.rand(2)).repartition(5), forest(), n_rows=900), shots) == found).all()


def test_work_of_a_tree_follows_its_shots(monkeypatch):
    """Nodes too small to be split are not searched, and a leaf never has fewer shots than asked for."""
    draw, searched, best = np.random.default_rng(6), [], trees.best_splits
    monkeypatch.setattr(trees, "best_splits", lambda order, *a: searched.append(len(order)) or best(order, *a))
    rows = pd.DataFrame({"shot_id": range(3000), "rh98": draw.random(3000), "x": draw.random(3000)})
    nodes = next(trees.trees_of(rows, [0], ["x"], "rh98", dict(maxBins=128, maxDepth=20, minInstancesPerNode=20, seed=1)))
    assert nodes["n"].min() >= 20 and nodes.loc[nodes["left"] < 0, "n"].sum() == nodes["n"].iloc[0]
    assert searched[0] <= 3000 and searched[-1] < searched[0] / 4


def test_folds_are_predicted_without_storing_their_forests(shots, monkeypatch):
    """Each shot gets what a forest fitted on the other folds predicts, though no such forest leaves the tasks."""
    params = dict(MO.FOREST_PARAMS, numTrees=6)
    rows = shots.withColumn("fold", F.col("shot_id") % 3).cache()
    want = np.concatenate([heights(MO.fit(rows.where(F.col("fold") != k), MO.forest(params), n_rows=600), rows.where(F.col("fold") == k))
                           for k in range(3)])
    monkeypatch.setattr(MO, "fit", None)
    monkeypatch.setattr(trees, "SHOTS_AND_TREES", 2000)
    found = plans._fold_scores(rows, "fold", params, ("shot_id",)).orderBy("fold", "shot_id").toPandas()
    assert found["shot_id"].tolist() == [i for k in range(3) for i in range(k, 900, 3)]
    np.testing.assert_allclose(found["predicted"], want, rtol=1e-7)


def test_splits_from_sums_per_bin_are_those_of_shots_in_order(monkeypatch):
    draw = np.random.default_rng(8)
    rows = pd.DataFrame({"shot_id": range(2000), "x": draw.random(2000), "y": draw.integers(0, 9, 2000) / 8})
    rows["rh98"] = np.round(128 * (20 * rows.x + 5 * rows.y + draw.random(2000))) / 128
    found = []
    for share in (0, 1000):
        monkeypatch.setattr(trees, "BINS_PER_SHOT", share)
        found.append(next(trees.trees_of(rows, [0], ["x", "y"], "rh98", dict(maxBins=64, maxDepth=12, minInstancesPerNode=5, seed=1))))
    pd.testing.assert_frame_equal(*found)

"""Store, ingest-ledger and validation jobs against DuckDB reference SQL and hand-worked cases."""

from __future__ import annotations

import pytest
from sylva.operators import metrics as M


def _preds(spark, observed, predicted):
    rows = [(i, "m", float(o), float(p)) for i, (o, p) in enumerate(zip(observed, predicted))]
    return spark.createDataFrame(rows, "shot_id long, model_name string, observed double, predicted double")


def test_regression_hand_case(spark):
    r = M.regression_metrics(_preds(spark, [2, 4, 12, 22], [3, 4, 10, 25])).first()
    assert r.r2 == pytest.approx(0.943548, abs=1e-6)
    assert r.rmse == pytest.approx(1.870829, abs=1e-6)
    assert r.mae == pytest.approx(1.5)
    assert r.explained_variance == pytest.approx(0.947581, abs=1e-6)
    assert r.max_error == pytest.approx(3.0)
    assert r.bias == pytest.approx(0.5)
    assert r.mape == pytest.approx(20.075758, abs=1e-6)


def test_calibration_hand_case(spark):
    r = M.calibration_line(_preds(spark, [2, 4, 12, 22], [3, 4, 10, 25])).first()
    assert r.slope == pytest.approx(1.096774, abs=1e-6)
    assert r.intercept == pytest.approx(-0.467742, abs=1e-6)
    assert r.pearson_r2 == pytest.approx(0.965445, abs=1e-6)


def test_constant_observed(spark):
    r = M.regression_metrics(_preds(spark, [5, 5, 5], [5, 5, 5])).first()
    assert r.r2 == 1.0
    r = M.regression_metrics(_preds(spark, [5, 5, 5], [5, 6, 5])).first()
    assert r.r2 == 0.0
    assert M.calibration_line(_preds(spark, [5, 5, 5], [5, 6, 5])).first().slope is None


def test_longitude_strips(spark):
    df = spark.createDataFrame([(i, x) for i, x in enumerate([0.0, 2.0, 2.1, 10.0])], "shot_id long, longitude double")
    folds = [r.fold for r in M.longitude_strips(df).orderBy("shot_id").collect()]
    assert folds == [0, 0, 1, 4]

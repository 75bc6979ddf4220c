"""Pooled forests, settings search and synthetic shots."""
from types import SimpleNamespace

import numpy as np
import pytest

from sylva.operators import features as FE
from sylva.operators import model as MO
from sylva.plans import model
from sylva.session import run_folder


@pytest.fixture(scope="module")
def small_forests():
    """Fewer trees, so that the tests end soon."""
    before = dict(MO.FOREST_PARAMS)
    MO.FOREST_PARAMS.update(numTrees=8, maxDepth=6)
    yield
    MO.FOREST_PARAMS.update(before)


@pytest.fixture(scope="module")
def rows(spark):
    """Invented training rows of two areas that share some shots; heights follow two of the features."""
    draw = np.random.default_rng(4)
    values = draw.random((260, len(FE.FEATURES)))
    made = [(1 + i // 150, i % 150, float(5 + 20 * v[0] + 9 * (v[3] > 0.5)), *map(float, v)) for i, v in enumerate(values)]
    return spark.createDataFrame(made, "aoi_id long, shot_id long, rh98 double, " + ", ".join(f"{f} double" for f in FE.FEATURES))


def test_layers_under_shots_equal_the_whole_stack(spark, sf001):
    work = model.Workspace(spark, sf001)
    some = work.layers_under(work.shots).toPandas().sort_values(["grid_id", "px_row", "px_col"]).reset_index(drop=True)
    assert "stack" not in vars(work)
    whole = work.stack.toPandas()
    assert 0 < len(some) < len(whole)
    same = some[["grid_id", "px_row", "px_col"]].merge(whole, how="left", on=["grid_id", "px_row", "px_col"])
    for column in some.columns[3:]:
        np.testing.assert_allclose(some[column].astype(float), same[column].astype(float), rtol=1e-9)


def test_tasks_of_a_fit_do_not_multiply_its_nodes():
    """Each task hands over statistics of every node, so work must not grow with rows times tasks."""
    assert [MO.fit_tasks(n) for n in (1, 2000, 2001, 16_000, 100_000, 1_000_000)] == [1, 1, 2, 2, 2, 20]


def test_only_local_mode_limits_fits_by_the_heap(spark):
    def slots(master):
        return MO._local_heap_slots(SimpleNamespace(sparkContext=SimpleNamespace(master=master, _jvm=spark.sparkContext._jvm)))

    heap = spark.sparkContext._jvm.java.lang.Runtime.getRuntime().maxMemory()
    assert [slots(m) for m in ("local", "local[4]", "local[*]")] == [max(1, heap >> 30)] * 3
    assert [slots(m) for m in ("local-cluster[3,4,10240]", "yarn")] == [MO.MAX_CONCURRENT_FITS] * 2


def test_each_forest_is_fitted_once_to_be_saved_and_reloaded(spark, rows, small_forests, monkeypatch):
    class Shots(model.Workspace):
        training = rows

    fitted, fit = [], MO.fit
    monkeypatch.setattr(MO, "fit", lambda *a, **b: fitted.append(a) or fit(*a, **b))
    monkeypatch.setattr(MO, "_local_heap_slots", lambda spark: 4)
    monkeypatch.setattr(model, "Workspace", Shots)
    found = model.model_roundtrip(spark, "unused", run_folder(spark, "roundtrip"))
    assert found.count() == 260 and found.where("not predicted_before <=> predicted_after").isEmpty()
    assert len(fitted) == 2

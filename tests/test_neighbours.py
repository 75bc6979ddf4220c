"""Heights of neighbouring shots, imagery of a shot's own season, and errors by condition."""

import math

import numpy as np
import pandas as pd
import pytest

from sylva.operators import features as FE
from sylva.operators import metrics as M
from sylva.operators import neighbours as N
from sylva.plans import model
from sylva.sources.tables import Tables


def test_neighbours_at_every_latitude(spark):
    """Shots close to each other, on shared places, at cell edges and next to a pole."""
    draw = np.random.default_rng(8)
    shots = []
    for lat, lon in ((0, 0), (-0.0003, 179.9999), (51.6, -34), (-75.0001, 12), (89.9995, 40)):
        step = 0.001 / max(math.cos(math.radians(lat)), 1e-3)
        for i in range(40):
            shots.append((len(shots), min(lat + draw.random() * 0.002, 90.0), lon + draw.random() * 2 * step, float(draw.integers(1, 9))))
            if i % 5 == 0:
                shots.append((len(shots), *shots[-1][1:3], float(draw.integers(1, 9))))
    found = {r.shot_id: r for r in N.neighbour_heights(spark.createDataFrame(shots, "shot_id long, latitude double, longitude double, rh98 double")).collect()}
    for i, lat, lon, height in shots:
        near = [h for j, a, o, h in shots if j != i and math.hypot(
            111000 * (lat - a), 111000 * (lon - o) * math.cos(math.radians((lat + a) / 2))) <= 100]
        assert (i in found) == bool(near)
        if near:
            middle = np.median(near)
            assert tuple(found[i])[1:] == (len(near), middle, np.median(np.abs(np.array(near) - middle)), height - middle)


def test_errors_by_condition_cover_every_shot(spark):
    """Invented rows whose heights are noisy in class 2 only."""
    draw = np.random.default_rng(2)
    made = [(7, i, float(10 + 10 * v[0] + (i % 3 == 2) * draw.normal(0, 8)), i % 3, None if i % 4 else 5, *map(float, v))
            for i, v in enumerate(draw.random((240, len(FE.FEATURES))))]
    rows = spark.createDataFrame(made, "aoi_id long, shot_id long, rh98 double, kind int, month int, " + ", ".join(f"{f} double" for f in FE.FEATURES))
    params = dict(numTrees=8, maxDepth=5, seed=1)
    found = {(r.condition, r["class"]): r for r in model.condition_errors(M.with_folds(rows), {"kind": "kind", "month": "month"}, params).collect()}
    assert {k: r.n for k, r in found.items()} == {("kind", 0): 80, ("kind", 1): 80, ("kind", 2): 80, ("month", 0): 180, ("month", 5): 60}
    assert all(abs(r.bias) <= r.mae <= r.rmse for r in found.values())
    assert found["kind", 2].rmse > 1.5 * found["kind", 0].rmse

"""Catalogue jobs against DuckDB reference SQL; projection against hand-worked points."""

from __future__ import annotations

import pytest

from sylva.functions.geo import from_utm, to_utm, utm_epsg
from sylva.operators import catalog as C
from sylva.plans import catalog

from .oracle import compare, duck

CASES = [
    (catalog.scene_search, C.SCENE_SEARCH_SQL),
    (catalog.recent_scenes, C.RECENT_SCENES_SQL),
    (catalog.complete_scenes, C.COMPLETE_SCENES_SQL),
    (catalog.source_fallback, C.SOURCE_FALLBACK_SQL),
    (catalog.scene_crs, C.SCENE_CRS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf001, job, sql):
    compare(job(spark, sf001), duck(sf001), sql)


def test_projection_points(spark):
    df = spark.createDataFrame([(-117.0, 33.0, 32611), (-114.0, 0.0, 32611)], "lon double, lat double, epsg int")
    out = from_utm(to_utm(df, "lon", "lat", "epsg"), "x", "y", "epsg", "lon2", "lat2").collect()
    assert out[0].x == pytest.approx(500000.00, abs=1e-3) and out[0].y == pytest.approx(3651286.94, abs=1e-2)
    assert out[1].x == pytest.approx(833978.56, abs=1e-2) and out[1].y == pytest.approx(0.0, abs=1e-3)
    for r in out:
        assert abs(r.lon2 - r.lon) < 1e-9 and abs(r.lat2 - r.lat) < 1e-9


def test_utm_zone_codes(spark):
    df = spark.createDataFrame([(-117.0, 33.0), (-59.9, -3.4), (180.0, 10.0)], "lon double, lat double")
    assert [r[0] for r in df.select(utm_epsg("lon", "lat")).collect()] == [32611, 32721, 32660]


def test_reproject_round_trip(spark, sf0001):
    rows = catalog.reproject_points(spark, sf0001).collect()
    assert rows


def test_complete_scene_rules(spark):
    rows = [("o1", "sentinel-2-l2a", {k: "x" for k in C.OPTICAL_ASSETS}),
            ("o2", "sentinel-2-l2a", {k: "x" for k in C.OPTICAL_ASSETS if k != "B8A"}),
            ("r1", "sentinel-1-rtc", {"VV": "x", "VH": "x"}),
            ("r2", "sentinel-1-grd", {"VV": "x"}),
            ("d1", "nasadem", {"data": "x"})]
    df = spark.createDataFrame(rows, "scene_id string, collection string, assets map<string,string>")
    out = {r.scene_id: (r.complete, r.missing) for r in C.complete_scenes(df).collect()}
    assert out == {"o1": (True, []), "o2": (False, ["B8A"]), "r1": (True, []),
                   "r2": (False, ["vh", "vv"]), "d1": (True, [])}

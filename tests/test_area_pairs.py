"""Shots and scenes matched to study areas: each pair once, without comparing all pairs."""

import datetime as dt

import pytest
from pyspark.sql import DataFrame

from sylva.operators import aoi as A
from sylva.operators import catalog as C

BOXES = [(1, 0.0, 0.0, 2.5, 2.5), (2, 0.5, 0.5, 3.0, 3.0), (2, 0.5, 0.5, 3.0, 3.0), (3, 9.0, 9.0, 9.5, 9.5), (3, 9.2, 9.2, 9.9, 9.9)]


@pytest.fixture
def compared(spark, monkeypatch):
    """The tables whose rows were compared by their ids while the test ran."""
    seen, drop = [], type(spark.range(1)).dropDuplicates

    def recorded(self: DataFrame, subset=None):
        seen.append(self)
        return drop(self, subset)

    monkeypatch.setattr(type(spark.range(1)), "dropDuplicates", recorded)
    return seen


def test_shot_is_in_each_box_once(spark, compared):
    """Shot 5 stands on two different rows, and area 3 has two boxes; only their pairs need comparing."""
    rows = [(i, 1.0 + i / 100, 1.0) for i in range(4)] * 2 + [(5, 1.0, 1.0), (5, 1.0, 0.2), (6, 9.3, 9.3), (7, 50.0, 50.0), (None, 1.0, 1.0)]
    shots = spark.createDataFrame(rows, "shot_id long, latitude double, longitude double")
    boxes = spark.createDataFrame(BOXES, "aoi_id long, min_lon double, min_lat double, max_lon double, max_lat double")
    found = [(r.aoi_id, r.shot_id) for r in A.shots_in_boxes(shots, boxes).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, s) for a in (1, 2) for s in (0, 1, 2, 3, 5, None)} | {(3, 6)}
    assert sum(df.count() for df in compared) == 5


def test_scene_over_many_cells_is_found_once(spark, compared):
    scenes = spark.createDataFrame([("a", 0.1, 0.1, 2.9, 2.9), ("b", 2.5, 2.5, 4.0, 4.0), ("c", -9.0, -9.0, -1.0, -1.0)],
                                   "scene_id string, min_lon double, min_lat double, max_lon double, max_lat double")
    boxes = spark.createDataFrame(BOXES[:2], "aoi_id long, min_lon double, min_lat double, max_lon double, max_lat double")
    found = sorted((r.aoi_id, r.scene_id) for r in C.overlapping(boxes, scenes).collect())
    assert found == [(1, "a"), (1, "b"), (2, "a"), (2, "b")]
    assert sum(df.count() for df in compared) == 0


def test_recent_radar_scenes_are_ranked_among_the_chosen_collection(spark):
    """Six terrain-corrected scenes, older than three others, of which the newest lacks a band."""
    whole, part = {"vv": "x", "vh": "x"}, {"vv": "x"}
    made = [(f"r{i}", C.RADAR_RTC, dt.datetime(2024, 2, 1 + i), part if i == 5 else whole) for i in range(6)]
    made += [(f"g{i}", C.RADAR_GRD, dt.datetime(2024, 5, 1 + i), whole) for i in range(3)]
    scenes = spark.createDataFrame([(s, c, t, None, 0.0, 0.0, 1.0, 1.0, a) for s, c, t, a in made],
                                   "scene_id string, collection string, ts timestamp_ntz, cloud_cover double, min_lon double, "
                                   "min_lat double, max_lon double, max_lat double, assets map<string,string>")
    request = spark.createDataFrame([(1, "0.2,0.2,0.8,0.8", None, None, None, None)],
                                    "aoi_id long, bbox string, scene_start string, scene_end string, cloud_threshold int, dem_dataset string")
    found = sorted((r["rank"], r.scene_id) for r in C.recent_scenes(request, scenes).collect())
    assert found == [(2, "r4"), (3, "r3"), (4, "r2"), (5, "r1")]


def test_boxes_take_the_finest_cells_that_stay_few(spark, monkeypatch):
    boxes = spark.createDataFrame([(1, 0.0, 0.0, 0.9, 0.9), (2, 5.0, 5.0, 5.1, 5.1)],
                                  "aoi_id long, min_lon double, min_lat double, max_lon double, max_lat double")
    assert A._finest_cells(boxes) == (8, 64 + 1)
    monkeypatch.setattr(A, "MAX_FINE_CELLS", 20)
    assert A._finest_cells(boxes) == (4, 16 + 1)
    monkeypatch.setattr(A, "MAX_FINE_CELLS", 1)
    assert A._finest_cells(boxes) == (1, 2)

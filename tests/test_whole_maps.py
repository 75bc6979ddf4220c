"""Whole-query checks: complete maps and folds, pixel plans, and small hand-worked reports."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sylva.operators import aoi, metrics, raster as raster_ops
from sylva.operators.model import score_per_area
from sylva.plans import model, raster
from sylva.sources.tables import load


def test_maps_cover_every_pixel_and_folds_every_shot(spark, sf0001):
    work = model.Workspace(spark, sf0001)
    pixels = load(spark, sf0001, "raster_grids").where("product = 'optical'").agg(F.sum(F.expr("height * width"))).first()[0]
    heights = model.whole_height_map(work)
    assert heights.count() == pixels
    assert heights.where("height < 0 or height > 100").isEmpty()
    assert work.training.count() == work.shots.count()
    assert work.training.select("aoi_id", "shot_id").distinct().count() == work.shots.count()


def test_pixels_are_never_on_the_small_side_of_a_join(spark, sf0001):
    plan = raster.pixel_coords(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def nodes_below_broadcasts(plan):
    """Operators under any broadcast, from the indented text of a plan."""
    depth, found = None, []
    for line in plan.splitlines():
        indent = len(line) - len(line.lstrip(" :+-"))
        if depth is not None and indent > depth:
            found.append(line.strip(" :+-"))
        else:
            depth = indent if "BroadcastExchange" in line else None
    return found


@pytest.mark.parametrize("query", [raster.warp_bilinear, raster.warp_nearest, raster.terrain_fill])
def test_warps_never_broadcast_pixels_made_from_grids(spark, sf0001, query):
    plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan
    assert not [n for n in nodes_below_broadcasts(plan) if n.startswith("Generate") and "px_col" in n]


def test_residual_bins(spark):
    rows = [("m", 0.0, -25.0), ("m", 0.0, 0.0), ("m", 0.0, 25.0), ("m", 0.0, float("nan")), ("one", 1.0, 1.0), ("none", None, 1.0)]
    found = metrics.residual_histogram(spark.createDataFrame(rows, "model_name string, observed double, predicted double")).collect()
    assert len(found) == 100
    assert {(r.model_name, r.bin): r["count"] for r in found if r["count"]} == {("m", 0): 1, ("m", 25): 1, ("m", 49): 1, ("one", 25): 1}


def test_bbox_may_hold_tabs_and_dates_may_be_reversed(spark):
    rows = [(1, datetime(2024, 1, 1), "\t-10, 5 ,\n-9,6 ", "2025-06-01", "2024-06-01")]
    requests = spark.createDataFrame(rows, "aoi_id long, requested_at timestamp, bbox string, scene_start string, scene_end string")
    assert aoi.windowed_boxes(requests, "scene_start", "scene_end").count() == 1


def test_height_report_of_a_small_map(spark):
    grids = spark.createDataFrame([("g", 2, 3), ("flat", 1, 2), ("bare", 1, 1)], "grid_id string, height int, width int")
    heights = [("g", 0.0), ("g", 1.0), ("g", 2.0), ("g", 4.0), ("g", 8.0), ("g", None), ("flat", 3.0), ("flat", 3.0), ("bare", None)]
    found = {r.grid_id: r for r in raster_ops.height_report(spark.createDataFrame(heights, "grid_id string, height double"), grids).collect()}
    assert found["g"][1:9] == (6, 5, 1, 3.0, 2.0, 8 ** 0.5, 0.0, 8.0)
    assert (len(found["g"].histogram), sum(b["count"] for b in found["g"].histogram)) == (50, 4)
    assert (found["flat"].histogram[0].lo, found["flat"].histogram[-1].hi) == (2.5, 3.5)
    assert found["bare"][1:6] == (1, 0, 1, None, None) and found["bare"].histogram == []


def test_reports_keep_their_columns_without_a_model(spark, sf0001):
    scored = score_per_area({}, model.Workspace(spark, sf0001).shots)
    assert scored.columns[-1] == "predicted" and scored.isEmpty()

"""Raster operators against NumPy and pandas brute force and hand-worked cases."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from sylva.operators import raster as R
from sylva.plans import raster
from sylva.sources.tables import OPTICAL_BANDS


def _grid(spark, gid, h, w, nodata=None, aoi=1, product="dem", epsg=4326, a=1.0, c=0.0, f=0.0, e=-1.0):
    return spark.createDataFrame(
        [(gid, aoi, product, epsg, a, 0.0, c, 0.0, e, f, h, w, nodata)],
        "grid_id string, aoi_id long, product string, epsg int, a double, b double, c double, d double, "
        "e double, f double, height int, width int, nodata double")


def _pixels(spark, gid, arr):
    rows = [(gid, r, c, None if v is None else float(v)) for r, row in enumerate(arr) for c, v in enumerate(row)]
    return spark.createDataFrame(rows, "grid_id string, px_row int, px_col int, elevation double")


def test_terrain_hand_case(spark):
    arr = [[0, 30, 90], [30, 60, 120], [90, 120, 180]]
    grids = _grid(spark, "g", 3, 3)
    out = R.terrain(R.mask_nodata(_pixels(spark, "g", arr), grids), grids)
    top = {r.px_col: r for r in out.where("px_row = 0").collect()}
    assert [top[c].g_row for c in range(3)] == [30, 30, 30]
    assert [top[c].g_col for c in range(3)] == [30, 45, 60]
    assert [round(top[c].slope, 4) for c in range(3)] == [54.7356, 60.9829, 65.9052]
    assert [round(top[c].aspect, 4) for c in range(3)] == [135.0, 146.3099, 153.4349]


def test_terrain_matches_numpy(spark, sf001):
    out = raster.terrain_derivatives(spark, sf001).toPandas()
    for gid, g in out.groupby("grid_id"):
        h, w = g.px_row.max() + 1, g.px_col.max() + 1
        z = np.full((h, w), np.nan)
        z[g.px_row, g.px_col] = g.elevation.astype(float).fillna(np.nan)
        gr, gc = np.gradient(z)
        got_r = np.full((h, w), np.nan)
        got_r[g.px_row, g.px_col] = g.g_row.astype(float)
        got_c = np.full((h, w), np.nan)
        got_c[g.px_row, g.px_col] = g.g_col.astype(float)
        np.testing.assert_allclose(got_r, gr, equal_nan=True)
        np.testing.assert_allclose(got_c, gc, equal_nan=True)


def test_median_composite_matches_pandas(spark, sf001):
    t = raster.Tables(spark, sf001)
    used = R.optical_scenes_used(t.optical_pixels, t.scenes).toPandas()
    px = pd.read_parquet(os.path.join(sf001, "optical_pixels.parquet"))
    px = px.merge(used[["grid_id", "scene_id"]])
    for b in OPTICAL_BANDS:
        px[b] = px[b].astype(float).where(lambda v: v != 0)
    want = px.groupby(["grid_id", "px_row", "px_col"])[OPTICAL_BANDS].median().reset_index()
    got = raster.optical_composite(spark, sf001).toPandas()
    m = want.merge(got, on=["grid_id", "px_row", "px_col"], suffixes=("_w", "_g"))
    assert len(m) == len(want) == len(got)
    for b in OPTICAL_BANDS:
        np.testing.assert_allclose(m[b + "_g"].astype(float), m[b + "_w"], equal_nan=True)


def test_median_hand_case(spark):
    rows = [("g", str(i), 0, 0, v) for i, v in enumerate([1.0, 2.0, 4.0, 8.0, None])]
    df = spark.createDataFrame(rows, "grid_id string, scene_id string, px_row int, px_col int, b04 double")
    for b in OPTICAL_BANDS:
        if b != "b04":
            df = df.withColumn(b, df.b04)
    used = df.select("grid_id", "scene_id")
    r = R.median_composite(df, used).first()
    assert r.b04 == 3.0 and r.n_scenes == 5


def test_ndvi_cases(spark):
    df = spark.createDataFrame([(3000.0, 1000.0), (0.0, 0.0), (None, 1.0)], "b08 double, b04 double")
    got = [r[0] for r in df.select(R.ndvi_of(df.b08, df.b04)).collect()]
    assert got[0] == pytest.approx(0.5, abs=1e-12) and got[1] == 0.0 and got[2] is None


def test_zoom_matches_numpy(spark):
    rng = np.random.default_rng(1)
    arr = rng.normal(size=(7, 9))
    grids = _grid(spark, "g", 7, 9)
    out = R.zoom(R.mask_nodata(_pixels(spark, "g", arr.tolist()), grids), grids, 4, 5).toPandas()
    for r in out.itertuples():
        y = r.px_row * 6 / 3
        x = r.px_col * 8 / 4
        y0, x0 = min(int(math.floor(y)), 5), min(int(math.floor(x)), 7)
        fy, fx = y - y0, x - x0
        want = ((1 - fy) * (1 - fx) * arr[y0, x0] + (1 - fy) * fx * arr[y0, x0 + 1]
                + fy * (1 - fx) * arr[y0 + 1, x0] + fy * fx * arr[y0 + 1, x0 + 1])
        assert r.elevation == pytest.approx(want)


def test_mosaic_first_tile_wins(spark):
    g1 = _grid(spark, "t0", 2, 2, nodata=-1.0, c=0.0, f=2.0)
    g2 = _grid(spark, "t1", 2, 2, nodata=-1.0, c=1.0, f=2.0)
    grids = g1.unionByName(g2)
    px = _pixels(spark, "t0", [[1, -1], [3, 4]]).unionByName(_pixels(spark, "t1", [[9, 8], [7, 6]]))
    out = {(r.px_row, r.px_col): r.elevation for r in R.mosaic(R.mask_nodata(px, grids), grids).collect()}
    assert out == {(0, 0): 1, (0, 1): 9, (0, 2): 8, (1, 0): 3, (1, 1): 4, (1, 2): 6}


def test_raster_stats_hand_case(spark):
    grids = _grid(spark, "g", 1, 6)
    out = R.raster_stats(R.mask_nodata(_pixels(spark, "g", [[1, 2, 4, 8, None]]), grids), grids).first()
    assert (out.p25, out.median, out.p95) == (1.75, 3.0, pytest.approx(7.4))
    assert (out.valid, out.missing, out.total) == (4, 2, 6)


def test_band_histogram_matches_numpy(spark, sf001):
    got = raster.band_histogram(spark, sf001).toPandas()
    px = pd.read_parquet(os.path.join(sf001, "optical_pixels.parquet"))
    for (gid, band), g in got.groupby(["grid_id", "band"]):
        v = px.loc[px.grid_id == gid, band].astype(float).dropna().to_numpy()
        counts, _ = np.histogram(v, bins=100)
        assert g.sort_values("bin")["count"].tolist() == counts.tolist()


def test_correlation_matches_pandas(spark, sf001):
    got = raster.feature_correlation(spark, sf001).toPandas()
    px = pd.read_parquet(os.path.join(sf001, "optical_pixels.parquet"))
    for r in got.sample(20, random_state=0).itertuples():
        sub = px.loc[px.grid_id == r.grid_id, [r.band_a, r.band_b]].astype(float).dropna()
        want = np.corrcoef(sub.iloc[:, 0], sub.iloc[:, 1])[0, 1] if r.band_a != r.band_b else 1.0
        assert r.corr == pytest.approx(want, abs=1e-9)


def test_ndvi_percentiles_within_rank_error(spark, sf001):
    got = raster.ndvi_stats_approx(spark, sf001).toPandas()
    px = pd.read_parquet(os.path.join(sf001, "optical_pixels.parquet"))
    for r in got.itertuples():
        sub = px[px.grid_id == r.grid_id]
        v = ((sub.b08.astype(float) - sub.b04.astype(float)) / (sub.b08 + sub.b04 + 1e-10)).dropna().sort_values().to_numpy()
        assert r.n == len(v) and r.mean == pytest.approx(v.mean())
        for q, est in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            rank = np.searchsorted(v, est, side="right")
            assert abs(rank - q * len(v)) <= 0.01 * len(v) + 1


def test_pixel_coords_round_trip(spark, sf001):
    from sylva.functions.geo import to_utm
    out = raster.pixel_coords(spark, sf001)
    grids = raster.Tables(spark, sf001).raster_grids.select("grid_id", "epsg")
    back = to_utm(out.join(grids, "grid_id"), "lon", "lat", "epsg", "x2", "y2").toPandas()
    assert (back.x - back.x2).abs().max() < 1e-6 and (back.y - back.y2).abs().max() < 1e-6


def test_warp_identity_on_same_grid(spark):
    grids = _grid(spark, "src", 3, 3, product="radar", epsg=32611, a=10.0, c=500000.0, f=3600000.0, e=-10.0)
    tgt = _grid(spark, "tgt", 3, 3, product="optical", epsg=32611, a=10.0, c=500000.0, f=3600000.0, e=-10.0)
    vals = spark.createDataFrame([("src", r, c, float(r * 3 + c), float(r)) for r in range(3) for c in range(3)],
                                 "grid_id string, px_row int, px_col int, vv double, vh double")
    out = R.warp_bilinear(R.target_centres(tgt), vals, grids, ["vv", "vh"]).collect()
    assert all(r.vv == pytest.approx(r.px_row * 3 + r.px_col) for r in out)


SQL_CASES = [
    (raster.ndvi, R.NDVI_SQL),
    (raster.nodata_mask, R.NODATA_MASK_SQL),
    (raster.raster_stats, R.RASTER_STATS_SQL),
    (raster.median_composite, R.MEDIAN_COMPOSITE_SQL),
    (raster.radar_composite, R.RADAR_COMPOSITE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_against_sql(spark, sf001, job, sql):
    from .oracle import compare, duck
    compare(job(spark, sf001), duck(sf001), sql)


def test_tile_summary_matches_pandas(spark):
    from pyspark.sql import functions as F
    rng = np.random.default_rng(7)
    n = 3000
    pdf = pd.DataFrame({"grid_id": rng.choice(["a", "b"], n), "px_row": rng.integers(0, 600, n),
                        "px_col": rng.integers(0, 300, n), "height": rng.uniform(0, 50, n)})
    pdf.loc[rng.choice(n, 300, replace=False), "height"] = np.nan  # missing heights
    pdf = pd.concat([pdf, pdf.iloc[:50]])  # repeated pixels count as rows
    df = spark.createDataFrame(pdf.astype({"px_row": "int32", "px_col": "int32"})).withColumn(
        "height", F.when(~F.isnan("height"), F.col("height")))
    got = R.tile_summary(df, "height", tile=256).toPandas().sort_values(["grid_id", "tile_row", "tile_col"])
    pdf["tile_row"], pdf["tile_col"] = pdf.px_row // 256, pdf.px_col // 256
    want = (pdf.groupby(["grid_id", "tile_row", "tile_col"])
            .agg(pixels=("height", "size"), valid_pixels=("height", "count"), mean_height=("height", "mean"),
                 max_height=("height", "max")).reset_index())
    assert got["pixels"].tolist() == want["pixels"].tolist()
    assert got["valid_pixels"].tolist() == want["valid_pixels"].tolist()
    np.testing.assert_allclose(got["mean_height"], want["mean_height"], rtol=1e-9)
    np.testing.assert_allclose(got["max_height"], want["max_height"], rtol=1e-12)

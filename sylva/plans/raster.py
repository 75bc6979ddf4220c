"""Raster jobs: composites, masks, terrain, mosaics, resampling, warps and raster profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.stats import histogram
from sylva.operators import aoi as A
from sylva.operators import raster as R
from sylva.session import run_folder
from sylva.sources.tables import OPTICAL_BANDS, Tables


def _grids(t: Tables) -> DataFrame:
    return t.raster_grids


def _only(pixels: DataFrame, wanted: DataFrame | None) -> DataFrame:
    return pixels if wanted is None else pixels.join(wanted.select(*R.PIXEL_KEY), R.PIXEL_KEY, "left_semi")


def optical_composite(spark: SparkSession, root: str, wanted: DataFrame | None = None) -> DataFrame:
    """The median composite of every optical grid, or of its ``wanted`` pixels (not stored)."""
    t = Tables(spark, root)
    used = R.optical_scenes_used(t.optical_pixels, t.scenes)
    return R.median_composite(_only(t.optical_pixels, wanted), used)


def radar_layer(spark: SparkSession, root: str, wanted: DataFrame | None = None) -> DataFrame:
    """The median backscatter of every radar grid, or of its ``wanted`` pixels."""
    t = Tables(spark, root)
    return R.radar_composite(_only(t.radar_pixels, wanted), R.radar_scenes_used(t.radar_pixels, t.scenes))


def dem_masked(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.mask_nodata(t.dem_pixels, R.grids_of(_grids(t), "dem"))


def dem_terrain(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.terrain(dem_masked(spark, root), R.grids_of(_grids(t), "dem"))


def ndvi(spark: SparkSession, root: str) -> DataFrame:
    """NDVI of every optical pixel of every scene."""
    return R.scene_ndvi(Tables(spark, root).optical_pixels)


def median_composite(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Median composite per optical grid with NDVI, stored as tiled Parquet with its grid."""
    t = Tables(spark, root)
    comp = optical_composite(spark, root)
    folder = folder or run_folder(spark, "optical_composite")
    R.write_raster(comp, R.grids_of(_grids(t), "optical"), folder)
    pixels, _ = R.read_raster(spark, folder)
    return pixels.select(*R.PIXEL_KEY, *OPTICAL_BANDS, "ndvi", "n_scenes")


def radar_composite(spark: SparkSession, root: str) -> DataFrame:
    """Median radar backscatter per pixel, clipped to the decibel range."""
    return radar_layer(spark, root)


def nodata_mask(spark: SparkSession, root: str) -> DataFrame:
    """Elevation with declared nodata and NaN turned into missing values."""
    return dem_masked(spark, root)


def terrain_derivatives(spark: SparkSession, root: str) -> DataFrame:
    """Gradient, slope and aspect of every elevation pixel."""
    return dem_terrain(spark, root)


def dem_mosaic(spark: SparkSession, root: str) -> DataFrame:
    """Each area's elevation tiles merged onto one grid over their union."""
    t = Tables(spark, root)
    return R.mosaic(dem_masked(spark, root), R.grids_of(_grids(t), "dem"))


def zoom_resample(spark: SparkSession, root: str) -> DataFrame:
    """Each elevation grid resized to half size by corner-aligned linear interpolation."""
    t = Tables(spark, root)
    return R.zoom(dem_masked(spark, root), R.grids_of(_grids(t), "dem"))


def warp_bilinear(spark: SparkSession, root: str) -> DataFrame:
    """Radar composites over all of a grid's scenes, resampled onto each area's optical grid."""
    t = Tables(spark, root)
    grids = _grids(t)
    return R.warp_bilinear(R.written_centres(grids).drop("lon", "lat"), R.radar_composite(t.radar_pixels), R.grids_of(grids, "radar"),
                           ["vv", "vh"])


def warp_nearest(spark: SparkSession, root: str) -> DataFrame:
    """Land-cover class and impervious share on each optical grid by nearest pixel."""
    t = Tables(spark, root)
    return R.warp_nearest(_grids(t), t.cover_pixels)


def pixel_coords(spark: SparkSession, root: str) -> DataFrame:
    """Map and geographic coordinates of every optical pixel centre."""
    return R.pixel_coords(_grids(Tables(spark, root)))


def terrain_fill(spark: SparkSession, root: str) -> DataFrame:
    """Terrain at every optical pixel, zero-filled and flagged where an area has no DEM."""
    t = Tables(spark, root)
    return R.terrain_fill(_grids(t), dem_terrain(spark, root))


def color_stretch(spark: SparkSession, root: str) -> DataFrame:
    """True- and false-colour display channels of each optical composite."""
    return R.color_stretch(optical_composite(spark, root))


def raster_stats(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of each elevation grid's valid pixels."""
    t = Tables(spark, root)
    return R.raster_stats(dem_masked(spark, root), R.grids_of(_grids(t), "dem"))


def band_histogram(spark: SparkSession, root: str, n_bins: int = 100) -> DataFrame:
    """Equal-width histograms of each optical band's finite values per grid."""
    long = R.long_bands(Tables(spark, root).optical_pixels, OPTICAL_BANDS, ["grid_id"])
    return histogram(long, ["grid_id", "band"], "value", n_bins).select("grid_id", "band", "bin", "count")


def feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise Pearson correlation of optical bands per grid."""
    return R.band_correlation(Tables(spark, root).optical_pixels, OPTICAL_BANDS)


def ndvi_stats_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate NDVI percentiles over every optical pixel of every scene, per grid."""
    return R.ndvi_summary(R.scene_ndvi(Tables(spark, root).optical_pixels))


def raster_window_scan(spark: SparkSession, root: str) -> DataFrame:
    """Only the pixel window of each used scene that covers a valid area's projected box."""
    t = Tables(spark, root)
    windows = R.window_for_boxes(A.valid_boxes(t.aoi_requests), _grids(t))
    used = R.optical_scenes_used(t.optical_pixels, t.scenes)
    return R.window_scan(t.optical_pixels, windows, used)


def target_grid(spark: SparkSession, root: str) -> DataFrame:
    """Each area's output pixel grid from its newest valid scene window and resolution."""
    t = Tables(spark, root)
    checked = A.validate_requests(t.aoi_requests).where("accepted")
    windows = R.window_for_boxes(checked.select("aoi_id", *A.BOX), _grids(t))
    used = R.optical_scenes_used(t.optical_pixels, t.scenes)
    return R.target_grid(windows, used, checked.select("aoi_id", "resolution"))

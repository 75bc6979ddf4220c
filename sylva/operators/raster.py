"""Raster operators on pixel tables.

A raster is a pixel table ``grid_id, px_row, px_col, <bands>`` plus a row of the grid table
``grid_id, aoi_id, product, epsg, a..f, height, width, nodata`` (x = c + col·a + row·b,
y = f + col·d + row·e). Missing values are NULL. Operators join pixels on their keys and
aggregate per pixel, so work scales with pixels. The grid and scene tables are joined
without hints: adaptive execution broadcasts them when their measured size is under the
broadcast threshold and falls back to a shuffle join when it is not.

Dense pixel spines (every row and column of a grid) are generated from the grid table in
256 × 256 tiles: the tiles are exploded, spread by repartitioning, and only then exploded
to pixels, so a large grid never materialises in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylva.functions.columns import clip, nan_to_null
from sylva.functions.geo import grid_to_lonlat, to_grid_crs
from sylva.functions.stats import histogram, percentiles
from sylva.operators.catalog import OPTICAL_ASSETS, RADAR_GRD, RADAR_RTC, has_all
from sylva.session import cut_lineage
from sylva.sources.tables import OPTICAL_BANDS, RADAR_BANDS

TILE = 256
PIXEL_KEY = ["grid_id", "px_row", "px_col"]
NDVI_EPS = 1e-10
MAX_OPTICAL_SCENES = 10
MAX_RADAR_SCENES = 5
CLOUD_BELOW = 20.0
# Radar backscatter clip range, dB.
RADAR_CLIP = (-50.0, 10.0)
DEFAULT_PIXEL_SIZE_M = 30.0
TRUE_COLOUR_GAMMA = 1 / 2.2
FALSE_COLOUR_SCALE = 0.5


# ---------------------------------------------------------------- grids and pixel spines

def grids_of(grids: DataFrame, product: str) -> DataFrame:
    return grids.where(F.col("product") == product)


def grid_pixels(grids: DataFrame, tile: int = TILE, keep: list[str] | None = None) -> DataFrame:
    """Every (px_row, px_col) of each grid, generated tile by tile."""
    keep = keep or []
    g = grids.where((F.col("height") > 0) & (F.col("width") > 0)).select("grid_id", "height", "width", *keep)
    t = (g.withColumn("tile_row", F.explode(F.sequence(F.lit(0), F.floor((F.col("height") - 1) / tile).cast("int"))))
          .withColumn("tile_col", F.explode(F.sequence(F.lit(0), F.floor((F.col("width") - 1) / tile).cast("int")))))
    t = t.repartition("grid_id", "tile_row", "tile_col")
    rows = F.sequence(F.col("tile_row") * tile, F.least((F.col("tile_row") + 1) * tile, F.col("height")) - 1)
    cols = F.sequence(F.col("tile_col") * tile, F.least((F.col("tile_col") + 1) * tile, F.col("width")) - 1)
    px = t.withColumn("px_row", F.explode(rows)).withColumn("px_col", F.explode(cols))
    return px.select("grid_id", "px_row", "px_col", *keep)


def with_centres(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Map coordinates of pixel centres; needs the affine columns a..f."""
    col = F.col("px_col") + 0.5
    row = F.col("px_row") + 0.5
    return (df.withColumn(x, F.col("c") + col * F.col("a") + row * F.col("b"))
              .withColumn(y, F.col("f") + col * F.col("d") + row * F.col("e")))


def locate(x: Column, y: Column, prefix: str = "") -> tuple[Column, Column, Column]:
    """Row, column and in-grid flag of a point in a north-up grid (columns ``{prefix}a`` ...)."""
    p = prefix
    col = F.floor((x - F.col(p + "c")) / F.col(p + "a")).cast("int")
    row = F.floor((y - F.col(p + "f")) / F.col(p + "e")).cast("int")
    inside = (col >= 0) & (col < F.col(p + "width")) & (row >= 0) & (row < F.col(p + "height"))
    return row, col, inside


def prefixed(grids: DataFrame, prefix: str, cols: list[str] | None = None) -> DataFrame:
    cols = cols or ["grid_id", "aoi_id", "epsg", "a", "b", "c", "d", "e", "f", "height", "width", "nodata"]
    return grids.select(*[F.col(c).alias(prefix + c) for c in cols])


# ---------------------------------------------------------------- band math

def ndvi_of(b08: Column, b04: Column) -> Column:
    """(B08 - B04) / (B08 + B04 + 1e-10); NULL when either band is missing."""
    return F.try_divide(b08 - b04, b08 + b04 + NDVI_EPS)


def scene_ndvi(optical_pixels: DataFrame) -> DataFrame:
    """NDVI of every optical pixel of every scene (zeros kept as values)."""
    b04, b08 = nan_to_null("b04"), nan_to_null("b08")
    return optical_pixels.select("grid_id", "scene_id", "px_row", "px_col", ndvi_of(b08, b04).alias("ndvi"))


def optical_value(c: str) -> Column:
    """A band value, with NULL, NaN and the 0 fill all treated as missing."""
    v = nan_to_null(c)
    return F.when(v != 0, v)


# ---------------------------------------------------------------- scene choice and composites

def clear_scenes(scenes: DataFrame, cloud_below: float = CLOUD_BELOW) -> DataFrame:
    """Scenes (``scene_id, ts``) with cloud cover below the limit and all ten band assets."""
    return scenes.where(F.coalesce(F.col("cloud_cover") < cloud_below, F.lit(False))
                        & has_all("assets", OPTICAL_ASSETS)).select("scene_id", "ts")


def optical_scenes_used(optical_pixels: DataFrame, scenes: DataFrame, max_scenes: int = MAX_OPTICAL_SCENES,
                        cloud_below: float = CLOUD_BELOW) -> DataFrame:
    """Per optical grid, its newest scenes with cloud cover below the limit and all ten band
    assets: ``grid_id, scene_id, ts, rank``."""
    present = optical_pixels.select("grid_id", "scene_id").distinct()
    cand = present.join(clear_scenes(scenes, cloud_below), "scene_id")
    w = Window.partitionBy("grid_id").orderBy(F.desc("ts"), "scene_id")
    return cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= max_scenes)


def median_composite(optical_pixels: DataFrame, used: DataFrame) -> DataFrame:
    """Per-pixel median of each band over the used scenes (missing values ignored), NDVI of
    the medians, and how many used scenes cover the pixel."""
    px = optical_pixels.join(used.select("grid_id", "scene_id"), ["grid_id", "scene_id"])
    comp = px.groupBy(*PIXEL_KEY).agg(*[F.median(optical_value(b)).alias(b) for b in OPTICAL_BANDS],
                                      F.count(F.lit(1)).cast("int").alias("n_scenes"))
    return comp.select(*PIXEL_KEY, *OPTICAL_BANDS, ndvi_of(F.col("b08"), F.col("b04")).alias("ndvi"), "n_scenes")


def radar_scenes_used(radar_pixels: DataFrame, scenes: DataFrame, max_scenes: int = MAX_RADAR_SCENES) -> DataFrame:
    """Per radar grid, terrain-corrected scenes if it has any, else GRD; newest first."""
    present = radar_pixels.select("grid_id", "scene_id").distinct()
    cand = present.join(scenes.select("scene_id", "collection", "ts"), "scene_id").where(
        F.col("collection").isin(RADAR_RTC, RADAR_GRD))
    has_rtc = F.max((F.col("collection") == RADAR_RTC).cast("int")).over(Window.partitionBy("grid_id"))
    cand = cand.withColumn("_rtc", has_rtc).where(
        F.when(F.col("_rtc") == 1, F.col("collection") == RADAR_RTC).otherwise(F.col("collection") == RADAR_GRD))
    w = Window.partitionBy("grid_id").orderBy(F.desc("ts"), "scene_id")
    return cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= max_scenes).drop("_rtc")


def radar_composite(radar_pixels: DataFrame, used: DataFrame | None = None,
                    bounds: tuple[float, float] = RADAR_CLIP) -> DataFrame:
    """Median VV and VH per pixel over the used scenes (all of the grid's without a choice), clipped to ``bounds``."""
    px = radar_pixels
    if used is not None:
        px = px.join(used.select("grid_id", "scene_id"), ["grid_id", "scene_id"])
    comp = px.groupBy(*PIXEL_KEY).agg(*[F.median(nan_to_null(b)).alias(b) for b in RADAR_BANDS])
    return comp.select(*PIXEL_KEY, *[clip(b, *bounds).alias(b) for b in RADAR_BANDS])


# ---------------------------------------------------------------- elevation

def mask_nodata(pixels: DataFrame, grids: DataFrame, value: str = "elevation") -> DataFrame:
    """The grid's declared nodata value and NaN become NULL; ``masked`` says which changed."""
    g = grids.select("grid_id", "nodata")
    v = F.col(value).cast("double")
    bad = v.isNotNull() & (F.isnan(v) | (F.col("nodata").isNotNull() & (v == F.col("nodata"))))
    return (pixels.join(g, "grid_id", "left")
            .select(*PIXEL_KEY, F.when(bad, F.lit(None).cast("double")).otherwise(v).alias(value),
                    bad.alias("masked")))


def _neighbour_diff(value: str, along: str, across: str, size: str) -> Column:
    """np.gradient along one axis: central inside, one-sided at the grid edges, NULL when
    a needed neighbour is missing or the axis has a single pixel."""
    w = Window.partitionBy("grid_id", across).orderBy(along)
    prev = F.lag(F.struct(F.col(along).alias("i"), F.col(value).alias("v"))).over(w)
    nxt = F.lead(F.struct(F.col(along).alias("i"), F.col(value).alias("v"))).over(w)
    i = F.col(along)
    up_ok = prev["i"] == i - 1
    dn_ok = nxt["i"] == i + 1
    return (F.when(F.col(size) < 2, F.lit(None).cast("double"))
            .when(i == 0, F.when(dn_ok, nxt["v"] - F.col(value)))
            .when(i == F.col(size) - 1, F.when(up_ok, F.col(value) - prev["v"]))
            .otherwise(F.when(up_ok & dn_ok, (nxt["v"] - prev["v"]) / 2.0)))


def slope_deg(g_row: Column, g_col: Column, pixel_size: float = DEFAULT_PIXEL_SIZE_M) -> Column:
    return F.degrees(F.atan(F.sqrt(g_row * g_row + g_col * g_col) / pixel_size))


def aspect_deg(g_row: Column, g_col: Column) -> Column:
    """(90 - degrees(atan2(-g_col, g_row))) mod 360; flat ground gives 90."""
    return F.pmod(90.0 - F.degrees(F.atan2(-g_col, g_row)), F.lit(360.0))


def terrain(masked: DataFrame, grids: DataFrame, pixel_size: float = DEFAULT_PIXEL_SIZE_M) -> DataFrame:
    """Row and column gradients, slope and aspect of every elevation pixel.

    Each gradient is a window over one grid column (or row), so a partition holds one
    column of one grid and the two passes cost two shuffles.
    """
    g = grids.select("grid_id", "height", "width")
    df = masked.select(*PIXEL_KEY, "elevation").join(g, "grid_id")
    df = df.withColumn("g_row", _neighbour_diff("elevation", "px_row", "px_col", "height"))
    df = df.withColumn("g_col", _neighbour_diff("elevation", "px_col", "px_row", "width"))
    return df.select(*PIXEL_KEY, "elevation", "g_row", "g_col",
                     slope_deg(F.col("g_row"), F.col("g_col"), pixel_size).alias("slope"),
                     aspect_deg(F.col("g_row"), F.col("g_col")).alias("aspect"))


def mosaic(masked: DataFrame, grids: DataFrame) -> DataFrame:
    """Merge each area's aligned elevation tiles onto one grid over their union.

    The origin is the union's north-west corner; each output pixel takes the first
    non-missing value in tile (grid_id) order; pixels without a value stay, as NULL.
    """
    origin = grids.groupBy("aoi_id").agg(F.min("c").alias("c0"), F.max("f").alias("f0"))
    tiles = grids.join(origin, "aoi_id").select(
        "grid_id", "aoi_id", "height", "width",
        F.round((F.col("c") - F.col("c0")) / F.col("a")).cast("int").alias("col_off"),
        F.round((F.col("f") - F.col("f0")) / F.col("e")).cast("int").alias("row_off"))
    values = (masked.where(F.col("elevation").isNotNull()).join(tiles, "grid_id")
              .select("aoi_id", (F.col("px_row") + F.col("row_off")).alias("px_row"),
                      (F.col("px_col") + F.col("col_off")).alias("px_col"), "grid_id", "elevation"))
    merged = values.groupBy("aoi_id", "px_row", "px_col").agg(F.min_by("elevation", "grid_id").alias("elevation"))
    extent = tiles.groupBy("aoi_id").agg(
        F.max(F.col("row_off") + F.col("height")).alias("height"),
        F.max(F.col("col_off") + F.col("width")).alias("width"))
    spine = grid_pixels(extent.withColumn("grid_id", F.col("aoi_id").cast("string")), keep=["aoi_id"])
    return (spine.select("aoi_id", "px_row", "px_col")
            .join(merged, ["aoi_id", "px_row", "px_col"], "left"))


def zoom(masked: DataFrame, grids: DataFrame, out_h: int | None = None, out_w: int | None = None) -> DataFrame:
    """Corner-aligned linear resize of each grid (height and width at least 2) to
    ``out_h`` × ``out_w`` (default half size, at least 2). A blend touching a missing source
    pixel is missing."""
    g = grids.where((F.col("height") >= 2) & (F.col("width") >= 2))
    oh = F.lit(out_h) if out_h else F.greatest(F.floor(F.col("height") / 2), F.lit(2))
    ow = F.lit(out_w) if out_w else F.greatest(F.floor(F.col("width") / 2), F.lit(2))
    target = g.select("grid_id", F.col("height").alias("src_h"), F.col("width").alias("src_w"),
                      oh.cast("int").alias("height"), ow.cast("int").alias("width"))
    px = grid_pixels(target, keep=["src_h", "src_w"])
    px = px.join(target.select("grid_id", F.col("height").alias("oh"), F.col("width").alias("ow")),
                 "grid_id")
    r = F.col("px_row") * (F.col("src_h") - 1) / (F.col("oh") - 1)
    s = F.col("px_col") * (F.col("src_w") - 1) / (F.col("ow") - 1)
    px = px.withColumn("r", r).withColumn("s", s)
    px = (px.withColumn("r0", F.least(F.floor("r"), F.col("src_h") - 2).cast("int"))
            .withColumn("s0", F.least(F.floor("s"), F.col("src_w") - 2).cast("int")))
    px = px.withColumn("fr", F.col("r") - F.col("r0")).withColumn("fs", F.col("s") - F.col("s0"))
    taps = F.array(*[F.struct(F.lit(dr).alias("dr"), F.lit(dc).alias("dc")) for dr in (0, 1) for dc in (0, 1)])
    t = px.select("grid_id", "px_row", "px_col", "r0", "s0", "fr", "fs", F.explode(taps).alias("t"))
    wr = F.when(F.col("t.dr") == 0, 1 - F.col("fr")).otherwise(F.col("fr"))
    wc = F.when(F.col("t.dc") == 0, 1 - F.col("fs")).otherwise(F.col("fs"))
    t = t.select("grid_id", "px_row", "px_col", (F.col("r0") + F.col("t.dr")).alias("sr"),
                 (F.col("s0") + F.col("t.dc")).alias("sc"), (wr * wc).alias("w"))
    src = masked.select("grid_id", F.col("px_row").alias("sr"), F.col("px_col").alias("sc"), "elevation")
    j = t.join(src, ["grid_id", "sr", "sc"], "left")
    agg = j.groupBy(*PIXEL_KEY).agg(F.sum(F.col("w") * F.col("elevation")).alias("v"),
                                    F.count("elevation").alias("n_ok"))
    return agg.select(*PIXEL_KEY, F.when(F.col("n_ok") == 4, F.col("v")).alias("elevation"))


# ---------------------------------------------------------------- warps

def target_centres(grids: DataFrame, product: str = "optical") -> DataFrame:
    """Every pixel centre of the ``product`` grids: key, aoi, CRS and map coordinates."""
    g = grids_of(grids, product)
    # The grid's own columns ride along with its pixels, so no join with the pixel table is needed.
    px = grid_pixels(g, keep=["aoi_id", "epsg", "a", "b", "c", "d", "e", "f"])
    return with_centres(px).select(*PIXEL_KEY, "aoi_id", "epsg", "x", "y")


def written_centres(grids: DataFrame, product: str = "optical") -> DataFrame:
    """Every pixel centre of the ``product`` grids, also in degrees, as a written table.

    Grids are small and their pixels are not, which the planner can only tell from a table's size. So it joins
    other grids to these pixels without sending the pixels to every task.
    """
    return cut_lineage(with_lonlat(target_centres(grids, product)), "centres")


def edge_corners(grids: DataFrame) -> DataFrame:
    """The corners of the pixels along each grid's outer edge, in map coordinates."""
    zero = F.lit(0).cast("int")
    rows, cols = F.sequence(zero, F.col("height")), F.sequence(zero, F.col("width"))
    at = lambda r, c: F.struct(r.alias("r"), c.alias("c"))
    edge = F.concat(F.transform(rows, lambda r: at(r, zero)), F.transform(rows, lambda r: at(r, F.col("width"))),
                    F.transform(cols, lambda c: at(zero, c)), F.transform(cols, lambda c: at(F.col("height"), c)))
    return grids.withColumn("at", F.explode(edge)).select(
        "grid_id", "aoi_id", "epsg", (F.col("c") + F.col("at.c") * F.col("a") + F.col("at.r") * F.col("b")).alias("x"),
        (F.col("f") + F.col("at.c") * F.col("d") + F.col("at.r") * F.col("e")).alias("y"))


def centres_of(pixels: DataFrame, grids: DataFrame) -> DataFrame:
    """As ``target_centres``, but only for the given pixels (``grid_id, px_row, px_col``)."""
    g = grids.select("grid_id", "aoi_id", "epsg", "a", "b", "c", "d", "e", "f")
    return with_centres(pixels.select(*PIXEL_KEY).join(g, "grid_id")).select(*PIXEL_KEY, "aoi_id", "epsg", "x", "y")


def with_lonlat(centres: DataFrame) -> DataFrame:
    return grid_to_lonlat(centres, "x", "y", "epsg", "lon", "lat")


def _source_xy(df: DataFrame) -> DataFrame:
    """Coordinates of target centres in the source grid's CRS (``s_epsg``)."""
    same = F.col("epsg") == F.col("s_epsg")
    df = grid_to_lonlat(df, "x", "y", "epsg", "_lon", "_lat")
    df = to_grid_crs(df, "_lon", "_lat", "s_epsg", "_sx", "_sy")
    return (df.withColumn("sx", F.when(same, F.col("x")).otherwise(F.col("_sx")))
              .withColumn("sy", F.when(same, F.col("y")).otherwise(F.col("_sy")))
              .drop("_lon", "_lat", "_sx", "_sy"))


def _bilinear_taps(centres: DataFrame, source_grids: DataFrame) -> DataFrame:
    """The four source pixels around each target centre (``s_grid_id, sr, sc``) and their weights ``w``."""
    sg = prefixed(source_grids, "s_", ["grid_id", "aoi_id", "epsg", "a", "c", "e", "f"])
    df = _source_xy(centres.join(sg, F.col("aoi_id") == F.col("s_aoi_id")))
    u = (F.col("sx") - F.col("s_c")) / F.col("s_a") - 0.5
    v = (F.col("sy") - F.col("s_f")) / F.col("s_e") - 0.5
    df = df.select(*PIXEL_KEY, "s_grid_id", u.alias("u"), v.alias("v"))
    df = df.withColumn("u0", F.floor("u").cast("int")).withColumn("v0", F.floor("v").cast("int"))
    taps = F.array(*[F.struct(F.lit(dr).alias("dr"), F.lit(dc).alias("dc")) for dr in (0, 1) for dc in (0, 1)])
    t = df.select("*", F.explode(taps).alias("t"))
    sc = F.col("u0") + F.col("t.dc")
    sr = F.col("v0") + F.col("t.dr")
    w = (1 - F.abs(F.col("u") - sc)) * (1 - F.abs(F.col("v") - sr))
    return t.select(*PIXEL_KEY, "s_grid_id", sr.alias("sr"), sc.alias("sc"), w.alias("w"))


def pixels_around(centres: DataFrame, source_grids: DataFrame) -> DataFrame:
    """The source pixels that ``warp_bilinear`` reads for these centres."""
    return _bilinear_taps(centres, source_grids).select(
        F.col("s_grid_id").alias("grid_id"), F.col("sr").alias("px_row"), F.col("sc").alias("px_col")).distinct()


def warp_bilinear(centres: DataFrame, source: DataFrame, source_grids: DataFrame, bands: list[str]) -> DataFrame:
    """Bilinear resampling of ``source`` bands at target pixel centres of the same area.

    The source position is ``u = (x - c) / a - 0.5``, ``v = (y - f) / e - 0.5``; the output
    is the weighted mean of the up to four neighbouring source pixels that exist and hold a
    value, weights ``(1 - |du|)(1 - |dv|)``; NULL when none does.
    """
    t = _bilinear_taps(centres, source_grids)
    src = source.select(F.col("grid_id").alias("s_grid_id"), F.col("px_row").alias("sr"),
                        F.col("px_col").alias("sc"), *bands)
    j = t.join(src, ["s_grid_id", "sr", "sc"], "left")
    aggs = []
    for b in bands:
        ok = F.col(b).isNotNull()
        aggs += [F.sum(F.when(ok, F.col("w") * F.col(b))).alias("_n_" + b),
                 F.sum(F.when(ok, F.col("w"))).alias("_d_" + b)]
    agg = j.groupBy(*PIXEL_KEY).agg(*aggs)
    return agg.select(*PIXEL_KEY, *[F.try_divide(F.col("_n_" + b), F.col("_d_" + b)).alias(b) for b in bands])


def sample_nearest(points: DataFrame, grids: DataFrame, values: DataFrame, value_cols: list[str],
                   lon: str = "lon", lat: str = "lat", keys: list[str] | None = None) -> DataFrame:
    """Values of the pixel holding each point, in every grid of the point's area.

    ``points`` carries ``aoi_id``, ``lon``/``lat`` and its own key columns ``keys``;
    ``grids`` are the grids to sample (one or more per area). Returns one row per point
    and grid that holds it, with ``grid_id`` and the value columns (NULL when absent).
    """
    keys = keys or PIXEL_KEY
    g = prefixed(grids, "g_")
    df = points.join(g, F.col("aoi_id") == F.col("g_aoi_id"))
    df = to_grid_crs(df, lon, lat, "g_epsg", "_gx", "_gy")
    row, col, inside = locate(F.col("_gx"), F.col("_gy"), "g_")
    df = df.select(*keys, F.col("g_grid_id").alias("grid_id"), row.alias("_r"), col.alias("_c"), inside.alias("_in"))
    df = df.where("_in")
    vals = values.select(F.col("grid_id"), F.col("px_row").alias("_r"), F.col("px_col").alias("_c"), *value_cols)
    return df.join(vals, ["grid_id", "_r", "_c"], "left").drop("_in")


def cover_lookup(points: DataFrame, grids: DataFrame, cover_pixels: DataFrame, product: str,
                 lon: str, lat: str, keys: list[str]) -> DataFrame:
    """Class value under each point in its area's ``product`` grid, NULL off-grid or absent."""
    g = grids_of(grids, product)
    hit = sample_nearest(points, g, cover_pixels, ["class_value"], lon, lat, keys)
    per = hit.groupBy(*keys).agg(F.min_by("class_value", "grid_id").alias("class_value"))
    return points.select(*keys).join(per, keys, "left")


def warp_nearest(grids: DataFrame, cover_pixels: DataFrame, centres: DataFrame | None = None) -> DataFrame:
    """Land-cover class and impervious share carried onto every optical pixel by nearest
    pixel; 0 off-grid or absent, impervious above 100 counts as 0."""
    centres = centres if centres is not None else written_centres(grids)
    keys = ["t_grid", "px_row", "px_col"]
    pts = centres.select(F.col("grid_id").alias("t_grid"), "px_row", "px_col", "aoi_id", "lon", "lat")
    wc = cover_lookup(pts, grids, cover_pixels, "landcover", "lon", "lat", keys)
    imp = cover_lookup(pts, grids, cover_pixels, "impervious", "lon", "lat", keys)
    imp_v = F.col("imp.class_value")
    return (wc.alias("wc").join(imp.alias("imp"), keys)
            .select(F.col("t_grid").alias("grid_id"), "px_row", "px_col",
                    F.coalesce(F.col("wc.class_value"), F.lit(0)).cast("int").alias("wc_class"),
                    F.when(imp_v.isNull() | (imp_v > 100), 0).otherwise(imp_v).cast("int").alias("impervious_pct")))


def pixel_coords(grids: DataFrame, product: str = "optical") -> DataFrame:
    """Map and geographic coordinates of every pixel centre of the ``product`` grids."""
    return with_lonlat(target_centres(grids, product)).select(*PIXEL_KEY, "x", "y", "lon", "lat")


def terrain_fill(grids: DataFrame, dem_terrain: DataFrame, centres: DataFrame | None = None) -> DataFrame:
    """Elevation, slope and aspect at every optical pixel centre from its area's elevation
    tiles (first tile by grid_id holding a value); zeros, flagged, where an area has no tile."""
    centres = centres if centres is not None else written_centres(grids)
    centres = centres.select(*PIXEL_KEY, "aoi_id", "lon", "lat")
    dem_grids = grids_of(grids, "dem")
    has_dem = dem_grids.select("aoi_id").distinct().withColumn("_has_dem", F.lit(True))
    hit = sample_nearest(centres.withColumnRenamed("grid_id", "t_grid"), dem_grids, dem_terrain,
                         ["elevation", "slope", "aspect"], keys=["t_grid", "px_row", "px_col"])
    hit = hit.where(F.col("elevation").isNotNull())
    first = hit.groupBy("t_grid", "px_row", "px_col").agg(
        F.min_by(F.struct("elevation", "slope", "aspect"), "grid_id").alias("v"))
    df = (centres.withColumnRenamed("grid_id", "t_grid").join(has_dem, "aoi_id", "left")
          .join(first, ["t_grid", "px_row", "px_col"], "left"))
    filled = F.col("_has_dem").isNull()
    return df.select(F.col("t_grid").alias("grid_id"), "px_row", "px_col",
                     *[F.when(filled, F.lit(0.0)).otherwise(F.col("v." + c)).alias(c)
                       for c in ("elevation", "slope", "aspect")],
                     filled.alias("terrain_filled"))


# ---------------------------------------------------------------- display and statistics

def color_stretch(composite: DataFrame) -> DataFrame:
    """Gamma-stretched true colour (B04, B03, B02) with per-grid min and max, and clipped
    false colour (B08, B04, B03) scaled by 0.5.

    The composite is computed once, and its few bounds are written so that the planner knows their size."""
    true_bands = {"red": "b04", "green": "b03", "blue": "b02"}
    composite = cut_lineage(composite, "composite")
    bounds = composite.groupBy("grid_id").agg(*[F.min(b).alias("_lo_" + b) for b in true_bands.values()],
                                              *[F.max(b).alias("_hi_" + b) for b in true_bands.values()])
    df = composite.join(cut_lineage(bounds, "bounds"), "grid_id")

    def stretch(b):
        lo, hi = F.col("_lo_" + b), F.col("_hi_" + b)
        return F.pow((F.col(b) - lo) / (hi - lo + 1e-10), TRUE_COLOUR_GAMMA)

    def false(b):
        return clip(F.col(b) / FALSE_COLOUR_SCALE, 0.0, 1.0)

    return df.select(*PIXEL_KEY, *[stretch(b).alias(k) for k, b in true_bands.items()],
                     false("b08").alias("fc_red"), false("b04").alias("fc_green"), false("b03").alias("fc_blue"))


def raster_stats(masked: DataFrame, grids: DataFrame, value: str = "elevation") -> DataFrame:
    """Summary of each grid's valid pixels; pixels absent from the table count as missing."""
    agg = masked.where(F.col(value).isNotNull()).groupBy("grid_id").agg(
        F.avg(value).alias("mean"), F.stddev_pop(value).alias("std"),
        F.min(value).alias("min"), F.max(value).alias("max"), F.count(F.lit(1)).alias("valid"))
    ranks = percentiles(masked, ["grid_id"], value, {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95})
    g = grids.select("grid_id", (F.col("height").cast("bigint") * F.col("width")).alias("total"))
    df = g.join(agg, "grid_id", "left").join(ranks, "grid_id", "left")
    valid = F.coalesce("valid", F.lit(0)).cast("bigint")
    return df.select("grid_id", "mean", F.col("p50").alias("median"), "std", "min", "max", "p25", "p50", "p75", "p95",
                     valid.alias("valid"), (F.col("total") - valid).alias("missing"), "total")


def height_report(heights: DataFrame, grids: DataFrame, n_bins: int = 50) -> DataFrame:
    """Summary of each grid's heights with a histogram of those above 0; empty where there are none."""
    bins = histogram(heights.where("height > 0").select("grid_id", "height"), ["grid_id"], "height", n_bins)
    bins = bins.groupBy("grid_id").agg(F.array_sort(F.collect_list(F.struct("lo", "hi", "count"))).alias("histogram"))
    return raster_stats(heights, grids, "height").join(bins, "grid_id", "left").select(
        "grid_id", "total", "valid", "missing", "mean", "median", "std", "min", "max", "p25", "p75", "p95",
        F.coalesce("histogram", F.array().cast("array<struct<lo:double,hi:double,count:bigint>>")).alias("histogram"))


def band_pairs(bands: list[str]) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(bands) for b in bands[i:]]


def band_correlation(pixels: DataFrame, bands: list[str], keys: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of bands (diagonal included) per group,
    over rows where both bands hold a value; NULL for a constant band or under 2 rows.
    One aggregation pass computes every pair."""
    keys = keys or ["grid_id"]
    df = pixels.select(*keys, *[nan_to_null(b).alias(b) for b in bands])
    aggs = []
    pairs = band_pairs(bands)
    for i, (a, b) in enumerate(pairs):
        aggs += [F.regr_count(b, a).alias(f"n{i}"), F.regr_sxx(b, a).alias(f"xx{i}"),
                 F.regr_syy(b, a).alias(f"yy{i}"), F.regr_sxy(b, a).alias(f"xy{i}")]
    agg = df.groupBy(*keys).agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(pairs):
        ok = (F.col(f"n{i}") >= 2) & (F.col(f"xx{i}") > 0) & (F.col(f"yy{i}") > 0)
        corr = F.when(ok, F.col(f"xy{i}") / F.sqrt(F.col(f"xx{i}") * F.col(f"yy{i}")))
        rows.append(F.struct(F.lit(a).alias("band_a"), F.lit(b).alias("band_b"), corr.alias("corr")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("band_a"), F.lit(a).alias("band_b"), corr.alias("corr")))
    out = agg.select(*keys, F.explode(F.array(*rows)).alias("r"))
    return out.select(*keys, "r.band_a", "r.band_b", "r.corr")


def long_bands(pixels: DataFrame, bands: list[str], keys: list[str]) -> DataFrame:
    """Unpivot band columns to ``band, value`` rows, keeping finite values only."""
    long = pixels.select(*keys, *[nan_to_null(b).alias(b) for b in bands]).unpivot(keys, bands, "band", "value")
    return long.where(F.col("value").isNotNull())


def ndvi_summary(ndvi: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Count, exact mean and approximate quartiles and 95th percentile of NDVI per grid;
    the sketch's rank error is about n / accuracy."""
    v = ndvi.where(F.col("ndvi").isNotNull())
    p = F.percentile_approx("ndvi", [0.25, 0.5, 0.75, 0.95], accuracy)
    agg = v.groupBy("grid_id").agg(F.count(F.lit(1)).alias("n"), F.avg("ndvi").alias("mean"), p.alias("_p"))
    return agg.select("grid_id", "n", "mean", *[F.col("_p")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])])


# ---------------------------------------------------------------- windows and target grids

def window_for_boxes(boxes: DataFrame, grids: DataFrame, steps: int = 8) -> DataFrame:
    """Pixel window of each area's optical grid covering the area's box projected to the
    grid CRS (edges densified with ``steps`` points per side), clipped to the grid.

    Returns ``aoi_id, grid_id, row0, row1, col0, col1`` (inclusive) and the projected
    bounds; empty windows are dropped.
    """
    g = prefixed(grids_of(grids, "optical"), "g_")
    df = boxes.join(g, F.col("aoi_id") == F.col("g_aoi_id"))
    ts = [i / steps for i in range(steps + 1)]
    pts = []
    for t in ts:
        lon_t = F.col("min_lon") + (F.col("max_lon") - F.col("min_lon")) * t
        lat_t = F.col("min_lat") + (F.col("max_lat") - F.col("min_lat")) * t
        pts += [F.struct(lon_t.alias("lon"), F.col("min_lat").alias("lat")),
                F.struct(lon_t.alias("lon"), F.col("max_lat").alias("lat")),
                F.struct(F.col("min_lon").alias("lon"), lat_t.alias("lat")),
                F.struct(F.col("max_lon").alias("lon"), lat_t.alias("lat"))]
    df = df.select("aoi_id", "g_grid_id", "g_epsg", "g_a", "g_c", "g_e", "g_f", "g_height", "g_width",
                   F.explode(F.array(*pts)).alias("p"))
    df = to_grid_crs(df.select("*", "p.lon", "p.lat"), "lon", "lat", "g_epsg", "px", "py")
    b = df.groupBy("aoi_id", "g_grid_id", "g_a", "g_c", "g_e", "g_f", "g_height", "g_width").agg(
        F.min("px").alias("xmin"), F.max("px").alias("xmax"), F.min("py").alias("ymin"), F.max("py").alias("ymax"))
    col0 = F.floor((F.col("xmin") - F.col("g_c")) / F.col("g_a"))
    row0 = F.floor((F.col("ymax") - F.col("g_f")) / F.col("g_e"))
    col_end = F.ceil((F.col("xmax") - F.col("g_c")) / F.col("g_a"))
    row_end = F.ceil((F.col("ymin") - F.col("g_f")) / F.col("g_e"))
    out = b.select("aoi_id", F.col("g_grid_id").alias("grid_id"), "xmin", "xmax", "ymin", "ymax",
                   F.col("g_a").alias("native_res"),
                   F.greatest(row0, F.lit(0)).cast("int").alias("row0"),
                   F.least(row_end, F.col("g_height")).cast("int").alias("row_end"),
                   F.greatest(col0, F.lit(0)).cast("int").alias("col0"),
                   F.least(col_end, F.col("g_width")).cast("int").alias("col_end"))
    out = out.where((F.col("row_end") > F.col("row0")) & (F.col("col_end") > F.col("col0")))
    return out.select("*", (F.col("row_end") - 1).alias("row1"), (F.col("col_end") - 1).alias("col1")).drop(
        "row_end", "col_end")


def window_scan(optical_pixels: DataFrame, windows: DataFrame, used: DataFrame) -> DataFrame:
    """Only the pixels inside each area's window, for the grid's used scenes."""
    w = (windows.select("aoi_id", "grid_id", "row0", "row1", "col0", "col1")
         .join(used.select("grid_id", "scene_id"), "grid_id"))
    px = optical_pixels.join(w, ["grid_id", "scene_id"])
    inside = F.col("px_row").between(F.col("row0"), F.col("row1")) & F.col("px_col").between(F.col("col0"), F.col("col1"))
    return px.where(inside).select("aoi_id", "grid_id", "scene_id", "px_row", "px_col", *OPTICAL_BANDS)


def target_grid(windows: DataFrame, used: DataFrame, resolution: DataFrame) -> DataFrame:
    """Output grid per area: size ``int(window × native resolution / requested resolution)``
    spread over the projected box; the newest used scene sets it."""
    newest = used.where(F.col("rank") == 1).select("grid_id", F.col("scene_id"))
    df = windows.join(newest, "grid_id").join(resolution, "aoi_id")
    h = F.floor((F.col("row1") - F.col("row0") + 1) * F.col("native_res") / F.col("resolution")).cast("int")
    w = F.floor((F.col("col1") - F.col("col0") + 1) * F.col("native_res") / F.col("resolution")).cast("int")
    df = df.select("aoi_id", "grid_id", "scene_id", "xmin", "xmax", "ymin", "ymax", h.alias("height"), w.alias("width"))
    df = df.where((F.col("height") > 0) & (F.col("width") > 0))
    return df.select("aoi_id", "grid_id", "scene_id",
                     ((F.col("xmax") - F.col("xmin")) / F.col("width")).alias("a"), F.lit(0.0).alias("b"),
                     F.col("xmin").alias("c"), F.lit(0.0).alias("d"),
                     (-(F.col("ymax") - F.col("ymin")) / F.col("height")).alias("e"),
                     F.col("ymax").alias("f"), "height", "width")


# ---------------------------------------------------------------- storage

def tile_summary(pixels: DataFrame, value: str, keys: list[str] | None = None, tile: int = TILE) -> DataFrame:
    """Per tile of ``tile`` × ``tile`` pixels: pixels present, pixels with a value, and the
    mean and maximum value. ``keys`` are carried beside ``grid_id`` (for example the area).

    One partial aggregate per task and a shuffle keyed on the tile; a tile holds at most
    ``tile``² pixels, so no group can grow with the data.
    """
    keys = keys or []
    v = F.col(value)
    return (pixels.withColumn("tile_row", F.floor(F.col("px_row") / tile).cast("int"))
            .withColumn("tile_col", F.floor(F.col("px_col") / tile).cast("int"))
            .groupBy("grid_id", *keys, "tile_row", "tile_col")
            .agg(F.count(F.lit(1)).alias("pixels"), F.count(v).alias("valid_pixels"),
                 F.avg(v).alias(f"mean_{value}"), F.max(v).alias(f"max_{value}")))


def write_raster(pixels: DataFrame, grid_rows: DataFrame, folder: str, tile: int = TILE) -> None:
    """Store a pixel table as Parquet partitioned by grid and 256 × 256 tile, sorted by
    row and column inside each tile, with the grid rows in ``{folder}/grid``."""
    tiled = (pixels.withColumn("tile_row", F.floor(F.col("px_row") / tile).cast("int"))
             .withColumn("tile_col", F.floor(F.col("px_col") / tile).cast("int")))
    (tiled.repartition("grid_id", "tile_row", "tile_col").sortWithinPartitions("px_row", "px_col")
        .write.partitionBy("grid_id", "tile_row", "tile_col").mode("overwrite").parquet(f"{folder}/pixels"))
    grid_rows.write.mode("overwrite").parquet(f"{folder}/grid")


def read_raster(spark, folder: str) -> tuple[DataFrame, DataFrame]:
    return (spark.read.parquet(f"{folder}/pixels").drop("tile_row", "tile_col"),
            spark.read.parquet(f"{folder}/grid"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _sql_missing(c: str) -> str:
    return f"({c} IS NULL OR CAST({c} AS VARCHAR) ILIKE '%nan%')"


def _sql_band(b: str) -> str:
    return f"CASE WHEN {_sql_missing(b)} OR {b} = 0 THEN NULL ELSE CAST({b} AS DOUBLE) END AS {b}"


NDVI_SQL = f"""
SELECT grid_id, scene_id, px_row, px_col,
  CASE WHEN {_sql_missing('b04')} OR {_sql_missing('b08')} THEN NULL
       ELSE (CAST(b08 AS DOUBLE) - CAST(b04 AS DOUBLE)) / (CAST(b08 AS DOUBLE) + CAST(b04 AS DOUBLE) + 1e-10) END AS ndvi
FROM optical_pixels
"""

NODATA_MASK_SQL = f"""
SELECT p.grid_id, p.px_row, p.px_col,
  CASE WHEN {_sql_missing('elevation')} OR coalesce(CAST(elevation AS DOUBLE) = g.nodata, false) THEN NULL
       ELSE CAST(elevation AS DOUBLE) END AS elevation,
  ({_sql_missing('elevation')} OR coalesce(CAST(elevation AS DOUBLE) = g.nodata, false)) AS masked
FROM dem_pixels p LEFT JOIN raster_grids g ON p.grid_id = g.grid_id
"""

RASTER_STATS_SQL = f"""
WITH m AS ({NODATA_MASK_SQL}),
a AS (SELECT grid_id, avg(elevation) AS mean, median(elevation) AS median, stddev_pop(elevation) AS std,
             min(elevation) AS min, max(elevation) AS max, quantile_cont(elevation, 0.25) AS p25,
             quantile_cont(elevation, 0.5) AS p50, quantile_cont(elevation, 0.75) AS p75,
             quantile_cont(elevation, 0.95) AS p95, count(*) AS valid
      FROM m WHERE elevation IS NOT NULL GROUP BY grid_id)
SELECT g.grid_id, a.mean, a.median, a.std, a.min, a.max, a.p25, a.p50, a.p75, a.p95,
       coalesce(a.valid, 0) AS valid, CAST(g.height AS BIGINT) * g.width - coalesce(a.valid, 0) AS missing,
       CAST(g.height AS BIGINT) * g.width AS total
FROM raster_grids g LEFT JOIN a ON g.grid_id = a.grid_id WHERE g.product = 'dem'
"""

_ASSET_LIST = "[" + ", ".join(f"'{k}'" for k in OPTICAL_ASSETS) + "]"

MEDIAN_COMPOSITE_SQL = f"""
WITH present AS (SELECT DISTINCT grid_id, scene_id FROM optical_pixels),
ok AS (SELECT scene_id, ts FROM scenes WHERE coalesce(cloud_cover < 20, false)
         AND list_bool_and(list_transform({_ASSET_LIST}, lambda k: list_contains(map_keys(assets), k)))),
used AS (SELECT p.grid_id, p.scene_id FROM present p JOIN ok ON p.scene_id = ok.scene_id
         QUALIFY row_number() OVER (PARTITION BY p.grid_id ORDER BY ok.ts DESC, p.scene_id) <= 10),
v AS (SELECT o.grid_id, o.px_row, o.px_col, {', '.join(_sql_band(b) for b in OPTICAL_BANDS)}
      FROM optical_pixels o JOIN used ON o.grid_id = used.grid_id AND o.scene_id = used.scene_id),
c AS (SELECT grid_id, px_row, px_col, {', '.join(f'median({b}) AS {b}' for b in OPTICAL_BANDS)},
             CAST(count(*) AS INTEGER) AS n_scenes FROM v GROUP BY grid_id, px_row, px_col)
SELECT grid_id, px_row, px_col, {', '.join(OPTICAL_BANDS)}, (b08 - b04) / (b08 + b04 + 1e-10) AS ndvi, n_scenes FROM c
"""

RADAR_COMPOSITE_SQL = f"""
WITH present AS (SELECT DISTINCT grid_id, scene_id FROM radar_pixels),
cand AS (SELECT p.grid_id, p.scene_id, s.collection, s.ts,
                bool_or(s.collection = 'sentinel-1-rtc') OVER (PARTITION BY p.grid_id) AS has_rtc
         FROM present p JOIN scenes s ON p.scene_id = s.scene_id
         WHERE s.collection IN ('sentinel-1-rtc', 'sentinel-1-grd')),
used AS (SELECT grid_id, scene_id FROM cand
         WHERE collection = CASE WHEN has_rtc THEN 'sentinel-1-rtc' ELSE 'sentinel-1-grd' END
         QUALIFY row_number() OVER (PARTITION BY grid_id ORDER BY ts DESC, scene_id) <= 5),
v AS (SELECT r.grid_id, r.px_row, r.px_col,
             CASE WHEN {_sql_missing('vv')} THEN NULL ELSE CAST(vv AS DOUBLE) END AS vv,
             CASE WHEN {_sql_missing('vh')} THEN NULL ELSE CAST(vh AS DOUBLE) END AS vh
      FROM radar_pixels r JOIN used ON r.grid_id = used.grid_id AND r.scene_id = used.scene_id)
SELECT grid_id, px_row, px_col, least(greatest(median(vv), -50.0), 10.0) AS vv,
       least(greatest(median(vh), -50.0), 10.0) AS vh
FROM v GROUP BY grid_id, px_row, px_col
"""

"""Training and scoring features: shots joined to the layers of their study area.

Both paths share one feature list and one layer stack. The stack holds every optical pixel
with its composite bands, radar warped bilinearly onto the optical grid, terrain from the
elevation tiles, land cover, and the pixel centre in degrees. A training shot takes the
stack row of the optical pixel that contains it, plus its own coordinates and the land
cover under it; scoring uses the stack row itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.functions import draws
from sylva.functions.columns import is_finite
from sylva.functions.geo import to_utm
from sylva.operators import aoi as A
from sylva.operators import raster as R
from sylva.session import cut_lineage
from sylva.sources.tables import OPTICAL_BANDS

# Feature order shared by training and scoring.
FEATURES = [*OPTICAL_BANDS, "ndvi", "vv", "vh", "elevation", "slope", "aspect", "latitude", "longitude", "wc_class"]
# Contiguous United States box used to choose the label-cleaning rule.
CONUS_BOX = (-125.0, 24.0, -66.0, 50.0)
IMPERVIOUS_MAX_PCT = 10
BUILT_UP_CLASS = 50
FILTER_IMPERVIOUS = "nlcd_2021_le10pct"
FILTER_BUILT_UP = "worldcover_class50"
MAX_ABS_FEATURE = 1e10
TEST_FRACTION = 0.2
SPLIT_SEED = 42


def cover_at_points(points: DataFrame, grids: DataFrame, cover_pixels: DataFrame, product: str,
                    keys: list[str]) -> DataFrame:
    """Class value under each point (``aoi_id``, ``longitude``, ``latitude``) in its area's
    ``product`` grid, NULL when off the grid or without a grid."""
    pts = points.select(*keys, "aoi_id", F.col("longitude").alias("lon"), F.col("latitude").alias("lat"))
    return R.cover_lookup(pts, grids, cover_pixels, product, "lon", "lat", keys)


def impervious_rule(shots: DataFrame, grids: DataFrame, cover_pixels: DataFrame) -> DataFrame:
    """``impervious_pct`` at each shot (values above 100 and off-grid count as 0) and ``keep``."""
    keys = ["aoi_id", "shot_id"]
    v = cover_at_points(shots, grids, cover_pixels, "impervious", keys)
    pct = F.when(F.col("class_value").isNull() | (F.col("class_value") > 100), 0).otherwise(F.col("class_value"))
    return v.select(*keys, pct.cast("int").alias("impervious_pct"),
                    (pct <= IMPERVIOUS_MAX_PCT).alias("keep"))


def builtup_rule(shots: DataFrame, grids: DataFrame, cover_pixels: DataFrame,
                 keys: tuple[str, ...] = ("aoi_id", "shot_id")) -> DataFrame:
    """``wc_class`` at each shot (0 off-grid) and ``keep`` unless built-up."""
    keys = list(keys)
    v = cover_at_points(shots, grids, cover_pixels, "landcover", keys)
    wc = F.coalesce(F.col("class_value"), F.lit(0))
    return v.select(*keys, wc.cast("int").alias("wc_class"), (wc != BUILT_UP_CLASS).alias("keep"))


def conus_flag(boxes: DataFrame) -> DataFrame:
    """Per area: whether its box strictly overlaps the contiguous United States."""
    return boxes.select("aoi_id", A.strictly_overlaps(CONUS_BOX).alias("conus"))


def label_clean(shots: DataFrame, boxes: DataFrame, grids: DataFrame, cover_pixels: DataFrame) -> DataFrame:
    """Per shot: the rule its area uses, its ``filter_name``, ``keep`` and ``wc_class``.

    Areas in the contiguous United States keep shots on pixels at most 10 % impervious;
    others drop built-up land cover. Each area uses exactly one rule.
    """
    flag = conus_flag(boxes)
    imp = impervious_rule(shots, grids, cover_pixels).withColumnRenamed("keep", "keep_imp")
    wc = builtup_rule(shots, grids, cover_pixels).withColumnRenamed("keep", "keep_wc")
    df = imp.join(wc, ["aoi_id", "shot_id"]).join(flag, "aoi_id")
    return df.select("aoi_id", "shot_id", "wc_class", "impervious_pct",
                     F.when(F.col("conus"), F.lit(FILTER_IMPERVIOUS)).otherwise(F.lit(FILTER_BUILT_UP)).alias("filter_name"),
                     F.when(F.col("conus"), F.col("keep_imp")).otherwise(F.col("keep_wc")).alias("keep"))


def clean_funnel(cleaned: DataFrame) -> DataFrame:
    """Shots kept and removed by each area's rule."""
    agg = cleaned.groupBy("aoi_id").agg(F.count(F.lit(1)).alias("n_total"), F.count_if("keep").alias("n_clean"),
                                        F.first("filter_name").alias("filter_name"))
    removed = F.col("n_total") - F.col("n_clean")
    pct = F.when(F.col("n_total") == 0, 0.0).otherwise(F.round(100.0 * removed / F.col("n_total"), 2))
    return agg.select("aoi_id", "n_total", "n_clean", removed.alias("n_removed"), pct.alias("pct_removed"), "filter_name")


def optical_pixel_of(shots: DataFrame, grids: DataFrame) -> DataFrame:
    """The optical pixel of its area's grid holding each shot, projected to the grid's UTM
    zone: adds ``grid_id``, ``px_row``, ``px_col`` and ``on_grid``."""
    g = R.prefixed(R.grids_of(grids, "optical"), "g_")
    df = shots.join(g, F.col("aoi_id") == F.col("g_aoi_id"), "left")
    df = to_utm(df, "longitude", "latitude", "g_epsg", "_x", "_y")
    row, col, inside = R.locate(F.col("_x"), F.col("_y"), "g_")
    out = df.select(*shots.columns, F.col("g_grid_id").alias("grid_id"), row.alias("px_row"), col.alias("px_col"),
                    F.coalesce(inside, F.lit(False)).alias("on_grid"))
    return out


def point_sample(shots: DataFrame, grids: DataFrame, composite: DataFrame) -> DataFrame:
    """Composite bands and NDVI at each shot's optical pixel; NULL off the grid."""
    located = optical_pixel_of(shots, grids)
    comp = composite.select(*R.PIXEL_KEY, *OPTICAL_BANDS, "ndvi")
    j = located.join(comp, R.PIXEL_KEY, "left")
    return j.select(*shots.columns, "px_row", "px_col",
                    *[F.when(F.col("on_grid"), F.col(b)).alias(b) for b in [*OPTICAL_BANDS, "ndvi"]])


def season_matched(shots: DataFrame, grids: DataFrame, optical_pixels: DataFrame, usable: DataFrame) -> DataFrame:
    """Each shot (``aoi_id, shot_id, ts, latitude, longitude, rh98``) with the bands of the scene nearest to its time.

    ``usable`` lists the scenes to choose from (``scene_id``, ``ts``). A scene counts for a shot only if all bands of
    its pixel are there. Of scenes equally near, the earlier one is taken, then the one with the smaller id.
    """
    placed = cut_lineage(optical_pixel_of(shots, grids).where("on_grid").drop("on_grid", "latitude", "longitude"), "placed_shots")
    clear = optical_pixels.select("scene_id", *R.PIXEL_KEY, *(R.optical_value(b).alias(b) for b in OPTICAL_BANDS)).dropna(subset=OPTICAL_BANDS)
    seen = clear.join(placed, R.PIXEL_KEY).join(usable.select("scene_id", F.col("ts").alias("scene_ts")), "scene_id")
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    apart = F.abs(micros("scene_ts") - micros("ts"))
    nearest = seen.groupBy("aoi_id", "shot_id").agg(
        F.first("rh98").alias("rh98"), F.min(F.struct(apart.alias("apart"), "scene_ts", "scene_id", *OPTICAL_BANDS)).alias("s"))
    return nearest.select("aoi_id", "shot_id", "rh98", "s.scene_id", (F.col("s.apart") / 86_400e6).alias("days_apart"),
                          *(f"s.{b}" for b in OPTICAL_BANDS), R.ndvi_of(F.col("s.b08"), F.col("s.b04")).alias("ndvi"))


def missing_profile(sampled: DataFrame) -> DataFrame:
    """Missing optical values at shots per area and band, as a count and a percentage."""
    bands = [*OPTICAL_BANDS, "ndvi"]
    long = sampled.select("aoi_id", *bands).unpivot(["aoi_id"], bands, "band", "value")
    agg = long.groupBy("aoi_id", "band").agg(F.count_if(F.col("value").isNull()).alias("n_missing"),
                                             F.count(F.lit(1)).alias("shots"))
    return agg.select("aoi_id", "band", "n_missing", (100.0 * F.col("n_missing") / F.col("shots")).alias("pct_missing"))


def layer_stack(grids: DataFrame, composite: DataFrame, radar_warped: DataFrame, terrain_at_pixels: DataFrame,
                cover_warped: DataFrame, centres: DataFrame | None = None) -> DataFrame:
    """Every optical pixel with all layers and its centre in degrees, in feature order."""
    centres = centres if centres is not None else R.with_lonlat(R.target_centres(grids))
    centres = centres.select(*R.PIXEL_KEY, "aoi_id", "lon", "lat")
    df = (centres.join(composite.select(*R.PIXEL_KEY, *OPTICAL_BANDS, "ndvi"), R.PIXEL_KEY, "left")
          .join(radar_warped, R.PIXEL_KEY, "left")
          .join(terrain_at_pixels.select(*R.PIXEL_KEY, "elevation", "slope", "aspect", "terrain_filled"),
                R.PIXEL_KEY, "left")
          .join(cover_warped.select(*R.PIXEL_KEY, "wc_class"), R.PIXEL_KEY, "left"))
    return df.select(*R.PIXEL_KEY, "aoi_id", *OPTICAL_BANDS, "ndvi", "vv", "vh", "elevation", "slope", "aspect",
                     F.col("lat").alias("latitude"), F.col("lon").alias("longitude"),
                     F.coalesce("wc_class", F.lit(0)).cast("double").alias("wc_class"), "terrain_filled")


def features_valid(features: list[str] = FEATURES) -> Column:
    """Every feature present, finite and below 1e10 in absolute value."""
    ok = F.lit(True)
    for c in features:
        ok = ok & is_finite(c) & (F.abs(F.col(c)) < MAX_ABS_FEATURE)
    return F.coalesce(ok, F.lit(False))


def feature_table(shots: DataFrame, boxes: DataFrame, grids: DataFrame, stack: DataFrame,
                  cover_pixels: DataFrame) -> DataFrame:
    """Training rows per area: shot label and the 19 features, after dropping rows with an
    invalid feature and applying the area's label-cleaning rule.

    ``shots`` carries ``aoi_id, shot_id, latitude, longitude, rh98``.
    """
    located = optical_pixel_of(shots, grids)
    layer_cols = [c for c in FEATURES if c not in ("latitude", "longitude", "wc_class")]
    s = stack.select(*R.PIXEL_KEY, *layer_cols)
    df = located.join(s, R.PIXEL_KEY, "left")
    cleaned = label_clean(shots, boxes, grids, cover_pixels)
    df = df.join(cleaned.select("aoi_id", "shot_id", F.col("wc_class").cast("double").alias("wc_class"),
                                "keep", "filter_name"), ["aoi_id", "shot_id"])
    df = df.where(F.col("on_grid") & features_valid())
    return df.where("keep").select("aoi_id", "shot_id", "rh98", *FEATURES, "filter_name")


def training_shots(shots: DataFrame, grids: DataFrame, stack: DataFrame, cover_pixels: DataFrame,
                   keys: tuple[str, ...] = ("aoi_id", "shot_id")) -> DataFrame:
    """Every shot with the 19 features of its place, so that each one can be fitted and scored.

    ``keys`` tell the rows of ``shots`` apart. ``stack`` needs the pixels under the shots only.

    A layer value that is missing or invalid at a shot (off the grid, under cloud) is filled with the
    area's mean over its other shots, or 0 if none has one.
    """
    layers = [c for c in FEATURES if c not in ("latitude", "longitude", "wc_class")]
    placed = optical_pixel_of(shots, grids).join(stack.select(*R.PIXEL_KEY, *layers), R.PIXEL_KEY, "left")
    cover = builtup_rule(shots, grids, cover_pixels, keys).select(*keys, F.col("wc_class").cast("double"))
    valid = {c: F.when(features_valid([c]), F.col(c).cast("double")) for c in layers}
    means = placed.groupBy("aoi_id").agg(*(F.avg(v).alias("mean_" + c) for c, v in valid.items()))
    filled = placed.join(cover, list(keys)).join(means, "aoi_id")
    features = [F.coalesce(valid[c], "mean_" + c, F.lit(0.0)).alias(c) if c in valid else F.col(c) for c in FEATURES]
    return filled.select(*keys, "rh98", *features)


def with_split(df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED) -> DataFrame:
    """``is_test`` from a draw fixed by (shot_id, seed)."""
    return df.withColumn("is_test", draws.uniform("shot_id", F.lit(str(seed))) < test_fraction)

"""Study-area jobs: label cleaning, features, training, scoring, uncertainty and validation.

A :class:`Workspace` builds the shared inputs of one tables folder once (area shots, layer
stack, feature table) and checkpoints the expensive ones to the shared checkpoint folder,
so several consumers reuse them and a lost executor replays from the checkpoint.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylva.functions.columns import nan_to_null
from sylva.functions.stats import percentiles
from sylva.operators import aoi as A
from sylva.operators import features as FE
from sylva.operators import metrics as M
from sylva.operators import model as MO
from sylva.operators import raster as R
from sylva.operators import shots as S
from sylva.plans import raster as RP
from sylva.session import cut_lineage, output_folder, run_folder
from sylva.sources import store as ST
from sylva.sources.tables import OPTICAL_BANDS, Tables


class Workspace:
    """Shared, lazily built inputs of the study-area jobs for one tables folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.t = Tables(spark, root)

    @cached_property
    def grids(self) -> DataFrame:
        return self.t.raster_grids

    @cached_property
    def boxes(self) -> DataFrame:
        """Boxes of the areas that have raster grids."""
        return A.raster_boxes(self.t.aoi_requests, self.grids)

    @cached_property
    def shots(self) -> DataFrame:
        """Distinct good shots inside each raster area's box."""
        good = S.good_rows(self.t.lidar_shots, ["shot_id", "latitude", "longitude", "rh98"])
        return cut_lineage(A.shots_in_boxes(good, self.boxes).select("aoi_id", "shot_id", "latitude", "longitude", "rh98"), "area_shots")

    @cached_property
    def composite(self) -> DataFrame:
        return cut_lineage(RP.optical_composite(self.spark, self.root))

    @cached_property
    def centres(self) -> DataFrame:
        """Every optical pixel centre in map coordinates and degrees, computed once."""
        return R.written_centres(self.grids)

    @cached_property
    def stack(self) -> DataFrame:
        """Every optical pixel with its layers."""
        return self._layers(self.centres, self.composite, RP.radar_layer(self.spark, self.root))

    def layers_under(self, points: DataFrame) -> DataFrame:
        """The stack's rows for the pixels that hold a point (``aoi_id, longitude, latitude``).

        Composites and warps are computed for those pixels alone, unless the whole stack is there already.
        """
        if "stack" in vars(self):
            return self.stack
        wanted = FE.optical_pixel_of(points.select("aoi_id", "longitude", "latitude"), self.grids).where("on_grid")
        wanted = cut_lineage(wanted.select(*R.PIXEL_KEY).distinct(), "wanted_pixels")
        centres = R.with_lonlat(R.centres_of(wanted, self.grids))
        around = R.pixels_around(centres.drop("lon", "lat"), R.grids_of(self.grids, "radar"))
        return self._layers(centres, RP.optical_composite(self.spark, self.root, wanted),
                            RP.radar_layer(self.spark, self.root, around))

    def _layers(self, centres: DataFrame, composite: DataFrame, radar: DataFrame) -> DataFrame:
        warped = R.warp_bilinear(centres.drop("lon", "lat"), radar, R.grids_of(self.grids, "radar"), ["vv", "vh"])
        terrain = R.terrain_fill(self.grids, RP.dem_terrain(self.spark, self.root), centres)
        cover = R.warp_nearest(self.grids, self.t.cover_pixels, centres)
        layers = FE.layer_stack(self.grids, composite, warped, terrain, cover, centres)
        # Laid out by area and tile: scoring an area reads no other area's files.
        tile = [F.floor(F.col(c) / R.TILE) for c in ("px_row", "px_col")]
        return cut_lineage(layers.repartition("aoi_id", *tile), "layers", by="aoi_id")

    @cached_property
    def cleaned(self) -> DataFrame:
        return FE.label_clean(self.shots, self.boxes, self.grids, self.t.cover_pixels)

    @cached_property
    def features(self) -> DataFrame:
        return cut_lineage(FE.feature_table(self.shots, self.boxes, self.grids, self.layers_under(self.shots), self.t.cover_pixels))

    @cached_property
    def training(self) -> DataFrame:
        """Every good shot of each area with its features."""
        return cut_lineage(FE.training_shots(self.shots, self.grids, self.layers_under(self.shots), self.t.cover_pixels))

    @cached_property
    def forests(self) -> dict[int, PipelineModel]:
        """The mapping forest of each area, fitted once on all of its shots."""
        return MO.fit_per_area(self.training, MO.forest)

    @cached_property
    def split(self) -> DataFrame:
        """Training and test shots of the areas with enough shots to test a model."""
        return FE.with_split(MO.large_areas(self.training))

    @cached_property
    def holdout_forests(self) -> dict[int, PipelineModel]:
        """Each area's forest fitted on its 80 % training split, fitted once."""
        return MO.fit_per_area(self.split.where(~F.col("is_test")), MO.forest)


# ---------------------------------------------------------------- label cleaning and features

def impervious_filter(spark: SparkSession, root: str) -> DataFrame:
    """Shots of raster areas kept by the impervious rule (at most 10 %)."""
    w = Workspace(spark, root)
    return FE.impervious_rule(w.shots, w.grids, w.t.cover_pixels).where("keep").select(
        "aoi_id", "shot_id", "impervious_pct")


def builtup_filter(spark: SparkSession, root: str) -> DataFrame:
    """Shots of raster areas tagged with land cover, built-up land dropped."""
    w = Workspace(spark, root)
    return FE.builtup_rule(w.shots, w.grids, w.t.cover_pixels).where("keep").select("aoi_id", "shot_id", "wc_class")


def label_clean(spark: SparkSession, root: str) -> DataFrame:
    """Shots kept by each area's label-cleaning rule, tagged with the rule."""
    return Workspace(spark, root).cleaned.where("keep").select("aoi_id", "shot_id", "filter_name")


def clean_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Shots kept and removed by each area's label-cleaning rule."""
    return FE.clean_funnel(Workspace(spark, root).cleaned)


def point_sample(spark: SparkSession, root: str) -> DataFrame:
    """Optical composite bands and NDVI at each raster-area shot."""
    w = Workspace(spark, root)
    s = FE.point_sample(w.shots.select("aoi_id", "shot_id", "latitude", "longitude"), w.grids, w.composite)
    return s.select("aoi_id", "shot_id", "px_row", "px_col", "b04", "b08", "ndvi")


def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of missing optical values at shots per area and band."""
    w = Workspace(spark, root)
    return FE.missing_profile(FE.point_sample(w.shots.select("aoi_id", "shot_id", "latitude", "longitude"),
                                              w.grids, w.composite))


def layer_stack(spark: SparkSession, root: str) -> DataFrame:
    """Every optical pixel with its layers, in feature order, ready for scoring."""
    return Workspace(spark, root).stack


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Training rows per area: label and features, cleaned and filtered."""
    return Workspace(spark, root).features


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible 80/20 split of each raster area's shots."""
    return FE.with_split(Workspace(spark, root).shots).select("aoi_id", "shot_id", "is_test")


# ---------------------------------------------------------------- training and scoring

def _holdout(w: Workspace, estimator_fn, model_dir: str | None = None) -> DataFrame:
    split = w.split
    test = split.where("is_test")
    models = (w.holdout_forests if estimator_fn is MO.forest
              else MO.fit_per_area(split.where(~F.col("is_test")), estimator_fn))
    if model_dir:
        for a, m in models.items():
            m.write().overwrite().save(f"{model_dir}/aoi_id={a}")
    scored = MO.score_per_area(models, test)
    ids = list(models)
    counts = split.where(F.col("aoi_id").isin(ids)).groupBy("aoi_id").agg(
        F.count_if(~F.col("is_test")).alias("n_train"), F.count_if("is_test").alias("n_test"))
    m = MO.holdout_metrics(scored, ["aoi_id"])
    return counts.join(m.drop("n", "bias"), "aoi_id", "left").select("aoi_id", "n_train", "n_test", "r2", "rmse", "mae")


def train_forest(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Random forest per area on 80 % of its shots; holdout accuracy on the rest. The
    fitted models are saved per area."""
    w = Workspace(spark, root)
    return _holdout(w, MO.forest, model_dir or output_folder(spark, "models/forest"))


def train_boosted(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted trees per area on 80 % of its shots; holdout accuracy on the rest."""
    return _holdout(Workspace(spark, root), MO.boosted)


def height_map(w: Workspace, models: dict[int, PipelineModel]) -> DataFrame:
    """Clipped height per optical pixel of each modelled area; invalid pixels are NULL."""
    scored = MO.score_per_area(models, w.stack)
    return scored.select(*R.PIXEL_KEY, "aoi_id", MO.clip_height(F.col("predicted")).alias("height"))


def whole_height_map(w: Workspace) -> DataFrame:
    """Height per optical pixel of every area; NULL all over an area without a shot to learn from."""
    stack = w.stack  # built first, so that the training rows can take their layers from it
    unmapped = stack.where(~F.col("aoi_id").isin(list(w.forests))).select(
        *R.PIXEL_KEY, "aoi_id", F.lit(None).cast("double").alias("height"))
    return height_map(w, w.forests).unionByName(unmapped)


def predict_map(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Height map of every optical pixel from a forest fitted on all of the area's shots,
    stored as tiled Parquet with its grid."""
    w = Workspace(spark, root)
    hmap = whole_height_map(w)
    folder = folder or run_folder(spark, "height_map")
    R.write_raster(hmap, R.grids_of(w.grids, "optical"), folder)
    pixels, _ = R.read_raster(spark, folder)
    return pixels.select(*R.PIXEL_KEY, "height")


def height_map_tiles_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per study area and 256-pixel tile of its height map: pixels, valid pixels, and mean
    and maximum height, the numbers behind a tiled map preview."""
    w = Workspace(spark, root)
    tiles = R.tile_summary(whole_height_map(w), "height", ["aoi_id"])
    return tiles.select("aoi_id", "grid_id", "tile_row", "tile_col", F.col("pixels").cast("bigint"),
                        F.col("valid_pixels").cast("bigint"), F.col("mean_height"), F.col("max_height"))


def model_roundtrip(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Save each area's forest, reload it, and score its shots with both copies."""
    w = Workspace(spark, root)
    model_dir = model_dir or run_folder(spark, "model_roundtrip")
    forests = w.forests  # fitted before the areas' jobs start, or each of them would fit all forests

    def both(area: int, rows: DataFrame) -> DataFrame:
        path = f"{model_dir}/aoi_id={area}"
        forests[area].write().overwrite().save(path)
        before = MO.predict(forests[area], rows, "predicted_before")
        return MO.predict(PipelineModel.load(path), before, "predicted_after").select("shot_id", "predicted_before", "predicted_after")

    enough = MO.area_counts(w.training, MO.MIN_TRAINING_SHOTS)
    return MO.per_area(sorted(enough), w.training, both,
                       "aoi_id bigint, shot_id bigint, predicted_before double, predicted_after double")


def prediction_intervals(spark: SparkSession, root: str, p: float = 95.0) -> DataFrame:
    """Mean and central ``p`` % interval of the forest's tree predictions per training shot."""
    w = Workspace(spark, root)
    return MO.per_area(
        sorted(w.forests), w.training,
        lambda a, rows: MO.member_array(w.forests[a], rows).select("shot_id", *MO.interval_columns("members", p)),
        "aoi_id bigint, shot_id bigint, mean double, lower double, upper double")


def uncertainty_map(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Mean, spread and 5th/95th percentile of tree predictions per optical pixel, stored as
    a four-band tiled map; pixels with an invalid feature are NULL."""
    w = Workspace(spark, root)
    stack = w.stack  # built first, so that the training rows can take their layers from it
    bands = ["mean", "std", "p05", "p95"]

    def members(area: int, pixels: DataFrame) -> DataFrame:
        filled = pixels.withColumn("_valid", FE.features_valid())
        for c in FE.FEATURES:
            filled = filled.withColumn(c, F.when(F.col("_valid"), F.col(c).cast("double")).otherwise(F.lit(0.0)))
        arr = F.col("members")
        values = [MO.array_mean(arr), MO.array_std_pop(arr), MO.sorted_percentile(arr, 5.0), MO.sorted_percentile(arr, 95.0)]
        return MO.member_array(w.forests[area], filled).select(
            *R.PIXEL_KEY, *[F.when(F.col("_valid"), v).alias(b) for b, v in zip(bands, values)])

    out = MO.per_area(sorted(w.forests), stack, members, "grid_id string, px_row int, px_col int, aoi_id bigint, "
                      + ", ".join(f"{b} double" for b in bands)).drop("aoi_id")
    out = out.unionByName(stack.where(~F.col("aoi_id").isin(list(w.forests))).select(
        *R.PIXEL_KEY, *[F.lit(None).cast("double").alias(b) for b in bands]))
    folder = folder or run_folder(spark, "uncertainty_map")
    R.write_raster(out, R.grids_of(w.grids, "optical"), folder)
    pixels, _ = R.read_raster(spark, folder)
    return pixels.select(*R.PIXEL_KEY, "mean", "std", "p05", "p95")


# ---------------------------------------------------------------- validation

def _fold_scores(rows: DataFrame, fold_col: str, params: dict | None, keep: tuple[str, ...] = ()) -> DataFrame | None:
    """Fit on all folds but one and score the held-out fold, for every area and fold.

    The columns ``keep`` stay beside each prediction.

    The sizes of areas and folds come from one small aggregate. Areas too large for a task are fitted fold by fold.
    """
    spark, estimator = rows.sparkSession, MO.forest(params)
    sizes = {(r[0], r[1]): r[2] for r in rows.groupBy("aoi_id", fold_col).agg(F.count(F.lit(1))).collect()}
    areas = {}
    for (a, _), n in sorted(sizes.items()):
        total, folds = areas.get(a, (0, 0))
        areas[a] = total + n, folds + 1
    areas = {a: size for a, size in areas.items() if size[1] > 1}
    if not areas:
        return None
    small = {a: size for a, size in areas.items() if MO.fits_here(estimator, size[0])}
    columns = ["aoi_id", F.col(fold_col).alias("fold"), "rh98", "predicted", *keep]
    folder = run_folder(spark, "stages/folds")

    def held_out(pair) -> None:
        a, k = pair
        area = rows.where(F.col("aoi_id") == a)
        model = MO.fit(area.where(F.col(fold_col) != k), MO.forest(params), n_rows=areas[a][0] - sizes[pair])
        MO.predict(model, area.where(F.col(fold_col) == k)).select(*columns).write.parquet(f"{folder}/part={a}-{k}")

    if small:
        wanted = [c for c in rows.columns if c in {*MO.SHOT_KEYS, fold_col, "rh98", *keep, *FE.FEATURES}]
        MO.cross_predict(rows.select(wanted), fold_col, estimator, small).select(*columns).write.parquet(f"{folder}/part=small")
    MO.run_concurrently(spark, held_out, sorted(p for p in sizes if p[0] in areas and p[0] not in small))
    return spark.read.parquet(folder).drop("part")


def kfold_cv(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five-fold cross-validation of the forest per area; each shot is tested once."""
    return _kfold(Workspace(spark, root), k, seed)


def _kfold(w: Workspace, k: int = 5, seed: int = 42) -> DataFrame:
    spark = w.spark
    rows = M.with_folds(MO.large_areas(w.training), k, seed)
    scored = _fold_scores(rows, "fold", None)
    if scored is None:
        return spark.createDataFrame([], "aoi_id bigint, fold int, n_test bigint, r2 double, rmse double, mae double")
    m = MO.holdout_metrics(scored, ["aoi_id", "fold"])
    return m.select("aoi_id", "fold", F.col("n").alias("n_test"), "r2", "rmse", "mae")


def spatial_cv(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Cross-validation by longitude strips (50 trees, depth 15) per area."""
    w = Workspace(spark, root)
    rows = M.longitude_strips(w.training, k, ["aoi_id"])
    scored = _fold_scores(rows, "fold", MO.FOLD_FOREST_PARAMS)
    if scored is None:
        return spark.createDataFrame([], "aoi_id bigint, fold int, n_train bigint, n_test bigint, r2 double, rmse double")
    m = MO.holdout_metrics(scored, ["aoi_id", "fold"])
    totals = rows.groupBy("aoi_id").agg(F.count(F.lit(1)).alias("_total"))
    return m.join(totals, "aoi_id").select("aoi_id", "fold", (F.col("_total") - F.col("n")).alias("n_train"),
                                           F.col("n").alias("n_test"), "r2", "rmse")


def accuracy_by_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Errors of each area's forest on shots it has not seen, by land cover, slope and month.

    Every shot is in one class per condition: the land cover under it (0 if none), the slope in whole tens of
    degrees (-1 without elevation data) and the month it was taken in (0 if unknown).
    """
    w = Workspace(spark, root)
    layers = w.layers_under(w.shots)
    training = MO.large_areas(FE.training_shots(w.shots, w.grids, layers, w.t.cover_pixels))
    slopes = layers.where("not terrain_filled").select(*R.PIXEL_KEY, F.nanvl("slope", F.lit(None)).alias("_slope"))
    placed = FE.optical_pixel_of(w.shots, w.grids).join(slopes, R.PIXEL_KEY, "left").select(
        "aoi_id", "shot_id", F.coalesce((F.floor(F.col("_slope") / 10) * 10).cast("int"), F.lit(-1)).alias("slope_class"))
    months = w.t.lidar_shots.join(w.shots.select("shot_id"), "shot_id", "left_semi").groupBy("shot_id").agg(F.max(F.month("ts")).alias("month"))
    rows = training.join(placed, ["aoi_id", "shot_id"]).join(months, "shot_id").withColumn("cover_class", F.col("wc_class").cast("int"))
    return condition_errors(cut_lineage(M.with_folds(rows), "conditions"),
                            {"land_cover": "cover_class", "slope": "slope_class", "month": "month"})


def condition_errors(rows: DataFrame, conditions: dict[str, str], params: dict | None = None) -> DataFrame:
    """Errors of out-of-fold predictions per area, condition and class; ``conditions`` names the column of each."""
    scored = _fold_scores(rows, "fold", params, tuple(conditions.values()))
    if scored is None:
        return rows.sparkSession.createDataFrame([], "aoi_id long, condition string, class int, n long, rmse double, mae double, bias double")
    classes = F.array(*(F.struct(F.lit(name).alias("condition"), F.coalesce(F.col(c), F.lit(0)).alias("class")) for name, c in conditions.items()))
    e = F.col("predicted") - F.col("rh98")
    return scored.select("aoi_id", e.alias("e"), F.inline(classes)).groupBy("aoi_id", "condition", "class").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"), F.avg(F.abs("e")).alias("mae"), F.avg("e").alias("bias"))


def importance_rank(spark: SparkSession, root: str) -> DataFrame:
    """Feature importances of each area's forest, ranked, with a running total."""
    return _ranked_importances(spark, Workspace(spark, root).forests)


def _ranked_importances(spark: SparkSession, models: dict[int, PipelineModel]) -> DataFrame:
    rows = [r for a, m in models.items() for r in MO.importance_rows(m, a)]
    df = spark.createDataFrame(rows, "aoi_id bigint, feature string, importance double")
    order = Window.partitionBy("aoi_id").orderBy(F.desc("importance"), "feature")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select("aoi_id", "feature", "importance", F.row_number().over(order).cast("int").alias("rank"),
                     F.sum("importance").over(running).alias("cumulative"))


def map_vs_shots(spark: SparkSession, root: str) -> DataFrame:
    """Each area's predicted map checked against the good shots falling on it."""
    w = Workspace(spark, root)
    hmap = whole_height_map(w)
    located = FE.optical_pixel_of(w.shots, w.grids).where("on_grid")
    j = located.join(hmap.select(*R.PIXEL_KEY, "height"), R.PIXEL_KEY).where(F.col("height").isNotNull())
    m = MO.holdout_metrics(j, ["aoi_id"], "rh98", "height")
    return m.select("aoi_id", "n", "r2", "rmse")


def map_vs_map(spark: SparkSession, root: str) -> DataFrame:
    """Predicted height map beside another producer's map of the same grid, pixel by pixel, with the difference."""
    w = Workspace(spark, root)
    other = w.t.second_map_pixels.select(*R.PIXEL_KEY, nan_to_null("height").alias("reference_height"))
    return whole_height_map(w).join(other, R.PIXEL_KEY).select(
        *R.PIXEL_KEY, "aoi_id", "height", "reference_height", (F.col("height") - F.col("reference_height")).alias("difference"))


def map_height_classes(spark: SparkSession, root: str, width: int = 5) -> DataFrame:
    """Mapped pixels, hectares and share of the map per height class of each study area."""
    w = Workspace(spark, root)
    area = R.grids_of(w.grids, "optical").select("grid_id", F.abs(F.col("a") * F.col("e") / 10_000).alias("pixel_ha"))
    lower = (F.floor(F.col("height") / width) * width).cast("int")
    classes = whole_height_map(w).where("height is not null").groupBy("aoi_id", "grid_id", lower.alias("lower")).agg(F.count("*").alias("n"))
    classes = classes.join(area, "grid_id").groupBy("aoi_id", "lower").agg(
        F.sum("n").alias("pixels"), F.sum(F.col("n") * F.col("pixel_ha")).alias("area_ha"))
    share = F.col("pixels") / F.sum("pixels").over(Window.partitionBy("aoi_id"))
    return classes.select("aoi_id", "lower", (F.col("lower") + width).alias("upper"), "pixels", "area_ha", share.alias("share"))


def map_height_report(spark: SparkSession, root: str, n_bins: int = 50) -> DataFrame:
    """Statistics, coverage and height distribution of each study area's height map."""
    w = Workspace(spark, root)
    return R.height_report(cut_lineage(whole_height_map(w), "height_map"), R.grids_of(w.grids, "optical"), n_bins)


def warp_to_lonlat(spark: SparkSession, root: str) -> DataFrame:
    """Each predicted map warped bilinearly onto a derived geographic grid, with its extent.

    The geographic grid spans the lon/lat range of the map's outer edge and keeps the
    diagonal pixel count with square pixels.
    """
    w = Workspace(spark, root)
    hmap = whole_height_map(w)
    optical = R.grids_of(w.grids, "optical")
    ext = R.with_lonlat(R.edge_corners(optical)).groupBy("grid_id", "aoi_id").agg(F.min("lon").alias("w"), F.max("lon").alias("e_"),
                                                  F.min("lat").alias("s"), F.max("lat").alias("n"))
    ext = ext.join(optical.select("grid_id", "height", "width"), "grid_id")
    diag = F.sqrt(F.col("height") * F.col("height") + F.col("width") * F.col("width"))
    span = F.sqrt(F.pow(F.col("e_") - F.col("w"), 2) + F.pow(F.col("n") - F.col("s"), 2))
    res = span / diag
    geo = ext.select(F.concat(F.col("grid_id"), F.lit("_lonlat")).alias("grid_id"), "aoi_id",
                     F.lit("display").alias("product"), F.lit(4326).alias("epsg"), res.alias("a"),
                     F.lit(0.0).alias("b"), F.col("w").alias("c"), F.lit(0.0).alias("d"), (-res).alias("e"),
                     F.col("n").alias("f"),
                     F.greatest(F.ceil((F.col("n") - F.col("s")) / res), F.lit(1)).cast("int").alias("height"),
                     F.greatest(F.ceil((F.col("e_") - F.col("w")) / res), F.lit(1)).cast("int").alias("width"),
                     F.lit(None).cast("double").alias("nodata"), "w", "e_", "s", "n")
    geo_grid = geo.drop("w", "e_", "s", "n")
    warped = R.warp_bilinear(R.written_centres(geo_grid, "display").drop("lon", "lat"), hmap.select(*R.PIXEL_KEY, "height"),
                             optical, ["height"])
    extent = geo.select("grid_id", F.col("w").alias("west"), F.col("e_").alias("east"),
                        F.col("s").alias("south"), F.col("n").alias("north"))
    return warped.join(extent, "grid_id")


# ---------------------------------------------------------------- whole job and reports

def height_map_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The whole mapping job for every study area with rasters.

    Requests are validated (rejected ones quarantined with reasons), areas without shots end
    as ``no_data``, areas with fewer than 50 cleaned shots as ``failed``; the others are
    trained with their requested algorithm on 80 % of their shots, scored on the other 20 %,
    and the same model maps every optical pixel.
    Maps, models, rejected requests and one metadata record per area are written to a new folder,
    which is then published under ``out_dir`` in place of the one before. So a rerun replaces all
    outputs, those of areas that can no longer be mapped too.
    """
    w = Workspace(spark, root)
    out_dir = out_dir or output_folder(spark, f"height_map_job/{ST.path_key(root)}")
    run = f"{out_dir}/run_{uuid.uuid4().hex}"
    checked = A.validate_requests(w.t.aoi_requests)
    checked.where(~F.col("accepted")).write.parquet(f"{run}/quarantine")
    stack = w.stack  # built first, so that the training rows can take their layers from it
    areas = w.grids.select("aoi_id").distinct().join(checked, "aoi_id", "left")
    n_shots = w.shots.groupBy("aoi_id").agg(F.count(F.lit(1)).alias("n_shots"))
    n_clean = w.features.groupBy("aoi_id").agg(F.count(F.lit(1)).alias("n_clean"))
    info = {r.aoi_id: r for r in areas.join(n_shots, "aoi_id", "left").join(n_clean, "aoi_id", "left")
            .select("aoi_id", F.coalesce("accepted", F.lit(False)).alias("accepted"), "algorithm",
                    F.coalesce("n_shots", F.lit(0)).cast("bigint").alias("n_shots"),
                    F.coalesce("n_clean", F.lit(0)).cast("bigint").alias("n_clean")).collect()}
    status = {a: "rejected" if not r.accepted else "no_data" if r.n_shots == 0
              else "failed" if r.n_clean < MO.MIN_TRAINING_SHOTS else "ok" for a, r in info.items()}
    scores = {}

    def map_area(a: int, pixels: DataFrame) -> DataFrame:
        area = FE.with_split(w.features.where(F.col("aoi_id") == a))
        model = MO.fit(area.where(~F.col("is_test")), MO.estimator_for(info[a].algorithm), n_rows=int(info[a].n_clean * 0.8))
        scores[a] = MO.holdout_metrics(MO.predict(model, area.where("is_test")), ["aoi_id"]).first()
        model.write().overwrite().save(f"{run}/models/aoi_id={a}")
        return MO.predict(model, pixels).select(*R.PIXEL_KEY, MO.clip_height(F.col("predicted")).alias("height"))

    maps = MO.per_area([a for a, s in sorted(status.items()) if s == "ok"], stack, map_area,
                       "grid_id string, px_row int, px_col int, aoi_id bigint, height double", f"{run}/maps")
    rows = [(a, status[a], r.algorithm, r.n_shots, *((scores[a].r2, scores[a].rmse) if scores.get(a) else (None, None)))
            for a, r in info.items()]
    summary = spark.createDataFrame(rows, "aoi_id bigint, status string, algorithm string, n_shots bigint, r2 double, rmse double")
    stats = maps.groupBy("aoi_id").agg(F.count("height").alias("valid_pixels"), F.avg("height").alias("mean_height"),
                                       F.max("height").alias("max_height"))
    result = cut_lineage(summary.join(stats, "aoi_id", "left"), "height_map_job")
    result.select("aoi_id", F.to_json(F.struct("*")).alias("record")).write.partitionBy("aoi_id").text(f"{run}/metadata")
    ST.publish(spark, out_dir, run)
    return result


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    """One nested validation record per area: holdout metrics, class metrics, five-fold
    scores, top importances and feature correlations with the label."""
    w = Workspace(spark, root)
    split = w.split
    models = w.holdout_forests
    scored = MO.score_per_area(models, split.where("is_test"))
    preds = scored.select("aoi_id", "shot_id", F.col("rh98").alias("observed"), "predicted")
    holdout = MO.holdout_metrics(scored, ["aoi_id"])
    classes = (M.height_class_metrics(preds.withColumn("model_name", F.col("aoi_id").cast("string")))
               .withColumn("aoi_id", F.col("model_name").cast("bigint")).drop("model_name")
               .groupBy("aoi_id").agg(F.collect_list(F.struct("height_class", "n", "r2", "rmse", "mae", "bias"))
                                      .alias("class_metrics")))
    folds = _kfold(w).groupBy("aoi_id").agg(
        F.avg("r2").alias("r2_mean"), F.stddev_pop("r2").alias("r2_std"),
        F.avg("rmse").alias("rmse_mean"), F.stddev_pop("rmse").alias("rmse_std"),
        F.avg("mae").alias("mae_mean"), F.stddev_pop("mae").alias("mae_std"))
    imp = _ranked_importances(spark, models).where(F.col("rank") <= 10).groupBy("aoi_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "feature", "importance"))).alias("top_features"))
    corr = R.band_correlation(w.features.withColumnRenamed("aoi_id", "grid_id"), ["rh98", *FE.FEATURES])
    corr = (corr.where(F.col("band_a") == "rh98").where(F.col("band_b") != "rh98")
            .groupBy(F.col("grid_id").cast("bigint").alias("aoi_id"))
            .agg(F.collect_list(F.struct(F.col("band_b").alias("feature"), "corr")).alias("label_correlations")))
    rep = (holdout.join(classes, "aoi_id", "left").join(folds, "aoi_id", "left")
           .join(imp, "aoi_id", "left").join(corr, "aoi_id", "left"))
    return rep.select("aoi_id", F.struct(
        F.struct("n", "r2", "rmse", "mae", "bias").alias("holdout"), "class_metrics",
        F.struct("r2_mean", "r2_std", "rmse_mean", "rmse_std", "mae_mean", "mae_std").alias("cross_validation"),
        "top_features", "label_correlations").alias("report"))


def run_metadata(spark: SparkSession, root: str) -> DataFrame:
    """One nested metadata record per raster area: inputs, sources, model settings, scores,
    top features, map statistics and label filter, also as a JSON string."""
    from sylva.operators import catalog as C
    w = Workspace(spark, root)
    checked = A.validate_requests(w.t.aoi_requests)
    sources = C.source_fallback(w.t.aoi_requests, w.t.scenes)
    scenes = C.recent_scenes(w.t.aoi_requests, w.t.scenes).groupBy("aoi_id").agg(
        F.count_if(F.col("kind") == "optical").alias("optical_scenes"),
        F.count_if(F.col("kind") == "radar").alias("radar_scenes"))
    shots = w.shots.groupBy("aoi_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rh98").alias("mean_rh98"),
                                          F.max("rh98").alias("max_rh98"))
    funnel = FE.clean_funnel(w.cleaned)
    scores = _holdout(w, MO.forest)
    top = _ranked_importances(spark, w.forests).where(F.col("rank") <= 5).groupBy("aoi_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "feature", "importance"))).alias("top_features"))
    hmap = whole_height_map(w)
    medians = percentiles(hmap, ["aoi_id"], "height", {"median": 0.5})
    mstats = hmap.groupBy("aoi_id").agg(
        F.count("height").alias("valid_pixels"), F.count_if(F.col("height").isNull()).alias("missing_pixels"),
        F.avg("height").alias("mean"), F.stddev_pop("height").alias("std"),
        F.min("height").alias("min"), F.max("height").alias("max")).join(medians, "aoi_id", "left")
    params = F.struct(*[F.lit(v).alias(k) for k, v in MO.FOREST_PARAMS.items()])
    base = w.grids.select("aoi_id").distinct()
    df = (base.join(checked, "aoi_id", "left").join(sources, "aoi_id", "left").join(scenes, "aoi_id", "left")
          .join(shots, "aoi_id", "left").join(funnel, "aoi_id", "left").join(scores, "aoi_id", "left")
          .join(top, "aoi_id", "left").join(mstats, "aoi_id", "left"))
    rec = F.struct(
        F.struct(*A.BOX, "shot_start", "shot_end", "scene_start", "scene_end", "cloud_threshold",
                 "resolution").alias("inputs"),
        F.struct("radar_source", "dem_source", "optical_scenes", "radar_scenes").alias("sources"),
        F.struct(F.col("algorithm"), params.alias("parameters")).alias("model"),
        F.struct(F.round("r2", 4).alias("r2"), F.round("rmse", 2).alias("rmse"), F.round("mae", 2).alias("mae"),
                 "n_train", "n_test").alias("scores"),
        "top_features",
        F.struct("valid_pixels", "missing_pixels", "mean", "median", "std", "min", "max").alias("map_stats"),
        F.struct("filter_name", "n_total", "n_clean", "n_removed", "pct_removed").alias("label_filter"),
        F.struct("n", "mean_rh98", "max_rh98").alias("shots"))
    return df.select("aoi_id", rec.alias("metadata"), F.to_json(rec).alias("metadata_json"))

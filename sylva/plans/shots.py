"""Jobs over the lidar shot table and the study-area requests.

Each job takes a session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.operators import aoi as A
from sylva.operators import shots as S
from sylva.session import run_folder
from sylva.sources.tables import Tables


def quality_filter(spark: SparkSession, root: str) -> DataFrame:
    """Distinct shots passing the strict quality preset."""
    return S.quality_filter(Tables(spark, root).lidar_shots)


def quality_filter_direct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct shots passing the looser preset used when reading granules for one area."""
    return S.quality_filter_direct(Tables(spark, root).lidar_shots)


def valid_labels(spark: SparkSession, root: str) -> DataFrame:
    """Distinct shots with a positive height and both coordinates: usable labels."""
    return S.valid_labels(Tables(spark, root).lidar_shots)


def dedup_shots(spark: SparkSession, root: str) -> DataFrame:
    """One good shot per exact coordinate pair, with the count of others dropped there."""
    good = S.good_shots(Tables(spark, root).lidar_shots, ["shot_id", "latitude", "longitude", "rh98"])
    return S.dedup_positions(good)


def augment_shots(spark: SparkSession, root: str, multiplier: int = 3, seed: int = 42) -> DataFrame:
    """Good shots plus seeded, jittered synthetic copies."""
    good = S.good_shots(Tables(spark, root).lidar_shots, ["shot_id", "latitude", "longitude", "rh98", "beam"])
    return S.augment(good, multiplier=multiplier, seed=seed)


def beam_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Count and extent of good shots per beam."""
    good = S.good_shots(Tables(spark, root).lidar_shots, ["shot_id", "beam", "latitude", "longitude", "rh98"])
    return S.beam_tracks(good)


def region_assign(spark: SparkSession, root: str) -> DataFrame:
    """Good shots placed in every continental region whose box holds them."""
    good = S.good_shots(Tables(spark, root).lidar_shots, ["shot_id", "latitude", "longitude"])
    out = S.with_cells(S.assign_regions(good))
    return out.select("shot_id", "region", "lat_cell", "lon_cell")


def granule_flatten(spark: SparkSession, root: str, reject_dir: str | None = None) -> DataFrame:
    """Beam groups to one row per shot; malformed groups go to a reject table."""
    shots, rejects = S.flatten_granules(Tables(spark, root).beam_chunks)
    reject_dir = reject_dir or run_folder(spark, "granule_rejects")
    rejects.write.mode("overwrite").parquet(reject_dir)
    return shots


def _good_for_areas(spark: SparkSession, root: str, cols: list[str]):
    t = Tables(spark, root)
    return S.good_rows(t.lidar_shots, cols), t.aoi_requests


def aoi_shots(spark: SparkSession, root: str) -> DataFrame:
    """Every good shot attached to every valid study area holding it, in one join."""
    good, req = _good_for_areas(spark, root, ["shot_id", "latitude", "longitude", "rh98"])
    return A.shots_in_boxes(good, A.valid_boxes(req)).select(
        "aoi_id", "shot_id", "latitude", "longitude", "rh98")


def aoi_shots_dated(spark: SparkSession, root: str) -> DataFrame:
    """Good shots attached to valid study areas inside each request's shot date window."""
    good, req = _good_for_areas(spark, root, ["shot_id", "latitude", "longitude", "rh98", "ts"])
    boxes = A.windowed_boxes(req, "shot_start", "shot_end").select("aoi_id", *A.BOX, "win_start", "win_end")
    joined = A.shots_in_boxes(good.where(F.col("ts").isNotNull()), boxes, ["win_start", "win_end"])
    d = F.to_date("ts")
    return joined.where((d >= F.col("win_start")) & (d <= F.col("win_end"))).select(
        "aoi_id", "shot_id", "ts", "rh98")


def aoi_cells(spark: SparkSession, root: str) -> DataFrame:
    """Existing store cells around each valid study area (one-cell halo)."""
    t = Tables(spark, root)
    cells = A.existing_cells(t.lidar_shots.where(S.strict_quality()))
    return A.cells_near_boxes(A.valid_boxes(t.aoi_requests), cells)


def aoi_stats(spark: SparkSession, root: str) -> DataFrame:
    """Shots, nearby cells, size and shot density per valid study area."""
    t = Tables(spark, root)
    good = S.good_rows(t.lidar_shots, ["shot_id", "latitude", "longitude"])
    boxes = A.valid_boxes(t.aoi_requests)
    cells = A.existing_cells(t.lidar_shots.where(S.strict_quality()))
    return A.box_stats(boxes, A.shots_in_boxes(good, boxes), cells)


def shot_summary(spark: SparkSession, root: str) -> DataFrame:
    """Height and extent of each valid study area's shots, with nominal split sizes."""
    good, req = _good_for_areas(spark, root, ["shot_id", "latitude", "longitude", "rh98"])
    return A.shot_summary(A.shots_in_boxes(good, A.valid_boxes(req)))


def sample_sufficiency(spark: SparkSession, root: str) -> DataFrame:
    """Training readiness of each valid study area by its shot count."""
    good, req = _good_for_areas(spark, root, ["shot_id", "latitude", "longitude"])
    boxes = A.valid_boxes(req)
    return A.sample_sufficiency(boxes, A.shots_in_boxes(good, boxes))


def aoi_validate(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Requests split into accepted rows with defaults and rejected rows with reasons;
    rejected rows are also written to a quarantine table."""
    checked = A.validate_requests(Tables(spark, root).aoi_requests)
    quarantine_dir = quarantine_dir or run_folder(spark, "aoi_quarantine")
    checked.where(~F.col("accepted")).write.mode("overwrite").parquet(quarantine_dir)
    return checked

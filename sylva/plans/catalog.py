"""Jobs over the scene catalogue, and the UTM reprojection of shots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sylva.functions.geo import from_utm, to_utm, utm_epsg
from sylva.operators import catalog as C
from sylva.operators import shots as S
from sylva.sources.tables import Tables


def scene_search(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue scenes covering each valid study area in its date window."""
    t = Tables(spark, root)
    return C.scene_search(t.aoi_requests, t.scenes)


def recent_scenes(spark: SparkSession, root: str) -> DataFrame:
    """Newest optical and first radar scenes per study area, incomplete ones dropped."""
    t = Tables(spark, root)
    return C.recent_scenes(t.aoi_requests, t.scenes)


def complete_scenes(spark: SparkSession, root: str) -> DataFrame:
    """Whether each scene carries every asset its collection needs."""
    return C.complete_scenes(Tables(spark, root).scenes)


def source_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Best available radar and elevation source per study area."""
    t = Tables(spark, root)
    return C.source_fallback(t.aoi_requests, t.scenes)


def scene_crs(spark: SparkSession, root: str) -> DataFrame:
    """Each scene's projection, falling back to the UTM zone of its centre."""
    return C.scene_crs(Tables(spark, root).scenes)


def reproject_points(spark: SparkSession, root: str) -> DataFrame:
    """Good shots projected into the UTM zone of their own longitude, and back."""
    good = S.good_shots(Tables(spark, root).lidar_shots, ["shot_id", "latitude", "longitude"])
    df = good.withColumn("epsg", utm_epsg("longitude", "latitude"))
    df = to_utm(df, "longitude", "latitude", "epsg")
    df = from_utm(df, "x", "y", "epsg", "lon_back", "lat_back")
    return df.select("shot_id", "epsg", "x", "y", "lon_back", "lat_back")

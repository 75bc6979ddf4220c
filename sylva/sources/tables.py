"""Declared schemas of the input tables and their loader.

Every table is read with an explicit schema, so a job never depends on inference and a
changed file fails loudly. Tables live as ``{root}/{name}.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _I, _L, _F, _B = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.FloatType(), T.BooleanType()
_TS = T.TimestampNTZType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


OPTICAL_BANDS = ["b02", "b03", "b04", "b05", "b06", "b07", "b08", "b8a", "b11", "b12"]
RADAR_BANDS = ["vv", "vh"]

SCHEMAS: dict[str, T.StructType] = {
    "lidar_shots": _struct(
        ("shot_id", _L), ("granule_id", _S), ("ts", _TS), ("beam", _I), ("latitude", _D),
        ("longitude", _D), ("rh98", _D), ("quality_flag", _I), ("degrade_flag", _I),
        ("solar_elevation", _D), ("sensitivity", _D)),
    "beam_chunks": _struct(
        ("granule_id", _S), ("group_name", _S), ("shot_number", T.ArrayType(_L)),
        ("beam", T.ArrayType(_I)), ("lat_lowestmode", T.ArrayType(_D)),
        ("lon_lowestmode", T.ArrayType(_D)), ("rh", T.ArrayType(T.ArrayType(_F))),
        ("quality_flag", T.ArrayType(_I)), ("degrade_flag", T.ArrayType(_I)),
        ("solar_elevation", T.ArrayType(_F)), ("sensitivity", T.ArrayType(_F))),
    "granules": _struct(
        ("granule_id", _S), ("start_ts", _TS), ("end_ts", _TS), ("min_lon", _D), ("min_lat", _D),
        ("max_lon", _D), ("max_lat", _D), ("size_bytes", _L), ("url", _S)),
    "ingest_attempts": _struct(
        ("granule_id", _S), ("ts", _TS), ("downloaded", _B), ("size_bytes", _L),
        ("readable", _B), ("valid_shots", _L)),
    "aoi_requests": _struct(
        ("aoi_id", _L), ("requested_at", _TS), ("bbox", _S), ("shot_start", _S), ("shot_end", _S),
        ("scene_start", _S), ("scene_end", _S), ("cloud_threshold", _I), ("dem_dataset", _S),
        ("algorithm", _S), ("resolution", _I)),
    "scenes": _struct(
        ("scene_id", _S), ("collection", _S), ("ts", _TS), ("cloud_cover", _D), ("epsg", _I),
        ("min_lon", _D), ("min_lat", _D), ("max_lon", _D), ("max_lat", _D),
        ("assets", T.MapType(_S, _S))),
    "raster_grids": _struct(
        ("grid_id", _S), ("aoi_id", _L), ("product", _S), ("epsg", _I), ("a", _D), ("b", _D),
        ("c", _D), ("d", _D), ("e", _D), ("f", _D), ("height", _I), ("width", _I), ("nodata", _D)),
    "optical_pixels": _struct(
        ("grid_id", _S), ("scene_id", _S), ("px_row", _I), ("px_col", _I),
        *[(b, _F) for b in OPTICAL_BANDS]),
    "radar_pixels": _struct(
        ("grid_id", _S), ("scene_id", _S), ("px_row", _I), ("px_col", _I), ("vv", _F), ("vh", _F)),
    "dem_pixels": _struct(("grid_id", _S), ("px_row", _I), ("px_col", _I), ("elevation", _F)),
    "cover_pixels": _struct(("grid_id", _S), ("px_row", _I), ("px_col", _I), ("class_value", _I)),
    "height_predictions": _struct(
        ("shot_id", _L), ("model_name", _S), ("observed", _D), ("predicted", _D)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables under one root: ``Tables(spark, root).lidar_shots``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load(self.spark, self.root, name)

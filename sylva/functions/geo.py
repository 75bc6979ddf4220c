"""Geographic column expressions: 1-degree cells, study-area sizes and UTM projection.

The projection is the WGS84 transverse Mercator used by UTM zones, written as column
arithmetic with the Krüger series (Karney 2011, "Transverse Mercator with an accuracy of a
few nanometers"). The inverse recovers geodetic latitude from conformal latitude by
fixed-point iteration, which converges by a factor of about e² per step.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.functions.columns import col

# WGS84 ellipsoid and UTM constants.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0

_N = WGS84_F / (2 - WGS84_F)
_E = math.sqrt(WGS84_F * (2 - WGS84_F))
_RECT_A = WGS84_A / (1 + _N) * (1 + _N ** 2 / 4 + _N ** 4 / 64)
# Krüger series coefficients to fourth order in the third flattening n.
_ALPHA = [
    _N / 2 - 2 * _N ** 2 / 3 + 5 * _N ** 3 / 16 + 41 * _N ** 4 / 180,
    13 * _N ** 2 / 48 - 3 * _N ** 3 / 5 + 557 * _N ** 4 / 1440,
    61 * _N ** 3 / 240 - 103 * _N ** 4 / 140,
    49561 * _N ** 4 / 161280,
]
_BETA = [
    _N / 2 - 2 * _N ** 2 / 3 + 37 * _N ** 3 / 96 - _N ** 4 / 360,
    _N ** 2 / 48 + _N ** 3 / 15 - 437 * _N ** 4 / 1440,
    17 * _N ** 3 / 480 - 37 * _N ** 4 / 840,
    4397 * _N ** 4 / 161280,
]
_INVERSE_STEPS = 6


def cell_index(c) -> Column:
    """Index of the 1-degree cell holding a coordinate: floor, so -117.2 goes to -118."""
    return F.floor(col(c)).cast("int")


def cell_key(lat_cell, lon_cell) -> Column:
    """Cell key string ``lat_{i}_lon_{j}``."""
    return F.format_string("lat_%d_lon_%d", col(lat_cell), col(lon_cell))


def parse_cell_key(key) -> tuple[Column, Column]:
    """Inverse of :func:`cell_key`: the (lat_cell, lon_cell) integers of a key."""
    parts = F.split(col(key), "_")
    return F.get(parts, 1).cast("int"), F.get(parts, 3).cast("int")


def aoi_size_columns(min_lon="min_lon", min_lat="min_lat", max_lon="max_lon", max_lat="max_lat") -> dict:
    """Height, width and area in km of a lon/lat box, 111 km per degree."""
    h = (col(max_lat) - col(min_lat)) * 111.0
    w = (col(max_lon) - col(min_lon)) * 111.0 * F.cos(F.radians((col(min_lat) + col(max_lat)) / 2))
    return {"height_km": h, "width_km": w, "area_km2": h * w}


def utm_zone(lon) -> Column:
    """UTM zone 1-60 of a longitude; 180 goes to zone 60."""
    return F.least(F.floor((col(lon) + 180.0) / 6.0) + 1, F.lit(60)).cast("int")


def utm_epsg(lon, lat) -> Column:
    """EPSG code of the UTM zone of a point: 326zz north of the equator, 327zz south."""
    return (F.when(col(lat) >= 0, F.lit(32600)).otherwise(F.lit(32700)) + utm_zone(lon)).cast("int")


def epsg_zone(epsg) -> Column:
    return (col(epsg) % 100).cast("int")


def epsg_is_south(epsg) -> Column:
    return (col(epsg) >= 32701) & (col(epsg) <= 32760)


def epsg_is_utm(epsg) -> Column:
    e = col(epsg)
    return ((e >= 32601) & (e <= 32660)) | ((e >= 32701) & (e <= 32760))


def central_meridian(zone) -> Column:
    return col(zone).cast("double") * 6.0 - 183.0


def _atanh(x: Column) -> Column:
    return F.atanh(x)


def to_utm(df: DataFrame, lon: str, lat: str, epsg: str, x_out: str = "x", y_out: str = "y") -> DataFrame:
    """Add projected ``x_out``, ``y_out`` (metres) for the UTM zone named by column ``epsg``.

    Rows whose ``epsg`` is not a UTM code get NULL coordinates.
    """
    tmp = "__utm_"
    phi = F.radians(F.col(lat))
    lam = F.radians(F.col(lon) - central_meridian(epsg_zone(epsg)))
    df = df.withColumn(tmp + "sphi", F.sin(phi)).withColumn(tmp + "lam", lam)
    sphi = F.col(tmp + "sphi")
    tau = F.sinh(_atanh(sphi) - _E * _atanh(_E * sphi))
    df = df.withColumn(tmp + "t", tau)
    t, lam = F.col(tmp + "t"), F.col(tmp + "lam")
    df = (df.withColumn(tmp + "xi", F.atan2(t, F.cos(lam)))
            .withColumn(tmp + "eta", _atanh(F.sin(lam) / F.sqrt(1 + t * t))))
    xi, eta = F.col(tmp + "xi"), F.col(tmp + "eta")
    e_sum = eta
    n_sum = xi
    for j, a in enumerate(_ALPHA, start=1):
        e_sum = e_sum + a * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
        n_sum = n_sum + a * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
    false_n = F.when(epsg_is_south(epsg), F.lit(UTM_FALSE_NORTHING_SOUTH)).otherwise(F.lit(0.0))
    ok = epsg_is_utm(epsg)
    df = (df.withColumn(x_out, F.when(ok, UTM_FALSE_EASTING + UTM_K0 * _RECT_A * e_sum))
            .withColumn(y_out, F.when(ok, false_n + UTM_K0 * _RECT_A * n_sum)))
    return df.drop(*[c for c in df.columns if c.startswith(tmp)])


def from_utm(df: DataFrame, x: str, y: str, epsg: str, lon_out: str = "lon", lat_out: str = "lat") -> DataFrame:
    """Add geodetic ``lon_out``, ``lat_out`` (degrees) for UTM coordinates in zone ``epsg``."""
    tmp = "__iutm_"
    false_n = F.when(epsg_is_south(epsg), F.lit(UTM_FALSE_NORTHING_SOUTH)).otherwise(F.lit(0.0))
    df = (df.withColumn(tmp + "xi", (F.col(y) - false_n) / (UTM_K0 * _RECT_A))
            .withColumn(tmp + "eta", (F.col(x) - UTM_FALSE_EASTING) / (UTM_K0 * _RECT_A)))
    xi, eta = F.col(tmp + "xi"), F.col(tmp + "eta")
    xi_p, eta_p = xi, eta
    for j, b in enumerate(_BETA, start=1):
        xi_p = xi_p - b * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
        eta_p = eta_p - b * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
    df = df.withColumn(tmp + "xip", xi_p).withColumn(tmp + "etap", eta_p)
    xi_p, eta_p = F.col(tmp + "xip"), F.col(tmp + "etap")
    # Conformal latitude chi, then geodetic latitude by fixed-point iteration.
    df = df.withColumn(tmp + "chi", F.asin(F.sin(xi_p) / F.cosh(eta_p)))
    chi = F.col(tmp + "chi")
    df = df.withColumn(tmp + "phi0", chi)
    tan_half = F.tan(F.lit(math.pi / 4) + chi / 2)
    for k in range(_INVERSE_STEPS):
        p = F.col(f"{tmp}phi{k}")
        s = F.sin(p)
        nxt = 2 * F.atan(tan_half * F.pow((1 + _E * s) / (1 - _E * s), _E / 2)) - math.pi / 2
        df = df.withColumn(f"{tmp}phi{k + 1}", nxt)
    phi = F.col(f"{tmp}phi{_INVERSE_STEPS}")
    lam = F.atan2(F.sinh(eta_p), F.cos(xi_p))
    ok = epsg_is_utm(epsg)
    df = (df.withColumn(lat_out, F.when(ok, F.degrees(phi)))
            .withColumn(lon_out, F.when(ok, central_meridian(epsg_zone(epsg)) + F.degrees(lam))))
    return df.drop(*[c for c in df.columns if c.startswith(tmp)])


def to_grid_crs(df: DataFrame, lon: str, lat: str, epsg: str, x_out: str = "x", y_out: str = "y") -> DataFrame:
    """Coordinates of lon/lat points in a grid's CRS: identity for EPSG:4326, else UTM."""
    df = to_utm(df, lon, lat, epsg, "__gx", "__gy")
    geo = F.col(epsg) == 4326
    return (df.withColumn(x_out, F.when(geo, F.col(lon)).otherwise(F.col("__gx")))
              .withColumn(y_out, F.when(geo, F.col(lat)).otherwise(F.col("__gy")))
              .drop("__gx", "__gy"))


def grid_to_lonlat(df: DataFrame, x: str, y: str, epsg: str, lon_out: str = "lon", lat_out: str = "lat") -> DataFrame:
    """Degrees of grid-CRS coordinates: identity for EPSG:4326, else inverse UTM."""
    df = from_utm(df, x, y, epsg, "__glon", "__glat")
    geo = F.col(epsg) == 4326
    return (df.withColumn(lon_out, F.when(geo, F.col(x)).otherwise(F.col("__glon")))
              .withColumn(lat_out, F.when(geo, F.col(y)).otherwise(F.col("__glat")))
              .drop("__glon", "__glat"))

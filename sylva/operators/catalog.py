"""Scene catalogue: matching scenes to study areas, newest-first selection, completeness,
source fallback and map projection.

Matching is a rectangle-overlap join. Both sides are exploded to the 1-degree cells their
footprints touch and equi-joined on the cell, with the overlap test as a residual. A pair that
shares several cells is taken in the first of them, so the catalogue is never compared with
every area and pairs need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylva.functions.geo import cell_index, utm_epsg
from sylva.operators import aoi as A

OPTICAL = "sentinel-2-l2a"
RADAR_RTC = "sentinel-1-rtc"
RADAR_GRD = "sentinel-1-grd"
DEM_COLLECTIONS = ["cop-dem-glo-30", "nasadem"]
DEM_BY_NAME = {"COP30": "cop-dem-glo-30"}
DEM_FALLBACK = "nasadem"
# Asset keys an optical scene must carry, in band order.
OPTICAL_ASSETS = ["B02", "B03", "B04", "B05", "B06", "B07", "B08", "B8A", "B11", "B12"]
# Radar polarisation pairs, either case.
RADAR_PAIRS = [["vv", "vh"], ["VV", "VH"]]
DEM_PAD_DEGREES = 1.0
MAX_OPTICAL_SCENES = 10
MAX_RADAR_SCENES = 5


def scene_requests(requests: DataFrame) -> DataFrame:
    """Valid request boxes with scene date window and cloud threshold (defaults filled);
    requests with unparsable scene dates drop out."""
    df = A.windowed_boxes(requests, "scene_start", "scene_end")
    return df.select("aoi_id", *A.BOX, "win_start", "win_end",
                     F.coalesce("cloud_threshold", F.lit(A.DEFAULT_CLOUD)).alias("cloud_threshold"),
                     "dem_dataset")


def _cells(df: DataFrame, prefix: str = "") -> DataFrame:
    lat = F.sequence(cell_index(prefix + "min_lat"), cell_index(prefix + "max_lat"))
    lon = F.sequence(cell_index(prefix + "min_lon"), cell_index(prefix + "max_lon"))
    return df.withColumn("lat_cell", F.explode(lat)).withColumn("lon_cell", F.explode(lon))


def overlapping(boxes: DataFrame, scenes: DataFrame, pad: float = 0.0) -> DataFrame:
    """Pairs of (box, scene) whose rectangles overlap, touching edges included.

    ``boxes`` carries ``aoi_id`` and the four bounds (plus any columns to keep); ``scenes``
    carries ``scene_id`` and its footprint. ``pad`` widens every box by that many degrees.
    """
    b = boxes
    for c, by in zip(A.BOX, (-pad, -pad, pad, pad)):
        b = b.withColumn("q_" + c, F.col(c) + by)
    n_cells = A._cell_count(b.select(*[F.col("q_" + c).alias(c) for c in A.BOX]))
    s = scenes.select(*[F.col(c) if c not in A.BOX else F.col(c).alias("s_" + c) for c in scenes.columns])
    cond = ((F.col("s_min_lon") <= F.col("q_max_lon")) & (F.col("s_max_lon") >= F.col("q_min_lon"))
            & (F.col("s_min_lat") <= F.col("q_max_lat")) & (F.col("s_max_lat") >= F.col("q_min_lat")))
    for side in ("lat", "lon"):
        cond = cond & (F.col(side + "_cell") == F.greatest(cell_index("s_min_" + side), cell_index("q_min_" + side)))

    def pairs(some_scenes: DataFrame, some_boxes: DataFrame) -> DataFrame:
        cells = A.maybe_broadcast(_cells(some_boxes, "q_"), n_cells)
        hit = _cells(some_scenes, "s_").join(cells, ["lat_cell", "lon_cell"]).where(cond)
        return hit.drop("lat_cell", "lon_cell", *["q_" + c for c in A.BOX])

    return A.joined_once(s, b, ["scene_id", "aoi_id"], pairs)


def scene_search(requests: DataFrame, scenes: DataFrame) -> DataFrame:
    """Scenes of each collection that cover each valid request in its date window.

    Optical scenes also need cloud cover strictly below the request's threshold. Elevation
    tiles ignore dates and match the box widened by one degree.
    """
    req = scene_requests(requests)
    cols = ["scene_id", "collection", "ts", "cloud_cover", *A.BOX]
    timed = scenes.where(~F.col("collection").isin(*DEM_COLLECTIONS)).select(*cols)
    dem = scenes.where(F.col("collection").isin(*DEM_COLLECTIONS)).select(*cols)
    d = F.to_date("ts")
    hit = overlapping(req, timed).where((d >= F.col("win_start")) & (d <= F.col("win_end")))
    hit = hit.where((F.col("collection") != OPTICAL)
                    | F.coalesce(F.col("cloud_cover") < F.col("cloud_threshold"), F.lit(False)))
    tiles = overlapping(req, dem, pad=DEM_PAD_DEGREES)
    out = ["aoi_id", "scene_id", "collection", "ts", "cloud_cover"]
    return hit.select(*out).unionByName(tiles.select(*out))


def has_all(assets: str, keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.map_contains_key(assets, k)
    return cond


def radar_complete(assets: str = "assets") -> Column:
    return has_all(assets, RADAR_PAIRS[0]) | has_all(assets, RADAR_PAIRS[1])


def complete_scenes(scenes: DataFrame) -> DataFrame:
    """Whether each scene carries every asset its collection needs, and which are missing."""
    coll = F.col("collection")
    radar = coll.isin(RADAR_RTC, RADAR_GRD)

    def absent(keys):
        return F.filter(F.array(*[F.lit(k) for k in sorted(keys)]), lambda k: ~F.map_contains_key("assets", k))

    complete = (F.when(coll == OPTICAL, has_all("assets", OPTICAL_ASSETS))
                .when(radar, radar_complete())
                .otherwise(F.map_contains_key("assets", "data")))
    missing = (F.when(coll == OPTICAL, absent(OPTICAL_ASSETS))
               .when(radar, F.when(radar_complete(), F.array().cast("array<string>"))
                     .otherwise(absent(RADAR_PAIRS[0])))
               .otherwise(absent(["data"])))
    return scenes.select("scene_id", "collection", complete.alias("complete"), missing.alias("missing"))


def _rank(df: DataFrame, keys: list[str]) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("ts"), "scene_id"))


def recent_scenes(requests: DataFrame, scenes: DataFrame) -> DataFrame:
    """Newest optical scenes (10) and first radar scenes (5) per area, ranked before the
    incomplete ones are dropped; radar uses terrain-corrected scenes when the area has any."""
    matched = scene_search(requests, scenes)
    # Asset links are long, so only whether they are complete goes along with each match.
    checked = matched.join(scenes.select("scene_id", has_all("assets", OPTICAL_ASSETS).alias("_bands"),
                                         radar_complete().alias("_pair")), "scene_id")
    optical = checked.where(F.col("collection") == OPTICAL)
    optical = (optical.withColumn("rank", _rank(optical, ["aoi_id"]))
               .where(F.col("rank") <= MAX_OPTICAL_SCENES)
               .where("_bands")
               .select("aoi_id", "scene_id", F.lit("optical").alias("kind"), F.col("rank").cast("int")))
    # Ranked within its collection first, so that an area's few newest are compared, not all of its scenes.
    radar = checked.where(F.col("collection").isin(RADAR_RTC, RADAR_GRD))
    radar = radar.withColumn("rank", _rank(radar, ["aoi_id", "collection"])).where(F.col("rank") <= MAX_RADAR_SCENES)
    has_rtc = F.max((F.col("collection") == RADAR_RTC).cast("int")).over(Window.partitionBy("aoi_id"))
    radar = (radar.withColumn("_rtc", has_rtc)
             .where(F.when(F.col("_rtc") == 1, F.col("collection") == RADAR_RTC).otherwise(F.col("collection") == RADAR_GRD))
             .where("_pair")
             .select("aoi_id", "scene_id", F.lit("radar").alias("kind"), F.col("rank").cast("int")))
    return optical.unionByName(radar)


def source_fallback(requests: DataFrame, scenes: DataFrame) -> DataFrame:
    """Best available radar and elevation source per valid area."""
    req = scene_requests(requests)
    matched = scene_search(requests, scenes)
    wanted = F.upper(F.coalesce(F.col("dem_dataset"), F.lit(A.DEFAULT_DEM)))
    want = F.when(wanted == "COP30", F.lit(DEM_BY_NAME["COP30"])).otherwise(F.lit(DEM_FALLBACK))
    per = matched.groupBy("aoi_id").agg(
        F.bool_or(F.col("collection") == RADAR_RTC).alias("rtc"),
        F.bool_or(F.col("collection") == RADAR_GRD).alias("grd"),
        F.collect_set(F.when(F.col("collection").isin(*DEM_COLLECTIONS), F.col("collection"))).alias("dems"))
    df = req.select("aoi_id", want.alias("want")).join(per, "aoi_id", "left")
    dems = F.coalesce(F.col("dems"), F.array().cast("array<string>"))
    radar = (F.when(F.coalesce("rtc", F.lit(False)), "rtc")
             .when(F.coalesce("grd", F.lit(False)), "grd").otherwise("none"))
    dem = (F.when(F.array_contains(dems, F.col("want")), "requested")
           .when(F.array_contains(dems, F.lit(DEM_FALLBACK)), "srtm").otherwise("flat"))
    return df.select("aoi_id", radar.alias("radar_source"), dem.alias("dem_source"))


def scene_crs(scenes: DataFrame) -> DataFrame:
    """The scene's EPSG code, else the UTM zone of its footprint centre."""
    mid_lon = (F.col("min_lon") + F.col("max_lon")) / 2
    mid_lat = (F.col("min_lat") + F.col("max_lat")) / 2
    return scenes.select("scene_id", F.coalesce(F.col("epsg"), utm_epsg(mid_lon, mid_lat)).alias("epsg"),
                         F.when(F.col("epsg").isNotNull(), "catalogue").otherwise("utm").alias("source"))


# Reference SQL over aoi_requests and scenes.
SCENE_CRS_SQL = """
SELECT scene_id, coalesce(epsg, CAST(CASE WHEN (min_lat + max_lat) / 2 >= 0 THEN 32600 ELSE 32700 END
       + least(floor(((min_lon + max_lon) / 2 + 180) / 6) + 1, 60) AS INTEGER)) AS epsg,
       CASE WHEN epsg IS NOT NULL THEN 'catalogue' ELSE 'utm' END AS source
FROM scenes
"""

COMPLETE_SCENES_SQL = """
WITH k AS (SELECT scene_id, collection, map_keys(assets) AS keys FROM scenes),
r AS (SELECT scene_id, collection,
  CASE WHEN collection = 'sentinel-2-l2a' THEN
         list_filter(['B02','B03','B04','B05','B06','B07','B08','B11','B12','B8A'], lambda x: NOT list_contains(keys, x))
       WHEN collection IN ('sentinel-1-rtc', 'sentinel-1-grd') THEN
         CASE WHEN (list_contains(keys, 'vv') AND list_contains(keys, 'vh'))
                OR (list_contains(keys, 'VV') AND list_contains(keys, 'VH')) THEN []
              ELSE list_filter(['vh', 'vv'], lambda x: NOT list_contains(keys, x)) END
       ELSE list_filter(['data'], lambda x: NOT list_contains(keys, x)) END AS missing
  FROM k)
SELECT scene_id, collection, len(missing) = 0 AS complete, list_sort(missing) AS missing FROM r
"""

_SCENE_REQ = r"""
WITH p AS (SELECT *, list_transform(string_split(bbox, ','), lambda x: trim(x)) AS parts FROM aoi_requests),
q AS (SELECT aoi_id, CAST(parts[1] AS DOUBLE) AS min_lon, CAST(parts[2] AS DOUBLE) AS min_lat,
             CAST(parts[3] AS DOUBLE) AS max_lon, CAST(parts[4] AS DOUBLE) AS max_lat,
             CASE WHEN scene_start IS NULL THEN DATE '2024-01-01'
                  WHEN regexp_full_match(scene_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(scene_start AS DATE) END AS ws,
             CASE WHEN scene_end IS NULL THEN DATE '2025-12-31'
                  WHEN regexp_full_match(scene_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(scene_end AS DATE) END AS we,
             coalesce(cloud_threshold, 20) AS cloud, dem_dataset
      FROM p WHERE len(parts) = 4
        AND list_bool_and(list_transform(parts, lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))),
r AS (SELECT * FROM q WHERE min_lon BETWEEN -180 AND 180 AND max_lon BETWEEN -180 AND 180
        AND min_lat BETWEEN -90 AND 90 AND max_lat BETWEEN -90 AND 90 AND max_lon > min_lon AND max_lat > min_lat
        AND ws IS NOT NULL AND we IS NOT NULL AND ws <= we),
m AS (
  SELECT r.aoi_id, s.scene_id, s.collection, s.ts, s.cloud_cover FROM r JOIN scenes s
    ON s.collection NOT IN ('cop-dem-glo-30', 'nasadem')
   AND s.min_lon <= r.max_lon AND s.max_lon >= r.min_lon AND s.min_lat <= r.max_lat AND s.max_lat >= r.min_lat
   AND CAST(s.ts AS DATE) BETWEEN r.ws AND r.we
   AND (s.collection <> 'sentinel-2-l2a' OR coalesce(s.cloud_cover < r.cloud, false))
  UNION ALL
  SELECT r.aoi_id, s.scene_id, s.collection, s.ts, s.cloud_cover FROM r JOIN scenes s
    ON s.collection IN ('cop-dem-glo-30', 'nasadem')
   AND s.min_lon <= r.max_lon + 1 AND s.max_lon >= r.min_lon - 1 AND s.min_lat <= r.max_lat + 1 AND s.max_lat >= r.min_lat - 1)
"""

SCENE_SEARCH_SQL = _SCENE_REQ + "SELECT * FROM m"

SOURCE_FALLBACK_SQL = _SCENE_REQ + """
SELECT r.aoi_id,
  CASE WHEN EXISTS (SELECT 1 FROM m WHERE m.aoi_id = r.aoi_id AND collection = 'sentinel-1-rtc') THEN 'rtc'
       WHEN EXISTS (SELECT 1 FROM m WHERE m.aoi_id = r.aoi_id AND collection = 'sentinel-1-grd') THEN 'grd'
       ELSE 'none' END AS radar_source,
  CASE WHEN EXISTS (SELECT 1 FROM m WHERE m.aoi_id = r.aoi_id AND collection =
            CASE WHEN upper(coalesce(r.dem_dataset, 'COP30')) = 'COP30' THEN 'cop-dem-glo-30' ELSE 'nasadem' END) THEN 'requested'
       WHEN EXISTS (SELECT 1 FROM m WHERE m.aoi_id = r.aoi_id AND collection = 'nasadem') THEN 'srtm'
       ELSE 'flat' END AS dem_source
FROM r
"""

RECENT_SCENES_SQL = _SCENE_REQ + """,
a AS (SELECT m.*, s.assets FROM m JOIN scenes s USING (scene_id)),
o AS (SELECT aoi_id, scene_id, assets, row_number() OVER (PARTITION BY aoi_id ORDER BY ts DESC, scene_id) AS rank
      FROM a WHERE collection = 'sentinel-2-l2a'),
rr AS (SELECT *, bool_or(collection = 'sentinel-1-rtc') OVER (PARTITION BY aoi_id) AS has_rtc
       FROM a WHERE collection IN ('sentinel-1-rtc', 'sentinel-1-grd')),
rk AS (SELECT aoi_id, scene_id, assets, row_number() OVER (PARTITION BY aoi_id ORDER BY ts DESC, scene_id) AS rank
       FROM rr WHERE collection = CASE WHEN has_rtc THEN 'sentinel-1-rtc' ELSE 'sentinel-1-grd' END)
SELECT aoi_id, scene_id, 'optical' AS kind, CAST(rank AS INTEGER) AS rank FROM o
WHERE rank <= 10 AND list_bool_and(list_transform(['B02','B03','B04','B05','B06','B07','B08','B8A','B11','B12'],
      lambda x: list_contains(map_keys(assets), x)))
UNION ALL
SELECT aoi_id, scene_id, 'radar', CAST(rank AS INTEGER) FROM rk
WHERE rank <= 5 AND ((list_contains(map_keys(assets), 'vv') AND list_contains(map_keys(assets), 'vh'))
                  OR (list_contains(map_keys(assets), 'VV') AND list_contains(map_keys(assets), 'VH')))
"""

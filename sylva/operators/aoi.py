"""Study-area requests: parsing, validation, and joining shots to many areas in one pass.

A request's bbox is the string "min_lon,min_lat,max_lon,max_lat". Shots are joined to
areas as an equi-join on cells of at most 1 degree with a residual box predicate: each area is
exploded to the cells its box touches, and that small table is broadcast when its
size, computed arithmetically from the boxes, is under a limit. Beyond the limit the join
shuffles on the cell keys and adaptive execution splits a hot cell.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylva.functions.geo import aoi_size_columns, cell_index, cell_key

# Request defaults.
DEFAULT_START = "2024-01-01"
DEFAULT_END = "2025-12-31"
DEFAULT_CLOUD = 20
DEFAULT_DEM = "COP30"
DEFAULT_ALGORITHM = "RFR"
DEFAULT_RESOLUTION = 30
ALGORITHMS = ["RFR", "HGB"]
CLOUD_RANGE = (0, 100)
RESOLUTION_RANGE = (10, 100)

# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Broadcast the area-cell table only below this many rows.
MAX_BROADCAST_CELLS = 2_000_000
# Cells per degree to match shots with boxes: the most that keep the boxes' cells below the limit.
CELL_PARTS = (8, 4, 2, 1)
MAX_FINE_CELLS = 1_000_000

BOX = ["min_lon", "min_lat", "max_lon", "max_lat"]


def parse_bbox(bbox: Column) -> dict[str, Column]:
    """Bounds of a bbox string, NULL unless it is exactly four numbers."""
    parts = F.transform(F.split(bbox, ","), lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    ok = (F.size(parts) == 4) & F.forall(parts, lambda p: p.rlike(NUMBER_PATTERN))
    ok = F.coalesce(ok, F.lit(False))
    out = {"bbox_ok": ok}
    for i, name in enumerate(BOX):
        out[name] = F.when(ok, F.get(parts, i).cast("double"))
    return out


def parse_date(s: Column) -> Column:
    """A real YYYY-MM-DD date, else NULL."""
    return F.when(s.rlike(DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


def _date_bad(s: Column) -> Column:
    return s.isNotNull() & parse_date(s).isNull()


def with_bounds(requests: DataFrame) -> DataFrame:
    """Add parsed bounds and ``bbox_valid``: four numbers in range with max above min."""
    p = parse_bbox(F.col("bbox"))
    df = requests.select("*", *[v.alias(k) for k, v in p.items()])
    valid = (F.col("bbox_ok")
             & F.col("min_lon").between(-180, 180) & F.col("max_lon").between(-180, 180)
             & F.col("min_lat").between(-90, 90) & F.col("max_lat").between(-90, 90)
             & (F.col("max_lon") > F.col("min_lon")) & (F.col("max_lat") > F.col("min_lat")))
    return df.withColumn("bbox_valid", F.coalesce(valid, F.lit(False)))


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per request: accepted, reasons in a fixed order, bounds and filled defaults."""
    df = with_bounds(requests)
    lon_bad = ~(F.col("min_lon").between(-180, 180) & F.col("max_lon").between(-180, 180))
    lat_bad = ~(F.col("min_lat").between(-90, 90) & F.col("max_lat").between(-90, 90))
    parsed = F.col("bbox_ok")
    date_cols = ["shot_start", "shot_end", "scene_start", "scene_end"]
    bad_date = F.lit(False)
    for c in date_cols:
        bad_date = bad_date | _date_bad(F.col(c))
    cloud, res = F.col("cloud_threshold"), F.col("resolution")
    reasons = F.array_compact(F.array(
        F.when(~parsed, F.lit("bad_bbox")),
        F.when(parsed & lon_bad, F.lit("lon_range")),
        F.when(parsed & lat_bad, F.lit("lat_range")),
        F.when(parsed & (F.col("max_lon") <= F.col("min_lon")), F.lit("lon_order")),
        F.when(parsed & (F.col("max_lat") <= F.col("min_lat")), F.lit("lat_order")),
        F.when(bad_date, F.lit("bad_date")),
        F.when(cloud.isNotNull() & ~cloud.between(*CLOUD_RANGE), F.lit("cloud_range")),
        F.when(res.isNotNull() & ~res.between(*RESOLUTION_RANGE), F.lit("resolution_range")),
        F.when(F.col("algorithm").isNotNull() & ~F.col("algorithm").isin(*ALGORITHMS), F.lit("algorithm")),
    ))
    defaults = {"shot_start": DEFAULT_START, "shot_end": DEFAULT_END,
                "scene_start": DEFAULT_START, "scene_end": DEFAULT_END}
    return df.select(
        "aoi_id",
        (F.size(reasons) == 0).alias("accepted"),
        reasons.alias("reasons"),
        *BOX,
        *[F.when(F.col(c).isNull(), F.to_date(F.lit(d))).otherwise(parse_date(F.col(c))).alias(c)
          for c, d in defaults.items()],
        F.coalesce(cloud, F.lit(DEFAULT_CLOUD)).cast("int").alias("cloud_threshold"),
        F.coalesce(F.col("dem_dataset"), F.lit(DEFAULT_DEM)).alias("dem_dataset"),
        F.coalesce(F.col("algorithm"), F.lit(DEFAULT_ALGORITHM)).alias("algorithm"),
        F.coalesce(res, F.lit(DEFAULT_RESOLUTION)).cast("int").alias("resolution"),
    )


def valid_boxes(requests: DataFrame) -> DataFrame:
    """Requests whose bbox is valid: ``aoi_id`` and the four bounds."""
    return with_bounds(requests).where("bbox_valid").select("aoi_id", *BOX)


def windowed_boxes(requests: DataFrame, start: str, end: str) -> DataFrame:
    """Valid boxes with a parsed date window; unparsable dates drop out, and a start after its end matches nothing."""
    df = with_bounds(requests).where("bbox_valid")
    s = F.when(F.col(start).isNull(), F.to_date(F.lit(DEFAULT_START))).otherwise(parse_date(F.col(start)))
    e = F.when(F.col(end).isNull(), F.to_date(F.lit(DEFAULT_END))).otherwise(parse_date(F.col(end)))
    df = df.select("*", s.alias("win_start"), e.alias("win_end"))
    return df.where(F.col("win_start").isNotNull() & F.col("win_end").isNotNull())


def raster_boxes(requests: DataFrame, grids: DataFrame) -> DataFrame:
    """Boxes of the study areas that have raster grids (bbox parsed as four numbers)."""
    areas = grids.select("aoi_id").distinct()
    p = parse_bbox(F.col("bbox"))
    boxes = requests.select("aoi_id", *[p[k].alias(k) for k in BOX]).where(p["bbox_ok"])
    return boxes.join(areas, "aoi_id", "left_semi")


def box_cells(boxes: DataFrame, halo: int = 0) -> DataFrame:
    """Each box exploded to the 1-degree cells it touches, widened by ``halo`` cells."""
    lat = F.sequence(cell_index("min_lat") - halo, cell_index("max_lat") + halo)
    lon = F.sequence(cell_index("min_lon") - halo, cell_index("max_lon") + halo)
    return (boxes.withColumn("lat_cell", F.explode(lat))
                 .withColumn("lon_cell", F.explode(lon)))


def _cell_count(boxes: DataFrame, halo: int = 0) -> int:
    n = boxes.select(F.sum(
        (cell_index("max_lat") - cell_index("min_lat") + 1 + 2 * halo).cast("bigint")
        * (cell_index("max_lon") - cell_index("min_lon") + 1 + 2 * halo).cast("bigint"))).first()[0]
    return int(n or 0)


def maybe_broadcast(df: DataFrame, rows: int, limit: int = MAX_BROADCAST_CELLS) -> DataFrame:
    return F.broadcast(df) if rows <= limit else df


def _with_copies(df: DataFrame, key: str) -> DataFrame:
    """Distinct rows with ``_copies``, the number of them that share ``key``."""
    return df.repartition(key).distinct().withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(key)))


def joined_once(left: DataFrame, right: DataFrame, keys: list[str], join: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """``join(left, right)`` with one row per pair of ``keys``, the id of ``left`` and the id of ``right``.

    ``join`` returns two rows at most once. So a pair of ids can only repeat where an id stands on several
    different rows, and only such pairs are shuffled to be compared. There may be far more pairs than rows.
    """
    left, right = _with_copies(left, keys[0]), _with_copies(right, keys[1])
    one, several = F.col("_copies") == 1, F.col("_copies") > 1
    part = lambda df, which=F.lit(True): df.where(which).drop("_copies")
    repeated = join(part(left, several), part(right)).unionByName(join(part(left, one), part(right, several)))
    return join(part(left, one), part(right, one)).unionByName(repeated.dropDuplicates(keys))


def shots_in_boxes(shots: DataFrame, boxes: DataFrame, box_cols: list[str] | None = None,
                   distinct: bool = True) -> DataFrame:
    """Every shot once per box that holds it, edges inclusive.

    ``boxes`` needs ``aoi_id`` and the four bounds; extra columns listed in ``box_cols``
    are carried to the output. ``shots`` needs ``shot_id``, ``latitude`` and ``longitude``
    and may still hold replayed copies: they are removed before the join, but only shots
    in a cell that some box touches are shuffled for it.
    """
    boxes = boxes.select(*dict.fromkeys(["aoi_id"] + (box_cols or []) + BOX))
    parts, n_cells = _finest_cells(boxes)
    place = lambda c: F.floor(F.col(c) * parts).cast("int")

    def inside(located: DataFrame, some: DataFrame) -> DataFrame:
        hit = located.join(maybe_broadcast(cells_of(some), n_cells), ["_row", "_col"])
        held = (F.col("longitude").between(F.col("min_lon"), F.col("max_lon"))
                & F.col("latitude").between(F.col("min_lat"), F.col("max_lat")))
        return hit.where(held).drop("_row", "_col", *BOX)

    def cells_of(some: DataFrame) -> DataFrame:
        return (some.withColumn("_row", F.explode(F.sequence(place("min_lat"), place("max_lat"))))
                    .withColumn("_col", F.explode(F.sequence(place("min_lon"), place("max_lon")))))

    located = shots.withColumn("_row", place("latitude")).withColumn("_col", place("longitude"))
    if not distinct:
        return inside(located, boxes)
    occupied = maybe_broadcast(cells_of(boxes).select("_row", "_col").distinct(), n_cells)
    return joined_once(located.join(occupied, ["_row", "_col"], "left_semi"), boxes, ["shot_id", "aoi_id"], inside)


def _finest_cells(boxes: DataFrame) -> tuple[int, int]:
    """Parts of a degree per cell side, and the cells that the boxes then touch.

    Small cells spare comparing shots with boxes that do not hold them, but a box touches more of them.
    """
    def touched(parts: int) -> Column:
        side = lambda c: F.floor(F.col("max_" + c) * parts) - F.floor(F.col("min_" + c) * parts) + 1
        return F.coalesce(F.sum(side("lat") * side("lon")), F.lit(0)).alias(f"n{parts}")

    counts = boxes.select(*(touched(p) for p in CELL_PARTS)).first()
    return next(((p, n) for p, n in zip(CELL_PARTS, counts) if n <= MAX_FINE_CELLS), (CELL_PARTS[-1], counts[-1]))


def existing_cells(shots: DataFrame) -> DataFrame:
    """Distinct 1-degree cells holding at least one shot (a partial aggregate)."""
    return (shots.select(cell_index("latitude").alias("lat_cell"),
                         cell_index("longitude").alias("lon_cell")).distinct())


def cells_near_boxes(boxes: DataFrame, cells: DataFrame, halo: int = 1) -> DataFrame:
    """Per box, the sorted keys of existing cells in the box widened by ``halo`` cells."""
    cand = box_cells(boxes.select("aoi_id", *BOX), halo)
    cand = maybe_broadcast(cand, _cell_count(boxes, halo))
    hit = cells.join(cand, ["lat_cell", "lon_cell"], "inner")
    per_box = (hit.groupBy("aoi_id")
               .agg(F.array_sort(F.collect_list(cell_key("lat_cell", "lon_cell"))).alias("cells")))
    out = boxes.select("aoi_id").join(per_box, "aoi_id", "left")
    cells_col = F.coalesce(F.col("cells"), F.array().cast("array<string>"))
    return out.select("aoi_id", cells_col.alias("cells"),
                      F.size(cells_col).cast("int").alias("n_cells"),
                      (F.size(cells_col) > 0).alias("available"))


def box_stats(boxes: DataFrame, box_shots: DataFrame, cells: DataFrame) -> DataFrame:
    """Per box: shots inside, nearby existing cells, size in km and shot density."""
    counts = box_shots.groupBy("aoi_id").agg(F.count(F.lit(1)).alias("total_shots"))
    near = cells_near_boxes(boxes, cells).select("aoi_id", "n_cells")
    size = aoi_size_columns()
    df = (boxes.select("aoi_id", *[v.alias(k) for k, v in size.items()])
          .join(counts, "aoi_id", "left").join(near, "aoi_id", "left"))
    total = F.coalesce(F.col("total_shots"), F.lit(0)).cast("bigint")
    density = F.when(F.col("area_km2") <= 0, F.lit(0.0)).otherwise(
        F.round(F.try_divide(total, F.col("area_km2")), 2))
    return df.select("aoi_id", total.alias("total_shots"), F.col("n_cells").cast("int"),
                     F.round("height_km", 2).alias("height_km"), F.round("width_km", 2).alias("width_km"),
                     F.round("area_km2", 2).alias("area_km2"), density.alias("density"))


def shot_summary(box_shots: DataFrame) -> DataFrame:
    """Per box with shots: count, mean and max height, extent, nominal 80/20 sizes."""
    agg = box_shots.groupBy("aoi_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rh98").alias("mean_rh98"), F.max("rh98").alias("max_rh98"),
        F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lon"), F.max("longitude").alias("max_lon"))
    return agg.select("*", F.floor(F.col("n") * 0.8).cast("bigint").alias("n_train"),
                      F.floor(F.col("n") * 0.2).cast("bigint").alias("n_test"))


# Shot counts below which an area cannot be trained, and below which it is only a warning.
FAIL_BELOW = 50
WARN_BELOW = 100


def sample_sufficiency(boxes: DataFrame, box_shots: DataFrame) -> DataFrame:
    """Per box: shot count, readiness status, and whether augmentation would apply."""
    counts = box_shots.groupBy("aoi_id").agg(F.count(F.lit(1)).alias("n"))
    df = boxes.select("aoi_id").join(counts, "aoi_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    status = (F.when(n == 0, "no_data").when(n < FAIL_BELOW, "fail")
              .when(n < WARN_BELOW, "warn").otherwise("ok"))
    return df.select("aoi_id", n.alias("n"), status.alias("status"),
                     ((n > 0) & (n < FAIL_BELOW)).alias("augment"))


def strictly_overlaps(box: tuple[float, float, float, float]) -> Column:
    """True when the row's box overlaps ``box`` with positive area (touching is not enough)."""
    lo_lon, lo_lat, hi_lon, hi_lat = box
    return ((F.col("min_lon") < hi_lon) & (F.col("max_lon") > lo_lon)
            & (F.col("min_lat") < hi_lat) & (F.col("max_lat") > lo_lat))


# Reference SQL over views lidar_shots and aoi_requests.
VALID_BOXES_SQL = r"""
WITH p AS (
  SELECT aoi_id, list_transform(string_split(bbox, ','), lambda x: trim(x)) AS parts FROM aoi_requests),
q AS (
  SELECT aoi_id, CAST(parts[1] AS DOUBLE) AS min_lon, CAST(parts[2] AS DOUBLE) AS min_lat,
         CAST(parts[3] AS DOUBLE) AS max_lon, CAST(parts[4] AS DOUBLE) AS max_lat
  FROM p WHERE len(parts) = 4
    AND list_bool_and(list_transform(parts, lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))))
SELECT * FROM q WHERE min_lon BETWEEN -180 AND 180 AND max_lon BETWEEN -180 AND 180
  AND min_lat BETWEEN -90 AND 90 AND max_lat BETWEEN -90 AND 90 AND max_lon > min_lon AND max_lat > min_lat
"""

_GOOD = """(SELECT DISTINCT * FROM lidar_shots WHERE quality_flag = 1 AND degrade_flag = 0
  AND rh98 > 0 AND rh98 < 130 AND CAST(rh98 AS VARCHAR) NOT ILIKE '%nan%')"""

AOI_SHOTS_SQL = "WITH b AS (" + VALID_BOXES_SQL + """)
SELECT b.aoi_id, s.shot_id, s.latitude, s.longitude, s.rh98 FROM b JOIN """ + _GOOD + """ s
  ON s.longitude BETWEEN b.min_lon AND b.max_lon AND s.latitude BETWEEN b.min_lat AND b.max_lat
"""

SHOT_SUMMARY_SQL = "WITH j AS (" + AOI_SHOTS_SQL + """)
SELECT aoi_id, count(*) AS n, avg(rh98) AS mean_rh98, max(rh98) AS max_rh98,
       min(latitude) AS min_lat, max(latitude) AS max_lat, min(longitude) AS min_lon,
       max(longitude) AS max_lon, CAST(floor(count(*) * 0.8) AS BIGINT) AS n_train,
       CAST(floor(count(*) * 0.2) AS BIGINT) AS n_test
FROM j GROUP BY aoi_id
"""

SAMPLE_SUFFICIENCY_SQL = "WITH b AS (" + VALID_BOXES_SQL + "), j AS (" + AOI_SHOTS_SQL + """),
c AS (SELECT b.aoi_id, count(j.shot_id) AS n FROM b LEFT JOIN j ON b.aoi_id = j.aoi_id GROUP BY b.aoi_id)
SELECT aoi_id, n, CASE WHEN n = 0 THEN 'no_data' WHEN n < 50 THEN 'fail' WHEN n < 100 THEN 'warn'
  ELSE 'ok' END AS status, n > 0 AND n < 50 AS augment FROM c
"""

AOI_CELLS_SQL = "WITH b AS (" + VALID_BOXES_SQL + """),
cells AS (SELECT DISTINCT CAST(floor(latitude) AS INTEGER) AS lat_cell,
                 CAST(floor(longitude) AS INTEGER) AS lon_cell FROM """ + _GOOD + """),
hit AS (SELECT b.aoi_id, 'lat_' || c.lat_cell || '_lon_' || c.lon_cell AS k FROM b JOIN cells c
  ON c.lat_cell BETWEEN floor(b.min_lat) - 1 AND floor(b.max_lat) + 1
 AND c.lon_cell BETWEEN floor(b.min_lon) - 1 AND floor(b.max_lon) + 1),
agg AS (SELECT aoi_id, list_sort(list(k)) AS cells FROM hit GROUP BY aoi_id)
SELECT b.aoi_id, coalesce(agg.cells, []) AS cells, CAST(len(coalesce(agg.cells, [])) AS INTEGER) AS n_cells,
       len(coalesce(agg.cells, [])) > 0 AS available
FROM b LEFT JOIN agg ON b.aoi_id = agg.aoi_id
"""

AOI_STATS_SQL = "WITH b AS (" + VALID_BOXES_SQL + "), j AS (" + AOI_SHOTS_SQL + """),
cells AS (SELECT DISTINCT CAST(floor(latitude) AS INTEGER) AS lat_cell,
                 CAST(floor(longitude) AS INTEGER) AS lon_cell FROM """ + _GOOD + """),
c AS (SELECT b.aoi_id, count(*) AS n FROM b JOIN cells
        ON cells.lat_cell BETWEEN floor(b.min_lat) - 1 AND floor(b.max_lat) + 1
       AND cells.lon_cell BETWEEN floor(b.min_lon) - 1 AND floor(b.max_lon) + 1 GROUP BY b.aoi_id),
t AS (SELECT aoi_id, count(*) AS total FROM j GROUP BY aoi_id),
s AS (SELECT aoi_id, (max_lat - min_lat) * 111 AS h,
             (max_lon - min_lon) * 111 * cos(radians((min_lat + max_lat) / 2)) AS w FROM b)
SELECT s.aoi_id, coalesce(t.total, 0) AS total_shots, CAST(coalesce(c.n, 0) AS INTEGER) AS n_cells,
       round(h, 2) AS height_km, round(w, 2) AS width_km, round(h * w, 2) AS area_km2,
       CASE WHEN h * w <= 0 THEN 0.0 ELSE round(coalesce(t.total, 0) / (h * w), 2) END AS density
FROM s LEFT JOIN t ON s.aoi_id = t.aoi_id LEFT JOIN c ON s.aoi_id = c.aoi_id
"""

SHOTS_CSV_EXPORT_SQL = "SELECT aoi_id, beam, latitude, longitude, rh98 FROM (" + VALID_BOXES_SQL + """) b
JOIN """ + _GOOD + """ s
  ON s.longitude BETWEEN b.min_lon AND b.max_lon AND s.latitude BETWEEN b.min_lat AND b.max_lat
"""

AOI_SHOTS_DATED_SQL = "WITH b AS (" + VALID_BOXES_SQL + r"""),
d AS (SELECT aoi_id,
        CASE WHEN shot_start IS NULL THEN DATE '2024-01-01'
             WHEN regexp_full_match(shot_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(shot_start AS DATE) END AS ws,
        CASE WHEN shot_end IS NULL THEN DATE '2025-12-31'
             WHEN regexp_full_match(shot_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(shot_end AS DATE) END AS we
      FROM aoi_requests)
SELECT b.aoi_id, s.shot_id, s.ts, s.rh98 FROM b JOIN d ON b.aoi_id = d.aoi_id JOIN """ + _GOOD + """ s
  ON s.longitude BETWEEN b.min_lon AND b.max_lon AND s.latitude BETWEEN b.min_lat AND b.max_lat
WHERE d.ws IS NOT NULL AND d.we IS NOT NULL AND d.ws <= d.we AND s.ts IS NOT NULL
  AND CAST(s.ts AS DATE) BETWEEN d.ws AND d.we
"""

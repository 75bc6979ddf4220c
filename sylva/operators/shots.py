"""Lidar shot operators: quality presets, label validity, dedup, augmentation, regions.

Shots arrive with whole granules replayed, so exact copies share a ``shot_id``. Every
operator filters and projects first and only then removes copies with a shuffle keyed on
``shot_id`` (uniformly spread, so no task inherits a hot cell).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.functions import draws
from sylva.functions.columns import nan_to_null
from sylva.functions.geo import cell_index, cell_key

SHOT_COLUMNS = ["shot_id", "granule_id", "ts", "beam", "latitude", "longitude", "rh98",
                "quality_flag", "degrade_flag", "solar_elevation", "sensitivity"]

# Height limits of the two presets, metres (exclusive bounds).
STRICT_MAX_RH98 = 130.0
DIRECT_MAX_RH98 = 100.0

# Continental regions of the ingest, as (name, min_lon, min_lat, max_lon, max_lat); all
# edges are inclusive, so shots on a shared edge belong to both regions.
REGIONS = [
    ("north_america", -180.0, 15.0, -34.0, 51.6),
    ("south_america", -180.0, -51.6, -34.0, 15.0),
    ("europe", -34.0, 34.0, 45.0, 51.6),
    ("africa", -34.0, -51.6, 45.0, 34.0),
    ("asia", 45.0, -10.0, 180.0, 51.6),
    ("oceania", 45.0, -51.6, 180.0, -10.0),
]


def _height_between(rh98: Column, hi: float) -> Column:
    return rh98.isNotNull() & ~F.isnan(rh98) & (rh98 > 0) & (rh98 < hi)


def strict_quality(extra: Column | None = None) -> Column:
    """Strict preset: good quality, not degraded, 0 < rh98 < 130 (NaN fails)."""
    cond = ((F.col("quality_flag") == 1) & (F.col("degrade_flag") == 0)
            & _height_between(F.col("rh98"), STRICT_MAX_RH98))
    return cond if extra is None else cond & extra


def direct_quality(extra: Column | None = None) -> Column:
    """Direct preset used when reading granules for one area: good quality, 0 < rh98 < 100."""
    cond = (F.col("quality_flag") == 1) & _height_between(F.col("rh98"), DIRECT_MAX_RH98)
    return cond if extra is None else cond & extra


def sensitivity_at_least(threshold: float = 0.95) -> Column:
    """Optional extra predicate: beam sensitivity at or above ``threshold``."""
    return F.col("sensitivity") >= threshold


def distinct_shots(df: DataFrame) -> DataFrame:
    """Remove replayed copies. Rows sharing a shot_id are exact copies, so one shuffle on
    the id alone is enough."""
    return df.dropDuplicates(["shot_id"])


def good_shots(lidar_shots: DataFrame, columns: list[str] | None = None,
               extra: Column | None = None) -> DataFrame:
    """Distinct shots passing the strict preset, projected to ``columns`` before the shuffle."""
    cols = columns or SHOT_COLUMNS
    need = list(dict.fromkeys(cols + ["shot_id"]))
    kept = lidar_shots.where(strict_quality(extra)).select(*need)
    return distinct_shots(kept)


def good_rows(lidar_shots: DataFrame, columns: list[str] | None = None,
              extra: Column | None = None) -> DataFrame:
    """Rows passing the strict preset, projected, with replayed copies still present.

    Use it when a join shrinks the rows first (study areas cover a small part of the
    world), and remove copies after the join on the join key plus ``shot_id``.
    """
    cols = columns or SHOT_COLUMNS
    return lidar_shots.where(strict_quality(extra)).select(*dict.fromkeys(cols + ["shot_id"]))


def with_cells(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    return df.withColumn("lat_cell", cell_index(lat)).withColumn("lon_cell", cell_index(lon))


def quality_filter(lidar_shots: DataFrame, extra: Column | None = None) -> DataFrame:
    """Distinct shots of the strict preset, all columns kept, NaN in doubles as NULL."""
    out = good_shots(lidar_shots, SHOT_COLUMNS, extra)
    for c in ("latitude", "longitude", "solar_elevation", "sensitivity"):
        out = out.withColumn(c, nan_to_null(c))
    return out.select(*SHOT_COLUMNS)


def quality_filter_direct(lidar_shots: DataFrame, extra: Column | None = None) -> DataFrame:
    """Distinct shots of the direct preset (degrade flag ignored)."""
    cols = ["shot_id", "beam", "latitude", "longitude", "rh98"]
    return distinct_shots(lidar_shots.where(direct_quality(extra)).select(*cols))


def valid_labels(lidar_shots: DataFrame) -> DataFrame:
    """Shots usable as labels: rh98 > 0 and both coordinates present, no quality flags."""
    rh98 = F.col("rh98")
    ok = (rh98.isNotNull() & ~F.isnan(rh98) & (rh98 > 0)
          & F.col("latitude").isNotNull() & ~F.isnan("latitude")
          & F.col("longitude").isNotNull() & ~F.isnan("longitude"))
    return distinct_shots(lidar_shots.where(ok).select("shot_id", "latitude", "longitude", "rh98"))


def dedup_positions(shots: DataFrame) -> DataFrame:
    """One shot per exact (longitude, latitude): the smallest shot_id, and how many others
    stood there. A partial aggregate, so a crowded position never lands on one task whole."""
    return (shots.groupBy("longitude", "latitude")
            .agg(F.min("shot_id").alias("shot_id"),
                 F.min_by("rh98", "shot_id").alias("rh98"),
                 (F.count(F.lit(1)) - 1).alias("dropped"))
            .select("shot_id", "latitude", "longitude", "rh98", "dropped"))


def augment(shots: DataFrame, multiplier: int = 3, seed: int = 42, min_shots: int = 5,
            position_sd: float = 0.001, height_sd: float = 0.15) -> DataFrame:
    """Add ``multiplier`` jittered synthetic copies per shot.

    Copy 0 is the shot itself. Copies 1..m move each coordinate by N(0, position_sd) degrees
    and scale the height by 1 + N(0, height_sd); draws depend only on (shot_id, copy, seed).
    With fewer than ``min_shots`` shots the input is returned alone.
    """
    base = shots.select("shot_id", "latitude", "longitude", "rh98", "beam")
    n = base.count()
    m = multiplier if n >= min_shots else 0
    exploded = base.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(m))))
    return jittered(exploded, seed, position_sd, height_sd).select(
        "shot_id", "copy", "synthetic", "latitude", "longitude", "rh98",
        F.when(F.col("synthetic"), F.lit(None).cast("int")).otherwise(F.col("beam")).alias("beam"))


def jittered(copies: DataFrame, seed: int = 42, position_sd: float = 0.001, height_sd: float = 0.15) -> DataFrame:
    """Move and rescale the rows whose ``copy`` is above 0 and flag them as ``synthetic``.

    Each coordinate moves by N(0, position_sd) degrees and the height is scaled by 1 + N(0, height_sd).
    """
    key = ("shot_id", "copy", F.lit(str(seed)))
    synth = F.col("copy") > 0
    return copies.withColumns({
        "synthetic": synth,
        "latitude": F.when(synth, F.col("latitude") + position_sd * draws.normal(*key, F.lit("lat"))).otherwise(F.col("latitude")),
        "longitude": F.when(synth, F.col("longitude") + position_sd * draws.normal(*key, F.lit("lon"))).otherwise(F.col("longitude")),
        "rh98": F.when(synth, F.col("rh98") * (1 + height_sd * draws.normal(*key, F.lit("rh98")))).otherwise(F.col("rh98"))})


def beam_tracks(shots: DataFrame) -> DataFrame:
    """Count and extent of shots per beam."""
    return shots.groupBy("beam").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lon"), F.max("longitude").alias("max_lon"),
        F.avg("rh98").alias("mean_rh98"))


def regions_frame(spark) -> DataFrame:
    return spark.createDataFrame(REGIONS, "region string, r_min_lon double, r_min_lat double, "
                                          "r_max_lon double, r_max_lat double")


def assign_regions(shots: DataFrame, regions: DataFrame | None = None) -> DataFrame:
    """Each shot once per region whose inclusive box holds it.

    The region table is six fixed rows, so it is broadcast and joined on the box predicate.
    """
    regions = regions if regions is not None else regions_frame(shots.sparkSession)
    cond = ((F.col("longitude") >= F.col("r_min_lon")) & (F.col("longitude") <= F.col("r_max_lon"))
            & (F.col("latitude") >= F.col("r_min_lat")) & (F.col("latitude") <= F.col("r_max_lat")))
    return (shots.join(F.broadcast(regions), cond, "inner")
            .drop("r_min_lon", "r_min_lat", "r_max_lon", "r_max_lat"))


BEAM_ARRAYS = ["shot_number", "beam", "lat_lowestmode", "lon_lowestmode", "rh", "quality_flag",
               "degrade_flag", "solar_elevation", "sensitivity"]
RH98_INDEX = 98


def beam_group_reason(prefix: str = "BEAM") -> Column:
    """Why a decoded group yields no shots, or NULL when it is a well-formed beam group."""
    sizes = [F.size(F.col(a)) for a in BEAM_ARRAYS]
    any_null = F.lit(False)
    for a in BEAM_ARRAYS:
        any_null = any_null | F.col(a).isNull()
    unequal = F.lit(False)
    for s in sizes[1:]:
        unequal = unequal | (s != sizes[0])
    return (F.when(~F.coalesce(F.col("group_name").startswith(prefix), F.lit(False)), F.lit("not_beam_group"))
            .when(any_null, F.lit("null_array"))
            .when(unequal, F.lit("unequal_length")))


def flatten_granules(beam_chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded beam groups to one row per shot, plus the groups set aside with a reason.

    Element 98 of each height profile is taken before the arrays are zipped, so the
    101-value profiles never reach the exploded rows.
    """
    tagged = beam_chunks.withColumn("reason", beam_group_reason())
    rejects = tagged.where(F.col("reason").isNotNull()).select("granule_id", "group_name", "reason")
    good = tagged.where(F.col("reason").isNull())
    zipped = good.select(
        "granule_id", "group_name",
        F.posexplode(F.arrays_zip(
            F.col("shot_number").alias("shot_number"), F.col("beam").alias("beam"),
            F.col("lat_lowestmode").alias("lat"), F.col("lon_lowestmode").alias("lon"),
            F.transform("rh", lambda p: F.get(p, RH98_INDEX)).alias("rh98"),
            F.col("quality_flag").alias("quality_flag"), F.col("degrade_flag").alias("degrade_flag"),
            F.col("solar_elevation").alias("solar_elevation"), F.col("sensitivity").alias("sensitivity"),
        )).alias("position", "z"))
    shots = zipped.select(
        "granule_id", "group_name", F.col("position").cast("int").alias("position"),
        F.col("z.shot_number").alias("shot_id"), F.col("z.beam").alias("beam"),
        F.col("z.lat").alias("latitude"), F.col("z.lon").alias("longitude"),
        nan_to_null("z.rh98").alias("rh98"),
        F.col("z.quality_flag").alias("quality_flag"), F.col("z.degrade_flag").alias("degrade_flag"),
        nan_to_null("z.solar_elevation").alias("solar_elevation"),
        nan_to_null("z.sensitivity").alias("sensitivity"))
    return shots, rejects


def store_rows(shots: DataFrame) -> DataFrame:
    """Columns of the cell store: the shot plus its cell indices and key."""
    out = with_cells(shots)
    return out.withColumn("cell_key", cell_key("lat_cell", "lon_cell"))


# Reference SQL for the shot presets, over a view named lidar_shots.
GOOD_SHOTS_SQL = """
SELECT DISTINCT * FROM lidar_shots
WHERE quality_flag = 1 AND degrade_flag = 0 AND rh98 > 0 AND rh98 < 130 AND CAST(rh98 AS VARCHAR) NOT ILIKE '%nan%'
"""

QUALITY_FILTER_SQL = """
SELECT shot_id, granule_id, ts, beam,
       CASE WHEN CAST(latitude AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE latitude END AS latitude,
       CASE WHEN CAST(longitude AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE longitude END AS longitude,
       rh98, quality_flag, degrade_flag,
       CASE WHEN CAST(solar_elevation AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE solar_elevation END AS solar_elevation,
       CASE WHEN CAST(sensitivity AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE sensitivity END AS sensitivity
FROM (""" + GOOD_SHOTS_SQL + ")"

QUALITY_FILTER_DIRECT_SQL = """
SELECT DISTINCT shot_id, beam, latitude, longitude, rh98 FROM lidar_shots
WHERE quality_flag = 1 AND rh98 > 0 AND rh98 < 100 AND CAST(rh98 AS VARCHAR) NOT ILIKE '%nan%'
"""

VALID_LABELS_SQL = """
SELECT DISTINCT shot_id, latitude, longitude, rh98 FROM lidar_shots
WHERE rh98 > 0 AND CAST(rh98 AS VARCHAR) NOT ILIKE '%nan%' AND latitude IS NOT NULL AND CAST(latitude AS VARCHAR) NOT ILIKE '%nan%'
  AND longitude IS NOT NULL AND CAST(longitude AS VARCHAR) NOT ILIKE '%nan%'
"""

DEDUP_SHOTS_SQL = """
SELECT min(shot_id) AS shot_id, latitude, longitude, arg_min(rh98, shot_id) AS rh98,
       count(*) - 1 AS dropped
FROM (""" + GOOD_SHOTS_SQL + """) GROUP BY longitude, latitude
"""

BEAM_TRACKS_SQL = """
SELECT beam, count(*) AS n, min(latitude) AS min_lat, max(latitude) AS max_lat,
       min(longitude) AS min_lon, max(longitude) AS max_lon, avg(rh98) AS mean_rh98
FROM (""" + GOOD_SHOTS_SQL + """) GROUP BY beam
"""

REGION_ASSIGN_SQL = """
WITH regions(region, r_min_lon, r_min_lat, r_max_lon, r_max_lat) AS (VALUES
  ('north_america', -180.0, 15.0, -34.0, 51.6), ('south_america', -180.0, -51.6, -34.0, 15.0),
  ('europe', -34.0, 34.0, 45.0, 51.6), ('africa', -34.0, -51.6, 45.0, 34.0),
  ('asia', 45.0, -10.0, 180.0, 51.6), ('oceania', 45.0, -51.6, 180.0, -10.0))
SELECT s.shot_id, r.region, CAST(floor(s.latitude) AS INTEGER) AS lat_cell,
       CAST(floor(s.longitude) AS INTEGER) AS lon_cell
FROM (""" + GOOD_SHOTS_SQL + """) s JOIN regions r
  ON s.longitude BETWEEN r.r_min_lon AND r.r_max_lon AND s.latitude BETWEEN r.r_min_lat AND r.r_max_lat
"""

_NAN = "CAST({0} AS VARCHAR) ILIKE '%nan%'"

GRANULE_FLATTEN_SQL = """
WITH g AS (
  SELECT * FROM beam_chunks
  WHERE starts_with(group_name, 'BEAM') AND shot_number IS NOT NULL AND beam IS NOT NULL
    AND lat_lowestmode IS NOT NULL AND lon_lowestmode IS NOT NULL AND rh IS NOT NULL
    AND quality_flag IS NOT NULL AND degrade_flag IS NOT NULL AND solar_elevation IS NOT NULL
    AND sensitivity IS NOT NULL
    AND len(beam) = len(shot_number) AND len(lat_lowestmode) = len(shot_number)
    AND len(lon_lowestmode) = len(shot_number) AND len(rh) = len(shot_number)
    AND len(quality_flag) = len(shot_number) AND len(degrade_flag) = len(shot_number)
    AND len(solar_elevation) = len(shot_number) AND len(sensitivity) = len(shot_number)),
x AS (SELECT *, unnest(range(len(shot_number))) AS i FROM g),
y AS (SELECT granule_id, group_name, CAST(i AS INTEGER) AS position, shot_number[i + 1] AS shot_id,
             beam[i + 1] AS beam, lat_lowestmode[i + 1] AS latitude, lon_lowestmode[i + 1] AS longitude,
             CASE WHEN len(rh[i + 1]) >= 99 THEN CAST(rh[i + 1][99] AS DOUBLE) END AS r98,
             quality_flag[i + 1] AS quality_flag, degrade_flag[i + 1] AS degrade_flag,
             CAST(solar_elevation[i + 1] AS DOUBLE) AS se, CAST(sensitivity[i + 1] AS DOUBLE) AS sv
      FROM x)
SELECT granule_id, group_name, position, shot_id, beam, latitude, longitude,
       CASE WHEN """ + _NAN.format("r98") + """ THEN NULL ELSE r98 END AS rh98, quality_flag, degrade_flag,
       CASE WHEN """ + _NAN.format("se") + """ THEN NULL ELSE se END AS solar_elevation,
       CASE WHEN """ + _NAN.format("sv") + """ THEN NULL ELSE sv END AS sensitivity
FROM y
"""


def _sql_normal(dim: str) -> str:
    key = "md5(CAST(shot_id AS VARCHAR) || ':' || CAST(copy AS VARCHAR) || ':42:" + dim + "')"
    u1 = f"((('0x' || substr({key}, 1, 8))::BIGINT + 1) / 4294967297.0)"
    u2 = f"((('0x' || substr({key}, 9, 8))::BIGINT) / 4294967296.0)"
    return f"(sqrt(-2 * ln({u1})) * cos(2 * pi() * {u2}))"


AUGMENT_SHOTS_SQL = """
WITH g AS (""" + GOOD_SHOTS_SQL + """),
m AS (SELECT CASE WHEN count(*) >= 5 THEN 3 ELSE 0 END AS m FROM g),
c AS (SELECT g.*, CAST(unnest(range(m.m + 1)) AS INTEGER) AS copy FROM g, m)
SELECT shot_id, copy, copy > 0 AS synthetic,
       CASE WHEN copy > 0 THEN latitude + 0.001 * """ + _sql_normal("lat") + """ ELSE latitude END AS latitude,
       CASE WHEN copy > 0 THEN longitude + 0.001 * """ + _sql_normal("lon") + """ ELSE longitude END AS longitude,
       CASE WHEN copy > 0 THEN rh98 * (1 + 0.15 * """ + _sql_normal("rh98") + """) ELSE rh98 END AS rh98,
       CASE WHEN copy > 0 THEN NULL ELSE beam END AS beam
FROM c
"""

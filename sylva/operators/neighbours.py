"""Shots compared with the shots around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.operators.shots import GOOD_SHOTS_SQL
from sylva.session import cut_lineage

METRES_PER_DEGREE = 111_000.0
NEIGHBOUR_METRES = 100.0


def _middle(ordered: Column, n: Column, at) -> Column:
    """Median of ``n`` ordered values, of which ``at(i)`` gives the i-th from 0."""
    half = F.floor((n - 1) / 2).cast("int")
    return (at(ordered, half) + at(ordered, F.floor(n / 2).cast("int"))) / 2


def neighbour_heights(shots: DataFrame, metres: float = NEIGHBOUR_METRES) -> DataFrame:
    """Compare each shot's height with the heights at most ``metres`` away; shots without neighbours are left out.

    Takes distinct shots with shot_id, latitude, longitude and rh98. Longitudes do not wrap at 180 degrees.

    Shots at one place share their surroundings, so places are paired, not shots. They meet in cells as high as
    the distance and, in each row of cells, wide enough for it: a place looks into the three by three
    cells around it. The heights around one place are held in one row.
    """
    places = cut_lineage(shots.groupBy("latitude", "longitude").agg(F.collect_list("rh98").alias("heights")), "places")
    # A little more than the distance, so that rounding leaves no pair out.
    side = metres * 1.000001 / METRES_PER_DEGREE
    row = F.floor(F.col("latitude") / side)

    def column(row: Column) -> Column:
        """Columns narrow with the latitude; next to the poles one spans all longitudes."""
        farthest = F.least(F.greatest(F.abs(row - 1), F.abs(row + 2)) * side, F.lit(90.0))
        return F.floor(F.col("longitude") / F.least(F.lit(360.0), side / F.greatest(F.cos(F.radians(farthest)), F.lit(1e-9))))

    homes = places.select(row.alias("row"), column(row).alias("col"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "heights")
    looks = places.select("latitude", "longitude", F.explode(F.sequence(row - 1, row + 1)).alias("row"))
    looks = looks.withColumn("col", column(F.col("row"))).withColumn("col", F.explode(F.sequence(F.col("col") - 1, F.col("col") + 1)))
    dy = METRES_PER_DEGREE * (F.col("latitude") - F.col("lat"))
    dx = METRES_PER_DEGREE * (F.col("longitude") - F.col("lon")) * F.cos(F.radians((F.col("latitude") + F.col("lat")) / 2))
    around = (looks.join(homes, ["row", "col"]).where(F.sqrt(dx * dx + dy * dy) <= metres)
              .groupBy("latitude", "longitude").agg(F.sort_array(F.flatten(F.collect_list("heights"))).alias("around"))
              .where(F.size("around") > 1))
    n = F.size("around") - 1
    own = F.array_position("around", F.col("rh98")) - 1
    # The shot's own height is skipped, once.
    others = lambda heights, i: F.get(heights, F.when(i >= own, i + 1).otherwise(i).cast("int"))
    compared = shots.join(around, ["latitude", "longitude"]).select(
        "shot_id", "rh98", "around", n.alias("n"), own.alias("own"), _middle(F.col("around"), n, others).alias("neighbour_median"))
    far = F.sort_array(F.transform(
        F.filter("around", lambda h, i: i != F.col("own")), lambda h: F.abs(h - F.col("neighbour_median"))))
    return compared.select(
        "shot_id", F.col("n").cast("long").alias("neighbours"), "neighbour_median",
        _middle(far, F.col("n"), F.get).alias("spread"), (F.col("rh98") - F.col("neighbour_median")).alias("deviation"))


NEIGHBOUR_HEIGHTS_SQL = f"""
WITH good AS ({GOOD_SHOTS_SQL}),
pairs AS (
  SELECT a.shot_id, a.rh98, b.rh98 AS other FROM good a JOIN good b
    ON b.latitude BETWEEN a.latitude - 0.001 AND a.latitude + 0.001 AND a.shot_id <> b.shot_id
   AND sqrt(pow(111000 * (a.latitude - b.latitude), 2)
          + pow(111000 * (a.longitude - b.longitude) * cos(radians((a.latitude + b.latitude) / 2)), 2)) <= 100),
middles AS (SELECT shot_id, median(other) AS middle FROM pairs GROUP BY shot_id)
SELECT shot_id, count(*) AS neighbours, any_value(middle) AS neighbour_median, median(abs(other - middle)) AS spread,
       any_value(rh98) - any_value(middle) AS deviation
FROM pairs JOIN middles USING (shot_id) GROUP BY shot_id
"""

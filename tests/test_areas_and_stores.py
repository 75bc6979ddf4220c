"""Work that must not grow with other areas, other cells or unchanged input."""

import json
import os
import shutil

from pyspark.sql import functions as F

from sylva.functions.geo import cell_index
from sylva.operators import model as MO
from sylva.operators import raster as R
from sylva.session import cut_lineage, run_folder
from sylva.streaming.ingest import _earlier_rows, _write_batch_partitions


def bytes_read(df):
    """Size of the files that a scan has read."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("filesSize").value()


def test_an_area_reads_its_own_files_only(spark):
    def one_area(n_areas):
        rows = spark.range(n_areas * 500).select((F.col("id") % n_areas).alias("aoi_id"), F.rand(1).alias("elevation"))
        return bytes_read(cut_lineage(rows.repartition("aoi_id"), by="aoi_id").where("aoi_id = 1"))

    assert one_area(20) < 1.2 * one_area(2)


def test_results_per_area_are_one_table(spark):
    rows = cut_lineage(spark.createDataFrame([(a, i) for a in range(20) for i in range(a)], "aoi_id long, v long"), by="aoi_id")
    found = MO.per_area(list(range(1, 20)), rows, lambda a, own: own.withColumn("sum", F.col("v") + a), "sum long, aoi_id long, v long")
    assert found.columns == ["sum", "aoi_id", "v"]
    assert sorted(found.collect()) == sorted((i + a, a, i) for a in range(20) for i in range(a))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1


def test_stream_reads_earlier_shots_of_its_cells_and_ids_only(spark):
    folder = run_folder(spark, "test_stream")
    # Invented shots: each batch has newer ids, in the same four cells.
    shots = spark.range(4000).select(
        F.col("id").alias("shot_id"), cell_index(F.col("id") % 4 + 0.5).alias("lat_cell"), F.lit(1).alias("lon_cell"), (F.col("id") / 1000).cast("int").alias("batch_id"))
    _write_batch_partitions(shots, folder, ["lat_cell", "lon_cell", "batch_id"])
    keys = ["lat_cell", "lon_cell", "shot_id"]
    batch = shots.where("lat_cell = 2 and shot_id between 1500 and 1600").drop("batch_id")
    earlier = _earlier_rows(batch, folder, keys, "shot_id", 9)
    assert {r.shot_id for r in earlier.collect()} == {i for i in range(1500, 1601) if i % 4 == 2}
    plan = earlier._jdf.queryExecution().executedPlan().toString()
    assert "lat_cell" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(shot_id,1502)" in plan
    assert bytes_read(earlier) <= bytes_read(spark.read.parquet(folder).where("lat_cell = 2"))


def test_edge_of_a_grid_spans_its_pixels(spark):
    grid = spark.createDataFrame([("g", 1, 32611, 3, 4, 30.0, 0.0, 500000.0, 0.0, -30.0, 4000000.0)],
                                 "grid_id string, aoi_id long, epsg int, height int, width int, a double, b double, c double, d double, e double, f double")
    low_x, high_x, low_y, high_y, n = R.edge_corners(grid).agg(F.min("x"), F.max("x"), F.min("y"), F.max("y"), F.count("*")).first()
    assert (low_x, high_x, low_y, high_y) == (500000.0, 500120.0, 3999910.0, 4000000.0) and n == 2 * 4 + 2 * 5

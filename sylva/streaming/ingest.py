"""Resumable ingest of landed lidar granules into the cell-partitioned shot store.

Decoded beam groups land as Parquet files in a landing folder. A Structured Streaming query
reads them with a declared schema, a few files per micro-batch, and ``foreachBatch``:

- skips granules that the caller names as done,
- flattens beam groups to shots and quarantines malformed groups with a reason,
- keeps shots of the strict quality preset, one row per shot id, that no earlier batch stored
  (the groups of a granule may land in several files, and a granule may land again),
- writes them into the store partitioned by (lat_cell, lon_cell, batch_id),
- appends one ledger row per granule and batch.

Every write of batch ``b`` overwrites the partitions of ``b`` only (dynamic overwrite), so a
batch replayed after a failure replaces its own output instead of adding rows; the
checkpoint folder makes a restarted query resume after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from sylva.functions.geo import cell_index
from sylva.operators import shots as S
from sylva.session import cut_lineage
from sylva.sources import store as ST
from sylva.sources.tables import SCHEMAS

STORE_COLUMNS = ["shot_id", "granule_id", "beam", "latitude", "longitude", "rh98", "solar_elevation",
                 "sensitivity", "lat_cell", "lon_cell"]
FILES_PER_BATCH = 16


def _write_batch_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    (df.write.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols)
       .mode("overwrite").parquet(path))


def _earlier_rows(rows: DataFrame, path: str, keys: list[str], order: str, batch_id: int) -> DataFrame:
    """Keys that batches before this one wrote to ``path``, as far as they can be among ``rows``.

    Only folders of the cells in ``rows`` are listed and read (there are 64,800 cells at most), and in their
    files only the blocks whose range of ``order`` meets that of ``rows``. Ids grow with time, so what is read
    depends on the batch, not on what was stored before.
    """
    schema = StructType([*(StructField(k, rows.schema[k].dataType) for k in keys), StructField("batch_id", IntegerType())])
    spark = rows.sparkSession
    name = lambda c: F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")))
    folder = F.concat_ws("/", *(name(c) for c in ST.CELL_COLUMNS if c in keys))
    low, high, here = rows.agg(F.min(order), F.max(order), F.collect_set(folder)).first()
    stored = [f for f in sorted(here) if ST.path_exists(spark, f"{path}/{f}")]
    if not stored:
        return spark.createDataFrame([], schema)
    earlier = spark.read.schema(schema).option("basePath", path).parquet(*(f"{path}/{f}" for f in stored))
    return earlier.where(folder.isin(stored) & (F.col("batch_id") < int(batch_id)) & F.col(order).between(low, high))


def _not_in_earlier_batches(rows: DataFrame, path: str, keys: list[str], order: str, batch_id: int) -> DataFrame:
    """Rows whose keys no batch before this one wrote to ``path``; later ones don't count, so a batch can be replayed."""
    if not ST.path_exists(rows.sparkSession, path):
        return rows
    earlier = _earlier_rows(rows, path, keys, order, batch_id).select(*[F.col(k).alias(f"earlier_{k}") for k in keys])
    return rows.join(earlier, [F.col(k).eqNullSafe(F.col(f"earlier_{k}")) for k in keys], "left_anti")


def process_batch(batch: DataFrame, batch_id: int, store_dir: str, ledger_dir: str, quarantine_dir: str,
                  done_granules: DataFrame | None = None) -> None:
    """Ingest one micro-batch of decoded beam groups; safe to run again for the same id."""
    if done_granules is not None:
        batch = batch.join(done_granules.select("granule_id").distinct(), "granule_id", "left_anti")
    batch = batch.persist()
    shots, rejects = S.flatten_granules(batch)
    kept = S.distinct_shots(shots.where(S.strict_quality()))
    kept = kept.select(*[c for c in STORE_COLUMNS if c not in ("lat_cell", "lon_cell")],
                       cell_index("latitude").alias("lat_cell"), cell_index("longitude").alias("lon_cell"))
    kept = _not_in_earlier_batches(kept, store_dir, ["lat_cell", "lon_cell", "shot_id"], "shot_id", batch_id)
    rejects = _not_in_earlier_batches(rejects, quarantine_dir, ["granule_id", "group_name", "reason"], "granule_id", batch_id)
    # Written aside for the store and the ledger: a cached plan that reads the store would start anew when it changes.
    kept = cut_lineage(kept.withColumn("batch_id", F.lit(int(batch_id))), "batch_shots")
    _write_batch_partitions(ST.partition_for_write(kept), store_dir, ["lat_cell", "lon_cell", "batch_id"])
    _write_batch_partitions(rejects.withColumn("batch_id", F.lit(int(batch_id))), quarantine_dir, ["batch_id"])
    counts = kept.groupBy("granule_id").agg(F.count(F.lit(1)).alias("valid_shots"))
    ledger = (batch.select("granule_id").distinct().join(counts, "granule_id", "left")
              .select("granule_id", F.lit(int(batch_id)).alias("batch_id"), F.current_timestamp().alias("ts"),
                      F.coalesce("valid_shots", F.lit(0)).cast("bigint").alias("valid_shots")))
    _write_batch_partitions(ledger, ledger_dir, ["batch_id"])
    batch.unpersist()


def run_ingest(spark: SparkSession, landing_dir: str, out_dir: str, done_granules: DataFrame | None = None,
               files_per_batch: int = FILES_PER_BATCH) -> None:
    """Drain the landing folder into the store under ``out_dir`` and stop.

    ``out_dir`` holds ``store``, ``ledger``, ``quarantine`` and the stream ``checkpoint``;
    running again later ingests only files that landed since.
    """
    stream = (spark.readStream.schema(SCHEMAS["beam_chunks"]).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))
    dirs = {k: f"{out_dir}/{k}" for k in ("store", "ledger", "quarantine")}

    def each(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, dirs["store"], dirs["ledger"], dirs["quarantine"], done_granules)

    query = (stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_store(spark: SparkSession, out_dir: str) -> DataFrame:
    """The shots ingested so far, in store column order."""
    return spark.read.parquet(f"{out_dir}/store").select(*STORE_COLUMNS)


def read_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/ledger")

"""Spark session construction and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects: adaptive execution (coalescing and skew-join splitting),
# UTC wall clock, and Arrow for the few pandas hand-offs.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(app_name: str = "sylva", master: str | None = None,
                shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a shared file system. Only a local session without
    the setting gets a fresh private folder, which is then registered with the context.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="sylva-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/sylva/{job}/{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, job: str) -> str:
    """A stable folder under the shared root for outputs that reruns replace."""
    base = os.environ.get("SYLVA_OUTPUT_ROOT") or f"{checkpoint_root(spark)}/sylva-out"
    return f"{base.rstrip('/')}/{job}"


def cut_lineage(df, name: str = "stage", by: str | None = None):
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and return the
    frame read back from it.

    Used after expensive stages that feed several consumers (composites, feature tables),
    so executor loss replays from the written table instead of from the raw tables. One
    write job computes the stage once (a reliable RDD checkpoint would compute it twice),
    and readers of the table get column pruning and filter pushdown. With ``by`` each value of
    that column gets files of its own, and a filter on it reads no others.
    """
    spark = df.sparkSession
    path = run_folder(spark, f"stages/{name}")
    if by is None:
        df.write.parquet(path)
        return spark.read.parquet(path)
    df.write.partitionBy(by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(df.columns)

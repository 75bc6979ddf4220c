"""The ingest stream when granules land again, when it restarts, and when a batch is replayed."""

from __future__ import annotations

import pytest

from sylva.sources.tables import Tables
from sylva.streaming import ingest


@pytest.fixture
def landed(spark, sf0001, tmp_path):
    """All beam groups in one file, ingested once: landing folder, output folder and shot ids."""
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    Tables(spark, sf0001).beam_chunks.coalesce(1).write.parquet(landing)
    ingest.run_ingest(spark, landing, out)
    return landing, out, _shot_ids(spark, out)


def _shot_ids(spark, out):
    return sorted(r[0] for r in ingest.read_store(spark, out).select("shot_id").collect())


def test_granules_that_land_again_add_nothing(spark, sf0001, landed):
    landing, out, before = landed
    assert before and len(before) == len(set(before))
    Tables(spark, sf0001).beam_chunks.coalesce(1).write.mode("append").parquet(landing)
    ingest.run_ingest(spark, landing, out)
    assert _shot_ids(spark, out) == before


def test_groups_of_a_granule_in_files_of_different_batches(spark, sf0001, landed, tmp_path):
    _, out, before = landed
    parts, other = str(tmp_path / "parts"), str(tmp_path / "other")
    chunks = Tables(spark, sf0001).beam_chunks
    for k in (0, 1):
        chunks.where(f"pmod(hash(group_name), 2) = {k}").coalesce(1).write.mode("append").parquet(parts)
    ingest.run_ingest(spark, parts, other, files_per_batch=1)
    assert ingest.read_ledger(spark, other).select("batch_id").distinct().count() == 2
    assert _shot_ids(spark, other) == before
    rejected = [spark.read.parquet(f"{o}/quarantine").count() for o in (out, other)]
    assert rejected[0] == rejected[1]


def test_replayed_batch_replaces_itself(spark, sf0001, landed):
    _, out, before = landed
    chunks = Tables(spark, sf0001).beam_chunks
    assert chunks.select("granule_id").distinct().count() > 1
    ingest.process_batch(chunks, 0, f"{out}/store", f"{out}/ledger", f"{out}/quarantine")
    assert _shot_ids(spark, out) == before


def test_done_granules_are_skipped(spark, landed, tmp_path):
    landing, out, before = landed
    done = ingest.read_store(spark, out).select("granule_id").limit(1).collect()[0][0]
    other = str(tmp_path / "other")
    ingest.run_ingest(spark, landing, other, spark.createDataFrame([(done,)], "granule_id string"))
    kept = ingest.read_store(spark, other)
    assert kept.where(kept.granule_id == done).count() == 0
    assert kept.count() == ingest.read_store(spark, out).where(f"granule_id <> '{done}'").count() > 0


def test_only_folders_of_the_batch_are_listed(spark, tmp_path):
    """A batch with shots in one cell and without a cell, in a store that has other cells too."""
    schema, store = "shot_id long, lat_cell int, lon_cell int, batch_id int", str(tmp_path / "store")
    stored = [(1, 1, 1, 0), (2, 5, 5, 0), (3, None, None, 0), (4, 1, 1, 7)]
    spark.createDataFrame(stored, schema).write.partitionBy("lat_cell", "lon_cell", "batch_id").parquet(store)
    batch = spark.createDataFrame([(1, 1, 1, 3), (3, None, None, 3), (9, 8, 8, 3)], schema)
    keys = ["lat_cell", "lon_cell", "shot_id"]
    earlier = ingest._earlier_rows(batch, store, keys, "shot_id", 3)
    assert sorted(r.shot_id for r in earlier.collect()) == [1, 3]
    assert len(earlier.inputFiles()) == 3 and not any("lat_cell=5" in f for f in earlier.inputFiles())
    assert [r.shot_id for r in ingest._not_in_earlier_batches(batch, store, keys, "shot_id", 3).collect()] == [9]
    assert ingest._earlier_rows(batch.where("shot_id = 9"), store, keys, "shot_id", 3).isEmpty()

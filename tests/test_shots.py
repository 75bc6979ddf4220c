"""Shot and study-area jobs against DuckDB reference SQL, plus hand-worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sylva.operators import aoi as A
from sylva.operators import shots as S
from sylva.plans import shots as P

from .oracle import compare, duck

CASES = [
    (P.quality_filter, S.QUALITY_FILTER_SQL),
    (P.quality_filter_direct, S.QUALITY_FILTER_DIRECT_SQL),
    (P.valid_labels, S.VALID_LABELS_SQL),
    (P.dedup_shots, S.DEDUP_SHOTS_SQL),
    (P.beam_tracks, S.BEAM_TRACKS_SQL),
    (P.region_assign, S.REGION_ASSIGN_SQL),
    (P.aoi_shots, A.AOI_SHOTS_SQL),
    (P.aoi_cells, A.AOI_CELLS_SQL),
    (P.shot_summary, A.SHOT_SUMMARY_SQL),
    (P.sample_sufficiency, A.SAMPLE_SUFFICIENCY_SQL),
    (P.aoi_stats, A.AOI_STATS_SQL),
    (P.aoi_shots_dated, A.AOI_SHOTS_DATED_SQL),
    (P.granule_flatten, S.GRANULE_FLATTEN_SQL),
    (P.augment_shots, S.AUGMENT_SHOTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf001, job, sql):
    compare(job(spark, sf001), duck(sf001), sql)


def test_strict_preset_cases(spark):
    rows = [(i, 1, 0, h) for i, h in enumerate([0.0, 0.1, 100.0, 129.9, 130.0, float("nan")])]
    df = spark.createDataFrame(rows, "shot_id long, quality_flag int, degrade_flag int, rh98 double")
    assert sorted(r.rh98 for r in df.where(S.strict_quality()).collect()) == [0.1, 100.0, 129.9]
    assert [r.rh98 for r in df.where(S.direct_quality()).collect()] == [0.1]


def test_cell_key_floors(spark):
    from sylva.functions.geo import cell_index, cell_key
    df = spark.createDataFrame([(32.5, -117.2), (33.0, -116.0)], "lat double, lon double")
    keys = [r[0] for r in df.select(cell_key(cell_index("lat"), cell_index("lon"))).collect()]
    assert keys == ["lat_32_lon_-118", "lat_33_lon_-116"]


def test_validate_reasons(spark):
    # Requests made up for the test, one per rule.
    rows = [
        (1, "-117.28, 32.53 ,-116.42,33.51", None, None, None, None, None, None, None, None),
        (2, "-117,32,-116", None, None, None, None, None, None, None, None),
        (3, "190,32,191,33", None, None, None, None, None, None, None, None),
        (4, "-116,32,-117,33", "2025-06-31", None, None, None, 120, None, " HGB", 5),
        (5, "1,1,2,2", None, None, None, None, None, None, "rfr", None),
    ]
    df = spark.createDataFrame(rows, "aoi_id long, bbox string, shot_start string, shot_end string, "
                               "scene_start string, scene_end string, cloud_threshold int, "
                               "dem_dataset string, algorithm string, resolution int")
    out = {r.aoi_id: r for r in A.validate_requests(df).collect()}
    assert out[1].accepted and out[1].reasons == [] and out[1].algorithm == "RFR"
    assert out[1].cloud_threshold == 20 and out[1].resolution == 30 and out[1].dem_dataset == "COP30"
    assert out[2].reasons == ["bad_bbox"] and out[2].min_lon is None
    assert out[3].reasons == ["lon_range"]
    assert out[4].reasons == ["lon_order", "bad_date", "cloud_range", "resolution_range", "algorithm"]
    assert out[5].reasons == ["algorithm"]


def test_augment_is_seeded(spark, sf0001):
    a = P.augment_shots(spark, sf0001).orderBy("shot_id", "copy").collect()
    b = P.augment_shots(spark, sf0001).repartition(3).orderBy("shot_id", "copy").collect()
    assert a == b
    n0 = sum(1 for r in a if r.copy == 0)
    assert len(a) == 4 * n0
    synth = [r for r in a if r.synthetic]
    assert all(r.beam is None for r in synth)


def test_granule_flatten_rejects(spark):
    rows = [
        ("g1", "BEAM0000", [1, 2], [0, 0], [1.0, 2.0], [3.0, 4.0], [[float(i) for i in range(101)]] * 2,
         [1, 1], [0, 0], [1.0, 2.0], [0.9, float("nan")]),
        ("g1", "METADATA", None, None, None, None, None, None, None, None, None),
        ("g1", "BEAM0001", [1], [0, 0], [1.0], [3.0], [[1.0]], [1], [0], [1.0], [1.0]),
    ]
    from sylva.sources.tables import SCHEMAS
    df = spark.createDataFrame(rows, SCHEMAS["beam_chunks"])
    shots, rejects = S.flatten_granules(df)
    got = shots.orderBy("position").collect()
    assert [r.rh98 for r in got] == [98.0, 98.0]
    assert got[1].sensitivity is None
    assert sorted(r.reason for r in rejects.collect()) == ["not_beam_group", "unequal_length"]

"""Shot profiles against NumPy brute force."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from sylva.functions.stats import percentiles


def _good(root):
    df = pd.read_parquet(os.path.join(root, "lidar_shots.parquet"))
    ok = (df.quality_flag == 1) & (df.degrade_flag == 0) & (df.rh98 > 0) & (df.rh98 < 130)
    return df[ok].drop_duplicates("shot_id")


def test_exact_percentiles_with_ties(spark):
    vals = [1.0] * 500 + list(np.linspace(0, 10, 301))
    df = spark.createDataFrame([(float(x),) for x in vals], "v double")
    got = percentiles(df, [], "v", {"a": 0.1, "b": 0.5, "c": 0.9}).first()
    assert list(got) == pytest.approx(list(np.percentile(vals, [10, 50, 90])))


def test_percentiles_of_a_group_that_spans_tasks(spark):
    rng = np.random.default_rng(3)
    groups = {"large": np.concatenate([rng.normal(20, 8, 4000), np.full(300, 12.5), rng.uniform(0, 1, 50)]), "one": np.array([7.0]), "four": np.array([1.0, 2, 4, 8])}
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [("large", None), ("large", float("nan")), ("none", None)]
    shares = {f"p{i}": i / 100 for i in (0, 5, 25, 50, 75, 95, 100)}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = percentiles(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", shares).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert {r.k for r in found} == set(groups)
    for r in found:
        np.testing.assert_allclose(r[1:], np.percentile(groups[r.k], [100 * s for s in shares.values()]), rtol=1e-12)

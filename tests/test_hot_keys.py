"""Work on tables in which one key holds nearly all rows."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from sylva.functions.stats import histogram


def test_histogram_does_not_shuffle_values_on_their_key(spark):
    values = spark.range(50_000).select(F.when(F.col("id") >= 0, "height").alias("variable"), (F.col("id") % 100).cast("double").alias("value"))
    counted = histogram(values, ["variable"], "value", 10)
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert not re.search(r"hashpartitioning\(variable#\d+, \d+\)", plan)
    assert [r["count"] for r in counted.orderBy("bin").collect()] == [5000] * 10

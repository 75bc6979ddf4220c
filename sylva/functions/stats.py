"""Aggregate expressions shared by validation and profiling jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylva.functions.columns import col, nan_to_null
from sylva.session import cut_lineage


def regression_aggs(observed: str = "observed", predicted: str = "predicted") -> list[Column]:
    """Partial-aggregatable sums behind every accuracy metric, one pass per group."""
    y, p = col(observed), col(predicted)
    e = p - y
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum(e * e).alias("_sse"),
        F.var_pop(y).alias("_var_y"),
        F.var_pop(e).alias("_var_e"),
        F.avg(e).alias("bias"),
        F.avg(F.abs(e)).alias("mae"),
        F.max(F.abs(e)).alias("max_error"),
        (100.0 * F.avg(F.abs(e / (y + 1e-10)))).alias("mape"),
    ]


def r2_from(n: Column, sse: Column, var_y: Column) -> Column:
    """R² = 1 - SSE/SST; NULL below 2 rows; with constant observations 1 if exact else 0."""
    sst = var_y * n
    return (F.when(n < 2, F.lit(None).cast("double"))
            .when(sst == 0, F.when(sse == 0, 1.0).otherwise(0.0))
            .otherwise(1.0 - sse / sst))


def finish_regression(df: DataFrame, keys: list[str], extra: bool = True) -> DataFrame:
    """Turn :func:`regression_aggs` output into named metrics."""
    n, sse, var_y, var_e = F.col("n"), F.col("_sse"), F.col("_var_y"), F.col("_var_e")
    cols = [*keys, n.cast("bigint").alias("n"), r2_from(n, sse, var_y).alias("r2"),
            F.sqrt(sse / n).alias("rmse"), F.col("mae")]
    if extra:
        ev = (F.when(var_y == 0, F.when(sse == 0, 1.0).otherwise(0.0))
              .otherwise(1.0 - var_e / var_y))
        cols += [ev.alias("explained_variance"), F.col("max_error"), F.col("bias"), F.col("mape")]
    else:
        cols += [F.col("bias")]
    return df.select(*cols)


def edge(lo: Column, hi: Column, k, n_bins: int) -> Column:
    """Bin edge k of n equal-width bins on [lo, hi]; the last edge is exactly hi."""
    k = k if isinstance(k, Column) else F.lit(k)
    return F.when(k >= n_bins, hi).otherwise(lo + k * ((hi - lo) / n_bins))


def bin_index(x: Column, lo: Column, hi: Column, n_bins: int, last_closed: bool = True) -> Column:
    """Equal-width bin of x on [lo, hi], matching edge comparisons exactly.

    With ``last_closed`` the maximum falls in the last bin; otherwise it falls in none
    (NULL). Values outside [lo, hi] give NULL.
    """
    raw = F.floor((x - lo) * (F.lit(float(n_bins)) / (hi - lo))).cast("int")
    b = F.least(F.greatest(raw, F.lit(0)), F.lit(n_bins - 1))
    b = (F.when(x < edge(lo, hi, b, n_bins), b - 1)
         .when((b < n_bins - 1) & (x >= edge(lo, hi, b + 1, n_bins)), b + 1)
         .otherwise(b))
    inside = (x >= lo) & (x < hi)
    if last_closed:
        inside = inside | (x == hi)
    return F.when(inside, b)


def widened_bounds(lo: Column, hi: Column) -> tuple[Column, Column]:
    """A constant range is widened by 0.5 on each side, as NumPy does for histograms."""
    same = lo == hi
    return F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi)


def histogram(long_df: DataFrame, keys: list[str], value: str, n_bins: int,
              last_closed: bool = True, widen: bool = True) -> DataFrame:
    """Equal-width histogram of ``value`` per group, every bin kept (count 0 when empty).

    The per-group bounds are written as a table first. The planner then knows their size and
    broadcasts them if they are small, so the values are not shuffled on their few keys. The
    counts are a partial aggregate, and the bin spine comes from the bounds table.
    """
    bounds = long_df.groupBy(*keys).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    if widen:
        lo, hi = widened_bounds(F.col("_lo"), F.col("_hi"))
        bounds = bounds.select(*keys, lo.alias("_lo"), hi.alias("_hi"))
    bounds = cut_lineage(bounds.where(F.col("_lo").isNotNull()), "bounds")
    b = bin_index(F.col(value), F.col("_lo"), F.col("_hi"), n_bins, last_closed)
    counts = (long_df.join(bounds, keys)
              .select(*keys, b.alias("bin")).where(F.col("bin").isNotNull())
              .groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count")))
    spine = bounds.select(*keys, "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))
    out = spine.join(counts, [*keys, "bin"], "left")
    return out.select(*keys, F.col("bin").cast("int").alias("bin"),
                      edge(F.col("_lo"), F.col("_hi"), F.col("bin"), n_bins).alias("lo"),
                      edge(F.col("_lo"), F.col("_hi"), F.col("bin") + 1, n_bins).alias("hi"),
                      F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def percentiles(df: DataFrame, keys: list[str], value: str, wanted: dict[str, float]) -> DataFrame:
    """Exact percentiles per group, with linear interpolation between neighbouring values.

    ``wanted`` names each output column and its share (0 to 1). Missing values and NaN take no
    part, and a group without others has no row. Distinct values are counted and dealt out in
    order, so each finds its rank from the counts of the tasks before it. A group of any size
    is thus spread over tasks, and no buffer or driver list holds its values.
    """
    values = df.select(*keys, nan_to_null(value).alias("_v")).where(F.col("_v").isNotNull())
    counted = values.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n"))
    ordered = cut_lineage(counted.repartitionByRange(*keys, "_v").withColumn("_part", F.spark_partition_id()), "ordered")
    parts = ordered.groupBy(*keys, "_part").agg(F.sum("_n").alias("_in_part"))
    group = Window.partitionBy(*keys)
    parts = parts.select(*keys, "_part", F.sum("_in_part").over(group).alias("_total"),
                         (F.sum("_in_part").over(group.orderBy("_part")) - F.col("_in_part")).alias("_before"))
    in_part = Window.partitionBy(*keys, "_part").orderBy("_v")
    after = F.col("_before") + F.sum("_n").over(in_part)
    ranked = ordered.join(parts, [*keys, "_part"]).withColumn("_after", after)

    def at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("_after")) & (rank >= F.col("_after") - F.col("_n")), F.col("_v")))

    def interpolated(share: float) -> Column:
        place = (F.col("_total") - 1) * F.lit(float(share))
        low, high = at(F.floor(place)), at(F.ceil(place))
        return low + (high - low) * F.max(place - F.floor(place))

    return ranked.groupBy(*keys).agg(*[interpolated(share).alias(name) for name, share in wanted.items()])


def pearson(x: str, y: str) -> Column:
    """Pearson correlation that is NULL (not an error) for a constant column or < 2 rows."""
    sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
    return F.when((F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))

"""Small column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; anything else is kept. Spark orders NaN above every number and
    lets it into medians, so NaN is normalised before any comparison or aggregate."""
    c = col(c).cast("double")
    return F.nanvl(c, F.lit(None).cast("double"))


def is_finite(c) -> Column:
    """True for a non-null, non-NaN, non-infinite value."""
    c = col(c).cast("double")
    return (c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))))


def clip(c, lo: float, hi: float) -> Column:
    """Clip to [lo, hi] keeping NULL as NULL (``least``/``greatest`` would turn it into a bound)."""
    c = col(c)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(c.cast("double"), F.lit(float(lo))), F.lit(float(hi))))


def round_half_even(c, digits: int) -> Column:
    return F.bround(col(c), digits)

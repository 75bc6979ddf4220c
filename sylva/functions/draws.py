"""Seeded pseudo-random draws fixed by row keys, independent of partitioning.

A draw hashes its key columns with MD5 and reads leading hex digits as an integer, so the
same key always gets the same value on any cluster layout, and DuckDB can recompute it:
``('0x' || substr(md5(k), 1, 8))::bigint`` equals ``conv(substr(md5(k), 1, 8), 16, 10)``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from sylva.functions.columns import col

_SCALE = float(2 ** 32)


def draw_key(*parts) -> Column:
    """The string hashed for a draw: key parts joined with ':'."""
    return F.concat_ws(":", *[col(p).cast("string") if not isinstance(p, (int, float)) else F.lit(str(p))
                              for p in parts])


def _hex_int(key: Column, start: int) -> Column:
    return F.conv(F.substring(F.md5(key), start, 8), 16, 10).cast("bigint")


def uniform(*parts, start: int = 1) -> Column:
    """Uniform draw in [0, 1) from the MD5 of the key parts (hex digits start..start+7)."""
    return _hex_int(draw_key(*parts), start).cast("double") / _SCALE


def normal(*parts) -> Column:
    """Standard normal draw by Box-Muller on two uniforms taken from one MD5 digest."""
    key = draw_key(*parts)
    u1 = (_hex_int(key, 1).cast("double") + 1.0) / (_SCALE + 1.0)
    u2 = _hex_int(key, 9).cast("double") / _SCALE
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def fold(k: int, *parts) -> Column:
    """Fold number 0..k-1 from a uniform draw."""
    return F.least(F.floor(uniform(*parts) * k), F.lit(k - 1)).cast("int")

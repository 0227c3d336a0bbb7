"""Repeatable random draws keyed by row content.

A draw is a hash of (seed, tag, key columns), so it does not depend on
partitioning, row order or which other rows are present, and the same input
and seed always give the same value.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def keyed_uniform(seed: int, tag: str, *keys: Column) -> Column:
    """A U(0, 1) draw, open at both ends, from a 64-bit hash of the key."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *keys)
    top53 = F.shiftrightunsigned(h, 11)
    return (top53.cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def keyed_normal(seed: int, tag: str, *keys: Column, mean: float = 0.0,
                 sd: float = 1.0) -> Column:
    """A N(mean, sd) draw by the Box-Muller transform of two keyed uniforms."""
    u1 = keyed_uniform(seed, tag + ":u1", *keys)
    u2 = keyed_uniform(seed, tag + ":u2", *keys)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.lit(mean) + F.lit(sd) * z


def keyed_between(seed: int, tag: str, low: float, high: float, *keys: Column) -> Column:
    """A U(low, high) draw."""
    return F.lit(low) + F.lit(high - low) * keyed_uniform(seed, tag, *keys)

"""Repeatable pseudo-random numbers derived from keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = 1 << 53


def unit_hash(seed: int | str, *cols: Column) -> Column:
    """Uniform value in [0, 1) that depends only on the seed and the columns."""
    h = F.xxhash64(F.lit(str(seed)), *cols)
    return F.pmod(h, F.lit(_MANTISSA)).cast("double") / float(_MANTISSA)

"""Gap-free numbering of rows in a given order, without a global window.

A window with no partition key sorts everything in one task. Instead the rows
are cut into ranges of the order key at cut points taken from a small random
sample; each range is numbered by its own window, and the ranges
are shifted by the sizes of the ranges before them. Only the sample (about
``SAMPLE_PER_RANGE`` values per range) and one count per range reach the
driver, whatever the size of the input.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGES = 64
SAMPLE_PER_RANGE = 64


def number_rows(df: DataFrame, order_cols: list[str], start: int | Column, id_col: str,
                ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Add ``id_col``: start, start + 1, ... in ascending ``order_cols``.

    The order columns must identify rows uniquely and hold no nulls. Ranges
    are cut on the whole order key, so even rows sharing the first order
    column (one huge batch) are spread over several ranges.
    """
    key = F.struct(*[F.col(c) for c in order_cols])
    types = [df.schema[c].dataType for c in order_cols]
    total = df.count()
    fraction = min(1.0, ranges * SAMPLE_PER_RANGE / max(total, 1))
    sample = sorted(tuple(r[0]) for r in df.select(key.alias("k")).sample(False, fraction, seed=17).collect())
    cuts = sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []
    if cuts:
        literals = [F.struct(*[F.lit(v).cast(t).alias(c) for v, t, c in zip(cut, types, order_cols)])
                    for cut in cuts]
        bucket = F.size(F.filter(F.array(*literals), lambda c: c <= key))
    else:
        bucket = F.lit(0)
    tagged = df.withColumn("_range", bucket)
    sizes = {r["_range"]: r["count"] for r in tagged.groupBy("_range").count().collect()}
    offsets = [0] + list(accumulate(sizes.get(i, 0) for i in range(len(cuts) + 1)))
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("_range") + 1)
    base = start if isinstance(start, Column) else F.lit(start)
    w = Window.partitionBy("_range").orderBy(*order_cols)
    return (tagged.withColumn(id_col, (base + offset + F.row_number().over(w) - 1).cast("bigint"))
            .drop("_range"))

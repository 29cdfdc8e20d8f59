"""Running totals over rows in one global order, without a global sort task.

Rows are cut into contiguous slices by range partitioning. Each slice sums
its own rows, the slice totals (one row each) are summed across slices, and
every row's total is what earlier slices hold plus what precedes it in its
own slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.staging import staged

SLICE = "_slice"
TIE = "_tie"


def slice_offsets(df: DataFrame, slice_id: str, size: str, name: str) -> DataFrame:
    """``slice_id`` with the sum of ``size`` over all lower slices: a row for each slice, small enough to broadcast."""
    totals = df.groupBy(slice_id).agg(F.sum(size).alias("_total"))
    earlier = Window.orderBy(slice_id).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(slice_id, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias(name))


def running_totals(
    df: DataFrame, order: list[str], totals: dict[str, str], key: str | None = None
) -> DataFrame:
    """Add, per entry ``new: column`` of ``totals``, the sum of ``column`` over earlier rows.

    ``order`` names the columns that order the rows. Rows equal in all of
    them follow one another in a fixed but arbitrary order and are split over
    slices like any others. With ``key``, totals start anew for each of its
    values, which may span any number of slices. Nulls sort first; a null in
    a summed column counts as zero. An empty input gives an empty result.
    """
    keys = [key] if key else []
    sliced = staged(
        df.withColumn(TIE, F.monotonically_increasing_id())
        .repartitionByRange(*keys, *order, TIE)
        .withColumn(SLICE, F.spark_partition_id()),
        "slices",
    )
    sums = {f"_sum_{new}": F.coalesce(F.sum(old), F.lit(0)) for new, old in totals.items()}
    per_slice = sliced.groupBy(SLICE, *keys).agg(*[c.alias(n) for n, c in sums.items()])
    earlier = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    # With a key, only the one value that runs on from the slice before has a
    # carried total, so there is at most one row for each slice.
    carried = per_slice.select(
        F.col(SLICE).alias("_at"),
        *[F.col(k).alias("_key") for k in keys],
        *[F.sum(n).over(earlier).alias(f"_carried{n}") for n in sums],
    ).where(" OR ".join(f"_carried{n} IS NOT NULL" for n in sums))
    here = Window.partitionBy(SLICE, *keys).orderBy(*order, TIE).rowsBetween(Window.unboundedPreceding, -1)

    def total(new: str, old: str) -> Column:
        before = F.coalesce(F.col(f"_carried_sum_{new}"), F.lit(0))
        return (before + F.coalesce(F.sum(old).over(here), F.lit(0))).alias(new)

    on = F.col(SLICE) == F.col("_at")
    if key:
        on = on & F.col(key).eqNullSafe(F.col("_key"))
    return sliced.join(F.broadcast(carried), on, "left").select(
        *df.columns, *[total(new, old) for new, old in totals.items()]
    )

"""Daily revenue per store, forecast from a trend and the day of the week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON = 28  # days that are forecast, and days held back to test the forecast


def fit_trends(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``store_id, weekday, slope, level`` by least squares over the calendar from ``first`` to ``last``.

    ``daily(store_id, day, revenue)`` has one row per day with sales; the
    calendar's other days count as 0. A straight line with an own level for
    each weekday has a closed solution from sums per weekday, so each store is
    a few aggregated rows. On day t (in days after ``first``) of a weekday the
    prediction is level + slope * t.
    """
    day = F.datediff("day", F.lit(first)).cast("double")
    spark = daily.sparkSession
    days = spark.range(max(0, (last - first).days + 1)).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))
    calendar = days.groupBy(F.weekday("day").alias("weekday")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(day).alias("t"), F.sum(day * day).alias("tt"))
    value = F.col("revenue").cast("double")
    sums = daily.where(F.col("day").between(first, last)).groupBy("store_id", F.weekday("day").alias("weekday")).agg(
        F.sum(value).alias("y"), F.sum(day * value).alias("ty"))
    every = daily.select("store_id").distinct().join(F.broadcast(calendar))  # seven rows for each store
    filled = every.join(sums, ["store_id", "weekday"], "left").fillna(0.0, ["y", "ty"])
    slope = F.sum(F.col("ty") - F.col("t") * F.col("y") / F.col("n")) / F.nullif(F.sum(F.col("tt") - F.col("t") * F.col("t") / F.col("n")), F.lit(0.0))
    slopes = filled.groupBy("store_id").agg(F.coalesce(slope, F.lit(0.0)).alias("slope"))
    return filled.join(slopes, "store_id").select(
        "store_id", "weekday", "slope", ((F.col("y") - F.col("slope") * F.col("t")) / F.col("n")).alias("level"))


def revenue_forecast(daily: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """``store_id, day, period, actual_revenue, predicted_revenue`` for the last and the next ``horizon`` days.

    The 'backtest' days are predicted from the days before them, the
    'forecast' days from all. A weekday without any earlier day is predicted
    as 0. No sales give no rows.
    """
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    stores = daily.select("store_id").distinct()
    if first is None:
        return stores.select("store_id", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("day", "date"), ("period", "string"), ("actual_revenue", "decimal(20,2)"), ("predicted_revenue", "double"))])
    tested = last - dt.timedelta(days=horizon)
    out = None
    for period, begin, end, known in (("backtest", max(first, tested + dt.timedelta(days=1)), last, tested),
                                      ("forecast", last + dt.timedelta(days=1), last + dt.timedelta(days=horizon), last)):
        days = stores.select("store_id", F.explode(F.sequence(F.lit(begin), F.lit(end))).alias("day"), F.lit(period).alias("period"))
        trends = fit_trends(daily, first, known)
        predicted = F.col("level") + F.col("slope") * F.datediff("day", F.lit(first))
        rows = days.withColumn("weekday", F.weekday("day")).join(trends, ["store_id", "weekday"], "left").select(
            "store_id", "day", "period", F.coalesce(predicted, F.lit(0.0)).alias("predicted_revenue"))
        out = rows if out is None else out.unionByName(rows)
    actual = F.when(F.col("period") == "backtest", F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)"))
    return out.join(daily, ["store_id", "day"], "left").select("store_id", "day", "period", actual.alias("actual_revenue"), "predicted_revenue")

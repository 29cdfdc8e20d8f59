"""Revenue forecast, input drift and the labelled fraud model."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import drift, forecast
from tillroll.plans import queries

FIRST = dt.date(2024, 1, 1)
DAILY = "store_id string, day date, revenue decimal(20,2)"


def test_forecast_continues_a_line_with_weekdays(spark):
    true = lambda store, t: 1000 * store + store * t + 50 * (t % 7)
    rows = [(f"S{s}", FIRST + dt.timedelta(days=t), Decimal(true(s, t))) for s in (1, 3) for t in range(100)]
    got = forecast.revenue_forecast(spark.createDataFrame(rows, DAILY)).collect()
    assert len(got) == 2 * 56
    for r in got:
        t = (r.day - FIRST).days
        assert r.predicted_revenue == pytest.approx(true(int(r.store_id[1:]), t), rel=1e-6)
        assert (r.period, r.actual_revenue) == (("forecast", None) if t > 99 else ("backtest", true(int(r.store_id[1:]), t)))


def test_forecast_of_odd_stores(spark):
    # made-up sales: a store with one day only, within the days held back, and one with gaps
    rows = [("new", FIRST + dt.timedelta(days=9), Decimal(5)), ("gaps", FIRST, Decimal(7))]
    got = forecast.revenue_forecast(spark.createDataFrame(rows, DAILY)).collect()
    assert len(got) == 2 * (10 + 28) and all(math.isfinite(r.predicted_revenue) for r in got)
    assert sum(r.actual_revenue or 0 for r in got) == 12
    assert forecast.revenue_forecast(spark.createDataFrame([], DAILY)).collect() == []


def test_forecast_beats_the_mean_and_does_not_see_the_tested_days(spark, sf0001):
    got = queries.store_revenue_forecast(spark, sf0001)
    wh = queries.loaded_warehouse(spark, sf0001)
    daily = wh.fact_sales.join(wh.dim_date, "date_id").groupBy("store_id", F.col("order_date").alias("day")).agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    cut = last - dt.timedelta(days=28)
    means = {r.store_id: float(r.s) / ((cut - first).days + 1) for r in daily.where(F.col("day") <= cut).groupBy("store_id").agg(F.sum("revenue").alias("s")).collect()}
    tested = got.where("period = 'backtest'").collect()
    error = lambda f: math.sqrt(sum((float(r.actual_revenue) - f(r)) ** 2 for r in tested) / len(tested))
    assert error(lambda r: r.predicted_revenue) <= 1.1 * error(lambda r: means.get(r.store_id, 0))
    changed = daily.withColumn("revenue", F.when(F.col("day") > cut, 10 * F.col("revenue") + 3).otherwise(F.col("revenue")))
    again = {(r.store_id, r.day): r.predicted_revenue for r in forecast.revenue_forecast(changed).where("period = 'backtest'").collect()}
    assert all(again[r.store_id, r.day] == pytest.approx(r.predicted_revenue, abs=1e-6) for r in tested)


def psi(training: list, requests: list) -> float | None:
    if not training or not requests:
        return None
    values = sorted(training)
    cuts = sorted({next(v for i, v in enumerate(values) if v != (values + [None])[i + 1] and 10 * (i + 1) >= k * len(values)) for k in range(1, 10)})
    shares = [np.maximum(np.bincount(np.searchsorted(cuts, side), minlength=len(cuts) + 1) / len(side), 0.0001) for side in (training, requests)]
    return float(((shares[1] - shares[0]) * np.log(shares[1] / shares[0])).sum())


@pytest.mark.parametrize("case", ["ties", "spread", "one", "no requests", "no training"])
def test_stability_index_equals_numpy(spark, case):
    rng = random.Random(case)
    training = {"ties": rng.choices([1.0, 2.0, 3.0], k=70), "spread": [rng.gauss(0, 1) for _ in range(333)], "one": [4.0], "no training": []}.get(case, [1.0, 2.0])
    requests = [] if case == "no requests" else [rng.uniform(-2, 5) for _ in range(50)] + [2.0, 1.0]
    table = lambda values: spark.createDataFrame([(v,) for v in [*values, None]], "x double")
    got = drift.stability_index(table(training), table(requests)).first()
    assert (got.training_rows, got.request_rows) == (len(training), len(requests))
    assert got.psi == (None if psi(training, requests) is None else pytest.approx(psi(training, requests)))


def ranking(rows: list[tuple[float, int]]) -> float:
    """Chance that a fraud has the higher score, ties counting half."""
    bad, good = (np.array([s for s, y in rows if y == k]) for k in (1, 0))
    return float(((bad[:, None] > good).sum() + 0.5 * (bad[:, None] == good).sum()) / (len(bad) * len(good)))

"""Payment features, price realisation, monthly profiles and the test of recommendations on later purchases."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.oracle import diff
from tillroll.operators import payment_history


def test_features_at_the_edge_of_a_day_and_of_24_hours(spark):
    # made-up payments of one customer, two at the same moment, and two without a customer
    noon = dt.datetime(2024, 2, 28, 12)
    tick = dt.timedelta(microseconds=1)
    times = [noon, noon + dt.timedelta(days=1), noon + dt.timedelta(days=1) + tick, noon + dt.timedelta(days=1) + tick]
    rows = [(i, "C", i, t) for i, t in enumerate(times)] + [(8, None, 5, noon), (9, None, 5, noon + tick)]
    payments = spark.createDataFrame(rows, "transaction_id long, customer_id string, amount int, transaction_time timestamp_ntz")
    payments = payments.withColumn("amount", F.col("amount").cast("decimal(10,2)"))
    purchases = spark.createDataFrame([("C", noon.date()), (None, noon.date())], "customer_id string, day date").withColumn(
        "revenue", F.lit(None).cast("decimal(10,2)"))
    got = {r[0]: tuple(r)[1:] for r in payment_history.payment_features(payments, purchases).collect()}
    assert got == {
        0: (0, 0, None, None, 0, 0), 1: (1, 1, 0.0, 86400.0, 1, 0), 2: (2, 1, 0.5, 1e-6, 1, 0), 3: (2, 1, 0.5, 1e-6, 1, 0),
        8: (0, 0, None, None, 0, 0), 9: (0, 0, None, None, 0, 0)}


SALES = "customer_id string, product_id string, quantity int, day date"


def made_up_sales(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [(f"C{rng.randrange(25)}", f"P{min(rng.randrange(14), rng.randrange(14)):02}", rng.randint(-1, 5),
             dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(90))) for _ in range(260)]

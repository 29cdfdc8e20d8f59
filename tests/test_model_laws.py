"""Properties the published model outputs must have, checked on the sf0.01 tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.plans import queries
from tillroll.plans.model_jobs import LOOKUP_MODEL, ModelStore


def test_holdout_share_and_stability(spark, sf001):
    split = queries.holdout_split(spark, sf001)
    n = split.count()
    test = split.where("split = 'test'").count()
    assert abs(test / n - 0.2) <= max(0.01, 1.5 / math.sqrt(n))
    again = queries.holdout_split(spark, sf001)
    assert split.exceptAll(again).count() == 0


def test_revenue_model_laws(spark, sf001):
    pred = queries.revenue_model(spark, sf001)
    facts = queries.fact_sales(spark, sf001).where("quantity is not null and discount is not null "
                                                    "and revenue is not null")
    joined = facts.join(pred, "sale_id")
    assert joined.count() == facts.count() == pred.count()
    g = Window.partitionBy("quantity", "discount")
    r = (joined.withColumn("gm", F.avg("revenue").over(g))
         .withColumn("spread", F.max("predicted_revenue").over(g) - F.min("predicted_revenue").over(g))
         .withColumn("common", F.count("*").over(g) >= 10)  # rarer pairs are missing from some bootstrap samples
         .agg(F.sqrt(F.avg(F.when(F.col("common"), (F.col("revenue") - F.col("predicted_revenue")) ** 2))).alias("rmse"),
              F.sqrt(F.avg(F.when(F.col("common"), (F.col("revenue") - F.col("gm")) ** 2))).alias("floor"),
              F.min("revenue").alias("lo"), F.max("revenue").alias("hi"),
              F.min("predicted_revenue").alias("plo"), F.max("predicted_revenue").alias("phi"),
              F.max("spread").alias("spread")).first())
    assert r.rmse <= 1.02 * float(r.floor)
    assert float(r.lo) <= r.plo and r.phi <= float(r.hi)
    assert r.spread == 0
    assert ModelStore(spark, sf001).load_sales_model().getNumTrees == 100
    m = queries.regression_metrics(spark, sf001).first()
    assert 0 <= m.mae <= m.rmse


def test_holdout_metrics(spark, sf001):
    rows = {r.split: r for r in queries.revenue_model_holdout(spark, sf001).collect()}
    assert set(rows) == {"train", "test"}
    assert rows["train"].rows + rows["test"].rows == queries.revenue_model(spark, sf001).count()
    for r in rows.values():
        assert 0 <= r.mae <= r.rmse


def test_fraud_flag_laws(spark, sf001):
    count = queries.anomaly_count(spark, sf001).first()
    assert count.flagged <= math.ceil(0.05 * count.scored)
    flags = queries.fraud_predictions(spark, sf001)
    facts = queries.fact_transactions(spark, sf001).where("amount is not null")
    per_amount = facts.join(flags, "transaction_id").groupBy("amount").agg(
        F.count_distinct("fraud_prediction").alias("k"))
    assert per_amount.where("k > 1").count() == 0
    approx = queries.fraud_predictions_approx(spark, sf001)
    changed = flags.join(approx.withColumnRenamed("fraud_prediction", "f2"), "transaction_id") \
        .where("fraud_prediction != f2").count()
    assert changed <= 0.001 * count.scored + 1
    assert queries.flagged_transactions(spark, sf001).count() == count.flagged


def test_detect_fraud_agrees_with_training_flags(spark, sf001):
    flags = queries.fraud_predictions(spark, sf001)
    facts = queries.fact_transactions(spark, sf001).select("transaction_id", F.col("amount").cast("double"))
    by_amount = {r.amount: r.fraud_prediction for r in facts.join(flags, "transaction_id").collect()}
    for r in queries.detect_fraud(spark, sf001).collect():
        if r.amount in by_amount:
            assert r.fraud == by_amount[r.amount]


def test_segments_are_nearest_centres(spark, sf001):
    seg = queries.segment_lookup(spark, sf001).toPandas()
    centres = ModelStore(spark, sf001).load_segmenter(LOOKUP_MODEL).centres
    for row in seg.itertuples():
        d = [(row.feature_1 - cx) ** 2 + (row.feature_2 - cy) ** 2 for cx, cy in centres]
        assert row.segment == d.index(min(d))
    assert sorted(seg.segment.unique()) == [0, 1, 2]
    xs = [c[0] for c in centres]
    assert xs == sorted(xs)


def test_export_json_round_trips(spark, sf001):
    import json
    out = {r.customer_id: json.loads(r.json) for r in queries.export_segments_json(spark, sf001).collect()}
    seg = {r.customer_id: r for r in queries.segment_lookup(spark, sf001).collect()}
    for cid, obj in out.items():
        assert list(obj) == ["customer_id", "feature_1", "feature_2", "segment"]
        assert obj["feature_1"] == seg[cid].feature_1 and obj["segment"] == seg[cid].segment

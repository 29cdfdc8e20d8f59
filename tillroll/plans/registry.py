"""Versions of the revenue and fraud models, of which only tested ones are served.

A new version is fitted and saved beside the ones before it and then tested on
the same rows. One commit records all versions with their results, says which
is served and appends the metrics. So a run that fails changes nothing that is
served, and a version that tests worse stays loadable but unused.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from typing import Any, NamedTuple

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import isolation, models
from tillroll.plans.model_jobs import FRAUD_MODEL, SALES_MODEL
from tillroll.plans.queries import split_column
from tillroll.plans.warehouse_jobs import ensure_warehouse
from tillroll.session import dataset_folder, new_run_id
from tillroll.sources import feeds
from tillroll.sources.store import TableStore, materialize

VERSIONS = "model_versions"
REPORT = "model_name string, version int, training_rows bigint, test_rows bigint, metric_name string, metric_value double, served boolean"


class Kind(NamedTuple):
    """How one model is fitted, saved, loaded and tested."""

    rows: Callable[[TableStore], DataFrame]  # rows it can learn from, with their split
    labelled: str  # which of them it can be tested on
    fit: Callable[[DataFrame], Any]
    save: Callable[[SparkSession, Any, str], None]
    load: Callable[[SparkSession, str], Any]
    metric: str
    measure: Callable[[Any, DataFrame], float]
    sign: int  # 1 if a higher metric is better, -1 if a lower one is


def _sales_rows(store: TableStore) -> DataFrame:
    return models.revenue_training_rows(store.read("fact_sales")).withColumn("split", split_column(F.col("sale_id")))


def _payment_rows(store: TableStore) -> DataFrame:
    return store.read("fact_transactions").where("amount IS NOT NULL").select(
        "transaction_id", F.col("amount").cast("double").alias("x"), "is_fraud", split_column(F.col("transaction_id")).alias("split"))


def _rmse(model: RandomForestRegressionModel, rows: DataFrame) -> float:
    return models.regression_metrics(models.predict_revenue(model, rows), "label", "predicted_revenue").first()["rmse"]


def _fraud_f1(model: isolation.IsolationForestModel, rows: DataFrame) -> float:
    """F1 score of the fraud flags; 0 if there is neither a fraud nor a flag."""
    report = models.classification_report(rows.withColumn("flag", model.flag_column(F.col("x"))), "is_fraud", "flag")
    found = report.where("label = '1'").first()
    return found["f1_score"] if found else 0.0


KINDS = {
    SALES_MODEL: Kind(_sales_rows, "true", models.fit_revenue_model, lambda spark, model, folder: model.save(folder),
                      lambda spark, folder: RandomForestRegressionModel.load(folder), "rmse", _rmse, -1),
    FRAUD_MODEL: Kind(_payment_rows, "is_fraud IN (0, 1)", lambda rows: isolation.fit(rows, "transaction_id"),
                      lambda spark, model, folder: model.save(spark, folder), isolation.IsolationForestModel.load, "f1_score", _fraud_f1, 1),
}

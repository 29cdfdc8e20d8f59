"""Scoring requests and payments as they stream in, with saved models.

Scoring is stateless; only request deduplication keeps state (the ids seen,
in the checkpointed state store). Results go to Spark's file sink, whose
commit log makes each micro-batch visible exactly once, also after a restart.
"""

from __future__ import annotations

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.isolation import IsolationForestModel
from tillroll.operators.models import predict_revenue
from tillroll.streaming import live


def score_requests(requests: DataFrame, sales_model: RandomForestRegressionModel,
                   fraud_model: IsolationForestModel, dedup_horizon: str | None = None) -> DataFrame:
    """(request_id, endpoint, status, predicted_revenue, fraud) per distinct request.

    A request lacking the parameters of its endpoint is 'rejected'; others are
    scored even when out of range. With ``dedup_horizon`` (for example
    '1 day') repeats are dropped only within that distance of received_at, so
    the state stays bounded; without it every id seen is remembered.
    """
    if dedup_horizon:
        requests = (requests.withColumn("arrival", F.col("received_at").cast("timestamp"))
                    .withWatermark("arrival", dedup_horizon)
                    .dropDuplicatesWithinWatermark(["request_id"]).drop("arrival"))
    else:
        requests = requests.dropDuplicates(["request_id"])
    ok_sales = (F.col("endpoint") == "predict_sales") & F.col("quantity").isNotNull() & F.col("discount").isNotNull()
    ok_fraud = (F.col("endpoint") == "detect_fraud") & F.col("amount").isNotNull()
    staged = requests.select(
        "request_id", "endpoint", "amount",
        ok_sales.alias("ok_sales"), ok_fraud.alias("ok_fraud"),
        F.when(ok_sales, F.col("quantity")).otherwise(F.lit(0)).alias("quantity"),
        F.when(ok_sales, F.col("discount")).otherwise(F.lit(0.0)).alias("discount"))
    scored = predict_revenue(sales_model, staged)
    return scored.select(
        "request_id", "endpoint",
        F.when(F.col("ok_sales") | F.col("ok_fraud"), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        F.when(F.col("ok_sales"), F.col("predicted_revenue")).alias("predicted_revenue"),
        F.when(F.col("ok_fraud"), fraud_model.flag_column(F.col("amount"))).cast("int").alias("fraud"))


def flag_payments(payments: DataFrame, fraud_model: IsolationForestModel) -> DataFrame:
    """Every distinct live payment with its fraud flag."""
    return (payments.dropDuplicates(["batch_id", "batch_seq"])
            .select("batch_id", "batch_seq", "amount", "is_fraud",
                    fraud_model.flag_column(F.col("amount")).cast("int").alias("fraud")))


def daily_frauds_with_lateness(payments: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Labelled frauds per day; payments arriving after their day closed are dropped.

    A day closes when the latest transaction time seen passes its end by more
    than ``lateness``; its count is then final. Exact repeats of a payment
    count once; they are remembered until its day closes.
    """
    day_end = F.date_add(F.to_date("transaction_time"), 1).cast("timestamp")
    return (payments.withColumn("day_end", day_end)
            .withWatermark("day_end", lateness)
            .dropDuplicates()
            .groupBy("day_end")
            .agg(F.count_if(F.col("is_fraud") == 1).cast("bigint").alias("fraud_count"))
            .select(F.date_sub(F.to_date("day_end"), 1).alias("txn_date"), "fraud_count"))


def run_daily_frauds(payments: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Run ``daily_frauds_with_lateness`` over everything available now.

    Each micro-batch writes the days it changed under ``path``, so the result
    holds the latest count of every day, the ones still open included.
    """
    def write(days: DataFrame, epoch: int) -> None:
        live.write_epoch(days, path, epoch)

    live.run_available(daily_frauds_with_lateness(payments), write, checkpoint, mode="update")
    written = live.read_epochs(payments.sparkSession, path)
    if written is None:
        return payments.sparkSession.createDataFrame([], "txn_date date, fraud_count bigint")
    return live.latest_per_key(written, ["txn_date"])


def run_to_files(stream: DataFrame, path: str, checkpoint: str, mode: str = "append") -> None:
    """Write everything available now to Parquet files under ``path``, then stop."""
    q = (stream.writeStream.format("parquet").outputMode(mode).option("path", path)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()

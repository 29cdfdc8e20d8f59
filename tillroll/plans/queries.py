"""One function per published query, each taking (spark, data_dir).

``data_dir`` holds the raw tables as ``<name>.parquet``. Every function reads
the feeds it needs, runs the operators and returns a DataFrame; functions
whose job includes writing a table write it into the session workspace
(see :mod:`tillroll.session`) and return what was written. The warehouse
tables and quarantines are written by the warehouse load, which runs once
per input folder; their functions return the loaded tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from tillroll.functions.hashing import unit_hash
from tillroll.functions.money import gross_revenue, net_revenue
from tillroll.operators import drift, forecast, kpis, models, quality, warehouse
from tillroll.plans.model_jobs import KMEANS_MODEL, LOOKUP_MODEL, ModelStore, fraud_training_values
from tillroll.plans.warehouse_jobs import SalesWarehouse, build_warehouse, ensure_warehouse, loaded_warehouse
from tillroll.session import dataset_folder, new_run_id
from tillroll.sources import feeds
from tillroll.sources.store import TableStore, materialize, write_json_lines


def _publish(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Write one table to the published-tables store and return what was written."""
    store = TableStore(spark, dataset_folder(spark, data_dir, "published"))
    store.commit(replace={name: df})
    return store.read(name)


# ------------------------------------------------------------ reading and checks

def read_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.sales_feed(spark, data_dir)


def conform_sales_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.conform_sales_types(SalesWarehouse(spark, data_dir).sales_lines)


def sales_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = quality.distinct_line_columns(feeds.sales_feed_text(spark, data_dir), ["transaction_id"])
    return quality.sales_key_check(lines)


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_warehouse(spark, data_dir).read("sales_quarantine")


def conform_payments_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.conform_payments_types(SalesWarehouse(spark, data_dir).payment_rows)


def payments_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.payments_key_check(SalesWarehouse(spark, data_dir).payment_rows)


def payments_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_warehouse(spark, data_dir).read("payments_quarantine")


# ------------------------------------------------------------ star schema

def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_warehouse(spark, data_dir).read("dim_customer")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_warehouse(spark, data_dir).read("dim_product")


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_warehouse(spark, data_dir).read("dim_store")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_warehouse(spark, data_dir).read("dim_date")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_warehouse(spark, data_dir).read("fact_sales")


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_warehouse(spark, data_dir).read("fact_transactions")


def build_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_warehouse(spark, data_dir)


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = quality.loadable_line_columns(feeds.sales_feed_text(spark, data_dir), ["transaction_id", "price", "quantity", "discount"])
    return lines.select(
        F.col("transaction_id").alias("sale_id"), "price", "quantity", "discount",
        gross_revenue(F.col("price"), F.col("quantity")).alias("gross_revenue"),
        net_revenue(F.col("price"), F.col("quantity"), F.col("discount")).alias("net_revenue"))


def next_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_warehouse(spark, data_dir).next_ids


# ------------------------------------------------------------ dashboard figures

def revenue_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, data_dir)
    return kpis.revenue_over_time(wh.fact_sales, wh.dim_date)


def fraud_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.fraud_over_time(loaded_warehouse(spark, data_dir).fact_transactions)


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.daily_series(revenue_over_time(spark, data_dir), fraud_over_time(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, data_dir)
    return kpis.sales_cube(wh.fact_sales, wh.dim_date, wh.dim_product, wh.dim_store)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.top_products(loaded_warehouse(spark, data_dir).fact_sales)


def customer_spend_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.customer_spend_frequency(loaded_warehouse(spark, data_dir).fact_sales)


def customer_revenue_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.customer_revenue_quantity(loaded_warehouse(spark, data_dir).fact_sales)


def customer_price_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = quality.distinct_line_columns(feeds.sales_feed_text(spark, data_dir),
                                          ["customer_id", "price", "quantity"])
    return kpis.customer_price_quantity(lines)


# Seed of the repeatable train/test split.
SPLIT_SEED = 42
TEST_SHARE = 0.2


def split_column(sale_id: F.Column) -> F.Column:
    """'test' for about 20% of sale ids, chosen by a seeded hash of the id alone."""
    return F.when(unit_hash(SPLIT_SEED, sale_id) < TEST_SHARE, F.lit("test")).otherwise(F.lit("train"))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = loaded_warehouse(spark, data_dir).fact_sales
    return facts.select("sale_id", split_column(F.col("sale_id")).alias("split"))


# ------------------------------------------------------------ live batches

def extend_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(spark, data_dir, "dim_date", loaded_warehouse(spark, data_dir).extended_dim_date)


def seed_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, data_dir)
    seeded = warehouse.seed_dim_product(wh.dim_product, feeds.product_catalog(spark, data_dir))
    return _publish(spark, data_dir, "dim_product", seeded)


def live_sales_foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_warehouse(spark, data_dir).live_fk_report


def live_batch_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_warehouse(spark, data_dir).live_batches


def _fresh_loaded_store(spark: SparkSession, data_dir: str) -> tuple[TableStore, SalesWarehouse]:
    """A private fork of the loaded warehouse, so appends never change the shared one."""
    root = f"{dataset_folder(spark, data_dir, 'live-load')}/{new_run_id()}"
    return ensure_warehouse(spark, data_dir).fork(root), SalesWarehouse(spark, data_dir)




# ------------------------------------------------------------ recommendations


# ------------------------------------------------------------ models

def _results(spark: SparkSession, data_dir: str) -> TableStore:
    return TableStore(spark, dataset_folder(spark, data_dir, "results"))


def revenue_predictions(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    rows = models.revenue_training_rows(loaded_warehouse(spark, data_dir).fact_sales)
    model = model or ModelStore(spark, data_dir).sales_model()
    return models.predict_revenue(model, rows).select("sale_id", "predicted_revenue")


def revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    results = _results(spark, data_dir)
    results.commit(replace={"predictions_sales": revenue_predictions(spark, data_dir)})
    return results.read("predictions_sales")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = loaded_warehouse(spark, data_dir).fact_sales.select("sale_id", "revenue")
    scored = revenue_predictions(spark, data_dir).join(facts, "sale_id")
    return models.regression_metrics(scored, "revenue", "predicted_revenue")


def revenue_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = (models.revenue_training_rows(loaded_warehouse(spark, data_dir).fact_sales)
            .withColumn("split", split_column(F.col("sale_id"))))
    model = models.fit_revenue_model(rows.where(F.col("split") == "train"))
    scored = models.predict_revenue(model, rows)
    err = F.col("label") - F.col("predicted_revenue")
    return scored.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                       F.sqrt(F.avg(err * err)).alias("rmse"),
                                       F.avg(F.abs(err)).alias("mae"))


def predict_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    store = ModelStore(spark, data_dir)
    store.sales_model()
    model = store.load_sales_model()
    requests = (feeds.score_requests(spark, data_dir).distinct()
                .where((F.col("endpoint") == "predict_sales") & F.col("quantity").isNotNull()
                       & F.col("discount").isNotNull()))
    return models.predict_revenue(model, requests).select("request_id", "quantity", "discount",
                                                          "predicted_revenue")


def _segments(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    store = ModelStore(spark, data_dir)
    seg = store.segmenter(name)
    pts = store.segment_points(name)
    return pts.withColumn("segment", seg.segment(F.col("x"), F.col("y")))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = _segments(spark, data_dir, KMEANS_MODEL).select(
        "customer_id", F.col("x").alias("total_revenue"), F.col("y").alias("total_quantity"), "segment")
    results = _results(spark, data_dir)
    results.commit(replace={"customer_segments": seg})
    return results.read("customer_segments")


def customer_segments_price(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = quality.distinct_line_columns(feeds.sales_feed_text(spark, data_dir),
                                          ["customer_id", "price", "quantity"])
    pts = kpis.customer_price_quantity(lines).select(
        "customer_id", F.col("sum_price").cast("double").alias("sum_price"), "total_quantity")
    seg = models.Segmenter.fit(pts.select(F.col("sum_price").alias("x"), F.col("total_quantity").alias("y")),
                               "x", "y")
    return pts.withColumn("segment", seg.segment(F.col("sum_price"), F.col("total_quantity")))


def segment_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segments(spark, data_dir, LOOKUP_MODEL).select(
        "customer_id", F.col("x").alias("feature_1"), F.col("y").alias("feature_2"), "segment")


def _silhouette_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segments(spark, data_dir, KMEANS_MODEL).select(
        F.col("customer_id").alias("id"), "x", "y", F.col("segment").alias("label"))


def export_segments_json(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = segment_lookup(spark, data_dir)
    out = rows.select("customer_id", F.to_json(F.struct("customer_id", "feature_1", "feature_2", "segment"))
                      .alias("json"))
    path = f"{dataset_folder(spark, data_dir, 'exports')}/customer_segments_json"
    write_json_lines(out, "json", path)
    return out


def _fraud_flags(spark: SparkSession, data_dir: str, exact: bool = True) -> DataFrame:
    store = ModelStore(spark, data_dir)
    forest = store.fraud_model()
    values = fraud_training_values(spark, data_dir)
    if not exact:
        scored = values.select(forest.score_column(F.col("x")).alias("score"))
        forest.threshold = float(scored.agg(F.percentile_approx("score", 0.95, 10000)).first()[0])
    return values.select("transaction_id", forest.flag_column(F.col("x")).alias("fraud_prediction"))


def fraud_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    results = _results(spark, data_dir)
    results.commit(replace={"fraud_predictions": _fraud_flags(spark, data_dir)})
    return results.read("fraud_predictions")


def fraud_predictions_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fraud_flags(spark, data_dir, exact=False)


def detect_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    store = ModelStore(spark, data_dir)
    store.fraud_model()
    forest = store.load_fraud_model()
    requests = (feeds.score_requests(spark, data_dir).distinct()
                .where((F.col("endpoint") == "detect_fraud") & F.col("amount").isNotNull()))
    return requests.select("request_id", "amount", forest.flag_column(F.col("amount")).alias("fraud"))


def flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = loaded_warehouse(spark, data_dir).fact_transactions
    flags = _fraud_flags(spark, data_dir).where(F.col("fraud_prediction") == 1).select("transaction_id")
    return facts.join(flags, "transaction_id", "left_semi")


def anomaly_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fraud_flags(spark, data_dir).agg(F.count(F.lit(1)).alias("scored"),
                                             F.count_if(F.col("fraud_prediction") == 1).alias("flagged"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = loaded_warehouse(spark, data_dir).fact_transactions.where(F.col("is_fraud").isNotNull())
    labelled = facts.join(_fraud_flags(spark, data_dir), "transaction_id")
    return models.classification_report(labelled, "is_fraud", "fraud_prediction")


def store_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's revenue for the next four weeks, and a test of the method on the last four."""
    wh = loaded_warehouse(spark, data_dir)
    daily = wh.fact_sales.join(wh.dim_date.select("date_id", F.col("order_date").alias("day")), "date_id").groupBy("store_id", "day").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))
    return forecast.revenue_forecast(materialize(daily))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stability of each model input between training and scoring requests."""
    wh = loaded_warehouse(spark, data_dir)
    requests = feeds.score_requests(spark, data_dir).distinct()
    training = models.revenue_training_rows(wh.fact_sales)
    out = None
    for model, rows, endpoint, features in (("sales_model", training, "predict_sales", ["quantity", "discount"]),
                                            ("fraud_model", wh.fact_transactions, "detect_fraud", ["amount"])):
        for feature in features:
            index = drift.stability_index(rows.select(F.col(feature).alias("x")), requests.where(F.col("endpoint") == endpoint).select(F.col(feature).alias("x")))
            row = index.select(F.lit(model).alias("model_name"), F.lit(feature).alias("feature"), "training_rows", "request_rows", "psi")
            out = row if out is None else out.unionByName(row)
    return out

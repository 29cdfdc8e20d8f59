"""Query functions over streams: each runs its stream over the available input.

Every call uses a fresh output and checkpoint folder under the workspace, so
the returned result covers exactly the input present when it ran. The same
handlers run unchanged with a processing-time trigger in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import live_jobs
from tillroll.plans.model_jobs import LOOKUP_MODEL, ModelStore
from tillroll.plans.warehouse_jobs import ensure_warehouse
from tillroll.session import dataset_folder, new_run_id
from tillroll.sources import schemas
from tillroll.sources.feeds import table_path
from tillroll.sources.store import TableStore
from tillroll.streaming import live, scoring
from tillroll.streaming.sources import table_stream


def _run_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{dataset_folder(spark, data_dir, 'streams')}/{name}/{new_run_id()}"


def _loaded_store(spark: SparkSession, data_dir: str, root: str) -> TableStore:
    """A fork of the loaded warehouse under ``root``, which the streams append to."""
    return ensure_warehouse(spark, data_dir).fork(f"{root}/warehouse")


def ingest_sales(spark: SparkSession, data_dir: str, root: str,
                 source: str | None = None, max_files: int | None = None, ended: bool = True) -> live.LiveSalesIngest:
    """Run the live-sales ingest over the available input; the warehouse must be in ``root``.

    With ``ended`` false more input will follow, so incomplete batches wait for it.
    """
    store = TableStore(spark, f"{root}/warehouse")
    handler = live.LiveSalesIngest(store, f"{root}/live")
    handler.begin()
    stream = live.deduplicated(
        table_stream(spark, source or table_path(data_dir, "live_sales"), schemas.LIVE_SALES, max_files),
        ["batch_id", "batch_seq"])
    live.run_available(stream, handler, f"{root}/checkpoints/live_sales")
    if ended:
        handler.finish()
    return handler


def ingest_payments(spark: SparkSession, data_dir: str, root: str,
                    source: str | None = None, max_files: int | None = None) -> live.LivePaymentsIngest:
    store = TableStore(spark, f"{root}/warehouse")
    rows = spark.read.parquet(table_path(data_dir, "live_sales")).dropDuplicates(["batch_id", "batch_seq"])
    decisions = live_jobs.batch_decisions(store, rows)
    handler = live.LivePaymentsIngest(store, f"{root}/live_payments", decisions)
    handler.begin()
    stream = live.deduplicated(
        table_stream(spark, source or table_path(data_dir, "live_payments"), schemas.LIVE_PAYMENTS, max_files),
        ["batch_id", "batch_seq"])
    live.run_available(stream, handler, f"{root}/checkpoints/live_payments")
    return handler


def commit_batches(spark: SparkSession, data_dir: str, root: str, ended: bool = True) -> live.LiveBatchIngest:
    """Commit the available live sales and payments batch by batch to the warehouse in ``root``."""
    handler = live.LiveBatchIngest(TableStore(spark, f"{root}/warehouse"), f"{root}/live")
    handler.begin()
    sales, payments = (live.deduplicated(table_stream(spark, table_path(data_dir, name), schema), ["batch_id", "batch_seq"])
                       for name, schema in (("live_sales", schemas.LIVE_SALES), ("live_payments", schemas.LIVE_PAYMENTS)))
    live.run_available(live.with_payments(sales, payments), handler, f"{root}/checkpoints/live_batches")
    if ended:
        handler.finish()
    return handler


def stream_commit_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision and id ranges of every live batch, its sales and payments committed together."""
    root = _run_folder(spark, data_dir, "commit_batches")
    _loaded_store(spark, data_dir, root)
    return commit_batches(spark, data_dir, root).report()


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


SALES_INGEST_DDL = ("batch_id bigint, batch_seq int, sale_id bigint, order_date date, date_id int, "
                    "product_id string, customer_id string, store_id string, quantity int, "
                    "revenue decimal(10,2), discount decimal(10,2)")
PAYMENTS_INGEST_DDL = ("batch_id bigint, batch_seq int, transaction_id bigint, customer_id string, "
                       "amount decimal(10,2), payment_method string, transaction_time timestamp_ntz, "
                       "is_fraud smallint")


def stream_ingest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _run_folder(spark, data_dir, "ingest_sales")
    _loaded_store(spark, data_dir, root)
    facts = ingest_sales(spark, data_dir, root).facts()
    return facts if facts is not None else _empty(spark, SALES_INGEST_DDL)


def ingest_split_batches(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Ingest the live sales in folder ``source`` one file at a time; decisions and id ranges per batch."""
    root = _run_folder(spark, data_dir, "split_batches")
    _loaded_store(spark, data_dir, root)
    return ingest_sales(spark, data_dir, root, source, max_files=1).batch_ranges()


def stream_ingest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _run_folder(spark, data_dir, "ingest_payments")
    _loaded_store(spark, data_dir, root)
    facts = ingest_payments(spark, data_dir, root).facts()
    return facts if facts is not None else _empty(spark, PAYMENTS_INGEST_DDL)


def segments_view(handler: live.LiveSalesIngest, models: ModelStore) -> DataFrame:
    """Spend, purchases and segment of every customer, from the running totals."""
    seg = models.load_segmenter(LOOKUP_MODEL)
    return (handler.views["spend_by_customer"].current(handler.store.spark).where(F.col("total_spent").isNotNull())
            .select("customer_id", F.col("total_spent").cast("double").alias("feature_1"),
                    F.col("frequency").alias("feature_2"))
            .withColumn("segment", seg.segment(F.col("feature_1"), F.col("feature_2"))))


def stream_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _run_folder(spark, data_dir, "revenue")
    store = _loaded_store(spark, data_dir, root)
    ingest_sales(spark, data_dir, root)
    return store.read("revenue_over_time")


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _run_folder(spark, data_dir, "top_products")
    store = _loaded_store(spark, data_dir, root)
    ingest_sales(spark, data_dir, root)
    return store.read("top_products")


def stream_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _run_folder(spark, data_dir, "segments")
    _loaded_store(spark, data_dir, root)
    models = ModelStore(spark, data_dir)
    models.segmenter(LOOKUP_MODEL)
    return segments_view(ingest_sales(spark, data_dir, root), models)


def stream_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _run_folder(spark, data_dir, "fraud")
    store = _loaded_store(spark, data_dir, root)
    ingest_payments(spark, data_dir, root)
    return store.read("fraud_over_time")


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _run_folder(spark, data_dir, "scoring")
    models = ModelStore(spark, data_dir)
    models.sales_model()
    models.fraud_model()
    sales_model, fraud_model = models.load_sales_model(), models.load_fraud_model()
    requests = table_stream(spark, table_path(data_dir, "score_requests"), schemas.SCORE_REQUESTS)
    scoring.run_to_files(scoring.score_requests(requests, sales_model, fraud_model),
                         f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


def stream_score_live_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _run_folder(spark, data_dir, "score_live_payments")
    models = ModelStore(spark, data_dir)
    models.fraud_model()
    fraud_model = models.load_fraud_model()
    payments = table_stream(spark, table_path(data_dir, "live_payments"), schemas.LIVE_PAYMENTS)
    scoring.run_to_files(scoring.flag_payments(payments, fraud_model), f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


def stream_fraud_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled frauds per day, without payments that came after their day had closed; open days as they stand."""
    root = _run_folder(spark, data_dir, "fraud_watermarked")
    payments = table_stream(spark, table_path(data_dir, "payments_feed"), schemas.PAYMENTS_FEED)
    return scoring.run_daily_frauds(payments, f"{root}/out", f"{root}/checkpoint")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the live feeds, then refresh the four dashboard views in one run.

    Returns one row per view with its number of rows and the view's rows as
    JSON, so one call shows everything the dashboard draws.
    """
    root = _run_folder(spark, data_dir, "dashboard")
    store = _loaded_store(spark, data_dir, root)
    sales = ingest_sales(spark, data_dir, root)
    ingest_payments(spark, data_dir, root)
    models = ModelStore(spark, data_dir)
    models.segmenter(LOOKUP_MODEL)
    views = {
        "revenue_over_time": store.read("revenue_over_time"),
        "fraud_over_time": store.read("fraud_over_time"),
        "top_products": store.read("top_products"),
        "customer_segments": segments_view(sales, models),
    }
    out = None
    for name, df in views.items():
        path = f"{root}/views/{name}"
        df.write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        row = written.select(F.lit(name).alias("view_name"), F.to_json(F.struct(*written.columns)).alias("row"))
        out = row if out is None else out.unionByName(row)
    return out

"""Keeping the sales fact current as files are delivered, corrections included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import gross_revenue
from tillroll.operators import quality
from tillroll.session import dataset_folder, new_run_id
from tillroll.sources import feeds
from tillroll.sources.schemas import DEC
from tillroll.sources.store import TableStore, materialize

VERSIONS, CURRENT, QUARANTINE = "sale_versions", "current_sales", "sales_quarantine"
LATER = ["delivered_at", "src_file", "src_line"]  # of two lines for a sale, the greater in these is the later
VALUES = ["order_date", "product_id", "customer_id", "store_id", "quantity", "revenue", "discount"]


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per sale, whole from its latest line, with its number of lines.

    The maximum of a struct is combined before the shuffle, so a sale with very
    many corrections is no hot spot.
    """
    newest = F.max(F.struct(*LATER, *VALUES)).alias("newest")
    return versions.groupBy("sale_id").agg(newest, F.count(F.lit(1)).alias("versions")).select(
        "sale_id", *[f"newest.{c}" for c in VALUES], "versions")


def load_delivery(store: TableStore, sales_text: DataFrame) -> None:
    """Merge one delivery of raw sales lines into the current sales of ``store``.

    Valid lines that are new are added to the versions of their sale, and the
    current sales and the quarantine follow in the same commit. Deliveries may
    come in any order and more than once: which line is the latest depends on
    the lines alone, and a line is known by its file and place in it.
    """
    lines = quality.distinct_sales_lines(sales_text)
    checked = materialize(lines.withColumn("problems", quality.sales_problems(lines)).withColumn(
        "id_problem", F.when(F.col("transaction_id").isNull(), F.lit("null"))))
    good = (F.size("problems") == 0) & F.col("id_problem").isNull()
    revenue = gross_revenue(F.col("price"), F.col("quantity"), DEC)
    new = checked.where(good).withColumn("revenue", revenue).select(F.col("transaction_id").alias("sale_id"), *LATER, *VALUES)
    bad = quality.sales_quarantine(checked.withColumn("loadable", good))
    if store.exists(VERSIONS):
        known = store.read(VERSIONS)
        new = new.join(known.select("src_file", "src_line"), ["src_file", "src_line"], "left_anti").select(known.columns)
        bad = bad.join(store.read(QUARANTINE).select("src_file", "src_line"), ["src_file", "src_line"], "left_anti")
        new = materialize(new)
        versions = known.unionByName(new)
    else:
        versions = new = materialize(new)
    store.commit(append={VERSIONS: new, QUARANTINE: bad}, replace={CURRENT: latest_versions(versions)})


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales feed one year of deliveries after another; returns the sales as they then stand."""
    feed = feeds.sales_feed_text(spark, data_dir)
    store = TableStore(spark, f"{dataset_folder(spark, data_dir, 'incremental')}/{new_run_id()}")
    years = sorted(r[0] for r in feed.select(F.year("delivered_at")).distinct().collect())
    for year in years:
        load_delivery(store, feed.where(F.year("delivered_at") == year))
    if not years:
        load_delivery(store, feed)
    return store.read(CURRENT)

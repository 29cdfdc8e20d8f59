"""Loading the warehouse from delivered CSV files, with an account of every line."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.dates import parse_order_date
from tillroll.functions.money import gross_revenue
from tillroll.operators import quality
from tillroll.plans.warehouse_jobs import SalesWarehouse, load_tables
from tillroll.sources import feeds, schemas
from tillroll.sources.store import TableStore

PROVENANCE = {"src_file", "src_line", "delivered_at", "received_at"}


def delivered(schema: T.StructType) -> T.StructType:
    """The columns of a feed that its files hold; the others say how a line arrived."""
    return T.StructType([f for f in schema.fields if f.name not in PROVENANCE])


class CsvWarehouse(SalesWarehouse):
    """The star schema over the CSV files in ``folder``: all below ``sales``, and the file or folder ``payments``.

    Every data line counts, also one that repeats another. The file name and
    the place in the file take the part of a feed's ``src_file`` and ``src_line``.
    """

    def __init__(self, spark: SparkSession, folder: str, sales: str, payments: str):
        super().__init__(spark, folder)
        lines, self.sales_files = feeds.csv_lines(spark, folder, sales, delivered(schemas.SALES_FEED))
        self.lines = lines.withColumn("order_date", parse_order_date(F.col("order_text")))
        rows, self.payment_files = feeds.csv_lines(spark, folder, payments, delivered(schemas.PAYMENTS_FEED))
        self.rows = rows.withColumn("received_at", F.lit(None).cast("timestamp_ntz"))

    @cached_property
    def annotated_sales(self) -> DataFrame:
        return quality.annotate_sales_lines(self.lines)

    @cached_property
    def annotated_payments(self) -> DataFrame:
        return quality.annotate_payment_rows(self.rows)

    def account(self) -> DataFrame:
        """Per file: its data lines, how many became facts and how many did not, and the exact total of the former."""
        revenue = gross_revenue(F.col("price"), F.col("quantity"))
        sales = self.annotated_sales.select("src_file", "loadable", revenue.alias("value"))
        payments = self.annotated_payments.select("src_file", "loadable", F.col("amount").cast("decimal(20,2)").alias("value"))
        per_file = sales.unionByName(payments).groupBy("src_file").agg(
            F.count(F.lit(1)).alias("lines"), F.count_if("loadable").alias("loaded"), F.sum(F.when(F.col("loadable"), F.col("value"))).alias("total"))
        count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
        return self.sales_files.unionByName(self.payment_files).join(per_file, "src_file", "left").select(
            F.col("src_file").alias("file"), count("lines").alias("lines"), count("loaded").alias("loaded"),
            (count("lines") - count("loaded")).alias("quarantined"), F.coalesce("total", F.lit(0)).cast("decimal(20,2)").alias("total"))


def load_csv_files(spark: SparkSession, folder: str, store: TableStore, sales: str = "landing", payments: str = "payments.csv") -> DataFrame:
    """Load the CSV files in ``folder`` into the star schema in ``store``; one row per file says what became of its lines.

    All tables and both quarantines are replaced in one commit, and nothing is
    written if a file or a declared column is missing.
    """
    warehouse = CsvWarehouse(spark, folder, sales, payments)
    load_tables(warehouse, store)
    return warehouse.account()

"""Star-schema builders: four dimensions and two facts.

All builders read the annotated feeds of :mod:`tillroll.operators.quality`.
"First" always means file order, (src_file, src_line), which is explicit in
the data; the plan never relies on the physical order of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.dates import calendar_parts
from tillroll.functions.money import gross_revenue
from tillroll.operators.quality import distinct_rows
from tillroll.sources.schemas import (
    DIM_DATE_COLUMNS, DIM_PRODUCT_COLUMNS, FACT_SALES_COLUMNS, FACT_TRANSACTIONS_COLUMNS,
    KEY_LENGTH, NAME_LENGTH,
)


def first_by_order(df: DataFrame, key: str, order: list[str], cols: list[str]) -> DataFrame:
    """Whole first row per ``key`` by ascending ``order``.

    ``min`` of a struct whose leading fields are the order columns picks the
    first row. It is an ordinary aggregate, so each task combines its rows
    before the shuffle and a key on a third of all rows is no hot spot.
    """
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"v_{c}") for c in cols])
    return (df.groupBy(key).agg(F.min(packed).alias("first"))
            .select(key, *[F.col(f"first.v_{c}").alias(c) for c in cols]))


FILE_ORDER = ["src_file", "src_line"]


def dim_customer(annotated: DataFrame) -> DataFrame:
    valid = annotated.where("valid").withColumnRenamed("customer_name", "name")
    return first_by_order(valid, "customer_id", FILE_ORDER, ["name", "age", "gender", "city"])


def dim_product(annotated: DataFrame) -> DataFrame:
    return first_by_order(annotated.where("valid"), "product_id", FILE_ORDER,
                          ["product_name", "category", "brand", "price"])


def dim_store(annotated: DataFrame) -> DataFrame:
    return first_by_order(annotated.where("valid"), "store_id", FILE_ORDER,
                          ["store_name", "region", "city"])


def date_rows(dates: DataFrame, first_id: F.Column | int = 1) -> DataFrame:
    """Date dimension rows for distinct dates: dense ids from ``first_id`` up.

    The ranking window has no partition key, but it runs after ``distinct``
    on calendar days, so it sees at most one row per day of history.
    """
    base = first_id if isinstance(first_id, F.Column) else F.lit(first_id)
    ranked = dates.select("order_date").distinct().withColumn(
        "rank", F.dense_rank().over(Window.orderBy("order_date")))
    return ranked.select((base + F.col("rank") - 1).cast("int").alias("date_id"),
                         "order_date", *calendar_parts(F.col("order_date")))


def dim_date(annotated: DataFrame) -> DataFrame:
    return date_rows(annotated.where("valid").select("order_date"))


def fact_sales(annotated: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per loadable line, with its date key and gross revenue.

    Loadable lines of one id are repeats of one line, so dropping repeated
    facts drops just these, and only the facts' columns are shuffled. There is
    one date per day of history, few enough to send to every task.
    """
    lines = annotated.where("loadable")
    return distinct_rows(
        lines.join(F.broadcast(dates.select("order_date", "date_id")), "order_date")
        .select(F.col("transaction_id").alias("sale_id"), "product_id", "customer_id", "store_id",
                "date_id", "quantity",
                gross_revenue(F.col("price"), F.col("quantity"), T.DecimalType(10, 2)).alias("revenue"),
                "discount")
        .select(FACT_SALES_COLUMNS)
    )


def fact_transactions(annotated_payments: DataFrame) -> DataFrame:
    return annotated_payments.where("loadable").select(FACT_TRANSACTIONS_COLUMNS)


def extend_dim_date(dim: DataFrame, new_dates: DataFrame) -> DataFrame:
    """dim_date plus the unseen dates, numbered after the current maximum.

    Existing rows are never renumbered, so applying it twice adds nothing.
    """
    top = dim.agg(F.coalesce(F.max("date_id"), F.lit(0))).scalar()
    unseen = (new_dates.select("order_date").where(F.col("order_date").isNotNull()).distinct()
              .join(dim.select("order_date"), "order_date", "left_anti"))
    ranked = unseen.withColumn("rank", F.dense_rank().over(Window.orderBy("order_date")))
    added = ranked.select((top + F.col("rank")).cast("int").alias("date_id"), "order_date",
                          *calendar_parts(F.col("order_date")))
    return dim.select(DIM_DATE_COLUMNS).unionByName(added)


def seed_dim_product(dim: DataFrame, catalog: DataFrame) -> DataFrame:
    """dim_product plus catalog products it lacks; existing keys win.

    Catalog rows whose values would not fit the dimension are ignored. A new
    product takes its first catalog row by (updated_at, product_name,
    list_price).
    """
    fits = (F.length("product_id") <= KEY_LENGTH) & \
        F.coalesce(F.length("product_name") <= NAME_LENGTH, F.lit(True)) & \
        F.coalesce(F.length("category") <= NAME_LENGTH, F.lit(True)) & \
        F.coalesce(F.length("brand") <= NAME_LENGTH, F.lit(True))
    candidates = (catalog.where(fits).withColumnRenamed("list_price", "price")
                  .join(dim.select("product_id"), "product_id", "left_anti"))
    added = first_by_order(candidates, "product_id", ["updated_at", "product_name", "price"],
                           ["product_name", "category", "brand", "price"])
    return dim.select(DIM_PRODUCT_COLUMNS).unionByName(added.select(DIM_PRODUCT_COLUMNS))


# Next free id when a fact table is empty.
FIRST_SALE_ID = 10001
FIRST_TRANSACTION_ID = 1001


def next_ids(sales: DataFrame, transactions: DataFrame) -> DataFrame:
    s = sales.agg(F.lit("fact_sales").alias("table_name"),
                  (F.coalesce(F.max("sale_id"), F.lit(FIRST_SALE_ID - 1)) + 1).cast("bigint").alias("next_id"))
    t = transactions.agg(F.lit("fact_transactions").alias("table_name"),
                         (F.coalesce(F.max("transaction_id"), F.lit(FIRST_TRANSACTION_ID - 1)) + 1)
                         .cast("bigint").alias("next_id"))
    return s.unionByName(t)

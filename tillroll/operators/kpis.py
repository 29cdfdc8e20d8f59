"""Dashboard figures and customer features over the star schema."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUM_MONEY = T.DecimalType(20, 2)


def revenue_over_time(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Exact revenue per order date; a date with only null revenue gets null.

    Facts are summed per date key first, so the join sees one row per day.
    """
    per_key = sales.groupBy("date_id").agg(F.sum("revenue").alias("total_revenue"))
    return (per_key.join(dates.select("date_id", "order_date"), "date_id")
            .groupBy("order_date").agg(F.sum("total_revenue").cast(SUM_MONEY).alias("total_revenue")))


def fraud_over_time(transactions: DataFrame) -> DataFrame:
    """Labelled frauds per calendar day of transaction_time; days without fraud show 0."""
    return (transactions.groupBy(F.to_date("transaction_time").alias("txn_date"))
            .agg(F.count_if(F.col("is_fraud") == 1).cast("bigint").alias("fraud_count")))


def daily_series(revenue: DataFrame, frauds: DataFrame) -> DataFrame:
    """Revenue and frauds per day on one time axis, in date order, with revenue to date.

    Both inputs hold one row per day, so one window over them stays small.
    """
    axis = Window.orderBy("day")
    return (revenue.withColumnRenamed("order_date", "day")
            .join(frauds.withColumnRenamed("txn_date", "day"), "day", "full")
            .select(F.row_number().over(axis).cast("int").alias("position"), "day", "total_revenue", "fraud_count",
                    F.sum(F.coalesce("total_revenue", F.lit(0))).over(axis.rowsBetween(Window.unboundedPreceding, 0))
                    .cast(SUM_MONEY).alias("revenue_to_date"))
            .orderBy("position"))


def sales_cube(sales: DataFrame, dates: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue, units, sales and customers by month, category and region, with all subtotals.

    The flags tell a subtotal from a group whose category or region is null.
    Facts are summed per customer before the cube multiplies them, so a busy
    month is combined map-side and never meets in one task.
    """
    by = {"by_month": "month", "by_category": "category", "by_region": "region"}
    rows = (sales.join(dates.select("date_id", F.trunc("order_date", "month").alias("month")), "date_id")
            .join(products.select("product_id", "category"), "product_id")
            .join(stores.select("store_id", "region"), "store_id")
            .groupBy(*by.values(), "customer_id")
            .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("n")))
    # A customer's rows meet once; every subset is then counted where they are, and only its groups are shuffled.
    subsets = F.array(*[F.struct(*[F.lit(c in kept).alias(flag) for flag, c in by.items()],
                                 *[(F.col(c) if c in kept else F.lit(None).cast(rows.schema[c].dataType)).alias(c) for c in by.values()])
                        for size in range(len(by) + 1) for kept in combinations(by.values(), size)])
    groups = [*by, *by.values()]
    parts = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # named, so that Spark does not merge them: rows multiply here
    per_customer = (rows.repartition(parts, "customer_id").select("customer_id", "revenue", "quantity", "n", F.explode(subsets).alias("s"))
                    .select("customer_id", "revenue", "quantity", "n", "s.*").groupBy(*groups, "customer_id")
                    .agg(*[F.sum(c).alias(c) for c in ("revenue", "quantity", "n")]))
    return per_customer.groupBy(*groups).agg(
        F.sum("revenue").cast(SUM_MONEY).alias("total_revenue"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("n").cast("bigint").alias("sales"),
        F.count("customer_id").alias("customers"))


def product_revenue(sales: DataFrame) -> DataFrame:
    return sales.groupBy("product_id").agg(F.sum("revenue").cast(SUM_MONEY).alias("total_revenue"))


def top_n(totals: DataFrame, n: int = 10) -> DataFrame:
    """``n`` products by total_revenue, nulls first, ties by product_id, ranked 1..n.

    ``orderBy(...).limit(n)`` plans as a per-task top-n followed by one small
    merge, never a full sort.
    """
    ordered = totals.orderBy(F.col("total_revenue").desc_nulls_first(), F.col("product_id").asc()).limit(n)
    w = Window.orderBy(F.col("total_revenue").desc_nulls_first(), F.col("product_id").asc())
    return ordered.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "total_revenue")


def top_products(sales: DataFrame, n: int = 10) -> DataFrame:
    return top_n(product_revenue(sales), n)


def customer_spend_frequency(sales: DataFrame) -> DataFrame:
    """Spend (null when all revenue is null) and number of fact rows per customer."""
    return sales.groupBy("customer_id").agg(
        F.sum("revenue").cast(SUM_MONEY).alias("total_spent"),
        F.count(F.lit(1)).alias("frequency"))


def customer_revenue_quantity(sales: DataFrame) -> DataFrame:
    """Revenue and units per customer; sums over nulls only are 0."""
    return sales.groupBy("customer_id").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(SUM_MONEY).alias("total_revenue"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"))


def customer_price_quantity(lines: DataFrame) -> DataFrame:
    """Sum of unit prices and of units per customer, from raw distinct lines."""
    return (lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.coalesce(F.sum("price"), F.lit(0)).cast(SUM_MONEY).alias("sum_price"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity")))

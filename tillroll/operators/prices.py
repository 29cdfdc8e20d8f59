"""Revenue held against the catalog prices of the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.kpis import SUM_MONEY


def price_realisation(lines: DataFrame, products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sales, list value and revenue per month and category.

    ``lines(product_id, order_date, quantity, gross_revenue, net_revenue)`` are
    valued at the list price that ``catalog(product_id, list_price,
    updated_at)`` gives last on or before their day; of prices set at the same
    time the lowest counts. Lines without such a price, or without either
    revenue, only count as sales.

    Lines are summed per product and day first. Catalog changes are then laid
    between those days, so the search for the price in force sees at most one
    row per day and product from either side.
    """
    whole = F.col("gross_revenue").isNotNull() & F.col("net_revenue").isNotNull()
    money = ["gross_revenue", "net_revenue"]
    daily = lines.groupBy("product_id", F.col("order_date").alias("day")).agg(
        F.count("*").alias("sales"), F.count_if(whole).alias("priced_sales"), F.sum(F.when(whole, F.col("quantity"))).alias("units"),
        *[F.sum(F.when(whole, F.col(c))).alias(c) for c in money])
    # the largest pair of time and negated price is the latest change, at its lowest price
    changes = catalog.groupBy("product_id", F.to_date("updated_at").alias("day")).agg(
        F.max(F.struct("updated_at", (-F.col("list_price")).alias("minus"))).alias("change"))
    prices = changes.select("product_id", "day", (-F.col("change.minus")).alias("list_price"))
    so_far = Window.partitionBy("product_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    valued = daily.unionByName(prices, allowMissingColumns=True).withColumn(
        "list_price", F.last("list_price", ignorenulls=True).over(so_far)).where("sales IS NOT NULL")
    priced = F.col("list_price").isNotNull()
    total = lambda value: F.coalesce(F.sum(F.when(priced, value)), F.lit(0))
    return valued.join(products.select("product_id", "category"), "product_id").groupBy(
        F.trunc("day", "month").alias("month"), "category"
    ).agg(
        F.sum("sales").alias("sales"), total(F.col("priced_sales")).alias("priced_sales"),
        total(F.col("list_price") * F.col("units").cast("decimal(18,0)")).cast(SUM_MONEY).alias("list_value"),
        *[total(F.col(c)).cast(SUM_MONEY).alias(c) for c in money])

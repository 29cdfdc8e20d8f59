"""Declared column types of the raw feeds and the warehouse tables.

Column lists are bound by name; the order here is the order of the output.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEC = T.DecimalType(10, 2)

SALES_FEED = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", DEC),
    T.StructField("store_id", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount", DEC),
    T.StructField("src_file", T.StringType()),
    T.StructField("src_line", T.LongType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
])

PAYMENTS_FEED = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("amount", DEC),
    T.StructField("payment_method", T.StringType()),
    T.StructField("transaction_time", T.TimestampNTZType()),
    T.StructField("is_fraud", T.ShortType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

PRODUCT_CATALOG = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("list_price", DEC),
    T.StructField("updated_at", T.TimestampNTZType()),
])

LIVE_SALES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("batch_seq", T.IntegerType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("revenue", DEC),
    T.StructField("discount", DEC),
    T.StructField("created_at", T.TimestampNTZType()),
])

LIVE_PAYMENTS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("batch_seq", T.IntegerType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("amount", DEC),
    T.StructField("payment_method", T.StringType()),
    T.StructField("transaction_time", T.TimestampNTZType()),
    T.StructField("is_fraud", T.ShortType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

# Warehouse column limits: VARCHAR(n) lengths of the warehouse DDL.
KEY_LENGTH = 10          # customer_id, product_id, store_id, gender
NAME_LENGTH = 255        # names, category, brand, city, region
PAYMENT_METHOD_LENGTH = 50
# DECIMAL(10,2) holds absolute values below 10^8.
MONEY_LIMIT = 100_000_000

FACT_SALES_COLUMNS = ["sale_id", "product_id", "customer_id", "store_id", "date_id",
                      "quantity", "revenue", "discount"]
FACT_TRANSACTIONS_COLUMNS = ["transaction_id", "customer_id", "amount", "payment_method",
                             "transaction_time", "is_fraud"]
DIM_DATE_COLUMNS = ["date_id", "order_date", "day", "month", "year", "weekday"]
DIM_PRODUCT_COLUMNS = ["product_id", "product_name", "category", "brand", "price"]

"""What was known of a customer when a payment was made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000
SUMS = ["n", "gone", "amounts", "total", "bought", "revenue"]


def payment_features(payments: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row of features for each payment, from strictly earlier payments and purchases of earlier days.

    ``payments(transaction_id, customer_id, amount, transaction_time)`` and
    ``purchases(customer_id, day, revenue)`` may hold null amounts, revenues
    and customers; a payment without a customer has no history.

    A payment counts from its time on and stops counting towards the last 24
    hours a day later, so every feature is a sum over events before a moment.
    Such a sum is that of the customer's earlier days plus that of the day
    itself. Hence no task sorts more than one day of a customer, however many
    payments the customer makes.
    """
    known = F.col("customer_id").isNotNull()
    since = F.expr("CAST(CAST(transaction_time - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS INTERVAL SECOND) AS DECIMAL(18, 6))")
    paid = payments.select(
        "transaction_id", "customer_id", F.to_date("transaction_time").alias("day"), (since * 1_000_000).cast("bigint").alias("at"),
        known.cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("gone"), F.when(known, F.col("amount")).alias("total"),
    ).withColumn("amounts", F.col("total").isNotNull().cast("bigint")).withColumn("latest", F.when(known, F.col("at")))
    day_later = paid.where(known).select(
        "customer_id", F.date_add("day", 1).alias("day"), (F.col("at") + DAY_MICROS).alias("at"), F.lit(0).cast("bigint").alias("n"),
        F.lit(1).cast("bigint").alias("gone"))
    events = paid.unionByName(day_later, allowMissingColumns=True)
    bought = purchases.where(known).select("customer_id", "day", F.lit(1).cast("bigint").alias("bought"), "revenue")

    days = events.drop("transaction_id", "at").unionByName(bought, allowMissingColumns=True).where(known).groupBy("customer_id", "day").agg(
        *[F.sum(c).alias(c) for c in SUMS], F.max("latest").alias("latest"))
    before = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    history = days.select("customer_id", "day", *[F.sum(c).over(before).alias(f"past_{c}") for c in SUMS],
                          F.max("latest").over(before).alias("past_latest"))

    sooner = Window.partitionBy("customer_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    today = events.select("transaction_id", "customer_id", "day", "at", "gone",
                          *[F.sum(c).over(sooner).alias(f"day_{c}") for c in SUMS[:4]], F.max("latest").over(sooner).alias("day_latest"))
    both = {c: F.coalesce(f"past_{c}", F.lit(0)) + F.coalesce(f"day_{c}", F.lit(0)) for c in SUMS[:4]}
    return today.where("gone = 0").join(history, ["customer_id", "day"], "left").select(
        "transaction_id",
        both["n"].alias("earlier_payments"),
        (both["n"] - both["gone"]).alias("payments_24h"),
        (both["total"].cast("double") / F.nullif(both["amounts"], F.lit(0))).alias("earlier_mean_amount"),
        ((F.col("at") - F.greatest("past_latest", "day_latest")) / 1_000_000).alias("seconds_since_payment"),
        F.coalesce("past_bought", F.lit(0)).cast("bigint").alias("earlier_purchases"),
        F.coalesce("past_revenue", F.lit(0)).cast("decimal(20,2)").alias("earlier_revenue"),
    )

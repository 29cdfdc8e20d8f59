"""Monthly profiles of a table's columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.store import materialize


def monthly_profile(table: DataFrame, month: str, numbers: list[str]) -> DataFrame:
    """One row per month and column of ``table``, the column ``month`` aside.

    Gives the month's rows, nulls, distinct values, values seen in no earlier
    month and the rows of the most common value; for the columns in
    ``numbers`` also minimum, median, maximum and mean. The median is the
    smallest value that at least half of the values do not exceed.

    All columns are counted by value in one pass, combined before the shuffle,
    so a value on a third of all rows is no hot spot. Later steps read those
    counts; only the distinct numbers of a month are ever sorted together.
    """
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 (F.col(c) if c in numbers else F.lit(None)).cast("double").alias("number"))
        for c in table.columns if c != month])
    by = ["column_name", "month"]
    counts = materialize(table.select(F.col(month).alias("month"), F.inline(cells)).groupBy(*by, "value", "number").agg(F.count("*").alias("n")))

    first = F.min("month").over(Window.partitionBy("column_name", "value"))
    present, number = F.col("value").isNotNull(), F.col("number")
    summary = counts.withColumn("new", present & (F.col("month") == first)).groupBy(*by).agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"), F.count_if("new").alias("new_values"),
        F.coalesce(F.max(F.when(present, F.col("n"))), F.lit(0)).alias("most_common"),
        F.min("number").alias("minimum"), F.max("number").alias("maximum"),
        (F.sum(number * F.col("n")) / F.sum(F.when(number.isNotNull(), F.col("n")))).alias("mean"))
    ordered = Window.partitionBy(*by).orderBy("number")
    reached = counts.where(number.isNotNull()).select(
        *by, "number", F.sum("n").over(ordered).alias("up_to"), F.sum("n").over(Window.partitionBy(*by)).alias("of"))
    medians = reached.where("2 * up_to >= of").groupBy(*by).agg(F.min("number").alias("median"))
    return summary.join(medians, by, "left").select(
        *by, "rows", "nulls", "distinct_values", "new_values", "most_common", "minimum", "median", "maximum", "mean")

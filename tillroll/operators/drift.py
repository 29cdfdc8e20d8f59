"""How far the values that a model is asked about have moved from those it was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BINS = 10
LEAST_SHARE = 0.0001


def stability_index(training: DataFrame, requests: DataFrame) -> DataFrame:
    """``training_rows, request_rows, psi`` of the non-null values ``x`` of two tables.

    Bins are cut at the tenths of the training values; a value equal to a cut
    point belongs below it. The population stability index sums
    (q - p) ln(q / p) over the bins' shares; it is null if a side is empty.
    """
    of = lambda df: df.where("x IS NOT NULL").groupBy(F.col("x").cast("double").alias("x")).agg(F.count(F.lit(1)).alias("n"))
    counts = of(training)
    # One row for each distinct value, so these windows see far fewer rows than there are values.
    ranked = counts.select("x", F.sum("n").over(Window.orderBy("x")).alias("below"), F.sum("n").over(Window.partitionBy()).alias("total"))
    tenths = ranked.agg(*[F.min(F.when(BINS * F.col("below") >= k * F.col("total"), F.col("x"))) for k in range(1, BINS)]).first()
    cuts = sorted({c for c in tenths if c is not None})
    place = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col("x"))) if cuts else F.lit(0)
    side = lambda df, p, q: df.select(place.alias("bin"), (F.col("n") * p).alias("p"), (F.col("n") * q).alias("q"))
    bins = training.sparkSession.range(len(cuts) + 1).select(F.col("id").cast("int").alias("bin"), F.lit(0).cast("bigint").alias("p"), F.lit(0).cast("bigint").alias("q"))
    per_bin = side(counts, 1, 0).unionByName(side(of(requests), 0, 1)).unionByName(bins).groupBy("bin").agg(F.sum("p").alias("p"), F.sum("q").alias("q"))
    everything = Window.partitionBy()
    share = lambda c: F.greatest(F.col(c) / F.nullif(F.sum(c).over(everything), F.lit(0)), F.lit(LEAST_SHARE))
    shares = per_bin.select("p", "q", share("p").alias("ps"), share("q").alias("qs"))
    psi = F.sum((F.col("qs") - F.col("ps")) * F.log(F.col("qs") / F.col("ps")))
    return shares.agg(F.sum("p").alias("training_rows"), F.sum("q").alias("request_rows"), psi.alias("psi")).withColumn(
        "psi", F.when((F.col("training_rows") > 0) & (F.col("request_rows") > 0), F.col("psi")))

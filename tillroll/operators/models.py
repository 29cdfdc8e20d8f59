"""Revenue regression, customer segmentation and their metrics.

The revenue model is MLlib's random forest; segments come from MLlib's
k-means. Everything around the fit (features, renumbering, assignment,
metrics) is plain DataFrame code with an exact definition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from math import exp, factorial

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor, RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import new_run_id, workspace
from tillroll.sources.store import materialize

# Revenue forest: seed 42, each tree on its own bootstrap sample, both features
# at every split. Depth and bins are high enough to separate every (quantity,
# discount) pair seen.
FOREST_TREES = 100
FOREST_SEED = 42
FOREST_DEPTH = 22
FOREST_BINS = 128
PARALLEL_FITS = 8
PREDICTION_DECIMALS = 6

SEGMENTS = 3
KMEANS_SEED = 42
KMEANS_MAX_ITER = 300
KMEANS_TOL = 1e-6


def revenue_features(df: DataFrame) -> DataFrame:
    assembler = VectorAssembler(inputCols=["quantity_f", "discount_f"], outputCol="features")
    return assembler.transform(df.withColumn("quantity_f", F.col("quantity").cast("double"))
                               .withColumn("discount_f", F.col("discount").cast("double")))


def revenue_training_rows(sales: DataFrame) -> DataFrame:
    """Fact rows usable for the revenue model, with a double label."""
    return (sales.where(F.col("quantity").isNotNull() & F.col("discount").isNotNull()
                        & F.col("revenue").isNotNull())
            .select("sale_id", "quantity", "discount", F.col("revenue").cast("double").alias("label")))


def _levels(rows: DataFrame, feature: str) -> list[float]:
    """The values of a feature, or ``FOREST_BINS`` quantiles of them if there are more."""
    x = rows.select(F.col(feature).cast("double").alias("x"))
    values = [r.x for r in x.distinct().limit(FOREST_BINS + 1).collect()]
    if len(values) > FOREST_BINS:
        values = x.approxQuantile("x", [i / (FOREST_BINS - 1) for i in range(FOREST_BINS)], 0.1 / FOREST_BINS)
    return sorted(set(values))


def _bootstrap_sums(quantities: list[float], discounts: list[float], trees: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Sums one partition's bootstrap samples per tree and pair of levels.

    A row is in a tree's sample as often as a Poisson(1) draw says, which is a
    bootstrap sample of a large table. The draws follow from the row's hash,
    16 bits each, so they do not depend on how the rows are partitioned.
    """
    shares = np.cumsum([exp(-1) / factorial(k) for k in range(10)])
    times = np.searchsorted(shares, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype("uint8")
    levels = [np.array(quantities), np.array(discounts)]
    middles = [(x[1:] + x[:-1]) / 2 for x in levels]  # where a tree splits, so a value goes to its nearest level
    cells = len(quantities) * len(discounts)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weight, total = np.zeros((trees, cells)), np.zeros((trees, cells))
        for rows in batches:
            q, d = (np.searchsorted(m, rows[c].to_numpy("float64")) for m, c in zip(middles, ("quantity", "discount")))
            cell, label, draw = q * len(discounts) + d, rows["label"].to_numpy("float64"), rows["draw"].to_numpy("int64").view("uint64")
            for first in range(0, trees, 4):
                x = draw + np.uint64((first + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
                x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
                x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
                drawn = times[(x ^ (x >> np.uint64(31))).view("uint16").reshape(-1, 4)]
                for tree in range(first, min(first + 4, trees)):
                    w = drawn[:, tree - first].astype("float64")
                    weight[tree] += np.bincount(cell, w, cells)
                    total[tree] += np.bincount(cell, w * label, cells)
        tree, cell = np.nonzero(weight)
        yield pd.DataFrame({"tree": tree, "quantity_f": levels[0][cell // len(discounts)], "discount_f": levels[1][cell % len(discounts)],
                            "weight": weight[tree, cell], "total": total[tree, cell]})

    return sums


SAMPLE_SUMS = "tree int, quantity_f double, discount_f double, weight double, total double"


def fit_revenue_model(rows: DataFrame, trees: int = FOREST_TREES) -> RandomForestRegressionModel:
    """Random forest of revenue on (quantity, discount), each tree grown on its own bootstrap sample of all ``rows``.

    A split depends only on how often each pair of feature levels is in a
    sample and on its mean revenue there. One pass over the rows sums that up
    for all trees, so what the trees are grown on is bounded, whatever the
    number of rows.
    """
    spark = rows.sparkSession
    levels = [_levels(rows, c) for c in ("quantity", "discount")]
    if not levels[0]:
        raise ValueError("no rows to fit a revenue model on")
    drawn = rows.select(F.col("quantity").cast("double").alias("quantity"), F.col("discount").cast("double").alias("discount"), "label",
                        F.xxhash64(F.lit(FOREST_SEED), "sale_id").alias("draw"))
    samples = (drawn.mapInPandas(_bootstrap_sums(*levels, trees), SAMPLE_SUMS).groupBy("tree", "quantity_f", "discount_f")
               .agg(F.sum("weight").alias("weight"), (F.sum("total") / F.sum("weight")).alias("label")))
    folder = f"{workspace(spark)}/scratch/{new_run_id()}"
    samples.repartition("tree").write.partitionBy("tree").parquet(folder)
    assembler = VectorAssembler(inputCols=["quantity_f", "discount_f"], outputCol="features")
    learner = DecisionTreeRegressor(featuresCol="features", labelCol="label", weightCol="weight", seed=FOREST_SEED,
                                    maxDepth=FOREST_DEPTH, maxBins=FOREST_BINS, minInstancesPerNode=1)

    def grow(tree: int) -> DecisionTreeRegressionModel:
        sample = spark.read.schema("quantity_f double, discount_f double, weight double, label double").parquet(f"{folder}/tree={tree}")
        return learner.fit(assembler.transform(sample.coalesce(1)))

    grown = [int(r.tree) for r in spark.read.parquet(folder).select("tree").distinct().collect()]
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        return _forest(spark, list(pool.map(grow, sorted(grown))))


def _forest(spark: SparkSession, trees: list[DecisionTreeRegressionModel]) -> RandomForestRegressionModel:
    """The trees as one MLlib forest, which predicts their mean."""
    ml = spark.sparkContext._jvm.org.apache.spark.ml.regression
    array = spark.sparkContext._gateway.new_array(ml.DecisionTreeRegressionModel, len(trees))
    for i, tree in enumerate(trees):
        array[i] = tree._java_obj
    forest = ml.RandomForestRegressionModel(array, 2)
    forest.set(forest.numTrees(), len(trees))
    return RandomForestRegressionModel(forest)


def predict_revenue(model: RandomForestRegressionModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_revenue`` for rows holding quantity and discount, neither of them null.

    All trees of the forest are walked once per distinct pair of the two; the
    rows of a stream are scored one by one.
    """
    if not rows.isStreaming:
        pairs = rows.select("quantity", "discount").distinct()
        # written first: its size is then known, and a short list is joined without moving the rows
        return rows.join(materialize(_scored(model, pairs)), ["quantity", "discount"]).select(*rows.columns, "predicted_revenue")
    return _scored(model, rows)


def _scored(model: RandomForestRegressionModel, rows: DataFrame) -> DataFrame:
    # A leaf's mean is computed in floating point; rounding far below a cent
    # keeps a leaf of equal revenues exactly at that revenue.
    return (model.transform(revenue_features(rows))
            .withColumn("predicted_revenue", F.round("prediction", PREDICTION_DECIMALS))
            .drop("prediction", "features", "quantity_f", "discount_f"))


def regression_metrics(scored: DataFrame, actual: str, predicted: str) -> DataFrame:
    err = F.col(actual).cast("double") - F.col(predicted)
    return scored.agg(F.count(F.lit(1)).alias("rows"),
                      F.sqrt(F.avg(err * err)).alias("rmse"),
                      F.avg(F.abs(err)).alias("mae"))


# ------------------------------------------------------------------ k-means

class Segmenter:
    """Three k-means segments numbered by ascending first-feature centre."""

    def __init__(self, centres: list[tuple[float, float]], model: KMeansModel | None = None):
        self.centres = sorted(centres)
        self.model = model

    @staticmethod
    def fit(points: DataFrame, x: str, y: str, seed: int | None = KMEANS_SEED) -> "Segmenter":
        data = VectorAssembler(inputCols=[x, y], outputCol="features").transform(
            points.select(F.col(x).cast("double").alias(x), F.col(y).cast("double").alias(y)))
        km = KMeans(k=SEGMENTS, maxIter=KMEANS_MAX_ITER, tol=KMEANS_TOL, featuresCol="features")
        if seed is not None:
            km = km.setSeed(seed)
        model = km.fit(data)
        return Segmenter([(float(c[0]), float(c[1])) for c in model.clusterCenters()], model)

    def segment(self, x: Column, y: Column) -> Column:
        """Nearest centre in Euclidean distance; ties go to the lower number."""
        d = [(x.cast("double") - cx) ** 2 + (y.cast("double") - cy) ** 2 for cx, cy in self.centres]
        expr = F.lit(len(d) - 1)
        for i in range(len(d) - 2, -1, -1):
            nearest = F.lit(True)
            for j in range(i + 1, len(d)):
                nearest = nearest & (d[i] <= d[j])
            expr = F.when(nearest, F.lit(i)).otherwise(expr)
        return expr.cast("int")

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(i, cx, cy) for i, (cx, cy) in enumerate(self.centres)],
                              "segment int, cx double, cy double").coalesce(1) \
            .write.mode("overwrite").parquet(f"{path}/centres")
        if self.model is not None:
            self.model.write().overwrite().save(f"{path}/kmeans")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Segmenter":
        rows = spark.read.parquet(f"{path}/centres").orderBy("segment").collect()
        if not rows:
            raise FileNotFoundError(f"no segment centres at {path}")
        return Segmenter([(r.cx, r.cy) for r in rows], KMeansModel.load(f"{path}/kmeans"))


# ------------------------------------------------------------------ classification

def classification_report(labelled: DataFrame, label: str, predicted: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means.

    ``labelled`` holds one row per scored item. Only four counts per class
    reach the driver; 0/0 is 0.
    """
    classes = [r[0] for r in labelled.select(F.col(label).cast("int").alias("c"))
               .union(labelled.select(F.col(predicted).cast("int"))).distinct().collect()
               if r[0] is not None]
    classes.sort()
    aggs = [F.count(F.lit(1)).alias("total"),
            F.count_if(F.col(label).cast("int") == F.col(predicted).cast("int")).alias("correct")]
    for c in classes:
        aggs += [F.count_if((F.col(label) == c) & (F.col(predicted) == c)).alias(f"tp{c}"),
                 F.count_if(F.col(predicted) == c).alias(f"pp{c}"),
                 F.count_if(F.col(label) == c).alias(f"ap{c}")]
    r = labelled.agg(*aggs).first().asDict()
    total = r["total"]

    def ratio(a: float, b: float) -> float:
        return a / b if b else 0.0

    rows = []
    for c in classes:
        p, rc = ratio(r[f"tp{c}"], r[f"pp{c}"]), ratio(r[f"tp{c}"], r[f"ap{c}"])
        rows.append((str(c), p, rc, ratio(2 * p * rc, p + rc), r[f"ap{c}"]))
    rows.append(("accuracy", None, None, ratio(r["correct"], total), total))
    if classes:
        k = len(classes)
        per = rows[:k]
        rows.append(("macro avg", sum(x[1] for x in per) / k, sum(x[2] for x in per) / k,
                     sum(x[3] for x in per) / k, total))
        rows.append(("weighted avg", ratio(sum(x[1] * x[4] for x in per), total),
                     ratio(sum(x[2] * x[4] for x in per), total),
                     ratio(sum(x[3] * x[4] for x in per), total), total))
    return labelled.sparkSession.createDataFrame(
        rows, "label string, precision double, recall double, f1_score double, support bigint")

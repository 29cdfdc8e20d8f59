"""Isolation forest over one numeric feature (Liu, Ting and Zhou, ICDM 2008).

Fitting:
  * Each of the ``trees`` trees draws ``psi = min(256, n)`` rows without
    replacement: the rows with the smallest seeded hash of (tree, row id).
    One pass over the data emits a row only for the trees whose hash falls
    under a cut-off sized for about four samples' worth, so rows are not
    copied once per tree.
  * Trees grow in parallel, one pandas group per tree, to depth at most
    ceil(log2 psi), each split uniform between the node's minimum and maximum.
  * With one feature a tree is a set of intervals, each with a path length
    (depth plus c(leaf size)). The forest is compiled into one step function:
    sorted break points and the anomaly score of each interval. Its size is
    bounded by trees * psi, whatever the data size.

Scoring is a binary search in that step function, vectorised per Arrow batch,
and a row is flagged when its score is strictly above the threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.hashing import unit_hash

TREES = 100
SAMPLE_SIZE = 256
SEED = 42
CONTAMINATION = 0.05
EULER_GAMMA = 0.5772156649


def average_path(m: float) -> float:
    """c(m): mean path length of an unsuccessful search in a binary tree of m points."""
    if m <= 1:
        return 0.0
    if m == 2:
        return 1.0
    return 2.0 * (math.log(m - 1) + EULER_GAMMA) - 2.0 * (m - 1) / m


@dataclass
class IsolationForestModel:
    """Compiled forest: score of x is ``scores[searchsorted(breaks, x, 'left')]``."""

    breaks: np.ndarray
    scores: np.ndarray
    threshold: float
    sample_size: int
    trees: int

    def score_column(self, x: Column) -> Column:
        breaks, scores = self.breaks, self.scores

        @F.pandas_udf(T.DoubleType())
        def score(v: pd.Series) -> pd.Series:
            arr = v.to_numpy(dtype="float64", na_value=np.nan)
            out = scores[np.searchsorted(breaks, arr, side="left")]
            out[np.isnan(arr)] = np.nan
            return pd.Series(out)

        return score(x.cast("double"))

    def flag_column(self, x: Column) -> Column:
        return F.when(self.score_column(x) > F.lit(self.threshold), F.lit(1)).otherwise(F.lit(0))

    def save(self, spark: SparkSession, path: str) -> None:
        row = [(self.breaks.tolist(), self.scores.tolist(), float(self.threshold), self.sample_size, self.trees)]
        spark.createDataFrame(row, "breaks array<double>, scores array<double>, threshold double, "
                                   "sample_size int, trees int").coalesce(1).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "IsolationForestModel":
        r = spark.read.parquet(path).first()
        if r is None:
            raise FileNotFoundError(f"no isolation forest at {path}")
        return IsolationForestModel(np.array(r.breaks, dtype="float64"), np.array(r.scores, dtype="float64"),
                                    r.threshold, r.sample_size, r.trees)


def _grow(seed: int, max_depth: int):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, tree])
        leaves = []
        stack = [(np.sort(pdf["x"].to_numpy(dtype="float64")), -np.inf, np.inf, 0)]
        while stack:
            xs, lo, hi, depth = stack.pop()
            if depth >= max_depth or len(xs) <= 1 or xs[0] == xs[-1]:
                leaves.append((tree, lo, hi, depth + average_path(len(xs))))
                continue
            split = rng.uniform(xs[0], xs[-1])
            cut = np.searchsorted(xs, split, side="right")
            stack.append((xs[cut:], split, hi, depth + 1))
            stack.append((xs[:cut], lo, split, depth + 1))
        return pd.DataFrame(leaves, columns=["tree", "lo", "hi", "path"])
    return grow


def _samples(values: DataFrame, id_col: str, n: int, psi: int, trees: int, seed: int,
             spare: float = 4.0) -> DataFrame:
    """psi rows per tree: the rows with the smallest hash of (tree, id).

    Only draws under a cut-off that leaves about ``spare`` times psi rows per
    tree are emitted (about 1,000 per tree, whatever n is); if a tree falls
    short, the draw is repeated with a wider cut-off, so the result is always
    the exact smallest-hash sample.
    """
    cutoff = min(1.0, spare * psi / n)

    def draw(t: Column) -> Column:
        return F.struct(t.alias("tree"), unit_hash(seed, t, F.col(id_col)).alias("u"))

    draws = F.filter(F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), draw),
                     lambda s: s["u"] < F.lit(cutoff))
    exploded = values.select(F.col(id_col), F.col("x"), F.explode(draws).alias("d"))
    w = Window.partitionBy("tree").orderBy("u", id_col)
    picked = (exploded.select(id_col, "x", F.col("d.tree").alias("tree"), F.col("d.u").alias("u"))
              .withColumn("r", F.row_number().over(w)).where(F.col("r") <= psi))
    if cutoff < 1.0:
        sizes = {r["tree"]: r["count"] for r in picked.groupBy("tree").count().collect()}
        if len(sizes) < trees or min(sizes.values()) < psi:
            return _samples(values, id_col, n, psi, trees, seed, spare * 4)
    return picked


def _compile(leaves: pd.DataFrame, trees: int, psi: int) -> tuple[np.ndarray, np.ndarray]:
    """Step function of the forest's mean path length turned into scores."""
    bounds = np.concatenate([leaves["lo"].to_numpy(), leaves["hi"].to_numpy()])
    breaks = np.unique(bounds[np.isfinite(bounds)])
    # one representative per interval (-inf, b0], (b0, b1], ..., (b_last, inf)
    reps = np.concatenate([breaks, [breaks[-1] + 1.0 if len(breaks) else 0.0]])
    total = np.zeros(len(reps))
    for _, tree in leaves.groupby("tree"):
        tree = tree.sort_values("hi")
        idx = np.searchsorted(tree["hi"].to_numpy(), reps, side="left")
        total += tree["path"].to_numpy()[idx]
    mean_path = total / trees
    scores = np.power(2.0, -mean_path / average_path(psi)) if psi > 1 else np.full(len(reps), 0.5)
    return breaks, scores


def fit(values: DataFrame, id_col: str, trees: int = TREES, sample_size: int = SAMPLE_SIZE,
        seed: int = SEED, exact_threshold: bool = True, contamination: float = CONTAMINATION,
        ) -> IsolationForestModel:
    """Fit on ``values`` (id_col, x); rows with null x are ignored.

    The threshold is the (1 - contamination) percentile of the training
    scores: exact (linear interpolation) by default, or approximate within
    a rank error of 0.001 n.
    """
    values = values.where(F.col("x").isNotNull())
    n = values.count()
    if n == 0:
        raise ValueError("no rows to fit an isolation forest on")
    psi = min(sample_size, n)
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    picked = _samples(values, id_col, n, psi, trees, seed)
    leaves = (picked.select("tree", "x").groupBy("tree")
              .applyInPandas(_grow(seed, max_depth), "tree int, lo double, hi double, path double")
              .toPandas())  # trees * psi leaves at most
    breaks, scores = _compile(leaves, trees, psi)
    model = IsolationForestModel(breaks, scores, float("nan"), psi, trees)
    scored = values.select(model.score_column(F.col("x")).alias("score"))
    q = 1.0 - contamination
    agg = F.percentile("score", q) if exact_threshold else F.percentile_approx("score", q, 10000)
    model.threshold = float(scored.agg(agg).first()[0])
    return model

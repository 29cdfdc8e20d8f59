"""Toxicity filter learnt from confirmed toxic texts and unlabelled ones.

Nobody labels all the clean texts of a corpus. The classifier sees a set of
toxic examples and plain corpus text that holds toxic texts in an unknown
place but known share. Non-negative positive-unlabelled learning estimates
the risk on clean texts as the risk on unlabelled texts less what the toxic
share in them contributes. Where that estimate turns negative the model has
begun to memorise the unlabelled texts, and the step is taken back.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.sampling import bounded_sample
from tillroll.llm.staging import staged

MAX_TOXIC = 4_000  # texts of each kind that a model is fitted on, at most
MAX_UNLABELLED = 12_000
MAX_WORDS = 50_000
MIN_TEXTS = 4  # toxic texts in which a word must occur to get a weight
LIFT = 3.0  # and how much more often than in clean texts, so that long clean texts gather no weight
THRESHOLD = 0.3  # probability from which a text counts as toxic
STEMS = (4, 5)  # lengths of word beginnings that count as words, for inflected forms

WORDS = re.compile(r"\w+").findall


def features(text: str | None) -> set[str]:
    """Distinct words of a text and, marked with a star, the beginnings of its longer words."""
    words = set(WORDS((text or "").lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in STEMS))


class ToxicityModel(NamedTuple):
    """Logistic model over the features of a text."""

    bias: float
    weights: dict[str, float]

    def score(self, text: str | None) -> float:
        z = self.bias + sum(self.weights.get(w, 0.0) for w in features(text))
        return float(1 / (1 + np.exp(-np.clip(z, -50, 50))))


def fit_nnpu(
    toxic: list[np.ndarray], unlabelled: list[np.ndarray], size: int, prior: float, steps: int = 200, rate: float = 0.1, decay: float = 1e-4
) -> tuple[float, np.ndarray]:
    """Bias and weights of a logistic classifier over sets of feature numbers.

    Minimises ``prior * R_toxic(+) + max(0, R_unlabelled(-) - prior * R_toxic(-))``
    with logistic loss, by Adam on all rows.
    """
    rows = [*toxic, *unlabelled]
    index = np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    is_toxic = np.arange(len(rows)) < len(toxic)
    share = np.where(is_toxic, 1 / max(1, len(toxic)), 1 / max(1, len(unlabelled)))
    theta = np.zeros(size + 1)
    theta[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = theta[-1] + np.bincount(row, theta[index], len(rows))
        p = 1 / (1 + np.exp(-np.clip(z, -50, 50)))
        clean_loss = share * np.logaddexp(0, z)
        clean_risk = clean_loss[~is_toxic].sum() - prior * clean_loss[is_toxic].sum()
        slope = np.where(is_toxic, -prior * p, p)  # of the risk on clean texts
        if clean_risk >= 0:
            slope = slope + np.where(is_toxic, prior * (p - 1), 0)
        else:
            slope = -slope
        slope *= share
        grad = np.append(np.bincount(index, slope[row], size), slope.sum())
        grad[:-1] += decay * theta[:-1]
        mean = 0.9 * mean + 0.1 * grad
        square = 0.999 * square + 0.001 * grad**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return float(theta[-1]), theta[:-1]


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the texts of ``docs(doc_id, text)`` that ``labels(doc_id, toxic)`` confirms as toxic, and on any others.

    Samples at most about ``MAX_TOXIC`` confirmed and ``MAX_UNLABELLED`` other
    texts. The toxic share of the corpus is taken from the labels. Words count
    by presence. Without toxic examples every text scores the same low rate.
    """
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    confirmed = bounded_sample(labels.where("toxic = 1").select("doc_id"), "doc_id", MAX_TOXIC)
    toxic = docs.join(F.broadcast(confirmed), "doc_id")

    @F.arrow_udf("array<string>")
    def words(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(features(t)) for t in texts.to_pylist()], pa.list_(pa.string()))

    chosen = [
        df.select(F.lit(kind).alias("toxic"), words("text").alias("words"))
        for kind, df in ((1, toxic), (0, bounded_sample(docs, "doc_id", MAX_UNLABELLED)))
    ]
    texts = staged(chosen[0].unionByName(chosen[1]), "words")
    counts = texts.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts"))
    held = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    prior = min(max(prior, 1e-4), 0.99)
    in_toxic, in_all = F.col("toxic") / held.get(1, 1), (F.col("texts") - F.col("toxic")) / held.get(0, 1)
    # unlabelled texts include toxic ones; what is left without those is the rate in clean texts
    common = in_toxic * (1 - prior) >= LIFT * (in_all - prior * in_toxic)
    known = counts.where((F.col("toxic") >= MIN_TEXTS) & common).orderBy(F.desc("texts"), "word").limit(MAX_WORDS).collect()
    number = {r.word: i for i, r in enumerate(known)}

    @F.arrow_udf("array<int>")
    def numbers(lists: pa.Array) -> pa.Array:
        return pa.array([[number[w] for w in words if w in number] for words in lists.to_pylist()], pa.list_(pa.int32()))

    table = texts.select("toxic", numbers("words").alias("words")).toArrow()
    kinds, rows = table["toxic"].to_numpy(), [np.array(x, np.int64) for x in table["words"].to_pylist()]
    bias, weights = fit_nnpu([r for r, k in zip(rows, kinds) if k], [r for r, k in zip(rows, kinds) if not k], len(number), prior)
    return ToxicityModel(bias, {w: float(weights[i]) for w, i in number.items()})


def toxicity(model: ToxicityModel, text: str) -> Column:
    """Probability that the text in this column is toxic. Null and empty texts have no words and get the model's base rate."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t) for t in texts.to_pylist()], pa.float64())

    return score(F.col(text))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the texts that score ``threshold`` or more."""
    return docs.where(toxicity(train(docs, labels), "text") < threshold)

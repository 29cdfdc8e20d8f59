"""Quality classifier: labelled texts vote on the texts they resemble.

Texts become vectors in a latent semantic space: counts of frequent words and
signs, and of a few traits of style, reduced to the main directions of the
labelled sample. Every document is compared with all labelled vectors, in
blocks of exact cosine products, and its nearest neighbours vote with their
similarity as weight.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.sampling import bounded_sample

MAX_LABELLED = 6_000  # labelled texts whose vectors are broadcast, at most
MAX_TERMS = 2_000
DIMENSIONS = 48
NEIGHBOURS = 25
THRESHOLD = 0.3  # score from which a text counts as good
BATCH_TEXTS = 512

TERMS = re.compile(r"\w+|[^\w\s]+").findall
AGAIN, UPPER, BARE = " again", " upper", " bare"  # style terms; the space keeps them apart from words


def terms(text: str | None) -> Counter[str]:
    """Word, sign and style counts of a text."""
    found = TERMS(text or "")
    counts = Counter(map(str.lower, found))
    pairs = len(found) - 1 - len(set(zip(found, found[1:])))
    upper = sum(n for w, n in Counter(found).items() if len(w) > 1 and w.isupper())
    signs = sum(n for w, n in counts.items() if not (w[0].isalnum() or w in ".,"))
    return counts + Counter({AGAIN: max(0, pairs), UPPER: upper, BARE: signs})


class QualityModel(NamedTuple):
    """Term numbers, their weights times the latent directions, and the labelled vectors."""

    number: dict[str, int]
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, counts: list[Counter[str]]) -> np.ndarray:
        return _unit(_matrix(counts, self.number) @ self.directions)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Share of the neighbours' votes for good quality; the labelled share where a text has no neighbours, 1 without labels."""
        if not len(self.labels):
            return np.ones(len(texts))
        prior = float(self.labels.mean())
        near = self.embed([terms(t) for t in texts]) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        votes = np.clip(np.take_along_axis(near, best, axis=1), 0, None).astype(float) ** 4
        total = votes.sum(axis=1)
        return np.where(total > 0, (votes * self.labels[best]).sum(axis=1) / np.where(total > 0, total, 1), prior)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _matrix(counts: list[Counter[str]], number: dict[str, int]) -> np.ndarray:
    """Square roots of term shares, one row for each text."""
    out = np.zeros((len(counts), len(number)), np.float32)
    for i, found in enumerate(counts):
        known = [(number[t], n) for t, n in found.items() if t in number]
        if known:
            at, n = zip(*known)
            out[i, at] = np.sqrt(np.array(n, np.float32) / found.total())
    return out


def fit(texts: list[str | None], labels: np.ndarray) -> QualityModel:
    """Latent semantic analysis of the labelled texts."""
    if not texts:
        return QualityModel({}, np.zeros((0, 1), np.float32), np.zeros((0, 1), np.float32), np.empty(0))
    counts = [terms(t) for t in texts]
    spread = Counter(t for c in counts for t in c)
    number = {t: i for i, t in enumerate(sorted(spread, key=lambda t: (-spread[t], t))[:MAX_TERMS])}
    x = _matrix(counts, number)
    rarity = np.log((1 + len(texts)) / (1 + np.array([spread[t] for t in number], np.float32))) + 1
    _, directions = np.linalg.eigh((x * rarity).T @ (x * rarity))
    directions = (rarity[:, None] * directions[:, ::-1][:, :DIMENSIONS]).astype(np.float32)
    return QualityModel(number, directions, _unit(x @ directions), np.asarray(labels, float))


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the texts of ``docs(doc_id, text)`` with a quality in ``labels(doc_id, quality)``.

    Samples at most about ``MAX_LABELLED`` labels; null labels are left out.
    """
    chosen = bounded_sample(labels.where("quality IS NOT NULL").select("doc_id", "quality"), "doc_id", MAX_LABELLED)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality").toArrow()
    return fit(rows["text"].to_pylist(), rows["quality"].to_numpy())


def quality(model: QualityModel, text: str) -> Column:
    """Score from 0 to 1 of the text in this column; texts without known terms get the labelled share of good ones."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score(texts.slice(i, BATCH_TEXTS).to_pylist()) for i in range(0, len(texts), BATCH_TEXTS)]
        return pa.array(np.concatenate([np.empty(0), *parts]))

    return score(F.col(text))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` whose texts score at least ``threshold``."""
    return docs.where(quality(train(docs, labels), "text") >= threshold)

"""Connected components: of pairs inside one task, and of a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import staged


def find(parent: np.ndarray) -> np.ndarray:
    """Point every entry of ``parent`` straight at its root, in place."""
    while True:
        up = parent[parent]
        if np.array_equal(up, parent):
            return parent
        parent[:] = up


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of every pair ``(a[i], b[i])``; the smaller root stays."""
    while len(a):
        find(parent)
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; one root for each component.

    Each round every node joins the neighbour (or itself) that comes first in
    a fresh pseudo-random order, and links are redrawn between what is left,
    which removes a constant share of the nodes whatever the shape. Nodes with
    very many links are pre-aggregated (minimum) and joined with splittable
    joins. Links with a null end are ignored.
    """
    links = staged(links.where("a <> b").select("a", "b").distinct(), "links")
    labels, turn = None, 0
    while labels is None or not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("h"), F.col(c).alias("n"))
        joined = staged(
            both.groupBy("a").agg(F.min(rank("b")).alias("first"))
            .select(F.col("a").alias("node"), F.least("first", rank("a"))["n"].alias("next")),
            "joined",
        )
        links = staged(
            links.join(joined.toDF("a", "x"), "a").join(joined.toDF("b", "y"), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(),
            "links",
        )
        if labels is None:
            labels = joined.toDF("node", "root")
        else:
            moved = joined.toDF("root", "next")
            labels = staged(
                labels.join(moved, "root", "left").select("node", F.coalesce("next", "root").alias("root")),
                "labels",
            )
        turn += 1
    return labels

"""The Merkle manifest against trees built in plain Python."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tillroll.llm import merkle


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[str]]:
    """Root, and each leaf's sibling digests from the bottom up, joined."""
    proofs, owners, nodes = [""] * len(leaves), [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(i, min(i + 2, len(nodes))) for i in range(0, len(nodes), 2)]
        for run in runs:
            for own in run:
                for leaf in owners[own]:
                    proofs[leaf] += "".join(nodes[k] for k in run if k != own)
        owners = [[x for k in run for x in owners[k]] for run in runs]
        nodes = [h(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], proofs


def expected(rows: list[tuple]) -> dict:
    """By doc_id: subroot, root and proof; rows are (doc_id, lang, text) with distinct ids."""
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[1]].append((row[0], h(*map(text, row))))
    langs = sorted(groups, key=lambda k: (k is not None, (k or "").encode()))
    trees = {k: tree([leaf for _, leaf in groups[k]]) for k in langs}
    root, tops = tree([trees[k][0] for k in langs])
    return {
        doc: (trees[k][0], root, trees[k][1][i] + tops[n])
        for n, k in enumerate(langs) for i, (doc, _) in enumerate(groups[k])
    }


def manifest(spark, rows: list[tuple]):
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    return merkle.merkle_proofs(docs.withColumn("leaf", merkle.row_digest("doc_id", "lang", "text")), "leaf", "lang", ["doc_id"])


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 2, None: 1}, {"a": 3, "b": 256, "ü": 257, "": 7}, {"x": 700, None: 513, "y": 1}])
def test_equals_plain_trees(spark, sizes):
    rows = [(7 * i + k, lang, None if i % 5 == 0 else f"é{i}") for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    got = manifest(spark, rows).select(
        "row.doc_id", "subroot", "root", merkle.proof(F.col("path")).alias("proof"), merkle.fold(F.col("row.leaf"), F.col("path")).alias("folded")
    ).collect()
    assert {r.doc_id: (r.subroot, r.root, r.proof) for r in got} == expected(rows) and len(got) == len(rows)
    assert all(r.folded == r.root for r in got)


def test_a_changed_row_leads_elsewhere(spark):
    rows = [(i, "ab"[i % 2], "text") for i in range(20)]
    now = F.when(F.col("row.doc_id") == 3, F.lit("0" * 64)).otherwise(F.col("row.leaf"))  # a made-up digest
    got = manifest(spark, rows).select("row.doc_id", (merkle.fold(now, F.col("path")) == F.col("root")).alias("same")).collect()
    assert {r.doc_id for r in got if not r.same} == {3}


def test_repeated_rows_and_null_ids_have_places(spark):
    rows = [(None, "a", "x"), (None, "a", "x"), (1, "a", ""), (1, "a", ""), (1, "a", "long " * 300_000)]
    got = manifest(spark, rows).select(merkle.fold(F.col("row.leaf"), F.col("path")).alias("folded"), "root").collect()
    assert len(got) == 5 and all(r.folded == r.root for r in got) and len({r.root for r in got}) == 1


def test_no_rows(spark):
    assert manifest(spark, []).collect() == []


def test_clashing_column_names(spark):
    docs = spark.createDataFrame([(1, "a", 5, 6), (2, "a", 7, 8)], "doc_id int, tree string, at int, path int")
    rows = merkle.merkle_proofs(docs.withColumn("leaf", merkle.row_digest("doc_id", "at")), "leaf", "tree", ["doc_id"])
    assert {tuple(r.row)[:4] for r in rows.collect()} == {(1, "a", 5, 6), (2, "a", 7, 8)}

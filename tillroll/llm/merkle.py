"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

The rows of a partition (say, a language) are the leaves of a binary tree, and
the roots of all partitions are the leaves of one more. A node is labelled
with the interval of leaf ranks that it covers. Levels are built in buckets of
``BUCKET``: the nodes at the foot of a bucket join the ancestor at its top
whose interval contains theirs, so a row meets each bucket once, not each
level. What the interval of a node's parent covers besides the node's own are
its siblings, and these make up the proof.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.prefix import running_totals
from tillroll.llm.staging import staged

BUCKET = 8  # levels of a bucket
FOOT = 1 << BUCKET  # nodes at its foot below one at its top
LEVEL = "array<struct<low:bigint,high:bigint,hash:string>>"
PATH = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts, joined."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def field(value: Column) -> Column:
    """``-`` for null, else the value's UTF-8 byte count, a colon and the value, so that joined fields stay apart."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*columns: str) -> Column:
    """Digest of a row's ``columns``, in this order."""
    return digest(*[field(F.col(c)) for c in columns])


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["hash"]), "")


def _above(level: Column) -> Column:
    """The level above: a node for every two successive ones, the last for one or two."""
    def parent(i: Column) -> Column:
        own = F.slice(level, 2 * i + 1, F.lit(2))
        return F.struct(own[0]["low"].alias("low"), F.element_at(own, -1)["high"].alias("high"), digest(_joined(own)).alias("hash"))

    return F.transform(F.sequence(F.lit(0), ((F.size(level) + 1) / 2).cast("int") - 1), parent)


def _bucket(nodes: DataFrame, sizes: DataFrame) -> DataFrame:
    """``tree, top, levels, rows`` for each node at the top of the bucket above ``nodes(tree, at, low, high, hash, row)``.

    ``levels`` lists the nodes below it from the foot up. A tree with few
    nodes left, as ``sizes(tree, size)`` has it, ends with its root.
    """
    foot = F.struct("at", F.struct("low", "high", "hash").alias("node"), "row")
    gathered = nodes.groupBy("tree", F.shiftright("at", BUCKET).alias("top")).agg(F.array_sort(F.collect_list(foot)).alias("foot"))
    size = F.col("size")
    height = F.when(size > FOOT, BUCKET).when(size > 1, F.length(F.bin(size - 1))).otherwise(0)
    levels = F.aggregate(
        F.slice(F.sequence(F.lit(1), F.lit(BUCKET)), F.lit(1), height),
        F.array(F.transform("foot", lambda n: n["node"]).cast(LEVEL)),
        lambda done, _: F.concat(done, F.array(_above(F.element_at(done, -1)).cast(LEVEL))),
    )
    return gathered.join(sizes, "tree").select("tree", "top", levels.alias("levels"), F.transform("foot", lambda n: n["row"]).alias("rows"))


def _paths(bucket: DataFrame, above: DataFrame) -> DataFrame:
    """``tree, at, row, path, ...`` for each node at the foot of ``bucket``, given those at its top in ``above``.

    ``path`` has an entry for each level up to the root: the digests beside
    the node's own ancestor there that its parent covers as well.
    """
    levels, place = F.col("levels"), F.col("place")
    low = F.col("levels")[0][place]["low"]

    def siblings(level: Column) -> Column:
        first = 2 * F.floor(place / F.pow(F.lit(2), level + 1)).cast("int")
        covered = F.slice(levels[level], first + 1, F.lit(2))
        return F.struct(
            _joined(F.filter(covered, lambda n: n["high"] <= low)).alias("before"),
            _joined(F.filter(covered, lambda n: n["low"] > low)).alias("after"),
        )

    own = F.transform(F.slice(F.sequence(F.lit(0), F.lit(BUCKET)), F.lit(1), F.size(levels) - 1), siblings).cast(PATH)
    more = [c for c in above.columns if c not in ("tree", "at", "row", "path")]
    placed = bucket.join(above.drop("row").withColumnRenamed("at", "top"), ["tree", "top"])
    return placed.select("tree", "top", "levels", "path", *more, F.posexplode("rows").alias("place", "row")).select(
        "tree", (F.col("top") * FOOT + place).alias("at"), "row", F.concat(own, "path").alias("path"), *more
    )


def _grow(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All buckets of the trees of ``leaves(tree, at, hash, row)``, from the lowest, and ``tree, hash`` of each root."""
    sizes = staged(leaves.groupBy("tree").agg(F.count("*").alias("size")), "tree-sizes")
    left = sizes.agg(F.max("size")).first()[0] or 1
    nodes = leaves.select("tree", "at", F.col("at").alias("low"), (F.col("at") + 1).alias("high"), "hash", "row")
    buckets: list[DataFrame] = []
    while not buckets or left > 1:
        buckets.append(staged(_bucket(nodes, sizes), "tree-nodes"))
        top = F.element_at("levels", -1)[0]
        nodes = buckets[-1].select("tree", F.col("top").alias("at"), top["low"].alias("low"), top["high"].alias("high"), top["hash"].alias("hash"), F.lit(0).alias("row"))
        sizes = sizes.select("tree", F.ceil(F.col("size") / FOOT).alias("size"))
        left = -(-left // FOOT)
    return buckets, nodes.select("tree", "hash")


def merkle_proofs(rows: DataFrame, leaf: str, tree: str, order: list[str]) -> DataFrame:
    """All columns of ``rows`` as the struct ``row``, with ``subroot``, ``root`` and ``path``.

    ``leaf`` names the column with each row's digest. Rows that share a value
    of ``tree`` (null is one) form a tree, in ascending ``order``; rows equal
    in that follow one another by digest. Of every two successive nodes the
    digests are hashed together, and a last one alone. A tree of one row has
    that row's digest as its ``subroot``. The subroots, in ascending order of
    ``tree``, give ``root`` in the same way. ``path`` leads from the row to the
    root, see ``fold`` and ``proof``. No rows give no rows.
    """
    # Digests are written once, so that no later pass reads the texts again.
    held = staged(rows.select(field(F.col(tree)).alias("tree"), F.struct(*[F.col(c) for c in rows.columns]).alias("row")), "leaves")
    keyed = held.select("tree", F.struct(*[f"row.{c}" for c in [*order, leaf]]).alias("order"), F.lit(1).alias("one"), "row")
    ranked = running_totals(keyed, ["order"], {"at": "one"}, key="tree")
    buckets, subroots = _grow(ranked.select("tree", "at", F.col(f"row.{leaf}").alias("hash"), "row"))

    names = held.groupBy("tree").agg(F.first(f"row.{tree}").alias("name"))
    listed = running_totals(subroots.join(names, "tree").select("tree", "hash", "name", F.lit(1).alias("one")), ["name"], {"at": "one"})
    tops, roots = _grow(listed.select(F.lit("").alias("tree"), "at", "hash", F.struct("tree", "hash").alias("row")))
    above = roots.select("tree", F.lit(0).cast("bigint").alias("at"), F.lit(0).alias("row"), F.array().cast(PATH).alias("path"), F.col("hash").alias("root"))
    for bucket in reversed(tops):
        above = _paths(bucket, above)
    above = staged(above.select("row.tree", F.lit(0).cast("bigint").alias("at"), F.lit(0).alias("row"), "path", F.col("row.hash").alias("subroot"), "root"), "tree-tops")
    for bucket in reversed(buckets):
        above = _paths(bucket, above)
    return above.select("row", "subroot", "root", "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``; it is the manifest's own only if the row is unchanged."""
    return F.aggregate(path, leaf, lambda own, level: digest(level["before"], own, level["after"]))


def proof(path: Column) -> Column:
    """The sibling digests of ``path`` from the row up to the root, joined."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")

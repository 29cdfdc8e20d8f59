"""Near-duplicate texts by SimHash fingerprint, found with a binary trie self-join.

The 64-bit fingerprint sets each bit by majority over the XXH64 hashes of a
text's word shingles, so texts that share most shingles differ in few bits.
Distinct fingerprints are read as paths in a binary trie. The join walks pairs
of trie nodes together, counts the bits in which their paths differ, and drops
a pair as soon as the count exceeds the allowed distance.

To run on many machines the trie is built ``bits + 1`` times, each time
starting at another band of the fingerprint. Two fingerprints within the
allowed distance agree in at least one whole band, so in one of the tries
their paths part only below that band: every subtree there is joined with
itself alone, and no pair is missed. Large subtrees are split in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components, find, unite
from tillroll.llm.staging import staged, unused

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
LEAF_PAIRS = 64  # node pairs with no more fingerprint pairs than this are compared directly
SUBTREE = 1 << 18  # fingerprints that one task joins; more are split up
FRONTIER = 1 << 15  # node pairs walked at once, which bounds a task's memory


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as an unsigned 64-bit number; 0 for a text without words."""
    parts = (text or b"").lower().split()  # on bytes: A-Z and ASCII white space only
    if not parts:
        return 0
    n = max(1, len(parts) - words + 1)
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) >= words else [b" ".join(parts)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        octets = hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def with_fingerprint(docs: DataFrame, text: str, name: str, words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the fingerprint of column ``text`` as a (signed) bigint column ``name``."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return docs.withColumn(name, simhash(F.col(text).cast("binary")))


def trie_links(codes: np.ndarray, depth: int, bits: int) -> np.ndarray:
    """Group sorted distinct ``codes`` that agree in their first ``depth`` bits and link within ``bits``.

    Returns for each code the index of its group's first member.
    """
    parent = np.arange(len(codes))
    starts = np.flatnonzero(np.r_[True, np.diff(codes >> np.uint64(64 - depth)) != 0]) if len(codes) else parent
    ends = np.r_[starts[1:], len(codes)]
    # a node is a range of codes; a pair of nodes has both ranges, the next bit, and the bits that differ so far
    stack = [np.stack([starts, ends, starts, ends, np.full(len(starts), depth), np.zeros(len(starts), int)])]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [pairs[:, :half], pairs[:, half:]]
            continue
        a0, a1, b0, b1, at, _ = pairs
        small = ((a1 - a0) * (b1 - b0) <= LEAF_PAIRS) | (at == 64)
        _compare(codes, parent, pairs[:, small], bits)
        a0, a1, b0, b1, at, off = pairs = pairs[:, ~small]
        if not pairs.shape[1]:
            continue
        cut = np.uint64(1) << (63 - at).astype(np.uint64)
        mask = ~((cut << np.uint64(1)) - np.uint64(1))
        am = np.searchsorted(codes, (codes[a0] & mask) | cut)
        bm = np.searchsorted(codes, (codes[b0] & mask) | cut)
        own = a0 == b0
        down = [(a0, am, b0, bm, off), (am, a1, bm, b1, off), (a0, am, bm, b1, off + 1)]
        down = [np.stack([p, q, r, s, at + 1, o]) for p, q, r, s, o in down]
        down.append(np.stack([am, a1, b0, bm, at + 1, off + 1])[:, ~own])  # a node with itself: once only
        below = np.concatenate(down, axis=1)
        a0, a1, b0, b1, _, off = below
        below = below[:, (off <= bits) & (a1 > a0) & (b1 > b0) & ~((a0 == b0) & (a1 - a0 == 1))]
        if below.shape[1]:
            stack.append(below)
    return find(parent)


def _compare(codes: np.ndarray, parent: np.ndarray, pairs: np.ndarray, bits: int) -> None:
    """Link the codes under each node pair that differ in at most ``bits`` bits."""
    a0, a1, b0, b1, _, _ = pairs
    sizes = (a1 - a0) * (b1 - b0)
    which = np.repeat(np.arange(len(sizes)), sizes)
    nth = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    width = (b1 - b0)[which]
    a, b = a0[which] + nth // np.maximum(width, 1), b0[which] + nth % np.maximum(width, 1)
    near = (a != b) & (np.bitwise_count(codes[a] ^ codes[b]) <= bits)
    unite(parent, a[near], b[near])


def fingerprint_links(prints: DataFrame, bits: int = MAX_BITS, most: int = SUBTREE) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints of ``prints(fingerprint)`` within ``bits`` bits.

    The links span the groups; they are not all pairs. Input rows must be
    distinct and not null. Fingerprints that share a band form a subtree, which
    one task joins. A subtree of over ``most`` is dealt out again by bands of
    its other bits, in one of which any two that link agree as well.
    """
    bands = bits + 1
    edges = [64 * i // bands for i in range(bands + 1)]
    turned = lambda by: F.col("fingerprint") if by == 0 else F.shiftleft("fingerprint", by).bitwiseOR(
        F.shiftrightunsigned("fingerprint", 64 - by)
    )
    section = lambda code, low, high: F.shiftrightunsigned(F.shiftleft(code, low), 64 - (high - low))
    paths, inner = [], []
    for i in range(bands):
        depth = edges[i + 1] - edges[i]
        cuts = [depth + (64 - depth) * j // bands for j in range(bands + 1)]
        paths.append(F.struct(F.lit(i).alias("band"), section(turned(edges[i]), 0, depth).alias("top"), turned(edges[i]).alias("code")))
        inner.append(F.array(*[F.xxhash64(F.lit(j), section(F.col("code"), cuts[j], cuts[j + 1])) for j in range(bands)]))
    subtrees = prints.select(F.inline(F.array(*paths)))
    # at most one row for every ``most`` codes
    large = subtrees.groupBy("band", "top").agg(F.count("*").alias("size")).where(F.col("size") > most)
    parts = F.when(F.col("size").isNull(), F.array(F.lit(0).cast("bigint"))).otherwise(F.element_at(F.array(*inner), F.col("band") + 1))
    dealt = subtrees.join(F.broadcast(large), ["band", "top"], "left").select("band", "top", F.explode(parts).alias("part"), "code")
    key = ["band", "top", "part"]
    return dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(partial(_join_subtrees, edges=edges, bits=bits), "a bigint, b bigint")


def _join_subtrees(batches: Iterator[pa.RecordBatch], edges: list[int], bits: int) -> Iterator[pa.RecordBatch]:
    """Join each run of whole subtrees of one band, or whole parts of them, as soon as it has arrived."""
    rest = np.empty((4, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([rest, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])], axis=1)
        changes = np.flatnonzero((np.diff(rows[:3]) != 0).any(axis=0))
        whole = changes[-1] + 1 if len(changes) else 0
        yield from _links(rows[:, :whole], edges, bits)
        rest = rows[:, whole:]
    yield from _links(rest, edges, bits)


def _links(rows: np.ndarray, edges: list[int], bits: int) -> Iterator[pa.RecordBatch]:
    for band in np.unique(rows[0]):
        by, depth = edges[band], edges[band + 1] - edges[band]
        codes = np.unique(rows[3, rows[0] == band].view(np.uint64))  # parts of one subtree overlap
        root = trie_links(codes, depth, bits)
        moved = np.flatnonzero(root != np.arange(len(codes)))
        if by:
            codes = (codes >> np.uint64(by)) | (codes << np.uint64(64 - by))
        codes = codes.view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(codes[moved]), pa.array(codes[root[moved]])], ["a", "b"])


def near_duplicates(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Per distinct fingerprint of ``prints(doc_id, fingerprint)`` its group and that group's smallest id.

    Returns ``fingerprint, root, component_id``. ``root`` names the group and
    is never null; ``component_id`` is null only if no member has an id.
    """
    groups = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = connected_components(fingerprint_links(groups.select("fingerprint"), bits))
    linked = groups.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    alone = groups.join(roots, F.col("fingerprint") == F.col("node"), "left_anti")
    return linked.join(smallest, "root").select("fingerprint", "root", "component_id").unionByName(
        alone.select("fingerprint", F.col("fingerprint").alias("root"), F.col("first_id").alias("component_id"))
    )


def duplicate_groups(docs: DataFrame, bits: int = MAX_BITS, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs(doc_id, text)``.

    ``fingerprint`` is written as 16 hexadecimal digits. Null, empty and blank
    texts have fingerprint zero and link like any other. Repeated rows give
    repeated results; rows without an id are compared too, but name no group.
    """
    prints = staged(with_fingerprint(docs.select("doc_id", "text"), "text", "fingerprint", words).drop("text"), "prints")
    return prints.join(near_duplicates(prints, bits), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, bits: int = MAX_BITS, words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row for each group of near-duplicates: the one with the smallest id."""
    mark, root, least = (unused(docs, name) for name in ("_print", "_root", "_first"))
    tagged = staged(with_fingerprint(docs, "text", mark, words), "tagged")
    groups = near_duplicates(tagged.select("doc_id", F.col(mark).alias("fingerprint")), bits).select(
        F.col("fingerprint").alias(mark), F.col("root").alias(root), F.col("component_id").alias(least)
    )
    # repeated ids leave several candidates in a group; one of them stays
    first = tagged.join(groups, mark).where(F.col("doc_id").eqNullSafe(F.col(least)))
    return first.dropDuplicates([root]).select(*docs.columns)

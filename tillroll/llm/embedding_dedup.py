"""Near-duplicate embeddings: spherical k-means cells, exact cosine products within them.

Centroids cut the unit sphere into cells. A vector close to the border of
another cell could have a near-duplicate on the other side; by how far it
would have to turn to cross the border, the vectors for which that is possible
are known exactly, and they visit that cell. So every pair above the threshold
meets in one cell, and no pair is taken for granted without its product.

Equal vectors are one entry with a count, and a large cell is cut into blocks
that run as tasks of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components, find, unite
from tillroll.llm.sampling import bounded_sample
from tillroll.llm.staging import staged

MIN_COSINE = 0.9
SAMPLE = 20_000  # vectors that the centroids are fitted on, at most
MAX_CELLS = 4_096
BLOCK = 4_096  # vectors of a cell that one task holds
TILE = 512  # visiting vectors compared with them at once

ENTRY = "first_id bigint, copies bigint, vector binary"
PLACED = "cell int, block int, probe boolean, first_id bigint, copies bigint, vector binary"


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors scaled to length 1, shorter ones filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, initial=1e-300, keepdims=True)  # squares of huge or tiny components stay finite
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def spherical_kmeans(unit: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Up to ``cells`` distinct unit centroids."""
    centres = unit[np.random.default_rng(0).permutation(len(unit))[:cells]]
    for _ in range(rounds):
        home = np.argmax(unit @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, unit)
        norm = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norm > 1e-9, sums / np.maximum(norm, 1e-9), centres)
    return np.unique(centres, axis=0)


def visits(unit: np.ndarray, centres: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of each vector, and which other cells it must visit.

    A vector can match one beyond the border with cell ``c`` only if the
    border is within the allowed angle. Of two cells one visits the other.
    """
    near = unit @ centres.T
    home = np.argmax(near, axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-30))
    reach = near[np.arange(len(near)), home][:, None] - near <= np.sqrt(max(0.0, 1 - cosine**2)) * apart[home] + 1e-9
    other = np.arange(len(centres))
    turn = (other > home[:, None]) == ((other + home[:, None]) % 2 == 0)
    return home, reach & turn & (other != home[:, None])


def _place(batches: Iterator[pa.RecordBatch], centres: np.ndarray, blocks: np.ndarray, cosine: float) -> Iterator[pa.RecordBatch]:
    """Send each vector to its block, and as a probe to all it has to be compared with."""
    width = centres.shape[1]
    for batch in batches:
        for at in range(0, batch.num_rows, TILE):
            rows = batch.slice(at, TILE)
            unit = unit_rows(rows.column(2))
            unit = np.pad(unit, ((0, 0), (0, width - unit.shape[1])))
            home, away = visits(unit, centres, cosine)
            own = rows.column(0).to_numpy() % blocks[home]
            out = [(i, home[i], own[i], False) for i in range(len(home))]
            out += [(i, home[i], b, True) for i in np.flatnonzero(own > 0) for b in range(own[i])]
            out += [(i, c, b, True) for i, c in np.argwhere(away) for b in range(blocks[c])]
            who, cell, block, probe = (np.array(x) for x in zip(*out))
            data = pa.array([v.tobytes() for v in unit], pa.binary())
            columns = [pa.array(cell, pa.int32()), pa.array(block, pa.int32()), pa.array(probe)]
            yield pa.RecordBatch.from_arrays(
                columns + [c.take(pa.array(who)) for c in (rows.column(0), rows.column(1), data)],
                ["cell", "block", "probe", "first_id", "copies", "vector"],
            )


def _compare(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Per vector the number of matches, and a link to a member of its group in the block."""
    key, block = None, None

    def result(ids: np.ndarray, roots: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
        found = links > 0
        return pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (ids, roots, links)], ["a", "b", "links"])

    for batch in batches:
        cells, numbers, probes = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        ids, copies = batch.column(3).to_numpy(), batch.column(4).to_numpy()
        cuts = np.flatnonzero((np.diff(cells) != 0) | (np.diff(numbers) != 0) | (np.diff(probes.astype(int)) != 0)) + 1
        for low, high in zip([0, *cuts], [*cuts, batch.num_rows]):
            for at in range(low, high, TILE):
                part = slice(at, min(at + TILE, high))
                unit = np.stack([np.frombuffer(v.as_buffer()) for v in batch.column(5)[part]])
                if key != (cells[at], numbers[at]):
                    if block:
                        yield result(block[0], block[0][find(block[3])], block[4])
                    key, block = (cells[at], numbers[at]), [ids[:0], copies[:0], unit[:0], np.arange(0), copies[:0]]
                held = len(block[0])
                parent = np.r_[block[3], np.arange(held, held + len(unit))]
                both, count = np.r_[block[0], ids[part]], np.r_[block[1], copies[part]]
                i, j = np.nonzero(unit @ block[2].T >= cosine)
                i += held
                if not probes[at]:  # members of the block also meet each other
                    p, q = np.nonzero(np.triu(unit @ unit.T >= cosine, 1))
                    i, j = np.r_[i, held + p], np.r_[j, held + q]
                links = (np.bincount(i, count[j], len(both)) + np.bincount(j, count[i], len(both))).astype(np.int64)
                unite(parent, i, j)
                find(parent)
                if probes[at]:
                    yield result(ids[part], both[parent[held:]], links[held:])
                    block[3], block[4] = parent[:held], block[4] + links[:held]
                else:
                    block = [both, count, np.concatenate([block[2], unit]), parent, np.r_[block[4], np.zeros(len(unit), np.int64)] + links]
    if block:
        yield result(block[0], block[0][find(block[3])], block[4])


def _usable(vector: Column) -> Column:
    """Neither null nor zero, and all components finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def duplicate_vectors(embeddings: DataFrame, cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings(vec_id, embedding)``.

    Vectors link if their cosine is at least ``cosine``. ``n_links`` counts
    the other rows linked directly, ``component_id`` is the smallest id
    reachable over links, and the row that bears it is ``kept``. Vectors that
    are null, empty, zero or hold null or non-finite components link with
    nothing. A shorter vector is read as if filled up with zeros. Ids must
    not be null; rows that repeat an id count as rows of their own.
    """
    # two hashes together tell vectors apart; the vectors themselves are moved once
    # the constant comes first, as each hash is the seed of the next: after the vector it would add nothing
    keys = [F.xxhash64("embedding").alias("k1"), F.xxhash64(F.lit(1), "embedding").alias("k2")]
    usable = _usable(F.col("embedding"))
    rows = embeddings.select(F.col("vec_id").cast("bigint"), *keys, usable.alias("usable"))
    entries = staged(
        embeddings.where(usable)
        .select("vec_id", *keys, F.col("embedding").cast("array<double>").alias("vector"))
        .groupBy("k1", "k2")
        .agg(F.min("vec_id").cast("bigint").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector")),
        "vectors",
    )
    links = _links(entries.select("first_id", "copies", "vector"), cosine)
    roots = connected_components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    linked = (
        entries.select("k1", "k2", "first_id", "copies")
        .join(counts, "first_id", "left")
        .join(roots.withColumnRenamed("node", "first_id"), "first_id", "left")
        .withColumn("root", F.coalesce("root", "first_id"))
    )
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = linked.join(smallest, "root").select(
        "k1", "k2", F.lit(True).alias("usable"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(found, ["k1", "k2", "usable"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def _links(entries: DataFrame, cosine: float) -> DataFrame:
    """``a, b, links``: matches of ``a`` counted with copies, and a member ``b`` of its group, per block that it met."""
    sample = bounded_sample(entries, "first_id", SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    size = entries.count()
    width = entries.agg(F.max(F.size("vector"))).first()[0] or 1
    unit = unit_rows(sample)
    unit = np.pad(unit, ((0, 0), (0, width - unit.shape[1])))
    centres = spherical_kmeans(unit, min(MAX_CELLS, max(1, int(np.sqrt(size) / 8)))) if len(unit) else np.eye(1, width)

    @F.arrow_udf("int")
    def home(vectors: pa.Array) -> pa.Array:
        own = unit_rows(vectors)
        return pa.array(np.argmax(own @ centres[:, : own.shape[1]].T, axis=1).astype(np.int32))

    held = entries.groupBy(home("vector").alias("cell")).count().collect()  # a row for each cell
    blocks = np.ones(len(centres), np.int64)
    for row in held:
        blocks[row["cell"]] = -(-row["count"] // BLOCK)
    placed = entries.mapInArrow(partial(_place, centres=centres, blocks=blocks, cosine=cosine), PLACED)
    order = ["cell", "block", "probe"]
    met = placed.repartition("cell", "block").sortWithinPartitions(*order)
    return staged(met.mapInArrow(partial(_compare, cosine=cosine), "a bigint, b bigint, links bigint"), "matches")

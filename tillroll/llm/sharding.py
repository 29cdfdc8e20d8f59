"""Contiguous shards of nearly equal byte size.

Documents keep their order. Each document's global byte offset comes from
running sums over per-partition totals, and the corpus is cut where the offset
passes equal shares of the total size. No task sees more than its own slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.prefix import running_totals
from tillroll.llm.staging import staged


def assign_shards(docs: DataFrame, shards: int = 16, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` and the columns ``keep`` for each row of ``docs(doc_id, text)``.

    A document counts its UTF-8 bytes plus one (for a separator); a null text
    counts as empty. It goes to the shard that holds its middle byte, so shard
    sizes differ from an equal share by at most one document on each side.
    ``slot`` numbers the rows of a shard from 0. Rows that share an id follow
    one another by checksum. A document larger than a share leaves the shards
    beside it empty.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    size = F.octet_length(text).cast("bigint") + 1
    sized = docs.select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), F.lit(1).alias("one"), *keep)
    placed = staged(running_totals(sized, ["doc_id", "text_crc32"], {"begin": "size", "row": "one"}), "offsets")
    total = placed.agg(F.max(F.col("begin") + F.col("size"))).first()[0] or 1
    cut = placed.withColumn("shard", F.expr(f"int((2 * begin + size) * {shards} div (2 * {total}))"))
    first = cut.groupBy("shard").agg(F.min("row").alias("first"))  # one row for each shard
    return cut.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"), *keep
    )


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> None:
    """Write ``docs(doc_id, text)`` to ``path``: a folder for each shard, its rows in slot order within each file."""
    placed = assign_shards(docs, shards, keep=("text",)).select("doc_id", "text", "shard", "slot")
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)

"""Concatenate and cut: documents laid end to end in fixed-length training sequences.

The first pass encodes every document once and stores its ids with a running
total inside its partition. Summing the partition totals gives each partition,
and so each document, a global offset. The second pass cuts documents where
the global offset crosses a sequence boundary. A boundary record says which
part of which document lies where, so only the very last sequence of the
corpus needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.prefix import slice_offsets
from tillroll.llm.staging import staged
from tillroll.llm.tokens import TextEncoder

SEQUENCE_TOKENS = 1024
END_ID = 0
BATCH_TEXTS = 2048

ENCODED = "doc_id bigint, slice int, before bigint, doc_tokens bigint, ids binary"
PIECES = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, end = TextEncoder.shared(tokenizer), np.array([end_id], "<u4").tobytes()
    part, total = TaskContext.get().partitionId(), 0
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_TEXTS):
            rows = batch.slice(at, BATCH_TEXTS)
            ids = [found + end for found in encoder.encode(rows.column(1).to_pylist())]
            counts = np.array([len(x) // 4 for x in ids], np.int64)
            before = total + np.cumsum(counts) - counts
            total += int(counts.sum())
            columns = [rows.column(0), pa.array(np.full(len(ids), part, np.int32)), pa.array(before), pa.array(counts), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "slice", "before", "doc_tokens", "ids"])


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Cut each document (doc_id, global offset, tokens, ids) at the sequence boundaries."""
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_TEXTS):
            rows = batch.slice(at, BATCH_TEXTS)
            begin, tokens = (rows.column(i).to_numpy() for i in (1, 2))
            first, last = begin // length, (begin + tokens - 1) // length
            cuts = last - first + 1
            doc = np.repeat(np.arange(len(cuts)), cuts)
            sequence = first[doc] + np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
            start = np.maximum(sequence * length, begin[doc])
            size = np.minimum((sequence + 1) * length, (begin + tokens)[doc]) - start
            local, ids = start - begin[doc], rows.column(3)
            texts = [ids[i].as_buffer() for i in range(len(ids))]
            pieces = [memoryview(texts[d])[4 * a : 4 * (a + n)] for d, a, n in zip(doc.tolist(), local.tolist(), size.tolist())]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(doc)), pa.array(local), pa.array(size), pa.array(tokens[doc]),
                 pa.array(sequence), pa.array(start - sequence * length), pa.array(map(bytes, pieces), pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )


def pack(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Boundary records of ``docs(doc_id, text)`` packed into sequences of ``length`` tokens.

    Each record is one piece of a document: its place in the document
    (``start``, ``length``, ``doc_tokens``), its place in the packed corpus
    (``sequence_id``, ``offset``) and its ``ids`` as little-endian unsigned
    32-bit numbers. Every document ends with ``end_id``; a null or empty text
    is that id alone. Documents follow one another in the order in which they
    are read. Repeated rows are packed again; a null id is kept.
    """
    encoded = staged(
        docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(partial(_encode, tokenizer=tokenizer, end_id=end_id), ENCODED),
        "encoded",
        **{"parquet.enable.dictionary": "false"},
    )
    offsets = slice_offsets(encoded, "slice", "doc_tokens", "first")
    placed = encoded.join(F.broadcast(offsets), "slice").select(
        "doc_id", (F.col("first") + F.col("before")).alias("begin"), "doc_tokens", "ids"
    )
    return placed.mapInArrow(partial(_cut, length=length), PIECES)


def sequences(pieces: DataFrame, length: int = SEQUENCE_TOKENS, pad_id: int = END_ID) -> DataFrame:
    """Whole sequences from the records of ``pack``: ``sequence_id, ids, boundaries``.

    ``ids`` has exactly ``length`` tokens; the last sequence is filled up with
    ``pad_id``. ``boundaries`` lists the pieces in order, for attention masks
    that do not cross documents.
    """
    record = F.struct("offset", "length", "doc_id", "start", "ids")
    padding = F.lit(np.full(length, pad_id, "<u4").tobytes())
    whole = pieces.groupBy("sequence_id").agg(F.array_sort(F.collect_list(record)).alias("p"))
    joined = F.aggregate("p", F.lit(b"").cast("binary"), lambda all_ids, p: F.concat(all_ids, p["ids"]))
    return whole.select(
        "sequence_id",
        F.substring(F.concat(joined, padding), 1, 4 * length).alias("ids"),
        F.transform("p", lambda p: p.dropFields("ids")).alias("boundaries"),
    )

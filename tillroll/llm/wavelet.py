"""Token files as wavelet matrices: compressed, and searchable without decoding.

A shard holds the token ids of consecutive documents. The ids are numbered by
the shard's own alphabet and stored as bit planes, from the highest bit to the
lowest; each plane lists the ids in the order in which the planes above it
sorted them. Counts of ones at fixed steps let a reader find the token at a
position, count a token up to a position, and find its n-th occurrence by
touching a few bytes of each plane.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.prefix import slice_offsets
from tillroll.llm.staging import small_batches
from tillroll.llm.tokens import TextEncoder

END_ID = 2
SHARD_TOKENS = 1 << 19
ROW_GROUP_BYTES = 16 << 20  # what a writing task holds back before it goes to the file
BLOCK_BITS = 512  # a plane's ones are counted up to every so many bits
BATCH_TEXTS = 2048

SHARD = (
    "slice int, before bigint, n_tokens bigint, alphabet binary, planes array<binary>, ones array<binary>, "
    "doc_ids array<bigint>, doc_tokens array<bigint>"
)


class WaveletMatrix:
    """A sequence of token ids with constant-memory access, counting and search."""

    def __init__(self, n: int, alphabet: np.ndarray, planes: list[np.ndarray], ones: list[np.ndarray]) -> None:
        self.n, self.alphabet, self.planes, self.ones = n, alphabet, planes, ones
        self.zeros = [n - int(counts[-1]) for counts in ones]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        used = np.zeros(int(ids.max(initial=0)) + 1, bool)
        used[ids] = True
        alphabet = np.flatnonzero(used)
        code = np.zeros(len(used), np.uint16 if len(alphabet) <= 1 << 16 else np.uint32)
        code[alphabet] = np.arange(len(alphabet))
        rest, planes, ones = code[ids], [], []
        for shift in reversed(range(max(1, int(len(alphabet) - 1).bit_length() if len(alphabet) else 1))):
            bit = (rest >> shift).astype(np.uint8) & 1
            plane = np.packbits(bit, bitorder="little")
            plane = np.pad(plane, (0, -len(plane) % (BLOCK_BITS // 8)))
            counts = np.bitwise_count(plane.view(np.uint64)).reshape(-1, BLOCK_BITS // 64).sum(axis=1)
            planes.append(plane)
            ones.append(np.r_[0, np.cumsum(counts)].astype("<u4"))
            bit = bit.view(bool)
            rest = np.concatenate([rest[~bit], rest[bit]])
        return cls(len(ids), alphabet.astype("<u4"), planes, ones)

    def decode(self) -> np.ndarray:
        """All ids, in order."""
        code = np.zeros(self.n, np.uint16 if len(self.alphabet) <= 1 << 16 else np.uint32)
        for shift, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            bit = np.unpackbits(plane, count=self.n, bitorder="little").view(bool)
            above = np.empty_like(code)
            above[~bit] = code[:zeros]
            above[bit] = code[zeros:] | code.dtype.type(1 << shift)
            code = above
        return self.alphabet[code]

    def _ones(self, level: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        block, end = i // BLOCK_BITS, i // 8
        count = int(self.ones[level][block]) + int(np.bitwise_count(self.planes[level][block * BLOCK_BITS // 8 : end]).sum())
        return count + (int(self.planes[level][end]) & ((1 << i % 8) - 1)).bit_count() if i % 8 else count

    def _place(self, level: int, bit: int, k: int) -> int:
        """Position of the ``k``-th (from 0) bit of this value in a plane."""
        low, high = 0, self.n
        while low < high:
            middle = (low + high) // 2
            before = self._ones(level, middle + 1)
            low, high = (low, middle) if (before if bit else middle + 1 - before) > k else (middle + 1, high)
        return low

    def _bits(self, token: int) -> list[int] | None:
        at = int(np.searchsorted(self.alphabet, token))
        if at == len(self.alphabet) or self.alphabet[at] != token:
            return None
        return [at >> shift & 1 for shift in reversed(range(len(self.planes)))]

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        code = 0
        for level, plane in enumerate(self.planes):
            bit, ones = int(plane[i // 8]) >> i % 8 & 1, self._ones(level, i)
            code, i = code << 1 | bit, self.zeros[level] + ones if bit else i - ones
        return int(self.alphabet[code])

    def rank(self, token: int, i: int) -> int:
        """How often ``token`` occurs before position ``i``."""
        low, high, bits = 0, min(max(i, 0), self.n), self._bits(token)
        for level, bit in enumerate(bits or []):
            a, b = self._ones(level, low), self._ones(level, high)
            low, high = (self.zeros[level] + a, self.zeros[level] + b) if bit else (low - a, high - b)
        return high - low if bits else 0

    def select(self, token: int, k: int) -> int:
        """Position of occurrence ``k`` (from 0) of ``token``; -1 if there are fewer."""
        if not 0 <= k < self.rank(token, self.n):
            return -1
        low, bits = 0, self._bits(token)
        for level, bit in enumerate(bits):
            ones = self._ones(level, low)
            low = self.zeros[level] + ones if bit else low - ones
        at = low + k
        for level in reversed(range(len(bits))):
            at = self._place(level, bits[level], at - self.zeros[level] if bits[level] else at)
        return at

    @classmethod
    def read(cls, row: dict) -> WaveletMatrix:
        """From one row of a token file, as Spark or pyarrow reads it."""
        planes = [np.frombuffer(p, np.uint8) for p in row["planes"]]
        return cls(row["n_tokens"], np.frombuffer(row["alphabet"], "<u4"), planes, [np.frombuffer(o, "<u4") for o in row["ones"]])


def _shards(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, shard_tokens: int) -> Iterator[pa.RecordBatch]:
    """Encode documents in order and close a shard when it holds enough tokens."""
    encoder, end = TextEncoder.shared(tokenizer), np.array([end_id], "<u4").tobytes()
    held: list[tuple[int | None, bytes]] = []
    where, size, before = TaskContext.get().partitionId(), 0, 0

    def shard() -> pa.RecordBatch:
        matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids for _, ids in held), "<u4"))
        row = {
            "slice": where, "before": before, "n_tokens": matrix.n, "alphabet": matrix.alphabet.tobytes(),
            "planes": [p.tobytes() for p in matrix.planes], "ones": [o.tobytes() for o in matrix.ones],
            "doc_ids": [doc for doc, _ in held], "doc_tokens": [len(ids) // 4 for _, ids in held],
        }
        return pa.RecordBatch.from_pylist([row], schema)

    lists = {"planes": pa.binary(), "ones": pa.binary(), "doc_ids": pa.int64(), "doc_tokens": pa.int64()}
    plain = {"slice": pa.int32(), "before": pa.int64(), "n_tokens": pa.int64(), "alphabet": pa.binary()}
    schema = pa.schema(plain | {name: pa.list_(kind) for name, kind in lists.items()})
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_TEXTS):
            rows = batch.slice(at, BATCH_TEXTS)
            for doc, ids in zip(rows.column(0).to_pylist(), encoder.encode(rows.column(1).to_pylist())):
                held.append((doc, ids + end))
                size += len(ids) // 4 + 1
                if size >= shard_tokens:
                    yield shard()
                    held, size, before = [], 0, before + size
    if held:
        yield shard()


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS
) -> None:
    """Write ``docs(doc_id, text)`` to ``path`` in id order, as wavelet matrices of consecutive documents.

    Each text is followed by ``end_id``; a null text is empty. A shard closes
    after the document with which it reaches ``shard_tokens``, so a document
    never spans shards. Documents with a null id come first, and those that
    share an id follow one another in text order. No rows, no shards. Each
    task writes one Parquet file with a row for each of its shards, so any
    store that Spark can write to holds them, a failed task leaves nothing
    behind, and the number of files grows with the tasks, not the tokens.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encode = partial(_shards, tokenizer=tokenizer, end_id=end_id, shard_tokens=shard_tokens)
    options = {"compression": "zstd", "parquet.enable.dictionary": "false", "parquet.block.size": str(ROW_GROUP_BYTES)}
    with small_batches(docs.sparkSession):
        ordered.mapInArrow(encode, SHARD).write.options(**options).parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            tokens = np.array(row["doc_tokens"], np.int64)
            begin = np.cumsum(tokens) - tokens
            ids = memoryview(WaveletMatrix.read(row).decode().astype("<u4").tobytes())
            sums = [crc32(ids[4 * a : 4 * (a + n)]) for a, n in zip(begin.tolist(), tokens.tolist())]
            columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(begin + row["first"]), pa.array(tokens), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The shards below ``path`` with ``first``, the number of tokens in all shards before each."""
    shards = spark.read.schema(SHARD).parquet(path)
    offsets = slice_offsets(shards, "slice", "n_tokens", "_offset")
    return shards.join(F.broadcast(offsets), "slice").withColumn("first", F.col("_offset") + F.col("before")).drop("_offset")


def document_index(spark: SparkSession, path: str) -> DataFrame:
    """Decode every document below ``path``: its place in the corpus, token count and checksum of its ids."""
    return read_token_files(spark, path).mapInArrow(
        _documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )

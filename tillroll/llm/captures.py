"""Archive web pages, and merge the archives' indexes into one history of all captures.

Each writing task keeps the index lines of its records in runs that are sorted
by url key and time. Cut points taken from the runs at regular steps divide
all lines into ranges of similar size, however often one url was captured. A
merge task gets its range as one slice from each run, still sorted, and merges
these with a loser tree. Ranges follow one another, so the index is in global
order without a sort of all lines.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import warc
from tillroll.llm.prefix import running_totals
from tillroll.llm.staging import staged

LEAST_BYTES = 100  # a smaller payload is stored again rather than referred to
RUN_LINES = 50_000
RANGE_LINES = 200_000
STEPS = 100  # lines for each range that are looked at to choose the cut points
TASK_BYTES = 64 << 20  # compressed records that one task reads
READ_BYTES = 8 << 20

INDEX = "part int, place bigint, url_key string, captured_at string, page_id bigint, record_type string, archive string, offset bigint, length bigint"


def url_key(url: Column) -> Column:
    """Sort key of a url: its host's labels from the last to the first, then ``)`` and the rest; no scheme, fragment or white space."""
    text = F.regexp_replace(F.coalesce(url, F.lit("")), r"#.*|[\s\x00-\x20]+", "")
    host = F.lower(F.regexp_extract(text, r"^(?:[^/?]*://)?([^/?]*)", 1))
    rest = F.regexp_extract(text, r"^(?:[^/?]*://)?[^/?]*(.*)$", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def _revisits(pages: DataFrame) -> DataFrame:
    """``page_id, digest, refers_to`` of every page whose payload a page with a smaller id has as well."""
    sized = staged(pages.where(F.octet_length("payload") >= LEAST_BYTES).select("page_id", "digest"), "payload-digests")
    first = sized.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    # Written, so that Spark knows the size of what it joins to the pages and broadcasts it only if it is small.
    return staged(sized.join(staged(first.drop("n"), "payload-groups"), "digest").where("page_id > refers_to").distinct(), "revisits")


def _archive(batches: Iterator[pa.RecordBatch], folder: str, run_lines: int) -> Iterator[pa.RecordBatch]:
    """Write a record for each row and yield the sorted index lines, run by run."""
    writer, lines = warc.ArchiveWriter(folder), []

    def run() -> pa.RecordBatch:
        lines.sort()
        return pa.RecordBatch.from_arrays([pa.array(["\n".join(lines)])], ["lines"])

    for batch in batches:
        for row in zip(*(batch.column(i) for i in range(batch.num_columns))):
            page, url, key, day, payload, digest, refers_to = (v.as_py() for v in row)
            raw = warc.record(page, url, day, payload, digest, refers_to)
            name, at = writer.write(raw)
            facts = {"page_id": page, "record_type": "response" if refers_to is None else "revisit", "archive": name, "offset": at, "length": len(raw)}
            lines.append(f"{key} {day} {json.dumps(facts)}")
            if len(lines) >= run_lines:
                yield run()
                lines.clear()
    writer.close()
    if lines:
        yield run()


def write_archives(pages: DataFrame, folder: str, run_lines: int = RUN_LINES) -> DataFrame:
    """Write ``pages(page_id, url, html, captured_at)`` to WARC archives in ``folder``; return their index as sorted runs.

    The payload is the html in UTF-8, empty for null. Of pages with equal
    payloads of at least ``LEAST_BYTES`` bytes the one with the smallest
    page_id is a response and the others are revisits that refer to it. Rows
    that share that smallest id are all responses. A null id or url is left
    out of the record; a null time counts as 1970. ``folder`` must be a place
    that all executors share and pyarrow can write to.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    day = F.date_format(F.coalesce(F.col("captured_at").cast("timestamp_ntz"), F.lit("1970-01-01").cast("timestamp_ntz")), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    read = pages.select("page_id", "url", url_key(F.col("url")).alias("key"), day.alias("day"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    marked = read.join(_revisits(read), ["page_id", "digest"], "left").select("page_id", "url", "key", "day", "payload", "digest", "refers_to")
    return staged(marked.mapInArrow(partial(_archive, folder=folder, run_lines=run_lines), "lines string"), "capture-runs")


class LoserTree:
    """Merges sorted lists: every inner node keeps the loser of its match, so the next line costs one match a level."""

    def __init__(self, runs: list[list[str]]) -> None:
        self.runs, self.at, self.k = runs, [0] * len(runs), len(runs)
        winners = [*([0] * self.k), *range(self.k)]
        self.losers = [0] * self.k
        for node in range(self.k - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (a, b) if self._before(a, b) else (b, a)
        self.winner = winners[1] if self.k > 1 else 0

    def _before(self, a: int, b: int) -> bool:
        """Whether run ``a`` has the smaller next line; a run that has ended loses, and of equal lines the lower run's wins."""
        if self.at[a] == len(self.runs[a]):
            return False
        if self.at[b] == len(self.runs[b]):
            return True
        x, y = self.runs[a][self.at[a]], self.runs[b][self.at[b]]
        return x < y or (x == y and a < b)

    def __iter__(self) -> Iterator[str]:
        for _ in range(sum(map(len, self.runs))):
            best = self.winner
            yield self.runs[best][self.at[best]]
            self.at[best] += 1
            node = (best + self.k) // 2
            while node:
                if self._before(self.losers[node], best):
                    best, self.losers[node] = self.losers[node], best
                node //= 2
            self.winner = best


def _steps(batches: Iterator[pa.RecordBatch], step: int) -> Iterator[pa.RecordBatch]:
    """Every ``step``-th line of each run, from a start that its text decides, so that short runs have their share."""
    for batch in batches:
        for run in batch.column(0):
            text = run.as_py()
            yield pa.RecordBatch.from_arrays([pa.array(text.split("\n")[crc32(text.encode()) % step :: step], pa.string())], ["line"])


def _slices(batches: Iterator[pa.RecordBatch], cuts: list[str]) -> Iterator[pa.RecordBatch]:
    """What each run has for each range."""
    for batch in batches:
        for run in batch.column(0):
            lines = run.as_py().split("\n")
            ends = [*(bisect_left(lines, cut) for cut in cuts), len(lines)]
            parts = [(i, "\n".join(lines[a:b])) for i, (a, b) in enumerate(zip([0, *ends], ends)) if a < b]
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in parts], pa.int32()), pa.array([p for _, p in parts], pa.string())], ["part", "lines"])


def _merge(table: pa.Table) -> pa.Table:
    """One range of the index from the runs' slices."""
    merged = [line.split(" ", 2) for line in LoserTree([s.as_py().split("\n") for s in table.column("lines")])]
    facts = [json.loads(fact) for _, _, fact in merged]
    columns = {
        "part": pa.array(np.full(len(merged), table.column("part")[0].as_py(), np.int32)), "place": pa.array(np.arange(len(merged))),
        "url_key": pa.array([m[0] for m in merged]), "captured_at": pa.array([m[1] for m in merged]),
        "page_id": pa.array([f["page_id"] for f in facts], pa.int64()), "record_type": pa.array([f["record_type"] for f in facts]),
        "archive": pa.array([f["archive"] for f in facts]), "offset": pa.array([f["offset"] for f in facts], pa.int64()), "length": pa.array([f["length"] for f in facts], pa.int64()),
    }
    return pa.table(columns)


def merge_index(runs: DataFrame, range_lines: int = RANGE_LINES) -> DataFrame:
    """The captures of all sorted ``runs`` in one order by url key and time.

    ``part`` and ``place`` number the rows in that order: all of a part come
    before those of the next. Captures with equal keys and times follow one
    another in the order of their other columns as text. A cut point is kept
    for about every ``range_lines`` lines, which is all that the driver holds.
    No runs give no rows.
    """
    step = max(1, range_lines // STEPS)
    steps = runs.mapInArrow(partial(_steps, step=step), "line string").select("line", F.lit(1).alias("one"))
    every = range_lines // step
    cuts = running_totals(steps, ["line"], {"nth": "one"}).where((F.col("nth") % every == 0) & (F.col("nth") > 0))
    found = sorted({r.line for r in cuts.select("line").collect()})
    return staged(runs.mapInArrow(partial(_slices, cuts=found), "part int, lines string").groupBy("part").applyInArrow(_merge, INDEX), "capture-index")


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, root = warc.open_store(folder)
    kinds = {"page_id": pa.int64(), "url": pa.string(), "date": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}
    name, file, held, size = "", None, [], 0
    for batch in batches:
        for archive, offset, length in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if archive != name:
                name, file = archive, store.open_input_file(f"{root}/{archive}")
            file.seek(offset)
            held.append(warc.parse(file.read(length)))
            size += len(held[-1]["payload"] or b"")
            if size >= READ_BYTES:
                yield pa.RecordBatch.from_pylist(held, pa.schema(kinds))
                held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, pa.schema(kinds))


def read_captures(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, from the archives in ``folder``: ``page_id, url, date, record_type, refers_to, payload``.

    Works for the whole index or any part of it, such as one url's history.
    """
    # Index rows are small, records are not, so Spark cannot judge the number of tasks from what it shuffles.
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_BYTES))
    wanted = index.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
    return wanted.mapInArrow(partial(_read, folder=folder), "page_id bigint, url string, date string, record_type string, refers_to bigint, payload binary")


def measured(captures: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of ``captures``, as read.

    The payload of a revisit is that of the record it refers to; if that is
    not among the captures, size and digest are null.
    """
    own = staged(
        captures.select("page_id", F.octet_length("payload").cast("bigint").alias("bytes"), F.sha2("payload", 256).alias("digest"), "record_type", "refers_to"), "measured"
    )
    stored = own.where("record_type = 'response'").groupBy("page_id").agg(F.max(F.struct("bytes", "digest")).alias("found")).withColumnRenamed("page_id", "_stored")
    revisits = own.where("record_type = 'revisit'").join(stored, F.col("refers_to") == F.col("_stored"), "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return own.where("record_type = 'response'").toDF(*columns).unionByName(
        revisits.select("page_id", F.col("found.bytes").alias("payload_bytes"), F.col("found.digest").alias("payload_digest"), "record_type", "refers_to")
    )
